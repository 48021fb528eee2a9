"""Streaming jobs on small hand-built feeds: restarts neither lose nor double count rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from finflow.sources.tables import SCHEMAS
from finflow.streaming import jobs


def _commit(activity, date, country, value, published):
    return (activity, None, date, "South", country, None, "Loan", "Energy", value, "USD", published)


def _land(spark, landing, name, rows, schema="commitments"):
    spark.createDataFrame(rows, SCHEMAS[schema]).coalesce(1).write.parquet(os.path.join(landing, name))


def test_running_totals_survive_a_restart_and_take_late_rows(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, p) for p in ("landing", "out", "ckpt"))
    t = dt.datetime(2020, 1, 5)
    _land(spark, landing, "a", [_commit(1, "2019-03-01", "Brazil", 10.0, t), _commit(1, "2019-03-01", "Brazil", 10.0, t)])
    _land(spark, landing, "b", [_commit(2, "2019-13-01", "Brazil", 5.0, t), _commit(2, "2020-02-02", None, float("nan"), t)])
    jobs.start_commitment_totals(jobs.read_feed(spark, os.path.join(landing, "*"), "commitments", 1), out, ckpt, available_now=True).awaitTermination()
    # A row arriving years late still updates its own year after the restart.
    _land(spark, landing, "c", [_commit(3, "2019-07-07", "Brazil", 1.5, dt.datetime(2024, 1, 1))])
    jobs.start_commitment_totals(jobs.read_feed(spark, os.path.join(landing, "*"), "commitments", 1), out, ckpt, available_now=True).awaitTermination()
    got = {(r.year, r.country): (r.n_rows, r.value_usd) for r in jobs.read_published(spark, out).collect()}
    assert got == {(2019, "Brazil"): (3, 21.5), (2020, None): (1, 0.0)}


def test_payment_dedup_emits_each_id_once_across_restarts(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, p) for p in ("landing", "out", "ckpt"))
    t = dt.datetime(2020, 1, 1)
    pay = lambda i: (i, 7, t, "Advance", 1.0, "USD", t)
    _land(spark, landing, "a", [pay(1), pay(2), pay(1)], "disbursements")
    jobs.start_payment_dedup(jobs.read_feed(spark, os.path.join(landing, "*"), "disbursements", 1), out, ckpt, available_now=True).awaitTermination()
    _land(spark, landing, "b", [pay(2), pay(3)], "disbursements")
    jobs.start_payment_dedup(jobs.read_feed(spark, os.path.join(landing, "*"), "disbursements", 1), out, ckpt, available_now=True).awaitTermination()
    ids = sorted(r.disbursement_id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3]


def test_orphan_alerts_once(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, p) for p in ("landing", "out", "ckpt"))
    t = dt.datetime(2020, 1, 5)
    activities = spark.createDataFrame([(1,)], "activity_id bigint")
    _land(spark, landing, "a", [_commit(1, "2019-03-01", "Brazil", 1.0, t), _commit(9, "2019-03-01", "Brazil", 2.0, t), _commit(9, "2019-03-01", "Brazil", 2.0, t)])
    for _ in range(2):
        jobs.start_orphan_alerts(jobs.read_feed(spark, os.path.join(landing, "*"), "commitments"), activities, out, ckpt, available_now=True).awaitTermination()
    alerts = spark.read.parquet(out)
    assert alerts.count() == 2 and alerts.where(F.col("activity_id") != 9).count() == 0


def test_balances_count_each_payment_once_over_two_feeds_and_a_restart(spark, out_dir):
    place = lambda *parts: os.path.join(out_dir, *parts)
    t = dt.datetime(2020, 1, 5)
    pay = lambda i, activity, value: (i, activity, t, "Advance", value, "USD", t)
    for name, committed, paid in (
        ("a", [_commit(1, "2019-03-01", "Brazil", 10.0, t), _commit(1, None, "Brazil", 10.0, t)], [pay(1, 1, 4.0), pay(2, 5, None)]),
        ("b", [_commit(2, "n/a", None, float("nan"), t)], [pay(1, 1, 4.0), pay(3, 1, -1.0)]),
    ):
        _land(spark, place("c"), name, committed)
        _land(spark, place("d"), name, paid, "disbursements")
        jobs.start_payment_dedup(jobs.read_feed(spark, place("d", "*"), "disbursements"), place("once"), place("k1"), available_now=True).awaitTermination()
        jobs.start_project_balances(
            jobs.read_feed(spark, place("c", "*"), "commitments"), jobs.read_feed(spark, place("once"), "disbursements"),
            place("out"), place("k2"), available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_balances(spark, place("out")).collect())
    assert got == [(1, 20.0, 3.0, 2, 17.0), (2, 0.0, 0.0, 0, 0.0), (5, 0.0, 0.0, 1, 0.0)]
    # Project 5 was not touched by the second part, so its balance was written once.
    assert spark.read.parquet(place("out")).where("activity_id = 5").count() == 1
