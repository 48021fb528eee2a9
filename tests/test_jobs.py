"""Jobs whose promises go beyond one result table."""

import datetime as dt
import os

import numpy as np
import pytest
from compare import shuffled_rows
from pyspark.sql import functions as F

from finflow.functions.dates import iso_date
from finflow.operators.geo import settle_clusters
from finflow.operators.explore import profile_columns
from finflow.operators.quality import copies
from finflow.plans import dashboard, delay_models, flows, forecasts, growth, portfolio, quality, summaries
from finflow.plans.common import table
from finflow.session import published_dir
from finflow.sources.tables import SCHEMAS, load_portfolio_tables
from finflow.streaming import jobs


def test_dates_with_anything_around_them_are_unreadable(spark):
    texts = ["2021-01-01", "2021-01-01T00:00:00", "2021-01-01\n", " 2021-01-01", "2021-01-01T00:00:00\n", "2021-02-30"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_date("t")).collect()
    assert [r[0] for r in got] == [dt.date(2021, 1, 1)] * 2 + [None] * 4


@pytest.mark.parametrize("start", [[(0.0, 0.0), (0.5, 0.0), (400.0, 0.0)], [(0.0, 0.0), None, None]])
def test_clusters_settle_and_none_is_empty(spark, start):
    """Points on a line with growing gaps move between clusters for many rounds; one centre starts far from all."""
    x = np.cumsum(1.02 ** np.arange(150))
    rows = settle_clusters(spark.createDataFrame([(float(v), 0.0) for v in x], "lat double, lon double"), start).toPandas()
    means = rows.groupby("cluster").lat.mean()
    assert len(means) == 3 and np.allclose(rows.centre_lat, means[rows.cluster])
    assert np.allclose(np.abs(rows.lat - rows.centre_lat), np.abs(rows.lat.values[:, None] - means.values).min(axis=1))


def test_clean_rows_and_quarantine_account_for_every_commitment(spark, sf0001, out_dir):
    quarantine = quality.validate_commitments(spark, sf0001, out_dir)
    clean = spark.read.parquet(os.path.join(out_dir, "commitments_clean"))
    stored = spark.read.parquet(os.path.join(sf0001, "commitments.parquet"))
    failing = stored.join(quarantine.select(*(F.col(c).alias(f"q_{c}") for c in stored.columns)).distinct(),
                          [F.col(c).eqNullSafe(F.col(f"q_{c}")) for c in stored.columns], "left_semi")
    assert clean.count() + failing.count() == stored.count() and clean.where("txn_on is null").count() == 0


def test_each_data_folder_keeps_its_own_tables(spark, sf0001, sf001):
    assert published_dir(spark, "/a/x", "t") != published_dir(spark, "/b/x", "t")
    first = quality.validate_activities(spark, sf0001)
    before = first.count()
    quality.validate_activities(spark, sf001)
    assert first.count() == before


def test_growth_from_zero_is_infinite(spark, tmp_path):
    """Made-up commitments: the selected ones span 2001 to 2004, others count within these years only."""
    row = lambda date, value, modality="Guarantee", country="Mexico": (1, None, date, "Central America and Mexico", country, None, modality, "Energy", value, "USD", dt.datetime(2005, 1, 1))
    rows = [row("2001-02-03", 2e6), row("2004-02-03", 4e6), row("1999-01-01", 2e6, "Loan"), row("2003-05-05", -5.0, "Loan")]
    spark.createDataFrame(rows, SCHEMAS["commitments"]).write.parquet(str(tmp_path / "commitments.parquet"))
    got = [(r["period"], r["value_usd"], r["yoy_pct"]) for r in growth.growth_for_selection(spark, str(tmp_path)).collect() if r["scope"] == "Global"]
    assert got == [("2001", 2e6, None), ("2002", 0.0, -100.0), ("2003", -5.0, float("-inf")), ("2004", 4e6, (4e6 / -5.0 - 1) * 100)]


def test_quarterly_stream_resumes_and_months_are_final(spark, out_dir):
    landing, place = os.path.join(out_dir, "landing"), lambda name: os.path.join(out_dir, name)
    commit = lambda date, value: (1, None, date, None, None, None, None, None, value, "USD", dt.datetime(2024, 1, 1))
    pay = lambda i, month, value: (i, 1, dt.datetime(2020, month, 5), None, value, "USD", dt.datetime(2020, month, 6))
    parts = [([commit("2020-01-05", 1.0), commit("2020-08-05", 2.0)], [pay(1, 1, 1.0), pay(1, 1, 1.0), pay(2, 2, 3.0)]),
             ([commit("2020-02-05", 4.0)], [pay(3, 1, 5.0), pay(4, 6, 7.0)]), ([], [pay(5, 12, 1.0)])]
    for number, (commitments, payments) in enumerate(parts):
        for name, rows in (("commitments", commitments), ("disbursements", payments)):
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(landing, name, str(number)))
        feed = lambda name: jobs.read_feed(spark, os.path.join(landing, name, "*"), name)
        jobs.start_flows_by_quarter(feed("commitments"), place("quarters"), place("q"), available_now=True).awaitTermination()
        jobs.start_monthly_payments(feed("disbursements"), place("months"), place("m"), available_now=True).awaitTermination()
    quarters = {r["period"]: r["value_usd"] for r in jobs.read_published(spark, place("quarters")).collect()}
    assert quarters == {"2020T1": 5.0, "2020T2": 0.0, "2020T3": 2.0}
    months = {r["period_end"].month: (r["n_payments"], r["value_usd"]) for r in spark.read.parquet(place("months")).collect()}
    assert months[2] == (1, 3.0) and months[6] == (1, 7.0) and 12 not in months


def test_predictions_use_the_saved_delay_model(spark, sf001, out_dir):
    delay_models.train_delay_model(spark, sf001, out_dir)
    rows = delay_models.predict_delay_open_projects(spark, sf001, out_dir).collect()
    known = [r[0] for r in delay_models.labelled(delay_models.approval_features(table(spark, sf001, "activities"))).select("delay_years").collect()]
    assert rows and len({r.activity_id for r in rows}) == len(rows)
    assert all(min(known) <= r.predicted_delay_years <= max(known) for r in rows)
    assert all(abs(r.planned_years + r.predicted_delay_years - r.predicted_actual_years) < 1e-9 for r in rows)


def test_predictions_order_modalities_like_their_known_delays(spark, sf001, out_dir):
    known = delay_models.labelled(delay_models.approval_features(table(spark, sf001, "activities")))
    means = {r.modality: r.mean for r in known.groupBy("modality").agg(F.avg("delay_years").alias("mean"), F.count("*").alias("n")).where("n >= 100").collect()}
    modality = table(spark, sf001, "activities").select("activity_id", "modality")
    predicted = {r.modality: r.mean for r in delay_models.predict_delay_open_projects(spark, sf001).join(modality, "activity_id")
                 .groupBy("modality").agg(F.avg("predicted_delay_years").alias("mean")).collect()}
    pairs = [(a, b) for a in means for b in means if means[a] - means[b] >= 0.1]
    assert pairs and all(predicted[a] > predicted[b] for a, b in pairs)


def test_missing_columns_of_all_tables_are_named_at_once(spark, sf0001, out_dir):
    for name, gone in (("activities", "country"), ("commitments", "value_usd"), ("disbursements", None)):
        df = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        (df.drop(gone) if gone else df).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    with pytest.raises(ValueError, match="activities lacks country; commitments lacks value_usd$"):
        load_portfolio_tables(spark, out_dir, ("activities", "commitments", "disbursements"), register=False)


def test_a_failing_page_leaves_the_others_published(spark, sf0001, out_dir):
    def broken(spark, data_dir):
        raise RuntimeError("no such page")

    pages = {"flows_by_year": flows.flows_by_year, "broken": broken}
    written = dashboard.refresh_dashboard_tables(spark, sf0001, out_dir, pages).collect()
    assert [tuple(r) for r in written] == [("flows_by_year", flows.flows_by_year(spark, sf0001).count())]


def test_profiled_ranges_skip_missing_values(spark):
    rows = [(3, float("nan"), "b", None), (-1, 2.5, "", None), (None, -4.0, "é", None), (3, None, None, None)]
    got = profile_columns(spark.createDataFrame(rows, "n int, x double, t string, nothing date"), "made_up").collect()
    assert {r.column_name: (r.min_value, r.max_value, r.n_missing, r.n_distinct) for r in got} == {
        "n": ("-1", "3", 1, 2), "x": ("-4.0", "2.5", 2, 2), "t": ("", "é", 1, 3), "nothing": (None, None, 4, 0)}


def test_conformed_commitments_find_their_country_by_name_code_and_project(spark, out_dir):
    folder = os.path.join(out_dir, "in")
    write = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    write("countries", [("BR", "Brazil", "South", 0.0, 0.0), ("PE", "Perú", "Andes", 0.0, 0.0)])
    project = {"activity_id": 1, "country": "Brazil", "modality": "Loan", "sector": "Energy"}
    write("activities", [tuple(project.get(f.name) for f in SCHEMAS["activities"])])
    stored = [("PERÚ ", "BR"), ("Peru", "PE"), ("Atlantis", "XX"), (None, None)]
    fields = {"activity_id": 1, "txn_date": "2020-02-30", "region": "North", "currency": "usd"}
    write("commitments", [tuple((fields | {"country": c, "country_code": k, "activity_id": 2 if i == 2 else 1}).get(f.name) for f in SCHEMAS["commitments"])
                          for i, (c, k) in enumerate(stored)])
    got = portfolio.conform_commitments(spark, folder, out_dir).collect()
    assert sorted((r.country, r.country_code, r.region, r.modality, r.txn_on, r.currency) for r in got if r.activity_id == 1) == [
        ("Brazil", "BR", "South", "Loan", None, "USD"), ("Perú", "PE", "Andes", "Loan", None, "USD"), ("Perú", "PE", "Andes", "Loan", None, "USD")]
    assert [(r.country, r.country_code, r.region, r.modality) for r in got if r.activity_id == 2] == [("Atlantis", "XX", "North", None)]


def test_only_incomplete_commitments_travel_to_their_project(spark, out_dir, monkeypatch):
    folder = os.path.join(out_dir, "in")
    save = lambda name, df: df.select(*(df[f.name].cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in SCHEMAS[name])).write.parquet(os.path.join(folder, f"{name}.parquet"))
    save("countries", spark.createDataFrame([("BR", "Brazil", "South")], "country_code string, country_name string, region string"))
    save("activities", spark.range(20_000).selectExpr("id activity_id", "'Brazil' country", "concat('Loan ', id) modality", "concat('Sector ', id) sector"))
    save("commitments", spark.range(30_000).selectExpr(
        "id % 20000 activity_id", "if(id % 1000 = 1, null, 'Brazil') country", "if(id % 1000 = 2, null, 'Grant') modality", "if(id % 1000 = 3, null, 'Water') sector"))
    monkeypatch.setattr(portfolio, "publish", lambda df, *_: df)
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for limit in limits:  # the country list is small enough to be sent whole, the projects are not
        spark.conf.set(limit, "20000")
    try:
        conformed = portfolio.conform_commitments(spark, folder)
        rows = conformed.collect()
        moved = shuffled_rows(conformed._jdf.queryExecution().executedPlan())
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    assert len(rows) == 30_000 and all(r.country == "Brazil" for r in rows)
    assert sum(r.modality.startswith("Loan") for r in rows) == sum(r.sector.startswith("Sector") for r in rows) == 30
    assert 20_000 < moved < 20_200


def test_copies_are_counted_and_rows_that_occur_once_stay_in_place(spark):
    rows = spark.range(20_000).selectExpr("id", "sha2(string(id), 512) text")
    counted = copies(rows.unionAll(rows.where("id % 1000 = 0")).unionAll(rows.where("id = 3000")))
    assert {(r.id, r.n_copies) for r in counted.where("n_copies > 1").collect()} == {(i, 3 if i == 3000 else 2) for i in range(0, 20_000, 1000)}
    found = counted.collect()
    assert len(found) == 20_000 and len({r.text for r in found}) == 20_000
    assert shuffled_rows(counted._jdf.queryExecution().executedPlan(), "shuffleBytesWritten") < 20_000 * 64 / 2  # the texts alone have 64 bytes each


def test_copies_of_odd_values(spark):
    nan = float("nan")
    rows = [(None, None, None)] * 2 + [("", nan, {"a": 1})] * 3 + [("x", 0.0, None), ("x", -0.0, None), ("y", -0.0, None), (None, 1.0, None), ("x ", 0.0, None)]
    df = spark.createDataFrame(rows, "t string, v double, m map<string, int>")
    counted = copies(df)
    assert counted.columns == ["t", "v", "m", "n_copies"] and dict(counted.dtypes)["n_copies"] == "bigint"
    assert sorted(map(str, counted.collect())) == sorted(map(str, df.groupBy("t", "v", "m").count().withColumnRenamed("count", "n_copies").collect()))
    assert copies(df.limit(0)).count() == 0


def test_cube_counts_each_project_once_and_sends_subtotals_per_label_only(spark):
    labels = [None, "", "a", "b"]
    rows = [(i % 997 if i % 50 else None, ("2020-01-01", "2021-05-05", "soon")[i % 3], labels[i % 4], labels[i // 4 % 4], labels[i // 16 % 4],
             (1.0, -2.0, None, float("nan"))[i % 7 % 4]) for i in range(12_000)] * 2
    cube = summaries.commitment_cube(spark.createDataFrame(
        rows, "activity_id long, txn_date string, country string, modality string, sector string, value_usd double"))
    expected = {}
    for project, date, *names, value in rows:
        if date != "soon":
            whole = dict(zip(summaries.CUBE_DIMENSIONS, (int(date[:4]), *names)))
            for k in range(16):
                kept = [d for i, d in enumerate(whole) if k >> i & 1]
                group = expected.setdefault((",".join(kept), *(whole[d] if d in kept else None for d in whole)), [0, set(), 0.0])
                group[0] += 1
                group[1] |= {project} - {None}
                group[2] += value if value is not None and value == value else 0.0
    got = cube.collect()
    assert len(got) == len(expected) and {tuple(r[:5]): tuple(r[5:]) for r in got} == {k: (n, len(p), v) for k, (n, p, v) in expected.items()}
    projects = len({r[:5] for r in rows if r[1] != "soon"})
    # Per project and labels at most once for each of the first two steps; the rest is per labels and task.
    assert shuffled_rows(cube._jdf.queryExecution().executedPlan()) < 4 * projects


def test_forecasts_beat_repeating_last_year_and_use_no_later_payment(spark, sf001, out_dir):
    rows = forecasts.forecast_disbursements_by_country(spark, sf001, out_dir).toPandas()
    errors = spark.read.parquet(os.path.join(out_dir, "disbursement_forecast_errors")).first()
    assert np.isclose(errors.error_usd, (rows.forecast_usd - rows.actual_usd).abs().sum()) and errors.error_usd < 0.95 * errors.repeated_error_usd
    assert 0.6 < rows.forecast_usd.sum() / rows.actual_usd.sum() < 1.4
    ahead = spark.read.parquet(os.path.join(out_dir, "disbursement_forecast")).toPandas()
    assert len(ahead.period_end.unique()) == 12 and np.isfinite(ahead.forecast_usd).all()
    monthly = forecasts.monthly_payments(table(spark, sf001, "activities"), table(spark, sf001, "disbursements"))
    early = {tuple(r) for r in forecasts.seasonal_forecast(monthly.where(F.col("month") < 12 * 2023), 12 * 2023).collect()}
    assert {r[:2] for r in early} == {(c, 12 * 2023 + m) for c in rows.country.unique() for m in range(12)}
    assert np.isclose(sum(r[2] for r in early), rows.forecast_usd.sum())


def test_forecast_levels_ignore_one_huge_payment(spark):
    """Made-up payments: one a month since 2019, one of them a thousand times too large; and a country that has just begun."""
    rows = [("A", 12 * 2019 + m, 1e9 if m == 40 else 1e6) for m in range(48)] + [("B", 12 * 2023 - 1, 5.0)]
    got = {(r.country, r.month): r.forecast_usd for r in forecasts.seasonal_forecast(spark.createDataFrame(rows, "country string, month int, paid_usd double"), 12 * 2023).collect()}
    assert len(got) == 24 and all(0.4e6 < v < 2e6 for (c, _), v in got.items() if c == "A")
    assert all(2 < v < 10 for (c, _), v in got.items() if c == "B")


def test_summaries_answer_within_their_error(spark, sf001, out_dir):
    got = summaries.explore_from_summaries(spark, sf001, out_dir).collect()
    rows = table(spark, sf001, "commitments").select(iso_date("txn_date").alias("day"), "country", "modality", "value_usd").toPandas()
    rows = rows.dropna(subset=["day", "value_usd"])
    rows["year"] = [d.year for d in rows.day]
    groups = {(y, None if m is None or m != m else m): g.value_usd.sort_values().values for (y, m), g in rows.groupby(["year", "modality"], dropna=False)}
    assert {(r.year, r.modality) for r in got} == set(groups)
    stored = spark.read.parquet(os.path.join(out_dir, "commitment_summaries"))
    peru = summaries.typical_amounts(stored, ["country"], [F.col("country") == "Peru", F.col("period_end") >= "2010-01-01"]).first()
    chosen = rows[(rows.country == "Peru") & (rows.year >= 2010)].value_usd.sort_values().values
    for row, values in [(r, groups[r.year, r.modality]) for r in got] + [(peru, chosen)]:
        assert row.n == len(values) and np.isclose(row.value_usd, values.sum()) and (row.min_usd, row.max_usd) == (values[0], values[-1])
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            first, last = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            assert first <= last and max(first - p * len(values), p * len(values) - last, 0) <= 0.01 * len(values) + 1


def test_late_reports_are_expected_at_the_pace_of_earlier_quarters(spark, tmp_path):
    """Made-up commitments: half of each quarter's are published at once, half one quarter later; the last quarter's second half is still to come."""
    day = lambda q, late: dt.datetime(2020 + (q + late) // 4, 3 * ((q + late) % 4) + 2, 1)
    rows = [(1, None, f"{day(q, 0):%Y-%m-%d}", None, None, None, None, None, 10.0, "USD", day(q, late)) for q in range(6) for late in (0, 1) for _ in range(4) if q + late < 6]
    spark.createDataFrame(rows, SCHEMAS["commitments"]).write.parquet(str(tmp_path / "commitments.parquet"))
    got = flows.estimate_unreported_commitments(spark, str(tmp_path)).collect()
    assert [(r.n_reported, r.n_expected) for r in got] == [(8, 8.0)] * 5 + [(4, 8.0)] and got[-1].expected_usd == 80.0
