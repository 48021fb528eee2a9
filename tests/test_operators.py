"""Operator edge cases on small hand-built rows (gaps, NULLs, NaN, ties, zero divisors)."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from finflow.functions.dates import calendar_parts, coerce_time, iso_date, strict_iso_date
from finflow.operators.explore import key_ranges, page_rows
from finflow.operators.geo import geo_centre, geo_clusters, geo_points
from finflow.operators.periods import period_growth, period_totals
from finflow.operators.selection import Selection, filter_in, filter_years, highlight, tag_scopes
from finflow.operators.stats import box_stats, correlation_matrix, exact_quantiles, histogram
from finflow.plans.common import table
from finflow.plans.flows import commitment_flows

NAN = float("nan")

COMMITMENTS = [
    ("2019-02-10", "South", "Brazil", "Loan", "Energy", 10e6),
    ("2019-05-20", "South", "Brazil", "Loan", "Water", 30e6),
    ("2019-11-05", "South", "Uruguay", "Grant", "Energy", 20e6),
    ("2021-03-31", "South", "Uruguay", "Loan", "Health", 40e6),
    ("2021-08-15", "North", "Mexico", "Loan", None, 20e6),
    ("2022-06-30", "North", "Mexico", "Grant", "Water", 90e6),
    ("2022-07-01", "South", "Brazil", "Loan", "Energy", None),
    (None, "South", "Brazil", "Loan", "Energy", 7e6),
]


@pytest.fixture
def commitments(spark):
    df = spark.createDataFrame(COMMITMENTS, "txn_date string, region string, country string, modality string, sector string, value_usd double")
    return df.withColumn("txn_on", iso_date("txn_date"))


def millions(df, col="value_usd"):
    return [r[col] / 1e6 for r in df.orderBy("period_end").collect()]


def test_yearly_totals_fill_gaps_and_drop_undated(commitments):
    kept = commitments.where(F.col("value_usd").isNotNull())
    assert millions(period_totals(kept, "txn_on", "value_usd", "year")) == [60, 0, 60, 90]


def test_calendar_and_anchored_halves_differ(commitments):
    # A dated row with no amount adds nothing but still extends the series to 2022S2.
    kept = commitments
    assert millions(period_totals(kept, "txn_on", "value_usd", "half")) == [40, 20, 0, 0, 40, 20, 90, 0]
    anchored = period_totals(kept, "txn_on", "value_usd", "anchored_half").orderBy("period_end").collect()
    assert [r.value_usd / 1e6 for r in anchored] == [10, 30, 20, 0, 40, 20, 0, 90]
    assert [r.period for r in anchored][:3] == ["2019S1", "2019S2", "2020S1"]


def test_growth_by_scope_with_null_amount_extending_series(commitments):
    tagged = tag_scopes(commitments.where(F.col("txn_on").isNotNull()), "South", ["Brazil", "Uruguay"])
    g = period_growth(tagged, "txn_on", "value_usd", "year", by=["scope"]).orderBy("scope", "period_end").collect()
    by = {}
    for r in g:
        by.setdefault(r.scope, []).append(r.yoy_pct)
    assert by["Global"] == [None, -100.0, None, 50.0]
    assert by["Región: South"] == [None, -100.0, None, -100.0]
    assert by["País: Brazil"] == [None, -100.0, None, None]
    assert by["País: Uruguay"] == [None, -100.0, None]


def test_correlation_pairwise_and_constant_columns(spark):
    rows = [(1.0, 2.0, 4.0, 5.0), (2.0, 4.0, None, 5.0), (3.0, 6.0, 2.0, 5.0), (4.0, None, 1.0, 5.0), (None, 10.0, 7.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double, k double")
    r = {(a.col_x, a.col_y): (a.n, a.r) for a in correlation_matrix(df).collect()}
    assert r[("x", "y")][1] == pytest.approx(1.0)
    assert r[("x", "z")][1] == pytest.approx(-1.0)
    assert r[("y", "z")][1] == pytest.approx(0.596040, abs=1e-6)
    assert r[("x", "y")][0] == 3
    assert all(v[1] is None for (a, b), v in r.items() if "k" in (a, b))


def test_correlation_guard_against_rounding_on_constant_column(spark):
    df = spark.createDataFrame([(float(i), 0.4) for i in range(33)], "x double, k double").repartition(3)
    r = {(a.col_x, a.col_y): a.r for a in correlation_matrix(df).collect()}
    assert r[("x", "k")] is None and r[("k", "k")] is None and r[("x", "x")] == 1.0


def test_box_stats_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)], "g string, v double")
    row = box_stats(df, ["g"], "v").first()
    assert (row.q1, row.median, row.q3) == (2.75, 4.5, 6.25)
    assert (row.lower_whisker, row.upper_whisker, row.outliers, row.n) == (1.0, 7.0, 1, 8)


def test_exact_quantiles_spread_one_hot_group_over_partitions(spark):
    # One group holds most rows.
    rows = [("hot", float(i)) for i in range(5000)] + [("cold", 1.0), ("cold", 3.0), (None, 2.0), ("cold", NAN)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(16)
    q = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9]).collect()}
    hot = q["hot"]
    assert hot.n == 5000 and hot.q0 == pytest.approx(499.9) and hot.q1 == 2499.5 and hot.q2 == pytest.approx(4499.1)
    assert q["cold"].n == 2 and q["cold"].q0 == pytest.approx(1.2) and q["cold"].q1 == 2.0
    assert q[None].n == 1 and q[None].q1 == 2.0


def test_histogram_caps_the_maximum_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.0,), (NAN,), (None,)], "v double")
    h = histogram(df, "v", 10).collect()
    assert [r.n for r in h] == [1] + [0] * 8 + [2]
    const = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v").collect()
    assert const[0].n == 2 and sum(r.n for r in const) == 2
    assert histogram(spark.createDataFrame([(None,)], "v double"), "v").count() == 0


def test_geo_operators(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 20.0, "A"), (2, 10.5, 20.25, None), (3, 20.0, 40.0, "B"), (4, 39.5, None, "C"), (5, None, 79.75, "D")],
        "activity_id bigint, lat double, lon double, sector string",
    )
    c = geo_centre(df).first()
    assert (c.centre_lat, c.centre_lon) == (20.0, 40.0)
    pts = geo_points(df).orderBy("activity_id").collect()
    assert [p.label for p in pts] == ["A", "N/A", "B"]
    assert sorted(r.n for r in geo_clusters(df).collect()) == [1, 2]


def test_year_filter_keeps_whole_last_day(spark):
    ts = [dt.datetime(2022, 12, 31, 0, 0), dt.datetime(2022, 12, 31, 15, 0), dt.datetime(2023, 1, 1, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    assert filter_years(df, "t", 2022, 2022).count() == 2


def test_membership_none_means_all_and_empty_means_none(spark):
    df = spark.createDataFrame([("a",), ("b",)], "c string")
    assert filter_in(df, "c", None).count() == 2 and filter_in(df, "c", []).count() == 0


def test_highlight_relabels_nulls_and_drops_nothing(spark):
    df = spark.createDataFrame([("Energy",), ("Water",), (None,)], "sector string")
    out = [r.lbl for r in highlight(df, "sector", ["Energy"], "lbl").collect()]
    assert sorted(out) == ["Energy", "Otros", "Otros"]


def test_date_text_rules(spark):
    texts = ["2020-01-31", "2020-01-31T00:00:00", "2020-01-31T10:00:00", " 2020-01-31", "2021-02-30", "2019-13-01", "31/12/2019", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(iso_date("s").alias("d")).collect()]
    assert got[:2] == [dt.date(2020, 1, 31)] * 2 and all(v is None for v in got[2:])
    with pytest.raises(Exception):
        df.select(strict_iso_date("s")).collect()


def test_selection_drops_missing_amounts_even_without_bounds(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 1, 1), None), (dt.date(2020, 1, 1), NAN), (None, 1.0)], "txn_on date, value_usd double")
    assert Selection().apply(df).count() == 1
    assert Selection(countries=()).predicates  # an empty country list is a valid selection


def test_empty_input_gives_empty_typed_series(spark):
    df = spark.createDataFrame([], "txn_on date, value_usd double")
    out = period_totals(df, "txn_on", "value_usd", "quarter")
    assert out.count() == 0 and dict(out.dtypes)["period_end"] == "date"


def test_repartitioning_changes_nothing(spark, commitments):
    kept = commitments.where(F.col("value_usd").isNotNull())
    a = period_totals(kept, "txn_on", "value_usd", "month").orderBy("period_end").collect()
    b = period_totals(kept.repartition(7), "txn_on", "value_usd", "month").orderBy("period_end").collect()
    assert a == b and not any(math.isnan(r.value_usd) for r in a)


def test_calendar_parts_and_coercion(spark):
    df = spark.createDataFrame([("2021-08-15",), ("not a date",)], "s string")
    parts = calendar_parts(coerce_time(df, "s", strict=False, out="d").where(F.col("d").isNotNull()), "d").first()
    assert (parts.year, parts.quarter, parts.month, parts.half) == (2021, 3, 8, 2)
    with pytest.raises(Exception):
        coerce_time(df, "s").collect()


def test_global_positions_number_rows_across_partitions(spark):
    from finflow.operators.stats import global_positions

    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("v")).repartition(9)
    got = global_positions(df, ["v"]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 3001)) and [r.v for r in got] == list(range(3000))


@pytest.mark.parametrize("accuracy", [20, 200, 10000])
def test_quantiles_are_exact_however_coarse_the_sketches(spark, accuracy):
    pick = np.random.default_rng(3)
    values = {"skew": 10 ** pick.normal(5, 3, 6000), "ties": pick.integers(0, 3, 6000) * 1.5, "one": np.full(3000, 7.0), "few": pick.normal(0, 1, 5),
              "ends": np.r_[np.full(900, -np.inf), np.full(1200, np.inf)]}
    rows = [(g, float(v)) for g, some in values.items() for v in some]
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(12), ["g"], "v", probs, accuracy=accuracy).collect()
    assert len(got) == len(values)
    for row in got:
        if row.g == "ends":
            assert (row.q0, row.q2, row.q4) == (-math.inf, math.inf, math.inf)
        else:
            assert row[2:] == pytest.approx(tuple(np.quantile(values[row.g], probs)), rel=1e-12)
    whole = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), [], "v", [0.3], accuracy=accuracy).first()
    assert whole.n == len(rows) and whole.q0 == pytest.approx(np.quantile([v for _, v in rows], 0.3))


def test_far_pages_read_only_their_key_range(spark):
    """Keys with large gaps, a dense stretch and negative ones."""
    keys = sorted([-2**60, -5, 0, *range(10**12, 10**12 + 30_000), *(2**61 + 997 * i * i for i in range(500))])
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k bigint, label string").repartition(5)
    ranges = key_ranges(df, "k")
    assert sum(n for _, _, n in ranges) == len(keys)
    for offset in (0, 2, 15_000, 29_990, 30_400, len(keys) - 3, len(keys), len(keys) + 10):
        want = [(offset + i + 1, k, str(k)) for i, k in enumerate(keys[offset:offset + 20])]
        assert [tuple(r) for r in page_rows(df, "k", offset, 20).orderBy("row_number").collect()] == want
        assert [tuple(r) for r in page_rows(df, "k", offset, 20, ranges).orderBy("row_number").collect()] == want
    by_text = page_rows(df, "label", 3, 2).orderBy("row_number").collect()
    assert [r.label for r in by_text] == sorted(map(str, keys))[3:5]
    assert page_rows(df.where("false"), "k", 0, 5).count() == 0


def test_year_filters_reach_the_scan(spark, sf001):
    flows = commitment_flows(table(spark, sf001, "commitments"), "year", Selection(years=(2010, 2020)))
    plan = flows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(txn_date,2010\), LessThan\(txn_date", plan)


def test_correlations_of_an_empty_table_are_missing(spark):
    got = correlation_matrix(spark.createDataFrame([], "x double, y double")).collect()
    assert len(got) == 4 and all((r.n, r.r) == (0, None) for r in got)
