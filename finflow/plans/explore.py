"""Exploration of the portfolio tables: grouped statistics, profiles, histograms, paging,
and their approximate counterparts for very large loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.functions.numeric import nan_to_null, present
from finflow.operators.composition import unpivot_totals
from finflow.operators.explore import explore, page_rows as sorted_page
from finflow.operators.explore import profile_columns as column_profile
from finflow.operators.selection import distinct_values as sorted_distinct
from finflow.operators.stats import approx_quantiles, box_stats, exact_quantiles, histogram, running_totals
from finflow.plans.common import dated_commitments, table
from finflow.plans.execution import _box_sql
from finflow.session import written
from finflow.sources.tables import PORTFOLIO_TABLES


def explore_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar commitments by recipient country and modality: counts and distribution statistics."""
    c = table(spark, data_dir, "commitments")
    out = explore(
        c,
        ["country", "modality"],
        measures={"value_usd": ["count", "sum", "mean", "median", "min", "max", "var", "sd"]},
        filters=[F.upper(F.col("currency")) == F.lit("USD")],
        distinct={"n_activities": "activity_id"},
    )
    return out.select(
        "country",
        "modality",
        "n_rows",
        "n_activities",
        F.col("count_value_usd").alias("n_values"),
        F.col("sum_value_usd").alias("sum_usd"),
        F.col("mean_value_usd").alias("mean_usd"),
        F.col("median_value_usd").alias("median_usd"),
        F.col("min_value_usd").alias("min_usd"),
        F.col("max_value_usd").alias("max_usd"),
        F.col("var_value_usd").alias("var_usd"),
        F.col("sd_value_usd").alias("sd_usd"),
    ).orderBy("country", "modality")


def explore_disbursements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments as received, per channel and payment year: rows, payments, projects and amounts."""
    d = table(spark, data_dir, "disbursements").withColumn("year", F.year("paid_at").cast("int"))
    out = explore(
        d,
        ["channel", "year"],
        measures={"value_usd": ["sum", "mean"]},
        distinct={"n_payments": "disbursement_id", "n_activities": "activity_id"},
    )
    return out.select(
        "channel",
        "year",
        "n_rows",
        "n_payments",
        "n_activities",
        F.col("sum_value_usd").alias("total_usd"),
        F.col("mean_value_usd").alias("mean_usd"),
    ).orderBy("channel", "year")


def profile_columns(spark: SparkSession, data_dir: str, tables=PORTFOLIO_TABLES) -> DataFrame:
    """Column profile of each portfolio table."""
    parts = [column_profile(table(spark, data_dir, t), t) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def approx_profile_columns(spark: SparkSession, data_dir: str, name: str = "commitments") -> DataFrame:
    """Column profile of one table with sketch-based distinct counts, for very large loads."""
    return column_profile(table(spark, data_dir, name), name, approximate=True).drop("table_name")


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of commitment amounts in equal-width bins between the smallest and largest amount."""
    return histogram(table(spark, data_dir, "commitments"), "value_usd", bins)


def page_rows(spark: SparkSession, data_dir: str, offset: int = 20, limit: int = 50) -> DataFrame:
    """One page of activity rows in activity_id order, with their position."""
    return sorted_page(table(spark, data_dir, "activities"), "activity_id", offset, limit).orderBy("row_number")


def distinct_values(spark: SparkSession, data_dir: str, name: str = "commitments", column: str = "sector") -> DataFrame:
    """Sorted distinct non-NULL values of one column, as a picker offers them."""
    return sorted_distinct(table(spark, data_dir, name), column).orderBy("position")


def value_box_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of commitment amounts per sector."""
    c = table(spark, data_dir, "commitments").where(F.col("sector").isNotNull())
    return box_stats(c, ["sector"], "value_usd", exact=True).orderBy("sector")


def approx_value_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentiles of commitment amounts per country."""
    c = table(spark, data_dir, "commitments").where(F.col("country").isNotNull())
    return approx_quantiles(c, ["country"], "value_usd", [0.1, 0.5, 0.9], ["p10", "p50", "p90"]).orderBy("country")


def approx_distinct_activities_by_country(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Sketch-based number of distinct projects with commitments per country and year."""
    rows = dated_commitments(table(spark, data_dir, "commitments"), need_value=False).where(F.col("country").isNotNull())
    return (
        rows.groupBy("country", F.year("txn_on").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("activity_id"), lg_k)).cast("bigint").alias("approx_activities"),
        )
        .orderBy("country", "year")
    )


def approx_box_stats_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of planned duration per modality from sketch quartiles."""
    a = table(spark, data_dir, "activities").where(F.col("modality").isNotNull() & present("planned_years"))
    return box_stats(a, ["modality"], "planned_years", exact=False).orderBy("modality")


PEER_MEASURES = ("planned_years", "actual_years", "delay_years", "value_usd")


def compare_projects_with_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every project's measures beside the median of its modality, with the percentile it stands at, one row per measure.

    Percentiles come from counts of equal values in one global order, so that a
    modality with a third of all projects is spread over many tasks.
    """
    a = table(spark, data_dir, "activities").select("activity_id", "modality", *[nan_to_null(c).alias(c) for c in PEER_MEASURES])
    long = unpivot_totals(a, ["activity_id", "modality"], "measure", "value")
    group = ["measure", "modality"]
    equal = long.where(F.col("value").isNotNull()).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n_equal"))
    placed = running_totals(equal, [*group, "value"], "n_equal")
    peers = written(placed.groupBy(*group).agg(F.min("before").alias("start"), F.sum("n_equal").alias("n_peers")))
    medians = exact_quantiles(long, group, "value", [0.5], ["peer_median"]).drop("n")
    same = lambda right, *keys: [F.col(f"l.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]
    joined = long.alias("l").join(peers.alias("p"), same("p", *group), "left").join(medians.alias("m"), same("m", *group), "left").join(
        placed.alias("e"), [*same("e", *group), F.col("l.value") == F.col("e.value")], "left")
    below = F.col("e.before") - F.col("p.start") + F.col("e.n_equal") / 2
    return joined.select("l.activity_id", "l.measure", "l.value", F.coalesce("p.n_peers", F.lit(0)).alias("n_peers"), "m.peer_median",
                         (100.0 * below / F.col("p.n_peers")).alias("percentile"))


# Reference SQL (DuckDB).
EXPLORE_COMMITMENTS_SQL = """
WITH r AS (SELECT *, CASE WHEN NOT isnan(value_usd) THEN value_usd END AS v FROM commitments WHERE upper(currency) = 'USD')
SELECT country, modality, count(*) AS n_rows, count(DISTINCT activity_id) AS n_activities, count(v) AS n_values,
       coalesce(sum(v), 0.0) AS sum_usd, avg(v) AS mean_usd, quantile_cont(v, 0.5) AS median_usd,
       min(v) AS min_usd, max(v) AS max_usd, var_samp(v) AS var_usd, stddev_samp(v) AS sd_usd
FROM r GROUP BY country, modality
"""

EXPLORE_DISBURSEMENTS_SQL = """
SELECT channel, CAST(year(paid_at) AS INT) AS year, count(*) AS n_rows, count(DISTINCT disbursement_id) AS n_payments,
       count(DISTINCT activity_id) AS n_activities, coalesce(sum(value_usd), 0.0) AS total_usd, avg(value_usd) AS mean_usd
FROM disbursements GROUP BY ALL
"""

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT value_usd AS x FROM commitments WHERE value_usd IS NOT NULL AND NOT isnan(value_usd)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM v),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INT) + 1, 10) END AS bin, count(*) AS n
      FROM v, b GROUP BY 1),
g AS (SELECT CAST(unnest(range(1, 11)) AS INT) AS bin FROM b WHERE lo IS NOT NULL)
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS n
FROM g CROSS JOIN b LEFT JOIN c USING (bin)
"""

PAGE_ROWS_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY activity_id) AS row_number, * FROM activities)
WHERE row_number BETWEEN 21 AND 70
"""

DISTINCT_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value) AS INT) AS position, value
FROM (SELECT DISTINCT sector AS value FROM commitments WHERE sector IS NOT NULL)
"""

APPROX_DISTINCT_ACTIVITIES_BY_COUNTRY_SQL = """
SELECT country, CAST(year(d) AS INT) AS year, count(*) AS n_rows, count(DISTINCT activity_id) AS approx_activities
FROM (SELECT CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?')
             THEN CAST(try_strptime(substr(txn_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d, * FROM commitments)
WHERE d IS NOT NULL AND country IS NOT NULL GROUP BY ALL
"""

VALUE_BOX_BY_SECTOR_SQL = _box_sql(
    "SELECT sector, value_usd AS x FROM commitments WHERE sector IS NOT NULL AND value_usd IS NOT NULL AND NOT isnan(value_usd)",
    "sector",
)

COMPARE_PROJECTS_WITH_PEERS_SQL = """
WITH a AS (SELECT activity_id, modality, unnest(['planned_years', 'actual_years', 'delay_years', 'value_usd']) AS measure,
             unnest([planned_years, actual_years, delay_years, value_usd]) AS v FROM activities),
l AS (SELECT activity_id, modality, measure, CASE WHEN NOT isnan(v) THEN v END AS value FROM a),
m AS (SELECT modality, measure, count(value) AS n_peers, quantile_cont(value, 0.5) AS peer_median FROM l GROUP BY 1, 2),
r AS (SELECT *, rank() OVER w - 1 AS below, count(*) OVER (PARTITION BY modality, measure, value) AS equal
      FROM l WHERE value IS NOT NULL WINDOW w AS (PARTITION BY modality, measure ORDER BY value))
SELECT l.activity_id, l.measure, l.value, n_peers, peer_median, 100 * (below + equal / 2) / n_peers AS percentile
FROM l JOIN m ON l.modality IS NOT DISTINCT FROM m.modality AND l.measure = m.measure LEFT JOIN r ON r.activity_id = l.activity_id AND r.measure = l.measure
"""
