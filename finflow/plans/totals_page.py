"""Totals page helpers: filter options, slider bounds, publication lag, and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.functions.numeric import nan_to_null, present, safe_ratio
from finflow.operators.selection import facet_options, value_bounds, where_all
from finflow.plans.common import SQL_PRESENT, SQL_TXN_ON, dated_commitments, table, with_txn_on
from finflow.sources.tables import PORTFOLIO_TABLES, load_portfolio_tables, portfolio_summary


def load_portfolio(spark: SparkSession, data_dir: str, names=PORTFOLIO_TABLES) -> DataFrame:
    """Load, validate and register the portfolio tables; one row per table with its size."""
    return portfolio_summary(load_portfolio_tables(spark, data_dir, names)).orderBy("table_name")


def facet_options_commitments(spark: SparkSession, data_dir: str, region: str | None = "Andean Group") -> DataFrame:
    """Values offered by the totals page's filters: regions, then countries and modalities of the region."""
    c = table(spark, data_dir, "commitments")
    in_region = None if region is None else (F.col("region") == F.lit(region))
    return facet_options(c, {"region": None, "country": in_region, "modality": in_region})


def filter_bounds(commitments: DataFrame, region=None, modality=None, countries=None) -> DataFrame:
    """Amount and year slider bounds over the commitments matching the earlier selections."""
    preds = []
    if region is not None:
        preds.append(F.col("region") == F.lit(region))
    if modality is not None:
        preds.append(F.col("modality") == F.lit(modality))
    if countries is not None:
        preds.append(F.col("country").isin(list(countries)) if countries else F.lit(False))
    rows = where_all(with_txn_on(commitments), preds)
    year = F.when(present("value_usd"), F.year("txn_on"))
    rows = rows.select(F.col("value_usd").alias("amount"), year.cast("int").alias("year"))
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), *value_bounds(rows, ["amount", "year"]))


def commitment_filter_bounds(
    spark: SparkSession,
    data_dir: str,
    region="Andean Group",
    modality="Investment Loan",
    countries=("Peru", "Ecuador"),
) -> DataFrame:
    """Bounds offered by the amount and year sliders given region, modality and countries."""
    return filter_bounds(table(spark, data_dir, "commitments"), region, modality, countries)


def late_commitments(spark: SparkSession, data_dir: str, max_days: int = 365) -> DataFrame:
    """Per transaction year: commitments published more than ``max_days`` after their date."""
    rows = dated_commitments(table(spark, data_dir, "commitments"), need_value=False)
    late = F.col("published_at") > F.col("txn_on").cast("timestamp_ntz") + F.make_dt_interval(F.lit(max_days))
    agg = rows.groupBy(F.year("txn_on").alias("y")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.sum(F.when(late, nan_to_null(F.col("value_usd")))), F.lit(0.0)).alias("late_value_usd"),
    )
    return agg.select(
        F.col("y").cast("string").alias("period"),
        "n_rows",
        "n_late",
        safe_ratio(F.col("n_late"), F.col("n_rows")).alias("late_share"),
        "late_value_usd",
    ).orderBy("period")


# Reference SQL (DuckDB).
FACET_OPTIONS_COMMITMENTS_SQL = """
SELECT DISTINCT 'region' AS facet, region AS value FROM commitments WHERE region IS NOT NULL
UNION SELECT DISTINCT 'country', country FROM commitments WHERE region = 'Andean Group' AND country IS NOT NULL
UNION SELECT DISTINCT 'modality', modality FROM commitments WHERE region = 'Andean Group' AND modality IS NOT NULL
"""

COMMITMENT_FILTER_BOUNDS_SQL = f"""
WITH s AS (SELECT {SQL_TXN_ON} AS d, value_usd FROM commitments
           WHERE region = 'Andean Group' AND modality = 'Investment Loan' AND country IN ('Peru', 'Ecuador'))
SELECT count(*) AS n_rows,
       min(CASE WHEN NOT isnan(value_usd) THEN value_usd END) AS amount_min,
       max(CASE WHEN NOT isnan(value_usd) THEN value_usd END) AS amount_max,
       CAST(min(CASE WHEN {SQL_PRESENT} THEN year(d) END) AS INT) AS year_min,
       CAST(max(CASE WHEN {SQL_PRESENT} THEN year(d) END) AS INT) AS year_max
FROM s
"""

LATE_COMMITMENTS_SQL = f"""
WITH r AS (SELECT * FROM (SELECT {SQL_TXN_ON} AS d, * FROM commitments) WHERE d IS NOT NULL),
f AS (SELECT year(d) AS y, published_at > CAST(d AS TIMESTAMP) + INTERVAL 365 DAY AS late, value_usd FROM r)
SELECT CAST(y AS VARCHAR) AS period, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       coalesce(sum(CASE WHEN late AND NOT isnan(value_usd) THEN value_usd END), 0.0) AS late_value_usd
FROM f GROUP BY y
"""

LOAD_PORTFOLIO_SQL = """
SELECT 'activities' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE activities)) AS INT) AS n_columns FROM activities
UNION ALL SELECT 'commitments', count(*), CAST((SELECT count(*) FROM (DESCRIBE commitments)) AS INT) FROM commitments
UNION ALL SELECT 'disbursements', count(*), CAST((SELECT count(*) FROM (DESCRIBE disbursements)) AS INT) FROM disbursements
"""
