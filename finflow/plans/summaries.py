"""Stored summaries of the commitments that answer later questions by themselves."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.functions.numeric import nan_to_null
from finflow.operators.selection import where_all
from finflow.plans.common import SQL_TXN_ON, dated_commitments, publish, table

CUBE_DIMENSIONS = ("year", "country", "modality", "sector")
#: Sort orders whose beginnings are, between them, all combinations of fewer than four dimensions.
_CUBE_ORDERS = (
    ("year", "modality", "country", "sector"),
    ("country", "sector", "year", "modality"),
    ("year", "country", "modality", "sector"),
    ("country", "modality", "sector", "year"),
    ("modality", "sector", "year", "country"),
    ("sector", "year", "country", "modality"),
)


def _grouped_by(dimensions) -> str:
    return ",".join(d for d in CUBE_DIMENSIONS if d in dimensions)


def _mark_projects(projects: DataFrame) -> DataFrame:
    """Mark one row of each project in every group of the cube, so that counting the marks counts projects.

    ``projects`` has one row per project and labels.  There is a column of marks for
    each combination of dimensions; rows without a project are never marked.
    """
    # The last order that begins with a combination marks it, so that the earlier sorts carry few marks.
    marked_by = {_grouped_by(order[:n]): (order, n) for order in _CUBE_ORDERS for n in range(len(order))}
    for order in _CUBE_ORDERS:
        before = F.lag(F.struct("activity_id", *order[:-1])).over(Window.partitionBy("activity_id").orderBy(*order))
        marks = {}
        for name, (by, n) in marked_by.items():
            if by == order:
                same = [F.col("_before")[c].eqNullSafe(F.col(c)) for c in ("activity_id", *order[:n])]
                marks[f"first by {name}"] = F.col("activity_id").isNotNull() & ~reduce(and_, same)
        projects = projects.withColumn("_before", before).withColumns(marks).drop("_before")
    return projects.withColumn(f"first by {_grouped_by(CUBE_DIMENSIONS)}", F.col("activity_id").isNotNull())


def commitment_cube(commitments: DataFrame) -> DataFrame:
    """Rows, projects and amounts for every combination of year, country, modality and sector, and all subtotals.

    ``grouped_by`` names the dimensions that a row is about, which tells a missing
    label from a dimension that is summed over.  Commitments are first added up by
    project, so that a project with very many of them weighs little in what follows.
    Then each project is marked once in every group, which leaves only sums: the
    subtotals come from one row per combination of labels, not from the projects.
    """
    rows = dated_commitments(commitments, need_value=False).withColumn("year", F.year("txn_on"))
    projects = rows.groupBy(*CUBE_DIMENSIONS, "activity_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(nan_to_null("value_usd")).alias("value_usd"))
    marked = _mark_projects(projects)
    marks = [c for c in marked.columns if c not in projects.columns]
    labels = marked.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("value_usd").alias("value_usd"), *[F.count_if(F.col(m)).alias(m) for m in marks])
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    return labels.cube(*CUBE_DIMENSIONS).agg(
        named.alias("grouped_by"), F.sum("n_rows").alias("n_rows"),
        F.coalesce(*[F.when(F.concat(F.lit("first by "), named) == m, F.sum(m)) for m in marks]).alias("n_activities"),
        F.coalesce(F.sum("value_usd"), F.lit(0.0)).alias("value_usd"),
    ).select("grouped_by", *CUBE_DIMENSIONS, "n_rows", "n_activities", "value_usd")


def publish_commitment_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cube of committed amounts, so that any pivot view reads one table."""
    return publish(commitment_cube(table(spark, data_dir, "commitments")), data_dir, out_dir, "commitment_cube")


def commitment_summaries(commitments: DataFrame, k: int = 1000) -> DataFrame:
    """One row per country, modality and month: count, sum, range and a mergeable sketch of the amounts.

    Ranks from a sketch of size ``k``, merged or not, are off by about 2 / ``k`` of the rows.
    """
    value = F.col("value_usd")
    return dated_commitments(commitments).groupBy("country", "modality", F.last_day("txn_on").alias("period_end")).agg(
        F.count(value).alias("n"), F.sum(value).alias("value_usd"), F.min(value).alias("min_usd"), F.max(value).alias("max_usd"),
        F.kll_sketch_agg_double(value, F.lit(k)).alias("amounts"))


def typical_amounts(summaries: DataFrame, by, filters: list[Column] = ()) -> DataFrame:
    """Count, sum, range and approximate quartiles of the selected amounts, from :func:`commitment_summaries` alone.

    ``by`` and ``filters`` may use country, modality and ``period_end``.
    """
    merged = where_all(summaries, list(filters)).groupBy(*by).agg(
        F.sum("n").alias("n"), F.sum("value_usd").alias("value_usd"), F.min("min_usd").alias("min_usd"), F.max("max_usd").alias("max_usd"),
        F.kll_merge_agg_double("amounts").alias("amounts"))
    quartiles = [F.kll_sketch_get_quantile_double("amounts", F.lit(p)).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return merged.select(*[c for c in merged.columns if c != "amounts"], *quartiles)


def explore_from_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summaries of all commitments and answer from them: typical amounts per year and modality."""
    summaries = publish(commitment_summaries(table(spark, data_dir, "commitments")), data_dir, out_dir, "commitment_summaries")
    return typical_amounts(summaries, [F.year("period_end").alias("year"), "modality"])


# Reference SQL (DuckDB).
PUBLISH_COMMITMENT_CUBE_SQL = f"""
WITH r AS (SELECT year(d) AS year, country, modality, sector, activity_id, value_usd FROM (SELECT *, {SQL_TXN_ON} AS d FROM commitments) WHERE d IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(modality) = 0 THEN 'modality' END, CASE WHEN grouping(sector) = 0 THEN 'sector' END) AS grouped_by,
       CAST(year AS INT) AS year, country, modality, sector, count(*) AS n_rows, count(DISTINCT activity_id) AS n_activities,
       coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0) AS value_usd
FROM r GROUP BY CUBE (year, country, modality, sector) HAVING count(*) > 0
"""
