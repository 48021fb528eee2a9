"""Recompute and publish every dashboard page's table."""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from finflow.plans import execution, flows, geography, growth, sectors
from finflow.session import published_dir
from finflow.sources.tables import load_portfolio_tables

log = logging.getLogger(__name__)

# The page tables the dashboard reads, by name, with the jobs that build them.
PAGES = {
    "planned_vs_actual": execution.planned_vs_actual,
    "flows_by_year": flows.flows_by_year,
    "sector_mix_by_year": sectors.sector_mix_by_year,
    "growth_by_scope": growth.growth_by_scope,
    "monthly_opened_value": execution.monthly_opened_value,
    "project_map_points": geography.project_map_points,
    "map_centre": geography.map_centre,
    "activity_correlations": geography.activity_correlations,
    "duration_by_modality": execution.duration_by_modality,
}


def _publish(spark: SparkSession, data_dir: str, target: str, name: str, job):
    path = posixpath.join(target, name)
    try:
        job(spark, data_dir).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()
    except Exception:  # a broken page must not stop the others
        log.exception("page %s failed", name)
        return None


def refresh_dashboard_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pages=None, parallel: int = 4
) -> DataFrame:
    """Validate the inputs, then write each page table under its name.

    Pages are independent Spark jobs, submitted from ``parallel`` threads so
    that small pages share the cluster instead of queueing.  A page that fails
    is logged and left out; the others are still written.  Returns one row per
    written table with its row count, read back from the written files.
    """
    load_portfolio_tables(spark, data_dir)
    target = out_dir or published_dir(spark, data_dir, "dashboard")
    todo = list((pages or PAGES).items())
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(lambda item: _publish(spark, data_dir, target, *item), todo))
    written = [r for r in results if r is not None]
    return spark.createDataFrame(written, "table_name string, n_rows bigint")


# Reference SQL (DuckDB): the row count of each page, from the pages' own reference SQL.
REFRESH_DASHBOARD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})"
    for name, sql in {
        "planned_vs_actual": execution.PLANNED_VS_ACTUAL_SQL,
        "flows_by_year": flows.FLOWS_BY_YEAR_SQL,
        "sector_mix_by_year": sectors.SECTOR_MIX_BY_YEAR_SQL,
        "growth_by_scope": growth.GROWTH_BY_SCOPE_SQL,
        "monthly_opened_value": execution.MONTHLY_OPENED_VALUE_SQL,
        "project_map_points": geography.PROJECT_MAP_POINTS_SQL,
        "map_centre": geography.MAP_CENTRE_SQL,
        "activity_correlations": geography.ACTIVITY_CORRELATIONS_SQL,
        "duration_by_modality": execution.DURATION_BY_MODALITY_SQL,
    }.items()
)
