"""Each job against its reference SQL, run by DuckDB over the same Parquet files."""

import pytest

from compare import assert_same
from finflow.plans import dashboard, flows, geography, portfolio, quality, summaries


@pytest.mark.parametrize(
    "module,name",
    [
        (flows, "publish_flow_marts"),
        (quality, "validate_commitments"),
        (quality, "validate_activities"),
        (quality, "dedupe_disbursements"),
        (portfolio, "conform_commitments"),
        (portfolio, "conform_activities"),
        (summaries, "publish_commitment_cube"),
        (geography, "publish_map_pyramid"),
        (portfolio, "publish_project_balances"),
        (portfolio, "publish_country_fact_sheets"),
    ],
)
def test_writing_jobs_match_reference_sql(spark, sf001, out_dir, module, name):
    fn = getattr(module, name)
    df = fn(spark, sf001, out_dir) if name != "publish_flow_marts" else fn(spark, sf001, out_dir + "/marts")
    assert_same(df, sf001, getattr(module, name.upper() + "_SQL"))


def test_dashboard_refresh_counts(spark, sf001, out_dir):
    df = dashboard.refresh_dashboard_tables(spark, sf001, out_dir)
    assert_same(df, sf001, dashboard.REFRESH_DASHBOARD_TABLES_SQL)
