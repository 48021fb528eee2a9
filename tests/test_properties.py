"""Checks for jobs whose exact output is open: fixed points, error bounds, acceptance levels."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duckdb_frame
from finflow.plans import delay_models, explore, geography


def test_kmeans_reaches_a_fixed_point(spark, sf001):
    out = geography.kmeans_project_locations(spark, sf001).toPandas()
    pts = duckdb_frame(sf001, "SELECT activity_id, lat, lon FROM activities").merge(out, on="activity_id")
    assert len(out) == len(pts) and out.cluster.nunique() == 8
    centres = out.groupby("cluster")[["centre_lat", "centre_lon"]].first()
    means = pts.groupby("cluster")[["lat", "lon"]].mean()
    assert np.allclose(centres.values, means.values, atol=1e-6)
    c = centres.values
    d = ((pts[["lat", "lon"]].values[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), pts.cluster.map({k: i for i, k in enumerate(centres.index)}).values]
    assert (own <= d.min(axis=1) + 1e-9).all()


def _rank_ok(values, q, p):
    v = np.sort(values)
    n = len(v)
    idx = np.nonzero(v == q)[0] + 1
    return len(idx) > 0 and np.min(np.abs(idx - p * n)) <= 0.01 * n + 1


def test_approx_quantiles_are_values_with_bounded_rank(spark, sf001):
    out = explore.approx_value_quantiles_by_country(spark, sf001).toPandas()
    raw = duckdb_frame(sf001, "SELECT country, value_usd FROM commitments WHERE country IS NOT NULL AND NOT isnan(value_usd)")
    for r in out.itertuples():
        vals = raw[raw.country == r.country].value_usd.values
        assert r.n == len(vals)
        for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, q, p)


def test_approx_box_stats_follow_their_quartiles(spark, sf001):
    out = explore.approx_box_stats_by_modality(spark, sf001).toPandas()
    raw = duckdb_frame(sf001, "SELECT modality, planned_years AS x FROM activities WHERE modality IS NOT NULL AND NOT isnan(planned_years)")
    for r in out.itertuples():
        v = raw[raw.modality == r.modality].x.values
        assert r.n == len(v)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(v, q, p)
        lf, hf = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.lower_whisker == v[v >= lf].min() and r.upper_whisker == v[v <= hf].max()
        assert r.outliers == ((v < lf) | (v > hf)).sum()


def test_approx_profile_within_five_percent(spark, sf001):
    out = explore.approx_profile_columns(spark, sf001).toPandas().set_index("column_name")
    raw = duckdb_frame(sf001, "SELECT * FROM commitments")
    assert list(out.index) == list(raw.columns)
    for col in raw.columns:
        s = raw[col]
        missing = s.isna()
        exact = s[~missing].nunique()
        assert out.loc[col, "n_missing"] == missing.sum() and out.loc[col, "n_rows"] == len(raw)
        est = out.loc[col, "approx_distinct"]
        assert est == exact if exact <= 50 else abs(est - exact) <= 0.05 * exact


def test_profile_counts_match_the_data(spark, sf001):
    out = explore.profile_columns(spark, sf001).toPandas()
    raw = duckdb_frame(sf001, "SELECT * FROM activities")
    act = out[out.table_name == "activities"].set_index("column_name")
    assert list(act.index) == list(raw.columns) and list(act.position) == list(range(1, len(raw.columns) + 1))
    for col in raw.columns:
        assert act.loc[col, "n_missing"] == raw[col].isna().sum()
        assert act.loc[col, "n_distinct"] == raw[col].dropna().nunique()
    assert act.loc["opened_at", "data_type"] == "timestamp_ntz" and act.loc["activity_id", "data_type"] == "bigint"


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_delay_model_beats_the_mean(spark, sf01, out_dir):
    scored = delay_models.train_delay_model(spark, sf01, model_dir=out_dir)
    m = spark.read.json(out_dir + "/metrics").first()
    assert scored.count() == m.n_test >= 500
    assert m.test_mae <= 0.95 * m.baseline_mae
    assert scored.where(~F.isnan("predicted_delay_years")).count() == m.n_test


def test_delay_risk_ranks_late_projects(spark, sf01):
    scored = delay_models.delay_risk_classifier(spark, sf01)
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert delay_models.area_under_roc(scored) >= 0.6
