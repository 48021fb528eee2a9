"""Helpers that compare a Spark result with the same result computed by DuckDB, and count what it shuffled."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("activities", "commitments", "disbursements", "countries", "sectors")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if hasattr(v, "isoformat"):
        text = v.isoformat()[:26]
        return text[:-9] if text.endswith("T00:00:00") else text
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x) if not hasattr(x, "__len__") else False) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                # Rounding to six places can part equal values by one unit.
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1.5e-6), (a, b)
            else:
                assert x == y, (a, b)


def shuffled_rows(plan, metric: str = "shuffleRecordsWritten") -> int:
    """Rows (or what else ``metric`` counts) that all shuffles of an executed plan have written."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan(), metric)
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return shuffled_rows(plan.plan(), metric)
    own = plan.metrics().apply(metric).value() if plan.getClass().getSimpleName() == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i), metric) for i in range(plan.children().size()))
