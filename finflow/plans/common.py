"""Table access and row rules shared by the jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.functions.dates import iso_date
from finflow.functions.numeric import present
from finflow.session import published_dir
from finflow.sources.tables import read_table, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name)


def publish(df: DataFrame, data_dir: str, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` in place of the table's earlier version and return what was written."""
    spark = df.sparkSession
    target = posixpath.join(out_dir, name) if out_dir else published_dir(spark, data_dir, "tables", name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def with_txn_on(commitments: DataFrame) -> DataFrame:
    """Adds ``txn_on``: the transaction date when its text is a readable ISO date, else NULL."""
    return commitments.withColumn("txn_on", iso_date("txn_date"))


def dated_commitments(commitments: DataFrame, need_value: bool = True) -> DataFrame:
    """Commitments with a readable date (and, by default, an amount that is neither NULL nor NaN)."""
    df = with_txn_on(commitments).where(F.col("txn_on").isNotNull())
    return df.where(present("value_usd")) if need_value else df


# DuckDB statement fragments used by the reference SQL of the jobs: the same
# date rule, written for DuckDB.
SQL_TXN_ON = (
    "CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?') "
    "THEN CAST(try_strptime(substr(txn_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)
SQL_PRESENT = "(value_usd IS NOT NULL AND NOT isnan(value_usd))"
