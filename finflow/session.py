"""Session helpers: where shared intermediate and output tables live."""

from __future__ import annotations

import posixpath
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir`` or the one set on the
    SparkContext) is the storage every executor can reach, so written tables and
    streaming checkpoints go there rather than to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared checkpoint directory: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write tables"
        )
    base = base.rstrip("/")
    # The configured directory is preferred over the SparkContext's own, which
    # carries a random per-application sub-folder: written tables must be found
    # again by the next run so that it can replace them.
    return posixpath.join(base, "finflow", *parts)


def published_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The folder for tables made from ``data_dir``, apart from those of other data.

    ``spark.finflow.output.dir`` names the shared folder that holds published tables;
    without it they go to the warehouse.
    """
    base = spark.conf.get("spark.finflow.output.dir", None) or posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "finflow")
    source = data_dir.rstrip("/")
    return posixpath.join(base, f"{posixpath.basename(source)}-{sha256(source.encode()).hexdigest()[:12]}", *parts)


def written(df: DataFrame) -> DataFrame:
    """Write a small intermediate table to the shared folder and read it back.

    Its true size is then known before a join with it is planned, and a lost
    executor doesn't take it along.
    """
    path = shared_dir(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
