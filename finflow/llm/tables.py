"""Reading and dealing out the corpus tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage with files in the shared checkpoint folder.

    ``spark.checkpoint.dir`` names that folder; a session without it must have
    called ``SparkContext.setCheckpointDir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir"))
    return df.checkpoint()


def block_count(df: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` of text the table makes."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // block_bytes))


def block_of(key: str, text: str, blocks: int) -> Column:
    """The block of a row: by its key, or by its text where the key is null."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col(text))), F.lit(blocks)).cast("int")


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most_bytes`` in each piece, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def words_of(text: str | None) -> list[bytes]:
    """The text's words as UTF-8: runs of anything but ASCII white space."""
    return text.encode().split() if text else []


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared checkpoint folder and read it back."""
    context = df.sparkSession.sparkContext
    base = df.sparkSession.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    path = f"{base.rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
