"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept and returns the documents that
remain; the last returns where every piece of text lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finflow.llm import packing, quality, simhash, substrings, toxicity
from finflow.llm.tables import read, stored

STAGES = [
    ("quality rules", quality.keep_good),
    ("toxicity", toxicity.drop_toxic),
    ("near duplicates", simhash.keep_first_copies),
    ("repeated passages", substrings.cut_repeats),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``data_dir``.

    Each stage's result is written to the shared checkpoint folder and read back,
    so that a lost executor costs no more than the stage it was working on.
    """
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
