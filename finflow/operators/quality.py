"""Row-level checks, quarantines and duplicate handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space at either end, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
#: Words of 64 bits that tell which rows may occur twice: 16 MB of values at most, however large the table is.
_FILTER_WORDS = 1 << 20


def trim_space(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def copies(df: DataFrame, out: str = "n_copies") -> DataFrame:
    """Collapse rows equal in every column (NULL equals NULL, NaN equals NaN), counting the copies.

    Only rows that may occur twice are shuffled.  Hashes found more than once each set a
    bit in a filter of at most ``_FILTER_WORDS`` words; a row whose bit isn't set occurs
    once and stays where it is.  ``df`` is read for each of these steps, so it must give the same rows every time.
    """
    # Grouping makes -0.0 to 0.0, so rows that aren't grouped need the same; maps can be grouped but not hashed.
    rows = df.select(*[(F.col(c) + F.lit(0).cast(kind)).alias(c) if kind in ("float", "double") else F.col(c) for c, kind in df.dtypes])
    rows = rows.withColumn("_hash", F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind]))
    word, bit = F.shiftrightunsigned("_hash", 6).bitwiseAND(_FILTER_WORDS - 1), F.col("_hash").bitwiseAND(63).cast("int")
    repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    words = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    rows = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    twice = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    once = rows.where(~twice).select(*df.columns, F.lit(1).cast("long").alias(out))
    return once.unionAll(rows.where(twice).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out)))


def keep_once(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; for feeds whose re-deliveries are identical copies."""
    return df.dropDuplicates([key])


def left_join_spread(rows: DataFrame, found: DataFrame, key: str, vary, parts: int = 16) -> DataFrame:
    """Left join on ``key`` where one key may hold a large share of ``rows``.

    Each key of ``found`` is sent to ``parts`` places, and the rows of one key are dealt
    out among them by a hash of the columns ``vary``.
    """
    spread = found.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*vary), F.lit(parts)).cast("int"))
    return dealt.join(spread, [key, "_part"], "left").drop("_part")
