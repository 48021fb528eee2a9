"""Verdicts on URLs from host and path rules and from a list of known URLs."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as (host and path, verdict): they hold for the host, its subdomains and all paths below.
DOMAIN_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
_MOST_BLOCKS = 1 << 21
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """Host and path without a trailing slash; scheme, query and fragment don't tell pages apart."""
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""))


def _place(key: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a key in the filter, and its four bits there."""
    digest = F.xxhash64(key)
    bits = [F.shiftrightunsigned(digest, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52, 58)]
    mask = F.lit(0).cast("long")
    for bit in bits:
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return digest.bitwiseAND(blocks - 1), mask


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], listed: DataFrame, blocks: int | None = None,
) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest rule that fits decides (the first by alphabet of equals); a rule
    is a host and a path that ends in a slash.  Other URLs are blocked if
    ``listed`` (a column ``url``) has their canonical form, else allowed.

    Rules and listed URLs are the keys of one blocked Bloom filter: ``blocks`` (a
    power of two) words of 64 bits.  Without a number, there is a word for every four
    keys, by which about one in fifty other URLs passes, but at most 16 MB of them, so
    that the filter fits every task; a list of over eight million lets more pass.  Each URL
    looks up its canonical form, and its host's endings with its path's
    beginnings.  Only what the filter lets pass is joined with the keys, which
    removes its false positives.  URLs are judged once however often they occur.
    Null URLs and ones without ``://`` have an empty host and path and are
    allowed; null entries of the list are ignored.
    """
    if blocks is not None and blocks & (blocks - 1):
        raise ValueError("blocks must be a power of two")
    spark = pages.sparkSession
    known = spark.createDataFrame(list(rules), "rule string, says string").select(F.concat(F.lit("rule "), "rule").alias("key"), "rule", "says")
    keys = known.unionByName(listed.where("url is not null").select(F.concat(F.lit("url "), canonical(F.col("url"))).alias("key")).distinct(), allowMissingColumns=True)
    if blocks is None:
        blocks = min(_MOST_BLOCKS, 1 << max(10, (keys.count() // 4).bit_length()))
    block, mask = _place(F.col("key"), blocks)
    words = keys.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("word"))
    dense = spark.range(blocks).withColumnRenamed("id", "block").join(words, "block", "left")
    pairs = F.sort_array(F.collect_list(F.struct("block", F.coalesce("word", F.lit(0)).alias("word"))))
    bloom = dense.agg(F.transform(pairs, lambda x: x["word"]).alias("words")).scalar()

    labels = max((rule.partition("/")[0].count(".") + 1 for rule, _ in rules), default=0)
    depth = max((rule.count("/") for rule, _ in rules), default=0)
    urls = pages.where("url is not null").select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ends = [F.substring_index("host", ".", -n) for n in range(1, labels + 1)]
    # The path up to its n-th slash, if it has so many.
    starts = [F.when(F.size(F.split("path", "/")) > n, F.concat(F.substring_index("path", "/", n), F.lit("/"))) for n in range(1, depth + 1)]
    probes = F.array_distinct(F.array(
        F.concat(F.lit("url "), canonical(F.col("url"))),
        *(F.when(F.col("path").startswith("/"), F.concat(F.lit("rule "), end, start)) for end in ends for start in starts)))
    block, mask = _place(F.col("key"), blocks)
    passed = (urls.select("url", F.explode(F.array_compact(probes)).alias("key"))
              .where(F.get(bloom, block).bitwiseAND(mask) == mask))
    best = F.max_by(F.struct("rule", "says"), F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), F.translate("rule", ascii_lowercase, ascii_lowercase[::-1]))))
    judged = passed.join(keys, "key").groupBy("url").agg(best.alias("best"), F.bool_or(F.col("rule").isNull()).alias("listed"))
    listed_too = F.coalesce("listed", F.lit(False))
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("best.rule").alias("rule"),
        F.coalesce("best.says", F.when(listed_too, "block").otherwise("allow")).alias("verdict"), listed_too.alias("listed"))
