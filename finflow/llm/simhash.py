"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.components import connected_components
from finflow.llm.tables import checkpointed, read, slices, stored, words_of

_ONE = np.left_shift(np.uint32(1), np.arange(32, dtype=np.uint32))
#: All ways to flip nothing or one bit, and exactly two bits, of a 32-bit half.
_FLIPS_1 = np.concatenate([[np.uint32(0)], _ONE])
_FLIPS_2 = np.array([x | y for i, x in enumerate(_ONE) for y in _ONE[:i]], dtype=np.uint32)
#: Variants held at once while one crowded half is matched.
_VARIANTS_AT_ONCE = 8_000_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words."""
    words = words_of(text)
    if not words:
        return 0
    line = b" ".join(words).lower()
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends.tolist()]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], 42) for a, b in zip(starts, starts[size:])], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every row: the fingerprint as a signed 64-bit number."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bits = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))})

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, bits long")


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as join what the given edges join: one from each node to its component's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if np.array_equal(new, label):
            return nodes[label], nodes
        label = new


def _crowded(rest: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within one half value that many fingerprints share, without comparing all pairs.

    Two fingerprints at most three bits apart have a meeting point: one bit from
    a fingerprint with this very half, and as far from the other as the rest
    allows.  All who meet at a point hang on one such fingerprint there.
    """
    mine, near = np.flatnonzero(centre), np.arange(len(rest))
    parts = -(-(len(near) * 33 + len(mine) * 496) // _VARIANTS_AT_ONCE)
    links = []
    for part in range(parts):
        points, members, first = [], [], []
        for rows, flips in ((near, _FLIPS_1), (mine, _FLIPS_2)):
            for flip in flips:
                at = rest[rows] ^ flip
                keep = at % parts == part
                points.append(at[keep])
                members.append(rows[keep])
                first.append(centre[rows[keep]] if flips is _FLIPS_1 else np.zeros(keep.sum(), dtype=bool))
        point, member, lead = map(np.concatenate, (points, members, first))
        order = np.lexsort((~lead, point))
        point, member, lead = point[order], member[order], lead[order]
        head = np.flatnonzero(np.r_[True, point[1:] != point[:-1]])
        head = np.repeat(head, np.diff(np.r_[head, len(point)]))
        keep = lead[head] & (member != member[head])
        links.append(np.unique(np.stack([member[head][keep], member[keep]]), axis=1))
    return tuple(np.concatenate(links, axis=1))


def _links(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that share a half; rows come sorted by half, own halves first."""
    held = None

    def found(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        half, bits, node, own = rows["half"], rows["bits"].view(np.uint64), rows["node"], rows["own"]
        start = np.flatnonzero(np.r_[True, half[1:] != half[:-1]])
        stop = np.r_[start[1:], len(half)]
        owners = np.add.reduceat(own.astype(np.int64), start)
        size = stop - start
        crowded = (most_bits == 3) & (owners * size > size * 33 + owners * 496 + 4096)
        a, b = [], []
        for k in np.flatnonzero(crowded):
            at = slice(start[k], stop[k])
            lower = half[start[k]] >= 0  # which half these rows share
            rest = (bits[at] >> np.uint64(32) if lower else bits[at] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            x, y = _crowded(rest, own[at])
            a.append(node[at][x])
            b.append(node[at][y])
        end = np.repeat(stop, size)
        todo = np.flatnonzero(own & ~np.repeat(crowded, size))
        count = end[todo] - todo - 1
        for part in np.split(np.arange(len(todo)), np.flatnonzero(np.diff(np.cumsum(count) // 4_000_000)) + 1):
            n = count[part]
            x = np.repeat(todo[part], n)
            y = x + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            close = np.bitwise_count(bits[x] ^ bits[y]) <= most_bits
            a.append(node[x[close]])
            b.append(node[y[close]])
        a, b = _forest(np.concatenate(a), np.concatenate(b))
        return pa.record_batch({"a": a[a != b], "b": b[a != b]})

    for batch in batches:
        rows = {k: batch[k].to_numpy(zero_copy_only=False) for k in ("half", "bits", "node", "own")}
        held = rows if held is None else {k: np.concatenate([held[k], rows[k]]) for k in rows}
        last = np.searchsorted(held["half"], held["half"][-1]) if len(held["half"]) else 0
        if last >= 500_000:
            yield found({k: v[:last] for k, v in held.items()})
            held = {k: v[last:] for k, v in held.items()}
    if held is not None and len(held["half"]):
        yield found(held)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints at most ``most_bits`` (up to 3) bits apart are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach.  Equal
    fingerprints count as one node from the start.  With three bits to spare over
    two 32-bit halves, one half differs in one bit at most.  That bit is set in one
    of the two, so every fingerprint sends each of its halves, and all variants of
    it with one set bit cleared, to where equal halves meet; there the rest is
    verified.  What leaves such a place is a spanning forest, never all pairs.

    Null and empty texts have fingerprint zero.  Rows that repeat a ``doc_id``
    are each kept; rows without one join a component but never name it (null if
    nobody does).  Other columns are ignored.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("most_bits must be between 0 and 3")
    rows = checkpointed(fingerprints(docs, id_column, text, shingle_words))
    nodes = rows.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null")
    # Bits 0 to 63 are cleared in their half; -1 and 64 stand for the lower and upper half as they are.
    bit = F.col("bit")
    own = bit.isin(-1, 64)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    left = F.when(own, F.col("bits")).otherwise(F.col("bits").bitwiseAND(F.bitwise_not(mask)))
    # The upper half's values are told from the lower's by being negative.
    half = F.when(bit < 32, F.shiftrightunsigned(F.shiftleft(left, 32), 32)).otherwise(-1 - F.shiftrightunsigned(left, 32))
    variants = nodes.select("bits", "node", F.explode(F.sequence(F.lit(-1), F.lit(64))).alias("bit")).where(
        own | (F.col("bits").bitwiseAND(mask) != 0))
    edges = (variants.repartition(half).select(half.alias("half"), "bits", "node", own.alias("own"))
             .sortWithinPartitions("half", F.desc("own")).mapInArrow(lambda batches: _links(batches, most_bits), "a long, b long"))
    named = connected_components(edges)
    classes = nodes.join(named, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last, and stay where their group has no other.
    Rows that repeat one are told apart by a key of their own, which is written
    with them so that it stays the same.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first, "_row", "left_semi").drop("_row")
