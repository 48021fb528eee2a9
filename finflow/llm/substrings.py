"""Removal of passages that repeat across or within documents."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import block_count, block_of, read, words_of

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``size`` values; shorter by ``size - 1``."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


class _Block:
    """The documents of one block in order, with hashes of their word windows and the windows' anchors."""

    def __init__(self, rows: pa.Table, window: int, seed: int):
        key = lambda i: (ids[i] is None, ids[i] or 0, texts[i] or "")
        ids, texts = rows["id"].to_pylist(), rows["text"].to_pylist()
        self.order = sorted(range(len(ids)), key=key)
        self.words = [words_of(texts[i]) for i in self.order]
        self.ids = np.array([np.iinfo(np.int64).max if ids[i] is None else ids[i] for i in self.order], dtype=np.int64)
        self.sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        numbers = _Numbers()
        codes = np.concatenate([np.empty(0, np.int32), *(
            np.fromiter(map(numbers.__getitem__, w), np.int32, len(w)) for w in self.words)])
        total = len(codes)
        if total < window:
            self.window = self.anchor = self.seeds = np.empty(0, np.uint64)
            self.valid = np.empty(0, bool)
            return
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in numbers], dtype=np.uint64)[codes]
        power = np.cumprod(np.r_[np.uint64(1), np.full(total - 1, _BASE)], dtype=np.uint64)
        sums = np.r_[np.uint64(0), np.cumsum(hashes * power, dtype=np.uint64)]
        back = np.cumprod(np.r_[np.uint64(1), np.full(total - 1, _UNBASE)], dtype=np.uint64)

        def runs(size: int) -> np.ndarray:
            value = (sums[size:] - sums[:-size]) * back[:total - size + 1]
            value ^= value >> np.uint64(32)
            value *= np.uint64(0xD6E8FEB86659FD93)
            return value ^ (value >> np.uint64(32))

        left = np.repeat(self.starts + self.sizes, self.sizes) - np.arange(total)  # words from here to the end
        self.window, self.valid = runs(window), left[:total - window + 1] >= window
        short = runs(seed)
        short[left[:len(short)] < seed] = _NONE
        reach = window - seed + 1
        self.anchor = _slide(short, reach, np.minimum)
        self.anchor[~self.valid] = 0
        around = np.r_[np.zeros(reach - 1, np.uint64), self.anchor, np.zeros(reach - 1, np.uint64)]
        self.seeds = short[(short == _slide(around, reach, np.maximum)) & (short != _NONE)]

    def place(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document and word of positions in the block."""
        doc = np.searchsorted(self.starts, at, side="right") - 1
        return self.ids[doc], at - self.starts[doc]


def _packed(block: int, blocks: int, keys: np.ndarray, *more: np.ndarray) -> dict[str, list]:
    """One row for each bucket of keys, with the keys and what belongs to them as bytes."""
    bucket = (keys % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    parts = [[x.tobytes() for x in np.split(values[order], at[1:])] if len(found) else [] for values in (keys, *more)]
    return {"bucket": found.tolist(), "block": [block] * len(found), **{f"c{i}": p for i, p in enumerate(parts)}}


def _joined(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), dtype=kind)


def _back(block: np.ndarray, keys: np.ndarray) -> pa.Table:
    """Keys for each block that is to know them."""
    order = np.argsort(block, kind="stable")
    found, at = np.unique(block[order], return_index=True)
    parts = np.split(keys[order], at[1:]) if len(found) else []
    return pa.table({"block": pa.array(found, pa.int32()), "keys": pa.array([p.tobytes() for p in parts], pa.binary())})


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", window_words: int = 20, seed_words: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """``(row, kept_text, n_words, n_removed)`` for every row, without passages that occur earlier.

    A word goes if it lies in a run of ``window_words`` words that also starts
    earlier: in a document with a smaller id, or further up in the same one.

    Seeds are the runs of ``seed_words`` words with the smallest hash of all in
    some window, so that equal windows always share one.  Documents are held in
    blocks; the blocks' distinct seeds meet by hash, and those that occur once
    anywhere end there.  A seed that recurs is extended to both sides over every
    window that it is the anchor of, and the extended passages meet again to learn
    which one comes first.  Overlapping repeats merge into maximal ones.  Only one
    entry per block and passage travels, so that a passage in a third of all
    documents is no larger than others; pairs of documents are never listed.

    ``row`` holds the other columns as they came.  Null and empty texts have no
    words and an empty ``kept_text``; kept words are joined by single spaces.  Rows
    without an id count as last, and rows that repeat one are ordered by text.
    """
    if not 0 < seed_words <= window_words:
        raise ValueError("seed_words must be between 1 and window_words")
    blocks = block_count(docs, text, block_bytes)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(
        block_of(id_column, text, blocks).alias("block"), F.col(id_column).cast("long").alias("id"),
        F.col(text).cast("string").alias("text"))
    by_block = rows.groupBy("block")

    def seeds(table: pa.Table) -> pa.Table:
        keys, count = np.unique(_Block(table, window_words, seed_words).seeds, return_counts=True)
        return pa.table(_packed(table["block"][0].as_py(), blocks, keys, count > 1), schema=seed_schema)

    def recurring(table: pa.Table) -> pa.Table:
        keys = _joined(table, "c0", np.uint64)
        block = np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["c0"].to_pylist()])
        _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = (count[where] > 1) | _joined(table, "c1", bool)
        return _back(block[again], keys[again])

    def passages(table: pa.Table, known: pa.Table) -> pa.Table:
        if not table.num_rows or not known.num_rows:
            return pa.table(_packed(0, 1, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)), schema=passage_schema)
        held = _Block(table, window_words, seed_words)
        at = np.flatnonzero(held.valid & np.isin(held.anchor, _joined(known, "keys", np.uint64)))
        keys, first = np.unique(held.window[at], return_index=True)
        return pa.table(_packed(table["block"][0].as_py(), blocks, keys, *held.place(at[first])), schema=passage_schema)

    def later(table: pa.Table) -> pa.Table:
        keys, doc, word = (_joined(table, c, t) for c, t in (("c0", np.uint64), ("c1", np.int64), ("c2", np.int64)))
        block = np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["c0"].to_pylist()])
        order = np.lexsort((block, word, doc, keys))
        again = np.r_[False, keys[order][1:] == keys[order][:-1]]
        return _back(block[order][again], keys[order][again])

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        held = _Block(table, window_words, seed_words)
        gone = np.zeros(int(held.sizes.sum()) + 1, dtype=np.int64)
        at = np.flatnonzero(held.valid)
        if len(at):
            _, first = np.unique(held.window[at], return_index=True)
            again = np.isin(held.window[at], _joined(known, "keys", np.uint64))
            repeat = np.ones(len(at), dtype=bool)
            repeat[first] = False
            at = at[repeat | again]
            gone[at] += 1
            gone[at + window_words] -= 1
        keep = np.cumsum(gone)[:-1] == 0
        texts, removed = [], []
        for words, start, size in zip(held.words, held.starts, held.sizes):
            mine = keep[start:start + size]
            removed.append(int(size - mine.sum()))
            texts.append(b" ".join(compress(words, mine.tolist()) if removed[-1] else words).decode())
        return pa.table({"row": table["row"].combine_chunks().take(pa.array(held.order)) if table.num_rows else table["row"],
                         "kept_text": texts, "n_words": held.sizes, "n_removed": pa.array(removed, pa.int64())})

    binary = [pa.field("bucket", pa.int64()), pa.field("block", pa.int32()), pa.field("c0", pa.binary()), pa.field("c1", pa.binary())]
    seed_schema, passage_schema = pa.schema(binary), pa.schema([*binary, pa.field("c2", pa.binary())])
    known = (by_block.applyInArrow(seeds, "bucket long, block int, c0 binary, c1 binary")
             .groupBy("bucket").applyInArrow(recurring, "block int, keys binary"))
    known = (by_block.cogroup(known.groupBy("block"))
             .applyInArrow(passages, "bucket long, block int, c0 binary, c1 binary, c2 binary")
             .groupBy("bucket").applyInArrow(later, "block int, keys binary"))
    full = docs.select(
        block_of(id_column, text, blocks).alias("block"), F.col(id_column).cast("long").alias("id"),
        F.col(text).cast("string").alias("text"), F.struct(*others).alias("row"))
    row = full.schema["row"].dataType.simpleString()
    return full.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        cut, f"row {row}, kept_text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go as repeats of 20 words or more, and a digest of the rest."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the passages that an earlier one has.

    All rows stay, at least with an empty text.  Rows without a ``doc_id`` count as last,
    and rows that repeat one are ordered by text.
    """
    kept = remove_repeats(docs).select("row.*", F.col("kept_text").alias("text"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
