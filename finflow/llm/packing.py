"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.llm.tables import checkpointed, read, slices

#: How byte-level BPE splits text before it merges: endings like 's, letters, digits and signs with a space before them, white space.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Encoder:
    """Ids of whole texts by a file of the ``tokenizers`` library.

    Where the file is plain byte-level BPE whose ids rise in the order of its merges,
    ``tiktoken`` finds the same ids in half the time.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(model)
        bpe, split = parts["model"], parts["pre_tokenizer"] or {}
        self.fast = None
        if (bpe["type"], split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True), parts["normalizer"]) == ("BPE", "ByteLevel", False, True, None):
            joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in bpe["merges"]]
            ids = [bpe["vocab"][m] for m in joined]
            byte = _byte_letters()
            if ids == sorted(ids) and not bpe.get("dropout") and not bpe.get("ignore_merges") and byte.keys() <= bpe["vocab"].keys():
                from tiktoken import Encoding

                ranks = {bytes(map(byte.__getitem__, t)): bpe["vocab"][t] for t in {*byte, *joined}}
                self.fast = Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.fast and not any(s in text for s in self.special):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


_encoders: dict[int, _Encoder] = {}


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each text's ids and ``end_id``, cut if over ``length``.

    Only the first piece of a cut document may be shorter than ``length``.  Null
    texts are empty and give the end id alone.  ``tokenizer`` is a file of the
    ``tokenizers`` library.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One encoder for the worker process, so that later tasks find it ready.
        encode = _encoders.get(key := zlib.crc32(model.value.encode())) or _encoders.setdefault(key, _Encoder(model.value))
        for batch in slices(batches, "text", 4 << 20):
            rows: list[tuple] = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), (encode(t or "") for t in batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                stop = len(ids) % length or length
                start = 0
                piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes()))
                    start, stop, piece = stop, stop + length, piece + 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names, kinds = ["doc_id", "piece", "start", "length", "ids"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Bins as ``(lengths, how many such bins)`` that hold ``counts`` pieces of each length.

    A bin takes the longest piece left, then always the longest that fits.  If a gap
    remains, its smallest piece makes way for two unpacked ones that fill the gap
    and its place more tightly.  Bins that come out alike are made together, so the
    work depends on the number of lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, count in counts.items():
        left[size] = count
    bins = []
    while left.any():
        free, items = capacity, []
        while free and len(fits := np.flatnonzero(left[:free + 1])):
            size = int(fits[-1])
            items.append(size)
            left[size] -= 1
            free -= size
        if free and len(items) > 1:
            room = free + items[-1]
            small = np.flatnonzero(left[:room])
            partner = np.searchsorted(small, room - small, side="right") - 1
            ok = (partner >= 0) & ((small[partner] != small) | (left[small] > 1))
            filled = np.where(ok, small + small[partner], 0)
            if len(filled) and filled.max() > items[-1]:
                a = int(small[best := filled.argmax()])
                b = int(small[partner[best]])
                left[items.pop()] += 1
                items += [a, b]
                left[a] -= 1
                left[b] -= 1
        sizes, needed = np.unique(items, return_counts=True)
        more = int((left[sizes] // needed).min())
        left[sizes] -= more * needed
        bins.append((items, more + 1))
    return bins


def pack(pieces: DataFrame, capacity: int = 1024, rows_per_group: int = 200_000) -> DataFrame:
    """``pieces`` (``doc_id, piece, start, length, ...``) with ``sequence_id`` and ``offset``.

    The plan of all sequences is made from the number of pieces of each length, at
    most ``capacity`` numbers.  Pieces are then counted off by length and take the
    places for their length in turn; counting goes by groups of documents, so that
    a length that a third of all pieces have is shared out.  ``pieces`` is read
    twice and must give the same rows each time.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequence = [], 0
    for items, many in best_two_fit(counts, capacity):
        offset = 0
        for size in items:
            places.append((size, many, sequence, offset))
            offset += size
        sequence += many
    places.sort(key=lambda p: p[0])
    size, many, first, offset = np.array(places, dtype=np.int64).reshape(-1, 4).T
    taken = np.cumsum(many) - many  # places before this one, of all lengths
    base = {int(s): int(taken[i]) for s, i in zip(*np.unique(size, return_index=True))}
    groups = max(1, sum(counts.values()) // rows_per_group)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    ahead = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
    turn = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", *[c for c in pieces.columns if c == "ids_crc32"])
    ranked = grouped.withColumn("_turn", F.row_number().over(turn)).join(ahead, ["length", "_group"]).withColumn(
        "_turn", (F.col("_turn") - 1 + F.col("_ahead")).cast("long")).select(*pieces.columns, "_turn")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn = batch["_turn"].to_numpy() + np.array([base[x] for x in batch["length"].to_pylist()], dtype=np.int64)
            at = np.searchsorted(taken, turn, side="right") - 1
            yield pa.record_batch([*batch.columns[:-1], pa.array(first[at] + turn - taken[at]), pa.array(offset[at])],
                                  [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 1024 tokens, with a checksum of its ids.

    Null texts are empty and take one place.  Rows without a ``doc_id``, or that repeat
    one, each get places of their own.
    """
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(checkpointed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark, read(spark, data_dir, "documents"), data_dir)
