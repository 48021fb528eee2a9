"""Spelling variants: frequent words, and the rarer words one edit away from them."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import read, slices, stored

#: Letters as one byte each (Latin-1): A-Z in lower case, the other letters as they are, everything else a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_MOST_COUNTED = 500_000


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of ``[A-Za-z\\u00C0-\\u00FF]`` in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []


def noisy_words(doc: int | None, text: str | None, one_in: int) -> Counter[bytes]:
    """Counts of a text's words, where about one word in ``one_in`` has lost a letter.

    Whether and where a word loses it depends on a checksum of the document's id
    and the word, so that all its occurrences in one document are alike.
    """
    words = Counter(letter_runs(text))
    prefix = zlib.crc32(f"{doc}:".encode())
    marks = ((word, zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), prefix)) for word in words)
    # All are taken out before any comes back, since a shortened word may equal another one that loses a letter.
    mistaken = [(word, words[word], mark % len(word)) for word, mark in marks if mark % one_in == 0]
    for word, _, _ in mistaken:
        del words[word]
    for word, count, at in mistaken:
        words[word[:at] + word[at + 1:]] += count
    return words


def word_counts(
    docs: DataFrame, least_letters: int = 6, least_count: int = 5, one_in: int = 199, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(word, n)``: words of all texts with enough letters that occur often enough.

    Mistakes are planted as :func:`noisy_words` says, so that a clean corpus has
    variants to find.  Tasks add up their own words first and pass them on whenever
    they hold half a million.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            rows = [(word.decode("latin-1"), n) for word, n in total.items()]
            return pa.record_batch([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for word, n in noisy_words(doc, text.as_py(), one_in).items():
                    if len(word) >= least_letters:
                        total[word] += n
                if len(total) >= _MOST_COUNTED:
                    yield counted()
                    total.clear()
        yield counted()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def edit_place(a: bytes, b: bytes) -> int | None:
    """Where ``b``, as long as ``a`` or one letter longer, differs from it by one edit; None if they differ otherwise."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return at if a != b and a[at + (len(a) == len(b)):] == b[at + 1:] else None


def _pairs(rows: dict[str, np.ndarray], tile: int = 64) -> Iterator[tuple[int, int]]:
    """Positions of words one edit apart, among words sorted by key whose longer ones come last in each key.

    The product of the letter counts gives squared distances: one for a letter more,
    two for another letter.  Only pairs at these distances are compared letter by
    letter.  Small tiles skip most pairs with different keys, and keep the product in
    one thread.
    """
    key, longer, piece = rows["key"], rows["longer"], rows["piece"]
    words = [w.encode("latin-1") for w in rows["word"]]
    sizes = np.array([len(w) for w in words])
    letters = np.frombuffer(b"".join(words), dtype=np.uint8)
    _, letters = np.unique(letters, return_inverse=True)
    width = int(letters.max()) + 1
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * width + letters, minlength=width * len(words))
    counts = counts.reshape(-1, width).astype(np.float64)
    square = (counts * counts).sum(axis=1)
    for top in range(0, len(words), tile):
        a = slice(top, top + tile)
        for left in range(top, len(words), tile):
            b = slice(left, left + tile)
            if key[b][0] > key[a][-1]:
                break
            apart = square[a, None] + square[b] - 2 * counts[a] @ counts[b].T
            close = (apart > 0) & (apart <= 2) & (key[a, None] == key[b]) & ~longer[a, None]
            for i, j in (np.argwhere(close) + (top, left)).tolist():
                # A pair may meet under several keys; the one that leaves out the edited piece has it.
                if i < j and (at := edit_place(words[i], words[j])) is not None and min(4 * at // sizes[i], 3) == piece[i]:
                    yield i, j


def near_words(words: DataFrame) -> DataFrame:
    """``(a, a_n, b, b_n)``: every two words that are one inserted, deleted or replaced letter apart, once.

    ``words`` has ``word`` and ``n``.  Cut into four pieces, two such words agree in
    all but one; they are looked for among words that agree so, in blocks of words
    of equal length or one letter longer.
    """
    keys = []
    for longer in (0, 1):
        size = F.length("word") - longer
        for piece in range(4):
            # Piece k of s letters starts at the first place p with 4 * p // s = k.
            start, stop = (F.ceil(size * k / 4).cast("int") for k in (piece, piece + 1))
            rest = F.xxhash64(size, F.lit(piece), F.substring("word", F.lit(1), start), F.substring("word", stop + longer + 1, F.length("word")))
            keys.append(F.struct(rest.alias("key"), F.lit(piece).alias("piece"), F.lit(bool(longer)).alias("longer")))
    keyed = words.select("word", "n", F.inline(F.array(*keys)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None

        def found(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
            pairs = np.array(list(_pairs(rows)), dtype=np.int64).reshape(-1, 2)
            a, b = pairs.T
            return pa.record_batch([pa.array(rows["word"][a], pa.string()), pa.array(rows["n"][a]), pa.array(rows["word"][b], pa.string()),
                                    pa.array(rows["n"][b])], ["a", "a_n", "b", "b_n"])

        for batch in batches:
            rows = {c: batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names}
            held = rows if held is None else {c: np.concatenate([held[c], rows[c]]) for c in rows}
            starts = np.flatnonzero(np.r_[True, held["key"][1:] != held["key"][:-1]]) if len(held["key"]) else np.empty(0, int)
            begin = 0
            for start in starts:  # whole groups, some thousand words at a time
                if start - begin >= 4096:
                    yield found({c: v[begin:start] for c, v in held.items()})
                    begin = start
            held = {c: v[begin:] for c, v in held.items()}
        if held is not None and len(held["key"]):
            yield found(held)

    return keyed.repartition("key").sortWithinPartitions("key", "longer").mapInArrow(find, "a string, a_n long, b string, b_n long")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words`` (``word``, ``n``; each word once).

    A word's ``form`` is the most frequent word one edit away (the first in code-point
    order on a tie), if that is at least ``times`` as frequent; else null.  ``root``
    is reached by going from form to form.  ``n_near`` counts all words one edit away.
    Words hold letters up to U+00FF only.
    """
    words = stored(words)
    pairs = stored(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("minus"), F.col("b").alias("near")).alias("other")).union(
        pairs.select("b", F.struct(-F.col("a_n"), "a")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.minus") >= times * F.col("n"), F.col("best")).alias("best")))
    roots = found.where("best is not null").select("word", F.col("best.near").alias("root"))
    while True:  # each round doubles the steps taken; counts grow by ``times`` a step, so there are few
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("best.minus")).alias("form_n"))


def corpus_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_counts(read(spark, data_dir, "documents")))
