"""Text quality from how well good and bad example texts help to compress a document."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import read, slices


def _blocks(text: str | None, size: int) -> list[bytes]:
    data = (text or "").encode()
    return [data[at:at + size] for at in range(0, len(data), size)]


def _dictionary(texts: list[str], block_bytes: int, most_bytes: int) -> bytes:
    """A zstandard dictionary of what recurs in ``texts``; the texts themselves if they are too few to train on."""
    samples = [block for text in texts for block in _blocks(text, block_bytes)]
    try:
        return zstandard.train_dictionary(most_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-most_bytes:]


@dataclass
class CompressionClassifier:
    """Dictionaries of good and bad text, and what turns the size difference into a chance."""

    good: bytes
    bad: bytes
    #: Weights of the difference a byte and of shortness, and the constant.
    weights: tuple[float, float, float]
    block_bytes: int = 2048

    def __post_init__(self) -> None:
        plain = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=False, write_dict_id=False)
        self._good, self._bad = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=plain) for d in (self.good, self.bad))

    def __reduce__(self):
        return CompressionClassifier, (self.good, self.bad, self.weights, self.block_bytes)

    def measures(self, text: str | None) -> tuple[float, float]:
        """How many bytes the good dictionary saves over the bad one for each byte of text, and how short the text is.

        All blocks of the text count.  The 30 bytes added to its size keep very
        short texts, which no dictionary tells apart, near zero.  Shortness runs
        from 1 for an empty text to 0 for endless ones.
        """
        saved = size = 0
        for block in _blocks(text, self.block_bytes):
            saved += len(self._bad.compress(block)) - len(self._good.compress(block))
            size += len(block)
        return saved / (size + 30), 30 / (size + 30)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is good."""
        slope, by_shortness, constant = self.weights
        x = np.array([self.measures(t) for t in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(slope * x[:, 0] + by_shortness * x[:, 1] + constant, -30, 30)))


def fit_classifier(texts: list[str], good: list[bool], weight: list[float], dictionary_bytes: int = 112_640) -> CompressionClassifier:
    """Build both dictionaries from every other text and calibrate on the rest, which they haven't seen.

    ``weight`` says how many documents a text stands for.  Without both kinds of
    text there is nothing to tell apart, and every document gets the share of
    good ones (one half without any labels).
    """
    share = (sum(w for w, g in zip(weight, good) if g) + 0.5) / (sum(weight) + 1)
    kinds = [[t for t, g in zip(texts, good) if g == kind] for kind in (True, False)]
    if min(map(len, kinds)) < 2:
        return CompressionClassifier(b"", b"", (0.0, 0.0, math.log(share / (1 - share))))
    model = CompressionClassifier(*(_dictionary(kind[::2], 2048, dictionary_bytes) for kind in kinds), (0.0, 0.0, 0.0))
    weights = {True: [w for w, g in zip(weight, good) if g], False: [w for w, g in zip(weight, good) if not g]}
    rest = [(t, g, w) for kind, g in zip(kinds, (True, False)) for t, w in zip(kind[1::2], weights[g][1::2])]
    x = np.array([model.measures(t) for t, _, _ in rest]).T
    label, count = np.array([g for _, g, _ in rest], dtype=float), np.array([w for _, _, w in rest])
    middle, spread = x.mean(axis=1), x.std(axis=1) + 1e-9
    z = np.vstack([(x - middle[:, None]) / spread[:, None], np.ones(len(rest))])
    fit, held_back = np.zeros(3), np.diag([0.01, 0.01, 1e-6])
    for _ in range(50):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(fit @ z, -30, 30)))
        fit += np.linalg.solve((z * count * p * (1 - p)) @ z.T + held_back, z @ (count * (label - p)) - held_back @ fit)
    slope, by_shortness = fit[:2] / spread
    model.weights = (float(slope), float(by_shortness), float(fit[2] - middle @ (fit[:2] / spread)))
    return model


def classifier_from_labels(docs: DataFrame, labels: DataFrame, most_each: int = 2000, most_bytes: int = 32_000) -> CompressionClassifier:
    """Fit on up to ``most_each`` good and bad documents of at most ``most_bytes``, chosen by a hash of their id.

    A document with both labels counts as bad.  Rows without an id, text or label teach nothing.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    short = docs.where(F.octet_length("text") <= most_bytes)
    ids = short.select("doc_id").join(marks, "doc_id")
    counts = dict(ids.groupBy("quality").count().collect())
    if not counts:
        return fit_classifier([], [], [])
    chosen = [ids.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_each) for label in counts]
    # At most 2 * most_each ids; with them known, only the sample's texts travel.
    sample = short.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, chosen).distinct()), "doc_id")
    rows = sample.select(F.xxhash64("doc_id").alias("turn"), "doc_id", "text", "quality").limit(2 * most_each).collect()
    rows = sorted(rows)
    taken = {label: max(1, sum(r["quality"] == label for r in rows)) for label in counts}
    weight = [counts[r["quality"]] / taken[r["quality"]] * len(rows) / sum(counts.values()) for r in rows]
    return fit_classifier([r["text"] for r in rows], [r["quality"] == 1 for r in rows], weight)


def score_quality(docs: DataFrame, model: CompressionClassifier, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the chance that its text is good.

    Whole texts are compressed, block by block, once with each dictionary.  Null and
    empty texts have no difference and get the score that shortness alone gives.
    Repeated rows are each scored; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch["doc_id"], pa.array(sent.value.score(batch["text"].to_pylist()))], ["doc_id", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")


def document_compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels and held out on the rest."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_quality(docs, classifier_from_labels(docs.where(~held_out), labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
