"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import read, slices, words_of

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SLOTS = 1 << 18


class _Words(dict):
    """Numbers words, lower-cased and without punctuation around them."""

    def __missing__(self, word: bytes) -> int:
        plain = word.lower().strip(b".,;:!?\"'()[]*") or word
        self[word] = number = self.setdefault(b" " + plain, len(self.plain))
        if number == len(self.plain):
            self.plain.append(plain)
        return number

    def __init__(self) -> None:
        self.plain: list[bytes] = []

    def features(self) -> np.ndarray:
        """Slots of each word's features: itself, how it starts and how it ends."""
        crc = zlib.crc32
        parts = [(crc(w), crc(w[:3], 3), crc(w[:4], 4), crc(w[:5], 5), crc(w[:6], 6), crc(w[-4:], 7)) for w in self.plain]
        return (np.array(parts, dtype=np.int64).reshape(-1, 6)) % _SLOTS


@dataclass
class Tagger:
    """Weights of the chain (states: clean, toxic) and of the document score."""

    weights: np.ndarray
    bias: float
    #: Score of [from, to], in the order clean, toxic.
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, scores: np.ndarray, sizes: np.ndarray, linked: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Chance that each token is toxic and, if ``linked``, for each token the chances of [state before, its own state].

        A chain's first token has no state before it; its row is meaningless.

        All chains advance together, the longest first, so that a step costs the
        same for one chain as for thousands.
        """
        order = np.argsort(-sizes, kind="stable")
        start, size = (np.cumsum(sizes) - sizes)[order], sizes[order]
        ahead, behind = np.zeros(len(scores)), np.zeros(len(scores))
        (cc, ct), (tc, tt) = np.exp(self.moves)
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        odds = np.ones(len(size))
        for step, n in enumerate(active):  # ahead: log odds of toxic given what came before and the token
            at = start[:n] + step
            if step:
                x = odds[:n]
                odds[:n] = (ct + tt * x) / (cc + tc * x)
            odds[:n] *= np.exp(scores[at])
            ahead[at] = odds[:n]
        odds[:] = 1
        last = start + size - 1
        for step, n in enumerate(active):  # behind: the same for what follows the token
            at = last[:n] - step
            behind[at] = odds[:n]
            x = odds[:n] * np.exp(scores[at])
            odds[:n] = (tc + tt * x) / (cc + ct * x)
        toxic = ahead * behind
        if not linked:
            return toxic / (1 + toxic), None
        # What came before is in one, what follows in the other; the link and the token join them.
        before, after = np.r_[1.0, ahead][:len(ahead)], np.exp(scores) * behind
        pairs = np.stack([np.full(len(scores), cc), ct * after, before * tc, before * tt * after], axis=1)
        return toxic / (1 + toxic), (pairs / pairs.sum(axis=1, keepdims=True)).reshape(-1, 2, 2)

    def amount(self, marginals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Minus log of the chance that no token of a document is toxic.

        Chances under a tenth are the background of clean tokens; left in, they
        would add up with a text's length.
        """
        sums = np.r_[0.0, np.cumsum(np.where(marginals < 0.1, 0, -np.log1p(-np.minimum(marginals, 1 - 1e-9))))]
        ends = np.cumsum(sizes)
        return sums[ends] - sums[ends - sizes]

    def judge(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's score, the chance that each token is toxic, and how many tokens each text has."""
        words = _Words()
        codes, sizes = _codes(texts, words)
        scores = (self.bias + self.weights[words.features()].sum(axis=1))[codes] if len(codes) else np.empty(0)
        chance, _ = self.marginals(scores, sizes)
        return self.score(self.amount(chance, sizes)), chance, sizes

    def score(self, amount: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log(np.maximum(amount, 0) + 1e-4) + self.shift)))


def _codes(texts: list[str | None], words: _Words) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.fromiter(map(words.__getitem__, w), np.int32, len(w)) for w in map(words_of, texts)]
    return np.concatenate([np.empty(0, np.int32), *parts]), np.array([len(p) for p in parts], dtype=np.int64)


def fit_tagger(texts: list[str], toxic: list[bool], weight: list[float], rounds: int = 40) -> Tagger:
    """Fit the chain and the document score on labelled documents.

    Only documents are labelled, so their tokens are labelled first: a token of a
    toxic document is toxic if a feature of it is found in toxic documents far more
    often than chance allows, and hardly in others.  The chain then maximises the
    likelihood of these labels by gradient steps on forward-backward marginals.
    """
    words = _Words()
    codes, sizes = _codes(texts, words)
    toxic, weight = np.array(toxic, dtype=bool), np.array(weight, dtype=float)
    tagger = Tagger(np.zeros(_SLOTS), -6.0, np.array([[0.0, -1.0], [0.0, 0.0]]))
    if not toxic.any() or toxic.all() or not len(codes):
        tagger.shift = -20.0 if not toxic.any() else 0.0
        return tagger
    features = words.features()
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # Evidence counts once for each word before it, so that copies of a document add none.
    before = np.r_[-1, codes[:-1]].astype(np.int64) + 1
    pairs = np.unique((before * len(words.plain) + codes) * 2 + toxic[doc])
    found, bad_pair = features[pairs // 2 % len(words.plain)], pairs % 2
    seen = np.bincount(found.ravel(), minlength=_SLOTS)
    bad = np.bincount(found.ravel(), np.repeat(bad_pair, 6), _SLOTS)
    share = bad_pair.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = bad * np.log(bad / (seen * share)) + np.nan_to_num((seen - bad) * np.log((seen - bad) / (seen * (1 - share))))
    telling = (surprise > 10) & (bad > 0.95 * seen)
    target = telling[features].any(axis=1)[codes] & toxic[doc]
    # Only what some toxic token has can weigh, so that unseen words are as clean as others.
    weighs = np.bincount(features.ravel(), np.repeat(np.bincount(codes, target, len(words.plain)), 6), _SLOTS) > 0
    # Chains of 64 tokens are enough to learn from and keep the steps few.
    cut = np.array([min(64, s - at) for s in sizes.tolist() for at in range(0, s, 64)], dtype=np.int64)
    first = np.zeros(len(codes), dtype=bool)
    first[np.cumsum(cut) - cut] = True
    links = np.flatnonzero(~first)
    labels = target.astype(np.int64)
    linked = np.bincount(2 * labels[links - 1] + labels[links], minlength=4).reshape(2, 2)
    memory = np.full(_SLOTS, 1e-6)
    rate, count = 0.5, max(1, target.sum())
    for _ in range(rounds):
        scores = tagger.bias + tagger.weights[features].sum(axis=1)[codes]
        chance, pairs = tagger.marginals(scores, cut, linked=True)
        error = target - chance
        by_word = np.bincount(codes, error, len(words.plain))
        slope = np.bincount(features.ravel(), np.repeat(by_word, 6), _SLOTS) - 0.1 * tagger.weights
        memory += slope**2
        tagger.weights += weighs * rate * slope / np.sqrt(memory)
        tagger.bias += 0.5 * np.clip(error.sum() / count, -1, 1)
        # Moves are told apart by their differences alone: clean after clean stays at zero.
        step = 0.5 * (linked - pairs[links].sum(axis=0)) / count
        step[0, 0] = 0
        tagger.moves = np.clip(tagger.moves + np.clip(step, -1, 1), -6, 6)
    chance, _ = tagger.marginals(tagger.bias + tagger.weights[features].sum(axis=1)[codes], sizes)
    x = np.stack([np.log(tagger.amount(chance, sizes) + 1e-4), np.ones(len(sizes))])
    fit = np.zeros(2)
    for _ in range(25):  # Newton steps of a logistic regression on the amount
        p = 1 / (1 + np.exp(-fit @ x))
        fit += np.linalg.solve((x * weight * p * (1 - p)) @ x.T + 0.05 * np.eye(2), x @ (weight * (toxic - p)) - 0.05 * fit)
    tagger.slope, tagger.shift = fit
    return tagger


def labelled_sample(docs: DataFrame, labels: DataFrame, most_each: int = 1000, most_bytes: int = 32_000) -> Tagger:
    """Fit on up to ``most_each`` toxic and clean documents of at most ``most_bytes``, chosen by a hash of their id."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.where(F.octet_length("text") <= most_bytes)
    ids = short.select("doc_id").join(marks, "doc_id")
    counts = dict(ids.groupBy("toxic").count().collect())
    chosen = [ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_each) for label in counts]
    if not chosen:
        return fit_tagger([], [], [])
    # Ids are chosen first, so that only the sample's texts travel.
    sample = short.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.union, chosen).distinct()), "doc_id")
    rows = sorted(sample.select("doc_id", "text", "toxic").limit(2 * most_each * len(counts)).collect())
    texts, toxic = [r["text"] for r in rows], [r["toxic"] == 1 for r in rows]
    taken = Counter(r["toxic"] for r in rows)
    weight = [counts[r["toxic"]] / sum(counts.values()) * min(1, 2000 / taken[r["toxic"]]) for r in rows]
    return fit_tagger(texts, toxic, weight)


def tag_toxic(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, spans)`` for every row of ``docs``.

    ``score`` is the chance that the document counts as toxic; ``spans`` lists the
    stretches of characters whose tokens are more likely toxic than not, neighbours
    joined.  Null and empty texts have no tokens and the lowest score.  Repeated
    rows are each scored; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def spans(text: str, flags: np.ndarray) -> list[dict[str, int]]:
        found: list[dict[str, int]] = []
        last = -2
        for i, word in enumerate(_WORD.finditer(text)):
            if flags[i]:
                if last == i - 1:
                    found[-1]["end"] = word.end()
                else:
                    found.append({"start": word.start(), "end": word.end()})
                last = i
        return found

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 12 << 20):
            texts = batch["text"].to_pylist()
            score, chance, sizes = sent.value.judge(texts)
            ends = np.cumsum(sizes)
            toxic = chance > 0.5
            some = np.r_[0, np.cumsum(toxic)]
            found = [spans(t, toxic[e - n:e]) if some[e] > some[e - n] else [] for t, e, n in zip(texts, ends, sizes)]
            yield pa.record_batch([batch["doc_id"], pa.array(score),
                                   pa.array(found, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))], ["doc_id", "score", "spans"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(tag, "doc_id long, score double, spans array<struct<start:int,end:int>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels and held out on the rest."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    tagger = labelled_sample(docs.where(~held_out), labels)
    return tag_toxic(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that do not count as toxic.

    Every row is judged by its own text as it passes, so rows without a ``doc_id``, or
    that repeat one, stay or go by themselves.  Null and empty texts stay.
    """
    sent = spark.sparkContext.broadcast(labelled_sample(docs, read(spark, data_dir, "labels")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 12 << 20):
            yield batch.filter(pa.array(sent.value.judge(batch["text"].to_pylist())[0] < 0.5))

    return docs.mapInArrow(clean, docs.schema)
