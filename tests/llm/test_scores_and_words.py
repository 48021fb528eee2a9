"""Compression scores, spelling variants and whitening against plain versions on made-up rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from finflow.llm import compression, spelling, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x int, n long, part int, component string"


def test_compression_tells_held_out_texts_apart(spark, sf001):
    scored = compression.document_compression_quality(spark, sf001)
    rows = scored.join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("held_out and quality is not null").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    right = {kind: np.mean([r.predicted == kind for r in rows if r.quality == kind]) for kind in (0, 1)}
    assert right[0] > 0.8 and right[1] > 0.9


def test_compression_scores_every_row(spark, documents):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice(["ta", "ri", "mo", "len", "su", "ka"]) for _ in range(3))
    good = [" ".join(f"the {word()} of {word()}," for _ in range(pick.randrange(5, 60))) for _ in range(40)]
    bad = [" ".join(f"{word().upper()}!!" for _ in range(pick.randrange(10, 120))) for _ in range(40)]
    model = compression.fit_classifier(good + bad, [True] * 40 + [False] * 40, [1.0] * 80)
    long = " ".join(f"{word().upper()}!!" for _ in range(100_000))
    rows = [(1, good[0]), (1, good[0]), (2, long), (3, None), (4, ""), (None, bad[0])]
    got = [(r.doc_id, r.score) for r in compression.score_quality(documents(rows), model).collect()]
    assert sorted(str(i) for i, _ in got) == sorted(str(i) for i, _ in rows)
    score = dict(got)
    assert score[1] > 0.5 > score[2] and score[3] == score[4] and score[None] < 0.5
    assert compression.score_quality(documents([]), model).count() == 0
    # Without both labels there is only their share.
    assert compression.fit_classifier([], [], []).score(["a", None]).tolist() == [0.5, 0.5]
    assert compression.fit_classifier(good, [True] * 40, [1.0] * 40).score(["a"])[0] > 0.9


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = defaultdict(set)
    for a in counts:
        for b in counts:
            same = sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else None
            if same or (len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))):
                near[a].add(b)
                near[b].add(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x))
        if counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_a_plain_comparison_of_all_words(spark):
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(6, 10))): pick.choice([5, 6, 30, 31, 160, 900]) for _ in range(700)}
    words |= {"zzzzzz": 5, "zzzzzzz": 25, "zzzzzzzz": 125, "zzzzzzzzz": 625, "y" * 5000: 9, "y" * 5001: 50, "aloneÿÀ": 7}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(got) == len(words) and {tuple(r) for r in got} == plain_variants(words)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_with_their_planted_mistakes(documents):
    pick = random.Random(6)
    pool = ["Straßenbahn", "ÉCOLES", "letters", "x1y", "mañanałmañana", "Windows", "×÷×÷×÷"]
    rows = [(i, " ".join(pick.choice(pool) for _ in range(200))) for i in range(60)] + [(70, None), (71, ""), (None, "letters " * 9), (72, "a" * 300_000)]
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc}:{run}".encode())
            counts[run[:mark % len(run)] + run[mark % len(run) + 1:] if mark % 199 == 0 else run] += 1
    got = {r.word: r.n for r in spelling.word_counts(documents(rows)).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert any(w not in "".join(pool).lower() for w in got), "no mistake was planted"


@pytest.mark.parametrize("text", ["balancces balances balances", "balances balancces balances"])
def test_a_word_loses_one_letter_only(text):
    """In document 3549, made up for this, both words lose a letter, and the first one then equals the second."""
    assert spelling.noisy_words(3549, text, 199) == {b"balances": 1, b"blances": 2}


@pytest.mark.parametrize("spread", [np.arange(1, 31), np.repeat(np.arange(1, 16), 2), 10.0 ** -np.arange(30), np.r_[np.ones(4), np.zeros(26)]])
def test_directions_solve_the_singular_value_problem(spread):
    pick = np.random.default_rng(1)
    rows = np.linalg.qr(pick.standard_normal((200, 30)))[0] * spread @ np.linalg.qr(pick.standard_normal((30, 30)))[0]
    values, directions = whitening.leading_directions(np.linalg.qr(rows, mode="r"), 16)
    exact = np.sort(spread)[::-1] ** 2
    assert len(values) == min(16, (exact > (3000 * 2.0**-52) ** 2 * exact[0]).sum())
    assert np.allclose(values, exact[:len(values)], rtol=1e-10, atol=1e-14 * exact[0])
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-11)
    assert np.allclose(rows.T @ (rows @ directions), directions * values, atol=1e-12 * exact[0])


def test_small_singular_values_are_as_accurate_as_large_ones():
    a, b = 10.0 ** -np.arange(12), 10.0 ** -np.arange(1, 12) / 3
    values = whitening.squared_singular_values(a, b)
    # The determinant is the product of the diagonal; one wrong small value would show.
    assert np.isclose(np.log10(values).sum() / 2, np.log10(a).sum(), rtol=0, atol=1e-12)


def test_vectors_are_whitened_as_by_a_plain_decomposition(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.standard_normal((300, 6)) * np.arange(1, 7)).astype(np.float32).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [*enumerate(vectors + odd), (7, vectors[7]), (None, vectors[8]), *((900 + i, vectors[0]) for i in range(200))]
    frame = spark.createDataFrame([(i, v, 1, 2, 3, 4, "x") for i, v in rows], VECTORS)
    got = whitening.whiten(frame, components=4).toPandas()
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * (300 + 2 + 200) and set(got.n) == {n} and got.identity_error.max() < 1e-10
    for number in range(1, 5):
        some = got[(got.component == number) & (got.vec_id < 300)].drop_duplicates("vec_id").sort_values("vec_id")
        plain = (x - total / n) @ directions[:, -number] / np.sqrt(values[-number])
        assert np.allclose(some.whitened * np.sign(some.whitened.iloc[0] * plain[0]), plain, atol=1e-7)
        assert np.allclose(some.explained, values[-number] / values.sum())
        assert list(map(int, some.deviation)) == [int(((n * v - total) ** 2).sum()) for v in x.astype(object)]
    assert whitening.whiten(frame.where(F.col("vec_id") >= 900)).count() == 0  # equal vectors don't vary
    assert whitening.whiten(frame.where("false")).count() == 0
