"""Document operators against plain versions on small rows, odd ones included."""

import os
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product
from math import comb

import numpy as np
import pytest
import xxhash
from compare import shuffled_rows
from pyspark.sql import functions as F

from finflow.llm import packing, pieces, quality, simhash, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 700}" for i in range(30_000))


def some_rows(seed=3, count=60):
    """Made-up texts of few words, so that runs of words repeat; with null, empty, equal and very long ones."""
    pick = random.Random(seed)
    passage = " ".join(pick.choice("abcdefgh") for _ in range(30))
    texts = [" ".join(pick.choice(["red", "blue", "tall", "so", "oak"]) for _ in range(pick.randrange(70))) for _ in range(count)]
    texts = [f"{t}\n{passage}\t{t[:20]}" if i % 4 == 0 else t for i, t in enumerate(texts)]
    return [*enumerate(texts), (100, None), (101, ""), (102, " \n\t "), (103, texts[0]), (104, LONG), (None, texts[4]), (105, "é ü x")]


def test_repeats_go_as_in_a_plain_scan(documents):
    rows = some_rows()
    got = {r["id"]: (r["kept_text"], r["n_words"], r["n_removed"]) for r in substrings.remove_repeats(documents(rows), block_bytes=2_000)
           .select(F.col("row.doc_id").alias("id"), "kept_text", "n_words", "n_removed").collect()}
    seen = set()
    for doc, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if (window := tuple(words[i:i + 20])) in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        assert got[doc] == (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    assert substrings.remove_repeats(documents([])).count() == 0


def plain_components(bits):
    bits = np.array(bits, dtype=np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 3
    label = np.arange(len(bits))
    while True:
        new = np.where(near, label[None], len(bits)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_fingerprints_and_groups(documents):
    rows = [r for r in some_rows() if r[0] is not None]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(rows)).collect()}
    bits = []
    for doc, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert got[doc]["fingerprint"] == f"{bits[-1]:016x}"
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    label = plain_components([bits[i] for i in order])
    assert [got[rows[i][0]]["component_id"] for i in order] == [rows[order[k]][0] for k in label]
    assert simhash.near_duplicates(documents([])).count() == 0


def test_one_row_of_each_group_stays(spark, documents):
    rows = [(None, "alone and without an id"), (5, "one text three times"), (5, "one text three times"), (None, "one text three times"),
            (7, "copies that have no smaller id"), (9, "copies that have no smaller id"), (7, "another text under the same id"),
            (None, "nobody here has an id"), (None, "nobody here has an id")]
    kept = simhash.keep_first_copies(spark, documents(rows), "")
    assert kept.columns == documents(rows).columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted({rows[i] for i in (0, 1, 4, 6, 7)}, key=str)


def test_every_way_to_differ_in_three_bits_links_and_half_the_variants_suffice(spark, monkeypatch):
    """Made-up fingerprints: random ones, each with a copy of which one to three bits are flipped."""
    pick = np.random.default_rng(3)
    first = pick.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    first[:2] = 0, (1 << 64) - 1
    flips = [sum(1 << int(b) for b in pick.choice(64, 1 + i % 3, replace=False)) for i in range(len(first))]
    bits = np.concatenate([first, first ^ np.array(flips, dtype=np.uint64)]).view(np.int64).tolist()
    rows, moved = spark.createDataFrame(list(enumerate(bits)), "doc_id long, bits long"), []

    def watched(edges, components=simhash.connected_components):
        edges.collect()
        moved.append(shuffled_rows(edges._jdf.queryExecution().executedPlan()))
        return components(edges)

    monkeypatch.setattr(simhash, "fingerprints", lambda *_: rows)
    monkeypatch.setattr(simhash, "connected_components", watched)
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(rows).collect()}
    assert got == {i: i % 3000 for i in range(6000)}
    assert moved[0] < 6000 * 40


def test_crowded_halves_keep_all_components():
    pick = np.random.default_rng(5)
    bits = np.unique(np.concatenate([[np.uint64(7)], *([np.uint64(7) ^ np.bitwise_or.reduce(
        np.uint64(1) << pick.integers(0, 64, 3).astype(np.uint64))] for _ in range(900))]))
    own = (bits >> np.uint64(32)) == 0
    close = np.bitwise_count((bits >> np.uint64(32)).astype(np.uint32)) <= 1
    rest, own = (bits[close] & np.uint64(0xFFFFFFFF)).astype(np.uint32), own[close]
    a, b = simhash._crowded(rest, own)
    held = bits[close]
    assert (np.bitwise_count(held[a] ^ held[b]) <= 3).all()
    low, node = simhash._forest(a, b)
    linked = dict(zip(node.tolist(), low.tolist()))
    for i in np.flatnonzero(own):
        for j in np.flatnonzero(np.bitwise_count(held ^ held[i]) <= 3):
            assert i == j or linked[int(i)] == linked[int(j)]


def binomial_tail(n, k, rate):
    """Chance of at most k hits in n draws, in exact fractions."""
    rate = Fraction(rate).limit_denominator(10**6)
    return float(sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1)))


def plain_cutoffs(rows):
    """Cutoffs of made-up labelled rows (stratum, good, share of symbols), tried from the highest down."""
    rate, families = 0.05 / len(quality.RULES), len(quality.RULES)
    good = Counter(s for s, g, _ in rows if g)
    alone = {s: s if (1 - rate) ** good[s] <= 0.05 / (len({s for s, *_ in rows}) * families) else None for s, *_ in rows}
    found = {}
    for pool in set(alone.values()):
        shares = [(g, x) for s, g, x in rows if alone[s] == pool]
        options = []
        for cutoff in reversed(quality.CUTOFFS):
            lost, caught = (sum(x > cutoff for g, x in shares if g == which) for which in (True, False))
            total = sum(g for g, _ in shares)
            if lost > rate * total or binomial_tail(total, lost, rate) > 0.05 / (families * len(set(alone.values()))):
                break
            if caught > lost:
                options.append((caught - lost, cutoff))
        if options:
            found.update({s: max(options)[1] for s in alone if alone[s] == pool})
    return found


def labelled_shares(spark, rows):
    layout = "stratum string, good boolean, symbols double, repeated_lines double, repeated_words double, capitals double"
    return spark.createDataFrame([(s, g, x, 0.0, None, 0.0) for s, g, x in rows], layout)


def test_cutoffs_equal_a_plain_search(spark):
    pick = random.Random(4)
    rows = [(s, g, min(1.0, pick.expovariate(30 if g else 4))) for s, n in {"a": 900, "b": 470, "c": 300, "d": 250, "": 5}.items() for g in [True] * n + [False] * 60]
    got = {r["stratum"]: r["cutoff"] for r in quality.certified_cutoffs(labelled_shares(spark, rows)).collect()}
    assert got == plain_cutoffs(rows) and len(got) == 5 and got["c"] == got["d"] == got[""]
    assert quality.certified_cutoffs(labelled_shares(spark, [])).count() == 0


def test_460_good_documents_certify_a_cutoff_for_each_of_four_strata(spark):
    rows = [(s, g, 0.0 if g else 0.5) for s in "abcd" for g in [True] * 460 + [False] * 5]
    assert {(r["stratum"], r["n_good"]) for r in quality.certified_cutoffs(labelled_shares(spark, rows)).collect()} == {(s, 460) for s in "abcd"}


def test_cutoffs_seldom_break_their_promise():
    """Good documents whose rejected share falls from cutoff to cutoff: how often is one certified that rejects too many?"""
    pick = np.random.default_rng(8)
    rate, error, n = 0.05 / len(quality.RULES), 0.05, 3_000
    most = max(k for k in range(60) if binomial_tail(n, k, rate) <= error)
    true = np.linspace(0.001, 0.05, len(quality.CUTOFFS))  # share of good documents above each cutoff, highest cutoff first
    broken = 0
    for _ in range(4_000):
        lost = np.searchsorted(np.sort(pick.random(n)), true)
        certified = int((np.cumsum(lost > most) == 0).sum())
        broken += certified > 0 and true[certified - 1] > rate
    assert broken / 4_000 <= error


def test_measures_and_certified_cutoffs(spark, documents):
    rows = some_rows()
    measured = quality.text_measures(documents(rows)).select("row.doc_id", "measures.*").collect()
    texts = dict(rows)
    for r in measured:
        words = WORD.findall(texts[r["doc_id"]] or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
    clean = " ".join(f"word{i}" for i in range(60))
    docs = documents([(i, clean + (" ###" * 80 if i % 3 == 0 else "")) for i in range(3000)] + [(9000, None)])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(3000)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs, labels).collect()}
    assert not kept.pop(9000) and all(kept[i] == (i % 3 > 0) for i in kept)
    # Twenty labels can't certify anything.
    assert all(r["kept"] for r in quality.judge_quality(docs.where("doc_id < 3000 and doc_id % 3 > 0"), labels.where("doc_id < 20")).collect())


@pytest.mark.parametrize("n, k, rate", [(10, 0, 0.1), (400, 7, 0.0125), (3000, 30, 0.0125)])
def test_binomial_tail_is_exact(spark, n, k, rate):
    from math import comb, exp

    tail = spark.range(1).select(quality._log_binomial_tail(F.lit(n), F.lit(k), rate)).first()[0]
    assert exp(tail) == pytest.approx(sum(comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1)), rel=1e-9)


def test_toxic_words_are_found(documents):
    """Trained on made-up texts in which two invented words make a text toxic."""
    pick = random.Random(1)
    text = lambda bad: " ".join(pick.choice(["grubbel", "snarfox"]) if bad and i % 9 == 4 else f"w{pick.randrange(300)}" for i in range(45))
    tagger = toxicity.fit_tagger([text(i % 4 == 0) for i in range(400)], [i % 4 == 0 for i in range(400)], [1.0] * 400)
    rows = [(1, text(True)), (2, text(False)), (3, None), (4, ""), (5, LONG), (6, "fine Grubbel! grubbel fine"), (6, "fine")]
    got = sorted(toxicity.tag_toxic(documents(rows), tagger).collect(), key=lambda r: (r["doc_id"], -r["score"]))
    assert [r["score"] >= 0.5 for r in got] == [True, False, False, False, False, True, False]
    assert [(s["start"], s["end"]) for s in got[5]["spans"]] == [(5, 21)]
    assert toxicity.tag_toxic(documents([]), tagger).count() == 0


def test_chain_marginals_equal_a_full_enumeration():
    pick = np.random.default_rng(9)
    tagger = toxicity.Tagger(np.zeros(1), 0.0, pick.normal(size=(2, 2)))
    sizes = np.array([3, 1, 5, 2])
    scores = pick.normal(size=sizes.sum()) * 2
    single, pairs = tagger.marginals(scores, sizes, linked=True)
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        states = list(product((0, 1), repeat=int(size)))
        weight = np.exp([sum(scores[start + t] * s for t, s in enumerate(path)) + sum(tagger.moves[a, b] for a, b in zip(path, path[1:])) for path in states])
        weight /= weight.sum()
        for t in range(size):
            assert single[start + t] == pytest.approx(sum(w for w, path in zip(weight, states) if path[t]))
            for a, b in product((0, 1), repeat=2):
                if t:
                    assert pairs[start + t, a, b] == pytest.approx(sum(w for w, path in zip(weight, states) if path[t - 1:t + 1] == (a, b)))


def test_packing_places_all_pieces(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [r for r in some_rows() if r[0] is not None] + [(106, "a\t  b!\x1c it's <|endoftext|> x  ")]
    texts, tokenizer = dict(rows), Tokenizer.from_file(path)
    cut = packing.token_pieces(documents(rows), path, length=256).collect()
    for doc, text in texts.items():
        own = sorted((r for r in cut if r["doc_id"] == doc), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert all(r["length"] == 256 for r in own[1:])
    packed = packing.pack(packing.token_pieces(documents(rows), path, length=256).drop("ids"), 256).toPandas()
    assert len(packed) == len(cut)
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == np.cumsum([0, *one.length])[:-1].tolist() and one.length.sum() <= 256
    assert packing.pack(packing.token_pieces(documents([]), path)).count() == 0


def test_two_smaller_pieces_replace_one():
    assert sorted(map(sorted, (b for b, _ in packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)))) == [[2, 2, 6], [3]]
    bins = packing.best_two_fit({n: 50 for n in range(1, 65)}, 64)
    held = Counter(x for items, many in bins for x in items for _ in range(many))
    assert held == {n: 50 for n in range(1, 65)} and all(sum(items) <= 64 for items, _ in bins)


def test_pieces_equal_the_library(documents):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    pick = random.Random(4)
    unspaced = "".join(pick.choice(["the", "ung", "ation", "日本", "☃", "a", "q", "ö"]) for _ in range(60_000))
    rows = [*some_rows(), (110, "Hello   world\n\tnaïve ☃ 日本 \0 aaaaaaaaaaaa <s>"), (111, unspaced), (112, "a" * 120_001), (113, f"x {unspaced[:3000]}\0{unspaced[:9]} y")]
    got = pieces.encode_pieces(documents(rows), path).collect()
    texts = dict(rows)
    assert all(r["ids"] == library.encode(texts[r["doc_id"]] or "") and r["restored"] for r in got) and len(got) == len(rows)
