"""The corpus pipeline and its stages on made-up documents, with null and repeated ids."""

import random

import pytest

import corpus_pipeline
from finflow.llm import packing, quality, simhash, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents of invented words: good, toxic and short ones, copies, and rows that share an id or have none."""
    pick = random.Random(8)
    words = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    rude = lambda: " ".join("grubbel" if i % 6 == 3 else f"w{pick.randrange(5000)}" for i in range(90))
    rows = [(i, rude() if i % 4 == 0 else words(90)) for i in range(400)]
    passage = words(40)
    odd = [(1000, words(90)), (1000, "too short"), (1000, rude()), (None, one := words(80)), (None, "short"), (None, rude()), (1001, None), (1002, ""),
           (1003, one), (1004, one), (1005, f"{words(60)} {passage}"), (1006, f"{passage} {words(60)}")]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows + odd], SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), odd


def kept(stage, spark, corpus):
    docs = spark.read.parquet(corpus[0] + "/documents.parquet")
    left = stage(spark, docs, corpus[0])
    assert left.columns == docs.columns and stage(spark, docs.where("false"), corpus[0]).count() == 0
    return sorted(((r.doc_id, r.text) for r in left.collect() if r.doc_id is None or r.doc_id >= 1000), key=str)


def test_rows_without_or_with_one_id_are_judged_by_themselves(spark, corpus):
    odd = corpus[1]
    assert kept(quality.keep_good, spark, corpus) == sorted((r for r in odd if len((r[1] or "").split()) >= 50), key=str)
    assert kept(toxicity.drop_toxic, spark, corpus) == sorted((r for r in odd if "grubbel" not in (r[1] or "")), key=str)


def test_one_of_each_group_stays_and_passages_go_once(spark, corpus):
    odd = corpus[1]
    copies = {(None, odd[3][1]), (1004, odd[3][1]), (1002, "")}  # 1003 is the first copy, and a null text the same as an empty one
    assert kept(simhash.keep_first_copies, spark, corpus) == sorted((r for r in odd if r not in copies), key=str)
    texts = dict(kept(substrings.cut_repeats, spark, corpus))
    assert len(texts[1005].split()) == 100 and len(texts[1006].split()) == 60


def test_pipeline_packs_what_all_stages_keep(spark, corpus):
    places = corpus_pipeline.run(spark, corpus[0]).toPandas()
    ids = {i for i in range(400) if i % 4} | {1000, 1003, 1005, 1006}
    assert set(places.doc_id) == ids
    for _, one in places.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 1024
    docs = spark.read.parquet(corpus[0] + "/documents.parquet")
    assert packing.pack_documents(spark, docs, corpus[0]).where("piece = 0").count() == docs.count()
