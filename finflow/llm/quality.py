"""Quality rules for text whose cutoffs are certified to reject few good documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.llm.tables import checkpointed, read

#: Each rule rejects documents whose share is above its cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
}
#: Fixed before any label is seen, so that the number of tests is known.
CUTOFFS = tuple(x / 20 for x in range(1, 20))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``measures``: counts of words, lines and repeats of each whole text.

    A three-word run counts as repeated if the text holds it twice or more; every
    word inside one counts once.  Runs are sorted by hash within the row, so the
    work per text is n log n and nothing is shuffled.  Null texts count as empty.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    docs = docs.select(row, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("t"))
    docs = docs.select("row", "t", F.regexp_extract_all("t", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("w"),
                       F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    runs = F.transform(
        F.slice("w", F.lit(3), F.size("w")),
        lambda x, i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), x).alias("h"), i.alias("i")))
    docs = docs.select(
        "row", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("t", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(runs).alias("runs"))
    same = lambda i: F.get("runs", i)["h"]
    docs = docs.withColumn("at", F.sort_array(F.transform(
        F.filter("runs", lambda x, i: (x["h"] == same(i - 1)).eqNullSafe(True) | (x["h"] == same(i + 1)).eqNullSafe(True)),
        lambda x: x["i"])))
    # A repeated run covers three words, less what the next one covers again.
    covered = F.aggregate(F.transform("at", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - x, F.lit(3)))),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    return docs.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"), "n_lines", "n_capitals").alias("measures"))


def _log_binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Natural log of the chance of at most ``k`` hits in ``n`` draws at ``rate``, summed term by term."""
    first = n * F.log(F.lit(1 - rate))
    odds = F.log(F.lit(rate / (1 - rate)))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((n - j + 1) / j) + odds
        top = F.greatest(state["total"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(state["total"], term) - top))).alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    return F.when(k < 1, first).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add, lambda s: s["total"]))


def certified_cutoffs(
    judged: DataFrame, most_false_rejections: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """``(stratum, rule, cutoff, ...)``: the cutoff of each rule that holds its promise, if any does.

    ``judged`` has ``stratum``, ``good`` (boolean) and one column per rule.  With
    ``confidence`` over all strata, rules and cutoffs together, the rules reject no
    more than ``most_false_rejections`` of a stratum's good documents: each rule
    gets an equal part of that share, and a cutoff is certified if seeing so few
    good documents rejected would be rarer than an equal part of the error for each
    stratum and rule (exact binomial tail, Bonferroni correction).  A rule's cutoffs
    are tested from the highest down until one fails.  Each rejects all that the one
    before does, so none after a failure could pass, and the first wrong one is the
    only one that can break the promise: trying many cutoffs needs no correction.

    Strata with too few good documents to certify anything, even with none rejected,
    are joined into one, for which the promise then holds as a whole; each is listed
    with the joint cutoffs.  Among certified cutoffs the one that rejects the most
    bad documents beyond good ones is taken, the highest of equals.  Only counts by
    stratum, rule and cutoff are gathered.
    """
    rate = most_false_rejections / len(RULES)
    levels = F.array(*map(F.lit, CUTOFFS))
    above = lambda value: F.size(F.filter(levels, lambda c: value > c))
    long = judged.where("good is not null").select("stratum", "good", F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), above(F.coalesce(F.col(r), F.lit(0.0))).alias("level")) for r in RULES))).alias("x"))
    counts = long.groupBy("stratum", "x.rule", "x.level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    # Who is joined depends on the number of labels alone, never on what a rule rejects.
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy()))
    enough = F.log((1 - confidence) / (strata * len(RULES))) / F.log(F.lit(1 - rate))
    labelled = F.sum("good").over(Window.partitionBy("stratum", "rule"))
    counts = counts.withColumn("alone", F.when(labelled >= enough, F.col("stratum")))
    # One row for every level, then sums from the highest level down.
    summed = counts.groupBy("alone", "rule", "level").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.collect_set("stratum").alias("strata"))
    whole = summed.groupBy("alone", "rule").agg(
        F.map_from_entries(F.collect_list(F.struct("level", F.struct("good", "bad")))).alias("at"), F.sum("good").alias("n_good"),
        F.array_distinct(F.flatten(F.collect_list("strata"))).alias("strata"))
    whole = whole.withColumn("families", F.count("*").over(Window.partitionBy()))
    tests = whole.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(CUTOFFS)))).alias("reached"))
    over = lambda part: F.aggregate(F.sequence(F.col("reached"), F.lit(len(CUTOFFS))), F.lit(0).cast("long"),
                                    lambda total, i: total + F.coalesce(F.col("at")[i][part], F.lit(0)))
    tests = tests.select("strata", "rule", F.get(levels, F.col("reached") - 1).alias("cutoff"), "n_good", "families",
                         over("good").alias("good_rejected"), over("bad").alias("bad_rejected"))
    sure = _log_binomial_tail(F.col("n_good"), F.col("good_rejected"), rate) <= F.log((1 - confidence) / F.col("families"))
    useful = tests.where(F.col("good_rejected") <= rate * F.col("n_good")).where(sure & (F.col("bad_rejected") > F.col("good_rejected")))
    best = F.max_by(F.struct("cutoff", "n_good", "good_rejected", "bad_rejected"), F.struct(F.col("bad_rejected") - F.col("good_rejected"), "cutoff"))
    return useful.groupBy("strata", "rule").agg(best.alias("best")).select(F.explode("strata").alias("stratum"), "rule", "best.*")


def judge_quality(docs: DataFrame, labels: DataFrame, **promise: float) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``labels`` (``doc_id``, ``quality`` 1 or 0) serves as the holdout that certifies
    the cutoffs for each language.  Documents under 50 words, or with over half
    their words in repeated runs, fail beforehand.  Languages with few labels share
    their cutoffs; one without any rejects nothing more.  Documents without a language form a stratum.
    Repeated rows are judged alike; labels without a known quality are ignored,
    and an id that is labelled both ways counts as good.  ``digest`` is a hash of
    text and language, which tells apart rows that share an id.
    """
    measured = text_measures(docs.select("doc_id", "text", F.col("lang").alias("stratum")))
    measured = checkpointed(measured.select(
        "row.doc_id", F.xxhash64("row.text", "row.stratum").alias("digest"), F.coalesce("row.stratum", F.lit("")).alias("stratum"), "measures.*"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    shares = measured.withColumn("base_failed", failed).withColumns({rule: F.expr(share) for rule, share in RULES.items()})
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"))
    cutoffs = certified_cutoffs(shares.where("not base_failed").join(marks, "doc_id"), **promise)
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    broken = F.array_compact(F.array(*(F.when(F.col(r) > F.col("limits")[r], F.lit(r)) for r in RULES)))
    return shares.join(limits, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"), "digest")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules.

    Rows are matched with their verdict by id, text and language, on which it depends:
    rows without a ``doc_id``, or that repeat one, stay or go by themselves.
    """
    rejected = judge_quality(docs, read(spark, data_dir, "labels")).where("not kept").select("doc_id", "digest").distinct().alias("r")
    same = [F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), F.xxhash64("d.text", "d.lang") == F.col("r.digest")]
    return docs.alias("d").join(rejected, same, "left_anti")
