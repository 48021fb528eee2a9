"""Distribution statistics: exact and approximate quantiles, box statistics,
correlation matrices, histograms.

Exact quantiles are found by counting in narrow ranges: sketches say between which
values each one lies, and only values in between are told apart when the rows are
counted.  Nothing is sorted or copied as a whole, and a group holding a third of
all rows is counted down in every task before any of it moves.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from finflow.functions.numeric import nan_to_null, present
from finflow.session import written

BOX_PROBS = (0.25, 0.5, 0.75)
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column | None:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else None


def global_positions(df: DataFrame, order_cols, out: str = "position") -> DataFrame:
    """Adds the 1-based position of each row in the global order of ``order_cols``.

    The rows are range-sorted (no single task sees them all) and checkpointed;
    each row's position is its partition's offset plus its place in the
    partition.  The offsets table has one row per partition, so it is broadcast.
    """
    ordered = df.orderBy(*order_cols).checkpoint(eager=True).withColumn("_rid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_c"), F.min(local).alias("_lo"))
    offsets = counts.withColumn(
        "_start", F.coalesce(F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    placed = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    pos = F.col("_start") + (F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK)) - F.col("_lo")) + 1
    return placed.select(pos.cast("bigint").alias(out), *df.columns)


def running_totals(df: DataFrame, order_cols, value: str, out: str = "before") -> DataFrame:
    """Adds the sum of ``value`` over all rows before this one in the global order of ``order_cols``.

    Works as :func:`global_positions` does: each range of the sorted rows adds up its
    own, and starts from the total of the ranges before it.
    """
    ordered = df.orderBy(*order_cols).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    earlier = lambda w: F.coalesce(w, F.lit(0))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", earlier(F.sum("_sum").over(before)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    return ordered.withColumn("_inside", earlier(F.sum(value).over(inside))).join(F.broadcast(starts), "_part").select(
        *df.columns, (F.col("_start") + F.col("_inside")).alias(out))


def _narrowed(df: DataFrame, by, probs, margin: float, accuracy: int) -> DataFrame:
    """Exact quantiles of ``_v`` by ``by``, with ``_missed`` where a range of ``margin`` did not hold one."""
    wanted = sorted(set(probs))
    around = [min(1.0, max(0.0, p + side * margin)) for p in wanted for side in (-1, 1)]
    sketched = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", around, accuracy).alias("_q"))
    few = F.col("_n") * F.lit(margin) < 3  # a margin of no three rows: tell all values apart
    ranges = written(sketched.select(*by, "_n", *[
        F.when(few, F.lit(end)).otherwise(F.col("_q")[2 * i + side]).alias(f"_{name}{i}")
        for i in range(len(wanted)) for side, (name, end) in enumerate((("lo", -math.inf), ("hi", math.inf)))]))
    v, r = df.alias("v"), ranges.alias("r")
    # Values outside all ranges stand for the last range below them.
    value, outside = F.lit(None).cast("double"), F.lit(True)
    for i in range(len(wanted)):
        above, upto = F.col("_v") >= F.col(f"_lo{i}"), F.col("_v") <= F.col(f"_hi{i}")
        value = F.when(above, F.when(upto, F.col("_v")).otherwise(F.greatest(F.col(f"_hi{i}"), value))).otherwise(value)
        outside = F.when(above & upto, F.lit(False)).otherwise(outside)
    counts = v.join(r, _null_safe_on(v, r, by)).select(*[F.col(f"v.{k}").alias(k) for k in by], "_n", value.alias("_v"), outside.alias("_out"))
    counts = counts.groupBy(*by, "_n", "_v", "_out").agg(F.count(F.lit(1)).alias("_c"))
    # One row per distinct value in the ranges: some ten thousandths of a large group.
    upto = F.sum("_c").over(Window.partitionBy(*by).orderBy(F.asc_nulls_first("_v"), "_out").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("_end", upto)
    aggs, missed = [F.first("_n").cast("bigint").alias("n")], F.lit(False)
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("_n") - 1)
        ends = []
        for k in (F.floor(at), F.ceil(at)):
            here = (F.col("_end") - F.col("_c") <= k) & (k < F.col("_end"))
            ends.append(F.max(F.when(here, F.col("_v"))))
            missed = missed | (here & F.col("_out"))
        part = F.first(at - F.floor(at))
        # Equal ends are taken as they are, as infinite ones have no difference.
        aggs.append(F.when(ends[0] == ends[1], ends[0]).otherwise(ends[0] + (ends[1] - ends[0]) * part).alias(f"_q{i}"))
    return written(placed.groupBy(*by).agg(*aggs, F.bool_or(missed).alias("_missed")))


def exact_quantiles(df: DataFrame, by, value: str, probs, names=None, accuracy: int = 10000) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group (NULL and NaN skipped).

    Quantile ``p`` of ``n`` sorted values is linear interpolation at zero-based
    position ``p * (n - 1)``.  Output: ``by``, ``n`` and one column per prob, written
    to the shared folder.  ``accuracy`` is that of the sketches: it sets how narrow the
    ranges are, never the result.
    """
    by, probs = list(by), [float(p) for p in probs]
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = by or ["_all"]
    source = df if by else df.withColumn("_all", F.lit(0))
    values = source.select(*keys, nan_to_null(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    margin = 2.0 / accuracy
    found = _narrowed(values, keys, probs, margin, accuracy)
    while margin < 1 and not found.where("_missed").isEmpty():
        margin *= 10
        found = _narrowed(values, keys, probs, margin, accuracy)
    return found.select(*by, "n", *[F.col(f"_q{i}").alias(name) for i, name in enumerate(names)])


def approx_quantiles(df: DataFrame, by, value: str, probs, names=None, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (bounded memory per group).

    Each result is a value of the group whose rank is within ``n / accuracy`` of
    the exact one.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    v = nan_to_null(F.col(value))
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q"),
    )
    return agg.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def box_stats(df: DataFrame, by, value: str, exact: bool = True) -> DataFrame:
    """Count, quartiles, Tukey whiskers and outlier count per group.

    Whiskers are the most extreme values within 1.5 interquartile ranges of the
    box; outliers are the values beyond them.  ``exact=False`` takes the quartiles
    from sketches, which is cheaper on very large groups.
    """
    by = list(by)
    whole = not by
    if whole:
        # A single group: a constant key keeps every step an equi-join.
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    values = df.select(*by, nan_to_null(F.col(value)).alias("_v")).where(F.col("_v").isNotNull())
    if exact:
        quart = exact_quantiles(values, by, "_v", BOX_PROBS, ["q1", "median", "q3"])
    else:
        quart = written(approx_quantiles(values, by, "_v", BOX_PROBS, ["q1", "median", "q3"]))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*by, (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_hf"))
    f = fences.alias("f")
    v = values.alias("v")
    joined = v.join(f, _null_safe_on(v, f, by))
    tails = joined.groupBy(*[v[k].alias(k) for k in by]).agg(
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hf"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_hf"))).alias("outliers"),
    )
    q = quart.alias("q")
    t = tails.alias("t")
    out = q.join(t, _null_safe_on(q, t, by))
    return out.select(
        *([] if whole else [q[k] for k in by]),
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def joint_max(df: DataFrame, cols) -> DataFrame:
    """One row: the largest value across several columns (NaN skipped)."""
    return df.agg(F.max(F.greatest(*[nan_to_null(F.col(c)) for c in cols])).alias("joint_max"))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of every numeric column, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def correlation_matrix(df: DataFrame, cols=None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, diagonal included.

    Each pair uses the rows where both values are present.  r is NULL when fewer
    than two rows remain or when either column is constant over them (so a
    constant column is NULL even against itself).  Every row is counted once for each
    pair of columns, in one aggregation whose size doesn't grow with the columns; the
    result has ``len(cols) ** 2`` rows.
    """
    cols = list(cols or numeric_columns(df))
    if len(cols) < 2:
        raise ValueError("a correlation matrix needs at least two numeric columns")
    values = df.select([nan_to_null(F.col(c).cast("double")) for c in cols])
    # A row without values adds to no pair, but makes every pair appear for an empty table too.
    values = values.union(df.sparkSession.range(1).select([F.lit(None).cast("double")] * len(cols))).toDF(*[f"v{i}" for i in range(len(cols))])
    both = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"v{i}").alias("x"), F.col(f"v{j}").alias("y"))
            for i in range(len(cols)) for j in range(i, len(cols))]
    # Sums are taken of pairs without a missing value; others only keep their pair in the result.
    x, y = (F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.col(c)) for c in "xy")
    one = values.select(F.inline(F.array(*both))).groupBy("i", "j").agg(
        F.count(x).alias("n"), F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"),
        F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"))
    spread = F.sqrt(F.col("sxx") * F.col("syy"))
    varies = (F.col("n") >= 2) & (F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1"))
    r = F.when(varies, F.when(F.col("i") == F.col("j"), F.lit(1.0)).when(spread > 0, F.col("sxy") / spread))
    name = lambda c: F.array(*map(F.lit, cols))[F.col(c)]
    ways = F.when(F.col("i") == F.col("j"), F.array(F.struct(name("i"), name("j")))).otherwise(
        F.array(F.struct(name("i"), name("j")), F.struct(name("j"), name("i"))))
    return one.select("n", r.alias("r"), F.inline(ways).alias("col_x", "col_y")).select("col_x", "col_y", "n", "r")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Row counts in ``bins`` equal-width bins between the smallest and largest value.

    The maximum falls in the last bin; when all values are equal every value is
    in bin 1.  Empty bins appear with n = 0; no values give no rows.  The two
    bounds are scalar subqueries, so binning is a plain projection followed by a
    partial aggregation, and the whole plan stays lazy.
    """
    v = nan_to_null(F.col(col))
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    lo = vals.agg(F.min("_v")).scalar()
    hi = vals.agg(F.max("_v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("_v") - lo) / width).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    one = counts.agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_m"), F.count(F.lit(1)).alias("_k"))
    grid = one.where(F.col("_k") > 0).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_m")
    return grid.select(
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint").alias("n"),
    ).orderBy("bin")
