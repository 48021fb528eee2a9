"""Free exploration of any table: grouped statistics, column profiles, paging."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, IntegerType, IntegralType, LongType, StringType

from finflow.functions.numeric import nan_to_null
from finflow.operators.stats import exact_quantiles

# Statistics offered by :func:`explore`, as (name, builder over a NaN-free value column).
_STATS = {
    "count": lambda v: F.count(v),
    "sum": lambda v: F.coalesce(F.sum(v), F.lit(0.0)),
    "mean": lambda v: F.avg(v),
    "min": lambda v: F.min(v),
    "max": lambda v: F.max(v),
    "var": lambda v: F.var_samp(v),
    "sd": lambda v: F.stddev_samp(v),
}


def explore(
    df: DataFrame,
    dimensions,
    measures: dict[str, list[str]] | None = None,
    filters: list[Column] | None = None,
    distinct: dict[str, str] | None = None,
    count_rows: str | None = "n_rows",
) -> DataFrame:
    """Filter a table and aggregate it by any dimensions.

    ``measures`` maps a numeric column to statistics among count, sum, mean,
    median, min, max, var and sd; each output column is ``<stat>_<column>``
    unless renamed by the caller.  ``distinct`` maps output names to columns whose
    distinct values are counted.  NULL dimension values form their own groups;
    NULL and NaN measure values are skipped.  The median is exact and computed
    without gathering a group into one task.
    """
    dims = list(dimensions)
    measures = measures or {}
    rows = reduce(lambda d, p: d.where(p), filters or [], df)
    aggs = []
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    for out, col in (distinct or {}).items():
        aggs.append(F.count_distinct(F.col(col)).alias(out))
    medians = []
    for col, stats in measures.items():
        v = nan_to_null(F.col(col))
        for s in stats:
            if s == "median":
                medians.append(col)
            else:
                aggs.append(_STATS[s](v).alias(f"{s}_{col}"))
    out = rows.groupBy(*dims).agg(*aggs)
    for col in medians:
        med = exact_quantiles(rows, dims, col, [0.5], [f"median_{col}"]).drop("n").alias("m")
        base = out.alias("b")
        on = reduce(lambda a, b: a & b, [F.col(f"b.{d}").eqNullSafe(F.col(f"m.{d}")) for d in dims]) if dims else F.lit(True)
        out = base.join(med, on, "left").select("b.*", F.col(f"m.median_{col}"))
    return out


def _missing(field) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _clean(field) -> Column:
    c = F.col(field.name)
    return nan_to_null(c) if isinstance(field.dataType, (DoubleType, FloatType)) else c


def _sketchable(field) -> Column:
    """The column in a type the HLL sketch accepts, keeping distinct values distinct."""
    if isinstance(field.dataType, (IntegerType, LongType, StringType, BinaryType)):
        return _clean(field)
    return _clean(field).cast("string")


def profile_columns(df: DataFrame, table_name: str, approximate: bool = False, lg_k: int = 12) -> DataFrame:
    """Per column: position, type, rows, missing values, distinct values and range.

    Missing is NULL, and NaN in floating-point columns.  One aggregation pass
    computes rows, missing counts and ranges for every column.  Exact distinct
    counts run as one branch per column; column pruning makes each branch read
    only its own column, and each partially de-duplicates before its shuffle
    (rather than copying every row once per column, as several count-distincts
    in one aggregation would).  With ``approximate`` the distinct counts come
    from HLL sketches in the single pass (about 1.6% error at ``lg_k`` 12, exact
    on small sets) and the range is left out.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(f)).alias(f"_miss{i}"))
        if approximate:
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(f), lg_k)).alias(f"_nd{i}"))
        else:
            aggs.append(F.min(_clean(f)).cast("string").alias(f"_min{i}"))
            aggs.append(F.max(_clean(f)).cast("string").alias(f"_max{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        parts = [
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col("_rows").cast("bigint").alias("n_rows"),
            F.col(f"_miss{i}").cast("bigint").alias("n_missing"),
        ]
        if approximate:
            parts.append(F.col(f"_nd{i}").cast("bigint").alias("approx_distinct"))
        else:
            parts += [F.col(f"_min{i}").alias("min_value"), F.col(f"_max{i}").alias("max_value")]
        entries.append(F.struct(*parts))
    profile = one.select(F.inline(F.array(*entries)))
    if approximate:
        return profile
    counts = [
        df.select(_clean(f).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        .agg(F.count(F.lit(1)).alias("n_distinct")).select(F.lit(f.name).alias("column_name"), "n_distinct")
        for f in fields
    ]
    distinct = reduce(lambda a, b: a.unionByName(b), counts)
    # One row per column on each side.
    joined = profile.join(F.broadcast(distinct), "column_name")
    return joined.select(
        "table_name", "column_name", "position", "data_type", "n_rows", "n_missing",
        F.col("n_distinct").cast("bigint").alias("n_distinct"), "min_value", "max_value",
    )


def key_ranges(df: DataFrame, key: str, most: int = 4096) -> list[tuple[int, int, int]]:
    """``(first, last, rows)`` of at most ``most`` ranges of a whole-number key, in order, empty ones left out.

    Together they hold every row that has a key.  Serving many pages, compute them once.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    bits = 0
    while (high >> bits) - (low >> bits) >= most:
        bits += 1
    counts = df.where(F.col(key).isNotNull()).groupBy(F.shiftright(F.col(key).cast("long"), bits).alias("cell")).count().collect()
    return sorted((r["cell"] << bits, ((r["cell"] + 1) << bits) - 1, r["count"]) for r in counts)


def page_rows(df: DataFrame, order_by: str, offset: int, limit: int, ranges: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """One sorted page of raw rows with their 1-based position; the sort key must be unique and never NULL.

    With a whole-number key, rows are counted by ranges of the key (``ranges``, from
    :func:`key_ranges`), and only the ranges that hold the page are read and sorted,
    however far down it lies.  Ranges much larger than the page are counted again in
    finer ones.  Other keys are sorted from the start (``offset + limit`` rows per task).
    """
    key, rows, before = F.col(order_by), df, 0
    if isinstance(df.schema[order_by].dataType, IntegralType):
        ranges = key_ranges(df, order_by) if ranges is None else ranges
        while ranges:
            ends = list(accumulate(n for _, _, n in ranges))
            first = bisect_right(ends, offset - before)
            last = bisect_left(ends, offset - before + limit)
            held = ranges[first:last + 1]
            if not held:
                return df.where(F.lit(False)).select(F.lit(0).cast("bigint").alias("row_number"), *df.columns)
            before += ends[first] - held[0][2]
            low, high, inside = held[0][0], held[-1][1], sum(n for _, _, n in held)
            rows = df.where((key >= low) & (key <= high))
            if inside <= 10 * limit + 10_000 or len(held) == len(ranges) > 1 or low == high:
                break
            ranges = key_ranges(rows, order_by)
    page = rows.orderBy(key.asc()).offset(offset - before).limit(limit)
    # The page holds at most ``limit`` rows.
    pos = (F.row_number().over(Window.orderBy(key.asc())) + F.lit(offset)).cast("bigint")
    return page.select(pos.alias("row_number"), *df.columns)
