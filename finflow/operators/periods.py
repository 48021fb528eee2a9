"""Calendar period totals with gap filling, anchored half-years and growth.

A series runs from its own first period holding a row to its own last one; the
periods in between that hold no row appear with zero.  Aggregation happens
first (partial aggregation collapses hot keys before the shuffle), and gap
filling and lags only ever see one row per series and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finflow.functions.dates import (
    half_label_of,
    period_end,
    period_index,
    period_label,
    quarter_end,
    quarter_index,
)
from finflow.functions.numeric import growth_pct, nan_to_null

GRAINS = ("year", "half", "quarter", "month", "anchored_half")

# How many periods make one year, for year-over-year growth.
YEAR_LAG = {"year": 1, "half": 2, "anchored_half": 2, "quarter": 4, "month": 12}


def _window(by):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def gap_fill(agg: DataFrame, index: str, by=(), measures=()) -> DataFrame:
    """Insert the missing consecutive ``index`` values of each series, with zero measures.

    ``agg`` holds at most one row per (series, index).  Each row is expanded over
    the indexes up to the next row of its series; only the first copy keeps the
    measures.
    """
    by = list(by)
    w = _window(by).orderBy(index)
    with_next = agg.withColumn("_next", F.lead(index).over(w))
    seq = F.sequence(F.col(index), F.coalesce(F.col("_next") - F.lit(1), F.col(index)))
    types = dict(agg.dtypes)
    exploded = with_next.select(*by, F.posexplode(seq).alias("_k", "_i"), *measures)
    return exploded.select(
        *by,
        F.col("_i").alias(index),
        *[F.when(F.col("_k") == 0, F.col(m)).otherwise(F.lit(0).cast(types[m])).alias(m) for m in measures],
    )


def _measures(value, count_col, out):
    aggs = [F.coalesce(F.sum(nan_to_null(F.col(value))), F.lit(0.0)).alias(out)]
    names = [out]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
        names.append(count_col)
    return aggs, names


def period_totals(
    df: DataFrame,
    time: str,
    value: str,
    grain: str,
    by=(),
    count_col: str | None = None,
    out: str = "value_usd",
) -> DataFrame:
    """Sums of ``value`` per calendar period (and series ``by``), gap-filled.

    Every row with a non-NULL ``time`` places its period in the series; NULL and
    NaN values add nothing.  Filter the input first where such rows must not
    extend the series.  Output: ``by``, ``period_end`` (date), ``period`` (label),
    ``out`` and optionally ``count_col``.
    """
    if grain == "anchored_half":
        return anchored_half_totals(df, time, value, by=by, count_col=count_col, out=out)
    by = list(by)
    aggs, names = _measures(value, count_col, out)
    agg = (
        df.where(F.col(time).isNotNull())
        .groupBy(*by, period_index(F.col(time), grain).alias("_idx"))
        .agg(*aggs)
    )
    filled = gap_fill(agg, "_idx", by, names)
    end = period_end(F.col("_idx"), grain)
    return filled.select(*by, end.alias("period_end"), period_label(end, grain).alias("period"), *names)


def anchored_half_totals(
    df: DataFrame,
    time: str,
    value: str,
    by=(),
    count_col: str | None = None,
    out: str = "value_usd",
) -> DataFrame:
    """Sums per two-quarter bin anchored on each series' first quarter.

    With ``q = 4 * year + quarter - 1`` and ``q0`` the smallest ``q`` of the series,
    a row falls in the bin ending with quarter ``q + (q - q0) mod 2``: the first
    bin ends with the first quarter.  A bin ending in March is labelled S1 even
    though it spans October to March.
    """
    by = list(by)
    aggs, names = _measures(value, count_col, out)
    q_agg = df.where(F.col(time).isNotNull()).groupBy(*by, quarter_index(F.col(time)).alias("_q")).agg(*aggs)
    q0 = F.min("_q").over(_window(by))
    binned = q_agg.withColumn("_q0", q0).withColumn("_b", F.floor((F.col("_q") - F.col("_q0") + 1) / 2).cast("bigint"))
    sums = [F.sum(n).alias(n) for n in names]
    b_agg = binned.groupBy(*by, "_q0", "_b").agg(*sums)
    filled = gap_fill(b_agg, "_b", by + ["_q0"], names)
    end = quarter_end(F.col("_q0") + 2 * F.col("_b"))
    return filled.select(*by, end.alias("period_end"), half_label_of(end).alias("period"), *names)


def with_growth(series: DataFrame, by=(), lag: int = 1, value: str = "value_usd", out: str = "yoy_pct") -> DataFrame:
    """Adds ``(value / value lag periods earlier - 1) * 100`` within each series.

    The series must be gap-filled so that ``lag`` rows back is ``lag`` periods back.
    NULL for the first ``lag`` periods and on a zero base; a negative base is used
    as it is.
    """
    w = _window(list(by)).orderBy("period_end")
    return series.withColumn(out, growth_pct(F.col(value), F.lag(value, lag).over(w)))


def period_growth(
    df: DataFrame,
    time: str,
    value: str,
    grain: str,
    lag: int | None = None,
    by=(),
    out: str = "yoy_pct",
) -> DataFrame:
    """Gap-filled period totals with growth against the period one year earlier."""
    totals = period_totals(df, time, value, grain, by=by)
    return with_growth(totals, by=by, lag=lag or YEAR_LAG[grain], out=out)


def order_periods(df: DataFrame, by=()) -> DataFrame:
    """Sort a series table by its keys, then by time."""
    return df.orderBy(*by, "period_end")
