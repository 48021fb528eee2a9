"""Date parsing and calendar-period arithmetic.

Periods are numbered by an integer index so that consecutive periods differ by
exactly one; gap filling and lags then work on integers rather than on dates.
With ``m`` months per period, ``index = (12 * year + month - 1) div m``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted transaction date texts: a calendar date, optionally followed by a
# midnight time.  Anything else (other formats, other times, surrounding white
# space) is unreadable.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?\z"

# Months per period for each calendar grain.
GRAIN_MONTHS = {"year": 12, "half": 6, "quarter": 3, "month": 1}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_date(col) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DDT00:00:00`` to a date; NULL for anything else.

    Impossible dates such as 2021-02-30 or 2019-13-01 give NULL.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def strict_iso_date(col) -> Column:
    """As :func:`iso_date`, but a non-NULL text that cannot be read raises an error."""
    c = _c(col)
    parsed = iso_date(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable date text: "), c)),
    ).otherwise(parsed)


def month_number(time) -> Column:
    """Months since year 0: 12 * year + month - 1."""
    t = _c(time)
    return F.year(t) * 12 + F.month(t) - 1


def period_index(time, grain: str) -> Column:
    """Integer index of the calendar period holding ``time``."""
    m = GRAIN_MONTHS[grain]
    return F.floor(month_number(time) / F.lit(m)).cast("bigint") if m > 1 else month_number(time).cast("bigint")


def period_end(index, grain: str) -> Column:
    """Last day of the calendar period with the given index."""
    m = GRAIN_MONTHS[grain]
    nxt = (_c(index) + 1) * m  # first month of the next period, in months since year 0
    first_of_next = F.make_date(F.floor(nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1))
    return F.date_sub(first_of_next, 1)


def period_label(end_date, grain: str) -> Column:
    """Label of the period ending on ``end_date``: 2021, 2021S2, 2021T3 or 2021-08."""
    d = _c(end_date)
    year = F.year(d).cast("string")
    if grain == "year":
        return year
    if grain == "half":
        return half_label_of(d)
    if grain == "quarter":
        return F.concat(year, F.lit("T"), F.quarter(d).cast("string"))
    if grain == "month":
        return F.date_format(d, "yyyy-MM")
    raise ValueError(f"unknown grain {grain!r}")


def half_label_of(end_date) -> Column:
    """``<year>S1`` when the period ends in January-June, else ``<year>S2``."""
    d = _c(end_date)
    return F.concat(F.year(d).cast("string"), F.lit("S"), F.when(F.month(d) <= 6, F.lit("1")).otherwise(F.lit("2")))


def quarter_index(time) -> Column:
    """Quarters since year 0: 4 * year + quarter - 1."""
    t = _c(time)
    return (F.year(t) * 4 + F.quarter(t) - 1).cast("bigint")


def quarter_end(qindex) -> Column:
    """Last day of the quarter with the given quarter index."""
    return period_end(qindex, "quarter")


def calendar_parts(df, time: str):
    """Adds year, quarter, month and half (1 for January-June, 2 otherwise) of ``time``."""
    t = F.col(time)
    return df.select(
        "*",
        F.year(t).alias("year"),
        F.quarter(t).alias("quarter"),
        F.month(t).alias("month"),
        (F.floor((F.month(t) - 1) / 6) + 1).cast("int").alias("half"),
    )


def coerce_time(df, col: str, strict: bool = True, out: str | None = None):
    """Convert a text column of ISO dates (optionally with a midnight time) to a date column.

    With ``strict`` an unreadable non-NULL text fails the query; otherwise it becomes NULL.
    """
    parse = strict_iso_date if strict else iso_date
    return df.withColumn(out or col, parse(col))
