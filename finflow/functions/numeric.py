"""Missing-value and division helpers.

Spark treats NaN as an ordinary value that wins ``max`` and poisons ``sum``;
the portfolio rules treat NULL and NaN alike as missing.  Plain ``/`` raises on a
zero divisor under ANSI mode, so ratios go through ``try_divide``-style guards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def present(col) -> Column:
    """True when the value is neither NULL nor NaN (false for NULL)."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(col) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def growth_pct(value, base) -> Column:
    """(value / base - 1) * 100; NULL on a zero or missing base, negative bases as they are."""
    return (safe_ratio(value, base) - F.lit(1.0)) * F.lit(100.0)
