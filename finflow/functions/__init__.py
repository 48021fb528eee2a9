"""Column expressions shared by the operators and jobs."""

from finflow.functions.dates import (
    iso_date,
    period_end,
    period_index,
    period_label,
    quarter_index,
    quarter_end,
    half_label_of,
)
from finflow.functions.numeric import present, nan_to_null, safe_ratio, growth_pct

__all__ = [
    "iso_date",
    "period_end",
    "period_index",
    "period_label",
    "quarter_index",
    "quarter_end",
    "half_label_of",
    "present",
    "nan_to_null",
    "safe_ratio",
    "growth_pct",
]
