"""Filters, facets and labelling used by the dashboard pages.

Unset filters (``None``) add no predicate at all, so Catalyst sees only the
predicates that matter and pushes those on bare columns down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finflow.functions.numeric import present

# Named country groups that the region pickers offer besides the real regions.
# "5-FP" is a group of five Southern Cone and Andean countries.
COUNTRY_GROUPS: dict[str, tuple[str, ...]] = {
    "5-FP": ("Argentina", "Bolivia (Plurinational State of)", "Brazil", "Paraguay", "Uruguay"),
}

FINISHED_STATUSES = ("Closed", "Finalisation")
OTHER_LABEL = "Otros"


def _and(preds: list[Column]) -> Column | None:
    return reduce(lambda a, b: a & b, preds) if preds else None


def where_all(df: DataFrame, preds: list[Column]) -> DataFrame:
    cond = _and(preds)
    return df if cond is None else df.where(cond)


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; no-op when ``value`` is None."""
    return df if value is None else df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` is in ``values``; None keeps all rows, an empty list none."""
    if values is None:
        return df
    return df.where(F.col(col).isin(list(values))) if values else df.where(F.lit(False))


def region_predicate(name: str | None, groups=COUNTRY_GROUPS, region_col="region", country_col="country"):
    """Predicate for a region picker value: a named country group wins over a real region."""
    if name is None:
        return None
    if name in groups:
        return F.col(country_col).isin(list(groups[name]))
    return F.col(region_col) == F.lit(name)


def filter_region(df: DataFrame, name: str | None, groups=COUNTRY_GROUPS) -> DataFrame:
    pred = region_predicate(name, groups)
    return df if pred is None else df.where(pred)


def filter_finished(df: DataFrame, statuses=FINISHED_STATUSES, col: str = "status") -> DataFrame:
    return df.where(F.col(col).isin(list(statuses)))


def amount_predicates(col: str, lo=None, hi=None) -> list[Column]:
    """Amount range, both ends inclusive; rows with a NULL or NaN amount always drop."""
    preds = [present(col)]
    if lo is not None:
        preds.append(F.col(col) >= F.lit(float(lo)))
    if hi is not None:
        preds.append(F.col(col) <= F.lit(float(hi)))
    return preds


def year_range_predicate(col: str, first: int | None, last: int | None) -> Column:
    """Whole calendar years ``first`` .. ``last`` on a date or timestamp column."""
    c = F.col(col)
    preds = [c.isNotNull()]
    if first is not None:
        preds.append(c >= F.make_date(F.lit(first), F.lit(1), F.lit(1)))
    if last is not None:
        preds.append(c < F.make_date(F.lit(last + 1), F.lit(1), F.lit(1)))
    return _and(preds)


def year_text_predicates(col: str, first: int | None, last: int | None) -> list[Column]:
    """What the years ``first`` .. ``last`` imply for the text of an ISO date.

    Such texts sort like their dates, and a comparison with stored text reaches the
    scan, where a comparison with a parsed date can't.  Unreadable texts may pass.
    """
    c = F.col(col)
    return ([] if first is None else [c >= F.lit(f"{first:04d}")]) + ([] if last is None else [c < F.lit(f"{last + 1:04d}")])


def filter_years(df: DataFrame, col: str, first: int | None, last: int | None) -> DataFrame:
    return df.where(year_range_predicate(col, first, last))


def filter_dates(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Timestamp range, both ends inclusive; NULL times drop."""
    c = F.col(col)
    preds = [c.isNotNull()]
    if start is not None:
        preds.append(c >= F.lit(start))
    if end is not None:
        preds.append(c <= F.lit(end))
    return where_all(df, preds)


def complete_cases(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (or NaN for floating columns)."""
    types = dict(df.dtypes)
    preds = [present(c) if types[c] in ("double", "float") else F.col(c).isNotNull() for c in cols]
    return where_all(df, preds)


def highlight(df: DataFrame, col: str, keep, out: str, other: str = OTHER_LABEL) -> DataFrame:
    """Keep the chosen labels and relabel the rest (NULL included) as ``other``. Drops no rows."""
    keep = list(keep or [])
    if col not in df.columns or not keep:
        return df.withColumn(out, F.lit(other))
    return df.withColumn(out, F.when(F.col(col).isin(keep), F.col(col)).otherwise(F.lit(other)))


def scale_amount(df: DataFrame, col: str, out: str, divisor: float = 1e6) -> DataFrame:
    """Adds the amount divided by ``divisor`` (millions by default), unrounded."""
    return df.withColumn(out, F.col(col) / F.lit(float(divisor)))


@dataclass(frozen=True)
class Selection:
    """The totals page's filters; None means "all", an empty country list means none."""

    region: str | None = None
    countries: tuple[str, ...] | None = None
    modality: str | None = None
    amount: tuple[float, float] | None = None
    years: tuple[int, int] | None = None

    def predicates(self, time_col: str = "txn_on", value_col: str = "value_usd", text_col: str | None = None) -> list[Column]:
        """What selected rows fulfil; ``text_col`` names the stored text that ``time_col`` was read from."""
        preds: list[Column] = []
        if self.region is not None:
            preds.append(F.col("region") == F.lit(self.region))
        if self.countries is not None:
            preds.append(F.col("country").isin(list(self.countries)) if self.countries else F.lit(False))
        if self.modality is not None:
            preds.append(F.col("modality") == F.lit(self.modality))
        # Range filters always run: even unbounded they drop missing amounts and dates.
        preds += amount_predicates(value_col, *(self.amount or ()))
        first, last = self.years if self.years is not None else (None, None)
        preds.append(year_range_predicate(time_col, first, last))
        if text_col is not None:
            preds += year_text_predicates(text_col, first, last)
        return preds

    def apply(self, df: DataFrame, time_col: str = "txn_on", value_col: str = "value_usd") -> DataFrame:
        text_col = "txn_date" if time_col == "txn_on" and dict(df.dtypes).get("txn_date") == "string" else None
        return where_all(df, self.predicates(time_col, value_col, text_col))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of ``col``, numbered from 1 in ascending (binary) order.

    Numbering uses global positions over a range-sorted copy, so even a column
    with very many distinct values is never gathered into one task.
    """
    from finflow.operators.stats import global_positions

    vals = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    return global_positions(vals, ["value"]).select(F.col("position").cast("int").alias("position"), "value")


def value_bounds(df: DataFrame, cols) -> list[Column]:
    """Aggregates for the minimum and maximum of each column (NaN skipped)."""
    types = dict(df.dtypes)
    aggs = []
    for c in cols:
        v = F.nanvl(F.col(c), F.lit(None).cast("double")) if types[c] in ("double", "float") else F.col(c)
        aggs += [F.min(v).alias(f"{c}_min"), F.max(v).alias(f"{c}_max")]
    return aggs


def facet_options(df: DataFrame, facets: dict[str, Column | None], extra: dict[str, list[str]] | None = None) -> DataFrame:
    """Values still offered by each facet, given the selections it depends on.

    ``facets`` maps a facet column to the predicate of the selections it depends
    on (None for none).  One pass over the table emits, per row, a
    ``(facet, value)`` pair for every facet whose predicate the row satisfies;
    a distinct then collapses them (partially, before the shuffle).
    ``extra`` adds fixed values to a facet, such as a country-group name.
    """
    pairs = []
    for name, pred in facets.items():
        ok = F.col(name).isNotNull() if pred is None else (F.col(name).isNotNull() & pred)
        pairs.append(F.when(ok, F.struct(F.lit(name).alias("facet"), F.col(name).cast("string").alias("value"))))
    exploded = df.select(F.explode(F.array_compact(F.array(*pairs))).alias("p")).select("p.facet", "p.value")
    out = exploded.distinct()
    if extra:
        spark = df.sparkSession
        rows = [(f, v) for f, vs in extra.items() for v in vs]
        fixed = spark.createDataFrame(rows, "facet string, value string")
        # A fixed value is added only when the data does not already offer it.
        out = out.unionByName(fixed.join(out, ["facet", "value"], "left_anti"))
    return out


def tag_scopes(df: DataFrame, region: str | None, countries=None, global_label="Global") -> DataFrame:
    """Put each row in every scope it belongs to: Global, the region, and its chosen countries.

    Adds a ``scope`` column; a row appears once per scope (at most three times).
    Country scopes need the region and use only that region's rows.
    """
    scopes = [F.lit(global_label)]
    if region is not None:
        in_region = F.col("region") == F.lit(region)
        scopes.append(F.when(in_region, F.lit(f"Región: {region}")))
        if countries:
            scopes.append(
                F.when(in_region & F.col("country").isin(list(countries)), F.concat(F.lit("País: "), F.col("country")))
            )
    return df.withColumn("scope", F.explode(F.array_compact(F.array(*scopes))))
