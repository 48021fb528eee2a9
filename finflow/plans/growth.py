"""Growth of committed amounts and per-series totals (country, region, modality)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.functions.numeric import present
from finflow.operators.periods import YEAR_LAG, order_periods, period_totals, with_growth
from finflow.operators.selection import Selection, tag_scopes, where_all, year_range_predicate, year_text_predicates
from finflow.plans.common import SQL_PRESENT, SQL_TXN_ON, dated_commitments, table


def scope_growth(
    commitments: DataFrame,
    grain: str,
    years: tuple[int, int] | None,
    region: str | None,
    countries=None,
) -> DataFrame:
    """Growth for the whole table, one region and chosen countries of it, as stacked series.

    Only the year range filters; rows with a NULL or NaN amount add nothing but
    still extend their series.  Each scope is gap-filled (and, for anchored
    half-years, anchored) on its own; scopes without rows are absent.  A row is
    tagged with each scope it belongs to, so the table is scanned once.
    """
    rows = dated_commitments(commitments, need_value=False)
    if years is not None:
        rows = where_all(rows, [year_range_predicate("txn_on", *years), *year_text_predicates("txn_date", *years)])
    tagged = tag_scopes(rows.select("txn_on", "region", "country", "value_usd"), region, countries)
    totals = period_totals(tagged, "txn_on", "value_usd", grain, by=["scope"])
    grown = with_growth(totals, by=["scope"], lag=YEAR_LAG[grain])
    return order_periods(grown.select("scope", "period_end", "period", "value_usd", "yoy_pct"), by=["scope"])


def growth_for_selection(
    spark: SparkSession, data_dir: str,
    selection: Selection = Selection("Central America and Mexico", ("Mexico", "Panama"), "Guarantee", (1e6, 50e6)),
) -> DataFrame:
    """Yearly growth per scope over the years of the selected rows; growth from zero is infinite.

    The selection only sets the years; all commitments of these years count in each
    scope.  Without a selected row there is no output.
    """
    commitments = table(spark, data_dir, "commitments")
    span = selection.apply(dated_commitments(commitments)).agg(F.year(F.min("txn_on")), F.year(F.max("txn_on"))).first()
    years = tuple(span) if span[0] is not None else (1, 0)
    grown = scope_growth(commitments, "year", years, selection.region, selection.countries)
    base = F.lag("value_usd").over(Window.partitionBy("scope").orderBy("period_end"))
    from_zero = F.when(F.col("value_usd") == 0, F.lit(float("nan"))).otherwise(F.signum("value_usd") * F.lit(float("inf")))
    return grown.withColumn("yoy_pct", F.when(base == 0, from_zero).otherwise(F.col("yoy_pct"))).orderBy("scope", "period_end").select(
        "scope", "period", "value_usd", "yoy_pct")


def growth_by_scope(
    spark: SparkSession,
    data_dir: str,
    years=(2005, 2020),
    region="Southern Cone",
    countries=("Brazil", "Paraguay"),
) -> DataFrame:
    """Year-over-year growth for the portfolio, a region and chosen countries of that region."""
    return scope_growth(table(spark, data_dir, "commitments"), "year", years, region, countries)


def growth_by_scope_half(
    spark: SparkSession,
    data_dir: str,
    years=(2005, 2020),
    region="Andean Group",
    countries=("Peru", "Colombia"),
) -> DataFrame:
    """Half-year growth per scope, each scope binned on its own anchored half-years."""
    return scope_growth(table(spark, data_dir, "commitments"), "anchored_half", years, region, countries)


def global_growth(commitments: DataFrame, grain: str) -> DataFrame:
    """Growth against one year earlier for the whole portfolio at the given grain."""
    rows = dated_commitments(commitments, need_value=False).select("txn_on", "value_usd")
    totals = period_totals(rows, "txn_on", "value_usd", grain)
    grown = with_growth(totals, lag=YEAR_LAG[grain])
    return order_periods(grown.select("period_end", "period", "value_usd", "yoy_pct"))


def growth_global_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly committed totals against the same quarter one year earlier."""
    return global_growth(table(spark, data_dir, "commitments"), "quarter")


def growth_by_anchored_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored half-year totals against the bin one year (two bins) earlier."""
    return global_growth(table(spark, data_dir, "commitments"), "anchored_half")


def keyed_growth(commitments: DataFrame, key: str, grain: str = "year") -> DataFrame:
    """Growth per value of ``key`` (exact labels, NULL left out), each its own gap-filled series."""
    rows = dated_commitments(commitments, need_value=False).where(F.col(key).isNotNull()).select(key, "txn_on", "value_usd")
    totals = period_totals(rows, "txn_on", "value_usd", grain, by=[key])
    grown = with_growth(totals, by=[key], lag=YEAR_LAG[grain])
    return grown.orderBy(key, "period_end").select(key, "period", "value_usd", "yoy_pct")


def growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth per recipient country, all countries at once."""
    return keyed_growth(table(spark, data_dir, "commitments"), "country")


def growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth per region, all regions at once."""
    return keyed_growth(table(spark, data_dir, "commitments"), "region")


def growth_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth per financing modality, all modalities at once."""
    return keyed_growth(table(spark, data_dir, "commitments"), "modality")


def keyed_totals(commitments: DataFrame, keys, grain: str, drop_null_keys: bool) -> DataFrame:
    """Gap-filled totals and row counts of kept commitments per series of ``keys``."""
    rows = dated_commitments(commitments)
    if drop_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    return period_totals(rows.select(*keys, "txn_on", "value_usd"), "txn_on", "value_usd", grain, by=keys, count_col="n_rows")


def country_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly committed totals per recipient country, each from its own first to last quarter."""
    t = keyed_totals(table(spark, data_dir, "commitments"), ["country"], "quarter", drop_null_keys=True)
    return order_periods(t.select("country", "period_end", "period", "n_rows", "value_usd"), by=["country"])


def region_modality_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly committed totals per region and modality; NULL labels form their own series."""
    t = keyed_totals(table(spark, data_dir, "commitments"), ["region", "modality"], "year", drop_null_keys=False)
    return t.orderBy("region", "modality", "period_end").select("region", "modality", "period", "n_rows", "value_usd")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  ``_series_sql`` writes the gap-filled series query
# for a set of keys, a period grain and a row rule.


def _period_sql(grain: str) -> tuple[str, str, str]:
    """(index expression over d, period_end expression over pi, label expression over pi)."""
    if grain == "year":
        return "year(d)", "make_date(CAST(pi AS INT), 12, 31)", "CAST(pi AS VARCHAR)"
    if grain == "quarter":
        end = "CAST(make_date(CAST((pi + 1) // 4 AS INT), CAST(((pi + 1) % 4) * 3 + 1 AS INT), 1) - INTERVAL 1 DAY AS DATE)"
        return "year(d) * 4 + quarter(d) - 1", end, "CAST(pi // 4 AS VARCHAR) || 'T' || CAST(pi % 4 + 1 AS VARCHAR)"
    raise ValueError(grain)


def _series_sql(keys, grain, where, lag=None, count=False, select=None):
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    idx, end, label = _period_sql(grain)
    on = " AND ".join([f"g.{x} IS NOT DISTINCT FROM s.{x}" for x in keys] + ["g.pi = s.pi"])
    part = f"PARTITION BY {', '.join('g.' + x for x in keys)}" if keys else ""
    growth = (
        f", CASE WHEN lag(coalesce(s.v, 0.0), {lag}) OVER w <> 0 THEN (coalesce(s.v, 0.0) / lag(coalesce(s.v, 0.0), {lag}) OVER w - 1) * 100 END AS yoy_pct"
        if lag
        else ""
    )
    cnt = ", coalesce(s.n, 0) AS n_rows" if count else ""
    window = f" WINDOW w AS ({part} ORDER BY g.pi)" if lag else ""
    gk = ", ".join(f"g.{x}" for x in keys)
    gk = (gk + ", ") if keys else ""
    return f"""
WITH r AS (SELECT * FROM (SELECT {SQL_TXN_ON} AS d, * FROM commitments) WHERE d IS NOT NULL AND {where}),
x AS (SELECT {kc}{idx} AS pi, value_usd FROM r),
span AS (SELECT {kc}min(pi) AS lo, max(pi) AS hi FROM x {'GROUP BY ' + k if keys else ''}),
g AS (SELECT {kc}unnest(range(lo, hi + 1)) AS pi FROM span WHERE lo IS NOT NULL),
s AS (SELECT {kc}pi, sum(CASE WHEN {SQL_PRESENT} THEN value_usd END) AS v, count(*) AS n FROM x GROUP BY ALL),
o AS (SELECT {gk}{end.replace('pi', 'g.pi')} AS period_end, {label.replace('pi', 'g.pi')} AS period{cnt},
        coalesce(s.v, 0.0) AS value_usd{growth}
      FROM g LEFT JOIN s ON {on}{window})
SELECT {select} FROM o
"""


GROWTH_BY_COUNTRY_SQL = _series_sql(["country"], "year", "country IS NOT NULL", lag=1, select="country, period, value_usd, yoy_pct")
GROWTH_BY_REGION_SQL = _series_sql(["region"], "year", "region IS NOT NULL", lag=1, select="region, period, value_usd, yoy_pct")
GROWTH_BY_MODALITY_SQL = _series_sql(["modality"], "year", "modality IS NOT NULL", lag=1, select="modality, period, value_usd, yoy_pct")
GROWTH_GLOBAL_BY_QUARTER_SQL = _series_sql([], "quarter", "TRUE", lag=4, select="period_end, period, value_usd, yoy_pct")
COUNTRY_QUARTER_TOTALS_SQL = _series_sql(
    ["country"], "quarter", f"country IS NOT NULL AND {SQL_PRESENT}", count=True,
    select="country, period_end, period, n_rows, value_usd",
)
REGION_MODALITY_YEAR_TOTALS_SQL = _series_sql(
    ["region", "modality"], "year", SQL_PRESENT, count=True, select="region, modality, period, n_rows, value_usd"
)

GROWTH_BY_SCOPE_SQL = f"""
WITH r AS (SELECT * FROM (SELECT {SQL_TXN_ON} AS d, * FROM commitments)
           WHERE d IS NOT NULL AND year(d) BETWEEN 2005 AND 2020),
t AS (
  SELECT 'Global' AS scope, d, value_usd FROM r
  UNION ALL SELECT 'Región: Southern Cone', d, value_usd FROM r WHERE region = 'Southern Cone'
  UNION ALL SELECT 'País: ' || country, d, value_usd FROM r
            WHERE region = 'Southern Cone' AND country IN ('Brazil', 'Paraguay')
),
x AS (SELECT scope, year(d) AS pi, value_usd FROM t),
span AS (SELECT scope, min(pi) AS lo, max(pi) AS hi FROM x GROUP BY scope),
g AS (SELECT scope, unnest(range(lo, hi + 1)) AS pi FROM span),
s AS (SELECT scope, pi, sum(CASE WHEN {SQL_PRESENT} THEN value_usd END) AS v FROM x GROUP BY ALL)
SELECT g.scope AS scope, make_date(CAST(g.pi AS INT), 12, 31) AS period_end, CAST(g.pi AS VARCHAR) AS period,
       coalesce(s.v, 0.0) AS value_usd,
       CASE WHEN lag(coalesce(s.v, 0.0)) OVER w <> 0
            THEN (coalesce(s.v, 0.0) / lag(coalesce(s.v, 0.0)) OVER w - 1) * 100 END AS yoy_pct
FROM g LEFT JOIN s ON g.scope = s.scope AND g.pi = s.pi
WINDOW w AS (PARTITION BY g.scope ORDER BY g.pi)
"""


def _anchored_sql(scoped_rows: str, select: str) -> str:
    return f"""
WITH t AS ({scoped_rows}),
x AS (SELECT scope, year(d) * 4 + quarter(d) - 1 AS qi, value_usd FROM t),
a AS (SELECT scope, min(qi) AS q0 FROM x GROUP BY scope),
e AS (SELECT x.scope, qi + ((qi - q0) % 2) AS qe, value_usd FROM x JOIN a USING (scope)),
span AS (SELECT scope, min(qe) AS lo, max(qe) AS hi FROM e GROUP BY scope),
g AS (SELECT scope, unnest(range(lo, hi + 1, 2)) AS qe FROM span),
s AS (SELECT scope, qe, sum(CASE WHEN {SQL_PRESENT} THEN value_usd END) AS v FROM e GROUP BY ALL),
o AS (
  SELECT g.scope AS scope,
         CAST(make_date(CAST((g.qe + 1) // 4 AS INT), CAST(((g.qe + 1) % 4) * 3 + 1 AS INT), 1) - INTERVAL 1 DAY AS DATE) AS period_end,
         coalesce(s.v, 0.0) AS value_usd,
         CASE WHEN lag(coalesce(s.v, 0.0), 2) OVER w <> 0
              THEN (coalesce(s.v, 0.0) / lag(coalesce(s.v, 0.0), 2) OVER w - 1) * 100 END AS yoy_pct
  FROM g LEFT JOIN s ON g.scope = s.scope AND g.qe = s.qe
  WINDOW w AS (PARTITION BY g.scope ORDER BY g.qe)
)
SELECT {select} FROM (
  SELECT *, CAST(year(period_end) AS VARCHAR) || 'S' || CASE WHEN month(period_end) <= 6 THEN '1' ELSE '2' END AS period
  FROM o)
"""


GROWTH_BY_ANCHORED_HALF_SQL = _anchored_sql(
    f"SELECT 'all' AS scope, d, value_usd FROM (SELECT {SQL_TXN_ON} AS d, value_usd FROM commitments) WHERE d IS NOT NULL",
    "period_end, period, value_usd, yoy_pct",
)

GROWTH_BY_SCOPE_HALF_SQL = _anchored_sql(
    f"""WITH r AS (SELECT * FROM (SELECT {SQL_TXN_ON} AS d, * FROM commitments)
           WHERE d IS NOT NULL AND year(d) BETWEEN 2005 AND 2020)
  SELECT 'Global' AS scope, d, value_usd FROM r
  UNION ALL SELECT 'Región: Andean Group', d, value_usd FROM r WHERE region = 'Andean Group'
  UNION ALL SELECT 'País: ' || country, d, value_usd FROM r
            WHERE region = 'Andean Group' AND country IN ('Peru', 'Colombia')""",
    "scope, period_end, period, value_usd, yoy_pct",
)
