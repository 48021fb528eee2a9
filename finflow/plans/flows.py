"""Committed totals per period: the totals page and its published marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.functions.dates import calendar_parts, quarter_end, quarter_index
from finflow.functions.numeric import nan_to_null, present
from finflow.operators.composition import share_of_total, stack_series
from finflow.operators.ledger import unique_payments
from finflow.operators.periods import order_periods, period_growth, period_totals
from finflow.operators.selection import Selection, scale_amount
from finflow.plans.common import SQL_PRESENT, SQL_TXN_ON, dated_commitments, table, with_txn_on
from finflow.session import published_dir, written


def commitment_flows(commitments: DataFrame, grain: str, selection: Selection | None = None) -> DataFrame:
    """Gap-filled committed totals per period for the selected commitments.

    Rows need a readable date and an amount that is neither NULL nor NaN;
    negative and zero amounts and repeated rows count.  ``grain`` is year,
    half, quarter, month or anchored_half.
    """
    if selection is None:
        rows = dated_commitments(commitments)
    else:
        rows = selection.apply(with_txn_on(commitments))
    totals = period_totals(rows.select("txn_on", "value_usd"), "txn_on", "value_usd", grain)
    totals = totals.select("period_end", "period", F.col("value_usd").cast("double").alias("value_usd"))
    return order_periods(scale_amount(totals, "value_usd", "value_usd_millions"))


def flows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total committed amount per calendar year, gap-filled between the first and last year."""
    return commitment_flows(table(spark, data_dir, "commitments"), "year")


def flows_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total committed amount per calendar quarter, gap-filled."""
    return commitment_flows(table(spark, data_dir, "commitments"), "quarter")


def flows_by_anchored_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed totals per two-quarter bin anchored on the first quarter with commitments."""
    return commitment_flows(table(spark, data_dir, "commitments"), "anchored_half")


FLOWS_FILTERED_SELECTION = Selection(
    region="Southern Cone",
    countries=("Brazil", "Uruguay"),
    modality="Investment Loan",
    amount=(1_000_000.0, 50_000_000.0),
    years=(2010, 2020),
)


def flows_filtered(spark: SparkSession, data_dir: str, selection: Selection = FLOWS_FILTERED_SELECTION) -> DataFrame:
    """Yearly committed totals under the totals page's full selection."""
    return commitment_flows(table(spark, data_dir, "commitments"), "year", selection)


def flow_marts(commitments: DataFrame) -> DataFrame:
    """Year, quarter and anchored half-year totals as one table tagged by grain.

    Commitments are read once, into one row per date text.
    """
    commitments = written(commitments.where(present("value_usd")).groupBy("txn_date").agg(F.sum("value_usd").alias("value_usd")))
    parts = [
        commitment_flows(commitments, g).withColumn("grain", F.lit(g)) for g in ("year", "quarter", "anchored_half")
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("grain", "period_end", "period", "value_usd", "value_usd_millions")


def commitment_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How committed amounts spread over the twelve months, all years together."""
    months = calendar_parts(dated_commitments(table(spark, data_dir, "commitments")).select("txn_on", "value_usd"), "txn_on")
    sums = months.groupBy("month").agg(F.count("*").alias("n_rows"), F.sum("value_usd").alias("value_usd"))
    every = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    filled = every.join(sums, "month", "left").na.fill(0)
    return share_of_total(filled, [], "value_usd").select(
        "month", F.ceil(F.col("month") / 3).cast("int").alias("quarter"), F.when(F.col("month") <= 6, 1).otherwise(2).alias("half"),
        "n_rows", "value_usd", "share_pct").orderBy("month")


def publish_flow_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flow marts partitioned by grain, replacing earlier output; return the written table."""
    target = out_dir or published_dir(spark, data_dir, "marts", "flow_marts")
    marts = flow_marts(table(spark, data_dir, "commitments"))
    # One small file per grain: the marts hold one row per period.
    marts.repartition("grain").write.mode("overwrite").partitionBy("grain").parquet(target)
    written = spark.read.parquet(target)
    return written.select("grain", "period_end", "period", "value_usd", "value_usd_millions")


def stack_flow_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly approved, committed and paid amounts with their yearly growth, stacked for one chart."""
    flows = {
        "Approved": table(spark, data_dir, "activities").select(F.to_date("opened_at").alias("day"), "value_usd"),
        "Committed": with_txn_on(table(spark, data_dir, "commitments")).select(F.col("txn_on").alias("day"), "value_usd"),
        "Paid": unique_payments(table(spark, data_dir, "disbursements")).select(F.to_date("paid_at").alias("day"), "value_usd"),
    }
    return order_periods(period_growth(stack_series(flows, "series"), "day", "value_usd", "quarter", by=["series"]), ["series"])


def estimate_unreported_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many commitments each quarter will have once all late ones are in, judged by how late earlier ones came.

    From one quarter of delay to the next, all quarters old enough to tell grow by a
    common factor; a quarter's missing factors are multiplied.  Commitments dated
    outside the span in which any were published are left out.
    """
    c = with_txn_on(table(spark, data_dir, "commitments"))
    published = c.agg(F.min(F.to_date("published_at")).alias("first"), F.max(F.to_date("published_at")).alias("last"))
    quarter = quarter_index("txn_on")
    rows = c.join(F.broadcast(published), F.col("txn_on").between(F.col("first"), F.col("last")))
    # One row per quarter, delay and last quarter: from here on, everything is bounded by the calendar.
    counts = written(rows.groupBy(
        quarter.alias("q"), F.greatest(quarter_index("published_at") - quarter, F.lit(0)).alias("delay"), quarter_index("last").alias("now"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(nan_to_null("value_usd")).alias("value_usd")))
    # A quarter tells how reports grow from delay d to d + 1 if both have passed.
    ages = F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("now") - F.col("q") - 1)
    grown = counts.where(F.greatest(F.col("delay") - 1, F.lit(0)) <= F.col("now") - F.col("q") - 1).select("delay", "n", F.explode(ages).alias("d"))
    growth = grown.groupBy("d").agg(F.sum("n").alias("after"), F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n"))).alias("before")).select(
        "d", F.coalesce(F.col("after") / F.col("before"), F.lit(1.0)).alias("g"))
    quarters = counts.groupBy("q", "now").agg(F.sum("n").alias("n_reported"), F.coalesce(F.sum("value_usd"), F.lit(0.0)).alias("value_usd"))
    factors = quarters.join(F.broadcast(growth), F.col("d") >= F.col("now") - F.col("q"), "left").groupBy("q", "n_reported", "value_usd").agg(
        F.coalesce(F.product("g"), F.lit(1.0)).alias("factor"))
    return factors.select(
        quarter_end("q").alias("period_end"), "n_reported", "factor", (F.col("n_reported") * F.col("factor")).alias("n_expected"),
        "value_usd", (F.col("value_usd") * F.col("factor")).alias("expected_usd")).orderBy("period_end")


# Reference SQL (DuckDB) for the yearly, quarterly and anchored half-year totals.
_KEPT = f"""kept AS (
  SELECT d, value_usd FROM (SELECT {SQL_TXN_ON} AS d, value_usd FROM commitments)
  WHERE d IS NOT NULL AND {SQL_PRESENT}
)"""

FLOWS_BY_YEAR_SQL = f"""
WITH {_KEPT},
span AS (SELECT min(year(d)) AS lo, max(year(d)) AS hi FROM kept),
ys AS (SELECT unnest(range(lo, hi + 1)) AS y FROM span WHERE lo IS NOT NULL),
sums AS (SELECT year(d) AS y, sum(value_usd) AS v FROM kept GROUP BY 1)
SELECT make_date(CAST(ys.y AS INT), 12, 31) AS period_end, CAST(ys.y AS VARCHAR) AS period,
       coalesce(v, 0.0) AS value_usd, coalesce(v, 0.0) / 1e6 AS value_usd_millions
FROM ys LEFT JOIN sums USING (y)
"""

FLOWS_BY_QUARTER_SQL = f"""
WITH {_KEPT},
q AS (SELECT year(d) * 4 + quarter(d) - 1 AS qi, value_usd FROM kept),
span AS (SELECT min(qi) AS lo, max(qi) AS hi FROM q),
qs AS (SELECT unnest(range(lo, hi + 1)) AS qi FROM span WHERE lo IS NOT NULL),
sums AS (SELECT qi, sum(value_usd) AS v FROM q GROUP BY 1)
SELECT CAST(make_date(CAST((qs.qi + 1) // 4 AS INT), CAST(((qs.qi + 1) % 4) * 3 + 1 AS INT), 1)
            - INTERVAL 1 DAY AS DATE) AS period_end,
       CAST(qs.qi // 4 AS VARCHAR) || 'T' || CAST(qs.qi % 4 + 1 AS VARCHAR) AS period,
       coalesce(v, 0.0) AS value_usd, coalesce(v, 0.0) / 1e6 AS value_usd_millions
FROM qs LEFT JOIN sums USING (qi)
"""

FLOWS_BY_ANCHORED_HALF_SQL = f"""
WITH {_KEPT},
q AS (SELECT year(d) * 4 + quarter(d) - 1 AS qi, value_usd FROM kept),
a AS (SELECT min(qi) AS q0 FROM q),
e AS (SELECT qi + ((qi - q0) % 2) AS qe, value_usd FROM q, a),
span AS (SELECT min(qe) AS lo, max(qe) AS hi FROM e),
es AS (SELECT unnest(range(lo, hi + 1, 2)) AS qe FROM span WHERE lo IS NOT NULL),
sums AS (SELECT qe, sum(value_usd) AS v FROM e GROUP BY 1),
ends AS (SELECT qe, CAST(make_date(CAST((qe + 1) // 4 AS INT), CAST(((qe + 1) % 4) * 3 + 1 AS INT), 1)
                     - INTERVAL 1 DAY AS DATE) AS pe FROM es)
SELECT pe AS period_end,
       CAST(year(pe) AS VARCHAR) || 'S' || CASE WHEN month(pe) <= 6 THEN '1' ELSE '2' END AS period,
       coalesce(v, 0.0) AS value_usd, coalesce(v, 0.0) / 1e6 AS value_usd_millions
FROM ends LEFT JOIN sums USING (qe)
"""

FLOWS_FILTERED_SQL = f"""
WITH kept AS (
  SELECT d, value_usd FROM (SELECT {SQL_TXN_ON} AS d, * FROM commitments)
  WHERE d IS NOT NULL AND {SQL_PRESENT}
    AND region = 'Southern Cone' AND country IN ('Brazil', 'Uruguay') AND modality = 'Investment Loan'
    AND value_usd BETWEEN 1000000 AND 50000000 AND year(d) BETWEEN 2010 AND 2020
),
span AS (SELECT min(year(d)) AS lo, max(year(d)) AS hi FROM kept),
ys AS (SELECT unnest(range(lo, hi + 1)) AS y FROM span WHERE lo IS NOT NULL),
sums AS (SELECT year(d) AS y, sum(value_usd) AS v FROM kept GROUP BY 1)
SELECT make_date(CAST(ys.y AS INT), 12, 31) AS period_end, CAST(ys.y AS VARCHAR) AS period,
       coalesce(v, 0.0) AS value_usd, coalesce(v, 0.0) / 1e6 AS value_usd_millions
FROM ys LEFT JOIN sums USING (y)
"""

PUBLISH_FLOW_MARTS_SQL = f"""
SELECT 'year' AS grain, * FROM ({FLOWS_BY_YEAR_SQL})
UNION ALL SELECT 'quarter' AS grain, * FROM ({FLOWS_BY_QUARTER_SQL})
UNION ALL SELECT 'anchored_half' AS grain, * FROM ({FLOWS_BY_ANCHORED_HALF_SQL})
"""

COMMITMENT_SEASONALITY_SQL = f"""
WITH r AS (SELECT month(d) AS month, value_usd FROM (SELECT *, {SQL_TXN_ON} AS d FROM commitments) WHERE d IS NOT NULL AND {SQL_PRESENT}),
m AS (SELECT CAST(range AS INT) AS month FROM range(1, 13))
SELECT m.month, CAST((m.month + 2) // 3 AS INT) AS quarter, CASE WHEN m.month <= 6 THEN 1 ELSE 2 END AS half,
       count(r.month) AS n_rows, coalesce(sum(value_usd), 0.0) AS value_usd,
       100 * coalesce(sum(value_usd), 0.0) / nullif((SELECT sum(value_usd) FROM r), 0) AS share_pct
FROM m LEFT JOIN r ON m.month = r.month GROUP BY m.month
"""

_QUARTER_END = "CAST(make_date(CAST((q + 1) // 4 AS INT), CAST(((q + 1) % 4) * 3 + 1 AS INT), 1) - INTERVAL 1 DAY AS DATE)"

STACK_FLOW_SERIES_SQL = f"""
WITH r AS (SELECT 'Approved' AS series, CAST(opened_at AS DATE) AS day, value_usd FROM activities
  UNION ALL SELECT 'Committed', {SQL_TXN_ON}, value_usd FROM commitments
  UNION ALL SELECT 'Paid', CAST(paid_at AS DATE), value_usd FROM (SELECT DISTINCT * FROM disbursements)),
s AS (SELECT series, year(day) * 4 + quarter(day) - 1 AS q, coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0) AS v
      FROM r WHERE day IS NOT NULL GROUP BY 1, 2),
g AS (SELECT series, unnest(range(min(q), max(q) + 1)) AS q FROM s GROUP BY 1),
f AS (SELECT series, q, coalesce(v, 0.0) AS v FROM g LEFT JOIN s USING (series, q))
SELECT series, {_QUARTER_END} AS period_end, (q // 4) || 'T' || (q % 4 + 1) AS period, v AS value_usd,
       100 * (v / nullif(lag(v, 4) OVER (PARTITION BY series ORDER BY q), 0) - 1) AS yoy_pct FROM f
"""

ESTIMATE_UNREPORTED_COMMITMENTS_SQL = f"""
WITH c AS (SELECT *, {SQL_TXN_ON} AS day FROM commitments),
p AS (SELECT min(CAST(published_at AS DATE)) AS lo, max(CAST(published_at AS DATE)) AS hi FROM commitments),
r AS (SELECT year(day) * 4 + quarter(day) - 1 AS q, year(published_at) * 4 + quarter(published_at) - 1 AS p, year(hi) * 4 + quarter(hi) - 1 AS l, value_usd
      FROM c, p WHERE day BETWEEN lo AND hi),
g AS (SELECT d, CASE WHEN count_if(q <= l - d - 1 AND p - q <= d) = 0 THEN 1
                     ELSE count_if(q <= l - d - 1 AND p - q <= d + 1) / count_if(q <= l - d - 1 AND p - q <= d) END AS g
      FROM r, range((SELECT max(l) - min(q) FROM r)) t(d) GROUP BY d),
s AS (SELECT q, l, count(*) AS n, coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0) AS v FROM r GROUP BY 1, 2),
f AS (SELECT *, coalesce((SELECT product(g) FROM g WHERE d >= l - q), 1.0) AS factor FROM s)
SELECT {_QUARTER_END} AS period_end, n AS n_reported, factor, n * factor AS n_expected, v AS value_usd, v * factor AS expected_usd FROM f
"""
