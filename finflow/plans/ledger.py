"""Commitments against payments: balances, lags, largest projects and dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.functions.numeric import nan_to_null, safe_ratio
from finflow.operators.ledger import activity_balances, committed_by_activity, disbursed_by_activity, orphans, unique_payments
from finflow.operators.periods import order_periods, period_totals
from finflow.plans.common import SQL_TXN_ON, dated_commitments, table
from finflow.session import written


def commitment_disbursement_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: total committed, total paid out and the share of commitments disbursed."""
    b = activity_balances(
        table(spark, data_dir, "activities"),
        table(spark, data_dir, "commitments"),
        table(spark, data_dir, "disbursements"),
    )
    ratio = F.when(F.col("committed_usd") > 0, F.col("disbursed_usd") / F.col("committed_usd"))
    return b.select("activity_id", "committed_usd", "disbursed_usd", "n_payments", ratio.alias("disbursed_ratio"))


def undisbursed_balance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project country: committed minus disbursed, the balance still to be paid out."""
    b = activity_balances(
        table(spark, data_dir, "activities"),
        table(spark, data_dir, "commitments"),
        table(spark, data_dir, "disbursements"),
        keep=["country"],
    )
    agg = b.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_activities"),
        F.sum("committed_usd").alias("committed_usd"),
        F.sum("disbursed_usd").alias("disbursed_usd"),
    )
    return agg.withColumn("balance_usd", F.col("committed_usd") - F.col("disbursed_usd")).orderBy("country")


def disbursement_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per approval year of the projects: committed, disbursed and the ratio of these sums."""
    b = activity_balances(
        table(spark, data_dir, "activities").where(F.col("opened_at").isNotNull()),
        table(spark, data_dir, "commitments"),
        table(spark, data_dir, "disbursements"),
        keep=["opened_at"],
    )
    sums = b.groupBy(F.year("opened_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_projects"), F.sum("committed_usd").alias("committed_usd"), F.sum("disbursed_usd").alias("disbursed_usd"))
    ratio = F.when(F.col("committed_usd") > 0, F.col("disbursed_usd") / F.col("committed_usd"))
    return sums.withColumn("disbursed_ratio", ratio).orderBy("year")


def disbursements_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly payments, each payment counted once."""
    p = unique_payments(table(spark, data_dir, "disbursements")).where(F.col("paid_at").isNotNull())
    t = period_totals(p.select("paid_at", "value_usd"), "paid_at", "value_usd", "month", count_col="n_payments")
    return order_periods(t.select("period_end", "n_payments", F.col("value_usd").cast("double").alias("value_usd")))


def disbursement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: days from its first dated commitment to its first payment."""
    c = dated_commitments(table(spark, data_dir, "commitments"), need_value=False)
    first_c = c.groupBy("activity_id").agg(F.min("txn_on").alias("first_commitment_on"))
    d = table(spark, data_dir, "disbursements").where(F.col("paid_at").isNotNull())
    first_p = d.groupBy("activity_id").agg(F.min("paid_at").alias("first_paid_at"))
    out = first_c.join(first_p, "activity_id")
    return out.select(
        "activity_id",
        "first_commitment_on",
        "first_paid_at",
        F.datediff(F.to_date("first_paid_at"), F.col("first_commitment_on")).cast("int").alias("lag_days"),
    )


def top_activities_by_commitment(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The projects with the largest net committed amount and their share of all commitments."""
    commitments = table(spark, data_dir, "commitments")
    per = committed_by_activity(commitments)
    top = per.orderBy(F.col("committed_usd").desc(), F.col("activity_id").asc()).limit(n)
    grand = commitments.agg(F.sum(nan_to_null(F.col("value_usd")))).scalar()
    activities = table(spark, data_dir, "activities").select("activity_id", "title", "country")
    # ``top`` has at most n rows, and so have the projects found for it.
    top = written(top)
    named = activities.join(F.broadcast(top.select("activity_id")), "activity_id")
    joined = top.join(F.broadcast(named), "activity_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("committed_usd").desc(), F.col("activity_id").asc()))
    return joined.select(
        rank.cast("int").alias("rank"),
        "activity_id",
        "committed_usd",
        (safe_ratio(F.col("committed_usd"), grand) * 100.0).alias("share_pct"),
        "title",
        "country",
    ).orderBy("rank")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commitments and payments naming a project missing from activities, per source and id."""
    a = table(spark, data_dir, "activities")
    c = orphans(table(spark, data_dir, "commitments"), a, "commitments")
    d = orphans(table(spark, data_dir, "disbursements"), a, "disbursements")
    return c.unionByName(d).orderBy("source", "activity_id")


def age_open_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient country and commitment year: what was committed and what of it is still to be paid out.

    A project's payments and cancellations settle its oldest commitments first.  Only
    sums per project and year matter for that, so a project has a few dozen rows at most.
    """
    c = dated_commitments(table(spark, data_dir, "commitments"))
    value = F.col("value_usd")
    years = c.groupBy("activity_id", F.year("txn_on").alias("year")).agg(
        F.sum(F.greatest(value, F.lit(0.0))).alias("committed_usd"), F.sum(F.least(value, F.lit(0.0))).alias("cancelled_usd"),
        F.count_if(value > 0).alias("n_positive"))
    paid = disbursed_by_activity(table(spark, data_dir, "disbursements"))
    projects = table(spark, data_dir, "activities").select("activity_id", "country")
    rows = years.join(projects, "activity_id").join(paid, "activity_id", "left")
    project = Window.partitionBy("activity_id")
    settled = F.greatest(F.coalesce("disbursed_usd", F.lit(0.0)) - F.sum("cancelled_usd").over(project), F.lit(0.0))
    upto = F.sum("committed_usd").over(project.orderBy("year").rowsBetween(Window.unboundedPreceding, 0))
    still_open = F.greatest(F.least(F.col("committed_usd"), upto - settled), F.lit(0.0))
    return rows.select("country", "year", "committed_usd", "n_positive", still_open.alias("open_usd")).where("n_positive > 0").groupBy("country", "year").agg(
        F.sum("committed_usd").alias("committed_usd"), F.sum("open_usd").alias("open_usd"), F.count_if(F.col("open_usd") >= 1).alias("n_open_projects"),
    ).orderBy("country", "year")


# Reference SQL (DuckDB).
_C_AGG = "SELECT activity_id, coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0) AS c FROM commitments GROUP BY 1"
_D_AGG = """SELECT activity_id, coalesce(sum(value_usd), 0.0) AS d, count(*) AS np
            FROM (SELECT DISTINCT * FROM disbursements) GROUP BY 1"""

COMMITMENT_DISBURSEMENT_BY_ACTIVITY_SQL = f"""
SELECT a.activity_id, coalesce(c, 0.0) AS committed_usd, coalesce(d, 0.0) AS disbursed_usd,
       coalesce(np, 0) AS n_payments, CASE WHEN coalesce(c, 0.0) > 0 THEN coalesce(d, 0.0) / c END AS disbursed_ratio
FROM activities a LEFT JOIN ({_C_AGG}) ca USING (activity_id) LEFT JOIN ({_D_AGG}) da USING (activity_id)
"""

UNDISBURSED_BALANCE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS n_activities, sum(coalesce(c, 0.0)) AS committed_usd, sum(coalesce(d, 0.0)) AS disbursed_usd,
       sum(coalesce(c, 0.0)) - sum(coalesce(d, 0.0)) AS balance_usd
FROM activities a LEFT JOIN ({_C_AGG}) ca USING (activity_id) LEFT JOIN ({_D_AGG}) da USING (activity_id)
GROUP BY country
"""

DISBURSEMENTS_BY_MONTH_SQL = """
WITH p AS (SELECT DISTINCT * FROM disbursements WHERE paid_at IS NOT NULL),
r AS (SELECT year(paid_at) * 12 + month(paid_at) - 1 AS mi, value_usd FROM p),
span AS (SELECT min(mi) AS lo, max(mi) AS hi FROM r),
g AS (SELECT unnest(range(lo, hi + 1)) AS mi FROM span WHERE lo IS NOT NULL),
s AS (SELECT mi, count(*) AS n, sum(value_usd) AS v FROM r GROUP BY mi)
SELECT CAST(make_date(CAST((g.mi + 1) // 12 AS INT), CAST((g.mi + 1) % 12 + 1 AS INT), 1) - INTERVAL 1 DAY AS DATE) AS period_end,
       coalesce(s.n, 0) AS n_payments, coalesce(s.v, 0.0) AS value_usd
FROM g LEFT JOIN s USING (mi)
"""

DISBURSEMENT_LAG_SQL = f"""
WITH c AS (SELECT activity_id, min(d) AS first_commitment_on
           FROM (SELECT {SQL_TXN_ON} AS d, activity_id FROM commitments) WHERE d IS NOT NULL GROUP BY 1),
p AS (SELECT activity_id, min(paid_at) AS first_paid_at FROM disbursements WHERE paid_at IS NOT NULL GROUP BY 1)
SELECT activity_id, first_commitment_on, first_paid_at,
       CAST(date_diff('day', first_commitment_on, CAST(first_paid_at AS DATE)) AS INT) AS lag_days
FROM c JOIN p USING (activity_id)
"""

TOP_ACTIVITIES_BY_COMMITMENT_SQL = f"""
WITH ca AS ({_C_AGG}),
t AS (SELECT *, row_number() OVER (ORDER BY c DESC, activity_id) AS rk FROM ca QUALIFY rk <= 20),
g AS (SELECT sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END) AS s FROM commitments)
SELECT CAST(rk AS INT) AS rank, t.activity_id, c AS committed_usd, CASE WHEN g.s <> 0 THEN 100 * c / g.s END AS share_pct,
       a.title, a.country
FROM t CROSS JOIN g LEFT JOIN activities a ON a.activity_id = t.activity_id
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'commitments' AS source, activity_id, count(*) AS n_rows,
       coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0) AS value_usd
FROM commitments WHERE activity_id NOT IN (SELECT activity_id FROM activities) GROUP BY activity_id
UNION ALL
SELECT 'disbursements', activity_id, count(*), coalesce(sum(value_usd), 0.0)
FROM disbursements WHERE activity_id NOT IN (SELECT activity_id FROM activities) GROUP BY activity_id
"""

DISBURSEMENT_RATE_BY_VINTAGE_SQL = """
WITH c AS (SELECT activity_id, sum(value_usd) AS v FROM commitments WHERE NOT isnan(value_usd) GROUP BY 1),
p AS (SELECT activity_id, sum(value_usd) AS v FROM (SELECT DISTINCT * FROM disbursements) WHERE NOT isnan(value_usd) GROUP BY 1),
y AS (SELECT CAST(year(opened_at) AS INT) AS year, count(*) AS n_projects, coalesce(sum(c.v), 0.0) AS committed_usd, coalesce(sum(p.v), 0.0) AS disbursed_usd
      FROM activities a LEFT JOIN c USING (activity_id) LEFT JOIN p USING (activity_id) WHERE opened_at IS NOT NULL GROUP BY 1)
SELECT *, CASE WHEN committed_usd > 0 THEN disbursed_usd / committed_usd END AS disbursed_ratio FROM y
"""

AGE_OPEN_COMMITMENTS_SQL = f"""
WITH c AS (SELECT activity_id, {SQL_TXN_ON} AS d, value_usd AS v FROM commitments WHERE value_usd IS NOT NULL AND NOT isnan(value_usd)),
p AS (SELECT activity_id, sum(value_usd) AS paid FROM (SELECT DISTINCT * FROM disbursements) WHERE NOT isnan(value_usd) GROUP BY 1),
n AS (SELECT activity_id, sum(v) AS cancelled FROM c WHERE d IS NOT NULL AND v < 0 GROUP BY 1),
r AS (SELECT a.country, activity_id, year(d) AS year, v, greatest(0, coalesce(paid, 0) - coalesce(cancelled, 0)) AS settled,
        sum(v) OVER (PARTITION BY activity_id ORDER BY d, v ROWS UNBOUNDED PRECEDING) AS upto
      FROM c JOIN activities a USING (activity_id) LEFT JOIN p USING (activity_id) LEFT JOIN n USING (activity_id) WHERE d IS NOT NULL AND v > 0),
o AS (SELECT country, activity_id, year, sum(v) AS v, sum(greatest(0, least(v, upto - settled))) AS o FROM r GROUP BY 1, 2, 3)
SELECT country, CAST(year AS INT) AS year, sum(v) AS committed_usd, sum(o) AS open_usd, count_if(o >= 1) AS n_open_projects FROM o GROUP BY 1, 2
"""
