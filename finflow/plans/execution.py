"""Project execution and portfolio pages, computed from the activities table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.functions.numeric import nan_to_null, present, safe_ratio
from finflow.operators.periods import order_periods, period_totals
from finflow.operators.selection import (
    COUNTRY_GROUPS,
    FINISHED_STATUSES,
    OTHER_LABEL,
    complete_cases,
    facet_options,
    filter_dates,
    filter_equal,
    filter_finished,
    filter_region,
    highlight,
    region_predicate,
)
from finflow.operators.stats import box_stats, exact_quantiles, joint_max
from finflow.plans.common import table


def execution_scatter(
    activities: DataFrame,
    region: str | None = None,
    country: str | None = None,
    modality: str | None = None,
    sectors=(),
    groups=COUNTRY_GROUPS,
) -> DataFrame:
    """Finished projects with both durations, chosen sectors highlighted, plus the axis end.

    ``axis_max`` (the end of the planned = actual line) is the largest duration
    over the output rows, a scalar subquery evaluated once.
    """
    rows = filter_region(activities, region, groups)
    rows = filter_equal(rows, "country", country)
    rows = filter_equal(rows, "modality", modality)
    rows = complete_cases(filter_finished(rows), ["planned_years", "actual_years"])
    rows = highlight(rows, "sector", list(sectors), "sector_label", OTHER_LABEL)
    kept = rows.select("activity_id", "planned_years", "actual_years", "sector_label", "status")
    axis_max = joint_max(kept, ["planned_years", "actual_years"]).scalar()
    return kept.withColumn("axis_max", axis_max)


def planned_vs_actual(
    spark: SparkSession,
    data_dir: str,
    region: str | None = "5-FP",
    country: str | None = None,
    modality: str | None = None,
    sectors=("Energy", "Transport"),
) -> DataFrame:
    """Execution scatter for the 5-FP country group with Energy and Transport highlighted."""
    return execution_scatter(table(spark, data_dir, "activities"), region, country, modality, sectors)


def planned_vs_actual_region(
    spark: SparkSession,
    data_dir: str,
    region: str | None = "Andean Group",
    country: str | None = None,
    modality: str | None = "Investment Loan",
    sectors=(),
) -> DataFrame:
    """Execution scatter for a real region and one modality, nothing highlighted."""
    return execution_scatter(table(spark, data_dir, "activities"), region, country, modality, sectors)


def facet_options_activities(
    spark: SparkSession,
    data_dir: str,
    region: str | None = "Southern Cone",
    country: str | None = None,
    groups=COUNTRY_GROUPS,
) -> DataFrame:
    """Values still offered by each filter of the execution page, given the region or group chosen."""
    activities = table(spark, data_dir, "activities")
    in_region = region_predicate(region, groups)
    narrowed = in_region
    if country is not None:
        narrowed = (F.col("country") == F.lit(country)) if narrowed is None else (narrowed & (F.col("country") == F.lit(country)))
    facets = {"region": None, "country": in_region, "sector": narrowed, "modality": narrowed}
    return facet_options(activities, facets, extra={"region": list(groups)})


def duration_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of planned duration and of completion delay per financing modality."""
    activities = table(spark, data_dir, "activities").where(F.col("modality").isNotNull())
    long = activities.select(
        "modality",
        F.inline(
            F.array(
                F.struct(F.lit("planned_years").alias("measure"), F.col("planned_years").alias("value")),
                F.struct(F.lit("delay_years").alias("measure"), F.col("delay_years").alias("value")),
            )
        ),
    ).where(present("value"))
    stats = box_stats(long, ["measure", "modality"], "value", exact=True)
    return stats.orderBy("measure", "modality")


def portfolio_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient country: projects by stage, approved value and mean planned duration."""
    a = table(spark, data_dir, "activities")
    status = F.col("status")
    return a.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.count_if(status == "Pipeline").alias("n_pipeline"),
        F.count_if(status == "Implementation").alias("n_active"),
        F.count_if(status.isin(list(FINISHED_STATUSES))).alias("n_finished"),
        F.coalesce(F.sum(nan_to_null(F.col("value_usd"))), F.lit(0.0)).alias("approved_usd"),
        F.avg(nan_to_null(F.col("planned_years"))).alias("mean_planned_years"),
    ).orderBy("country")


def delay_by_country_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median completion delay of finished projects per country and sector, and the share late."""
    a = filter_finished(table(spark, data_dir, "activities"))
    kept = a.where(F.col("country").isNotNull() & F.col("sector").isNotNull() & present("delay_years")).select(
        "country", "sector", "delay_years"
    )
    simple = kept.groupBy("country", "sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay_years").alias("mean_delay_years"),
        F.count_if(F.col("delay_years") > 0).alias("_late"),
    )
    med = exact_quantiles(kept, ["country", "sector"], "delay_years", [0.5], ["median_delay_years"]).drop("n")
    out = simple.join(med, ["country", "sector"])
    return out.select(
        "country",
        "sector",
        F.col("n").cast("bigint").alias("n"),
        "mean_delay_years",
        "median_delay_years",
        safe_ratio(F.col("_late"), F.col("n")).alias("share_late"),
    ).orderBy("country", "sector")


def approvals_by_year_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and approved value of projects per approval year and current status."""
    a = table(spark, data_dir, "activities").where(F.col("opened_at").isNotNull())
    return (
        a.groupBy(F.year("opened_at").cast("int").alias("year"), "status")
        .agg(
            F.count(F.lit(1)).alias("n_projects"),
            F.coalesce(F.sum(nan_to_null(F.col("value_usd"))), F.lit(0.0)).alias("approved_usd"),
        )
        .orderBy("year", "status")
    )


def monthly_opened_value(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Gap-filled monthly approved value of projects by approval month, within [start, end]."""
    a = filter_dates(table(spark, data_dir, "activities"), "opened_at", start, end)
    totals = period_totals(a.select("opened_at", "value_usd"), "opened_at", "value_usd", "month")
    return order_periods(totals.select("period_end", F.col("value_usd").cast("double").alias("value_usd")))


def completion_curve_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modality, the share of projects still unfinished at each age at which one finished (Kaplan-Meier).

    Running projects count until the age they have at the latest update.  Projects
    are first counted by age, so that a modality has no more rows than there are ages.
    """
    a = table(spark, data_dir, "activities")
    today = a.agg(F.to_date(F.max("last_updated"))).scalar()
    finished = F.col("status").isin(list(FINISHED_STATUSES)) & present("actual_years") & (F.col("actual_years") > 0)
    running = F.when(F.col("status") == "Implementation", F.datediff(today, F.to_date("opened_at")) / 365.25)
    ages = a.select("modality", F.when(finished, F.col("actual_years")).otherwise(running).alias("age_years"), finished.alias("finished"))
    counts = ages.where("age_years >= 0").groupBy("modality", "age_years").agg(F.count(F.lit(1)).alias("n"), F.count_if("finished").alias("n_finished"))
    by_age = Window.partitionBy("modality").orderBy("age_years")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing))).where("n_finished > 0")
    left = F.product(1 - F.col("n_finished") / F.col("n_at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("modality", "age_years", "n_at_risk", "n_finished", left.alias("unfinished_share")).orderBy("modality", "age_years")


# Reference SQL (DuckDB).
_FINISHED = "status IN ('Closed', 'Finalisation')"
_BOTH = "planned_years IS NOT NULL AND NOT isnan(planned_years) AND actual_years IS NOT NULL AND NOT isnan(actual_years)"

PLANNED_VS_ACTUAL_SQL = f"""
WITH k AS (
  SELECT activity_id, planned_years, actual_years,
         CASE WHEN sector IN ('Energy', 'Transport') THEN sector ELSE 'Otros' END AS sector_label, status
  FROM activities
  WHERE country IN ('Argentina', 'Bolivia (Plurinational State of)', 'Brazil', 'Paraguay', 'Uruguay')
    AND {_FINISHED} AND {_BOTH}
)
SELECT *, (SELECT max(greatest(planned_years, actual_years)) FROM k) AS axis_max FROM k
"""

PLANNED_VS_ACTUAL_REGION_SQL = f"""
WITH k AS (
  SELECT activity_id, planned_years, actual_years, 'Otros' AS sector_label, status
  FROM activities
  WHERE region = 'Andean Group' AND modality = 'Investment Loan' AND {_FINISHED} AND {_BOTH}
)
SELECT *, (SELECT max(greatest(planned_years, actual_years)) FROM k) AS axis_max FROM k
"""

FACET_OPTIONS_ACTIVITIES_SQL = """
SELECT DISTINCT 'region' AS facet, region AS value FROM activities WHERE region IS NOT NULL
UNION SELECT 'region', '5-FP'
UNION SELECT DISTINCT 'country', country FROM activities WHERE region = 'Southern Cone' AND country IS NOT NULL
UNION SELECT DISTINCT 'sector', sector FROM activities WHERE region = 'Southern Cone' AND sector IS NOT NULL
UNION SELECT DISTINCT 'modality', modality FROM activities WHERE region = 'Southern Cone' AND modality IS NOT NULL
"""


def _box_sql(values: str, keys: str) -> str:
    return f"""
WITH v AS ({values}),
q AS (SELECT {keys}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY {keys}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT {keys}, f.n, q1, median, q3,
       min(CASE WHEN x >= lf THEN x END) AS lower_whisker,
       max(CASE WHEN x <= hf THEN x END) AS upper_whisker,
       count(*) FILTER (WHERE x < lf OR x > hf) AS outliers
FROM v JOIN f USING ({keys})
GROUP BY {keys}, f.n, q1, median, q3
"""


DURATION_BY_MODALITY_SQL = _box_sql(
    """SELECT 'planned_years' AS measure, modality, planned_years AS x FROM activities
         WHERE modality IS NOT NULL AND planned_years IS NOT NULL AND NOT isnan(planned_years)
       UNION ALL
       SELECT 'delay_years', modality, delay_years FROM activities
         WHERE modality IS NOT NULL AND delay_years IS NOT NULL AND NOT isnan(delay_years)""",
    "measure, modality",
)

PORTFOLIO_SUMMARY_BY_COUNTRY_SQL = """
SELECT country, count(*) AS n_projects,
       count(*) FILTER (WHERE status = 'Pipeline') AS n_pipeline,
       count(*) FILTER (WHERE status = 'Implementation') AS n_active,
       count(*) FILTER (WHERE status IN ('Closed', 'Finalisation')) AS n_finished,
       coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0) AS approved_usd,
       avg(CASE WHEN NOT isnan(planned_years) THEN planned_years END) AS mean_planned_years
FROM activities GROUP BY country
"""

DELAY_BY_COUNTRY_SECTOR_SQL = """
SELECT country, sector, count(*) AS n, avg(delay_years) AS mean_delay_years,
       quantile_cont(delay_years, 0.5) AS median_delay_years,
       count(*) FILTER (WHERE delay_years > 0) / count(*) AS share_late
FROM activities
WHERE status IN ('Closed', 'Finalisation') AND country IS NOT NULL AND sector IS NOT NULL
  AND delay_years IS NOT NULL AND NOT isnan(delay_years)
GROUP BY country, sector
"""

APPROVALS_BY_YEAR_STATUS_SQL = """
SELECT CAST(year(opened_at) AS INT) AS year, status, count(*) AS n_projects,
       coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0) AS approved_usd
FROM activities WHERE opened_at IS NOT NULL GROUP BY ALL
"""

MONTHLY_OPENED_VALUE_SQL = """
WITH r AS (SELECT year(opened_at) * 12 + month(opened_at) - 1 AS mi, value_usd FROM activities WHERE opened_at IS NOT NULL),
span AS (SELECT min(mi) AS lo, max(mi) AS hi FROM r),
g AS (SELECT unnest(range(lo, hi + 1)) AS mi FROM span WHERE lo IS NOT NULL),
s AS (SELECT mi, sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END) AS v FROM r GROUP BY mi)
SELECT CAST(make_date(CAST((g.mi + 1) // 12 AS INT), CAST((g.mi + 1) % 12 + 1 AS INT), 1) - INTERVAL 1 DAY AS DATE) AS period_end,
       coalesce(s.v, 0.0) AS value_usd
FROM g LEFT JOIN s USING (mi)
"""

COMPLETION_CURVE_BY_MODALITY_SQL = """
WITH t AS (SELECT max(CAST(last_updated AS DATE)) AS today FROM activities),
r AS (SELECT modality, actual_years AS age, 1 AS f FROM activities WHERE status IN ('Closed', 'Finalisation') AND actual_years > 0 AND NOT isnan(actual_years)
  UNION ALL SELECT modality, date_diff('day', CAST(opened_at AS DATE), today) / 365.25, 0 FROM activities, t
            WHERE status = 'Implementation' AND opened_at IS NOT NULL AND CAST(opened_at AS DATE) <= today),
c AS (SELECT modality, age, count(*) AS n, sum(f) AS f FROM r GROUP BY 1, 2),
k AS (SELECT *, sum(n) OVER (PARTITION BY modality ORDER BY age DESC) AS n_at_risk FROM c)
SELECT modality, age AS age_years, CAST(n_at_risk AS BIGINT) AS n_at_risk, CAST(f AS BIGINT) AS n_finished,
       product(1 - f / n_at_risk) OVER (PARTITION BY modality ORDER BY age) AS unfinished_share FROM k WHERE f > 0
"""
