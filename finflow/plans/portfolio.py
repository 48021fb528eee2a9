"""Published tables and follow-up lists that bring projects, commitments and payments together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.functions.numeric import is_floating, nan_to_null
from finflow.operators.ledger import committed_by_activity, unique_payments
from finflow.operators.quality import trim_space
from finflow.operators.stats import exact_quantiles
from finflow.plans.common import SQL_TXN_ON, dated_commitments, publish, table, with_txn_on
from finflow.session import written


def _amount(name: str) -> Column:
    return F.coalesce(F.sum(nan_to_null("value_usd")), F.lit(0.0)).alias(name)


def conform_commitments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write commitments with readable dates, one spelling per country and labels filled from the project.

    A row's country is looked up in the reference list by its name (whatever its case
    and surrounding white space), then by its code, then by the name that its project has.
    """
    countries = table(spark, data_dir, "countries")
    entry = F.min_by(F.struct("country_name", "country_code", "region"), "country_code")
    by_name = countries.groupBy(F.lower(trim_space("country_name")).alias("_name")).agg(entry.alias("_by_name"))
    by_code = countries.groupBy(F.col("country_code").alias("_code")).agg(entry.alias("_by_code"))
    by_label = countries.groupBy(F.col("country_name").alias("_label")).agg(entry.alias("_by_project"))
    projects = table(spark, data_dir, "activities").select(
        "activity_id", F.col("country").alias("_label"), F.col("modality").alias("_modality"), F.col("sector").alias("_sector"))

    c = table(spark, data_dir, "commitments")
    stored = c.columns
    c = c.withColumn("_name", F.lower(trim_space("country"))).join(by_name, "_name", "left")
    c = c.join(by_code, c["country_code"] == by_code["_code"], "left")
    c = with_txn_on(c).select(*stored, "txn_on", F.coalesce("_by_name", "_by_code").alias("_entry"))
    # Only rows that lack something travel to their project; adaptive execution splits up a project with very many.
    lacking = F.col("_entry").isNull() | F.col("modality").isNull() | F.col("sector").isNull()
    filled = c.where(lacking).join(projects, "activity_id", "left").join(by_label, "_label", "left")
    c = c.where(~lacking).unionByName(filled.drop("_label"), allowMissingColumns=True)
    found = F.coalesce("_entry", "_by_project")
    repaired = {
        "region": F.when(found.isNotNull(), found["region"]).otherwise(F.col("region")),
        "country": F.coalesce(found["country_name"], "country"),
        "country_code": F.coalesce(found["country_code"], "country_code"),
        "modality": F.coalesce("modality", "_modality"),
        "sector": F.coalesce("sector", "_sector"),
        "currency": F.upper("currency"),
    }
    columns = [F.col("txn_on") if x == "txn_date" else repaired.get(x, F.col(x)).alias(x) for x in stored]
    return publish(c.select(columns), data_dir, out_dir, "commitments_conformed")


#: How far from its country's centre a project can lie, in degrees.
COUNTRY_RADIUS = 20.0


def conform_activities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write projects with one spelling per country, its region, a delay that matches the durations and plausible coordinates.

    A country is looked up by its name (whatever its case and surrounding white space),
    then by its code.  Coordinates too far from its centre are exchanged if that puts them
    right, and replaced by the centre otherwise; ``location`` says which.  Projects of
    unknown countries keep what they have.
    """
    countries = table(spark, data_dir, "countries")
    entry = F.min_by(F.struct(*countries.columns), "country_code")
    by_name = countries.groupBy(F.lower(trim_space("country_name")).alias("_name")).agg(entry.alias("_by_name"))
    by_code = countries.groupBy(F.col("country_code").alias("_code")).agg(entry.alias("_by_code"))
    a = table(spark, data_dir, "activities")
    stored = a.columns
    a = a.withColumn("_name", F.lower(trim_space("country"))).join(by_name, "_name", "left")
    a = a.join(by_code, a["country_code"] == by_code["_code"], "left").withColumn("_entry", F.coalesce("_by_name", "_by_code"))
    found = F.col("_entry")

    def fits(lat: str, lon: str) -> Column:
        away = F.pow(F.col(lat) - found["centroid_lat"], 2) + F.pow(F.col(lon) - found["centroid_lon"], 2)
        return F.coalesce(nan_to_null(away) <= COUNTRY_RADIUS**2, F.lit(False))

    a = a.withColumn("location", F.when(found.isNull() | fits("lat", "lon"), "stored").when(fits("lon", "lat"), "swapped").otherwise("country"))
    place = lambda same, other, centre: F.when(F.col("location") == "stored", F.col(same)).when(
        F.col("location") == "swapped", F.col(other)).otherwise(found[centre])
    repaired = {
        "region": F.coalesce(found["region"], "region"),
        "country": F.coalesce(found["country_name"], "country"),
        "country_code": F.coalesce(found["country_code"], "country_code"),
        "delay_years": F.coalesce(nan_to_null(F.col("actual_years") - F.col("planned_years")), "delay_years"),
        "lat": place("lat", "lon", "centroid_lat"),
        "lon": place("lon", "lat", "centroid_lon"),
    }
    columns = [repaired.get(x, F.col(x)).alias(x) for x in stored]
    return publish(a.select(*columns, "location"), data_dir, out_dir, "activities_conformed")


def publish_project_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each project's committed, paid and remaining amount for every month in which money moved."""
    c = dated_commitments(table(spark, data_dir, "commitments"), need_value=False)
    p = unique_payments(table(spark, data_dir, "disbursements")).where(F.col("paid_at").isNotNull())
    month = lambda day: F.last_day(F.to_date(day)).alias("period_end")
    committed = c.groupBy("activity_id", month("txn_on")).agg(_amount("committed_usd"), F.lit(0.0).alias("disbursed_usd"))
    paid = p.groupBy("activity_id", month("paid_at")).agg(F.lit(0.0).alias("committed_usd"), _amount("disbursed_usd"))
    months = committed.unionByName(paid).groupBy("activity_id", "period_end").agg(
        F.sum("committed_usd").alias("committed_usd"), F.sum("disbursed_usd").alias("disbursed_usd"))
    # A project has at most one row per calendar month here.
    so_far = Window.partitionBy("activity_id").orderBy("period_end").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum("committed_usd").over(so_far) - F.sum("disbursed_usd").over(so_far)
    return publish(months.withColumn("balance_usd", balance), data_dir, out_dir, "project_balances")


def publish_country_fact_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write yearly approved, committed and paid amounts per country of the projects, one row per measure."""
    projects = table(spark, data_dir, "activities")
    c = dated_commitments(table(spark, data_dir, "commitments"), need_value=False)
    p = unique_payments(table(spark, data_dir, "disbursements")).where(F.col("paid_at").isNotNull())

    def yearly(rows: DataFrame, key: str, day: str, measure: str) -> DataFrame:
        return rows.groupBy(key, F.year(day).alias("year")).agg(
            F.count(F.lit(1)).alias("n_rows"), _amount("value_usd")).withColumn("measure", F.lit(measure))

    home = projects.select("activity_id", "country")
    series = yearly(projects.where(F.col("opened_at").isNotNull()), "country", "opened_at", "approved")
    for rows, day, measure in ((c, "txn_on", "committed"), (p, "paid_at", "disbursed")):
        series = series.unionByName(yearly(rows, "activity_id", day, measure).join(home, "activity_id").drop("activity_id"))
    measures = ("approved", "committed", "disbursed")
    sums = [F.struct(
        F.lit(m).alias("measure"),
        F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n_rows"))), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("value_usd"))), F.lit(0.0)).alias("value_usd")) for m in measures]
    sheets = series.groupBy("country", "year").agg(F.array(*sums).alias("m")).select("country", "year", F.inline("m"))
    return publish(sheets, data_dir, out_dir, "country_fact_sheets")


def suspect_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commitments whose amount is far above what their modality usually has, on a logarithmic scale."""
    c = table(spark, data_dir, "commitments")
    size = F.abs(nan_to_null("value_usd"))
    judged = c.where((size > 0) & F.col("modality").isNotNull()).withColumn("_size", F.log10(size))
    quartiles = exact_quantiles(judged, ["modality"], "_size", (0.25, 0.75), ["q1", "q3"])
    fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    totals = judged.groupBy("modality").agg(F.sum(size).alias("_total"))
    limits = written(quartiles.select("modality", fence.alias("_fence")).join(totals, "modality"))
    return judged.join(limits, "modality").where(F.col("_size") > F.col("_fence")).select(
        *c.columns, F.pow(F.lit(10.0), "_fence").alias("limit_usd"), (100.0 * size / F.col("_total")).alias("share_pct"))


def stalled_projects(spark: SparkSession, data_dir: str, idle_days: int = 365) -> DataFrame:
    """Projects in implementation with money left to pay out and no payment for over ``idle_days`` days."""
    payments = table(spark, data_dir, "disbursements")
    today = payments.agg(F.to_date(F.max("recorded_at"))).scalar()
    paid = unique_payments(payments).groupBy("activity_id").agg(
        _amount("disbursed_usd"), F.to_date(F.max("paid_at")).alias("last_paid_on"))
    running = table(spark, data_dir, "activities").where(F.col("status") == "Implementation")
    committed = committed_by_activity(table(spark, data_dir, "commitments"))
    balances = running.join(committed, "activity_id", "left").join(paid, "activity_id", "left")
    return balances.select(
        "activity_id", "title", "country",
        (F.coalesce("committed_usd", F.lit(0.0)) - F.coalesce("disbursed_usd", F.lit(0.0))).alias("balance_usd"),
        "last_paid_on",
        F.datediff(today, F.coalesce("last_paid_on", F.to_date("opened_at"))).alias("days_idle"),
    ).where((F.col("balance_usd") > 0) & (F.col("days_idle") > idle_days))


def disbursement_curve_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per approval year and project age: the share of commitments paid out up to that age."""
    payments = table(spark, data_dir, "disbursements")
    last = payments.agg(F.max(F.year("paid_at"))).scalar()
    projects = table(spark, data_dir, "activities").where(F.col("opened_at").isNotNull()).select(
        "activity_id", F.year("opened_at").alias("vintage"))
    cohorts = projects.join(committed_by_activity(table(spark, data_dir, "commitments")), "activity_id", "left").groupBy("vintage").agg(
        F.coalesce(F.sum("committed_usd"), F.lit(0.0)).alias("committed_usd"))
    paid = unique_payments(payments).where(F.col("paid_at").isNotNull()).groupBy(
        "activity_id", F.year("paid_at").alias("year")).agg(_amount("paid_usd"))
    paid = paid.join(projects, "activity_id").groupBy(
        "vintage", F.greatest(F.col("year") - F.col("vintage"), F.lit(0)).alias("age")).agg(F.sum("paid_usd").alias("paid_usd"))
    ages = cohorts.withColumn("_last", last).where(F.col("vintage") <= F.col("_last")).select(
        "vintage", "committed_usd", F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("vintage"))).alias("age"))
    so_far = Window.partitionBy("vintage").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    curve = ages.join(paid, ["vintage", "age"], "left").withColumn(
        "disbursed_usd", F.coalesce(F.sum("paid_usd").over(so_far), F.lit(0.0)))
    ratio = F.when(F.col("committed_usd") > 0, F.col("disbursed_usd") / F.col("committed_usd"))
    return curve.select("vintage", "age", "committed_usd", "disbursed_usd", ratio.alias("disbursed_ratio")).orderBy("vintage", "age")


def field_completeness_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many projects of each country lack a value, for every field of a project."""
    a = table(spark, data_dir, "activities")
    gaps = []
    for field in a.schema:
        if field.name != "country":
            value = F.col(field.name)
            gone = value.isNull() | F.isnan(value) if is_floating(field.dataType) else value.isNull()
            gaps.append(F.struct(F.lit(field.name).alias("column_name"), F.count_if(gone).alias("n_missing")))
    counts = a.groupBy("country").agg(F.count(F.lit(1)).alias("n_projects"), F.array(*gaps).alias("gaps"))
    return counts.select("country", "n_projects", F.inline("gaps")).select(
        "country", "column_name", "n_projects", "n_missing", (100.0 * F.col("n_missing") / F.col("n_projects")).alias("missing_pct"))


# Reference SQL (DuckDB).
_AMOUNT = "coalesce(sum(CASE WHEN NOT isnan(value_usd) THEN value_usd END), 0.0)"
_PAYMENTS = "(SELECT DISTINCT * FROM disbursements)"
_DATED = f"(SELECT *, {SQL_TXN_ON} AS txn_on FROM commitments)"

CONFORM_COMMITMENTS_SQL = f"""
SELECT c.activity_id, txn_ref, txn_on, coalesce(n.region, k.region, p.region, c.region) AS region,
       coalesce(n.country_name, k.country_name, p.country_name, c.country) AS country,
       coalesce(n.country_code, k.country_code, p.country_code, c.country_code) AS country_code,
       coalesce(c.modality, a.modality) AS modality, coalesce(c.sector, a.sector) AS sector,
       c.value_usd, upper(currency) AS currency, published_at
FROM {_DATED} c LEFT JOIN activities a USING (activity_id)
LEFT JOIN countries n ON lower(trim(n.country_name)) = lower(trim(c.country))
LEFT JOIN countries k ON k.country_code = c.country_code LEFT JOIN countries p ON p.country_name = a.country
"""

CONFORM_ACTIVITIES_SQL = """
WITH e AS (SELECT a.*, coalesce(n, k) AS e FROM activities a
  LEFT JOIN (SELECT lower(trim(country_name)) AS name, arg_min(countries, country_code) AS n FROM countries GROUP BY 1) ON name = lower(trim(a.country))
  LEFT JOIN (SELECT country_code AS code, arg_min(countries, country_code) AS k FROM countries GROUP BY 1) ON code = a.country_code),
d AS (SELECT *, pow(lat - e.centroid_lat, 2) + pow(lon - e.centroid_lon, 2) AS d1, pow(lon - e.centroid_lat, 2) + pow(lat - e.centroid_lon, 2) AS d2 FROM e),
l AS (SELECT *, CASE WHEN e IS NULL OR d1 <= 400 THEN 'stored' WHEN d2 <= 400 THEN 'swapped' ELSE 'country' END AS location FROM d)
SELECT activity_id, iati_identifier, title, coalesce(e.region, region) AS region, coalesce(e.country_name, country) AS country,
  coalesce(e.country_code, country_code) AS country_code, sector, modality, status, planned_years, actual_years,
  CASE WHEN isnan(actual_years - planned_years) IS NOT FALSE THEN delay_years ELSE actual_years - planned_years END AS delay_years, opened_at, value_usd,
  CASE location WHEN 'stored' THEN lat WHEN 'swapped' THEN lon ELSE e.centroid_lat END AS lat,
  CASE location WHEN 'stored' THEN lon WHEN 'swapped' THEN lat ELSE e.centroid_lon END AS lon, last_updated, location
FROM l
"""

PUBLISH_PROJECT_BALANCES_SQL = f"""
WITH m AS (SELECT activity_id, last_day(txn_on) AS period_end, {_AMOUNT} AS c, 0.0 AS d FROM {_DATED} WHERE txn_on IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT activity_id, last_day(paid_at), 0.0, {_AMOUNT} FROM {_PAYMENTS} WHERE paid_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT activity_id, period_end, sum(c) AS committed_usd, sum(d) AS disbursed_usd FROM m GROUP BY 1, 2)
SELECT *, sum(committed_usd) OVER w - sum(disbursed_usd) OVER w AS balance_usd FROM s
WINDOW w AS (PARTITION BY activity_id ORDER BY period_end)
"""

PUBLISH_COUNTRY_FACT_SHEETS_SQL = f"""
WITH r AS (SELECT country, year(opened_at) AS year, 'approved' AS measure, value_usd FROM activities WHERE opened_at IS NOT NULL
  UNION ALL SELECT a.country, year(txn_on), 'committed', c.value_usd FROM {_DATED} c JOIN activities a USING (activity_id) WHERE txn_on IS NOT NULL
  UNION ALL SELECT a.country, year(paid_at), 'disbursed', d.value_usd FROM {_PAYMENTS} d JOIN activities a USING (activity_id) WHERE paid_at IS NOT NULL),
g AS (SELECT country, year, unnest(['approved', 'committed', 'disbursed']) AS measure FROM (SELECT DISTINCT country, year FROM r))
SELECT g.country, CAST(g.year AS INT) AS year, g.measure, count(r.measure) AS n_rows, {_AMOUNT} AS value_usd
FROM g LEFT JOIN r ON g.country IS NOT DISTINCT FROM r.country AND g.year = r.year AND g.measure = r.measure GROUP BY ALL
"""

SUSPECT_AMOUNTS_SQL = """
WITH r AS (SELECT *, log10(abs(value_usd)) AS s FROM commitments WHERE value_usd <> 0 AND NOT isnan(value_usd) AND modality IS NOT NULL),
q AS (SELECT modality, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.75) AS q3, sum(abs(value_usd)) AS t FROM r GROUP BY 1)
SELECT r.* EXCLUDE (s), pow(10, q3 + 1.5 * (q3 - q1)) AS limit_usd, 100 * abs(value_usd) / t AS share_pct
FROM r JOIN q USING (modality) WHERE s > q3 + 1.5 * (q3 - q1)
"""

STALLED_PROJECTS_SQL = f"""
WITH c AS (SELECT activity_id, {_AMOUNT} AS c FROM commitments GROUP BY 1),
d AS (SELECT activity_id, {_AMOUNT} AS d, CAST(max(paid_at) AS DATE) AS last_paid_on FROM {_PAYMENTS} GROUP BY 1),
b AS (SELECT activity_id, title, country, coalesce(c, 0.0) - coalesce(d, 0.0) AS balance_usd, last_paid_on,
        CAST(date_diff('day', coalesce(last_paid_on, CAST(opened_at AS DATE)), (SELECT CAST(max(recorded_at) AS DATE) FROM disbursements)) AS INT) AS days_idle
      FROM activities LEFT JOIN c USING (activity_id) LEFT JOIN d USING (activity_id) WHERE status = 'Implementation')
SELECT * FROM b WHERE balance_usd > 0 AND days_idle > 365
"""

DISBURSEMENT_CURVE_BY_VINTAGE_SQL = f"""
WITH a AS (SELECT activity_id, year(opened_at) AS vintage FROM activities WHERE opened_at IS NOT NULL),
c AS (SELECT vintage, {_AMOUNT} AS committed_usd FROM a LEFT JOIN commitments USING (activity_id) GROUP BY 1),
g AS (SELECT *, unnest(range((SELECT max(year(paid_at)) FROM disbursements) - vintage + 1)) AS age FROM c),
d AS (SELECT vintage, greatest(year(paid_at) - vintage, 0) AS age, value_usd FROM {_PAYMENTS} JOIN a USING (activity_id) WHERE paid_at IS NOT NULL),
s AS (SELECT g.vintage, g.age, committed_usd, {_AMOUNT} AS disbursed_usd
      FROM g LEFT JOIN d ON d.vintage = g.vintage AND d.age <= g.age GROUP BY 1, 2, 3)
SELECT CAST(vintage AS INT) AS vintage, CAST(age AS INT) AS age, committed_usd, disbursed_usd,
       CASE WHEN committed_usd > 0 THEN disbursed_usd / committed_usd END AS disbursed_ratio FROM s
"""

FIELD_COMPLETENESS_BY_COUNTRY_SQL = """
WITH t AS (SELECT country, count(*) AS n_projects, count_if(coalesce(CAST(COLUMNS(* EXCLUDE (country)) AS VARCHAR), 'nan') = 'nan')
           FROM activities GROUP BY country),
u AS (FROM (SELECT * FROM t) UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE (country, n_projects)))))
SELECT country, column_name, n_projects, n_missing, 100 * n_missing / n_projects AS missing_pct FROM u
"""
