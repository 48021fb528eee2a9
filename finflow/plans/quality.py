"""Data-quality jobs: validation with quarantine, date parsing reports, duplicates and label audits.

Checks
against activities use the set of unknown project ids, found by aggregating
commitments per project first.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finflow.functions.dates import iso_date, strict_iso_date
from finflow.functions.numeric import present
from finflow.operators.quality import copies, keep_once, left_join_spread, trim_space
from finflow.operators.selection import FINISHED_STATUSES
from finflow.plans.common import SQL_TXN_ON, table
from finflow.session import published_dir

DATE_SPAN = ("1995-01-01", "2024-12-31")


def _out(spark: SparkSession, data_dir: str, out_dir: str | None, name: str) -> str:
    return posixpath.join(out_dir, name) if out_dir else published_dir(spark, data_dir, "tables", name)


def commitment_checks(commitments: DataFrame, countries: DataFrame, activities: DataFrame):
    """Commitments with a parsed date and flags, plus the list of named checks."""
    c = commitments.withColumn("txn_on", iso_date("txn_date"))
    names = countries.select(F.col("country_name").alias("_known_country")).distinct()
    c = c.join(names, c["country"] == names["_known_country"], "left")
    unknown_ids = commitments.select("activity_id").distinct().join(activities.select("activity_id"), "activity_id", "left_anti")
    # A project can hold a large share of all commitments, so each id is matched in several places.
    c = left_join_spread(
        c, unknown_ids.withColumn("_unknown_activity", F.lit(True)), "activity_id", ["txn_ref", "txn_date", "value_usd", "published_at"])
    lo, hi = DATE_SPAN
    checks = [
        ("bad_date", F.col("txn_on").isNull()),
        ("date_out_of_span", F.col("txn_on").isNotNull() & ((F.col("txn_on") < F.lit(lo).cast("date")) | (F.col("txn_on") > F.lit(hi).cast("date")))),
        ("missing_amount", ~F.coalesce(present("value_usd"), F.lit(False))),
        ("unknown_country", F.col("_known_country").isNull()),
        ("unknown_activity", F.coalesce(F.col("_unknown_activity"), F.lit(False))),
    ]
    return c, checks


def validate_commitments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every received commitment; write clean rows with a parsed date and the quarantine.

    Returns the quarantine: one row per (failing row, failed check).
    """
    commitments = table(spark, data_dir, "commitments")
    stored = commitments.columns
    flagged, checks = commitment_checks(commitments, table(spark, data_dir, "countries"), table(spark, data_dir, "activities"))
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))
    checked = _out(spark, data_dir, out_dir, "commitments_checked")
    flagged.select(*stored, "txn_on", reasons.alias("reasons")).write.mode("overwrite").parquet(checked)
    rows = spark.read.parquet(checked)
    rows.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(_out(spark, data_dir, out_dir, "commitments_clean"))
    target = _out(spark, data_dir, out_dir, "commitments_quarantine")
    rows.select(*stored, F.explode("reasons").alias("reason")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def parse_commitment_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every distinct transaction date text with its parsed date and row count.

    In strict mode an unreadable non-NULL text fails the job instead.
    """
    c = table(spark, data_dir, "commitments")
    texts = c.groupBy("txn_date").agg(F.count(F.lit(1)).alias("n_rows"))
    parse = strict_iso_date if strict else iso_date
    return texts.select(
        "txn_date",
        parse("txn_date").alias("txn_on"),
        iso_date("txn_date").isNotNull().alias("readable"),
        "n_rows",
    ).orderBy("txn_date")


def distinct_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commitments with exact repeats collapsed, counting the copies received."""
    return copies(table(spark, data_dir, "commitments"))


def dedupe_disbursements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each payment once, dropping the feed's re-deliveries; return the written table."""
    d = table(spark, data_dir, "disbursements")
    target = _out(spark, data_dir, out_dir, "disbursements_dedup")
    keep_once(d, "disbursement_id").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*d.columns)


def activity_checks(activities: DataFrame, countries: DataFrame):
    a = activities
    ref = countries.select(F.col("country_name").alias("_cn"), F.col("region").alias("_cregion"))
    a = a.join(ref, a["country"] == ref["_cn"], "left")
    planned, actual, delay = present("planned_years"), present("actual_years"), present("delay_years")
    lat_p, lon_p = present("lat"), present("lon")
    lat, lon = F.col("lat"), F.col("lon")
    off_globe = (lat_p & ((lat < -90) | (lat > 90))) | (lon_p & ((lon < -180) | (lon > 180)))
    both_zero = lat_p & lon_p & (lat == 0) & (lon == 0)
    gap = F.abs(F.col("delay_years") - (F.col("actual_years") - F.col("planned_years")))
    checks = [
        ("finished_without_actual", F.col("status").isin(list(FINISHED_STATUSES)) & ~actual, "actual_years is missing"),
        ("planned_not_positive", planned & (F.col("planned_years") <= 0), "planned_years <= 0"),
        ("delay_mismatch", delay & planned & actual & (gap > 0.005), "delay differs from actual - planned"),
        ("delay_without_duration", delay & (~planned | ~actual), "delay present without both durations"),
        ("bad_coordinates", (lat_p | lon_p) & (off_globe | both_zero), "coordinates off the globe or at (0, 0)"),
        (
            "region_mismatch",
            F.col("_cn").isNotNull() & F.col("region").isNotNull() & (F.col("region") != F.col("_cregion")),
            "region differs from the country's region",
        ),
    ]
    return a, checks


def validate_activities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag project records breaking consistency rules; write them to a quarantine table."""
    a, checks = activity_checks(table(spark, data_dir, "activities"), table(spark, data_dir, "countries"))
    entries = F.array_compact(
        F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.struct(F.lit(n).alias("rule"), F.lit(d).alias("detail"))) for n, failed, d in checks])
    )
    flagged = a.select("activity_id", F.explode(entries).alias("f")).select("activity_id", "f.rule", "f.detail")
    target = _out(spark, data_dir, out_dir, "activities_quarantine")
    flagged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def country_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commitment country labels not in the reference list, with the name they most likely mean."""
    c = table(spark, data_dir, "commitments").where(F.col("country").isNotNull())
    labels = c.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
    countries = table(spark, data_dir, "countries")
    names = countries.select(F.col("country_name"))
    unmatched = labels.join(names, labels["country"] == names["country_name"], "left_anti")
    keyed = countries.select(F.lower(trim_space("country_name")).alias("_k"), F.col("country_name").alias("matched_name"))
    out = unmatched.withColumn("_k", F.lower(trim_space("country"))).join(keyed, "_k", "left")
    return out.select("country", "n_rows", "matched_name").orderBy("country")


def identifier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects whose identifier collides with another once white space and case are ignored."""
    a = table(spark, data_dir, "activities").select("activity_id", "iati_identifier")
    norm = a.withColumn("normalised", F.upper(trim_space("iati_identifier")))
    counted = norm.withColumn("n_sharing", F.count(F.lit(1)).over(Window.partitionBy("normalised")))
    return counted.where((F.col("n_sharing") > 1) | (F.col("iati_identifier") != F.col("normalised"))).select(
        "activity_id", "iati_identifier", "normalised", F.col("n_sharing").cast("bigint")
    ).orderBy("activity_id")


# Reference SQL (DuckDB).
PARSE_COMMITMENT_DATES_SQL = f"""
SELECT txn_date, {SQL_TXN_ON} AS txn_on, ({SQL_TXN_ON}) IS NOT NULL AS readable, count(*) AS n_rows
FROM commitments GROUP BY txn_date
"""

DISTINCT_COMMITMENTS_SQL = """
SELECT *, count(*) AS n_copies FROM commitments GROUP BY ALL
"""

DEDUPE_DISBURSEMENTS_SQL = "SELECT DISTINCT * FROM disbursements"

VALIDATE_COMMITMENTS_SQL = f"""
WITH c AS (SELECT *, {SQL_TXN_ON} AS d FROM commitments),
f AS (
  SELECT c.* EXCLUDE (d), unnest(list_filter([
      CASE WHEN d IS NULL THEN 'bad_date' END,
      CASE WHEN d < DATE '1995-01-01' OR d > DATE '2024-12-31' THEN 'date_out_of_span' END,
      CASE WHEN value_usd IS NULL OR isnan(value_usd) THEN 'missing_amount' END,
      CASE WHEN country IS NULL OR country NOT IN (SELECT country_name FROM countries) THEN 'unknown_country' END,
      CASE WHEN activity_id NOT IN (SELECT activity_id FROM activities) THEN 'unknown_activity' END
  ], lambda x: x IS NOT NULL)) AS reason
  FROM c
)
SELECT * FROM f
"""

VALIDATE_ACTIVITIES_SQL = """
WITH a AS (
  SELECT a.*, k.region AS cregion, k.country_name AS cn,
         planned_years IS NOT NULL AND NOT isnan(planned_years) AS pp,
         actual_years IS NOT NULL AND NOT isnan(actual_years) AS ap,
         delay_years IS NOT NULL AND NOT isnan(delay_years) AS dp,
         lat IS NOT NULL AND NOT isnan(lat) AS lap, lon IS NOT NULL AND NOT isnan(lon) AS lop
  FROM activities a LEFT JOIN countries k ON a.country = k.country_name
)
SELECT activity_id, rule, CASE rule
    WHEN 'finished_without_actual' THEN 'actual_years is missing'
    WHEN 'planned_not_positive' THEN 'planned_years <= 0'
    WHEN 'delay_mismatch' THEN 'delay differs from actual - planned'
    WHEN 'delay_without_duration' THEN 'delay present without both durations'
    WHEN 'bad_coordinates' THEN 'coordinates off the globe or at (0, 0)'
    ELSE 'region differs from the country''s region' END AS detail FROM (
  SELECT activity_id, unnest(list_filter([
    CASE WHEN status IN ('Closed', 'Finalisation') AND NOT ap THEN 'finished_without_actual' END,
    CASE WHEN pp AND planned_years <= 0 THEN 'planned_not_positive' END,
    CASE WHEN dp AND pp AND ap AND abs(delay_years - (actual_years - planned_years)) > 0.005 THEN 'delay_mismatch' END,
    CASE WHEN dp AND (NOT pp OR NOT ap) THEN 'delay_without_duration' END,
    CASE WHEN (lap OR lop) AND ((lap AND (lat < -90 OR lat > 90)) OR (lop AND (lon < -180 OR lon > 180))
                                OR (lap AND lop AND lat = 0 AND lon = 0)) THEN 'bad_coordinates' END,
    CASE WHEN cn IS NOT NULL AND region IS NOT NULL AND region <> cregion THEN 'region_mismatch' END
  ], lambda x: x IS NOT NULL)) AS rule FROM a)
"""

COUNTRY_LABEL_AUDIT_SQL = """
SELECT country, count(*) AS n_rows,
       (SELECT min(country_name) FROM countries k WHERE lower(trim(k.country_name)) = lower(trim(c.country))) AS matched_name
FROM commitments c
WHERE country IS NOT NULL AND country NOT IN (SELECT country_name FROM countries)
GROUP BY country
"""

IDENTIFIER_AUDIT_SQL = """
SELECT activity_id, iati_identifier, normalised, n_sharing FROM (
  SELECT activity_id, iati_identifier, upper(trim(iati_identifier)) AS normalised,
         count(*) OVER (PARTITION BY upper(trim(iati_identifier))) AS n_sharing
  FROM activities)
WHERE n_sharing > 1 OR iati_identifier <> normalised
"""
