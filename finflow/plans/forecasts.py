"""Forecasts of monthly payments per recipient country, for liquidity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.functions.dates import month_number, period_end
from finflow.functions.numeric import nan_to_null, present
from finflow.operators.ledger import unique_payments
from finflow.plans.common import publish, table
from finflow.session import written

LEVEL_MONTHS = 24
SEASON_YEARS = 5


def monthly_payments(activities: DataFrame, disbursements: DataFrame) -> DataFrame:
    """``(country, month, paid_usd)``, written: payments by their project's country, months numbered from year 0."""
    paid = unique_payments(disbursements).where(F.col("paid_at").isNotNull() & present("value_usd"))
    # A project has one row a month before it meets its country.
    paid = paid.groupBy("activity_id", month_number("paid_at").alias("month")).agg(F.sum("value_usd").alias("paid_usd"))
    homes = activities.where(F.col("country").isNotNull()).select("activity_id", "country")
    return written(paid.join(homes, "activity_id").groupBy("country", "month").agg(F.sum("paid_usd").alias("paid_usd")))


def seasonal_forecast(monthly: DataFrame, start: int, months: int = 12) -> DataFrame:
    """``(country, month, forecast_usd)`` for ``months`` months from ``start`` on, from the months before.

    A country's level is the mean of its last two years without their most extreme
    tenths, so that single large payments don't carry on.  The level follows the
    seasons that all countries share, at half their strength: the usual part of a
    year that a month has had, by the median of five years.  Every table here has at
    most one row per country and month.
    """
    past = monthly.where(F.col("month") < start)
    age = F.lit(start - 1) - F.col("month")
    recent = F.sort_array(F.concat(
        F.collect_list(F.when(age < LEVEL_MONTHS, F.col("paid_usd"))),
        # Months without a payment count as zero, from the country's first payment on.
        F.array_repeat(F.lit(0.0), (F.least(F.max(age) + 1, F.lit(LEVEL_MONTHS)) - F.count_if(age < LEVEL_MONTHS)).cast("int"))))
    levels = past.groupBy("country").agg(recent.alias("recent")).withColumn("cut", F.floor(F.size("recent") / 10).cast("int"))
    kept = F.slice("recent", F.col("cut") + 1, F.size("recent") - 2 * F.col("cut"))
    levels = levels.select("country", (F.aggregate(kept, F.lit(0.0), lambda s, x: s + x) / F.size(kept)).alias("level"))
    totals = past.where(age < 12 * SEASON_YEARS).groupBy("month").agg(F.sum("paid_usd").alias("paid_usd")).select(
        F.floor(age / 12).alias("year"), F.pmod("month", F.lit(12)).alias("season"), "paid_usd")
    years = totals.groupBy("year").agg((F.sum("paid_usd") / 12).alias("usual")).where("usual > 0")
    seasons = totals.join(years, "year").groupBy("season").agg(F.median(F.col("paid_usd") / F.col("usual")).alias("part"))
    ahead = levels.select("*", F.explode(F.sequence(F.lit(start), F.lit(start + months - 1))).alias("month"))
    strength = (1 + F.greatest(F.coalesce("part", F.lit(1.0)), F.lit(0.0))) / 2
    return ahead.withColumn("season", F.pmod("month", F.lit(12))).join(seasons, "season", "left").select(
        "country", "month", (F.col("level") * strength).alias("forecast_usd"))


def forecast_disbursements_by_country(spark: SparkSession, data_dir: str, out_dir: str | None = None, held_out: int = 2023) -> DataFrame:
    """Forecasts of the year ``held_out`` from what was paid before it, beside what was paid in it.

    Also writes the forecasts of the twelve months after the last payment, and the
    error of this year's forecasts next to that of repeating the year before.
    """
    monthly = monthly_payments(table(spark, data_dir, "activities"), table(spark, data_dir, "disbursements"))
    end = period_end("month", "month").alias("period_end")
    last = monthly.agg(F.max("month")).first()[0]
    if last is not None:
        publish(seasonal_forecast(monthly, last + 1).select("country", end, "forecast_usd"), data_dir, out_dir, "disbursement_forecast")
    year_before = monthly.select("country", (F.col("month") + 12).alias("month"), F.col("paid_usd").alias("repeated_usd"))
    judged = written(seasonal_forecast(monthly, 12 * held_out).join(monthly, ["country", "month"], "left").join(
        year_before, ["country", "month"], "left").na.fill(0.0, ["paid_usd", "repeated_usd"]))
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("paid_usd")))
    publish(judged.agg(off("forecast_usd").alias("error_usd"), off("repeated_usd").alias("repeated_error_usd"), F.count(F.lit(1)).alias("n")),
            data_dir, out_dir, "disbursement_forecast_errors")
    return judged.select("country", end, F.col("paid_usd").alias("actual_usd"), "forecast_usd").orderBy("country", "period_end")
