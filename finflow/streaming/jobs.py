"""Streaming versions of the commitment and payment jobs."""

from __future__ import annotations

import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finflow.functions.dates import iso_date, period_end, period_label, quarter_index
from finflow.functions.numeric import nan_to_null, present
from finflow.operators.periods import gap_fill
from finflow.sources.tables import SCHEMAS


def read_feed(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir`` with the table's declared schema.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint_dir: str, available_now: bool, name: str | None):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _publish_each_batch(out_dir: str, finish=None):
    """foreachBatch sink that publishes the batch's complete result as the table's newest version.

    The version is named only once it is whole, so readers always find a complete table.
    A batch that is run again after a failure publishes the same rows again.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        version = time.time_ns()
        (finish(batch) if finish else batch).write.parquet(posixpath.join(out_dir, "tables", str(version)))
        named = batch.sparkSession.range(version, version + 1, 1, 1)
        named.write.mode("append").parquet(posixpath.join(out_dir, "versions"))

    return write


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of a table that is published anew with each batch."""
    version = spark.read.parquet(posixpath.join(out_dir, "versions")).agg(F.max("id")).first()[0]
    return spark.read.parquet(posixpath.join(out_dir, "tables", str(version)))


def commitment_totals_query(stream: DataFrame) -> DataFrame:
    """Running totals per transaction year and country; late rows update their own year."""
    dated = stream.withColumn("txn_on", iso_date("txn_date")).where(F.col("txn_on").isNotNull())
    return dated.groupBy(F.year("txn_on").cast("int").alias("year"), "country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(nan_to_null(F.col("value_usd"))), F.lit(0.0)).alias("value_usd"),
    )


def start_commitment_totals(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, name=None) -> StreamingQuery:
    """Keep the (year, country) totals table current; the whole table is republished per batch."""
    q = commitment_totals_query(stream)
    writer = q.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(out_dir))
    return _start(writer, checkpoint_dir, available_now, name)


def quarter_sums_query(stream: DataFrame) -> DataFrame:
    """Per calendar quarter index: running sum of kept commitments."""
    kept = stream.withColumn("txn_on", iso_date("txn_date")).where(F.col("txn_on").isNotNull() & present("value_usd"))
    return kept.groupBy(quarter_index(F.col("txn_on")).alias("_idx")).agg(F.sum("value_usd").alias("value_usd"))


def _quarter_table(sums: DataFrame) -> DataFrame:
    filled = gap_fill(sums, "_idx", [], ["value_usd"])
    end = period_end(F.col("_idx"), "quarter")
    return filled.select(
        end.alias("period_end"),
        period_label(end, "quarter").alias("period"),
        F.col("value_usd").cast("double").alias("value_usd"),
        (F.col("value_usd") / F.lit(1e6)).alias("value_usd_millions"),
    )


def start_flows_by_quarter(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, name=None) -> StreamingQuery:
    """Maintain the gap-filled quarterly totals incrementally; a late row may extend either end."""
    q = quarter_sums_query(stream)
    writer = q.writeStream.outputMode("complete").foreachBatch(_publish_each_batch(out_dir, _quarter_table))
    return _start(writer, checkpoint_dir, available_now, name)


def start_payment_dedup(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, name=None) -> StreamingQuery:
    """Append each payment once: seen payment ids live in the checkpointed state.

    Re-deliveries may arrive years later, so the seen-id state is kept without
    expiry; on large feeds run with the RocksDB state store provider.
    """
    q = stream.dropDuplicates(["disbursement_id"])
    writer = q.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint_dir, available_now, name)


def start_project_balances(commitments: DataFrame, payments: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, name=None) -> StreamingQuery:
    """Keep each project's committed, paid and remaining amount current from two feeds.

    Each batch adds the new balances of the projects it touched, so what is written
    grows with what arrives and not with the number of projects; :func:`read_balances`
    gives the current ones.  A batch that is run again after a failure adds the same
    balances again.  Each output folder belongs to one checkpoint.
    ``payments`` holds each payment once: stream the table that :func:`start_payment_dedup` writes.
    """
    amount, none = F.coalesce(nan_to_null("value_usd"), F.lit(0.0)), F.lit(0.0)
    moves = commitments.select("activity_id", amount.alias("c"), none.alias("p"), F.lit(0).alias("n")).unionByName(
        payments.select("activity_id", none.alias("c"), amount.alias("p"), F.lit(1).alias("n")))
    sums = moves.groupBy("activity_id").agg(
        F.sum("c").alias("committed_usd"), F.sum("p").alias("disbursed_usd"), F.sum("n").alias("n_payments"))
    q = sums.withColumn("balance_usd", F.col("committed_usd") - F.col("disbursed_usd"))

    def add_changes(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(out_dir)

    return _start(q.writeStream.outputMode("update").foreachBatch(add_changes), checkpoint_dir, available_now, name)


def read_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every project's balance as of the last batch that touched it."""
    changes = spark.read.parquet(out_dir)
    balance = F.struct(*(c for c in changes.columns if c not in ("activity_id", "batch")))
    return changes.groupBy("activity_id").agg(F.max_by(balance, "batch").alias("latest")).select("activity_id", "latest.*")


def monthly_payments_query(stream: DataFrame, lateness: str = "45 days") -> DataFrame:
    """Monthly payment totals finalised under an event-time watermark.

    A month is emitted once the watermark (latest month start seen minus
    ``lateness``) passes it; payments for months already finalised are dropped.
    Re-deliveries of a payment within the watermark count once.
    """
    paid = stream.where(F.col("paid_at").isNotNull()).withColumn("month_start", F.date_trunc("month", F.col("paid_at")))
    watermarked = paid.withWatermark("month_start", lateness)
    unique = watermarked.dropDuplicatesWithinWatermark(["disbursement_id"])
    return unique.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum(nan_to_null(F.col("value_usd"))), F.lit(0.0)).alias("value_usd"),
    )


def start_monthly_payments(stream: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = "45 days", available_now: bool = False, name=None) -> StreamingQuery:
    q = monthly_payments_query(stream, lateness).select(
        F.last_day(F.col("month_start")).alias("period_end"), "n_payments", "value_usd"
    )
    writer = q.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint_dir, available_now, name)


def start_orphan_alerts(stream: DataFrame, activities: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, name=None) -> StreamingQuery:
    """Append, as they arrive, the commitments whose project is absent from ``activities``.

    A stream-static anti join: ``activities`` is read afresh for every batch.
    The file sink's log makes each alert appear exactly once across restarts.
    """
    alerts = stream.join(activities.select("activity_id"), "activity_id", "left_anti")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint_dir, available_now, name)
