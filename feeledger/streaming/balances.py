"""Keeping sale balances current from the payment change feed, as a stream.

An insert adds ``new_amount`` to ``new_sale_id``, a delete subtracts
``old_amount`` from ``old_sale_id``, and an update does both (NULL amounts count
as 0). The stream:

1. reads the feed with a fixed schema, so no inference job runs per batch;
2. drops redelivered copies by ``change_seq`` (state kept in the checkpoint, with
   no watermark, because a change of any age still counts);
3. sums the signed deltas per sale in a stateful aggregation (update mode);
4. in ``foreachBatch``, joins the updated sums to the opening balances and
   writes the new balances of the touched sales under ``batch_id=<n>``, in a
   fresh attempt folder, so a replayed batch never overwrites or deletes.

The opening balances (each sale's gross and the sum of its stored payments) are
published once beside the checkpoint, in buckets of sale ids. A micro-batch reads
only the buckets of the sales it touches, and never the payment table. A restarted query resumes from its checkpoint: the dedup and sum
states are restored, and a replayed batch adds an identical attempt, so no
change counts twice and none is lost. State lives in the RocksDB store
when the session selects it; it holds one row per change_seq and per sale.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.ledger import status_expr
from feeledger.operators.sizing import bounded_broadcast
from feeledger.schemas import MONEY, PAYMENT_CHANGES, PENDING
from feeledger.sources.versions import STRETCH, Version, buckets_of, commit, latest, read_if_written, write_buckets

BALANCE_COLUMNS = ["sale_id", "received_amount", "pending_amount", "status"]


def change_deltas(changes: DataFrame) -> DataFrame:
    """Signed amount deltas ``(sale_id, delta)`` of a change feed (stream or batch)."""
    t = F.col("change_type")
    plus = F.when(t.isin("insert", "update"), F.struct(
        F.col("new_sale_id").alias("sale_id"), F.coalesce(F.col("new_amount"), F.lit(0).cast(MONEY)).alias("delta")
    ))
    minus = F.when(t.isin("delete", "update"), F.struct(
        F.col("old_sale_id").alias("sale_id"), (-F.coalesce(F.col("old_amount"), F.lit(0).cast(MONEY))).alias("delta")
    ))
    return (
        changes.select(F.explode(F.array(plus, minus)).alias("d"))
        .where(F.col("d").isNotNull() & F.col("d.sale_id").isNotNull())
        .select("d.sale_id", "d.delta")
    )


def opening_balances(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Each sale's gross and the sum of its non-null stored payment amounts (0 when none)."""
    paid = payments.groupBy("sale_id").agg(F.sum("amount_paid").alias("_paid"))
    return sales.select("sale_id", "gross_sales").join(paid, "sale_id", "left").select(
        "sale_id", "gross_sales", F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(22,2)").alias("opening_paid")
    )


def balances_from_net(net: DataFrame, opening: DataFrame) -> DataFrame:
    """New balances of the sales in ``net`` (sale_id, net); unknown sales give no row."""
    received = (F.col("opening_paid") + F.col("net")).cast(MONEY)
    pending = (F.col("gross_sales") - F.col("received_amount")).cast(PENDING)
    return (
        net.join(opening, "sale_id", "inner")
        .withColumn("received_amount", received)
        .withColumn("pending_amount", pending)
        .withColumn("status", status_expr("pending_amount"))
        .withColumn("overpaid", F.col("received_amount") > F.col("gross_sales"))
        .select(*BALANCE_COLUMNS, "overpaid")
    )


def published_opening(spark: SparkSession, sales: DataFrame, payments: DataFrame, root: str, stretch: int = STRETCH) -> Version:
    """The opening balances under ``root``, computed and published on the first call."""
    found = latest(spark, root)
    if found.number:
        return found
    return commit(spark, found, {"opening": write_buckets(opening_balances(sales, payments), root, "opening", stretch)})


def opening_of(touched: DataFrame, opening: Version) -> DataFrame:
    """The opening balances in the buckets that hold the sales in ``touched``; no other file is read."""
    table = opening.tables["opening"]
    return table.in_buckets(buckets_of(touched, table.stretch)).read(touched.sparkSession)


def start_balance_stream(
    spark: SparkSession,
    sales: DataFrame,
    payments: DataFrame,
    changes_path: str,
    location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start (or resume) the balance stream whose checkpoint and output live under ``location``.

    Returns the StreamingQuery. ``<location>/balances/batch_id=<n>`` holds each
    batch's new balances of the sales it touched.
    """
    opening = published_opening(spark, sales, payments, f"{location}/opening")

    reader = spark.readStream.schema(PAYMENT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(changes_path)
    net = (
        change_deltas(feed.dropDuplicates(["change_seq"]))
        .groupBy("sale_id")
        .agg(F.sum("delta").alias("net"))
    )
    output = f"{location}/balances"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch holds one row per sale it touched; once counted it is broadcast
        # so the opening balances are scanned map-side instead of shuffled.
        # A replayed batch writes a second, identical attempt beside the first;
        # nothing is ever overwritten or deleted.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = bounded_broadcast(batch, batch.count())
            attempt = uuid.uuid4().hex
            balances_from_net(touched, opening_of(batch, opening)).write.mode("errorifexists").parquet(
                f"{output}/batch_id={batch_id}/attempt={attempt}"
            )
        finally:
            batch.unpersist()

    writer = (
        net.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{location}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_balances(spark: SparkSession, location: str, with_flag: bool = False) -> DataFrame:
    """The latest balance of every sale the stream has touched."""
    out = read_if_written(lambda: spark.read.parquet(f"{location}/balances"))
    if out is None:
        schema = "sale_id bigint, received_amount decimal(12,2), pending_amount decimal(13,2), status string"
        return spark.createDataFrame([], schema + (", overpaid boolean" if with_flag else ""))
    # Attempts of one batch carry identical rows, so any row of the latest batch will do.
    latest = out.groupBy("sale_id").agg(
        F.max_by(F.struct(*BALANCE_COLUMNS[1:], "overpaid"), "batch_id").alias("b")
    )
    cols = BALANCE_COLUMNS[1:] + (["overpaid"] if with_flag else [])
    return latest.select("sale_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def stream_sale_balances(
    spark: SparkSession,
    sales: DataFrame,
    payments: DataFrame,
    changes_path: str,
    location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over everything available now and return the final balances."""
    query = start_balance_stream(
        spark, sales, payments, changes_path, location, True, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_balances(spark, location)
