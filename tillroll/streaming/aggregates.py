"""Live aggregates over streams of purchases, orders and feed lines.

Running aggregates use update mode: each micro-batch emits only the groups
it changed, and :func:`start_changes` adds them to a changelog, which is
merged from time to time.  The current answer is the latest changelog row per
key (:func:`tillroll.streaming.common.current_values`).
Spark's state store holds the running values and the checkpoint makes
restarts continue them without double counting.

Late rows are never dropped by these aggregates (no watermark), which keeps
state for every group; their groups are bounded by customers, statuses or
(day, dish) pairs.  The hourly arrival count is the windowed exception: it
closes each hour after a lateness allowance and drops lines arriving later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import (MERGE_EVERY, add_changes, run_available, start_foreach_batch,
                     state_partitions)


def customer_spend_stream(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Running total spend per customer (stream-static join to the menu)."""
    return (purchases.select("customer_id", "product_id")
            .join(menu.select("product_id", "price"), "product_id", "inner")
            .groupBy("customer_id").agg(F.sum("price").alias("total_spend")))


def daily_product_counts_stream(purchases: DataFrame) -> DataFrame:
    """Units per (day, product id) over rows with both present."""
    return (purchases.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("units")))


def member_first_purchase_stream(purchases: DataFrame, menu: DataFrame,
                                 memberships: DataFrame) -> DataFrame:
    """Each member's first priced purchase on or after joining, lowest
    product id on that day; a late row with an earlier date replaces it."""
    joined = (purchases.select("customer_id", "order_date", "product_id")
              .where(F.col("order_date").isNotNull())
              .join(menu.select("product_id", "product_name"), "product_id", "inner")
              .join(memberships.select("customer_id", "join_date"), "customer_id", "inner")
              .where(F.col("order_date") >= F.col("join_date")))
    best = F.min(F.struct("order_date", "product_id", "product_name")).alias("_b")
    return (joined.groupBy("customer_id", "join_date").agg(best)
            .select("customer_id", "_b.order_date", "join_date", "_b.product_id",
                    "_b.product_name"))


def order_status_counts_stream(orders: DataFrame) -> DataFrame:
    """Orders and latest order time per status (NULL status included)."""
    return (orders.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date")))


def hourly_arrivals_stream(feed_lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Lines received per feed and hour; an hour is final once arrivals are
    ``lateness`` past its end, and lines for closed hours are dropped.

    Arrival times carry no time zone; they are read in the session time
    zone (UTC in the recommended configuration) to drive the watermark, and
    the hour bounds are returned without a time zone again.
    """
    return (feed_lines.withColumn("_arrival", F.col("received_at").cast("timestamp"))
            .withWatermark("_arrival", lateness)
            .groupBy("feed", F.window("_arrival", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("feed", F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
                    F.col("hour.end").cast("timestamp_ntz").alias("hour_end"), "lines"))


def start_changes(spark: SparkSession, aggregate: DataFrame, keys: list[str], changelog: str,
                  checkpoint: str, partitions: int | None = None,
                  processing_time: str | None = None, merge_every: int = MERGE_EVERY):
    """Start an update-mode aggregate, grouped by ``keys``, that adds each
    batch's changed groups to ``changelog``.  With ``processing_time`` (e.g. ``"1 minute"``)
    it keeps running; otherwise it stops once what has arrived is done."""
    def write(batch: DataFrame, batch_id: int) -> None:
        add_changes(batch, changelog, batch_id, keys, merge_every)

    with state_partitions(spark, partitions):
        return start_foreach_batch(aggregate, write, checkpoint, output_mode="update",
                                   available_now=processing_time is None,
                                   processing_time=processing_time)


def write_changes_now(spark: SparkSession, aggregate: DataFrame, keys: list[str], changelog: str,
                      checkpoint: str, partitions: int | None = None,
                      merge_every: int = MERGE_EVERY) -> None:
    """Run :func:`start_changes` over what has arrived, then return."""
    run_available(start_changes(spark, aggregate, keys, changelog, checkpoint, partitions,
                                merge_every=merge_every))


def start_windows(spark: SparkSession, aggregate: DataFrame, output: str, checkpoint: str,
                  partitions: int | None = None, processing_time: str | None = None):
    """Start a watermarked aggregate in append mode into a Parquet file
    sink: each window is written once, when it closes."""
    with state_partitions(spark, partitions):
        writer = (aggregate.writeStream.format("parquet").option("path", output)
                  .option("checkpointLocation", checkpoint).outputMode("append"))
        writer = (writer.trigger(processingTime=processing_time) if processing_time
                  else writer.trigger(availableNow=True))
        return writer.start()


def append_windows_now(spark: SparkSession, aggregate: DataFrame, output: str,
                       checkpoint: str, partitions: int | None = None) -> None:
    """Run :func:`start_windows` over what has arrived, then return."""
    run_available(start_windows(spark, aggregate, output, checkpoint, partitions))
