"""Dealing purchases out to tasks of a bounded size.

Purchases are small on disk, so one scan task may hold many millions of them,
and hardly two of those share customer and day.  Grouped where they are read,
they would fill that task's memory and shrink little.  So they are dealt out
first, to more tasks the more there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
SHARES = 8
BUCKETS = 4_096


def tasks_for(rows: DataFrame) -> int:
    """Tasks that ``rows`` fill with up to :data:`ROWS_PER_TASK` each; few rows
    still go to all cores.  Takes one count, which Parquet answers without
    reading a column."""
    n = rows.count()
    cores = min(rows.sparkSession.sparkContext.defaultParallelism, n // 50_000)
    return max(1, cores, -(-n // ROWS_PER_TASK))


def in_shares(purchases: DataFrame, tasks: int, by: str | Column, heavy_only: bool = False) -> DataFrame:
    """Purchases dealt out by customer and ``_share``, a number below
    :data:`SHARES` that ``by`` decides.  A heavy buyer is several shares, and a
    customer has few enough of them to be reduced before the next shuffle.

    With ``heavy_only`` everyone else is a single share.  That takes another scan
    and pays where a share shrinks to a row or a day before the next shuffle.
    """
    share = F.pmod(F.hash(by), F.lit(SHARES))
    if heavy_only:
        bucket = F.pmod(F.hash("customer_id"), F.lit(BUCKETS))
        purchases = purchases.join(F.broadcast(_heavy_buckets(purchases, tasks, bucket)), bucket == F.col("_heavy"), "left")
        share = F.when(F.col("_heavy").isNotNull(), share).otherwise(0)
    return purchases.withColumn("_share", share).drop("_heavy").repartition(tasks, "customer_id", "_share")


def _heavy_buckets(purchases: DataFrame, tasks: int, bucket: Column) -> DataFrame:
    """The buckets of customers with more purchases than a share of a task, and
    than twice the average bucket: at any size, fewer than half of :data:`BUCKETS`."""
    most = max(ROWS_PER_TASK // SHARES, 2 * tasks * ROWS_PER_TASK // BUCKETS)
    return purchases.groupBy(bucket.alias("_heavy")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select("_heavy")
