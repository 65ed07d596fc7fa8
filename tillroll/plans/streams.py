"""Streaming jobs over the tables of a data folder.

Each job streams a table of the folder through a file source, runs until
everything present has been processed (``availableNow``) and returns the
resulting table.  Checkpoints and outputs live under the session's
checkpoint folder, in a sub-folder keyed by the source folder, so calling a
job again resumes from its checkpoint: nothing is loaded or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import job_folder
from ..sources.feeds import SHOP_FEEDS, FeedSpec, spec_for
from ..streaming import aggregates as agg
from ..streaming import loads
from ..streaming.common import current_values, read_batches, read_or_empty, source_key, table_stream
from ..tables import read_table

# Lateness allowed before an hour of arrivals is closed.
ARRIVAL_LATENESS = "2 hours"

# Part of every job's checkpoint folder name: raise it when a job's query
# changes, so the new query starts fresh instead of resuming a checkpoint
# whose state it cannot read.
QUERY_VERSION = 4


def _root(spark: SparkSession, job: str, folder: str) -> str:
    return f"{job_folder(spark, job)}/v{QUERY_VERSION}-{source_key(folder)}"


def _typed_schema(spec: FeedSpec) -> StructType:
    ddl = ", ".join(["line_id bigint"] + [f"{n} {t}" for n, t in spec.columns])
    return StructType.fromDDL(ddl)


# State partitions of a stateful stream.  Its checkpoint keeps the number it
# first started with, so size it for the load to come, not for one session.
STATE_PARTITIONS_KEY = "tillroll.stream.state.partitions"


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(STATE_PARTITIONS_KEY, "16"))


def purchases_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows appended as sales lines arrive, with their line id."""
    root = _root(spark, "purchases_stream_load", folder)
    spec = spec_for("sales")
    loads.load_feed_stream_now(table_stream(spark, folder, "feed_lines"), [spec], root,
                               f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/{spec.table}", _typed_schema(spec)).select(
        "line_id", *[c for c, _ in spec.columns])


def retail_feed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows appended to each shop table as the six shop feeds arrive."""
    root = _root(spark, "retail_feed_stream_ingest", folder)
    loads.load_feed_stream_now(table_stream(spark, folder, "feed_lines"), SHOP_FEEDS, root,
                               f"{root}/_checkpoint")
    parts = [read_batches(spark, f"{root}/{s.table}", _typed_schema(s))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(s.table).alias("table_name"), "row_count") for s in SHOP_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def streaming_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines passing when their text was not delivered earlier in the feed."""
    root = _root(spark, "streaming_feed_dedup", folder)
    stream = table_stream(spark, folder, "feed_lines")
    loads.dedup_feed_stream_now(spark, stream, f"{root}/changes", f"{root}/_checkpoint",
                                _partitions(spark))
    return loads.passed_lines(spark, f"{root}/changes", loads.first_deliveries(stream).schema)


def _changes(spark: SparkSession, job: str, folder: str, aggregate: DataFrame,
             keys: list[str]) -> DataFrame:
    root = _root(spark, job, folder)
    agg.write_changes_now(spark, aggregate, keys, f"{root}/changes", f"{root}/_checkpoint",
                          _partitions(spark))
    return current_values(spark, f"{root}/changes", keys, aggregate.schema)


def streaming_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running spend per customer as purchases stream in."""
    stream = table_stream(spark, folder, "purchases")
    aggregate = agg.customer_spend_stream(stream, read_table(spark, folder, "menu"))
    return _changes(spark, "streaming_customer_spend", folder, aggregate, ["customer_id"])


def streaming_daily_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running units per day and product id, late rows included."""
    aggregate = agg.daily_product_counts_stream(table_stream(spark, folder, "purchases"))
    return _changes(spark, "streaming_daily_product_counts", folder, aggregate,
                    ["order_date", "product_id"])


def streaming_member_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's first item after joining, kept current."""
    aggregate = agg.member_first_purchase_stream(table_stream(spark, folder, "purchases"),
                                                 read_table(spark, folder, "menu"),
                                                 read_table(spark, folder, "memberships"))
    return _changes(spark, "streaming_member_first_purchase", folder, aggregate,
                    ["customer_id"])


def streaming_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running orders and latest order time per status."""
    aggregate = agg.order_status_counts_stream(table_stream(spark, folder, "retail_orders"))
    return _changes(spark, "streaming_order_status_counts", folder, aggregate,
                    ["order_status"])


def feed_hourly_arrivals_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Closed hours of arrivals per feed."""
    root = _root(spark, "feed_hourly_arrivals_watermarked", folder)
    aggregate = agg.hourly_arrivals_stream(table_stream(spark, folder, "feed_lines"),
                                           ARRIVAL_LATENESS)
    agg.append_windows_now(spark, aggregate, f"{root}/hours", f"{root}/_checkpoint",
                           _partitions(spark))
    return read_or_empty(spark, f"{root}/hours", aggregate.schema)


# Final answers of the live aggregates in plain SQL (DuckDB dialect).
STREAMING_DAILY_PRODUCT_COUNTS_SQL = """
SELECT order_date, product_id, COUNT(*) AS units FROM purchases
WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY order_date, product_id
"""

STREAMING_ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(*) AS orders, MAX(order_date) AS last_order_date
FROM retail_orders GROUP BY order_status
"""
