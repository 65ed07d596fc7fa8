"""Every delivered version of each record, and how long it was in force."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_value, strip_one_cr
from ..session import job_folder
from ..sources.catalog import write_replace
from ..sources.feeds import ALL_FEEDS, LOADED, judged
from ..tables import read_table

RECORDS = tuple(s for s in ALL_FEEDS if s.feed != "sales")
RECORD = ["feed", "record_key"]
VERSION = [*RECORD, "from_line", "received_at", "line", "content"]


def record_lines(feed_lines: DataFrame) -> DataFrame:
    """Loaded lines of everything but sales, with the typed first field as
    ``record_key`` and all typed fields, as text, as ``content``."""
    lines = feed_lines.where(F.col("feed").isin([s.feed for s in RECORDS])).select(
        "feed", F.col("line_id").alias("from_line"), "received_at", strip_one_cr(F.col("line")).alias("text"))
    lines = judged(lines, RECORDS, keyed=True).where(F.col("status") == LOADED)

    def typed(spec) -> DataFrame:
        fields = [parse_value(F.get("fields", i), kind).cast("string") for i, (_, kind) in enumerate(spec.columns)]
        return lines.where(F.col("feed") == spec.feed).select(
            "feed", fields[0].alias("record_key"), "from_line", "received_at", F.col("text").alias("line"), F.array(*fields).alias("content"))
    return reduce(DataFrame.union, map(typed, RECORDS))


def versions(lines: DataFrame) -> DataFrame:
    """The lines that changed their record, in delivery order.  Lines that say
    the same as the one before continue its version."""
    order = Window.partitionBy(*RECORD).orderBy("from_line", "line")
    marked = lines.withColumn("_before", F.lag("content").over(order))
    return marked.where(~F.col("_before").eqNullSafe(F.col("content"))).drop("_before")


def continue_history(feed_lines: DataFrame, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Add a delivery to the ``stored`` history, write the whole to ``root``,
    which must not hold ``stored``, and return it.

    Columns: ``feed``, ``record_key``, ``version`` from 1, ``from_line`` and
    ``to_line`` (the next version's first line, null for the latest),
    ``received_at`` and ``line``.  Lines come in the order of their ids; a
    delivery has higher ids than those before it.
    """
    spark = feed_lines.sparkSession
    lines = record_lines(feed_lines)
    if stored is not None:
        lines = stored.select(*VERSION).union(lines.select(*VERSION))
    order = Window.partitionBy(*RECORD).orderBy("from_line", "line")
    history = versions(lines).withColumns({
        "version": F.row_number().over(order).cast("bigint"), "to_line": F.lead("from_line").over(order)})
    write_replace(history, f"{root}/history")
    return spark.read.schema(history.schema).parquet(f"{root}/history")


def delivered_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered versions of menu, member and shop records."""
    history = continue_history(read_table(spark, folder, "feed_lines"), job_folder(spark, "delivered_record_history", folder))
    return history.select(*RECORD, "version", "from_line", "to_line", "received_at", "line")
