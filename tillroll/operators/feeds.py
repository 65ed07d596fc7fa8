"""Reports over the delivered feed lines themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_repeated_lines(feed_lines: DataFrame) -> DataFrame:
    """Lines delivered more than once in the same feed (exact text), with
    the number of copies, the first line id and the latest arrival."""
    return (feed_lines.groupBy("feed", "line")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("line_id").alias("first_line_id"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("copies") > 1))


def hourly_arrivals(feed_lines: DataFrame) -> DataFrame:
    """Lines received per feed and hour of arrival (batch form)."""
    return (feed_lines.groupBy("feed", F.window("received_at", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("feed", F.col("hour.start").alias("hour_start"),
                    F.col("hour.end").alias("hour_end"), "lines"))
