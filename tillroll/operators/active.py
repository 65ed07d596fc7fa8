"""Distinct diners over any range of days, from stored summaries.

Each day's diners are summarised in a HyperLogLog sketch.  Sketches of 1, 2, 4,
... days that start at multiples of their length are merged and stored as
well, so a range of n days needs at most 2 log2(n) of them, and never the
purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import write_replace

LEVELS = 12    # up to 2048 days a sketch
PRECISION = 12  # 4096 registers: a relative standard error of 1.6 %


def store_diner_sketches(purchases: DataFrame, path: str) -> DataFrame:
    """Write the sketches (level, block, sketch) of all days to ``path`` and read them back."""
    day = F.unix_date("order_date")
    daily = (purchases.where(F.col("order_date").isNotNull()).groupBy(day.alias("block"))
             .agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("sketch")))
    write_replace(daily, f"{path}/days")
    daily = purchases.sparkSession.read.schema("block int, sketch binary").parquet(f"{path}/days")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    spread = daily.select(levels.alias("level"), "block", "sketch")
    merged = (spread.groupBy("level", F.expr("shiftright(block, level)").alias("block"))
              .agg(F.hll_union_agg("sketch").alias("sketch")))
    write_replace(merged, f"{path}/blocks")
    return purchases.sparkSession.read.schema("level int, block int, sketch binary").parquet(f"{path}/blocks")


def blocks_of(first: Column, last: Column) -> Column:
    """The fewest stored blocks that make up the days from ``first`` to ``last``."""
    def of_level(k: int) -> list[Column]:
        size = F.lit(1 << k)
        begin, end = F.ceil(first / size).cast("int"), F.floor((last + 1) / size).cast("int")
        top = k == LEVELS - 1  # longer ranges take several of the longest blocks
        if top:
            return [F.when(begin < end, F.transform(F.sequence(begin, end - 1), lambda b: F.struct(F.lit(k).alias("level"), b.alias("block"))))]
        odd = [F.when((begin < end) & (begin % 2 != 0), begin), F.when((begin < end) & (end % 2 != 0), end - 1)]
        return [F.when(b.isNotNull(), F.array(F.struct(F.lit(k).alias("level"), b.alias("block")))) for b in odd]

    none = F.array().cast("array<struct<level: int, block: int>>")
    return F.array_distinct(F.concat(*(F.coalesce(b, none) for k in range(LEVELS) for b in of_level(k))))


def distinct_diners(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``diners``, the estimated number of distinct diners from
    ``first_date`` to ``last_date``, both included, to every range."""
    keys = ["first_date", "last_date"]
    needed = ranges.select(*keys).distinct().select(
        *keys, F.explode(blocks_of(F.unix_date("first_date"), F.unix_date("last_date"))).alias("b")).select(*keys, "b.*")
    counted = (needed.join(sketches, ["level", "block"]).groupBy(*keys)
               .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("diners")))
    return ranges.join(counted, keys, "left").withColumn("diners", F.coalesce("diners", F.lit(0.0)))


def active_diners(sketches: DataFrame, windows: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Estimated distinct diners in the windows that end on each day with a purchase."""
    days = sketches.where("level = 0").select(F.date_from_unix_date("block").alias("last_date"))
    ranges = days.select("last_date", F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    ranges = ranges.withColumn("first_date", F.expr("date_sub(last_date, window_days - 1)"))
    return distinct_diners(sketches, ranges).select(F.col("last_date").alias("order_date"), "window_days", "diners")
