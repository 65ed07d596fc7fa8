"""Dishes that many diners share, as sets and in the order they came to them.

Dishes that too few diners buy can be in no frequent pattern and are dropped
before the diners' histories are put together.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 2**31 - 1


def _frequent(bought: DataFrame, min_share: float) -> tuple[DataFrame, int]:
    """Rows of ``bought`` (customer_id, product_id, ...) with frequent dishes,
    and the number of diners that makes a pattern frequent."""
    diners = bought.select("customer_id").distinct().count()
    needed = max(1, -int(-Fraction(str(min_share)) * diners // 1))
    common = (bought.select("customer_id", "product_id").distinct()
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= needed))
    return bought.join(common.select("product_id"), "product_id", "left_semi"), needed


def _support(needed: int, rows: int) -> float:
    """The share of ``rows`` that ``needed`` diners are, a little lower so that rounding loses none."""
    return (needed - 0.5) / max(rows, needed)


def frequent_dish_sets(purchases: DataFrame, menu: DataFrame, min_size: int = 3,
                       min_share: float = 0.2) -> DataFrame:
    """Sets of at least ``min_size`` dishes that at least ``min_share`` of all
    diners with a priced purchase bought completely, by frequent-pattern trees."""
    bought = purchases.select("customer_id", "product_id").distinct().join(menu.select("product_id"), "product_id", "left_semi")
    common, needed = _frequent(bought, min_share)
    sets = common.groupBy("customer_id").agg(F.collect_set("product_id").alias("items")).select("items").checkpoint()
    found = FPGrowth(itemsCol="items", minSupport=_support(needed, sets.count())).fit(sets).freqItemsets
    return found.where(F.size("items") >= min_size).select(F.sort_array("items").alias("dishes"), F.col("freq").alias("diners"))


def frequent_dish_sequences(purchases: DataFrame, menu: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Sequences of two or more dishes that at least ``min_share`` of all
    diners bought in that order, each on a later day than the one before.

    Dishes of one day have no order.  Found by growing prefixes (PrefixSpan).
    """
    bought = (purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "product_id").distinct()
              .join(menu.select("product_id"), "product_id", "left_semi"))
    common, needed = _frequent(bought, min_share)
    days = common.groupBy("customer_id", "order_date").agg(F.collect_set("product_id").alias("dishes"))
    visits = F.sort_array(F.collect_list(F.struct("order_date", "dishes")))
    histories = days.groupBy("customer_id").agg(visits.alias("visits")).select(F.col("visits.dishes").alias("sequence")).checkpoint()
    found = PrefixSpan(minSupport=_support(needed, histories.count()), maxPatternLength=LONGEST).findFrequentSequentialPatterns(histories)
    return (found.where((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1))
            .select(F.flatten("sequence").alias("dishes"), F.col("freq").alias("diners")))
