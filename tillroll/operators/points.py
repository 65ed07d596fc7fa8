"""Loyalty points per customer.

``loyalty_points`` scores every priced purchase of every customer.
``promo_points`` scores members' purchases up to a cutoff, doubling every
item bought within the promotion window that starts on the join day.
``promo_window_sweep`` answers ``promo_points`` for a whole range of window
lengths in one pass over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ..functions.points import (POINTS_TYPE, PointsRule, _dec, is_bonus, points,
                                promo_points as promo_points_expr, scored)
from .loyalty import member_purchases, priced_purchases


def loyalty_points(purchases: DataFrame, menu: DataFrame, rule: PointsRule) -> DataFrame:
    """Points of every customer with a priced purchase."""
    return (priced_purchases(purchases, menu)
            .groupBy("customer_id")
            .agg(F.sum(points(rule)).cast(POINTS_TYPE).alias("total_points")))


def _promo_scope(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                 end: dt.date, start: dt.date | None) -> DataFrame:
    mp = member_purchases(purchases, menu, memberships)
    scope = F.col("order_date") <= F.lit(end)
    if start is not None:
        scope = scope & (F.col("order_date") >= F.lit(start))
    return mp.where(scope)


def promo_points(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                 rule: PointsRule, end: dt.date, start: dt.date | None = None) -> DataFrame:
    """Members' points for purchases on or before ``end`` (and on or after
    ``start`` when given); purchases before joining count at the base
    rate."""
    return (_promo_scope(purchases, menu, memberships, end, start)
            .groupBy("customer_id")
            .agg(F.sum(promo_points_expr(rule)).cast(POINTS_TYPE).alias("total_points")))


def promo_window_sweep(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                       rule: PointsRule, end: dt.date, max_days: int = 14,
                       start: dt.date | None = None) -> DataFrame:
    """``promo_points`` for every window length from 1 to ``max_days``.

    One aggregation per member collects the base points (bonus dishes
    already doubled) and, for each day offset ``k`` below ``max_days``, the
    extra points a non-bonus purchase on day ``k`` earns once the window
    covers it.  The total for a window of ``d`` days is the base plus the
    extras of offsets ``0 .. d-1``, so no purchase is repeated per window
    length and no cross join is needed.
    """
    scope = _promo_scope(purchases, menu, memberships, end, start)
    days = F.datediff(F.col("order_date"), F.col("join_date"))
    extra_rate = _dec(rule.rate * (rule.multiplier - 1))
    plain = ~F.coalesce(is_bonus(rule), F.lit(False))
    aggs = [F.sum(points(rule)).alias("_base")]
    for k in range(max_days):
        aggs.append(F.sum(F.when(plain & (days == k), F.col("price") * extra_rate))
                    .alias(f"_x{k}"))
    per_member = scope.groupBy("customer_id").agg(*aggs)
    totals, running = [], F.col("_base")
    for d in range(1, max_days + 1):
        running = running + F.coalesce(F.col(f"_x{d - 1}"), F.lit(0))
        totals.append(F.struct(F.lit(d).alias("promo_days"),
                               running.cast(POINTS_TYPE).alias("total_points")))
    return (per_member.select("customer_id", F.explode(F.array(*totals)).alias("_t"))
            .select("customer_id", "_t.promo_days", "_t.total_points"))


def points_with_rule(purchases: DataFrame, menu: DataFrame,
                     fn: Callable[[pd.Series, pd.Series], pd.Series],
                     return_type: DataType = POINTS_TYPE) -> DataFrame:
    """Points per customer under a rule supplied as pandas code.

    The rule maps (product_name, price) to points and is evaluated once per
    menu row (see :func:`tillroll.functions.points.scored`); purchases are
    then joined to the scored menu and summed in the JVM.
    """
    menu_points = scored(menu, fn, return_type).select("product_id", "points")
    return (purchases.select("customer_id", "product_id")
            .join(menu_points, "product_id", "inner")
            .groupBy("customer_id")
            .agg(F.sum("points").cast(POINTS_TYPE).alias("total_points")))


POINTS_BY_SQL_FUNCTION = """
SELECT p.customer_id,
       CAST(SUM(points(m.product_name, m.price)) AS DECIMAL(38,2)) AS total_points
FROM purchases p
JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

PROMO_POINTS_BY_SQL_FUNCTION = """
SELECT p.customer_id,
       CAST(SUM(promo_points(m.product_name, m.price,
                             DATEDIFF(p.order_date, s.join_date)) * p.units) AS DECIMAL(38,2))
         AS total_points
FROM (SELECT customer_id, order_date, product_id, COUNT(*) AS units
      FROM purchases GROUP BY customer_id, order_date, product_id) p
JOIN menu m ON p.product_id = m.product_id
JOIN memberships s ON p.customer_id = s.customer_id
WHERE p.order_date IS NOT NULL AND p.order_date <= :end_date
GROUP BY p.customer_id
"""


def points_by_sql_function(spark: SparkSession, purchases: DataFrame, menu: DataFrame,
                           rule: PointsRule) -> DataFrame:
    """Loyalty points answered in SQL text through a session ``points``
    function over views named ``purchases`` and ``menu``."""
    from ..functions.points import register_points_function
    from ..tables import register_views
    register_points_function(spark, rule, "points")
    register_views(spark, purchases=purchases, menu=menu)
    return spark.sql(POINTS_BY_SQL_FUNCTION)


def promo_points_by_sql_function(spark: SparkSession, purchases: DataFrame, menu: DataFrame,
                                 memberships: DataFrame, rule: PointsRule,
                                 end: dt.date) -> DataFrame:
    """Promotion points answered in SQL text through a session
    ``promo_points(product_name, price, days)`` function."""
    from ..functions.points import register_promo_points_function
    from ..tables import register_views
    register_promo_points_function(spark, rule, "promo_points")
    register_views(spark, purchases=purchases, menu=menu, memberships=memberships)
    return spark.sql(PROMO_POINTS_BY_SQL_FUNCTION, args={"end_date": end})
