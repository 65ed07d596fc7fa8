"""Loyalty points rules as Spark column expressions.

A purchase earns ``price * rate`` points, times ``multiplier`` when the
dish is a bonus dish (compared by exact name) or, for promotions, when it
is bought within ``promo_days`` days of joining, starting on the join day.
The two reasons never stack: the multiplier applies once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

POINTS_TYPE = DecimalType(38, 2)


@dataclass(frozen=True)
class PointsRule:
    """Parameters of the points scheme."""

    bonus_products: Sequence[str] = field(default_factory=tuple)
    rate: Decimal = Decimal(10)
    multiplier: Decimal = Decimal(2)
    promo_days: int = 8

    def with_days(self, promo_days: int) -> "PointsRule":
        return PointsRule(tuple(self.bonus_products), self.rate, self.multiplier, promo_days)

    def without_bonus(self) -> "PointsRule":
        return PointsRule((), self.rate, self.multiplier, self.promo_days)


def _dec(value: Decimal | int) -> Column:
    d = Decimal(value)
    scale = max(0, -d.as_tuple().exponent)
    return F.lit(d).cast(DecimalType(18, scale))


def is_bonus(rule: PointsRule, product_name: str | Column = "product_name") -> Column:
    """True when the dish name is exactly one of the rule's bonus names."""
    name = F.col(product_name) if isinstance(product_name, str) else product_name
    if not rule.bonus_products:
        return F.lit(False)
    return name.isin(list(rule.bonus_products)) & name.isNotNull()


def in_promo_window(rule: PointsRule, days: Column) -> Column:
    """True when ``days`` since joining falls in the promotion window."""
    return days.between(0, rule.promo_days - 1)


def points(rule: PointsRule, price: str | Column = "price",
           doubled: Column | None = None) -> Column:
    """Points of one purchase: ``price * rate``, times the multiplier once
    when ``doubled`` (default: the dish is a bonus dish) holds."""
    p = F.col(price) if isinstance(price, str) else price
    cond = is_bonus(rule) if doubled is None else doubled
    factor = F.when(F.coalesce(cond, F.lit(False)), _dec(rule.rate * rule.multiplier)) \
              .otherwise(_dec(rule.rate))
    return p * factor


def promo_points(rule: PointsRule, price: str = "price", order_date: str = "order_date",
                 join_date: str = "join_date") -> Column:
    """Points with the promotion window: bonus dish or within the window."""
    days = F.datediff(F.col(order_date), F.col(join_date))
    return points(rule, price, is_bonus(rule) | in_promo_window(rule, days))


def scored(menu: DataFrame, fn: Callable[[pd.Series, pd.Series], pd.Series],
           return_type: DataType = POINTS_TYPE) -> DataFrame:
    """Menu with a ``points`` column from a caller-supplied rule.

    ``fn`` receives the product names and prices of a batch as pandas
    Series (prices as ``decimal.Decimal``) and returns one points value per
    row.  It runs as an Arrow-batched pandas UDF over the menu only: points
    depend on the dish alone, so each customer's total is the sum over
    purchases of its dish's value and Python never touches the purchases.
    """
    udf = F.pandas_udf(fn, return_type)
    return menu.select("product_id", "product_name", "price",
                       udf(F.col("product_name"), F.col("price")).alias("points"))


def default_rule_fn(rule: PointsRule) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """The rule as plain pandas code, usable with :func:`scored`."""
    bonus = set(rule.bonus_products)
    rate, mult = Decimal(rule.rate), Decimal(rule.multiplier)

    def fn(name: pd.Series, price: pd.Series) -> pd.Series:
        factor = name.map(lambda n: rate * mult if n in bonus else rate)
        return pd.Series([None if p is None else p * f for p, f in zip(price, factor)],
                         dtype=object)

    return fn


def _sql_literal_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def register_points_function(spark: SparkSession, rule: PointsRule,
                             name: str = "points") -> None:
    """Register ``name(product_name, price)`` as a session SQL function.

    It is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``), so it
    is inlined into the plan and runs in the JVM with no Python worker.
    """
    bonus = (f"product_name IN ({_sql_literal_list(rule.bonus_products)})"
             if rule.bonus_products else "FALSE")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(product_name STRING, price DECIMAL(12,2))
        RETURNS DECIMAL(38,2)
        RETURN CAST(price * CASE WHEN {bonus} THEN {rule.rate * rule.multiplier} ELSE {rule.rate} END
                    AS DECIMAL(38,2))
    """)


def register_promo_points_function(spark: SparkSession, rule: PointsRule,
                                   name: str = "promo_points") -> None:
    """Register ``name(product_name, price, days)``: the promotion rule,
    where ``days`` is the number of days since joining."""
    bonus = (f"product_name IN ({_sql_literal_list(rule.bonus_products)})"
             if rule.bonus_products else "FALSE")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(product_name STRING, price DECIMAL(12,2), days INT)
        RETURNS DECIMAL(38,2)
        RETURN CAST(price * CASE WHEN {bonus} OR days BETWEEN 0 AND {rule.promo_days - 1}
                                 THEN {rule.rate * rule.multiplier} ELSE {rule.rate} END
                    AS DECIMAL(38,2))
    """)
