"""Jobs about diners' habits over a folder of loyalty tables.

The ``*_SQL`` constants state the same answers in plain SQL (DuckDB dialect)
over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import active, habits, patterns
from ..session import job_folder
from ..tables import read_tables
from .loyalty import HOUSE_RULE


def visit_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days on which each diner bought something."""
    return habits.visit_streaks(read_tables(spark, folder, "purchases")[0])


VISIT_STREAKS_SQL = """
WITH days AS (
  SELECT customer_id, order_date,
         order_date - CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date) AS INT) AS island
  FROM (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL))
SELECT customer_id, MIN(order_date) AS first_date, MAX(order_date) AS last_date, COUNT(*) AS days
FROM days GROUP BY customer_id, island
"""


def member_churn_after_promo(spark: SparkSession, folder: str) -> DataFrame:
    """Members who stop buying within 30 days after their promotion week."""
    return habits.member_churn(*read_tables(spark, folder, "purchases", "memberships"))


MEMBER_CHURN_AFTER_PROMO_SQL = """
SELECT customer_id, join_date + 7 AS promo_end, last_purchase, last_purchase <= join_date + 37 AS churned
FROM memberships JOIN (SELECT customer_id, MAX(order_date) AS last_purchase FROM purchases GROUP BY customer_id)
USING (customer_id)
WHERE last_purchase >= join_date AND join_date + 37 < (SELECT MAX(order_date) FROM purchases)
"""


def mistyped_member_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases under codes typed almost like a member's, to be credited to them."""
    return habits.mistyped_member_purchases(*read_tables(spark, folder, "purchases", "menu", "memberships"), HOUSE_RULE)


_ALIKE = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
MISTYPED_MEMBER_PURCHASES_SQL = f"""
SELECT p.customer_id AS typed_id, m.customer_id, p.units, p.points
FROM (SELECT customer_id, COUNT(*) AS units,
             CAST(COALESCE(SUM(price * CASE WHEN product_name = 'salmon nigiri' THEN 20 ELSE 10 END), 0) AS DECIMAL(38, 2)) AS points
      FROM purchases LEFT JOIN menu USING (product_id) GROUP BY customer_id) p
JOIN memberships m ON {_ALIKE.format("p.customer_id")} = {_ALIKE.format("m.customer_id")}
WHERE p.customer_id NOT IN (SELECT customer_id FROM memberships)
"""


def membership_spend_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How much more members spend after joining than comparable diners who never did."""
    return habits.membership_spend_lift(*read_tables(spark, folder, "purchases", "menu", "memberships"))


MEMBERSHIP_SPEND_LIFT_SQL = """
WITH priced AS (
  SELECT customer_id, price, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM purchases JOIN menu USING (product_id) WHERE order_date IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(MIN(month) + INTERVAL 3 MONTH, MAX(month) - INTERVAL 3 MONTH, INTERVAL 1 MONTH)) AS DATE) AS join_month
  FROM priced),
diners AS (
  SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS joined
  FROM (SELECT DISTINCT customer_id FROM priced) LEFT JOIN memberships USING (customer_id)),
changes AS (
  SELECT d.customer_id, d.joined, m.join_month,
         COALESCE(SUM(CASE WHEN p.month > m.join_month THEN price WHEN p.month < m.join_month THEN -price END), 0) AS change,
         COUNT(CASE WHEN p.month < m.join_month THEN 1 END) AS before
  FROM diners d CROSS JOIN months m LEFT JOIN priced p ON p.customer_id = d.customer_id
   AND p.month BETWEEN m.join_month - INTERVAL 3 MONTH AND m.join_month + INTERVAL 3 MONTH
  GROUP BY ALL),
others AS (SELECT join_month, before, AVG(change) AS other FROM changes WHERE joined IS NULL GROUP BY ALL)
SELECT join_month, COUNT(*) AS members, AVG(change) AS member_change, AVG(other) AS other_change, AVG(change) - AVG(other) AS lift
FROM changes JOIN others USING (join_month, before) WHERE joined = join_month GROUP BY join_month
"""


def frequent_dish_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three or more dishes that a fifth of all diners bought."""
    return patterns.frequent_dish_sets(*read_tables(spark, folder, "purchases", "menu"))


def frequent_dish_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in which a fifth of all diners came to buy dishes."""
    return patterns.frequent_dish_sequences(*read_tables(spark, folder, "purchases", "menu"))


def approx_active_diners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct diners in the week, month and year up to each day."""
    purchases = read_tables(spark, folder, "purchases")[0]
    sketches = active.store_diner_sketches(purchases, job_folder(spark, "diner_sketches", folder))
    return active.active_diners(sketches)
