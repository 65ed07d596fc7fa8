"""Loyalty jobs over a folder holding ``purchases``, ``menu`` and
``memberships`` as Parquet tables.

Each job is ``job(spark, folder) -> DataFrame``.  The ``*_SQL`` constants
state the same answers in plain SQL over views named after the tables;
the tests run them on DuckDB to check the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.points import PointsRule, default_rule_fn
from ..operators import loyalty as ops
from ..operators import points as pts
from ..tables import read_tables

# The menu's bonus dish, and the last day of the January 2021 promotion.
HOUSE_RULE = PointsRule(bonus_products=("salmon nigiri",))
PROMO_END = dt.date(2021, 1, 31)


def _pm(spark: SparkSession, folder: str):
    return read_tables(spark, folder, "purchases", "menu")


def _pmm(spark: SparkSession, folder: str):
    return read_tables(spark, folder, "purchases", "menu", "memberships")


def purchase_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with its dish name, price and the buyer's join date."""
    return ops.purchase_detail(*_pmm(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid per customer over priced purchases."""
    return ops.customer_spend(*_pm(spark, folder))


def customer_spend_members(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid per member over priced purchases."""
    return ops.customer_spend_members(*_pmm(spark, folder))


def visit_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchase days per customer."""
    return ops.visit_days(read_tables(spark, folder, "purchases")[0])


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first dish (lowest product id on the first day)."""
    return ops.first_purchase(*_pm(spark, folder))


def first_purchase_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase on each customer's first day, repeats kept."""
    return ops.first_purchase_all(*_pm(spark, folder))


def first_purchase_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first day with the distinct dish names bought."""
    return ops.first_purchase_set(*_pm(spark, folder))


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling menu item."""
    return ops.top_product(*_pm(spark, folder))


def product_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of every menu item sold at least once."""
    return ops.product_purchase_counts(*_pm(spark, folder))


def top_product_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling dish name (ids sharing a name pooled)."""
    return ops.top_product_by_name(*_pm(spark, folder))


def top_product_members(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling menu item among members' purchases."""
    return ops.top_product_members(*_pmm(spark, folder))


def top_product_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customer bought the best seller."""
    return ops.top_product_by_customer(*_pm(spark, folder))


def favorite_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most bought items, all ties listed."""
    return ops.favorite_product(*_pm(spark, folder))


def favorite_product_one(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most bought item, one per customer."""
    return ops.favorite_product_one(*_pm(spark, folder))


def favorite_product_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's top count with the names of all tied items."""
    return ops.favorite_product_list(*_pm(spark, folder))


def first_member_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's first item on or after the join day."""
    return ops.first_member_purchase(*_pmm(spark, folder), inclusive=True)


def first_member_purchase_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's first item after the join day."""
    return ops.first_member_purchase(*_pmm(spark, folder), inclusive=False)


def last_premember_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's last item before joining."""
    return ops.last_premember_purchase(*_pmm(spark, folder))


def last_premember_purchase_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct item of each member's last day before joining."""
    return ops.last_premember_purchase_distinct(*_pmm(spark, folder))


def last_premember_purchase_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's last day before joining with all items bought."""
    return ops.last_premember_purchase_list(*_pmm(spark, folder))


def premember_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units and spend of each member before joining."""
    return ops.premember_totals(*_pmm(spark, folder))


def member_spend_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Units and spend of each member before and after joining."""
    return ops.member_spend_before_after(*_pmm(spark, folder))


def unpriced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of products missing from the menu, to show what it lacks."""
    return ops.unpriced_sales(*read_tables(spark, folder, "purchases", "menu"))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and distinct diners per day."""
    return ops.daily_revenue(*_pm(spark, folder))


def monthly_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per month and menu item."""
    return ops.monthly_product_sales(*_pm(spark, folder))


def loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every customer under the house rule."""
    return pts.loyalty_points(*_pm(spark, folder), HOUSE_RULE)


def promo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Members' January points with an eight-day promotion."""
    return pts.promo_points(*_pmm(spark, folder), HOUSE_RULE.with_days(8), PROMO_END)


def promo_points_week(spark: SparkSession, folder: str) -> DataFrame:
    """Members' January points with a seven-day promotion."""
    return pts.promo_points(*_pmm(spark, folder), HOUSE_RULE.with_days(7), PROMO_END)


def promo_points_no_bonus(spark: SparkSession, folder: str) -> DataFrame:
    """Members' January points, eight-day promotion, no bonus dish."""
    return pts.promo_points(*_pmm(spark, folder), HOUSE_RULE.with_days(8).without_bonus(),
                            PROMO_END)


def promo_points_week_no_bonus(spark: SparkSession, folder: str) -> DataFrame:
    """Members' January points, seven-day promotion, no bonus dish."""
    return pts.promo_points(*_pmm(spark, folder), HOUSE_RULE.with_days(7).without_bonus(),
                            PROMO_END)


def promo_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Members' January points for promotions of 1 to 14 days."""
    return pts.promo_window_sweep(*_pmm(spark, folder), HOUSE_RULE, PROMO_END, max_days=14)


def points_custom_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Points under the house rule supplied as pandas code."""
    return pts.points_with_rule(*_pm(spark, folder), default_rule_fn(HOUSE_RULE))


def points_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Points answered in SQL through a session points function."""
    return pts.points_by_sql_function(spark, *_pm(spark, folder), HOUSE_RULE)


def promo_points_sql_function(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion points answered in SQL through a session function."""
    return pts.promo_points_by_sql_function(spark, *_pmm(spark, folder),
                                            HOUSE_RULE.with_days(8), PROMO_END)


# ---------------------------------------------------------------------------
# The same answers in plain SQL (DuckDB dialect), used by the tests.

_PRICED = """priced AS (
  SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
  FROM purchases p JOIN menu m ON p.product_id = m.product_id)"""

_MEMBER = _PRICED + """, mp AS (
  SELECT d.*, s.join_date FROM priced d JOIN memberships s ON d.customer_id = s.customer_id
  WHERE d.order_date IS NOT NULL)"""

PURCHASE_DETAIL_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price, s.join_date,
       s.join_date IS NOT NULL AS is_member
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
LEFT JOIN memberships s ON p.customer_id = s.customer_id
"""

CUSTOMER_SPEND_SQL = f"""
WITH {_PRICED}
SELECT customer_id, SUM(price) AS total_spend FROM priced GROUP BY customer_id
"""

CUSTOMER_SPEND_MEMBERS_SQL = f"""
WITH {_PRICED}
SELECT customer_id, SUM(price) AS total_spend FROM priced
WHERE customer_id IN (SELECT customer_id FROM memberships) GROUP BY customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days FROM purchases GROUP BY customer_id
"""

FIRST_PURCHASE_SQL = f"""
WITH {_PRICED}
SELECT customer_id, order_date, product_id, product_name FROM priced
WHERE order_date IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, product_id) = 1
"""

FIRST_PURCHASE_ALL_SQL = f"""
WITH {_PRICED}
SELECT customer_id, order_date, product_id, product_name FROM priced
WHERE order_date IS NOT NULL
QUALIFY RANK() OVER (PARTITION BY customer_id ORDER BY order_date) = 1
"""

FIRST_PURCHASE_SET_SQL = f"""
WITH {_PRICED}, firsts AS (
  SELECT customer_id, order_date, product_name FROM priced WHERE order_date IS NOT NULL
  QUALIFY RANK() OVER (PARTITION BY customer_id ORDER BY order_date) = 1)
SELECT customer_id, order_date, list_sort(list(DISTINCT product_name)) AS product_names
FROM firsts GROUP BY customer_id, order_date
"""

PRODUCT_PURCHASE_COUNTS_SQL = f"""
WITH {_PRICED}
SELECT product_id, product_name, COUNT(*) AS purchases FROM priced GROUP BY product_id, product_name
"""

TOP_PRODUCT_SQL = PRODUCT_PURCHASE_COUNTS_SQL + "ORDER BY purchases DESC, product_id LIMIT 1\n"

TOP_PRODUCT_BY_NAME_SQL = f"""
WITH {_PRICED}
SELECT product_name, COUNT(*) AS purchases FROM priced GROUP BY product_name
ORDER BY purchases DESC, product_name LIMIT 1
"""

TOP_PRODUCT_MEMBERS_SQL = f"""
WITH {_PRICED}
SELECT product_id, product_name, COUNT(*) AS purchases FROM priced
WHERE customer_id IN (SELECT customer_id FROM memberships)
GROUP BY product_id, product_name ORDER BY purchases DESC, product_id LIMIT 1
"""

TOP_PRODUCT_BY_CUSTOMER_SQL = f"""
WITH {_PRICED}, best AS ({PRODUCT_PURCHASE_COUNTS_SQL} ORDER BY purchases DESC, product_id LIMIT 1)
SELECT b.product_name, p.customer_id, COUNT(*) AS purchases
FROM purchases p JOIN best b ON p.product_id = b.product_id
GROUP BY b.product_name, p.customer_id
"""

_COUNTS = _PRICED + """, counts AS (
  SELECT customer_id, product_id, product_name, COUNT(*) AS purchases FROM priced
  GROUP BY customer_id, product_id, product_name)"""

FAVORITE_PRODUCT_SQL = f"""
WITH {_COUNTS}
SELECT customer_id, product_id, product_name, purchases FROM counts
QUALIFY RANK() OVER (PARTITION BY customer_id ORDER BY purchases DESC) = 1
"""

FAVORITE_PRODUCT_ONE_SQL = f"""
WITH {_COUNTS}
SELECT customer_id, product_id, product_name, purchases FROM counts
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY purchases DESC, product_id) = 1
"""

FAVORITE_PRODUCT_LIST_SQL = f"""
WITH {_COUNTS}, fav AS (
  SELECT * FROM counts QUALIFY RANK() OVER (PARTITION BY customer_id ORDER BY purchases DESC) = 1)
SELECT customer_id, purchases, list_sort(list(product_name)) AS product_names
FROM fav GROUP BY customer_id, purchases
"""

FIRST_MEMBER_PURCHASE_SQL = f"""
WITH {_MEMBER}
SELECT customer_id, order_date, join_date, product_id, product_name FROM mp
WHERE order_date >= join_date
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, product_id) = 1
"""

FIRST_MEMBER_PURCHASE_STRICT_SQL = FIRST_MEMBER_PURCHASE_SQL.replace(
    "order_date >= join_date", "order_date > join_date")

LAST_PREMEMBER_PURCHASE_SQL = f"""
WITH {_MEMBER}
SELECT customer_id, order_date, join_date, product_id, product_name FROM mp
WHERE order_date < join_date
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC, product_id) = 1
"""

_LAST_DAY = _MEMBER + """, lastday AS (
  SELECT * FROM mp WHERE order_date < join_date
  QUALIFY RANK() OVER (PARTITION BY customer_id ORDER BY order_date DESC) = 1)"""

LAST_PREMEMBER_PURCHASE_DISTINCT_SQL = f"""
WITH {_LAST_DAY}
SELECT DISTINCT customer_id, order_date, join_date, product_id, product_name FROM lastday
"""

LAST_PREMEMBER_PURCHASE_LIST_SQL = f"""
WITH {_LAST_DAY}
SELECT customer_id, order_date, join_date, list_sort(list(product_name)) AS product_names
FROM lastday GROUP BY customer_id, order_date, join_date
"""

PREMEMBER_TOTALS_SQL = f"""
WITH {_MEMBER}
SELECT customer_id, COUNT(*) AS items, SUM(price) AS total_spend FROM mp
WHERE order_date < join_date GROUP BY customer_id
"""

MEMBER_SPEND_BEFORE_AFTER_SQL = f"""
WITH {_MEMBER}
SELECT customer_id,
  COUNT(*) FILTER (WHERE order_date < join_date) AS items_before,
  COALESCE(SUM(price) FILTER (WHERE order_date < join_date), 0) AS spend_before,
  COUNT(*) FILTER (WHERE order_date >= join_date) AS items_after,
  COALESCE(SUM(price) FILTER (WHERE order_date >= join_date), 0) AS spend_after
FROM mp GROUP BY customer_id
"""

DAILY_REVENUE_SQL = """
SELECT p.order_date, COUNT(*) AS units, COALESCE(SUM(m.price), 0) AS revenue,
       COUNT(DISTINCT p.customer_id) AS diners
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL GROUP BY p.order_date
"""

MONTHLY_PRODUCT_SALES_SQL = f"""
WITH {_PRICED}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, product_name,
       COUNT(*) AS units, SUM(price) AS revenue
FROM priced WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""

LOYALTY_POINTS_SQL = f"""
WITH {_PRICED}
SELECT customer_id,
  CAST(SUM(price * CASE WHEN product_name = 'salmon nigiri' THEN 20 ELSE 10 END) AS DECIMAL(38,2))
    AS total_points
FROM priced GROUP BY customer_id
"""


def _promo_sql(days: int, bonus: bool) -> str:
    bonus_test = "product_name = 'salmon nigiri' OR " if bonus else ""
    return f"""
WITH {_MEMBER}
SELECT customer_id,
  CAST(SUM(price * CASE WHEN {bonus_test}(order_date - join_date) BETWEEN 0 AND {days - 1}
                        THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS total_points
FROM mp WHERE order_date <= DATE '2021-01-31' GROUP BY customer_id
"""


PROMO_POINTS_SQL = _promo_sql(8, True)
PROMO_POINTS_WEEK_SQL = _promo_sql(7, True)
PROMO_POINTS_NO_BONUS_SQL = _promo_sql(8, False)
PROMO_POINTS_WEEK_NO_BONUS_SQL = _promo_sql(7, False)

PROMO_WINDOW_SWEEP_SQL = f"""
WITH {_MEMBER}
SELECT customer_id, CAST(w.promo_days AS INTEGER) AS promo_days,
  CAST(SUM(price * CASE WHEN product_name = 'salmon nigiri'
                          OR (order_date - join_date) BETWEEN 0 AND w.promo_days - 1
                        THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS total_points
FROM mp, range(1, 15) AS w(promo_days)
WHERE order_date <= DATE '2021-01-31' GROUP BY customer_id, w.promo_days
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Diners of each first-purchase month buying in later months."""
    return ops.cohort_retention(read_tables(spark, folder, "purchases")[0])


def member_spend_by_month_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Members' buying by month relative to the join month."""
    return ops.member_spend_by_month_offset(*_pmm(spark, folder))


def basket_size_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily basket by weekday, members against non-members."""
    return ops.basket_size_by_weekday(*_pmm(spark, folder))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM purchases WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS diners
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id GROUP BY 1, 2
"""

MEMBER_SPEND_BY_MONTH_OFFSET_SQL = f"""
WITH {_MEMBER}
SELECT CAST(date_diff('month', date_trunc('month', join_date), date_trunc('month', order_date))
            AS INTEGER) AS month_offset,
       COUNT(DISTINCT customer_id) AS members, COUNT(*) AS units, SUM(price) AS spend
FROM mp GROUP BY 1
"""

BASKET_SIZE_BY_WEEKDAY_SQL = f"""
WITH {_PRICED}, baskets AS (
  SELECT customer_id, order_date, COUNT(*) AS units, COUNT(DISTINCT product_id) AS dishes,
         SUM(price) AS spend
  FROM priced WHERE order_date IS NOT NULL GROUP BY customer_id, order_date)
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS weekday,
       customer_id IN (SELECT customer_id FROM memberships) AS is_member,
       COUNT(*) AS baskets, AVG(units) AS avg_units, AVG(dishes) AS avg_dishes,
       CAST(AVG(spend) AS DOUBLE) AS avg_spend
FROM baskets GROUP BY 1, 2
"""
