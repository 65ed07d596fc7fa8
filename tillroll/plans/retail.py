"""Shop report jobs over a folder holding the six shop tables as Parquet.

Each job is ``job(spark, folder) -> DataFrame``.  The ``*_SQL`` constants
state the same answers in plain SQL over views named after the tables;
the tests run them on DuckDB to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..operators import retail as ops
from ..session import job_folder
from ..tables import SHOP_TABLES, read_tables

# Parameters of the two lookup jobs: a department name and the wholesale
# account's customer id.
LOOKUP_DEPARTMENT = "Kitchen"
LOOKUP_CUSTOMER_ID = 1


def shop_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return dict(zip(SHOP_TABLES, read_tables(spark, folder, *SHOP_TABLES)))


def detail_of(tables: dict[str, DataFrame]) -> DataFrame:
    return ops.retail_detail(tables["order_items"], tables["retail_orders"], tables["customers"],
                             tables["products"], tables["categories"], tables["departments"])


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return detail_of(shop_tables(spark, folder))


def retail_detail(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per order item and its matching order, customer and product."""
    return _detail(spark, folder)


def department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Income per department name, largest first."""
    return ops.department_revenue(_detail(spark, folder))


def category_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Units per category name, largest first."""
    return ops.category_quantity(_detail(spark, folder))


def category_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Income per category name and customer state, to see where each sells."""
    return ops.category_revenue_by_state(_detail(spark, folder))


def customer_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Units per named customer, largest first."""
    return ops.customer_quantity(_detail(spark, folder))


def customer_quantity_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five customers with the most units."""
    return ops.customer_quantity(_detail(spark, folder), n=5)


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Money per named customer, largest first."""
    return ops.customer_revenue(_detail(spark, folder))


def customer_revenue_top6(spark: SparkSession, folder: str) -> DataFrame:
    """The six customers who spent the most."""
    return ops.customer_revenue(_detail(spark, folder), n=6)


def department_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The income report row of one department."""
    return ops.department_lookup(department_revenue(spark, folder), LOOKUP_DEPARTMENT)


def customer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The spend report rows of one customer id."""
    return ops.customer_lookup(customer_revenue(spark, folder), LOOKUP_CUSTOMER_ID)


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    """The category units report as JSON records.

    The records are written as JSON-lines files under the session's
    checkpoint folder (replacing the previous export) and read back, so
    the answer is what a consumer of the files sees.
    """
    out = f"{job_folder(spark, 'report_json', folder)}/category_total"
    ops.write_json_lines(ops.category_quantity(_detail(spark, folder)), out, replace=True)
    return spark.read.text(out).withColumnRenamed("value", "json")


def retail_monthly_department_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Income and units per month and department name."""
    return ops.monthly_department_revenue(_detail(spark, folder))


def order_status_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items and income per order status."""
    return ops.order_status_revenue(_detail(spark, folder))


def retail_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the shop's key, not-null and length rules."""
    return quality.constraint_audit(shop_tables(spark, folder))


# ---------------------------------------------------------------------------
# The same answers in plain SQL (DuckDB dialect), used by the tests.

RETAIL_DETAIL_SQL = """
SELECT i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_quantity,
       i.order_item_subtotal, i.order_item_product_price, o.order_date, o.order_customer_id,
       o.order_status, c.customer_fname, c.customer_lname, c.customer_email, c.customer_street,
       c.customer_city, c.customer_state, c.customer_zipcode, p.product_name,
       p.product_description, p.product_price, p.product_image, p.product_category_id,
       g.category_name, g.category_department_id, d.department_name
FROM order_items i
JOIN retail_orders o ON i.order_item_order_id = o.order_id
JOIN customers c ON o.order_customer_id = c.customer_id
JOIN products p ON i.order_item_product_id = p.product_id
JOIN categories g ON p.product_category_id = g.category_id
JOIN departments d ON g.category_department_id = d.department_id
"""

_DETAIL = f"detail AS ({RETAIL_DETAIL_SQL})"

DEPARTMENT_REVENUE_SQL = f"""
WITH {_DETAIL}
SELECT department_name, COALESCE(SUM(order_item_subtotal), 0) AS total_income
FROM detail WHERE department_name IS NOT NULL GROUP BY department_name
ORDER BY total_income DESC, department_name
"""

CATEGORY_QUANTITY_SQL = f"""
WITH {_DETAIL}
SELECT category_name, SUM(order_item_quantity)::BIGINT AS quantity
FROM detail WHERE category_name IS NOT NULL GROUP BY category_name
ORDER BY quantity DESC, category_name
"""

_PER_CUSTOMER = """
SELECT order_customer_id AS customer_id, customer_fname, customer_lname,
       customer_fname || ' ' || customer_lname AS customer_full_name, {value} AS {name}
FROM detail WHERE customer_fname IS NOT NULL AND customer_lname IS NOT NULL
GROUP BY order_customer_id, customer_fname, customer_lname
ORDER BY {name} DESC, customer_id, customer_fname, customer_lname
"""

CUSTOMER_QUANTITY_SQL = f"WITH {_DETAIL}" + _PER_CUSTOMER.format(
    value="SUM(order_item_quantity)::BIGINT", name="quantity")
CUSTOMER_QUANTITY_TOP5_SQL = CUSTOMER_QUANTITY_SQL + "LIMIT 5\n"
CUSTOMER_REVENUE_SQL = f"WITH {_DETAIL}" + _PER_CUSTOMER.format(
    value="COALESCE(SUM(order_item_subtotal), 0)", name="amount")
CUSTOMER_REVENUE_TOP6_SQL = CUSTOMER_REVENUE_SQL + "LIMIT 6\n"

DEPARTMENT_LOOKUP_SQL = (f"SELECT * FROM ({DEPARTMENT_REVENUE_SQL}) "
                         f"WHERE department_name = '{LOOKUP_DEPARTMENT}'")
CUSTOMER_LOOKUP_SQL = (f"SELECT * FROM ({CUSTOMER_REVENUE_SQL}) "
                       f"WHERE customer_id = {LOOKUP_CUSTOMER_ID}")

REPORT_JSON_SQL = f"""
SELECT CAST(json_object('category_name', category_name, 'quantity', quantity) AS VARCHAR) AS json
FROM ({CATEGORY_QUANTITY_SQL})
"""

RETAIL_MONTHLY_DEPARTMENT_REVENUE_SQL = f"""
WITH {_DETAIL}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, department_name,
       COALESCE(SUM(order_item_subtotal), 0) AS total_income,
       SUM(order_item_quantity)::BIGINT AS quantity
FROM detail WHERE department_name IS NOT NULL GROUP BY 1, 2
"""

ORDER_STATUS_REVENUE_SQL = f"""
WITH {_DETAIL}
SELECT order_status, COUNT(DISTINCT order_item_order_id) AS orders, COUNT(*) AS items,
       COALESCE(SUM(order_item_subtotal), 0) AS total_income
FROM detail GROUP BY order_status
"""


def _audit_sql() -> str:
    rules = quality.SHOP_RULES
    parts = []
    for table, column in rules.primary_keys:
        parts.append(f"SELECT '{table}', 'primary_key', (SELECT COUNT(*) FROM (SELECT {column} "
                     f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} "
                     f"HAVING COUNT(*) > 1))")
    for table, column, parent, key in rules.foreign_keys:
        parts.append(f"SELECT '{table}', 'foreign_key:{column}', (SELECT COUNT(*) FROM {table} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN "
                     f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))")
    for table, column in rules.not_null:
        parts.append(f"SELECT '{table}', 'not_null:{column}', "
                     f"(SELECT COUNT(*) FROM {table} WHERE {column} IS NULL)")
    for table, column, limit in rules.max_length:
        parts.append(f"SELECT '{table}', 'max_length:{column}', "
                     f"(SELECT COUNT(*) FROM {table} WHERE length({column}) > {limit})")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT col0 AS table_name, col1 AS rule, CAST(col2 AS BIGINT) AS violations " \
           f"FROM ({body}) AS t(col0, col1, col2)"


RETAIL_CONSTRAINT_AUDIT_SQL = _audit_sql()


def retail_repeat_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and mean days between orders per shop customer."""
    return ops.repeat_orders(read_tables(spark, folder, "retail_orders")[0])


RETAIL_REPEAT_ORDERS_SQL = """
SELECT order_customer_id AS customer_id, COUNT(DISTINCT order_id) AS orders,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       CASE WHEN COUNT(DISTINCT order_id) > 1
            THEN ROUND(date_diff('microsecond', MIN(order_date), MAX(order_date))
                       / 86400000000.0 / (COUNT(DISTINCT order_id) - 1), 6) END
         AS mean_days_between
FROM retail_orders WHERE order_status IS NULL OR order_status <> 'CANCELED'
GROUP BY order_customer_id
"""


def retail_income_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Shop income by department, state and month with all subtotals."""
    return ops.income_subtotals(detail_of(shop_tables(spark, folder)))


RETAIL_INCOME_SUBTOTALS_SQL = f"""
WITH {_DETAIL}
SELECT GROUPING(department_name) = 0 AS by_department, GROUPING(customer_state) = 0 AS by_state,
       GROUPING(month) = 0 AS by_month, department_name, customer_state, month,
       COALESCE(SUM(order_item_subtotal), 0) AS total_income, SUM(order_item_quantity) AS quantity
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM detail)
GROUP BY CUBE (department_name, customer_state, month)
"""
