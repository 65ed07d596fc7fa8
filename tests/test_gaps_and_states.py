"""Sales missing from the menu, and shop income by state, against SQL."""

from __future__ import annotations

from tillroll.plans import loyalty, retail
from tillroll.tables import SHOP_TABLES

from .compare import assert_same_rows, duckdb_rows, rows_of

UNPRICED_SALES_SQL = """
SELECT p.product_id, COUNT(*), COUNT(DISTINCT p.customer_id), MIN(p.order_date), MAX(p.order_date)
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE m.product_id IS NULL GROUP BY p.product_id"""

CATEGORY_REVENUE_BY_STATE_SQL = """
SELECT category_name, customer_state, COALESCE(SUM(order_item_subtotal), 0)
FROM order_items
JOIN retail_orders ON order_item_order_id = order_id
JOIN customers ON order_customer_id = customer_id
JOIN products ON order_item_product_id = product_id
JOIN categories ON product_category_id = category_id
JOIN departments ON category_department_id = department_id
WHERE category_name IS NOT NULL AND customer_state IS NOT NULL
GROUP BY category_name, customer_state"""


def test_unpriced_sales(spark, odd):
    assert_same_rows(rows_of(loyalty.unpriced_sales(spark, odd)),
                     duckdb_rows(odd, UNPRICED_SALES_SQL, ["purchases", "menu"]))


def test_category_revenue_by_state(spark, odd):
    assert_same_rows(rows_of(retail.category_revenue_by_state(spark, odd)),
                     duckdb_rows(odd, CATEGORY_REVENUE_BY_STATE_SQL, SHOP_TABLES))
