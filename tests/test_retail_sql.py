"""Shop report jobs against their plain-SQL statements run on DuckDB."""

from __future__ import annotations

import pytest

from tillroll.plans import retail as jobs
from tillroll.tables import SHOP_TABLES

from .compare import assert_same_rows, duckdb_rows, rows_of

CASES = [
    ("retail_detail", jobs.RETAIL_DETAIL_SQL),
    ("department_revenue", jobs.DEPARTMENT_REVENUE_SQL),
    ("category_quantity", jobs.CATEGORY_QUANTITY_SQL),
    ("customer_quantity", jobs.CUSTOMER_QUANTITY_SQL),
    ("customer_quantity_top5", jobs.CUSTOMER_QUANTITY_TOP5_SQL),
    ("customer_revenue", jobs.CUSTOMER_REVENUE_SQL),
    ("customer_revenue_top6", jobs.CUSTOMER_REVENUE_TOP6_SQL),
    ("department_lookup", jobs.DEPARTMENT_LOOKUP_SQL),
    ("customer_lookup", jobs.CUSTOMER_LOOKUP_SQL),
    ("report_json", jobs.REPORT_JSON_SQL),
    ("retail_monthly_department_revenue", jobs.RETAIL_MONTHLY_DEPARTMENT_REVENUE_SQL),
    ("order_status_revenue", jobs.ORDER_STATUS_REVENUE_SQL),
    ("retail_constraint_audit", jobs.RETAIL_CONSTRAINT_AUDIT_SQL),
    ("retail_repeat_orders", jobs.RETAIL_REPEAT_ORDERS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder_name):
    from .conftest import data_root
    folder = f"{data_root()}/{folder_name}"
    actual = rows_of(getattr(jobs, name)(spark, folder))
    expected = duckdb_rows(folder, sql, SHOP_TABLES)
    assert_same_rows(actual, expected, name)


def test_ordered_reports_keep_order(spark, sf01):
    """Ranked reports come back in their stated order."""
    rows = jobs.customer_revenue(spark, sf01).collect()
    keys = [(-r.amount, r.customer_id, r.customer_fname, r.customer_lname) for r in rows]
    assert keys == sorted(keys)
    rows = jobs.department_revenue(spark, sf01).collect()
    keys = [(-r.total_income, r.department_name) for r in rows]
    assert keys == sorted(keys)
