"""Every loyalty job against its plain-SQL statement run on DuckDB."""

from __future__ import annotations

import pytest

from tillroll.plans import loyalty as jobs
from tillroll.tables import LOYALTY_TABLES

from .compare import assert_same_rows, duckdb_rows, rows_of

CASES = [
    ("purchase_detail", jobs.PURCHASE_DETAIL_SQL),
    ("customer_spend", jobs.CUSTOMER_SPEND_SQL),
    ("customer_spend_members", jobs.CUSTOMER_SPEND_MEMBERS_SQL),
    ("visit_days", jobs.VISIT_DAYS_SQL),
    ("first_purchase", jobs.FIRST_PURCHASE_SQL),
    ("first_purchase_all", jobs.FIRST_PURCHASE_ALL_SQL),
    ("first_purchase_set", jobs.FIRST_PURCHASE_SET_SQL),
    ("top_product", jobs.TOP_PRODUCT_SQL),
    ("product_purchase_counts", jobs.PRODUCT_PURCHASE_COUNTS_SQL),
    ("top_product_by_name", jobs.TOP_PRODUCT_BY_NAME_SQL),
    ("top_product_members", jobs.TOP_PRODUCT_MEMBERS_SQL),
    ("top_product_by_customer", jobs.TOP_PRODUCT_BY_CUSTOMER_SQL),
    ("favorite_product", jobs.FAVORITE_PRODUCT_SQL),
    ("favorite_product_one", jobs.FAVORITE_PRODUCT_ONE_SQL),
    ("favorite_product_list", jobs.FAVORITE_PRODUCT_LIST_SQL),
    ("first_member_purchase", jobs.FIRST_MEMBER_PURCHASE_SQL),
    ("first_member_purchase_strict", jobs.FIRST_MEMBER_PURCHASE_STRICT_SQL),
    ("last_premember_purchase", jobs.LAST_PREMEMBER_PURCHASE_SQL),
    ("last_premember_purchase_distinct", jobs.LAST_PREMEMBER_PURCHASE_DISTINCT_SQL),
    ("last_premember_purchase_list", jobs.LAST_PREMEMBER_PURCHASE_LIST_SQL),
    ("premember_totals", jobs.PREMEMBER_TOTALS_SQL),
    ("member_spend_before_after", jobs.MEMBER_SPEND_BEFORE_AFTER_SQL),
    ("daily_revenue", jobs.DAILY_REVENUE_SQL),
    ("monthly_product_sales", jobs.MONTHLY_PRODUCT_SALES_SQL),
    ("loyalty_points", jobs.LOYALTY_POINTS_SQL),
    ("promo_points", jobs.PROMO_POINTS_SQL),
    ("promo_points_week", jobs.PROMO_POINTS_WEEK_SQL),
    ("promo_points_no_bonus", jobs.PROMO_POINTS_NO_BONUS_SQL),
    ("promo_points_week_no_bonus", jobs.PROMO_POINTS_WEEK_NO_BONUS_SQL),
    ("promo_window_sweep", jobs.PROMO_WINDOW_SWEEP_SQL),
    ("points_custom_rule", jobs.LOYALTY_POINTS_SQL),
    ("points_sql_function", jobs.LOYALTY_POINTS_SQL),
    ("promo_points_sql_function", jobs.PROMO_POINTS_SQL),
    ("customer_cohort_retention", jobs.CUSTOMER_COHORT_RETENTION_SQL),
    ("member_spend_by_month_offset", jobs.MEMBER_SPEND_BY_MONTH_OFFSET_SQL),
    ("basket_size_by_weekday", jobs.BASKET_SIZE_BY_WEEKDAY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder_name):
    from .conftest import data_root
    folder = f"{data_root()}/{folder_name}"
    actual = rows_of(getattr(jobs, name)(spark, folder))
    expected = duckdb_rows(folder, sql, LOYALTY_TABLES)
    assert_same_rows(actual, expected, name)
