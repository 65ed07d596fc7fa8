"""Purchases are dealt out to more tasks the more there are."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillroll.operators import dealing, habits
from tillroll.plans.loyalty import HOUSE_RULE

from .test_plans_and_laws import _plan


@pytest.fixture()
def tables(spark, monkeypatch):
    """3,000 purchases, made up for the test, for tasks of 500."""
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    return (spark.range(3000).selectExpr("concat('D', id % 100) AS customer_id", "date_add(DATE'2022-01-01', CAST(id % 350 AS INT)) AS order_date",
                                         "id % 7 AS product_id"),
            spark.range(7).selectExpr("id AS product_id", "concat('dish ', id) AS product_name", "CAST(id + 1 AS DECIMAL(12,2)) AS price"),
            spark.range(50).selectExpr("concat('D', id) AS customer_id", "DATE'2022-06-10' AS join_date"))


def test_spend_lift_deals_purchases_out_once(tables):
    plan = _plan(habits.membership_spend_lift(*tables)).split("== Physical Plan ==")[-1]
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+, _share#\d+, 6\)", plan)) == 1


def test_only_heavy_buyers_are_several_shares(spark, monkeypatch):
    # Made up for the test: H buys 900 times, 100 others 20 times each, and 10 purchases name no one.
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    purchases = spark.range(2910).selectExpr("CASE WHEN id < 900 THEN 'H' WHEN id < 2900 THEN concat('D', id % 100) END AS customer_id",
                                             "date_add(DATE'2022-01-01', CAST(id % 347 AS INT)) AS order_date")
    dealt = dealing.in_shares(purchases, 6, "order_date", heavy_only=True)
    assert dealt.columns == ["customer_id", "order_date", "_share"] and dealt.count() == 2910
    shares = {r.customer_id: r.n for r in dealt.distinct().groupBy("customer_id").agg(F.countDistinct("_share").alias("n")).collect()}
    assert shares.pop("H") == dealing.SHARES and len(shares) == 101
    assert sum(n == 1 for n in shares.values()) > 90  # a few may share H's bucket
