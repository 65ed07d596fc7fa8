"""Boundary cases on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.functions.points import PointsRule
from tillroll.operators import loyalty as L
from tillroll.operators import points as P
from tillroll.operators import quality, retail as R

D = Decimal
J = dt.date(2021, 1, 10)


def _menu(spark):
    return spark.createDataFrame(
        [(1, "plain", D("1.00")), (2, "bonus", D("2.00")), (3, "plain", D("4.00"))],
        "product_id bigint, product_name string, price decimal(12,2)")


def _purchases(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, order_date date, product_id bigint")


def test_promotion_window_boundaries(spark):
    menu = _menu(spark)
    members = spark.createDataFrame([("M", J), ("Q", J)], "customer_id string, join_date date")
    days = [-1, 0, 6, 7, 8, 21, 22]          # 21 is the cutoff (Jan 31), 22 the day after
    rows = [("M", J + dt.timedelta(days=d), 1) for d in days]
    rows.append(("M", J + dt.timedelta(days=3), 2))   # bonus dish inside the window
    purchases = _purchases(spark, rows)
    rule = PointsRule(bonus_products=("bonus",))
    end = dt.date(2021, 1, 31)
    got = {r.customer_id: r.total_points
           for r in P.promo_points(purchases, menu, members, rule.with_days(8), end).collect()}
    # plain dish at 10 a unit: -1 -> 10, 0/6/7 -> 20 each, 8 -> 10, cutoff -> 10;
    # the bonus dish inside the window doubles once: 2.00 * 20 = 40.
    assert got == {"M": D("10") + 3 * D("20") + D("10") + D("10") + D("40")}
    week = {r.customer_id: r.total_points
            for r in P.promo_points(purchases, menu, members, rule.with_days(7), end).collect()}
    assert week["M"] == D("10") + 2 * D("20") + D("10") + D("10") + D("10") + D("40")
    assert "Q" not in got   # a member with no purchases is absent


def test_null_dates_never_first(spark):
    menu = _menu(spark)
    purchases = _purchases(spark, [("A", None, 3), ("A", dt.date(2021, 2, 1), 1),
                                   ("B", None, 1)])
    rows = {r.customer_id: (r.order_date, r.product_id)
            for r in L.first_purchase(purchases, menu).collect()}
    assert rows == {"A": (dt.date(2021, 2, 1), 1)}
    assert {r.customer_id: r.visit_days for r in L.visit_days(purchases).collect()} == \
        {"A": 1, "B": 0}


def test_ties_names_and_unlisted_products(spark):
    menu = _menu(spark)
    purchases = _purchases(spark, [("A", J, 1), ("A", J, 3), ("B", J, 1), ("B", J, 3),
                                   ("C", J, 99), ("C", J, None)])
    assert [tuple(r) for r in L.top_product(purchases, menu).collect()] == [(1, "plain", 2)]
    assert [tuple(r) for r in L.top_product_by_name(purchases, menu).collect()] == \
        [("plain", 4)]
    assert {r.customer_id for r in L.customer_spend(purchases, menu).collect()} == {"A", "B"}
    detail = L.purchase_detail(purchases, menu, spark.createDataFrame(
        [], "customer_id string, join_date date")).where("customer_id = 'C'").collect()
    assert len(detail) == 2 and all(r.price is None and not r.is_member for r in detail)
    assert L.customer_spend(_purchases(spark, []), menu).count() == 0


def test_all_null_subtotals_sum_to_zero(spark):
    detail = spark.createDataFrame(
        [("Toys", None), ("Toys", None), (None, D("5"))],
        "department_name string, order_item_subtotal decimal(12,2)")
    assert [tuple(r) for r in R.department_revenue(detail).collect()] == [("Toys", D("0"))]


def test_audit_counts_duplicates_nulls_and_lengths(spark):
    rules = quality.ShopRules(
        primary_keys=(("departments", "department_id"),),
        foreign_keys=(),
        not_null=(("departments", "department_name"),),
        max_length=(("departments", "department_name", 45),))
    departments = spark.createDataFrame(
        [(1, "Garden"), (1, "Garden again"), (2, None), (3, "x" * 46), (4, "é" * 45)],
        "department_id bigint, department_name string")
    got = {r.rule: r.violations
           for r in quality.constraint_audit({"departments": departments}, rules).collect()}
    assert got == {"primary_key": 1, "not_null:department_name": 1,
                   "max_length:department_name": 1}


@pytest.mark.parametrize("inclusive,expected", [(True, dt.date(2021, 1, 10)),
                                                (False, dt.date(2021, 1, 11))])
def test_join_day_counts_only_when_inclusive(spark, inclusive, expected):
    menu = _menu(spark)
    members = spark.createDataFrame([("M", J)], "customer_id string, join_date date")
    purchases = _purchases(spark, [("M", J, 3), ("M", J + dt.timedelta(days=1), 1),
                                   ("M", J - dt.timedelta(days=1), 1)])
    row = L.first_member_purchase(purchases, menu, members, inclusive=inclusive).first()
    assert row.order_date == expected
    last = L.last_premember_purchase(purchases, menu, members).first()
    assert last.order_date == J - dt.timedelta(days=1)
