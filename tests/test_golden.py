"""Hand-worked answers on two tiny data sets built here.

Loyalty: three dishes, two members, fifteen purchases in January 2021.
Retail: three departments, three categories, three customers, five order
items.  Expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tillroll.functions.points import PointsRule
from tillroll.operators import loyalty as L
from tillroll.operators import points as P
from tillroll.operators import quality, retail as R

D = Decimal


def day(m: int, d: int) -> dt.date:
    return dt.date(2021, m, d)


@pytest.fixture(scope="module")
def shop(spark):
    menu = spark.createDataFrame([(1, "sushi", D("10")), (2, "curry", D("15")), (3, "ramen", D("12"))],
                                 "product_id bigint, product_name string, price decimal(12,2)")
    members = spark.createDataFrame([("A", day(1, 7)), ("B", day(1, 9))],
                                    "customer_id string, join_date date")
    sales = [("A", day(1, 1), 1), ("A", day(1, 1), 2), ("A", day(1, 7), 2), ("A", day(1, 10), 3),
             ("A", day(1, 11), 3), ("A", day(1, 11), 3),
             ("B", day(1, 1), 2), ("B", day(1, 2), 2), ("B", day(1, 4), 1), ("B", day(1, 11), 1),
             ("B", day(1, 16), 3), ("B", day(2, 1), 3),
             ("C", day(1, 1), 3), ("C", day(1, 1), 3), ("C", day(1, 7), 3)]
    purchases = spark.createDataFrame(sales, "customer_id string, order_date date, product_id bigint")
    return purchases, menu, members


RULE = PointsRule(bonus_products=("sushi",))
END = day(1, 31)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_detail_and_spend(shop):
    p, m, s = shop
    detail = L.purchase_detail(p, m, s).collect()
    assert len(detail) == 15 and sum(r.is_member for r in detail) == 12
    assert rows(L.customer_spend(p, m)) == Counter({("A", D("76")): 1, ("B", D("74")): 1,
                                                    ("C", D("36")): 1})
    assert rows(L.visit_days(p)) == Counter({("A", 4): 1, ("B", 6): 1, ("C", 2): 1})


def test_first_purchase_modes(shop):
    p, m, _ = shop
    assert {(r.customer_id, r.product_name) for r in L.first_purchase(p, m).collect()} == \
        {("A", "sushi"), ("B", "curry"), ("C", "ramen")}
    assert Counter((r.customer_id, r.product_name) for r in L.first_purchase_all(p, m).collect()) \
        == Counter({("A", "sushi"): 1, ("A", "curry"): 1, ("B", "curry"): 1, ("C", "ramen"): 2})
    assert {(r.customer_id, tuple(r.product_names)) for r in L.first_purchase_set(p, m).collect()} \
        == {("A", ("curry", "sushi")), ("B", ("curry",)), ("C", ("ramen",))}


def test_rankings(shop):
    p, m, s = shop
    assert [tuple(r) for r in L.top_product(p, m, None).collect()] == \
        [(3, "ramen", 8), (2, "curry", 4), (1, "sushi", 3)]
    assert [tuple(r) for r in L.top_product_members(p, m, s).collect()] == [(3, "ramen", 5)]
    assert rows(L.top_product_by_customer(p, m)) == Counter(
        {("ramen", "A", 3): 1, ("ramen", "B", 2): 1, ("ramen", "C", 3): 1})
    fav = {(r.customer_id, r.product_name, r.purchases) for r in L.favorite_product(p, m).collect()}
    assert fav == {("A", "ramen", 3), ("B", "sushi", 2), ("B", "curry", 2), ("B", "ramen", 2),
                   ("C", "ramen", 3)}
    assert {(r.customer_id, r.product_name) for r in L.favorite_product_one(p, m).collect()} == \
        {("A", "ramen"), ("B", "sushi"), ("C", "ramen")}


def test_around_joining(shop):
    p, m, s = shop
    assert {(r.customer_id, r.product_name, r.order_date) for r in
            L.first_member_purchase(p, m, s).collect()} == {("A", "curry", day(1, 7)),
                                                           ("B", "sushi", day(1, 11))}
    assert {(r.customer_id, r.product_name, r.order_date) for r in
            L.first_member_purchase(p, m, s, inclusive=False).collect()} == \
        {("A", "ramen", day(1, 10)), ("B", "sushi", day(1, 11))}
    assert {(r.customer_id, r.product_name, r.order_date) for r in
            L.last_premember_purchase(p, m, s).collect()} == {("A", "sushi", day(1, 1)),
                                                             ("B", "sushi", day(1, 4))}
    assert {(r.customer_id, tuple(r.product_names)) for r in
            L.last_premember_purchase_list(p, m, s).collect()} == {("A", ("curry", "sushi")),
                                                                  ("B", ("sushi",))}
    assert rows(L.premember_totals(p, m, s)) == Counter({("A", 2, D("25")): 1,
                                                         ("B", 3, D("40")): 1})


def test_points(shop):
    p, m, s = shop
    assert rows(P.loyalty_points(p, m, RULE)) == Counter(
        {("A", D("860")): 1, ("B", D("940")): 1, ("C", D("360")): 1})
    readings = {(8, True): (1370, 940), (7, True): (1370, 820), (8, False): (1270, 840),
                (7, False): (1270, 720)}
    for (days, bonus), (a, b) in readings.items():
        rule = RULE.with_days(days) if bonus else RULE.with_days(days).without_bonus()
        assert rows(P.promo_points(p, m, s, rule, END)) == Counter(
            {("A", D(a)): 1, ("B", D(b)): 1}), (days, bonus)
    sweep = {(r.customer_id, r.promo_days): r.total_points
             for r in P.promo_window_sweep(p, m, s, RULE, END).collect()}
    assert sweep[("A", 8)] == 1370 and sweep[("B", 8)] == 940 and sweep[("B", 7)] == 820
    for c in "AB":
        values = [sweep[(c, d)] for d in range(1, 15)]
        assert values == sorted(values)


@pytest.fixture(scope="module")
def retail_tables(spark):
    t = {
        "departments": spark.createDataFrame([(1, "Garden"), (2, "Kitchen"), (3, "Toys")],
                                             "department_id bigint, department_name string"),
        "categories": spark.createDataFrame(
            [(10, 1, "Tools"), (20, 2, "Tools"), (21, 2, "Pans")],
            "category_id bigint, category_department_id bigint, category_name string"),
        "products": spark.createDataFrame(
            [(100, 10, "rake", None, D("5"), None), (200, 20, "knife", None, D("8.5"), None),
             (210, 21, "pan", None, D("40"), None)],
            "product_id bigint, product_category_id bigint, product_name string, "
            "product_description string, product_price decimal(12,2), product_image string"),
        "customers": spark.createDataFrame(
            [(1, "Ana", "Peña"), (2, "Ana", "Peña"), (3, None, "Ruiz")],
            "customer_id bigint, customer_fname string, customer_lname string")
        .selectExpr("*", "'e' AS customer_email", "'x' AS customer_password",
                    "'s' AS customer_street", "'c' AS customer_city", "'st' AS customer_state",
                    "'00001' AS customer_zipcode"),
        "retail_orders": spark.createDataFrame(
            [(1, dt.datetime(2021, 1, 1), 1, "COMPLETE"), (2, dt.datetime(2021, 1, 2), 2, "CANCELED"),
             (3, dt.datetime(2021, 2, 1), 3, "COMPLETE")],
            "order_id bigint, order_date timestamp_ntz, order_customer_id bigint, order_status string"),
        "order_items": spark.createDataFrame(
            [(1, 1, 100, 5, D("25")), (2, 1, 200, 1, D("8.5")), (3, 2, 210, 2, D("80")),
             (4, 3, 100, 1, D("5")), (5, 1, 999, 1, D("1"))],
            "order_item_id bigint, order_item_order_id bigint, order_item_product_id bigint, "
            "order_item_quantity int, order_item_subtotal decimal(12,2)")
        .selectExpr("*", "CAST(NULL AS DECIMAL(12,2)) AS order_item_product_price"),
    }
    return t


def test_retail_reports(retail_tables):
    t = retail_tables
    w = R.retail_detail(t["order_items"], t["retail_orders"], t["customers"], t["products"],
                        t["categories"], t["departments"])
    assert w.count() == 4
    assert [tuple(r) for r in R.department_revenue(w).collect()] == \
        [("Kitchen", D("88.50")), ("Garden", D("30.00"))]
    assert [tuple(r) for r in R.category_quantity(w).collect()] == [("Tools", 7), ("Pans", 2)]
    assert [(r.customer_id, r.quantity) for r in R.customer_quantity(w).collect()] == [(1, 6), (2, 2)]
    assert [(r.customer_id, r.amount) for r in R.customer_revenue(w).collect()] == \
        [(2, D("80.00")), (1, D("33.50"))]
    assert R.customer_quantity(w).first().customer_full_name == "Ana Peña"
    audit = {(r.table_name, r.rule): r.violations for r in quality.constraint_audit(t).collect()}
    assert audit[("order_items", "foreign_key:order_item_product_id")] == 1
    assert sum(audit.values()) == 1
    assert len(audit) == 42
