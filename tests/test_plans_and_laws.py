"""Plan shape checks and laws that relate the answers to each other."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tillroll.functions.points import PointsRule
from tillroll.operators import loyalty as L
from tillroll.operators import points as P
from tillroll.plans import loyalty
from tillroll.tables import read_table

from .compare import rows_of


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(loyalty.visit_days(spark, sf01))
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in plan


def test_results_survive_repartitioning(spark, sf01):
    p, m, s = (read_table(spark, sf01, t) for t in ("purchases", "menu", "memberships"))
    for shuffled in (p.repartition(7), p.repartition(3, "product_id"), p.coalesce(1)):
        for op in (L.first_purchase, L.favorite_product_one, L.first_purchase_all):
            assert rows_of(op(shuffled, m)) == rows_of(op(p, m)), op.__name__
        assert rows_of(L.last_premember_purchase(shuffled, m, s)) == \
            rows_of(L.last_premember_purchase(p, m, s))


def test_one_tie_rows_are_among_all_ties(spark, sf01):
    p, m, s = (read_table(spark, sf01, t) for t in ("purchases", "menu", "memberships"))
    one = set(rows_of(L.favorite_product_one(p, m)))
    every = set(rows_of(L.favorite_product(p, m)))
    assert one <= every
    firsts = set(rows_of(L.first_purchase(p, m)))
    assert firsts <= set(rows_of(L.first_purchase_all(p, m)))
    last = set(rows_of(L.last_premember_purchase(p, m, s)))
    assert last <= set(rows_of(L.last_premember_purchase_distinct(p, m, s)))


def test_points_between_ten_and_twenty_times_spend(spark, odd):
    p, m = read_table(spark, odd, "purchases"), read_table(spark, odd, "menu")
    rule = PointsRule(bonus_products=("salmon nigiri",))
    joined = P.loyalty_points(p, m, rule).join(L.customer_spend(p, m), "customer_id")
    bad = joined.where((F.col("total_points") < F.col("total_spend") * 10) |
                       (F.col("total_points") > F.col("total_spend") * 20))
    assert bad.count() == 0
    assert joined.count() == L.customer_spend(p, m).count()


def test_spend_sums_to_priced_total(spark, odd):
    p, m = read_table(spark, odd, "purchases"), read_table(spark, odd, "menu")
    total = L.customer_spend(p, m).agg(F.sum("total_spend")).first()[0]
    priced = L.priced_purchases(p, m).agg(F.sum("price")).first()[0]
    assert total == priced


def test_sweep_day_eight_equals_promo_points(spark, sf01):
    rows = rows_of(loyalty.promo_window_sweep(spark, sf01).where("promo_days = 8")
                   .drop("promo_days"))
    assert rows == rows_of(loyalty.promo_points(spark, sf01))
