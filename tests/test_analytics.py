"""Approximate answers within their error bounds, exact ones against SQL,
and the models against held-out style quality checks."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from tillroll.operators import analytics as ops
from tillroll.plans import loyalty
from tillroll.tables import read_table

from .compare import  rows_of


def test_sparse_pair_counting_agrees(spark, sf01):
    purchases, menu = read_table(spark, sf01, "purchases"), read_table(spark, sf01, "menu")
    dense = rows_of(ops.co_purchase_pairs(purchases, menu))
    sparse = rows_of(ops.co_purchase_pairs(purchases, menu, dense_limit=0))
    assert dense == sparse


def test_pairs_on_built_rows(spark):
    # Made-up baskets: repeats inside a basket do not add, NULL dates and
    # unlisted products are ignored.
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    purchases = spark.createDataFrame(
        [("a", d1, 1), ("a", d1, 1), ("a", d1, 2), ("b", d1, 1), ("b", d1, 2), ("b", d1, 3),
         ("a", d2, 1), ("a", d2, 3), ("c", None, 1), ("c", None, 2), ("c", d1, 9),
         ("c", d1, 2)], "customer_id string, order_date date, product_id bigint")
    menu = spark.createDataFrame([(1, "x", 1.0), (2, "y", 1.0), (3, "z", 1.0)],
                                 "product_id bigint, product_name string, price double")
    got = rows_of(ops.co_purchase_pairs(purchases, menu))
    assert got == Counter({(1, 2, 2): 1, (1, 3, 2): 1})


def test_scorecard_by_hand(spark):
    # Made-up purchases: some name no customer, day or dish, one dish isn't on the menu, one is there twice and one has no price.
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    bought = [("a", d2, 1), ("a", d1, 2), ("a", d1, 2), ("a", None, 1), ("a", d1, None), ("b", None, 9), ("c", d2, 3), ("d", d1, 4), (None, d1, 1)]
    purchases = spark.createDataFrame(bought, "customer_id string, order_date date, product_id bigint")
    menu = spark.sql("SELECT CAST(id AS BIGINT) AS product_id, name AS product_name, CAST(price AS DECIMAL(12,2)) AS price "
                     "FROM VALUES (1, 'salmon nigiri', 3), (2, 'miso', 1), (3, 'tea', 2), (3, 'tea', 2), (4, 'rice', NULL) AS t(id, name, price)")
    members = spark.createDataFrame([("a", d1), ("c", d1), ("c", d2)], "customer_id string, join_date date")
    got = rows_of(ops.customer_scorecard(purchases, menu, members, loyalty.HOUSE_RULE))
    assert got == Counter([
        ("a", 5, 2, d1, 8, 140, 1, d1, True), ("b", 1, 0, None, 0, 0, None, None, False),
        ("c", 1, 1, d2, 8, 80, 3, d1, True), ("c", 1, 1, d2, 8, 80, 3, d2, True),
        ("d", 1, 1, d1, 0, 0, 4, None, False), (None, 1, 1, d1, 3, 60, None, None, False)])


def _auc(scores, labels) -> float:
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
