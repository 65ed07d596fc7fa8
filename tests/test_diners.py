"""Habits, patterns and estimates of diners against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from tillroll.operators import active, habits, patterns
from tillroll.plans import diners, loyalty, retail
from tillroll.tables import LOYALTY_TABLES, SHOP_TABLES

from .compare import assert_same_rows, duckdb_rows, rows_of
from .conftest import data_root

PURCHASES = "customer_id string, order_date date, product_id bigint"
MENU = "product_id bigint, product_name string, price decimal(12,2)"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, tables", [
    (diners.visit_streaks, LOYALTY_TABLES), (diners.member_churn_after_promo, LOYALTY_TABLES),
    (diners.mistyped_member_purchases, LOYALTY_TABLES), (diners.membership_spend_lift, LOYALTY_TABLES),
    (retail.retail_income_subtotals, SHOP_TABLES)])
def test_equals_sql(spark, name, job, tables):
    module = retail if tables is SHOP_TABLES else diners
    folder = f"{data_root()}/{name}"
    want = duckdb_rows(folder, getattr(module, f"{job.__name__.upper()}_SQL"), tables)
    assert_same_rows(rows_of(job(spark, folder)), want, job.__name__)


def test_streaks_add_up_to_visit_days(spark, sf01):
    total = Counter()
    for r in diners.visit_streaks(spark, sf01).collect():
        assert (r.last_date - r.first_date).days + 1 == r.days
        total[r.customer_id] += r.days
    assert total == Counter({r.customer_id: r.visit_days for r in loyalty.visit_days(spark, sf01).collect()})


def test_longer_waits_turn_no_one_into_a_churner_less(spark, sf01):
    purchases, members = loyalty._pmm(spark, sf01)[::2]
    before: dict[str, bool] = {}
    for stop_days in (60, 30, 5):
        now = {r.customer_id: r.churned for r in habits.member_churn(purchases, members, stop_days=stop_days).collect()}
        assert all(now[c] <= churned for c, churned in before.items()) and now
        before = now


def test_mistyped_codes_by_hand(spark):
    # Codes made up for the test; the tab and the sharp s are no typing slips.
    day = dt.date(2021, 1, 1)
    codes = ["cu-1 ", "cu-1 ", "CU-1", "Cu-2", "CU-1\t", "ßx", "ßX"]
    purchases = spark.createDataFrame([(c, day, 7) for c in codes] + [("cu-1 ", None, None)], PURCHASES)
    members = spark.createDataFrame([("CU-1", day), ("cu-1", day), ("cU-2 ", day), ("SSX", day)], "customer_id string, join_date date")
    menu = spark.createDataFrame([(7, "salmon nigiri", 1), (8, "x", 2)], "product_id bigint, product_name string, price int")
    menu = menu.withColumn("price", menu.price.cast("decimal(12,2)"))
    got = {tuple(r)[:3] + (int(r.points),) for r in habits.mistyped_member_purchases(purchases, menu, members, loyalty.HOUSE_RULE).collect()}
    assert got == {("cu-1 ", "CU-1", 3, 40), ("cu-1 ", "cu-1", 3, 40), ("Cu-2", "cU-2 ", 1, 20)}


def test_spend_lift_by_hand(spark):
    # Made-up diners: d's membership is listed twice, f's has no day, and one purchase names no one.
    jan, feb, mar = (dt.date(2021, m, 9) for m in (1, 2, 3))
    bought = [("a", jan, 1), ("a", mar, 7), ("b", jan, 1), ("b", mar, 1), ("c", jan, 7), ("d", feb, 1), ("e", feb, 1), ("f", feb, 1),
              ("g", mar, 5), ("g", mar, 9), (None, jan, 7), ("h", None, 1), ("h", jan, 8)]
    purchases = spark.createDataFrame(bought, PURCHASES)
    menu = spark.sql("SELECT id AS product_id, 'dish' AS product_name, CAST(nullif(id, 9) AS DECIMAL(12,2)) AS price FROM VALUES 1L, 5L, 7L, 9L AS t(id)")
    members = spark.createDataFrame([("a", feb), ("d", feb), ("d", feb), ("f", None), ("f", None), ("z", feb)], "customer_id string, join_date date")
    got = habits.membership_spend_lift(purchases, menu, members, months=1).collect()
    # Bought once before: b changed by 0 and c by -7. Never: g by 5; e, the nameless one and f, listed twice, by 0.
    assert [tuple(r) for r in got] == [(dt.date(2021, 2, 1), 3, 2.0, -0.5, 2.5)]
    assert habits.membership_spend_lift(purchases.limit(0), menu, members).count() == 0


@pytest.mark.parametrize("share", [0.2, 0.35])
def test_patterns_equal_brute_force(spark, share):
    rng = random.Random(4)
    start = dt.date(2021, 1, 1)
    rows = [(f"c{c}", rng.choice([None, *(start + dt.timedelta(d) for d in range(5))]), rng.choices([1, 2, 3, 4, 5, 99], [9, 8, 7, 3, 1, 2])[0])
            for c in range(35) for _ in range(rng.randint(1, 12))]
    purchases = spark.createDataFrame(rows * 2, PURCHASES)
    menu = spark.createDataFrame([(i, "dish", None) for i in range(1, 6)], MENU)
    rows = [r for r in rows if r[2] != 99]
    bought: dict[str, set] = {}
    days: dict[str, set] = {}
    for c, day, dish in rows:
        bought.setdefault(c, set()).add(dish)
        if day:
            days.setdefault(c, set()).add((day, dish))
    want = {}
    for k in range(2, 6):
        for dishes in itertools.combinations(range(1, 6), k):
            n = sum(set(dishes) <= b for b in bought.values())
            if n >= share * len(bought) - 1e-9:
                want[dishes] = n
    got = patterns.frequent_dish_sets(purchases, menu, min_size=2, min_share=share).collect()
    assert {tuple(r.dishes): r.diners for r in got} == want and len(got) == len(want)

    def follows(history, dishes):
        last = dt.date.min
        for dish in dishes:
            later = [d for d, x in history if x == dish and d > last]
            if not later:
                return False
            last = min(later)
        return True

    want = {}
    for k in range(2, 6):
        for dishes in itertools.product(range(1, 6), repeat=k):
            n = sum(follows(h, dishes) for h in days.values())
            if n >= share * len(days) - 1e-9:
                want[dishes] = n
    got = patterns.frequent_dish_sequences(purchases, menu, min_share=share).collect()
    assert {tuple(r.dishes): r.diners for r in got} == want and len(got) == len(want)
    for job in (patterns.frequent_dish_sets, patterns.frequent_dish_sequences):
        assert job(purchases.limit(0), menu).count() == 0


def test_active_diners_lie_within_a_tenth(spark, sf01, scratch_dir):
    purchases = loyalty._pm(spark, sf01)[0]
    sketches = active.store_diner_sketches(purchases, scratch_dir)
    seen: dict[dt.date, set] = {}
    for r in purchases.where("order_date is not null").select("order_date", "customer_id").distinct().collect():
        seen.setdefault(r.order_date, set()).add(r.customer_id)

    def exact(first, last):
        return len(set().union(*(seen.get(first + dt.timedelta(d), set()) for d in range((last - first).days + 1))))

    rows = active.active_diners(sketches).collect()
    assert len(rows) == 3 * len(seen) == len({r[:2] for r in rows})
    for r in rows:
        n = exact(r.order_date - dt.timedelta(r.window_days - 1), r.order_date)
        assert abs(r.diners - n) <= 0.1 * n
    rng = random.Random(1)
    ranges = [(a, a + dt.timedelta(rng.randint(0, 6000))) for a in (dt.date(1965 + i, 3, 1 + i % 28) for i in range(60))]
    frame = spark.createDataFrame(ranges + ranges[:1], "first_date date, last_date date")
    for r in active.distinct_diners(sketches, frame).collect():
        n = exact(r.first_date, r.last_date)
        assert abs(r.diners - n) <= 0.1 * n
