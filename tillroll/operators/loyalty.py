"""Loyalty questions over ``purchases``, ``menu`` and ``memberships``.

Conventions shared by every operator here:

* One purchases row is one unit bought.  Identical rows are separate real
  purchases and are never de-duplicated.
* A *priced* purchase is one whose ``product_id`` matches a menu row; its
  price is that row's price.  NULL or unlisted product ids add nothing.
* A *member* is a ``customer_id`` equal, exactly as stored, to a
  ``memberships.customer_id``; the flag means "ever joined".
* Customer ids and dish names are compared exactly as stored.
* Ties on "first" or "favourite" go to the lowest ``product_id``.

Plans: ``menu`` is a fixed-size price list that the planner broadcasts by
its measured size; ``memberships`` grows with the data and is joined by
whatever strategy the planner picks from runtime sizes.  Purchases are
dealt out to tasks of bounded size and counted per (customer, day, dish)
before that join.  The catering account that holds a large share of all rows
is dealt out in several shares (:mod:`.dealing`).  Windows only ever run over rows already aggregated per
(customer, day, dish).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dealing import in_shares, tasks_for
from .ranking import first_ranked, tied_rows

PURCHASE_COLUMNS = ("customer_id", "order_date", "product_id")


def _menu(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "product_name", "price")


def _members(memberships: DataFrame) -> DataFrame:
    return memberships.select("customer_id", "join_date")


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with its name and price."""
    return (purchases.select(*PURCHASE_COLUMNS)
            .join(_menu(menu), "product_id", "inner"))


def member_purchases(purchases: DataFrame, menu: DataFrame,
                     memberships: DataFrame) -> DataFrame:
    """Members' priced purchases with a known date, with the join date.

    One row per customer, day and product: ``units`` bought and what they
    cost together in ``price``.  Purchases are counted before memberships
    are joined, so a heavy buyer is small by then.
    """
    tasks = tasks_for(purchases)
    daily = _daily_units(_on_menu(purchases, menu), tasks).drop("_share").repartition(tasks, "customer_id")
    total = (F.col("price") * F.col("units")).cast("decimal(22,2)")
    return (daily.join(_menu(menu), "product_id", "inner").withColumn("price", total)
            .join(_members(memberships), "customer_id", "inner"))


def purchase_detail(purchases: DataFrame, menu: DataFrame,
                    memberships: DataFrame) -> DataFrame:
    """Each purchase with its menu name and price and the buyer's join date.

    Left joins keep every purchase: name and price are NULL off the menu,
    ``join_date`` is NULL for non-members and ``is_member`` tells them
    apart.
    """
    return (purchases.select(*PURCHASE_COLUMNS)
            .join(_menu(menu), "product_id", "left")
            .join(_members(memberships), "customer_id", "left")
            .select("customer_id", "order_date", "product_id", "product_name",
                    "price", "join_date",
                    F.col("join_date").isNotNull().alias("is_member")))


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total paid by each customer over priced purchases."""
    return (priced_purchases(purchases, menu)
            .groupBy("customer_id")
            .agg(F.sum("price").alias("total_spend")))


def customer_spend_members(purchases: DataFrame, menu: DataFrame,
                           memberships: DataFrame) -> DataFrame:
    """:func:`customer_spend` restricted to members.

    Totals are computed first and then semi-joined to the members, so the
    join handles one row per customer instead of one per purchase.
    """
    return customer_spend(purchases, menu).join(
        memberships.select("customer_id"), "customer_id", "left_semi")


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates of every customer (0 if none)."""
    tasks = tasks_for(purchases)
    return (in_shares(purchases.select("customer_id", "order_date"), tasks, "order_date")
            .groupBy("customer_id", "_share").agg(F.countDistinct("order_date").alias("visit_days"))
            .repartition(tasks, "customer_id")
            .groupBy("customer_id").agg(F.sum("visit_days").alias("visit_days")))


def _on_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Dated purchases of listed products, without their names or prices:
    the narrow rows to aggregate before names are attached."""
    return (purchases.select(*PURCHASE_COLUMNS)
            .where(F.col("order_date").isNotNull())
            .join(menu.select("product_id"), "product_id", "left_semi"))


def _daily_units(purchases: DataFrame, tasks: int, heavy_only: bool = False) -> DataFrame:
    return (in_shares(purchases, tasks, "order_date", heavy_only)
            .groupBy("customer_id", "_share", "order_date", "product_id")
            .agg(F.count(F.lit(1)).alias("units")))


def _first_of_customer(pick: Callable[..., DataFrame], counts: DataFrame, tasks: int, order) -> DataFrame:
    """``pick`` (a function of :mod:`.ranking`) for every customer.  Only what
    is first in its share is dealt out again."""
    firsts = pick(counts, ["customer_id", "_share"], order).repartition(tasks, "customer_id")
    return pick(firsts, ["customer_id"], order).drop("_share")


def _named(df: DataFrame, menu: DataFrame) -> DataFrame:
    return df.join(menu.select("product_id", "product_name"), "product_id", "inner")


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The earliest dated priced purchase of each customer, lowest product
    id on ties."""
    tasks = tasks_for(purchases)
    first = _first_of_customer(first_ranked, _daily_units(_on_menu(purchases, menu), tasks), tasks,
                               [F.col("order_date"), F.col("product_id")])
    return _named(first, menu).select("customer_id", "order_date", "product_id", "product_name")


def _first_day(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    tasks = tasks_for(purchases)
    firsts = _first_of_customer(tied_rows, _daily_units(_on_menu(purchases, menu), tasks, heavy_only=True), tasks,
                                F.col("order_date").asc())
    return _named(firsts, menu)


def first_purchase_all(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase row on each customer's first date, repeats kept."""
    return (_first_day(purchases, menu)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("units"))))
            .select("customer_id", "order_date", "product_id", "product_name"))


def first_purchase_set(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """First date of each customer with the sorted set of dish names bought."""
    return (_first_day(purchases, menu)
            .groupBy("customer_id", "order_date")
            .agg(F.sort_array(F.collect_set("product_name")).alias("product_names")))


def product_purchase_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of every menu item sold at least once.

    Counted per product id before the menu join, so only one row per
    product reaches the join.
    """
    counts = (purchases.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases")))
    return (counts.join(menu.select("product_id", "product_name"), "product_id", "inner")
            .select("product_id", "product_name", "purchases"))


def _top(counts: DataFrame, n: int | None, tiebreak: str) -> DataFrame:
    ordered = counts.orderBy(F.col("purchases").desc(), F.col(tiebreak).asc())
    return ordered if n is None else ordered.limit(n)


def top_product(purchases: DataFrame, menu: DataFrame, n: int | None = 1) -> DataFrame:
    """The ``n`` most purchased menu items, lowest product id on ties."""
    return _top(product_purchase_counts(purchases, menu), n, "product_id")


def top_product_by_name(purchases: DataFrame, menu: DataFrame, n: int | None = 1) -> DataFrame:
    """The ``n`` most purchased dish names; ids sharing a name pool counts."""
    by_name = (product_purchase_counts(purchases, menu)
               .groupBy("product_name").agg(F.sum("purchases").alias("purchases")))
    return _top(by_name, n, "product_name")


def top_product_members(purchases: DataFrame, menu: DataFrame,
                        memberships: DataFrame, n: int | None = 1) -> DataFrame:
    """The ``n`` most purchased menu items among members' purchases.

    Purchases are counted per customer and product before memberships are
    looked up, so a heavy buyer is a few rows by then.
    """
    counts = (customer_product_counts(purchases, menu)
              .join(memberships.select("customer_id"), "customer_id", "left_semi")
              .groupBy("product_id", "product_name").agg(F.sum("purchases").alias("purchases")))
    return _top(counts, n, "product_id")


def top_product_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """How often each customer bought the overall best seller.

    The best seller is a single row, so broadcasting it is bounded by
    construction; the per-customer count then combines map-side.
    """
    best = F.broadcast(top_product(purchases, menu, 1).select("product_id", "product_name"))
    return (purchases.select("customer_id", "product_id")
            .join(best, "product_id", "inner")
            .groupBy("product_name", "customer_id")
            .agg(F.count(F.lit(1)).alias("purchases")))


def product_counts(purchases: DataFrame, menu: DataFrame, tasks: int, heavy_only: bool = False) -> DataFrame:
    """Priced purchases per (customer, product), dealt out in shares to ``tasks``."""
    sold = purchases.where(F.col("product_id").isNotNull()).select("customer_id", "product_id")
    counts = (in_shares(sold, tasks, "product_id", heavy_only).groupBy("customer_id", "_share", "product_id")
              .agg(F.count(F.lit(1)).alias("purchases")))
    return _named(counts, menu)


def customer_product_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Priced purchases per (customer, product)."""
    return product_counts(purchases, menu, tasks_for(purchases)).drop("_share")


def favorite_product(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every product tied for each customer's highest purchase count."""
    tasks = tasks_for(purchases)
    return (_first_of_customer(tied_rows, product_counts(purchases, menu, tasks), tasks,
                               F.col("purchases").desc())
            .select("customer_id", "product_id", "product_name", "purchases"))


def favorite_product_one(purchases: DataFrame, menu: DataFrame, totals: dict[str, Column] | None = None) -> DataFrame:
    """Each customer's most bought product, lowest product id on ties.

    ``totals`` adds columns, each the sum of an expression of ``price``,
    ``product_name`` and ``purchases`` over all products of the customer.
    """
    tasks, totals = tasks_for(purchases), totals or {}
    counts = product_counts(purchases, menu, tasks, heavy_only=True)
    if totals:
        counts = counts.join(menu.select("product_id", "price"), "product_id").withColumns(totals)
    return (_first_of_customer(partial(first_ranked, totals=totals), counts, tasks,
                               [F.col("purchases").desc(), F.col("product_id").asc()])
            .select("customer_id", "product_id", "product_name", "purchases", *totals))


def favorite_product_list(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Highest count per customer with the sorted names of all tied products
    (one element per product id)."""
    return (favorite_product(purchases, menu)
            .groupBy("customer_id", "purchases")
            .agg(F.sort_array(F.collect_list("product_name")).alias("product_names"))
            .select("customer_id", "purchases", "product_names"))


def _member_daily(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                  keep: F.Column) -> DataFrame:
    """Units per (member, join date, day, product id) over members' dated
    priced purchases that satisfy ``keep``; ids only, names come later."""
    tasks = tasks_for(purchases)
    return (_daily_units(_on_menu(purchases, menu), tasks).drop("_share").repartition(tasks, "customer_id")
            .join(_members(memberships), "customer_id", "inner")
            .where(keep))


_MEMBER_ROW = ("customer_id", "order_date", "join_date", "product_id", "product_name")


def first_member_purchase(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                          inclusive: bool = True) -> DataFrame:
    """First item each member bought after joining (the join day counts
    when ``inclusive``), lowest product id on that day."""
    after = (F.col("order_date") >= F.col("join_date")) if inclusive else \
        (F.col("order_date") > F.col("join_date"))
    first = first_ranked(_member_daily(purchases, menu, memberships, after), ["customer_id"],
                         [F.col("order_date").asc(), F.col("product_id").asc()])
    return _named(first, menu).select(*_MEMBER_ROW)


def _before_joining(purchases: DataFrame, menu: DataFrame,
                    memberships: DataFrame) -> DataFrame:
    return (member_purchases(purchases, menu, memberships)
            .where(F.col("order_date") < F.col("join_date")))


def last_premember_purchase(purchases: DataFrame, menu: DataFrame,
                            memberships: DataFrame) -> DataFrame:
    """Last item each member bought before joining, lowest product id on
    the last day."""
    before = F.col("order_date") < F.col("join_date")
    last = first_ranked(_member_daily(purchases, menu, memberships, before), ["customer_id"],
                        [F.col("order_date").desc(), F.col("product_id").asc()])
    return _named(last, menu).select(*_MEMBER_ROW)


def _last_day_before_joining(purchases: DataFrame, menu: DataFrame,
                             memberships: DataFrame) -> DataFrame:
    before = F.col("order_date") < F.col("join_date")
    last_day = tied_rows(_member_daily(purchases, menu, memberships, before), ["customer_id"],
                         F.col("order_date").desc())
    return _named(last_day, menu)


def last_premember_purchase_distinct(purchases: DataFrame, menu: DataFrame,
                                     memberships: DataFrame) -> DataFrame:
    """Every distinct product each member bought on the last day before
    joining."""
    return _last_day_before_joining(purchases, menu, memberships).select(*_MEMBER_ROW)


def last_premember_purchase_list(purchases: DataFrame, menu: DataFrame,
                                 memberships: DataFrame) -> DataFrame:
    """Last day before joining with the sorted names of every purchase that
    day, repeats kept."""
    # The aggregation buffer holds one (name, units) entry per dish; the
    # repeated names are only spelled out once the entries are sorted.
    entries = F.sort_array(F.collect_list(F.struct("product_name", "units")))
    expanded = F.flatten(F.transform(entries, lambda e: F.array_repeat(
        e["product_name"], e["units"].cast("int"))))
    return (_last_day_before_joining(purchases, menu, memberships)
            .groupBy("customer_id", "order_date", "join_date")
            .agg(expanded.alias("product_names")))


def premember_totals(purchases: DataFrame, menu: DataFrame,
                     memberships: DataFrame) -> DataFrame:
    """Units and spend of each member strictly before joining."""
    return (_before_joining(purchases, menu, memberships)
            .groupBy("customer_id")
            .agg(F.sum("units").alias("items"),
                 F.sum("price").cast("decimal(22,2)").alias("total_spend")))


def member_spend_before_after(purchases: DataFrame, menu: DataFrame,
                              memberships: DataFrame) -> DataFrame:
    """Units and spend of each member before joining and on or after it."""
    mp = member_purchases(purchases, menu, memberships)
    before = F.col("order_date") < F.col("join_date")
    zero = F.lit(0).cast("decimal(22,2)")
    return (mp.groupBy("customer_id")
            .agg(F.sum(F.when(before, F.col("units")).otherwise(0)).alias("items_before"),
                 F.coalesce(F.sum(F.when(before, F.col("price"))), zero).cast("decimal(22,2)")
                 .alias("spend_before"),
                 F.sum(F.when(~before, F.col("units")).otherwise(0)).alias("items_after"),
                 F.coalesce(F.sum(F.when(~before, F.col("price"))), zero).cast("decimal(22,2)")
                 .alias("spend_after")))


def unpriced_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, customers and first and last day of each product that was sold
    but is not on the menu; sales without a product form one row."""
    return (purchases.select(*PURCHASE_COLUMNS)
            .join(menu.select("product_id"), "product_id", "left_anti")
            .groupBy("product_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("units"), F.min("order_date").alias("first_date"),
                 F.max("order_date").alias("last_date"))
            .groupBy("product_id")
            .agg(F.sum("units").alias("units"), F.count("customer_id").alias("customers"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def daily_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue and distinct diners per purchase date."""
    zero = F.lit(0).cast("decimal(22,2)")
    return (purchases.where(F.col("order_date").isNotNull())
            .select(*PURCHASE_COLUMNS)
            .join(menu.select("product_id", "price"), "product_id", "left")
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.coalesce(F.sum("price"), zero).alias("revenue"),
                 F.countDistinct("customer_id").alias("diners")))


def monthly_product_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per calendar month and menu item.

    Units are counted per (month, product) before the menu join; revenue
    is then units times the price, exact in decimal arithmetic.
    """
    counts = (purchases.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
              .groupBy(F.trunc("order_date", "month").alias("month"), "product_id")
              .agg(F.count(F.lit(1)).alias("units")))
    return (counts.join(_menu(menu), "product_id", "inner")
            .select("month", "product_id", "product_name", "units",
                    (F.col("units") * F.col("price")).cast("decimal(22,2)").alias("revenue")))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Diners of each first-purchase month still buying in later months.

    ``cohort_month`` is the month of a customer's first dated purchase and
    ``months_since`` counts calendar months from it; ``diners`` is the
    number of that cohort's customers with a purchase in that month.  Each
    customer's months are reduced to distinct (customer, month) pairs
    before anything is joined, so a heavy buyer adds at most one row per
    month.
    """
    active = (purchases.where(F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (active.join(cohorts, "customer_id")
            .withColumn("months_since",
                        F.months_between("month", "cohort_month").cast("int"))
            .groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("diners")))


def member_spend_by_month_offset(purchases: DataFrame, menu: DataFrame,
                                 memberships: DataFrame) -> DataFrame:
    """Members' units and spend by calendar month relative to the join month.

    ``month_offset`` is 0 for the join month, negative before it.  For each
    offset: how many members bought, their units and their spend, so the
    months before joining can be set against the months after.
    """
    offset = F.months_between(F.trunc("order_date", "month"),
                              F.trunc("join_date", "month")).cast("int")
    per_member = (member_purchases(purchases, menu, memberships)
                  .groupBy("customer_id", offset.alias("month_offset"))
                  .agg(F.sum("units").alias("units"), F.sum("price").alias("spend")))
    return (per_member.groupBy("month_offset")
            .agg(F.count(F.lit(1)).alias("members"), F.sum("units").alias("units"),
                 F.sum("spend").cast("decimal(22,2)").alias("spend")))


def basket_size_by_weekday(purchases: DataFrame, menu: DataFrame,
                           memberships: DataFrame) -> DataFrame:
    """Average basket per weekday for members and non-members.

    A basket is one customer's priced purchases on one day.  ``weekday`` is
    1 for Sunday to 7 for Saturday.  For each (weekday, is_member): the
    number of baskets, the average units, distinct dishes and spend per
    basket.
    """
    per_basket = (priced_purchases(purchases, menu).where(F.col("order_date").isNotNull())
                  .groupBy("customer_id", "order_date")
                  .agg(F.count(F.lit(1)).alias("units"),
                       F.countDistinct("product_id").alias("dishes"),
                       F.sum("price").alias("spend")))
    flagged = per_basket.join(memberships.select("customer_id", F.lit(True).alias("is_member")),
                              "customer_id", "left")
    return (flagged.groupBy(F.dayofweek("order_date").alias("weekday"),
                            F.coalesce("is_member", F.lit(False)).alias("is_member"))
            .agg(F.count(F.lit(1)).alias("baskets"),
                 F.avg("units").cast("double").alias("avg_units"),
                 F.avg("dishes").cast("double").alias("avg_dishes"),
                 F.avg("spend").cast("double").alias("avg_spend")))
