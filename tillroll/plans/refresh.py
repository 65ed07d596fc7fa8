"""Shop reports kept current from deliveries.

The reports are stored with the number of order items behind every line.  A
delivery touches few items: those delivered, and those whose order, customer,
product, category or department it alters.  A record delivered again as it was
touches none.  What these items added to each line before is taken off and what
they add now is put on, so the rest of the shop's history is not summed again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.retail import MONEY, retail_detail
from ..session import job_folder, run_concurrently
from ..sources.catalog import write_replace
from ..sources.feeds import SHOP_FEEDS
from ..tables import read_table
from .deliveries import merge_shop_delivery
from .etl import read_shop_tables
from .retail import shop_tables

LINE = ["table_name", "report_key"]
SUMS = ["value", "items", "valued"]  # valued: items whose quantity is known
PERSON = ["order_customer_id", "customer_fname", "customer_lname"]


def _detail(tables: Mapping[str, DataFrame], items: DataFrame) -> DataFrame:
    return retail_detail(items, *(tables[t] for t in ("retail_orders", "customers", "products", "categories", "departments")))


def _amounts(detail: DataFrame, sign: int = 1) -> DataFrame:
    """What every row of the detail adds to the reports, or with ``sign`` -1 takes off."""
    def signed(column: str) -> Column:
        return F.col(column) if sign > 0 else -F.col(column)

    return detail.select("department_name", "category_name", *PERSON, signed("order_item_subtotal").alias("money"),
                         signed("order_item_quantity").alias("units"), F.lit(sign).alias("items"),
                         F.when(F.col("order_item_quantity").isNotNull(), sign).alias("valued"))


def report_lines(amounts: DataFrame) -> DataFrame:
    """All lines of the four reports with their sums: income per department,
    units per category, units and money per customer.

    One aggregation sums by all three at once, combined before its only
    shuffle, so what is shuffled grows with the lines and not with the items.
    """
    keys = {"department": ["department_name"], "category": ["category_name"], "customer": PERSON}
    names = [name for key in keys.values() for name in key]
    sums = amounts.groupingSets([[F.col(name) for name in key] for key in keys.values()], *names).agg(
        *(F.grouping(key[0]).alias(f"_no_{kind}") for kind, key in keys.items()),
        *(F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("money", "units")),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("items", "valued")))

    def line(table: str, kind: str, value: str) -> Column:
        line = F.struct(F.lit(table).alias("table_name"), F.array(*(F.col(k).cast("string") for k in keys[kind])).alias("report_key"),
                        F.col(value).alias("value"), "items", F.col("valued" if value == "units" else "items").alias("valued"))
        known = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys[kind]))
        return F.when((F.col(f"_no_{kind}") == 0) & known, line)

    lines = F.array(line("income_department", "department", "money"), line("category_total", "category", "units"),
                    line("buy_customer", "customer", "units"), line("mount_customer", "customer", "money"))
    return sums.select(F.inline(F.filter(lines, lambda x: x.isNotNull())))


def _summed(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*LINE).agg(*(F.sum(c).cast(MONEY if c == "value" else "bigint").alias(c) for c in SUMS))


def altered_keys(current: DataFrame, delivered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keys (the first of ``columns``) of delivered records that are new or
    differ from the current ones in ``columns``, as ``_key``."""
    key, *others = columns
    old = current.select(F.col(key).alias("_key"), F.lit(1).alias("_held"), *(F.col(c).alias(f"_old_{c}") for c in others))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in others))
    return (delivered.select(F.col(key).alias("_key"), *others).join(old, "_key", "left")
            .groupBy("_key").agg(F.count("_held").alias("_rows"), F.min(same).alias("_same"))
            .where((F.col("_rows") != 1) | ~F.col("_same")).select("_key"))


def touched_items(tables: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame]) -> DataFrame:
    """Current order items that a delivery replaces (``_replaced``) or whose
    detail it may change; ``delivered`` has the delivered records of each table."""
    def touched(table: str, columns: list[str], parents: DataFrame | None = None) -> DataFrame:
        own = altered_keys(tables[table], delivered[table], columns)
        if parents is not None:
            own = own.union(tables[table].join(parents, F.col(columns[1]) == F.col("_key"), "left_semi").select(columns[0]))
        return own.distinct()

    departments = touched("departments", ["department_id", "department_name"])
    categories = touched("categories", ["category_id", "category_department_id", "category_name"], departments)
    products = touched("products", ["product_id", "product_category_id"], categories)
    customers = touched("customers", ["customer_id", "customer_fname", "customer_lname"])
    orders = touched("retail_orders", ["order_id", "order_customer_id"], customers)
    items = tables["order_items"]
    keys = {"order_item_id": delivered["order_items"].select(F.col("order_item_id").alias("_key")),
            "order_item_product_id": F.broadcast(products),  # a fixed-size list
            "order_item_order_id": orders}
    marks = [f"_{column}" for column in keys]
    for mark, (column, found) in zip(marks, keys.items()):
        items = items.join(found.select(F.col("_key").alias(column), F.lit(True).alias(mark)), column, "left")
    return items.where(F.coalesce(*marks)).select(*tables["order_items"].columns, F.col(marks[0]).isNotNull().alias("_replaced"))


def _value(prefix: str = "") -> Column:
    """A line's value: null if it has no item, or none with a known quantity."""
    return F.when((F.col(f"{prefix}items") > 0) & (F.col(f"{prefix}valued") > 0), F.col(f"{prefix}value"))


def write_reports(lines: DataFrame, root: str) -> None:
    """The four report tables from their stored lines."""
    def keyed(table: str, names: list[str], value: Column, name: str) -> DataFrame:
        rows = lines.where(F.col("table_name") == table)
        return rows.select(*(F.col("report_key")[i].alias(n) for i, n in enumerate(names)), value.alias(name))

    person = ["customer_id", *PERSON[1:]]
    tables = {"income_department": keyed("income_department", ["department_name"], _value(), "total_income"),
              "category_total": keyed("category_total", ["category_name"], _value().cast("bigint"), "qty_category"),
              "buy_customer": keyed("buy_customer", person, _value().cast("bigint"), "buy_quantity"),
              "mount_customer": keyed("mount_customer", person, _value(), "buy_mount")}
    for name in ("buy_customer", "mount_customer"):
        value = tables[name].columns[-1]
        tables[name] = tables[name].select(F.col("customer_id").cast("bigint").alias("customer_id"), *person[1:], F.concat_ws(
            " ", *person[1:]).alias("customer_full_name"), value)
    run_concurrently([lambda n=name, t=table: write_replace(t, f"{root}/{n}") for name, table in tables.items()])


def refresh_shop_reports(tables: Mapping[str, DataFrame], feed_lines: DataFrame, root: str,
                         lines: DataFrame | None = None) -> DataFrame:
    """Merge a delivery into the shop tables and bring the reports up to date.

    ``lines`` are the stored report lines of the current ``tables``
    (``report_lines`` of the last run's folder); without them they are summed
    once.  Everything new goes to ``root``, which must hold neither: the merged
    tables to ``tables``, and next to them the four reports and their lines.
    Returns the lines that changed: ``table_name, report_key, old_value,
    new_value``.
    """
    spark = feed_lines.sparkSession
    merge_shop_delivery(tables, feed_lines, f"{root}/tables")
    merged = read_shop_tables(spark, f"{root}/tables")
    delivered = {s.table: spark.read.parquet(f"{root}/tables/_staging/{s.table}") for s in SHOP_FEEDS}
    if lines is None:
        write_replace(report_lines(_amounts(_detail(tables, tables["order_items"]))), f"{root}/_staging/lines")
        lines = spark.read.parquet(f"{root}/_staging/lines")
    write_replace(touched_items(tables, delivered), f"{root}/_staging/touched")
    before = spark.read.parquet(f"{root}/_staging/touched")
    columns = tables["order_items"].columns
    after = before.where("NOT _replaced").select(*columns).union(delivered["order_items"].select(*columns))
    change = report_lines(_amounts(_detail(merged, after)).union(_amounts(_detail(tables, before), -1)))
    write_replace(change.where(reduce(Column.__or__, (F.col(c) != 0 for c in SUMS))), f"{root}/_staging/change")
    change = spark.read.parquet(f"{root}/_staging/change")
    write_replace(_summed(reduce(DataFrame.union, [lines.select(*LINE, *SUMS), change])).where("items > 0"), f"{root}/report_lines")
    write_reports(spark.read.parquet(f"{root}/report_lines"), root)
    both = change.join(lines.select(*LINE, *(F.col(c).alias(f"old_{c}") for c in SUMS)), LINE, "left")
    both = both.withColumns({f"new_{c}": F.col(c) + F.coalesce(f"old_{c}", F.lit(0)) for c in SUMS})
    return (both.select(*LINE, _value("old_").cast(MONEY).alias("old_value"), _value("new_").cast(MONEY).alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def retail_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the shop reports up to date with the delivered lines and list what changed."""
    return refresh_shop_reports(shop_tables(spark, folder), read_table(spark, folder, "feed_lines"),
                                job_folder(spark, "retail_reports_refresh", folder))
