"""Reports brought up to date equal reports computed anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import etl, refresh
from tillroll.plans.retail import shop_tables
from tillroll.tables import table_path

from .compare import _norm, rows_of
from .conftest import data_root


def full_reports(spark, tables, root) -> dict:
    etl.publish_shop_reports(tables, root)
    return {name: rows_of(spark.read.parquet(f"{root}/{name}")) for name in etl.REPORT_TABLES}


def values(reports: dict) -> dict:
    return {(name, tuple(str(v) for v in row[:1 if len(row) == 2 else 3])): row[-1] for name, rows in reports.items() for row in rows}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refreshed_reports_equal_new_ones(spark, scratch_dir, name):
    folder = f"{data_root()}/{name}"
    tables, lines = shop_tables(spark, folder), spark.read.parquet(table_path(folder, "feed_lines"))
    old = values(full_reports(spark, tables, f"{scratch_dir}/old"))
    # The first half of the delivery, then the rest on top of it.
    middle = lines.agg(F.expr("median(line_id)")).first()[0]
    parts, changed = [lines.where(F.col("line_id") <= middle), lines.where(F.col("line_id") > middle), lines], []
    stored = None
    for i, part in enumerate(parts):
        root = f"{scratch_dir}/{i}"
        found = refresh.refresh_shop_reports(tables, part, root, stored).collect()
        tables, stored = etl.read_shop_tables(spark, f"{root}/tables"), spark.read.parquet(f"{root}/report_lines")
        want = full_reports(spark, tables, f"{root}/full")
        assert {n: rows_of(spark.read.parquet(f"{root}/{n}")) for n in etl.REPORT_TABLES} == want
        new = values(want)
        listed = {(r.table_name, tuple(r.report_key)): (_norm(r.old_value), _norm(r.new_value)) for r in found}
        assert len(listed) == len(found)
        assert listed == {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        old = new
        changed.append(len(found))
    assert changed[0] and changed[2] == 0 or name == "odd"


def test_records_delivered_as_they_were_touch_no_items(spark):
    """Made up for the test: every product and customer is delivered again, customer 2 with a new name."""
    tables = {"departments": spark.sql("SELECT 1L department_id, 'Toys' department_name"),
              "categories": spark.sql("SELECT 1L category_id, 1L category_department_id, 'Games' category_name"),
              "products": spark.sql("SELECT id product_id, 1L product_category_id FROM range(5)"),
              "customers": spark.sql("SELECT id customer_id, 'Ana' customer_fname, CAST(NULL AS STRING) customer_lname FROM range(5)"),
              "retail_orders": spark.sql("SELECT id order_id, id % 5 order_customer_id FROM range(20)"),
              "order_items": spark.sql("SELECT id order_item_id, id % 20 order_item_order_id, id % 5 order_item_product_id FROM range(40)")}
    delivered = {name: table.where("false") if name in ("retail_orders", "order_items") else table for name, table in tables.items()}
    delivered["customers"] = tables["customers"].withColumn("customer_fname", F.expr("IF(customer_id = 2, 'Eva', customer_fname)"))
    delivered["order_items"] = tables["order_items"].where("order_item_id = 3")
    found = refresh.touched_items(tables, delivered).collect()
    assert {r.order_item_id for r in found} == {3, *range(2, 40, 5)} and len(found) == 9
