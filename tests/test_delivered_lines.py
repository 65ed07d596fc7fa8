"""Values at the edge of the line rules, and tables stored as part files."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_value, split_csv, strip_one_cr
from tillroll.plans import streams
from tillroll.sources.feeds import SHOP_FEEDS
from tillroll.plans.etl import ingest_feeds
from tillroll.sources.files import csv_lines_inferred
from tillroll.tables import read_tables


def test_values_are_never_repaired(spark):
    values = [("3\r", "int"), ("3", "int"), ("2021-01-01 10:00:60.0", "timestamp_ntz"), ("1.25\n", "decimal(12,2)")]
    for value, kind in values:
        got = spark.createDataFrame([(value,)], "v string").select(parse_value(F.col("v"), kind)).first()[0]
        assert got == (3 if value == "3" else None)
    assert spark.createDataFrame([("3\r\r",)], "v string").select(strip_one_cr(F.col("v"))).first()[0] == "3\r"


def test_long_quoted_field(spark):
    field = "a,b" * 40_000
    line = spark.createDataFrame([(f'1,"{field}",x""y,"say ""hi"""',)], "v string")
    assert line.select(split_csv(F.col("v"))).first()[0] == ["1", field, 'x""y', 'say "hi"']


def test_delivery_without_lines(spark, scratch_dir):
    none = spark.createDataFrame([], "line_id long, feed string, received_at timestamp_ntz, line string")
    counts = ingest_feeds(none, SHOP_FEEDS, f"{scratch_dir}/shop").collect()
    assert len(counts) == len(SHOP_FEEDS) and all(r.row_count == 0 for r in counts)


@pytest.mark.parametrize("first", ["A", "A,2021-01-07", "A,2021-01-07,more"])
def test_first_line_does_not_set_the_columns(spark, scratch_dir, first):
    lines = spark.createDataFrame([(first,), ("B,2021-01-09",)], "text string").coalesce(1)
    got = csv_lines_inferred(lines, "customer_id,join_date", scratch_dir)
    assert got.columns == ["customer_id", "join_date"]
    assert str(got.where("customer_id = 'B'").first().join_date) == "2021-01-09"


@pytest.mark.parametrize("job,tables", [
    ("purchases_stream_load", ["feed_lines"]), ("retail_feed_stream_ingest", ["feed_lines"]),
    ("streaming_feed_dedup", ["feed_lines"]), ("streaming_customer_spend", ["purchases", "menu"]),
    ("streaming_daily_product_counts", ["purchases"]), ("streaming_order_status_counts", ["retail_orders"]),
    ("streaming_member_first_purchase", ["purchases", "menu", "memberships"])])
def test_streams_read_tables_of_part_files(spark, sf001, scratch_dir, job, tables):
    for name, table in zip(tables, read_tables(spark, sf001, *tables)):
        table.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
        assert os.path.isdir(f"{scratch_dir}/{name}.parquet")
    run = getattr(streams, job)
    parts, whole = run(spark, scratch_dir).collect(), run(spark, sf001).collect()
    assert len(parts) > 0 and sorted(map(str, parts)) == sorted(map(str, whole))
