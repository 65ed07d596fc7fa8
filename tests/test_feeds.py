"""Feed judging, lenient readers and loads against a plain-Python reading."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.plans import etl
from tillroll.plans import feeds as jobs
from tillroll.sources.feeds import ALL_FEEDS, LOYALTY_FEEDS, SHOP_FEEDS, judge_lines, spec_for
from tillroll.tables import table_path

from . import feed_plain as plain
from .compare import duckdb_rows, rows_of


def _lines(folder):
    return pq.read_table(table_path(folder, "feed_lines")).to_pylist()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rejects_match_plain_reading(spark, folder_name):
    from .conftest import data_root
    folder = f"{data_root()}/{folder_name}"
    expected = Counter()
    for r in _lines(folder):
        status, reason, _ = plain.judge(r["feed"], r["line"])
        if status == "rejected":
            expected[(r["line_id"], r["feed"], reason)] += 1
    assert rows_of(jobs.feed_rejects(spark, folder)) == expected


def test_typed_rows_match_plain_reading(spark, sf01):
    judged = judge_lines(spark.read.parquet(table_path(sf01, "feed_lines")), ALL_FEEDS)
    from tillroll.sources.feeds import typed_rows
    lines = _lines(sf01)
    for spec in ALL_FEEDS:
        expected = Counter()
        for r in lines:
            if r["feed"] == spec.feed:
                status, _, row = plain.judge(r["feed"], r["line"])
                if status == "loaded":
                    expected[row] += 1
        assert rows_of(typed_rows(judged, spec)) == expected, spec.feed


def test_tricky_lines(spark):
    # Made-up lines exercising quoting, carriage returns and bad values.
    rows = [
        (1, "menu", '7,"tofu, grilled ""extra""",9.50'),
        (2, "menu", "8,plain,9.505"),
        (3, "sales", "CU-1,2021-02-30,3"),
        (4, "sales", "CU-1,2021-02-03,\r"),
        (5, "sales", ",2021-02-03,4"),
        (6, "sales", "customer_id,order_date,product_id\r"),
        (7, "orders", "5|2021-01-01 24:00:00.0|3|CLOSED"),
        (8, "orders", "6|2021-01-01 23:59:59.5||"),
        (9, "order_items", "1|2|3|4|5.00"),
        (10, "sales", ""),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, feed string, line string") \
        .withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    got = {r.line_id: (r.status, r.reason) for r in judge_lines(df).collect()}
    for line_id, feed, line in rows:
        status, reason, _ = plain.judge(feed, line)
        assert got[line_id] == (status, reason), (line_id, line)
    assert got[1] == ("loaded", None) and got[4] == ("loaded", None)
    assert got[2][1] == "bad_value" and got[7][1] == "bad_value"
    assert got[5][1] == "empty_key" and got[6][0] == "header"


@pytest.mark.parametrize("job,feed", [("csv_typed_sales", "sales"),
                                      ("csv_strings_members", "members"),
                                      ("pipe_delimited_orders", "orders")])
def test_lenient_readers(spark, sf01, job, feed):
    expected = Counter()
    for r in _lines(sf01):
        if r["feed"] == feed:
            row = plain.lenient(feed, r["line"])
            if row is not None:
                expected[(r["line_id"],) + row] += 1
    assert rows_of(getattr(jobs, job)(spark, sf01)) == expected


def test_ingest_replaces_tables(spark, sf01, scratch_dir):
    feed_lines = spark.read.parquet(table_path(sf01, "feed_lines"))
    expected = Counter()
    for r in _lines(sf01):
        if plain.judge(r["feed"], r["line"])[0] == "loaded" and r["feed"] in {
                s.feed for s in SHOP_FEEDS}:
            expected[spec_for(r["feed"]).table] += 1
    for _ in range(2):
        counts = dict(etl.ingest_feeds(feed_lines, SHOP_FEEDS, scratch_dir).collect())
        assert counts == dict(expected)


def test_warehouse_load_appends(spark, sf01, scratch_dir):
    feed_lines = spark.read.parquet(table_path(sf01, "feed_lines"))
    db = "wh_test_append"
    first = dict(etl.warehouse_load(feed_lines, db, f"{scratch_dir}/wh").collect())
    expected = Counter()
    for r in _lines(sf01):
        if r["feed"] in {s.feed for s in LOYALTY_FEEDS} and \
                plain.judge(r["feed"], r["line"])[0] == "loaded":
            expected[spec_for(r["feed"]).table] += 1
    assert first == dict(expected)
    assert spark.table(f"{db}.sales").count() == expected["sales"]
    etl.warehouse_load(feed_lines, db, f"{scratch_dir}/wh").collect()
    assert spark.table(f"{db}.sales").count() == 2 * expected["sales"]
    provider = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.sales")
                .collect()}
    assert provider.get("Provider") == "orc"


def test_publish_reports_equal_reports(spark, sf01, scratch_dir):
    from tillroll.plans import retail
    tables = retail.shop_tables(spark, sf01)
    counts = dict(etl.publish_shop_reports(tables, scratch_dir).collect())
    assert counts["income_department"] == retail.department_revenue(spark, sf01).count()
    assert counts["mount_customer"] == retail.customer_revenue(spark, sf01).count()
    mount = spark.read.parquet(f"{scratch_dir}/mount_customer")
    assert dict(mount.dtypes)["buy_mount"] == "decimal(22,2)"
    assert rows_of(mount) == rows_of(retail.customer_revenue(spark, sf01))


def test_feed_repeated_lines_sql(spark, sf01):
    sql = jobs.FEED_REPEATED_LINES_SQL
    assert rows_of(jobs.feed_repeated_lines(spark, sf01)) == \
        duckdb_rows(sf01, sql, ["feed_lines"])


def test_describe_tables(spark, sf01):
    rows = {(r.table_name, r.column_name): (r.position, r.data_type)
            for r in jobs.describe_tables(spark, sf01).collect()}
    assert rows[("purchases", "product_id")] == (3, "bigint")
    assert rows[("menu", "price")] == (3, "decimal(12,2)")
    assert rows[("retail_orders", "order_date")] == (2, "timestamp_ntz")
    assert rows[("order_items", "order_item_quantity")] == (4, "int")
    assert len({t for t, _ in rows}) == 10


def test_loyalty_answers_published_by_name(spark, sf01, scratch_dir):
    from tillroll.plans import loyalty
    from tillroll.sources import catalog
    db = "answers_test_db"
    catalog.create_database(spark, db, f"{scratch_dir}/db", use=False)
    for table, source in (("sales", "purchases"), ("menu", "menu"), ("members", "memberships")):
        spark.sql(f"CREATE TABLE {db}.{table} USING parquet LOCATION '{table_path(sf01, source)}'")
    for _ in range(2):
        counts = dict(etl.publish_loyalty_answers(spark, db, f"{scratch_dir}/answers").collect())
    assert set(counts) == set(etl.LOYALTY_ANSWERS)
    assert counts["customer_spend"] == loyalty.customer_spend(spark, sf01).count()
    assert rows_of(spark.table(f"{db}.promo_points")) == rows_of(loyalty.promo_points(spark, sf01))
