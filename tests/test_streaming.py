"""Streaming jobs: split input into arriving files, restart in between, and
compare the final tables with the batch answers."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.operators import loyalty
from tillroll.sources.feeds import SHOP_FEEDS, judge_lines, spec_for, typed_rows
from tillroll.streaming import aggregates as agg
from tillroll.streaming import loads
from tillroll.streaming.common import add_changes, current_values, file_stream, read_batches, write_batch
from tillroll.tables import read_table, table_path

from .compare import rows_of


def _deliver(folder: str, name: str, src: str, parts: int, first: int, last: int,
             sort_key: str) -> None:
    """Write row ranges ``first..last-1`` of ``parts`` slices of a table as
    separate files, as if they had arrived one after another."""
    table = pq.read_table(src).sort_by(sort_key)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), f"{folder}/{name}-{i:03d}.parquet")


def test_feed_load_and_dedup_survive_restart(spark, sf01, scratch_dir):
    src = table_path(sf01, "feed_lines")
    schema = spark.read.parquet(src).schema
    inbox, root = f"{scratch_dir}/inbox", f"{scratch_dir}/out"
    for first, last in ((0, 2), (2, 5)):
        _deliver(inbox, "feed_lines", src, 5, first, last, "line_id")
        stream = file_stream(spark, inbox, schema, max_files_per_trigger=1)
        loads.load_feed_stream_now(stream, [spec_for("sales")] + list(SHOP_FEEDS), root,
                                   f"{root}/_ck_load")
        loads.dedup_feed_stream_now(spark, file_stream(spark, inbox, schema,
                                                       max_files_per_trigger=2),
                                    f"{root}/dedup", f"{root}/_ck_dedup", 4)
    judged = judge_lines(spark.read.parquet(src))
    for spec in [spec_for("sales")] + list(SHOP_FEEDS):
        got = read_batches(spark, f"{root}/{spec.table}").drop("batch_id")
        assert rows_of(got) == rows_of(typed_rows(judged, spec, keep_line_id=True)), spec.feed
    firsts = spark.read.parquet(src).groupBy("feed", "line").agg(F.min("line_id").alias("id"))
    expected = rows_of(firsts.select("id", "feed", "line"))
    assert rows_of(loads.passed_lines(spark, f"{root}/dedup")) == expected


def test_running_aggregates_equal_batch(spark, sf01, scratch_dir):
    src = table_path(sf01, "purchases")
    schema = spark.read.parquet(src).schema
    menu, members = read_table(spark, sf01, "menu"), read_table(spark, sf01, "memberships")
    inbox, root = f"{scratch_dir}/inbox", f"{scratch_dir}/out"
    jobs = {
        "spend": (lambda s: agg.customer_spend_stream(s, menu), ["customer_id"]),
        "daily": (agg.daily_product_counts_stream, ["order_date", "product_id"]),
        "first": (lambda s: agg.member_first_purchase_stream(s, menu, members),
                  ["customer_id"]),
    }
    # Deliver in customer order, so later files hold rows of earlier days.
    for first, last in ((0, 2), (2, 4)):
        _deliver(inbox, "purchases", src, 4, first, last, "customer_id")
        for name, (build, keys) in jobs.items():
            stream = file_stream(spark, inbox, schema, max_files_per_trigger=1)
            agg.write_changes_now(spark, build(stream), keys, f"{root}/{name}",
                                  f"{root}/_ck_{name}", 4)
    purchases = spark.read.parquet(src)
    assert rows_of(current_values(spark, f"{root}/spend", ["customer_id"])) == \
        rows_of(loyalty.customer_spend(purchases, menu))
    daily = (purchases.where("order_date IS NOT NULL AND product_id IS NOT NULL")
             .groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("units")))
    assert rows_of(current_values(spark, f"{root}/daily", ["order_date", "product_id"])) \
        == rows_of(daily)
    assert rows_of(current_values(spark, f"{root}/first", ["customer_id"])) == \
        rows_of(loyalty.first_member_purchase(purchases, menu, members))


def test_order_status_counts_and_hours(spark, sf01, scratch_dir):
    src = table_path(sf01, "retail_orders")
    schema = spark.read.parquet(src).schema
    inbox, root = f"{scratch_dir}/inbox", f"{scratch_dir}/out"
    _deliver(inbox, "retail_orders", src, 3, 0, 3, "order_id")
    agg.write_changes_now(spark, agg.order_status_counts_stream(
        file_stream(spark, inbox, schema, max_files_per_trigger=1)), ["order_status"],
        f"{root}/status", f"{root}/_ck_status", 4)
    expected = (spark.read.parquet(src).groupBy("order_status")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.max("order_date").alias("last_order_date")))
    assert rows_of(current_values(spark, f"{root}/status", ["order_status"])) == \
        rows_of(expected)


def test_hourly_arrivals_drop_only_late_lines(spark, scratch_dir):
    # Made-up arrivals: the last line comes after its hour has closed.  A
    # micro-batch drops rows older than the watermark of the batch before.
    import datetime as dt
    inbox, root = f"{scratch_dir}/inbox", f"{scratch_dir}/out"
    schema = "line_id long, feed string, received_at timestamp_ntz, line string"
    batches = [
        [(1, "sales", dt.datetime(2021, 1, 1, 10, 5), "a"),
         (2, "sales", dt.datetime(2021, 1, 1, 14, 0), "b")],
        [(3, "sales", dt.datetime(2021, 1, 1, 18, 0), "c")],
        [(4, "sales", dt.datetime(2021, 1, 1, 10, 30), "d")],
    ]
    spark_schema = spark.createDataFrame([], schema).schema
    os.makedirs(inbox)
    for i, rows in enumerate(batches):
        path = f"{inbox}/b{i}.parquet"
        cols = list(zip(*rows))
        pq.write_table(pa.table({
            "line_id": pa.array(cols[0], pa.int64()), "feed": pa.array(cols[1], pa.string()),
            "received_at": pa.array(cols[2], pa.timestamp("us")),
            "line": pa.array(cols[3], pa.string())}), path)
        os.utime(path, (1_600_000_000 + i * 100, 1_600_000_000 + i * 100))
    stream = file_stream(spark, inbox, spark_schema, max_files_per_trigger=1)
    agg.append_windows_now(spark, agg.hourly_arrivals_stream(stream, "1 hour"),
                           f"{root}/hours", f"{root}/_ck", 2)
    got = {(r.hour_start.hour, r.lines) for r in spark.read.parquet(f"{root}/hours").collect()}
    assert (10, 1) in got and (14, 1) in got
    assert Counter(h for h, _ in got)[10] == 1


def test_changelogs_are_merged(spark, scratch_dir):
    schema = "k string, v long"
    log, want = f"{scratch_dir}/log", {}
    for batch in range(8):
        rows = [(k, 10 - batch) for i, k in enumerate(["a", None, "b", "c"]) if batch % (i + 1) == 0]
        want.update(rows)
        frame = spark.createDataFrame(rows, schema)
        add_changes(frame, log, batch, ["k"], merge_every=3)
        if batch in (3, 4):  # a batch repeated after a stop replaces itself
            add_changes(frame, log, batch, ["k"], merge_every=3)
        assert dict(current_values(spark, log, ["k"], frame.schema).collect()) == want
    read = current_values(spark, log, ["k"]).inputFiles()
    assert {f.split("/log/")[1].rsplit("/", 1)[0] for f in read} == {
        "current/batch_id=2", "part=2/batch_id=6", "part=2/batch_id=7"}
    # A merged table without its mark, as a stop leaves it, isn't read.
    write_batch(spark.createDataFrame([("a", -1)], schema), f"{log}/current", 3)
    assert dict(current_values(spark, log, ["k"]).collect()) == want


def test_merging_while_streaming_keeps_the_answer(spark, sf01, scratch_dir):
    src = table_path(sf01, "feed_lines")
    table = spark.read.parquet(src)
    inbox, root = f"{scratch_dir}/inbox", f"{scratch_dir}/out"
    for first, last in ((0, 3), (3, 5)):
        _deliver(inbox, "feed_lines", src, 5, first, last, "line_id")
        loads.dedup_feed_stream_now(spark, file_stream(spark, inbox, table.schema, max_files_per_trigger=1),
                                    f"{root}/dedup", f"{root}/_ck", 4, merge_every=2)
    firsts = table.groupBy("feed", "line").agg(F.min("line_id").alias("id")).select("id", "feed", "line")
    assert rows_of(loads.passed_lines(spark, f"{root}/dedup")) == rows_of(firsts)


def test_outputs_read_empty_before_any_batch(spark, scratch_dir):
    from pyspark.sql.types import StructType

    from tillroll.streaming.common import read_or_empty
    schema = StructType.fromDDL("customer_id string, total_spend decimal(22,2)")
    assert current_values(spark, f"{scratch_dir}/none", ["customer_id"], schema).count() == 0
    assert read_or_empty(spark, f"{scratch_dir}/none", schema).columns == \
        ["customer_id", "total_spend"]
