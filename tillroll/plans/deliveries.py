"""Deliveries merged into what is already there, and files read as delivered.

A run reads the current tables and writes the new ones to a folder of its own,
so it can be repeated after a stop at any point, and merging the same delivery
again changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import strip_one_cr
from ..operators.records import latest_records, merge_counts, merge_records
from ..session import job_folder, run_concurrently
from ..sources.catalog import create_database, write_replace
from ..sources.feeds import LOYALTY_FEEDS, SHOP_FEEDS, FeedSpec, judged, rejected_lines, spec_for, typed_rows
from ..sources.files import text_lines
from ..tables import read_table
from .etl import publish_loyalty_answers, stage_judged_lines
from .retail import shop_tables


def merge_shop_delivery(tables: Mapping[str, DataFrame], feed_lines: DataFrame, root: str) -> DataFrame:
    """Merge delivered shop lines into the six shop tables and store the
    result under ``root``, which must not hold ``tables``.

    A record is known by its first column; its last delivered line counts.
    Rejected lines, also those without a key, go to ``root/rejects``.  Returns
    ``table_name, updated_keys, added_keys, row_count``.
    """
    spark = feed_lines.sparkSession
    lines = stage_judged_lines(feed_lines, SHOP_FEEDS, f"{root}/_staging/judged", keyed=True)

    def merge(spec: FeedSpec) -> DataFrame:
        key = spec.columns[0][0]
        staged = f"{root}/_staging/{spec.table}"
        write_replace(latest_records(typed_rows(lines, spec, keep_line_id=True), key), staged)
        delivered = spark.read.parquet(staged)
        write_replace(merge_records(tables[spec.table], delivered, key), f"{root}/{spec.table}")
        rows = spark.read.parquet(f"{root}/{spec.table}").agg(F.count("*").alias("row_count"))
        return merge_counts(tables[spec.table], delivered, key).crossJoin(rows).select(  # one row each
            F.lit(spec.table).alias("table_name"), "updated_keys", "added_keys", "row_count")

    counts = run_concurrently([*(lambda s=spec: merge(s) for spec in SHOP_FEEDS),
                               lambda: write_replace(rejected_lines(lines), f"{root}/rejects")])
    return reduce(DataFrame.union, counts[:-1])


def load_delivered_files(spark: SparkSession, folder: str, encodings: Mapping[str, str], root: str) -> DataFrame:
    """Load the files of ``folder`` into typed tables under ``root``.

    ``encodings`` names each file, called after its feed, and its encoding.
    Every table is replaced; rejected lines go to ``root/rejects`` with the
    file's name and the reason.  Returns every line: ``feed, line, status,
    reason``.
    """
    specs = [spec_for(feed) for feed in encodings]
    lines = reduce(DataFrame.union, [text_lines(spark, f"{folder}/{feed}", encoding).select(
        F.lit(feed).alias("feed"), strip_one_cr(F.col("line")).alias("text")) for feed, encoding in encodings.items()])
    lines = judged(lines, specs)
    write_replace(lines, f"{root}/_staging/judged", partition_by=["feed"])
    lines = spark.read.schema(lines.schema).parquet(f"{root}/_staging/judged")
    report = lines.select("feed", F.col("text").alias("line"), "status", "reason")
    run_concurrently([
        *(lambda s=spec: write_replace(typed_rows(lines, s), f"{root}/{s.table}") for spec in specs),
        lambda: write_replace(report.where("status = 'rejected'").drop("status"), f"{root}/rejects")])
    return report


def complete_rows(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """The latest complete version of each record of a feed: lines with an
    empty field are passed over."""
    return latest_records(typed_rows(lines, spec, keep_line_id=True).dropna(), spec.columns[0][0])


def loyalty_run(feed_lines: DataFrame, root: str, database: str) -> DataFrame:
    """Nightly loyalty run: load the delivered sales, menu and members lines
    and publish the ten answers.

    The typed tables, the rejected lines and the answers are replaced under
    ``root``; ``database`` gives tables and answers their names.  Returns the
    row count of every answer.
    """
    spark = feed_lines.sparkSession
    lines = stage_judged_lines(feed_lines, LOYALTY_FEEDS, f"{root}/_staging/judged")
    sales, menu, members = LOYALTY_FEEDS
    tables = {"sales": typed_rows(lines, sales), "menu": complete_rows(lines, menu), "members": complete_rows(lines, members)}
    run_concurrently([*(lambda n=name, t=table: write_replace(t, f"{root}/{n}") for name, table in tables.items()),
                      lambda: write_replace(rejected_lines(lines), f"{root}/rejects")])
    create_database(spark, database, f"{root}/database", use=False)
    for name in tables:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{root}/{name}'")
    return publish_loyalty_answers(spark, database, f"{root}/answers")


def retail_merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered shop lines into the folder's six shop tables."""
    return merge_shop_delivery(shop_tables(spark, folder), read_table(spark, folder, "feed_lines"),
                               job_folder(spark, "retail_merge_delivery", folder))


def loyalty_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered loyalty lines and publish the ten answers."""
    root = job_folder(spark, "loyalty_end_to_end", folder)
    return loyalty_run(read_table(spark, folder, "feed_lines"), root, f"loyalty_run_{root.rsplit('/', 1)[-1]}")
