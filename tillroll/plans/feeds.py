"""Jobs over the delivered ``feed_lines`` table of a data folder, and the
load/publish jobs built on them.

Jobs that write tables put them under the session's checkpoint folder
(shared storage on a cluster): a stable folder per job for jobs with
replace semantics, a fresh one per run for the append-only warehouse load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import strip_one_cr
from ..operators.feeds import feed_repeated_lines as repeated_lines
from ..session import job_folder, run_folder
from ..sources import catalog
from ..sources.feeds import ALL_FEEDS, SHOP_FEEDS, judge_lines, lenient_rows, rejected_lines, spec_for
from ..sources.files import csv_lines_inferred
from ..tables import ALL_TABLES, read_table, table_path
from . import etl
from .retail import shop_tables


def _feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def retail_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six shop feeds into typed tables (replacing them)."""
    return etl.ingest_feeds(_feed_lines(spark, folder), SHOP_FEEDS,
                            job_folder(spark, "retail_ingest", folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line the loaders refuse, with the reason."""
    return rejected_lines(judge_lines(_feed_lines(spark, folder), ALL_FEEDS))


def retail_publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the four shop report tables from the folder's shop tables."""
    return etl.publish_shop_reports(shop_tables(spark, folder),
                                    job_folder(spark, "retail_publish_reports", folder))


def retail_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered shop files, audit them and publish the reports."""
    return etl.shop_end_to_end(_feed_lines(spark, folder), job_folder(spark, "retail_end_to_end", folder))


def loyalty_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the loyalty files into a fresh warehouse database."""
    location = run_folder(spark, "loyalty_warehouse")
    database = f"loyalty_{uuid.uuid4().hex[:12]}"
    return etl.warehouse_load(_feed_lines(spark, folder), database, location)


def loyalty_report_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ten loyalty answers as tables of a warehouse database whose
    input tables are the folder's Parquet files, registered by name."""
    location = job_folder(spark, "loyalty_answers", folder)
    database = f"loyalty_answers_{location.rsplit('/', 1)[-1]}"
    catalog.create_database(spark, database, location, use=False)
    for table, source in (("sales", "purchases"), ("menu", "menu"),
                          ("members", "memberships")):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(f"CREATE TABLE {database}.{table} USING parquet "
                  f"LOCATION '{table_path(folder, source)}'")
    return etl.publish_loyalty_answers(spark, database, f"{location}/answers")


def csv_typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales file read as header CSV with a declared schema, leniently."""
    return lenient_rows(_feed_lines(spark, folder), spec_for("sales"))


def csv_strings_members(spark: SparkSession, folder: str) -> DataFrame:
    """The members file read as text, with the join date converted."""
    return lenient_rows(_feed_lines(spark, folder), spec_for("members"))


def pipe_delimited_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The headerless pipe-delimited orders file with a declared schema."""
    return lenient_rows(_feed_lines(spark, folder), spec_for("orders"))


def csv_inferred_members(spark: SparkSession, folder: str) -> DataFrame:
    """The members file read through Spark's CSV reader with inferred types."""
    spec = spec_for("members")
    lines = (_feed_lines(spark, folder).where(F.col("feed") == "members")
             .select(strip_one_cr(F.col("line")).alias("text")))
    folder_out = f"{job_folder(spark, 'csv_inferred_members', folder)}/lines"
    return csv_lines_inferred(lines, spec.header, folder_out)


def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the ten loyalty, shop and feed tables."""
    return catalog.describe_tables(spark, {n: read_table(spark, folder, n) for n in ALL_TABLES})


def feed_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once in the same feed."""
    return repeated_lines(_feed_lines(spark, folder))


# The same answer in plain SQL (DuckDB dialect), used by the tests.
FEED_REPEATED_LINES_SQL = """
SELECT feed, line, COUNT(*) AS copies, MIN(line_id) AS first_line_id,
       MAX(received_at) AS last_received_at
FROM feed_lines GROUP BY feed, line HAVING COUNT(*) > 1
"""
