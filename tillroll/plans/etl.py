"""Load, audit and publish jobs.

``ingest_feeds`` turns delivered lines into typed tables and a reject
list; ``publish_shop_reports`` replaces the four shop report tables;
``shop_end_to_end`` chains load, audit and publish; ``warehouse_load``
appends the loyalty files to a catalog database and
``publish_loyalty_answers`` stores the ten loyalty answers as tables.

Every step writes whole tables with replace (or, for the warehouse, append)
semantics, so rerunning a job after a stop at any point leaves the same
tables.  Intermediate results are written to a staging folder and read
back rather than cached, which cuts the lineage: a lost executor costs a
re-read of the staged files, not a recomputation of the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import loyalty as lops
from ..operators import points as pops
from ..operators import quality
from ..operators import retail as rops
from ..sources.catalog import create_database, create_table, replace_table, write_replace
from ..sources.feeds import (LOADED, LOYALTY_FEEDS, SHOP_FEEDS, FeedSpec, judge_lines,
                             rejected_lines, typed_rows)
from ..session import run_concurrently
from .loyalty import HOUSE_RULE, PROMO_END


def _count_rows(spark: SparkSession, label: str, path: str, fmt: str = "parquet") -> DataFrame:
    return (spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(label).alias("table_name"), "row_count"))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_judged_lines(feed_lines: DataFrame, specs: Sequence[FeedSpec],
                       staging: str, keyed: bool = False) -> DataFrame:
    """Judge every line once and store the result partitioned by feed, so
    each target table later reads only its own feed's files."""
    judged = judge_lines(feed_lines, specs, keyed)
    write_replace(judged, staging, partition_by=["feed"])
    # The declared schema also reads a delivery without any line.
    return feed_lines.sparkSession.read.schema(judged.schema).parquet(staging)


def ingest_feeds(feed_lines: DataFrame, specs: Sequence[FeedSpec], root: str) -> DataFrame:
    """Replace one Parquet table per feed under ``root`` with its loaded
    lines, and ``root/rejects`` with the rejected ones.

    Returns ``table_name, row_count`` read back from the written tables.
    """
    spark = feed_lines.sparkSession
    judged = stage_judged_lines(feed_lines, specs, f"{root}/_staging/judged")
    writes = [lambda s=spec: write_replace(typed_rows(judged, s), f"{root}/{s.table}")
              for spec in specs]
    writes.append(lambda: write_replace(rejected_lines(judged), f"{root}/rejects"))
    run_concurrently(writes)
    return _union([_count_rows(spark, s.table, f"{root}/{s.table}") for s in specs])


def read_shop_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six shop tables written by :func:`ingest_feeds`."""
    return {s.table: spark.read.parquet(f"{root}/{s.table}") for s in SHOP_FEEDS}


# Report tables and the names their value columns take there.
REPORT_TABLES = ("income_department", "category_total", "buy_customer", "mount_customer")

_DETAIL_FOR_REPORTS = ("department_name", "category_name", "order_customer_id",
                       "customer_fname", "customer_lname", "order_item_quantity",
                       "order_item_subtotal")


def shop_reports(detail: DataFrame) -> dict[str, DataFrame]:
    """The four report tables' contents computed from the order detail."""
    return {
        "income_department": rops.department_revenue(detail),
        "category_total": rops.category_quantity(detail)
        .withColumnRenamed("quantity", "qty_category"),
        "buy_customer": rops.customer_quantity(detail)
        .withColumnRenamed("quantity", "buy_quantity"),
        "mount_customer": rops.customer_revenue(detail).withColumnRenamed("amount", "buy_mount"),
    }


def publish_shop_reports(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the four report tables under ``root`` and return their row
    counts.  The joined detail is staged once, pruned to the columns the
    reports use, instead of being joined four times."""
    spark = tables["order_items"].sparkSession
    detail = rops.retail_detail(tables["order_items"], tables["retail_orders"],
                                tables["customers"], tables["products"],
                                tables["categories"], tables["departments"])
    staged = f"{root}/_staging/detail"
    write_replace(detail.select(*_DETAIL_FOR_REPORTS), staged)
    detail = spark.read.parquet(staged)
    run_concurrently([lambda n=name, r=report: write_replace(r, f"{root}/{n}")
                      for name, report in shop_reports(detail).items()])
    return _union([_count_rows(spark, n, f"{root}/{n}") for n in REPORT_TABLES])


def shop_end_to_end(feed_lines: DataFrame, root: str) -> DataFrame:
    """Nightly shop run: load the six feeds, audit them, publish reports.

    Violations found by the audit are written to ``root/audit`` and never
    stop the run.
    """
    spark = feed_lines.sparkSession
    ingest_feeds(feed_lines, SHOP_FEEDS, root)
    tables = read_shop_tables(spark, root)
    _, counts = run_concurrently([
        lambda: write_replace(quality.constraint_audit(tables), f"{root}/audit"),
        lambda: publish_shop_reports(tables, root)])
    return counts


def warehouse_load(feed_lines: DataFrame, database: str, location: str) -> DataFrame:
    """Append the loyalty feeds to a warehouse database at ``location``.

    ``menu`` is stored as Parquet, ``sales`` and ``members`` as ORC, all
    Snappy-compressed; rows are appended by column position, so a second
    run doubles them.  Rejected lines are appended to ``load_rejects``.
    Returns the rows each table received in this run.
    """
    spark = feed_lines.sparkSession
    create_database(spark, database, location, use=False)
    formats = {"menu": "parquet", "sales": "orc", "members": "orc"}
    for spec in LOYALTY_FEEDS:
        create_table(spark, f"{database}.{spec.table}", spec.columns, formats[spec.table])
    create_table(spark, f"{database}.load_rejects",
                 [("line_id", "bigint"), ("feed", "string"), ("reason", "string")], "parquet")
    staging = f"{location}/_staging/judged"
    judged = stage_judged_lines(feed_lines, LOYALTY_FEEDS, staging)
    inserts = [lambda s=spec: typed_rows(judged, s).write.insertInto(f"{database}.{s.table}")
               for spec in LOYALTY_FEEDS]
    inserts.append(lambda: rejected_lines(judged).write.insertInto(f"{database}.load_rejects"))
    run_concurrently(inserts)
    loaded = spark.read.parquet(staging).where(F.col("status") == LOADED)
    tables = {s.feed: s.table for s in LOYALTY_FEEDS}
    names = F.create_map(*[F.lit(x) for kv in tables.items() for x in kv])
    return (loaded.groupBy("feed").agg(F.count(F.lit(1)).alias("row_count"))
            .select(names[F.col("feed")].alias("table_name"), "row_count")
            .unionByName(spark.createDataFrame(
                [(t, 0) for t in tables.values()], "table_name string, row_count bigint"))
            .groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count")))


LOYALTY_ANSWERS = ("customer_spend", "visit_days", "first_purchase", "top_product",
                   "favorite_product", "first_member_purchase", "last_premember_purchase",
                   "premember_totals", "loyalty_points", "promo_points")


def loyalty_answers(purchases: DataFrame, menu: DataFrame,
                    memberships: DataFrame) -> dict[str, DataFrame]:
    """The ten loyalty answers keyed by their table names."""
    p, m, s = purchases, menu, memberships
    return {
        "customer_spend": lops.customer_spend(p, m),
        "visit_days": lops.visit_days(p),
        "first_purchase": lops.first_purchase(p, m),
        "top_product": lops.top_product(p, m),
        "favorite_product": lops.favorite_product(p, m),
        "first_member_purchase": lops.first_member_purchase(p, m, s),
        "last_premember_purchase": lops.last_premember_purchase(p, m, s),
        "premember_totals": lops.premember_totals(p, m, s),
        "loyalty_points": pops.loyalty_points(p, m, HOUSE_RULE),
        "promo_points": pops.promo_points(p, m, s, HOUSE_RULE.with_days(8), PROMO_END),
    }


def publish_loyalty_answers(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Read ``sales``, ``menu`` and ``members`` by name from ``database``,
    replace one table per loyalty answer there (files under
    ``location/<name>``) and return their counts."""
    sales = spark.table(f"{database}.sales").select("customer_id", "order_date", "product_id")
    menu = spark.table(f"{database}.menu").select("product_id", "product_name", "price")
    members = spark.table(f"{database}.members").select("customer_id", "join_date")
    run_concurrently([
        lambda n=name, a=answer: replace_table(a, f"{database}.{n}", location=f"{location}/{n}")
        for name, answer in loyalty_answers(sales, menu, members).items()])
    return _union([spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in LOYALTY_ANSWERS])
