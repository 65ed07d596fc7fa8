"""Relational databases over JDBC.

Connection URL and credentials always come from the caller (for instance
from a secret store or environment), never from code.  Writes replace a
table and declare its column types; reads can split a numeric key range
across tasks so one task never pulls a whole table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_write(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               column_types: Mapping[str, str] | None = None, num_partitions: int = 8,
               batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df``.

    ``column_types`` becomes ``createTableColumnTypes`` (e.g.
    ``{"department_name": "VARCHAR(50)", "total_income": "DECIMAL(12,2)"}``).
    At most ``num_partitions`` tasks write concurrently, which bounds the
    connections opened against the database.
    """
    writer = (df.coalesce(num_partitions).write.mode("overwrite")
              .option("batchsize", batch_size).option("truncate", "false"))
    if column_types:
        writer = writer.option("createTableColumnTypes",
                               ", ".join(f"{k} {v}" for k, v in column_types.items()))
    writer.jdbc(url, table, properties=dict(properties))


def jdbc_read(spark: SparkSession, url: str, table_or_query: str,
              properties: Mapping[str, str], partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Read a table, or the result of a query given as ``(SELECT ...) q``.

    With ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries run by separate tasks.
    """
    props = dict(properties)
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table_or_query, properties=props)


def detail_query(schema: str = "") -> str:
    """The six-table order detail as SQL a relational database can run,
    wrapped as a derived table for :func:`jdbc_read`."""
    p = f"{schema}." if schema else ""
    return f"""(SELECT i.order_item_id, i.order_item_order_id, i.order_item_product_id,
       i.order_item_quantity, i.order_item_subtotal, i.order_item_product_price, o.order_date,
       o.order_customer_id, o.order_status, c.customer_fname, c.customer_lname,
       c.customer_email, c.customer_street, c.customer_city, c.customer_state,
       c.customer_zipcode, p.product_name, p.product_description, p.product_price,
       p.product_image, p.product_category_id, g.category_name, g.category_department_id,
       d.department_name
FROM {p}order_items i
JOIN {p}retail_orders o ON i.order_item_order_id = o.order_id
JOIN {p}customers c ON o.order_customer_id = c.customer_id
JOIN {p}products p ON i.order_item_product_id = p.product_id
JOIN {p}categories g ON p.product_category_id = g.category_id
JOIN {p}departments d ON g.category_department_id = d.department_id) detail"""


# Declared column types of the four report tables in the shop database.
REPORT_COLUMN_TYPES = {
    "income_department": {"department_name": "VARCHAR(50)", "total_income": "DECIMAL(12,2)"},
    "category_total": {"category_name": "VARCHAR(50)", "qty_category": "INTEGER"},
    "buy_customer": {"customer_id": "INTEGER", "customer_fname": "VARCHAR(50)",
                     "customer_lname": "VARCHAR(50)", "customer_full_name": "VARCHAR(50)",
                     "buy_quantity": "INTEGER"},
    "mount_customer": {"customer_id": "INTEGER", "customer_fname": "VARCHAR(50)",
                       "customer_lname": "VARCHAR(50)", "customer_full_name": "VARCHAR(50)",
                       "buy_mount": "DECIMAL(12,2)"},
}


def publish_reports_jdbc(reports: Mapping[str, DataFrame], url: str,
                         properties: Mapping[str, str],
                         tables: Sequence[str] = tuple(REPORT_COLUMN_TYPES)) -> DataFrame:
    """Replace the report tables in the database and return their row
    counts as read back from it."""
    spark = next(iter(reports.values())).sparkSession
    parts = []
    for name in tables:
        jdbc_write(reports[name], url, name, properties, REPORT_COLUMN_TYPES.get(name))
        parts.append(jdbc_read(spark, url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties)
                     .select(F.lit(name).alias("table_name"),
                             F.col("n").cast("bigint").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
