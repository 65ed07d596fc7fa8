"""Table names and readers for the loyalty and shop data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOYALTY_TABLES = ("purchases", "menu", "memberships")
SHOP_TABLES = ("departments", "categories", "products", "customers",
               "retail_orders", "order_items")
FEED_TABLE = "feed_lines"
ALL_TABLES = LOYALTY_TABLES + SHOP_TABLES + (FEED_TABLE,)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables of a data folder, in the order named."""
    return [read_table(spark, folder, n) for n in names]


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Register DataFrames as session temp views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
