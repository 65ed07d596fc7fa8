"""Catalog databases and tables: create, replace, append, scan, describe.

Tables are data-source tables (``USING parquet`` / ``USING orc``) at
explicit locations, so they work in a session without Hive support and
their files live wherever the caller's shared storage is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None,
                    use: bool = True) -> None:
    """Create a namespace (if missing) at ``location`` and optionally select it."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}{where}")
    if use:
        spark.catalog.setCurrentDatabase(name)


def ddl_of(schema: StructType | Sequence[tuple[str, str]]) -> str:
    """Column list for ``CREATE TABLE`` from a schema or (name, type) pairs."""
    if isinstance(schema, StructType):
        pairs = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    else:
        pairs = list(schema)
    return ", ".join(f"`{n}` {t}" for n, t in pairs)


def create_table(spark: SparkSession, name: str,
                 schema: StructType | Sequence[tuple[str, str]], fmt: str = "parquet",
                 location: str | None = None, compression: str = "snappy",
                 replace: bool = False) -> None:
    """Create a Parquet or ORC table with the named compression codec."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({ddl_of(schema)}) USING {fmt}"
              f" OPTIONS (compression '{compression}'){where}")


def replace_table(df: DataFrame, name: str, fmt: str = "parquet",
                  location: str | None = None) -> None:
    """Replace a catalog table's definition and rows with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows by column position (``INSERT INTO``); a rerun adds them again."""
    df.write.insertInto(name, overwrite=False)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def describe(df: DataFrame, table_name: str) -> list[tuple[str, str, int, str]]:
    """(table, column, 1-based position, SQL type) for every column."""
    return [(table_name, f.name, i + 1, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields)]


def describe_tables(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """A schema listing of several tables as one DataFrame.

    Only the tables' schemas (metadata held by the driver) are read.
    """
    rows = [r for name, df in frames.items() for r in describe(df, name)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")


def write_replace(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: Sequence[str] = ()) -> None:
    """Replace the files of a path-based table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def sql_views(spark: SparkSession, text: str, args: dict | None = None,
              **frames: DataFrame) -> DataFrame:
    """Register ``frames`` as temp views under their keyword names and run
    ``text`` (with named ``:parameters`` from ``args``).  The result is an
    ordinary DataFrame, so SQL and DataFrame calls chain freely."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
