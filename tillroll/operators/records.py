"""Keeping tables of records up to date with deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_records(rows: DataFrame, key: str, order: str = "line_id") -> DataFrame:
    """One row per ``key``: the one with the highest ``order``, which is
    dropped, and of equal ones that with the highest values.

    The maximum is combined before the shuffle, so a record delivered many
    times reaches its task as a few rows.
    """
    columns = [c for c in rows.columns if c != order]
    latest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(order, *columns)).alias("_row"))
    return latest.select(*(F.col("_row")[c].alias(c) for c in columns))


def merge_records(current: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``current`` with all rows of each delivered key replaced by its
    delivered row, and new keys added.

    ``delivered`` has one row per key.  Current rows with a null key, and
    repeated rows of keys that weren't delivered, stay as they are.
    """
    kept = current.join(delivered.select(key), key, "left_anti")
    return kept.select(*current.columns).union(delivered.select(*current.columns))


def merge_counts(current: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """One row: delivered keys that ``current`` held (updated_keys) and lacked (added_keys)."""
    held = current.select(key).join(delivered.select(key), key).agg(F.count_distinct(key).alias("updated_keys"))
    return delivered.agg(F.count("*").alias("n")).crossJoin(held).select(  # one row each
        "updated_keys", (F.col("n") - F.col("updated_keys")).alias("added_keys"))
