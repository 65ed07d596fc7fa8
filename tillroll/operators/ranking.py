"""Picking the first rows of each group.

Two shapes cover every "first", "last" and "favourite" question:

* :func:`tied_rows` keeps every row that ties for first place.  It is a
  ``rank() = 1`` filter, which Spark plans with a window group limit that
  prunes rows before the shuffle.  Callers apply it to data already
  aggregated to one row per (group, item), so a group is bounded by the
  number of distinct items rather than by raw rows.
* :func:`first_ranked` keeps exactly one row per group of such
  pre-aggregated rows, with a ``row_number() = 1`` filter that is limited
  per group before the shuffle in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

__all__ = ["first_ranked", "tied_rows", "descending_date"]


def descending_date(col: str | Column) -> Column:
    """A key that orders dates latest first when sorted ascending."""
    c = F.col(col) if isinstance(col, str) else col
    return -F.unix_date(c)


def tied_rows(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Every row of each ``keys`` group that ranks first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rank", F.rank().over(w)).where("_rank = 1").drop("_rank")


def first_ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column], totals: Iterable[str] = ()) -> DataFrame:
    """One row per ``keys`` group: the first by ``order`` (a total order).

    A ``row_number() = 1`` filter, planned with a window group limit that
    keeps one row per group before the shuffle.  Aggregate
    raw rows per (group, item) first.  The columns ``totals`` become their
    sums over the group, at the price of that limit.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for c in totals:
        df = df.withColumn(c, F.sum(c).over(whole))
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")
