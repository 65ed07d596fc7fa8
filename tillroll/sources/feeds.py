"""Delivered feed lines: judging, typing and rejecting them.

Raw files arrive as lines in a ``feed_lines`` table (``line_id``, ``feed``,
``received_at``, ``line``).  Each feed is one delimited file read in
``line_id`` order: the loyalty feeds are comma-separated with a header
line, the shop feeds pipe-separated without one.

A line is judged by these checks, the first failing one giving the reason:

* ``field_count``: not exactly the feed's number of fields;
* ``empty_key``: an empty first field (comma feeds only);
* ``bad_value``: a non-empty field that does not parse as its type.

Header lines of the comma feeds are skipped, not rejected; one trailing
carriage return is ignored; empty fields load as NULL; lines are never
repaired and repeated lines load each time.

:func:`judge_lines` does all of this in a single pass with built-in
expressions; :func:`typed_rows` projects the loaded lines of one feed onto
its table's columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_value, split_csv, split_pipe, strip_one_cr

LOADED, REJECTED, HEADER = "loaded", "rejected", "header"


@dataclass(frozen=True)
class FeedSpec:
    """One delivered file: its feed name, target table and layout."""

    feed: str
    table: str
    sep: str
    columns: tuple[tuple[str, str], ...]
    header: str | None = None

    @property
    def comma(self) -> bool:
        return self.sep == ","


_MONEY = "decimal(12,2)"

LOYALTY_FEEDS = (
    FeedSpec("sales", "sales", ",", (("customer_id", "string"), ("order_date", "date"),
                                     ("product_id", "bigint")),
             header="customer_id,order_date,product_id"),
    FeedSpec("menu", "menu", ",", (("product_id", "bigint"), ("product_name", "string"),
                                   ("price", _MONEY)),
             header="product_id,product_name,price"),
    FeedSpec("members", "members", ",", (("customer_id", "string"), ("join_date", "date")),
             header="customer_id,join_date"),
)

SHOP_FEEDS = (
    FeedSpec("departments", "departments", "|",
             (("department_id", "bigint"), ("department_name", "string"))),
    FeedSpec("categories", "categories", "|",
             (("category_id", "bigint"), ("category_department_id", "bigint"),
              ("category_name", "string"))),
    FeedSpec("products", "products", "|",
             (("product_id", "bigint"), ("product_category_id", "bigint"),
              ("product_name", "string"), ("product_description", "string"),
              ("product_price", _MONEY), ("product_image", "string"))),
    FeedSpec("customer", "customers", "|",
             (("customer_id", "bigint"), ("customer_fname", "string"),
              ("customer_lname", "string"), ("customer_email", "string"),
              ("customer_password", "string"), ("customer_street", "string"),
              ("customer_city", "string"), ("customer_state", "string"),
              ("customer_zipcode", "string"))),
    FeedSpec("orders", "retail_orders", "|",
             (("order_id", "bigint"), ("order_date", "timestamp_ntz"),
              ("order_customer_id", "bigint"), ("order_status", "string"))),
    FeedSpec("order_items", "order_items", "|",
             (("order_item_id", "bigint"), ("order_item_order_id", "bigint"),
              ("order_item_product_id", "bigint"), ("order_item_quantity", "int"),
              ("order_item_subtotal", _MONEY), ("order_item_product_price", _MONEY))),
)

ALL_FEEDS = LOYALTY_FEEDS + SHOP_FEEDS


def spec_for(feed: str, specs: Sequence[FeedSpec] = ALL_FEEDS) -> FeedSpec:
    for s in specs:
        if s.feed == feed:
            return s
    raise KeyError(feed)


def _bad_value(spec: FeedSpec, fields: Column) -> Column:
    bad = F.lit(False)
    for i, (_, sql_type) in enumerate(spec.columns):
        if sql_type == "string":
            continue
        v = F.get(fields, i)
        bad = bad | ((v != "") & parse_value(v, sql_type).isNull())
    return bad


def _by_feed(specs: Sequence[FeedSpec], expr_of, default: Column) -> Column:
    out = None
    for s in specs:
        out = (F.when(F.col("feed") == s.feed, expr_of(s)) if out is None
               else out.when(F.col("feed") == s.feed, expr_of(s)))
    return out.otherwise(default)


def judged(lines: DataFrame, specs: Sequence[FeedSpec] = ALL_FEEDS, keyed: bool = False) -> DataFrame:
    """Add ``status`` (loaded, rejected or header), ``reason`` for rejects and
    the split ``fields`` to lines with their ``feed`` and ``text``.

    With ``keyed``, an empty first field rejects the lines of every feed, not
    only of the comma feeds.
    """
    fields = _by_feed(specs, lambda s: split_csv(F.col("text")) if s.comma
                      else split_pipe(F.col("text")), F.array())
    # Produced by a generator, the split is computed once per line: filters
    # on the verdict cannot be pushed below it, which would copy the split
    # into every field check.
    lines = lines.select("*", F.explode(F.array(fields)).alias("fields"))
    is_header = _by_feed(specs, lambda s: (F.col("text") == s.header) if s.header
                         else F.lit(False), F.lit(False))
    n = F.size("fields")
    reason = (F.when(n != _by_feed(specs, lambda s: F.lit(len(s.columns)), F.lit(-1)),
                     F.lit("field_count"))
              .when(_by_feed(specs, lambda s: (F.get(F.col("fields"), 0) == "") if s.comma or keyed
                             else F.lit(False), F.lit(False)), F.lit("empty_key"))
              .when(_by_feed(specs, lambda s: _bad_value(s, F.col("fields")), F.lit(False)),
                    F.lit("bad_value")))
    status = (F.when(is_header, F.lit(HEADER))
              .when(reason.isNotNull(), F.lit(REJECTED)).otherwise(F.lit(LOADED)))
    return (lines.withColumn("status", status)
            .withColumn("reason", F.when(F.col("status") == REJECTED, reason)))


def judge_lines(feed_lines: DataFrame, specs: Sequence[FeedSpec] = ALL_FEEDS, keyed: bool = False) -> DataFrame:
    """Every delivered line of the given feeds, as :func:`judged`."""
    text = strip_one_cr(F.col("line"))
    lines = (feed_lines.where(F.col("feed").isin([s.feed for s in specs]))
             .select("line_id", "feed", "received_at", text.alias("text")))
    return judged(lines, specs, keyed).select("line_id", "feed", "received_at", "status", "reason", "fields")


def typed_rows(judged: DataFrame, spec: FeedSpec, keep_line_id: bool = False) -> DataFrame:
    """The loaded lines of one feed as typed rows of its table."""
    cols = [parse_value(F.get(F.col("fields"), i), t).alias(name)
            for i, (name, t) in enumerate(spec.columns)]
    rows = judged.where((F.col("feed") == spec.feed) & (F.col("status") == LOADED))
    return rows.select(*(["line_id"] if keep_line_id else []), *cols)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Rejected lines with their feed and reason."""
    return judged.where(F.col("status") == REJECTED).select("line_id", "feed", "reason")


def lenient_rows(feed_lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every non-header line of one feed read leniently by position.

    Missing fields and values that do not parse become NULL, extra fields
    are ignored; ``line_id`` identifies the source line.  This is the
    permissive reading of a delimited file with a declared schema.
    """
    text = strip_one_cr(F.col("line"))
    fields = split_csv(text) if spec.comma else split_pipe(text)
    rows = feed_lines.where(F.col("feed") == spec.feed)
    if spec.header:
        rows = rows.where(text != spec.header)
    rows = rows.select("line_id", fields.alias("fields"))
    return rows.select("line_id", *[parse_value(F.get(F.col("fields"), i), t).alias(name)
                                    for i, (name, t) in enumerate(spec.columns)])
