"""Shop reports over the six-table snowflake.

``retail_detail`` is the inner join of order items with their order,
customer, product, category and department, with bag semantics: an item
matching k rows of a table appears k times, and items lacking any match
are dropped.  The reports aggregate it.

Plan: orders and customers grow with the data and are joined first to
each other and then to the items, each by whatever strategy the runtime
sizes call for (the wholesale customer that owns a large share of orders
is split by adaptive skew-join handling).  The three product dimensions are
fixed-size lists.  They are joined last and one by one: the planner knows the
size of each and broadcasts it, so items are shuffled once, before names widen
them.  Reports select only the columns they use, so the scans read nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DETAIL_COLUMNS = (
    "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
    "order_item_subtotal", "order_item_product_price", "order_date", "order_customer_id",
    "order_status", "customer_fname", "customer_lname", "customer_email", "customer_street",
    "customer_city", "customer_state", "customer_zipcode", "product_name",
    "product_description", "product_price", "product_image", "product_category_id",
    "category_name", "category_department_id", "department_name",
)

MONEY = "decimal(22,2)"


def retail_detail(order_items: DataFrame, retail_orders: DataFrame, customers: DataFrame,
                  products: DataFrame, categories: DataFrame,
                  departments: DataFrame) -> DataFrame:
    """One row per order item and matching order, customer, product,
    category and department; the customer's password is left out."""
    buyers = (retail_orders
              .join(customers.drop("customer_password"),
                    F.col("order_customer_id") == F.col("customer_id")))
    joined = (order_items
              .join(buyers, F.col("order_item_order_id") == F.col("order_id"))
              .join(products, F.col("order_item_product_id") == F.col("product_id"))
              .join(categories, F.col("product_category_id") == F.col("category_id"))
              .join(departments, F.col("category_department_id") == F.col("department_id")))
    return joined.select(*DETAIL_COLUMNS)


def _non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0).cast(MONEY)).cast(MONEY)


def department_revenue(detail: DataFrame) -> DataFrame:
    """Income per department name, largest first, name ascending on ties."""
    return (_non_null(detail, ["department_name"])
            .groupBy("department_name")
            .agg(_money_sum("order_item_subtotal").alias("total_income"))
            .orderBy(F.col("total_income").desc(), F.col("department_name").asc()))


def category_quantity(detail: DataFrame) -> DataFrame:
    """Units per category name, largest first; same-named categories merge."""
    return (_non_null(detail, ["category_name"])
            .groupBy("category_name")
            .agg(F.sum(F.col("order_item_quantity").cast("bigint")).alias("quantity"))
            .orderBy(F.col("quantity").desc(), F.col("category_name").asc()))


def category_revenue_by_state(detail: DataFrame) -> DataFrame:
    """Income per category name and customer state, where both are known."""
    return (_non_null(detail, ["category_name", "customer_state"])
            .groupBy("category_name", "customer_state")
            .agg(_money_sum("order_item_subtotal").alias("total_income")))


_CUSTOMER_KEYS = ["order_customer_id", "customer_fname", "customer_lname"]


def _per_customer(detail: DataFrame, value: F.Column, name: str) -> DataFrame:
    return (_non_null(detail, ["customer_fname", "customer_lname"])
            .groupBy(*_CUSTOMER_KEYS).agg(value.alias(name))
            .select(F.col("order_customer_id").alias("customer_id"), "customer_fname",
                    "customer_lname",
                    F.concat(F.col("customer_fname"), F.lit(" "), F.col("customer_lname"))
                    .alias("customer_full_name"),
                    name))


def _ranked(df: DataFrame, value: str, n: int | None) -> DataFrame:
    ordered = df.orderBy(F.col(value).desc(), F.col("customer_id").asc(),
                         F.col("customer_fname").asc(), F.col("customer_lname").asc())
    return ordered if n is None else ordered.limit(n)


def customer_quantity(detail: DataFrame, n: int | None = None) -> DataFrame:
    """Units per named customer, largest first; the top ``n`` when given."""
    per = _per_customer(detail, F.sum(F.col("order_item_quantity").cast("bigint")), "quantity")
    return _ranked(per, "quantity", n)


def customer_revenue(detail: DataFrame, n: int | None = None) -> DataFrame:
    """Money per named customer, largest first; the top ``n`` when given."""
    return _ranked(_per_customer(detail, _money_sum("order_item_subtotal"), "amount"),
                   "amount", n)


def department_lookup(report: DataFrame, name: str) -> DataFrame:
    """Rows of the department income report for one exact name."""
    return report.where(F.col("department_name") == F.lit(name))


def customer_lookup(report: DataFrame, customer_id: int) -> DataFrame:
    """Rows of the customer spend report for one customer id."""
    return report.where(F.col("customer_id") == F.lit(customer_id))


def report_json(report: DataFrame) -> DataFrame:
    """A report as JSON object texts, one per row; NULL values are written
    as ``null`` rather than dropped."""
    return report.select(F.to_json(F.struct(*report.columns),
                                   {"ignoreNullFields": "false"}).alias("json"))


def write_json_lines(report: DataFrame, folder: str, replace: bool = False) -> None:
    """Write a report as JSON-lines files into ``folder``.

    The folder must not exist unless ``replace`` is set, in which case its
    previous export is replaced.
    """
    mode = "overwrite" if replace else "errorifexists"
    report.write.mode(mode).option("ignoreNullFields", "false").json(folder)


def monthly_department_revenue(detail: DataFrame) -> DataFrame:
    """Income and units per calendar month and department name."""
    return (_non_null(detail, ["department_name"])
            .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"), "department_name")
            .agg(_money_sum("order_item_subtotal").alias("total_income"),
                 F.sum(F.col("order_item_quantity").cast("bigint")).alias("quantity")))


def order_status_revenue(detail: DataFrame) -> DataFrame:
    """Distinct orders, items and income per order status (NULL included)."""
    return (detail.groupBy("order_status")
            .agg(F.countDistinct("order_item_order_id").alias("orders"),
                 F.count(F.lit(1)).alias("items"),
                 _money_sum("order_item_subtotal").alias("total_income")))


def repeat_orders(retail_orders: DataFrame, excluded_status: tuple[str, ...] = ("CANCELED",)
                  ) -> DataFrame:
    """How often each shop customer orders again.

    Per customer over orders whose status is not excluded (NULL status
    counts): distinct orders, first and last order time, and the mean
    number of days between consecutive distinct orders, which is the span
    from first to last divided by the number of gaps (NULL with a single
    order).  The mean needs no per-customer sort, so the wholesale account
    with a large share of all orders is aggregated map-side like any other.
    """
    kept = retail_orders.where(F.col("order_status").isNull() |
                               ~F.col("order_status").isin(list(excluded_status)))
    per = (kept.groupBy("order_customer_id")
           .agg(F.countDistinct("order_id").alias("orders"),
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order")))
    span_days = F.timestamp_diff("MICROSECOND", F.col("first_order"),
                                 F.col("last_order")) / F.lit(86_400_000_000.0)
    gap_days = F.when(F.col("orders") > 1, span_days / (F.col("orders") - 1))
    return per.select(F.col("order_customer_id").alias("customer_id"), "orders", "first_order",
                      "last_order", F.round(gap_days, 6).alias("mean_days_between"))


def income_subtotals(detail: DataFrame) -> DataFrame:
    """Income and units by department, customer state and month, with the
    subtotals of every combination of the three.

    ``by_department``, ``by_state`` and ``by_month`` tell whether a row is
    split by them, so a missing state differs from a subtotal over all states.
    The items are summed at the finest level first; only those sums are
    repeated for the other seven.
    """
    month = F.trunc("order_date", "month").alias("month")
    finest = (detail.groupBy("department_name", "customer_state", month)
              .agg(F.sum("order_item_subtotal").alias("income"), F.sum("order_item_quantity").alias("units")))
    levels = {"by_department": "department_name", "by_state": "customer_state", "by_month": "month"}
    return (finest.cube(*levels.values())
            .agg(*((F.grouping(column) == 0).alias(flag) for flag, column in levels.items()),
                 F.coalesce(F.sum("income"), F.lit(0)).cast(MONEY).alias("total_income"),
                 F.sum("units").cast("bigint").alias("quantity"))
            .select(*levels, *levels.values(), "total_income", "quantity"))
