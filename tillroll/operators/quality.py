"""Data-quality audit of the shop tables against their declared rules.

The shop's schema declares a primary key on each table's first column,
foreign keys between the tables, NOT NULL columns and maximum string
lengths.  Parquet tables in a Spark catalog do not enforce such
constraints, so this job counts violations instead of blocking a load.

Each table is scanned once for all of its NOT NULL and length rules (one
aggregation of conditional counts); key rules are one aggregation or one
anti-join each.  All results are small and are unioned into one report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ShopRules:
    """Declared constraints of the shop schema."""

    primary_keys: tuple[tuple[str, str], ...]
    foreign_keys: tuple[tuple[str, str, str, str], ...]  # table, column, parent, parent key
    not_null: tuple[tuple[str, str], ...]
    max_length: tuple[tuple[str, str, int], ...]


# Declared rules of the shop schema: key columns, references, required
# columns and string limits (45 characters, 255 for the image URL).
SHOP_RULES = ShopRules(
    primary_keys=(
        ("departments", "department_id"),
        ("categories", "category_id"),
        ("products", "product_id"),
        ("customers", "customer_id"),
        ("retail_orders", "order_id"),
        ("order_items", "order_item_id"),
    ),
    foreign_keys=(
        ("categories", "category_department_id", "departments", "department_id"),
        ("products", "product_category_id", "categories", "category_id"),
        ("retail_orders", "order_customer_id", "customers", "customer_id"),
        ("order_items", "order_item_order_id", "retail_orders", "order_id"),
        ("order_items", "order_item_product_id", "products", "product_id"),
    ),
    not_null=(
        ("departments", "department_id"),
        ("departments", "department_name"),
        ("categories", "category_id"),
        ("categories", "category_department_id"),
        ("products", "product_id"),
        ("products", "product_category_id"),
        ("products", "product_price"),
        ("customers", "customer_id"),
        ("customers", "customer_email"),
        ("customers", "customer_password"),
        ("retail_orders", "order_id"),
        ("retail_orders", "order_date"),
        ("retail_orders", "order_customer_id"),
        ("order_items", "order_item_id"),
        ("order_items", "order_item_order_id"),
        ("order_items", "order_item_product_id"),
        ("order_items", "order_item_quantity"),
    ),
    max_length=(
        ("departments", "department_name", 45),
        ("categories", "category_name", 45),
        ("products", "product_name", 45),
        ("products", "product_description", 45),
        ("products", "product_image", 255),
        ("customers", "customer_fname", 45),
        ("customers", "customer_lname", 45),
        ("customers", "customer_email", 45),
        ("customers", "customer_password", 45),
        ("customers", "customer_street", 45),
        ("customers", "customer_city", 45),
        ("customers", "customer_state", 45),
        ("customers", "customer_zipcode", 45),
        ("retail_orders", "order_status", 45),
    ),
)


def _row(table: str, rule: str, violations: F.Column) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    violations.cast("bigint").alias("violations"))


def constraint_audit(tables: dict[str, DataFrame], rules: ShopRules = SHOP_RULES) -> DataFrame:
    """One row per rule: ``table_name``, ``rule`` and ``violations``.

    * ``primary_key``: key values held by more than one row;
    * ``foreign_key:<column>``: rows whose non-NULL value matches no key
      of the parent table;
    * ``not_null:<column>``: rows where the column is NULL;
    * ``max_length:<column>``: rows longer than the limit, in characters.
    """
    parts: list[DataFrame] = []
    per_table: dict[str, list[tuple[str, F.Column]]] = {}
    for table, column in rules.not_null:
        per_table.setdefault(table, []).append(
            (f"not_null:{column}", F.count_if(F.col(column).isNull())))
    for table, column, limit in rules.max_length:
        per_table.setdefault(table, []).append(
            (f"max_length:{column}", F.count_if(F.char_length(F.col(column)) > limit)))
    for table, checks in per_table.items():
        counts = tables[table].agg(*[c.alias(f"_c{i}") for i, (_, c) in enumerate(checks)])
        rows = F.array(*[_row(table, rule, F.col(f"_c{i}")) for i, (rule, _) in enumerate(checks)])
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    for table, column in rules.primary_keys:
        dup = (tables[table].where(F.col(column).isNotNull()).groupBy(column).count()
               .agg(F.count_if(F.col("count") > 1).alias("v")))
        parts.append(dup.select(_row(table, "primary_key", F.col("v")).alias("r")).select("r.*"))
    for table, column, parent, key in rules.foreign_keys:
        keys = tables[parent].select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
        orphans = (tables[table].select(column).where(F.col(column).isNotNull())
                   .join(keys, F.col(column) == F.col("_key"), "left_anti")
                   .agg(F.count(F.lit(1)).alias("v")))
        parts.append(orphans.select(_row(table, f"foreign_key:{column}", F.col("v")).alias("r"))
                     .select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
