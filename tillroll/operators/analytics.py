"""Approximate counts, spend quantiles, co-purchase pairs and the customer
scorecard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.points import POINTS_TYPE, PointsRule, points
from .dealing import in_shares, tasks_for
from .loyalty import customer_spend, favorite_product_one, priced_purchases

MONEY = "decimal(22,2)"


def approx_distinct_buyers_per_product(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per product id (HyperLogLog++).

    Each group keeps a fixed-size sketch, combined map-side, so the cost
    does not grow with the number of buyers.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (purchases.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers")))


def approx_daily_distinct_diners(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per purchase date (HyperLogLog++)."""
    return (purchases.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("diners")))


def approx_spend_quantiles(purchases: DataFrame, menu: DataFrame,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of total spend per customer.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``n / accuracy``.
    """
    spend = customer_spend(purchases, menu)
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = spend.agg(F.percentile_approx("total_spend", qs, accuracy).alias("v"))
    return (values.select(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("total_spend"))
                          .alias("z"))
            .select(F.explode("z").alias("r"))
            .select(F.col("r.quantile").cast("double").alias("quantile"),
                    F.col("r.total_spend").cast(MONEY).alias("total_spend")))


def baskets(purchases: DataFrame, menu: DataFrame,
            basket: tuple[str, ...] = ("customer_id", "order_date")) -> DataFrame:
    """Distinct menu products of each basket, as a sorted array; one row per
    basket.  ``collect_set`` combines map-side."""
    return (priced_purchases(purchases, menu).dropna(subset=list(basket))
            .groupBy(*basket)
            .agg(F.array_sort(F.collect_set("product_id")).alias("items")))


PAIR_SCHEMA = "product_a long, product_b long, baskets long"


def _dense_pair_counter(ids: np.ndarray, words: int, block: int):
    """Per-task co-occurrence counts over a fixed product list.

    Each basket arrives as ``words`` 64-bit masks of dense product indices;
    the masks are unpacked into 0/1 indicator rows and ``X.T @ X`` over
    blocks of baskets accumulates, for every product pair, the number of
    baskets holding both.  Only the task's nonzero upper-triangle cells
    leave the task.
    """
    p = len(ids)
    cols = [f"_w{k}" for k in range(words)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((p, p), dtype=np.int64)
        for pdf in batches:
            masks = pdf[cols].to_numpy(dtype="<i8")
            for start in range(0, len(masks), block):
                chunk = np.ascontiguousarray(masks[start:start + block]).view(np.uint8)
                bits = np.unpackbits(chunk, axis=1, bitorder="little")[:, :p]
                x = bits.astype(np.float32)
                gram += np.rint(x.T @ x).astype(np.int64)
        a, b = np.nonzero(np.triu(gram, 1))
        if len(a):
            yield pd.DataFrame({"product_a": ids[a], "product_b": ids[b],
                                "baskets": gram[a, b]})

    return count


def _sparse_pair_counter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per-batch co-occurrence counts for any number of products: baskets of
    equal size are stacked and their column pairs counted with
    ``np.unique`` before leaving the task."""
    for pdf in batches:
        firsts, seconds = [], []
        by_len: dict[int, list[np.ndarray]] = {}
        for x in pdf["items"]:
            if len(x) >= 2:
                by_len.setdefault(len(x), []).append(np.asarray(x, dtype=np.int64))
        for k, rows in by_len.items():
            m = np.vstack(rows)
            i, j = np.triu_indices(k, 1)
            firsts.append(m[:, i].ravel())
            seconds.append(m[:, j].ravel())
        if not firsts:
            continue
        pairs = np.stack([np.concatenate(firsts), np.concatenate(seconds)], axis=1)
        uniq, counts = np.unique(pairs, axis=0, return_counts=True)
        yield pd.DataFrame({"product_a": uniq[:, 0], "product_b": uniq[:, 1],
                            "baskets": counts.astype(np.int64)})


def co_purchase_pairs(purchases: DataFrame, menu: DataFrame, min_baskets: int = 2,
                      dense_limit: int = 2048, block: int = 4096,
                      basket: tuple[str, ...] = ("customer_id", "order_date")) -> DataFrame:
    """Pairs of products bought together in at least ``min_baskets``
    baskets: the priced purchases that share the ``basket`` columns, none of
    them null; by default those of one customer on one day.

    When the menu has at most ``dense_limit`` products (checked with a
    count), products get dense indices (a broadcast of that bounded list),
    each basket is built by a primitive hash aggregate as ``bit_or`` masks
    of 64 indices per word, and each task adds up a dense co-occurrence
    matrix; otherwise baskets are collected as id sets and each Arrow batch
    counts its pairs sparsely.  Either way each task sends only its partial counts per
    pair to the final ``sum``, never one row per pair per basket.
    """
    spark = purchases.sparkSession
    menu_ids = menu.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    if menu_ids.count() <= dense_limit:
        ids = np.array(sorted(r[0] for r in menu_ids.collect()), dtype=np.int64)
        words = max(1, -(-len(ids) // 64))
        index = spark.createDataFrame([(int(pid), i) for i, pid in enumerate(ids)],
                                      "product_id bigint, _idx int")
        dated = (purchases.select(*basket, "product_id").dropna()
                 .join(F.broadcast(index), "product_id", "inner"))
        bit = F.expr("shiftleft(CAST(1 AS BIGINT), _idx % 64)")
        word = F.expr("_idx div 64")
        masks = [F.bit_or(F.when(word == k, bit).otherwise(F.lit(0).cast("bigint")))
                 .alias(f"_w{k}") for k in range(words)]
        size = sum((F.bit_count(F.col(f"_w{k}")) for k in range(words)), F.lit(0))
        multi = (dated.groupBy(*basket).agg(*masks)
                 .where(size >= 2).select(*[f"_w{k}" for k in range(words)]))
        partial = multi.mapInPandas(_dense_pair_counter(ids, words, block), PAIR_SCHEMA)
    else:
        multi = baskets(purchases, menu, basket).where(F.size("items") >= 2).select("items")
        partial = multi.mapInPandas(_sparse_pair_counter, PAIR_SCHEMA)
    return (partial.groupBy("product_a", "product_b")
            .agg(F.sum("baskets").alias("baskets"))
            .where(F.col("baskets") >= min_baskets))


def customer_scorecard(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                       rule: PointsRule) -> DataFrame:
    """One profile row per customer: purchases, visit days, first date,
    spend, points, favourite product and membership.

    Days are counted apart from dishes.  Spend and points come with the
    favourites, from the same counts per customer and dish.
    """
    tasks = tasks_for(purchases)
    days = (in_shares(purchases.select("customer_id", "order_date"), tasks, "order_date", heavy_only=True)
            .groupBy("customer_id", "_share", "order_date").agg(F.count(F.lit(1)).alias("units"))
            .groupBy("customer_id", "_share")
            .agg(F.sum("units").alias("purchases"), F.count("order_date").alias("visit_days"), F.min("order_date").alias("first_date"))
            .drop("_share"))
    dishes = favorite_product_one(purchases, menu, {"spend": F.col("price") * F.col("purchases"),
                                                    "points": points(rule) * F.col("purchases")})
    zero, named = F.lit(0), F.col("customer_id").isNotNull()  # purchases without a customer have no favourite
    base = (days.unionByName(dishes.select("customer_id", "product_id", "spend", "points"), allowMissingColumns=True)
            .repartition(tasks, "customer_id")
            .groupBy("customer_id")
            .agg(F.sum("purchases").alias("purchases"),
                 F.sum("visit_days").alias("visit_days"),
                 F.min("first_date").alias("first_date"),
                 F.coalesce(F.sum("spend"), zero).cast(MONEY).alias("total_spend"),
                 F.coalesce(F.sum("points"), zero).cast(POINTS_TYPE).alias("total_points"),
                 F.max(F.when(named, F.col("product_id"))).alias("favorite_product_id")))
    return (base.join(memberships.select("customer_id", "join_date"), "customer_id", "left")
            .select("customer_id", "purchases", "visit_days", "first_date", "total_spend",
                    "total_points", "favorite_product_id", "join_date",
                    F.col("join_date").isNotNull().alias("is_member")))
