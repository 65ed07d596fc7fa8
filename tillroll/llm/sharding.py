"""Sharding by balanced label propagation.

Documents with equal texts are linked and start in random shards.  In each
round, the parts of a group ask to move to the shards that hold most of it, as
many shards as the group needs, and as many moves are granted between two shards
as leave both within their quota.  Documents without links make room: they go
wherever the groups leave some.  The result is then laid out in shard order and
cut into shards of exactly even size; documents without links lie at the
borders, so that the cuts rarely part a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import fingerprint, stored

GROUP = ["g1", "g2"]
SLACK = 1.05  # load over the even share that a shard may reach before the cut
PARTS = 64  # a group moves in up to this many parts per shard


def _grants(flows: dict, loads: dict[int, int], quota: float) -> list[tuple]:
    """The share of each flow (shard, target) that may move: as many rows as come
    back the other way, and a part of the target's room."""
    asked = {t: sum(n for (_, to), n in flows.items() if to == t) for t in loads}
    return [(shard, target, min(1.0, (flows.get((target, shard), 0)
                                      + max(0.0, quota - loads[target]) * n / asked[target]) / n))
            for (shard, target), n in flows.items()]


def _propagate(parts: DataFrame, loads: dict[int, int], quota: float, rounds: int) -> DataFrame:
    """Move the ``parts`` (g1, g2, part, rows, shard) of linked groups; ``loads``
    are the linked rows of each shard."""
    spark = parts.sparkSession
    whole = Window.partitionBy(*GROUP)
    for step in range(rounds):
        held = parts.groupBy(*GROUP, "shard").agg(F.sum("rows").alias("held"))  # a row per group and shard
        # A full shard is a home only to groups that have already gathered there.
        held = held.withColumn("needed", F.ceil(F.sum("held").over(whole) / quota))
        settled = 2 * F.col("needed") * F.col("held") >= F.sum("held").over(whole)
        full = F.col("shard").isin([s for s, n in loads.items() if n >= quota]) & ~settled
        order = whole.orderBy(full, F.desc("held"), F.xxhash64(*GROUP, "shard"))
        ranked = held.withColumn("place", F.row_number().over(order)).where("place <= needed")
        homes = ranked.groupBy(*GROUP).agg(F.sort_array(F.collect_list("shard")).alias("homes"))  # at most all shards
        target = F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(
            F.get("homes", F.pmod(F.xxhash64(F.lit(step), "part"), F.size("homes")).cast("int")))
        asked = stored(parts.join(homes, GROUP).withColumn("target", target).drop("homes"), "shard-moves")
        flows = {(r.shard, r.target): r.n for r in  # at most shards x shards rows
                 asked.where("shard <> target").groupBy("shard", "target").agg(F.sum("rows").alias("n")).collect()}
        if not flows:
            return asked.drop("target")
        grants = spark.createDataFrame(_grants(flows, loads, quota), "shard int, target int, share double")
        chance = F.pmod(F.xxhash64(F.lit(step), *GROUP, "part"), F.lit(1 << 20)) / float(1 << 20)
        parts = (asked.join(F.broadcast(grants), ["shard", "target"], "left")
                 .withColumn("moves", F.coalesce(chance < F.col("share"), F.lit(False))))
        parts = stored(parts.select(*GROUP, "part", "rows", F.when(F.col("moves"), F.col("target")).otherwise(
            F.col("shard")).alias("shard"), F.when(F.col("moves"), F.col("shard")).alias("left")), "shard-parts")
        for r in parts.where("left is not null").groupBy("left", "shard").agg(F.sum("rows").alias("n")).collect():
            loads[r["left"]] -= r.n
            loads[r.shard] += r.n
        parts = parts.drop("left")
    return parts


def _filled(loads: dict[int, int], total: int) -> list[float]:
    """Where each shard but the first begins among the unlinked documents, as
    shares of them, if they fill the shards to an even size."""
    free = max(1, total - sum(loads.values()))
    begins, linked, given = [], 0, 0.0
    for shard in sorted(loads)[:-1]:
        linked += loads[shard]
        given = max(given, (shard + 1) * total / len(loads) - linked)
        begins.append(given / free)
    return begins


def numbered(df: DataFrame, order: list[str], into: str) -> DataFrame:
    """Number all rows from 0 in the given order, sorting in parallel."""
    in_part = F.monotonically_increasing_id()
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumns({"sort_part": F.shiftright(in_part, 33), "sort_at": in_part.bitwiseAND((1 << 33) - 1)}),
                  "numbered")
    before = F.sum("n").over(Window.orderBy("sort_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy("sort_part").agg(F.count("*").alias("n"))  # one row per partition
              .select("sort_part", F.coalesce(before, F.lit(0)).alias("sort_start")))
    return (rows.join(F.broadcast(starts), "sort_part")
            .withColumn(into, F.col("sort_start") + F.col("sort_at")).drop("sort_part", "sort_start", "sort_at"))


def shard_documents(docs: DataFrame, shards: int = 24, rounds: int = 6, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Assign every row to one of ``shards`` shards whose row counts differ by
    at most one, keeping rows with equal texts together where that allows.

    Columns: ``key``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard``
    and ``slot`` (gapless from 0 within the shard).  Null texts have no bytes
    and form a group of their own; a group larger than a shard fills several;
    repeated rows and null keys are rows like any other.  Other columns of
    ``docs`` are ignored; an empty table stays empty.
    """
    g1, g2 = fingerprint(F.col(text))
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(value) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(value.cast("binary")).alias("text_crc32"), g1.alias("g1"), g2.alias("g2"))
    spot = F.xxhash64(F.lit(17), "key")
    rows = stored(rows.withColumn("part", F.pmod(spot, F.lit(shards * PARTS)).cast("int")), "shard-rows")
    parts = rows.groupBy(*GROUP, "part").agg(F.count("*").alias("rows")).withColumn("shard", F.col("part") % shards)
    sizes = stored(parts.groupBy(*GROUP).agg(F.sum("rows").alias("n")).where("n > 1").select(*GROUP), "shard-groups")
    total = rows.count()
    loads = dict.fromkeys(range(shards), 0)
    linked = stored(parts.join(sizes, GROUP, "left_semi"), "shard-parts")
    for r in linked.groupBy("shard").agg(F.sum("rows").alias("n")).collect():
        loads[r.shard] += r.n
    moved = _propagate(linked, loads, SLACK * total / shards, rounds).select(*GROUP, "part", F.col("shard").alias("moved"))
    # Within a shard: half of the single documents, the groups, the other half.
    single = F.when(F.col("part") < shards * PARTS // 2, 0).otherwise(2)
    chance = F.pmod(F.xxhash64(F.lit(19), "key"), F.lit(1 << 30)) / float(1 << 30)
    filled = sum(((chance >= begin).cast("int") for begin in _filled(loads, total)), F.lit(0))
    placed = rows.join(moved, [*GROUP, "part"], "left").select(
        "key", "size", "text_crc32", *GROUP, F.coalesce("moved", filled).alias("label"),
        F.when(F.col("moved").isNull(), single).otherwise(1).alias("zone"))
    ordered = numbered(placed, ["label", "zone", *GROUP, "key"], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first)
            .select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of even row counts, equal texts together."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
