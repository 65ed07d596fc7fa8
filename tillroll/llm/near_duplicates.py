"""Near-duplicate documents by circulant MinHash.

Signatures come from two permutations: the first scatters a document's
shingles, the second, shifted circularly by one more place for every
coordinate, ranks them.  Documents that agree in a whole band of coordinates
are candidates, and candidates are confirmed on their full shingle sets.

Large groups never lead to all pairs.  Equal sets are one node.  Each node is
first compared with one leader of its bands, which joins most of a group; what
is left apart is then compared with the clusters it shares bands with, a
cluster's sets being indexed in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import free_name, stored, with_struct

BANDS, ROWS = 32, 5  # at a similarity of 0.8, all bands differ in 3 of a million pairs
BLOCK = 2048         # sets indexed at a time, and looked up by one task in them
BY_LEADER = 256      # sets that one task compares with their leader
KNOWN_WORDS = 200_000

U = np.uint64


def scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str | None, size: int = 2) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles of ``size`` words.

    A to Z count as a to z; a text of fewer words is one shingle, a text
    without words none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, U)
    hashes = np.fromiter(map(_hashes.__getitem__, words), U, len(words))
    n = min(size, len(words))
    found = np.full(len(words) - n + 1, n, U)
    for i in range(n):
        found = scatter(found * U(0x9E3779B97F4A7C15) + hashes[i:len(words) - n + 1 + i])
    return np.unique(found)


def band_hashes(found: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One hash per band of the set's circulant MinHash signature."""
    places = (scatter(found) >> U(32)).astype(np.uint32)
    shifts = np.arange(bands * rows, dtype=np.uint32)[:, None]
    lowest = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(places), 4096):
        ranks = places[i:i + 4096] + shifts  # a circular shift of the second permutation
        ranks *= np.uint32(0x85EBCA6B)
        ranks ^= ranks >> np.uint32(15)
        ranks *= np.uint32(0xC2B2AE35)
        np.minimum(lowest, ranks.min(axis=1), out=lowest)
    mixed = np.arange(1, bands + 1, dtype=U)
    for column in lowest.reshape(bands, rows).T:
        mixed = scatter(mixed * U(0x9E3779B97F4A7C15) + column)
    return mixed.view(np.int64)


def signatures(docs: DataFrame, text: str, into: str, size: int) -> DataFrame:
    def start():
        def work(texts):
            sets = [shingles(t.as_py(), size) for t in texts]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            return [[len(s) for s in sets], digests, [band_hashes(s) if len(s) else [] for s in sets]]
        return work
    return with_struct(docs, into, "n_shingles long, digest binary, bands array<long>", [text], start)


def similar_links(index: DataFrame, probes: DataFrame, texts: DataFrame, together: int, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar texts of different components.

    ``index`` and ``probes`` have ``cluster``, ``block``, ``node`` and
    ``component``.  Within a cluster's block, probes are compared with the
    indexed texts, and these with each other where they are not in the block's
    main component.  One link per text and other component is enough.

    The probes of a large cluster are parted among several tasks, ``together``
    in each, which all get the index.
    """
    key = ["cluster", "block"]
    large = probes.groupBy(*key).agg(F.ceil(F.count("*") / together).cast("int").alias("parts")).where("parts > 1")
    large = stored(large, "large-blocks")
    parts = F.coalesce("parts", F.lit(1))
    rows = probes.join(large, key, "left").select(
        *key, F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), F.lit(True).alias("probe"), "node", "component").union(
        index.join(large, key, "left").select(
            *key, F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(False), "node", "component")).join(texts, "node")

    def run(batches):
        group, index, built = None, [], None
        for batch in batches:
            found = []
            for cluster, block, part, probe, node, component, text in zip(
                    *(batch.column(i).to_pylist() for i in range(6)), batch.column(6)):
                if (cluster, block, part) != group:
                    found += inner_links(group, index, built, percent)
                    group, index, built = (cluster, block, part), [], None
                row = (node, component, shingles(text.as_py(), size))
                if not probe:
                    index.append(row)
                else:
                    built = built or SetIndex(index)
                    found += built.links(row, percent)
            yield links_batch(found)
        yield links_batch(inner_links(group, index, built, percent))

    dealt = rows.select(*key, "part", "probe", "node", "component", "text").repartition(*key, "part")
    return dealt.sortWithinPartitions(*key, "part", "probe").mapInArrow(run, "a long, b long")


def links_batch(found: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def inner_links(group: tuple | None, index: list, built, percent: int) -> list:
    """Links among the indexed texts, found by the first part: all but the main component's are looked up."""
    components = [c for _, c, _ in index]
    if len(set(components)) < 2 or group[-1]:
        return []
    values, counts = np.unique(components, return_counts=True)
    main = values[counts.argmax()]
    built = built or SetIndex(index)
    return [x for row in index if row[1] != main for x in built.links(row, percent)]


class SetIndex:
    """Shingle sets by shingle, to count what a set shares with each of them."""

    def __init__(self, rows: list):
        self.nodes = np.array([r[0] for r in rows], np.int64)
        self.components = np.array([r[1] for r in rows], np.int64)
        self.sizes = np.array([len(r[2]) for r in rows], np.int64)
        every = np.concatenate([r[2] for r in rows]) if rows else np.zeros(0, U)
        order = np.argsort(every, kind="stable")
        self.shingles = every[order]
        self.owners = np.repeat(np.arange(len(rows)), self.sizes)[order]

    def links(self, row: tuple, percent: int) -> list[tuple[int, int]]:
        node, component, found = row
        first = np.searchsorted(self.shingles, found, "left")
        n = np.searchsorted(self.shingles, found, "right") - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self.owners[at], minlength=len(self.nodes))
        near = 100 * shared >= percent * (self.sizes + len(found) - shared)
        near = np.flatnonzero(near & (self.components != component))
        _, one_each = np.unique(self.components[near], return_index=True)
        return [(node, int(self.nodes[i])) for i in near[one_each]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is its lowest node.

    Every round replaces links by links to the lowest neighbour, first from
    higher to lower nodes, then among the lower ones, until nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        far = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(near.union(lowest.select("a", "low")).where("a <> b").distinct(), "links")


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5,
                          percent: int = 80, into: str = "group", block: int = BLOCK) -> DataFrame:
    """Add ``into``: struct<n_shingles, component_id, kept> to every row.

    Two documents are linked if their sets of distinct ``size``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100; a component is
    everything reachable over links, named after its lowest key, and that
    document is the one to keep.  ``key`` is an integer.  Texts without words
    and rows with a null key have no shingles, are linked with nothing and are
    kept; rows that share a key count as one document.  A column already named
    ``into`` is replaced.
    """
    docs = docs.drop(into)
    rows = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    signed = stored(signatures(rows, "text", "s", size).select("node", "s.*"), "signatures")
    usable = signed.where("n_shingles > 0 and node is not null")
    copies = stored(usable.groupBy("digest").agg(F.min("node").alias("first")), "equal-sets")
    buckets = (usable.join(copies.select(F.col("first").alias("node")), "node", "left_semi")
               .select("node", F.explode("bands").alias("bucket")))
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(leaders.drop("n"), "bucket"), "buckets")

    # Every node's cluster is that of the other leader it shares most bands with.
    stars = (members.where("leader <> node").groupBy("node", "leader").agg(F.count("*").alias("n"))
             .groupBy("node").agg(F.max(F.struct("n", (-F.col("leader")).alias("low"))).alias("best"))
             .select("node", (-F.col("best.low")).alias("cluster")))
    nodes = members.select("node").distinct().join(stars, "node", "left")
    nodes = stored(nodes.withColumn("cluster", F.coalesce("cluster", "node")), "clusters")
    texts = stored(rows.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"]), "texts", compression="zstd")

    led = nodes.where("cluster <> node").select("cluster", F.lit(0).cast("long").alias("block"), "node", F.col("node").alias("component"))
    leaders = led.select("cluster", "block").distinct().select("*", F.col("cluster").alias("node"), F.col("cluster").alias("component"))
    links = stored(similar_links(leaders, led, texts, BY_LEADER, size, percent), "links")

    # Nodes in different components that share a band must still be compared.
    joined = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sized = joined.groupBy("cluster").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = stored(joined.join(sized, "cluster"), "clusters")
    shared = members.select("bucket", "node").join(placed, "node")
    in_bucket = shared.groupBy("bucket", "cluster").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.first("blocks").alias("blocks"))
    mixed = in_bucket.groupBy("bucket").agg(F.min("low").alias("a"), F.max("high").alias("b")).where("a <> b").select("bucket")
    open_buckets = in_bucket.join(mixed, "bucket").select("bucket", F.col("cluster").alias("other"), "low", "high",
                                                          F.col("blocks").alias("other_blocks"))
    met = (shared.drop("blocks").join(open_buckets, "bucket")
           .where("(other < cluster or other = cluster and other_blocks > 1)"
                  " and not (low = high and low = component)"))
    # In its own cluster, the main component is indexed; only the others look it up in every block.
    main = (placed.groupBy("cluster", "component").agg(F.count("*").alias("n"))
            .groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("m")).select("cluster", "m.component"))
    outside = met.where("other = cluster").join(main, ["cluster", "component"], "left_anti")
    columns = ["node", "component", "other", "other_blocks"]
    probes = met.where("other <> cluster").select(*columns).union(outside.select(*columns)).distinct()
    probes = probes.select(F.col("other").alias("cluster"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)).alias("block"),
                           "node", "component")
    needed = (shared.join(mixed, "bucket", "left_semi").select("cluster").union(probes.select("cluster"))).distinct()
    indexed = placed.join(needed, "cluster", "left_semi").select(
        "cluster", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "node", "component")
    more = similar_links(indexed, stored(probes, "probes"), texts, block, size, percent)

    found = connected_components(links.union(more))
    groups = copies.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    by_node = (usable.select("node", "n_shingles", "digest").join(groups, "digest")
               .groupBy("node").agg(F.max("n_shingles").alias("n_shingles"), F.min("component").alias("component")))
    node, n, component = (free_name(docs, c) for c in ("node", "n_shingles", "component"))
    by_node = by_node.withColumnsRenamed({"node": node, "n_shingles": n, "component": component})
    result = docs.join(by_node, F.col(key).cast("long") == F.col(node), "left")
    own = F.coalesce(F.col(component), F.col(key).cast("long"))
    return result.select(*docs.columns, F.struct(
        F.coalesce(F.col(n), F.lit(0)).alias("n_shingles"), own.alias("component_id"),
        F.coalesce(own == F.col(key), F.lit(True)).alias("kept")).alias(into))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under two-word shingles, and which one is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    grouped = near_duplicate_groups(docs.select("doc_id", "text"), size=2)
    return grouped.select("doc_id", "group.*")
