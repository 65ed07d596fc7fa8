"""Which beginnings conversations share, as a trie of their turns.

Long shared beginnings are found in steps of several turns.  Conversations are
grouped by the digests of successive blocks of turns.  Where all conversations
that reach a block continue alike, its turns need no grouping: each is one node
with as many members as the block.  Only where siblings diverge inside a block
are single turns grouped, with one conversation standing for all that share its
block.

A node is named after its smallest member and its depth.  Nodes with the same
smallest member form a path down to that conversation's last turn, so sums over
subtrees are sums along paths and over the paths that branch off from them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import fingerprint, stored
from .quality import BLANKS

BLOCK = 4    # turns
IDS = 4096   # conversation ids joined into one text at a time
PREFIX, PARENT = ["p1", "p2"], ["q1", "q2"]


def turn_prefixes(turns: DataFrame, key: str, turn: str, role: str, text: str, block: int) -> DataFrame:
    """One row per turn: digests of the turns up to it (p1, p2), before it (q1,
    q2) and before its block (b1, b2).

    A beginning's digest joins those of its turns, each hashed with its place.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), said[0].alias("role"),
        *(h.alias(n) for h, n in zip(fingerprint(*said), ("t1", "t2"))),
        F.regexp_count(said[1], F.lit(f"[^{BLANKS}]+")).cast("long").alias("words"))
    ordered = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "t1", "t2")
    rows = rows.select("conv", "words", "t1", "t2", F.row_number().over(ordered).alias("depth"))
    rows = rows.withColumns({n: F.xxhash64("depth", "t1", "t2", F.lit(n)) for n in ("h1", "h2")})
    so_far = Window.partitionBy("conv").orderBy("depth")
    rows = rows.withColumn("block", F.floor((F.col("depth") - 1) / block))
    in_block = Window.partitionBy("conv", "block").orderBy("depth")
    rows = rows.withColumns({
        "p1": F.bit_xor("h1").over(so_far), "p2": F.bit_xor("h2").over(so_far),
        "i1": F.bit_xor("h1").over(in_block), "i2": F.bit_xor("h2").over(in_block),
        "last": F.lead("depth").over(so_far).isNull()})

    def without(a: str, b: str) -> Column:
        return F.col(a).bitwiseXOR(F.col(b))
    return rows.select("conv", "depth", "block", "last", "words", *PREFIX, without("p1", "h1").alias("q1"),
                       without("p2", "h2").alias("q2"), without("p1", "i1").alias("b1"), without("p2", "i2").alias("b2"))


def trie_nodes(prefixes: DataFrame, block: int) -> DataFrame:
    """Every distinct beginning, with its smallest member and their number."""
    ends = prefixes.where(F.col("last") | (F.col("depth") % block == 0))
    blocks = stored(ends.groupBy(*PREFIX, "b1", "b2", "block").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n")), "turn-blocks")
    alone = blocks.groupBy("b1", "b2", "block").agg(
        F.count("*").alias("siblings"), *(F.first(p).alias(p) for p in PREFIX)).where("siblings = 1")
    marked = blocks.join(alone.select(*PREFIX, F.lit(True).alias("alone")), PREFIX, "left")
    turns = stored(prefixes.select("conv", "depth", "block", "words", *PREFIX, *PARENT).join(
        marked.select("conv", "block", "n", F.coalesce("alone", F.lit(False)).alias("alone")), ["conv", "block"]), "block-turns")
    columns = ["conv", "depth", "n", "words", *PREFIX, *PARENT]
    refined = turns.where("not alone").groupBy(*PREFIX, *PARENT, "depth", "words").agg(
        F.min("conv").alias("conv"), F.sum("n").alias("n"))
    return turns.where("alone").select(*columns).union(refined.select(*columns))


def id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each group (p1, p2), joined by commas.

    Ids are joined in ranges first, so that a large group is a few long texts,
    which one pass hashes one after the other.
    """
    ranges = members.groupBy(*PREFIX, F.floor(F.col("conv") / IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        group, sha = None, None
        for batch in batches:
            done = []
            for p1, p2, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (p1, p2) == group:
                    sha.update(b",")
                else:
                    done += [(*group, sha.hexdigest())] if group else []
                    group, sha = (p1, p2), hashlib.sha256()
                sha.update(ids.encode())
            yield rows(done)
        yield rows([(*group, sha.hexdigest())] if group else [])

    def rows(done):
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], [*PREFIX, "sha"])

    dealt = ranges.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "range").select(*PREFIX, "ids")
    return dealt.mapInArrow(digest, "p1 long, p2 long, sha string")


def path_totals(paths: DataFrame) -> DataFrame:
    """Sums of ``saved`` and ``leaves`` over each path and all that branch off
    from it.  ``up`` is the path that a path branches off from, or null.

    Every round adds what lies twice as far below.
    """
    paths = stored(paths.select("conv", "up", "saved", "leaves"), "trie-paths")
    while not paths.where("up is not null").isEmpty():
        below = paths.where("up is not null").groupBy(F.col("up").alias("conv")).agg(
            F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        above = paths.select(F.col("conv").alias("up"), F.col("up").alias("next")).where("next is not null")
        paths = stored(paths.join(below, "conv", "left").join(above, "up", "left").select(
            "conv", F.col("next").alias("up"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves")), "trie-paths")
    return paths.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", block: int = BLOCK) -> DataFrame:
    """The trie of all conversations: one row per distinct beginning.

    ``conv_id`` and ``depth`` name a node: its smallest member and the number
    of turns.  Further columns: ``parent_conv_id``; ``n_convs`` members;
    ``n_children``; ``n_leaves``, childless nodes in its subtree;
    ``saved_tokens``, the words that need no second reading if each node of the
    subtree is read once; ``ends_sha256``, over the ids of the conversations
    that end here.

    Turns of a conversation follow ``turn``, nulls first, equal ones by role
    and a hash of the text.  A null role or text is empty.  Repeated rows are
    turns of their own; rows with a null ``key`` are left out.
    ``conversations`` names, in its column ``key``, ones that count even
    without a turn.  Without any conversation there is no node.  Other columns
    are ignored.
    """
    prefixes = stored(turn_prefixes(turns, key, turn, role, text, block), "turn-prefixes")
    zero = F.lit(0).cast("long")
    known = prefixes.where("depth = 1").select("conv")
    silent = prefixes.select("conv").limit(0)
    if conversations is not None:
        named = conversations.select(F.col(key).cast("long").alias("conv")).where("conv is not null").distinct()
        silent = stored(named.join(known, "conv", "left_anti"), "silent-conversations")
    every = known.union(silent).agg(F.min("conv").alias("conv"), F.count("*").alias("n")).where("n > 0")
    first = every.first()
    root_conv = F.lit(first.conv if first else None).cast("long")
    root = every.select("conv", F.lit(0).alias("depth"), "n", zero.alias("words"), zero.alias("p1"), zero.alias("p2"),
                        F.lit(None).cast("long").alias("q1"), F.lit(None).cast("long").alias("q2"))
    nodes = stored(trie_nodes(prefixes, block).union(root), "trie-nodes")

    # A path begins where its conversation becomes a node's smallest member.
    saved = (F.col("n") - 1) * F.col("words")
    paths = nodes.groupBy("conv").agg(F.min("depth").alias("top"), F.max("depth").alias("end"), F.sum(saved).alias("saved"),
                                      F.min_by(F.struct(*PARENT), "depth").alias("parent"))
    paths = paths.where("top > 0").select("conv", "top", "end", "saved", "parent.*")
    parents = nodes.where("depth > 0").select(F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv").alias("found"))
    paths = stored(paths.where("top > 1").join(parents, PARENT).drop(*PARENT).union(
        paths.where("top = 1").drop(*PARENT).withColumn("found", root_conv)), "trie-paths")
    branches = paths.groupBy(F.col("found").alias("conv"), (F.col("top") - 1).alias("depth")).agg(F.count("*").alias("branches"))
    ends = branches.select("conv", F.col("depth").alias("end"), F.lit(0).alias("leaves"))
    own = paths.join(ends, ["conv", "end"], "left").select(
        "conv", F.when(F.col("found") != root_conv, F.col("found")).alias("up"), "saved",
        F.coalesce("leaves", F.lit(1)).cast("long").alias("leaves"))
    hanging = paths.select("conv", "found", "top").join(path_totals(own), "conv").groupBy(
        F.col("found").alias("conv"), (F.col("top") - 1).alias("depth")).agg(
        F.count("*").alias("branches"), F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))

    down = Window.partitionBy("conv").orderBy(F.desc("depth"))
    joined = nodes.join(hanging, ["conv", "depth"], "left").withColumns({
        "goes_on": F.lag("depth").over(down).isNotNull().cast("long"), "above": F.lead("depth").over(down).isNotNull()})
    children = F.col("goes_on") + F.coalesce("branches", zero)
    joined = joined.withColumn("children", children).withColumns({
        "n_leaves": F.sum((F.col("children") == 0).cast("long") + F.coalesce("more_leaves", zero)).over(down),
        "saved_tokens": F.sum(saved + F.coalesce("more_saved", zero)).over(down)})
    tops = paths.select("conv", F.col("top").alias("depth"), "found")
    members = prefixes.where("last").select(*PREFIX, "conv").union(silent.select(zero, zero, "conv"))
    return (joined.join(tops, ["conv", "depth"], "left").join(id_digests(members), PREFIX, "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.when(F.col("above"), F.col("conv")).otherwise(F.col("found")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
