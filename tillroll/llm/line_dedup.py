"""Removing lines that many documents repeat.

Counting works like a log-structured store: line hashes arrive in batches of
documents, and what is known lies in sorted runs of (hash, documents) on
levels.  A new batch is anti-joined with the hashes that the runs already show
to be frequent, as those need no more counting, and its own counts become a
new run.  When a level holds ``fan_out`` runs, they are merged into one run of
the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import ascii_lower, fingerprint, free_name, let, stored

BLANK = " \t\n\x0b\f\r"
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """A line without outer white space, A to Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(BLANK)))


class LineRuns:
    """Levelled runs of line hashes with the number of documents that hold them."""

    def __init__(self, min_docs: int, fan_out: int = 3):
        self.min_docs, self.fan_out = min_docs, fan_out
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Count a batch: one row (h1, h2, document hashes d1, d2) per line.
        A document's lines all lie in one batch."""
        counts = (lines.groupBy(*HASH, "d1", "d2").agg(F.lit(1).alias("one"))
                  .groupBy(*HASH).agg(F.count("*").alias("docs")))
        for run in self.runs():
            counts = counts.join(run.where(F.col("docs") >= self.min_docs), HASH, "left_anti")
        self._put(counts, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*HASH), "line-runs"))
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._put(_merged(full), level + 1)

    def frequent(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents."""
        frequent = _merged(self.runs()).where(F.col("docs") >= self.min_docs).select(*HASH)
        # Read from a table, a join with it is broadcast or has its hot keys split.
        return stored(frequent, "frequent-lines")


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, runs).groupBy(*HASH).agg(F.sum("docs").alias("docs"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, text: str = "text", key: str = "doc_id",
                        batches: int = 4, into: str = "lines") -> DataFrame:
    """Drop every line whose key at least ``min_docs`` documents hold.

    Adds ``into``: struct<n_lines, n_dropped, kept>, where ``kept`` is the text
    of the other lines in their order.  Blank lines always stay.  A null or
    empty text is one empty line.  Rows equal in key and text count as one
    document and are all cleaned alike; a null key is a value like any other.
    A column already named ``into`` is replaced.
    """
    docs = docs.drop(into)
    d1, d2 = (free_name(docs, n) for n in ("d1", "d2"))
    split = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    marked = docs.withColumns(dict(zip((d1, d2), fingerprint(F.col(key), F.col(text)))))
    lines = marked.select(F.col(d1).alias("d1"), F.col(d2).alias("d2"), F.posexplode(split).alias("at", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where("line <> ''")
    hashed = lines.select("d1", "d2", "at", *(h.alias(n) for h, n in zip(fingerprint(F.col("line")), HASH)),
                          F.pmod("d1", F.lit(batches)).cast("int").alias("batch"))
    hashed = stored(hashed, "line-hashes", by="batch")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(hashed.where(F.col("batch") == batch).drop("batch"))
    dropped = (hashed.join(runs.frequent(), HASH, "left_semi")
               .groupBy("d1", "d2").agg(F.collect_set("at").alias("dropped_lines"))
               .withColumnsRenamed({"d1": d1, "d2": d2}))
    drops = free_name(docs, "dropped_lines")
    found = marked.join(dropped.withColumnRenamed("dropped_lines", drops), [d1, d2], "left")
    gone = F.coalesce(F.col(drops), F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    kept = F.when(F.col(drops).isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(
        let(split, lambda all_lines: F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n")))
    return found.select(*docs.columns, F.struct(
        F.size(split).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"),
        kept.alias("kept")).alias(into))


def cleaned_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after dropping those found in ten or
    more documents, with a checksum of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = drop_repeated_lines(docs)
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped",
                        F.sha2(F.col("lines.kept"), 256).alias("kept_sha256"))
