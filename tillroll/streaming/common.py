"""Stream sources, exactly-once batch writes and changelog readers."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"

# Files that one micro-batch takes at most, so that a backlog is worked off in
# steps of a bounded size.
FILES_PER_BATCH = 1000

# Batches of a changelog after which the current value of every key is stored.
MERGE_EVERY = 100


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``
    (only those whose name matches ``glob`` when given)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the table stored as ``<folder>/<name>.parquet``, one file or a
    folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    # Written as a pattern, the path may name a file as well as a folder.
    return file_stream(spark, f"{path[:-1]}[t]", spark.read.parquet(path).schema,
                       max_files_per_trigger=max_files_per_trigger)


def source_key(*parts: str) -> str:
    """A short stable name for a source, so each source keeps its own
    checkpoint and output folders."""
    return hashlib.sha1("\0".join(parts).encode()).hexdigest()[:12]


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``folder/batch_id=<n>``, replacing any
    earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """All batches written by :func:`write_batch`, with their batch id.

    When no batch has been written yet (nothing has arrived), the result
    is empty, with ``schema`` plus the batch id column.
    """
    full = None if schema is None else StructType(
        [f for f in schema.fields if f.name != BATCH_COLUMN] +
        [StructField(BATCH_COLUMN, LongType(), True)])
    reader = spark.read if full is None else spark.read.schema(full)
    try:
        df = reader.parquet(folder)
        if full is not None:
            df.limit(0).collect()
        return df
    except AnalysisException as missing:
        if full is None or missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a sink's Parquet output, or an empty frame of ``schema`` when
    the sink has not written yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The current table behind an update-mode changelog: for each key,
    the row written by the latest batch.  An aggregate, so a key changed
    by every batch is still combined map-side."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("_l")
    return (changes.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values]))


def add_changes(batch: DataFrame, changelog: str, batch_id: int, keys: list[str],
                merge_every: int = MERGE_EVERY) -> None:
    """Add the groups that one micro-batch changed to a changelog.

    Batches lie in parts of ``merge_every``.  Before the first batch of a part,
    the current value of every key is stored from the part before, so readers
    need that table and one part however long the stream has run.  A mark
    written afterwards puts the table in force; a stop in between leaves
    readers with the part before, and the repeated batch writes both again.
    Older parts are never read again and can be deleted.
    """
    part = batch_id // merge_every
    if part and batch_id % merge_every == 0:
        spark = batch.sparkSession
        write_batch(_current(spark, changelog, keys, part - 1, batch.schema),
                    f"{changelog}/current", part)
        write_batch(spark.range(1), f"{changelog}/marks", part)
    write_batch(batch, f"{changelog}/part={part}", batch_id)


def current_values(spark: SparkSession, changelog: str, keys: list[str],
                   schema: StructType | None = None) -> DataFrame:
    """The latest value of every key in a changelog written by
    :func:`add_changes`; with ``schema``, empty before the first batch."""
    marks = read_batches(spark, f"{changelog}/marks", StructType([StructField("id", LongType())]))
    part = marks.agg(F.max(BATCH_COLUMN)).first()[0] or 0
    return _current(spark, changelog, keys, part, schema)


def _current(spark: SparkSession, changelog: str, keys: list[str], part: int,
             schema: StructType | None) -> DataFrame:
    changes = read_batches(spark, f"{changelog}/part={part}", schema)
    if part:
        before = spark.read.schema(changes.drop(BATCH_COLUMN).schema).parquet(
            f"{changelog}/current/{BATCH_COLUMN}={part}")
        changes = changes.unionByName(before.withColumn(BATCH_COLUMN, F.lit(-1).cast("long")))
    return latest_per_key(changes, keys)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start stateful queries with ``n`` state partitions.  The number is
    fixed in the checkpoint when a query first starts."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append",
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
