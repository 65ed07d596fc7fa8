"""Continuous loads of delivered lines.

Each micro-batch of ``feed_lines`` rows is judged with the same rules as
the batch loaders (:mod:`tillroll.sources.feeds`); loaded rows are appended
to their tables and rejected lines to a quarantine table, each batch in
its own ``batch_id=<n>`` folder so that a replayed batch replaces itself.
The result is the same however the input is split into batches and however
often the job is stopped and restarted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import FeedSpec, judge_lines, rejected_lines, typed_rows
from .aggregates import write_changes_now
from .common import (MERGE_EVERY, current_values, run_available, start_foreach_batch,
                     write_batch)

QUARANTINE = "quarantine"


def load_feed_stream(stream: DataFrame, specs: Sequence[FeedSpec], root: str,
                     checkpoint: str, available_now: bool = True):
    """Append the loaded lines of ``specs`` to ``root/<table>`` and rejected
    lines to ``root/quarantine`` as the stream delivers them.

    Returns the started query; with ``available_now`` it stops by itself
    once the lines present at start are loaded.
    """
    feeds = [s.feed for s in specs]

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = judge_lines(batch.where(F.col("feed").isin(feeds)), specs).persist()
        try:
            for spec in specs:
                write_batch(typed_rows(judged, spec, keep_line_id=True),
                            f"{root}/{spec.table}", batch_id)
            write_batch(rejected_lines(judged), f"{root}/{QUARANTINE}", batch_id)
        finally:
            judged.unpersist()

    return start_foreach_batch(stream, write, checkpoint, available_now=available_now)


def load_feed_stream_now(stream: DataFrame, specs: Sequence[FeedSpec], root: str,
                         checkpoint: str) -> None:
    """Run :func:`load_feed_stream` over what has arrived, then return."""
    run_available(load_feed_stream(stream, specs, root, checkpoint))


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Smallest ``line_id`` per (feed, exact line text) seen so far.

    A running aggregate in the state store: each micro-batch emits the
    (feed, line) keys it touched with their smallest line id.  Since lines
    arrive in ``line_id`` order, a key's value is fixed by its first
    delivery, and repeats only re-emit that same first line.
    """
    return (stream.groupBy("feed", "line")
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id", "feed", "line"))


def dedup_feed_stream_now(spark: SparkSession, stream: DataFrame, changelog: str,
                          checkpoint: str, partitions: int | None = None,
                          merge_every: int = MERGE_EVERY) -> None:
    """Run :func:`first_deliveries` over what has arrived, adding each
    batch's touched keys to ``changelog``; :func:`passed_lines` reads the
    lines that passed."""
    write_changes_now(spark, first_deliveries(stream), ["feed", "line"], changelog, checkpoint,
                      partitions, merge_every)


def passed_lines(spark: SparkSession, changelog: str, schema=None) -> DataFrame:
    """Lines that passed de-duplication: the first delivery of each text."""
    return current_values(spark, changelog, ["feed", "line"], schema).select(
        "line_id", "feed", "line")
