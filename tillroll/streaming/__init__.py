"""Structured Streaming jobs: continuous loads and live aggregates.

All jobs read a file source, so they work the same on a folder that keeps
receiving files and on one that is complete; with an ``availableNow``
trigger a run processes what has arrived and stops.  Progress lives in a
checkpoint folder, so a stopped job resumes where it left off.

Outputs are exactly-once: either Spark's file sink, or ``foreachBatch``
writing each micro-batch to its own ``batch_id=<n>`` folder with overwrite,
so a batch replayed after a failure replaces its own earlier attempt.
"""
