"""Helpers that the corpus operators share."""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from ..session import checkpoint_root

SLICE = 256  # rows that a Python worker handles at a time

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_struct(df: DataFrame, into: str, fields: str, read: list[str],
                start: Callable[[], Callable[..., list]]) -> DataFrame:
    """Add the struct column ``into``, computed in Python batch by batch.

    ``start`` runs once per task and returns a function that takes the columns
    ``read`` as Arrow arrays and returns one array or list per field of
    ``fields`` (a DDL string).  A column already named ``into`` is replaced;
    all others pass through.
    """
    kept = [c for c in df.columns if c != into]
    struct = StructType.fromDDL(fields)
    schema = StructType([*(df.schema[c] for c in kept), StructField(into, struct)])
    names = df.columns

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in struct.fields]
        arrow = [pa.field(f.name, kind) for f, kind in zip(struct.fields, kinds)]
        # Workers remember many small objects, none of them in cycles: look through them rarely.
        gc.set_threshold(200_000, 50, 50)
        work = start()
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            values = work(*(batch.column(names.index(c)) for c in read))
            values = [v.cast(kind) if isinstance(v, pa.Array) else pa.array(v, kind)
                      for v, kind in zip(values, kinds)]
            made = pa.StructArray.from_arrays(values, fields=arrow)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(names.index(c)) for c in kept), made], names=[*kept, into])

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended while the table has such a column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only.  ``lower`` does the same and is faster where a
    text has one byte per character."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def fingerprint(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes of the columns, nulls included."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit(0x5BD1E995), *columns)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it
    inside a higher-order function."""
    return F.transform(F.array(value), body)[0]


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder in the shared storage that nothing else uses."""
    return f"{checkpoint_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, by: str | None = None, **options) -> DataFrame:
    """Write a step's rows to the shared folder and read them back, so that
    later steps neither repeat it nor depend on the executors that ran it.
    ``by`` names the last column, to store its values in folders of their own."""
    folder = new_folder(df.sparkSession, job)
    df.write.options(**options).parquet(folder, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file (a few MB), read once where the job is
    planned and shipped to the tasks.  ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
