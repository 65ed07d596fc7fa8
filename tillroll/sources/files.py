"""Readers of delimited text files.

These are the file counterparts of :mod:`tillroll.sources.feeds`: a header
CSV with a declared, inferred or all-string schema, and headerless
pipe-delimited files, in any encoding Spark's CSV reader supports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_typed(spark: SparkSession, path: str, schema: StructType | str,
              date_format: str = "yyyy-MM-dd", encoding: str = "UTF-8") -> DataFrame:
    """Header CSV with a declared schema; unparseable values become NULL."""
    return (spark.read.schema(schema)
            .option("header", True).option("mode", "PERMISSIVE")
            .option("dateFormat", date_format).option("encoding", encoding)
            .csv(path))


def csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Header CSV with column types inferred from the values (an extra pass)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("encoding", encoding).csv(path))


def csv_strings(spark: SparkSession, path: str, casts: Mapping[str, str] | None = None,
                encoding: str = "UTF-8") -> DataFrame:
    """Header CSV read as strings, then cast column by column with
    ``try_cast`` (NULL when a value does not convert)."""
    df = spark.read.option("header", True).option("encoding", encoding).csv(path)
    for name, sql_type in (casts or {}).items():
        df = df.withColumn(name, F.col(name).try_cast(sql_type))
    return df


def delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|",
              encoding: str = "UTF-8",
              timestamp_format: str = "yyyy-MM-dd HH:mm:ss.S") -> DataFrame:
    """Headerless delimited text with a declared schema."""
    return (spark.read.schema(schema).option("sep", sep).option("header", False)
            .option("encoding", encoding).option("mode", "PERMISSIVE")
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format)
            .csv(path))


def text_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The lines of a text file (or folder of part files) as column ``line``.

    Only a line feed ends a line; carriage returns and other separators stay
    in it, and an empty line is one.  ``encoding`` is one in which a line feed
    is the single byte 10.
    """
    lines = spark.read.option("lineSep", "\n").schema("line string").text(path)
    if encoding.upper() in ("UTF-8", "UTF8"):
        return lines
    return lines.select(F.decode(F.col("line").cast("binary"), encoding).alias("line"))


def csv_lines_inferred(lines: DataFrame, header: str, folder: str,
                       sep: str = ",") -> DataFrame:
    """Lines of one header CSV file (column ``text``) read back through
    Spark's CSV reader with inferred types.

    The lines are written once as text files under ``folder`` (header lines
    removed) and read with ``inferSchema``; the header supplies the column
    names.  Inference is Spark's own: a column becomes a date, number or
    string according to all of its values.
    """
    spark = lines.sparkSession
    body = lines.where(F.col("text") != header).select("text")
    body.write.mode("overwrite").text(f"{folder}/delivered")
    # Inference counts the columns of the first line, so every line first gets
    # the header's columns.
    names = header.split(sep)
    fields = ", ".join(f"`{n}` string" for n in names)
    even = spark.read.schema(fields).option("sep", sep).csv(f"{folder}/delivered")
    even.write.mode("overwrite").option("sep", sep).csv(f"{folder}/even")
    df = (spark.read.option("header", False).option("inferSchema", True).option("sep", sep)
          .option("dateFormat", "yyyy-MM-dd").csv(f"{folder}/even"))
    return df.toDF(*names) if df.columns else spark.createDataFrame([], fields)
