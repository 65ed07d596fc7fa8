"""From raw documents to packed training sequences.

Five stages follow one another.  Each takes what the one before it kept, and
its result is written as Parquet in the shared folder before the next reads it:

1. ``language``: drop documents whose language cannot be told.
2. ``lines``: take out lines that ten or more documents repeat.
3. ``near_duplicates``: keep one document of each group of near copies.
4. ``decontamination``: drop documents that hold benchmark passages.
5. ``packing``: cut all texts into token sequences of 4096.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.common import free_name, stored
from tillroll.llm.decontamination import find_passages, is_contaminated
from tillroll.llm.language_id import UNKNOWN, fit_language_model, identify_language
from tillroll.llm.line_dedup import BLANK, drop_repeated_lines
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import piece_report


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter in their text; without any labelled document, none.

    Text in a language that no document is labelled with passes as the nearest
    known one, however low its score.  Null texts go; repeated rows stay.
    """
    into = free_name(docs, "language")
    found = identify_language(docs, fit_language_model(docs), into=into)
    return found.where(F.col(into)["lang"] != UNKNOWN).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their own lines only.

    A document goes if lines were dropped and only blank ones are left; a null,
    empty or blank text that lost none stays.  Rows equal in id and text are
    treated alike.
    """
    into = free_name(docs, "lines")
    kept = F.col(into)["kept"]
    found = drop_repeated_lines(docs, into=into).where((F.col(into)["n_dropped"] == 0) | (F.btrim(kept, F.lit(BLANK)) != ""))
    changed = {"text": kept}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(kept).cast(docs.schema["n_chars"].dataType)
    return found.select(*(F.when(F.col(into)["n_dropped"] > 0, changed[c]).otherwise(F.col(c)).alias(c)
                          if c in changed else c for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the lowest id.

    Texts without words and rows without an id are no one's copies and stay;
    rows that share an id count as one document and stay or go together.
    """
    into = free_name(docs, "group")
    return near_duplicate_groups(docs, into=into).where(F.col(into)["kept"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth; null
    and empty texts stay, and so does everything without a benchmark."""
    into = free_name(docs, "passages")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into=into)
    return found.where(~is_contaminated(into)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens.  A null or empty
    text is its end token alone; repeated rows are packed each."""
    return piece_report(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
