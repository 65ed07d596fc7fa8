"""Quality rules: repetition counts, and how far a text's characters and common
words are distributed from those of natural language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import let, stored

BLANKS = "\\x20\\x09-\\x0D"
WINDOW = 8

# Counted character classes; the bin for the rest holds a to z.
CHARACTER_BINS = {
    "upper": "[A-Z]", "digit": "[0-9]", "sign": "[\\x21-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]",
    "latin": "[\\x{80}-\\x{24F}]", "other": "[\\x{250}-\\x{10FFFF}]", "blank": None,
}


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANKS}]+"))


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in a text."""
    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: let(F.sort_array(F.transform(F.filter(
            p, lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])), total))

    def total(starts: Column) -> Column:  # each window adds what the next one does not cover
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(
            F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found))))


def common_languages(docs: DataFrame, lang: str, min_share: float) -> list[str]:
    """Languages with at least ``min_share`` of the labelled documents."""
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"))
    least = min_share * labelled.count()
    return sorted(r.lang for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") >= least).collect())


def common_words(docs: DataFrame, text: str, lang: str, languages: list[str], per_language: int) -> list[str]:
    """The ``per_language`` words that most documents of each language hold."""
    words = docs.where(F.col(lang).isin(languages)).select(
        F.col(lang).alias("lang"), F.explode(F.array_distinct(words_of(F.col(text)))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")  # cut to the first rows before the shuffle
    ranked = words.groupBy("lang", "word").agg(F.count("*").alias("n")).withColumn("place", F.row_number().over(order))
    return sorted({r.word for r in ranked.where(F.col("place") <= per_language).collect()})


def text_counts(text: Column, word_bins: list[str]) -> Column:
    """All counts of one text, as a struct; ``common`` holds those of ``word_bins``."""
    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(f"[^{BLANKS}]"))
        common = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(word_bins)), "  "), F.lit(" "))
        in_words = F.length(F.array_join(words, ""))
        letters = [F.regexp_count(text, F.lit(p)) if p else F.length(text) - in_words for p in CHARACTER_BINS.values()]
        return F.struct(
            F.size(words).cast("long").alias("n_words"), in_words.cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.length(text).alias("n_chars"),
            F.array(*letters).alias("characters"),
            let(common, lambda s: F.array(*(
                ((F.length(s) - F.length(F.replace(s, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("int")
                for w in word_bins)).cast("array<int>")).alias("common"))
    return let(words_of(text), counts)


def shares(counts: Column, total: Column) -> Column:
    """Counts as shares of ``total``, with a last bin for what they leave."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts.cast("array<double>"), F.array(rest.cast("double"))),
                       lambda n: n / F.greatest(total, F.lit(1)))


def jensen_shannon(shares_: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between two distributions."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares_, F.array(*map(F.lit, reference)), lambda p, q: half(p, q) + half(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def language_references(counts: DataFrame, languages: list[str], n_words: int, min_words: int) -> list[tuple[list[float], list[float]]]:
    """Character and common-word distributions of each language, over all its
    documents; one row per language comes to the driver."""
    sums = [F.sum(F.get(F.col(c), F.lit(i))).alias(f"{c}{i}")
            for c, bins in (("characters", len(CHARACTER_BINS)), ("common", n_words)) for i in range(bins)]
    rows = (counts.where(F.col("lang").isin(languages) & (F.col("n_words") >= min_words))
            .groupBy("lang").agg(F.sum("n_chars").alias("chars"), F.sum("n_words").alias("words"), *sums).collect())
    def filled(values, total):
        return [v / total for v in values] + [1 - sum(values) / total]
    return [(filled([r[f"characters{i}"] for i in range(len(CHARACTER_BINS))], r.chars),
             filled([r[f"common{i}"] for i in range(n_words)], r.words)) for r in rows]


def judge_quality(docs: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang",
                  min_words: int = 80, max_characters: float = 0.24, max_common: float = 0.318,
                  words_per_language: int = 20, min_share: float = 0.001) -> DataFrame:
    """One row per document with its counts and verdict.

    ``base_failed``: fewer than 20 words, or more than 30 % of the words in
    repeated windows.  Other texts are kept if, against the nearest reference
    language, the Jensen-Shannon distances of character classes and common
    words are within the limits.  Texts under ``min_words`` words are too short
    for the distance of common words and need only pass the other.

    The references come from the documents labelled in column ``lang``: every
    language with at least ``min_share`` of them gives its distributions and the
    ``words_per_language`` words that most of its documents hold.  Texts
    labelled with a rarer language have nothing to be compared with and pass;
    without any reference, both distances are 0.  Null texts count as empty; null
    keys and repeated rows are judged like any other; other columns of ``docs``
    are ignored.
    """
    languages = common_languages(docs, lang, min_share)
    word_bins = common_words(docs, text, lang, languages, words_per_language)
    value = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), text_counts(value, word_bins).alias("c"))
    counted = stored(counted.select("key", "lang", "c.*"), "quality-counts")
    references = language_references(counted, languages, len(word_bins), min_words)
    characters = shares(F.col("characters"), F.col("n_chars"))
    common = shares(F.col("common"), F.col("n_words"))
    none = F.lit(0.0)
    far = [let(characters, lambda x: F.least(none + 1, *(jensen_shannon(x, r[0]) for r in references)))
           if references else none,
           let(common, lambda x: F.least(none + 1, *(jensen_shannon(x, r[1]) for r in references)))
           if references else none]
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": base, "character_distance": far[0], "common_distance": far[1]})
    rare = F.coalesce(~F.col("lang").isin(languages), F.lit(False))
    natural = rare | (F.col("character_distance") <= max_characters) & (
        (F.col("n_words") < min_words) | (F.col("common_distance") <= max_common))
    return judged.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & natural).alias("kept"),
                         "character_distance", "common_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the quality verdict of every document."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
