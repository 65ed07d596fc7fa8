"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The model is trained
with follow-the-regularised-leader (FTRL-proximal) under an elastic-net
penalty, which leaves most weights at zero, and its probabilities are then
calibrated with a temperature on texts that training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import with_struct

BUCKETS = 1 << 14
BLOCK = 1 << 18  # characters counted at a time
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the 1- to 3-grams of the lower-cased text, by hash bucket."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(points), BLOCK):
        block = points[at:at + BLOCK + 2]  # the n-grams that start in the block
        grams = block[:BLOCK] + np.uint64(1)
        for n in range(3):
            if n:
                grams = grams[:len(block) - n] * np.uint64(0x100000001B3) + block[n:n + len(grams)] + np.uint64(1)
            mixed = grams * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(50)).astype(np.intp), minlength=BUCKETS)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one, with damped counts."""
    values = np.log1p(counts) * idf
    return values / max(float(np.linalg.norm(values)), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        chances = softmax(self.logits(rows) / self.temperature)
        best = chances.argmax(axis=1)
        return [self.languages[i] for i in best], chances[np.arange(len(best)), best].astype(np.float64)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3,
               alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05) -> np.ndarray:
    """Weights (buckets x classes) from sparse examples (buckets, values, class)."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def solve(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, values, label = examples[i]
            w = solve(z[at], n[at])
            error = softmax(values @ w)
            error[label] -= 1.0
            gradient = values[:, None] * error
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return solve(z, n).astype(np.float32)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    rows = np.arange(len(labels))
    loss = {t: -np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() for t in np.geomspace(0.05, 10, 60)}
    return float(min(loss, key=loss.get))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       docs_per_language: int = 600) -> LanguageModel:
    """Train on the rows whose text and language are known.

    N-gram document frequencies cover all of them.  The classifier itself is
    fitted to about ``docs_per_language`` rows of each language, chosen by a
    hash of ``key``; a fifth of those is held back for the temperature.
    Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text <> '' and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS, 0), np.float32))

    def frequencies(batches):
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in batch.column(0):
                found += ngram_counts(t.as_py()) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(found)], ["bucket", "n"])

    counted = rows.select("text").mapInArrow(frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency = np.zeros(BUCKETS)
    for r in counted.collect():  # one row per bucket
        frequency[r.bucket] = r.n
    idf = (np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1).astype(np.float32)

    def vectors(batches):
        for batch in batches:
            made = [weighted(ngram_counts(t.as_py()), idf) for t in batch.column(0)]
            at = [np.flatnonzero(v).astype("<u2") for v in made]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([i.tobytes() for i in at], pa.binary()),
                 pa.array([v[i].astype("<f4").tobytes() for v, i in zip(made, at)], pa.binary())],
                ["lang", "draw", "at", "value"])

    draw = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    shares = labelled.sparkSession.createDataFrame(
        [(k, docs_per_language / n) for k, n in sizes.items()], "lang string, share double")
    sample = (rows.withColumn("draw", draw).join(F.broadcast(shares), "lang").where("draw < share")
              .select("text", "lang", (F.col("draw") / F.least("share", F.lit(1.0))).alias("draw"))
              .mapInArrow(vectors, "lang string, draw double, at binary, value binary").collect())
    sample.sort(key=lambda r: (r.draw, r.lang))
    number = {name: i for i, name in enumerate(languages)}
    examples = [(np.frombuffer(r["at"], "<u2"), np.frombuffer(r.value, "<f4"), number[r.lang]) for r in sample]
    held = max(1, len(examples) // 5)
    weights = train_ftrl(examples[held:] or examples, len(languages))
    logits = np.stack([v @ weights[i] for i, v, _ in examples[:held]]) if examples else np.zeros((0, len(languages)))
    known = np.array([label for _, _, label in examples[:held]], int)
    return LanguageModel(languages, idf, weights, best_temperature(logits, known) if len(known) > 20 else 1.0)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add ``into``: struct<lang, score> predicted from the whole text.

    ``lang`` is one of the model's languages, or ``und`` with score 0 where the
    text is null or has no letter, or the model knows no language.  A column
    already named ``into`` is replaced; other columns pass through.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred KB

    def start():
        model = shipped.value

        def work(texts):
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for begin in range(0, len(texts), 64):
                part = [t.as_py() or "" for t in texts[begin:begin + 64]]
                rows = [i for i, t in enumerate(part) if model.languages and LETTER.search(t)]
                if rows:
                    found, score = model.predict(np.stack([weighted(ngram_counts(part[i]), model.idf) for i in rows]))
                    for i, name, s in zip(rows, found, score):
                        names[begin + i], scores[begin + i] = name, s
            return [names, scores]
        return work

    return with_struct(docs, into, "lang string, score double", [text], start)


def is_held_out(key: str = "doc_id"):
    """A fixed quarter of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.where(~is_held_out()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
