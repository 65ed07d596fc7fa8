"""Every stage of the corpus pipeline on small tables, and all of them in a row."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, columns=COLUMNS):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], columns)


def kept(stage, spark, texts, folder=""):
    return Counter((r.doc_id, r.text) for r in stage(spark, table(spark, texts), folder).collect())


def test_language_drops_texts_without_letters(spark):
    texts = [(1, "the cat and the dog"), (2, "12 -- 3"), (3, None), (4, ""), (5, "a b"), (5, "a b")]
    assert kept(pipeline.known_language, spark, texts) == Counter({(1, texts[0][1]): 1, (5, "a b"): 2})


def test_lines_of_ten_documents_go(spark):
    notice = " All rights reserved\t"
    texts = [(i, f"{notice}\nown {i}") for i in range(8)] + [(8, f"\x0b\n{notice}\n \t"), (9, notice.upper()), (10, None), (11, " ")]
    assert kept(pipeline.without_repeated_lines, spark, texts) == Counter([*((i, f"own {i}") for i in range(8)), (10, None), (11, " ")])
    nine = texts[:9]
    assert kept(pipeline.without_repeated_lines, spark, nine) == Counter(nine)
    changed = pipeline.without_repeated_lines(spark, table(spark, texts), "").where("doc_id = 3").first()
    assert changed.n_chars == 5
    without = pipeline.without_repeated_lines(spark, table(spark, texts).drop("n_chars"), "")
    assert without.columns == ["doc_id", "text", "lang", "source"] and without.count() == 10


def test_one_of_each_group_of_near_copies_stays(spark):
    words = [f"w{i}" for i in range(100)]
    near, far = [*words[:99], "other"], [w if i % 10 else "x" for i, w in enumerate(words)]
    texts = [(7, " ".join(words)), (3, " ".join(near)), (5, " ".join(far)), (9, " ".join(words)), (1, None), (2, "")]
    assert set(kept(pipeline.without_near_duplicates, spark, texts)) == {texts[1], texts[2], texts[4], texts[5]}


def test_documents_with_benchmark_passages_go(spark, scratch_dir):
    question = " ".join(f"q{i}" for i in range(13))
    spark.createDataFrame([("a", question), ("b", None)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    filler = " ".join(["word"] * 247)
    texts = [(1, question.upper()), (2, f"{filler} {question}"), (3, f"{filler} word {question}"), (4, None), (5, question[:-4])]
    # 13 of 260 words are a twentieth, 13 of 261 are less.
    assert set(kept(pipeline.without_benchmarks, spark, texts, scratch_dir)) == set(texts[2:])


def test_stages_pass_an_empty_table(spark, sf001):
    empty = table(spark, [])
    for name, stage in pipeline.STAGES:
        result = stage(spark, empty, sf001)
        assert result.count() == 0 and (name == "packing" or result.schema == empty.schema)


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_whole_pipeline_packs_what_the_stages_keep(spark, request, name):
    folder = request.getfixturevalue(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} <= {r.doc_id for r in docs.select("doc_id").collect()} and pieces
    lengths = Counter()
    for r in pieces:
        lengths[r.sequence_id] += r.length
    assert set([lengths[s] for s in sorted(lengths)][:-1]) <= {4096}
