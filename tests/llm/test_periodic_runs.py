"""Periodic runs equal those found by trying every period."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.periodic_runs import find_runs, lyndon_lengths, run_report


def plain_runs(words: list, exponent: int, length: int) -> list[tuple]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - at + period
            run = words[at:at + size]
            smallest = not any(run[q:] == run[:-q] for q in range(1, period))
            if end > at and size >= max(length, exponent * period) and smallest:
                found.append((at, size, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[int]:
    kinds = rng.choice([1, 2, 3, 5, 30])
    words = [rng.randrange(kinds) for _ in range(rng.randint(0, 50))]
    root = words[:rng.randint(1, 6)]
    return words[:rng.randint(0, 10)] + root * rng.randint(0, 7) + root[:rng.randint(0, 5)] + words


def test_grouping_gives_the_longest_lyndon_words():
    rng = random.Random(1)
    for words in (repetitive(rng) for _ in range(300)):
        n = len(words)
        want = [next((j for j in range(i + 1, n) if words[j:] < words[i:]), n) - i for i in range(n)]
        assert lyndon_lengths(words, 30) == want


@pytest.mark.parametrize("exponent, length", [(4, 6), (2, 2), (3, 7)])
def test_runs_equal_a_search_over_all_periods(spark, exponent, length):
    rng = random.Random(exponent)
    texts = [None, "", " \n ", "a " * 3000, "A a " * 20, "é é " * 9, "same " * 8, "same " * 8]
    texts += [rng.choice([" ", "\t\n"]).join(map(str, repetitive(rng))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("periodic", F.lit("replaced"))
    rows = find_runs(docs, exponent=exponent, length=length).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        want = plain_runs(words, exponent, length)
        assert [tuple(x) for x in r.periodic.runs] == want and r.periodic.n_words == len(words)
        dropped = {i for start, size, period in want for i in range(start + period, start + size)}
        assert r.periodic.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert find_runs(docs.limit(0)).count() == 0


def test_report_names_the_most_repetitive_run(spark):
    texts = ["a " * 6 + "x " + "b c " * 6, "b c " * 4 + "x " + "d e " * 4, "a b c", None]
    rows = run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: r for r in rows}
    assert got[0][1:6] == (2, 0, 6, 1, 6000) and got[1][1:6] == (2, 0, 8, 2, 4000)
    assert got[2][1:6] == (0, None, None, None, None)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[2].runs_sha256 == got[3].runs_sha256 == got[3].collapsed_sha256 == empty
