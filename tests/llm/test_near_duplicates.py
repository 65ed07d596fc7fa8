"""Near duplicates against all pairs of small sets."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import near_duplicates
from tillroll.llm.near_duplicates import connected_components, near_duplicate_groups


def shingle_set(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    n = min(size, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(rows, size):
    sets = {k: shingle_set(t, size) for k, t in rows}
    lowest = {k: k for k in sets}

    def root(k):
        while lowest[k] != k:
            k = lowest[k]
        return k
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                a_root, b_root = root(a), root(b)
                lowest[max(a_root, b_root)] = min(a_root, b_root)
    return {k: (len(sets[k]), root(k)) for k in sets}


def family(rng, size, words, changes):
    base = [f"w{rng.randrange(400)}" for _ in range(words)]
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(words)] = f"x{rng.randrange(10 ** 6)}"
        yield " ".join(copy)


@pytest.mark.parametrize("size,block", [(2, 2048), (2, 16), (5, 2048)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(near_duplicates, "BY_LEADER", block // 4)  # large families are parted among tasks
    rng = random.Random(size * block)
    texts = [None, "", " \n", "one", "ONE", "É a", "é a", "a b", "a b", "a\tB"]
    for n, words, changes in ((90, 120, 16), (20, 40, 5), (12, 300, 50), (1, 50, 0), (1, 60, 0), (4, 3, 1)):
        texts += family(rng, n, words, changes)
    texts += [texts[15]] * 30 + [" ".join(str(rng.random()) for _ in range(80)) for _ in range(20)]
    rng.shuffle(texts)
    rows = [(7 * i % 10007, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, node int, component string")
    got = near_duplicate_groups(docs, size=size, block=block).collect()
    assert len(got) == len(rows)
    want = brute_force(rows, size)
    assert {r.doc_id: (r.group.n_shingles, r.group.component_id) for r in got} == want
    assert all(r.group.kept == (r.group.component_id == r.doc_id) for r in got)


def test_null_and_repeated_keys(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f"), (4, "other words")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.group.component_id or -1, r.group.kept) for r in got) == [
        (-1, -1, True), (3, 3, True), (3, 3, True), (4, 4, True), (9, 3, False)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(300, 290), (290, 310), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 290: 290, 300: 290, 310: 290}
