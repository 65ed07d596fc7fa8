"""The trie of shared beginnings equals one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillroll.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, extra int"


def plain_trie(talks: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = set()
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        children = [s for s in below if len(s) == len(start) + 1]
        leaves = [s for s in below if not any(len(t) == len(s) + 1 and t[:len(s)] == s for t in below)]
        saved = sum((len(members[s]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", s[-1][1])) for s in below if s)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(start))
        found.add((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), len(children),
                   len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_a_plain_trie(spark, block):
    # Chat turns made up for the test.
    rng = random.Random(block)
    said = [("user", "hi  there"), ("assistant", ""), ("user", "one\ttwo three"), ("", "x")]
    talks = {0: [said[0]], 7: [], 8: []}
    for conv in range(10, 120):
        like = rng.choice(list(talks.values()))
        talks[conv] = like[:rng.randint(0, len(like))] + rng.choices(said, k=rng.choice([0, 1, 2, 9]))
    talks[5000] = talks[20] = talks[10]
    rows = [(conv, i if i else None, role or None, text or None, i) for conv, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 0, "user", "of no conversation", 0))
    ids = spark.createDataFrame([(c,) for c in [*talks, None, 7]], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, COLUMNS), ids, block=block).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_trie(talks)


def test_repeated_and_missing_rows(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert prefix_trie(empty).count() == 0
    assert [r[:6] for r in prefix_trie(empty, spark.createDataFrame([(3,)], "conv_id long")).collect()] == [(3, 0, None, 1, 0, 1)]
    # The same turn delivered twice is two turns.
    twice = spark.createDataFrame([(1, 0, "user", "a b", 0)] * 2 + [(2, 0, "user", "a b", 0)], COLUMNS)
    assert {r[:7] for r in prefix_trie(twice).collect()} == {
        (1, 0, None, 2, 1, 1, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 1, 0, 1, 0)}
