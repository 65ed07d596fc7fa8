"""Line dedup against a plain count of line keys."""

from __future__ import annotations

import random
from collections import Counter

from tillroll.llm.line_dedup import drop_repeated_lines

BLANK = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def test_lines_of_many_documents_go(spark):
    rng = random.Random(2)
    common = ["Menu", " menu\t", "ÉTÉ", "été", "", "  ", "Read more", "x", "\x1funit"]
    texts = [None, "", "\n", *("\n".join(rng.choices(common, k=rng.randint(1, 6)) + [str(rng.random())] * rng.randint(0, 2))
                               for _ in range(60)), "Menu\nMENU", "all\nall\nall"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    rows += [(None, "Menu\nown", "clash", 1), (5, texts[5], "clash", 1)]  # a null key, and a row given twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, d1 int")
    got = drop_repeated_lines(docs, min_docs=10, batches=3).collect()
    holders = Counter(k for _, t in {(r[0], r[1]) for r in rows} for k in {key(x) for x in (t or "").split("\n")})
    assert len(got) == len(rows)
    for r in got:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if not key(x) or holders[key(x)] < 10]
        assert (r.lines.n_lines, r.lines.n_dropped, r.lines.kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert r.d1 == 1


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
