"""Operators that read every text once: tokens, benchmark passages, packing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.common import tokenizer_text
from tillroll.llm.decontamination import find_passages, is_contaminated, words_hit, words_of
from tillroll.llm.packing import pack
from tillroll.llm.token_counts import TokenCounter, count_tokens

# Made up for the tests: odd white space, contractions, special strings, other scripts.
BITS = ["a", "b c", " ", "  ", "\n", "\t", "é", "'s", "I'll", "<|endoftext|>", "12", "½", "　",
        "\x1c", "\x85", "?!", "end.", "É,", "e\u0301.", "İ", " the", " of", "日本", "\U0001F600", "\r\n", "​", "thing", "A"]


def odd_texts(n: int, seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " ", *("".join(rng.choices(BITS, k=rng.randint(0, 50))) for _ in range(n)),
            "same text", "same text", "x" * 3000 + " of" * 3000]


def table(spark, texts, columns="doc_id long, text string, tokens int, extra string"):
    return spark.createDataFrame([(i, t, None, "kept") for i, t in enumerate(texts)], columns)


def test_token_counts_equal_the_library(spark):
    texts = odd_texts(300)
    content = tokenizer_text("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    got = {r.doc_id: r for r in count_tokens(table(spark, texts), content).collect()}
    for i, text in enumerate(texts):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].tokens.n_bytes, got[i].tokens.n_tokens) == (len((text or "").encode()), tokens)
        assert got[i].tokens.over_limit == (tokens > 512) and got[i].extra == "kept"


@pytest.mark.parametrize("chunk", [1, 2, 5, 64])
def test_chunk_maps_compose(chunk):
    content = tokenizer_text("byte_bpe_50k.json")
    whole, cut = TokenCounter(content), TokenCounter(content, chunk=chunk)
    for text in odd_texts(150, seed=chunk)[1:-1]:
        assert cut.count(text) == whole.count(text)


def test_pack_is_an_exact_round_trip(spark):
    texts = odd_texts(120, seed=3)
    content = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    rows = pack(table(spark, texts).repartition(5), content, end_id=2, length=64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)} and all(len(r.ids) == 4 * r.length for r in pieces)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sorted(ends) == list(range(len(ends))) and set([ends[s] for s in sorted(ends)][:-1]) == {64}
    assert pack(table(spark, []), content).count() == 0


def brute_force_hits(text, items, size=13):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        pattern = words_of(item)
        n = min(size, len(pattern))
        for i in range(len(pattern) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == pattern[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(name)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("block_bytes", [32 << 20, 400])
def test_passages_equal_a_brute_force_search(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = ["a", "b", "É", "c3"]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 4, 13, 20])))) for i in range(25)]
    items = [(k, t) for k, t in items if len(t) != 1] + [(None, "x " * 13), ("n", None), ("d", items[3][1])]
    texts = [None, "", "-- !", *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(80))]
    texts += [f"{rng.choice(items[:-3])[1].upper()}, {'z ' * n}x" for n in range(40)] + ["X. " * 15] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("passages", F.lit("replaced"))
    found = find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    rows = found.select("doc_id", "passages", words_hit("passages.spans").alias("hit"),
                        is_contaminated("passages").alias("bad")).collect()
    for r in rows:
        n, hit, names = brute_force_hits(texts[r.doc_id], items)
        assert (r.passages.n_words, r.hit, r["passages"]["items"]) == (n, hit, names)
        assert r.bad == (hit > 0 and 20 * hit >= n)

