"""The jobs over a folder of documents, against plain readings of what they promise."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.common import tokenizer_text
from tillroll.llm.decontamination import benchmark_contamination
from tillroll.llm.language_id import document_languages
from tillroll.llm.line_dedup import cleaned_document_lines
from tillroll.llm.near_duplicates import near_duplicate_documents
from tillroll.llm.packing import packed_pieces
from tillroll.llm.pages import page_texts
from tillroll.llm.token_counts import document_token_counts

BLANK = " \t\n\x0b\f\r"
DOCUMENTS = "doc_id long, text string, lang string, source string"
BENCHMARK = "item_id string, text string"


def made_up_texts() -> tuple[list[str | None], list[tuple[str | None, str | None]]]:
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]

    texts = [None, "", " \n\t\n", "one", "One", "\n\n", "x\x00y é\x85z"]
    # Lines that ten and nine documents hold.
    texts += [" ".join(words(30)) + "\n \tShared LINE\x0b\n" + ("nine only\r\n" if i < 9 else "\n\n") + words(1)[0] for i in range(10)]
    # Copies of 101 words, of which some in a row are others: both sides of 80 % common word pairs.
    for changed in range(8, 14):
        base = words(101)
        texts += [" ".join(base), " ".join([*words(changed), *base[changed:]]).upper()]
    # Thirteen words of an item in 260 and 261 words, twelve in few, an overlap, and a short item.
    item, other = words(15), words(13)
    texts += [" ".join(words(100) + item[:13] + words(n)) for n in (147, 148)]
    texts += [" ".join(words(3) + item[1:13] + words(3)), " -- ".join(words(3) + item + other).title(), "so It,goes! on " + words(1)[0]]
    texts += [" ".join(words(3000)), "same text here", "same text here"]
    return texts, [("b", " ".join(item)), ("a", "; ".join(other)), ("short", "It goes"), ("none", None), ("blank", " - "), ("a10", "it GOES")]


TEXTS, ITEMS = made_up_texts()


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="tillroll-run-")
    spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(TEXTS)], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, BENCHMARK).write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines_of_ten_documents_go(spark, folder):
    split = [(t or "").split("\n") for t in TEXTS]
    held = Counter(k for lines in split for k in {lower(x.strip(BLANK)) for x in lines})
    got = rows_by_id(cleaned_document_lines(spark, folder))
    for i, lines in enumerate(split):
        kept = [x for x in lines if not x.strip(BLANK) or held[lower(x.strip(BLANK))] < 10]
        assert (got[i].n_lines, got[i].n_dropped, got[i].kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert sum(r.n_dropped for r in got.values()) == 10


def test_token_counts(spark, folder):
    library = Tokenizer.from_str(tokenizer_text("byte_bpe_50k.json"))
    got = rows_by_id(document_token_counts(spark, folder))
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512)


def test_pieces_hold_every_id_once(spark, folder):
    library = Tokenizer.from_str(tokenizer_text("word_bpe_49k.json"))
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    pieces, sequences = {}, {}
    for r in packed_pieces(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))

    def end_of(parts):
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        return at
    assert {d: end_of(p) for d, p in pieces.items()} == {i: len(x) for i, x in enumerate(ids)}
    sizes = [end_of(sequences[s]) for s in range(len(sequences))]
    assert len(sizes) > 2 and set(sizes[:-1]) == {4096} and sizes[-1] <= 4096


def test_groups_of_near_copies(spark, folder):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = rows_by_id(near_duplicate_documents(spark, folder))
    for i, shingles in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(shingles), group[i], group[i] == i)
    assert 4 < sum(not r.kept for r in got.values()) < 8  # some of the six changed copies are too different


def test_benchmark_passages(spark, folder):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for name, text in ITEMS:
        words = words_of(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(name)
    got = rows_by_id(benchmark_contamination(spark, folder))
    for i, text in enumerate(TEXTS):
        words, hit, names = words_of(text), set(), set()
        for window, items in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= items
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(names), sha(",".join(sorted(names))))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert sorted(r.n_hit for r in got.values() if r.n_hit) == [2, 13, 13, 28]
    assert sum(r.contaminated for r in got.values()) == 3


@pytest.mark.parametrize("job", [cleaned_document_lines, document_token_counts, document_languages, packed_pieces,
                                 near_duplicate_documents, benchmark_contamination, page_texts])
def test_empty_tables(spark, scratch_dir, job):
    tables = {"documents": DOCUMENTS, "benchmark": BENCHMARK, "pages": "page_id long, url string, html string"}
    for name, columns in tables.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert job(spark, scratch_dir).collect() == []
