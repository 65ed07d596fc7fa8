"""Finding benchmark passages in documents by Wu-Manber multi-pattern search.

The patterns are all windows of consecutive benchmark words.  The search works
on words: it looks at the pair of words where a window could end, and a shift
table tells how far the next possible end lies.  Only pairs that end a window
(shift zero) lead to a bucket of candidates, chosen by their last and first
pairs, which are then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import free_name, stored, with_struct

# After lower-casing A to Z, words are runs of a-z, 0-9 and non-ASCII characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class WindowSearch:
    """All places of equally long word windows in a text."""

    def __init__(self, windows: dict[tuple[bytes, ...], set], size: int):
        self.size, self.block = size, min(2, size)
        self.skip = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple, list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, size + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.skip), size - end)
            self.buckets[window[-self.block:], window[:self.block]].append((window, items))

    def find(self, words: list[bytes]):
        """(first word, word after the last, items) of every occurrence."""
        end, size, block, skip, shift = self.size, self.size, self.block, self.skip, self.shift
        while end <= len(words):
            last = tuple(words[end - block:end])
            move = shift.get(last, skip)
            if not move:
                begin = end - size
                for window, items in self.buckets.get((last, tuple(words[begin:begin + block])), ()):
                    if window == tuple(words[begin:end]):
                        yield begin, end, items
                move = 1
            end += move


def searches(items: list[tuple[str | None, str | None]], size: int) -> list[WindowSearch]:
    """One search per window length: ``size``, and that of each shorter item."""
    windows: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for name, text in items:
        words = words_of(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[n][tuple(words[i:i + n])].add(name)
    return [WindowSearch(found, n) for n, found in sorted(windows.items())]


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 13, text: str = "text",
                  item: str = "item_id", item_text: str = "text", into: str = "passages",
                  block_bytes: int = 32 << 20) -> DataFrame:
    """Add ``into``: struct<n_words, spans, items> of every text.

    ``spans`` are the word ranges (first, after) that windows of ``size``
    benchmark words cover, merged where they overlap; ``items`` the ids, as
    sorted strings, of the items found.  An item with fewer words is one
    window; one without words matches nothing.  Null texts have no words; an
    item with a null id still covers words, but is not listed.

    The driver and each task hold at most about ``block_bytes`` of benchmark
    text at a time: with a larger benchmark, the rows are stored after each
    block and searched for the next.
    """
    total = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = docs
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == block)
        rows = [(r[0], r[1]) for r in part.select(F.col(item).cast("string"), item_text).distinct().collect()]
        shipped = docs.sparkSession.sparkContext.broadcast(rows)
        found = _find_block(found, shipped, size, text, into, block > 0)
        if block < blocks - 1:
            found = stored(found, "passages", compression="zstd")
            shipped.destroy()
    return found


def _find_block(docs: DataFrame, shipped: Broadcast, size: int, text: str, into: str, again: bool) -> DataFrame:
    def start():
        tables = searches(shipped.value, size)

        def work(texts, earlier=None):
            counts, spans, items = [], [], []
            before = earlier.to_pylist() if earlier is not None else [None] * len(texts)
            for value, old in zip(texts.to_pylist(), before):
                words, places, names = words_of(value), [], set()
                if old:
                    places += [(s["first"], s["after"]) for s in old["spans"]]
                    names.update(old["items"])
                for table in tables:
                    for begin, end, found in table.find(words):
                        places.append((begin, end))
                        names |= found
                merged: list[list[int]] = []
                for begin, end in sorted(places):
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([begin, end])
                counts.append(len(words))
                spans.append([{"first": a, "after": b} for a, b in merged])
                items.append(sorted(names - {None}))
            return [counts, spans, items]
        return work

    fields = "n_words long, spans array<struct<first: int, after: int>>, items array<string>"
    if not again:
        return with_struct(docs, into, fields, [text], start)
    added = free_name(docs, f"{into}_next")
    kept = [c for c in docs.columns if c != into]
    return with_struct(docs, added, fields, [text, into], start).select(*kept, F.col(added).alias(into))


def words_hit(spans: str | Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])


def is_contaminated(passages: str, share: float = 0.05) -> Column:
    """Whether benchmark passages cover at least ``share`` of a text's words."""
    hit = words_hit(F.col(passages)["spans"])
    return (hit > 0) & (hit >= F.lit(share).cast("decimal(9,6)") * F.col(passages)["n_words"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.col("passages.items")
    return found.select(
        "doc_id", "passages.n_words", words_hit("passages.spans").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated("passages").alias("contaminated"))
