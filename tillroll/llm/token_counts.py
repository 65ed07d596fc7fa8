"""Number of tokens of every text, without building the tokens.

The tokenizer's merges are compiled into a transducer whose transitions carry
token counts (:mod:`.bpe`).  A text is cut into chunks; each chunk becomes a
map from the state before it to the state after it and the tokens emitted
between, and the maps of neighbouring chunks are composed pairwise, as in a
parallel prefix scan.  A space between two visible characters always starts a
new piece, whatever came before, so a chunk's map needs only three parts: the
text before its first such space, which is where the state before it matters,
the count up to its last one, and the text after that.
"""

from __future__ import annotations

import json
import re

import regex
from pyspark.sql import DataFrame, SparkSession

from .bpe import MergeTransducer
from .common import tokenizer_text, with_struct

CHUNK = 1 << 20       # characters
KNOWN_PIECES = 400_000  # remembered counts of pieces in a worker
IRREGULAR = 1 << 50   # stands for a piece whose count depends on its neighbours

# How the byte-level pre-tokenizer splits text into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BORDER = regex.compile(r"(?<=\P{White_Space})(?= \P{White_Space})")


class TokenCounter:
    """Counts as the tokenizer of ``text`` (a tokenizer file's content) does,
    without added begin and end tokens; its special strings inside a text are
    one token each."""

    def __init__(self, text: str, chunk: int = CHUNK):
        self.transducer = MergeTransducer(text)
        special = sorted((t["content"] for t in json.loads(text)["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.words = regex.compile(WORDS)
        self.chunk = chunk
        self.pieces = _Counts(self._piece)

    def _piece(self, piece: str) -> int:
        """Tokens of " piece", or IRREGULAR if it has white space at an end."""
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return IRREGULAR
        if piece[-1] in ".," and piece[-2:-1].isalpha():  # the mark is a word of its own
            return self.pieces[piece[:-1]] + 1
        return self._by_word(" " + piece)

    def _by_word(self, text: str) -> int:
        return sum(self.transducer.count(w.encode("utf-8", "replace")) for w in self.words.findall(text))

    def closed(self, text: str) -> int:
        """Tokens of a text that no neighbour changes."""
        if not text:
            return 0
        first, *rest = text.split(" ")
        total = sum(map(self.pieces.__getitem__, rest))
        if total >= IRREGULAR or not first or first[0].isspace() or first[-1].isspace():
            return self._by_word(text)
        return total + self._by_word(first)

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(text before the first border, tokens between, text after the last
        border); without a border all text comes first and the count is None."""
        first = BORDER.search(chunk)
        if not first:
            return chunk, None, ""
        last = first.start()
        at = len(chunk)
        while at > last:  # the last border lies at one of the last spaces
            at = chunk.rfind(" ", last, at)
            if BORDER.match(chunk, at):
                last = at
                break
        return chunk[:first.start()], self.closed(chunk[first.start():last]), chunk[last:]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks together."""
        if b[1] is None:
            return (a[0], a[1], a[2] + b[0]) if a[1] is not None else self.chunk_map(a[0] + b[0])
        if a[1] is None:
            head, between, tail = self.chunk_map(a[0] + b[0])
            return head, (between or 0) + self.closed(tail) + b[1], b[2]
        return a[0], a[1] + self.closed(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._scan, parts))

    def _scan(self, text: str) -> int:
        if len(text) <= self.chunk:
            return self.closed(text)
        maps = [self.chunk_map(text[i:i + self.chunk]) for i in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        head, between, tail = maps[0]
        return self.closed(head) + (between or 0) + self.closed(tail)


class _Counts(dict):
    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) > KNOWN_PIECES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_ready: dict[int, TokenCounter] = {}  # a worker process serves many tasks


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 512,
                 into: str = "tokens") -> DataFrame:
    """Add ``into``: struct<n_bytes, n_tokens, over_limit> of every text.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  A null or
    empty text has no bytes and no tokens; repeated rows each get their counts;
    an existing column named ``into`` is replaced.
    """
    def start():
        key = hash(tokenizer)
        if key not in _ready:
            _ready[key] = TokenCounter(tokenizer)
        counter = _ready[key]

        def work(texts):
            values = [t or "" for t in texts.to_pylist()]
            tokens = [counter.count(t) for t in values]
            return [[len(t.encode("utf-8", "replace")) for t in values], tokens, [n > limit for n in tokens]]
        return work

    return with_struct(docs, into, "n_bytes long, n_tokens long, over_limit boolean", [text], start)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_text("byte_bpe_50k.json", tokenizer_dir))
    return counted.select("doc_id", "tokens.*")
