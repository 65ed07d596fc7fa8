"""Concatenate-and-cut packing of documents into fixed-length sequences.

All documents form one stream of token ids, each closed by an end token, and
the stream is cut every ``length`` ids.  Where a document lies in the stream
follows from prefix sums in two passes: within a partition while its texts are
tokenized, then over the partitions' totals.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import stored, tokenizer_text, with_struct

KNOWN_WORDS = 500_000  # encodings remembered in a worker, and as many older ones


class WordEncoder:
    """Token ids of whole texts, as ``tokenizers`` gives them without added
    begin and end tokens.

    The tokenizer must treat white space as a mere separator and part letters
    from signs.  Then a text's ids are those of its words one after the other,
    and each word is encoded once while it is remembered.
    """

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.lowers_case = '"Lowercase"' in text
        # For words that are lower-cased and composed beforehand.
        self.plain = Tokenizer.from_str(json.dumps(json.loads(text) | {"normalizer": None}))
        self.size = self.tokenizer.get_vocab_size()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        data = text.encode("utf-8", "replace")
        # The tokenizer lower-cases all but special strings such as <|endoftext|>.
        words = (data.lower() if self.lowers_case and b"<|" not in data else data).split()
        if len(self.known) > KNOWN_WORDS:  # words that still occur come back from the older ones
            self.known, self.older = {}, self.known
        new = self._unknown(set(words))
        # A mark after a letter is a token of its own.
        marked = [w for w in new if w[-1:] in (b".", b",") and w[-2:-1].isalpha()]
        if marked:
            new = self._unknown({*new, *(w[:-1] for w in marked), b".", b","}.difference(marked))
        for i in range(0, len(new), 1024):
            self._learn(new[i:i + 1024])
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]
        return b"".join(map(self.known.__getitem__, words))

    def _unknown(self, words: set[bytes]) -> list[bytes]:
        new = []
        for word in words.difference(self.known):
            ids = self.older.get(word)
            if ids is None:
                new.append(word)
            else:
                self.known[word] = ids
        return new

    def _learn(self, words: list[bytes]) -> None:
        """Encode words together and part their ids by the tokens' offsets."""
        text, tokenizer = b" ".join(words).decode(), self.tokenizer
        # Up to U+036F, Python composes and lower-cases exactly as the tokenizer does.
        if self.lowers_case and "<|" not in text and max(text) < "\u0370":
            text, tokenizer = unicodedata.normalize("NFC", text).lower(), self.plain
        found = tokenizer.encode(text, add_special_tokens=False)
        ends = np.cumsum([len(t) + 1 for t in text.split(" ")])
        cuts = np.searchsorted([begin for begin, _ in found.offsets], ends).tolist()
        ids = np.array(found.ids, "<u4").tobytes()
        self.known.update((w, ids[4 * a:4 * b]) for w, a, b in zip(words, [0, *cuts], cuts))


_ready: dict[int, WordEncoder] = {}  # a worker process serves many tasks


def encoder_for(tokenizer: str) -> WordEncoder:
    key = hash(tokenizer)
    if key not in _ready:
        _ready[key] = WordEncoder(tokenizer)
    return _ready[key]


def token_stream(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text",
                 into: str = "stream") -> DataFrame:
    """Add ``into``: each document's ids with the end token, their number, the
    partition that holds it and the ids before it in that partition."""
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encoder, part, before = encoder_for(tokenizer), TaskContext.get().partitionId(), [0]

        def work(texts):
            ids = [encoder.encode(t) + end if t else end for t in texts.to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            begins = before[0] + np.cumsum(sizes) - sizes
            before[0] += int(sizes.sum())
            return [ids, pa.array(sizes), [part] * len(ids), pa.array(begins)]
        return work

    return with_struct(docs, into, "ids binary, n_tokens long, part int, begin long", [text], start)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096,
         text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece of a document within a sequence.

    Columns: ``key``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Sequences are full but for the last.  A
    null or empty text is its end token alone; repeated rows and null keys are
    packed as rows of their own; an empty table gives no pieces.  Other columns
    of ``docs`` are ignored.
    """
    stream = stored(token_stream(docs.select(key, text), tokenizer, end_id, text).select(key, "stream.*"),
                    "token-stream", compression="zstd")
    totals = stream.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per partition: the window over all of them stays small.
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_begin"))
    at = F.col("part_begin") + F.col("begin")
    placed = stream.join(F.broadcast(offsets), "part").withColumn("at", at)
    first, last = F.expr(f"at div {length}"), F.expr(f"(at + n_tokens - 1) div {length}")

    def piece(s):
        start = F.greatest(F.lit(0), s * length - F.col("at"))
        size = F.least(F.col("n_tokens"), (s + 1) * length - F.col("at")) - start
        return F.struct(start.alias("start"), size.alias("length"),
                        F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
                        s.alias("sequence_id"), (F.col("at") + start - s * length).alias("offset"))

    pieces = placed.select(key, F.col("n_tokens").alias("doc_tokens"),
                           F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
    return pieces.select(key, "piece.start", "piece.length", "piece.ids", "doc_tokens",
                         "piece.sequence_id", "piece.offset")


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and report each piece
    with a checksum of its ids."""
    return piece_report(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_dir)


def piece_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    pieces = pack(docs, tokenizer_text("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
