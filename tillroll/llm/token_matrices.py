"""Token matrices for training: whole documents packed with little padding.

Every task packs the documents it reads, a bounded number of tokens at a time,
so that token ids are never shuffled.  Documents that do not fit a sequence are
split into pieces; nothing is cut off.  Best-fit decreasing takes the pieces
from the longest to the shortest and puts each into the open sequence with the
least room that still holds it.  A segment tree over the free lengths finds
that sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import new_folder, tokenizer_text
from .packing import encoder_for

TOGETHER = 1 << 23  # tokens that are packed together
ROWS = 128          # sequences handed over at a time


class BestFit:
    """Sequences of ``length`` with room left, searched by free length."""

    def __init__(self, length: int):
        self.length = length
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)  # number of open sequences below each node
        self.open: dict[int, list[int]] = {}
        self.sequences = 0

    def _count(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.tree[node] += change
            node >>= 1

    def _tightest(self, need: int) -> int | None:
        """The smallest free length of at least ``need`` among open sequences."""
        node = self.leaves + need
        if self.tree[node]:
            return need
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece; pieces come in decreasing size."""
        free = self._tightest(size)
        if free is None:
            free, sequence = self.length, self.sequences
            self.sequences += 1
        else:
            sequence = self.open[free].pop()
            self._count(free, -1)
        if free > size:
            self.open.setdefault(free - size, []).append(sequence)
            self._count(free - size, 1)
        return sequence, self.length - free


class Group:
    """Documents that are packed together."""

    def __init__(self, length: int, pad: bytes):
        self.length, self.pad, self.width = length, pad, len(pad)
        self.positions = np.arange(length, dtype=f"<u{self.width}").tobytes()
        self.tokens = 0
        self.pieces: list[tuple[int, int, int | None, bytes]] = []  # tokens, start, key, ids

    def add(self, key: int | None, ids: bytes) -> None:
        """Take in a document, in pieces that fit a sequence."""
        step = self.length * self.width
        for at in range(0, len(ids), step):
            piece = ids[at:at + step]
            self.pieces.append((len(piece) // self.width, at // self.width, key, piece))
        self.tokens += len(ids) // self.width

    def sequences(self) -> list[dict]:
        """Pack all pieces and start anew."""
        bins, rows = BestFit(self.length), []
        for size, start, key, ids in sorted(self.pieces, key=lambda p: -p[0]):
            number, _ = bins.place(size)
            if number == len(rows):
                rows.append(([], [], [0], []))
            keys, starts, ends, parts = rows[number]
            keys.append(key)
            starts.append(start)
            ends.append(ends[-1] + size)
            parts.append(ids)
        self.pieces, self.tokens = [], 0
        return [self._row(*row) for row in rows]

    def _row(self, keys: list, starts: list, ends: list, parts: list) -> dict:
        padding = self.length - ends[-1]
        sizes = [b - a for a, b in zip(ends, ends[1:])] + [padding]
        return {"n_tokens": ends[-1], "ids": b"".join(parts) + self.pad * padding,
                "positions": b"".join(self.positions[:n * self.width] for n in sizes), "ends": ends, "keys": keys, "starts": starts}


def write_token_matrices(docs: DataFrame, folder: str, tokenizer: str, end_id: int, pad_id: int = 0, length: int = 4096,
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack all documents and write one row per sequence to ``folder``, which
    must be new, as Parquet; returns them with a gapless ``sequence_id``.

    ``ids`` and ``positions`` hold ``length`` little-endian unsigned numbers
    each, padded at the end, of 16 bits if the vocabulary fits that, else of
    32; positions restart with every segment.  ``ends`` are the cumulative
    lengths of the segments, from 0; ``keys`` and ``starts`` name each
    segment's document and the ids before it there.

    A null or empty text is its end token alone.  Repeated rows and null keys
    are packed as rows of their own; an empty table gives no sequence.  Other
    columns of ``docs`` are ignored.  Every task may leave its last sequences
    partly filled.
    """
    fields = "n_tokens int, ids binary, positions binary, ends array<int>, keys array<long>, starts array<long>"
    schema = pa.schema({"n_tokens": pa.int32(), "ids": pa.binary(), "positions": pa.binary(), "ends": pa.list_(pa.int32()),
                        "keys": pa.list_(pa.int64()), "starts": pa.list_(pa.int64()), "part": pa.int32(), "local": pa.int64()})

    def run(batches):
        encoder, part, done = encoder_for(tokenizer), TaskContext.get().partitionId(), 0
        kind = "<u2" if max(encoder.size, end_id + 1, pad_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], kind).tobytes()
        group = Group(length, np.array([pad_id], kind).tobytes())

        def packed():
            nonlocal done
            rows = group.sequences()
            for i in range(0, len(rows), ROWS):
                chunk = [row | {"part": part, "local": done + n} for n, row in enumerate(rows[i:i + ROWS])]
                done += len(chunk)
                yield pa.RecordBatch.from_pylist(chunk, schema=schema)

        for batch in batches:
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(value.as_py() or "")
                group.add(k, (ids if kind == "<u4" else np.frombuffer(ids, "<u4").astype(kind).tobytes()) + end)
                if group.tokens >= TOGETHER:
                    yield from packed()
        yield from packed()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.mapInArrow(run, f"{fields}, part int, local long").write.option("compression", "zstd").parquet(folder)
    written = docs.sparkSession.read.schema(f"{fields}, part int, local long").parquet(folder)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = (written.groupBy("part").agg(F.count("*").alias("n"))  # one row per task
              .select("part", F.coalesce(before, F.lit(0)).alias("first")))
    return written.join(F.broadcast(firsts), "part").select(
        (F.col("first") + F.col("local")).alias("sequence_id"), *(f.name for f in written.schema[:6]))


def document_matrices(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of 4096 tokens over all documents: their segments, and
    checksums of the id and position rows that were written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    made = write_token_matrices(docs, new_folder(spark, "token-matrices"), tokenizer_text("word_bpe_49k.json", tokenizer_dir), end_id=49407)
    return made.select("sequence_id", "n_tokens", F.col("keys").alias("doc_ids"), "starts", "ends",
                       F.crc32("ids").alias("ids_crc32"), F.crc32("positions").alias("positions_crc32"))
