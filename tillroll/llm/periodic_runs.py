"""Periodic runs: stretches in which a text repeats the same words over and over.

Suffixes are sorted in groups, from the largest first word down.  The group a
suffix ends up in gives the longest Lyndon word that starts there, so grouping
under the order of words and under its reverse yields both Lyndon arrays.  The
root of every run is such a word under one of the two orders.  Extending each
word to both sides, by the longest common extension with its own repetition,
gives all runs.

Few words can lie in a run.  Every three words in one recur several times in the
text, so only stretches of such words are sorted, many texts at a time.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .common import with_struct

KNOWN_WORDS = 500_000


class _WordNumbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def lyndon_lengths(values: list[int], kinds: int) -> list[int]:
    """Length of the longest Lyndon word starting at every place.

    ``values`` are numbers below ``kinds``.  All suffixes of a group start with
    the same word, the group's context.  Groups are taken from the highest
    down.  The nearest open suffix before each member belongs to a lower group;
    its context takes in the member's, once for every member that it precedes.
    """
    lengths = [0] * len(values)
    group = [-1, *values]  # places count from 1, 0 lies before the text
    members: list[list[int]] = [[] for _ in range(kinds)]
    for at, value in enumerate(values, 1):
        members[value].append(at)
    context = [1] * kinds
    below, above = list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    before = list(range(len(values) + 1))  # the nearest open place, itself included
    at_group = kinds - 1
    while at_group >= 0:
        size = context[at_group]
        own = [i for i in members[at_group] if group[i] == at_group]
        for i in own:
            lengths[i - 1] = size
            before[i] = i - 1
        found: dict[int, int] = {}
        for i in own:
            j = before[i]
            while before[j] != j:
                before[j] = j = before[before[j]]
            before[i] = j
            if j:
                found[j] = found.get(j, 0) + 1
        by_count = defaultdict(list)
        for j, times in found.items():
            by_count[times].append(j)
        for times in sorted(by_count, reverse=True):
            split: dict[int, int] = {}
            for j in by_count[times]:
                old = group[j]
                new = split.get(old)
                if new is None:
                    new = split[old] = len(context)
                    context.append(context[old] + times * size)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = above[old] = new  # a group above exists: the one at hand
                group[j] = new
                members[new].append(j)
        at_group = below[at_group]
    return lengths


class Extensions:
    """Longest common extensions of two places, by numbered blocks of 1, 2, 4, ... words."""

    def __init__(self, values: np.ndarray):
        self.n, self.blocks = len(values), [values]
        while 1 << len(self.blocks) <= self.n:
            last, half = self.blocks[-1], 1 << len(self.blocks) - 1
            pairs = last[:-half] * np.int64(self.n + 1) + last[half:]
            self.blocks.append(np.unique(pairs, return_inverse=True)[1])

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``a`` < ``b``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.blocks) - 1, -1, -1):
            fits = np.flatnonzero(b + same + (1 << k) <= self.n)
            block = self.blocks[k]
            fits = fits[block[a[fits] + same[fits]] == block[b[fits] + same[fits]]]
            same[fits] += 1 << k
        return same

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; ``a`` < ``b``."""
        same = np.zeros(len(a), np.int64)
        for k in range(len(self.blocks) - 1, -1, -1):
            block, back = self.blocks[k], 1 << k
            fits = np.flatnonzero(a - same - back >= 0)
            fits = fits[block[a[fits] - same[fits] - back] == block[b[fits] - same[fits] - back]]
            same[fits] += back
        return same


def runs_of(values: np.ndarray, exponent: int, length: int) -> np.ndarray:
    """Rows (start, length, period) of all runs with at least ``exponent``
    periods and ``length`` words, by start, then period."""
    kinds, ranks = np.unique(values, return_inverse=True)
    starts, periods = [], []
    for order in (ranks, len(kinds) - 1 - ranks):
        period = np.array(lyndon_lengths(order.tolist(), len(kinds)), np.int64)
        at = np.flatnonzero(period * exponent <= len(values))
        starts.append(at)
        periods.append(period[at])
    start, period = np.concatenate(starts), np.concatenate(periods)
    # A run of two periods and more repeats its root at least once where it first occurs.
    once = np.flatnonzero(ranks[start] == ranks[np.minimum(start + period, len(values) - 1)])
    start, period = start[once], period[once]
    extend = Extensions(ranks.astype(np.int64))
    before = extend.left(start, start + period)
    size = before + period + extend.right(start, start + period)
    found = np.stack([start - before, size, period], axis=1)
    return np.unique(found[(size >= exponent * period) & (size >= length)][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def recurring_stretches(words: np.ndarray, doc: np.ndarray, times: int, shortest: int) -> list[tuple[int, int]]:
    """(from, to) of the stretches, within one document each, in which every
    three words occur at least ``times`` times in the document."""
    if len(words) < 3:
        return []
    a, b, c, d = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
    w = words.astype(np.uint64)
    three = (w[:-2] * a) ^ (w[1:-1] * b) ^ (w[2:] * c) ^ (doc[:-2].astype(np.uint64) * d)
    bits = (8 * len(w)).bit_length()
    slot = ((three ^ (three >> np.uint64(29))) * a >> np.uint64(64 - bits)).astype(np.int64)
    often = (np.bincount(slot, minlength=1 << bits) >= times)[slot] & (doc[:-2] == doc[2:])
    # Two documents are parted by the windows across their border, which count for neither.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], often, [0]])))
    return [(i, j + 2) for i, j in edges.reshape(-1, 2).tolist() if j + 2 - i >= shortest]


def runs_of_texts(texts: list[list[int]], exponent: int, length: int) -> list[np.ndarray]:
    """All runs of every text, given as numbers of its words."""
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    words = np.concatenate([np.asarray(t, np.int64) for t in texts]) if texts else np.zeros(0, np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    shortest = max(length, exponent)
    times = min(exponent - 1, shortest - 2)  # of any three words in a run
    if times > 1:
        stretches = recurring_stretches(words, doc, times, shortest)
    else:
        stretches = [(i, j) for i, j in zip(first[:-1].tolist(), first[1:].tolist()) if j > i]
    found: list[list] = [[] for _ in texts]
    if stretches:
        # A word of its own after each stretch keeps runs from crossing into the next.
        parts, origin = [], []
        for n, (i, j) in enumerate(stretches):
            parts += [words[i:j], [-1 - n]]
            origin.append(np.arange(i, j + 1))
        origin = np.concatenate(origin)
        for start, size, period in runs_of(np.concatenate(parts), exponent, length).tolist():
            at = int(origin[start])
            found[doc[at]].append((at - int(first[doc[at]]), size, period))
    return [np.array(f, np.int64).reshape(-1, 3) for f in found]


def find_runs(docs: DataFrame, text: str = "text", exponent: int = 4, length: int = 6, into: str = "periodic") -> DataFrame:
    """Add ``into``: struct<n_words, runs, collapsed>.

    A run is a stretch of words with the smallest period q (words q apart are
    equal) that no neighbouring word extends.  ``runs`` lists those of at least
    ``exponent`` times their period and ``length`` words as (start, length,
    period), by start, then period; places count words from 0.  ``collapsed``
    is the text with one period of every run left, its words joined by one
    space.  Words are parted by ASCII white space and compared byte by byte.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Repeated rows are handled alike; a column already named
    ``into`` is replaced.
    """
    def start():
        numbers = _WordNumbers()

        def work(texts):
            if len(numbers) > KNOWN_WORDS:
                numbers.clear()
            split = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
            runs = runs_of_texts([list(map(numbers.__getitem__, words)) for words in split], exponent, length)
            kept = []
            for words, found in zip(split, runs):
                if len(found):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, found[:, 0] + found[:, 2], 1)
                    np.add.at(change, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                kept.append(b" ".join(words))
            listed = [[{"start": s, "length": n, "period": p} for s, n, p in found.tolist()] for found in runs]
            return [[len(words) for words in split], listed, pa.array(kept, pa.binary())]
        return work
    return with_struct(docs, into, "n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                   "collapsed string", [text], start)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the run with the most
    repetitions, and checksums of all runs and of the collapsed text.

    Of equally repetitive runs, the first counts, then the one with the
    shorter period.  Without runs, its columns are null.
    """
    runs = F.col("periodic.runs")
    strongest = F.reduce(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = find_runs(docs.select("doc_id", "text")).withColumn("best", strongest)
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
