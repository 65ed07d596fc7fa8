"""Personal data in texts: certain patterns, and what a document says again.

Patterns with checks (digit counts, number ranges, check digits) find mail
addresses, network addresses, card and phone numbers.  They miss numbers that
stand side by side, and those mistyped or written without their prefix.  A
skip-chain conditional random field finds the first kind by their looks, the
second where the document also holds the intact number: neighbouring words
share potentials, and so do repeated or similar words however far apart.  Loopy
message passing carries what the patterns are certain of to the rest of the
document.

The field learns from a sample of the documents themselves, labelled by the
patterns.  Damaged copies of labelled words teach it that such a word alone
means nothing, and next to its like what that one means.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import with_struct

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # label of all other words
NONE = OTHER + 1    # stands for a neighbour that isn't there
ROUNDS = 12
SURE = 0.9

# Each word or number is entered at its start only, which keeps long ones linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?P<host>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
NOT_DIGIT = re.compile(r"[^0-9]+")
BLANK = " \t\n\x0b\f\r"


def passes_check_digit(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> tuple[list, list]:
    """(start, kind, end) of what the patterns find, in order, and of
    failing matches that may be several numbers in a row."""
    found, rows = [], []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m["host"]]
    for m in IP.finditer(text):
        if all(int(part[-4:]) < 256 and not part[:-4].strip("0") for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_check_digit(digits):
                found.append((m.start(), 2, m.end()))
            elif " " in m[0]:
                rows.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        digits = len(NOT_DIGIT.sub("", m[0]))
        if digits > 9:
            (found if digits < 16 else rows).append((m.start(), 3, m.end()))
    return sorted(found), sorted(rows)


def traits(word: str) -> tuple[str, ...]:
    """What a word looks like: its form, with the lengths of its numbers, and which checks it passes."""
    word = word.strip(".,;:!?\"'")[:200]
    form = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)), word))
    digits = NOT_DIGIT.sub("", word)
    parts = word.split(".")
    return (f"form {form[:24]}", f"digits {min(len(digits), 20)}", f"mail {'@' in word} {'.' in word.partition('@')[2]}",
            f"valid {12 < len(digits) < 20 and passes_check_digit(digits)}",
            f"address {len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)}")


def likenesses(word: str) -> list[tuple]:
    """Words that share one of these are alike: the same letters and digits, or
    as many of them and the same first or second half."""
    plain = "".join(c for c in word.lower() if c.isalnum())
    half = len(plain) // 2
    found = [(plain,)] if len(plain) > 4 else []
    return found + [(len(plain), 0, plain[:half]), (len(plain), 1, plain[half:])] if len(plain) > 7 else found


class Overlaps:
    """Spans, asked for what they share with one word after the other."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.spans, self.open = spans[::-1], []

    def kind_at(self, start: int, end: int) -> int:
        """Kind of the first span that touches the word, or -1."""
        while self.spans and self.spans[-1][0] < end:
            self.open.append(self.spans.pop())
        self.open = [s for s in self.open if s[2] > start]
        return self.open[0][1] if self.open else -1


class Words:
    """Words with a digit or an at sign, and how they hang together, of many texts."""

    def __init__(self):
        self.words: list[str] = []
        self.places: list[tuple[int, int, int]] = []  # text, start, end
        self.labels: list[int] = []                   # of certain words, else -1
        self.rows: set[int] = set()                   # words in rows of numbers
        self.chain: list[tuple[int, int]] = []
        self.skip: list[tuple[int, int]] = []

    def add(self, number: int, text: str, certain: list, rows: list) -> None:
        first: dict[tuple, int] = {}
        end = None
        certain, rows = Overlaps(certain), Overlaps(rows)
        for m in WORD.finditer(text):
            here = len(self.words)
            self.words.append(m[0])
            self.places.append((number, m.start(), m.end()))
            self.labels.append(certain.kind_at(m.start(), m.end()))
            if rows.kind_at(m.start(), m.end()) >= 0:
                self.rows.add(here)
            if end is not None and m.start() - end < 9 and not text[end:m.start()].strip(BLANK):
                self.chain.append((here - 1, here))
            end = m.end()
            like = {first.setdefault(key, here) for key in likenesses(m[0])} - {here}
            self.skip += [(other, here) for other in sorted(like)]


class Field:
    """Weights of the random field: of a word's traits, of neighbours, of similar words."""

    def __init__(self, names: dict[str, int], own: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.names, self.own, self.chain, self.skip = names, own, chain, skip

    def labels(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest label of every word and its probability."""
        n, k = len(words.words), OTHER + 1
        own = np.zeros((n, k))
        for i, (word, label) in enumerate(zip(words.words, words.labels)):
            if label >= 0:
                own[i] = -50.0
                own[i, label] = 0.0
            else:
                own[i] = self.own[[self.names[t] for t in traits(word) if t in self.names]].sum(axis=0)
        edges = np.array(words.chain + words.skip, np.int64).reshape(-1, 2)
        shared = np.concatenate([np.repeat(self.chain[None], len(words.chain), 0), np.repeat(self.skip[None], len(words.skip), 0)])
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        shared = np.concatenate([shared, shared.transpose(0, 2, 1)])  # from source label to target label
        back = np.roll(np.arange(len(source)), len(edges))
        message = np.zeros((len(source), k))
        belief = own
        for _ in range(ROUNDS if len(source) else 0):
            sent = (belief[source] - message[back])[:, :, None] + shared
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
            belief = own.copy()
            np.add.at(belief, target, message)
        chance = np.exp(belief - belief.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        return chance.argmax(axis=1), chance.max(axis=1)


def lessons(words: Words) -> list[tuple]:
    """What to learn from certain texts: (traits, labels before, after and of
    similar words, own label)."""
    label = [x if x >= 0 else OTHER for x in words.labels]
    before, after = [NONE] * len(label), [NONE] * len(label)
    for a, b in words.chain:
        before[b], after[a] = label[a], label[b]
    alike: dict[int, int] = {}
    for a, b in words.skip:
        alike.setdefault(a, label[b])
        alike.setdefault(b, label[a])
    found = []
    for i, word in enumerate(words.words):
        if label[i] == OTHER and i in words.rows:
            continue
        found.append((traits(word), before[i], after[i], alike.get(i, NONE), label[i]))
        if i in alike:  # how far to trust similar words, whatever the word looks like
            found.append(((), NONE, NONE, alike[i], label[i]))
        if label[i] != OTHER:
            damaged = traits(damage(word))
            found.append((damaged, NONE, NONE, NONE, OTHER))
            found.append((damaged, NONE, NONE, label[i], label[i]))
            if label[i] not in (before[i], after[i]):  # a word of its own, whatever stands next to it
                found += [(traits(word), kind, kind, NONE, label[i]) for kind in range(OTHER) if kind != label[i]]
    return found


def damage(word: str) -> str:
    """A word as if mistyped: without its plus sign or the dots of its host, or with another last digit."""
    if word[0] == "+":
        return word[1:]
    name, at, host = word.partition("@")
    if at:
        return name + at + host.replace(".", "")
    last = max((i for i, c in enumerate(word) if c in "0123456789"), default=None)
    return word if last is None else f"{word[:last]}{(int(word[last]) + 1) % 10}{word[last + 1:]}"


def fit(counted: Counter, steps: int = 400, rate: float = 0.1, ridge: float = 1e-3) -> Field:
    """Weights under which every word is likeliest given its neighbours (pseudo-likelihood)."""
    rows = sorted(counted.items())
    names = {t: i for i, t in enumerate(sorted({t for (ts, *_), _ in rows for t in ts}))}
    k = OTHER + 1
    x = np.zeros((len(rows), len(names)))
    for i, ((ts, *_), _) in enumerate(rows):
        x[i, [names[t] for t in ts]] = 1
    before, after, alike, label = (np.eye(NONE + 1)[[r[j] for r, _ in rows]][:, :k] if rows else np.zeros((0, k)) for j in (1, 2, 3, 4))
    weight = np.array([n for _, n in rows], float)[:, None] / max(1, sum(counted.values()))
    parts = [np.zeros((len(names), k)), np.zeros((k, k)), np.zeros((k, k))]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1 if rows else 1):
        own, chain, skip = parts
        score = x @ own + before @ chain + after @ chain.T + alike @ skip
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        miss = weight * (label - chance / chance.sum(axis=1, keepdims=True))
        similar = alike.T @ miss
        # Only whether neighbours are alike counts: patterns seldom find two kinds side by side.
        slopes = [x.T @ miss, np.diag(np.diag(before.T @ miss + after.T @ miss)), (similar + similar.T) / 2]
        for p, m, s, slope in zip(parts, mean, square, slopes):
            slope = slope - ridge * p / 100
            m += 0.1 * (slope - m)
            s += 0.05 * (slope * slope - s)
            p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.95 ** step)) + 1e-8)
    return Field(names, *parts)


def with_digit(texts: pa.Array) -> list[tuple[int, str]]:
    """Texts that can hold personal data, with their places."""
    places = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False))
    return list(zip(places.to_pylist(), texts.take(places).to_pylist()))


def fit_field(docs: DataFrame, text: str = "text", sample: int = 40_000) -> Field:
    """The field as learnt from about ``sample`` documents, chosen by a hash of
    their text; from all if there are fewer."""
    def learn(batches):
        counted: Counter = Counter()
        for batch in batches:
            words = Words()
            for i, content in with_digit(batch.column(0)):
                words.add(i, content, *pattern_spans(content))
            counted.update(lessons(words))
        rows = [dict(zip(("traits", "before", "after", "alike", "label", "n"), (*row, n))) for row, n in counted.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema({
            "traits": pa.list_(pa.string()), **{c: pa.int32() for c in ("before", "after", "alike", "label")}, "n": pa.int64()}))

    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select(text)
    keys = ["traits", "before", "after", "alike", "label"]
    rows = chosen.mapInArrow(learn, "traits array<string>, before int, after int, alike int, label int, n long")
    counted = Counter({(tuple(r.traits), *r[1:5]): r.n for r in rows.groupBy(*keys).agg(F.sum("n").alias("n")).collect()})
    return fit(counted)


def more_spans(words: Words, label: np.ndarray, chance: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Spans of uncertain words that the field is sure of, by text; neighbours of one kind are one span."""
    found: dict[int, list[list[int]]] = {}
    joined = set(words.chain)
    last = -1
    for i in np.flatnonzero((label != OTHER) & (chance >= SURE)).tolist():
        if words.labels[i] >= 0:
            continue
        number, start, end = words.places[i]
        word, kind = words.words[i], int(label[i])
        start += len(word) - len(word.lstrip(".,;:!?\"'<>[]{}"))
        end -= len(word) - len(word.rstrip(".,;:!?\"'<>[]{}"))
        if last == i - 1 and (last, i) in joined and found[number][-1][1] == kind:
            found[number][-1][2] = end
        else:
            found.setdefault(number, []).append([start, kind, end])
        last = i
    return {number: [tuple(s) for s in spans] for number, spans in found.items()}


def find_personal_data(docs: DataFrame, field: Field | None = None, text: str = "text", into: str = "personal") -> DataFrame:
    """Add ``into``: struct<certain, spans>, both arrays of (kind, start, end).

    ``certain`` is what the patterns find; ``spans`` are these and what
    ``field`` adds, which never touches them.  Places count characters from 0,
    ``end`` is the first one after.  Spans go by start, then kind (email, ip,
    card, phone).  Without a ``field``, one is learnt from ``docs``.

    Null and empty texts have no spans; repeated rows are handled alike; from
    an empty table nothing is learnt.  A column already named ``into`` is
    replaced.
    """
    field = field or fit_field(docs, text)

    def start():
        def listed(spans):
            return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]

        def work(texts):
            certain: list[list] = [[] for _ in range(len(texts))]
            spans: list[list] = [[] for _ in range(len(texts))]
            words = Words()
            for i, content in with_digit(texts):
                found, rows = pattern_spans(content)
                certain[i] = spans[i] = listed(found)
                words.add(i, content, found, rows)
            if -1 in words.labels:
                for i, more in more_spans(words, *field.labels(words)).items():
                    order = {k: n for n, k in enumerate(KINDS)}
                    spans[i] = sorted(certain[i] + listed(more), key=lambda s: (s["start"], order[s["kind"]]))
            return [certain, spans]
        return work
    span = "array<struct<kind: string, start: long, end: long>>"
    return with_struct(docs, into, f"certain {span}, spans {span}", [text], start)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_report(docs: DataFrame) -> DataFrame:
    """Per document the numbers of certain finds by kind, their checksum, and all spans."""
    def number_of(kind: str) -> Column:
        return F.size(F.filter("personal.certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select("doc_id", *map(number_of, KINDS), F.sha2(span_list(F.col("personal.certain")), 256).alias("base_sha256"),
                        span_list(F.col("personal.spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_report(spark.read.parquet(f"{folder}/documents.parquet"))
