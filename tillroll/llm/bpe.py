"""Byte-pair encoding compiled into a deterministic transducer.

A greedy merge-by-rank encoding has a local property: a token sequence is the
encoding of its text exactly when every two neighbours are (the encoding of
the two joined is the two themselves).  So the encoding can be read from left
to right: after each symbol exactly one token can end there, and what the
future needs from the past is only which partial tokens are still open, which
token stood before each of them and how many tokens were emitted by then.
That is a finite state; :class:`MergeTransducer` numbers the states it meets
and annotates every transition with the change in the number of tokens and
the token that ends there.  States are compiled when first reached, as most of
the possible ones never occur in text.
"""

from __future__ import annotations

import json


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte:
    printable Latin-1 bytes stand for themselves, the others follow from
    code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeTransducer:
    """Encodes single words (the pieces that merges never cross).

    ``text`` is the content of a tokenizer file with a byte-level BPE model,
    with or without a suffix that marks a word's last symbol.
    """

    def __init__(self, text: str, max_states: int = 300_000):
        model = json.loads(text)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.vocab.items()}
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): r
                      for r, m in enumerate(model["merges"])}
        self.suffix = model.get("end_of_word_suffix") or ""
        self.letters = byte_letters()
        self.max_states = max_states
        self.edge_parts: tuple[dict, dict] = {}, {}
        self._trie()
        self._reset()

    def symbols(self, token: str) -> list[str]:
        """The base symbols of a token: its letters, the last with the suffix."""
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            token = token[:-len(self.suffix)]
            return [*token[:-1], token[-1] + self.suffix]
        return list(token)

    def merge(self, parts: list[str], down_to: int = 1) -> list[str]:
        """The encoding by definition: join the best-ranked pair, leftmost
        first, until no pair can be joined or ``down_to`` parts are left."""
        while len(parts) > down_to:
            best = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if best[0] == 1 << 60:
                break
            i = best[1]
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]
        return parts

    def growth(self, token: str, side: int) -> list[tuple[int, str]]:
        """How the part of ``token`` at its left (0) or right (1) edge grows
        while the token is merged: the rank of each merge and its result."""
        known = self.edge_parts[side].get(token)
        if known is None:
            parts = self.symbols(token)
            if len(parts) == 1:
                known = [(-1, token)]
            else:
                pair = self.merge(parts, 2)
                known = [*self.growth(pair[-side], side), (self.ranks[tuple(pair)], token)]
            self.edge_parts[side][token] = known
        return known

    def follows(self, before: str | None, token: str) -> bool:
        """Whether ``token`` can stand after ``before`` (None: at the start):
        no merge across their border comes first while both are merged."""
        known = self.neighbours.get((before, token))
        if known is None:
            known = self.merge(self.symbols(token)) == [token] if before is None else (
                self.follows(None, token) and self._apart(before, token))
            self.neighbours[before, token] = known
        return known

    def _apart(self, before: str, token: str) -> bool:
        never = 1 << 60
        left, right, i, j = self.growth(before, 1), self.growth(token, 0), 0, 0
        while True:
            across = self.ranks.get((left[i][1], right[j][1]), never)
            grows_left = left[i + 1][0] if i + 1 < len(left) else never
            grows_right = right[j + 1][0] if j + 1 < len(right) else never
            if across < grows_left and across <= grows_right:  # of equal ranks, the leftmost merges
                return across == never
            if grows_left == grows_right == never:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1

    def _trie(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for token in self.vocab:
            node = 0
            for s in self.symbols(token):
                nxt = self.children[node].get(s)
                if nxt is None:
                    nxt = self.children[node][s] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = nxt
            self.ends[node] = token

    def _reset(self) -> None:
        self.neighbours: dict[tuple[str | None, str], bool] = {}
        start = ((0, None, 0),)  # open partial tokens: trie node, token before, tokens since then
        self.numbers = {start: 0}
        self.states = [start]
        self.edges: list[dict[str, tuple[int, int, int, int]]] = [{}]

    def step(self, state: int, symbol: str) -> tuple[int, int, int, int]:
        """Next state, change in the token count, the id of the token that
        now ends the encoding and its length in symbols."""
        found, ended = [], None
        for node, before, behind in self.states[state]:
            child = self.children[node].get(symbol)
            if child is None:
                continue
            token = self.ends[child]
            if ended is None and token is not None and self.follows(before, token):
                ended = (token, 1 - behind)
            if self.children[child]:
                found.append((child, before, behind))
        if ended is None:
            raise ValueError(f"no token of the vocabulary ends with {symbol!r} here")
        token, change = ended
        key = (*((c, b, n + change) for c, b, n in found), (0, token, 0))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.edges.append({})
        edge = (number, change, self.vocab[token], len(self.symbols(token)))
        self.edges[state][symbol] = edge
        return edge

    def _spelled(self, word: bytes) -> list[str] | str:
        """The symbols of a word; starts anew when too many states are known,
        so that memory stays bounded."""
        if len(self.states) > self.max_states:
            self._reset()
        letters = word.decode("latin-1").translate(self.letters)
        return [*letters[:-1], letters[-1] + self.suffix] if self.suffix and word else letters

    def count(self, word: bytes) -> int:
        """Number of tokens of a word: the sum of the counts on its path."""
        symbols = self._spelled(word)
        state, total, edges = 0, 0, self.edges
        for symbol in symbols:
            try:
                state, change, _, _ = edges[state][symbol]
            except KeyError:
                state, change, _, _ = self.step(state, symbol)
            total += change
        return total

    def encode(self, word: bytes) -> list[int]:
        """Token ids of a word, read back from its last token."""
        symbols = self._spelled(word)
        state, path = 0, []
        for symbol in symbols:
            path.append(self.edges[state].get(symbol) or self.step(state, symbol))
            state = path[-1][0]
        ids, at = [], len(path)
        while at:
            _, _, token, length = path[at - 1]
            ids.append(token)
            at -= length
        return ids[::-1]
