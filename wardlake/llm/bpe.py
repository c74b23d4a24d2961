"""Byte-level byte-pair encoding by tree reduction, and decoding.

A text is cut in halves again and again, whatever stands at the cuts.  The leaves
are encoded on their own: the tokenizer's pattern splits them into matches, and
each match is merged into tokens.  Then neighbours are joined, level by level.

A cut may have divided a match, or changed how the text beside it splits.  So a
join splits and encodes a window around the border anew.  On the left, the window
starts with the first match that more text could change.  On the right, it grows
until one of its matches ends where a match of the right neighbour ends too: from
there on both split alike, so all tokens outside the window stay.

The same happens within a long match.  There the window grows until its first and
last token each form a stable pair with the token outside, that is, until the two
encode to themselves side by side.  A sequence in which every adjacent pair is
stable is the encoding of its text.

Decoding turns short runs of tokens into bytes and joins these up a tree as well.

Defined results: a null or empty text has no tokens.  Null token lists decode
to empty bytes.  Repeated rows encode alike.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern always starts a new match at a single space between a non-space and a letter.
BREAK = regex.compile(r"(?<=\S) (?=\p{L})")
# Leaves of the tree over a text, in characters, and over a list of tokens.
SPAN = 1024
RUN = 512
# What the pattern looks at from the start of a match on, at least, before it settles on it.
AHEAD = 3
# Matches of up to so many bytes are encoded directly.
LEAF = 64
# Characters that are held as matches at once.
PIECE = 1 << 20
# Texts whose ids are handed over together.
ROWS = 500
# Stands for a pair that isn't in the vocabulary.
NONE = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64 and rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs(dict):
    """Encodes texts; remembers the ids of each match, as the bytes of 32-bit numbers, while there is room."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.stable: dict[tuple[int, int], bool] = {}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        halves = sorted(
            (ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        )
        self.pairs, self.merged = np.array(halves, np.int64).reshape(-1, 2).T.copy()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        done: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[list[str]]]] = []
        held = 0
        for i, text in enumerate(texts):
            for piece in pieces(text):
                waiting.append((i, [self.split(piece[at : at + SPAN]) for at in range(0, len(piece), SPAN)]))
                held += len(piece)
                if held >= PIECE:
                    self._finish(waiting, done)
                    waiting, held = [], 0
        self._finish(waiting, done)
        return [np.frombuffer(b"".join(parts), np.int32) for parts in done]

    def _finish(self, waiting: list[tuple[int, list[list[str]]]], done: list[list[bytes]]) -> None:
        if len(self) > 200_000:
            self.clear()
        new = set(chain.from_iterable(chain.from_iterable(leaves) for _, leaves in waiting)).difference(self)
        short = []
        for match in new:
            data = match.encode("utf-8", "surrogatepass")
            if data in self.ranks:
                self[match] = np.int32(self.ranks[data]).tobytes()
            elif len(data) <= LEAF:
                short.append((len(data), match, data))
            else:
                self[match] = np.array(self.reduce(data), np.int32).tobytes()
        short.sort()
        for at in range(0, len(short), 4096):
            group = short[at : at + 4096]
            self.update(zip([g[1] for g in group], self.merge_all([g[2] for g in group]), strict=True))
        for i, leaves in waiting:
            nodes = [(matches, list(map(self.__getitem__, matches))) for matches in leaves]
            while len(nodes) > 1:
                nodes = [self.beside(*nodes[k], *nodes[k + 1]) if k + 1 < len(nodes) else nodes[k] for k in range(0, len(nodes), 2)]
            done[i] += [b"".join(ids) for _, ids in nodes]
        for match in new:
            if len(match) > LEAF:
                del self[match]

    def beside(self, left: list[str], left_ids: list[bytes], right: list[str], right_ids: list[bytes]) -> tuple[list[str], list[bytes]]:
        """The matches, and the ids of each, of two neighbours as one text."""
        i, open_text = len(left) - 1, left[-1]
        while i and len(open_text) + len(left[i - 1]) < AHEAD:
            i -= 1
            open_text = left[i] + open_text
        size = 2
        while True:
            window = open_text + "".join(right[:size])
            matches = self.split(window)
            ends = dict(zip(accumulate(map(len, right[:size]), initial=len(open_text)), range(size + 1)))
            start = 0
            for n, match in enumerate(matches, 1):
                end = start + len(match)
                # Matches are settled if the window goes on behind them, or nothing follows it.
                settled = end < len(window) and start + AHEAD <= len(window) or size >= len(right)
                if settled and end in ends:
                    j = ends[end]
                    ids = [self._border(m, left, left_ids, right, right_ids) for m in matches[:n]]
                    return left[:i] + matches[:n] + right[j:], left_ids[:i] + ids + right_ids[j:]
                start = end
            size *= 2

    def _border(self, match: str, left: list[str], left_ids: list[bytes], right: list[str], right_ids: list[bytes]) -> bytes:
        """The ids of a match at the border of two neighbours."""
        if match in self:
            return self[match]
        data = match.encode("utf-8", "surrogatepass")
        if len(data) <= LEAF:
            found = self[match] = np.array(self.merge(data), np.int32).tobytes()
            return found
        if len(match) == len(left[-1]) + len(right[0]) and match.startswith(left[-1]) and match.endswith(right[0]):
            halves = (np.frombuffer(ids, np.int32).tolist() for ids in (left_ids[-1], right_ids[0]))
            return np.array(self.join(*halves), np.int32).tobytes()
        return np.array(self.reduce(data), np.int32).tobytes()

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair of tokens merges to, or NONE."""
        pair = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (b >= 0), self.merged[at], NONE)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """What merge() does, for many short matches at once: one merge in each of them a turn."""
        width = max(map(len, words)) + 1
        lengths = np.array([len(w) for w in words])
        ids = self.bytes[np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)]
        ids[np.arange(width) >= lengths[:, None]] = -1
        ranks = np.full(ids.shape, NONE)
        ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        rows, places = np.arange(len(words)), np.arange(width)
        while True:
            first = ranks[rows].argmin(axis=1)
            best = ranks[rows, first]
            rows, first, best = (x[best < NONE] for x in (rows, first, best))
            if not len(rows):
                break
            moved = np.minimum(places + (places > first[:, None]), width - 1)
            ids[rows] = np.take_along_axis(ids[rows], moved, axis=1)
            ranks[rows] = np.take_along_axis(ranks[rows], moved, axis=1)
            ids[rows, first] = best
            ranks[rows, first] = self._rank(best, ids[rows, first + 1])
            inner = first > 0
            ranks[rows[inner], first[inner] - 1] = self._rank(ids[rows[inner], first[inner] - 1], best[inner])
        data = ids[ids >= 0].astype(np.int32).tobytes()
        ends = np.cumsum((ids >= 0).sum(axis=1)) * 4
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def reduce(self, data: bytes) -> list[int]:
        """Encode one match as a tree: leaves directly, then neighbours joined."""
        if len(data) <= LEAF:
            return self.merge(data)
        half = (len(data) // 2 + LEAF - 1) // LEAF * LEAF
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours as one text."""
        size = 1
        while True:
            i, j = max(len(left) - size, 0), min(size, len(right))
            window = self.merge(b"".join(map(self.tokens.__getitem__, chain(left[i:], right[:j]))))
            if (not i or self.pair(left[i - 1], window[0])) and (j == len(right) or self.pair(window[-1], right[j])):
                return left[:i] + window + right[j:]
            size *= 2

    def pair(self, a: int, b: int) -> bool:
        """Whether two tokens side by side encode to themselves."""
        if (a, b) not in self.stable:
            if len(self.stable) > 100_000:
                self.stable.clear()
            self.stable[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return self.stable[a, b]

    def merge(self, data: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, the leftmost first, until none is in the vocabulary."""
        rank = self.ranks.get
        if len(data) <= 2 * LEAF:
            parts = [data[i : i + 1] for i in range(len(data))]
            ranks = [rank(data[i : i + 2], NONE) for i in range(len(data) - 1)]
            while ranks and (least := min(ranks)) < NONE:
                i = ranks.index(least)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                del ranks[i]
                if i < len(ranks):
                    ranks[i] = rank(parts[i] + parts[i + 1], NONE)
                if i:
                    ranks[i - 1] = rank(parts[i - 1] + parts[i], NONE)
            return [self.ranks[p] for p in parts]
        ends = list(range(1, len(data) + 1))  # of the part that begins at each place; 0 once it is merged away
        starts = list(range(-1, len(data)))  # of the part before the one that begins at each place
        queue = [(r, i, i + 2) for i in range(len(data) - 1) if (r := rank(data[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            middle = ends[i]
            if not middle or middle == len(data) or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < len(data):
                starts[end] = i
                if (r := rank(data[i : ends[end]])) is not None:
                    heapq.heappush(queue, (r, i, ends[end]))
            if i and (r := rank(data[starts[i] : end])) is not None:
                heapq.heappush(queue, (r, starts[i], end))
        return [self.ranks[data[i:end]] for i, end in enumerate(ends) if end]


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a long text where the split pattern starts a new match anyway."""
    start = 0
    while len(text) - start > size and (cut := BREAK.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def joined(ids: list[int], tokens: Callable[[int], bytes]) -> bytes:
    """The bytes of a list of tokens: those of its halves, side by side."""
    if len(ids) <= RUN:
        return b"".join(map(tokens, ids))
    half = len(ids) // 2
    return joined(ids[:half], tokens) + joined(ids[half:], tokens)


def encode(text: Column | str, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """A column with the token ids of each whole text."""
    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = BytePairs(ranks, pattern)
        for batch in texts:
            for start in range(0, len(batch), ROWS):  # ids leave the task in small batches
                yield pd.Series(coder.encode(batch[start : start + ROWS].tolist()))

    return ids(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """A column with the bytes that each list of token ids stands for."""
    @F.pandas_udf("binary")
    def data(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in ranks.items()}.__getitem__
        for batch in lists:
            for start in range(0, len(batch), ROWS):
                yield batch[start : start + ROWS].map(lambda x: b"" if x is None else joined(x.tolist(), tokens))

    return data(ids)
