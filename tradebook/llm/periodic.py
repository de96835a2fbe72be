"""Periodic runs: stretches of a text that say the same few words over and over.

A run has a smallest period q: words q apart are equal throughout. Every run
of period q covers two neighbouring points of the grid 0, q, 2q, ..., so it is
enough to compare the words at neighbouring points, for all periods n (1 +
1/2 + 1/3 + ...) pairs, and to extend the equal ones as far as they go to
both sides. How far follows in a few steps from an index of some suffixes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.texts import with_text_columns

# Words that a run must have at least, besides two periods.
LEAST_WORDS = 12

# A difference cover: any two positions are at most CYCLE - 1 steps away from
# a pair of positions whose remainders are both in COVER.
CYCLE = 31
COVER = (0, 1, 3, 8, 12, 18)
_IN_COVER = np.isin(np.arange(CYCLE), COVER)
_STEPS = np.array([[next(d for d in range(CYCLE) if _IN_COVER[(a + d) % CYCLE] and _IN_COVER[(b + d) % CYCLE])
                    for b in range(CYCLE)] for a in range(CYCLE)])

# Pairs of grid points that are extended at a time.
_AT_ONCE = 500_000


class CommonPrefixes:
    """Tells how many words any two suffixes of a sequence have in common.

    Only suffixes at cover positions are sorted. The last word of the sequence
    must occur once, so that no suffix begins another.
    """

    def __init__(self, words: np.ndarray):
        self._words = np.concatenate([words, np.zeros(CYCLE, words.dtype)])
        at = np.flatnonzero(_IN_COVER[np.arange(len(words)) % CYCLE])
        slot = np.full(len(words) + 1, -1, np.int32)
        slot[at] = np.arange(len(at))
        blocks = np.lib.stride_tricks.sliding_window_view(self._words, CYCLE)[at].astype(">u4")
        rank = _ranks(blocks.view(f"V{4 * CYCLE}").ravel())
        # Ranks by the first CYCLE words, then by twice as many, until all differ.
        levels, step = [rank], CYCLE
        while len(at) and rank.max() < len(at) - 1:
            after = slot[np.minimum(at + step, len(words))]
            rank = _ranks(rank.astype(np.int64) << 32 | np.where(after < 0, 0, rank[after] + 1))
            levels.append(rank)
            step *= 2
        order = np.argsort(rank)
        self._rank = np.full(len(words) + 1, -1, np.int32)
        self._rank[at] = rank
        self._least = [self._neighbours(at[order[:-1]], at[order[1:]], slot, levels)]
        while 2 << len(self._least) - 1 <= len(self._least[0]):
            last, half = self._least[-1], 1 << len(self._least) - 1
            self._least.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, a: np.ndarray, b: np.ndarray, slot: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """The common words of suffixes that are neighbours in order."""
        common = np.zeros(len(a), np.int32)
        for n in range(len(levels) - 1, -1, -1):
            alike = levels[n][slot[a + common]] == levels[n][slot[b + common]]
            common += alike * np.int32(CYCLE << n)
        return common + self._compare(a + common, b + common, np.full(len(a), CYCLE))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from ``a`` and ``b``, counted one by one up to ``most``."""
        common, at = np.zeros(len(a), np.int32), np.flatnonzero(most > 0)
        while len(at):
            at = at[self._words[a[at] + common[at]] == self._words[b[at] + common[at]]]
            common[at] += 1
            at = at[common[at] < most[at]]
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common words of the suffixes from ``a[i]`` and ``b[i]``, which differ, for each i."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        common = self._compare(a, b, steps)
        far = np.flatnonzero(common == steps)
        one, other = self._rank[a[far] + steps[far]], self._rank[b[far] + steps[far]]
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp(high - low)[1] - 1
        for n in np.unique(level):
            m = level == n
            common[far[m]] += np.minimum(self._least[n][low[m]], self._least[n][high[m] - (1 << n)])
        return common


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])[:len(keys)]
    return rank


def _equal_grid_points(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods up to ``longest`` where a grid point and the next hold the same word.

    Short periods go one by one, with all their points; of the long ones, which
    have few points, all periods go together, point by point.
    """
    n, root = len(words), min(isqrt(len(words)), longest)
    for period in range(1, root + 1):
        at = np.flatnonzero(words[:-period:period] == words[period::period]) * period
        yield at, np.full(len(at), period)
    for point in range(n // (root + 1)):
        periods = np.arange(root + 1, min(longest, (n - 1) // (point + 1)) + 1)
        periods = periods[words[periods * point] == words[periods * (point + 1)]]
        yield periods * point, periods


def _in_batches(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= _AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def find_runs(words: np.ndarray, longest: int, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence, as rows of start, length and smallest period, by start, then period.

    The first and the last word must occur once. ``longest`` bounds the periods.
    """
    ahead = back = None
    found = [np.empty((0, 3), np.int64)]
    for at, period in _in_batches(_equal_grid_points(words, longest)):
        if ahead is None:
            ahead, back = CommonPrefixes(words), CommonPrefixes(words[::-1].copy())
        end = at + period + ahead(at, at + period)
        start = at - back(len(words) - at, len(words) - at - period)
        long = (end - start >= np.maximum(2 * period, least))
        found.append(np.unique(np.column_stack([start, end - start, period])[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of the smallest period covers the same stretch.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The runs of each text and the words that stay; texts of like length are cheapest together."""
    numbers = count()
    number = defaultdict(numbers.__next__)
    # A number that no word has keeps the texts apart.
    parts, starts, size = [[next(numbers)]], [], 1
    for words in texts:
        starts.append(size)
        parts += [list(map(number.__getitem__, words)), [next(numbers)]]
        size += len(words) + 1
    runs = find_runs(np.concatenate(parts).astype(np.int64), max(map(len, texts)) // 2, least)
    repeats = np.zeros(size + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(repeats) > 0
    bounds = np.searchsorted(runs[:, 0], [*starts, size])
    for words, start, low, high in zip(texts, starts, bounds, bounds[1:]):
        if low == high:
            yield runs[:0], words
        else:
            drop = repeated[start:start + len(words)]
            yield runs[low:high] - [start, 0, 0], [w for w, d in zip(words, drop.tolist()) if not d]


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space. ``runs`` lists the
    ``start`` (a word number from 0), ``length`` and smallest ``period`` of
    every stretch of at least ``least`` words and two periods that no
    neighbouring word extends, by start, then period. ``collapsed`` is the text
    with the first period of each run only, its words joined by one space.
    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Repeated rows get equal results, and input columns that have the name of a
    result are replaced.
    """
    def make():
        def rows(texts: list) -> list[tuple]:
            words = [t.encode().split() if t else [] for t in texts]
            found: list[tuple] = [(np.empty((0, 3), np.int64), w) for w in words]
            alike = defaultdict(list)
            for i, w in enumerate(words):
                if len(w) >= least:
                    alike[len(w).bit_length()].append(i)
            for places in alike.values():
                for i, result in zip(places, _runs_of_texts([words[i] for i in places], least)):
                    found[i] = result
            return [(len(w), *runs.T, b" ".join(kept).decode()) for w, (runs, kept) in zip(words, found)]

        return rows

    columns = {"n_words": "long", "start": "array<long>", "length": "array<long>", "period": "array<long>",
               "collapsed": "string"}
    own = [c for c in docs.columns if c.lower() not in {"n_words", "runs", "collapsed"}]
    plain = docs.toDF(*[f"own_{n}" for n in range(len(docs.columns))])
    found = with_text_columns(plain, make, columns, f"own_{docs.columns.index(text)}")
    return found.select(*[F.col(f"own_{docs.columns.index(c)}").alias(c) for c in own], "n_words",
                        F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")
