"""Periodic runs: stretches of a text in which the same few words repeat at once, four times or more.

Two equal stretches that no neighbouring word extends are a maximal pair.  Where
a pair's distance is at most a third of its length, the words from the start of
the first stretch to the end of the second are a run, and its period is the
smallest distance of such a pair.  Pairs are found in the tree of LCP intervals,
the groups of suffixes with a common beginning, from long beginnings to short
ones: when two groups meet, positions of the smaller one look for partners with
another word before them in the larger one.

Suffixes are sorted for many texts at once with NumPy.  Only suffixes that have
another one with a long enough common beginning nearby come into the tree.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.words import lists, slices, utf8

REPEATS = 4      # a run is at least so many times as long as its period
SHORTEST = 6     # and has at least so many words
_LEAST = SHORTEST - 1  # words that the two stretches of any pair have in common
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _words(part: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the number of the word with which each text begins."""
    data, bounds = utf8(part)
    inside = ~_BLANK[data]
    first = inside.copy()
    first[1:] &= _BLANK[data[:-1]]
    first[bounds[:-1][np.diff(bounds) > 0]] = inside[bounds[:-1][np.diff(bounds) > 0]]
    at = np.flatnonzero(first)
    letters = np.append(0, np.cumsum(inside))
    ends = np.append(letters[at], letters[-1])
    words = pa.Array.from_buffers(pa.large_string(), len(at), [
        None, pa.py_buffer(ends.astype(np.int64).tobytes()), pa.py_buffer(data[inside].tobytes())])
    return words, np.searchsorted(at, bounds)


def _sorted_suffixes(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes in order of text and words, and (k, ranks): ranks that agree where the first k words do.

    Each text ends with an id that occurs nowhere else in it.
    """
    place = np.arange(len(ids))
    width = int(ids.max()).bit_length()
    key = (((text << width) | ids) << width) | np.append(ids[1:], 0)
    order, k, levels = np.argsort(key, kind="stable"), 2, []
    new = np.append(True, np.diff(key[order]) != 0)
    rank = np.empty(len(ids), np.int64)
    rank[order] = place[new][np.cumsum(new) - 1]
    open_ = place  # places in the order whose suffixes others share k words with
    while True:
        levels.append((k, rank.copy()))
        group = rank[order[open_]]
        tied = np.append(group[1:] == group[:-1], False)
        tied[1:] |= tied[:-1].copy()
        open_, group = open_[tied], group[tied]
        if not len(open_):
            return order, levels
        own = order[open_]
        following = rank[own + k]
        by = np.lexsort((following, group))
        own, following = own[by], following[by]
        order[open_] = own
        new = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        rank[own] = open_[new][np.cumsum(new) - 1]
        k *= 2


def _common(a: np.ndarray, b: np.ndarray, ids: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many words the suffixes ``a`` and ``b``, pair by pair, have in common at their beginning."""
    total = np.zeros(len(a), np.int64)
    for k, rank in reversed(levels):
        total += k * (rank[a + total] == rank[b + total])
    return total + (ids[a + total] == ids[b + total])


class _Interval:
    """Positions whose suffixes begin alike: all in order, and in order for each word before them."""

    __slots__ = ("all", "classes")

    def __init__(self, position: int, before: int):
        self.all, self.classes = [position], {before: [position]}

    def take(self, other: _Interval) -> None:
        for mine, more in ((self.all, other.all), *((self.classes.setdefault(c, []), p) for c, p in other.classes.items())):
            if len(more) < 8:
                for p in more:
                    insort(mine, p)
            else:
                mine += more
                mine.sort()


def _pairs(positions: list[int], shared: list[int], before: list[int]) -> list[tuple[int, int, int]]:
    """(start, end, distance) of the maximal pairs whose distance is small for their length.

    ``positions`` are in order of their suffixes, ``shared`` is the length of the beginning that each has
    in common with the one before it, and ``before`` numbers the words in front of them.
    """
    found, waiting = [], []

    def meet(a: _Interval, b: _Interval, length: int) -> _Interval:
        small, large = (a, b) if len(a.all) < len(b.all) else (b, a)
        reach = length // (REPEATS - 1)
        for word, own in small.classes.items():
            for x in own:
                lo, hi = bisect_left(large.all, x - reach), bisect_right(large.all, x + reach)
                if lo == hi:
                    continue
                # So close together, equal stretches lie one period apart each, and all but the first have
                # the same word before them: the first one in reach and the next one show every class there.
                nearby = {front[large.all[lo]], front[large.all[min(bisect_left(large.all, x, lo, hi), hi - 1)]]}
                for other in nearby - {word}:
                    theirs = large.classes[other]
                    for y in theirs[bisect_left(theirs, x - reach):bisect_right(theirs, x + reach)]:
                        if abs(x - y) + length >= SHORTEST:
                            found.append((min(x, y), max(x, y) + length, abs(x - y)))
        large.take(small)
        return large

    front = dict(zip(positions, before))
    for position, length in zip(positions, shared):
        # ``waiting`` holds intervals and the length that each shares with the next one.
        if waiting:
            waiting[-1][1] = length
        interval = _Interval(position, front[position])
        while len(waiting) > 1 and waiting[-2][1] >= length:
            last, previous = waiting.pop(), waiting.pop()
            waiting.append([meet(previous[0], last[0], previous[1]), length])
        waiting.append([interval, 0])
    while len(waiting) > 1:
        last, previous = waiting.pop(), waiting.pop()
        waiting.append([meet(previous[0], last[0], previous[1]), 0])
    return found


def _runs(words: pa.Array, rows: np.ndarray) -> np.ndarray:
    """(start, end, period) of every run, as numbers of words, in order of start and period."""
    sizes = np.diff(rows)
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    ids = np.zeros(len(text), np.int64)
    own = np.ones(len(text), bool)
    own[ends] = False
    ids[own] = words.dictionary_encode().indices.to_numpy() + 1
    none = np.zeros((0, 3), np.int64)
    if len(words) < SHORTEST:
        return none
    order, levels = _sorted_suffixes(ids, text)

    # Neighbours in the order that have enough words in common.
    rank = levels[min(1, len(levels) - 1)][1]
    near = np.flatnonzero(rank[order[1:]] == rank[order[:-1]]) + 1
    shared = np.zeros(len(order) + 1, np.int64)
    shared[near] = _common(order[near - 1], order[near], ids, levels)
    shared[shared < _LEAST] = 0
    most = np.maximum(shared[:-1], shared[1:])
    places = np.flatnonzero(most)
    if not len(places):
        return none
    group = np.cumsum(shared[:-1] == 0)[places]
    # A suffix can be in a pair only if one of its group is near for the words that it shares with any.
    by = np.lexsort((order[places], group))
    gap = np.where(np.diff(group[by]) == 0, np.diff(order[places[by]]), len(order))
    gap = np.minimum(np.append(gap, len(order)), np.append(len(order), gap))
    kept = np.sort(places[by[gap * (REPEATS - 1) <= most[places[by]]]])
    if not len(kept):
        return none
    # Two suffixes share what all neighbours between them do.
    least = np.minimum.reduceat(shared[:kept[-1] + 1], np.append(0, kept[:-1] + 1))
    positions = order[kept]
    before = np.where(positions > 0, ids[positions - 1], 0)
    before = np.where(before > 0, before, -1)
    found = []
    starts = np.append(np.flatnonzero(np.append(0, least[1:]) == 0), len(kept))
    positions, least, before = positions.tolist(), least.tolist(), before.tolist()
    for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if hi - lo > 1:
            found += _pairs(positions[lo:hi], least[lo:hi], before[lo:hi])
    if not found:
        return none
    found = np.array(found)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    smallest = np.append(True, (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 0))
    found = found[smallest]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    found[:, :2] -= text[found[:, 0]][:, None]  # without the ids that end texts
    return found


def periodic_runs(text: Column) -> Column:
    """The runs of each text, and the text without their repeats: (n, runs, collapsed).

    Words are parted by ASCII white space and compared as they are; ``n`` is their number.  A run is a
    stretch whose words repeat with a smallest period, at least ``REPEATS`` periods and ``SHORTEST`` words
    long, that no neighbouring word extends.  ``runs`` holds (start, length, period) in words, counted from
    0, by start and then period.  ``collapsed`` joins the words that are left by one blank each: a word goes
    if some run holds it after that run's first period.  A null or empty text has no words and no runs, and
    collapses to an empty text.
    """
    run = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
    kind = pa.struct([("n", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    @F.arrow_udf("struct<n: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        done = [pa.array([], kind)]
        for part in slices(texts):
            words, rows = _words(part)
            runs = _runs(words, rows)
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 1], -1)
            left = np.cumsum(gone[:-1]) == 0
            text = np.searchsorted(rows, runs[:, 0], "right") - 1
            flat = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - rows[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(run))
            kept = lists(words.filter(pa.array(left)).cast(pa.string()), np.append(0, np.cumsum(left))[rows])
            done.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(rows)), lists(flat, np.searchsorted(text, np.arange(len(part) + 1))),
                 pc.binary_join(kept, " ")], fields=list(kind)))
        return pa.concat_arrays(done)

    return found(text)
