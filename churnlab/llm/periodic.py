"""Find stretches of words that repeat with a period, such as a block pasted several times.

A run is a stretch with smallest period q, at least 2 q words long, that no neighbouring word
extends. Its words and the same words q further on share all but q of its length; both differ in
the word before and in the word after: they are a maximal pair. So the maximal pairs no further
apart than the words they share are exactly the runs, each with its period and the period's
multiples, and no candidate has to be extended or checked word by word.

Maximal pairs come from the tree of intervals of suffixes with common beginnings, built from the
deepest interval upwards. An interval keeps its places in order, grouped by the word to their left:
places with the same word to their left never form a maximal pair and are passed over together.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlab.llm import words as W

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes, those with equal beginnings side by side, and how many words each
    shares with the one before it."""
    n = len(ids)
    ranks, width = [np.unique(ids, return_inverse=True)[1].astype(np.int32)], 1
    while True:
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[:max(n - width, 0)] += ranks[-1][width:] + 1
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int32)
        rank[order] = np.r_[0, np.cumsum(key[1:] != key[:-1])]
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank)
        width *= 2
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + shared, order[1:] + shared
        open_ = np.flatnonzero(np.maximum(a, b) < n)
        same = open_[ranks[level][a[open_]] == ranks[level][b[open_]]]
        shared[same] += 1 << level
    return order, np.r_[0, shared]


class _Places:
    """Places in ascending order, and where a new word to the left begins among them."""

    def __init__(self, place: int):
        self.all, self.turns = [place], [place]

    def add(self, place: int, left: list[int]) -> None:
        at = bisect_left(self.all, place)
        before = left[self.all[at - 1]] if at else None
        if at < len(self.all):
            after = self.all[at]
            was, now = left[after] != before, left[after] != left[place]
            if now and not was:
                insort(self.turns, after)
            elif was and not now:
                del self.turns[bisect_left(self.turns, after)]
        if left[place] != before:
            insort(self.turns, place)
        self.all.insert(at, place)

    def others(self, place: int, reach: int, left: list[int]):
        """Places within reach that have another word to their left."""
        turn = max(bisect_right(self.turns, place - reach) - 1, 0)
        while turn < len(self.turns) and self.turns[turn] <= place + reach:
            begin = self.turns[turn]
            turn += 1
            if left[begin] != left[place]:
                first = bisect_left(self.all, max(begin, place - reach))
                last = bisect_right(self.all, place + reach)
                if turn < len(self.turns):
                    last = min(last, bisect_left(self.all, self.turns[turn]))
                yield from self.all[first:last]


def runs(ids: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of at least ``least`` words, in order."""
    if len(ids) < max(least, 2):
        return []
    left = [-1, *ids.tolist()]
    found: dict[tuple[int, int], int] = {}

    def join(one: _Places, other: _Places, shared: int) -> _Places:
        if len(one.all) < len(other.all):
            one, other = other, one
        for place in other.all:
            for match in one.others(place, shared, left):
                period = abs(match - place)
                if shared + period >= least:
                    run = min(place, match), shared + period
                    found[run] = min(period, found.get(run, period))
        for place in other.all:
            one.add(place, left)
        return one

    order, shared = (x.tolist() for x in sorted_suffixes(ids))
    open_: list[list] = []  # intervals not closed yet: words shared, places
    for place, common in zip(order, [*shared[1:], 0], strict=True):
        places = _Places(place)
        while open_ and open_[-1][0] > common:
            length, earlier = open_.pop()
            places = join(earlier, places, length)
        if 2 * common >= least:  # a shorter beginning is in no run that is long enough
            if open_ and open_[-1][0] == common:
                open_[-1][1] = join(open_[-1][1], places, common)
            else:
                open_.append([common, places])
    return sorted((start, length, period) for (start, length), period in found.items())


def _repeating(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches (first word, end) covered by n-grams that occur twice in their row. Each run
    lies within one stretch."""
    starts = W.ranges(*W.within(rows, size))
    if not len(starts):
        return starts, starts
    row = np.searchsorted(rows, starts, "right").astype(np.uint64)
    grams = W.windows(words, range(size))[starts] ^ W.mix(row)
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = starts[twice]
    if not len(at):
        return at, at
    new = np.r_[True, (at[1:] > at[:-1] + size) | (row[twice][1:] != row[twice][:-1])]
    return at[new], at[np.r_[new[1:], True]] + size


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Runs of every document, and its text with each run cut down to one period.

    Returns a row per row of ``docs``: doc_id, runs (array of start, length and period in words,
    by start and period, each at least ``least`` words long), text (the words that no run repeats,
    joined by one space). NULL, empty and blank texts have no runs and an empty text. A text of one
    repeated word is one run of period 1. Further columns are ignored.
    """
    size = (least + 1) // 2

    def document(text: bytes, first: int, stretches: list, begins, ends, data) -> tuple[list, str]:
        kept, found = text.split(), []
        for begin, end in stretches:
            numbers: dict[bytes, int] = {}
            ids = [numbers.setdefault(data[begins[i]:ends[i]].tobytes(), i) for i in range(begin, end)]
            found += [(start + begin - first, length, period)
                      for start, length, period in runs(np.array(ids), least)]
        if found:
            cover = np.zeros(len(kept) + 1, np.int64)
            start, length, period = np.array(found).T
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            kept = [kept[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
        found.sort(key=lambda run: (run[0], run[2]))
        return [dict(zip(("start", "length", "period"), run)) for run in found], b" ".join(kept).decode()

    def search(batches):
        for batch in batches:
            for first, data, bounds in W.slices(batch.column(1)):
                begins, ends, rows = W.spans(data, bounds)
                words = W.hashes(data, begins, ends)
                stretches = np.stack(_repeating(words, rows, size), axis=1)
                stretches = stretches[stretches[:, 1] - stretches[:, 0] >= least]
                per_row = np.searchsorted(stretches[:, 0], rows)
                done = [document(data[bounds[i]:bounds[i + 1]].tobytes(), rows[i],
                                 stretches[per_row[i]:per_row[i + 1]].tolist(), begins, ends, data)
                        for i in range(len(bounds) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(done)), pa.array([d[0] for d in done], pa.list_(_RUN)),
                     pa.array([d[1] for d in done], pa.string())], names=["doc_id", "runs", "text"])

    return docs.select("doc_id", W.utf8().alias("text")).mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
