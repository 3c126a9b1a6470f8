"""Find benchmark passages in training documents by spaced-seed hashing.

A mask fixes which words of a short span count and which are ignored, so a seed still matches
where an ignored word was replaced. The masks leave no gap: wherever the permitted number of
words is replaced, one of them matches. Test and training seeds are joined by hash inside the tasks
that read the documents: the benchmark is the query set, taken in blocks of a bounded number of
bytes, and each block is sent whole to every task. Around each hit, the test item is laid over
the document word by word; the overlap counts if enough words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlab.llm import words as W

#: Seeds over a span of 11 words: 1 counts, 0 is ignored. Together they find every 13 words of
#: which any two are replaced.
MASKS = ("11101001011", "11010011101", "10110110011", "11101110001", "10011101101")
#: Bytes of benchmark text held by each task at a time.
BLOCK_BYTES = 8_000_000
#: Placements of replaced words that are gone through to see whether masks find them all.
_PLACEMENTS = 10_000
_SLOTS = 1 << 20


def _places(mask: str) -> list[int]:
    return [i for i, c in enumerate(mask) if c == "1"]


def _replaceable(size: int, agree: float) -> int:
    """How many of ``size`` words may differ; at least one has to agree."""
    return size - max(1, ceil(agree * size))


def finds_all(masks: tuple[str, ...], size: int, replaced: int) -> bool:
    """Whether some mask matches within ``size`` words wherever ``replaced`` of them differ."""
    laid = [{start + i for i in _places(mask)} for mask in masks
            for start in range(size - len(mask) + 1)]
    return all(any(seed.isdisjoint(gaps) for seed in laid)
               for gaps in combinations(range(size), replaced))


def whole_masks(size: int, replaced: int) -> tuple[str, ...]:
    """Masks over all of ``size`` words that match wherever ``replaced`` of them differ.

    The words are cut into a few more parts than can hold a replaced word, and each mask
    ignores as many parts as words may be replaced.
    """
    if not replaced:
        return ("1" * size,)
    parts = min(size, replaced + 2)
    part = [i * parts // size for i in range(size)]
    return tuple("".join("0" if p in ignored else "1" for p in part)
                 for ignored in combinations(range(parts), replaced))


class _Seeds:
    """Seeds of a block of test items, sorted by hash, for each mask."""

    def __init__(self, items: list[tuple[int, bytes]], masks: tuple[str, ...], least: int,
                 agree: float):
        column = pa.array([text for _, text in items], pa.large_binary())
        parts = [W.text_words(W.lower(data), bounds) for _, data, bounds in W.slices(column)]
        self.items = np.array([i for i, _ in items], np.int64)
        self.words, self.rows = _joined(parts)
        sizes = np.diff(self.rows)
        replaced = _replaceable(least, agree)
        if comb(least, replaced) > _PLACEMENTS or not finds_all(masks, least, replaced):
            masks = (*masks, *whole_masks(least, replaced))
        # An item shorter than a passage is searched as a whole.
        seeds = [(mask, False, sizes >= least) for mask in masks]
        seeds += [(mask, True, sizes == n) for n in np.unique(sizes[(sizes > 0) & (sizes < least)]).tolist()
                  for mask in whole_masks(n, _replaceable(n, agree))]
        self.tables = []
        for mask, whole, fits in seeds:
            first, count = W.within(self.rows, len(mask))
            count = np.where(fits, count, 0)
            starts = W.ranges(first, count)
            found = W.windows(self.words, _places(mask))[starts]
            order = np.argsort(found, kind="stable")
            known = np.zeros(_SLOTS, bool)
            known[found & np.uint64(_SLOTS - 1)] = True
            item = np.repeat(np.arange(len(sizes)), count)
            self.tables.append((mask, whole, found[order], item[order],
                                (starts - first[item])[order], known))


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    words, rows, total = [], [np.zeros(1, np.int64)], 0
    for hashes, bounds in parts:
        words.append(hashes)
        rows.append(bounds[1:] + total)
        total += len(hashes)
    return (np.concatenate(words) if words else np.zeros(0, np.uint64)), np.concatenate(rows)


def _overlaps(seeds: _Seeds, words: np.ndarray, rows: np.ndarray, least: int,
              agree: float) -> dict[tuple[int, int], tuple[int, int, int]]:
    """(row, item) -> words that agree, first and last of them, for the overlaps that count."""
    lays: set[tuple[int, int, int]] = set()
    for mask, whole, hashes, item, place, known in seeds.tables:
        found = W.windows(words, _places(mask))
        maybe = np.flatnonzero(known[found & np.uint64(_SLOTS - 1)])
        low = np.searchsorted(hashes, found[maybe], "left")
        high = np.searchsorted(hashes, found[maybe], "right")
        hit = np.flatnonzero(high > low)
        at = np.repeat(maybe[hit], (high - low)[hit])
        match = W.ranges(low[hit], (high - low)[hit])
        row = np.searchsorted(rows, at, "right") - 1
        inside = np.flatnonzero(at + len(mask) <= rows[row + 1])
        row, at, match = row[inside], at[inside], match[inside]
        if whole:  # few words make a seed of a short item, so most hits are chance
            test = seeds.rows[item[match]]
            same = sum((words[at + i] == seeds.words[test + i]).astype(np.int64)
                       for i in range(len(mask)))
            good = np.flatnonzero(same >= agree * len(mask))
            row, at, match = row[good], at[good], match[good]
        lays.update(zip(row.tolist(), item[match].tolist(), (at - place[match]).tolist(), strict=True))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for row, item, begin in lays:
        test = seeds.words[seeds.rows[item]:seeds.rows[item + 1]]
        low, high = max(begin, rows[row]), min(begin + len(test), rows[row + 1])
        same = words[low:high] == test[low - begin:high - begin]
        size = min(least, len(test))
        if len(same) < size:
            continue
        total = np.r_[0, np.cumsum(same)]
        good = np.flatnonzero(total[size:] - total[:-size] >= agree * size)
        if len(good):
            covered = np.zeros(len(same) + 1, np.int64)
            np.add.at(covered, good, 1)
            np.add.at(covered, good + size, -1)
            agreeing = np.flatnonzero(same & (np.cumsum(covered)[:-1] > 0))
            start = low - rows[row]
            got = (len(agreeing), int(start + agreeing[0]), int(start + agreeing[-1]))
            best[row, item] = max(best.get((row, item), (0, 0, 0)), got)
    return best


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", W.utf8()).toLocalIterator():
        text = bytes(text)
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least: int = 13,
                           agree: float = 0.8, masks: tuple[str, ...] = MASKS,
                           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns a row per document and item: doc_id, item_id, matched_words, first_word and
    last_word (of the passage in the document, from 0). A passage counts where ``least``
    consecutive words, or a whole shorter item, agree in at least ``agree`` of the places.
    Words are compared with A-Z in lower case. NULL and empty texts match nothing, and neither
    do empty items; repeated rows give repeated results, repeated items one each. An item whose
    id is NULL is reported with item_id -1. If ``masks`` miss some passages that count, seeds that
    find them are added.
    """
    schema = ("doc_id long, item_id long, matched_words long, first_word long, last_word long")
    texts = docs.select("doc_id", W.utf8().alias("text"))

    def search(seeds):
        def run(batches):
            for batch in batches:
                ids, out = batch.column(0).to_pylist(), []
                for first, data, bounds in W.slices(batch.column(1)):
                    words, rows = W.text_words(W.lower(data), bounds)
                    found = _overlaps(seeds.value, words, rows, least, agree)
                    out += [(ids[first + row], int(seeds.value.items[item]), *overlap)
                            for (row, item), overlap in sorted(found.items())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i] for x in out], pa.int64()) for i in range(5)],
                    names=["doc_id", "item_id", "matched_words", "first_word", "last_word"])
        return run

    spark = docs.sparkSession
    found = [texts.mapInArrow(search(spark.sparkContext.broadcast(
                _Seeds([(-1 if i is None else i, t) for i, t in block], masks, least, agree))), schema)
             for block in _blocks(benchmark, block_bytes)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
