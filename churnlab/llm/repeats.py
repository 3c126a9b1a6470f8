"""Remove long passages that occur earlier in the corpus, over a compacted de Bruijn graph.

Every window of k consecutive words is an edge from its first to its last k-1 words. Consecutive
windows that share their least short n-gram (the anchor) form an unbranched path; equal windows
lie on paths with equal anchors. Paths are joined on their anchors, and only those that meet go
on. A path whose whole content occurs earlier is one row, however many windows it has. What is
left, the first of each content, is taken apart into single windows where paths with the same
anchor differ, so the result is exact to the word. Source coordinates (document, first word) go
along from the start and say what is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm import words as W
from churnlab.llm.stored import stored

#: Words in an anchor. Shorter ones give fewer, longer paths but meet by chance more often.
ANCHOR = 6


def _paths(texts: DataFrame, size: int) -> DataFrame:
    """Unbranched runs of windows: anchor, content, doc_id, start (a word), n (windows)."""
    anchor = min(ANCHOR, size)
    span = size - anchor + 1

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in W.slices(batch.column(1)):
                words, rows = W.text_words(data, bounds)
                starts = W.ranges(*W.within(rows, size))
                if not len(starts):
                    continue
                short = W.windows(words, range(anchor))
                least = np.lib.stride_tricks.sliding_window_view(short, span).argmin(axis=1)
                place = starts + least[starts]
                new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
                count = np.diff(np.r_[new, len(starts)])
                step = (np.arange(len(starts)) - np.repeat(new, count)).astype(np.uint64)
                content = np.add.reduceat(
                    W.mix(W.windows(words, range(size))[starts] + W.mix(step + np.uint64(1))), new)
                row = np.searchsorted(rows, starts[new], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(short[place[new]].view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(ids[first + row]), pa.array((starts[new] - rows[row]).astype(np.int32)),
                     pa.array(count.astype(np.int32))],
                    names=["anchor", "content", "doc_id", "start", "n"])

    return texts.mapInArrow(run, "anchor long, content long, doc_id long, start int, n int")


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """The single windows of the given paths of each document: content, doc_id, start."""

    def run(batches):
        for batch in batches:
            ids, spans = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, data, bounds in W.slices(batch.column(1)):
                words, rows = W.text_words(data, bounds)
                hashes = W.windows(words, range(size))
                for row in range(len(bounds) - 1):
                    paths = np.array([(p["start"], p["n"]) for p in spans[first + row]], np.int64)
                    starts = W.ranges(paths[:, 0], paths[:, 1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[starts + rows[row]].view(np.int64)),
                         pa.array(np.full(len(starts), ids[first + row], np.int64)),
                         pa.array(starts.astype(np.int32))], names=["content", "doc_id", "start"])

    return texts.mapInArrow(run, "content long, doc_id long, start int")


def _without(texts: DataFrame, size: int) -> DataFrame:
    """The words of each document that no removed window covers."""

    def run(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                counts.append(len(words))
                if spans:
                    cover = np.zeros(len(words) + 1, np.int64)
                    begins = np.array([s["start"] for s in spans])
                    np.add.at(cover, begins, 1)
                    np.add.at(cover, begins + np.array([s["n"] for s in spans]) + size - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return texts.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def _later(rows: DataFrame) -> DataFrame:
    """Add whether the same content starts earlier: in a smaller doc_id, or further to the front."""
    first = rows.groupBy("content").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return (rows.join(first, "content")
            .withColumn("later", F.struct("doc_id", "start") != F.col("first")).drop("first"))


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus.

    Each word covered by a window of ``size`` words whose sequence also starts earlier is
    removed; windows are judged on the input. Returns a row per document: doc_id, n_words,
    n_removed, text (the kept words, joined by one space). NULL texts have no words. Texts under
    ``size`` words stay whole. doc_ids must differ; rows whose doc_id is NULL are left out.
    """
    texts = docs.where("doc_id is not null").select("doc_id", W.utf8().alias("text"))
    paths = _paths(texts, size)
    met = paths.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor")
    judged = stored(_later(stored(paths.join(met, "anchor"), "repeat_paths")), "repeat_judged")
    branched = (judged.groupBy("anchor")
                .agg(F.min("content").alias("least"), F.max("content").alias("most"))
                .where("least != most").select("anchor"))
    open_ = (judged.where("not later").join(branched, "anchor").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    single = stored(_windows(texts.join(open_, "doc_id").select("doc_id", "text", "spans"), size),
                    "repeat_windows")
    gone = (judged.where("later").select("doc_id", "start", "n")
            .unionByName(_later(single).where("later").select("doc_id", "start", F.lit(1).alias("n"))))
    spans = gone.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return _without(texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans"), size)
