"""Probability of whole texts under subword pieces, summed over all segmentations.

The pieces come from an existing vocabulary; their probabilities are learned from the training
documents by a few rounds of expectation-maximisation. These start from weights that follow Zipf's
law over the places in the vocabulary's list, as it holds no probabilities. As no piece crosses
a word, a text's probability is the product over its words, and each distinct word of the corpus
is scored once. Words then meet documents in blocks: documents are dealt into blocks of a bounded
number of bytes, and each block gets the scores of its own distinct words. No table of all words
is ever sent to a task.

The same table holds how often each word occurs, which gives the add-one word model that the
subword model is compared with.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm import lattice as L
from churnlab.llm import words as W
from churnlab.llm.stored import stored

#: Bytes of text in a block, about.
BLOCK_BYTES = 32_000_000
#: Distinct words that a task counts before it hands them on.
KEPT_WORDS = 400_000
#: Each character that no piece covers is one of so many.
_CHARACTERS = 0x110000


def _count_words(texts: DataFrame) -> DataFrame:
    """Every word with its number of occurrences in training documents (0: in none)."""

    def run(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                               pa.array(list(counts.values()), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for held_out, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = text.lower().split()
                if held_out:
                    counts.update(dict.fromkeys(words, 0))
                else:
                    counts.update(words)
                if len(counts) > KEPT_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    return texts.select("held_out", "text").mapInArrow(run, "word binary, n long")


def _expected(words: DataFrame, vocabulary, logs: np.ndarray) -> DataFrame:
    def run(batches):
        total = np.zeros((vocabulary.value.size, 1))
        for batch in batches:
            text = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            n = batch.column(1).to_numpy().astype(float)[:, None]
            total += L.expected_pieces(vocabulary.value, logs, text, n)
        piece = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(total[piece, 0])],
                                         names=["piece", "n"])

    return words.mapInArrow(run, "piece long, n double")


def _score_words(words: DataFrame, vocabulary, logs: np.ndarray) -> DataFrame:
    """Hash, occurrences and log10-probability of every word."""

    def run(batches):
        for batch in batches:
            text = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            score = L.word_scores(vocabulary.value, logs, text)[:, 0] / math.log(10)
            hashes = [W.text_words(data, bounds)[0] for _, data, bounds in W.slices(batch.column(0))]
            hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column(1), pa.array(score)],
                names=["word", "n", "score"])

    return words.mapInArrow(run, "word long, n long, score double")


def _table_slices(table: pa.Table, name: str):
    column = table.column(name).combine_chunks()
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for first, data, bounds in W.slices(part):
            yield first, *W.text_words(W.lower(data), bounds)


def text_likelihood(docs: DataFrame, held_out: Column, vocabulary: L.Vocabulary,
                    rounds: int = 3, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10-probability of every whole text.

    The model learns from the rows where ``held_out`` is false. Returns a row per row: doc_id,
    held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (add-one word model) and score (subword model). Words are read with A-Z in lower
    case, white space only separates them, and an empty or NULL text has the end alone.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", held_out.alias("held_out"), W.utf8().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text")), F.count("*"),
                     F.sum(F.when(~F.col("held_out"), 1).otherwise(0))).first()
    blocks, ends = max(1, math.ceil((size[0] or 0) / block_bytes)), size[2] or 0
    shared = spark.sparkContext.broadcast(vocabulary)
    counted = stored(_count_words(texts).groupBy("word").agg(F.sum("n").alias("n")), "likelihood_words")
    known = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    distinct, total = known[0] + (ends > 0), (known[1] or 0) + ends

    logs = vocabulary.start[:, None]
    for _ in range(rounds):
        expected = np.zeros((vocabulary.size, 1))
        found = _expected(counted.where("n > 0"), shared, logs[:, 0])
        for row in found.groupBy("piece").agg(F.sum("n")).collect():
            expected[row[0], 0] = row[1]
        logs = L.learned(expected, vocabulary, prior=1.0)
    end = (ends + 1) / (expected.sum() + ends + 2)
    logs = logs + math.log(1 - end)
    logs[vocabulary.unknown] -= math.log(_CHARACTERS)
    scored = stored(_score_words(counted, shared, logs), "likelihood_scores")

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    dealt = texts.select(block, "doc_id", "held_out", "text").repartition("block")

    def distinct_words(table: pa.Table) -> pa.Table:
        words = np.zeros(0, np.uint64)
        for _, found, _ in _table_slices(table, "text"):
            words = np.union1d(words, found)
        return pa.table({"block": pa.array(np.full(len(words), table.column("block")[0].as_py())),
                         "word": pa.array(words.view(np.int64))})

    needed = dealt.groupBy("block").applyInArrow(distinct_words, "block long, word long")
    needed = needed.join(scored, "word").select("block", "word", "n", "score")
    unit = math.log10(total + distinct + 1)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        word = right.column("word").to_numpy()
        order = np.argsort(word)
        word = word[order]
        n, lattice = (right.column(c).to_numpy()[order] for c in ("n", "score"))
        base = np.log10(n + 1.0)
        out = []
        for _, found, rows in _table_slices(left, "text"):
            at = np.searchsorted(word, found.view(np.int64))
            tokens = np.diff(rows)
            sums = [np.diff(np.r_[0.0, np.cumsum(x[at])][rows]) for x in (n > 0, base, lattice)]
            out.append(np.stack([tokens + 1, sums[0] + (ends > 0),
                                 sums[1] + math.log10(ends + 1) - (tokens + 1) * unit,
                                 sums[2] + math.log10(end)]))
        tokens, seen, base_score, lattice_score = np.concatenate(out, axis=1)
        return pa.table({"doc_id": left.column("doc_id"), "held_out": left.column("held_out"),
                         "n_tokens": tokens.astype(np.int64),
                         "n_known": np.rint(seen).astype(np.int64),
                         "train_tokens": np.full(len(tokens), total, np.int64),
                         "base_score": base_score, "score": lattice_score})

    return dealt.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
