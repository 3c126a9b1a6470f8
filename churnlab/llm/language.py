"""Language identification by unigram pieces, marginalised over segmentations.

Each language has its own probabilities for the pieces of one fixed, public vocabulary. A text's
score under a language is the sum, over its words, of the log-probability summed over all ways
to cut the word into pieces. The classifier learns from a bounded sample of each language and
reads every text once to predict; only piece counts per language, whose number the vocabulary
bounds, leave the tasks.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm import lattice as L
from churnlab.llm.words import whole_text

#: Letters with the marks on them, such as vowel signs.
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Words whose scores a task keeps at a time.
KEPT_WORDS = 300_000
#: What is predicted for texts without a letter.
UNKNOWN = "und"


@dataclass
class LanguageModel:
    vocabulary: L.Vocabulary
    languages: list[str]
    logs: np.ndarray


def _words(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def train_languages(docs: DataFrame, vocabulary: L.Vocabulary,
                    sample: int = 20_000) -> LanguageModel:
    """Learn piece probabilities per value of ``lang`` from rows with a text and a lang.

    Of each language at most about ``sample`` rows are read, chosen by a hash of doc_id, so
    reruns agree; languages with fewer rows are learned from all of them.
    """
    labelled = docs.where("lang is not null and text is not null")
    frequent = labelled.groupBy("lang").count().where(F.col("count") > sample).collect()
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    chosen = F.lit(True)
    for row in frequent:
        chosen &= (F.col("lang") != row["lang"]) | (place < sample / row["count"])
    known = labelled.where(chosen).select("text", "lang")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def flush(counts):
        languages = sorted({lang for lang, _ in counts})
        words = sorted({word for _, word in counts})
        table = np.zeros((len(words), len(languages)))
        row, column = {w: i for i, w in enumerate(words)}, {x: i for i, x in enumerate(languages)}
        for (lang, word), n in counts.items():
            table[row[word], column[lang]] = n
        for i in range(0, len(words), 20_000):
            part = L.expected_pieces(shared.value, shared.value.start, words[i:i + 20_000],
                                     table[i:i + 20_000])
            piece, lang = np.nonzero(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([languages[x] for x in lang], pa.string()), pa.array(piece, pa.int64()),
                 pa.array(part[piece, lang])], names=["lang", "piece", "n"])

    def count(batches):
        counts: dict[tuple[str, str], int] = defaultdict(int)
        for batch in batches:
            for text, lang in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                for word in _words(text):
                    counts[lang, word] += 1
                if len(counts) > KEPT_WORDS:
                    yield from flush(counts)
                    counts.clear()
        if counts:
            yield from flush(counts)

    rows = (known.mapInArrow(count, "lang string, piece long, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in rows})
    expected = np.zeros((vocabulary.size, len(languages)))
    for r in rows:
        expected[r.piece, languages.index(r.lang)] = r.n
    return LanguageModel(vocabulary, languages, L.learned(expected, vocabulary))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` (0 to 1) to the rows.

    Only the text is looked at. NULL texts and texts without a letter get ``und`` and score 0,
    as do all texts if the model knows no language. Other columns stay as they are.
    """
    keep = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        place: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            langs, sure = [], []
            for i in range(0, len(texts), 500):
                split = [_words(text) for text in texts[i:i + 500]]
                if len(place) > KEPT_WORDS:
                    place, scores = {}, scores[:0]
                new = list({w for words in split for w in words if w not in place})
                for j in range(0, len(new), 20_000):
                    part = new[j:j + 20_000]
                    place.update(zip(part, range(len(place), len(place) + len(part)), strict=True))
                    scores = np.concatenate([scores, L.word_scores(model.vocabulary, model.logs, part)])
                for words in split:
                    if not words or not model.languages:
                        langs.append(UNKNOWN)
                        sure.append(0.0)
                        continue
                    total = scores[np.fromiter(map(place.__getitem__, words), np.int64)].sum(axis=0)
                    chance = np.exp(total - total.max())
                    langs.append(model.languages[int(total.argmax())])
                    sure.append(float(chance.max() / chance.sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(sure, pa.float64())],
                names=[*keep, "lang_pred", "score"])

    rows = docs.select(*keep, whole_text().alias("text"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)
