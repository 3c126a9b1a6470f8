"""Probability of words under a subword vocabulary, summed over all segmentations.

A word, marked at its front, can be cut into vocabulary pieces in many ways. The forward
recursion adds up the probabilities of all of them in log space, for many words at a time; with
the backward recursion it also gives how often each piece is expected to occur, from which piece
probabilities are learned. Pieces never reach across words, so a text's probability is the
product over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np

#: Put before each word, as the vocabulary does.
MARK = "▁"
#: Words of up to so many characters are worked on together, longer ones by classes of doubled length,
#: so that one long word doesn't widen the table of all others.
SHORT = 100


_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 20


def _characters(words: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)


class Vocabulary:
    """Pieces of a subword vocabulary, with a starting log-probability for each.

    The vocabulary lists its pieces from frequent to rare, so the starting values follow Zipf's
    law over the places in that list. One more entry stands for every character that is no piece.
    """

    def __init__(self, pieces: Sequence[str]):
        self.size = len(pieces) + 1
        self.unknown = len(pieces)
        weights = 1.0 / (np.arange(self.size) + 10.0)
        self.start = np.log(weights / weights.sum())
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_length.setdefault(len(piece), []).append(i)
        #: For each length: hashes of the pieces in order, their numbers, and which slots occur.
        self.tables = {}
        for length, numbers in sorted(by_length.items()):
            text = _characters([pieces[i] for i in numbers]).reshape(-1, length).astype(np.uint64)
            hashes = np.zeros(len(numbers), np.uint64)
            for place in range(length):
                hashes = hashes * _BASE + text[:, place]
            order = np.argsort(hashes)
            slots = np.zeros(_SLOTS, bool)
            slots[hashes >> np.uint64(44)] = True
            self.tables[length] = hashes[order], np.array(numbers)[order], slots

    def edges(self, words: Sequence[str]) -> tuple[list, np.ndarray]:
        """Pieces found in the words, grouped by end and length in the order of ends:
        (end, length, word numbers, pieces); and the length of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        text = _characters(words).astype(np.uint64)
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = sizes[word] - place
        found = []
        hashes = np.zeros(len(text), np.uint64)
        for length in range(1, max(self.tables, default=0) + 1):
            hashes = hashes[:len(text) - length + 1] * _BASE + text[length - 1:]
            if length not in self.tables:
                continue
            known, numbers, slots = self.tables[length]
            at = np.flatnonzero(slots[hashes >> np.uint64(44)])
            at = at[left[at] >= length]
            match = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            right = known[match] == hashes[at]
            at, piece = at[right], numbers[match[right]]
            if length == 1:
                alone = np.ones(len(text), bool)
                alone[at] = False
                missing = np.flatnonzero(alone)
                at = np.r_[at, missing]
                piece = np.r_[piece, np.full(len(missing), self.unknown)]
            found.append((place[at] + length, np.full(len(at), length), word[at], piece))
        end, length, word, piece = map(np.concatenate, zip(*found, strict=True))
        key = end * (max(self.tables, default=1) + 1) + length
        if key.max(initial=0) < 1 << 16:  # sorts many times faster
            key = key.astype(np.uint16)
        order = np.argsort(key, kind="stable")
        end, length, word, piece = end[order], length[order], word[order], piece[order]
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        groups = [(end[i], length[i], word[i:j], piece[i:j])
                  for i, j in zip(np.r_[0, cuts], np.r_[cuts, len(end)], strict=True)]
        return groups, sizes


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The pieces of a sentencepiece model file; by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return Vocabulary([model.id_to_piece(i) for i in range(model.get_piece_size())
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))])


def _by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Marked words of similar length, with their numbers."""
    sizes = np.array([len(word) + len(MARK) for word in words])
    classes = np.ceil(np.log2(np.maximum(sizes / SHORT, 1)))
    for one in np.unique(classes):
        numbers = np.flatnonzero(classes == one)
        yield numbers, [MARK + words[i] for i in numbers]


def _forward(edges: list, sizes: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Log-probability of each front of each word: places by words by models."""
    alpha = np.full((sizes.max() + 1, len(sizes), logs.shape[1]), -np.inf)
    alpha[0] = 0.0
    for end, length, word, piece in edges:
        here = alpha[end]
        here[word] = np.logaddexp(here[word], alpha[end - length][word] + logs[piece])
    return alpha


def word_scores(vocabulary: Vocabulary, logs: np.ndarray, words: Sequence[str]) -> np.ndarray:
    """Log-probability of each word under each column of ``logs`` (pieces by models)."""
    out = np.zeros((len(words), logs.shape[1]))
    for numbers, marked in _by_length(words):
        edges, sizes = vocabulary.edges(marked)
        out[numbers] = _forward(edges, sizes, logs)[sizes, np.arange(len(marked))]
    return out


def expected_pieces(vocabulary: Vocabulary, logs: np.ndarray, words: Sequence[str],
                    counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, each word taken ``counts`` times; counts
    has a row per word and a column per corpus, ``logs`` is one model's."""
    out = np.zeros((vocabulary.size, counts.shape[1]))
    for numbers, marked in _by_length(words):
        out += _expected(vocabulary, logs, marked, counts[numbers])
    return out


def _expected(vocabulary: Vocabulary, logs: np.ndarray, marked: list[str], counts: np.ndarray) -> np.ndarray:
    out = np.zeros((vocabulary.size, counts.shape[1]))
    edges, sizes = vocabulary.edges(marked)
    alpha = _forward(edges, sizes, logs[:, None])[:, :, 0]
    every = np.arange(len(marked))
    beta = np.full(alpha.shape, -np.inf)
    beta[sizes, every] = 0.0
    whole = alpha[sizes, every]
    shares, pieces, words_ = [], [], []
    for end, length, word, piece in reversed(edges):
        onwards = logs[piece] + beta[end][word]
        here = beta[end - length]
        shares.append(np.exp(alpha[end - length][word] + onwards - whole[word]))
        pieces.append(piece)
        words_.append(word)
        here[word] = np.logaddexp(here[word], onwards)
    share, piece, word = map(np.concatenate, (shares, pieces, words_))
    for column in range(counts.shape[1]):
        out[:, column] = np.bincount(piece, share * counts[word, column], len(out))
    return out


def learned(expected: np.ndarray, vocabulary: Vocabulary, prior: float = 100.0) -> np.ndarray:
    """Log-probabilities of the pieces from their expected counts, each column by itself,
    smoothed by ``prior`` occurrences spread like the vocabulary's starting values."""
    counts = expected + prior * np.exp(vocabulary.start)[:, None]
    return np.log(counts / counts.sum(axis=0))
