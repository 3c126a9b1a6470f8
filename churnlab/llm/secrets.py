"""Find secrets in texts: fixed formats, and a small convolutional network over characters.

The formats find assignments to password-like names, cloud access keys and long hexadecimal
strings. Every token of 6 or more characters is a candidate besides if it has a digit or follows a
word such as "password" or "key"; the network reads the characters of a candidate and around it. It is trained on findings of the formats against the other candidates,
with the text before the candidate hidden half of the time, so that it learns what secrets look
like and not only the words before them. Its output is calibrated on findings kept back from
training, and the threshold is the highest that still finds the wanted share of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.stored import stored
from churnlab.llm.words import whole_text

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*[0-9][A-Za-z0-9+/_.=-]*")
#: Tokens without a digit, after a word that announces a secret.
ANNOUNCED = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?:password|passwd|passphrase|pass|pwd|pw|secret|token|api_?key|key)"
                       r"[\"']?(?:\x20*[:=]\x20*|\x20+(?:(?:is|was)\x20+)?)[\"']?"
                       r"(?=([A-Za-z+/_.=-]{6,}+)(?![0-9]))", re.IGNORECASE | re.ASCII)
KINDS = ("assign", "access", "hex", "learned")

#: Characters read before a candidate, from its start, and after its end.
BEFORE, FROM, AFTER = 16, 48, 16
#: Different candidates that the network learns from in one task.
BLOCK = 1 << 13
#: Characters by kind; all others are one more.
_CLASSES = ("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789",
            "=", ":", "\"'", " \t\r\n", ".", "+/", "-_", "@", "\0")
_CODE = np.full(128, len(_CLASSES), np.int64)
for _i, _chars in enumerate(_CLASSES):
    _CODE[[ord(c) for c in _chars]] = _i
_WIDTH = 5


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """Findings of the fixed formats: (start, end, number of the kind), in order."""
    spans = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    spans += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, bool, str]]:
    """Tokens with a digit, or announced: start, end, whether a format covers part of it, and its window."""
    places = [match.span() for match in CANDIDATE.finditer(text)]
    places += [match.span(1) for match in ANNOUNCED.finditer(text)]
    out = []
    for start, end in sorted(places):
        if end - start >= 6:
            found = any(a < end and start < b for a, b, _ in spans)
            out.append((start, end, found, text[max(0, start - BEFORE):start].rjust(BEFORE, "\0")
                        + text[start:start + FROM].ljust(FROM, "\0") + text[end:end + AFTER].ljust(AFTER, "\0")))
    return out


def _patches(windows: list[str], hide: np.ndarray | None = None) -> np.ndarray:
    """One-hot characters of each window, as overlapping patches."""
    points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(len(windows), -1)
    codes = np.where(points < 128, _CODE[np.minimum(points, 127)], len(_CLASSES))
    if hide is not None:
        codes[hide, :BEFORE] = _CODE[0]
    hot = np.eye(len(_CLASSES) + 1, dtype=np.float32)[codes]
    view = np.lib.stride_tricks.sliding_window_view(hot, _WIDTH, axis=1)
    return view.reshape(len(windows), view.shape[1], -1)


@dataclass
class SecretNetwork:
    """One convolution, the greatest response of each filter, and a calibrated logistic output."""
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    threshold: float = 1.0

    def margin(self, windows: list[str]) -> np.ndarray:
        parts = [np.zeros(0, np.float32)]
        for i in range(0, len(windows), 2000):
            response = np.maximum(_patches(windows[i:i + 2000]) @ self.filters + self.bias, 0).max(axis=1)
            parts.append(response @ self.weights)
        return np.concatenate(parts)

    def chance(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50)))

    def probability(self, windows: list[str]) -> np.ndarray:
        return self.chance(self.margin(windows))


def _network(parameters: np.ndarray, filters: int) -> SecretNetwork:
    """The network whose filters, bias and weights are parts of one array."""
    return SecretNetwork(parameters[:-2 * filters].reshape(-1, filters), parameters[-2 * filters:-filters],
                         parameters[-filters:])


def _study(state: np.ndarray, filters: int, windows: list[str], labels: np.ndarray, learn: np.ndarray,
           random: np.random.Generator) -> np.ndarray:
    """One pass over the candidates ``learn`` with Adam. The state is the parameters, both moments of
    their gradients, and the number of steps so far."""
    state = state.copy()
    parameters, mean, square = state[:-1].reshape(3, -1)
    net = _network(parameters, filters)
    for batch in np.array_split(random.permutation(learn), max(1, len(learn) // 64)):
        if not len(batch):
            continue
        patches = _patches([windows[i] for i in batch], random.random(len(batch)) < 0.5)
        raw = patches @ net.filters + net.bias
        place = raw.argmax(axis=1)
        top = np.maximum(np.take_along_axis(raw, place[:, None], 1)[:, 0], 0)
        error = (1 / (1 + np.exp(-np.clip(top @ net.weights, -50, 50))) - labels[batch]) / len(batch)
        back = error[:, None] * net.weights * (top > 0)
        chosen = np.take_along_axis(patches, place[:, :, None], 1)
        gradient = np.concatenate([np.einsum("bfi,bf->if", chosen, back).ravel(), back.sum(axis=0), error @ top])
        state[-1] += 1
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient * gradient - square)
        parameters -= 0.01 * (mean / (1 - 0.9 ** state[-1])) / (np.sqrt(square / (1 - 0.999 ** state[-1])) + 1e-8)
    return state


def fit_network(each: Callable[[Callable], list[np.ndarray]], recall: float = 0.98,
                filters: int = 24, epochs: int = 12, seed: int = 5) -> SecretNetwork | None:
    """Fit on two thirds of the labelled candidates, calibrate on the rest. None if there are
    too few of either label to learn from.

    The candidates lie in blocks. ``each`` applies a function of a block's number, windows and labels
    to every block, and returns the arrays of numbers that it gives. In each epoch every block
    improves the same network, and the mean of the improved ones is the next.
    """
    counts = sum(each(lambda block, windows, labels: np.array([labels.sum(), (~labels).sum()])), np.zeros(2))
    if counts.min() < 12:
        return None

    def parts(block: int, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.random.default_rng([seed, block]).permutation(len(labels))
        held = np.arange(len(labels)) % 3 == 0
        return order[held], order[~held]

    random = np.random.default_rng(seed)
    size = (_WIDTH * (len(_CLASSES) + 1) + 2) * filters
    state = np.zeros(3 * size + 1, np.float32)
    state[:size] = random.normal(0, 0.2, size)
    state[size - 2 * filters:size - filters] = 0
    for epoch in range(epochs):
        state = np.mean(each(lambda block, windows, labels: _study(
            state, filters, windows, labels, parts(block, labels)[1],
            np.random.default_rng([seed, block, epoch]))), axis=0, dtype=np.float64).astype(np.float32)
    net = _network(state[:size], filters)

    def margins(block: int, windows: list[str], labels: np.ndarray) -> np.ndarray:
        """Margins of the candidates kept back, in hundredths, with their labels and how often each occurs."""
        held = parts(block, labels)[0]
        margin = np.floor(100 * np.clip(net.margin([windows[i] for i in held]), -50, 50))
        pairs, times = np.unique(np.stack([margin, labels[held]], axis=1), axis=0, return_counts=True)
        return np.column_stack([pairs, times]).ravel()

    found = np.concatenate(each(margins)).reshape(-1, 3)
    pairs, at = np.unique(found[:, :2], axis=0, return_inverse=True)
    margin, truth, times = (pairs[:, 0] / 100).astype(np.float32), pairs[:, 1], np.bincount(at, found[:, 2])
    for _ in range(500):
        error = (net.chance(margin) - truth) * times / times.sum()
        net.slope = max(1e-3, net.slope - 0.1 * float(error @ margin + 0.01 * (net.slope - 1)))
        net.offset -= 0.1 * float(error.sum())
    if truth.any():
        so_far = np.cumsum(times * truth)
        lowest = np.searchsorted(so_far, np.floor((so_far[-1] - 1) * (1 - recall)), side="right")
        net.threshold = float(net.chance(margin[lowest:lowest + 1])[0])
    return net


def train_network(windows: list[str], labels: np.ndarray, **settings) -> SecretNetwork | None:
    """``fit_network`` on candidates at hand, as one block."""
    return fit_network(lambda work: [work(0, windows, labels)], **settings)


def labelled_blocks(tokens: DataFrame) -> DataFrame:
    """All different candidates, dealt by a hash into blocks of about ``BLOCK``: a row per block."""
    different = tokens.select("window", "found").distinct()
    blocks = max(1, different.count() // BLOCK)
    return different.groupBy(F.pmod(F.xxhash64("window"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("window", "found"))).alias("tokens")).select(
        "block", F.col("tokens.window").alias("windows"), F.col("tokens.found").alias("labels"))


def _each(blocks: DataFrame) -> Callable[[Callable], list[np.ndarray]]:
    def apply(work: Callable) -> list[np.ndarray]:
        def run(batches):
            for batch in batches:
                for i, block in enumerate(batch.column(0).to_pylist()):
                    result = work(block, batch.column(1)[i].as_py(), np.array(batch.column(2)[i].as_py(), bool))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([np.asarray(result, np.float64).tobytes()], pa.binary())],
                        names=["block", "result"])

        rows = blocks.mapInArrow(run, "block long, result binary").collect()  # a few numbers per candidate at most
        return [np.frombuffer(r.result) for r in sorted(rows, key=lambda r: r.block)]

    return apply


def find_secrets(docs: DataFrame, recall: float = 0.98) -> DataFrame:
    """Secrets in every whole text.

    Returns a row per row of ``docs``: doc_id and spans, an array of (start, end, kind) in
    order, in code points, the end exclusive. Kinds are assign, access, hex, and learned for
    what only the network finds. NULL texts have none. The network learns from all different
    candidates. Without enough findings to learn from, only the formats are applied.
    """
    span = "struct<start:int,end:int,kind:int>"
    token = "struct<start:int,end:int,found:boolean,window:string>"
    schema = f"doc_id long, spans array<{span}>, tokens array<{token}>"
    arrow_span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])
    arrow_token = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("found", pa.bool_()),
                             ("window", pa.string())])

    def scan(batches):
        for batch in batches:
            spans, tokens = [], []
            for text in batch.column(1).to_pylist():
                found = format_spans(text)
                spans.append([dict(start=a, end=b, kind=k) for a, b, k in found])
                tokens.append([dict(start=a, end=b, found=f, window=w)
                               for a, b, f, w in _candidates(text, found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(arrow_span)),
                 pa.array(tokens, pa.list_(arrow_token))], names=["doc_id", "spans", "tokens"])

    scanned = stored(docs.select("doc_id", whole_text().alias("text")).mapInArrow(scan, schema),
                     "secret_candidates")
    tokens = scanned.select(F.explode("tokens").alias("t")).select("t.found", "t.window")
    network = fit_network(_each(stored(labelled_blocks(tokens), "labelled_candidates")), recall)

    def judge(batches):
        for batch in batches:
            spans, tokens = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            owner = [(row, t) for row, ts in enumerate(tokens) for t in ts if not t["found"]]
            if network:
                chance = network.probability([t["window"] for _, t in owner])
                for (row, t), sure in zip(owner, chance >= network.threshold, strict=True):
                    if sure:
                        spans[row].append(dict(start=t["start"], end=t["end"], kind=3))
            spans = [[dict(s, kind=KINDS[s["kind"]]) for s in
                      sorted(row, key=lambda s: (s["start"], s["kind"]))] for row in spans]
            named = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(named))],
                                             names=["doc_id", "spans"])

    return scanned.mapInArrow(judge, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")
