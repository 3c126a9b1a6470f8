"""Words of many texts at once: Spark expressions, and hashes in numpy for use inside tasks.

A word is a run of characters other than the ASCII white space (space and U+0009 to U+000D).
The numpy part works on the UTF-8 bytes of whole Arrow columns, so no Python object is made
per word. Equal words have equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space between words, as characters and as a regular-expression class.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK, _BASE, np.uint64)])
_INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK, pow(_BASE, -1, 1 << 64), np.uint64)])


def whole_text(text: str | Column = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column = "text") -> Column:
    """Number of words of the text."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def utf8(text: str | Column = "text") -> Column:
    """The text's bytes, the form in which tasks read it."""
    return whole_text(text).cast("binary")


def slices(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of at most ``limit`` bytes (or one longer row) of a binary column: the
    number of the first row, the bytes, and where each row begins in them, the end included."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    rows = len(column)
    if not rows:
        return
    _, places, values = column.buffers()
    begins = np.frombuffer(places, kind)[column.offset:column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(values or b"", np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(begins, begins[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, data[begins[first]:begins[last]], begins[first:last + 1] - begins[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of each word in the bytes, and the first word of each row (one more at
    the end). A word never reaches across two rows."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | cut[1:])) + 1
    return begins, ends, np.searchsorted(begins, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        low = begins[i]
        j = int(np.searchsorted(ends, low + _BLOCK, "right"))
        if j <= i:  # one word longer than a block
            digest = hashlib.sha256(data[low:ends[i]].tobytes()).digest()
            out[i] = int.from_bytes(digest[:8], "little")
            i += 1
            continue
        part = data[low:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[:len(part)], out=total[1:])
        a, b = begins[i:j] - low, ends[i:j] - low
        out[i:j] = mix((total[b] - total[a]) * _INVERSE[a])
        i = j
    return out


def text_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the first word of each row (one more at the end)."""
    begins, ends, rows = spans(data, bounds)
    return hashes(data, begins, ends), rows


def windows(words: np.ndarray, places: list[int] | range) -> np.ndarray:
    """Hash, for each start, of the words at ``places`` after it; the array is shorter than
    ``words`` by the last place. Windows may reach across rows: see ``within``."""
    count = max(0, len(words) - places[-1])
    out = np.zeros(count, np.uint64)
    for place in places:
        out *= np.uint64(_BASE)
        out += words[place:place + count]
    return mix(out)


def within(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First window of ``size`` words of each row, and the number of its windows."""
    return rows[:-1], np.maximum(np.diff(rows) - size + 1, 0)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each row, one row after the other."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - counts), counts)
