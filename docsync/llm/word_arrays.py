"""Words and word windows of whole Arrow batches as numpy arrays.

A batch of texts is one run of UTF-8 bytes with offsets. Splitting it into
words and hashing every word takes a few passes over that run, with no loop
over documents or words. White space is ASCII white space, so that words never
cut a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer document is handled alone and whole.
CHUNK_BYTES = 1 << 20
# Bits that number the rows of a slice, and so the most rows of one.
ROW_BITS = np.uint64(20)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

# 1 for every byte of a word, 0 for white space.
WORD_BYTES = np.ones(256, np.uint8)
WORD_BYTES[[9, 10, 11, 12, 13, 32]] = 0

# Every byte as it is, and with A-Z in lower case.
SAME_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES = SAME_BYTES.copy()
LOWER_BYTES[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of MurmurHash3)."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        n = max(size, 2 * CHUNK_BYTES)
        for name, base in (("_powers", _BASE), ("_inverse_powers", _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverse_powers


@dataclass
class Texts:
    """Some rows of a batch with the bytes of their texts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order: byte spans, document index and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    document: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.bounds)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Cut batches into slices of about ``most_bytes`` of text; null is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        _, where, what = texts.buffers()
        offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(what, np.uint8) if what else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts), first + (1 << int(ROW_BITS)))
            a, b = offsets[first], offsets[last]
            yield Texts(batch.slice(first, last - first), data[a:b], offsets[first : last + 1] - a)
            first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes hash alike wherever they stand."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def split_words(
    texts: Texts, classes: np.ndarray = WORD_BYTES, fold: np.ndarray = SAME_BYTES
) -> Words:
    """Find maximal runs of bytes of one class over 0, within each document."""
    data, offsets = texts.data, texts.offsets
    kind = classes[data]
    new = np.ones(len(data), bool)
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(data))[: len(start)]
    kept = kind[start] > 0
    start, end = start[kept], end[kept]
    bounds = np.searchsorted(start, offsets)
    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    folded = data if fold is SAME_BYTES else fold[data]
    return Words(start, end, document, span_hashes(folded, start, end), bounds)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position, and those positions.

    Windows never cross documents."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = words.hash[:n].copy()
    for k in range(1, size):
        value *= _STEP
        value += words.hash[k : k + n]
    at = np.flatnonzero(words.document[:n] == words.document[size - 1 :])
    return mix(value[at]), at


def distinct_per_document(
    document: np.ndarray, value: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, value) pairs in order, with their counts.

    The lowest ROW_BITS of a value make room for the document's number and come
    back as zeros, whatever rows share the slice, so values of different slices
    can be compared.
    """
    room = np.uint64(64) - ROW_BITS
    key = (document.astype(np.uint64) << room) | (value >> ROW_BITS)
    key, count = np.unique(key, return_counts=True)
    return (key >> room).astype(np.int64), key << ROW_BITS, count


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def byte_classes(separators: str) -> np.ndarray:
    """1 for every byte but those of the ASCII characters ``separators``."""
    classes = np.ones(256, np.uint8)
    classes[list(separators.encode("ascii"))] = 0
    return classes


def joined_words(
    data: np.ndarray, words: Words, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with one space after each, and where each word starts and ends.

    ``data`` and ``classes`` are those that ``words`` was split by, so a run of
    words of one document reads the same whatever stood between them."""
    end = np.cumsum(words.end - words.start + 1)
    out = np.full(end[-1] if len(end) else 0, 32, np.uint8)
    of_word = np.ones(len(out), bool)
    of_word[end - 1] = False
    out[of_word] = data[classes[data] > 0]
    return out, end - 1 - (words.end - words.start), end - 1


def byte_strings(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """Spans of ``data`` as an Arrow column of strings (or of ``kind``)."""
    size = end - start
    cut = np.concatenate([[0], np.cumsum(size)])
    source = np.repeat(start - cut[:-1], size) + np.arange(cut[-1])
    parts = [None, pa.py_buffer(cut.astype(np.int32)), pa.py_buffer(data[source])]
    return pa.Array.from_buffers(kind or pa.string(), len(start), parts)
