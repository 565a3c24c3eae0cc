"""Document fingerprints by Order MinHash, which follow edit distance.

A text's k-mers (runs of K bytes) are numbered by occurrence, so that the second
"abc" differs from the first. Their hashes fall into BINS bins; each bin takes
its least ``TAKEN`` numbered k-mers, puts them back in text order and hashes
the tuple. Two texts agree in a bin only if they share those k-mers in the same
order, so that moving text around lowers the likeness as well as changing it.
One hash per k-mer serves all bins, which makes the work a sort of the text.

Edge cases: null and empty texts have the same fingerprint, that of no k-mers;
a text under K bytes is a single k-mer; equal texts have equal fingerprints;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docsync.llm.word_arrays import mix, span_hashes

K = 10
TAKEN = 2
BINS = 64
_DIGITS = 8  # hexadecimal digits for each bin
_EMPTY = "0" * _DIGITS
_SLICE = 1 << 20
_ROWS = 512  # rows handled at once
_HASH = np.uint64(((1 << 40) - 1) << 24)  # the bits of a k-mer's hash that count


def kmers(data: np.ndarray) -> np.ndarray:
    """Hash of each run of K bytes, in text order."""
    parts = []
    for a in range(0, max(1, len(data) - K + 1), _SLICE):
        part = data[a : a + _SLICE + K - 1]
        start = np.arange(max(1, len(part) - K + 1))
        parts.append(span_hashes(part, start, np.minimum(start + K, len(part))))
    return np.concatenate(parts)


def fingerprint(text: bytes) -> str:
    """BINS hexadecimal numbers of 8 digits; 0 stands for an empty bin."""
    if not text:
        return _EMPTY * BINS
    value = kmers(np.frombuffer(text, np.uint8))
    value &= _HASH
    if len(value) < 1 << 24:  # hash and place sort as one number
        packed = np.sort(value | np.arange(len(value), dtype=np.uint64))
        value, place = packed & _HASH, packed & ~_HASH
    else:
        place = np.argsort(value, kind="stable")
        value = value[place]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(value)), 0))
    number = np.arange(len(value)) - first
    numbered = mix(mix(value) + number.astype(np.uint64))
    if len(value) < 1 << 24:
        packed = np.sort((numbered & _HASH) | place)
        numbered, place = packed & _HASH, packed & ~_HASH
    else:
        order = np.argsort(numbered)
        numbered, place = numbered[order] & _HASH, place[order]
    # The bin is the top of the hash, so that each bin is a run of the sorted hashes.
    bounds = np.searchsorted(numbered, np.arange(BINS, dtype=np.uint64) << np.uint64(58))
    after = np.append(bounds[1:], len(numbered))
    taken, where = [], []
    for k in range(TAKEN):
        there = bounds + k < after
        at = np.where(there, bounds + k, 0)
        taken.append(np.where(there, numbered[at] + np.uint64(1), np.uint64(0)))
        where.append(np.where(there, place[at].astype(np.int64), len(text)))
    out = np.zeros(BINS, np.uint64)
    order = np.argsort(np.stack(where), 0, kind="stable")
    for row in np.take_along_axis(np.stack(taken), order, 0):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + row)
    short = np.where(taken[0] == 0, 0, np.maximum(out >> np.uint64(32), 1))
    return short.astype(">u4").tobytes().hex()


def with_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column, under the name it is mapped to.

    Equal texts close to each other are worked out once."""
    kept = documents.drop(*columns.values())
    names = kept.columns

    def run(batches):
        for batch in (b.slice(k, _ROWS) for b in batches for k in range(0, b.num_rows, _ROWS)):
            known: dict[bytes, str] = {}
            found = []
            for column in columns:
                texts = pc.fill_null(batch.column(column).cast(pa.binary()), b"")
                out = []
                for text in texts:
                    text = text.as_py()
                    if text not in known:
                        known[text] = fingerprint(text)
                    out.append(known[text])
                found.append(pa.array(out, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*names, *columns.values()])

    added = [StructField(name, StringType()) for name in columns.values()]
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins filled in either of two fingerprints in which they
    agree: 1 for equal texts, two empty ones included."""
    def bins(x):
        return F.regexp_extract_all(x, F.lit(f"(.{{{_DIGITS}}})"), F.lit(1))

    pairs = F.arrays_zip(bins(a).alias("a"), bins(b).alias("b"))
    filled = F.filter(pairs, lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    same = F.size(F.filter(filled, lambda p: p["a"] == p["b"]))
    return F.when(F.size(filled) == 0, 1.0).otherwise(same / F.size(filled))
