"""Benchmark passages in training texts: found, verified and removed.

A benchmark item is cut into windows of ten consecutive words; an item with fewer
words is one window. The windows are broadcast as a hash set. Each task hashes the
word windows of its texts, looks them up, and compares the words themselves where
a hash is known, so that no text is accused by chance.

The set is broadcast in parts of at most ``BROADCAST_WINDOWS`` windows, about
100 MB. A larger benchmark takes one pass over the texts for each part, and every
pass adds to what the passes before found, so the result is the same.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII; A-Z count as a-z. Edge cases: a null, empty or wordless text has no
words and no hits; a null or wordless item is never found; items with equal texts
are all named; items without an id mark words, but are not named; an empty
benchmark finds nothing; rows that repeat are judged one by one; columns of
``documents`` may have any names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from docsync.llm.word_arrays import (
    LOWER_BYTES,
    Texts,
    Words,
    byte_classes,
    byte_strings,
    joined_words,
    split_words,
    text_slices,
    windows,
)
from docsync.session import new_work_dir

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 1_000_000

WORD_CHARACTERS = byte_classes(
    "".join(c for c in map(chr, range(128)) if not (c.isascii() and c.isalnum()))
)


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``item``, ``hash``, ``words`` (how many) and ``text`` of every window of a
    benchmark with columns ``item`` and ``text``."""

    def run(batches):
        for texts in text_slices(batches):
            words = split_words(texts, WORD_CHARACTERS, LOWER_BYTES)
            count = words.counts()
            joined, start, end = joined_words(LOWER_BYTES[texts.data], words, WORD_CHARACTERS)
            for n in np.unique(np.minimum(count[count > 0], size)).tolist():
                value, at = windows(words, n)
                whole = (count[words.document[at]] == n) | (n == size)
                value, at = value[whole], at[whole]
                yield pa.RecordBatch.from_arrays(
                    [
                        texts.rows.column("item").take(pa.array(words.document[at])),
                        pa.array(value.view(np.int64)),
                        pa.array(np.full(len(at), n, np.int32)),
                        byte_strings(joined, start[at], end[at + n - 1]),
                    ],
                    names=["item", "hash", "words", "text"],
                )

    key = benchmark.schema["item"].dataType.simpleString()
    return benchmark.select("item", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"item {key}, hash long, words int, text string"
    )


@dataclass
class WindowSet:
    """Distinct windows sorted by hash, with the items that hold each."""

    hash: np.ndarray
    words: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    items: pa.Array
    item_bounds: np.ndarray
    # True where some window's hash starts with these bits.
    starts: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, table: pa.Table) -> WindowSet:
        """From the columns of ``item_windows``."""
        value = table.column("hash").to_numpy().view(np.uint64)
        texts = np.array(table.column("text").to_pylist(), object)
        order = sorted(range(len(value)), key=lambda k: (value[k], texts[k]))
        order = np.array(order, np.int64)
        value, texts = value[order], texts[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (texts[1:] != texts[:-1])
        first = np.flatnonzero(new)
        encoded = [t.encode() for t in texts[first]]
        bits = max(10, (8 * len(first)).bit_length())
        starts = np.zeros(1 << bits, bool)
        shift = np.uint64(64 - bits)
        starts[value[first] >> shift] = True
        return cls(
            value[first],
            table.column("words").to_numpy()[order][first],
            np.frombuffer(b"".join(encoded), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64),
            table.column("item").combine_chunks().take(pa.array(order)),
            np.append(first, len(value)),
            starts,
            shift,
        )

    def find(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of every known window in the texts."""
        at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        joined = None
        for n in np.unique(self.words).tolist():
            value, place = windows(words, n)
            maybe = np.flatnonzero(self.starts[value >> self.shift])
            value, place = value[maybe], place[maybe]
            window = np.searchsorted(self.hash, value)
            while len(window):  # one turn, but for windows whose hashes are equal
                window = np.minimum(window, len(self.hash) - 1)
                same = self.hash[window] == value
                value, place, window = value[same], place[same], window[same]
                if not len(window):
                    break
                if joined is None:
                    joined = joined_words(LOWER_BYTES[texts.data], words, WORD_CHARACTERS)
                right = self.words[window] == n
                right[right] = self._reads(window[right], place[right], n, *joined)
                at.append(place[right])
                which.append(window[right])
                more = ~right & (window + 1 < len(self.hash))
                value, place, window = value[more], place[more], window[more] + 1
        return np.concatenate(at), np.concatenate(which)

    def _reads(self, window, place, n, joined, start, end) -> np.ndarray:
        """Whether each window's text stands at its place."""
        begin, size = start[place], end[place + n - 1] - start[place]
        same = size == self.bounds[window + 1] - self.bounds[window]
        begin, size, known = begin[same], size[same], self.bounds[window[same]]
        if len(size):
            cut = np.concatenate([[0], np.cumsum(size)])
            step = np.arange(cut[-1]) - np.repeat(cut[:-1], size)
            equal = joined[np.repeat(begin, size) + step] == self.text[np.repeat(known, size) + step]
            same[same] = np.logical_and.reduceat(equal, cut[:-1])
        return same


def _earlier_hits(column: pa.Array, words: Words, texts: Texts) -> np.ndarray:
    """Words inside the spans that an earlier pass found."""
    change = np.zeros(len(words.start) + 1, np.int64)
    spans = column.flatten()
    if len(spans):
        document = np.repeat(np.arange(len(texts)), column.value_lengths().to_numpy())
        for name, step in (("start", 1), ("end", -1)):
            place = spans.field(name).to_numpy() + texts.offsets[document]
            np.add.at(change, np.searchsorted(words.start, place), step)
    return np.cumsum(change[:-1]) > 0


def _hit_spans(hit: np.ndarray, words: Words, texts: Texts) -> pa.Array:
    """Byte spans of the runs of hit words, for each text."""
    joins = np.zeros(len(hit) + 1, bool)
    joins[1:-1] = hit[1:] & hit[:-1] & (words.document[1:] == words.document[:-1])
    first, last = np.flatnonzero(hit & ~joins[:-1]), np.flatnonzero(hit & ~joins[1:])
    offset = texts.offsets[words.document[first]]
    spans = pa.StructArray.from_arrays(
        [pa.array(words.start[first] - offset), pa.array(words.end[last] - offset)], ["start", "end"]
    )
    bounds = np.searchsorted(first, words.bounds).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), spans)


def _items(at: np.ndarray, window: np.ndarray, words: Words, known: WindowSet, texts: Texts) -> pa.Array:
    """Items with a window in each text (an item may repeat)."""
    pair = np.unique(words.document[at] * len(known.hash) + window)
    document, window = np.divmod(pair, max(1, len(known.hash)))
    count = known.item_bounds[window + 1] - known.item_bounds[window]
    cut = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(known.item_bounds[window] - cut[:-1], count) + np.arange(cut[-1])
    bounds = cut[np.searchsorted(document, np.arange(len(texts) + 1))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), known.items.take(pa.array(row)))


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = WINDOW_WORDS,
    with_text: bool = False,
    broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """One row per document: ``document`` (its columns but the text), ``n_words``,
    ``n_hit`` (words inside an occurrence of a benchmark window), ``spans`` (where
    those words stand, in UTF-8 bytes) and ``items`` (the items found, sorted);
    with ``with_text`` also ``text``."""
    spark = documents.sparkSession
    work = new_work_dir(spark, "benchmark-overlap")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    item_windows(items, size).distinct().write.parquet(f"{work}/windows")
    known = spark.read.parquet(f"{work}/windows")
    parts = max(1, math.ceil(known.count() / broadcast_windows))

    others = [documents[name] for name in documents.columns if name != text_col]
    rows = documents.select(
        F.struct(*others).alias("document"),
        F.col(text_col).cast("string").alias("text"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
        F.array().cast(ArrayType(items.schema["item"].dataType)).alias("items"),
    )
    given = rows.schema
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for number in range(parts):
        last = number == parts - 1
        shared = spark.sparkContext.broadcast(WindowSet.of(known.where(part == number).toArrow()))
        keep = with_text or not last
        counts = [StructField("n_words", LongType()), StructField("n_hit", LongType())]
        schema = [given["document"], *[given["text"]] * keep, *counts, given["spans"], given["items"]]
        rows = rows.mapInArrow(_scan(shared, keep), StructType(schema))
        if not last:
            rows.write.parquet(f"{work}/pass-{number}")
            rows = spark.read.parquet(f"{work}/pass-{number}")
    named = F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull())))
    return rows.withColumn("items", named)


def _scan(shared, keep_text: bool):
    def run(batches):
        known = shared.value
        for texts in text_slices(batches):
            words = split_words(texts, WORD_CHARACTERS, LOWER_BYTES)
            at, window = known.find(texts, words)
            change = np.bincount(at, minlength=len(words.start) + 1)
            change -= np.bincount(at + known.words[window], minlength=len(change))
            hit = np.cumsum(change[:-1]) > 0
            hit |= _earlier_hits(texts.rows.column("spans"), words, texts)
            before = np.concatenate([[0], np.cumsum(hit)])[words.bounds]
            old, new = texts.rows.column("items"), _items(at, window, words, known, texts)
            out = {"document": texts.rows.column("document")}
            if keep_text:
                out["text"] = texts.rows.column("text")
            out |= {
                "n_words": pa.array(words.counts().astype(np.int64)),
                "n_hit": pa.array(np.diff(before)),
                "spans": _hit_spans(hit, words, texts),
                "items": new if not len(old.flatten()) else _both(old, new),
            }
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return run


def _both(old: pa.Array, new: pa.Array) -> pa.Array:
    """Two columns of lists, joined row by row."""
    joined = [a + b for a, b in zip(old.to_pylist(), new.to_pylist())]
    return pa.array(joined, pa.list_(new.type.value_type))


def _without_spans(text: Column, spans: Column) -> Column:
    """The text without the bytes of ``spans``."""
    data = text.cast("binary")
    starts = F.array_append(F.transform(spans, lambda s: s["start"]), F.octet_length(text).cast("long"))
    ends = F.array_prepend(F.transform(spans, lambda s: s["end"]), F.lit(0).cast("long"))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(data, a.cast("int") + 1, (b - a).cast("int")))
    return F.array_join(F.transform(kept, lambda x: x.cast("string")), "")


def remove_passages(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", drop_documents: bool = False, **options
) -> DataFrame:
    """``documents`` without benchmark passages, with the same columns: the hit
    words are cut from the texts, or with ``drop_documents`` the documents that hold
    any are left out. A text without hits stays as it is, null included."""
    found = find_passages(documents, benchmark, text_col, with_text=True, **options)
    if drop_documents:
        found = found.where("n_hit = 0")
    clean = F.when(F.col("n_hit") == 0, F.col("text")).otherwise(
        _without_spans(F.col("text"), F.col("spans"))
    )
    columns = [
        clean.alias(name) if name == text_col else F.col("document")[name].alias(name)
        for name in documents.columns
    ]
    return found.select(*columns)
