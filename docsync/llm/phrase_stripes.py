"""Phrases whose words belong together, mined from stripes of next words.

A stripe belongs to a prefix, a phrase of k words, and counts each word that follows
it. Every task builds the stripes of its texts, Spark brings the stripes of a prefix
together, and they are added up element by element. A merged stripe gives the counts
of all phrases that extend its prefix by a word, and the most frequent of them says
whether the prefix is hardly ever used alone. Phrases grow word by word: a phrase is
counted only if the phrases without its first and without its last word are frequent,
as it cannot be more frequent than they are.

Which phrases are frequent is broadcast as a bitmap of fixed size. Its chance hits
cost work, but never change a count. The stripe of a prefix that stands in a great
many places is cut into parts by its next words, so that no task gets all of it.

Texts fall into pieces at the signs ``.,;:!?`` and at line ends, and pieces into words
at spaces and tabs; phrases never leave a piece. A-Z count as a-z, and every language
is counted for itself. Words are told apart by hashes of 64 bits: among a hundred
million frequent words, two share one with a probability of 0.03 %.

Edge cases: a null text is an empty one; a null language is ``und``; repeated rows count
as often as they occur; other columns are not read; an empty table gives no phrases.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsync.llm.word_arrays import (
    LOWER_BYTES,
    Texts,
    Words,
    byte_classes,
    byte_strings,
    joined_words,
    split_words,
    text_slices,
)
from docsync.session import new_work_dir

LEAST_COUNT = 10
LONGEST = 3
MOST_PHRASES = 2000
# A phrase is dropped if a longer one has this part of its occurrences, in percent.
SUBSUMED = 50

# Text handled at once: more of it folds more repeated phrases before the shuffle.
SLICE_BYTES = 4 << 20
# Bits of the frequent phrases' bitmap.
BITMAP_BITS = 27
# A prefix with more occurrences has its stripe cut, but at most so many prefixes.
STRIPE_WORDS = 4_000_000
MOST_CUT = 100_000

PIECE_ENDS = ".,;:!?\n\v\f\r"
WORD_CHARACTERS = byte_classes(" \t" + PIECE_ENDS)
_ENDS = 1 - byte_classes(PIECE_ENDS)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Frequent:
    """The frequent phrases of one length: a bitmap of their keys, and the keys
    of those whose stripes are cut, with the number of parts."""

    bitmap: np.ndarray
    cut: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame, words: int) -> Frequent:
        """From phrases with ``key`` and ``n``, in a corpus of so many ``words``."""
        place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        rows = phrases.select(F.shiftright(place, 6).alias("at"), bit.alias("bit"))
        rows = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        bitmap = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
        bitmap[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
        most = max(STRIPE_WORDS, words // MOST_CUT)
        cut = phrases.where(F.col("n") > most).select("key", "n").toArrow()
        key = cut.column("key").to_numpy().view(np.uint64)
        order = np.argsort(key)
        parts = -(-cut.column("n").to_numpy() // most)
        return cls(bitmap, key[order], parts[order].astype(np.uint64))

    def holds(self, key: np.ndarray) -> np.ndarray:
        place = key >> np.uint64(64 - BITMAP_BITS)
        return (self.bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) > 0

    def part(self, key: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The part of its prefix's stripe that each next word belongs to."""
        if not len(self.cut):
            return np.zeros(len(key), np.uint64)
        at = np.minimum(np.searchsorted(self.cut, key), len(self.cut) - 1)
        return np.where(self.cut[at] == key, following % self.parts[at], np.uint64(0))


def _split(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, their keys (a hash of word and language), and whether each word is
    followed by another in its piece."""
    words = split_words(texts, WORD_CHARACTERS, LOWER_BYTES)
    langs = texts.rows.column("lang").dictionary_encode()
    of_lang = np.array([_lang_key(x) for x in langs.dictionary.to_pylist()], np.uint64)
    key = words.hash ^ of_lang[langs.indices.to_numpy()][words.document]
    ends = np.cumsum(_ENDS[texts.data], dtype=np.int32)[words.start]
    followed = np.zeros(len(key), bool)
    followed[:-1] = (ends[1:] == ends[:-1]) & (words.document[1:] == words.document[:-1])
    return words, key, followed


def _lang_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def count_words(documents: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (a word), ``key`` and ``n`` from documents with columns
    ``lang`` and ``text``."""

    def run(batches):
        for texts in text_slices(batches, most_bytes=SLICE_BYTES):
            words, key, _ = _split(texts)
            key, first, n = np.unique(key, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("lang").take(pa.array(words.document[first])),
                    byte_strings(LOWER_BYTES[texts.data], words.start[first], words.end[first]),
                    pa.array(key.view(np.int64)),
                    pa.array(n),
                ],
                names=["lang", "phrase", "key", "n"],
            )

    counted = documents.mapInArrow(run, "lang string, phrase string, key long, n long")
    return counted.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def stripes(documents: DataFrame, length: int, frequent: Frequent) -> DataFrame:
    """Stripes of the frequent prefixes of ``length`` words, one row for each slice
    of text and part: ``key``, ``part``, ``prefix``, and the ``following`` words' keys
    with their ``counts``, as packed numbers."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        known = shared.value
        for texts in text_slices(batches, most_bytes=SLICE_BYTES):
            words, word, followed = _split(texts)
            n = len(word) - length
            if n <= 0:
                continue
            key = word.copy()
            for k in range(1, length):
                key[:n + 1] = key[:n + 1] * _STEP + word[k : n + 1 + k]
            whole = followed[:n].copy()
            for k in range(1, length):
                whole &= followed[k : n + k]
            held = known.holds(key[:n + 1])
            at = np.flatnonzero(whole & held[:n] & held[1 : n + 1])
            if not len(at):
                continue
            prefix, following = key[at], word[at + length]
            part = known.part(prefix, following)
            order = np.lexsort((following, part, prefix) if part.any() else (following, prefix))
            at, prefix, following, part = at[order], prefix[order], following[order], part[order]
            new_row, new = _changes(prefix, part), _changes(prefix, part, following)
            row, start = np.flatnonzero(new_row), np.flatnonzero(new)
            count = np.diff(np.append(start, len(at))).astype(np.uint64)
            bounds = np.append(np.searchsorted(start, row), len(start))
            joined, begin, end = joined_words(LOWER_BYTES[texts.data], words, WORD_CHARACTERS)
            first = at[row]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(prefix[row].view(np.int64)),
                    pa.array(part[row].view(np.int64)),
                    byte_strings(joined, begin[first], end[first + length - 1]),
                    _packed(following[start], bounds),
                    _packed(count, bounds),
                ],
                names=["key", "part", "prefix", "following", "counts"],
            )

    return documents.mapInArrow(
        run, "key long, part long, prefix string, following binary, counts binary")


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(column: pa.Array) -> np.ndarray:
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(values, np.uint8)[bounds[0] : bounds[-1]].view(np.uint64)


def _sizes(rows: pa.RecordBatch) -> np.ndarray:
    """Elements of each stripe."""
    return pc.binary_length(rows.column("counts")).to_numpy() // 8


def merge_stripes(found: DataFrame, least: int) -> DataFrame:
    """Add up the stripes of each prefix. One row for each phrase that occurs
    ``least`` times: ``prefix``, ``following`` (the key of its last word), ``key`` and ``n``."""

    def run(batches):
        rest = None  # the last stripe so far, which may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                merged = _merged(batch if rest is None else pa.concat_batches([rest, batch]))
                rest = merged.slice(merged.num_rows - 1)
                yield _frequent_phrases(merged.slice(0, merged.num_rows - 1), least)
        if rest is not None:
            yield _frequent_phrases(rest, least)

    order = ["key", "part", "prefix"]
    return found.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        run, "prefix string, following long, key long, n long")


def _merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One stripe for each prefix and part, from sorted rows."""
    prefix = rows.column("prefix")
    new = _changes(rows.column("key").to_numpy(), rows.column("part").to_numpy())
    new[1:] |= pc.not_equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)
    following, count = (_unpacked(rows.column(c)) for c in ("following", "counts"))
    stripe = np.repeat(np.cumsum(new) - 1, _sizes(rows))
    order = np.lexsort((following, stripe))
    stripe, following = stripe[order], following[order]
    start = np.flatnonzero(_changes(stripe, following))
    count = np.add.reduceat(count[order], start)
    first = np.flatnonzero(new)
    bounds = np.searchsorted(stripe[start], np.arange(len(first) + 1))
    names = rows.select(["key", "part", "prefix"]).take(pa.array(first))
    columns = [*names.columns, _packed(following[start], bounds), _packed(count, bounds)]
    return pa.RecordBatch.from_arrays(columns, schema=rows.schema)


def _frequent_phrases(rows: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """The elements of merged stripes that count ``least`` or more."""
    following, count = (_unpacked(rows.column(c)) for c in ("following", "counts"))
    row = np.repeat(np.arange(len(rows)), _sizes(rows))
    kept = count >= least
    row, following, count = row[kept], following[kept], count[kept]
    key = rows.column("key").to_numpy().view(np.uint64)[row] * _STEP + following
    return pa.RecordBatch.from_arrays(
        [
            rows.column("prefix").take(pa.array(row)),
            pa.array(following.view(np.int64)),
            pa.array(key.view(np.int64)),
            pa.array(count.astype(np.int64)),
        ],
        names=["prefix", "following", "key", "n"],
    )


def frequent_phrases(documents: DataFrame, longest: int, least: int, work: str) -> list[DataFrame]:
    """Phrases of one word, of two, and so on: ``lang``, ``phrase``, ``key`` and ``n``.
    Those of one word are all there, of others those that occur ``least`` times.
    They are written under the shared folder ``work``."""
    spark: SparkSession = documents.sparkSession
    count_words(documents).write.parquet(f"{work}/phrases-1")
    levels = [spark.read.parquet(f"{work}/phrases-1")]
    total = levels[0].agg(F.sum("n")).first()[0] or 0
    words = levels[0].where(F.col("n") >= least)
    last_words = words.select(F.col("key").alias("following"), "lang", F.col("phrase").alias("word"))
    for length in range(1, longest):
        frequent = Frequent.of(levels[-1].where(F.col("n") >= least), total)
        found = merge_stripes(stripes(documents, length, frequent), least).join(last_words, "following")
        phrase = F.concat_ws(" ", "prefix", "word").alias("phrase")
        found.select("lang", phrase, "key", "n").write.parquet(f"{work}/phrases-{length + 1}")
        levels.append(spark.read.parquet(f"{work}/phrases-{length + 1}"))
    return levels


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def weakest_cuts(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Every candidate (``lang``, ``phrase``, ``a``) with its lowest score over all
    cuts into two phrases, and how often those occur: ``l`` and ``r``."""
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", "a", words.alias("words"),
                             F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        _joined(F.slice("words", F.lit(1), F.col("cut"))).alias("left"),
        _joined(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])

    def exact(name):
        return F.col(name).cast("decimal(15,0)")

    score = F.call_function(
        "div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")


def not_subsumed(candidates: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Candidates of which no longer phrase has ``percent`` of the occurrences.

    Phrases that are longer by one word decide: one that is longer by more holds one
    of them, which is as frequent at least."""
    words = F.split("phrase", " ")
    inner = F.array(_joined(F.slice(words, F.lit(1), F.size(words) - 1)),
                    _joined(F.slice(words, F.lit(2), F.size(words) - 1)))
    most = longer.select("lang", F.explode(inner).alias("phrase"), "n")
    most = most.groupBy("lang", "phrase").agg(F.max("n").alias("in_longer"))
    alone = F.col("in_longer").isNull() | (100 * F.col("in_longer") < percent * F.col("a"))
    return candidates.join(most, ["lang", "phrase"], "left").where(alone).drop("in_longer")


def mine(
    documents: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    most: int = MOST_PHRASES,
    subsumed: int = SUBSUMED,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words of each language: ``lang``,
    ``rank``, ``phrase``, ``a`` (how often it occurs), ``l`` and ``r`` (how often its parts
    do, at the cut with the lowest score), ``n`` (words of the language) and ``score``,
    a million times ``a * a / (l * r)``."""
    work = new_work_dir(documents.sparkSession, "phrases")
    levels = frequent_phrases(
        documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")),
        longest, least, work,
    )
    totals = levels[0].groupBy("lang").agg(F.sum("n").alias("n"))
    levels[0] = levels[0].where(F.col("n") >= least)
    candidates = _union(levels[1:]).select("lang", "phrase", F.col("n").alias("a"))
    if longest > 2:
        candidates = not_subsumed(candidates, _union(levels[2:]), subsumed)
    scored = weakest_cuts(candidates, _union(levels[:-1]))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
