"""Quality rules: plain text statistics and n-gram perplexity bands.

A modified Kneser-Ney model over runs of four characters is counted by Spark
on the whole corpus. Characters rather than words keep the model small: rare runs
are left to the shorter runs, so the model never holds more than 1 / LEAST_SHARE
runs of each length, however large the corpus. Languages share that room by the
square roots of their sizes, so that a rare language keeps its own runs too. Each length is a sorted array of 64-bit hashes beside its values, which
tasks search for whole batches at once.

Every document gets its bits per character. Each language has a lower and an
upper bound, set from the quartiles of its documents: text that is far too
predictable (repetition, boilerplate) or far too surprising (garbage, markup)
is rejected.

Edge cases: a null text is an empty one and fails the base rules; a null
language is a language of its own; rows that repeat are judged alike, once per
row; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.word_arrays import (
    Texts,
    distinct_per_document,
    mix,
    span_hashes,
    split_words,
    sums,
    text_slices,
    windows,
)
from docsync.session import new_work_dir

ORDER = 4
LEAST_SHARE = 2e-7
# Bounds lie this many times the distance of the quartiles beyond them; that
# distance counts as LEAST_SPREAD bits at least, for groups of like documents.
BAND_WIDTH = 3.5
LEAST_SPREAD = 0.04

# A symbol is the low half of a character's code point; white space counts as one.
SYMBOL_BITS = 16
_SYMBOLS = np.arange(256, dtype=np.uint64)
_SYMBOLS[[9, 10, 11, 12, 13]] = 32

_LINE_BYTES = np.ones(256, np.uint8)
_LINE_BYTES[10] = 0
_SIGNS = np.zeros(256, np.int64)
_SIGNS[list(b"#*$%&|<>")] = 1


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words inside any
    three-word window that occurs twice or more in the text)."""
    words = split_words(texts)
    first_bytes = ((texts.data & 0xC0) != 0x80).astype(np.int64)
    characters = np.concatenate([[0], np.cumsum(first_bytes)])
    in_words = characters[words.end] - characters[words.start]

    lines = split_words(texts, _LINE_BYTES)
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    document, text = lines.document[has_word], lines.hash[has_word]
    distinct, _, _ = distinct_per_document(document, text)
    repeats = np.bincount(document, minlength=len(texts)) - np.bincount(
        distinct, minlength=len(texts)
    )

    window, at = windows(words, 3)
    bits = np.uint64(max(1, (len(texts) - 1).bit_length()))
    key = (words.document[at].astype(np.uint64) << (np.uint64(64) - bits)) | (window >> bits)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.hash), np.int64)
    for k in range(3):
        covered[at[again] + k] = 1
    return {
        "n_words": words.counts(),
        "word_chars": sums(in_words, words.bounds),
        "n_symbols": sums(_SIGNS[texts.data], texts.offsets),
        "n_dup_lines": repeats,
        "n_repeat_words": sums(covered, words.bounds),
    }


def symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of every character, and the bounds of texts among them."""
    start = np.flatnonzero((texts.data & 0xC0) != 0x80)
    found = _SYMBOLS[texts.data[start]]
    wide = np.flatnonzero(found >= 0xC0)  # characters of two to four bytes
    at = start[wide]
    more = 1 + (found[wide] >= 0xE0) + (found[wide] >= 0xF0)
    code = found[wide] & (np.uint64(0x3F) >> more.astype(np.uint64))
    for k in (1, 2, 3):
        here = more >= k
        after = texts.data[np.minimum(at[here] + k, len(texts.data) - 1)]
        code[here] = code[here] << np.uint64(6) | (after & 0x3F)
    found[wide] = code & np.uint64((1 << SYMBOL_BITS) - 1)
    return found, np.searchsorted(start, texts.offsets)


def character_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The run of ORDER symbols that ends at each character, as one number, and
    the bounds of texts; each text is preceded by spaces."""
    pad = ORDER - 1
    found, bounds = symbols(texts)
    padded = np.full(len(found) + pad * len(texts), 32, np.uint64)
    place = np.arange(len(found)) + np.repeat(pad * np.arange(len(texts)), np.diff(bounds))
    padded[place + pad] = found
    runs = np.zeros(max(0, len(padded) - pad), np.uint64)
    for k in range(ORDER):
        runs = (runs << np.uint64(SYMBOL_BITS)) | padded[k : k + len(runs)]
    return runs[place], bounds


def count_runs(documents: DataFrame) -> DataFrame:
    """Occurrences of every run of ORDER symbols in ``text``: (lang, run, n)."""

    def merged(parts):
        run = np.concatenate([x for x, _ in parts])
        n = np.concatenate([x for _, x in parts])
        run, which = np.unique(run, return_inverse=True)
        return run, np.bincount(which, n).astype(np.int64)

    def count(batches):
        parts: dict[str, list] = {}
        for texts in text_slices(batches):
            run, bounds = character_runs(texts)
            langs = texts.rows.column("lang").dictionary_encode()
            of_run = np.repeat(langs.indices.to_numpy(), np.diff(bounds))
            names = langs.dictionary.to_pylist()
            if len(names) > 1:
                run = run[np.argsort(of_run, kind="stable")]
            cuts = np.cumsum(np.bincount(of_run, minlength=len(names)))[:-1]
            for lang, own in zip(names, np.split(run, cuts)):
                known = parts.setdefault(lang, [])
                known.append(np.unique(own, return_counts=True))
                if len(known) == 32:
                    parts[lang] = [merged(known)]
        for lang, known in parts.items():
            run, n = merged(known)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(run), pa.string()), pa.array(run.view(np.int64)), pa.array(n)],
                names=["lang", "run", "n"])

    rows = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    rows = rows.mapInArrow(count, "lang string, run long, n long")
    return rows.groupBy("lang", "run").agg(F.sum("n").alias("n"))


@dataclass
class CharacterModel:
    """Sorted hash arrays: log2 probabilities of runs, and what their contexts
    leave to shorter runs."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def bits(self, run: np.ndarray) -> np.ndarray:
        """-log2 of the probability of each run's last symbol after the others."""
        out = np.full(len(run), float(SYMBOL_BITS), np.float32)
        left = np.arange(len(run))
        for order in range(len(self.runs), 0, -1):
            part = run[left] & np.uint64((1 << SYMBOL_BITS * order) - 1)
            value, found = _looked_up(self.runs[order - 1], part)
            gone = left[found]
            out[gone] += value[found] - SYMBOL_BITS
            left, part = left[~found], part[~found]
            if not len(left):
                break
            value, found = _looked_up(self.contexts[order - 1], part >> np.uint64(SYMBOL_BITS))
            out[left] += np.where(found, value, 0)
        return out


def _looked_up(table: tuple[np.ndarray, np.ndarray], key: np.ndarray):
    hashes, values = table
    if not len(hashes):
        return np.zeros(len(key), np.float32), np.zeros(len(key), bool)
    wanted = mix(key.astype(np.uint64))
    place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return values[place], hashes[place] == wanted


def _hash_array(key: np.ndarray, probability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(key.astype(np.uint64))
    order = np.argsort(hashes)
    return hashes[order], -np.log2(np.maximum(probability[order], 1e-12)).astype(np.float32)


def _frequent(counts: DataFrame, least_share: float) -> DataFrame:
    """Runs that are frequent in a language: at most 1 / least_share, dealt to the
    languages in proportion to the square roots of their sizes."""
    sizes = counts.groupBy("lang").agg(F.sqrt(F.sum("n")).alias("root"))
    roots = sizes.agg(F.sum("root")).first()[0] or 0
    least = F.col("root") * (roots * least_share)
    return counts.join(sizes, "lang").where(F.col("n") >= least).select("run").distinct()


def fit_character_model(documents: DataFrame, least_share: float = LEAST_SHARE) -> CharacterModel:
    """Modified Kneser-Ney estimates from the ``text`` of all documents.

    Spark counts; at most 1 / least_share runs of each length reach the
    Spark driver, which turns them into arrays.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "character-runs")

    def stored(name: str, counts: DataFrame) -> DataFrame:
        """Each table is built from the one before, so it is worked out only once."""
        counts.write.parquet(f"{work}/{name}")
        return spark.read.schema(counts.schema).parquet(f"{work}/{name}")

    by_lang = {ORDER: stored(f"languages-{ORDER}", count_runs(documents))}
    total = by_lang[ORDER].groupBy("run").agg(F.sum("n").alias("n"))
    tables = {ORDER: stored(f"all-{ORDER}", total)}
    for order in range(ORDER - 1, 0, -1):  # shorter runs count the symbols seen before them
        shorter = F.col("run").bitwiseAND((1 << SYMBOL_BITS * order) - 1).alias("run")
        fewer = tables[order + 1].groupBy(shorter).agg(F.count("*").alias("n"))
        tables[order] = stored(f"all-{order}", fewer)
        fewer = by_lang[order + 1].groupBy("lang", shorter).agg(F.count("*").alias("n"))
        by_lang[order] = stored(f"languages-{order}", fewer)
    runs, contexts = [], []
    lower = None
    for order in range(1, ORDER + 1):
        context = F.shiftrightunsigned("run", SYMBOL_BITS)
        table = tables[order].withColumn("context", context)
        few = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
        discount = _discounts(list(table.agg(*few).first()))
        sizes = table.groupBy("context").agg(F.sum("n").alias("size"))
        kept = table.join(_frequent(by_lang[order], least_share), "run", "left_semi")
        got = kept.join(sizes, "context").select("run", "context", "n", "size").toArrow()
        run, where, n, size = (got.column(k).to_numpy() for k in range(4))
        share = (n - discount[np.minimum(n, 3).astype(int)]) / np.maximum(size, 1)
        place, which = np.unique(where, return_inverse=True)
        rest = 1 - np.bincount(which, share, minlength=len(place))
        below = np.full(len(run), 2.0**-SYMBOL_BITS)
        if lower is not None:
            below = 2.0 ** -lower.bits(run.view(np.uint64)).astype(np.float64)
        runs.append(_hash_array(run, share + rest[which] * below))
        contexts.append(_hash_array(place, rest))
        lower = CharacterModel(runs, contexts)
    return lower


def _discounts(of: list[int]) -> np.ndarray:
    """Discounts of runs seen 0, 1, 2 and 3 or more times, from how many runs
    were seen once to four times; 0.5, 1 and 1.5 where those numbers say nothing."""
    if not all(of):
        return np.array([0, 0.5, 1.0, 1.5])
    share = of[0] / (of[0] + 2 * of[1])
    found = [k - (k + 1) * share * of[k] / of[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.1), k - 0.05) for k, d in enumerate(found, 1))])


def measure(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Text statistics and ``bits`` per character of every row, which keeps
    ``doc_id`` and ``lang``."""
    kept = [f for f in documents.schema.fields if f.name in ("doc_id", "lang")]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for texts in text_slices(batches):
            found = text_statistics(texts)
            runs, bounds = character_runs(texts)
            bits = sums(shared.value.bits(runs).astype(np.float64), bounds)
            columns = [texts.rows.column(f.name) for f in kept]
            columns += [pa.array(found[n].astype(np.int64)) for n in names]
            columns.append(pa.array(bits / np.maximum(np.diff(bounds), 1)))
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), *names, "bits"])

    schema = ", ".join(
        [*(f"{f.name} {f.dataType.simpleString()}" for f in kept), *(f"{n} long" for n in names),
         "bits double"]
    )
    return documents.select(*(f.name for f in kept), "text").mapInArrow(run, schema)


def judge(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    width: float = BAND_WIDTH,
) -> DataFrame:
    """One row per document: its statistics, ``bits`` per character with the
    bounds ``lowest`` and ``highest`` of its language, ``base_failed`` (under
    50 words, or over half of them repeated in three-word windows) and ``kept``.
    """
    spark = documents.sparkSession
    documents = documents.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("string").alias("text"),
    )
    path = f"{new_work_dir(spark, 'text-measures')}/rows"
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measure(documents, fit_character_model(documents))
    measured.withColumn("base_failed", failed).write.parquet(path)
    measured = spark.read.parquet(path)
    quartiles = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_SPREAD))
    bands = (
        measured.where("not base_failed")
        .groupBy(F.col("lang").alias("of"))
        .agg(quartiles.alias("q"))
        .select("of", (F.col("q")[0] - width * spread).alias("lowest"),
                (F.col("q")[1] + width * spread).alias("highest"))
    )
    inside = F.coalesce(F.col("bits").between(F.col("lowest"), F.col("highest")), F.lit(False))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & inside).alias("kept"), "lang", "bits", "lowest",
        "highest",
    )
