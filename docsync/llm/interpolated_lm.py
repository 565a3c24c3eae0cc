"""Language-model scores by deleted interpolation of word n-grams.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and one over the vocabulary.
The shares of the mix depend on how often the word before was seen, in buckets
of powers of two. Expectation-maximisation learns them from counts from which
the scored document's own words are deleted, as if it had been held out.

The model is as large as the corpus's vocabulary, so no task holds it. Texts are
gathered into blocks. A block asks for the counts of its distinct words and
pairs once, in packed arrays dealt out by hash; the counts come back in the
order of the questions. A word in every document thus costs one entry per block.

Edge cases: a null or empty text is one end token; a null id counts as training
text; rows that repeat count as often as they occur; without training text all
probabilities are one over a vocabulary of one; an empty table gives an empty
result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.word_arrays import (
    LOWER_BYTES,
    mix,
    split_words,
    text_slices,
)
from docsync.session import new_work_dir

BLOCK_BYTES = 8 << 20
BUCKETS = 24
# Likelihoods are gathered in steps of an eighth of a power of two.
_STEPS, _LEVELS = 8, 40 * 8
_END = np.uint64(0x2545F4914F6CDD1D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(1)


def tokens(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes (even numbers), hashes of each token with the one before it
    (odd numbers), and the bounds of documents. Every document ends with an end
    token, which also stands before its first word."""
    parts, counts = [], []
    for texts in text_slices([rows]):
        words = split_words(texts, fold=LOWER_BYTES)
        part = np.full(len(words.hash) + len(texts), _END & ~_PAIR, np.uint64)
        part[np.arange(len(words.hash)) + words.document] = words.hash & ~_PAIR
        parts.append(part)
        counts.append(words.counts() + 1)
    token = np.concatenate(parts)
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[:1] = _END & ~_PAIR
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return token, mix(before * _STEP + token) | _PAIR, bounds


def _questions(token: np.ndarray, pair: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of a block, sorted by the part they are dealt to, and
    the bounds of the parts."""
    keys = np.sort(np.concatenate([token, pair]))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    edges = (np.arange(1, parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)
    return keys, np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _blocks(documents: DataFrame) -> DataFrame:
    """Texts gathered into blocks of about BLOCK_BYTES: one row each."""

    def run(batches):
        for texts in text_slices(batches, most_bytes=BLOCK_BYTES):
            rows = texts.rows.select(["doc_id", "held_out", "text"])
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_batch(rows)
            yield pa.RecordBatch.from_pydict({"rows": [sink.getvalue().to_pybytes()]})

    return documents.mapInArrow(run, "rows binary").withColumn(
        "block", F.monotonically_increasing_id()
    )


def _opened(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows).read_next_batch()


def _packed(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, with like bytes side by side."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(steps).tobytes(), "lz4", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, "lz4", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _whole(document_bounds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For every token whether its document is chosen."""
    return np.repeat(chosen, np.diff(document_bounds))


def _ask(blocks: DataFrame, parts: int) -> DataFrame:
    """What each block asks of each part: sorted keys and own training counts."""

    def run(batches):
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("rows")):
                rows = _opened(packed.as_py())
                token, pair, bounds = tokens(rows)
                keys, cuts = _questions(token, pair, parts)
                learned = ~rows.column("held_out").to_numpy(zero_copy_only=False)
                own = _whole(bounds, learned)
                seen, n = np.unique(np.concatenate([token[own], pair[own]]), return_counts=True)
                count = np.zeros(len(keys), np.uint32)
                count[np.searchsorted(keys, seen)] = n
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array([part], pa.int32()), "block": [block], "size": [int(b - a)],
                            "keys": [_packed(keys[a:b])],
                            "counts": [pa.compress(count[a:b].tobytes(), "lz4", asbytes=True)],
                        })

    return blocks.mapInArrow(run, "part int, block long, size long, keys binary, counts binary")


def _answer(questions: DataFrame) -> DataFrame:
    """The corpus's training counts for every question, in its order. The row
    of block -1 has a part's number of distinct words and their count."""

    def run(key, table):
        part = key[0].as_py()
        sizes = table.column("size").to_pylist()
        keys = np.concatenate([_unpacked(x.as_py(), n) for x, n in zip(table.column("keys"), sizes)])
        counts = np.concatenate([
            np.frombuffer(pa.decompress(x.as_py(), n * 4, "lz4", asbytes=True), np.uint32)
            for x, n in zip(table.column("counts"), sizes)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        total = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
        word = ((keys[new] & _PAIR) == 0) & (total > 0)
        answer = np.empty(len(keys), np.int64)
        answer[order] = total[np.cumsum(new) - 1]
        kind = np.uint32 if not len(total) or total.max() < 1 << 32 else np.uint64
        parts = np.split(answer.astype(kind), np.cumsum(sizes)[:-1])
        packed = [pa.compress(x.tobytes(), "lz4", asbytes=True) for x in parts]
        return pa.table({
            "part": pa.array([part] * (len(sizes) + 1), pa.int32()),
            "block": pa.array([*table.column("block").to_pylist(), -1], pa.int64()),
            "size": pa.array([*sizes, int(word.sum())], pa.int64()),
            "bytes": pa.array([np.dtype(kind).itemsize] * len(sizes) + [int(total[word].sum())], pa.int64()),
            "counts": pa.array([*packed, b""], pa.binary()),
        })

    return questions.groupBy("part").applyInArrow(
        run, "part int, block long, size long, bytes long, counts binary"
    )


def _with_answers(blocks: DataFrame, answers: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to the texts of each block and their questions' answers."""

    def both(key, left, right):
        found = []
        for row in right.sort_by("part").to_pylist():
            kind = np.uint32 if row["bytes"] == 4 else np.uint64
            data = pa.decompress(row["counts"], row["size"] * row["bytes"], "lz4", asbytes=True)
            found.append(np.frombuffer(data, kind).astype(np.int64))
        rows = _opened(left.column("rows")[0].as_py())
        token, pair, bounds = tokens(rows)
        _, which = np.unique(np.concatenate([token, pair]), return_inverse=True)
        of_token, of_pair = np.split(np.concatenate(found)[which], [len(token)])
        before = np.roll(of_token, 1)  # the last token is an end token, as is the one before the first
        return run(rows, token, pair, bounds, of_pair, of_token, before)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


def _bucket(before: np.ndarray) -> np.ndarray:
    """How often the word before was seen, in powers of two; 0 for never."""
    return np.minimum(np.frexp(before.astype(np.float64))[1], BUCKETS - 1)


def _deleted(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each value occurs in its own document."""
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bits = np.uint64(max(1, (len(bounds) - 2).bit_length()))
    key = (document.astype(np.uint64) << (np.uint64(64) - bits)) | (mix(value) >> bits)
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    return count[which]


def _level(probability: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        level = np.rint(-_STEPS * np.log2(probability))
    return np.minimum(level, _LEVELS - 1).astype(np.int64)  # the last level is 0


def _held_out_counts(total: int):
    """Tokens of training documents by bucket and by the levels of their pair
    and word estimates, their own document deleted from all counts."""

    def run(rows, token, pair, bounds, of_pair, of_token, before):
        own = _whole(bounds, ~rows.column("held_out").to_numpy(zero_copy_only=False))
        size = np.repeat(np.diff(bounds), np.diff(bounds))
        in_document = _deleted(token, bounds)
        previous = np.empty_like(in_document)
        previous[1:] = in_document[:-1]
        previous[bounds[:-1]] = 1  # the end token of the text before
        before, of_pair = (before - previous)[own], (of_pair - _deleted(pair, bounds))[own]
        of_token, rest = (of_token - in_document)[own], np.maximum(total - size[own], 1)
        levels = (_bucket(before) * _LEVELS + _level(of_pair / np.maximum(before, 1))) * _LEVELS
        cell, n = np.unique(levels + _level(of_token / rest), return_counts=True)
        return pa.table({"cell": pa.array(cell), "n": pa.array(n.astype(np.int64))})

    return run


def learn_shares(cell: np.ndarray, n: np.ndarray, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Shares (BUCKETS x 3) of the pair, word and even estimates by
    expectation-maximisation."""
    bucket, rest = np.divmod(cell, _LEVELS * _LEVELS)
    estimate = np.empty((len(cell), 3))
    for k, level in enumerate(np.divmod(rest, _LEVELS)):
        estimate[:, k] = np.where(level == _LEVELS - 1, 0, 2.0 ** (-level / _STEPS))
    estimate[:, 2] = 1 / (vocabulary + 1)
    shares = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    for _ in range(rounds):
        part = shares[bucket] * estimate
        part *= (n / part.sum(1))[:, None]
        # One token's worth of the first guess keeps every share above zero.
        sums = np.stack([np.bincount(bucket, part[:, k], BUCKETS) for k in range(3)], 1)
        sums = sums + [0.3, 0.6, 0.1]
        shares = sums / sums.sum(1, keepdims=True)
    return shares


def score(
    documents: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores of every document by a model of those that are not ``held_out``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts
    with one added to each) and ``score`` (log10 probability by the model).
    """
    spark = documents.sparkSession
    key = documents.schema[id_col].dataType.simpleString()
    work = new_work_dir(spark, "language-model")
    _blocks(
        documents.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"),
                         F.col(text_col).cast("string").alias("text"))
    ).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")
    size = blocks.agg(F.sum(F.length("rows"))).first()[0] or 0
    parts = max(1, math.ceil(size / (4 << 20)))
    _answer(_ask(blocks, parts)).write.parquet(f"{work}/answers")
    answers = spark.read.parquet(f"{work}/answers")
    vocabulary, total = answers.where("block = -1").agg(F.sum("size"), F.sum("bytes")).first()
    vocabulary, total = vocabulary or 0, total or 0
    answers = answers.where("block >= 0")

    cells = (
        _with_answers(blocks, answers, _held_out_counts(total), "cell long, n long")
        .groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    shares = learn_shares(cells.column("cell").to_numpy(), cells.column("n").to_numpy(), vocabulary)

    def run(rows, token, pair, bounds, of_pair, of_token, before):
        mixed = shares[_bucket(before)]
        likely = mixed[:, 0] * of_pair / np.maximum(before, 1)
        likely += mixed[:, 1] * of_token / max(total, 1) + mixed[:, 2] / (vocabulary + 1)
        base = np.log10((of_token + 1) / (total + vocabulary + 1))

        def add(values):
            return np.add.reduceat(values, bounds[:-1])

        return pa.table({
            "doc_id": rows.column("doc_id"),
            "held_out": rows.column("held_out"),
            "n_tokens": pa.array(np.diff(bounds).astype(np.int64)),
            "n_known": pa.array(add((of_token > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(rows), total, np.int64)),
            "base_score": pa.array(add(base)),
            "score": pa.array(add(np.log10(likely))),
        })

    return _with_answers(
        blocks, answers, run,
        f"doc_id {key}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
