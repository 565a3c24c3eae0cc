"""Quality classifier: logistic regression on hashed word n-grams.

Texts are split into words and runs of punctuation; single ones and pairs are
hashed into ``BUCKETS`` weights. Training follows the regularised leader
(FTRL-proximal), which keeps rare features at zero. It reads at most about
``TRAINING_ROWS`` labelled documents, drawn evenly; scoring is one sparse dot
product per document, for whole batches at once.

Edge cases: a null or empty text has no features and gets the score of the bias
alone; documents without a label, with a null label or with labels that
disagree are not trained on; without any training row every score is 0.5; rows
that repeat get equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from docsync.llm.word_arrays import Texts, split_words, sums, text_slices, windows

BUCKETS = 1 << 18
TRAINING_ROWS = 12_000
EPOCHS = 4
# A document is good from this score on.
GOOD = 0.7
# A feature's value is its share of the text's features, times this.
SCALE = 24.0

# 1 for letters and digits (and all beyond ASCII), 2 for other signs.
_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_AGAIN = np.uint64(0x5EED)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features in text order, and the bounds of each document.

    A word that repeats the one before it counts as a mark of repetition."""
    words = split_words(texts, _CLASSES)
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.document[1:] == words.document[:-1])
    words.hash[same] = _AGAIN
    pairs, at = windows(words, 2)
    found = np.zeros(2 * len(words.hash), np.uint64)
    there = np.zeros(len(found), bool)
    found[::2], there[::2] = words.hash, True
    found[2 * at + 1], there[2 * at + 1] = pairs, True
    before = np.concatenate([[0], np.cumsum(there)])
    bucket = (found[there] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
    return bucket.astype(np.int32), before[2 * words.bounds]


def train(documents: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights (the bias last) from (buckets, values, label) of each document."""
    alpha, beta, l1, l2 = 0.3, 1.0, 0.02, 0.1
    z, n, w = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for k in shuffle.permutation(len(documents)):
            bucket, value, label = documents[k]
            weight = w[bucket]
            slope = value / (1 + np.exp(-np.clip(weight @ value, -30, 30))) - label * value
            old = n[bucket]
            new = old + slope * slope
            lead = z[bucket] + slope - (np.sqrt(new) - np.sqrt(old)) / alpha * weight
            z[bucket], n[bucket] = lead, new
            shrunk = np.sign(lead) * np.maximum(np.abs(lead) - l1, 0)
            w[bucket] = -shrunk / ((beta + np.sqrt(new)) / alpha + l2)
    return w.astype(np.float32)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> np.ndarray:
    """Weights learned from the labelled documents (label 1: good).

    If there are more than ``rows`` labelled ids, a share of them is drawn by a
    hash of the id. Features are computed where the texts are; one task learns
    from the drawn rows.
    """
    known = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .drop("other")
    )
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) < share * (1 << 20))

    def featurise(batches):
        for texts in text_slices(batches):
            bucket, bounds = features(texts)
            cut = [np.unique(bucket[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("label"), pa.array([x.tobytes() for x, _ in cut], pa.binary()),
                 pa.array([x.astype(np.float32).tobytes() for _, x in cut], pa.binary())],
                names=["label", "bucket", "n"],
            )

    def learn(batches):
        seen = []
        for batch in batches:
            for label, bucket, n in zip(*(batch.column(k).to_pylist() for k in range(3))):
                count = np.frombuffer(n, np.float32).astype(np.float64)
                value = np.append(SCALE * count / max(count.sum(), 1), 1.0)
                seen.append((np.append(np.frombuffer(bucket, np.int32), BUCKETS), value, label))
        if seen:
            yield pa.RecordBatch.from_pydict({"w": pa.array([train(seen).tobytes()], pa.binary())})

    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(drawn), "doc_id").select("label", "text")  # about ``rows`` ids
    found = (
        sample.mapInArrow(featurise, "label int, bucket binary, n binary")
        .repartition(1)
        .mapInArrow(learn, "w binary")
        .first()
    )
    return np.frombuffer(found.w, np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def score(documents: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """All columns of ``documents`` and ``quality_score``, the probability of
    label 1. A column of that name is replaced."""
    documents = documents.drop("quality_score")
    names = documents.columns
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        weights = shared.value
        for texts in text_slices(batches, text_col):
            bucket, bounds = features(texts)
            total = sums(weights[bucket].astype(np.float64), bounds)
            value = weights[BUCKETS] + SCALE * total / np.maximum(np.diff(bounds), 1)
            score = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
            yield pa.RecordBatch.from_arrays([*texts.rows.columns, pa.array(score)],
                                             names=[*names, "quality_score"])

    schema = StructType([*documents.schema.fields, StructField("quality_score", DoubleType())])
    return documents.mapInArrow(run, schema)


def is_held_out(id_column: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether an id belongs to the share of documents set aside for testing:
    those whose CRC-32 leaves the remainder ``part``. A null id does not."""
    crc = F.crc32(id_column.cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(parts)) == part, F.lit(False))
