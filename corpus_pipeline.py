"""Prepare a document corpus for language-model training, stage by stage.

``run(spark, tables_dir)`` takes the ``documents`` of a folder of tables through
the stages below. Each stage gets what the one before kept, is written as Parquet
to the shared folder (spark.checkpoint.dir) and read again, so a lost executor
costs at most one stage. All stages but the last keep the columns of documents.

Edge cases: null, empty and wordless texts are no reason to drop a document, unless the
classifier rejects them; rows that repeat stay once; columns may have any names; an
empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm import (
    binary_packing,
    near_duplicates,
    quality_classifier,
    secret_scan,
    source_mixing,
)
from docsync.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on ``labels``, rejects.
    Without labels to learn from, it rejects none."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    weights = quality_classifier.fit(docs, labels)
    if not weights.any():
        return docs
    # An input column of the name that the score takes keeps its values under another.
    scored = quality_classifier.score(docs.withColumnRenamed("quality_score", "__quality_score"), weights)
    kept = scored.where(F.col("quality_score") >= quality_classifier.GOOD).drop("quality_score")
    return kept.withColumnRenamed("__quality_score", "quality_score").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact(docs, secret_scan.general_ratios(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that all sources have equal shares, and shuffle."""
    return source_mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into token sequences of binary length."""
    return binary_packing.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token sequences of the prepared corpus."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    work = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
