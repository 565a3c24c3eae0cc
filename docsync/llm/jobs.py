"""Corpus-preparation jobs over a folder of tables, each a function of
(spark, tables_dir). They read ``documents`` (doc_id, text, lang, source) and,
where they learn from labels, ``labels`` (doc_id, quality)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm import (
    benchmark_overlap,
    binary_packing,
    interpolated_lm,
    license_rules,
    near_duplicates,
    perplexity_rules,
    phrase_stripes,
    quality_classifier,
    secret_scan,
    source_divergence,
    source_mixing,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def perplexity_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict of the quality rules."""
    return perplexity_rules.judge(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a classifier that learned from three
    quarters of the labelled ids; ``held_out`` marks the other quarter."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = quality_classifier.is_held_out(F.col("doc_id"))
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    scored = quality_classifier.score(documents, quality_classifier.fit(documents, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality_classifier.GOOD).cast("int").alias("predicted"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern matches,
    and the places of all spans."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.general_ratios(spark)
    spans = F.col("secret_spans")

    def count(kind: int):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    known = F.filter(spans, lambda s: s["kind"] < 3)
    return secret_scan.with_secret_spans(documents, ratios).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(spans).alias("spans"),
        count(3).alias("n_random"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a model of six sevenths of them."""
    held_out = quality_classifier.is_held_out(F.col("doc_id"), 7)
    return interpolated_lm.score(_table(spark, tables_dir, "documents"), held_out)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as sequences of binary length, with checksums of their
    token ids."""
    pieces = binary_packing.pack(_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or carries."""
    return license_rules.scan_licenses(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with all sources in equal shares, in random order; ``copy``
    numbers the copies of a document."""
    return source_mixing.mix_sources(_table(spark, tables_dir, "documents"), copy_col="copy")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of the table
    ``benchmark`` (item_id, text), and a digest of the items found."""
    found = benchmark_overlap.find_passages(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"),
    )
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, and the terms that
    mark each source."""
    return source_divergence.audit(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_stripes.mine(_table(spark, tables_dir, "documents"))
