"""Held-out accuracy and odd rows of the quality classifier."""

from pyspark.sql import functions as F

import corpus_pipeline
from docsync.llm import jobs, quality_classifier

from .conftest import frame, prose


def test_separates_held_out_documents(spark):
    good = [prose(k, 60 + k % 50) for k in range(150)]
    bad = [prose(500 + k, 60).replace(" ", "!! ") if k % 2 else (prose(k, 1) + " ") * 80 for k in range(150)]
    documents = frame(spark, good + bad)
    labels = documents.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    held_out = quality_classifier.is_held_out(F.col("doc_id"))
    weights = quality_classifier.fit(documents, labels.where(~held_out))
    scored = quality_classifier.score(documents, weights).where(held_out).collect()
    right = [(r.quality_score >= 0.5) == (r.doc_id < 150) for r in scored]
    assert len(right) > 40 and sum(right) >= 0.95 * len(right)


def test_the_pipeline_keeps_what_the_classifier_calls_good(spark, tmp_path):
    good = [prose(k, 60) for k in range(150)]
    bad = [prose(500 + k, 60).replace(" ", "!! ") for k in range(150)]
    mixed = [prose(900 + k, 60).replace(" ", "!! ", k) for k in range(60)]
    frame(spark, good + bad + mixed).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    labels = documents.where("doc_id < 300").select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    labels = labels.where(~quality_classifier.is_held_out(F.col("doc_id")))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = jobs.quality_scores(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, documents, str(tmp_path)).collect()}
    assert any(0.5 <= r.score < 0.7 for r in scores)
    assert kept == {r.doc_id for r in scores if r.predicted}
    labels.limit(0).write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.drop_low_quality(spark, documents, f"{tmp_path}/none").count() == documents.count()


def test_odd_rows_and_tables(spark, odd_rows, no_rows):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 0), (8, 1), (8, 1)],
                                   "doc_id long, quality int")
    weights = quality_classifier.fit(odd_rows, labels)
    rows = quality_classifier.score(odd_rows.withColumn("quality_score", F.lit("x")), weights)
    assert rows.count() == odd_rows.count()
    assert rows.where("quality_score between 0 and 1").count() == odd_rows.count()
    assert rows.where("doc_id = 3 and text = 'one'").select("quality_score").distinct().count() == 1
    unlearned = quality_classifier.fit(odd_rows, labels.limit(0))
    assert {r.quality_score for r in quality_classifier.score(odd_rows, unlearned).collect()} == {0.5}
    assert quality_classifier.score(no_rows, weights).collect() == []
