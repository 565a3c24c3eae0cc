"""Odd rows through every stage of the corpus pipeline."""

import os
import sys

import pytest
from pyspark.sql import functions as F

from .conftest import frame, prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs a tokenizer")
def test_stages_keep_columns_and_pieces_hold_all_tokens(spark, work, odd_rows):
    import corpus_pipeline

    good = frame(spark, [prose(k, 80) for k in range(40)], 100)
    poor = frame(spark, [f"zz{k} click here now " * 20 for k in range(40)], 200)  # made-up junk
    key = "password = hunter2secret"  # made up for the test
    copies = frame(spark, [prose(1, 80), prose(1, 80) + " " + key, key], 300)
    names = F.lit(1).alias("quality_score"), F.lit("kept").alias("secret_spans"), F.lit(2).alias("copy")
    docs = odd_rows.union(good).union(poor).union(copies).select("*", *names)
    docs.write.parquet(f"{work}/tables/documents.parquet")
    labels = [(k, int(k < 200)) for k in [*range(100, 140), *range(200, 240)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{work}/tables/labels.parquet")

    rows = spark.read.parquet(f"{work}/tables/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, rows, f"{work}/tables").write.parquet(f"{work}/{number}")
        rows = spark.read.parquet(f"{work}/{number}")
        assert rows.columns == docs.columns, name
        assert rows.where("quality_score = 1 and secret_spans = 'kept' and copy = 2").count() == rows.count() > 0
        ids = {r.doc_id for r in rows.select("doc_id").collect()}
        assert not ids & set(range(200, 240)), name
        if number < 3:  # source mixing thins large sources
            assert len(ids & set(range(100, 140))) >= 38, name
    assert rows.where(F.col("text").contains("hunter2")).count() == 0

    pieces = corpus_pipeline.run(spark, f"{work}/tables")
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("one"))
    assert whole.count() > 30 and whole.where("n % one != 0").count() == 0
    empty = f"{work}/empty"
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
