"""Shares of sources and numbers of copies after mixing."""

import math
from collections import Counter

from pyspark.sql import functions as F

from docsync.llm import source_mixing

from .conftest import SCHEMA


def test_shares_and_copies(spark):
    rows = [(k, f"t{k}", "en", "big" if k % 10 else "small", 1) for k in range(20_000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mixing.mix_sources(documents, copy_col="copy").select("doc_id", "source", "copy").collect()
    share = Counter(r.source for r in mixed)
    assert abs(share["small"] - 10_000) < 400 and abs(share["big"] - 10_000) < 400
    copies = Counter(Counter(r.doc_id for r in mixed if r.source == "small").values())
    for n in range(1, 12):  # 2,000 documents, Poisson distributed with mean 5
        want = 2000 * math.exp(-5) * 5**n / math.factorial(n)
        assert abs(copies[n] - want) < 5 * math.sqrt(want) + 3
    ids = [r.doc_id for r in mixed]
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.55
    again = source_mixing.mix_sources(documents).groupBy("doc_id").count()
    assert {(r[0], r[1]) for r in again.collect()} == set(Counter(ids).items())


def test_weights_rare_sources_and_odd_rows(spark, odd_rows, no_rows):
    rows = [(k, "x", "en", "rare" if k < 3 else "rest", 1) for k in range(3_000)]
    weights = spark.createDataFrame([("rare", 1.0), ("gone", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights)
    assert {r.source for r in mixed.select("source").distinct().collect()} == {"rare"}
    assert abs(mixed.count() - 3_000) < 300  # 1,000 copies of each on average
    odd = odd_rows.withColumn("rate", F.lit("x"))
    mixed = source_mixing.mix_sources(odd)
    assert mixed.columns == odd.columns and 0 < mixed.count() < 60
    assert source_mixing.mix_sources(no_rows).collect() == []


def test_copies_of_a_rare_document_are_spread(spark):
    rows = [(k, "x", "en", "rare" if k < 2 else "rest", 1) for k in range(10_000)]
    weights = spark.createDataFrame([("rare", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights, copy_col="copy")
    counts = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_distinct("copy").alias("numbers"))
    counts = counts.collect()
    assert len(counts) == 2 and all(abs(r.n - 5_000) < 400 and r.n == r.numbers for r in counts)
