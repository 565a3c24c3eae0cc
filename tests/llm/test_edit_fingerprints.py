"""Fingerprints follow edits and order."""

from pyspark.sql import functions as F

from docsync.llm import edit_fingerprints

from .conftest import prose


def test_likeness_follows_edits(spark, odd_rows, no_rows):
    text = prose(1, 300)
    words = text.split()
    rows = [
        ("same", text, text), ("changed word", text, " ".join(words[:150] + ["new"] + words[151:])),
        ("half", text, " ".join(words[:150]) + " " + prose(2, 150, 390)[5:]),
        ("shuffled halves", text, " ".join(words[150:] + words[:150])),
        ("other", text, "".join(chr(97 + k * k % 26) for k in range(1500))), ("empty", "", None),
        ("short", "abc", "abc"), ("long", "ab" * 100_000, "ab" * 100_000), ("one empty", "", text),
    ]
    frame = spark.createDataFrame(rows, "name string, a string, b string")
    found = edit_fingerprints.with_fingerprints(frame, {"a": "fa", "b": "fb"})
    like = {r.name: r.x for r in found.select(
        "name", edit_fingerprints.likeness(F.col("fa"), F.col("fb")).alias("x")).collect()}
    assert like["same"] == like["empty"] == like["short"] == like["long"] == 1
    assert like["other"] == like["one empty"] == 0
    assert 0.8 < like["changed word"] < 1 and 0.05 < like["half"] < 0.6
    assert like["shuffled halves"] < 0.8  # the same k-mers in another order
    odd = edit_fingerprints.with_fingerprints(odd_rows.withColumn("lang", F.lit(1)), {"text": "lang"})
    assert odd.count() == odd_rows.count() and odd.where("lang is null").count() == 0
    assert edit_fingerprints.with_fingerprints(no_rows, {"text": "f"}).collect() == []
