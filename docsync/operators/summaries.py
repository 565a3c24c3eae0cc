"""Stored summaries of a corpus per day: frequent terms and vocabulary size.

Each batch of documents adds one summary for each day that it touches, so a new
day, or a late document of an old one, is added without reading earlier documents. A
summary keeps the terms that more than ``ERROR`` of its documents hold, and a HyperLogLog
sketch of all its terms. Summaries add up: a term's count is short by at most ``ERROR``
times the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync import schemas
from docsync.operators import index as I
from docsync.sources.snapshots import AppendTable

ERROR = 0.0005
SKETCH_BITS = 16
# Stands for the day of undated documents, which come before all others.
UNDATED = "DATE'0001-01-01'"


class DailySummaries:
    def __init__(self, spark, root: str):
        self.terms = AppendTable(spark, f"{root}/terms", schemas.DAY_TERMS)
        self.days = AppendTable(spark, f"{root}/days", schemas.DAY_SKETCHES)

    def add(self, documents: DataFrame, key: str) -> None:
        """Summarize a batch of documents; adding it again under its key replaces it."""
        day = F.coalesce(F.col("written_at").cast("date"), F.expr(UNDATED)).alias("day")
        analyzed = I.analyze(documents, keep=("written_at",)).select(day, F.array_distinct("tokens").alias("terms"))
        counts = analyzed.select("day", F.explode("terms").alias("term")).groupBy("day", "term").agg(
            F.count("*").alias("n_docs"))
        sizes = documents.groupBy(day).agg(F.count("*").alias("all_docs"))
        kept = counts.join(sizes, "day").where(F.col("n_docs") > ERROR * F.col("all_docs"))
        self.terms.append(kept, key)
        sketches = counts.groupBy("day").agg(F.hll_sketch_agg("term", SKETCH_BITS).alias("sketch"))
        self.days.append(sizes.join(sketches, "day", "left"), key)

    def top_terms(self, most: int = 100) -> DataFrame:
        """For each day the ``most`` frequent terms of all documents up to it: day, rank,
        term, est_doc_freq, and est_terms, the number of distinct terms.

        Counts only grow from day to day, and so does the count of the last term in the
        list. A term whose count is below what that was on an earlier day is left out
        before the days are filled in on which it does not occur."""
        by_day = Window.orderBy("day")
        sketch = F.hll_union_agg("sketch").over(by_day)
        merged = F.when(F.count("sketch") > 0, F.hll_union_agg("sketch"))  # a day may lack terms
        days = self.days.read().groupBy("day").agg(merged.alias("sketch"))
        days = days.select("day", F.row_number().over(by_day).alias("number"),
                           F.hll_sketch_estimate(sketch).cast("double").alias("est_terms"))

        of_term = Window.partitionBy("term").orderBy("number")
        counts = self.terms.read().groupBy("day", "term").agg(F.sum("n_docs").alias("n"))
        counts = counts.join(days.select("day", "number"), "day").select(
            "term", "number", F.sum("n").over(of_term).alias("n"), F.lead("number").over(of_term).alias("next"))
        of_day = Window.partitionBy("number").orderBy(F.desc("n"), "term")
        listed = counts.withColumn("rank", F.row_number().over(of_day)).where(F.col("rank") <= most)
        last = listed.where(F.col("rank") == most).select("number", F.col("n").alias("last"))
        least = days.join(last, "number", "left").select(
            "number", F.coalesce(F.max("last").over(Window.orderBy("number")), F.lit(0)).alias("least"))
        counts = counts.join(least, "number").where(F.col("n") >= F.col("least"))

        until = F.coalesce(F.col("next") - 1, F.lit(days.count()))
        filled = counts.select("term", "n", F.explode(F.sequence("number", until)).alias("number"))
        ranked = filled.withColumn("rank", F.row_number().over(of_day)).where(F.col("rank") <= most)
        dated = F.when(F.col("day") != F.expr(UNDATED), F.col("day")).alias("day")
        return ranked.join(days, "number").select(
            dated, "rank", "term", F.col("n").cast("double").alias("est_doc_freq"), "est_terms")
