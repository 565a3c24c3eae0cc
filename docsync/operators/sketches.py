"""Approximate summaries: distinct counts, heavy hitters, term ranges.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), merged
  map-side, so they cost one pass and a few KB per task.
* Heavy hitters use the Misra-Gries summary, which is mergeable: every task
  keeps counters for the items it sees and, when the table grows, subtracts
  the same amount from all counters and drops the non-positive ones. An
  item's count is then under-estimated by at most the total subtracted. Each
  task only subtracts while its total stays within ``error * documents seen``,
  so the merged estimate is within ``error * N`` of the truth, with memory
  bounded by the number of counters a task keeps.
* Term ranges are exact: the running posting count over the dictionary (see
  ``ordered``) places every boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.operators.ordered import running_totals

HLL_RSD = 0.005
SOFT_COUNTERS = 50_000


def approx_distinct(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).agg(
        F.approx_count_distinct(col, HLL_RSD).cast("double").alias(out)
    )


def heavy_hitters(doc_items: DataFrame, items_col: str = "items", error: float = 0.0005,
                  soft_counters: int = SOFT_COUNTERS) -> DataFrame:
    """Estimated document frequency of frequent items.

    ``doc_items`` has one row per document with an array of its distinct
    items. Returns (item, est) for the items kept in any task's summary;
    every item's true count is at least ``est`` and at most ``est + error *
    N`` (N documents), and items missing from the result have at most
    ``error * N``."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        removed = 0
        for batch in batches:
            seen += len(batch)
            items = batch[items_col].explode().dropna()
            if len(items):
                counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counts) > 2 * soft_counters:
                cut = int(counts.nlargest(soft_counters + 1).iloc[-1])
                if removed + cut <= error * seen:
                    counts = counts - cut
                    counts = counts[counts > 0]
                    removed += cut
        yield pd.DataFrame({"item": counts.index.astype(str), "est": counts.values})

    summaries = doc_items.select(items_col).mapInPandas(summarize, "item string, est long")
    return summaries.groupBy("item").agg(F.sum("est").cast("double").alias("est"))


def top_items(estimates: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` items with the highest estimate (ties by item), ranked."""
    top = estimates.orderBy(F.desc("est"), F.asc("item")).limit(k)
    w = Window.orderBy(F.desc("est"), F.asc("item"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "est")


def equal_ranges(stats: DataFrame, n_ranges: int = 64) -> DataFrame:
    """Boundaries i = 1..n-1 cutting the postings (sum of doc_freq, in term
    order) into ``n_ranges`` parts: boundary i is the term holding posting
    number i * P / n. A term holding several points repeats."""
    total = stats.agg(F.sum("doc_freq")).collect()[0][0] or 0
    if total == 0:
        return stats.sparkSession.createDataFrame([], "i int, boundary string")
    with_r = running_totals(stats.select("term", "doc_freq"), ["term"], "doc_freq", out="r")
    p = F.lit(total)
    lo = F.greatest(F.lit(1), F.floor((F.col("r") * n_ranges + p - 1) / p).cast("int"))
    hi = F.least(
        F.lit(n_ranges - 1),
        (F.floor(((F.col("r") + F.col("doc_freq")) * n_ranges + p - 1) / p) - 1).cast("int"),
    )
    held = with_r.where(lo <= hi).select(
        "term", F.explode(F.sequence(lo, hi)).alias("i")
    )
    return held.select(F.col("i").cast("int").alias("i"), F.col("term").alias("boundary"))
