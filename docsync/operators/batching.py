"""Term-aligned batching for the term-driven sync.

Terms are visited in code-point order. A term's postings are never split, so
batches are built from whole terms. ``batch_id = floor(S / B)`` where S is the
sum of doc_freq over the earlier terms and B the batch size: every batch id is
decided by a running sum, which is computed in parallel (see ``ordered``).
Batch ids never decrease and skip values after a term larger than B.

``reference_batches`` reproduces the sequential buffer-restart rule instead, where the
buffer restarts at zero after every flush; see its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.operators.ordered import running_aggregates, running_totals
from docsync.session import checkpoint_root


def terms_above(stats: DataFrame, cursor: str | None) -> DataFrame:
    """Terms strictly above the cursor, compared as text (so "10" < "9");
    all terms when there is no cursor. Pushed into the scan of a written
    index as ``GreaterThan(term, cursor)``."""
    if cursor is None:
        return stats
    return stats.where(F.col("term") > F.lit(cursor))


def assign_batches(terms: DataFrame, batch_size: int) -> DataFrame:
    """Add ``offset`` (postings before the term), ``previous`` (the term before, null
    for the first) and ``batch_id``."""
    numbered = running_aggregates(
        terms, ["term"], {"offset": ("sum", "doc_freq"), "previous": ("max", "term")})
    return numbered.withColumn(
        "batch_id", F.floor(F.col("offset") / F.lit(batch_size)).cast("long")
    )


def first_batches(terms: DataFrame, batch_size: int, max_batches: int) -> DataFrame:
    """Batches of a run limited to its first ``max_batches`` distinct batch ids.

    A batch id holds at most ``batch_size`` terms (each term has at least one
    posting), so the run's terms are among the first
    ``max_batches * batch_size`` terms. Only those are ranked, which bounds
    the work by the run's size instead of the dictionary's."""
    head = terms.orderBy("term").limit(max_batches * batch_size)
    w = Window.orderBy("term").rowsBetween(Window.unboundedPreceding, -1)
    numbered = head.withColumn(
        "offset", F.coalesce(F.sum("doc_freq").over(w), F.lit(0)).cast("long")
    ).withColumn("previous", F.max("term").over(w)).withColumn("batch_id", F.floor(F.col("offset") / F.lit(batch_size)).cast("long"))
    dense = numbered.withColumn("__n", F.dense_rank().over(Window.orderBy("batch_id")))
    return dense.where(F.col("__n") <= max_batches).drop("__n")


def batch_ranges(batches: DataFrame) -> DataFrame:
    """Per batch: low_term, high_term, n_postings, and after_term, the highest term
    of the batch before (null for the first)."""
    return batches.groupBy("batch_id").agg(
        F.min("term").alias("low_term"),
        F.max("term").alias("high_term"),
        F.min_by("previous", "term").alias("after_term"),
        F.sum("doc_freq").cast("long").alias("n_postings"),
    )


def reference_batches(terms: DataFrame, batch_size: int) -> DataFrame:
    """Buffer-restart batches: walk the terms in order with a buffer that
    starts at 0, add each term's doc_freq, and close the batch (restarting the
    buffer) once it holds ``batch_size`` rows or more.

    The restart makes each boundary depend on all earlier ones, so this is a
    chain, not a running sum. It is solved without a sequential walk:

    1. With S the running sum, a batch starting at term i ends at the first
       term whose inclusive sum reaches S(i) + B. That ``next`` start is found
       for every term at once by merging two sorted sequences inside
       term ranges, since both S(i) + B and S are monotone.
    2. The batch starts are the terms reachable from the first term through
       ``next``; they are marked by pointer doubling, which takes about
       log2(number of batches) rounds of joins.
    3. batch_id is the number of starts at or before a term (a running count)
       and buffer is S minus S at the batch's start, plus the term's doc_freq.
    """
    spark = terms.sparkSession
    checkpoint_root(spark)
    staged = terms.select("term", "doc_freq", F.lit(1).cast("long").alias("one"))
    staged = running_aggregates(staged, ["term"], {"s": ("sum", "doc_freq"), "pos": ("sum", "one")})
    numbered = staged.withColumn("incl", F.col("s") + F.col("doc_freq")).checkpoint(eager=True)
    n = numbered.count()
    if n == 0:
        return spark.createDataFrame([], "term string, batch_id bigint, buffer bigint")

    # 1. next(i) = k + 1 for the first k with incl(k) >= s(i) + B (n if none).
    # Forward order is (value, kind) with queries (0) before points (1), so a
    # point equal to the query value counts. The first point after a query is
    # the running minimum of point positions over the reversed order.
    queries = numbered.select(
        (F.col("s") + F.lit(batch_size)).alias("v"), F.lit(0).alias("kind"),
        F.col("pos").alias("tie"), F.lit(None).cast("long").alias("neg_p"),
    )
    points = numbered.select(
        F.col("incl").alias("v"), F.lit(1).alias("kind"),
        F.col("pos").alias("tie"), (-F.col("pos")).alias("neg_p"),
    )
    both = queries.unionByName(points).select(
        (-F.col("v")).alias("rv"), (-F.col("kind")).alias("rkind"), "tie", "kind", "neg_p"
    )
    found = running_totals(both, ["rv", "rkind", "tie"], "neg_p", agg="max", out="best")
    jump = found.where(F.col("kind") == 0).select(
        F.col("tie").alias("pos"),
        F.coalesce(-F.col("best") + 1, F.lit(n)).cast("long").alias("next"),
    ).checkpoint(eager=True)

    # 2. Pointer doubling: after round k, ``starts`` holds the starts reached
    # in fewer than 2^(k+1) steps from position 0, and ``jump`` maps a
    # position to the one 2^(k+1) steps ahead.
    starts = spark.createDataFrame([(0,)], "pos long")
    while True:
        ahead = starts.join(jump, "pos").select(F.col("next").alias("pos")).where(
            F.col("pos") < n
        )
        grown = starts.unionByName(ahead).distinct().checkpoint(eager=True)
        if grown.count() == starts.count():
            break
        starts = grown
        jump = (
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.next") == F.col("b.pos"), "left")
            .select(F.col("a.pos").alias("pos"),
                    F.coalesce(F.col("b.next"), F.lit(n)).alias("next"))
            .checkpoint(eager=True)
        )

    # 3. Batch ids and buffers.
    marked = numbered.join(starts.withColumn("is_start", F.lit(1).cast("long")), "pos", "left")
    marked = marked.withColumn("is_start", F.coalesce("is_start", F.lit(0).cast("long")))
    counted = running_totals(marked, ["term"], "is_start", agg="sum", out="starts_before")
    counted = counted.withColumn("batch_id", F.col("starts_before") + F.col("is_start") - 1)
    start_s = counted.where(F.col("is_start") == 1).select("batch_id", F.col("s").alias("s0"))
    return counted.join(start_s, "batch_id").select(
        "term", "batch_id", (F.col("incl") - F.col("s0")).cast("long").alias("buffer")
    )
