"""Mix sources to target weights by Poisson replication.

A source's target repetition rate is its wanted share of all documents over the
share it has. Every document is repeated a random number of times, Poisson
distributed with that mean: 0 drops it, 3 gives three copies. The number is the
inverse of the distribution at a point that a hash of the document and a seed
chooses, so a run can be repeated exactly and tasks need not agree on anything.
The copies are then dealt out at random over all partitions and shuffled within.

Edge cases: null is a source like any other; a source without a target weight
gets weight 0 where weights are given, and all sources count alike where none
are; rows that repeat get equal numbers; null texts are kept like others; an
empty table gives an empty result. Columns keep their names, whatever they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.session import new_work_dir

# Poisson numbers with larger means are sums of several with means up to this.
MOST_MEAN = 16.0
# The chance of a larger number at that mean is below 1e-16.
_MOST = 64
# A document with more such sums is split over several tasks before it is copied.
BLOCK_SUMS = 64
# Up to so many sources their rates are sent to every task.
BROADCAST_SOURCES = 10_000


def source_rates(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Target repetition rate of each source: (source, rate).

    ``weights`` has columns ``source`` and ``weight``; without it all sources
    are wanted in equal shares."""
    found = documents.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        found = found.withColumn("weight", F.lit(1.0))
    else:
        wanted = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
        found = found.join(wanted, F.col("source").eqNullSafe(F.col("of")), "left")
        found = found.withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)))
    total = found.agg(F.sum("n").alias("documents"), F.sum("weight").alias("weights")).first()
    share = F.col("weight") / F.lit(float(total.weights or 1))
    return found.select("source", (share * F.lit(float(total.documents or 0)) / F.col("n")).alias("rate"))


def mix_sources(
    documents: DataFrame, weights: DataFrame | None = None, seed: int = 17, copy_col: str | None = None
) -> DataFrame:
    """Documents (with ``doc_id``, ``text`` and ``source``) repeated to the target
    weights in random order. ``copy_col`` names a column that numbers the copies; the
    numbers have gaps where a document has thousands of copies."""
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'source-rates')}/rates"
    parts = F.greatest(F.ceil(F.col("rate") / MOST_MEAN), F.lit(1)).cast("int")
    mean = F.col("rate") / parts
    steps = F.sequence(F.lit(0), F.lit(_MOST))
    # Probability of k, from that of 0 by factors mean / k; then their running sum.
    chances = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MOST)),
        F.array(F.exp(-mean)),
        lambda done, k: F.concat(done, F.array(F.element_at(done, -1) * mean / k)),
    )
    up_to = F.transform(
        steps, lambda k: F.aggregate(F.slice(F.col("chances"), 1, k + 1), F.lit(0.0), lambda a, x: a + x)
    )
    source_rates(documents, weights).select(
        F.col("source").alias("__source"), parts.alias("__parts"), chances.alias("chances")
    ).select("__source", "__parts", up_to.alias("__up_to")).write.parquet(path)
    rates = spark.read.parquet(path)
    found = rates.agg(F.count("*").alias("sources"), F.max("__parts").alias("parts")).first()
    if found.sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    def point(part):
        random = F.shiftrightunsigned(F.xxhash64("__key", part, F.lit(seed)), 11)
        return (random + 0.5) * 2.0**-53

    known = documents.withColumn("__key", F.xxhash64("doc_id", "text")).join(rates, F.col("source").eqNullSafe(F.col("__source")))
    last_block = F.floor((F.col("__parts") - 1) / BLOCK_SUMS).cast("int")
    blocks = known.withColumn("__block", F.explode(F.sequence(F.lit(0), last_block)))
    if (found.parts or 0) > BLOCK_SUMS:
        blocks = blocks.repartition("__key", "__block")
    first = F.col("__block") * BLOCK_SUMS + 1
    number = F.aggregate(
        F.sequence(first, F.least(first + BLOCK_SUMS - 1, F.col("__parts"))),
        F.lit(0),
        lambda total, part: total + F.size(F.filter(F.col("__up_to"), lambda p: p < point(part))),
    )
    counted = blocks.withColumn("__number", number).where("__number > 0")
    earlier = F.col("__block").cast("long") * (BLOCK_SUMS * (_MOST + 1))
    copies = counted.withColumn("__nth", F.explode(F.sequence(F.lit(1), F.col("__number")))).withColumn(
        "__copy", earlier + F.col("__nth"))
    order = F.xxhash64("__key", "__copy", F.lit(seed + 1))
    shuffled = copies.withColumn("__order", order).repartition("__order").sortWithinPartitions(
        F.xxhash64("__order")
    )
    named = [F.col(c) for c in documents.columns]
    return shuffled.select(*named, *([F.col("__copy").alias(copy_col)] if copy_col else []))
