"""Repair of a target that lost or changed some rows, without sending everything.

Both sides are reduced to digests of id ranges: ids are dealt to ranges by a hash, about
``RANGE_IDS`` to each, and a range's digest combines its rows' ids, versions and contents.
Ranges are compared in two levels, groups of ranges first, so that few digests
are compared when little differs. Documents are read again, compared one by one and
sent only for the ranges whose digests differ.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions import analysis as A
from docsync.operators.corpus import valid_id
from docsync.session import new_work_dir
from docsync.sources.snapshots import LiveTable

RANGE_IDS = 1_000
# Ranges in a group of the upper level.
GROUP_RANGES = 100


def sendable(corpus: DataFrame) -> DataFrame:
    """The corpus rows that a target can hold: with a valid id and a content term."""
    return corpus.where(valid_id() & (F.size(A.content_tokens("content")) > 0))


def _latest(corpus: DataFrame, value: Column) -> DataFrame:
    """id, seq and ``value`` of the newest row of each id; combined before the shuffle."""
    newest = F.max_by(F.struct("seq", value.alias("value")), "seq").alias("w")
    return sendable(corpus).groupBy("id").agg(newest).select("id", "w.seq", "w.value")


def _range_of(ranges: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(ranges)).alias("range")


def _digests(rows: DataFrame, ranges: int) -> DataFrame:
    """``range``, ``rows`` and ``digest`` from rows of id and ``row`` (a hash)."""
    return rows.select(_range_of(ranges), "row").groupBy("range").agg(
        F.count("*").alias("rows"), F.bit_xor("row").alias("digest"))


def _differing(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """The keys whose rows and digests are not the same on both sides."""
    both = a.join(b.withColumnsRenamed({"rows": "rows_b", "digest": "digest_b"}), key, "full_outer")
    same = F.col("rows").eqNullSafe(F.col("rows_b")) & F.col("digest").eqNullSafe(F.col("digest_b"))
    return both.where(~same).select(key)


def _groups(digests: DataFrame) -> DataFrame:
    group = F.floor(F.col("range") / GROUP_RANGES).alias("group")
    return digests.groupBy(group).agg(F.sum("rows").alias("rows"), F.bit_xor("digest").alias("digest"))


def differing_ranges(corpus: DataFrame, target: DataFrame, ranges: int, work: str) -> DataFrame:
    """The id ranges in which the target is not what the corpus makes it."""
    spark = corpus.sparkSession
    content = F.xxhash64(F.col("content"), F.col("content").isNull())
    right = _latest(corpus, content)
    none = F.lit(None).cast("string")
    sides = {
        "corpus": right.select("id", F.xxhash64("id", "seq", "value", none, F.lit(True)).alias("row")),
        "target": target.select(
            "id", F.xxhash64("id", "seq", content, "title", F.col("title").isNull()).alias("row")),
    }
    for name, rows in sides.items():
        _digests(rows, ranges).write.parquet(f"{work}/digests-{name}")
    a, b = (spark.read.parquet(f"{work}/digests-{name}") for name in sides)
    groups = _differing(_groups(a), _groups(b), "group")
    in_group = F.floor(F.col("range") / GROUP_RANGES) == F.col("group")
    return _differing(*(side.join(groups, in_group, "left_semi") for side in (a, b)), "range")


def repair(target: LiveTable, corpus: DataFrame) -> DataFrame:
    """Make ``target`` hold what a full sync of ``corpus`` into an empty target gives, and
    return what that took: id, action (``write`` or ``delete``), content and seq."""
    spark = corpus.sparkSession
    work = new_work_dir(spark, "repair")
    now = target.read()
    ranges = max(1, math.ceil(now.count() / RANGE_IDS))
    differing_ranges(corpus, now, ranges, work).write.parquet(f"{work}/ranges")
    differing = spark.read.parquet(f"{work}/ranges")

    def affected(rows: DataFrame) -> DataFrame:
        return rows.withColumn("range", _range_of(ranges)).join(differing, "range", "left_semi").drop("range")

    right = _latest(affected(corpus), F.col("content")).withColumn("wanted", F.lit(True))
    found = affected(now).select(
        "id", F.col("seq").alias("old_seq"), F.col("content").alias("old"), "title", F.lit(True).alias("held"))
    intact = (
        F.col("wanted") & F.col("held") & F.col("title").isNull()
        & F.col("seq").eqNullSafe(F.col("old_seq")) & F.col("value").eqNullSafe(F.col("old"))
    )
    changes = right.join(found, "id", "full_outer").where(~F.coalesce(intact, F.lit(False)))
    action = F.when(F.col("wanted"), "write").otherwise("delete").alias("action")
    changes.select("id", action, F.col("value").alias("content"), "seq").write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    if not changes.isEmpty():
        written = changes.where("action = 'write'").select(
            "id", F.lit(None).cast("string").alias("title"), "content", "seq")
        target.replace(now.join(changes.select("id"), "id", "left_anti").unionByName(written))
    return changes
