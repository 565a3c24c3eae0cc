"""Keyed merge into the target, rejects, and source/target reconciliation.

The target is unique on ``id`` and ``seq`` is the version of each row. Merging
keeps, per id, the row with the greatest seq; a target row with a null seq
(written by another tool) loses to any corpus row, and on equal seq the corpus
row wins, as a re-sent document replaces the stored one. Because the winner
depends only on seq, merging the same rows again, in any order or grouping,
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions import analysis as A
from docsync.operators.corpus import MAX_ID_BYTES

_MIN_SEQ = -(2**63)


def upsert(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` (id, content, seq) into ``target`` (id, title,
    content, seq). Winning incoming rows get a null title.

    ``max_by`` is combined map-side, so a hot id costs one row per task in
    the shuffle, never a whole group in one task."""
    old = target.select(
        "id", "title", "content", "seq", F.lit(0).alias("__src")
    )
    new = incoming.select(
        "id", F.lit(None).cast("string").alias("title"), "content", "seq",
        F.lit(1).alias("__src"),
    )
    both = old.unionByName(new)
    order = F.struct(F.coalesce(F.col("seq"), F.lit(_MIN_SEQ)).alias("s"), F.col("__src"))
    merged = both.groupBy("id").agg(
        F.max_by(F.struct("title", "content", "seq"), order).alias("w")
    )
    return merged.select(
        "id", F.col("w.title").alias("title"), F.col("w.content").alias("content"),
        F.col("w.seq").alias("seq"),
    )


def latest(incoming: DataFrame) -> DataFrame:
    """The row of each id with the greatest seq: (id, content, seq). Combined
    map-side, like ``upsert``."""
    order = F.struct(F.coalesce(F.col("seq"), F.lit(_MIN_SEQ)), F.col("content"))
    return incoming.groupBy("id").agg(
        F.max_by(F.struct("content", "seq"), order).alias("w")).select("id", "w.content", "w.seq")


def upsert_latest(target: DataFrame, latest: DataFrame) -> DataFrame:
    """``upsert`` as a join, for a target and ``latest`` rows that are both unique on
    id: a target that is already partitioned by id stays where it is."""
    old = target.select("id", F.struct("title", "content", "seq").alias("old"))
    new = latest.select("id", F.struct(
        F.lit(None).cast("string").alias("title"), "content", "seq").alias("new"))
    kept = F.col("new").isNull() | (
        F.col("old.seq") > F.coalesce(F.col("new.seq"), F.lit(_MIN_SEQ)))
    winner = F.when(F.col("old").isNotNull() & kept, F.col("old")).otherwise(F.col("new"))
    return old.join(new, "id", "full_outer").select("id", winner.alias("w")).select("id", "w.*")


def latest_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """What is known of each id (``schemas.ID_STATE``) after more changes: the document
    and the delete with the greatest seq. Both are maxima, so changes may come in
    any order and grouping, and repeatedly."""
    document = F.when(F.col("seq").isNotNull(), F.struct("seq", "content"))
    merged = state.unionByName(changes).groupBy("id").agg(
        F.max_by(document, "seq").alias("d"), F.max("deleted_seq").alias("deleted_seq"))
    return merged.select("id", "d.content", "d.seq", "deleted_seq")


def undeleted(state: DataFrame) -> DataFrame:
    """The target rows of a state: ids with a document above their latest delete."""
    alive = F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq"))
    return state.where(F.col("seq").isNotNull() & alive).select(
        "id", F.lit(None).cast("string").alias("title"), "content", "seq")


def reject_reason(id_col: str = "id", has_terms: str | None = None):
    """The first reason that applies: null_id, id_too_long, then no_terms
    (only when ``has_terms`` names a boolean column). Null when accepted."""
    reason = F.when(F.col(id_col).isNull(), F.lit("null_id")).when(
        A.utf8_bytes(id_col) > MAX_ID_BYTES, F.lit("id_too_long")
    )
    if has_terms is not None:
        reason = reason.when(~F.col(has_terms), F.lit("no_terms"))
    return reason


def diff(latest: DataFrame, target: DataFrame) -> DataFrame:
    """Per id in either table: latest_seq, target_seq and status (missing,
    orphan, stale, current or differs)."""
    src = latest.select(
        "id", F.col("seq").alias("latest_seq"), F.col("content").alias("__sc"),
        F.lit(True).alias("__in_src"),
    )
    tgt = target.select(
        "id", F.col("seq").alias("target_seq"), F.col("content").alias("__tc"),
        F.lit(True).alias("__in_tgt"),
    )
    j = src.join(tgt, "id", "full_outer")
    status = (
        F.when(F.col("__in_tgt").isNull(), "missing")
        .when(F.col("__in_src").isNull(), "orphan")
        .when(F.col("target_seq").isNull() | (F.col("target_seq") < F.col("latest_seq")),
              "stale")
        .when((F.col("target_seq") == F.col("latest_seq")) & F.col("__sc").eqNullSafe(F.col("__tc")),
              "current")
        .otherwise("differs")
    )
    return j.select("id", "latest_seq", "target_seq", status.alias("status"))
