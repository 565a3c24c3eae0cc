"""Reading the append-only sync log: cursors, run history, summaries.

The log has one row per batch of a run (status ok or failed) and one row per
reset. A job's cursor is the greatest high_term of its ok batches logged after
its latest reset, ignoring batches a run logged above its first failed batch.
A failed batch therefore never advances the cursor, and a reset forgets it.
Repeated log lines (equal log_id) count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.operators.ordered import running_totals


def no_zone(at: dt.datetime) -> Column:
    """``at`` as a timestamp without time zone, whatever zone the machine or
    the session is in."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def dedupe(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["log_id"])


def all_jobs(log: DataFrame, jobs: DataFrame | None) -> DataFrame:
    """Every job named in the job settings or in the log."""
    names = log.select("job")
    if jobs is not None:
        names = names.unionByName(jobs.select("job"))
    return names.where(F.col("job").isNotNull()).distinct()


def counted_batches(log: DataFrame) -> DataFrame:
    """Ok rows that count towards the cursor: after the job's latest reset
    and not above their run's first failed batch.

    Repeated log lines are exact copies, and everything derived here is a
    maximum or minimum (latest reset, first failure, highest term), so the
    copies need no removal and no shuffle is spent on them."""
    resets = (
        log.where(F.col("status") == "reset")
        .groupBy("job")
        .agg(F.max("logged_at").alias("__reset_at"))
    )
    live = log.join(resets, "job", "left").where(
        F.col("__reset_at").isNull() | (F.col("logged_at") > F.col("__reset_at"))
    )
    first_failed = (
        live.where(F.col("status") == "failed")
        .groupBy("job", "run_id")
        .agg(F.min("batch_id").alias("__ff"))
    )
    return (
        live.join(first_failed, ["job", "run_id"], "left")
        .where(
            (F.col("status") == "ok")
            & (F.col("__ff").isNull() | F.col("batch_id").isNull()
               | (F.col("batch_id") <= F.col("__ff")))
        )
        .drop("__reset_at", "__ff")
    )


def cursors(log: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """One row per job: its resume cursor, null when it starts from scratch."""
    cur = counted_batches(log).groupBy("job").agg(F.max("high_term").alias("cursor"))
    return all_jobs(log, jobs).join(cur, "job", "left").select("job", "cursor")


def run_summary(log: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Per job: runs, ok and failed batches, resets, rows sent and rejected,
    last activity. Jobs without log rows get zeros."""
    log = dedupe(log)
    ok = F.col("status") == "ok"
    per_job = log.groupBy("job").agg(
        F.count_distinct(F.when(F.col("status") != "reset", F.col("run_id"))).alias("n_runs"),
        F.sum(ok.cast("long")).alias("n_ok"),
        F.sum((F.col("status") == "failed").cast("long")).alias("n_failed"),
        F.sum((F.col("status") == "reset").cast("long")).alias("n_resets"),
        F.sum(F.when(ok, F.col("n_rows"))).alias("rows_sent"),
        F.sum(F.when(ok, F.col("n_rejected"))).alias("rows_rejected"),
        F.max("logged_at").alias("last_logged_at"),
    )
    out = all_jobs(log, jobs).join(per_job, "job", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "job",
        F.coalesce(F.col("n_runs").cast("long"), zero).alias("n_runs"),
        F.coalesce("n_ok", zero).alias("n_ok"),
        F.coalesce("n_failed", zero).alias("n_failed"),
        F.coalesce("n_resets", zero).alias("n_resets"),
        F.coalesce(F.col("rows_sent").cast("long"), zero).alias("rows_sent"),
        F.coalesce(F.col("rows_rejected").cast("long"), zero).alias("rows_rejected"),
        "last_logged_at",
    )


def cursor_history(log: DataFrame) -> DataFrame:
    """Per job and run (not only resets): when it ended, whether it failed,
    and the job's cursor as of its end.

    Computed as one sweep per job over time-ordered events: counted ok rows
    raise a running maximum, resets start a new segment, and each run's end
    reads the maximum of its segment. Ranges split a busy job across tasks.
    Ok rows above their run's first failed batch never count."""
    log = dedupe(log)
    runs = (
        log.groupBy("job", "run_id")
        .agg(
            F.max("logged_at").alias("ended_at"),
            F.max((F.col("status") == "failed").cast("int")).alias("__failed"),
            F.min((F.col("status") == "reset").cast("int")).alias("__all_reset"),
        )
        .where(F.col("__all_reset") == 0)
    )
    first_failed = (
        log.where(F.col("status") == "failed")
        .groupBy("job", "run_id")
        .agg(F.min("batch_id").alias("__ff"))
    )
    ok_rows = (
        log.where(F.col("status") == "ok")
        .join(first_failed, ["job", "run_id"], "left")
        .where(F.col("__ff").isNull() | F.col("batch_id").isNull()
               | (F.col("batch_id") <= F.col("__ff")))
    )
    # Event kinds at equal times: rows (0), then resets (1), then run ends (2).
    events = (
        ok_rows.select("job", F.col("logged_at").alias("t"), F.lit(0).alias("kind"),
                       F.col("log_id").alias("tie"), F.col("high_term").alias("v"),
                       F.lit(None).cast("long").alias("run_id"))
        .unionByName(
            log.where(F.col("status") == "reset").select(
                "job", F.col("logged_at").alias("t"), F.lit(1).alias("kind"),
                F.col("log_id").alias("tie"), F.lit(None).cast("string").alias("v"),
                F.lit(None).cast("long").alias("run_id"))
        )
        .unionByName(
            runs.select("job", F.col("ended_at").alias("t"), F.lit(2).alias("kind"),
                        F.col("run_id").alias("tie"), F.lit(None).cast("string").alias("v"),
                        "run_id")
        )
    )
    events = events.withColumn("__is_reset", (F.col("kind") == 1).cast("long"))
    seg = running_totals(events, ["t", "kind", "tie"], "__is_reset", group_by=["job"],
                         agg="sum", out="__seg_before")
    seg = seg.withColumn("__seg", F.col("__seg_before") + F.col("__is_reset"))
    best = running_totals(seg, ["t", "kind", "tie"], "v", group_by=["job", "__seg"],
                          agg="max", out="__best")
    at_end = best.where(F.col("kind") == 2).select(
        "job", "run_id", F.col("__best").alias("cursor_after")
    )
    return runs.join(at_end, ["job", "run_id"], "left").select(
        "job",
        "run_id",
        "ended_at",
        F.when(F.col("__failed") == 1, "failed").otherwise("ok").alias("status"),
        "cursor_after",
    )
