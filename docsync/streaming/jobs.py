"""Named streaming jobs over a folder of tables, one function per job.

Each function takes ``(spark, tables_dir)``, reads the arriving table as a
stream of its files with a declared schema, runs the stream until everything
that has arrived is processed (``availableNow``), and returns a DataFrame
over the final state it wrote under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync import schemas
from docsync.operators import index as I
from docsync.operators import merge as M
from docsync.plans import maintenance as MT
from docsync.session import new_work_dir
from docsync.sources.snapshots import AppendTable, LiveTable, SnapshotStore
from docsync.sources.tables import read_stream, read_table, spread, table_path
from docsync.streaming import streams as ST

MAIN_TARGET = "store_main"


def streaming_sync(spark: SparkSession, d: str) -> DataFrame:
    """The target after upserting every arriving corpus document."""
    work = new_work_dir(spark, "streaming_sync")
    target = LiveTable(spark, f"{work}/targets/{MAIN_TARGET}", schemas.TARGET,
                       table_path(d, "target_docs"), combine=M.upsert)
    rejects = AppendTable(spark, f"{work}/rejects", schemas.REJECTS)
    stream = read_stream(spark, d, "entries")
    ST.await_all(ST.sync_stream(stream, target, rejects, f"{work}/checkpoint"))
    return target.read()


def streaming_changes(spark: SparkSession, d: str) -> DataFrame:
    """The target after every arriving append and delete of a change feed."""
    work = new_work_dir(spark, "streaming_changes")
    state = LiveTable(spark, f"{work}/state", schemas.ID_STATE, combine=M.latest_changes)
    rejects = AppendTable(spark, f"{work}/rejects", schemas.REJECTS)
    stream = read_stream(spark, d, "changes")
    ST.await_all(ST.change_stream(stream, state, rejects, f"{work}/checkpoint"))
    return M.undeleted(state.read())


def streaming_index(spark: SparkSession, d: str) -> DataFrame:
    """The postings appended for every arriving corpus document."""
    work = new_work_dir(spark, "streaming_index")
    index = AppendTable(spark, f"{work}/index", schemas.POSTINGS)
    stream = read_stream(spark, d, "entries")
    ST.await_all(ST.index_stream(stream, index, f"{work}/checkpoint"))
    return index.read()


def streaming_search(spark: SparkSession, d: str) -> DataFrame:
    """Hit count and best hit of every arriving search request."""
    work = new_work_dir(spark, "streaming_search")
    entries = read_table(spark, d, "entries")
    best_path = f"{work}/best_hits"
    ST.best_hits(I.build_postings(spread(entries))).write.parquet(best_path)
    answers = AppendTable(spark, f"{work}/answers", schemas.ANSWERS)
    stream = read_stream(spark, d, "searches")
    ST.await_all(ST.search_stream(stream, spark.read.parquet(best_path),
                                  entries.select("seq", "id"), answers, f"{work}/checkpoint"))
    return answers.read().dropDuplicates(["query_id"])


def streaming_watermark(spark: SparkSession, d: str) -> DataFrame:
    """Every job's cursor, kept current while sync log lines arrive."""
    work = new_work_dir(spark, "streaming_watermark")
    log = AppendTable(spark, f"{work}/log", schemas.SYNC_LOG)
    cursors = SnapshotStore(spark, f"{work}/cursors", schemas.CURSORS)
    stream = read_stream(spark, d, "sync_runs")
    jobs = read_table(spark, d, "sync_jobs")
    ST.await_all(ST.watermark_stream(stream, log, cursors, jobs, f"{work}/checkpoint"))
    return cursors.read()


def streaming_remove(spark: SparkSession, d: str) -> DataFrame:
    """The surviving corpus after arriving delete requests are applied."""
    work = new_work_dir(spark, "streaming_remove")
    coll = MT.Collection.open(spark, work, corpus_base=table_path(d, "entries"))
    coll.index.replace(I.build_postings(spread(read_table(spark, d, "entries"))))
    stream = read_stream(spark, d, "removals")
    ST.await_all(ST.remove_stream(stream, coll, f"{work}/checkpoint"))
    MT.compact(coll)
    return coll.corpus.read()


def streaming_daily_intake(spark: SparkSession, d: str) -> DataFrame:
    """Documents per day written, counted as the corpus arrives."""
    work = new_work_dir(spark, "streaming_daily_intake")
    counts = AppendTable(spark, f"{work}/counts", schemas.DAILY_COUNTS)
    stream = read_stream(spark, d, "entries")
    ST.await_all(ST.daily_intake_stream(stream, counts, f"{work}/checkpoint"))
    return ST.latest_daily_counts(counts.read()).select(
        "day", F.col("n_docs").cast("long").alias("n_docs")
    )
