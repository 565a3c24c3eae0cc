"""Sync of a corpus that grows between runs, by term and by seq.

A cursor of terms alone misses documents that are added later with low terms only.
A position therefore has two parts: every document up to ``sent_seq`` has been
sent, and of those up to ``partly_seq``, the documents whose least term is not above
``partly_term``. A finished run has sent everything up to the corpus's last seq, so the
next one reads the documents above it and nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync import schemas
from docsync.operators import merge as M
from docsync.plans import sync as SY
from docsync.sources.snapshots import AppendTable


@dataclass(frozen=True)
class Position:
    sent_seq: int | None = None
    partly_seq: int | None = None
    partly_term: str | None = None


def positions(env: SY.SyncEnv) -> AppendTable:
    return AppendTable(env.spark, f"{env.work_dir}/sync_positions", schemas.SYNC_POSITIONS)


def _saved(env: SY.SyncEnv, job: str) -> tuple[int, Position | None]:
    last = positions(env).read().where(F.col("job") == job).orderBy(F.desc("run_no")).first()
    if last is None:
        return 0, None
    return last.run_no, Position(last.sent_seq, last.partly_seq, last.partly_term)


def unsent(corpus: DataFrame, position: Position) -> DataFrame:
    """seq, id and first_term (the least content term) of the documents that have
    a term and were not sent before. The bound on seq is pushed into the scan."""
    if position.sent_seq is not None:
        corpus = corpus.where(F.col("seq") > position.sent_seq)
    documents = SY.first_terms(SY.document_terms(corpus), None).where("has_terms")
    if position.partly_term is not None:
        seen = (F.col("seq") <= position.partly_seq) & (F.col("first_term") <= position.partly_term)
        documents = documents.where(~seen)
    return documents.select("seq", "id", "first_term")


def run(env: SY.SyncEnv, corpus: DataFrame, settings: SY.JobSettings,
        start: Position | None = None) -> DataFrame:
    """Send every document not sent before: seq, id, first_term and reason (null when
    accepted). The position saved by the last run counts, before the first one
    ``start``. It moves once everything is written; a run that stops earlier is
    repeated, and sending a document again is harmless."""
    run_no, position = _saved(env, settings.job)
    position = position or start or Position()
    key = f"grown-{run_no + 1}"
    top = corpus.agg(F.max("seq")).first()[0]
    path = env.scratch(f"{settings.job}-{key}")
    unsent(corpus, position).withColumn("reason", M.reject_reason("id")).write.mode("overwrite").parquet(path)
    sent = env.spark.read.parquet(path)
    accepted = sent.where("reason is null").select("seq", "id")
    env.target(settings.target).append(
        accepted.join(corpus.select("seq", "content"), "seq").withColumn("title", F.lit(None)),
        f"{settings.job}-{key}")
    env.rejects(settings.job).append(
        sent.where("reason is not null").select(
            F.lit(settings.job).alias("job"), F.lit(run_no + 1).alias("run_id"),
            F.lit(None).alias("batch_id"), "seq", "id", "reason"), key)
    done = max((x for x in (top, position.sent_seq) if x is not None), default=None)
    positions(env).append(
        env.spark.createDataFrame([(settings.job, run_no + 1, done, None, None)], schemas.SYNC_POSITIONS),
        f"{settings.job}-{run_no + 1}")
    return sent
