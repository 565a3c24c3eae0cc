"""Regular upkeep of a corpus and its target: the nightly cycle, and new tries for
documents that were set aside.

Both can be stopped anywhere and called again with the same folders. What a step
wrote before the stop is then written again in its place, or found to be done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync import schemas
from docsync.functions import analysis as A
from docsync.operators import corpus as C
from docsync.operators import merge as M
from docsync.plans import maintenance as MT
from docsync.plans import sync as SY
from docsync.sources.snapshots import AppendTable, SnapshotStore


def nightly_cycle(coll: MT.Collection, env: SY.SyncEnv, settings: SY.JobSettings,
                  submissions: DataFrame, removals: DataFrame, night: str) -> DataFrame:
    """Add submitted texts, delete what was asked for, send the corpus to the target of
    ``settings``, purge target rows without a document, and compare the two.

    One row per step (``schemas.CYCLE_STEPS``), stored when the step is done. A cycle
    that is called again with the same ``night`` goes on after its last stored step. The
    counts of removed documents and purged rows are differences between steps, so they are
    right even if a step was stopped between its writing and its report."""
    spark = env.spark
    folder = f"{env.work_dir}/nights/{night}"
    report = AppendTable(spark, f"{folder}/report", schemas.CYCLE_STEPS)
    target = env.target(settings.target)

    def add(before: tuple[int, int]) -> int:
        return MT.add_documents(coll, submissions, f"{folder}/added-{night}").count()

    def remove(before: tuple[int, int]) -> int:
        MT.delete_documents(coll, removals)
        return before[0] - coll.live_corpus().count()

    def send(before: tuple[int, int]) -> int:
        corpus = SY.analyzed_corpus(coll.live_corpus(), f"{folder}/documents")
        run = SY.run(env, corpus, settings, full=True, doc_terms=SY.IndexTerms(coll.live_index(), corpus))
        return env.sent(settings.job).read().where((F.col("run_id") == run.run_id) & F.col("accepted")).count()

    def purge(before: tuple[int, int]) -> int:
        target.replace(target.read().join(coll.live_corpus().select("id"), "id", "left_semi"))
        return before[1] - target.read().count()

    def check(before: tuple[int, int]) -> int:
        compared = M.diff(C.latest_versions(coll.live_corpus()), target.read())
        return compared.where("status != 'current'").count()

    for number, step in enumerate((add, remove, send, purge, check), 1):
        if f"batch={number}" in report.batches():
            continue
        last = report.read().where(F.col("step_no") == number - 1).first()
        changed = step((last.n_corpus, last.n_target) if last else (0, 0))
        name = "sync" if step is send else step.__name__
        row = (number, name, coll.live_corpus().count(), target.read().count(), changed)
        report.append(spark.createDataFrame([row], schemas.CYCLE_STEPS), str(number))
    return report.read()


def retry_rejects(env: SY.SyncEnv, quarantine: SnapshotStore, corpus: DataFrame,
                  targets: dict[str, str]) -> DataFrame:
    """Try every quarantined document again for each job that rejected it.

    A document that can be written now is upserted into the job's target (``targets``
    by job; a job without an entry has a target of its own name). One that the corpus no
    longer has is given up. Both leave the quarantine, whose new version keeps the
    others with their present reason. That version is published last: until then a
    retry that stopped can be repeated, as upserts may be. No cursor is read or moved.

    One row per job and seq: n_rejected (its distinct lines), outcome (sent, gone or
    rejected) and reason. Only documents in the quarantine are analyzed."""
    spark = env.spark
    attempt = f"retry-{quarantine.latest_version()}"
    lines = quarantine.read().dropDuplicates(["reject_id"])
    tried = lines.groupBy("job", "seq").agg(F.count("*").alias("n_rejected"))
    documents = corpus.join(lines.select("seq"), "seq", "left_semi").select("seq", "id", "content")
    has_terms = F.size(A.content_tokens("content")) > 0
    present = documents.withColumn("has_terms", has_terms).select(
        "seq", M.reject_reason("id", has_terms="has_terms").alias("reason"), F.lit(True).alias("present"))
    outcome = (F.when(F.col("present").isNull(), "gone").when(F.col("reason").isNotNull(), "rejected")
               .otherwise("sent"))
    path = env.scratch(attempt)
    tried.join(present, "seq", "left").select(
        "job", "seq", "n_rejected", outcome.alias("outcome"), "reason").write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)

    sent = result.where("outcome = 'sent'")
    jobs_of: dict[str, list[str]] = {}
    for (job,) in sent.select("job").distinct().collect():  # the configured jobs at most
        jobs_of.setdefault(targets.get(job, job), []).append(job)
    for target, jobs in sorted(jobs_of.items()):
        chosen = documents.join(sent.where(F.col("job").isin(jobs)), "seq", "left_semi")
        env.target(target).append(chosen.withColumn("title", F.lit(None).cast("string")), attempt)

    kept = result.where("outcome = 'rejected'").select("job", "seq", "reason")
    quarantine.publish(lines.drop("reason").join(kept, ["job", "seq"]))
    return result
