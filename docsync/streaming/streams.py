"""Streaming operators over arriving documents, requests and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docsync.functions.scoring import match_strength
from docsync.functions.timing import event_time, utc_date
from docsync.operators import index as I
from docsync.operators import merge as M
from docsync.operators import synclog as L
from docsync.plans import maintenance as MT
from docsync.sources.snapshots import AppendTable, LiveTable, SnapshotStore
from docsync.sources.tables import spread


def _run(writer, available_now: bool = True) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def sync_stream(entries: DataFrame, target: LiveTable, rejects: AppendTable,
                checkpoint: str, job: str = "stream", available_now: bool = True) -> StreamingQuery:
    """Upsert each arriving document into ``target`` by id, highest seq
    winning; documents with a null or over-long id or without content terms
    are quarantined in ``rejects``. Replaying a micro-batch is harmless, and
    a lower seq never overwrites a higher one, whatever the arrival order.
    ``target`` combines rows by ``merge.upsert``; a micro-batch writes its own
    documents alone."""

    def upsert_batch(batch: DataFrame, epoch: int) -> None:
        analyzed = I.analyze(batch.select("seq", "id", "content"), keep=("seq", "id", "content"))
        checked = analyzed.withColumn("__has", F.size("tokens") > 0).select(
            "seq", "id", "content", M.reject_reason("id", has_terms="__has").alias("reason")
        ).persist()
        rejects.append(
            checked.where(F.col("reason").isNotNull()).select(
                F.lit(job).alias("job"), F.lit(epoch).cast("long").alias("run_id"),
                F.lit(None).cast("long").alias("batch_id"), "seq", "id", "reason",
            ),
            f"epoch-{epoch}",
        )
        accepted = checked.where(F.col("reason").isNull())
        target.append(accepted.withColumn("title", F.lit(None)), f"epoch-{epoch}")
        checked.unpersist()

    writer = entries.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def change_stream(changes: DataFrame, state: LiveTable, rejects: AppendTable, checkpoint: str,
                  job: str = "changes", available_now: bool = True) -> StreamingQuery:
    """Keep the state of every id (``schemas.ID_STATE``) in step with arriving appends
    and deletes. Appends that a target cannot hold are quarantined in ``rejects``.

    ``state`` combines rows by ``merge.latest_changes``. Only seq decides, so changes may
    be late, repeated or replayed: a delete also removes older documents that arrive
    after it. A micro-batch writes one row for each id that it brings."""

    def apply(batch: DataFrame, epoch: int) -> None:
        appended = batch.where("action = 'append'")
        analyzed = I.analyze(appended, keep=("seq", "id", "content"))
        checked = analyzed.withColumn("__has", F.size("tokens") > 0).select(
            "seq", "id", "content", M.reject_reason("id", has_terms="__has").alias("reason")
        ).persist()
        none = F.lit(None).cast("long")
        rejects.append(
            checked.where("reason is not null").dropDuplicates(["seq"]).select(
                F.lit(job).alias("job"), F.lit(epoch).cast("long").alias("run_id"),
                none.alias("batch_id"), "seq", "id", "reason"),
            f"epoch-{epoch}",
        )
        documents = checked.where("reason is null").select("id", "content", "seq", none.alias("deleted_seq"))
        deletes = batch.where("action = 'delete' and id is not null").select(
            "id", F.lit(None).cast("string").alias("content"), none.alias("seq"),
            F.col("seq").alias("deleted_seq"))
        state.append(M.latest_changes(documents, deletes), f"epoch-{epoch}")
        checked.unpersist()

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def index_stream(entries: DataFrame, index: AppendTable, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append the postings of each arriving document. A document's postings
    depend only on itself, so the appended batches add up to the index of
    the whole corpus; a replayed epoch overwrites its own postings."""

    def append_batch(batch: DataFrame, epoch: int) -> None:
        index.append(I.build_postings(spread(batch)), f"epoch-{epoch}")

    writer = entries.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def best_hits(postings: DataFrame) -> DataFrame:
    """Per field and term: n_hits and the rank-1 hit (seq).

    Within one term the idf factor is the same positive constant for every
    hit, so the best hit maximizes tf * norm(doc_len)^2 (exact), ties going
    to the smaller seq. ``max_by`` combines map-side, so hot terms are cheap."""
    key = F.struct(
        match_strength(F.col("tf"), F.col("doc_len")).alias("s"),
        (-F.col("seq")).alias("neg_seq"),
    )
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("n_hits"), F.max_by("seq", key).alias("best_seq")
    )


def search_stream(searches: DataFrame, best: DataFrame, ids: DataFrame, answers: AppendTable,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Answer arriving requests against a static index summary ``best``
    (field, term, n_hits, best_seq). Each query_id is answered once, however
    late it comes or is repeated: a micro-batch leaves out what earlier ones
    have answered."""

    def answer_batch(batch: DataFrame, epoch: int) -> None:
        answered = answers.read(without=f"epoch-{epoch}").select("query_id")
        batch = batch.dropDuplicates(["query_id"]).join(answered, "query_id", "left_anti")
        summary = best.select(F.col("field").alias("__f"), F.col("term").alias("__t"),
                              "n_hits", "best_seq")
        joined = batch.join(
            summary,
            (F.col("field") == F.col("__f")) & (F.col("text") == F.col("__t")),
            "left",
        ).join(ids.select(F.col("seq").alias("best_seq"), F.col("id").alias("best_id")),
               "best_seq", "left")
        answers.append(
            joined.select(
                "query_id", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"),
                "best_seq", "best_id",
            ),
            f"epoch-{epoch}",
        )

    writer = searches.writeStream.foreachBatch(answer_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def watermark_stream(log_lines: DataFrame, log: AppendTable, cursors: SnapshotStore,
                     jobs: DataFrame | None, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep every job's cursor current as log lines arrive, in any order and
    with repeats: each micro-batch stores its lines, then the cursors are
    recomputed from all stored lines and published."""

    def refresh(batch: DataFrame, epoch: int) -> None:
        log.append(batch, f"epoch-{epoch}")
        cursors.publish(L.cursors(log.read(), jobs))

    writer = log_lines.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def remove_stream(removals: DataFrame, coll: MT.Collection, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Apply arriving delete-by-id requests to the corpus and its index.

    Each micro-batch only records the deleted seqs as tombstones, which live
    reads of the corpus and index leave out; ``maintenance.compact`` rewrites
    both tables later. A replayed epoch rewrites its own tombstones, and
    deleting an id twice changes nothing."""

    def delete_batch(batch: DataFrame, epoch: int) -> None:
        MT.mark_deleted(coll, batch.select("id"), f"epoch-{epoch}")

    writer = removals.writeStream.foreachBatch(delete_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def daily_intake_stream(entries: DataFrame, counts: AppendTable, checkpoint: str,
                        lateness: str = "7 days", available_now: bool = True) -> StreamingQuery:
    """Count documents per day of written_at as they arrive. Rows more than
    ``lateness`` behind the latest event time seen may be dropped as late;
    the window state of days older than that is discarded."""
    windowed = (
        entries.where(F.col("written_at").isNotNull())
        .withColumn("__t", event_time("written_at"))
        .withWatermark("__t", lateness)
        .groupBy(F.window("__t", "1 day"))
        .agg(F.count("*").alias("n_docs"))
        .select(utc_date(F.col("window.start")).alias("day"), "n_docs")
    )

    def store(batch: DataFrame, epoch: int) -> None:
        counts.append(batch.withColumn("epoch", F.lit(epoch).cast("long")), f"epoch-{epoch}")

    writer = (
        windowed.writeStream.outputMode("update").foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def latest_daily_counts(counts: DataFrame) -> DataFrame:
    """The last count emitted for each day (update mode emits running counts)."""
    return counts.groupBy("day").agg(F.max_by("n_docs", "epoch").alias("n_docs"))


def await_all(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = [
    "sync_stream", "change_stream", "index_stream", "best_hits", "search_stream", "watermark_stream",
    "remove_stream", "daily_intake_stream", "latest_daily_counts", "await_all",
]
