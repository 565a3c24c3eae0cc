"""Resumable, idempotent, term-driven sync of the corpus into a keyed target.

A run of a job:

1. reads the job's cursor from the append-only sync log (none after a reset
   or for a full resync, which first appends a reset row);
2. takes the content terms above the cursor with their doc_freq and cuts them
   into whole-term batches by running posting count (``batching``), keeping
   only the first ``max_batches`` batch ids when the job sets a limit;
3. sends every document once, at its least term above the cursor, if that
   term is in a taken batch; documents without terms are rejected as
   ``no_terms`` when there is no cursor;
4. quarantines sent documents whose id is null or over 512 UTF-8 bytes;
5. commits the batches in order, many at a time (``COMMIT_POSTINGS``): the
   accepted documents are appended to the target, where the highest seq of an id
   wins, then the rejects, then one log row per batch (status, documents, term
   range). The log row is the commit point: a run that stops is resumed after its
   last committed batches, and sending a document again is harmless.

If the batches of a commit cannot be written, they are tried again in halves, so
that all batches before the faulty one get through and the log names that one.

All steps are DataFrame plans; only scalars (the cursor, the last taken term,
counters) reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync import schemas
from docsync.operators import batching as B
from docsync.operators import index as I
from docsync.operators import merge as M
from docsync.operators import synclog as L
from docsync.sources.snapshots import AppendTable, LiveTable

# Postings of the batches that one commit writes, and the most commits of a run:
# each reads the corpus once for the contents of its documents.
COMMIT_POSTINGS = 1_000_000_000
MOST_COMMITS = 20


@dataclass(frozen=True)
class JobSettings:
    job: str
    target: str
    batch_size: int
    max_batches: int | None = None
    field: str = "content"


def job_settings(jobs: DataFrame) -> dict[str, JobSettings]:
    """Settings of every configured job (a small, fixed table)."""
    return {
        r["job"]: JobSettings(r["job"], r["target"], int(r["batch_size"]),
                              None if r["max_batches"] is None else int(r["max_batches"]),
                              r["field"])
        for r in jobs.select("job", "target", "field", "batch_size", "max_batches").collect()
    }


class SyncLog:
    """The append-only sync log, optionally continuing an existing one."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.table = AppendTable(spark, root, schemas.SYNC_LOG, base)

    def read(self) -> DataFrame:
        return self.table.read()

    def state(self, job: str) -> tuple[str | None, int, int, dt.datetime]:
        """The job's cursor and the next log_id, run_id and logged_at, from
        one read of the log."""
        log = self.read()
        cur = L.counted_batches(log.where(F.col("job") == job)).agg(
            F.max("high_term").alias("c")).withColumn("__k", F.lit(1))
        ids = log.agg(F.max("log_id").alias("l"), F.max("run_id").alias("r"),
                      F.max("logged_at").alias("t")).withColumn("__k", F.lit(1))
        r = ids.join(cur, "__k", "left").collect()[0]
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t = now if r["t"] is None else max(now, r["t"] + dt.timedelta(milliseconds=1))
        return r["c"], (r["l"] or 0) + 1, (r["r"] or 0) + 1, t

    def cursor(self, job: str) -> str | None:
        rows = L.counted_batches(self.read().where(F.col("job") == job)).agg(
            F.max("high_term").alias("c")
        ).collect()
        return rows[0]["c"] if rows else None

    def next_ids(self) -> tuple[int, int, dt.datetime]:
        """Next log_id and run_id, and a logged_at later than every line."""
        r = self.read().agg(
            F.max("log_id").alias("l"), F.max("run_id").alias("r"), F.max("logged_at").alias("t")
        ).collect()[0]
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t = now if r["t"] is None else max(now, r["t"] + dt.timedelta(milliseconds=1))
        return (r["l"] or 0) + 1, (r["r"] or 0) + 1, t

    def append(self, rows: DataFrame, key: str) -> None:
        self.table.append(rows, key)

    def append_reset(self, job: str) -> None:
        log_id, run_id, at = self.next_ids()
        row = self.spark.createDataFrame(
            [(log_id, job, run_id, None, None, None, 0, 0, "reset", at)], schemas.SYNC_LOG
        )
        self.append(row, f"reset-{job}-{run_id}")


def document_terms(entries: DataFrame) -> DataFrame:
    """Per document: seq, id and its distinct content terms, sorted."""
    analyzed = I.analyze(entries.select("seq", "id", "content"))
    return analyzed.select("seq", "id", F.array_sort(F.array_distinct("tokens")).alias("terms"))


def analyzed_corpus(entries: DataFrame, path: str) -> DataFrame:
    """Write seq, id, content and the distinct content terms of each document to ``path``
    and read them from there. A run finds all that it sends of a document in such a row,
    so that neither terms nor contents are shuffled."""
    analyzed = I.analyze(entries, keep=("seq", "id", "content"))
    terms = F.array_sort(F.array_distinct("tokens")).alias("terms")
    analyzed.select("seq", "id", "content", terms).write.mode("overwrite").option(
        "compression", "zstd").parquet(path)
    return entries.sparkSession.read.parquet(path)


def _above(cursor: str | None):
    if cursor is None:
        return F.col("terms")
    return F.filter("terms", lambda t: t > F.lit(cursor))


def terms_above_cursor(doc_terms: DataFrame, cursor: str | None) -> DataFrame:
    """Content terms above the cursor with their doc_freq (map-side combined)."""
    return (
        doc_terms.select(F.explode_outer(_above(cursor)).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
    )


def terms_with_last(doc_terms: DataFrame) -> DataFrame:
    """Content terms with their doc_freq, and n_last: the documents whose
    last term, in term order, it is. The corpus is read once for both."""
    marked = F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), (i == F.size("terms") - 1).alias("last")))
    return doc_terms.select(F.explode_outer(marked).alias("t")).where(F.col("t").isNotNull()).groupBy(
        F.col("t.term").alias("term")).agg(
        F.count("*").alias("doc_freq"), F.count_if("t.last").alias("n_last"))


def first_terms(doc_terms: DataFrame, cursor: str | None) -> DataFrame:
    """Per document: seq, id, first_term (least term above the cursor, null
    if none) and has_terms. Computed inside each row, with no shuffle."""
    return doc_terms.select(
        "seq", "id", F.array_min(_above(cursor)).alias("first_term"),
        (F.size("terms") > 0).alias("has_terms"),
    )


class CorpusTerms:
    """Content terms taken from per-document term arrays (seq, id, terms), as built by
    ``document_terms`` from the corpus, or with contents by ``analyzed_corpus``."""

    def __init__(self, doc_terms: DataFrame):
        self.doc_terms = doc_terms

    def terms_above(self, cursor: str | None) -> DataFrame:
        return terms_above_cursor(self.doc_terms, cursor)

    def first_terms(self, cursor: str | None, last_term: str) -> DataFrame:
        """seq, id, first_term of documents whose least term above the cursor is
        at most ``last_term``."""
        return first_terms(self.doc_terms, cursor).where(F.col("first_term") <= F.lit(last_term)).select(
            "seq", "id", "first_term")

    def termless(self) -> DataFrame:
        return first_terms(self.doc_terms, None).where(~F.col("has_terms")).select("seq", "id")

    def accepted(self, cursor: str | None, after: str | None, last: str | None) -> DataFrame | None:
        """seq, id and content of the accepted documents whose least term above the cursor
        is above ``after`` and at most ``last``; None if the contents are not at hand."""
        if "content" not in self.doc_terms.columns:
            return None
        first = F.array_min(_above(cursor))
        taken = (first > F.lit(after)) & (first <= F.lit(last)) & M.reject_reason("id").isNull()
        return self.doc_terms.where(taken).select("seq", "id", "content")


class IndexTerms:
    """Content terms taken from a written index (see ``index.write_postings``)
    and the corpus ids.

    The index files are sorted by term, so ``term > cursor`` is pushed into
    the scan and skips the files below the cursor: an incremental run reads
    the postings it still has to send, not the corpus. Only (seq, id) is read
    from the corpus.

    For runs that send much of the corpus, ``corpus`` should be an ``analyzed_corpus``.
    Each document's first term then comes from its own row, and not from a shuffle
    of all postings."""

    def __init__(self, postings: DataFrame, corpus: DataFrame):
        content = postings.where(F.col("field") == I.CONTENT)
        self.postings = content.select("term", "seq")
        # Every document with a term has one posting that holds its first token.
        self.with_terms = content.where(F.get("positions", F.lit(0)) == 0).select("seq")
        self.corpus = corpus.select("seq", "id")
        self.documents = CorpusTerms(corpus) if "terms" in corpus.columns else None

    def _above(self, cursor: str | None) -> DataFrame:
        return self.postings if cursor is None else self.postings.where(
            F.col("term") > F.lit(cursor))

    def terms_above(self, cursor: str | None) -> DataFrame:
        return self._above(cursor).groupBy("term").agg(F.count("*").alias("doc_freq"))

    def first_terms(self, cursor: str | None, last_term: str) -> DataFrame:
        """As ``CorpusTerms.first_terms``. Postings above ``last_term`` are not read."""
        if self.documents is not None:
            return self.documents.first_terms(cursor, last_term)
        taken = self._above(cursor).where(F.col("term") <= F.lit(last_term))
        first = taken.groupBy("seq").agg(F.min("term").alias("first_term"))
        return first.join(self.corpus, "seq").select("seq", "id", "first_term")

    def termless(self) -> DataFrame:
        if self.documents is not None:
            return self.documents.termless()
        return self.corpus.join(self.with_terms, "seq", "left_anti")

    def accepted(self, cursor: str | None, after: str | None, last: str | None) -> DataFrame | None:
        return None if self.documents is None else self.documents.accepted(cursor, after, last)


def _source(terms) -> CorpusTerms | IndexTerms:
    return terms if isinstance(terms, (CorpusTerms, IndexTerms)) else CorpusTerms(terms)


def plan_batches(doc_terms, cursor: str | None, settings: JobSettings,
                 max_batches: int | None = None) -> DataFrame:
    """Batches of one run: term, doc_freq, offset, batch_id. ``doc_terms`` is
    a term source or per-document term arrays."""
    terms = _source(doc_terms).terms_above(cursor)
    limit = settings.max_batches if max_batches is None else max_batches
    if limit is not None:
        return B.first_batches(terms, settings.batch_size, limit)
    return B.assign_batches(terms, settings.batch_size)


def sent_documents(doc_terms, cursor: str | None, batches: DataFrame,
                   last_term: str) -> DataFrame:
    """Documents a run sends: seq, id, first_term, batch_id, reason (null
    when accepted). The batch is found by an equi-join on the first term;
    AQE splits the partitions of hot first terms."""
    docs = _source(doc_terms).first_terms(cursor, last_term)
    joined = docs.join(
        batches.select(F.col("term").alias("first_term"), "batch_id"), "first_term"
    )
    return joined.select("seq", "id", "first_term", "batch_id",
                         M.reject_reason("id").alias("reason"))


@dataclass
class RunResult:
    job: str
    run_id: int | None
    cursor_before: str | None
    cursor_after: str | None
    n_batches: int
    n_terms: int


class SyncEnv:
    """Where a deployment keeps its sync state: the log, targets and rejects."""

    def __init__(self, spark: SparkSession, work_dir: str, log_base: str | None = None,
                 target_bases: dict[str, str] | None = None):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.log = SyncLog(spark, f"{self.work_dir}/sync_log", log_base)
        self.target_bases = dict(target_bases or {})

    def target(self, name: str) -> LiveTable:
        """The target table. A run appends what it sends, so that its cost follows
        the documents sent, not the size of the target."""
        return LiveTable(self.spark, f"{self.work_dir}/targets/{name}", schemas.TARGET,
                         self.target_bases.get(name), combine=M.upsert)

    def rejects(self, job: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.work_dir}/rejects/{job}", schemas.REJECTS)

    def sent(self, job: str) -> AppendTable:
        """What each run set out to send; the log tells which batches got through."""
        return AppendTable(self.spark, f"{self.work_dir}/sent/{job}", schemas.SENT)

    def scratch(self, name: str) -> str:
        return f"{self.work_dir}/scratch/{name}"


def run(env: SyncEnv, entries: DataFrame, settings: JobSettings, full: bool = False,
        doc_terms=None, max_batches: int | None = None,
        before_write: Callable[[DataFrame], None] | None = None,
        after_publish: Callable[[], None] | None = None) -> RunResult:
    """One run of a job; see the module docstring. ``doc_terms`` is a term
    source (``IndexTerms`` over a written index, or ``CorpusTerms``) or
    per-document term arrays; by default the corpus is analyzed once for the
    run. ``before_write`` is given the batches that are about to be written and may
    refuse them by an error. ``after_publish`` is called between writing the target and
    writing the log."""
    spark = env.spark
    if full:
        env.log.append_reset(settings.job)
    cursor, log_id, run_id, _ = env.log.state(settings.job)
    if full:
        cursor = None
    if doc_terms is None:
        # Analyze once: every later step reads what was written here.
        doc_terms = analyzed_corpus(entries, env.scratch(f"{settings.job}-{run_id}-documents"))
    source = _source(doc_terms)

    batches_path = env.scratch(f"{settings.job}-{run_id}-batches")
    plan_batches(source, cursor, settings, max_batches).write.mode("overwrite").parquet(
        batches_path
    )
    batches = spark.read.parquet(batches_path)
    summary = batches.agg(
        F.max("term").alias("last"), F.count("*").alias("n"), F.count_distinct("batch_id").alias("nb"),
        F.max("batch_id").alias("top"), F.sum("doc_freq").alias("postings")).collect()[0]
    last_term, n_terms, n_batches = summary["last"], summary["n"], summary["nb"]

    if cursor is None:
        _quarantine(env, settings.job, run_id, source.termless().select(
            F.lit(None).cast("long").alias("batch_id"), "seq", "id",
            F.coalesce(M.reject_reason("id"), F.lit("no_terms")).alias("reason"),
        ), "no-terms")
    if last_term is None:
        return RunResult(settings.job, run_id, cursor, cursor, 0, 0)

    key = f"run-{run_id}"
    env.sent(settings.job).append(
        sent_documents(source, cursor, batches, last_term).select(
            F.lit(settings.job).alias("job"), F.lit(run_id).alias("run_id"), "batch_id",
            "seq", "id", "first_term", "reason", F.col("reason").isNull().alias("accepted"),
        ),
        key,
    )
    sent = env.sent(settings.job).read().where(F.col("run_id") == run_id)
    documents = sent.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"), F.count("reason").alias("n_rejected"))
    zero = F.lit(0).cast("long")
    plan_path = env.scratch(f"{settings.job}-{run_id}-plan")
    B.batch_ranges(batches).join(documents, "batch_id", "left").select(
        (F.lit(log_id) + F.col("batch_id")).alias("log_id"), F.lit(settings.job).alias("job"),
        F.lit(run_id).cast("long").alias("run_id"), "batch_id",
        F.coalesce("after_term", F.lit(cursor or "")).alias("low_term"), "high_term",
        F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_rejected", zero).alias("n_rejected"),
    ).write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)

    def write(first: int, end: int) -> None:
        """Write the batches from ``first`` to before ``end``, and log them."""
        chosen = (F.col("batch_id") >= first) & (F.col("batch_id") < end)
        part, documents = plan.where(chosen), sent.where(chosen)
        name = f"{settings.job}-{run_id}-{first}"
        try:
            if before_write is not None:
                before_write(part)
            after, last = part.agg(F.min("low_term"), F.max("high_term")).first()
            accepted = source.accepted(cursor, after, last)
            if accepted is None:
                # Content is fetched only for the accepted documents.
                accepted = documents.where("accepted").select("seq", "id").join(
                    entries.select("seq", "content"), "seq")
            env.target(settings.target).append(
                accepted.withColumn("title", F.lit(None).cast("string")), name)
        except Exception:
            least, most = part.agg(F.min("batch_id"), F.max("batch_id")).first()
            if least == most:
                _log_batches(env, part.withColumn("high_term", F.lit(None).cast("string")), "failed", name)
                raise
            middle = (least + most) // 2 + 1
            write(least, middle)
            write(middle, most + 1)
            return
        if after_publish is not None:
            after_publish()
        _quarantine(env, settings.job, run_id, documents.where("not accepted"), first)
        _log_batches(env, part, "ok", name)

    commits = min(MOST_COMMITS, math.ceil(summary["postings"] / COMMIT_POSTINGS))
    size = math.ceil((summary["top"] + 1) / commits)
    for first in range(0, summary["top"] + 1, size):
        write(first, first + size)
    # This run's rows are the latest in the log and all above the old
    # cursor, so the new cursor is the last term taken.
    return RunResult(settings.job, run_id, cursor, last_term, n_batches, n_terms)


def _quarantine(env: SyncEnv, job: str, run_id: int, rejects: DataFrame, part: str | int) -> None:
    env.rejects(job).append(
        rejects.select(F.lit(job).alias("job"), F.lit(run_id).alias("run_id"),
                       "batch_id", "seq", "id", "reason"),
        f"run-{run_id}-{part}",
    )


def _log_batches(env: SyncEnv, batches: DataFrame, status: str, key: str) -> None:
    rows = batches.withColumn("status", F.lit(status))
    env.log.append(rows.withColumn("logged_at", L.no_zone(env.log.next_ids()[2])), key)


def run_until_done(env: SyncEnv, entries: DataFrame, settings: JobSettings,
                   doc_terms: DataFrame | None = None) -> list[RunResult]:
    """Repeat limited runs until no content term lies above the cursor. Each
    run publishes its target and logs its batches before the next starts."""
    results = []
    while True:
        r = run(env, entries, settings, doc_terms=doc_terms)
        if r.n_terms == 0:
            break
        results.append(r)
    return results


def clear_target(env: SyncEnv, target_name: str, jobs: dict[str, JobSettings]) -> tuple[int, int]:
    """Empty a target (keeping its schema) and reset the cursor of every job
    that writes it. A missing target is a warning, not an error. Returns the
    rows before and the number of jobs reset."""
    import warnings

    store = env.target(target_name)
    if not store.exists():
        warnings.warn(f"target {target_name} does not exist; nothing to clear", stacklevel=2)
        n_before = 0
    else:
        n_before = store.read().count()
    # Cursors go first: a stop in between then costs a repeated sync, not rows.
    writers = [s.job for s in jobs.values() if s.target == target_name]
    for job in writers:
        env.log.append_reset(job)
    store.clear()
    return n_before, len(writers)


__all__ = [
    "JobSettings", "SyncEnv", "SyncLog", "RunResult", "run", "run_until_done",
    "clear_target", "document_terms", "analyzed_corpus", "terms_above_cursor", "terms_with_last", "first_terms", "CorpusTerms",
    "IndexTerms",
    "plan_batches", "sent_documents", "job_settings",
]
