"""Named jobs over a folder of tables, one function per job.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the Parquet
tables ``entries``, ``target_docs``, ``searches``, ``removals``,
``submissions``, ``sync_runs`` and ``sync_jobs`` (see ``docsync.schemas``).
Input tables are only read. Jobs that write (snapshots, logs, quarantines,
indexes, streaming checkpoints) do so in a fresh folder under the session's
``spark.checkpoint.dir`` and return a DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync import schemas
from docsync.functions import analysis as A
from docsync.operators import batching as B
from docsync.operators import corpus as C
from docsync.operators import index as I
from docsync.operators import merge as M
from docsync.operators import search as S
from docsync.operators import sketches as K
from docsync.operators import synclog as L
from docsync.operators.ordered import running_totals
from docsync.operators.ranking import RankedPostings
from docsync.operators.summaries import DailySummaries
from docsync.plans import growing as G
from docsync.plans import maintenance as MT
from docsync.plans import sync as SY
from docsync.plans import upkeep as U
from docsync.plans.bucketed import BucketedTarget
from docsync.plans.compaction import CompactedCorpus
from docsync.session import checkpoint_root, new_work_dir
from docsync.sources import bulk
from docsync.sources.snapshots import SnapshotStore
from docsync.sources.tables import read_table, spread, table_path

MAIN_JOB = "mirror_main"
MAIN_TARGET = "store_main"
LIMITED_JOB = "mirror_eu"
RESUME_AFTER = "m"


def _entries(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "entries")


def _env(spark: SparkSession, d: str, name: str) -> SY.SyncEnv:
    return SY.SyncEnv(
        spark,
        new_work_dir(spark, name),
        log_base=table_path(d, "sync_runs"),
        target_bases={MAIN_TARGET: table_path(d, "target_docs")},
    )


def _settings(spark: SparkSession, d: str) -> dict[str, SY.JobSettings]:
    return SY.job_settings(read_table(spark, d, "sync_jobs"))


def _cursor(spark: SparkSession, d: str, job: str) -> str | None:
    log = read_table(spark, d, "sync_runs").where(F.col("job") == job)
    return L.counted_batches(log).agg(F.max("high_term").alias("c")).collect()[0]["c"]


def _written_index_terms(spark: SparkSession, env: SY.SyncEnv, entries: DataFrame):
    """Index the corpus once; every run then reads the term-sorted index, so
    its cursor filter skips the files below the cursor."""
    path = env.scratch("index")
    I.write_postings(entries, path, fields=(I.CONTENT,))
    return SY.IndexTerms(I.read_postings(spark, path), entries)


def _doc_terms(spark: SparkSession, d: str) -> DataFrame:
    return SY.document_terms(spread(_entries(spark, d)))


# ---------------------------------------------------------------- corpus


def corpus_scan(spark: SparkSession, d: str) -> DataFrame:
    """Every live document in ordinal order, with the total count."""
    return C.scan(_entries(spark, d))


def corpus_stats(spark: SparkSession, d: str) -> DataFrame:
    """Documents, documents with terms, ids, null ids, tokens and terms."""
    return C.stats(spread(_entries(spark, d)))


def corpus_analyze(spark: SparkSession, d: str) -> DataFrame:
    """Per document: kept tokens, distinct tokens, over-cap flag, first five."""
    return I.document_profile(I.analyze(spread(_entries(spark, d))))


def duplicate_ids(spark: SparkSession, d: str) -> DataFrame:
    """Ids carried by more than one document."""
    return C.duplicate_ids(_entries(spark, d))


def id_case_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Ids that differ only in case or surrounding spaces."""
    return C.id_case_collisions(_entries(spark, d))


def latest_versions(spark: SparkSession, d: str) -> DataFrame:
    """The newest version of every id a target can hold."""
    return C.latest_versions(_entries(spark, d))


def daily_intake(spark: SparkSession, d: str) -> DataFrame:
    """Documents, ids and late arrivals per day written."""
    return C.daily_intake(_entries(spark, d))


def document_add(spark: SparkSession, d: str) -> DataFrame:
    """Add submitted texts as new documents with fresh ids and index them."""
    work = new_work_dir(spark, "document_add")
    submissions = read_table(spark, d, "submissions")
    entries = _entries(spark, d)
    coll = MT.Collection.open(spark, work, corpus_base=table_path(d, "entries"))
    coll.index.replace(I.build_postings(spread(entries)))
    staging = f"{checkpoint_root(spark)}/staged-documents/{MT.staging_key(submissions, entries)}"
    staged = MT.add_documents(coll, submissions, staging)
    n_terms = I.analyze(staged.select("submission_id", "seq", "id", "content"),
                        keep=("submission_id", "seq", "id", "content"))
    return n_terms.select(
        "submission_id", "seq", "id", "content",
        F.size(F.array_distinct("tokens")).cast("int").alias("n_terms"),
    )


def document_remove(spark: SparkSession, d: str) -> DataFrame:
    """Delete the documents whose id matches a delete request, with postings."""
    work = new_work_dir(spark, "document_remove")
    coll = MT.Collection.open(spark, work, corpus_base=table_path(d, "entries"))
    coll.index.replace(I.build_postings(spread(_entries(spark, d))))
    MT.delete_documents(coll, read_table(spark, d, "removals"))
    return coll.corpus.read()


def corpus_clear(spark: SparkSession, d: str) -> DataFrame:
    """Remove all documents and postings, keeping both tables in place."""
    work = new_work_dir(spark, "corpus_clear")
    coll = MT.Collection.open(spark, work, corpus_base=table_path(d, "entries"))
    n_before = coll.corpus.read().count()
    MT.clear(coll)
    n_after = coll.corpus.read().count()
    return spark.createDataFrame([(n_before, n_after)], "n_before long, n_after long")


def removal_audit(spark: SparkSession, d: str) -> DataFrame:
    """Documents each delete request removed, in request order."""
    removals = read_table(spark, d, "removals")
    first = removals.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("requested_at", "removal_id")).alias("__first")
    ).select("id", F.col("__first.removal_id").alias("__first_id"))
    rows_per_id = _entries(spark, d).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count("*").alias("__n")
    )
    winners = first.join(rows_per_id, "id").select(
        F.col("__first_id").alias("removal_id"), F.col("__n").alias("n_removed")
    )
    return removals.join(winners, "removal_id", "left").select(
        "removal_id", "id", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed")
    )


# ---------------------------------------------------------------- index


def postings_build(spark: SparkSession, d: str) -> DataFrame:
    """The inverted index, written partitioned by field and ordered by term."""
    path = f"{new_work_dir(spark, 'postings_build')}/index"
    I.write_postings(spread(_entries(spark, d)), path)
    return I.read_postings(spark, path)


def index_compaction(spark: SparkSession, d: str) -> DataFrame:
    """The postings left after folding a corpus's whole change history."""
    corpus = CompactedCorpus(spark, f"{new_work_dir(spark, 'index_compaction')}/corpus")
    corpus.fold(read_table(spark, d, "changes"))
    return corpus.read().postings.select(*schemas.POSTINGS.names)


def document_lifetimes(spark: SparkSession, d: str) -> DataFrame:
    """When each document of a change history came, and which delete removed it."""
    return C.lifetimes(read_table(spark, d, "changes"))


def term_dictionary(spark: SparkSession, d: str) -> DataFrame:
    """Every term of fields content and id with doc_freq and total_tf."""
    return I.dictionary(spread(_entries(spark, d)))


def field_recover(spark: SparkSession, d: str) -> DataFrame:
    """Each document's content rebuilt from its postings alone.

    The documents are hash-partitioned by seq once, before analysis: both the
    per-document posting aggregation and the per-document regrouping then
    run where the rows already are, so no posting is shuffled."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_doc = _entries(spark, d).repartition(n, "seq")
    return I.recover_field(I.content_postings(I.analyze(by_doc)))


def top_terms(spark: SparkSession, d: str) -> DataFrame:
    """The hundred content terms held by the most documents."""
    return I.top_terms(I.content_term_stats(I.analyze(spread(_entries(spark, d)))))


def oversize_terms(spark: SparkSession, d: str) -> DataFrame:
    """Content terms that alone fill a job's batch."""
    jobs = read_table(spark, d, "sync_jobs").select("job", "batch_size")
    smallest = jobs.agg(F.min("batch_size")).collect()[0][0]
    stats = I.content_term_stats(I.analyze(spread(_entries(spark, d))), with_total_tf=False)
    big = stats.where(F.col("doc_freq") >= F.lit(smallest if smallest is not None else 0))
    return big.join(jobs, F.col("doc_freq") >= F.col("batch_size")).select(
        "job", "term", "doc_freq", "batch_size"
    )


def analyzer_classic(spark: SparkSession, d: str) -> DataFrame:
    """Content postings under the classic grammar, which keeps e-mail
    addresses, host names, acronyms, apostrophe words and digit codes whole."""
    analyzed = I.analyze(spread(_entries(spark, d)), profile="classic")
    return I.content_postings(analyzed)


# ---------------------------------------------------------------- approximate


def approx_vocabulary_size(spark: SparkSession, d: str) -> DataFrame:
    """Estimated number of distinct content terms (HyperLogLog++)."""
    terms = _doc_terms(spark, d).select(F.explode("terms").alias("term"))
    return K.approx_distinct(terms, "term", "est_terms")


def approx_distinct_ids(spark: SparkSession, d: str) -> DataFrame:
    """Estimated number of distinct non-null ids (HyperLogLog++)."""
    return K.approx_distinct(_entries(spark, d), "id", "est_ids")


def approx_top_terms(spark: SparkSession, d: str) -> DataFrame:
    """Content terms held by the most documents, from a bounded-memory
    heavy-hitters summary."""
    est = K.heavy_hitters(_doc_terms(spark, d).select(F.col("terms").alias("items")))
    return K.top_items(est).select(
        "rank", F.col("item").alias("term"), F.col("est").alias("est_doc_freq")
    )


def daily_term_summaries(spark: SparkSession, d: str) -> DataFrame:
    """Top terms and vocabulary size as of each day, from stored daily summaries."""
    summaries = DailySummaries(spark, new_work_dir(spark, "daily_term_summaries"))
    summaries.add(spread(_entries(spark, d)), "entries")
    return summaries.top_terms()


def approx_hit_counts(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct request's hit count estimated from a heavy-hitters
    summary of both fields instead of the full index."""
    entries = spread(_entries(spark, d))
    items = SY.document_terms(entries).select(
        F.transform("terms", lambda t: F.concat(F.lit("content\u0000"), t)).alias("c"),
        F.when(~A.is_blank("id"), F.array(F.concat(F.lit("id\u0000"), F.col("id"))))
        .otherwise(F.array().cast("array<string>")).alias("i"),
    ).select(F.concat("c", "i").alias("items"))
    summary = K.heavy_hitters(items)
    requests = S.distinct_requests(read_table(spark, d, "searches"))
    keyed = requests.withColumn(
        "__item",
        F.when(F.col("field").isin(*S.SEARCHABLE_FIELDS),
               F.concat(F.col("field"), F.lit("\u0000"), F.col("text"))),
    )
    joined = keyed.join(summary, keyed["__item"] == summary["item"], "left")
    return joined.select("field", "text", F.coalesce("est", F.lit(0.0)).alias("est_hits"))


def approx_term_ranges(spark: SparkSession, d: str) -> DataFrame:
    """63 term boundaries cutting the content postings into 64 equal ranges."""
    stats = SY.terms_above_cursor(_doc_terms(spark, d), None)
    return K.equal_ranges(stats, 64)


# ---------------------------------------------------------------- search


def _requested_postings(spark: SparkSession, d: str) -> DataFrame:
    """Postings of the terms that searches ask for; no other term is indexed."""
    requests = S.distinct_requests(read_table(spark, d, "searches"))
    # Written, so that Spark knows how few they are before it plans the join.
    path = f"{new_work_dir(spark, 'search')}/wanted"
    requests.select("field", F.col("text").alias("term")).where(
        F.col("term").isNotNull()).write.parquet(path)
    return I.build_postings(spread(_entries(spark, d)), only=spark.read.parquet(path))


def _ranked_hits(spark: SparkSession, d: str) -> DataFrame:
    """The ranked hits of all distinct requests. They are written once, so that
    ranking reads them instead of recomputing them."""
    requests = S.distinct_requests(read_table(spark, d, "searches"))
    hits_path = f"{new_work_dir(spark, 'search')}/hits"
    S.hits(requests, _requested_postings(spark, d)).write.parquet(hits_path)
    return S.rank_hits(spark.read.parquet(hits_path), _entries(spark, d).count())


def term_search(spark: SparkSession, d: str) -> DataFrame:
    """Every document holding each requested term, in relevance order."""
    ranked = _ranked_hits(spark, d)
    docs = _entries(spark, d).select("seq", "id", "content")
    return ranked.join(docs, "seq").select("field", "text", "rank", "seq", "id", "content")


def term_rank(spark: SparkSession, d: str) -> DataFrame:
    """TF-IDF score and rank of every hit of every distinct request."""
    return _ranked_hits(spark, d).select("field", "text", "seq", "score", "rank")


def term_hit_counts(spark: SparkSession, d: str) -> DataFrame:
    """Documents matched by each distinct request; 0 when nothing matches."""
    requests = S.distinct_requests(read_table(spark, d, "searches"))
    return S.hit_counts(requests, I.dictionary(spread(_entries(spark, d))))


def search_top_k(spark: SparkSession, d: str) -> DataFrame:
    """Each request's best top_k hits, from postings stored by strength."""
    searches = read_table(spark, d, "searches")
    index = RankedPostings(spark, f"{new_work_dir(spark, 'search_top_k')}/index")
    index.write(_requested_postings(spark, d))
    entries = _entries(spark, d)
    best = index.best(S.largest_k(searches), entries.count())
    # The ids come first: many requests can ask for the same hits.
    return S.top_k(searches, best.join(entries.select("seq", "id"), "seq"))


def search_parity(spark: SparkSession, d: str) -> DataFrame:
    """What each logged request finds in the corpus, in the target and in both."""
    requests = S.distinct_requests(read_table(spark, d, "searches"))
    latest = C.latest_versions(_entries(spark, d)).select("id", "content")
    return S.parity(requests, spread(latest), spread(read_table(spark, d, "target_docs")))


def zero_hit_searches(spark: SparkSession, d: str) -> DataFrame:
    """Requests that found nothing, and why."""
    searches = read_table(spark, d, "searches")
    counts = S.hit_counts(S.distinct_requests(searches), I.dictionary(spread(_entries(spark, d))))
    return S.zero_hit_reasons(searches, counts)


# ---------------------------------------------------------------- target


def target_scan(spark: SparkSession, d: str) -> DataFrame:
    """Live counts of the target collection."""
    t = read_table(spark, d, "target_docs")
    return t.agg(
        F.count("*").alias("n_docs"),
        F.count("title").alias("n_titled"),
        F.sum(F.col("seq").isNull().cast("long")).alias("n_unversioned"),
        F.sum(F.col("content").isNull().cast("long")).alias("n_no_content"),
    ).select(
        F.col("n_docs").cast("long"), F.col("n_titled").cast("long"),
        F.coalesce("n_unversioned", F.lit(0)).cast("long").alias("n_unversioned"),
        F.coalesce("n_no_content", F.lit(0)).cast("long").alias("n_no_content"),
    )


def target_conform(spark: SparkSession, d: str) -> DataFrame:
    """Corpus rows shaped to the target's declared schema."""
    store = SnapshotStore(spark, f"{new_work_dir(spark, 'target_conform')}/target",
                          schemas.TARGET)
    if not store.exists():
        store.clear()
    return C.conform(_entries(spark, d))


def keyed_upsert(spark: SparkSession, d: str) -> DataFrame:
    """All corpus rows merged into the target by id, highest seq winning, and
    published as a bucketed table, which later merges need not shuffle."""
    work = new_work_dir(spark, "keyed_upsert")
    target = BucketedTarget(spark, f"{MAIN_TARGET}_{work[-12:]}", work)
    target.load(read_table(spark, d, "target_docs"), _entries(spark, d).where(C.valid_id()))
    return target.read()


def target_clear(spark: SparkSession, d: str) -> DataFrame:
    """Empty the main target and reset the cursors of the jobs writing it."""
    env = _env(spark, d, "target_clear")
    n_before, n_jobs = SY.clear_target(env, MAIN_TARGET, _settings(spark, d))
    n_after = env.target(MAIN_TARGET).read().count()
    return spark.createDataFrame(
        [(MAIN_TARGET, n_before, n_after, n_jobs)],
        "target string, n_before long, n_after long, jobs_reset long",
    )


def bulk_export(spark: SparkSession, d: str) -> DataFrame:
    """The target as bulk index requests, parsed back from the written files."""
    path = f"{new_work_dir(spark, 'bulk_export')}/bulk"
    bulk.write_bulk(read_table(spark, d, "target_docs"), path, MAIN_TARGET)
    return bulk.read_bulk(spark, path)


def delta_export(spark: SparkSession, d: str) -> DataFrame:
    """The requests that bring the target in step with the corpus, parsed back from
    the written files."""
    latest, target = C.latest_versions(_entries(spark, d)), read_table(spark, d, "target_docs")
    changed = M.diff(latest, target).where("status != 'current'").select(
        "id", F.when(F.col("status") == "orphan", "delete").otherwise("index").alias("action"))
    path = f"{new_work_dir(spark, 'delta_export')}/bulk"
    bulk.write_changes(changed.join(latest.select("id", "content"), "id", "left"), path, MAIN_TARGET)
    return bulk.read_changes(spark, path)


def source_target_diff(spark: SparkSession, d: str) -> DataFrame:
    """Per id: missing, orphan, stale, current or differs."""
    return M.diff(C.latest_versions(_entries(spark, d)), read_table(spark, d, "target_docs"))


# ---------------------------------------------------------------- sync log


def sync_watermark(spark: SparkSession, d: str) -> DataFrame:
    """Each job's resume cursor from the sync log."""
    return L.cursors(read_table(spark, d, "sync_runs"), read_table(spark, d, "sync_jobs"))


def sync_run_summary(spark: SparkSession, d: str) -> DataFrame:
    """Runs, batches, resets, rows and last activity per job."""
    return L.run_summary(read_table(spark, d, "sync_runs"), read_table(spark, d, "sync_jobs"))


def cursor_history(spark: SparkSession, d: str) -> DataFrame:
    """How each job's cursor moved, run by run."""
    return L.cursor_history(read_table(spark, d, "sync_runs"))


def cursor_reset(spark: SparkSession, d: str) -> DataFrame:
    """Forget the main job's cursor; other jobs keep theirs."""
    env = _env(spark, d, "cursor_reset")
    jobs = read_table(spark, d, "sync_jobs")
    before = L.cursors(env.log.read(), jobs).withColumnRenamed("cursor", "cursor_before")
    before_path = env.scratch("before")
    before.write.parquet(before_path)
    env.log.append_reset(MAIN_JOB)
    after = L.cursors(env.log.read(), jobs).withColumnRenamed("cursor", "cursor_after")
    return spark.read.parquet(before_path).join(after, "job", "full_outer").select(
        "job", "cursor_before", "cursor_after"
    )


# ---------------------------------------------------------------- sync


def resume_filter(spark: SparkSession, d: str) -> DataFrame:
    """Content terms strictly above the main job's cursor."""
    cursor = _cursor(spark, d, MAIN_JOB)
    return SY.terms_above_cursor(_doc_terms(spark, d), cursor).select("term", "doc_freq")


def term_document_join(spark: SparkSession, d: str) -> DataFrame:
    """Each content term above the cursor with every document holding it."""
    cursor = _cursor(spark, d, MAIN_JOB)
    docs = _doc_terms(spark, d)
    above = F.filter("terms", lambda t: t > F.lit(cursor)) if cursor is not None else F.col("terms")
    return docs.select("seq", "id", F.explode_outer(above).alias("term")).where(
        F.col("term").isNotNull()
    ).select("term", "seq", "id")


def term_batches(spark: SparkSession, d: str) -> DataFrame:
    """Whole-term batches above the cursor by running posting count."""
    cursor = _cursor(spark, d, MAIN_JOB)
    size = _settings(spark, d)[MAIN_JOB].batch_size
    terms = SY.terms_above_cursor(_doc_terms(spark, d), cursor)
    return B.assign_batches(terms, size).select("term", "doc_freq", "batch_id")


def reference_batches(spark: SparkSession, d: str) -> DataFrame:
    """Batch boundaries of the buffer-restart rule, to compare with the parallel batching."""
    size = _settings(spark, d)[MAIN_JOB].batch_size
    terms = SY.terms_above_cursor(_doc_terms(spark, d), None)
    return B.reference_batches(terms, size)


def resume_delivery(spark: SparkSession, d: str) -> DataFrame:
    """Documents a sync resuming after term m delivers, each once."""
    first = SY.first_terms(_doc_terms(spark, d), RESUME_AFTER).where(
        F.col("first_term").isNotNull()
    )
    chars = _entries(spark, d).select("seq", F.length("content").cast("int").alias("n_chars"))
    return first.join(chars, "seq").select("seq", "id", "first_term", "n_chars")


def sync_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Documents a full sync cannot write, with the reason, quarantined."""
    env = _env(spark, d, "sync_rejects")
    docs = SY.first_terms(_doc_terms(spark, d), None)
    rejected = docs.select(
        "seq", "id", M.reject_reason("id", has_terms="has_terms").alias("reason")
    ).where(F.col("reason").isNotNull())
    table = env.rejects(MAIN_JOB)
    table.append(rejected.select(F.lit(MAIN_JOB).alias("job"), F.lit(None).alias("run_id"),
                                 F.lit(None).alias("batch_id"), "seq", "id", "reason"), "full")
    return table.read().select("seq", "id", "reason")


def reject_summary(spark: SparkSession, d: str) -> DataFrame:
    """Rejected rows, runs and documents per job and reason, over all runs,
    and when it last happened. A line written twice counts once."""
    lines = read_table(spark, d, "rejects").dropDuplicates(["reject_id"])
    return lines.groupBy("job", "reason").agg(
        F.count("*").alias("n_rejected"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("seq").alias("n_docs"),
        F.max("rejected_at").alias("last_rejected_at"),
    )


def reject_retry(spark: SparkSession, d: str) -> DataFrame:
    """What becomes of each quarantined document when it is sent again."""
    env = _env(spark, d, "reject_retry")
    quarantine = SnapshotStore(spark, f"{env.work_dir}/quarantine", schemas.QUARANTINE, table_path(d, "rejects"))
    targets = {job: s.target for job, s in _settings(spark, d).items()}
    return U.retry_rejects(env, quarantine, _entries(spark, d), targets)


def sync_audit(spark: SparkSession, d: str) -> DataFrame:
    """Per batch of a full sync: postings, documents, rejects and ids."""
    env = _env(spark, d, "sync_audit")
    size = _settings(spark, d)[MAIN_JOB].batch_size
    doc_terms = _doc_terms(spark, d)
    batches_path = env.scratch("batches")
    B.assign_batches(SY.terms_above_cursor(doc_terms, None), size).write.parquet(batches_path)
    batches = spark.read.parquet(batches_path)
    ranges = B.batch_ranges(batches)
    docs = SY.first_terms(doc_terms, None).where(F.col("first_term").isNotNull())
    docs = docs.join(batches.select(F.col("term").alias("first_term"), "batch_id"), "first_term")
    ok = C.valid_id()
    per_doc = docs.groupBy("batch_id").agg(
        F.count("*").alias("n_docs"),
        F.sum((~ok).cast("long")).alias("n_rejected"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("n_ids"),
    )
    audit = ranges.join(per_doc, "batch_id", "left").select(
        "batch_id", "low_term", "high_term", "n_postings",
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
        F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"),
    )
    audit_path = env.scratch("audit")
    audit.write.parquet(audit_path)
    audit = spark.read.parquet(audit_path)
    log_id, run_id, at = env.log.next_ids()
    env.log.append(
        audit.select(
            (F.lit(log_id) + F.col("batch_id")).alias("log_id"), F.lit(MAIN_JOB).alias("job"),
            F.lit(run_id).alias("run_id"), "batch_id", "low_term", "high_term",
            F.col("n_postings").alias("n_rows"), "n_rejected", F.lit("audit").alias("status"),
            L.no_zone(at).alias("logged_at"),
        ),
        f"audit-{run_id}",
    )
    return audit


def sync_backlog(spark: SparkSession, d: str) -> DataFrame:
    """Terms, postings, documents and batches left above each job's cursor."""
    jobs = read_table(spark, d, "sync_jobs").select("job", "batch_size")
    # One row per configured job: computed once and reused by every join.
    cursor_rows = L.cursors(read_table(spark, d, "sync_runs"), jobs).join(jobs, "job").collect()
    cursors = spark.createDataFrame(cursor_rows, "job string, cursor string, batch_size int")
    stats = SY.terms_with_last(_doc_terms(spark, d))
    numbered = running_totals(stats, ["term"], "doc_freq", out="offset")
    # A null cursor keeps every term.
    per_job = numbered.join(cursors, F.col("cursor").isNull() | (F.col("term") > F.col("cursor")))
    starts = per_job.groupBy("job").agg(F.min("offset").alias("start"))
    batch = F.floor((F.col("offset") - F.col("start")) / F.col("batch_size"))
    # A document has a term above the cursor if its last term is.
    per = per_job.join(starts, "job").groupBy("job").agg(
        F.count("*").alias("n_terms"),
        F.sum("doc_freq").alias("n_postings"),
        F.count_distinct(batch).alias("n_batches"),
        F.sum("n_last").alias("n_docs"),
    )
    zero = F.lit(0).cast("long")
    return cursors.join(per, "job", "left").select(
        "job", "cursor",
        F.coalesce("n_terms", zero).alias("n_terms"),
        F.coalesce(F.col("n_postings").cast("long"), zero).alias("n_postings"),
        F.coalesce("n_docs", zero).alias("n_docs"),
        F.coalesce(F.col("n_batches").cast("long"), zero).alias("n_batches"),
    )


def sync_pending(spark: SparkSession, d: str) -> DataFrame:
    """Documents an incremental sync never delivers: all terms at or below
    the cursor, and not already in the target at that version or later."""
    cursor = _cursor(spark, d, MAIN_JOB)
    if cursor is None:
        return spark.createDataFrame([], "seq long, id string, max_term string")
    docs = _doc_terms(spark, d).where(C.valid_id()).select(
        "seq", "id", F.array_max("terms").alias("max_term")
    ).where(F.col("max_term").isNotNull() & (F.col("max_term") <= F.lit(cursor)))
    target = read_table(spark, d, "target_docs").select(
        F.col("id").alias("__tid"), F.col("seq").alias("__tseq")
    )
    covered = (F.col("id") == F.col("__tid")) & (F.col("__tseq") >= F.col("seq"))
    return docs.join(target, covered, "left_anti").select("seq", "id", "max_term")


def incremental_sync(spark: SparkSession, d: str) -> DataFrame:
    """Resume the main job from its cursor; the target after the run."""
    env = _env(spark, d, "incremental_sync")
    settings = _settings(spark, d)[MAIN_JOB]
    SY.run(env, spread(_entries(spark, d)), settings)
    return env.target(settings.target).read()


def full_resync(spark: SparkSession, d: str) -> DataFrame:
    """Forget the main job's cursor and send every document again."""
    env = _env(spark, d, "full_resync")
    settings = _settings(spark, d)[MAIN_JOB]
    SY.run(env, spread(_entries(spark, d)), settings, full=True)
    return env.target(settings.target).read()


def late_document_sync(spark: SparkSession, d: str) -> DataFrame:
    """Submitted texts join the corpus, then the main job sends what it has not sent."""
    env = _env(spark, d, "late_document_sync")
    entries = _entries(spark, d)
    last = entries.agg(F.max("seq")).first()[0]
    added_path = env.scratch("added")
    MT.new_documents(read_table(spark, d, "submissions"), (last or 0) + 1).write.parquet(added_path)
    added = spark.read.parquet(added_path)
    grown = entries.unionByName(added.select(*entries.columns))
    cursor = _cursor(spark, d, MAIN_JOB)
    start = G.Position() if cursor is None else G.Position(None, last, cursor)
    sent = G.run(env, grown, _settings(spark, d)[MAIN_JOB], start)
    new = F.col("submission_id").isNotNull()
    return sent.join(added.select("seq", "submission_id"), "seq", "left").select(
        F.when(new, "submissions").otherwise("entries").alias("source"),
        F.coalesce("submission_id", "seq").alias("source_id"),
        "first_term",
        F.col("reason").isNull().alias("accepted"),
    )


def nightly_cycle(spark: SparkSession, d: str) -> DataFrame:
    """Add, remove, sync, purge and check: what each step of the nightly upkeep changed."""
    env = _env(spark, d, "nightly_cycle")
    coll = MT.Collection.open(spark, f"{env.work_dir}/collection", corpus_base=table_path(d, "entries"))
    coll.index.replace(I.build_postings(spread(_entries(spark, d))))
    return U.nightly_cycle(coll, env, _settings(spark, d)[MAIN_JOB], read_table(spark, d, "submissions"),
                           read_table(spark, d, "removals"), "first")


def sync_all_jobs(spark: SparkSession, d: str) -> DataFrame:
    """One incremental run of every configured job into its own target."""
    env = _env(spark, d, "sync_all_jobs")
    entries = SY.analyzed_corpus(spread(_entries(spark, d)), env.scratch("documents"))
    doc_terms = _written_index_terms(spark, env, entries)
    settings = _settings(spark, d)
    for s in sorted(settings.values(), key=lambda s: s.job):
        SY.run(env, entries, s, doc_terms=doc_terms)
    out = None
    for s in settings.values():
        part = env.sent(s.job).read()
        out = part if out is None else out.unionByName(part)
    return out.select("job", "seq", "id", "accepted")


def sync_until_done(spark: SparkSession, d: str) -> DataFrame:
    """Limited runs of one job until its cursor passes the last term."""
    env = _env(spark, d, "sync_until_done")
    entries = spread(_entries(spark, d))
    doc_terms = _written_index_terms(spark, env, entries)
    settings = _settings(spark, d)[LIMITED_JOB]
    runs = SY.run_until_done(env, entries, settings, doc_terms=doc_terms)
    rows = [(i + 1, r.n_batches, r.n_terms, r.cursor_after) for i, r in enumerate(runs)]
    return spark.createDataFrame(
        rows, "run_no int, n_batches long, n_terms long, cursor_after string"
    )
