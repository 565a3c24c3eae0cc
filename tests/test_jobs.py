"""Every named job against its SQL statement, and the approximate jobs
against exact counts, on the small test tables."""

from __future__ import annotations

import pytest
from compare import compare, duck

from docsync import jobs, sql_checks
from docsync.streaming import jobs as streaming_jobs

SQL_JOBS = sorted(sql_checks.BY_JOB)


def _job(name):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_small(spark, data_root, name):
    d = f"{data_root}/sf0.001"
    assert compare(_job(name)(spark, d), d, sql_checks.BY_JOB[name]) == ""


@pytest.mark.parametrize("name", ["incremental_sync", "term_rank", "search_top_k",
                                  "zero_hit_searches", "sync_watermark", "source_target_diff",
                                  "removal_audit", "daily_intake", "keyed_upsert", "delta_export",
                                  "search_parity", "index_compaction", "late_document_sync",
                                  "streaming_changes", "document_lifetimes", "reject_retry",
                                  "nightly_cycle"])
def test_job_matches_sql_odd_rows(spark, data_root, name):
    d = f"{data_root}/odd"
    assert compare(_job(name)(spark, d), d, sql_checks.BY_JOB[name]) == ""


def _n(d):
    return duck(d, "SELECT count(*) FROM entries")[1][0][0]


def test_approximate_distinct_counts(spark, data_root):
    d = f"{data_root}/sf0.01"
    est_terms = jobs.approx_vocabulary_size(spark, d).collect()[0][0]
    true_terms = duck(d, "WITH" + sql_checks._ANALYZED
                      + " SELECT count(DISTINCT t) FROM (SELECT unnest(tokens) t FROM an)")[1][0][0]
    assert abs(est_terms - true_terms) <= 0.02 * true_terms
    est_ids = jobs.approx_distinct_ids(spark, d).collect()[0][0]
    true_ids = duck(d, "SELECT count(DISTINCT id) FROM entries")[1][0][0]
    assert abs(est_ids - true_ids) <= 0.02 * true_ids


def test_approximate_top_terms_and_hits(spark, data_root):
    d = f"{data_root}/sf0.01"
    n = _n(d)
    truth = dict(duck(d, "WITH" + sql_checks._POSTINGS
                      + " SELECT term, doc_freq FROM dict WHERE field = 'content'")[1])
    top = jobs.approx_top_terms(spark, d).collect()
    assert len(top) == 100 and len({r.term for r in top}) == 100
    assert all(abs(r.est_doc_freq - truth[r.term]) <= 0.001 * n for r in top)
    d100 = sorted(truth.values(), reverse=True)[99]
    must = {t for t, v in truth.items() if v > d100 + 0.002 * n}
    assert must <= {r.term for r in top}
    hits = {(f, t): c for f, t, c in duck(d, sql_checks.TERM_HIT_COUNTS)[1]}
    for r in jobs.approx_hit_counts(spark, d).collect():
        true = hits[(r.field, r.text)]
        assert abs(r.est_hits - true) <= 0.001 * n + 0.01 * true
        if r.field not in ("content", "id") or r.text is None:
            assert r.est_hits == 0


def test_equal_term_ranges(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = duck(d, "WITH" + sql_checks._POSTINGS + """
        SELECT term, doc_freq, coalesce(sum(doc_freq) OVER (ORDER BY term
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) FROM dict
        WHERE field = 'content'""")[1]
    r = {t: (df, before) for t, df, before in rows}
    p = sum(df for _, df, _ in rows)
    got = sorted((x.i, x.boundary) for x in jobs.approx_term_ranges(spark, d).collect())
    assert [i for i, _ in got] == list(range(1, 64))
    for i, b in got:
        df, before = r[b]
        assert before <= i * p / 64 + 0.01 * p and before + df >= i * p / 64 - 0.01 * p
    assert [b for _, b in got] == sorted(b for _, b in got)


def test_reference_batches_follow_the_restart_rule(spark, data_root):
    d = f"{data_root}/sf0.001"
    size = 10_000
    rows = sorted(duck(d, "WITH" + sql_checks._POSTINGS
                       + " SELECT term, doc_freq FROM dict WHERE field = 'content'")[1])
    want, buf, batch = {}, 0, 0
    for term, df in rows:
        buf += df
        want[term] = (batch, buf)
        if buf >= size:
            batch, buf = batch + 1, 0
    got = {r.term: (r.batch_id, r.buffer) for r in jobs.reference_batches(spark, d).collect()}
    assert got == want


def _limited_runs(terms, size, limit, cursor):
    """Brute force: repeated runs, each restarting the running sum above the
    cursor and taking the terms of its first ``limit`` distinct batch ids."""
    out = []
    while True:
        above = [(t, df) for t, df in terms if cursor is None or t > cursor]
        if not above:
            return out
        seen, taken, total = [], [], 0
        for t, df in above:
            b = total // size
            total += df
            if b not in seen:
                if len(seen) == limit:
                    break
                seen.append(b)
            taken.append(t)
        cursor = taken[-1]
        out.append((len(out) + 1, len(seen), len(taken), cursor))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sync_until_done_matches_brute_force(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    terms = sorted(duck(d, "WITH" + sql_checks._POSTINGS
                        + " SELECT term, doc_freq FROM dict WHERE field = 'content'")[1])
    job = duck(d, "WITH" + sql_checks._CURSORS + """
        SELECT j.batch_size, j.max_batches, c.cursor FROM sync_jobs j JOIN cursors c USING (job)
        WHERE j.job = 'mirror_eu'""")[1][0]
    want = _limited_runs(terms, job[0], job[1], job[2])
    got = [tuple(r) for r in jobs.sync_until_done(spark, d).orderBy("run_no").collect()]
    assert got == want


def test_sync_all_jobs_sends_each_document_once_per_job(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = jobs.sync_all_jobs(spark, d).collect()
    keys = [(r.job, r.seq) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.accepted == (r.id is not None and len(r.id.encode()) <= 512) for r in rows)


def test_document_add_assigns_fresh_ids(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = jobs.document_add(spark, d).collect()
    n_subs = duck(d, "SELECT count(DISTINCT submission_id) FROM submissions")[1][0][0]
    max_seq = duck(d, "SELECT max(seq) FROM entries")[1][0][0]
    old_ids = {r[0] for r in duck(d, "SELECT id FROM entries")[1]}
    assert len(rows) == n_subs
    by_sub = sorted(rows, key=lambda r: r.submission_id)
    seqs = [r.seq for r in by_sub]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs) and seqs[0] > max_seq
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and not set(ids) & old_ids
    assert all(len(i) == 36 and i[14] == "4" and i == i.lower() for i in ids)


def test_streaming_daily_intake_between_bounds(spark, data_root):
    d = f"{data_root}/sf0.001"
    got = {r.day: r.n_docs for r in streaming_jobs.streaming_daily_intake(spark, d).collect()}
    total = dict(duck(d, "SELECT CAST(written_at AS DATE), count(*) FROM entries "
                         "WHERE written_at IS NOT NULL GROUP BY 1")[1])
    # Rows at most a week behind the latest time before them are never dropped.
    in_time = dict(duck(d, """
        SELECT CAST(written_at AS DATE), count(*) FROM (
          SELECT written_at, max(written_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                 AND 1 PRECEDING) AS latest FROM entries)
        WHERE written_at IS NOT NULL AND (latest IS NULL OR latest - written_at <= INTERVAL 7 DAY)
        GROUP BY 1""")[1])
    assert in_time and set(in_time) <= set(got) <= set(total)
    assert all(in_time.get(k, 0) <= got[k] <= total[k] for k in got)
