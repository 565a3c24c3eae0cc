"""DuckDB SQL stating what the named jobs return, used to test them.

Each constant is one query over views named after the tables (``entries``,
``target_docs``, ``searches``, ``removals``, ``submissions``, ``sync_runs``,
``sync_jobs``). The analysis is restated in SQL: maximal runs of letters and
digits, lower-cased, without tokens over 255 characters or stop words, capped
at 10,000 tokens. ``BY_JOB`` maps job names to their SQL.
"""

from __future__ import annotations

from docsync.functions.analysis import MAX_TOKEN_CHARS, MAX_TOKENS, STOP_WORDS

_STOP = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


def _tokens(col: str) -> str:
    return (
        "list_filter(list_transform(list_filter("
        f"regexp_extract_all(coalesce({col}, ''), '[\\p{{L}}\\p{{Nd}}]+'), "
        f"lambda t: length(t) <= {MAX_TOKEN_CHARS}), lambda t: lower(t)), "
        f"lambda t: NOT list_contains({_STOP}, t))"
    )


# Analyzed corpus: tokens (capped) and n_raw (before the cap).
_ANALYZED = f"""
an AS (
  SELECT seq, id, content, raw[1:{MAX_TOKENS}] AS tokens, len(raw) AS n_raw
  FROM (SELECT *, {_tokens('content')} AS raw FROM entries)
)"""

_POSTINGS = _ANALYZED + """,
tok AS (
  SELECT seq, len(tokens) AS doc_len, unnest(tokens) AS term,
         unnest(range(0, len(tokens))) AS pos
  FROM an
),
content_postings AS (
  SELECT 'content' AS field, term, seq, count(*)::INT AS tf, any_value(doc_len)::INT AS doc_len,
         list_sort(list(pos))::INT[] AS positions
  FROM tok GROUP BY term, seq
),
id_postings AS (
  SELECT 'id' AS field, id AS term, seq, 1 AS tf, 1 AS doc_len, [0]::INT[] AS positions
  FROM entries WHERE id IS NOT NULL AND NOT regexp_matches(id, '^\\s*$')
),
postings AS (SELECT * FROM content_postings UNION ALL SELECT * FROM id_postings),
dict AS (
  SELECT field, term, count(*) AS doc_freq, sum(tf)::BIGINT AS total_tf
  FROM postings GROUP BY field, term
)"""

# Cursor of every job from the sync log.
_CURSORS = """
log AS (SELECT DISTINCT ON (log_id) * FROM sync_runs),
resets AS (SELECT job, max(logged_at) AS reset_at FROM log WHERE status = 'reset' GROUP BY job),
live AS (
  SELECT log.* FROM log LEFT JOIN resets USING (job)
  WHERE reset_at IS NULL OR logged_at > reset_at
),
ff AS (SELECT job, run_id, min(batch_id) AS ff FROM live WHERE status = 'failed' GROUP BY ALL),
counted AS (
  SELECT live.* FROM live LEFT JOIN ff USING (job, run_id)
  WHERE status = 'ok' AND (ff IS NULL OR batch_id IS NULL OR batch_id <= ff)
),
jobs_all AS (
  SELECT job FROM sync_jobs UNION SELECT job FROM sync_runs WHERE job IS NOT NULL
),
cursors AS (
  SELECT j.job, max(c.high_term) AS cursor
  FROM jobs_all j LEFT JOIN counted c USING (job) GROUP BY j.job
)"""

_MAIN_CURSOR = "(SELECT cursor FROM cursors WHERE job = 'mirror_main')"

CORPUS_SCAN = """
SELECT seq, id, content, row_number() OVER (ORDER BY seq) AS ordinal,
       count(*) OVER () AS n_total
FROM entries"""

CORPUS_ANALYZE = "WITH" + _ANALYZED + """
SELECT seq, len(tokens)::INT AS n_tokens, len(list_distinct(tokens))::INT AS n_distinct,
       n_raw > 10000 AS over_cap,
       CASE WHEN len(tokens) > 0 THEN array_to_string(tokens[1:5], ' ') END AS head
FROM an"""

CORPUS_STATS = "WITH" + _ANALYZED + """,
terms AS (SELECT DISTINCT unnest(tokens) AS term FROM an)
SELECT count(*) AS n_docs,
       count(*) FILTER (WHERE len(tokens) > 0) AS n_with_terms,
       count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE id IS NULL) AS n_null_ids,
       sum(len(tokens))::BIGINT AS n_tokens,
       (SELECT count(*) FROM terms) AS n_terms,
       CASE WHEN count(*) FILTER (WHERE len(tokens) > 0) > 0
            THEN sum(len(tokens)) / count(*) FILTER (WHERE len(tokens) > 0) END AS avg_len
FROM an"""

POSTINGS_BUILD = "WITH" + _POSTINGS + """
SELECT field, term, seq, tf, doc_len, positions FROM postings"""

TERM_DICTIONARY = "WITH" + _POSTINGS + """
SELECT field, term, doc_freq, total_tf FROM dict"""

FIELD_RECOVER = "WITH" + _ANALYZED + """
SELECT seq, array_to_string(tokens, ' ') AS text FROM an WHERE len(tokens) > 0"""

TOP_TERMS = "WITH" + _POSTINGS + """
SELECT (row_number() OVER (ORDER BY doc_freq DESC, term))::INT AS rank, term, doc_freq, total_tf
FROM dict WHERE field = 'content'
ORDER BY doc_freq DESC, term LIMIT 100"""

OVERSIZE_TERMS = "WITH" + _POSTINGS + """
SELECT j.job, d.term, d.doc_freq, j.batch_size
FROM dict d JOIN sync_jobs j ON d.doc_freq >= j.batch_size
WHERE d.field = 'content'"""

DUPLICATE_IDS = """
SELECT id, count(*) AS n_rows, count(DISTINCT content) AS n_contents,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM entries WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

ID_CASE_COLLISIONS = """
SELECT lower(regexp_replace(id, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS folded_id,
       count(DISTINCT id) AS n_variants, count(*) AS n_rows, min(seq) AS min_seq, max(seq) AS max_seq
FROM entries WHERE id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2"""

LATEST_VERSIONS = """
SELECT id, max(seq) AS seq, arg_max_null(content, seq) AS content, count(*) AS n_versions
FROM entries WHERE id IS NOT NULL AND octet_length(encode(id)) <= 512 GROUP BY id"""

DAILY_INTAKE = """
WITH prev AS (
  SELECT *, max(written_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prev_max
  FROM entries
)
SELECT CAST(written_at AS DATE) AS day, count(*) AS n_docs, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE prev_max - written_at > INTERVAL 86400 SECOND) AS n_late
FROM prev GROUP BY 1"""

TARGET_SCAN = """
SELECT count(*) AS n_docs, count(title) AS n_titled,
       count(*) FILTER (WHERE seq IS NULL) AS n_unversioned,
       count(*) FILTER (WHERE content IS NULL) AS n_no_content
FROM target_docs"""

TARGET_CONFORM = """
SELECT seq, id, CAST(NULL AS VARCHAR) AS title, content FROM entries"""

KEYED_UPSERT = """
WITH src AS (
  SELECT id, NULL::VARCHAR AS title, content, seq, 1 AS pri FROM entries
  WHERE id IS NOT NULL AND octet_length(encode(id)) <= 512
  UNION ALL
  SELECT id, title, content, seq, 0 AS pri FROM target_docs
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, pri DESC) AS r
  FROM src
)
SELECT id, title, content, seq FROM ranked WHERE r = 1"""

SOURCE_TARGET_DIFF = """
WITH latest AS (
  SELECT id, max(seq) AS latest_seq, arg_max_null(content, seq) AS sc
  FROM entries WHERE id IS NOT NULL AND octet_length(encode(id)) <= 512 GROUP BY id
)
SELECT coalesce(l.id, t.id) AS id, l.latest_seq, t.seq AS target_seq,
  CASE WHEN t.id IS NULL THEN 'missing'
       WHEN l.id IS NULL THEN 'orphan'
       WHEN t.seq IS NULL OR t.seq < l.latest_seq THEN 'stale'
       WHEN t.seq = l.latest_seq AND l.sc IS NOT DISTINCT FROM t.content THEN 'current'
       ELSE 'differs' END AS status
FROM latest l FULL OUTER JOIN target_docs t ON l.id = t.id"""

REMOVAL_AUDIT = """
WITH firsts AS (
  SELECT removal_id, id,
         row_number() OVER (PARTITION BY id ORDER BY requested_at, removal_id) AS r
  FROM removals
),
n AS (SELECT id, count(*) AS n FROM entries WHERE id IS NOT NULL GROUP BY id)
SELECT f.removal_id, f.id,
       CASE WHEN f.id IS NOT NULL AND f.r = 1 THEN coalesce(n.n, 0) ELSE 0 END AS n_removed
FROM firsts f LEFT JOIN n ON f.id = n.id"""

DOCUMENT_REMOVE = """
SELECT * FROM entries e
WHERE e.id IS NULL OR e.id NOT IN (SELECT id FROM removals WHERE id IS NOT NULL)"""

SYNC_WATERMARK = "WITH" + _CURSORS + """
SELECT job, cursor FROM cursors"""

SYNC_RUN_SUMMARY = """
WITH log AS (SELECT DISTINCT ON (log_id) * FROM sync_runs),
jobs_all AS (SELECT job FROM sync_jobs UNION SELECT job FROM sync_runs WHERE job IS NOT NULL)
SELECT j.job,
  count(DISTINCT l.run_id) FILTER (WHERE l.status <> 'reset') AS n_runs,
  count(*) FILTER (WHERE l.status = 'ok') AS n_ok,
  count(*) FILTER (WHERE l.status = 'failed') AS n_failed,
  count(*) FILTER (WHERE l.status = 'reset') AS n_resets,
  coalesce(sum(l.n_rows) FILTER (WHERE l.status = 'ok'), 0)::BIGINT AS rows_sent,
  coalesce(sum(l.n_rejected) FILTER (WHERE l.status = 'ok'), 0)::BIGINT AS rows_rejected,
  max(l.logged_at) AS last_logged_at
FROM jobs_all j LEFT JOIN log l USING (job) GROUP BY j.job"""

CURSOR_RESET = "WITH" + _CURSORS + """
SELECT job, cursor AS cursor_before,
       CASE WHEN job = 'mirror_main' THEN NULL ELSE cursor END AS cursor_after
FROM cursors"""

RESUME_FILTER = "WITH" + _POSTINGS + "," + _CURSORS + f"""
SELECT term, doc_freq FROM dict
WHERE field = 'content' AND ({_MAIN_CURSOR} IS NULL OR term > {_MAIN_CURSOR})"""

TERM_DOCUMENT_JOIN = "WITH" + _POSTINGS + "," + _CURSORS + f"""
SELECT p.term, p.seq, e.id FROM content_postings p JOIN entries e USING (seq)
WHERE {_MAIN_CURSOR} IS NULL OR p.term > {_MAIN_CURSOR}"""

TERM_BATCHES = "WITH" + _POSTINGS + "," + _CURSORS + f""",
above AS (
  SELECT term, doc_freq FROM dict
  WHERE field = 'content' AND ({_MAIN_CURSOR} IS NULL OR term > {_MAIN_CURSOR})
)
SELECT term, doc_freq,
  floor(coalesce(sum(doc_freq) OVER (ORDER BY term ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        / (SELECT batch_size FROM sync_jobs WHERE job = 'mirror_main'))::BIGINT AS batch_id
FROM above"""

RESUME_DELIVERY = "WITH" + _ANALYZED + """
SELECT seq, id, list_min(list_filter(tokens, lambda t: t > 'm')) AS first_term,
       length(content)::INT AS n_chars
FROM an WHERE len(list_filter(tokens, lambda t: t > 'm')) > 0"""

SYNC_REJECTS = "WITH" + _ANALYZED + """
SELECT seq, id,
  CASE WHEN id IS NULL THEN 'null_id'
       WHEN octet_length(encode(id)) > 512 THEN 'id_too_long'
       WHEN len(tokens) = 0 THEN 'no_terms' END AS reason
FROM an WHERE id IS NULL OR octet_length(encode(id)) > 512 OR len(tokens) = 0"""

SYNC_AUDIT = "WITH" + _POSTINGS + """,
b AS (
  SELECT term, doc_freq,
    floor(coalesce(sum(doc_freq) OVER (ORDER BY term ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
          / (SELECT batch_size FROM sync_jobs WHERE job = 'mirror_main'))::BIGINT AS batch_id
  FROM dict WHERE field = 'content'
),
docs AS (
  SELECT an.seq, an.id, list_min(tokens) AS first_term FROM an WHERE len(tokens) > 0
),
per_doc AS (
  SELECT b.batch_id, count(*) AS n_docs,
    count(*) FILTER (WHERE d.id IS NULL OR octet_length(encode(d.id)) > 512) AS n_rejected,
    count(DISTINCT d.id) FILTER (WHERE d.id IS NOT NULL AND octet_length(encode(d.id)) <= 512) AS n_ids
  FROM docs d JOIN b ON d.first_term = b.term GROUP BY b.batch_id
)
SELECT b.batch_id, min(term) AS low_term, max(term) AS high_term, sum(doc_freq)::BIGINT AS n_postings,
       coalesce(any_value(p.n_docs), 0) AS n_docs, coalesce(any_value(p.n_rejected), 0) AS n_rejected,
       coalesce(any_value(p.n_ids), 0) AS n_ids
FROM b LEFT JOIN per_doc p USING (batch_id) GROUP BY b.batch_id"""

SYNC_PENDING = "WITH" + _ANALYZED + "," + _CURSORS + f"""
SELECT an.seq, an.id, list_max(tokens) AS max_term FROM an
WHERE {_MAIN_CURSOR} IS NOT NULL AND an.id IS NOT NULL AND octet_length(encode(an.id)) <= 512
  AND len(tokens) > 0 AND list_max(tokens) <= {_MAIN_CURSOR}
  AND NOT EXISTS (SELECT 1 FROM target_docs t WHERE t.id = an.id AND t.seq >= an.seq)"""

_SYNC_MERGE = """,
accepted AS (
  SELECT id, NULL::VARCHAR AS title, content, seq, 1 AS pri FROM sent
  WHERE id IS NOT NULL AND octet_length(encode(id)) <= 512
),
merged AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST, pri DESC) AS r
  FROM (SELECT * FROM accepted UNION ALL SELECT id, title, content, seq, 0 FROM target_docs)
)
SELECT id, title, content, seq FROM merged WHERE r = 1"""

INCREMENTAL_SYNC = "WITH" + _ANALYZED + "," + _CURSORS + f""",
sent AS (
  SELECT * FROM an WHERE len(tokens) > 0
    AND ({_MAIN_CURSOR} IS NULL OR list_max(tokens) > {_MAIN_CURSOR})
)""" + _SYNC_MERGE

FULL_RESYNC = "WITH" + _ANALYZED + """,
sent AS (SELECT * FROM an WHERE len(tokens) > 0)""" + _SYNC_MERGE

_RANKED = _POSTINGS + """,
n AS (SELECT count(*) AS n FROM entries),
req AS (
  SELECT DISTINCT field, text FROM searches
  WHERE field IN ('content', 'id') AND text IS NOT NULL
),
hits AS (
  SELECT r.field, r.text, p.seq, p.tf, p.doc_len, d.doc_freq
  FROM req r JOIN postings p ON p.field = r.field AND p.term = r.text
  JOIN dict d ON d.field = r.field AND d.term = r.text
),
normed AS (
  SELECT *, floor((1 / sqrt(doc_len)) / pow(2, floor(log2(1 / sqrt(doc_len))) - 2))
            * pow(2, floor(log2(1 / sqrt(doc_len))) - 2) AS norm
  FROM hits
),
scored AS (
  SELECT *, tf * norm * norm AS strength,
         sqrt(tf * norm * norm) * (1 + ln((SELECT n FROM n) / (doc_freq + 1))) AS score
  FROM normed
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY field, text ORDER BY strength DESC, seq))::INT AS rank
  FROM scored
)"""

TERM_RANK = "WITH" + _RANKED + """
SELECT field, text, seq, score, rank FROM ranked"""

TERM_SEARCH = "WITH" + _RANKED + """
SELECT r.field, r.text, r.rank, r.seq, e.id, e.content FROM ranked r JOIN entries e USING (seq)"""

SEARCH_TOP_K = "WITH" + _RANKED + """,
q AS (SELECT DISTINCT ON (query_id) query_id, field, text, top_k FROM searches)
SELECT q.query_id, r.rank, r.seq, e.id, r.score
FROM q JOIN ranked r ON r.field = q.field AND r.text = q.text
JOIN entries e ON e.seq = r.seq
WHERE q.top_k IS NULL OR r.rank <= q.top_k"""

TERM_HIT_COUNTS = "WITH" + _POSTINGS + """
SELECT s.field, s.text, coalesce(d.doc_freq, 0) AS n_hits
FROM (SELECT DISTINCT field, text FROM searches) s
LEFT JOIN dict d ON d.field = s.field AND d.term = s.text"""

ZERO_HIT_SEARCHES = "WITH" + _POSTINGS + f""",
q AS (SELECT DISTINCT ON (query_id) query_id, field, text FROM searches)
SELECT q.query_id,
  CASE WHEN q.field IS NULL OR q.text IS NULL THEN 'null_request'
       WHEN q.field NOT IN ('content', 'id') THEN 'unknown_field'
       WHEN q.field = 'content' AND NOT (
            regexp_matches(q.text, '^[\\p{{L}}\\p{{Nd}}]+$') AND lower(q.text) = q.text
            AND length(q.text) <= {MAX_TOKEN_CHARS} AND NOT list_contains({_STOP}, q.text))
         THEN 'not_a_term'
       ELSE 'no_match' END AS reason
FROM q LEFT JOIN dict d ON d.field = q.field AND d.term = q.text
WHERE d.doc_freq IS NULL"""

CORPUS_CLEAR = """
SELECT count(*) AS n_before, 0::BIGINT AS n_after FROM entries"""

TARGET_CLEAR = """
SELECT 'store_main' AS target, (SELECT count(*) FROM target_docs) AS n_before, 0::BIGINT AS n_after,
       (SELECT count(*) FROM sync_jobs WHERE target = 'store_main') AS jobs_reset"""

BULK_EXPORT = """
SELECT id, 'store_main' AS index_name, id AS body_id, content AS body_content FROM target_docs"""

_JOB_TERMS = _ANALYZED + "," + _CURSORS + """,
doc_terms AS (SELECT seq, id, list_distinct(tokens) AS terms FROM an),
dict_c AS (SELECT t AS term, count(*) AS doc_freq FROM (SELECT unnest(terms) AS t FROM doc_terms) GROUP BY t),
job_terms AS (
  SELECT j.job, j.batch_size, j.max_batches, c.cursor, d.term, d.doc_freq
  FROM sync_jobs j JOIN cursors c USING (job) JOIN dict_c d ON c.cursor IS NULL OR d.term > c.cursor
),
job_batches AS (
  SELECT *, floor(coalesce(sum(doc_freq) OVER (PARTITION BY job ORDER BY term
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / batch_size)::BIGINT AS batch_id
  FROM job_terms
)"""

SYNC_ALL_JOBS = "WITH" + _JOB_TERMS + """,
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY job ORDER BY batch_id) AS nb FROM job_batches),
taken AS (SELECT job, term FROM ranked WHERE max_batches IS NULL OR nb <= max_batches),
firsts AS (
  SELECT c.job, d.seq, d.id, list_min(list_filter(d.terms, lambda t: c.cursor IS NULL OR t > c.cursor)) AS first_term
  FROM doc_terms d CROSS JOIN (SELECT j.job, c.cursor FROM sync_jobs j JOIN cursors c USING (job)) c
)
SELECT f.job, f.seq, f.id, (f.id IS NOT NULL AND octet_length(encode(f.id)) <= 512) AS accepted
FROM firsts f JOIN taken t ON t.job = f.job AND t.term = f.first_term"""

SYNC_BACKLOG = "WITH" + _JOB_TERMS + """,
per AS (SELECT job, count(*) AS n_terms, sum(doc_freq)::BIGINT AS n_postings,
               count(DISTINCT batch_id) AS n_batches FROM job_batches GROUP BY job),
docs AS (
  SELECT c.job, count(*) AS n_docs
  FROM doc_terms d JOIN (SELECT j.job, c.cursor FROM sync_jobs j JOIN cursors c USING (job)) c
    ON len(d.terms) > 0 AND (c.cursor IS NULL OR list_max(d.terms) > c.cursor)
  GROUP BY c.job
)
SELECT j.job, c.cursor, coalesce(p.n_terms, 0) AS n_terms, coalesce(p.n_postings, 0) AS n_postings,
       coalesce(d.n_docs, 0) AS n_docs, coalesce(p.n_batches, 0) AS n_batches
FROM sync_jobs j JOIN cursors c USING (job) LEFT JOIN per p USING (job) LEFT JOIN docs d USING (job)"""

CURSOR_HISTORY = """
WITH log AS (SELECT DISTINCT ON (log_id) * FROM sync_runs),
runs AS (
  SELECT job, run_id, max(logged_at) AS ended_at,
         CASE WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'ok' END AS status
  FROM log GROUP BY job, run_id HAVING bool_or(status <> 'reset')
),
ff AS (SELECT job, run_id, min(batch_id) AS ff FROM log WHERE status = 'failed' GROUP BY ALL)
SELECT r.job, r.run_id, r.ended_at, r.status,
  (SELECT max(l.high_term) FROM log l LEFT JOIN ff USING (job, run_id)
   WHERE l.job = r.job AND l.logged_at <= r.ended_at AND l.status = 'ok'
     AND (ff.ff IS NULL OR l.batch_id IS NULL OR l.batch_id <= ff.ff)
     AND l.logged_at > coalesce((SELECT max(x.logged_at) FROM log x WHERE x.job = r.job
                                 AND x.status = 'reset' AND x.logged_at <= r.ended_at),
                                TIMESTAMP '0001-01-01')) AS cursor_after
FROM runs r"""

# The buffer-restart rule walked term by term (a recursive query).
REFERENCE_BATCHES = "WITH RECURSIVE" + _POSTINGS + """,
t AS (
  SELECT row_number() OVER (ORDER BY term) AS rn, term, doc_freq
  FROM dict WHERE field = 'content'
),
b AS (SELECT batch_size FROM sync_jobs WHERE job = 'mirror_main'),
walk AS (
  SELECT rn, term, 0::BIGINT AS batch_id, doc_freq::BIGINT AS buffer FROM t WHERE rn = 1
  UNION ALL
  SELECT t.rn, t.term,
         CASE WHEN w.buffer >= (SELECT batch_size FROM b) THEN w.batch_id + 1 ELSE w.batch_id END,
         CASE WHEN w.buffer >= (SELECT batch_size FROM b) THEN t.doc_freq
              ELSE w.buffer + t.doc_freq END
  FROM walk w JOIN t ON t.rn = w.rn + 1
)
SELECT term, batch_id, buffer FROM walk"""

# Streaming the corpus into the target accepts the same documents as a full
# resync: every document with a content term and a valid id.
STREAMING_SYNC = FULL_RESYNC

STREAMING_SEARCH = "WITH" + _RANKED + """,
q AS (SELECT DISTINCT ON (query_id) query_id, field, text FROM searches),
best AS (SELECT field, text, seq, doc_freq FROM ranked WHERE rank = 1)
SELECT q.query_id, coalesce(b.doc_freq, 0) AS n_hits, b.seq AS best_seq, e.id AS best_id
FROM q LEFT JOIN best b ON b.field = q.field AND b.text = q.text
LEFT JOIN entries e ON e.seq = b.seq"""

REJECT_SUMMARY = """
SELECT job, reason, count(*) AS n_rejected, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT seq) AS n_docs, max(rejected_at) AS last_rejected_at
FROM (SELECT DISTINCT ON (reject_id) * FROM rejects)
GROUP BY job, reason
"""

# The distinct changes of a history, and the latest delete of each id.
_CHANGES = """
history AS (SELECT DISTINCT ON (seq) * FROM changes),
gone AS (SELECT id, max(seq) AS deleted FROM history WHERE action = 'delete' GROUP BY id),
living AS (
  SELECT h.* FROM history h LEFT JOIN gone USING (id)
  WHERE action = 'append' AND (deleted IS NULL OR seq > deleted)
)"""

INDEX_COMPACTION = "WITH" + _CHANGES + "," + _POSTINGS.replace("FROM entries", "FROM living") + """
SELECT field, term, seq, tf, doc_len, positions FROM postings"""

STREAMING_CHANGES = "WITH" + _CHANGES + "," + _ANALYZED.replace("FROM entries", "FROM living") + """
SELECT id, NULL::VARCHAR AS title, arg_max(struct_pack(c := content), seq).c AS content, max(seq) AS seq
FROM an WHERE id IS NOT NULL AND octet_length(encode(id)) <= 512 AND len(tokens) > 0 GROUP BY id"""

DOCUMENT_LIFETIMES = "WITH" + _CHANGES + """
SELECT a.seq, a.id, a.changed_at AS added_at, min(d.seq) AS removed_by,
       arg_min(d.changed_at, d.seq) AS removed_at
FROM (SELECT * FROM history WHERE action = 'append') a
LEFT JOIN (SELECT * FROM history WHERE action = 'delete') d ON a.id = d.id AND d.seq > a.seq
GROUP BY ALL"""

LATE_DOCUMENT_SYNC = "WITH" + _CURSORS + "," + _ANALYZED.replace("FROM entries", """FROM (
    SELECT 'entries' AS source, seq, id, content FROM entries UNION ALL
    SELECT DISTINCT 'submissions', submission_id, 'new', content FROM submissions)""").replace(
    "SELECT seq, id", "SELECT source, seq, id", 1) + f"""
SELECT source, seq AS source_id, list_min(tokens) AS first_term,
       id IS NOT NULL AND octet_length(encode(id)) <= 512 AS accepted
FROM an WHERE len(tokens) > 0 AND (
  source = 'submissions' OR {_MAIN_CURSOR} IS NULL OR list_min(tokens) > {_MAIN_CURSOR})"""

DELTA_EXPORT = f"""
WITH diff AS ({SOURCE_TARGET_DIFF}), latest AS ({LATEST_VERSIONS})
SELECT d.id, CASE WHEN status = 'orphan' THEN 'delete' ELSE 'index' END AS action,
       'store_main' AS index_name, l.id AS body_id, l.content AS body_content
FROM diff d LEFT JOIN latest l ON d.id = l.id WHERE status <> 'current'"""

SEARCH_PARITY = f"""
WITH latest AS ({LATEST_VERSIONS}),
docs AS (
  SELECT 'source' AS side, seq, id, content FROM latest UNION ALL
  SELECT 'target', seq, id, content FROM target_docs
),""" + _ANALYZED.replace("FROM entries", "FROM docs").replace("SELECT seq", "SELECT side, seq", 1) + """,
found AS (
  SELECT DISTINCT side, 'content' AS field, unnest(tokens) AS text, id FROM an UNION ALL
  SELECT side, 'id', id, id FROM docs WHERE NOT regexp_matches(id, '^\\s*$')
)
SELECT field, text, count(*) FILTER (WHERE side = 'source') AS n_source,
       count(*) FILTER (WHERE side = 'target') AS n_target, count(*) - count(DISTINCT id) AS n_both
FROM found JOIN (SELECT DISTINCT field, text FROM searches) USING (field, text) GROUP BY field, text"""


REJECT_RETRY = f"""
WITH present AS ({SYNC_REJECTS})
SELECT r.job, r.seq, count(*) AS n_rejected, any_value(CASE WHEN e.seq IS NULL THEN 'gone'
       WHEN p.seq IS NULL THEN 'sent' ELSE 'rejected' END) AS outcome, any_value(p.reason) AS reason
FROM (SELECT DISTINCT ON (reject_id) * FROM rejects) r
LEFT JOIN entries e USING (seq) LEFT JOIN present p USING (seq)
GROUP BY r.job, r.seq"""

NIGHTLY_CYCLE = """
WITH grown AS (
  SELECT seq, id, content FROM entries UNION ALL
  SELECT (SELECT coalesce(max(seq), 0) FROM entries) + row_number() OVER (ORDER BY submission_id),
         'new ' || submission_id, content FROM (SELECT DISTINCT ON (submission_id) * FROM submissions)
),
remaining AS (
  SELECT * FROM grown WHERE id IS NULL OR id NOT IN (SELECT id FROM removals WHERE id IS NOT NULL)
),""" + _ANALYZED.replace("FROM entries", "FROM remaining") + """,
sent AS (SELECT * FROM an WHERE len(tokens) > 0)""" + _SYNC_MERGE.replace(
    "SELECT id, title, content, seq FROM merged WHERE r = 1", """,
synced AS (SELECT id, title, content, seq FROM merged WHERE r = 1),
purged AS (SELECT * FROM synced WHERE id IN (SELECT id FROM remaining)),
compared AS (""" + SOURCE_TARGET_DIFF.replace("FROM entries", "FROM remaining").replace("target_docs", "purged") + """),
n AS (
  SELECT (SELECT count(*) FROM grown) AS grown, (SELECT count(*) FROM remaining) AS remaining,
         (SELECT count(*) FROM target_docs) AS old, (SELECT count(*) FROM synced) AS synced,
         (SELECT count(*) FROM purged) AS purged
)
SELECT 1 AS step_no, 'add' AS step, grown AS n_corpus, old AS n_target,
       (SELECT count(DISTINCT submission_id) FROM submissions) AS n_changed FROM n
UNION ALL SELECT 2, 'remove', remaining, old, grown - remaining FROM n
UNION ALL SELECT 3, 'sync', remaining, synced, (SELECT count(*) FROM accepted) FROM n
UNION ALL SELECT 4, 'purge', remaining, purged, synced - purged FROM n
UNION ALL SELECT 5, 'check', remaining, purged, (SELECT count(*) FROM compared WHERE status <> 'current') FROM n""")

BY_JOB = {
    "reject_retry": REJECT_RETRY,
    "nightly_cycle": NIGHTLY_CYCLE,
    "delta_export": DELTA_EXPORT,
    "search_parity": SEARCH_PARITY,
    "index_compaction": INDEX_COMPACTION,
    "streaming_changes": STREAMING_CHANGES,
    "document_lifetimes": DOCUMENT_LIFETIMES,
    "late_document_sync": LATE_DOCUMENT_SYNC,
    "corpus_scan": CORPUS_SCAN,
    "corpus_analyze": CORPUS_ANALYZE,
    "corpus_stats": CORPUS_STATS,
    "postings_build": POSTINGS_BUILD,
    "term_dictionary": TERM_DICTIONARY,
    "field_recover": FIELD_RECOVER,
    "top_terms": TOP_TERMS,
    "oversize_terms": OVERSIZE_TERMS,
    "duplicate_ids": DUPLICATE_IDS,
    "latest_versions": LATEST_VERSIONS,
    "id_case_collisions": ID_CASE_COLLISIONS,
    "daily_intake": DAILY_INTAKE,
    "target_scan": TARGET_SCAN,
    "target_conform": TARGET_CONFORM,
    "keyed_upsert": KEYED_UPSERT,
    "source_target_diff": SOURCE_TARGET_DIFF,
    "removal_audit": REMOVAL_AUDIT,
    "document_remove": DOCUMENT_REMOVE,
    "sync_watermark": SYNC_WATERMARK,
    "sync_run_summary": SYNC_RUN_SUMMARY,
    "cursor_reset": CURSOR_RESET,
    "resume_filter": RESUME_FILTER,
    "term_document_join": TERM_DOCUMENT_JOIN,
    "term_batches": TERM_BATCHES,
    "resume_delivery": RESUME_DELIVERY,
    "sync_rejects": SYNC_REJECTS,
    "reject_summary": REJECT_SUMMARY,
    "sync_audit": SYNC_AUDIT,
    "sync_pending": SYNC_PENDING,
    "incremental_sync": INCREMENTAL_SYNC,
    "full_resync": FULL_RESYNC,
    "term_rank": TERM_RANK,
    "term_search": TERM_SEARCH,
    "search_top_k": SEARCH_TOP_K,
    "term_hit_counts": TERM_HIT_COUNTS,
    "zero_hit_searches": ZERO_HIT_SEARCHES,
    "corpus_clear": CORPUS_CLEAR,
    "target_clear": TARGET_CLEAR,
    "bulk_export": BULK_EXPORT,
    "sync_all_jobs": SYNC_ALL_JOBS,
    "reference_batches": REFERENCE_BATCHES,
    "sync_backlog": SYNC_BACKLOG,
    "cursor_history": CURSOR_HISTORY,
    "streaming_sync": STREAMING_SYNC,
    "streaming_index": POSTINGS_BUILD,
    "streaming_watermark": SYNC_WATERMARK,
    "streaming_remove": DOCUMENT_REMOVE,
    "streaming_search": STREAMING_SEARCH,
}
