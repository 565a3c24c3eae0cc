"""The term-driven sync: batches, cursors, rejects, failures and resumes."""

from __future__ import annotations

import json
import os

import pytest
from conftest import entries_df
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from test_analysis import F2

from docsync import schemas
from docsync.operators import batching as B
from docsync.operators import corpus as C
from docsync.plans import maintenance as MT
from docsync.plans import sync as SY
from docsync.sources import bulk

# One-token content, like generated rows.
F1 = [
    (1, "n1", "100000"), (2, "n2", "100000"), (3, "n3", "250000"), (4, "n4", "250000"),
    (5, "n5", "250000"), (6, "n6", "500000"), (7, "n7", "999983"), (8, "n8", "999984"),
    (9, "n9", "999999"),
]

# Keys and rejects: a repeated id, an id with capitals, a null id, an id
# over 512 bytes, null content and text that needs JSON escaping.
F3 = [
    (1, "a", "zulu"), (2, "a", "alpha"), (3, "Mixed-Case", "beta"), (4, None, "gamma"),
    (5, "x" * 513, "delta"), (6, "b", None), (7, "c", 'say "hi" \\ é'),
]


def _shifted(rows, by):
    """The same documents with seq moved by ``by``, so fixtures can be combined."""
    return [(seq + by, i, c) for seq, i, c in rows]


def _env(spark, work):
    return SY.SyncEnv(spark, work)


def _target(env, name="t"):
    return {r.id: (r.title, r.content, r.seq) for r in env.target(name).read().collect()}


def test_batches_are_whole_terms_by_running_count(spark):
    terms = spark.createDataFrame(
        [("100000", 2), ("250000", 3), ("500000", 1), ("999983", 1), ("999984", 1), ("999999", 1)],
        "term string, doc_freq long",
    )
    got = {r.batch_id: (r.high_term, r.n_postings)
           for r in B.batch_ranges(B.assign_batches(terms, 4)).collect()}
    assert got == {0: ("250000", 5), 1: ("999984", 3), 2: ("999999", 1)}
    ref = sorted((r.term, r.batch_id, r.buffer) for r in B.reference_batches(terms, 4).collect())
    assert ref == [("100000", 0, 2), ("250000", 0, 5), ("500000", 1, 1), ("999983", 1, 2),
                   ("999984", 1, 3), ("999999", 1, 4)]


def test_first_batches_counts_distinct_ids(spark):
    terms = spark.createDataFrame([("a", 1), ("b", 9), ("c", 1), ("d", 1)],
                                  "term string, doc_freq long")
    got = sorted((r.term, r.batch_id) for r in B.first_batches(terms, 4, 2).collect())
    # b fills batches 0..2 on its own, so batch id 1 is skipped: the first two
    # distinct ids are 0 and 2.
    assert got == [("a", 0), ("b", 0), ("c", 2), ("d", 2)]
    assert sorted(r.term for r in B.first_batches(terms, 4, 1).collect()) == ["a", "b"]


def test_full_sync_then_nothing_to_send(spark, work):
    env = _env(spark, work)
    entries = entries_df(spark, F1)
    s = SY.JobSettings("j", "t", 4)
    r = SY.run(env, entries, s)
    assert r.cursor_after == "999999"
    target = _target(env)
    assert len(target) == 9 and all(v[0] is None for v in target.values())
    again = SY.run(env, entries, s)
    assert again.n_terms == 0 and _target(env) == target


def test_resume_after_cursor_sends_only_later_terms(spark, work):
    env = _env(spark, work)
    log = spark.createDataFrame(
        [(1, "j", 1, 0, "", "999983", 7, 0, "ok", None)], schemas.SYNC_LOG)
    env.log.append(log, "seed")
    SY.run(env, entries_df(spark, F1), SY.JobSettings("j", "t", 4))
    assert sorted(_target(env)) == ["n8", "n9"]


def test_failed_run_never_advances_the_cursor(spark, work):
    env = _env(spark, work)
    entries = entries_df(spark, F1)
    s = SY.JobSettings("j", "t", 4, max_batches=1)
    assert SY.run(env, entries, s).cursor_after == "250000"

    def crash():
        raise RuntimeError("stopped between the target and the log")

    with pytest.raises(RuntimeError):
        SY.run(env, entries, s, after_publish=crash)
    assert env.log.cursor("j") == "250000"
    SY.run_until_done(env, entries, s)
    assert env.log.cursor("j") == "999999"
    assert sorted(_target(env)) == [f"n{i}" for i in range(1, 10)]


def test_interrupted_and_resumed_equals_uninterrupted(spark, work):
    entries = entries_df(spark, F2 + _shifted(F1, 100))
    one = _env(spark, work + "-one")
    SY.run(one, entries, SY.JobSettings("j", "t", 3))
    two = _env(spark, work + "-two")
    SY.run_until_done(two, entries, SY.JobSettings("j", "t", 1, max_batches=1))
    assert _target(one) == _target(two)


def test_batch_size_does_not_change_the_target(spark, work):
    entries = entries_df(spark, F2 + _shifted(F3, 100))
    results = []
    for i, size in enumerate([1, 2, 100]):
        env = _env(spark, f"{work}-{i}")
        SY.run(env, entries, SY.JobSettings("j", "t", size))
        results.append(_target(env))
    assert results[0] == results[1] == results[2]


def test_free_text_sync_and_cursor(spark, work):
    env = _env(spark, work)
    r = SY.run(env, entries_df(spark, F2), SY.JobSettings("j", "t", 10))
    assert r.cursor_after == "zebra"
    assert sorted(_target(env)) == ["t1", "t2", "t3", "t5", "t6"]
    rejects = [(x.seq, x.reason) for x in env.rejects("j").read().collect()]
    assert rejects == [(4, "no_terms")]


def test_cursor_is_the_highest_term_not_the_content(spark, work):
    env = _env(spark, work)
    entries = entries_df(spark, F2)
    s = SY.JobSettings("j", "t", 1, max_batches=1)
    assert SY.run(env, entries, s).cursor_after == "apple"
    SY.run_until_done(env, entries, s)
    assert sorted(_target(env)) == ["t1", "t2", "t3", "t5", "t6"]


def test_keys_and_rejects(spark, work):
    env = _env(spark, work)
    entries = entries_df(spark, F3)
    SY.run(env, entries, SY.JobSettings("j", "t", 100))
    target = _target(env)
    assert sorted(target) == ["Mixed-Case", "a", "c"]
    assert target["a"] == (None, "alpha", 2)
    reasons = sorted((x.seq, x.reason) for x in env.rejects("j").read().collect())
    assert reasons == [(4, "null_id"), (5, "id_too_long"), (6, "no_terms")]


def test_lower_seq_loses_even_when_sent_later(spark, work):
    env = _env(spark, work)
    s = SY.JobSettings("j", "t", 100)
    SY.run(env, entries_df(spark, [(2, "a", "alpha")]), s)
    SY.run(env, entries_df(spark, [(1, "a", "zulu")]), s, full=True)
    assert _target(env)["a"] == (None, "alpha", 2)


def test_late_append_needs_a_full_resync(spark, work):
    env = _env(spark, work)
    s = SY.JobSettings("j", "t", 4)
    SY.run(env, entries_df(spark, F1), s)
    grown = entries_df(spark, F1 + [(10, "n10", "123456")])
    assert SY.run(env, grown, s).n_terms == 0
    assert "n10" not in _target(env)
    SY.run(env, grown, s, full=True)
    assert "n10" in _target(env)


def test_clearing_the_target_resets_its_cursor(spark, work):
    env = _env(spark, work)
    s = SY.JobSettings("j", "t", 4)
    entries = entries_df(spark, F1)
    SY.run(env, entries, s)
    n_before, n_reset = SY.clear_target(env, "t", {"j": s})
    assert (n_before, n_reset) == (9, 1)
    assert env.log.cursor("j") is None and _target(env) == {}
    SY.run(env, entries, s)
    assert len(_target(env)) == 9


def test_jobs_keep_separate_targets_and_cursors(spark, work):
    env = _env(spark, work)
    entries = entries_df(spark, F1)
    SY.run(env, entries, SY.JobSettings("a", "ta", 4, max_batches=1))
    SY.run(env, entries, SY.JobSettings("b", "tb", 4))
    assert env.log.cursor("a") == "250000" and env.log.cursor("b") == "999999"
    assert len(_target(env, "ta")) == 5 and len(_target(env, "tb")) == 9


def test_upsert_is_idempotent_in_any_grouping(spark):
    from docsync.operators import merge as M

    target = spark.createDataFrame([("a", "T", "old", None), ("z", None, "keep", 5)],
                                   schemas.TARGET)
    rows = entries_df(spark, F3).where(C.valid_id()).select("id", "content", "seq")
    once = M.upsert(target, rows)
    twice = M.upsert(M.upsert(target, rows.where("seq < 3")), rows.where("seq >= 2"))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(M.upsert(once, rows).collect()) == sorted(once.collect())


def test_delete_by_exact_id_keeps_target(spark, work):
    coll = MT.Collection.open(spark, work)
    entries = entries_df(spark, F3 + [(8, "Mixed-Case ", "x")])
    coll.corpus.replace(entries)
    from docsync.operators import index as I

    coll.index.replace(I.build_postings(entries))
    ids = spark.createDataFrame([("Mixed-Case",), ("mixed-case",), (None,), ("a",), ("a",)], "id string")
    MT.delete_documents(coll, ids)
    left = sorted(r.seq for r in coll.corpus.read().collect())
    assert left == [4, 5, 6, 7, 8]
    # seq 6 has no content terms but keeps its id posting.
    assert sorted({r.seq for r in coll.index.read().collect()}) == [4, 5, 6, 7, 8]


def test_bulk_export_round_trip(spark, work):
    # Made-up text with quotes, a backslash, a tab, a no-break space and a newline.
    odd_text = 'say "hi" \\ \u00e9\tx\u00a0y\nz'
    rows = [(i, None, c, s) for s, i, c in F1] + [("c", None, odd_text, 10), ("d", "T", None, 11)]
    target = spark.createDataFrame(rows, schemas.TARGET)
    path = f"{work}/bulk"
    bulk.write_bulk(target, path, "store_main", size=4)
    local = path.removeprefix("file:")
    files = [f for f in os.listdir(local) if f.startswith("part-")]
    total = 0
    for f in files:
        lines = open(os.path.join(local, f), encoding="utf-8").read().splitlines()
        assert len(lines) % 2 == 0 and len(lines) <= 8
        for action, body in zip(lines[::2], lines[1::2]):
            a, b = json.loads(action), json.loads(body)
            assert a["index"]["_id"] == b["id"] and set(b) == {"id", "content"}
        total += len(lines)
    assert total == 22
    back = {r.id: r.body_content for r in bulk.read_bulk(spark, path).collect()}
    assert back["c"] == odd_text and back["d"] is None


def test_generated_corpus(spark):
    gen = C.generate(spark, 4, 10_000, 42)
    first = [r.content for r in gen.orderBy("seq").limit(3).collect()]
    assert first == ["248935", "177868", "884695"]
    stats = gen.agg(F.count_distinct("content"), F.min("content"), F.max("content")).collect()[0]
    assert tuple(stats) == (39_106, "100086", "999949")
    assert gen.where(F.col("content") > "550000").count() == 19_918


def test_small_batches_write_their_own_rows_alone(spark, work):
    from docsync.operators import merge as M
    from docsync.sources.snapshots import LiveTable

    rows = [(f"id{i}", None, f"c{i}", i) for i in range(200)]
    start = spark.createDataFrame(rows, schemas.TARGET)
    table = LiveTable(spark, f"{work}/live", schemas.TARGET, combine=M.upsert, fold_after=3)
    table.replace(start)
    batches = [[("id3", None, "new", 500), ("id7", None, "new", 1), ("zz", None, "z", 9)],
               [("id3", None, "older", 400)], [("id9", None, "new", 900)]]
    want = start
    for number, batch in enumerate(batches):
        version = table.store.latest_version()
        batch = spark.createDataFrame(batch, schemas.TARGET)
        table.append(batch, f"b{number}")
        want = M.upsert(want, batch)
        assert sorted(table.read().collect()) == sorted(want.collect())
        # Only the third batch folds everything into a new snapshot.
        assert table.store.latest_version() == version + (number == 2)
    assert spark.read.parquet(f"{table.root}/appends/version-00000001/batch=b0").count() == 3
    table.clear()
    assert table.read().count() == 0


def test_index_driven_run_equals_corpus_driven(spark, work):
    from docsync.operators import index as I

    entries = entries_df(spark, F2 + _shifted(F3, 100) + _shifted(F1, 200))
    path = f"{work}/index"
    I.write_postings(entries, path)
    postings = I.read_postings(spark, path)
    s = SY.JobSettings("j", "t", 3)
    a, b = _env(spark, work + "-a"), _env(spark, work + "-b")
    for env in (a, b):
        env.log.append(spark.createDataFrame(
            [(1, "j", 1, 0, "", "fox", 7, 0, "ok", None)], schemas.SYNC_LOG), "seed")
    SY.run(a, entries, s)
    SY.run(b, entries, s, doc_terms=SY.IndexTerms(postings, entries))
    assert _target(a) == _target(b) and len(_target(a)) > 0
    scan = SY.IndexTerms(postings, entries).terms_above("fox")
    assert "GreaterThan(term,fox)" in scan._jdf.queryExecution().executedPlan().toString()
    full_a, full_b = _env(spark, work + "-c"), _env(spark, work + "-d")
    SY.run(full_a, entries, s, full=True)
    SY.run(full_b, entries, s, full=True, doc_terms=SY.IndexTerms(postings, entries))
    assert _target(full_a) == _target(full_b)
    ra = sorted((r.seq, r.reason) for r in full_a.rejects("j").read().collect())
    rb = sorted((r.seq, r.reason) for r in full_b.rejects("j").read().collect())
    assert ra == rb


def test_analyzed_corpus_is_sent_without_a_shuffle(spark, work):
    from docsync.operators import index as I

    entries = entries_df(spark, F2 + _shifted(F3, 100) + _shifted(F1, 200))
    documents = SY.analyzed_corpus(entries, f"{work}/documents")
    I.write_postings(documents, f"{work}/index")
    terms = SY.IndexTerms(I.read_postings(spark, f"{work}/index"), documents)
    for rows in (terms.first_terms("fox", "zebra"), terms.termless(), terms.accepted("fox", "fox", "zebra")):
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    s = SY.JobSettings("j", "t", 3)
    a, b = _env(spark, work + "-a"), _env(spark, work + "-b")
    SY.run(a, entries, s, doc_terms=SY.document_terms(entries))
    SY.run(b, documents, s, doc_terms=terms)
    assert _target(a) == _target(b) and len(_target(a)) > 0
    rejected = [sorted((r.seq, r.reason) for r in e.rejects("j").read().collect()) for e in (a, b)]
    assert rejected[0] == rejected[1]


def test_append_then_index_equals_reindex(spark, work):
    from docsync.operators import index as I

    coll = MT.Collection.open(spark, work)
    entries = entries_df(spark, F2)
    coll.corpus.replace(entries)
    coll.index.replace(I.build_postings(entries))
    subs = spark.createDataFrame(
        [(1, "Red zebra", None), (1, "Red zebra", None), (2, None, None), (3, "", None),
         (4, "fox fox fox", None)], schemas.SUBMISSIONS)
    staged = MT.add_documents(coll, subs, f"{work}/staged/add-1")
    assert staged.count() == 4
    ids = sorted(r.id for r in staged.collect())
    retried = MT.add_documents(coll, subs, f"{work}/staged/add-1")
    assert sorted(r.id for r in retried.collect()) == ids
    assert coll.corpus.read().count() == 6 + 4
    rebuilt = I.build_postings(coll.corpus.read())
    assert sorted(coll.index.read().collect()) == sorted(rebuilt.collect())


def test_accepted_plus_rejected_equals_sent(spark, work):
    env = _env(spark, work)
    entries = entries_df(spark, F2 + _shifted(F3, 100))
    r = SY.run(env, entries, SY.JobSettings("j", "t", 2))
    sent = env.sent("j").read()
    n_sent = sent.count()
    n_ok = sent.where("accepted").count()
    n_bad = env.rejects("j").read().where(F.col("batch_id").isNotNull()).count()
    assert n_ok + n_bad == n_sent
    assert sent.select("seq").distinct().count() == n_sent
    per_term = sent.groupBy("first_term").agg(F.count_distinct("batch_id").alias("n"))
    assert per_term.where("n > 1").count() == 0
    assert r.n_batches >= 1


def test_progress_is_kept_when_a_later_batch_fails(spark, work, monkeypatch):
    entries = entries_df(spark, F2 + _shifted(F3, 100) + _shifted(F1, 200))
    whole = _env(spark, work + "-whole")
    SY.run(whole, entries, SY.JobSettings("j", "t", 2))
    batches = sorted((r.batch_id, r.high_term) for r in whole.log.read().where("status = 'ok'").collect())
    monkeypatch.setattr(SY, "COMMIT_POSTINGS", 10)  # several commits in a run
    for fault in (0, 1, 4, len(batches) - 1):
        env = _env(spark, f"{work}-{fault}")
        faulty, cursor = batches[fault][0], batches[fault - 1][1] if fault else None

        def refuse(part, faulty=faulty):
            if part.where(F.col("batch_id") == faulty).count():
                raise OSError("refused")

        with pytest.raises(OSError, match="refused"):
            SY.run(env, entries, SY.JobSettings("j", "t", 2), before_write=refuse)
        log = {(r.batch_id, r.high_term, r.status) for r in env.log.read().collect()}
        assert log == {(*b, "ok") for b in batches[:fault]} | {(faulty, None, "failed")}
        assert env.log.cursor("j") == cursor
        resumed = SY.run(env, entries, SY.JobSettings("j", "t", 2))
        assert resumed.cursor_before == cursor
        assert _target(env) == _target(whole)
        assert len({r.seq for r in env.rejects("j").read().collect()}) == whole.rejects("j").read().count()


_docs = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "B", None]),
              st.lists(st.sampled_from(["x", "y", "zz", "the", "10", "9"]), max_size=4)),
    min_size=1, max_size=8,
)


@settings(max_examples=4, deadline=None)
@given(docs=_docs, size=st.integers(1, 4))
def test_sync_is_idempotent_and_size_independent(spark, docs, size):
    from docsync.session import new_work_dir

    rows = [(i + 1, k, " ".join(words)) for i, (k, words) in enumerate(docs)]
    entries = entries_df(spark, rows)
    base = new_work_dir(spark, "prop")
    one = _env(spark, base + "-1")
    SY.run(one, entries, SY.JobSettings("j", "t", size))
    first = _target(one)
    again = SY.run(one, entries, SY.JobSettings("j", "t", size))
    assert again.n_terms == 0 and _target(one) == first
    other = _env(spark, base + "-2")
    SY.run(other, entries, SY.JobSettings("j", "t", 100))
    assert _target(other) == first


def _fail():
    raise OSError("no space left")


def test_stores_survive_a_failed_write(spark, work):
    from pyspark.sql import functions as F

    from docsync.operators import merge as M
    from docsync.sources.snapshots import LiveTable

    rows = spark.createDataFrame([(f"id{i}", None, f"c{i}", i) for i in range(200)], schemas.TARGET)
    broken = rows.withColumn("seq", F.when(F.col("seq") < 199, F.col("seq")).otherwise(
        F.raise_error(F.lit("stopped midway")).cast("long")))
    one = spark.createDataFrame([("id3", None, "new", 500)], schemas.TARGET)
    table = LiveTable(spark, f"{work}/live", schemas.TARGET, combine=M.upsert)
    table.replace(rows)
    for write in (table.replace, lambda df: table.append(df, "broken")):
        with pytest.raises(Exception, match="stopped midway"):
            write(broken)
    table.append(one, "one")
    assert table.read().count() == 200
    assert table.read().where("id = 'id3'").first().content == "new"


def test_cleared_and_deleted_collections(spark, work):
    from docsync.operators import index as I
    from docsync.plans import maintenance as MT

    coll = MT.Collection.open(spark, work)
    entries = entries_df(spark, F3)
    coll.corpus.replace(entries)
    coll.index.replace(I.build_postings(entries))
    first, second = (r.id for r in entries.where("id is not null").orderBy("seq").take(2))
    MT.mark_deleted(coll, spark.createDataFrame([(first,)], "id string"), "one")
    MT.delete_documents(coll, spark.createDataFrame([(second,)], "id string"))
    left = {r.id for r in coll.live_corpus().collect()}
    assert left and not left & {first, second}
    MT.clear(coll)
    assert coll.index.read().count() == 0 and coll.index.read().columns == schemas.POSTINGS.names
    assert coll.corpus.read().count() == 0


def test_added_documents_join_the_whole_index(spark, data_root):
    from docsync import jobs

    first = {r.submission_id: (r.seq, r.id) for r in jobs.document_add(spark, f"{data_root}/sf0.001").collect()}
    again = {r.submission_id: (r.seq, r.id) for r in jobs.document_add(spark, f"{data_root}/sf0.001").collect()}
    assert first == again


def test_failed_write_is_logged_and_resumed(spark, work, monkeypatch):
    env = _env(spark, work)
    entries, settings = entries_df(spark, F1), SY.JobSettings("j", "t", 3, 1)
    done = SY.run(env, entries, settings)
    with monkeypatch.context() as broken:
        broken.setattr("docsync.sources.snapshots.LiveTable.append", lambda *a, **k: _fail())
        with pytest.raises(OSError):
            SY.run(env, entries, settings)
    assert {r.status for r in env.log.read().collect()} == {"ok", "failed"}
    assert env.log.cursor("j") == done.cursor_after
    SY.run_until_done(env, entries, settings)
    whole = _env(spark, work + "-whole")
    SY.run(whole, entries, SY.JobSettings("j", "t", 3))
    assert sorted(env.target("t").read().collect()) == sorted(whole.target("t").read().collect())


def test_log_times_do_not_follow_the_time_zone(spark):
    import datetime as dt

    from docsync.operators import synclog as L

    at = dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert spark.range(1).select(L.no_zone(at)).first()[0] == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_stopped_delete_hides_the_documents_and_their_postings(spark, work, monkeypatch):
    from docsync.operators import index as I

    coll = MT.Collection.open(spark, work)
    coll.corpus.replace(entries_df(spark, F3))
    coll.index.replace(I.build_postings(entries_df(spark, F3)))

    def stop(rows):
        raise OSError("stopped")

    monkeypatch.setattr(coll.corpus, "replace", stop)
    with pytest.raises(OSError):
        MT.delete_documents(coll, spark.createDataFrame([("a",)], "id string"))
    assert coll.live_corpus().where("id = 'a'").isEmpty()
    assert not coll.live_corpus().isEmpty()


def test_last_terms_count_the_documents_above_a_cursor(spark):
    documents = SY.document_terms(entries_df(spark, [(1, "a", "bee ant"), (2, "b", "bee"), (3, "c", "the"), (4, "d", "ant")]))
    got = {tuple(r) for r in SY.terms_with_last(documents).collect()}
    assert got == {("ant", 2, 1), ("bee", 2, 2)}
