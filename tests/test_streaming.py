"""Streaming jobs: restarts neither lose nor repeat rows."""

from __future__ import annotations

from conftest import entries_df

from docsync import schemas
from docsync.operators import index as I
from docsync.operators import merge as M
from docsync.sources.snapshots import AppendTable, LiveTable
from docsync.sources.tables import read_stream
from docsync.streaming import streams as ST
from test_sync import F1, F3


def _drop(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_sync_restarts_from_its_checkpoint(spark, work):
    incoming = f"{work}/incoming"
    target = LiveTable(spark, f"{work}/target", schemas.TARGET, combine=M.upsert, fold_after=2)
    rejects = AppendTable(spark, f"{work}/rejects", schemas.REJECTS)
    checkpoint = f"{work}/checkpoint"
    # Two arrivals, then a restart, then a third arrival with an older version.
    _drop(entries_df(spark, F1[:5]), incoming, "part-a")
    _drop(entries_df(spark, F3), incoming, "part-b")
    stream = spark.readStream.schema(schemas.ENTRIES).parquet(f"{incoming}/*")
    ST.await_all(ST.sync_stream(stream, target, rejects, checkpoint))
    first = sorted(target.read().collect())
    ST.await_all(ST.sync_stream(stream, target, rejects, checkpoint))
    assert sorted(target.read().collect()) == first
    _drop(entries_df(spark, F1[5:] + [(0, "a", "older")]), incoming, "part-c")
    stream = spark.readStream.schema(schemas.ENTRIES).parquet(f"{incoming}/*")
    ST.await_all(ST.sync_stream(stream, target, rejects, checkpoint))
    got = {r.id: (r.content, r.seq) for r in target.read().collect()}
    assert got["a"] == ("alpha", 2)
    assert sorted(got) == ["Mixed-Case", "a", "c"] + [f"n{i}" for i in range(1, 10)]
    reasons = sorted((r.seq, r.reason) for r in rejects.read().collect())
    assert reasons == [(4, "null_id"), (5, "id_too_long"), (6, "no_terms")]


def test_stream_index_equals_batch_index(spark, work):
    incoming = f"{work}/incoming"
    index = AppendTable(spark, f"{work}/index", schemas.POSTINGS)
    _drop(entries_df(spark, F1), incoming, "part-a")
    _drop(entries_df(spark, F3), incoming, "part-b")
    stream = spark.readStream.schema(schemas.ENTRIES).option("maxFilesPerTrigger", 1).parquet(
        f"{incoming}/*")
    ST.await_all(ST.index_stream(stream, index, f"{work}/checkpoint"))
    ST.await_all(ST.index_stream(stream, index, f"{work}/checkpoint"))
    want = I.build_postings(entries_df(spark, F1 + F3))
    assert sorted(index.read().collect()) == sorted(want.collect())


def test_read_stream_takes_table_files(spark, work):
    folder = f"{work}/tables"
    entries_df(spark, F1).coalesce(1).write.parquet(f"{folder}/tmp-a")
    stream = read_stream(spark, folder, "entries")
    assert stream.isStreaming


def test_read_stream_takes_a_folder_of_part_files(spark, work):
    folder = f"{work}/tables"
    entries_df(spark, F1 + F3).repartition(3).write.parquet(f"{folder}/entries.parquet")
    index = AppendTable(spark, f"{work}/index", schemas.POSTINGS)
    stream = read_stream(spark, folder, "entries", max_files_per_trigger=1)
    ST.await_all(ST.index_stream(stream, index, f"{work}/checkpoint"))
    assert sorted(index.read().collect()) == sorted(I.build_postings(entries_df(spark, F1 + F3)).collect())


def test_late_and_repeated_requests_are_answered_once(spark, work):
    import datetime as dt

    entries = entries_df(spark, F1)
    best = ST.best_hits(I.build_postings(entries))
    answers = AppendTable(spark, f"{work}/answers", schemas.ANSWERS)
    day = dt.datetime(2024, 5, 20)
    for part, requests in {"a": [(1, day), (1, day)], "b": [(2, day - dt.timedelta(days=30)), (1, day)]}.items():
        rows = [(q, "content", "alpha", None, at) for q, at in requests]
        _drop(spark.createDataFrame(rows, schemas.SEARCHES), f"{work}/incoming", part)
        stream = spark.readStream.schema(schemas.SEARCHES).parquet(f"{work}/incoming/*")
        ST.await_all(ST.search_stream(stream, best, entries.select("seq", "id"), answers, f"{work}/checkpoint"))
    assert sorted(r.query_id for r in answers.read().collect()) == [1, 2]


def test_stream_of_deletes_uses_tombstones_then_compacts(spark, work):
    from docsync.plans import maintenance as MT

    coll = MT.Collection.open(spark, work)
    entries = entries_df(spark, F3 + [(8, "a", "again")])
    coll.corpus.replace(entries)
    coll.index.replace(I.build_postings(entries))
    incoming = f"{work}/incoming"
    requests = [(1, "a", None), (2, "A", None), (3, None, None), (4, "c", None), (5, "a", None)]
    spark.createDataFrame(requests, schemas.REMOVALS).coalesce(1).write.parquet(f"{incoming}/r1")
    stream = spark.readStream.schema(schemas.REMOVALS).parquet(f"{incoming}/*")
    version = coll.corpus.store.latest_version()
    ST.await_all(ST.remove_stream(stream, coll, f"{work}/checkpoint"))
    assert coll.corpus.store.latest_version() == version
    assert sorted(r.seq for r in coll.live_corpus().collect()) == [3, 4, 5, 6]
    MT.compact(coll)
    assert sorted(r.seq for r in coll.corpus.read().collect()) == [3, 4, 5, 6]
    assert {r.seq for r in coll.index.read().collect()} == {3, 4, 5, 6}
    assert coll.tombstones().read().count() == 0


def test_a_backlog_of_small_files_is_one_batch(spark, work):
    folder = f"{work}/tables"
    entries_df(spark, F1 + F3).repartition(4).write.parquet(f"{folder}/entries.parquet")
    index = AppendTable(spark, f"{work}/index", schemas.POSTINGS)
    ST.await_all(ST.index_stream(read_stream(spark, folder, "entries"), index, f"{work}/checkpoint"))
    assert index.batches() == ["batch=epoch-0"]


def test_deletes_do_not_shuffle_the_other_postings(spark, work):
    from docsync.plans import maintenance as MT

    coll = MT.Collection.open(spark, work)
    coll.corpus.replace(entries_df(spark, F3))
    coll.index.replace(I.build_postings(entries_df(spark, F3)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are not small
    try:
        MT.mark_deleted(coll, spark.createDataFrame([("a",)], "id string"), "first")
        plan = coll.live_index()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in plan
