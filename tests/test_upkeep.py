"""The nightly cycle and the retry of rejects, stopped midway and repeated."""

from __future__ import annotations

import pytest
from conftest import entries_df

from docsync import schemas
from docsync.operators import index as I
from docsync.plans import maintenance as MT
from docsync.plans import sync as SY
from docsync.plans import upkeep as U
from docsync.sources.snapshots import SnapshotStore, published_versions

JOB = SY.JobSettings("main", "store", 100)


def _night(spark, work, rows):
    env = SY.SyncEnv(spark, work)
    coll = MT.Collection.open(spark, f"{work}/collection")
    corpus = entries_df(spark, rows)
    coll.corpus.replace(corpus)
    coll.index.replace(I.build_postings(corpus))
    return env, coll


def _steps(report):
    return [tuple(r)[2:] for r in report.orderBy("step_no").collect()]


def test_live_index_is_written_without_sorting_it(spark, work):
    _, coll = _night(spark, work, [(1, "a", "red fox"), (2, "b", "hen")])
    (version,) = published_versions(spark, coll.index.store.root).values()
    assert spark.read.parquet(version).count() == 5
    assert not any("field=" in file for file in spark.read.parquet(version).inputFiles())


@pytest.mark.parametrize("stop", ["after_delete", "diff"])
def test_nightly_cycle_resumes(spark, work, monkeypatch, stop):
    env, coll = _night(spark, work, [(1, "a", "red fox"), (2, "b", "hen"), (3, None, "owl"), (4, "d", "the")])
    env.target("store").replace(spark.createDataFrame([("old", None, "x", 1), ("b", "B", "hen", 9)], schemas.TARGET))
    submissions = spark.createDataFrame([(5, "new text", None), (5, "new text", None), (6, None, None)],
                                        schemas.SUBMISSIONS)
    removals = spark.createDataFrame([(1, "a", None), (2, "A", None), (3, None, None)], schemas.REMOVALS)

    def cycle(night="n1", submissions=submissions):
        return U.nightly_cycle(coll, env, JOB, submissions, removals, night)

    def fail(*args):
        if stop == "after_delete":
            delete(*args)
        raise OSError("stopped")

    delete = MT.delete_documents
    with monkeypatch.context() as patch:
        patch.setattr(*((U.M, "diff") if stop == "diff" else (U.MT, "delete_documents")), fail)
        with pytest.raises(OSError):
            cycle()
    # The corpus keeps b, a null id, a text of stop words and two new ones; b and one new text are sent.
    want = [(6, 2, 2), (5, 2, 1), (5, 3, 2), (5, 2, 1), (5, 2, 3)]
    assert _steps(cycle()) == want
    assert _steps(cycle()) == want  # a finished night is only reported
    corpus, target = (sorted(map(str, t.read().collect())) for t in (coll.corpus, env.target("store")))
    again = _steps(cycle("n2", submissions.limit(0)))
    assert [s[2] for s in again] == [0, 0, 2, 0, 3]
    assert sorted(map(str, coll.corpus.read().collect())) == corpus
    assert sorted(map(str, env.target("store").read().collect())) == target
    assert {r.seq for r in coll.index.read().collect()} <= {r.seq for r in coll.corpus.read().collect()}


def test_rejects_are_sent_again(spark, work):
    env = SY.SyncEnv(spark, work)
    corpus = entries_df(spark, [(1, "a", "fox"), (2, None, "hen"), (3, "c", "the"), (5, "e", "owl"), (6, "a", "new fox")])
    env.target("store").replace(spark.createDataFrame([("a", "A", "newest", 9), ("e", "E", "old", 2)], schemas.TARGET))
    quarantine = SnapshotStore(spark, f"{work}/quarantine", schemas.QUARANTINE)
    lines = [(1, "main", 1, 0, 1, "a", "too_large", None), (1, "main", 1, 0, 1, "a", "too_large", None),
             (2, "main", 2, 0, 1, "a", None, None), (3, "main", 1, 0, 2, None, "null_id", None),
             (4, "main", 1, 0, 3, "c", None, None), (5, "main", 1, 0, 4, "gone", None, None),
             (6, "main", 1, 0, 5, "e", "no_terms", None), (7, "other", 1, 0, 1, "a", None, None)]
    quarantine.publish(spark.createDataFrame(lines, schemas.QUARANTINE))
    got = U.retry_rejects(env, quarantine, corpus, {"main": "store"})
    assert sorted(map(tuple, got.collect())) == [
        ("main", 1, 2, "sent", None), ("main", 2, 1, "rejected", "null_id"), ("main", 3, 1, "rejected", "no_terms"),
        ("main", 4, 1, "gone", None), ("main", 5, 1, "sent", None), ("other", 1, 1, "sent", None)]
    assert sorted(map(tuple, env.target("store").read().collect())) == [("a", "A", "newest", 9), ("e", None, "owl", 5)]
    assert [tuple(r) for r in env.target("other").read().collect()] == [("a", None, "fox", 1)]
    assert {(r.reject_id, r.reason) for r in quarantine.read().collect()} == {(3, "null_id"), (4, "no_terms")}
    again = U.retry_rejects(env, quarantine, corpus, {"main": "store"})
    assert {r.outcome for r in again.collect()} == {"rejected"}
    assert env.log.read().count() == 0
