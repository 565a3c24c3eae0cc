"""Change histories: streamed, folded in portions, and a corpus that grows."""

from __future__ import annotations

import random

from conftest import entries_df

from docsync import schemas
from docsync.operators import index as I
from docsync.operators import merge as M
from docsync.plans import growing as G
from docsync.plans import sync as SY
from docsync.plans.compaction import CompactedCorpus
from docsync.sources.snapshots import AppendTable, LiveTable
from docsync.streaming import streams as ST


def made_up_history(seed, length=120):
    """Appends and deletes of a few ids, null and over-long ones among them."""
    pick = random.Random(seed)
    ids = ["a", "b", "B", "b ", None, "x" * 513, "c"]
    texts = ["red fox", "the", None, "", "zebra fox fox", "apple"]
    return [
        (seq, pick.choice(["append", "append", "delete", "other"]), pick.choice(ids), pick.choice(texts), None)
        for seq in range(length)
    ]


def living(history):
    gone = {}
    for seq, action, ident, _, _ in history:
        if action == "delete" and ident is not None:
            gone[ident] = seq
    return [(seq, ident, text) for seq, action, ident, text, _ in history
            if action == "append" and gone.get(ident, -1) < seq]


def test_arrival_order_does_not_matter(spark, work):
    history = made_up_history(1)
    want = {}
    for seq, ident, text in living(history):
        if ident and len(ident) <= 512 and text not in (None, "", "the"):
            want[ident] = (text, seq)
    for order in (0, 1):
        rows = history + history[20:60]
        random.Random(order).shuffle(rows)
        state = LiveTable(spark, f"{work}/state-{order}", schemas.ID_STATE, combine=M.latest_changes, fold_after=3)
        rejects = AppendTable(spark, f"{work}/rejects-{order}", schemas.REJECTS)
        incoming = f"{work}/incoming-{order}"
        for part in range(4):  # two arrivals, a restart, two more
            arrived = spark.createDataFrame(rows[part * 40:(part + 1) * 40], schemas.CHANGES)
            arrived.coalesce(1).write.parquet(f"{incoming}/part-{part}")
            if part % 2:
                stream = spark.readStream.schema(schemas.CHANGES).option("maxFilesPerTrigger", 1)
                ST.await_all(ST.change_stream(stream.parquet(f"{incoming}/*"), state, rejects, f"{work}/cp-{order}"))
        assert {r.id: (r.content, r.seq) for r in M.undeleted(state.read()).collect()} == want
        reasons = {r.seq: r.reason for r in rejects.read().collect()}
        assert reasons == {
            seq: "null_id" if ident is None else "id_too_long" if len(ident) > 512 else "no_terms"
            for seq, action, ident, text, _ in history
            if action == "append" and (ident is None or len(ident) > 512 or text in (None, "", "the"))
        }


def test_folding_in_portions_equals_an_index_from_scratch(spark, work):
    history = made_up_history(2)
    want = sorted(I.build_postings(entries_df(spark, living(history))).collect())
    shuffled = random.Random(3).sample(history, len(history))
    for name, portions in {"once": [history], "parts": [shuffled[:70], shuffled[50:], []]}.items():
        corpus = CompactedCorpus(spark, f"{work}/{name}")
        assert corpus.read() is None
        for portion in portions:
            corpus.fold(spark.createDataFrame(portion, schemas.CHANGES))
        now = corpus.read()
        assert sorted(now.postings.select(*schemas.POSTINGS.names).collect()) == want
        assert {tuple(r) for r in now.documents.collect()} == set(living(history))


def test_grown_corpus_sends_new_documents_once(spark, work):
    env, settings = SY.SyncEnv(spark, work), SY.JobSettings("j", "t", 10)
    rows = [(1, "a", "apple"), (2, "b", "zebra"), (3, None, "zoo"), (4, "c", "the")]
    start = G.Position(None, 4, "m")  # a run by terms alone got as far as m
    sent = G.run(env, entries_df(spark, rows), settings, start).collect()
    assert {(r.seq, r.first_term, r.reason) for r in sent} == {(2, "zebra", None), (3, "zoo", "null_id")}
    assert G.run(env, entries_df(spark, rows), settings).count() == 0
    grown = entries_df(spark, [*rows, (7, "a", "aardvark")])
    assert [r.seq for r in G.run(env, grown, settings).collect()] == [7]
    assert G.run(env, grown, settings).count() == 0
    assert {r.id: r.seq for r in env.target("t").read().collect()} == {"a": 7, "b": 2}
    assert [r.seq for r in env.rejects("j").read().collect()] == [3]
