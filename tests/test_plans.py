"""Running totals against brute force, and checks on the physical plans."""

from __future__ import annotations

import re

from conftest import entries_df
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docsync.operators import index as I
from docsync.operators import ordered as O
from docsync.plans import sync as SY
from test_analysis import F2

_rows = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(0, 50), st.integers(-5, 20)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None)
@given(rows=_rows)
def test_running_totals_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, k long, v long")
    for ranges in (None, 7):
        got = {
            (r.g, r.k): (r.s, r.m)
            for r in O.running_totals(
                O.running_totals(df, ["k"], "v", ["g"], "sum", "s", ranges=ranges),
                ["k"], "v", ["g"], "max", "m", ranges=ranges,
            ).collect()
        }
        for g, k, _ in rows:
            before = [v for g2, k2, v in rows if g2 == g and k2 < k]
            assert got[(g, k)] == (sum(before), max(before) if before else None)


def test_cursor_filter_reaches_the_index_scan(spark, work):
    path = f"{work}/index"
    I.write_postings(entries_df(spark, F2), path)
    scan = I.read_postings(spark, path).where((F.col("field") == "content") & (F.col("term") > "m"))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(term,m)" in plan
    assert "PartitionFilters: [isnotnull(field" in plan


def test_sync_plan_stays_in_the_jvm(spark):
    doc_terms = SY.document_terms(entries_df(spark, F2))
    batches = SY.plan_batches(doc_terms, "d", SY.JobSettings("j", "t", 2))
    sent = SY.sent_documents(doc_terms, "d", batches, "zebra")
    plan = sent._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_large_running_totals_use_partitioned_windows(spark):
    df = spark.range(0, 500).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    res = O.running_totals(df, ["k"], "v", ranges=5)
    plan = res._jdf.queryExecution().optimizedPlan().toString()
    assert "__rid" in plan
    assert res.sparkSession.read.parquet(*res.inputFiles()).select("__rid").distinct().count() == 5
    got = {r.k: r.before for r in res.collect()}
    assert got == {k: k for k in range(500)}


def test_postings_are_formed_without_a_shuffle(spark):
    postings = I.build_postings(entries_df(spark, F2))
    assert "Exchange" not in postings._jdf.queryExecution().executedPlan().toString()


def test_positions_in_groups_need_no_second_shuffle(spark):
    rows = [(g, k) for g in ("a", "b", None) for k in range(40)]
    df = spark.createDataFrame(rows, "g string, k int").repartition(4)
    res = O.ordinal(df, ["k"], ["g"])
    plan = res._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"windowspecdefinition\(__rid#\d+, ", plan)
    assert {tuple(r) for r in res.collect()} == {(g, k, k + 1) for g, k in rows}


def test_a_larger_corpus_is_indexed_in_more_ranges(spark, work, monkeypatch):
    corpus = entries_df(spark, [(k, f"d{k}", f"word{k} common") for k in range(400)])
    monkeypatch.setattr(I, "RANGE_BYTES", 100)
    I.write_postings(corpus, f"{work}/index", fields=("content",))
    postings = I.read_postings(spark, f"{work}/index")
    assert len(postings.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert postings.count() == 800


def test_index_terms_read_only_the_terms_of_a_run(spark, work):
    rows = [(1, "a", "ant zebra"), (2, "b", "yak"), (3, "c", "the"), (4, "d", "bee bee ant")]
    corpus = entries_df(spark, rows)
    I.write_postings(corpus, f"{work}/index")
    terms = SY.IndexTerms(I.read_postings(spark, f"{work}/index"), corpus)
    first = terms.first_terms("ant", "bee")
    assert "LessThanOrEqual(term,bee)" in first._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in first.collect()] == [(4, "d", "bee")]
    assert [r.seq for r in terms.termless().collect()] == [3]
