"""Analysis, postings, dictionary and recovery on hand-sized documents."""

from __future__ import annotations

from conftest import entries_df
from pyspark.sql import functions as F

from docsync.functions import analysis as A
from docsync.operators import index as I

# Free text with repeated terms, stop words only and a real newline.
F2 = [
    (1, "t1", "Red fox"),
    (2, "t2", "the red red hen"),
    (3, "t3", "zebra apple"),
    (4, "t4", "the of and"),
    (5, "t5", "red"),
    (6, "t6", "fox\nden"),
]


def _tokens(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_simple_profile_edges(spark):
    long_word = "x" * 256
    got = _tokens(
        spark,
        ["The Quick fox", "Café über", "wi-fi", "x1-200", "bob@example.com", "U.S.A.", "dog's",
         long_word, "", None, "Tab\tand nbsp ΣΟΦΊΑ 北京"],
        A.raw_tokens,
    )
    assert got == [
        ["quick", "fox"], ["café", "über"], ["wi", "fi"], ["x1", "200"],
        ["bob", "example", "com"], ["u", "s"], ["dog", "s"], [], [], [],
        ["tab", "nbsp", "σοφία", "北京"],
    ]


def test_classic_profile_edges(spark):
    got = _tokens(
        spark,
        ["The Quick fox", "Café über", "wi-fi", "x1-200", "bob@example.com", "U.S.A.", "dog's",
         "x" * 256, ""],
        A.classic_raw_tokens,
    )
    assert got == [
        ["quick", "fox"], ["café", "über"], ["wi", "fi"], ["x1-200"], ["bob@example.com"],
        ["usa"], ["dog"], [], [],
    ]


def test_token_limit_keeps_first_10000(spark):
    text = " ".join(f"w{i}" for i in range(10_001))
    df = entries_df(spark, [(1, "a", text)])
    row = I.document_profile(I.analyze(df)).collect()[0]
    assert (row.n_tokens, row.n_distinct, row.over_cap) == (10_000, 10_000, True)
    assert row.head == "w0 w1 w2 w3 w4"


def test_postings_of_free_text(spark):
    p = I.content_postings(I.analyze(entries_df(spark, F2)))
    rows = {(r.term, r.seq): (r.tf, r.doc_len, list(r.positions)) for r in p.collect()}
    assert set(rows) == {
        ("apple", 3), ("den", 6), ("fox", 1), ("fox", 6), ("hen", 2), ("red", 1), ("red", 2),
        ("red", 5), ("zebra", 3),
    }
    assert rows[("red", 2)] == (2, 3, [0, 1])
    assert rows[("hen", 2)] == (1, 3, [2])


def test_id_postings_are_verbatim(spark):
    df = entries_df(spark, [(1, "Mixed-Case", "x"), (2, " pad", "y"), (3, None, "z"), (4, " ", "w")])
    p = I.id_postings(df).collect()
    assert sorted((r.term, r.seq) for r in p) == [(" pad", 2), ("Mixed-Case", 1)]


def test_dictionary_matches_postings(spark):
    df = entries_df(spark, F2 + [(7, "t1", "red red red")])
    a = {(r.field, r.term): (r.doc_freq, r.total_tf) for r in I.dictionary(df).collect()}
    b = {(r.field, r.term): (r.doc_freq, r.total_tf)
         for r in I.term_dictionary(I.build_postings(df)).collect()}
    assert a == b
    assert a[("content", "red")] == (4, 7)
    assert a[("id", "t1")] == (2, 2)


def test_recover_content(spark):
    p = I.content_postings(I.analyze(entries_df(spark, F2)))
    got = {r.seq: r.text for r in I.recover_field(p).collect()}
    assert got == {1: "red fox", 2: "red red hen", 3: "zebra apple", 5: "red", 6: "fox den"}


def test_recover_is_exact_for_plain_lowercase(spark):
    rows = [(1, "a", "100000"), (2, "b", "999983"), (3, "c", "alpha beta gamma alpha")]
    p = I.content_postings(I.analyze(entries_df(spark, rows)))
    got = {r.seq: r.text for r in I.recover_field(p).collect()}
    assert got == {1: "100000", 2: "999983", 3: "alpha beta gamma alpha"}


def test_tokenizer_is_evaluated_once(spark):
    rows = I.content_token_rows(I.analyze(entries_df(spark, F2)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_single_term_check(spark):
    df = spark.createDataFrame([("red",), ("Red",), ("red fox",), ("the",), ("",), ("a1",), ("red\n",)], "t string")
    got = [r[0] for r in df.select(A.is_single_term(F.col("t"))).collect()]
    assert got == [True, False, False, False, False, True, False]


def test_any_table_becomes_entries(spark):
    from docsync.operators import corpus as C

    docs = spark.createDataFrame([(7, "Red fox", "en"), (9, "zebra", "de")],
                                 "doc_id long, text string, lang string")
    rows = C.to_entries(docs, "doc_id", "text", "doc_id").collect()
    assert [(r.seq, r.id, r.content, r.via) for r in rows] == [
        (7, "7", "Red fox", "import"), (9, "9", "zebra", "import")]
    keyless = C.to_entries(docs, None, "text").collect()
    assert len({r.id for r in keyless}) == 2 and len({r.seq for r in keyless}) == 2


def test_classic_compounds(spark):
    cases = {
        "a.b.example.com": ["a.b.example.com"],
        "2024-report-final-draft": ["2024-report", "final", "draft"],
        "U.S.A. x-1-y-2": ["usa", "x-1-y-2"],
        "jo.doe+x@mail-1.example.org": ["jo.doe+x@mail-1.example.org"],
        ",".join(["12"] * 20_000) + " end": ["end"],  # one token, far over the length limit
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    got = rows.select(A.classic_raw_tokens("t")).collect()
    assert [r[0] for r in got] == list(cases.values())


def test_long_compounds_take_linear_time(spark):
    import time

    chain, digits = "-".join("ab" for _ in range(50_000)), "1" * 50_000
    rows = spark.createDataFrame(
        [(chain,), (chain + "@",), (digits + "&a",), ("x@" + chain,), ("AT&T-jo@mail.org O'b-c@d.com",)], "t string")
    rows.limit(0).select(A.classic_raw_tokens("t")).collect()
    start = time.monotonic()
    got = [r[0] for r in rows.select(A.classic_raw_tokens("t")).collect()]
    assert time.monotonic() - start < 10
    assert [len(tokens) for tokens in got[:4]] == [50_000, 50_000, 0, 50_000]
    assert got[4] == ["at&t", "jo@mail.org", "o'b", "c@d.com"]
