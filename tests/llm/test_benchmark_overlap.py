"""Benchmark passages in texts against a plain search."""

import random
import re

from pyspark.sql import functions as F

from docsync.llm import benchmark_overlap

from .conftest import frame, odd_texts, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return [(m.group(), m.span()) for m in WORD.finditer((text or "").translate(LOWER))]


def plain(text, items, size=10):
    """Hit word numbers and item ids, by comparing every window with every place."""
    words = [w for w, _ in words_of(text)]
    hit, found = set(), set()
    for item, said in items:
        asked = [w for w, _ in words_of(said)]
        n = min(size, len(asked))
        for k in range(len(asked) - n + 1) if n else ():
            for at in range(len(words) - n + 1):
                if words[at : at + n] == asked[k : k + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(words), hit, sorted(x for x in found if x is not None)


def made_up(spark):
    pick = random.Random(5)
    items = [(k, prose(1000 + k, pick.randint(1, 40))) for k in range(25)]
    items += [(90, items[3][1]), (91, None), (92, " .,! "), (None, items[4][1]), (93, "Straße, naïve-東京"), (94, "one")]
    texts = odd_texts() + [prose(k, 120) for k in range(20)]
    for k in range(30):
        words = prose(2000 + k, 60).split()
        for _ in range(2):
            said = items[pick.randrange(25)][1].split()
            a = pick.randint(0, max(0, len(said) - 12))
            at = pick.randint(0, len(words))
            words[at:at] = [w.upper() + pick.choice(["", ",", "..."]) for w in said[a : a + pick.randint(9, 30)]]
        texts.append("  ".join(words))
    return texts, items, spark.createDataFrame(items, "item_id long, text string")


def test_finds_what_a_plain_search_finds(spark):
    texts, items, benchmark = made_up(spark)
    documents = frame(spark, texts).withColumnRenamed("source", "spans")  # a clashing name
    results = []
    for windows in (1_000_000, 60):  # one broadcast, then several
        found = benchmark_overlap.find_passages(documents, benchmark, broadcast_windows=windows)
        rows = found.select("document.doc_id", "n_words", "n_hit", "items").collect()
        results.append({r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows})
    expected = {}
    for k, text in enumerate(texts):
        count, hit, named = plain(text, items)
        expected[k] = (count, len(hit), named)
    assert results[0] == expected
    assert results[1] == expected
    assert sum(e[1] > 9 for e in expected.values()) > 20


def test_removes_the_passages_alone(spark):
    texts, items, benchmark = made_up(spark)
    documents = frame(spark, texts)
    clean = benchmark_overlap.remove_passages(documents, benchmark)
    assert clean.columns == documents.columns
    for row in clean.collect():
        text = texts[row.doc_id]
        _, hit, _ = plain(text, items)
        spans = [span for _, span in words_of(text)]
        cut = set()
        for k in hit:
            cut.update(range(*spans[k]))
            if k + 1 in hit:
                cut.update(range(spans[k][1], spans[k + 1][0]))
        assert row.text == (text if not hit else "".join(c for k, c in enumerate(text) if k not in cut))
    kept = benchmark_overlap.remove_passages(documents, benchmark, drop_documents=True)
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(texts) if not plain(t, items)[1]}


def test_odd_rows_and_tables(spark, odd_rows, no_rows):
    benchmark = spark.createDataFrame([("x", "one"), ("y", None)], "item_id string, text string")
    none = benchmark.limit(0)
    got = benchmark_overlap.find_passages(odd_rows, benchmark)
    assert got.count() == odd_rows.count()
    assert got.where(F.array_contains("items", "x")).count() == 3
    assert benchmark_overlap.find_passages(odd_rows, none).where("n_hit > 0").count() == 0
    assert benchmark_overlap.find_passages(no_rows, benchmark).count() == 0
    assert benchmark_overlap.remove_passages(no_rows, none).columns == no_rows.columns
