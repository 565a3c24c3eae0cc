"""Phrases against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from docsync.llm import phrase_stripes

from .conftest import SCHEMA, odd_texts, prose

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, longest, least, most, subsumed):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        dropped = {
            p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * f[p] >= subsumed * f[p[i:j]]
        }
        found = []
        for p in set(phrases) - dropped:
            a = f[p]
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most]):
            out.add((lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_rows():
    pick = random.Random(11)
    rows = [(text, ["en", None][k % 2]) for k, text in enumerate(odd_texts())]
    said = [prose(k, pick.randint(2, 5), 60).rstrip(".") for k in range(12)]
    for k in range(200):
        parts = [prose(k * 10 + j, pick.randint(1, 8), 60) for j in range(6)]
        parts[2:2] = [pick.choice(said)] * 2
        rows.append((pick.choice([" ", "\t ", ", ", "\n"]).join(parts), pick.choice(["en", "en", "de", None])))
    return [*rows, rows[-1], rows[-1]]


@pytest.mark.parametrize(("longest", "least", "most"), [(3, 10, 2000), (2, 3, 20), (4, 4, 300)])
def test_equals_plain_counting(spark, longest, least, most):
    rows = made_up_rows()
    frame = spark.createDataFrame([(k, t, x, "s", 1) for k, (t, x) in enumerate(rows)], SCHEMA)
    frame = frame.withColumnsRenamed({"n_chars": "phrase", "doc_id": "key"}).repartition(5)
    got = phrase_stripes.mine(frame, longest, least, most).collect()
    assert len(got) == len(set(got)) > 20
    assert {tuple(r) for r in got} == plain(rows, longest, least, most, 50)


def test_cut_stripes_count_the_same(spark, monkeypatch):
    rows = made_up_rows()
    frame = spark.createDataFrame([(k, t, x, "s", 1) for k, (t, x) in enumerate(rows)], SCHEMA)
    monkeypatch.setattr(phrase_stripes, "STRIPE_WORDS", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # stripes go on in later batches
    try:
        got = phrase_stripes.mine(frame.repartition(40)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in got} == plain(rows, 3, 10, 2000, 50)


def test_empty_table(spark, no_rows):
    assert phrase_stripes.mine(no_rows).collect() == []
