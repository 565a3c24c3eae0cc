"""Base scores against plain counts; the model beats them on held-out text."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from docsync.llm import interpolated_lm

from .conftest import frame, odd_texts, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return [*re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)), None]


def test_scores(spark):
    phrases = [prose(k, 12) for k in range(30)]
    texts = odd_texts() + [" ".join(phrases[(k * j + j) % 30] for j in range(9)) for k in range(90)]
    held_out = F.col("doc_id") % 5 == 2
    rows = interpolated_lm.score(frame(spark, texts), held_out).collect()
    counts = Counter(t for k, x in enumerate(texts) if k % 5 != 2 for t in split(x))
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        words = split(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.held_out == (r.doc_id % 5 == 2)
        assert r.score < 0
    tested = [r for r in rows if r.held_out and r.doc_id >= 20]
    assert sum(r.score for r in tested) > 0.7 * sum(r.base_score for r in tested)


def test_scores_do_not_depend_on_how_texts_are_gathered(spark):
    phrases = [prose(k, 12) for k in range(30)]
    texts = [" ".join(phrases[(k * j + j) % 30] for j in range(9)) for k in range(60)] + [phrases[0]] * 60
    rows = frame(spark, texts)
    found = []
    for parts in (1, 24):
        scored = interpolated_lm.score(rows.repartition(parts, "doc_id"), F.col("doc_id") % 5 == 2).collect()
        found.append([r.score for r in sorted(scored, key=lambda r: r.doc_id)])
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(*found, strict=True))


def test_odd_rows_and_tables(spark, odd_rows, no_rows):
    rows = interpolated_lm.score(odd_rows, F.lit(True)).collect()
    assert len(rows) == odd_rows.count() and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
    assert interpolated_lm.score(no_rows, F.lit(False)).collect() == []
