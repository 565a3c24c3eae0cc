"""Daily summaries, added in two batches, against exact counts."""

from __future__ import annotations

from collections import Counter

from docsync.operators import index as I
from docsync.operators.summaries import DailySummaries
from docsync.sources.tables import read_table


def test_summaries_stay_within_their_errors(spark, data_root, work):
    entries = read_table(spark, f"{data_root}/sf0.01", "entries")
    summaries = DailySummaries(spark, work)
    summaries.add(entries.where("seq % 3 > 0"), "first")
    summaries.add(entries.where("seq % 3 = 0"), "late")  # late rows of every day
    summaries.add(entries.where("seq % 3 = 0"), "late")  # a batch added again counts once
    got = {}
    for r in summaries.top_terms().collect():
        got.setdefault(r.day, []).append(r)

    documents = I.analyze(entries, keep=("written_at",)).collect()
    by_day = {}
    for r in documents:
        by_day.setdefault(r.written_at and r.written_at.date(), []).append(set(r.tokens))
    assert set(got) == set(by_day)
    counts, n = Counter(), 0
    for day in sorted(by_day, key=lambda d: (d is not None, d)):
        for terms in by_day[day]:
            counts.update(terms)
            n += 1
        rows = sorted(got[day], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 100
        assert rows == sorted(rows, key=lambda r: (-r.est_doc_freq, r.term.encode()))
        assert all(abs(r.est_doc_freq - counts[r.term]) <= 0.001 * n for r in rows)
        last = sorted(counts.values(), reverse=True)[99:100] or [0]
        assert {t for t, c in counts.items() if c > last[0] + 0.002 * n} <= {r.term for r in rows}
        assert all(abs(r.est_terms - len(counts)) <= 0.02 * len(counts) for r in rows)
