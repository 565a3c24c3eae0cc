"""Differences between sources against plain integer arithmetic."""

import random
import re
from collections import Counter, defaultdict

from docsync.llm import source_divergence

from .conftest import SCHEMA, odd_texts, prose

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least, most):
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holders[lang].items() if n >= least]
        sources = [s for x, s in groups if x == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(-sum(differ(share[s][t], share[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-differ(share[s][t], whole[t]), t.encode()) for t in kept
                     if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found)}
    return out


def made_up_rows():
    pick = random.Random(3)
    rows = [(text, ["en", None][k % 2], f"s{k % 3}") for k, text in enumerate(odd_texts())]
    for k in range(150):
        source = pick.choice(["s0", "s0", "s1", "s2", None])
        text = prose(k, pick.randint(1, 80), 60 if source == "s1" else 300)
        rows.append((text, pick.choice(["en", "en", "de"]), source))
    return [*rows, ("12 34", "en", "wordless"), (None, "xx", "a"), ("few words", "xx", "b"), rows[-1], rows[-1]]


def test_equals_plain_arithmetic(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(k, *r, 1) for k, r in enumerate(rows)], SCHEMA)
    frame = frame.withColumnsRenamed({"n_chars": "value", "doc_id": "term"})  # clashing names
    for least, most in ((10, 10), (2, 3)):
        got = source_divergence.audit(frame, least, most).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == plain(rows, least, most)


def test_empty_table(spark, no_rows):
    assert source_divergence.audit(no_rows).collect() == []
