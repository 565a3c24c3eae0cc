"""Text statistics against a plain version, and the perplexity bands."""

import math
import random
import re
from collections import Counter

from docsync.llm import perplexity_rules

from .conftest import frame, odd_texts, prose

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    count = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_match_a_plain_version(spark, odd_rows):
    texts = odd_texts() + [prose(1, 200) + "\n" + prose(1, 200), "a b c a b c a b", "# * $\n# * $"]
    got = perplexity_rules.judge(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        want = plain_statistics(texts[row.doc_id])
        assert tuple(row[1:6]) == want, row
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)
    assert perplexity_rules.judge(odd_rows.withColumnRenamed("n_chars", "n_words")).count() == odd_rows.count()


def test_bands_keep_prose_and_reject_garbage(spark):
    good = [prose(k, 120) for k in range(300)]
    letters = random.Random(5)
    noise = ["".join(letters.choices("abcXYZ019()?;: ", k=900)) for _ in range(5)]
    dull = [" ".join("a" * (k + j) for k in range(1, 80)) for j in range(5)]
    rows = perplexity_rules.judge(frame(spark, good + noise + dull)).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(kept & set(range(300))) >= 297
    assert not kept & set(range(300, 310))


def test_empty_table(no_rows):
    assert perplexity_rules.judge(no_rows).collect() == []


def plain_bits(texts):
    """Bits per character of each text by a plain modified Kneser-Ney model."""
    def runs(text):
        symbols = [32] * 3 + [32 if c in "\t\n\v\f\r" else ord(c) & 0xFFFF for c in text or ""]
        return [tuple(symbols[k : k + 4]) for k in range(len(symbols) - 3)]

    counts = {4: Counter(r for t in texts for r in runs(t))}
    for order in (3, 2, 1):
        counts[order] = Counter(r[1:] for r in counts[order + 1])
    discounts, sizes, taken = {}, Counter(), Counter()
    for order, table in counts.items():
        of = Counter(table.values())
        share = of[1] / max(1, of[1] + 2 * of[2])
        discounts[order] = [0, *(min(max(k - (k + 1) * share * of[k + 1] / of[k], 0.1), k - 0.05)
                                 for k in (1, 2, 3))] if all(of[k] for k in (1, 2, 3, 4)) else [0, 0.5, 1, 1.5]
        for run, n in table.items():
            sizes[run[:-1]] += n
            taken[run[:-1]] += discounts[order][min(n, 3)]

    def probability(run):
        if not run:
            return 2.0**-16
        below = probability(run[1:])
        if run[:-1] not in sizes:
            return below
        n = counts[len(run)].get(run, 0)
        seen = n - discounts[len(run)][min(n, 3)]
        return (seen + taken[run[:-1]] * below) / sizes[run[:-1]]

    return [-sum(math.log2(probability(r)) for r in runs(t)) / max(1, len(t or "")) for t in texts]


def test_bits_match_a_plain_model(spark):
    texts = odd_texts() + [prose(k, 80) for k in range(30)] + ["Москва слезам не верит", "東京都は日本の首都である"]
    got = {r.doc_id: r.bits for r in perplexity_rules.judge(frame(spark, texts)).collect()}
    for k, want in enumerate(plain_bits(texts)):
        assert math.isclose(got[k], want, rel_tol=1e-4, abs_tol=1e-6), (texts[k], got[k], want)


def test_garbage_in_other_scripts_is_rejected(spark):
    """Made-up words in Cyrillic and Chinese characters, and the same characters shuffled;
    both languages are rare beside the first."""
    def written(text, first):
        return "".join(chr(first + ord(c) - 97) if c.islower() else c for c in text)

    rows, mixed = [(k, prose(k, 120), "en") for k in range(400)], random.Random(3)
    for lang, first in (("ru", 0x430), ("zh", 0x4E00)):
        for k in range(40):
            rows.append((len(rows), written(prose(1000 + k, 120), first), lang))
        for k in range(3):
            text = list(written(prose(2000 + k, 120), first))
            mixed.shuffle(text)
            rows.append((len(rows), "".join(text), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in perplexity_rules.judge(table).collect() if r.kept}
    garbage = {440, 441, 442, 483, 484, 485}
    assert not kept & garbage and len(kept) >= 0.97 * (len(rows) - len(garbage))


def test_rare_languages_keep_their_runs(spark):
    counts = spark.createDataFrame(
        [("en", k, 10_000) for k in range(100)] + [("fi", 1000 + k, 100) for k in range(100)],
        "lang string, run long, n long")
    kept = [r.run for r in perplexity_rules._frequent(counts, 1 / 150).collect()]
    assert sum(k < 1000 for k in kept) == 100 and len(kept) <= 150
    kept = [r.run for r in perplexity_rules._frequent(counts, 1 / 1500).collect()]
    assert len(kept) == 200  # a share of the whole would leave out all runs of the rare one


def test_model_probabilities_sum_to_one(spark):
    import numpy as np

    model = perplexity_rules.fit_character_model(frame(spark, [prose(k, 50) for k in range(40)]))
    for context in ("the", " a ", "zzq"):
        run = np.uint64(0)
        for letter in context:
            run = run << np.uint64(16) | np.uint64(ord(letter))
        runs = (run << np.uint64(16)) | np.arange(1 << 16, dtype=np.uint64)
        assert abs((2.0 ** -model.bits(runs).astype(float)).sum() - 1) < 1e-3
