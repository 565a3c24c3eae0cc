"""Groups of near-duplicates against planted copies and brute force."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from docsync.llm import near_duplicates
from docsync.session import new_work_dir

from .conftest import frame, odd_texts, prose


def shingle_set(text):
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or {tuple(words)}


def edited(text, changes, seed):
    """Made-up near copy: a few words replaced."""
    words, pick = text.split(), random.Random(seed)
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"new{seed}"
    return " ".join(words)


def test_finds_copies_and_leaves_others_alone(spark):
    texts = [prose(k, 200, 4000) for k in range(80)]
    texts += [texts[k] + " " for k in range(10)]  # copies
    texts += [edited(texts[10], 2, k) for k in range(60)]  # a large group of near copies
    texts += [edited(texts[k], 3, k) for k in range(20, 40)]
    texts += [" ".join(texts[k].split()[:60] + texts[k + 20].split()[:140]) for k in range(40, 50)]
    got = near_duplicates.group(frame(spark, texts)).collect()
    group = {r.doc_id: r.group_id for r in got}
    parent = list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    sets = [shingle_set(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert group == {k: root(k) for k in range(len(texts))}
    size = defaultdict(int)
    for r in got:
        size[r.group_id] += 1
    assert all(r.group_size == size[r.group_id] for r in got)
    assert all(r.representative == (r.doc_id == r.group_id) for r in got)


def test_links_copies_that_only_resemble_their_original(spark):
    original = prose(1, 400, 4000)
    texts = [edited(original, 5, k) for k in range(60)] + [original]
    sets = [shingle_set(t) for t in texts]
    alike = [[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    assert all(alike[-1]) and sum(map(sum, alike[:-1])) < 60 * 20
    assert {r.group_size for r in near_duplicates.group(frame(spark, texts)).collect()} == {61}


def test_odd_rows_and_tables(spark, odd_rows, no_rows):
    got = near_duplicates.group(odd_rows).collect()
    assert len(got) == odd_rows.count()
    blank = [r for r in got if r.doc_id in (0, 1, 2)]
    assert all(r.group_size == 1 and r.representative for r in blank)
    assert near_duplicates.group(no_rows).collect() == []
    clashing = odd_rows.select("*", F.lit(1).alias("text_key"), F.lit(2).alias("group_id"))
    kept = near_duplicates.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert kept.count() == odd_rows.count() - 1  # "one" stands there twice
    assert near_duplicates.drop_near_duplicates(no_rows).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(200)] + [(k, 1000) for k in range(1001, 1050)]
    links = spark.createDataFrame(chain, "node long, leader long")
    found = near_duplicates.components(links, new_work_dir(spark, "test")).collect()
    assert {r.node: r.root for r in found} == {**{k: 0 for k in range(1, 201)}, **{k: 1000 for k in range(1001, 1050)}}


def test_registers_estimate_probability_jaccard():
    import numpy as np

    a = np.arange(1, 301, dtype=np.uint64)
    weight = np.ones(300)
    both = [near_duplicates.signatures(np.zeros(300, int), near_duplicates.mix(a + np.uint64(s)), weight, 1)
            for s in (0, 60)]
    assert abs((both[0] == both[1]).mean() - 240 / 360) < 0.15
    one = near_duplicates.signatures(np.zeros(1, int), a[:1], np.array([3.0]), 1)
    assert (one == a[0]).all()
    assert len(odd_texts())
