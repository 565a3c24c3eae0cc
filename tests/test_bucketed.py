"""The bucketed target: merges equal those of the plain upsert, leave the target's
rows in their buckets, and follow its size."""

from __future__ import annotations

import random
import re
import uuid

import pytest

from docsync import schemas
from docsync.operators import merge as M
from docsync.plans.bucketed import LEAST_BUCKETS, BucketedTarget

INCOMING = "id string, content string, seq long"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture()
def target(spark, work):
    return BucketedTarget(spark, f"target_{uuid.uuid4().hex[:8]}", work, bucket_bytes=2000)


def batch(spark, seed, n, ids=60):
    draw = random.Random(seed)
    made = [(f"id{draw.randrange(ids)}", draw.choice([None, "", "text " * 5]), seed * 1000 + k)
            for k in range(n)]
    return spark.createDataFrame(made, INCOMING)


def test_merges_equal_plain_upserts(spark, target):
    base = spark.createDataFrame(
        [("id1", "kept", "x", 10**9), ("id2", "t", "x", None), ("other", None, None, None)], schemas.TARGET)
    target.load(base, batch(spark, 1, 40))
    plain = M.upsert(base, batch(spark, 1, 40))
    assert rows(target.read()) == rows(plain)
    for seed in (3, 2, 3):  # also late and repeated batches
        target.merge(batch(spark, seed, 50))
        plain = M.upsert(plain, batch(spark, seed, 50))
        assert rows(target.read()) == rows(plain)


def test_a_merge_shuffles_only_the_incoming_rows(spark, target):
    target.load(spark.createDataFrame([], schemas.TARGET), batch(spark, 1, 3000, ids=2000))
    assert target.buckets() > 8
    plan = target.merged(batch(spark, 2, 50))._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin"):]
    side = join[: join.index("Scan ExistingRDD")]
    scan = side.index("FileScan parquet")
    assert "Exchange" not in side[:scan] and "Bucketed: true" in side
    assert re.search(r"SelectedBucketsCount: (\d+) out of \1", side)


def test_buckets_follow_the_size(spark, target):
    target.load(spark.createDataFrame([], schemas.TARGET), batch(spark, 1, 5))
    few = target.buckets()
    target.merge(batch(spark, 2, 4000, ids=3000))
    assert target.buckets() > few
    assert target.read().count() == target.read().select("id").distinct().count()


def test_a_merge_that_fails_leaves_the_target(spark, target):
    target.load(spark.createDataFrame([], schemas.TARGET), batch(spark, 1, 20))
    before = rows(target.read())
    broken = batch(spark, 2, 20).selectExpr("id", "if(seq > 0, raise_error('made up'), '') as content", "seq")
    with pytest.raises(Exception, match="made up"):
        target.merge(broken)
    assert rows(target.read()) == before


def test_empty_tables(spark, target):
    nothing = spark.createDataFrame([], INCOMING)
    target.load(spark.createDataFrame([], schemas.TARGET), nothing)
    target.merge(nothing)
    assert target.buckets() == LEAST_BUCKETS and target.read().collect() == []
