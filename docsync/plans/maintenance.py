"""Corpus maintenance: append, delete by id, clear, keeping the index in step.

The corpus and its index are ``LiveTable`` s: appends write only the new rows
and their postings; deletes publish new snapshots of both without the deleted
documents. The target and the sync log are never touched here, as in the
sync design: source deletes do not reach the target.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync import schemas
from docsync.operators import index as I
from docsync.operators.ordered import ordinal
from docsync.sources.snapshots import AppendTable, LiveTable, path_exists


# About 100 MB in memory.
BROADCAST_SEQS = 2_000_000


@dataclass
class Collection:
    """A corpus and its index, stored under one folder, with tombstones.

    Deletes either rewrite both tables at once (``delete_documents``) or, for
    frequent small deletes such as a stream of requests, only record the seqs
    of the deleted documents (``mark_deleted``); live reads leave those out
    and ``compact`` later rewrites both tables without them."""

    corpus: LiveTable
    index: LiveTable
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, corpus_base: str | None = None,
             index_base: str | None = None) -> Collection:
        # The index has no folder per field: Spark would sort all postings to write them.
        return cls(
            LiveTable(spark, f"{root}/corpus", schemas.ENTRIES, corpus_base),
            LiveTable(spark, f"{root}/index", schemas.POSTINGS, index_base),
            root.rstrip("/"),
        )

    def tombstones(self) -> AppendTable:
        """Seqs deleted since the corpus snapshot now published."""
        version = self.corpus.store.latest_version()
        return AppendTable(self.corpus.spark, f"{self.root}/tombstones/version-{version:08d}",
                           schemas.TOMBSTONES)

    def live_corpus(self) -> DataFrame:
        return self._living(self.corpus.read())

    def live_index(self) -> DataFrame:
        return self._living(self.index.read())

    def _living(self, rows: DataFrame) -> DataFrame:
        """The rows of documents that are not deleted. Up to ``BROADCAST_SEQS`` deleted
        seqs go to every task, so that the other rows need no shuffle."""
        tombstones = self.tombstones()
        if not tombstones.batches():
            return rows
        gone = tombstones.read()
        few = gone.count() <= BROADCAST_SEQS
        return rows.join(F.broadcast(gone) if few else gone, "seq", "left_anti").select(*rows.columns)


def new_documents(submissions: DataFrame, first_seq: int) -> DataFrame:
    """New corpus rows for submitted texts: one per distinct submission_id,
    with seq increasing with submission_id from ``first_seq``, and a fresh
    version-4 UUID. The ids are random, so the caller writes the rows once
    and reuses what was written."""
    subs = submissions.dropDuplicates(["submission_id"])
    numbered = ordinal(subs, ["submission_id"], out="__n")
    return numbered.select(
        "submission_id",
        (F.lit(first_seq) + F.col("__n") - 1).cast("long").alias("seq"),
        F.expr("uuid()").alias("id"),
        "content",
        F.lit("add").alias("via"),
        F.col("submitted_at").alias("written_at"),
    )


def staging_key(submissions: DataFrame, corpus: DataFrame) -> str:
    """A folder name that the same submissions to the same corpus share, so
    that adding them again finds the ids they were given."""
    digest = F.sum(F.xxhash64(*submissions.columns).cast("decimal(38,0)"))
    rows, total = submissions.distinct().agg(F.count("*"), digest).first()
    top = corpus.agg(F.max("seq")).first()[0]
    return f"add-{rows}-{total or 0}-{top or 0}"


def add_documents(coll: Collection, submissions: DataFrame, staging: str) -> DataFrame:
    """Append submitted texts as new documents and index them.

    The new rows are written to ``staging`` first, so their random ids are
    fixed before the corpus and the index refer to them. A retry with the
    same ``staging`` folder reuses the staged rows and ids, and the appends,
    keyed by that folder, replace their own earlier output. Returns the
    staged rows (with submission_id)."""
    spark = submissions.sparkSession
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        top = coll.corpus.read().agg(F.max("seq").alias("m")).collect()[0]["m"]
        first_seq = (top if top is not None else 0) + 1
        new_documents(submissions, first_seq).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    key = staging.rstrip("/").rsplit("/", 1)[-1]
    coll.corpus.append(staged.drop("submission_id"), key)
    coll.index.append(I.build_postings(staged), key)
    return staged


def delete_documents(coll: Collection, ids: DataFrame) -> tuple[int, int]:
    """Delete every document whose id equals one of ``ids`` exactly, with its
    postings. Null ids match nothing; repeated ids act once. Returns the
    snapshot versions of the corpus and the index."""
    mark_deleted(coll, ids, f"delete-{uuid.uuid4().hex[:12]}")
    return compact(coll)


def mark_deleted(coll: Collection, ids: DataFrame, key: str) -> None:
    """Record the documents whose id equals one of ``ids`` exactly as
    deleted. Only (seq, id) of the corpus is read and only the matching seqs
    are written, so a small batch of requests stays cheap; writing under
    ``key`` again replaces that batch, so a replay is harmless."""
    wanted = ids.where(F.col("id").isNotNull()).select("id").distinct()
    gone = coll.corpus.read().select("seq", "id").join(wanted, "id", "left_semi").select("seq")
    coll.tombstones().append(gone, key)


def compact(coll: Collection) -> tuple[int, int]:
    """Rewrite the corpus and the index without the tombstoned documents, and
    return the snapshot versions of both.
    The index goes first, while the tombstones still apply to it; the new
    corpus snapshot then starts with no tombstones."""
    v_index = coll.index.replace(coll.live_index())
    v_corpus = coll.corpus.replace(coll.live_corpus())
    return v_corpus, v_index


def clear(coll: Collection) -> None:
    """Remove every document and posting, keeping both tables and schemas."""
    coll.index.clear()
    coll.corpus.clear()
