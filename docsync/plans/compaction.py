"""Folding a corpus's change history into a snapshot of documents and postings.

A document lives while no delete of its id has a greater seq. Each fold takes
the last snapshot and more changes, and writes the living documents and their postings
to a folder of its own; a one-row table names the folder that counts. It is
published last, so a stop midway leaves the earlier snapshot readable. Readers need no
delete marks. The latest delete of each id is kept beside the snapshot for the next
fold, so that changes may be folded in any order and grouping, and repeatedly.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync import schemas
from docsync.operators import index as I
from docsync.sources.snapshots import SnapshotStore, empty

DOCUMENTS = "seq long, id string, content string"


@dataclass
class IndexedCorpus:
    """The current snapshot: documents (seq, id, content), their postings, and the
    latest delete of each id."""

    documents: DataFrame
    postings: DataFrame
    deletes: DataFrame


class CompactedCorpus:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = SnapshotStore(spark, f"{self.root}/current", schemas.FOLDER)

    def read(self) -> IndexedCorpus | None:
        """The current snapshot, None before the first fold."""
        found = self.current.read().first()
        if found is None:
            return None
        read = self.spark.read
        return IndexedCorpus(
            read.schema(DOCUMENTS).parquet(f"{found.folder}/documents"),
            read.schema(schemas.POSTINGS).parquet(f"{found.folder}/postings"),
            read.schema(schemas.DELETES).parquet(f"{found.folder}/deletes"),
        )

    def fold(self, changes: DataFrame) -> None:
        """Publish the snapshot that results from more changes (``schemas.CHANGES``)."""
        old = self.read() or IndexedCorpus(
            self.spark.createDataFrame([], DOCUMENTS), empty(self.spark, schemas.POSTINGS),
            empty(self.spark, schemas.DELETES))
        folder = f"{self.root}/snapshot-{uuid.uuid4().hex}"
        deletes = changes.where("action = 'delete' and id is not null").select(
            "id", F.col("seq").alias("deleted_seq"))
        deletes.unionByName(old.deletes).groupBy("id").agg(
            F.max("deleted_seq").alias("deleted_seq")).write.parquet(f"{folder}/deletes")
        deletes = self.spark.read.parquet(f"{folder}/deletes")

        known = old.documents.select("seq")
        fresh = changes.where("action = 'append'").select("seq", "id", "content")
        fresh = _living(fresh.dropDuplicates(["seq"]).join(known, "seq", "left_anti"), deletes)
        kept = _living(old.documents, deletes)
        kept.unionByName(fresh).write.parquet(f"{folder}/documents")

        postings = old.postings.join(kept.select("seq"), "seq", "left_semi").select(*schemas.POSTINGS.names)
        postings = postings.unionByName(I.build_postings(fresh))
        order = ["field", "term", "seq"]
        postings.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("field").parquet(
            f"{folder}/postings")
        self.current.publish(self.spark.createDataFrame([(folder,)], schemas.FOLDER))


def _living(documents: DataFrame, deletes: DataFrame) -> DataFrame:
    """Documents without a later delete of their id."""
    joined = documents.join(deletes, "id", "left")
    alive = F.col("deleted_seq").isNull() | (F.col("deleted_seq") < F.col("seq"))
    return joined.where(alive).select("seq", "id", "content")
