"""A keyed target stored as one of Spark's bucketed tables.

Rows lie in buckets by the hash of ``id``, so that a merge shuffles the incoming
rows only: each task joins one bucket with the new rows that belong there and
writes that bucket anew. The number of buckets follows the size of the texts; when
it changes, that one merge deals all rows out again.

Each merge writes a table of its own and then points the view ``name`` at it. The
view is what readers use, and replacing it is the moment of publication: a merge
that stops before leaves the target as it was. Earlier tables stay as they are,
for readers that still use them, until their owner drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docsync.operators import merge as M

BUCKET_BYTES = 512 << 20
LEAST_BUCKETS = 8  # so that small targets are also written by several tasks
_TEXT_BYTES = "sum(coalesce(octet_length(id), 0L) + coalesce(octet_length(content), 0L))"


class BucketedTarget:
    """The target ``name`` (id, title, content, seq; unique on id), with its files
    in new folders under ``root``. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, name: str, root: str, bucket_bytes: int = BUCKET_BYTES):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.bucket_bytes = bucket_bytes

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _noted(self, key: str) -> int:
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{key}')").first()["value"])

    def buckets(self) -> int:
        return self._noted("buckets")

    def _buckets_for(self, text_bytes: int) -> int:
        """The power of two that keeps a bucket's texts within ``bucket_bytes``, up to
        the most buckets that the session allows."""
        most = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        wanted = 1 << max(0, -(-text_bytes // self.bucket_bytes) - 1).bit_length()
        return min(max(wanted, LEAST_BUCKETS), 1 << (most.bit_length() - 1))

    def load(self, rows: DataFrame, incoming: DataFrame) -> None:
        """Publish ``rows``, a target from elsewhere, with ``incoming`` merged in."""
        merged = M.upsert(rows, incoming)
        texts = rows.select("id", "content").unionByName(incoming.select("id", "content"))
        buckets = self._buckets_for(_size(texts))
        self._publish(merged.repartition(buckets, "id"), buckets)

    def merge(self, incoming: DataFrame) -> None:
        """Merge ``incoming`` (id, content, seq) by the rules of ``merge.upsert``."""
        now = self.buckets()
        wanted = self._buckets_for(self._noted("text_bytes") + _size(incoming))
        merged = self.merged(incoming)
        if now < wanted or now > 4 * wanted:
            self._publish(merged.repartition(wanted, "id"), wanted)
        else:
            self._publish(merged, now)

    def merged(self, incoming: DataFrame) -> DataFrame:
        """The target with ``incoming`` merged in, every bucket where it was."""
        latest = M.latest(incoming).repartition(self.buckets(), "id")
        return M.upsert_latest(self.read(), latest)

    def _publish(self, rows: DataFrame, buckets: int) -> None:
        table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        seen = Observation()
        (rows.observe(seen, F.expr(_TEXT_BYTES).alias("text_bytes"))
         .write.bucketBy(buckets, "id").sortBy("id")
         .option("path", f"{self.root}/{table}").saveAsTable(table))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} "
            f"TBLPROPERTIES ('buckets' = '{buckets}', 'text_bytes' = '{seen.get['text_bytes'] or 0}') "
            f"AS SELECT id, title, content, seq FROM {table}")


def _size(rows: DataFrame) -> int:
    return rows.agg(F.expr(_TEXT_BYTES)).first()[0] or 0
