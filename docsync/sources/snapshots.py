"""Versioned Parquet tables for collections that are replaced as a whole.

Plain Parquet has no MERGE, DELETE or in-place overwrite of a table being read,
so a changed table is written as a new version folder ``<root>/version-N-<attempt>``.
Spark's committer writes ``_SUCCESS`` last, which marks the version as
published; readers take the highest published version. Every attempt has a
folder of its own, so what a failed write leaves behind never counts. A store may start from
a read-only ``base`` table (version 0) that is never copied. One writer per
store is assumed.

Append-only tables (logs, quarantines, appended postings) write each batch to
its own ``<root>/batch=<key>`` folder in overwrite mode, so a replayed batch
replaces its own output instead of adding a copy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^version-(\d+)-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def committed_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders ``<root>/<prefix>*`` that hold a ``_SUCCESS``
    marker, found with one glob instead of one call per folder (which adds
    up on object stores with many folders)."""
    fs, jpath = _fs(spark, f"{root}/{prefix}*/_SUCCESS")
    found = fs.globStatus(jpath)
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName() for st in found)


def published_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of each published version under ``root``."""
    names = committed_children(spark, root, "version-")
    return {int(m[1]): f"{root}/{m[0]}" for m in map(_VERSION.match, names) if m}


def new_version_path(root: str, version: int) -> str:
    """A folder that no other attempt at writing this version uses."""
    return f"{root}/version-{version:08d}-{uuid.uuid4().hex[:12]}"


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class SnapshotStore:
    """A table published as whole versions; see the module docstring."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        base: str | None = None,
        partition_by: list[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self.partition_by = partition_by or []

    def latest_version(self) -> int:
        return max(published_versions(self.spark, self.root), default=0)

    def exists(self) -> bool:
        return self.latest_version() > 0 or (
            self.base is not None and path_exists(self.spark, self.base)
        )

    def read(self, version: int | None = None) -> DataFrame:
        published = published_versions(self.spark, self.root)
        v = max(published, default=0) if version is None else version
        if v == 0:
            if self.base is not None and path_exists(self.spark, self.base):
                return self.spark.read.schema(self.schema).parquet(self.base)
            return empty(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(published[v])
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])

    def publish(self, df: DataFrame, max_records_per_file: int | None = None) -> int:
        """Write ``df`` as the next version and return its number."""
        version = self.latest_version() + 1
        writer = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).write
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.mode("errorifexists").parquet(new_version_path(self.root, version))
        return version

    def clear(self) -> int:
        """Publish an empty version that keeps the schema."""
        return self.publish(empty(self.spark, self.schema))


class AppendTable:
    """An append-only table whose batches are replaced, never duplicated."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, base: str | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base

    def append(self, df: DataFrame, key: str) -> None:
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema]
        # Texts take about a third less room in this format than in Spark's default.
        df.select(*cols).write.mode("overwrite").option("compression", "zstd").parquet(
            f"{self.root}/batch={key}")

    def batches(self) -> list[str]:
        """Folders of the finished batches."""
        return committed_children(self.spark, self.root, "batch=")

    def read(self, without: str | None = None) -> DataFrame:
        """All rows, but for those of the batch ``without``."""
        parts = []
        if self.base is not None and path_exists(self.spark, self.base):
            parts.append(self.spark.read.schema(self.schema).parquet(self.base))
        done = [name for name in self.batches() if name != f"batch={without}"]
        if done:
            paths = [f"{self.root}/{n}" for n in done]
            parts.append(self.spark.read.schema(self.schema).parquet(*paths))
        if not parts:
            return empty(self.spark, self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class LiveTable:
    """A table that takes cheap appends and occasional rewrites.

    The current state is the latest snapshot plus the batches appended since
    it was published. Appends write only the new rows; a delete or clear
    publishes a new snapshot, after which appends go to a fresh folder.

    ``combine(snapshot, appended)`` says what appended rows do to the snapshot;
    by default they are added to it. It must give the same result when rows are
    combined again, in any order and grouping. Then a table of any size takes small
    batches at their own cost, and every ``fold_after`` batches are folded into a
    new snapshot."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 base: str | None = None, partition_by: list[str] | None = None,
                 combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                 fold_after: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.combine = combine
        self.fold_after = fold_after
        self.store = SnapshotStore(spark, f"{self.root}/snapshots", schema, base, partition_by)

    def _appends(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/appends/version-{self.store.latest_version():08d}",
                           self.schema)

    def exists(self) -> bool:
        return self.store.exists() or bool(self._appends().batches())

    def read(self) -> DataFrame:
        appends = self._appends()
        if self.combine is None:
            return self.store.read().unionByName(appends.read())
        return self.combine(self.store.read(), appends.read()) if appends.batches() else self.store.read()

    def append(self, df: DataFrame, key: str) -> None:
        appends = self._appends()
        appends.append(df, key)
        if self.combine is not None and len(appends.batches()) >= self.fold_after:
            self.fold()

    def fold(self) -> int:
        """Publish the current state as a snapshot of its own."""
        return self.store.publish(self.read())

    def replace(self, df: DataFrame) -> int:
        return self.store.publish(df)

    def clear(self) -> int:
        return self.store.clear()
