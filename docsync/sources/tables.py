"""Declared-schema readers for a folder of Parquet tables (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docsync import schemas
from docsync.sources.snapshots import is_folder

# What a micro-batch reads at most of a backlog.
BATCH_BYTES = 1 << 30


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    return spark.read.schema(schema or schemas.TABLES[name]).parquet(
        table_path(tables_dir, name)
    )


def read_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """Read the files of one table in ``tables_dir`` as a stream.

    If ``<name>.parquet`` is a folder, its part files are picked up as they
    arrive; otherwise files named ``<name>.parquet`` or ``<name>-*.parquet``
    are. The schema is declared, never inferred.

    A micro-batch takes the files that have arrived, up to ``max_bytes_per_trigger``
    or, if that is given, ``max_files_per_trigger``. Each has a cost of its own,
    so a backlog of many small files is taken in few batches.
    """
    reader = spark.readStream.schema(schema or schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    reader = reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
    return reader.parquet(tables_dir.rstrip("/"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy work (tokenizing) enough tasks.

    A scan of a file with few row groups yields few tasks; in that case the
    rows are spread round-robin over the cluster's parallelism. A scan that
    already has enough tasks is returned as it is, so large inputs pay no
    extra shuffle.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
