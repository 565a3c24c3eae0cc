"""Bulk index requests for loading a search server, as NDJSON text files.

Each document becomes two lines: an action ``{"index":{"_index":..., "_id":...}}``
and a body ``{"id":..., "content":...}`` (nulls written as JSON null; the
title is not sent). A document's two lines are written as one text record, so
the action is always directly followed by its body, and ``maxRecordsPerFile``
caps the documents per file, i.e. per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BULK_SIZE = 10_000

_NULLS = {"ignoreNullFields": "false"}


def bulk_lines(df: DataFrame, index_name: str) -> DataFrame:
    """One text record per document: action line, newline, body line."""
    action = F.to_json(
        F.struct(F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id")).alias("index")),
        _NULLS,
    )
    body = F.to_json(F.struct(F.col("id"), F.col("content")), _NULLS)
    return df.select(F.concat_ws("\n", action, body).alias("value"))


def write_bulk(df: DataFrame, path: str, index_name: str, size: int = BULK_SIZE) -> None:
    """Write NDJSON files of at most ``size`` documents each."""
    bulk_lines(df, index_name).write.option("maxRecordsPerFile", size).mode(
        "errorifexists"
    ).text(path)


def read_bulk(spark: SparkSession, path: str) -> DataFrame:
    """Parse written requests back: id, index_name, body_id, body_content.

    Action and body lines are told apart by their keys and paired on the id,
    which is unique in a keyed target."""
    return _paired(spark.read.text(path).where(F.length("value") > 0))


def _paired(lines: DataFrame) -> DataFrame:
    schema = "index struct<_index: string, _id: string>, id string, content string"
    parsed = lines.select(F.from_json("value", schema).alias("j"))
    actions = parsed.where(F.col("j.index").isNotNull()).select(
        F.col("j.index._id").alias("id"), F.col("j.index._index").alias("index_name")
    )
    bodies = parsed.where(F.col("j.index").isNull()).select(
        F.col("j.id").alias("body_id"), F.col("j.content").alias("body_content")
    )
    return actions.join(bodies, actions["id"] == bodies["body_id"], "left").select(
        "id", "index_name", "body_id", "body_content"
    )


def write_changes(df: DataFrame, path: str, index_name: str, size: int = BULK_SIZE) -> None:
    """Write NDJSON files of at most ``size`` actions each, from rows of id, action
    (``index`` or ``delete``) and content. A delete has no body."""
    named = F.struct(F.lit(index_name).alias("_index"), F.col("id").alias("_id"))
    delete = F.to_json(F.struct(named.alias("delete")), _NULLS).alias("value")
    indexed = bulk_lines(df.where("action = 'index'"), index_name)
    lines = indexed.unionByName(df.where("action = 'delete'").select(delete))
    lines.write.option("maxRecordsPerFile", size).mode("errorifexists").text(path)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Parse written actions back: id, action, index_name, body_id and body_content."""
    deleted = F.from_json("value", "delete struct<_index: string, _id: string>")["delete"]
    deletes = spark.read.text(path).select(deleted.alias("d")).where("d is not null")
    none = F.lit(None).cast("string")
    deletes = deletes.select(
        F.col("d._id").alias("id"), F.lit("delete").alias("action"), F.col("d._index").alias("index_name"),
        none.alias("body_id"), none.alias("body_content"))
    lines = spark.read.text(path).where(deleted.isNull())
    return _paired(lines).withColumn("action", F.lit("index")).unionByName(deletes)
