"""How the sources of a corpus differ in their words, language by language.

A term's share of a group is ``1 + floor(10^9 * (count + 2) / (N + 2 * V))``: its
smoothed frequency among the group's N words, for the V terms that the language
keeps. Two shares p and q differ by ``floor((p - q)^2 / (p + q))``, a symmetric
chi-square distance; all of it is exact integer arithmetic.

What a term contributes depends on its counts alone, and most terms have small
counts. So terms are grouped into cells of equal (group count, language count) or
(count in one source, count in the other), the difference is evaluated once for each
cell, and a cell counts as often as it has terms. To rank a group's terms, cells of
equal difference are merged and taken from the greatest difference down until
their terms fill the list; only those cells are expanded into terms again, in
UTF-8 order.

Terms are runs of ASCII letters and of all characters beyond ASCII; A-Z count as
a-z. Edge cases: a null text, language or source counts as an empty one; a source
without terms is compared like any other; a language without kept terms differs
nowhere, so that its pairs have value 0 and it has no term rows; repeated rows count
as often as they occur; other columns are not read; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.word_arrays import (
    LOWER_BYTES,
    byte_classes,
    byte_strings,
    split_words,
    text_slices,
)
from docsync.session import new_work_dir

LEAST_DOCUMENTS = 10
SCALE = 1_000_000_000
# Text handled at once: more of it folds more repeated terms before the shuffle.
SLICE_BYTES = 4 << 20

TERM_CHARACTERS = byte_classes("".join(c for c in map(chr, range(128)) if not c.isalpha()))


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``documents`` and ``count`` from documents
    with columns ``lang``, ``source`` and ``text``."""

    def run(batches):
        for texts in text_slices(batches, most_bytes=SLICE_BYTES):
            words = split_words(texts, TERM_CHARACTERS, LOWER_BYTES)
            if not len(words.hash):
                continue
            # Terms and groups are numbered within the slice.
            terms, first, term = np.unique(words.hash, return_index=True, return_inverse=True)
            lang, source = (texts.rows.column(c).dictionary_encode() for c in ("lang", "source"))
            sources = len(source.dictionary)
            group_of = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
            document, value, count = _document_terms(words.document, term)
            cell = group_of[document] * len(terms) + value
            order = np.argsort(cell, kind="stable")
            cells, start = np.unique(cell[order], return_index=True)
            group_at, term_at = np.divmod(cells, len(terms))
            texts_of_terms = byte_strings(LOWER_BYTES[texts.data], words.start[first], words.end[first])
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(group_at // sources)),
                    source.dictionary.take(pa.array(group_at % sources)),
                    texts_of_terms.take(pa.array(term_at)),
                    pa.array(np.diff(np.append(start, len(cell)))),
                    pa.array(np.add.reduceat(count[order], start)),
                ],
                names=["lang", "source", "term", "documents", "count"],
            )

    counted = documents.mapInArrow(
        run, "lang string, source string, term string, documents long, count long"
    )
    return counted.groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count")
    )


def _document_terms(document: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (document, term) pairs with their counts."""
    key, count = np.unique((document << 32) | term, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, count


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths."""
    top = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + _floored(top, (total + 2 * terms).cast("decimal(20,0)"))


def difference(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / (p + q))``; shares are at most a billion and one, so
    that the square fits a long."""
    return _floored((p - q) * (p - q), p + q)


def _floored(top: Column, bottom: Column) -> Column:
    """The whole part of a quotient of numbers that are not negative."""
    return F.call_function("div", top, bottom)


def _groups(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Every (lang, source) with ``total`` and ``used`` (its kept words and terms),
    and its language's ``lang_total`` and ``terms``."""
    per_group = counts.groupBy("lang", "source").agg(
        F.sum("count").alias("total"), F.count("*").alias("used")
    )
    per_lang = counts.groupBy("lang").agg(
        F.sum("count").alias("lang_total"), F.count_distinct("term").alias("terms")
    )
    found = documents.select("lang", "source").distinct()
    found = found.join(per_group, ["lang", "source"], "left").join(per_lang, "lang", "left")
    return found.na.fill(0)


def source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source of the language) and
    ``value``, the differences summed over all kept terms.

    Terms that only one of two sources uses are never paired. Their part follows
    from each source's own cells, less the terms that both use."""
    one = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"),
                        F.col("used").alias("used_a"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"),
                          F.col("used").alias("used_b"))
    pairs = one.join(other, "lang").where("a < b")

    def p(count, side):
        return share(count, F.col(f"total_{side}"), F.col("terms"))

    none = F.lit(0).cast("long")
    both = (
        counts.select("lang", "term", F.col("source").alias("a"), F.col("count").alias("in_a"))
        .join(counts.select("lang", "term", F.col("source").alias("b"), F.col("count").alias("in_b")),
              ["lang", "term"])
        .where("a < b")
        .groupBy("lang", "a", "b", "in_a", "in_b").agg(F.count("*").alias("cell"))
    )
    in_a, in_b = p(F.col("in_a"), "a"), p(F.col("in_b"), "b")
    no_a, no_b = p(none, "a"), p(none, "b")
    of_both = (
        difference(in_a, in_b) - difference(in_a, no_b) - difference(no_a, in_b) + difference(no_a, no_b)
    )
    parts = [both.join(pairs, ["lang", "a", "b"]).select("lang", "a", "b", (of_both * F.col("cell")).alias("value"))]

    cells = counts.groupBy("lang", "source", "count").agg(F.count("*").alias("cell"))
    for side, away in (("a", "b"), ("b", "a")):
        own = cells.withColumnRenamed("source", side).join(pairs, ["lang", side])
        value = difference(p(F.col("count"), side), p(none, away)) * F.col("cell")
        parts.append(own.select("lang", "a", "b", value.alias("value")))
    unused = F.col("terms") - F.col("used_a") - F.col("used_b")
    neither = F.when(F.col("terms") > 0, difference(no_a, no_b) * unused).otherwise(0)
    parts.append(pairs.select("lang", "a", "b", neither.alias("value")))

    summed = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    summed = summed.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return summed.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value")


def distinctive_terms(counts: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term that the source uses more than its
    language does), ``value`` and ``rank``, to rank ``most``."""
    per_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    terms = counts.join(per_lang, ["lang", "term"]).select(
        "lang", "source", "term", "count", "lang_count")
    cell = ["lang", "source", "count", "lang_count"]
    cells = terms.groupBy(*cell).agg(F.count("*").alias("cell")).join(groups, ["lang", "source"])
    cells = (
        cells.withColumn("p", share(F.col("count"), F.col("total"), F.col("terms")))
        .withColumn("q", share(F.col("lang_count"), F.col("lang_total"), F.col("terms")))
        .where("p > q")
        .withColumn("value", difference(F.col("p"), F.col("q")))
    )
    # A value has one term at least, so the first ``most`` values are enough.
    down = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("cell").alias("cell"))
    values = values.withColumn("place", F.row_number().over(down)).where(F.col("place") <= most)
    earlier = F.sum("cell").over(down.rowsBetween(Window.unboundedPreceding, -1))
    values = values.withColumn("earlier", F.coalesce(earlier, F.lit(0))).where(F.col("earlier") < most)

    taken = cells.select(*cell, "value").join(values.drop("cell", "place"), ["lang", "source", "value"])
    ties = Window.partitionBy("lang", "source", "value").orderBy("term")
    found = terms.join(taken, cell).withColumn("tie", F.row_number().over(ties))
    found = found.where(F.col("tie") <= most).withColumn("rank", F.col("earlier") + F.col("tie"))
    return found.where(F.col("rank") <= most).select(
        "lang", "source", F.col("term").alias("item"), "value", F.col("rank").cast("int").alias("rank"))


def audit(
    documents: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    most_terms: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by
    value downwards, then by item). Part ``pair`` compares a source with every other
    of its language, part ``term`` lists its ``most_terms`` most distinctive terms.
    A language keeps the terms that ``least_documents`` of its documents hold."""
    spark = documents.sparkSession
    work = new_work_dir(spark, "source-divergence")
    documents = documents.select(*(
        F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
        for name, column in (("text", text_col), ("lang", lang_col), ("source", source_col))
    ))
    term_counts(documents).write.parquet(f"{work}/all")
    counts = spark.read.parquet(f"{work}/all")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("n"))
    kept = kept.where(F.col("n") >= least_documents).select("lang", "term")
    counts.join(kept, ["lang", "term"]).drop("documents").write.parquet(f"{work}/kept")
    counts = spark.read.parquet(f"{work}/kept")
    _groups(documents, counts).write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(counts, groups).withColumn("rank", F.row_number().over(order))
    terms = distinctive_terms(counts, groups, most_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(*columns))
