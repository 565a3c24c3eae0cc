"""Inverted index: analyzed documents, postings, term dictionary, recovery.

Postings hold one row per (field, term, document) with the term frequency, the
document's length in that field and the token positions. Field ``content`` is
analyzed (see ``docsync.functions.analysis``); field ``id`` indexes the whole
id verbatim as one token. A document is an entries row, keyed by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions import analysis as A

CONTENT = "content"
ID = "id"

# Text whose postings one range of a written index holds: they are sorted in memory.
RANGE_BYTES = 16 << 20


def analyze(entries: DataFrame, text_col: str = CONTENT, max_tokens: int = A.MAX_TOKENS,
            keep: tuple[str, ...] = ("seq", "id"), profile: str = "simple") -> DataFrame:
    """Add ``tokens`` (indexed tokens, in position order) and ``n_raw`` (the
    token count before the limit). One row per input row. ``profile`` is
    ``simple`` (the default) or ``classic``."""
    staged = entries.select(*keep, A.PROFILES[profile](text_col).alias("__all"))
    return staged.select(
        *keep,
        A.capped("__all", max_tokens).alias("tokens"),
        F.size("__all").alias("n_raw"),
    )


def content_token_rows(analyzed: DataFrame) -> DataFrame:
    """One row per indexed token: seq, term, pos, doc_len."""
    # The outer form keeps Spark from inferring a size(tokens) > 0 filter
    # below the generator, which would evaluate the tokenizer twice.
    return analyzed.select(
        "seq",
        F.size("tokens").alias("doc_len"),
        F.posexplode_outer("tokens").alias("pos", "term"),
    ).where(F.col("term").isNotNull())


def content_postings(analyzed: DataFrame) -> DataFrame:
    """Postings of field content from analyzed documents.

    They are formed inside each document's row, so no posting is shuffled: the tokens are
    sorted, and each run of equal tokens becomes one posting."""
    tokens = F.transform("tokens", lambda t, i: F.struct(t.alias("term"), i.alias("pos")))
    staged = analyzed.select("seq", F.size("tokens").alias("doc_len"), F.sort_array(tokens).alias("__s"))
    starts = F.filter(
        F.transform("__s", lambda x, i: F.when(
            (i == 0) | (x["term"] != F.get("__s", i - 1)["term"]), i)),
        lambda i: i.isNotNull())

    def posting(start, n):
        end = F.coalesce(F.get("__starts", n + 1), F.size("__s"))
        positions = F.transform(F.sequence(start, end - 1), lambda i: F.get("__s", i)["pos"])
        return F.struct(F.get("__s", start)["term"].alias("term"), positions.alias("positions"))

    # The outer form has the same reason as in ``content_token_rows``.
    rows = staged.withColumn("__starts", starts).select(
        "seq", "doc_len", F.explode_outer(F.transform("__starts", posting)).alias("p"))
    return rows.where(F.col("p").isNotNull()).select(
        F.lit(CONTENT).alias("field"), "p.term", "seq", F.size("p.positions").alias("tf"), "doc_len",
        "p.positions")


def id_postings(entries: DataFrame, id_col: str = ID) -> DataFrame:
    """Postings of field id: the whole id, verbatim, as one token at 0.
    Every row is already its own posting, so no aggregation is needed."""
    return entries.where(~A.is_blank(id_col)).select(
        F.lit(ID).alias("field"),
        F.col(id_col).alias("term"),
        "seq",
        F.lit(1).alias("tf"),
        F.lit(1).alias("doc_len"),
        F.array(F.lit(0)).alias("positions"),
    )


def build_postings(entries: DataFrame, fields: tuple[str, ...] = (CONTENT, ID),
                   only: DataFrame | None = None) -> DataFrame:
    """Postings of the given fields, as one DataFrame.

    ``only`` (field, term) restricts them to some terms. AQE broadcasts it when it is small."""
    parts = []
    if CONTENT in fields:
        parts.append(content_postings(analyze(entries)))
    if ID in fields:
        parts.append(id_postings(entries))
    if only is not None:
        parts = [p.join(only.select("field", "term").distinct(), ["field", "term"], "left_semi").select(*p.columns)
                 for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_postings(entries: DataFrame, path: str, n_partitions: int | None = None,
                   fields: tuple[str, ...] = (CONTENT, ID)) -> None:
    """Write the index partitioned by field and ordered by term.

    Each field is written to ``<path>/field=<name>``. Content token rows are
    range-partitioned on (term, seq) and aggregated in place, so the
    inversion costs exactly one shuffle (the aggregation keys include the
    range keys, so no second exchange is planned); a hot term spans several
    ranges because seq is part of the range key. There are more ranges than shuffle
    partitions if the corpus is large (``RANGE_BYTES``). Each file then covers a
    narrow, sorted term range, and its min/max statistics let a cursor filter
    (``term > c``) skip whole files."""
    spark = entries.sparkSession
    n = n_partitions
    if n is None:
        text = entries.agg(F.sum(F.octet_length(CONTENT))).first()[0] or 0 if CONTENT in fields else 0
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text // RANGE_BYTES)
    root = path.rstrip("/")
    if CONTENT in fields:
        rows = content_token_rows(analyze(entries)).select("term", "seq", "doc_len", "pos")
        content = (
            rows.repartitionByRange(n, "term", "seq")
            .groupBy("term", "seq", "doc_len")
            .agg(
                F.count("*").cast("int").alias("tf"),
                F.array_sort(F.collect_list("pos")).alias("positions"),
            )
            .select("term", "seq", "tf", F.col("doc_len").cast("int").alias("doc_len"),
                    "positions")
            .sortWithinPartitions("term", "seq")
        )
        content.write.mode("errorifexists").parquet(f"{root}/field={CONTENT}")
    if ID in fields:
        ids = id_postings(entries).drop("field").repartitionByRange(n, "term", "seq")
        ids.sortWithinPartitions("term", "seq").write.mode("errorifexists").parquet(
            f"{root}/field={ID}")


def read_postings(spark, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select("field", "term", "seq", "tf", "doc_len", "positions")


def term_dictionary(postings: DataFrame) -> DataFrame:
    """One row per field and term: doc_freq and total_tf."""
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("doc_freq"), F.sum("tf").cast("long").alias("total_tf")
    )


def content_term_stats(analyzed: DataFrame, with_total_tf: bool = True) -> DataFrame:
    """Content terms with doc_freq (and total_tf) straight from analyzed rows.

    Each document contributes its sorted tokens, flagging the first copy of
    each term, so one map-side-combined aggregation gives both counts: the
    shuffle carries at most one row per term per task, however hot a term is.
    """
    if not with_total_tf:
        return (
            analyzed.select(F.explode_outer(F.array_distinct("tokens")).alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("term")
            .agg(F.count("*").alias("doc_freq"))
        )
    staged = analyzed.select(F.array_sort("tokens").alias("__s"))
    rows = staged.select("__s", F.posexplode_outer("__s").alias("__p", "term")).where(
        F.col("term").isNotNull()
    )
    first = F.coalesce(F.get("__s", F.col("__p") - 1) != F.col("term"), F.lit(True))
    return rows.groupBy("term").agg(
        F.sum(first.cast("long")).alias("doc_freq"), F.count("*").alias("total_tf")
    )


def id_term_stats(entries: DataFrame) -> DataFrame:
    """Id terms with doc_freq and total_tf: rows carrying that exact id."""
    return (
        entries.where(~A.is_blank(ID))
        .groupBy(F.col(ID).alias("term"))
        .agg(F.count("*").alias("doc_freq"))
        .withColumn("total_tf", F.col("doc_freq"))
    )


def dictionary(entries: DataFrame) -> DataFrame:
    """Term dictionary of both fields without materializing postings."""
    content = content_term_stats(analyze(entries)).select(
        F.lit(CONTENT).alias("field"), "term", "doc_freq", "total_tf"
    )
    ids = id_term_stats(entries).select(F.lit(ID).alias("field"), "term", "doc_freq", "total_tf")
    return content.unionByName(ids)


def recover_field(postings: DataFrame, field: str = CONTENT) -> DataFrame:
    """Rebuild a field's text from its postings: tokens in position order,
    joined by single spaces. One group holds one document's tokens, so a
    group never exceeds the token limit."""
    tokens = postings.where(F.col("field") == field).select(
        "seq", F.explode("positions").alias("pos"), "term"
    )
    return tokens.groupBy("seq").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("pos", "term"))), lambda x: x["term"]
            ),
            " ",
        ).alias("text")
    )


def document_profile(analyzed: DataFrame) -> DataFrame:
    """Per document: n_tokens, n_distinct, over_cap and head (first five)."""
    return analyzed.select(
        "seq",
        F.size("tokens").cast("int").alias("n_tokens"),
        F.size(F.array_distinct("tokens")).cast("int").alias("n_distinct"),
        (F.col("n_raw") > A.MAX_TOKENS).alias("over_cap"),
        F.when(F.size("tokens") > 0, F.array_join(F.slice("tokens", 1, 5), " ")).alias("head"),
    )


def top_terms(stats: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms with the highest doc_freq (ties by term), ranked."""
    top = stats.orderBy(F.desc("doc_freq"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("doc_freq"), F.asc("term"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "term", "doc_freq", "total_tf"
    )
