"""Corpus-level operators: scan, statistics, duplicates, versions, intake.

The corpus is a bag of entries rows keyed by ``seq``; appends never check for
an existing id, so one id can carry many rows. Ids always compare verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions import analysis as A
from docsync.operators import index as I
from docsync.operators.ordered import ordinal, running_totals

# The target collection refuses ids longer than this many UTF-8 bytes.
MAX_ID_BYTES = 512


def valid_id(col: str = "id"):
    """Ids a keyed target can hold: non-null and at most 512 UTF-8 bytes."""
    return F.col(col).isNotNull() & (A.utf8_bytes(col) <= MAX_ID_BYTES)


def to_entries(df: DataFrame, id_col: str | None, text_col: str, seq_col: str | None = None,
               via: str = "import", written_col: str | None = None) -> DataFrame:
    """Map any table to corpus rows (seq, id, content, via, written_at),
    dropping other columns.

    ``id_col`` and ``seq_col`` are taken as they are (the id cast to string).
    Without an id column each row gets a random UUID, and without a seq column
    a unique increasing number; both are random or placement-dependent, so
    write the result once before the index or a sync refers to it."""
    seq = F.col(seq_col).cast("long") if seq_col else F.monotonically_increasing_id()
    ident = F.col(id_col).cast("string") if id_col else F.expr("uuid()")
    written = (F.col(written_col).cast("timestamp_ntz") if written_col
               else F.lit(None).cast("timestamp_ntz"))
    return df.select(
        seq.alias("seq"), ident.alias("id"), F.col(text_col).cast("string").alias("content"),
        F.lit(via).alias("via"), written.alias("written_at"),
    )


def scan(entries: DataFrame) -> DataFrame:
    """Every live row with its 1-based ordinal by seq and the total count."""
    n_total = entries.count()
    ranked = ordinal(entries.select("seq", "id", "content"), ["seq"])
    return ranked.select(
        "seq", "id", "content", "ordinal", F.lit(n_total).cast("long").alias("n_total")
    )


def stats(entries: DataFrame) -> DataFrame:
    """One row: documents, documents with terms, ids, null ids, tokens, terms."""
    analyzed = I.analyze(entries)
    per_doc = analyzed.agg(
        F.count("*").alias("n_docs"),
        F.sum((F.size("tokens") > 0).cast("long")).alias("n_with_terms"),
        F.count_distinct("id").alias("n_ids"),
        F.sum(F.col("id").isNull().cast("long")).alias("n_null_ids"),
        F.sum(F.size("tokens").cast("long")).alias("n_tokens"),
    ).withColumn("__k", F.lit(1))
    vocab = (
        I.content_term_stats(analyzed, with_total_tf=False)
        .agg(F.count("*").alias("n_terms"))
        .withColumn("__k", F.lit(1))
    )
    out = per_doc.join(vocab, "__k")
    return out.select(
        F.col("n_docs").cast("long"),
        F.coalesce("n_with_terms", F.lit(0)).cast("long").alias("n_with_terms"),
        F.col("n_ids").cast("long"),
        F.coalesce("n_null_ids", F.lit(0)).cast("long").alias("n_null_ids"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.col("n_terms").cast("long"),
        F.when(F.col("n_with_terms") > 0, F.col("n_tokens") / F.col("n_with_terms"))
        .cast("double")
        .alias("avg_len"),
    )


def duplicate_ids(entries: DataFrame) -> DataFrame:
    """Ids carried by two or more rows, with distinct contents and seq range.

    Distinct contents are counted on a SHA-256 digest of the content, so the
    shuffle carries 32 bytes per row instead of the whole text."""
    digest = F.when(F.col("content").isNotNull(), F.unhex(F.sha2("content", 256)))
    return (
        entries.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(digest).alias("n_contents"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
        .where(F.col("n_rows") >= 2)
        .select("id", "n_rows", F.col("n_contents").cast("long"), "min_seq", "max_seq")
    )


def lifetimes(changes: DataFrame) -> DataFrame:
    """Per appended document of a change history: seq, id, added_at, and the first
    delete of its id after it: removed_by (its seq) and removed_at, both null while the
    document lives.

    Going through the history from its end, the last delete passed is the next
    one for every document of that id, so a running maximum finds it."""
    rows = changes.where("action in ('append', 'delete')").dropDuplicates(["seq"])
    delete = F.when(F.col("action") == "delete", F.struct((-F.col("seq")).alias("back"), "changed_at"))
    rows = rows.select("seq", (-F.col("seq")).alias("back"), "id", "action", "changed_at", delete.alias("delete"))
    found = running_totals(rows, ["back"], "delete", ["id"], agg="max", out="next")
    found = found.where("action = 'append'")
    known = F.when(F.col("id").isNotNull(), F.col("next"))
    return found.select(
        "seq", "id", F.col("changed_at").alias("added_at"), (-known["back"]).alias("removed_by"),
        known["changed_at"].alias("removed_at"))


def latest_versions(entries: DataFrame) -> DataFrame:
    """The newest row (greatest seq) of every valid id, and its row count.

    ``max_by`` combines map-side, so an id holding a tenth of the corpus is
    reduced to one row per task before the shuffle."""
    return (
        entries.where(valid_id())
        .groupBy("id")
        .agg(
            F.max_by(F.struct("seq", "content"), "seq").alias("w"),
            F.count("*").alias("n_versions"),
        )
        .select("id", F.col("w.seq").alias("seq"), F.col("w.content").alias("content"),
                "n_versions")
    )


def with_late_flag(entries: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add ``late``: written_at is more than ``lateness_seconds`` earlier than
    the greatest written_at among rows with a smaller seq (nulls ignored).
    The running maximum is computed range by range (see ``ordered``)."""
    staged = entries.select("seq", "id", "written_at")
    with_prev = running_totals(staged, ["seq"], "written_at", agg="max", out="prev_max")
    late = (
        F.col("written_at").isNotNull()
        & F.col("prev_max").isNotNull()
        & (
            F.expr("timestampdiff(MICROSECOND, written_at, prev_max)")
            > F.lit(lateness_seconds * 1_000_000)
        )
    )
    return with_prev.withColumn("late", late)


def daily_intake(entries: DataFrame, lateness_seconds: int = 86_400) -> DataFrame:
    """Rows, distinct ids and late rows per calendar day of written_at."""
    flagged = with_late_flag(entries, lateness_seconds)
    return (
        flagged.groupBy(F.to_date("written_at").alias("day"))
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct("id").alias("n_ids"),
            F.sum(F.col("late").cast("long")).alias("n_late"),
        )
        .select("day", "n_docs", F.col("n_ids").cast("long"),
                F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"))
    )


def conform(entries: DataFrame) -> DataFrame:
    """Shape rows to the target's declared schema; title is never filled."""
    return entries.select(
        "seq", "id", F.lit(None).cast("string").alias("title"), "content"
    )


def generate(spark, days: int, per_day: int, seed: int = 42) -> DataFrame:
    """A seeded generated corpus: ``days * per_day``
    rows, each with a UUID-shaped id and a six-digit number as content.

    ``id`` is md5('<seed>:id:<seq>') in 8-4-4-4-12 form and content is
    100000 + (first 8 hex digits of md5('<seed>:<seq>')) mod 900000."""
    base = spark.range(0, days * per_day).withColumnRenamed("id", "seq")
    h = F.md5(F.concat(F.lit(f"{seed}:id:"), F.col("seq").cast("string")))
    uuid = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
    word = F.md5(F.concat(F.lit(f"{seed}:"), F.col("seq").cast("string")))
    number = F.lit(100000) + F.pmod(F.conv(F.substring(word, 1, 8), 16, 10).cast("long"),
                                    F.lit(900000))
    return base.select(
        "seq",
        (F.col("seq") / F.lit(per_day)).cast("long").alias("day"),
        uuid.alias("id"),
        number.cast("string").alias("content"),
    )


def id_case_collisions(entries: DataFrame) -> DataFrame:
    """Groups of ids that differ only in letter case or surrounding white
    space. The keyed target compares ids verbatim, but a case-insensitive
    copy of it (or a loader that trims) would merge them.

    One row per folded id carried by two or more distinct verbatim ids:
    folded_id (lower-cased, trimmed), n_variants, n_rows, min_seq, max_seq.
    Partial aggregation keeps a hot id cheap."""
    folded = F.lower(F.regexp_replace("id", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return (
        entries.where(F.col("id").isNotNull())
        .groupBy(folded.alias("folded_id"))
        .agg(
            F.count_distinct("id").alias("n_variants"),
            F.count("*").alias("n_rows"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
        .where(F.col("n_variants") >= 2)
        .select("folded_id", F.col("n_variants").cast("long"), "n_rows", "min_seq", "max_seq")
    )
