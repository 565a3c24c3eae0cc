"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The corpus: one row per appended document; ids may repeat.
ENTRIES = _schema(
    ("seq", LongType()),
    ("id", StringType()),
    ("content", StringType()),
    ("via", StringType()),
    ("written_at", TimestampNTZType()),
)

# The keyed target collection; unique on id; seq is the source version.
TARGET = _schema(
    ("id", StringType()),
    ("title", StringType()),
    ("content", StringType()),
    ("seq", LongType()),
)

SEARCHES = _schema(
    ("query_id", LongType()),
    ("field", StringType()),
    ("text", StringType()),
    ("top_k", IntegerType()),
    ("asked_at", TimestampNTZType()),
)

REMOVALS = _schema(
    ("removal_id", LongType()),
    ("id", StringType()),
    ("requested_at", TimestampNTZType()),
)

SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("content", StringType()),
    ("submitted_at", TimestampNTZType()),
)

# The append-only sync log: one row per batch of a run, or per reset.
SYNC_LOG = _schema(
    ("log_id", LongType()),
    ("job", StringType()),
    ("run_id", LongType()),
    ("batch_id", LongType()),
    ("low_term", StringType()),
    ("high_term", StringType()),
    ("n_rows", LongType()),
    ("n_rejected", LongType()),
    ("status", StringType()),
    ("logged_at", TimestampNTZType()),
)

SYNC_JOBS = _schema(
    ("job", StringType()),
    ("target", StringType()),
    ("field", StringType()),
    ("batch_size", IntegerType()),
    ("max_batches", IntegerType()),
    ("created_at", TimestampNTZType()),
)

# Inverted index: one row per field, term and document.
POSTINGS = _schema(
    ("field", StringType()),
    ("term", StringType()),
    ("seq", LongType()),
    ("tf", IntegerType()),
    ("doc_len", IntegerType()),
    ("positions", ArrayType(IntegerType())),
)

TERMS = _schema(
    ("field", StringType()),
    ("term", StringType()),
    ("doc_freq", LongType()),
    ("total_tf", LongType()),
)

# Quarantine of documents a sync could not write.
REJECTS = _schema(
    ("job", StringType()),
    ("run_id", LongType()),
    ("batch_id", LongType()),
    ("seq", LongType()),
    ("id", StringType()),
    ("reason", StringType()),
)

# The change history of a corpus: appended documents and deletes by id.
CHANGES = _schema(
    ("seq", LongType()),
    ("action", StringType()),
    ("id", StringType()),
    ("content", StringType()),
    ("changed_at", TimestampNTZType()),
)

# What a keyed target knows of each id: its latest accepted document, and the
# latest delete, which also applies to documents that arrive later.
ID_STATE = _schema(
    ("id", StringType()),
    ("content", StringType()),
    ("seq", LongType()),
    ("deleted_seq", LongType()),
)

# The folder of the snapshot that counts.
FOLDER = _schema(("folder", StringType()))

# Latest delete of each id.
DELETES = _schema(("id", StringType()), ("deleted_seq", LongType()))

# How far a job has sent a growing corpus: every document up to sent_seq, and
# those up to partly_seq whose least term is not above partly_term.
SYNC_POSITIONS = _schema(
    ("job", StringType()),
    ("run_no", LongType()),
    ("sent_seq", LongType()),
    ("partly_seq", LongType()),
    ("partly_term", StringType()),
)

# Documents each sync run sent, accepted or not.
SENT = _schema(
    ("job", StringType()),
    ("run_id", LongType()),
    ("batch_id", LongType()),
    ("seq", LongType()),
    ("id", StringType()),
    ("first_term", StringType()),
    ("reason", StringType()),
    ("accepted", BooleanType()),
)

# Seqs of documents deleted but not yet compacted away.
TOMBSTONES = _schema(("seq", LongType()))

# Answers of streamed search requests.
ANSWERS = _schema(
    ("query_id", LongType()),
    ("n_hits", LongType()),
    ("best_seq", LongType()),
    ("best_id", StringType()),
)

CURSORS = _schema(("job", StringType()), ("cursor", StringType()))

# Running per-day counts emitted by a streaming aggregation, by epoch.
DAILY_COUNTS = _schema(("day", DateType()), ("n_docs", LongType()), ("epoch", LongType()))

# Summaries per day: documents that hold a term, and a sketch of all terms.
DAY_TERMS = _schema(("day", DateType()), ("term", StringType()), ("n_docs", LongType()))
DAY_SKETCHES = _schema(("day", DateType()), ("all_docs", LongType()), ("sketch", BinaryType()))

# What each step of a nightly cycle changed, and what it left.
CYCLE_STEPS = _schema(
    ("step_no", IntegerType()),
    ("step", StringType()),
    ("n_corpus", LongType()),
    ("n_target", LongType()),
    ("n_changed", LongType()),
)

# The quarantine of all jobs as it is kept: rejects with a line id and a time.
QUARANTINE = _schema(
    ("reject_id", LongType()),
    *((f.name, f.dataType) for f in REJECTS),
    ("rejected_at", TimestampNTZType()),
)

# Table name -> schema, for the tables a tables folder holds.
TABLES = {
    "rejects": QUARANTINE,
    "changes": CHANGES,
    "entries": ENTRIES,
    "target_docs": TARGET,
    "searches": SEARCHES,
    "removals": REMOVALS,
    "submissions": SUBMISSIONS,
    "sync_runs": SYNC_LOG,
    "sync_jobs": SYNC_JOBS,
}
