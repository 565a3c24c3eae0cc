"""docsync: index, search and synchronize document collections with Spark.

The library turns a table of documents into an inverted index (postings and a
term dictionary), answers ranked exact-term searches, maintains the corpus
(append, delete, clear), and copies documents into a keyed target table with a
resumable, idempotent, term-driven sync that keeps an append-only log and a
quarantine of rejected rows. Everything is expressed with DataFrames and
Structured Streaming so that Catalyst plans the work.

Modules:
    sources     reading declared-schema tables, snapshot publishing, bulk export
    functions   column expressions: analysis (tokenizing) and relevance scoring
    operators   DataFrame-to-DataFrame transformations (index, search, merge, ...)
    plans       jobs that read, transform and write (sync runs, maintenance)
    streaming   Structured Streaming versions of the jobs
    jobs        one function per named job, taking (spark, tables_dir)
"""

__all__ = ["session", "schemas"]
