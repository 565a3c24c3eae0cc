"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A text is a weighted set of five-word shingles. A shingle that occurs n times
weighs 2 - 1 / n: more than a single one, yet a line repeated a hundred times does
not outweigh the rest of the text. ProbMinHash lets every shingle arrive at random times, at a
rate equal to its weight, each time in a random register; a register keeps the
shingle that came first. Two texts agree in a register with their probability
Jaccard similarity. A text's shingles stop arriving once no register can still
change, so that the work is near the number of shingles, not shingles times
registers.

Texts with equal words are one node from the start, so that thousands of
copies cost no more than one. Only nodes that agree on a band of registers with some
other node go on. Two sets with a similarity of 0.8 have one of their rarest shingles
in common: the first fifth of each, in order of how many nodes hold a shingle. So only
nodes that share such a rare shingle are candidates, which leaves out texts that merely
quote the same passage.

In the first turn the node with the most company leads every group of candidates:
in a group of edited copies that is their original. In later turns twice as many lead as
in the turn before: those with the most links so far, and those with the fewest, such as
strays among the copies. A leader is compared, by the exact Jaccard similarity of the
shingle sets, with all candidates that are not in its group yet. Links are joined to
groups by repeated relabelling in Spark, and a rare shingle is finished once its nodes
are in one group. So all candidates are compared or already in one group, and a
group of n copies costs about n comparisons, not n * n.

Edge cases: texts without a word (null, empty, blank) are alone in their group;
a text of one to four words is one shingle; rows that repeat fall into one
group; null ids are kept, and do not become a group's id while it has another;
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.word_arrays import (
    Texts,
    Words,
    distinct_per_document,
    mix,
    split_words,
    text_slices,
    windows,
)
from docsync.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair with a similarity of 0.8 meets in a band with probability 0.997, one
# of 0.85 with 0.99996, and one of 0.4, such as texts that share a passage, with 0.02.
BANDS = 32
BAND_ROWS = 8
REGISTERS = BANDS * BAND_ROWS

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every shingle; a shorter text is one shingle."""
    value, at = windows(words, SHINGLE_WORDS)
    document = words.document[at]
    count = words.counts()
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = sequence_hashes(words)[short]
    return np.append(document, short), np.append(value, whole)


def sequence_hashes(words: Words) -> np.ndarray:
    """One hash for all words of each document in order."""
    place = np.arange(len(words.hash)) - words.bounds[words.document]
    total = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(mix(words.hash + (place + 1).astype(np.uint64) * _ODD), out=total[1:])
    return mix(total[words.bounds[1:]] - total[words.bounds[:-1]])


def signatures(
    document: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int
) -> np.ndarray:
    """ProbMinHash registers (documents x REGISTERS) of weighted elements."""
    first = np.full(documents * REGISTERS, np.inf)
    winner = np.zeros(documents * REGISTERS, np.uint64)
    time = np.zeros(len(element))
    alive, drawn, draw = np.arange(len(element)), 0, 1
    while len(alive):
        step = np.arange(drawn + 1, drawn + draw + 1, dtype=np.uint64) * _ODD
        random = mix(element[alive, None] + step)
        gap = -np.log(((random >> np.uint64(11)) + 0.5) * 2.0**-53) / weight[alive, None]
        arrival = time[alive, None] + np.cumsum(gap, 1)
        time[alive] = arrival[:, -1]
        register = ((random & np.uint64(2047)) * np.uint64(REGISTERS)) >> np.uint64(11)
        register = (register.astype(np.int64) + document[alive, None] * REGISTERS).ravel()
        arrival = arrival.ravel()
        np.minimum.at(first, register, arrival)
        won = np.flatnonzero(first[register] == arrival)
        winner[register[won]] = element[alive[won // draw]]
        open_, which = np.unique(document[alive], return_inverse=True)
        last = first.reshape(documents, REGISTERS)[open_].max(1)
        alive = alive[time[alive] < last[which]]
        drawn += draw
        draw = min(256, max(draw, drawn))
    return winner.reshape(documents, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band."""
    parts = registers.reshape(len(registers), BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64) * _ODD + np.zeros((len(registers), 1), np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * _ODD + parts[:, :, k])
    return key.view(np.int64)


def _fingerprints(documents: DataFrame) -> DataFrame:
    """``node`` (a hash of all words in order; null without words), ``size``
    (distinct shingles) and band keys."""

    def run(batches):
        for texts in text_slices(batches):
            words = split_words(texts)
            document, element = shingles(texts, words)
            document, element, count = distinct_per_document(document, element)
            weight = 2 - 1 / count
            keys = band_keys(signatures(document, element, weight, len(texts)))
            none = words.counts() == 0
            node = pa.array(sequence_hashes(words).view(np.int64), mask=none)
            bounds = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
            bands = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel()))
            size = pa.array(np.bincount(document, minlength=len(texts)))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), texts.rows.column("text_key"), node, size, bands],
                names=["doc_id", "text_key", "node", "size", "bands"],
            )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id {key}, text_key long, node long, size long, bands array<long>"
    )


def _shingle_sets(documents: DataFrame) -> DataFrame:
    """Sorted distinct shingles of each text, cut to 32 bits: two shingles are
    taken for one with a chance of a text's length in four billion."""

    def run(batches):
        for texts in text_slices(batches):
            words = split_words(texts)
            document, element = shingles(texts, words)
            document, element, _ = distinct_per_document(
                document, mix(element) & np.uint64(0xFFFFFFFF << 32)
            )
            parts = np.split((element >> np.uint64(32)).astype(np.uint32),
                             np.searchsorted(document, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("node"), pa.array([np.sort(x).tobytes() for x in parts], pa.binary())],
                names=["node", "shingles"],
            )

    return documents.select("node", "text").mapInArrow(run, "node long, shingles binary")


def _similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """(node, leader, similar) from pairs with both shingle sets."""

    def run(batches):
        for batch in batches:
            found = []
            last, right = None, None
            for a, b in zip(batch.column("a"), batch.column("b")):
                left = np.frombuffer(a.as_py(), np.uint32)
                other = b.as_py()
                if other != last:
                    last, right = other, np.frombuffer(other, np.uint32)
                both = len(np.intersect1d(left, right, assume_unique=True))
                found.append(both >= similarity * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("leader"), pa.array(found, pa.bool_())],
                names=["node", "leader", "similar"],
            )

    return pairs.select("node", "leader", "a", "b").mapInArrow(
        run, "node long, leader long, similar boolean"
    )


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``size``, ``shingle`` and ``reach``: the rarest shingles of each set, of
    which two sets with this similarity share one. Shingles that no other set has are
    left out, but take their place in the order.

    If the first shingle that two sets share stands at some place, they can share no
    more than what follows it. ``reach`` is the largest set that could still be similar; two
    sets must reach each other's size."""

    def run(batches):
        for batch in batches:
            size = pc.binary_length(batch.column("shingles")).to_numpy() // 4
            values = [np.frombuffer(x.as_py(), np.int32) for x in batch.column("shingles")]
            row = np.repeat(np.arange(len(size)), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(row)), pa.array(size[row].astype(np.int32)),
                 pa.array(np.concatenate(values))],
                names=["node", "size", "shingle"],
            )

    rows = sets.mapInArrow(run, "node long, size int, shingle int")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1")
    rows = rows.join(shared, "shingle")
    rarest = Window.partitionBy("node").orderBy("nodes", "shingle")
    of_node = Window.partitionBy("node")
    alone = F.col("size") - F.count("*").over(of_node)
    left = F.col("size") - (alone + F.row_number().over(rarest)) + 1
    reach = F.floor(left * (1 + similarity) / similarity - F.col("size") + 1e-6).alias("reach")
    rows = rows.select("node", "size", "shingle", "nodes", reach)
    smallest = F.min("size").over(Window.partitionBy("shingle"))
    rows = rows.where(F.col("reach") >= similarity * F.col("size") - 1e-6).withColumn("smallest", smallest)
    return rows.where("reach >= smallest").drop("smallest")


def find_groups(documents: DataFrame, texts: DataFrame, work: str, similarity: float) -> DataFrame:
    """Groups of similar texts: (node, root) of every text that has a partner.

    ``texts`` has one row per node: ``node``, ``bands`` and the ``doc_id`` and
    ``text_key`` of a document with that text."""
    spark = documents.sparkSession
    bands = texts.select("node", F.explode("bands").alias("band")).groupBy("band")
    # Of a band's nodes two are enough to say that it is shared.
    shared = bands.agg(F.count("*").alias("n")).where("n > 1").select("band")
    wanted = texts.select("*", F.explode("bands").alias("band")).join(shared, "band", "left_semi")
    wanted = wanted.groupBy("node").agg(
        F.any_value("doc_id").alias("of"), F.any_value("text_key").alias("key"))
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("key"))
    _shingle_sets(rows.join(wanted, same)).dropDuplicates(["node"]).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    company = F.sum("nodes").over(Window.partitionBy("node"))
    _rare_shingles(sets, similarity).select(
        "node", "size", "reach", "shingle", F.col("node").alias("root"), company.alias("links")
    ).write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")

    roots = spark.createDataFrame([], "node long, root long")
    compared = []
    while not entries.isEmpty():
        turn = len(compared)
        leaders = _leaders(entries, 2**turn, strays=turn > 0)
        pairs = entries.join(leaders, "shingle").where(
            (F.col("root") != F.col("leader_root"))
            & (F.col("size") <= F.col("leader_reach")) & (F.col("leader_size") <= F.col("reach"))
        )
        pairs = pairs.select("node", "leader").distinct()
        pairs = pairs.join(sets.withColumnRenamed("shingles", "a"), "node").join(
            sets.select(F.col("node").alias("leader"), F.col("shingles").alias("b")), "leader"
        )
        compared.append(f"{work}/compared-{turn}")
        _similar(pairs, similarity).write.parquet(compared[-1])
        new_links = spark.read.parquet(compared[-1]).where("similar").select("node", "leader")
        roots = components(new_links.union(roots), f"{work}/groups-{turn}")

        links = spark.read.parquet(*compared).where("similar")
        links = links.select(F.explode(F.array("node", "leader")).alias("node"))
        links = links.groupBy("node").agg(F.count("*").alias("links"))
        leads = leaders.select(F.col("leader").alias("node"), "shingle")
        rest = (
            entries.select("node", "size", "reach", "shingle").join(leads, ["node", "shingle"], "left_anti")
            .join(roots, "node", "left").join(links, "node", "left")
            .select("node", "size", "reach", "shingle", F.coalesce("root", "node").alias("root"),
                    F.coalesce("links", F.lit(0)).alias("links"))
        )
        rest.write.parquet(f"{work}/rest-{turn}")
        rest = spark.read.parquet(f"{work}/rest-{turn}")
        mixed = rest.groupBy("shingle").agg(F.min("root").alias("a"), F.max("root").alias("b"))
        entries = rest.join(mixed.where("a != b").select("shingle"), "shingle", "left_semi")
    return roots


def _leaders(entries: DataFrame, count: int, strays: bool) -> DataFrame:
    """The ``count`` nodes of each shingle with the most links, and with ``strays``
    also those with the fewest."""
    ranks = F.array(-F.col("links"), F.col("links")) if strays else F.array(-F.col("links"))
    order = Window.partitionBy("shingle", "end").orderBy("rank", "node")
    first = entries.select("*", F.posexplode(ranks).alias("end", "rank"))
    first = first.withColumn("place", F.row_number().over(order))
    return first.where(F.col("place") <= count).select(
        "shingle", F.col("node").alias("leader"), F.col("root").alias("leader_root"),
        F.col("size").alias("leader_size"), F.col("reach").alias("leader_reach"),
    ).distinct()


def components(links: DataFrame, work: str) -> DataFrame:
    """Groups of linked nodes: (node, root), root being the group's least node.

    Alternates between tying a node's larger neighbours and its smaller ones to
    its least neighbour, until every node hangs on its root. Each turn's links
    are written beside the shared folder ``work``.
    """
    spark = links.sparkSession

    def tied(edges: DataFrame) -> DataFrame:
        """Each node u (a) with neighbours (b): every b is tied to the least."""
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        joined = edges.join(least, "a")
        own = least.select(F.col("a").alias("b"), "m")
        return joined.select("b", "m").union(own).where("b != m").distinct()

    edges = links.select(F.greatest("node", "leader").alias("b"), F.least("node", "leader").alias("m"))
    mark, turn = None, 0
    while True:
        both = edges.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            edges.select(F.col("m").alias("a"), "b")
        )
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select("b", "m").distinct()
        small = tied(large.select(F.col("b").alias("a"), F.col("m").alias("b")))
        path = f"{work}-{turn}"
        small.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("b", "m").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("b").alias("node"), F.col("m").alias("root"))
        mark, turn = now, turn + 1


def group(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (xxhash64 of the text),
    ``group_id`` (the least id of its group), ``group_size`` and
    ``representative``, true for the rows of one document of each group."""
    spark = documents.sparkSession
    documents = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    work = new_work_dir(spark, "near-duplicates")
    _fingerprints(documents).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    texts = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("least"),
             F.any_value("size").alias("size"), F.any_value("bands").alias("bands"))
        .select("node", "size", "bands", "least.doc_id", "least.text_key")
    )
    roots = find_groups(documents, texts, work, similarity)
    member = rows.drop("size", "bands").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    groups = (
        member.where("root is not null")
        .groupBy("root")
        .agg(F.min(least).alias("least"), F.count("*").alias("group_size"))
    )
    is_least = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (
        F.col("text_key") == F.col("least.text_key")
    )
    alone = F.col("root").isNull()
    return member.join(groups, "root", "left").select(
        "doc_id",
        "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | is_least).alias("representative"),
    )


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``documents`` (with ``doc_id`` and ``text``) that represent
    their group. Rows that repeat stay once; texts without words all stay."""
    names = documents.columns
    kept = group(documents, similarity).where("representative")
    kept = kept.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__kept")).distinct()
    keyed = documents.withColumn("__key", F.xxhash64(F.col("text").cast("string")))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__kept"))
    return keyed.join(kept, same).dropDuplicates(["doc_id", "__key"]).select(*names)
