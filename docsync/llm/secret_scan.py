"""Secret scans: patterns of known secrets, and strings that look random.

Three patterns find values assigned to names like ``password``, access keys and
long hexadecimal numbers. Two character Markov models then judge every other
long token: one learned from random strings, one from ordinary identifiers
(``token_samples``), so that keys without a name before them are found too. A
token counts as a secret if the first makes it likelier than the second by
``LEAST_RATIO`` (natural logarithm) per character. Keys may hold slashes, as paths
do: a token with slashes is judged as a whole and, if that looks ordinary, by its
long parts.

Everything is SQL functions over whole texts. Positions count characters, ends
are exclusive; a span's kind is ``assign``, ``access``, ``hex`` or ``random``.

Edge cases: null text is empty and has no spans; rows that repeat get equal
results; without labelled tokens no token counts as random; an empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm import token_samples

_ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
_ACCESS = r"(AKIA[A-Z0-9]{16,})"
_HEX = r"([0-9a-f]{24,}+)"
_TOKEN = r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+)"
_PART = r"(?<![A-Za-z0-9+_-])([A-Za-z0-9+_-]{20,}+)"
KINDS = ("assign", "access", "hex", "random")

LEAST_RATIO = 0.5
# Characters that the models tell apart; all others are one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+_-"
_SIZE = len(ALPHABET) + 1
_LEAN = 20  # samples of a character that weigh as much as its overall share

_SPANS = "array<struct<start:int, stop:int, kind:int, value:string>>"


def _matches(text: Column, pattern: str, kind: int, value_group: int = 1) -> Column:
    """Spans of all matches, left to right: start, stop, kind and value.

    The pieces between the matches give their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    rows = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), found.alias("match"), values.alias("value")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, row: Column) -> Column:
        begin = done["at"] + F.length(row["before"])
        end = begin + F.length(row["match"])
        span = F.struct(begin.alias("start"), end.alias("stop"), F.lit(kind).alias("kind"),
                        row["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matched = F.filter(rows, lambda r: r["match"].isNotNull())
    spans = F.aggregate(matched, start, add, lambda done: done["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the three patterns in text order."""
    assigned = F.filter(_matches(text, _ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= 6)
    return F.array_sort(F.concat(assigned, _matches(text, _ACCESS, 1), _matches(text, _HEX, 2)))


def _codes(token: Column) -> Column:
    """Number of each character in the alphabet, 0 for others."""
    return F.transform(F.split(token, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of each character after
    each other, by counts of all ``samples``. Rare pairs lean on how often their
    second character occurs at all."""
    codes = samples.select("random", _codes(F.col("token")).alias("c"))
    places = F.transform(F.sequence(F.lit(2), F.size("c")),
                        lambda k: F.element_at("c", k - 1) * _SIZE + F.element_at("c", k))
    rows = (
        codes.where("size(c) > 1").select("random", F.explode(places).alias("pair"))
        .groupBy("random", "pair").agg(F.count("*").alias("n")).collect()  # at most 2 * _SIZE ** 2
    )
    counts = np.zeros((2, _SIZE, _SIZE))
    for row in rows:
        counts[int(row.random)].flat[row.pair] += row.n
    if len({row.random for row in rows}) < 2:
        return [0.0] * _SIZE**2
    single = counts.sum(1, keepdims=True) + 1
    single /= single.sum(2, keepdims=True)
    pairs = (counts + _LEAN * single) / (counts.sum(2, keepdims=True) + _LEAN)
    ordinary, random = np.log(pairs)
    return (random - ordinary).ravel().round(4).tolist()


def general_ratios(spark: SparkSession) -> list[float]:
    """Ratios for any corpus, learned from ``token_samples``."""
    token, random = zip(*token_samples.labelled_tokens())
    return learn_ratios(spark.createDataFrame(pa.table({"token": token, "random": random})))


def ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character of a token."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def add(done: Column, code: Column) -> Column:
        gain = F.when(done["last"] < 0, 0.0).otherwise(F.get(table, done["last"] * _SIZE + code))
        return F.struct(code.alias("last"), (done["sum"] + gain).alias("sum"))

    total = F.aggregate(_codes(token), start, add, lambda done: done["sum"])
    return total / F.greatest(F.length(token) - 1, F.lit(1))


def _random_spans(text: Column, known: Column, ratios: list[float], least_ratio: float) -> Column:
    """Long tokens, or long parts of them between slashes, that look random and
    that no known span touches."""
    def looks_random(t: Column) -> Column:
        touched = F.exists(known, lambda s: (s["start"] < t["stop"]) & (t["start"] < s["stop"]))
        return ~touched & (ratio(t["value"], ratios) >= least_ratio)

    def parts(t: Column) -> Column:
        return F.transform(_matches(t["value"], _PART, 3), lambda p: F.struct(
            (t["start"] + p["start"]).alias("start"), (t["start"] + p["stop"]).alias("stop"),
            p["kind"].alias("kind"), p["value"].alias("value")))

    return F.flatten(F.transform(_matches(text, _TOKEN, 3), lambda t: (
        F.when(looks_random(t), F.array(t))
        .when(F.contains(t["value"], F.lit("/")), F.filter(parts(t), looks_random))
        .otherwise(F.array().cast(_SPANS)))))


def with_secret_spans(
    documents: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO
) -> DataFrame:
    """Add ``secret_spans``: start, stop, kind (a place in KINDS) and value."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = documents.withColumn("secret_spans", known_spans(text))
    random = _random_spans(text, F.col("secret_spans"), ratios, least_ratio)
    return known.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", random)))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def redact(documents: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; ``n_chars``, if
    there is one, follows the text. For an assigned value only the value goes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        begin = F.greatest(span["stop"] - F.length(span["value"]), done["at"])
        before = F.substring(text, done["at"] + 1, begin - done["at"])
        return F.when(span["stop"] <= done["at"], done).otherwise(F.struct(
            span["stop"].alias("at"), F.concat(done["out"], before, F.lit(mark)).alias("out")))

    clean = F.aggregate("secret_spans", start, cut,
                        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    # An input column of the name that the spans take keeps its values under another.
    found = with_secret_spans(documents.withColumnRenamed("secret_spans", "__secret_spans"), ratios)
    columns = {c: F.col("__secret_spans").alias(c) if c == "secret_spans" else F.col(c) for c in documents.columns}
    some = F.size("secret_spans") > 0
    columns["text"] = F.when(some, clean).otherwise(F.col("text")).alias("text")
    out = found.select(*columns.values())
    if "n_chars" in columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.length("text").cast(kind))
    return out
