"""Text analysis as JVM-side column expressions.

The ``simple`` profile: tokens are maximal runs of Unicode letters and decimal
digits, lower-cased (no stemming, accent folding or normalization). Tokens over
255 characters and the stop words below are dropped, and only the first 10,000
remaining tokens of a value are indexed, at positions 0, 1, 2, ...

Everything here is built from ``pyspark.sql.functions``, so analysis runs
inside the JVM next to the scan, with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 classic English stop words, in alphabetical order.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
MAX_TOKEN_CHARS = 255
MAX_TOKENS = 10_000

# Values that hold no token at all: null, empty or only white space.
BLANK_PATTERN = r"^[\s\p{Z}]*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(text: str | Column) -> Column:
    """All lower-cased tokens that survive the length and stop-word rules,
    before the token limit. Null text gives an empty array."""
    found = F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)
    short = F.filter(found, lambda t: F.length(t) <= MAX_TOKEN_CHARS)
    lowered = F.transform(short, lambda t: F.lower(t))
    kept = F.filter(lowered, lambda t: ~t.isin(STOP_WORDS))
    return F.coalesce(kept, F.array().cast("array<string>"))


def capped(tokens: str | Column, max_tokens: int = MAX_TOKENS) -> Column:
    """The first ``max_tokens`` tokens of an array."""
    return F.slice(_col(tokens), 1, max_tokens)


def content_tokens(text: str | Column, max_tokens: int = MAX_TOKENS) -> Column:
    """Indexed tokens of a text value, in position order."""
    return capped(raw_tokens(text), max_tokens)


def is_blank(value: str | Column) -> Column:
    """True for null, empty or white-space-only values."""
    v = _col(value)
    return v.isNull() | F.regexp_like(v, F.lit(BLANK_PATTERN))


def utf8_bytes(value: str | Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(value))


def is_single_term(text: str | Column) -> Column:
    """True when ``text`` is exactly one token as the analysis forms it: one
    run of lower-case letters and digits, within the length limit, and not a
    stop word. Only such text can match a content term."""
    t = _col(text)
    one_run = F.regexp_like(t, F.lit(r"\A[\p{L}\p{Nd}]+\z"))
    return (
        t.isNotNull()
        & one_run
        & (F.lower(t) == t)
        & (F.length(t) <= MAX_TOKEN_CHARS)
        & ~t.isin(STOP_WORDS)
    )


# The ``classic`` profile keeps some compounds whole, like the classic
# tokenizer grammar: e-mail addresses, host names,
# acronyms (dots removed), company names such as AT&T, words with inner
# apostrophes (a trailing 's removed), codes whose segments joined by
# _ - / . , carry digits, and one token per Chinese or Japanese character.
# In a code, every other segment at least has a digit. The alternatives are tried
# in this order at each position; a regular expression takes the first that
# matches, not the longest, so this is close to, not equal to, the grammar.
# Chains are possessive (*+, ++): they do not recurse, however long they are. An e-mail
# address is looked for only where a chain of segments starts, or after its first segment
# if that may belong to a name such as AT&T or O'Neil. From any later segment the search would
# end at the same place, so that a chain takes time in proportion to its length.
_CJ = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_AN = rf"[[\p{{L}}\p{{Nd}}]&&[^{_CJ}]]"
_LETTER = rf"[\p{{L}}&&[^{_CJ}]]"
_DIGITS = rf"{_LETTER}*+\p{{Nd}}{_AN}*+"
_JOIN = r"[_\-/.,]"
_MAIL_START = rf"(?:(?<!{_AN}[._%+\-])|(?<=[&@']{_LETTER}{{1,{MAX_TOKEN_CHARS}}}[._%+\-]))"
CLASSIC_PATTERN = "|".join([
    rf"{_MAIL_START}{_AN}++(?:[._%+\-]{_AN}++)*+@{_AN}++(?:-{_AN}++)*+(?:\.{_AN}++(?:-{_AN}++)*+)++",  # e-mail
    rf"{_LETTER}\.(?:{_LETTER}\.)+(?!{_AN})",  # acronym
    # codes: digits in the first, third, ... segment, or in the second, fourth, ...
    rf"{_DIGITS}(?:{_JOIN}{_AN}++{_JOIN}{_DIGITS})++(?:{_JOIN}{_AN}++)?+|{_DIGITS}{_JOIN}{_AN}++",
    rf"{_AN}++{_JOIN}{_DIGITS}(?:{_JOIN}{_AN}++{_JOIN}{_DIGITS})*+(?:{_JOIN}{_AN}++)?+",
    rf"{_AN}++(?:\.{_AN}++)++",  # host name
    rf"{_LETTER}++[&@]{_LETTER}++",  # company
    rf"{_LETTER}++(?:'{_LETTER}++)++",  # apostrophe
    rf"{_AN}++",  # word
    rf"[{_CJ}]",  # one Chinese or Japanese character
])


# A white-space chunk needs the full grammar only if it joins letters or
# digits with punctuation, or holds Chinese or Japanese characters.
_NEEDS_GRAMMAR = rf"[\p{{L}}\p{{Nd}}][@&'._\-/,][\p{{L}}\p{{Nd}}]|[{_CJ}]"


def classic_raw_tokens(text: str | Column) -> Column:
    """Tokens of the ``classic`` profile before the token limit.

    No token of the grammar spans white space, so the text is cut at white
    space and only chunks that need the grammar run it; plain chunks take the
    simple pattern. The result equals running the grammar over the whole
    text, at a fraction of the cost."""
    chunks = F.split(F.coalesce(_col(text), F.lit("")), r"\s+")
    found = F.flatten(F.transform(
        chunks,
        lambda c: F.when(F.regexp_like(c, F.lit(_NEEDS_GRAMMAR)),
                         F.regexp_extract_all(c, F.lit(CLASSIC_PATTERN), 0))
        .otherwise(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)),
    ))
    short = F.filter(found, lambda t: F.length(t) <= MAX_TOKEN_CHARS)
    cleaned = F.transform(
        short,
        lambda t: F.lower(
            F.when(t.contains(".") & F.regexp_like(t, F.lit(rf"^(?:{_LETTER}\.)+$")),
                   F.regexp_replace(t, r"\.", ""))
            .when(t.contains("'"), F.regexp_replace(t, r"'[sS]$", ""))
            .otherwise(t)
        ),
    )
    kept = F.filter(cleaned, lambda t: ~t.isin(STOP_WORDS) & (t != ""))
    return F.coalesce(kept, F.array().cast("array<string>"))


PROFILES = {"simple": raw_tokens, "classic": classic_raw_tokens}
