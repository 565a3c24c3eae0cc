"""Small made-up corpora with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up sentences from a vocabulary that all seeds share."""
    letters = random.Random(1)
    known = ["".join(letters.choices("etaoinshrdlu", k=letters.randint(2, 8))) for _ in range(vocabulary)]
    pick = random.Random(seed)
    return " ".join(pick.choices(known, k=words)).capitalize() + "."


def odd_texts() -> list[str | None]:
    return [
        None, "", " \n\t ", "one", "two words", "a b c\u0085d", "Straße naïve 東京 🙂 é",
        "x" * 70_000, "line one\nline one\n\nline one\nlast", "the same word " * 300, "don't <|endoftext|> I'll",
        "ends with space ", "İstanbul ΑΣ ﬁ ²", "\x00\x01 control", "A" * 30 + " " + "0123456789abcdef" * 3,
    ]


def frame(spark, texts, first_id: int = 0):
    rows = [(first_id + k, t, ["en", "de", None][k % 3], f"s{k % 4}", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def odd_rows(spark):
    """Odd texts, a repeated row, a repeated id and a null id."""
    base = frame(spark, odd_texts())
    more = spark.createDataFrame(
        [(3, "one", "en", "s3", 3), (3, "another text", "en", None, 12), (None, "no id", None, None, 5)], SCHEMA)
    return base.union(more)


@pytest.fixture()
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
