"""Chat formatting: typed message parts become one training text.

A message is a list of parts: text, image, audio or document. Each kind of part
has its own rule in ``PARTS``: text is escaped and kept, the others leave a
placeholder and an attachment with its reference and the number of tokens it
expands to. Attachments are listed in the order of their placeholders.

    <|turn|>user<|text|>What is this? <|image|><|end|><|turn|>assistant<|text|>...

Strings in a text that a chat template reads as control, such as ``<|end|>`` or
``[INST]``, get a backslash after their first character, and one more if they
had some, so that ``unescaped`` restores every text exactly.

Edge cases: turns are ordered by number, then role and text, null first; null
text is empty and a null role is an empty one; rows that repeat are repeated
turns; an unknown kind of part is kept as its text; an empty table gives no
conversations. A conversation becomes one string, so it must fit in a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = (
    "struct<kind:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>"
)

# PART parts two texts of one message.
TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"

# What follows the first character of a control string of common templates.
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"

# Tokens that attachments expand to.
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024


def escaped(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given. Of several parts, each is restored by itself,
    as the end of one and the start of the next may look like an escaped string."""
    parts = F.split(text, r"<\|part\|>")
    return F.array_join(
        F.transform(parts, lambda p: F.regexp_replace(p, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")), "")


def _image_tokens(part: Column) -> Column:
    def patches(side: str) -> Column:
        return F.ceil(F.coalesce(part[side], F.lit(0)) / IMAGE_PATCH_PIXELS)

    return F.greatest(patches("width") * patches("height"), F.lit(1))


def _audio_tokens(part: Column) -> Column:
    return F.greatest(F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND), F.lit(1))


def _document_tokens(part: Column) -> Column:
    return F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * DOCUMENT_TOKENS_PER_PAGE


# Kinds of attachments and the tokens each expands to.
PARTS: dict[str, Callable[[Column], Column]] = {
    "image": _image_tokens,
    "audio": _audio_tokens,
    "document": _document_tokens,
}


def _visited(part: Column, attachment: Callable[[str], Column], other: Column) -> Column:
    """The value that a part's kind calls for."""
    out = other
    for kind in PARTS:
        out = F.when(part["kind"] == kind, attachment(kind)).otherwise(out)
    return out


def text_part(text: Column) -> Column:
    """A message that is one text, as a list of parts."""
    nothing = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    others = [F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), *others))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role`` and
    ``parts`` (a list of PART_TYPE).

    ``formatted`` is the text, ``segments`` the same text in pieces, each with
    whether the loss counts it (the messages of ``trained_role``, without
    markers), ``attachments`` the references and token counts in the order of
    the placeholders, and ``attachment_tokens`` their sum."""
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))

    def shown(part: Column, at: Column) -> Column:
        after_text = (at > 0) & ~F.coalesce(F.get(parts, at - 1)["kind"].isin(*PARTS), F.lit(False))
        text = F.concat(F.when(after_text, PART).otherwise(""), escaped(part["text"]))
        return _visited(part, lambda kind: F.lit(f"<|{kind}|>"), text)

    body = F.array_join(F.transform(parts, shown), "")
    attached = F.transform(
        F.filter(parts, lambda p: F.coalesce(p["kind"].isin(*PARTS), F.lit(False))),
        lambda p: F.struct(
            p["kind"].alias("kind"), p["uri"].alias("uri"),
            _visited(p, lambda k: PARTS[k](p).cast("long"), F.lit(0).cast("long")).alias("tokens"),
        ),
    )
    turn = F.struct("turn", "role", body.alias("body"), attached.alias("attached"))

    def pieces(t: Column) -> Column:
        def piece(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        head = F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))
        learn = F.coalesce(t["role"] == trained_role, F.lit(False))
        return F.array(piece(head, F.lit(False)), piece(t["body"], learn), piece(F.lit(END), F.lit(False)))

    chats = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    chats = chats.select(
        "conv_id",
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
    )
    return chats.select(
        "conv_id",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        "segments",
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias(
            "attachment_tokens"
        ),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: a list of (role, text), unescaped."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, at: at > 0)
    return F.transform(turns, lambda t: _read_turn(F.split(t, r"<\|(?:text|end)\|>")))


def _read_turn(fields: Column) -> Column:
    return F.struct(unescaped(fields[0]).alias("role"), unescaped(fields[1]).alias("text"))


def trained_text(segments: Column) -> Column:
    """All text that the loss counts, unescaped, in order."""
    learned = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")
