"""Sequences without padding: documents cut into pieces of binary length.

A document of n tokens becomes as many whole sequences as fit, then one piece
for each binary digit of what is left: 2048 + 2048 + 512 + 8 + 1 tokens, say.
Every piece has a power-of-two length and is a sequence of its own, so no
sequence holds two documents and none needs padding. Pieces of one length are
batched together.

Edge cases: a null text is an empty one; an empty text is one piece with the
end token alone; rows that repeat are packed as often as they occur; an empty
table gives no pieces. Only the id and text columns are read, under any names.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.word_arrays import LOWER_BYTES, SAME_BYTES, Texts, split_words, text_slices

# Distinct words, and parts of words, whose token ids a worker remembers before it
# starts afresh: about 20 MB each.
REMEMBERED_WORDS = 500_000
REMEMBERED_PIECES = 100_000

# Words of ASCII and Western European letters, without apostrophes, fall into
# runs of letters, single digits and runs of other signs.
_PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
_RUNS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, others for letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of ``tokens`` tokens, in text order."""
    left = tokens % longest
    binary = [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]
    return [longest] * (tokens // longest) + binary


class WordTokenizer:
    """Token ids of many texts at once, each distinct word encoded once.

    For byte-level tokenizers that fold case, drop white space and encode
    letters, digits and signs apart, so that a text's ids are those of its
    words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        # Two sorted runs of (word hash, slot): many words, and recent ones.
        none = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        self.runs = [none, none]
        self.ids = np.zeros(0, np.uint32)
        self.at = np.zeros(1, np.int64)
        self.pieces: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece
            if not piece.isascii():
                spelled = "".join(map(self.letters.__getitem__, piece.encode()))
            if len(self.pieces) >= REMEMBERED_PIECES:
                self.pieces.clear()
            ids = self.pieces[piece] = [x.id for x in self.tokenizer.model.tokenize(spelled)]
        return ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; words with unusual letters take the slower way."""
        out: list[list[int]] = []
        odd = []
        for word in words:
            if _PLAIN.fullmatch(word) and "<|" not in word:
                out.append([i for x in _RUNS.findall(word.lower()) for i in self._piece(x)])
            else:
                odd.append(len(out))
                out.append([])
        found = self.tokenizer.encode_batch([words[k] for k in odd], add_special_tokens=False)
        for k, x in zip(odd, found):
            out[k] = x.ids
        return out

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash, -1 where the word is new."""
        slots = np.full(len(hashes), -1)
        for known, slot in self.runs:
            if len(known):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                slots = np.where(known[place] == hashes, slot[place], slots)
        return slots

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        lists = self.encode_words(words)
        first = len(self.at) - 1
        ends = self.at[-1] + np.cumsum([len(x) for x in lists], dtype=np.int64)
        self.at = np.append(self.at, ends)
        self.ids = np.append(self.ids, np.fromiter((i for x in lists for i in x), np.uint32))
        fresh = (hashes, np.arange(first, first + len(lists)))
        self.runs[1] = _merged(self.runs[1], fresh)
        if len(self.runs[1][0]) > len(self.runs[0][0]) // 4:
            self.runs = [_merged(*self.runs), (hashes[:0], fresh[1][:0])]

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text ends."""
        # Case is folded anyway, but names of special tokens are told apart by it.
        special = b"<|" in texts.data.tobytes()
        words = split_words(texts, fold=SAME_BYTES if special else LOWER_BYTES)
        hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.at) + len(hashes) > REMEMBERED_WORDS:
            self._forget()
        slots = self._slots(hashes)
        fresh = slots < 0
        if fresh.any():
            data = texts.data.tobytes()
            spans = zip(words.start[first[fresh]].tolist(), words.end[first[fresh]].tolist())
            slots[fresh] = np.arange(fresh.sum()) + len(self.at) - 1
            self._learn(hashes[fresh], [data[a:b].decode() for a, b in spans])
        known = self.ids
        slot = slots[which]
        begin, size = self.at[slot], self.at[slot + 1] - self.at[slot]
        before = np.concatenate([[0], np.cumsum(size)])
        ends = before[words.bounds[1:]] + np.arange(1, len(texts) + 1)
        out = np.full(before[-1] + len(texts), end_id, np.uint32)
        within = np.arange(before[-1]) - np.repeat(before[:-1], size)
        out[np.repeat(before[:-1] + words.document, size) + within] = known[
            np.repeat(begin, size) + within
        ]
        return out, ends


def _merged(a: tuple, b: tuple) -> tuple:
    """One sorted run from two."""
    hashes, slots = np.append(a[0], b[0]), np.append(a[1], b[1])
    order = np.argsort(hashes, kind="stable")
    return hashes[order], slots[order]


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept with its known words from task to task."""
    return WordTokenizer(path)


def pack(
    documents: DataFrame,
    tokenizer: str = "word_bpe_49k.json",
    longest: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``ids`` (unsigned 32-bit little-endian token ids) and ``sequence_id``.

    ``tokenizer`` is the path of a tokenizer file, or its name in the folder
    TOKENIZER_DIR. ``longest`` must be a power of two. The work is one pass
    over the texts with no shuffle; ``sequence_id`` is unique in the result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    key = documents.schema[id_col].dataType

    def run(batches):
        encoder = _tokenizer(path)
        for texts in text_slices(batches):
            ids, ends = encoder.encode(texts, end_id)
            total = np.diff(ends, prepend=0)
            lengths = [piece_lengths(n, longest) for n in total.tolist()]
            count = np.array([len(x) for x in lengths])
            length = np.fromiter((n for x in lengths for n in x), np.int64)
            document = np.repeat(np.arange(len(texts)), count)
            cut = np.concatenate([[0], np.cumsum(length)])
            offsets = pa.py_buffer((cut * 4).astype(np.int32 if cut[-1] < 1 << 29 else np.int64))
            kind = pa.binary() if cut[-1] < 1 << 29 else pa.large_binary()
            packed = pa.Array.from_buffers(kind, len(length), [None, offsets, pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    texts.rows.column("doc_id").take(pa.array(document)),
                    pa.array(cut[:-1] - (ends - total)[document]),
                    pa.array(length),
                    pa.array(total[document].astype(np.int64)),
                    packed.cast(pa.binary()),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    pieces = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).mapInArrow(
        run,
        f"doc_id {key.simpleString()}, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces as Parquet with one folder for each length, so that a
    trainer reads batches of equal sequences."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
