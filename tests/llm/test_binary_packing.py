"""Packed token ids against the tokenizer itself."""

import os
from collections import defaultdict

import numpy as np
import pytest

from docsync.llm import binary_packing

from .conftest import frame, odd_texts, prose

pytest.importorskip("tokenizers")
needs_tokenizer = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_lengths_are_binary():
    assert binary_packing.piece_lengths(2048 * 2 + 521, 2048) == [2048, 2048, 512, 8, 1]
    assert binary_packing.piece_lengths(1, 2048) == [1]
    with pytest.raises(ValueError):
        binary_packing.pack(None, longest=1000)


@needs_tokenizer
def test_round_trip(spark, odd_rows, no_rows):
    from tokenizers import Tokenizer

    texts = odd_texts() + [prose(k, 30 * k) for k in range(60)]
    pieces = binary_packing.pack(frame(spark, texts)).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    by_document = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and p.length & (p.length - 1) == 0 and p.length <= 2048
        by_document[p.doc_id].append((p.start, ids, p.doc_tokens))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k, text in enumerate(texts):
        parts = sorted(by_document[k], key=lambda x: x[0])
        got = np.concatenate([x[1] for x in parts]).tolist()
        assert got == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text and text[:40]
        assert {x[2] for x in parts} == {len(got)}
    assert binary_packing.pack(odd_rows).select("doc_id").distinct().count() == len(odd_texts()) + 1
    assert binary_packing.pack(no_rows).collect() == []
