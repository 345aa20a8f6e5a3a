"""Piece ids against the library's own encoding of whole texts."""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import pytest

from llm.conftest import DOCUMENTS, prose
from worksmith.llm import pieces
from worksmith.llm.pieces import encode_texts, encoding_digests, processor, read_model

# Made up to hold markers, odd spaces, control strings and characters without a piece.
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "  two  spaces  ", "▁", "a▁b ▁ c", "line\nbreak\ttab\r\n", "<s> </s> [INST]", "\x00 zero \x00",
    "ﬁ　ideographic no-break", "日本語 텍스트 \U0001f600\U0001f680", "é é ﻿", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20, prose(1, 3000), prose(1, 3000),
]


@pytest.mark.parametrize("block", [1 << 24, 500])
def test_ids_and_decoded_text_equal_the_library(documents, monkeypatch, block):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", block)
    model = read_model()
    library = processor(model)
    encoded = encode_texts(documents(TEXTS), model, ["doc_id"])
    got = {r.document.doc_id: r.ids for r in encoded.collect()}
    assert got == {k: library.encode(text or "") for k, text in enumerate(TEXTS)}
    for row in encoding_digests(encoded, model).collect():
        ids = library.encode(TEXTS[row.document.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("ids", [7, 100])
def test_text_decoded_in_parts(monkeypatch, ids):
    monkeypatch.setattr(pieces, "DECODED_IDS", ids)
    library = processor(read_model())
    for text in filter(None, TEXTS):
        assert "".join(pieces.decode_parts(np.array(library.encode(text)), library)) == text.replace("▁", " ")


def test_repeated_rows_clashing_columns_and_empty_table(spark, documents):
    model = read_model()
    frame = documents(["one two", "one two"]).selectExpr("1L as doc_id", "text", "'x' as ids", "2 as block", "3 as word")
    got = encode_texts(frame, model, ["doc_id", "ids", "block", "word"]).collect()
    assert [tuple(r.document) for r in got] == [(1, "x", 2, 3)] * 2 and got[0].ids == got[1].ids == processor(model).encode("one two")
    assert encode_texts(spark.createDataFrame([], DOCUMENTS), model, ["doc_id"]).count() == 0
