"""Repeated passages against a count of every string of the length."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from llm.conftest import DOCUMENTS, prose
from worksmith.llm import repeated_passages
from worksmith.llm.repeated_passages import LENGTH, remove_repeated_passages


def expected(texts):
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[k : k + LENGTH] for d in data for k in range(len(d) - LENGTH + 1))
    out = {}
    for k, d in enumerate(data):
        gone = set()
        for at in range(len(d) - LENGTH + 1):
            if counts[d[at : at + LENGTH]] > 1:
                gone.update(range(at, at + LENGTH))
        out[k] = bytes(b for at, b in enumerate(d) if at not in gone)
    return out


@pytest.mark.parametrize("part", [1024, 3])
def test_removed_bytes_match_a_count_of_all_strings(documents, monkeypatch, part):
    monkeypatch.setattr(repeated_passages, "PART_SIZE", part)
    shared, exact = prose(1, 120), prose(2, 200)
    texts = [prose(10 + k, 20 + k) + shared[k:] + prose(40 + k, 30) for k in range(12)]
    texts += [exact, exact, shared.encode()[: LENGTH - 1].decode(errors="ignore"), "ab " * 300, "a" * 900, prose(5, 100) * 2, prose(6, 150), "é", "", None]
    got = {r.document.doc_id: bytes(r.kept) for r in remove_repeated_passages(documents(texts), ["doc_id"]).collect()}
    assert got == expected(texts)


def test_long_texts_are_cut_without_a_seam(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 1500)
    texts = [prose(1, 900), prose(2, 100) + prose(1, 900)[1200:2600] + prose(3, 300)]
    got = {r.document.doc_id: bytes(r.kept) for r in remove_repeated_passages(documents(texts), ["doc_id"]).collect()}
    assert got == expected(texts)


def test_texts_of_equal_hashes_are_told_apart(monkeypatch):
    """With all polynomial hashes the same, runs over different bytes still differ and copies don't."""
    monkeypatch.setattr(repeated_passages.PrefixHashes, "of", lambda self, start, length: np.zeros(len(start), np.uint64))
    one, other, same = (
        repeated_passages.anchor_runs(data, np.array([0, len(data)]))
        for data in (np.frombuffer(prose(seed, 100).encode()[:LENGTH], np.uint8) for seed in (1, 2, 1))
    )
    assert one["key"].tolist() == other["key"].tolist() == same["key"].tolist()
    assert (one["whole"] != other["whole"]).all() and (one["check"] != other["check"]).all()
    assert all((one[c] == same[c]).all() for c in one)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCUMENTS), ["doc_id"]).count() == 0
