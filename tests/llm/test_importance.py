"""Importance resampling against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from llm.conftest import DOCUMENTS, prose
from worksmith.llm import importance
from worksmith.llm.importance import draw, resemblance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORD.findall((text or "").encode().lower().decode())
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def expected(texts, target):
    corpus, wanted = (Counter(b for text in side for b in buckets(text)[1]) for side in (texts, target))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    rows = {}
    for k, text in enumerate(texts):
        n, found = buckets(text)
        gains = [floor(1000 * log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found]
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows[k] = n, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
    order = sorted((k for k in rows if rows[k][0] >= 20), key=lambda k: (-rows[k][3], k))
    rank = {k: place for place, k in enumerate(order[: 25 * len(order) // 100], start=1)}
    return {k: (*row, rank.get(k)) for k, row in rows.items()}


@pytest.mark.parametrize("block", [1 << 21, 300])
def test_ranks_equal_a_plain_computation(documents, monkeypatch, block):
    monkeypatch.setattr(importance, "BLOCK_BYTES", block)
    target = [prose(k, 60) for k in range(3)] + [None]
    texts = [prose(k % 7, 5 + k) for k in range(90)] + ["", None, "...", "One", "UPPER Ünd É x", " é," * 40, prose(3, 2000)]
    weighted = resemblance(documents(texts), documents(target), ["doc_id"]).select("document.*", "n_words", "n_features", "weight")
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in draw(weighted).collect()}
    assert got == expected(texts, target)


def test_repeated_and_missing_keys_and_empty_table(spark):
    rows = spark.createDataFrame([(None, 30, 5), (None, 30, 5), (1, 30, 5), (1, 30, 5), (2, 3, 900)], "doc_id long, n_words long, weight long")
    got = draw(rows).collect()
    assert len(got) == 5 and [r["rank"] for r in got if r["rank"]] == [1]
    empty = spark.createDataFrame([], DOCUMENTS)
    assert resemblance(empty, empty, ["doc_id"]).count() == 0 and draw(rows.limit(0)).count() == 0
