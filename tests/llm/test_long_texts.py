"""Texts longer than a block give what they would give in one piece."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from llm.conftest import prose
from worksmith.llm.language import gram_counts
from worksmith.llm.quality import CHARACTER_GROUPS, text_statistics
from worksmith.llm.words import BLOCK_BYTES, printed_bytes, word_hashes

# Two blocks and a half, with a word that is longer than a block, and white space that is.
LONG = prose(1, 1000) + " \n" + (prose(2, 6000) + " Same same SAME ") * 40 + "x" * (BLOCK_BYTES + 9) + " end"
TEXTS = {"words": LONG, "gap": " " * (BLOCK_BYTES + 5) + LONG, "one word": "é" * BLOCK_BYTES}


def as_bytes(text):
    return np.frombuffer(text.encode(), dtype=np.uint8)


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_word_hashes(text):
    data = as_bytes(text)
    alone, bounds = word_hashes(data, np.array([0, len(data)]), printed_bytes())
    beside, first = word_hashes(data, np.array([0, len(data), len(data)]), printed_bytes())
    assert bounds.tolist() == [0, len(text.split())] and first[1] == first[2] == bounds[1]
    assert (alone == beside).all()


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_gram_counts(text):
    data = text.encode().lower().decode().encode()
    symbols = bytes(b if b >= 128 or 97 <= b <= 122 else 1 for b in data)
    grams = Counter(symbols[k : k + 1] for k in range(len(symbols)) if symbols[k] > 1)
    grams += Counter(symbols[k : k + 2] for k in range(len(symbols) - 1) if symbols[k : k + 2] != b"\1\1")
    grams += Counter(symbols[k : k + 3] for k in range(len(symbols) - 2) if symbols[k + 1] > 1)
    keys, counts = gram_counts(as_bytes(text), np.array([0, len(data)]), np.zeros(1, np.uint64))
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == {int.from_bytes(g): n for g, n in grams.items()}


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_quality_statistics(text):
    data = text.encode()
    found = data.lower().split()
    sizes = np.array([len(word) for word in found])
    again, distinct = sum(a == b for a, b in zip(found, found[1:], strict=False)), len(set(found))
    shares = [sum(data.count(c) for c in group) / len(data) for group in CHARACTER_GROUPS]
    expected = [
        *np.sqrt(shares), np.log1p(len(found)), np.log1p(sizes.mean()), np.log1p(sizes.std()), again / len(found),
        distinct / len(found), np.log1p(distinct),
    ]
    got = text_statistics(pa.array(["short text", text, None, "a a b"]))
    assert got[1] == pytest.approx(expected, rel=1e-6)
    assert got[3] == pytest.approx(text_statistics(pa.array(["a a b"]))[0]) and not got[2].any()
