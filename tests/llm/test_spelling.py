"""Near words and usual forms against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from llm.conftest import DOCUMENTS
from worksmith.llm import spelling
from worksmith.llm.spelling import count_words, near_words, signatures, spelling_forms


def one_edit(a, b):
    """Whether the words differ by exactly one inserted, deleted or replaced character."""
    short, long = sorted((a, b), key=len)
    at = next((k for k, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return a != b and (short[at:] == long[at + 1 :] or short[at + 1 :] == long[at + 1 :] and len(short) == len(long))


def vocabulary(seed, count):
    """Words made up of few syllables and letters, so that many are near each other."""
    draw, words = random.Random(seed), set()
    while len(words) < count:
        word = "".join(draw.choice(["an", "ung", "é", "ß", "a", "b", "th", "lich"]) for _ in range(draw.randint(3, 6)))
        if 6 <= len(word):
            words.add(word)
            at = draw.randrange(len(word))
            words.add(draw.choice([word + "a", "a" + word, word[:at] + "b" + word[at + 1 :], word[:at] + "é" + word[at:]]))
    return {word: draw.choice([5, 6, 30, 31, 200, 2000]) for word in sorted(words)}


def expected(words):
    near = {word: [other for other in words if abs(len(word) - len(other)) < 2 and one_edit(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


@pytest.mark.parametrize("part", [4096, 10])
def test_forms_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART_SIZE", part)
    monkeypatch.setattr(spelling, "FREQUENT_SHARE", 300)
    words = vocabulary(1, 700)
    got = [tuple(row) for row in spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()]
    assert len(got) == len(words) and set(got) == expected(words)


def test_every_edit_keeps_a_shared_signature():
    draw = random.Random(3)
    sizes = spelling.np.arange(spelling.LIST_SIZES) % 7
    for _ in range(3000):
        letters = "aabé"
        word = "".join(draw.choice(letters) for _ in range(draw.randint(6, 9)))
        at = draw.randrange(len(word) + 1)
        other = draw.choice([word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1 :]])
        frequent = {"^a", "aa", "ab", "aab", "ba", "a$", "éa", "aaa"}
        assert set(signatures(word, frequent, sizes)) & set(signatures(other, frequent, sizes))


@pytest.mark.parametrize("block", [1 << 21, 40])
def test_words_are_runs_of_latin_letters(documents, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_BYTES", block)
    texts = ["Größen größen GRößEN größen-größen GRÖßEN", "naïvely1naïvely_naïvely naïvely, NAïVELY short", "łańcuch " * 9, None, "", "x" * 90]
    assert {tuple(r) for r in count_words(documents(texts)).collect()} == {("größen", 5), ("naïvely", 5)}


def test_empty_tables_and_short_words(spark):
    assert spelling_forms(count_words(spark.createDataFrame([], DOCUMENTS))).count() == 0
    with pytest.raises(ValueError, match="characters"):
        near_words(spark.createDataFrame([("abc", 5)], "word string, n long"))
