"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from llm.conftest import DOCUMENTS, prose
from worksmith.llm import near_duplicates
from worksmith.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = (text or "").encode().lower().decode().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {k: (len(sets[k]), component[k], component[k] == k) for k in range(len(texts))}


def edited(text, edits, seed):
    """``text`` with some of its words replaced."""
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(40)}"
    return " ".join(words)


@pytest.mark.parametrize("part", [1024, 3])
def test_groups_match_all_pairs_around_the_threshold(documents, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART_SIZE", part)
    base = [prose(seed, 120) for seed in range(4)]
    texts = base + [edited(base[k % 4], 1 + k % 9, k) for k in range(100)] + [base[0].encode().upper().decode(), base[1] + " ", prose(50, 3), prose(50, 3), "", None]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == expected(texts)


def test_kept_rows_keep_their_columns(documents):
    frame = documents([prose(1, 50), prose(1, 50), None, None], component_id=F.lit("mine"), kept=F.lit(7), **{"a.b": F.lit(1)})
    got = drop_near_duplicates(frame)
    assert got.columns == frame.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 2, 3]


def test_repeated_ids_are_decided_text_by_text(spark):
    copied, own = prose(1, 50), prose(2, 50)
    rows = [(1, copied), (5, copied), (5, own), (5, own), (6, None), (6, None), (None, copied)]
    got = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, copied), (5, own), (6, None), (None, copied)], key=str)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b c", "x", "s", 5), (4, "a b c", "x", "s", 5)], DOCUMENTS)).collect()
    assert sorted((r.doc_id is None, r.component_id, r.kept) for r in rows) == [(False, 4, True), (True, None, True)]
