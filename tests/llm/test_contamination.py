"""Benchmark passages against a search for every window at every place."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from llm.conftest import DOCUMENTS, prose
from worksmith.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def hits(text, items):
    words = WORD.findall((text or "").encode().lower().decode())
    hit, found = set(), set()
    for item, passage in items:
        wanted = WORD.findall((passage or "").encode().lower().decode())
        size = min(10, len(wanted))
        for a in range(len(wanted) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b : b + size] == wanted[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_passages_match_a_search_of_all_windows(spark, documents, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", block)
    items = [(k, prose(k, 25)) for k in range(8)] + [(8, prose(3, 25)), (9, "ka lo"), (10, "zzz"), (11, ""), (12, None)]
    cut = prose(2, 25).split()
    texts = [prose(90, 40) + ", " + prose(1, 25).encode().upper().decode() + "! " + prose(91, 9), " ".join(cut[3:14]), " ".join(cut[3:12]),
             prose(3, 25) + " ka-lo " + prose(3, 25), "zzz", "zzzz", "", None]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.benchmark_passages(documents(texts), benchmark, ["doc_id"]).collect()
    got = {r.document.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), list(r["items"])) for r in rows}
    assert got == {k: hits(text, items) for k, text in enumerate(texts)}


def test_clean_documents_stay_and_empty_tables_work(spark, documents):
    benchmark = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    frame = documents([prose(1, 30), prose(2, 30), None], spans=F.lit("mine"), n_words=F.lit(1))
    got = contamination.drop_contaminated(frame, benchmark)
    assert got.columns == frame.columns
    assert sorted(r.doc_id for r in got.collect()) == [1, 2]
    assert contamination.drop_contaminated(frame, benchmark.limit(0)).count() == 3
    assert contamination.drop_contaminated(spark.createDataFrame([], DOCUMENTS), benchmark).count() == 0
