"""The quality score on held-out texts, and its parts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from llm.conftest import DOCUMENTS, prose
from worksmith.llm.quality import drop_low_quality, fit_quality, isotonic, score_quality


def test_isotonic_pools_violators():
    assert isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.array([1, 1, 3, 1])).tolist() == [0.0, 0.25, 0.25, 1.0]


def test_held_out_texts_are_told_apart(spark, documents):
    texts = [prose(k, 60) if k % 2 else " | ".join([prose(k, 1).upper()] * 40) for k in range(400)] + ["", None]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)] + [(1, 1), (None, 1), (7, None)], "doc_id long, quality int")
    frame = documents(texts, score=F.lit("mine"), document=F.lit(1))
    model = fit_quality(frame, labels)
    scores = {r.document.doc_id: r.score for r in score_quality(frame, model, ["doc_id"]).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.7) == bool(k % 2) for k in range(200, 400)) >= 196
    assert drop_low_quality(frame, labels).columns == frame.columns


def test_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(documents(["a b", None]), labels)
    assert [r.score for r in score_quality(documents(["a b", None]), model, []).collect()] == [0.5, 0.5]
    assert score_quality(spark.createDataFrame([], DOCUMENTS), model, ["doc_id"]).count() == 0


def test_all_documents_are_kept_if_no_label_joins_one(spark, documents):
    frame = documents(["a b", "c d", None])
    for rows in [], [(100 + k, 1) for k in range(8)]:
        assert drop_low_quality(frame, spark.createDataFrame(rows, "doc_id long, quality int")).count() == 3
