"""Links between vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from worksmith.llm import similar_vectors
from worksmith.llm.similar_vectors import LEAST_COSINE, Coder, similar_vector_groups, table_shape

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("part", [1024, 20])
def test_recall_and_precision_against_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(similar_vectors, "PART_SIZE", part)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    near = np.repeat(centres, 25, axis=0) + draw.normal(size=(300, 16)) * 0.25
    vectors = np.vstack([near, near[:20], draw.normal(size=(100, 16))]).astype(np.float32)
    label = np.append(np.arange(300) % 2, [*np.arange(20) % 2, *np.arange(100) % 2])
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0], 1),
           (905, vectors[0].tolist(), None)]
    rows = [(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(vectors, label, strict=True))]
    got = {r.vec_id: r for r in similar_vector_groups(spark.createDataFrame(rows + odd, SCHEMA)).collect()}

    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= LEAST_COSINE) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = np.array([got[k].n_links for k in range(len(rows))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.98 * linked.sum() > 0
    assert all(got[k].n_links == 0 and got[k].kept for k, *_ in odd)


@pytest.mark.parametrize("common", [0, 0.65, 0.75, 0.97])
def test_near_vectors_share_a_key_whatever_direction_all_have_in_common(common):
    draw = np.random.default_rng(7)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    own = unit(draw.normal(size=(4000, 64)))
    other = unit(own + unit(draw.normal(size=own.shape)) * draw.uniform(0, 1.2, size=(4000, 1)))
    shared = np.eye(64)[0] * common**0.5
    left, right = unit(shared + own * (1 - common) ** 0.5), unit(shared + other * (1 - common) ** 0.5)
    cosine = (left * right).sum(axis=1)
    near = (cosine >= LEAST_COSINE) & (cosine < 0.95 if common < 0.9 else True)
    coder = Coder(left, *table_shape(1_000_000, left))
    assert near.sum() > 100 and (coder.keys(left[near]) == coder.keys(right[near])).any(axis=1).mean() >= 0.98


def test_vectors_of_each_length_are_compared(spark):
    rows = [(k, [1.0, 0.1 * k, 0.0], 1) for k in range(3)] + [(k, [0.0, 2.0], 1) for k in (7, 8)] + [(9, [1.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 7: (1, 7), 8: (1, 7), 9: (0, 9)}


def test_empty_table(spark):
    assert similar_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
