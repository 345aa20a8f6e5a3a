"""Diagnostic profiles against brute-force Python over small, deliberately messy crosswalks."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from conftest import make_inputs
from worksmith.operators import profiles
from worksmith.plans.works import language_labels, work_metadata

SOURCES = T.StructType([T.StructField(c, T.StringType()) for c in ("orig_id", "merged_id", "dataset")])
WORKS = T.StructType([T.StructField("id", T.StringType())])


def messy_crosswalk(seed: int):
    """Random spine and crosswalk with NULLs, repeated rows, case variants and one over-merged id."""
    rng = random.Random(seed)
    works = [(f"w{i}",) for i in range(30)] + [("w3",), (None,)]
    datasets = ["primary", "primary", "Primary", "other_a", "other_b", None]
    merged = [f"m{i}" for i in range(12)] + [None]
    sources = []
    for _ in range(80):
        orig = rng.choice([f"w{i}" for i in range(36)] + [None])
        m = "m0" if rng.random() < 0.3 else rng.choice(merged)
        sources.append((orig, m, rng.choice(datasets)))
    sources += sources[:10]
    return works, sources


def frames(spark, works, sources):
    return spark.createDataFrame(works, WORKS), spark.createDataFrame(sources, SOURCES)


def brute_cross_catalog(works, sources):
    spine = {w for (w,) in works if w is not None}
    rows = set(sources)
    primary = {(o, m) for o, m, d in rows if d == "primary" and m is not None and o in spine}
    others = {(m, d, o) for o, m, d in rows if d is not None and d != "primary" and m is not None}
    return {(w, m, d, o) for w, m in primary for m2, d, o in others if m2 == m}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cross_catalog_matches_brute_force(spark, seed):
    works, sources = messy_crosswalk(seed)
    got = [tuple(r) for r in profiles.cross_catalog_matches(*frames(spark, works, sources)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_cross_catalog(works, sources)


def test_cross_catalog_matches_pairs_every_work_of_a_shared_id(spark):
    works = [("w1",), ("w2",)]
    sources = [("w1", "m", "primary"), ("w2", "m", "primary"), ("x", "m", "other"), ("y", "m", "other"),
               ("w1", None, "primary"), ("z", None, "other")]
    got = {tuple(r) for r in profiles.cross_catalog_matches(*frames(spark, works, sources)).collect()}
    assert got == {("w1", "m", "other", "x"), ("w1", "m", "other", "y"), ("w2", "m", "other", "x"), ("w2", "m", "other", "y")}


@pytest.mark.parametrize("seed", [1, 2])
def test_crosswalk_conflicts_brute_force(spark, seed):
    _, sources = messy_crosswalk(seed)
    got = {r["orig_id"]: (r["n_merged"], r["n_rows"]) for r in profiles.crosswalk_conflicts(frames(spark, [], sources)[1]).collect()}
    per_id: dict[str, list] = {}
    for o, m, d in sources:
        if d == "primary" and o is not None:
            per_id.setdefault(o, []).append(m)
    want = {o: (len({m for m in ms if m is not None}), len(ms)) for o, ms in per_id.items()}
    assert got == {o: v for o, v in want.items() if v[0] >= 2}


@pytest.mark.parametrize("seed", [1, 2])
def test_merged_group_sizes_brute_force(spark, seed):
    _, sources = messy_crosswalk(seed)
    got = {r["merged_id"]: tuple(r)[1:] for r in profiles.merged_group_sizes(frames(spark, [], sources)[1]).collect()}
    want = {}
    for m in {m for _, m, _ in sources if m is not None}:
        group = [(o, d) for o, mm, d in sources if mm == m]
        want[m] = (
            len({o for o, d in group if d == "primary" and o is not None}),
            len(group),
            len({d for _, d in group if d is not None}),
        )
    assert got == want


def test_merged_group_sizes_hold_each_source_row_once(spark):
    _, sources = messy_crosswalk(1)
    plan = profiles.merged_group_sizes(frames(spark, [], sources)[1])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan


def test_unlinked_and_dangling(spark):
    works = [("w1",), ("w2",), ("w3",), ("w3",), (None,)]
    sources = [("w1", "m1", "primary"), ("w2", None, "primary"), ("w2", "m2", "other"), ("w9", "m9", "primary"),
               ("w9", "m9", "primary"), ("w3", "m3", None)]
    w, s = frames(spark, works, sources)
    unlinked = {r["id"]: r["other_datasets"] for r in profiles.unlinked_works(w, s).collect()}
    assert unlinked == {"w2": ["other"], "w3": []}
    dangling = Counter(tuple(r) for r in profiles.dangling_crosswalk(w, s).collect())
    assert dangling == Counter({("w9", "m9"): 2})


def test_input_key_duplicates_counts_repeats_per_table(spark):
    a = spark.createDataFrame([("k1",), ("k1",), ("k2",), (None,), (None,)], WORKS)
    b = spark.createDataFrame([("k2",), ("k2",), ("k2",)], WORKS)
    got = {tuple(r) for r in profiles.input_key_duplicates([("a", a, "id"), ("b", b, "id")]).collect()}
    assert got == {("a", "k1", 2), ("b", "k2", 3)}


RELEASE = T.StructType([T.StructField("id", T.StringType()), T.StructField("x", T.StringType()), T.StructField("y", T.LongType())])


def brute_diff(new, old):
    def by_id(rows):
        out: dict[str, list] = {}
        for r in rows:
            if r[0] is not None:
                out.setdefault(r[0], []).append(r)
        return out

    n, o = by_id(new), by_id(old)
    want = {}
    for k in set(n) | set(o):
        if k not in o:
            want[k] = ("added", [])
        elif k not in n:
            want[k] = ("removed", [])
        elif len(n[k]) > 1 or len(o[k]) > 1:
            want[k] = ("ambiguous", [])
        else:
            changed = [c for i, c in enumerate(["x", "y"], 1) if n[k][0][i] != o[k][0][i]]
            if changed:
                want[k] = ("changed", changed)
    return want


@pytest.mark.parametrize("seed", [5, 6])
def test_release_diff_brute_force(spark, seed):
    rng = random.Random(seed)

    def rows():
        return [(rng.choice([f"w{i}" for i in range(15)] + [None]), rng.choice(["a", "b", None]), rng.choice([1, 2, None]))
                for _ in range(20)]

    new, old = rows(), rows()
    diff = profiles.release_diff(spark.createDataFrame(new, RELEASE), spark.createDataFrame(old, RELEASE), ["id", "x", "y"])
    got = {r["id"]: (r["change"], list(r["changed_columns"])) for r in diff.collect()}
    assert got == brute_diff(new, old)


def test_cluster_flag_rates_brute_force(spark):
    rng = random.Random(9)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("is_a", T.BooleanType()),
                           T.StructField("is_b", T.BooleanType()), T.StructField("cluster_id", T.LongType())])
    rows = [(f"w{i}", rng.choice([True, False, None]), rng.choice([True, None]), rng.choice([0, 0, 0, 1, 2, None]))
            for i in range(60)]
    got = {(r["cluster_id"], r["column_name"]): (r["n_rows"], r["n_true"], r["n_null"])
           for r in profiles.cluster_flag_rates(spark.createDataFrame(rows, schema), ["is_a", "is_b"]).collect()}
    want = {}
    for k in {r[3] for r in rows if r[3] is not None}:
        group = [r for r in rows if r[3] == k]
        for j, c in ((1, "is_a"), (2, "is_b")):
            want[(k, c)] = (len(group), sum(r[j] is True for r in group), sum(r[j] is None for r in group))
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_fanout_estimate_counts_the_rows_of_the_release(spark, seed):
    rng = random.Random(seed)
    works, sources = messy_crosswalk(seed)

    def keyed(n, *values):
        return [(rng.choice([f"m{i}" for i in range(12)] + [None]), *values) for _ in range(n)]

    inputs = make_inputs(spark, {
        "works": works, "sources": sources, "predictions": keyed(9, True, None, False, True, None),
        "ai_safety_predictions": keyed(9, True), "chip_predictions": keyed(9), "llm_predictions": keyed(9),
        "cluster_assignment": keyed(9, 1), "lid": [(f"w{i % 20}", True, True, "ab"[i % 3 == 0], True, True, "c") for i in range(50)],
    })
    estimate = profiles.approx_fanout_estimate(inputs, language_labels(inputs["lid"])).first()
    release = work_metadata(inputs).where("id is not null")
    assert estimate == (release.count(), 30)


@pytest.mark.parametrize("seed", [1, 2])
def test_cross_catalog_counts_are_those_of_the_matches(spark, seed):
    works, sources = messy_crosswalk(seed)
    want = Counter((w, d) for w, _, d, _ in brute_cross_catalog(works, sources))
    got = profiles.cross_catalog_counts(*frames(spark, works, sources)).collect()
    assert {(r.id, r.dataset): r.n_records for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("seed, k", [(1, 3), (2, 5), (3, 50)])
def test_crosswalk_fanout_top_brute_force(spark, seed, k):
    _, sources = messy_crosswalk(seed)
    got = [tuple(r) for r in profiles.crosswalk_fanout_top(frames(spark, [], sources)[1], k).orderBy("rank").collect()]
    sizes = []
    for m in {m for _, m, _ in sources if m is not None}:
        group = [(o, d) for o, mm, d in sources if mm == m]
        sizes.append((m, len({o for o, d in group if d == "primary" and o is not None}), len(group),
                      len({d for _, d in group if d is not None})))
    sizes.sort(key=lambda s: (-s[1], -s[2], s[0]))
    assert got == [(i + 1, *s) for i, s in enumerate(sizes[:k])]


def test_crosswalk_fanout_top_holds_each_source_row_once(spark):
    _, sources = messy_crosswalk(1)
    plan = profiles.crosswalk_fanout_top(frames(spark, [], sources)[1])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Expand" not in plan


def test_flag_transitions_brute_force(spark):
    rng = random.Random(11)
    schema = "id string, is_a boolean, is_b boolean"

    def rows():
        return [(rng.choice([f"w{i}" for i in range(25)] + [None]), rng.choice([True, False, None]),
                 rng.choice([True, None])) for _ in range(40)]

    new, old = rows(), rows()
    got = {tuple(r[:3]): r[3] for r in profiles.flag_transitions(
        spark.createDataFrame(new, schema), spark.createDataFrame(old, schema), ["is_a", "is_b"]).collect()}
    once_new = {k: r for k, r in ((r[0], r) for r in new) if k is not None and sum(x[0] == k for x in new) == 1}
    once_old = {k: r for k, r in ((r[0], r) for r in old) if k is not None and sum(x[0] == k for x in old) == 1}
    want = Counter()
    for k in set(once_new) & set(once_old):
        for j, c in ((1, "is_a"), (2, "is_b")):
            want[(c, once_old[k][j], once_new[k][j])] += 1
    assert got == dict(want)


def test_language_transitions_brute_force(spark):
    rng = random.Random(13)
    schema = "id string, title_language string, abstract_language string"
    langs = ["en", "de", "fr", None]

    def rows():
        return [(rng.choice([f"w{i}" for i in range(25)] + [None]), rng.choice(langs), rng.choice(langs))
                for _ in range(45)]

    new, old = rows(), rows()
    got = {tuple(r[:3]): r[3] for r in profiles.language_transitions(
        spark.createDataFrame(new, schema), spark.createDataFrame(old, schema)).collect()}
    once_new = {r[0]: r for r in new if r[0] is not None and sum(x[0] == r[0] for x in new) == 1}
    once_old = {r[0]: r for r in old if r[0] is not None and sum(x[0] == r[0] for x in old) == 1}
    want = Counter()
    for k in set(once_new) & set(once_old):
        for j, c in ((1, "title_language"), (2, "abstract_language")):
            if once_old[k][j] != once_new[k][j]:
                want[(c, once_old[k][j], once_new[k][j])] += 1
    assert want and got == dict(want)


def test_cluster_churn_brute_force(spark):
    rng = random.Random(17)
    schema = "id string, cluster_id bigint"

    def rows():
        # Cluster 0 holds most works, as an oversized cluster would; ids and clusters repeat and go NULL.
        out = [(rng.choice([f"w{i}" for i in range(30)] + [None]), rng.choice([0, 0, 0, 1, 2, None]))
               for _ in range(50)]
        return out + out[:5]

    new, old = rows(), rows()
    got = {r["cluster_id"]: tuple(r[1:]) for r in profiles.cluster_churn(
        spark.createDataFrame(new, schema), spark.createDataFrame(old, schema)).collect()}
    new_pairs = {r for r in new if r[0] is not None}
    old_pairs = {r for r in old if r[0] is not None}
    want = {}
    for k in {c for _, c in new_pairs | old_pairs}:
        n = {i for i, c in new_pairs if c == k}
        o = {i for i, c in old_pairs if c == k}
        want[k] = (len(o), len(n), len(n & o), len(n - o), len(o - n))
    assert got == want


@pytest.mark.parametrize("seed", [19, 23])
def test_new_work_coverage_brute_force(spark, seed):
    rng = random.Random(seed)
    schema = "id string, lang string, is_a boolean, is_b boolean"

    def rows(ids):
        return [(rng.choice(ids + [None]), rng.choice(["en", None]), rng.choice([True, False, None]),
                 rng.choice([True, None])) for _ in range(40)]

    old = rows([f"w{i}" for i in range(20)])
    new = rows([f"w{i}" for i in range(35)])
    new += new[:4]
    got = {r["column_name"]: tuple(r[1:]) for r in profiles.new_work_coverage(
        spark.createDataFrame(new, schema), spark.createDataFrame(old, schema),
        ["id", "lang", "is_a", "is_b"], ["is_a", "is_b"]).collect()}
    known = {r[0] for r in old}
    added = [r for r in new if r[0] is not None and r[0] not in known]
    want = {"lang": (len(added), sum(r[1] is not None for r in added), None)}
    for j, c in ((2, "is_a"), (3, "is_b")):
        want[c] = (len(added), sum(r[j] is not None for r in added), sum(r[j] is True for r in added))
    assert added and got == want


def test_new_work_coverage_without_new_works(spark):
    schema = "id string, is_a boolean"
    same = [("w1", True), ("w2", None)]
    got = profiles.new_work_coverage(
        spark.createDataFrame(same, schema), spark.createDataFrame(same, schema), ["id", "is_a"], ["is_a"]).collect()
    assert [tuple(r) for r in got] == [("is_a", 0, 0, 0)]
