"""Groupings, drift causes and release histories on rows small enough to check by eye."""

from __future__ import annotations

import datetime as dt

from conftest import RELEASE_SCHEMA, SPEC, multiset
from worksmith.functions.spec import release_schema
from worksmith.plans.drift import check_against_trend, explain_drift, failure_causes
from worksmith.plans.grouping import regroup_works
from worksmith.plans.histories import cluster_lineage, fill_snapshot_gaps, subject_trends

NAMES = RELEASE_SCHEMA.fieldNames()
WORKS = "id string, doi string, publication_year int, work_type string"


def release(spark, rows, dated=False):
    """Release rows from (id, named values) or (month, id, named values)."""
    schema = "snapshot_date date, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RELEASE_SCHEMA)
    made = [(dt.date(2026, row[0], 25) if dated else None, *({"id": row[-2], **row[-1]}.get(c) for c in NAMES)) for row in rows]
    frame = spark.createDataFrame(made, schema)
    return frame if dated else frame.drop("snapshot_date")


def test_works_are_grouped_through_dois_and_titles(spark):
    works = spark.createDataFrame(
        [("c", "10.1/X", None, None), ("b", "https://doi.org/10.1/x", None, None), ("a", None, None, None), ("d", " ", None, None),
         ("e", None, None, None), ("f", None, None, None), (None, "10.1/x", None, None)], WORKS)
    lid = spark.createDataFrame([("a", "On  Things\n"), ("b", "on things"), ("e", "Other"), ("f", "On things"), ("z", "On things"), ("d", " ")],
                                "id string, title string")
    sources = spark.createDataFrame([("a", "m1", "primary"), ("b", "m1", "primary"), ("e", "m1", "primary"), ("c", "m2", "primary"),
                                     ("d", "m2", "primary"), ("f", "m1", "index_b")], "orig_id string, merged_id string, dataset string")
    got = {r.id: tuple(r)[1:] for r in regroup_works(works, sources, lid).collect()}
    together = ("a", 3, ["m1", "m2"], True)
    assert got == {"a": together, "b": together, "c": together, "e": ("e", 1, ["m1"], True), "f": ("f", 1, [], False)}


def test_long_chains_end_in_one_group(spark):
    """Neighbours share a DOI, so the last work reaches the first in 39 steps."""
    works = spark.createDataFrame([(f"w{k:02}", f"d{k + step}", None, None) for k in range(40) for step in (0, 1)], WORKS)
    nothing = spark.createDataFrame([], "id string, title string, orig_id string, merged_id string, dataset string")
    got = regroup_works(works, nothing, nothing).collect()
    assert {(r.group_id, r.n_works) for r in got} == {("w00", 40)} and len(got) == 40


def test_the_broadest_segment_explains_a_failed_check(spark):
    works = spark.createDataFrame([(f"w{k}", None, 2000 + k % 4, "article" if k % 3 else "book") for k in range(80)], WORKS)
    old = release(spark, [(f"w{k}", {"is_ai": True, "is_nlp": k % 2 == 0, "cluster_id": k % 5}) for k in range(80)])
    new = release(spark, [(f"w{k}", {"is_ai": None if k % 4 == 1 else True, "is_nlp": k % 2 == 0 and k > 40, "cluster_id": k % 5}) for k in range(80)])
    rows = explain_drift(new, old, works, release_schema(SPEC)).collect()
    got = {tuple(r) for r in rows if r.column_name in ("is_ai", "is_nlp") and r.check_name == "positive_drift"}
    assert got == {("positive_drift", "is_ai", "publication_year", 2001, None, None, 0, 20), ("positive_drift", "is_nlp", "", None, None, None, 19, 40)}


def test_segments_are_not_shuffled_to_find_causes(spark):
    checks = "check_name string, column_name string, "
    segments = spark.createDataFrame(
        [("positive_drift", "is_ai", 1, 0, 20), ("positive_drift", "is_ai", 2, 30, 30), ("positive_drift", "is_nlp", 1, 0, 20), (None, "is_ai", 1, 0, 20)],
        checks + "cluster_id long, observed long, baseline long")
    failed = spark.createDataFrame([("positive_drift", "is_ai", 60, 80), (None, "is_ai", 60, 80)], checks + "all_observed long, all_baseline long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        causes = failure_causes(segments, failed)
        assert [(r.column_name, r.cluster_id) for r in causes.collect()] == [("is_ai", 1)]
        assert "Exchange hashpartitioning" not in causes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(threshold)


def test_one_faulty_month_does_not_move_the_trend(spark):
    months = {1: 100, 2: 110, 3: 20, 4: 130, 5: 140}
    past = release(spark, [(month, f"w{k}", {"is_ai": True}) for month, count in months.items() for k in range(count)], dated=True)
    schema = release_schema(SPEC)
    checks = {(r.check_name, r.column_name): r for r in check_against_trend(release(spark, [(f"w{k}", {"is_ai": True}) for k in range(150)]), past, schema).collect()}
    ai = checks["positive_drift", "is_ai"]
    assert ai.passed and 148 < ai.expected < 152 and not checks["positive_drift", "is_nlp"].passed
    assert {(r.expected, r.passed) for r in check_against_trend(past.drop("snapshot_date"), past.limit(0), schema).collect()} == {(None, False)}


def test_clusters_are_followed_under_new_numbers(spark):
    members = {1: {7: "abcdef", 8: "xy"}, 2: {1: "abcd", 2: "efxy"}, 4: {5: "abcd", 6: "xy", 9: "q"}}
    rows = [(month, work, {"cluster_id": c}) for month, clusters in members.items() for c, works in clusters.items() for work in works]
    got = {(r.snapshot_date.month, r.cluster_id): (r.n_works, r.previous_id, r.n_kept, r.origin_date.month, r.origin_id)
           for r in cluster_lineage(release(spark, [*rows, *rows[:3], (1, None, {"cluster_id": 3})], dated=True)).collect()}
    assert got == {(1, 7): (6, None, None, 1, 7), (1, 8): (2, None, None, 1, 8), (2, 1): (4, 7, 4, 1, 7), (2, 2): (4, None, None, 2, 2),
                   (4, 5): (4, 1, 4, 1, 7), (4, 6): (2, 2, 2, 2, 2), (4, 9): (1, None, None, 4, 9)}


def test_gaps_are_filled_between_equal_values(spark):
    past = release(spark, [
        (1, "a", {"is_ai": True, "cluster_id": 1}), (2, "a", {}), (3, "a", {"is_ai": True, "cluster_id": 2}), (4, "a", {}),
        (1, "b", {"is_ai": False}), (2, "b", {}), (2, "b", {}), (3, "b", {"is_ai": False}), (2, None, {}),
    ], dated=True)
    filled = fill_snapshot_gaps(past)
    assert multiset((r.snapshot_date.month, r.id, r.is_ai, r.cluster_id, *r.filled_columns) for r in filled.collect()) == multiset([
        (1, "a", True, 1), (2, "a", True, None, "is_ai"), (3, "a", True, 2), (4, "a", None, None),
        (1, "b", False, None), (2, "b", None, None), (2, "b", None, None), (3, "b", False, None), (2, None, None, None),
    ])
    assert fill_snapshot_gaps(filled).where("size(filled_columns) > 0").isEmpty()


def test_unscored_works_count_by_their_cluster(spark):
    works = spark.createDataFrame([(c, None, 2020, None) for c in "abcde"] + [("a", None, 2020, None), ("f", None, None, None)], WORKS)
    rows = release(spark, [("a", {"cluster_id": 1, "is_ai": True}), ("a", {"cluster_id": 1, "is_ai": True}), ("b", {"cluster_id": 1, "is_ai": False}),
                           ("c", {"cluster_id": 1}), ("d", {"cluster_id": 2}), ("e", {}), ("f", {"cluster_id": 1})])
    got = {tuple(r) for r in subject_trends(works, rows).collect() if r.subject == "is_ai"}
    assert got == {(2020, "is_ai", 5, 1, 3, 1.5, 2), (None, "is_ai", 1, 0, 1, 0.5, 0)}
