"""Releases corrected work by work end up as a full build."""

from __future__ import annotations

import pytest

from conftest import data_dir, make_inputs, multiset
from worksmith import jobs
from worksmith.plans.changes import changed_works, refresh_changed_works
from worksmith.plans.works import work_metadata
from worksmith.sources.store import ReleaseStore
from worksmith.streaming.scores import stream_score_updates

BEFORE = {
    "works": [("a",), ("b",), ("b",), ("c",), ("d",), ("e",), (None,)],
    "sources": [("a", "m1", "primary"), ("b", "m1", "primary"), ("c", "m2", "primary"), ("d", "m3", "primary"), ("x", "m3", "index_b")],
    "predictions": [("m1", True, False, False, False, None), ("m2", False, False, False, False, False)],
    "chip_predictions": [("m2",)],
    "lid": [("e", True, True, "ENGLISH", None, None, None)],
    "cluster_assignment": [("m3", 7)],
}


@pytest.mark.parametrize(("changes", "reached"), [
    ({"works": [("a",), ("b",), ("c",), ("d",), ("e",), (None,), (None,)], "chip_predictions": []}, {"b", "c", None}),
    ({"sources": BEFORE["sources"][1:] + [("e", "m1", "primary"), ("y", "m1", "index_b")], "cluster_assignment": [("m3", None)]}, {"a", "d", "e"}),
    ({"predictions": BEFORE["predictions"] + [("m2", False, False, False, False, False)], "lid": []}, {"c", "e"}),
    ({"sources": BEFORE["sources"][1:] + [(None, "m2", "primary")], "predictions": []}, {"a", "b", "c"}),
    ({"llm_predictions": [("m9",)]}, set()),
])
def test_only_reached_works_are_replaced(spark, scratch, changes, reached):
    before, now = make_inputs(spark, BEFORE), make_inputs(spark, {**BEFORE, **changes})
    assert {r.id for r in changed_works(before, now).collect()} == reached
    store = ReleaseStore(spark, scratch)
    store.promote(work_metadata(before))
    old = store.production_path()
    assert multiset(refresh_changed_works(store, before, now).collect()) == multiset(work_metadata(now).collect())
    assert (store.production_path() == old) == (not reached)


def test_months_are_compared_with_few_reads_of_the_crosswalk(spark):
    """Both months' rows are compared, and only this month's links are followed."""
    before, now = make_inputs(spark, BEFORE), make_inputs(spark, BEFORE)
    plan = changed_works(before, now)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ExistingRDD[orig_id") == 3


def test_scores_that_arrive_late_or_again(spark, scratch):
    """Files arrive over three runs, of which the last opens the store anew."""
    inputs = make_inputs(spark, {**BEFORE, "ai_safety_predictions": [("m1", True), ("m1", True), ("m3", False)], "llm_predictions": [("m1",)]})
    static = {name: inputs[name] for name in ("works", "sources", "lid")}
    late = [name for name in inputs if name not in static]
    locations = {name: f"{scratch}/in/{name}" for name in late}
    store = ReleaseStore(spark, f"{scratch}/store")
    for name in late:
        inputs[name].limit(0).write.parquet(locations[name])
    first = multiset(stream_score_updates(store, static, locations).collect())
    assert first == multiset(work_metadata({**make_inputs(spark, {}), **static}).collect())
    for name in late[:3]:
        inputs[name].write.mode("append").parquet(locations[name])
    stream_score_updates(store, static, locations, max_files=1)
    for name in late[3:]:
        inputs[name].write.mode("append").parquet(locations[name])
    again = ReleaseStore(spark, f"{scratch}/store")
    assert multiset(stream_score_updates(again, static, locations).collect()) == multiset(work_metadata(inputs).collect())


def test_superseded_exports_are_listed_for_their_owner(spark, scratch):
    rows = spark.range(3)
    first, second = ReleaseStore(spark, scratch), ReleaseStore(spark, scratch)
    first.write_staging(rows)
    old = first.export_jsonl(rows)
    assert first.superseded() == []
    new = second.export_jsonl(rows)
    assert second.superseded() == [old] and second.export_path() == new


def test_production_is_documented_where_it_is_stored(spark):
    folder = data_dir("odd")
    assert jobs.document_release(spark, folder).count() == 12
    assert spark.table(jobs.RELEASE_TABLE).count() == spark.read.parquet(f"{folder}/released_metadata.parquet").count()
