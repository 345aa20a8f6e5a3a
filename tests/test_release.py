"""The release store, published versions, the monthly refresh and the streaming path, as round trips."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import RELEASE_SCHEMA, SPEC, make_inputs, multiset
from worksmith.plans import refresh
from worksmith.plans.works import RELEASE_COLUMNS, work_metadata
from worksmith.sources.catalog import ManagedTableError, document_table, table_description
from worksmith.sources.release import Releases, VersionExistsError, package_release
from worksmith.sources.store import MissingTableError, ReleaseStore
from worksmith.streaming.incremental import run_incremental, side_table


def release_rows(n: int, flag_every: int = 2):
    return [
        (f"w{i}", "en", None, i % flag_every == 0, None, None, None, None, None, False, None, i)
        for i in range(n)
    ]


def release_df(spark, rows):
    return spark.createDataFrame(rows, RELEASE_SCHEMA)


def test_generations_replace_whole_tables(spark, scratch):
    store = ReleaseStore(spark, scratch)
    with pytest.raises(MissingTableError):
        store.production()
    assert not store.has_production()
    first = store.promote(release_df(spark, release_rows(5)))
    second = store.promote(release_df(spark, release_rows(3)))
    assert first != second
    assert store.production_path() == second
    assert store.production().count() == 3
    store.write_staging(release_df(spark, release_rows(7)))
    assert store.staging().count() == 7


def test_snapshot_of_the_same_day_replaces_it(spark, scratch):
    store = ReleaseStore(spark, scratch)
    day1, day2 = dt.date(2024, 1, 25), dt.date(2024, 2, 25)
    store.write_snapshot(release_df(spark, release_rows(4)), day1)
    store.write_snapshot(release_df(spark, release_rows(6)), day2)
    store.write_snapshot(release_df(spark, release_rows(2)), day2)
    assert store.snapshot_dates() == [day1, day2]
    assert {r["snapshot_date"]: r["n_rows"] for r in store.snapshot_history().collect()} == {day1: 4, day2: 2}
    assert store.snapshot(day2).count() == 2


def test_export_round_trip_with_row_cap(spark, scratch):
    store = ReleaseStore(spark, scratch)
    rows = release_rows(25) + [(None, None, None, None, None, None, None, None, None, None, None, None)]
    store.export_jsonl(release_df(spark, rows).repartition(2), max_rows_per_file=4)
    shards = [n for n in os.listdir(store.export_path()) if n.endswith(".json")]
    assert len(shards) >= 7
    for name in shards:
        with open(os.path.join(store.export_path(), name)) as fh:
            assert len(fh.readlines()) <= 4
    assert multiset(store.read_export(RELEASE_SCHEMA).collect()) == multiset(rows)
    store.export_jsonl(release_df(spark, rows[:3]))
    assert store.read_export(RELEASE_SCHEMA).count() == 3


def test_package_manifest_counts_every_line(spark, scratch):
    rows = release_rows(30)
    path = f"{scratch}/package"
    manifest = package_release(release_df(spark, rows).repartition(3), path, max_rows_per_file=7).collect()
    assert sum(r["rows"] for r in manifest) == 30
    assert all(r["rows"] <= 7 for r in manifest)
    for r in manifest:
        with gzip.open(os.path.join(path, r["file"]), "rt") as fh:
            lines = fh.read().splitlines()
        assert len(lines) == r["rows"]
        assert os.path.getsize(os.path.join(path, r["file"])) == r["bytes"]
        assert {json.loads(line)["id"] for line in lines} <= {f"w{i}" for i in range(30)}


def test_publish_read_round_trip_and_metadata_inheritance(spark, scratch):
    releases = Releases(spark, scratch)
    rows = release_rows(12)
    releases.publish(release_df(spark, rows), "1.0.0", {"title": "Works", "license": "open"}, max_rows_per_file=5)
    releases.publish(release_df(spark, rows[:4]), "1.1.0", {"license": "cc"})
    assert releases.versions() == ["1.0.0", "1.1.0"]
    assert multiset(releases.read("1.0.0", RELEASE_SCHEMA).collect()) == multiset(rows)
    meta = json.loads(releases.manifest("1.1.0").first()["metadata"])
    assert meta == {"title": "Works", "license": "cc", "version": "1.1.0"}
    assert {r["version"]: r["n_rows"] for r in releases.summary().collect()} == {"1.0.0": 12, "1.1.0": 4}
    with pytest.raises(VersionExistsError):
        releases.publish(release_df(spark, rows), "1.0.0")


def test_publish_of_an_empty_release(spark, scratch):
    releases = Releases(spark, scratch)
    releases.publish(release_df(spark, []), "0.1.0")
    assert releases.read("0.1.0", RELEASE_SCHEMA).count() == 0
    assert {r["version"]: r["n_rows"] for r in releases.summary().collect()} == {"0.1.0": 0}


def small_inputs(spark, n_works: int):
    """Linked works where every release column has some non-NULL and some true values."""
    ids = range(n_works)
    return make_inputs(spark, {
        "works": [(f"w{i}",) for i in ids],
        "sources": [(f"w{i}", f"m{i}", "primary") for i in ids],
        "predictions": [(f"m{i}", i % 2 == 0, i % 3 == 0, i % 5 == 0, i % 7 == 0, i % 4 == 0) for i in ids],
        "ai_safety_predictions": [(f"m{i}", i % 3 == 0) for i in ids],
        "chip_predictions": [(f"m{i}",) for i in ids if i % 4 == 0],
        "llm_predictions": [(f"m{i}",) for i in ids if i % 6 == 0],
        "lid": [(f"w{i}", True, True, "EN", True, i % 2 == 0, "fr") for i in ids],
        "cluster_assignment": [(f"m{i}", i % 3) for i in ids],
    })


def test_refresh_bootstraps_then_gates_on_drift(spark, scratch):
    day = dt.date(2024, 3, 25)
    report = refresh.refresh_release(spark, small_inputs(spark, 200), SPEC, scratch, "1.0.0", day, bootstrap=True)
    assert {r["check_name"] for r in report.collect()} == {"unique"}
    store = ReleaseStore(spark, scratch)
    assert store.production().count() == 200
    assert store.snapshot_dates() == [day]
    assert Releases(spark, scratch).versions() == ["1.0.0"]
    assert multiset(store.read_export(RELEASE_SCHEMA).collect()) == multiset(store.production().collect())

    grown = small_inputs(spark, 260)
    with pytest.raises(refresh.ReleaseRejected) as rejected:
        refresh.refresh_release(spark, grown, SPEC, scratch, "1.1.0", dt.date(2024, 4, 25))
    assert "non_null_drift:id" in rejected.value.failed
    assert store.production().count() == 200
    assert Releases(spark, scratch).versions() == ["1.0.0"]

    steady = refresh.refresh_release(spark, small_inputs(spark, 201), SPEC, scratch, "1.2.0", dt.date(2024, 5, 25))
    assert len(steady.collect()) == 21 and all(r["passed"] for r in steady.collect())
    assert store.production().count() == 201


def test_refresh_resumes_after_the_last_finished_step(spark, scratch):
    day = dt.date(2024, 6, 25)
    inputs = small_inputs(spark, 20)
    refresh.refresh_release(spark, inputs, SPEC, scratch, "1.0.0", day, bootstrap=True, stop_after="promote")
    store = ReleaseStore(spark, scratch)
    production = store.production_path()
    assert store.snapshot_dates() == []
    refresh.refresh_release(spark, inputs, SPEC, scratch, "1.0.0", day, bootstrap=True)
    assert store.production_path() == production
    assert store.snapshot_dates() == [day]
    assert Releases(spark, scratch).versions() == ["1.0.0"]


def test_stream_gives_the_batch_release(spark, scratch):
    inputs = small_inputs(spark, 15)
    works_dir = f"{scratch}/works"
    inputs["works"].write.parquet(works_dir)
    got = run_incremental(spark, works_dir, inputs["works"].schema, inputs, f"{scratch}/sides",
                          f"{scratch}/out", f"{scratch}/ckpt")
    assert multiset(got.select(*RELEASE_COLUMNS).collect()) == multiset(work_metadata(inputs).collect())
    again = run_incremental(spark, works_dir, inputs["works"].schema, inputs, f"{scratch}/sides",
                            f"{scratch}/out", f"{scratch}/ckpt")
    assert again.count() == 15


def test_stream_restarts_after_a_half_written_side_table_and_without_files(spark, scratch):
    inputs = small_inputs(spark, 12)
    os.makedirs(f"{scratch}/works")
    os.makedirs(f"{scratch}/sides/gen-00000000")

    def run():
        return run_incremental(spark, f"{scratch}/works", inputs["works"].schema, inputs, f"{scratch}/sides",
                               f"{scratch}/out", f"{scratch}/ckpt")

    assert run().columns == RELEASE_COLUMNS and run().count() == 0
    for part in ("id < 'w5'", "id >= 'w5'"):
        inputs["works"].where(part).write.mode("append").parquet(f"{scratch}/works")
        got = run()
    assert multiset(got.collect()) == multiset(work_metadata(inputs).collect())


def test_side_table_holds_each_linked_id(spark):
    inputs = small_inputs(spark, 6)
    ids = {r[0] for r in side_table(inputs).select(F.col(side_table(inputs).columns[0])).collect()}
    assert ids == {f"w{i}" for i in range(6)}


def test_diff_of_two_published_versions(spark, scratch):
    releases = Releases(spark, scratch)
    old = release_rows(6)
    new = [r for r in old if r[0] != "w0"] + [("w9",) + old[1][1:]]
    new = [(r[0], "de") + r[2:] if r[0] == "w2" else r for r in new]
    releases.publish(release_df(spark, old), "1.0.0")
    releases.publish(release_df(spark, new), "1.1.0")
    got = {r["id"]: (r["change"], list(r["changed_columns"])) for r in releases.diff("1.1.0", "1.0.0", RELEASE_SCHEMA).collect()}
    assert got == {"w0": ("removed", []), "w9": ("added", []), "w2": ("changed", ["title_language"])}


def test_snapshots_keep_a_column_that_older_ones_lack(spark, scratch):
    store = ReleaseStore(spark, scratch)
    store.write_snapshot(release_df(spark, release_rows(2)).drop("is_llm"), dt.date(2024, 1, 25))
    store.write_snapshot(release_df(spark, release_rows(3)), dt.date(2024, 2, 25))
    for rows in (store.snapshots(), store.snapshots(RELEASE_SCHEMA)):
        assert set(rows.columns) == {*RELEASE_SCHEMA.fieldNames(), "snapshot_date"}
        assert rows.count() == 5 and rows.where("snapshot_date = '2024-01-25' and is_llm is null").count() == 2


def test_a_second_staging_or_export_leaves_no_earlier_files(spark, scratch):
    store = ReleaseStore(spark, scratch)
    for n in (9, 2):
        store.write_staging(release_df(spark, release_rows(n)))
        store.export_jsonl(store.staging(), 1)
    assert len(os.listdir(f"{scratch}/export")) == len(os.listdir(f"{scratch}/staging")) == 1
    assert store.read_export(RELEASE_SCHEMA).count() == 2


def test_documented_table_moves_and_a_managed_one_is_left_alone(spark, scratch):
    schema = type(RELEASE_SCHEMA)([type(f)(f.name, f.dataType, True, {"comment": f"It's {f.name}"}) for f in RELEASE_SCHEMA])
    store = ReleaseStore(spark, scratch)
    name = f"documented_{os.path.basename(scratch).replace('-', '_')}"
    for n in (4, 2):
        columns = document_table(spark, name, store.promote(release_df(spark, release_rows(n))), schema, f"Release of {n}")
        assert spark.table(name).count() == n and table_description(spark, name) == f"Release of {n}"
        assert {r.column_name: r.description for r in columns.collect()}["is_ai"] == "It's is_ai"
    managed = f"{name}_managed"
    spark.range(3).write.saveAsTable(managed)
    with pytest.raises(ManagedTableError):
        document_table(spark, managed, store.production_path(), schema, "x")
    assert spark.table(managed).count() == 3


def test_a_rejected_run_passes_once_its_inputs_are_corrected(spark, scratch):
    refresh.refresh_release(spark, small_inputs(spark, 200), SPEC, scratch, "1.0.0", dt.date(2024, 3, 25), bootstrap=True)
    day = dt.date(2024, 4, 25)
    with pytest.raises(refresh.ReleaseRejected):
        refresh.refresh_release(spark, small_inputs(spark, 260), SPEC, scratch, "1.1.0", day)
    refresh.refresh_release(spark, small_inputs(spark, 201), SPEC, scratch, "1.1.0", day)
    assert ReleaseStore(spark, scratch).production().count() == 201


def test_a_published_version_stops_the_run_before_promotion(spark, scratch):
    refresh.refresh_release(spark, small_inputs(spark, 200), SPEC, scratch, "1.0.0", dt.date(2024, 3, 25), bootstrap=True)
    with pytest.raises(VersionExistsError):
        refresh.refresh_release(spark, small_inputs(spark, 201), SPEC, scratch, "1.0.0", dt.date(2024, 4, 25))
    assert ReleaseStore(spark, scratch).production().count() == 200


def test_a_failed_check_is_reported_and_leaves_production(spark, scratch):
    store = ReleaseStore(spark, scratch)
    store.promote(release_df(spark, release_rows(3)))
    report = spark.createDataFrame([("unique", "id", 1, 0, False)], refresh.REPORT_SCHEMA)
    with pytest.raises(refresh.ReleaseRejected, match="unique:id"):
        refresh.promote_if_passed(store, release_df(spark, release_rows(9)), report)
    assert store.production().count() == 3


def test_a_run_stopped_after_each_step_ends_like_an_uninterrupted_one(spark, scratch):
    inputs, day = small_inputs(spark, 20), dt.date(2024, 6, 25)
    ends = []
    for root, stops in ((f"{scratch}/once", [None]), (f"{scratch}/stopped", [*refresh.STEPS, None])):
        table = f"refreshed_{os.path.basename(scratch).replace('-', '_')}_{len(stops)}"
        for stop in stops:
            refresh.refresh_release(spark, inputs, SPEC, root, None, day, table=table, bootstrap=True, stop_after=stop)
        store, releases = ReleaseStore(spark, root), Releases(spark, root)
        stored = [sorted(os.listdir(f"{root}/{part}")) for part in ("staging", "production", "export", "snapshots")]
        rows = [frame.count() for frame in (store.production(), spark.table(table), releases.read("1.0.0", RELEASE_SCHEMA))]
        ends.append((stored, rows, releases.versions()))
    assert ends[0] == ends[1] and ends[0][1] == [20, 20, 20]


def test_a_failed_publish_leaves_nothing_and_can_be_retried(spark, scratch):
    releases = Releases(spark, scratch)
    broken = release_df(spark, release_rows(5)).withColumn("cluster_id", F.raise_error(F.lit("made up for the test")).cast("long"))
    with pytest.raises(Exception, match="made up for the test"):
        releases.publish(broken, "1.0.0")
    assert os.listdir(f"{scratch}/releases/1.0.0") == [] and releases.versions() == []
    releases.publish(release_df(spark, release_rows(5)), "1.0.0")
    assert releases.summary().collect() == [("1.0.0", 5)] and releases.next_version() == "1.1.0"


def test_a_build_from_one_partition_is_staged_in_several_files(spark, scratch):
    store, build = ReleaseStore(spark, scratch), release_df(spark, release_rows(5)).coalesce(1)
    refresh.release_build(store, build, RELEASE_SCHEMA, "1.0.0", dt.date(2024, 1, 1), max_rows_per_file=2, stop_after="stage")
    assert len(store.staging().inputFiles()) == 3 and store.staging().count() == 5


def test_replay_keeps_production_and_versions_between_months(spark, scratch):
    months = [work_metadata(small_inputs(spark, n)) for n in (200, 260, 201, 202)]
    months[3] = months[3].unionByName(months[3].where("id = 'w0'"))
    dated = [build.withColumn("snapshot_date", F.lit(dt.date(2024, k + 1, 1))) for k, build in enumerate(months)]
    reduce(DataFrame.unionByName, dated).write.parquet(f"{scratch}/builds")
    builds, store = spark.read.parquet(f"{scratch}/builds"), ReleaseStore(spark, f"{scratch}/store")
    got = refresh.replay_releases(store, builds, RELEASE_SCHEMA).collect()
    assert [(r.n_rows, r.accepted, r.production_rows, r.version) for r in got] == [
        (200, True, 200, "1.0.0"), (260, False, 200, None), (201, True, 201, "1.1.0"), (203, False, 201, None)]
    assert "non_null_drift:id" in got[1].failed_checks and got[3].failed_checks == ["unique:id"]
    assert refresh.replay_releases(store, builds, RELEASE_SCHEMA).collect() == got
    assert store.snapshot_dates() == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    assert len(os.listdir(f"{scratch}/store/staging")) == len(os.listdir(f"{scratch}/store/export")) == 1


def test_production_returns_to_a_snapshot_and_stays_if_the_day_has_none(spark, scratch):
    store, day = ReleaseStore(spark, scratch), dt.date(2024, 1, 25)
    kept = release_rows(4) + release_rows(1)
    store.write_snapshot(release_df(spark, kept), day)
    store.promote(release_df(spark, release_rows(9)))
    before = store.production_path()
    with pytest.raises(MissingTableError, match="2024-01-26"):
        refresh.rollback_production(store, dt.date(2024, 1, 26))
    assert store.production_path() == before and store.production().count() == 9
    restored = refresh.rollback_production(store, day)
    assert restored.columns == RELEASE_COLUMNS and multiset(restored.collect()) == multiset(release_df(spark, kept).collect())
    assert store.snapshot_dates() == [day] and store.snapshot(day).count() == 5


def test_checks_against_a_snapshot_ignore_production(spark, scratch):
    store, day = ReleaseStore(spark, scratch), dt.date(2024, 1, 25)
    store.write_snapshot(release_df(spark, release_rows(100)), day)
    store.promote(release_df(spark, release_rows(3)))
    for rows, near in ((104, True), (105, False)):
        report = refresh.gate_against_snapshot(release_df(spark, release_rows(rows)), store, day, RELEASE_SCHEMA).collect()
        drift = {r.column_name: r for r in report if r.check_name == "non_null_drift"}
        assert len(report) == 21 and (drift["id"].observed, drift["id"].baseline, drift["id"].passed) == (rows, 100, near)
    with pytest.raises(MissingTableError):
        refresh.gate_against_snapshot(store.production(), store, dt.date(2024, 2, 1), RELEASE_SCHEMA)
