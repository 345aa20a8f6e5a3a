"""Reports across releases and works, on hand-built rows and against their reference SQL."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from conftest import INPUT_SCHEMAS, RELEASE_SCHEMA, data_dir, make_inputs, multiset
from worksmith import jobs
from worksmith.plans import reports

REPORTS = {
    jobs.cluster_growth: reports.CLUSTER_GROWTH_SQL,
    jobs.safety_outside_ai: reports.SAFETY_OUTSIDE_AI_SQL,
    jobs.removed_work_trace: reports.REMOVED_WORK_TRACE_SQL,
    jobs.scoring_backlog: reports.SCORING_BACKLOG_SQL,
    jobs.release_by_doi: reports.RELEASE_BY_DOI_SQL,
    jobs.work_history: reports.WORK_HISTORY_SQL,
    jobs.conflict_free_release: reports.CONFLICT_FREE_RELEASE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_report_matches_its_sql(spark, job, folder):
    tables = ["works", "sources", "predictions", "ai_safety_predictions", "chip_predictions", "llm_predictions",
              "lid", "cluster_assignment", "released_metadata", "past_releases"]
    with duckdb.connect() as con:
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(folder)}/{name}.parquet')")
        expected = con.execute(REPORTS[job]).fetchall()
    assert multiset(job(spark, data_dir(folder)).collect()) == multiset(expected) and expected


def release(spark, *rows):
    """Release rows from (id, named values)."""
    names = RELEASE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({"id": key, **values}.get(c) for c in names) for key, values in rows], RELEASE_SCHEMA)


def test_cluster_growth_counts_works_once(spark):
    works = spark.createDataFrame([("a", 2025), ("a", 2025), ("a", 2020), ("b", 2022), ("c", 2019), ("d", 2023), (None, 2024)],
                                  "id string, publication_year int")
    rows = release(spark, ("a", {"cluster_id": 1, "is_ai": True}), ("a", {"cluster_id": 1}), ("b", {"cluster_id": 1}),
                   ("c", {"cluster_id": 2}), ("d", {"cluster_id": 3}), (None, {"cluster_id": 3}), ("d", {}))
    got = multiset(reports.cluster_growth(works, rows).collect())
    assert got == multiset([(1, 1, 2, 1, 1, 0.5), (3, 1, 0, 0, 0, None)])


def test_removed_works_have_a_cause(spark):
    inputs = make_inputs(spark, {"works": [("kept",), ("unlinked",), ("never",)],
                                 "sources": [("kept", None, "primary"), ("gone", "m", "primary"), ("unlinked", "m", "Primary")]})
    production = release(spark, *[(key, {"is_chip_design_fabrication": False}) for key in ("kept", "unlinked", "gone", "unlinked")],
                         ("never", {}), ("lost", {}), (None, {}))
    got = reports.removed_work_trace(inputs["works"], inputs["sources"], production).collect()
    assert multiset(got) == multiset([("gone", "left_spine", True), ("lost", "left_spine", False), ("unlinked", "lost_link", False)])


def test_clean_doi(spark):
    cases = {" HTTPS://DX.doi.org/10.1/ABÉ\n": "10.1/abÉ", "http://doi.org/https://doi.org/x": "https://doi.org/x",
             "doi.org/10.1/x": "doi.org/10.1/x", "https://doi.org/": None, "\t": None, None: None}
    frame = spark.createDataFrame([(k,) for k in cases], "doi string")
    assert {r.doi: r.clean for r in frame.select("doi", reports.clean_doi(frame.doi).alias("clean")).collect()} == cases


def test_history_splits_a_state_that_returns(spark):
    days = [dt.date(2024, month, 1) for month in (1, 2, 4, 5)]
    held = {"a": [0, 1, 3], "b": [1, 2, 3], None: [0]}
    rows = [(key, *[None] * 11, days[k]) for key, numbers in held.items() for k in numbers] * 2
    past = spark.createDataFrame(rows, RELEASE_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", snapshot_date date")
    got = {(r.id, r.valid_from, r.valid_to) for r in reports.work_history(past).collect()}
    assert got == {("a", days[0], days[2]), ("a", days[3], None), ("b", days[1], None), (None, days[0], days[1])}


def test_contradictions_are_stored_and_not_chosen(spark, scratch):
    inputs = make_inputs(spark, {
        "works": [("a",), ("a",), ("b",), (None,)],
        "sources": [("a", "m", "primary"), ("a", "m", "primary"), ("b", "m", "primary"), ("b", "n", "primary")],
        "cluster_assignment": [("m", 7), ("m", 7), ("n", 1), ("n", None)],
    })
    got = {r.id: (r.cluster_id, r.is_chip_design_fabrication) for r in reports.conflict_free_release(inputs, f"{scratch}/aside").collect()}
    assert got == {"a": (7, False), "b": (None, None)}
    aside = spark.read.parquet(f"{scratch}/aside").collect()
    assert multiset((r.table_name, r.key_value) for r in aside) == multiset(
        [("works", None), ("sources", "b"), ("sources", "b"), ("cluster_assignment", "n"), ("cluster_assignment", "n")])
    assert {"merged_id": "n", "cluster_id": None} in [json.loads(r.row) for r in aside]


def test_contradictions_are_looked_up_without_shuffling_their_tables(spark):
    detected = [("a", True, True, label, None, None, None) for label in ("ENGLISH", "English")]
    inputs = make_inputs(spark, {
        "works": [("a",), ("a",), ("b",), (None,), (None,)],
        "sources": [("a", "m", "primary"), ("b", None, "primary"), ("b", None, "primary"), ("c", None, "primary"), ("c", "m", "primary"), ("c", "n", "primary"),
                    (None, "m", "primary"), (None, "m", "primary"), (None, "n", "primary")],
        "lid": [*detected, ("b", *detected[0][1:]), ("b", True, False, "GERMAN", None, None, None), (None, *detected[0][1:])],
        "chip_predictions": [("m",), ("m",), (None,)],
    })
    clean, aside = reports.set_conflicts_aside(inputs)
    assert {name: multiset(rows.select(*inputs[name].columns[:2]).collect()) for name, rows in clean.items() if name in ("sources", "lid")} == {
        "sources": multiset([("a", "m"), ("b", None)]), "lid": multiset([("a", True), ("a", True)])}
    assert multiset(clean["works"].collect()) == multiset([("a",), ("b",)]) and multiset(clean["chip_predictions"].collect()) == multiset([("m",)])
    assert multiset((r.table_name, r.key_value) for r in aside.collect()) == multiset(
        [("works", None), *[("sources", "c")] * 3, *[("sources", None)] * 2, *[("lid", "b")] * 2, ("lid", None), ("chip_predictions", None)])
    # Each table's rows are shuffled after the lookup, to drop repeats, and not before it.
    plan = aside.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= len(inputs)


def test_safety_works_outside_ai_count_each_work_once(spark):
    safe = {"is_ai_safety": True}
    rows = release(
        spark, ("a", {**safe, "cluster_id": 1, "is_ai": False}), ("a", {**safe, "cluster_id": 1}), ("b", {**safe, "cluster_id": 1, "is_ai": True}),
        ("a", {**safe, "cluster_id": 2, "is_ai": True}), ("c", {**safe, "is_ai": False}), ("c", {**safe, "is_ai": False}),
        (None, {**safe, "cluster_id": 3}), ("d", {"cluster_id": 4, "is_ai": False}), ("e", {"cluster_id": 4, "is_ai_safety": False}))
    got = multiset(reports.safety_outside_ai(rows).collect())
    assert got == multiset([(1, 2, 1, 1, 1), (2, 1, 0, 0, 0), (None, 1, 1, 0, 1)])


def test_backlog_holds_unscored_groups_with_an_english_work(spark):
    def detected(key, title, reliable=True):
        values = {"id": key, "title_success": True, "title_reliable": reliable, "title_label": title}
        return tuple(values.get(field.name) for field in INPUT_SCHEMAS["lid"])

    scored = ("scored",) + (None,) * (len(INPUT_SCHEMAS["predictions"]) - 1)
    inputs = make_inputs(spark, {
        "works": [("en",), ("en",), ("de",), ("unsure",), ("scored en",), ("padded",)],
        "lid": [detected("en", "ENGLISH"), detected("en", "English"), detected("de", "GERMAN"), detected("unsure", "ENGLISH", False),
                detected("scored en", "ENGLISH"), detected("padded", "ENGLISH "), detected("left", "ENGLISH")],
        "sources": [("en", "m", "primary"), ("en", "m", "primary"), ("de", "m", "primary"), ("left", "m", "primary"),
                    ("unsure", "n", "primary"), ("scored en", "scored", "primary"), ("padded", "p", "primary"),
                    ("en", None, "primary"), ("en", "other", "Primary"), ("left", "gone", "primary")],
        "predictions": [scored],
    })
    got = reports.scoring_backlog(inputs["works"], inputs["sources"], inputs["predictions"], inputs["lid"]).collect()
    assert [tuple(r) for r in got] == [("m", 2, 1)]


def test_release_rows_are_listed_under_each_clean_doi(spark):
    works = spark.createDataFrame(
        [("https://doi.org/10.1/A", "a"), ("10.1/a ", "b"), ("10.1/a", "a"), ("10.2/x", "a"), (" ", "c"), (None, "d"), ("10.3/y", "gone"), ("10.4/z", None)],
        "doi string, id string")
    rows = release(spark, ("a", {"cluster_id": 1}), ("a", {"cluster_id": 1}), ("a", {}), ("b", {}), ("c", {}), ("d", {}), (None, {}))
    got = multiset((r.doi, r.id, r.cluster_id, r.n_works) for r in reports.release_by_doi(works, rows).collect())
    assert got == multiset([("10.1/a", "a", 1, 2), ("10.1/a", "a", None, 2), ("10.1/a", "b", None, 2), ("10.2/x", "a", 1, 1), ("10.2/x", "a", None, 1)])
