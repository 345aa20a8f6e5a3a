"""Diagnostics and input checks on hand-built rows with expected values written out."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from conftest import RELEASE_SCHEMA, SPEC, make_inputs, multiset
from worksmith.functions.spec import column_spec_schema, project_to_schema, release_schema
from worksmith.operators import enrich, profiles
from worksmith.plans.works import language_labels, subject_flag_names
from worksmith.sources.tables import INPUT_COLUMNS, InputSchemaError, input_validation, require_valid_inputs, scan_table


@pytest.fixture(scope="module")
def release(spark):
    names = RELEASE_SCHEMA.fieldNames()
    rows = [
        {"id": "a", "title_language": "en", "is_ai": True, "is_nlp": True, "cluster_id": 1},
        {"id": "a", "title_language": "en", "abstract_language": "fr", "is_ai": False, "is_nlp": True, "is_cv": True, "cluster_id": 1},
        {"id": "b", "is_nlp": False, "is_robotics": True, "cluster_id": 2},
        {"is_ai": True},
        {},
    ]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], RELEASE_SCHEMA)


@pytest.fixture(scope="module")
def inputs(spark):
    return make_inputs(spark, {
        "works": [("a",), ("b",)],
        "sources": [("a", "m", "primary"), ("b", "m", "primary"), ("b", "m", "primary"), ("x", "m", "Primary"), ("y", "n", None)],
        "predictions": [("m", True, None, None, None, False), ("m", True, None, None, None, False), ("k", True, True, None, None, None),
                        ("k", False, True, None, None, None), (None, True, True, True, True, True), ("one", None, None, None, None, None)],
        "llm_predictions": [("m",), ("z",), ("z",), (None,)],
        "lid": [("a", True, True, "EN", True, True, "fr"), ("a", True, True, "en", True, True, "fr"),
                ("b", True, True, "en", False, True, "fr"), ("b", True, True, "de", True, True, "fr"), (None, True, True, "x", True, True, "y")],
    })


def test_repeated_ids_clusters_and_languages(release):
    assert profiles.fanout_by_work(release).collect() == [("a", 2)]
    assert multiset(profiles.cluster_sizes(release).collect()) == multiset([(1, 2, 1), (2, 1, 0)])
    assert multiset(profiles.language_distribution(release).collect()) == multiset(
        [("title", "en", 2), ("title", None, 3), ("abstract", "fr", 1), ("abstract", None, 4)])


def test_flags(release):
    assert multiset(profiles.flag_profile(release, ["is_ai", "is_nlp"]).collect()) == multiset([("is_ai", 2, 1, 2), ("is_nlp", 2, 1, 2)])
    assert multiset((r.id, r.is_ai, tuple(r.violations)) for r in profiles.flag_hierarchy_violations(release).collect()) == multiset(
        [("a", False, ("is_nlp", "is_cv")), ("b", None, ("is_robotics",))])


def test_conflicting_inputs(inputs):
    assert multiset(profiles.prediction_conflicts(inputs["predictions"]).collect()) == multiset([("m", 2, 1), ("k", 2, 2)])
    assert profiles.label_conflicts(language_labels(inputs["lid"])).collect() == [("b", 2, ["de", "en"])]
    assert profiles.llm_without_scores(inputs["sources"], inputs["predictions"], inputs["llm_predictions"]).collect() == [("z", 0)]
    covered = profiles.attribute_coverage(inputs["sources"], {"predictions": inputs["predictions"]})
    assert covered.collect() == [("predictions", 6, 1, 2)]


def test_dataset_spellings_show_what_the_exact_name_takes(inputs):
    rows = [r.asDict() for r in profiles.dataset_spellings(inputs["sources"]).collect()]
    assert {r["dataset"]: r["n_rows"] for r in rows} == {"primary": 3, "Primary": 1, None: 1}
    assert enrich.filter_dataset(inputs["sources"], "primary").count() == 3


def test_flags_are_renamed_and_unchanged(inputs):
    flags = subject_flag_names(inputs["predictions"].where("merged_id = 'm'"))
    assert flags.columns == ["merged_id", "is_nlp", "is_cv", "is_robotics", "is_cyber"]
    assert flags.collect() == [("m", None, None, None, False)] * 2


def test_column_spec(spark):
    spec = spark.createDataFrame([(2, "is_x", "BOOLEAN", "X?"), (1, "id", "STRING", "Key"), (3, "n", "INT64", None)],
                                 "position int, name string, type string, description string")
    assert column_spec_schema(spec).collect() == [
        (1, "id", "string", True, "Key", False), (2, "is_x", "boolean", True, "X?", True), (3, "n", "bigint", True, None, False)]


def test_projection_fails_on_a_missing_or_mistyped_column(release):
    schema = release_schema(SPEC)
    assert project_to_schema(release.select(*reversed(release.columns)), schema).columns == schema.fieldNames()
    with pytest.raises(AnalysisException):
        project_to_schema(release.drop("is_llm"), schema)
    with pytest.raises(AnalysisException):
        project_to_schema(release.withColumn("cluster_id", release.title_language), schema)


def test_inputs_with_missing_or_mistyped_columns_stop_the_job(spark, inputs, scratch):
    inputs["cluster_assignment"].selectExpr("merged_id", "cast(cluster_id as string) cluster_id").write.parquet(f"{scratch}/typed")
    with pytest.raises(InputSchemaError, match="cluster_id"):
        scan_table(spark, f"{scratch}/typed", INPUT_COLUMNS["cluster_assignment"])
    broken = {**inputs, "works": inputs["works"].withColumnRenamed("id", "ID2")}
    report = {r.table_name: (r.n_rows, r.schema_ok, r.missing) for r in input_validation(broken).collect()}
    assert report["works"] == (2, False, ["id"]) and report["lid"] == (5, True, [])
    with pytest.raises(InputSchemaError, match="works"):
        require_valid_inputs(broken)
    require_valid_inputs(inputs)
