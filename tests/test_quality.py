"""Release checks on hand-built tables: NULLs, repeated keys, empty tables and the exact 5% bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.operators import quality

SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("lang", T.StringType()),
     T.StructField("is_a", T.BooleanType()), T.StructField("is_b", T.BooleanType())]
)
COLUMNS = ["id", "lang", "is_a", "is_b"]
FLAGS = ["is_a", "is_b"]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def as_dict(df):
    return {r["column_name"]: r["n"] for r in df.collect()}


def test_counts_skip_nulls_and_count_repeats(spark):
    df = table(spark, [("w1", "en", True, None), ("w1", None, False, None), (None, "fr", True, True)])
    assert as_dict(quality.count_non_null(df, COLUMNS)) == {"id": 2, "lang": 2, "is_a": 3, "is_b": 1}
    assert as_dict(quality.count_true(df, FLAGS)) == {"is_a": 2, "is_b": 1}


def test_counts_of_an_empty_table_are_zero(spark):
    df = table(spark, [])
    assert as_dict(quality.count_non_null(df, COLUMNS)) == {c: 0 for c in COLUMNS}
    assert as_dict(quality.count_true(df, FLAGS)) == {f: 0 for f in FLAGS}


@pytest.mark.parametrize(
    "ids, passed",
    [
        (["a", "b", "c"], True),
        (["a", "b", "a"], False),
        (["a", None, None], True),
        ([], True),
    ],
)
def test_unique_key_ignores_null_keys(spark, ids, passed):
    df = table(spark, [(i, None, None, None) for i in ids])
    row = quality.check_unique_key(df, "id").first()
    assert row["passed"] is passed
    assert row["observed"] == len({i for i in ids if i is not None})
    assert row["baseline"] == len([i for i in ids if i is not None])


@pytest.mark.parametrize(
    "observed, baseline, passed",
    [
        (100, 100, True),
        (104, 100, True),
        (105, 100, False),
        (95, 100, False),
        (96, 100, True),
        (1049999, 1000000, True),
        (1050000, 1000000, False),
        (0, 0, False),
        (1, 0, False),
    ],
)
def test_tolerance_is_strict_and_exact(spark, observed, baseline, passed):
    df = spark.createDataFrame([(observed, baseline)], "o long, b long")
    assert df.select(quality.within_tolerance("o", "b").alias("p")).first()["p"] is passed


def test_validate_release_has_one_row_per_check(spark):
    old = table(spark, [(f"w{i}", "en", i % 2 == 0, True) for i in range(100)])
    new = table(spark, [(f"w{i}", "en" if i < 98 else None, i % 2 == 0, i < 90) for i in range(100)])
    report = {(r["check_name"], r["column_name"]): r for r in quality.validate_release(new, old, COLUMNS, FLAGS).collect()}
    assert len(report) == 1 + len(COLUMNS) + len(FLAGS)
    assert report[("unique", "id")]["passed"] is True
    assert (report[("non_null_drift", "lang")]["observed"], report[("non_null_drift", "lang")]["baseline"]) == (98, 100)
    assert report[("non_null_drift", "lang")]["passed"] is True
    assert (report[("positive_drift", "is_b")]["observed"], report[("positive_drift", "is_b")]["baseline"]) == (90, 100)
    assert report[("positive_drift", "is_b")]["passed"] is False
    assert report[("positive_drift", "is_a")]["passed"] is True


def test_validate_release_matches_the_single_checks(spark):
    old = table(spark, [("w1", "en", True, None), ("w2", None, False, True), ("w3", "de", True, True)])
    new = table(spark, [("w1", "en", True, None), ("w1", "fr", None, True), (None, "de", True, False)])
    suite = {(r[0], r[1]): tuple(r) for r in quality.validate_release(new, old, COLUMNS, FLAGS).collect()}
    single = (
        quality.check_unique_key(new, "id")
        .unionByName(quality.check_non_null_drift(new, old, COLUMNS))
        .unionByName(quality.check_positive_drift(new, old, FLAGS))
    )
    assert suite == {(r[0], r[1]): tuple(r) for r in single.collect()}


def test_missing_baseline_column_fails_unless_skipped(spark):
    old = table(spark, [("w1", "en", True, True)]).drop("is_b")
    new = table(spark, [("w1", "en", True, True)])
    report = {(r[0], r[1]): r for r in quality.validate_release(new, old, COLUMNS, FLAGS).collect()}
    assert report[("positive_drift", "is_b")]["baseline"] == 0
    assert report[("positive_drift", "is_b")]["passed"] is False
    skipped = quality.validate_release(new, old, COLUMNS, FLAGS, skip_missing_baseline=True)
    names = {(r[0], r[1]) for r in skipped.collect()}
    assert ("positive_drift", "is_b") not in names and ("non_null_drift", "is_b") not in names
    assert ("unique", "id") in names


def test_gate_decision_names_failures_in_order(spark):
    rows = [("unique", "id", 3, 3, True), ("positive_drift", "is_b", 1, 2, False), ("non_null_drift", "lang", 0, 0, None)]
    report = spark.createDataFrame(rows, "check_name string, column_name string, observed long, baseline long, passed boolean")
    gate = quality.gate_decision(report).first()
    assert (gate["n_checks"], gate["n_failed"], gate["passed"]) == (3, 2, False)
    assert gate["failed_checks"] == ["non_null_drift:lang", "positive_drift:is_b"]


def test_drift_summary_ratio_is_null_on_empty_baseline(spark):
    old = table(spark, [("w1", None, False, True), ("w2", None, False, True)])
    new = table(spark, [("w1", "en", True, True)])
    rows = {(r["column_name"], r["kind"]): r for r in quality.drift_summary(new, old, COLUMNS, FLAGS).collect()}
    assert rows[("lang", "non_null")]["ratio"] is None
    assert rows[("is_a", "true")]["ratio"] is None
    assert rows[("is_b", "true")]["ratio"] == pytest.approx(0.5)
    assert rows[("id", "non_null")]["new_count"] == 1 and rows[("id", "non_null")]["old_count"] == 2


def test_checks_scan_each_table_once(spark):
    new = table(spark, [("w1", "en", True, True)]).where(F.col("id").isNotNull())
    old = table(spark, [("w1", "en", True, True)])
    plan = quality.validate_release(new, old, COLUMNS, FLAGS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 2


def test_validate_release_keeps_one_count_per_key(spark):
    new = table(spark, [("w1", "en", True, None), ("w2", None, False, True)])
    plan = quality.validate_release(new, new, COLUMNS, FLAGS)._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=[" in line and "keys=[]" not in line]
    assert grouped and all(line.count("count(") <= 1 for line in grouped)


def test_counts_by_group(spark):
    schema = "day string, id string, lang string, is_a boolean, is_b boolean"
    rows = [("d1", "w1", "en", True, None), ("d1", "w2", None, False, True), ("d2", "w1", "en", None, None)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in quality.counts_by(spark.createDataFrame(rows, schema), "day", COLUMNS, FLAGS).collect()}
    assert got == {
        ("d1", "id"): (2, None), ("d1", "lang"): (1, None), ("d1", "is_a"): (2, 1), ("d1", "is_b"): (1, 1),
        ("d2", "id"): (1, None), ("d2", "lang"): (1, None), ("d2", "is_a"): (0, 0), ("d2", "is_b"): (0, 0),
    }


def test_reconcile_counts_copies_and_nulls(spark):
    a = table(spark, [("w1", "en", True, None), ("w1", "en", True, None), (None, None, None, None), ("w2", "fr", False, True)])
    b = table(spark, [("w1", "en", True, None), (None, None, None, None), ("w2", "fr", False, False)])
    got = {tuple(r) for r in quality.reconcile(a, b, COLUMNS).collect()}
    assert got == {("w1", "en", True, None, 2, 1), ("w2", "fr", False, True, 1, 0), ("w2", "fr", False, False, 0, 1)}
    assert quality.reconcile(a, a, COLUMNS).count() == 0
