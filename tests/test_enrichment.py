"""The enrichment on small hand-built inputs: NULL semantics, list flags, languages and fan-out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, make_inputs, multiset
from worksmith.functions.flags import any_flag, reliable_label
from worksmith.operators import enrich
from worksmith.operators.quality import check_unique_key
from worksmith.plans import works
from worksmith.sources.tables import load_inputs

T, F_, N = True, False, None

# Nine spine works.  W99 is linked but absent from the spine; W6 is linked only
# in another dataset; W8's primary link has no merged id.
GOLDEN = {
    "works": [(f"W{i}",) for i in range(1, 10)],
    "sources": [
        ("W1", "M1", "primary"), ("W2", "M1", "primary"), ("W3", "M3", "primary"), ("W4", "M4", "primary"),
        ("W5", "M5", "primary"), ("W8", None, "primary"), ("W9", "M9", "primary"), ("W99", "M1", "primary"),
        ("W3", "M1", "other"), ("W6", "M6", "other"),
    ],
    "predictions": [
        ("M1", F_, T, F_, F_, F_),
        ("M3", F_, F_, F_, F_, T),
        ("M4", F_, N, F_, F_, F_),
        ("M6", T, T, T, T, T),
        ("M9", N, N, T, F_, N),
    ],
    "ai_safety_predictions": [("M1", T), ("M3", T), ("M6", T), ("M9", F_)],
    "chip_predictions": [("M1",), ("M5",), ("M6",), (None,)],
    "llm_predictions": [("M1",), ("M3",), ("M5",), ("M6",)],
    "lid": [
        ("W1", T, T, "ENGLISH", T, T, "ENGLISH"),
        ("W1", T, T, "English", T, T, "english"),
        ("W3", T, F_, "FRENCH", T, T, "GERMAN"),
        ("W4", F_, T, "ENGLISH", N, T, "ENGLISH"),
        ("W5", T, T, "Chinese", T, T, N),
        ("W7", T, T, "SPANISH", F_, F_, N),
    ],
    "cluster_assignment": [("M1", 10), ("M5", 0), ("M6", 30)],
}

# Expected release rows, derived by hand: id, title, abstract, ai, nlp, cv,
# robotics, cyber, safety, chip, llm, cluster.
EXPECTED = [
    ("W1", "english", "english", T, T, F_, F_, F_, T, T, T, 10),
    ("W2", N, N, T, T, F_, F_, F_, T, T, T, 10),
    ("W3", N, "german", F_, F_, F_, F_, T, T, F_, T, N),
    ("W4", N, N, N, N, F_, F_, F_, N, F_, F_, N),
    ("W5", "chinese", N, N, N, N, N, N, N, T, N, 0),
    ("W6", N, N, N, N, N, N, N, N, N, N, N),
    ("W7", "spanish", N, N, N, N, N, N, N, N, N, N),
    ("W8", N, N, N, N, N, N, N, N, F_, N, N),
    ("W9", N, N, T, N, T, F_, N, F_, F_, F_, N),
]


def release(spark, rows):
    return works.work_metadata(make_inputs(spark, rows))


def with_change(table: str, extra: list[tuple] | None = None, replace: list[tuple] | None = None) -> dict:
    rows = {k: list(v) for k, v in GOLDEN.items()}
    rows[table] = replace if replace is not None else rows[table] + (extra or [])
    return rows


def test_golden_release(spark):
    df = release(spark, GOLDEN)
    assert df.columns == works.RELEASE_COLUMNS
    assert multiset(df.collect()) == multiset(EXPECTED)


def test_release_types(spark):
    types = dict(release(spark, GOLDEN).dtypes)
    assert types["id"] == "string" and types["title_language"] == "string"
    assert all(types[c] == "boolean" for c in works.RELEASE_COLUMNS if c.startswith("is_"))
    assert types["cluster_id"] == "bigint"


@pytest.mark.parametrize(
    "table, extra, replace, per_id, total, unique",
    [
        ("sources", [("W1", "M1", "primary")], None, {"W1": 64}, 72, False),
        ("predictions", [("M1", F_, T, F_, F_, F_)], None, {"W1": 4, "W2": 4}, 15, False),
        ("chip_predictions", [("M5",)], None, {"W5": 2}, 10, False),
        ("llm_predictions", [("M5",)], None, {"W5": 1}, 9, True),
        ("lid", [("W7", T, T, "ITALIAN", F_, F_, N)], None, {"W7": 2}, 10, False),
        ("works", [(None,), (None,)], None, {None: 2}, 11, True),
        ("works", None, [], {}, 0, True),
    ],
)
def test_duplicates_multiply(spark, table, extra, replace, per_id, total, unique):
    df = release(spark, with_change(table, extra, replace)).cache()
    assert df.count() == total
    counts = {r["id"]: r["n"] for r in df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for key, n in per_id.items():
        assert counts[key] == n
    assert check_unique_key(df, "id").first()["passed"] is unique
    df.unpersist()


def test_null_ids_stay_all_null(spark):
    df = release(spark, with_change("works", [(None,)]))
    (row,) = df.where(F.col("id").isNull()).collect()
    assert all(v is None for v in row)


def test_any_flag_is_three_valued(spark):
    rows = [(a, b) for a in (T, F_, N) for b in (T, F_, N)]
    df = spark.createDataFrame(rows, "a boolean, b boolean").select("a", "b", any_flag("a", "b").alias("o"))
    for a, b, o in df.collect():
        expected = T if T in (a, b) else (N if N in (a, b) else F_)
        assert o is expected


def test_reliable_label_needs_both_bits(spark):
    rows = [(s, r, lab) for s in (T, F_, N) for r in (T, F_, N) for lab in (" ENGLISH", "Unknown", N)]
    df = spark.createDataFrame(rows, "s boolean, r boolean, l string")
    got = df.select("s", "r", "l", reliable_label("s", "r", "l").alias("o")).collect()
    for s, r, lab, o in got:
        assert o == (lab.lower() if (s is T and r is T and lab is not None) else None)


def test_filter_dataset_is_exact(spark):
    # Made-up crosswalk rows with near spellings of the dataset name.
    df = spark.createDataFrame(
        [("a", "M1", "primary"), ("b", "M1", "Primary"), ("c", "M1", "primary "), ("d", "M1", None)],
        "orig_id string, merged_id string, dataset string",
    )
    assert [r["orig_id"] for r in enrich.filter_dataset(df, "primary").collect()] == ["a"]


def test_membership_flag_tests_the_list_side(spark):
    crosswalk = spark.createDataFrame([("W1", "M1"), ("W2", "M2"), ("W3", None)], "orig_id string, merged_id string")
    positives = spark.createDataFrame([("M1",), (None,)], "merged_id string")
    got = {r["orig_id"]: r["hit"] for r in enrich.membership_flag(crosswalk, positives, "merged_id", "hit").collect()}
    assert got == {"W1": True, "W2": False, "W3": False}


def test_scoped_flag_skips_ids_outside_scope(spark):
    inp = make_inputs(spark, GOLDEN)
    crosswalk = works.primary_crosswalk(inp["sources"])
    got = multiset(works.llm_flags(crosswalk, inp["predictions"], inp["llm_predictions"]).collect())
    assert got == multiset([("W1", T), ("W2", T), ("W3", T), ("W4", F_), ("W9", F_), ("W99", T)])


def test_language_labels_collapse_case_only(spark):
    inp = make_inputs(spark, GOLDEN)
    got = multiset(works.language_labels(inp["lid"]).collect())
    assert got == multiset([
        ("W1", "english", "english"), ("W3", N, "german"), ("W4", N, N), ("W5", "chinese", N), ("W7", "spanish", N),
    ])


def test_enrich_left_keeps_every_spine_row(spark):
    spine = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    side = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    got = multiset(enrich.enrich_left(spine, "id", [(side, "k")]).collect())
    assert got == multiset([("a", 1), ("b", None), (None, None)])


def test_result_does_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.001")
    one = {k: v.coalesce(1) for k, v in load_inputs(spark, folder).items()}
    many = {k: v.repartition(7) for k, v in load_inputs(spark, folder).items()}
    assert multiset(works.work_metadata(one).collect()) == multiset(works.work_metadata(many).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subfield_implies_ai(spark, folder):
    df = works.work_metadata(load_inputs(spark, data_dir(folder)))
    bad = df.where((F.col("is_nlp") | F.col("is_cv") | F.col("is_robotics")) & ~F.coalesce(F.col("is_ai"), F.lit(False)))
    assert bad.count() == 0


def test_every_spine_row_reaches_the_release(spark):
    inp = load_inputs(spark, data_dir("odd"))
    out = works.work_metadata(inp)
    spine_ids = inp["works"].select("id").distinct()
    assert spine_ids.join(out.select("id").distinct(), "id", "left_anti").where(F.col("id").isNotNull()).count() == 0
    assert out.count() >= inp["works"].count()
