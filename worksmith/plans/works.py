"""The enrichment of catalog works: one lazy plan from eight inputs to the release table.

The release has one row per spine work (more when an input repeats a key),
with language labels taken straight from the detector output and every other
attribute re-keyed from the merged cross-catalog id to the work id through the
crosswalk rows of one dataset.  NULL means "not evaluated" and is never
coalesced to false.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksmith.functions.flags import any_flag, reliable_label
from worksmith.operators.enrich import (
    crosswalk_join,
    distinct_rows,
    enrich_left,
    filter_dataset,
    membership_flag,
    rename_flags,
    scoped_membership_flag,
)

PRIMARY = "primary"

# The twelve release columns, in release order.
RELEASE_COLUMNS = [
    "id",
    "title_language",
    "abstract_language",
    "is_ai",
    "is_nlp",
    "is_cv",
    "is_robotics",
    "is_cyber",
    "is_ai_safety",
    "is_chip_design_fabrication",
    "is_llm",
    "cluster_id",
]

# Subject classifier outputs and their public names; ``ai`` only feeds the roll-up.
SUBJECT_FLAGS = {"nlp": "is_nlp", "cv": "is_cv", "robotics": "is_robotics", "cyber": "is_cyber"}
# Inputs of the parent AI flag; the security flag is not one of them.
AI_INPUTS = ["ai", "nlp", "cv", "robotics"]

LID_COLUMNS = [
    "id",
    "title_success",
    "title_reliable",
    "title_label",
    "abstract_success",
    "abstract_reliable",
    "abstract_label",
]


def primary_crosswalk(sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """``(orig_id, merged_id)`` of the crosswalk rows of the selected dataset."""
    return filter_dataset(sources, dataset).select("orig_id", "merged_id")


def subject_scores(crosswalk: DataFrame, predictions: DataFrame) -> DataFrame:
    """Crosswalk rows paired with subject scores of the same merged id (inner join)."""
    return crosswalk_join(crosswalk, predictions, on="merged_id").select(
        "orig_id", "merged_id", "ai", "nlp", "cv", "robotics", "cyber"
    )


def topic_flags(crosswalk: DataFrame, predictions: DataFrame) -> DataFrame:
    """``id`` and the five subject flags of each linked work with a score row, AI or not."""
    return subject_scores(crosswalk, predictions).select(
        F.col("orig_id").alias("id"),
        any_flag(*AI_INPUTS).alias("is_ai"),
        *[F.col(src).alias(dst) for src, dst in SUBJECT_FLAGS.items()],
    )


def safety_flags(crosswalk: DataFrame, safety: DataFrame) -> DataFrame:
    """``(id, is_ai_safety)``: the safety classifier's value as stored, not gated on AI."""
    return crosswalk_join(crosswalk, safety, on="merged_id").select(
        F.col("orig_id").alias("id"), F.col("preds_str").alias("is_ai_safety")
    )


def chip_flags(crosswalk: DataFrame, chip: DataFrame) -> DataFrame:
    """``(id, is_chip_design_fabrication)``: on the chip list or not, for every crosswalk row."""
    return membership_flag(crosswalk, chip, on="merged_id", name="is_chip_design_fabrication").select(
        F.col("orig_id").alias("id"), "is_chip_design_fabrication"
    )


def llm_flags(crosswalk: DataFrame, predictions: DataFrame, llm: DataFrame) -> DataFrame:
    """``(id, is_llm)``: the LLM list flag, only for works that have subject scores."""
    scope = subject_scores(crosswalk, predictions)
    return scoped_membership_flag(scope, crosswalk, llm, key="orig_id", on="merged_id", name="is_llm").select(
        F.col("orig_id").alias("id"), "is_llm"
    )


def reliable_languages(lid: DataFrame) -> DataFrame:
    """Per detector row: the title and abstract languages kept only when reliable."""
    return lid.select(
        "id",
        reliable_label("title_success", "title_reliable", "title_label").alias("title_language"),
        reliable_label("abstract_success", "abstract_reliable", "abstract_label").alias("abstract_language"),
    )


def language_labels(lid: DataFrame) -> DataFrame:
    """Distinct ``(id, title_language, abstract_language)`` triples, keyed by work id.

    The distinct applies after gating and lower-casing, so case variants of one
    label collapse, while two labels for one id, or a label and a NULL, stay.
    """
    return distinct_rows(reliable_languages(lid), ["id", "title_language", "abstract_language"])


def cluster_assignments(crosswalk: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(id, cluster_id)``: the research cluster of each linked work, looked up by merged id."""
    return crosswalk_join(crosswalk, clusters, on="merged_id").select(F.col("orig_id").alias("id"), "cluster_id")


def subject_flag_names(predictions: DataFrame) -> DataFrame:
    """Subject classifier outputs under their public flag names."""
    return rename_flags(predictions, "merged_id", SUBJECT_FLAGS)


def work_metadata(inputs: Mapping[str, DataFrame], dataset: str = PRIMARY) -> DataFrame:
    """The twelve-column release table from the eight inputs.

    ``inputs`` maps table names (``works``, ``sources``, ``predictions``,
    ``ai_safety_predictions``, ``chip_predictions``, ``llm_predictions``,
    ``lid``, ``cluster_assignment``) to DataFrames.  Each spine row gives the
    product of its matches on six sides, one all-NULL match where a side has
    none.  The result is one lazy plan; the first action runs it.
    """
    crosswalk = primary_crosswalk(inputs["sources"], dataset)
    predictions = inputs["predictions"]
    sides = [
        (language_labels(inputs["lid"]), "id"),
        (topic_flags(crosswalk, predictions), "id"),
        (safety_flags(crosswalk, inputs["ai_safety_predictions"]), "id"),
        (chip_flags(crosswalk, inputs["chip_predictions"]), "id"),
        (llm_flags(crosswalk, predictions, inputs["llm_predictions"]), "id"),
        (cluster_assignments(crosswalk, inputs["cluster_assignment"]), "id"),
    ]
    spine = inputs["works"].select("id")
    return enrich_left(spine, "id", sides).select(*RELEASE_COLUMNS)


# Reference SQL (DuckDB) of the enrichment's parts and of the whole release
# table, over views named after the input tables.  Tests compare the Spark
# plans with these.
CROSSWALK_SQL = "SELECT orig_id, merged_id FROM sources WHERE dataset = 'primary'"

FILTER_DATASET_SQL = "SELECT orig_id, merged_id, dataset FROM sources WHERE dataset = 'primary'"

SUBJECT_SCORES_SQL = f"""
SELECT c.orig_id, c.merged_id, p.ai, p.nlp, p.cv, p.robotics, p.cyber
FROM ({CROSSWALK_SQL}) c JOIN predictions p ON c.merged_id = p.merged_id
"""

ANY_FLAG_SQL = "SELECT merged_id, (ai OR nlp OR cv OR robotics) AS is_ai FROM predictions"

RENAME_FLAGS_SQL = """
SELECT merged_id, nlp AS is_nlp, cv AS is_cv, robotics AS is_robotics, cyber AS is_cyber FROM predictions
"""

TOPIC_FLAGS_SQL = f"""
SELECT orig_id AS id, (ai OR nlp OR cv OR robotics) AS is_ai,
       nlp AS is_nlp, cv AS is_cv, robotics AS is_robotics, cyber AS is_cyber
FROM ({SUBJECT_SCORES_SQL}) s
"""

SAFETY_FLAGS_SQL = f"""
SELECT c.orig_id AS id, s.preds_str AS is_ai_safety
FROM ({CROSSWALK_SQL}) c JOIN ai_safety_predictions s ON c.merged_id = s.merged_id
"""

CHIP_FLAGS_SQL = f"""
SELECT c.orig_id, (k.merged_id IS NOT NULL) AS is_chip_design_fabrication
FROM ({CROSSWALK_SQL}) c LEFT JOIN chip_predictions k ON c.merged_id = k.merged_id
"""

LLM_FLAGS_SQL = f"""
SELECT c.orig_id, (l.merged_id IS NOT NULL) AS is_llm
FROM ({SUBJECT_SCORES_SQL}) s
JOIN ({CROSSWALK_SQL}) c ON s.orig_id = c.orig_id
LEFT JOIN llm_predictions l ON c.merged_id = l.merged_id
"""

RELIABLE_LANGUAGES_SQL = """
SELECT id,
       CASE WHEN title_success AND title_reliable THEN lower(title_label) END AS title_language,
       CASE WHEN abstract_success AND abstract_reliable THEN lower(abstract_label) END AS abstract_language
FROM lid
"""

LANGUAGE_LABELS_SQL = f"SELECT DISTINCT id, title_language, abstract_language FROM ({RELIABLE_LANGUAGES_SQL}) r"

CLUSTER_ASSIGNMENTS_SQL = f"""
SELECT c.orig_id AS id, a.cluster_id
FROM ({CROSSWALK_SQL}) c JOIN cluster_assignment a ON c.merged_id = a.merged_id
"""

ENRICH_LEFT_SQL = f"""
SELECT w.id, l.title_language, l.abstract_language, k.cluster_id
FROM works w
LEFT JOIN ({LANGUAGE_LABELS_SQL}) l ON w.id = l.id
LEFT JOIN ({CLUSTER_ASSIGNMENTS_SQL}) k ON w.id = k.id
"""

WORK_METADATA_SQL = f"""
SELECT w.id, l.title_language, l.abstract_language,
       t.is_ai, t.is_nlp, t.is_cv, t.is_robotics, t.is_cyber,
       s.is_ai_safety, ch.is_chip_design_fabrication, lm.is_llm, k.cluster_id
FROM works w
LEFT JOIN ({LANGUAGE_LABELS_SQL}) l ON w.id = l.id
LEFT JOIN ({TOPIC_FLAGS_SQL}) t ON w.id = t.id
LEFT JOIN ({SAFETY_FLAGS_SQL}) s ON w.id = s.id
LEFT JOIN ({CHIP_FLAGS_SQL}) ch ON w.id = ch.orig_id
LEFT JOIN ({LLM_FLAGS_SQL}) lm ON w.id = lm.orig_id
LEFT JOIN ({CLUSTER_ASSIGNMENTS_SQL}) k ON w.id = k.id
"""
