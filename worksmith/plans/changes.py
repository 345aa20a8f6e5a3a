"""The release brought up to date by recomputing only the works that a change reaches.

A work is reached by a difference in the tables keyed by its own id, or in
those keyed by a merged id to which a crosswalk row of either month links it.
Its production rows are withdrawn and replaced by what the full enrichment
gives for it now; all other rows are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksmith.operators.enrich import filter_dataset
from worksmith.operators.quality import reconcile
from worksmith.plans.works import LID_COLUMNS, PRIMARY, primary_crosswalk, work_metadata
from worksmith.session import work_folder
from worksmith.sources.store import ReleaseStore

# Columns that the enrichment reads from the tables keyed by merged id.
MERGED_TABLES = {
    "predictions": ["merged_id", "ai", "nlp", "cv", "robotics", "cyber"],
    "ai_safety_predictions": ["merged_id", "preds_str"],
    "chip_predictions": ["merged_id"],
    "llm_predictions": ["merged_id"],
    "cluster_assignment": ["merged_id", "cluster_id"],
}


def linked_works(merged_ids: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``(id)`` of every crosswalk row (orig_id, merged_id) whose merged id is among ``merged_ids`` (merged_id)."""
    return crosswalk.join(merged_ids, "merged_id", "left_semi").select(F.col("orig_id").alias("id"))


def changed_works(before: Mapping[str, DataFrame], now: Mapping[str, DataFrame], dataset: str = PRIMARY) -> DataFrame:
    """Distinct ids of the works that a difference between two months' inputs reaches.

    Rows are compared as multisets, so another number of equal rows is a
    difference too.  NULL is listed if the number of works without an id changed.
    """

    def differences(name: str, columns: list[str]) -> DataFrame:
        return reconcile(before[name], now[name], columns)

    links = [primary_crosswalk(month["sources"], dataset) for month in (before, now)]
    moved = reconcile(*links, ["orig_id", "merged_id"]).select(F.col("orig_id").alias("id"))
    labelled = differences("lid", LID_COLUMNS).select("id")
    merged = reduce(DataFrame.unionByName, [differences(name, columns).select("merged_id") for name, columns in MERGED_TABLES.items()])
    # A link of the month before that is gone now has its work in ``moved`` already.
    own = moved.unionByName(labelled).unionByName(linked_works(merged.distinct(), links[1]))
    return own.where("id is not null").unionByName(differences("works", ["id"]).select("id")).distinct()


def replace_works(store: ReleaseStore, reached: DataFrame, inputs: Mapping[str, DataFrame], dataset: str = PRIMARY) -> DataFrame:
    """Replace the production rows of the works ``reached`` (id) by their enrichment from ``inputs``; return production.

    The new production is a generation of its own: readers see the old rows or
    the new ones.  If no work is reached, production stays as it is.
    """

    def stored(rows: DataFrame, purpose: str) -> DataFrame:
        folder = work_folder(store.spark, purpose)
        rows.write.parquet(folder)
        return store.spark.read.parquet(folder)

    reached = stored(reached.select(F.col("id").alias("reached_id")).distinct(), "reached-works")
    if reached.isEmpty():
        return store.production()

    def of_reached(rows: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
        return rows.join(reached, F.col(key).eqNullSafe(F.col("reached_id")), how)

    # Several parts of the enrichment read these rows; stored, they are looked up only once.
    links = filter_dataset(inputs["sources"], dataset).select("orig_id", "merged_id", "dataset")
    crosswalk = stored(of_reached(links, "orig_id"), "reached-links")
    own = {"works": of_reached(inputs["works"], "id"), "sources": crosswalk, "lid": of_reached(inputs["lid"], "id")}
    old = store.production()
    new = work_metadata({**inputs, **own}, dataset).select(*old.columns)
    store.promote(of_reached(old, "id", "left_anti").unionByName(new))
    return store.production()


def refresh_changed_works(
    store: ReleaseStore, before: Mapping[str, DataFrame], now: Mapping[str, DataFrame], dataset: str = PRIMARY
) -> DataFrame:
    """Bring production, built from the inputs ``before``, to what a full build from the inputs ``now`` gives."""
    return replace_works(store, changed_works(before, now, dataset), now, dataset)
