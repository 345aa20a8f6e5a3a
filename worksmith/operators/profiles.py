"""Profiles and diagnostics of the inputs and of a release.

Each function answers one question a data team asks when a release check
fails or a number looks wrong: where fan-out comes from, which keys repeat,
which works are unlinked, how flags and languages are distributed.  All are
grouped aggregations or anti/left joins; groups are per key, and Spark's
partial aggregation combines each key on the map side before the shuffle, so
an over-merged id with a large share of the rows does not become one large
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from worksmith.operators.skew import split_join

PRIMARY = "primary"


def _primary(sources: DataFrame, dataset: str) -> DataFrame:
    return sources.where(F.col("dataset") == F.lit(dataset))


def crosswalk_conflicts(sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Catalog ids linked to two or more distinct merged ids: the cause of release fan-out."""
    return (
        _primary(sources, dataset)
        .where(F.col("orig_id").isNotNull())
        .groupBy("orig_id")
        .agg(F.count_distinct("merged_id").alias("n_merged"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_merged") >= 2)
    )


def key_duplicates(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``(table_name, key_value, n_rows)`` for each non-NULL key occurring twice or more."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key_value", "n_rows")
    )


def input_key_duplicates(keyed: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Repeated join keys of several inputs, as one table: ``(table_name, key_value, n_rows)``."""
    parts = [key_duplicates(df, key, name) for name, df, key in keyed]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fanout_by_work(release: DataFrame, key: str = "id") -> DataFrame:
    """Work ids occurring in two or more release rows, with their row counts."""
    return key_duplicates(release, key, "").select(F.col("key_value").alias(key), "n_rows")


def release_diff(new: DataFrame, old: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Per id: ``added``, ``removed``, ``changed`` (with the changed columns) or ``ambiguous``.

    Each side is grouped by id first, so the full outer join that follows is
    one row per id and side and both sides arrive partitioned on the id.
    NULL equals NULL and differs from any value.
    """
    values = [c for c in columns if c != key]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(f"n_{tag}"), F.first(F.struct(*values)).alias(tag))
        )

    joined = side(new, "new").join(side(old, "old"), key, "full")
    differs = F.filter(
        F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("n_old").isNull(), F.lit("added"))
        .when(F.col("n_new").isNull(), F.lit("removed"))
        .when((F.col("n_new") > 1) | (F.col("n_old") > 1), F.lit("ambiguous"))
        .when(F.size(differs) > 0, F.lit("changed"))
    )
    out = joined.select(F.col(key), change.alias("change"), differs.alias("_differs"))
    return out.where(F.col("change").isNotNull()).select(
        key,
        "change",
        F.when(F.col("change") == "changed", F.col("_differs")).otherwise(F.array().cast("array<string>")).alias(
            "changed_columns"
        ),
    )


def value_transitions(new: DataFrame, old: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """Per column: how many works went from each old value to each new value, NULL included.

    Only ids with exactly one row in each release are compared, since a
    repeated id has no single old or new value.  Each side is grouped by id
    first, so the join is one row per id and side; the transitions are then
    counted by one small grouped aggregation with map-side partial counts.
    The columns must share one type, since their values meet in one column.
    """
    cols = list(columns)

    def side(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(f"n_{tag}"), F.first(F.struct(*cols)).alias(tag))
            .where(F.col(f"n_{tag}") == 1)
        )

    pairs = side(new, "new").join(side(old, "old"), key)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"old.{c}").alias("old_value"),
                F.col(f"new.{c}").alias("new_value"),
            )
            for c in cols
        ]
    )
    return (
        pairs.select(F.inline(rows))
        .groupBy("column_name", "old_value", "new_value")
        .agg(F.count(F.lit(1)).cast("long").alias("n_works"))
    )


def flag_transitions(new: DataFrame, old: DataFrame, flags: Sequence[str], key: str = "id") -> DataFrame:
    """Per flag: how many works went from each production value to each new value (true, false or NULL)."""
    return value_transitions(new, old, flags, key)


def language_transitions(
    new: DataFrame, old: DataFrame, fields: Sequence[str] = ("title_language", "abstract_language"), key: str = "id"
) -> DataFrame:
    """Per language field: works whose label changed, by (old label, new label); NULL counts as a label.

    A label appearing or disappearing (NULL on one side) is a change, since
    it means detection started or stopped being reliable for that work.
    """
    return value_transitions(new, old, fields, key).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def cluster_churn(new: DataFrame, old: DataFrame, key: str = "id", cluster: str = "cluster_id") -> DataFrame:
    """Per research cluster: works in it before and after, and how many stayed, joined or left.

    Membership is the set of distinct (id, cluster) pairs of each release, so
    a work counts once per cluster even when its id repeats; a work with a
    NULL cluster is in the NULL group (unassigned), and rows with a NULL id
    are left out.  Both sides are unioned and grouped by (id, cluster) in one
    shuffle, keyed by the id as well, so a cluster holding a third of the
    works is still spread over all tasks; the per-cluster totals are a
    second grouped aggregation with map-side partial sums.
    """

    def side(df: DataFrame, in_new: int) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            key, cluster, F.lit(in_new).alias("in_new"), F.lit(1 - in_new).alias("in_old")
        )

    pairs = (
        side(new, 1)
        .unionByName(side(old, 0))
        .groupBy(key, cluster)
        .agg(F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"))
    )
    both = (F.col("in_new") == 1) & (F.col("in_old") == 1)
    return pairs.groupBy(cluster).agg(
        F.sum("in_old").cast("long").alias("n_old"),
        F.sum("in_new").cast("long").alias("n_new"),
        F.count_if(both).cast("long").alias("n_stayed"),
        F.count_if(F.col("in_old") == 0).cast("long").alias("n_joined"),
        F.count_if(F.col("in_new") == 0).cast("long").alias("n_left"),
    )


def new_work_coverage(
    new: DataFrame, old: DataFrame, columns: Sequence[str], flags: Sequence[str], key: str = "id"
) -> DataFrame:
    """Per release column, over the rows of works new since production: rows, non-NULL and true counts.

    A work is new when its id is in no production row.  A new work often
    lacks classifier output until the classifiers catch up, so a low
    non-NULL share here, against a normal one overall, points at the
    inputs rather than at the enrichment.  ``n_true`` is NULL for columns
    that are not flags.  Production ids are made distinct before the
    anti join, with map-side partial deduplication, so a repeated id costs
    one row in the join; the join keeps that hash partitioning on the id,
    and all counts come from one aggregation.
    """
    known = old.select(key).where(F.col(key).isNotNull()).distinct()
    added = new.where(F.col(key).isNotNull()).join(known, key, "left_anti")
    values = [c for c in columns if c != key]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(F.col(c)).alias(f"{c}\u0001n") for c in values]
    aggs += [F.count_if(F.col(c)).alias(f"{c}\u0001t") for c in flags]
    wide = added.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"`{c}\u0001n`").cast("long").alias("n_non_null"),
                (F.col(f"`{c}\u0001t`") if c in flags else F.lit(None)).cast("long").alias("n_true"),
            )
            for c in values
        ]
    )
    return wide.select(F.col("n_rows").cast("long"), F.inline(rows)).select(
        "column_name", "n_rows", "n_non_null", "n_true"
    )


def unlinked_works(works: DataFrame, sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Distinct spine ids with no primary link that has a merged id, and the datasets that name them."""
    linked = (
        _primary(sources, dataset)
        .where(F.col("merged_id").isNotNull() & F.col("orig_id").isNotNull())
        .select(F.col("orig_id").alias("id"))
    )
    unlinked = works.select("id").where(F.col("id").isNotNull()).join(linked, "id", "left_anti").distinct()
    others = (
        sources.where(~F.col("dataset").eqNullSafe(F.lit(dataset)))
        .groupBy(F.col("orig_id").alias("id"))
        .agg(F.array_sort(F.collect_set("dataset")).alias("other_datasets"))
    )
    return unlinked.join(others, "id", "left").select(
        "id", F.coalesce("other_datasets", F.array().cast("array<string>")).alias("other_datasets")
    )


def dangling_crosswalk(works: DataFrame, sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Primary crosswalk rows whose non-NULL catalog id is not a spine work, repeats kept."""
    spine = works.select(F.col("id").alias("orig_id"))
    return (
        _primary(sources, dataset)
        .where(F.col("orig_id").isNotNull())
        .join(spine, "orig_id", "left_anti")
        .select("orig_id", "merged_id")
    )


def merged_group_sizes(sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Per merged id: distinct primary works, source rows and distinct datasets sharing it.

    Rows are first counted per merged id, dataset and, in the primary dataset,
    work, so every other dataset is one row of its merged id.  Asking for both
    distinct counts at once would copy each row once per count and hold all
    copies in the tasks' memory.
    """
    is_primary = F.col("dataset") == F.lit(dataset)
    return (
        sources.where(F.col("merged_id").isNotNull())
        .groupBy("merged_id", "dataset", F.when(is_primary, F.col("orig_id")).alias("primary_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .groupBy("merged_id")
        .agg(
            F.count("primary_id").alias("n_primary_ids"),
            F.sum("n_rows").alias("n_source_rows"),
            (F.count_if(~is_primary) + F.max(F.when(is_primary, 1).otherwise(0))).alias("n_datasets"),
        )
    )


def crosswalk_fanout_top(sources: DataFrame, k: int = 20, dataset: str = PRIMARY) -> DataFrame:
    """The ``k`` merged ids shared by the most primary works: where release fan-out comes from.

    Ranked by distinct primary works, then source rows, then merged id, so
    ties at the cut are broken the same way every run.  The ranking is a
    distributed top-k: each partition keeps its best ``k`` group rows and
    only those are merged, so no partition or the driver sees more than
    ``k`` rows per task.
    """
    top = merged_group_sizes(sources, dataset).orderBy(
        F.col("n_primary_ids").desc(), F.col("n_source_rows").desc(), F.col("merged_id").asc()
    ).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("n_primary_ids").desc(), F.col("n_source_rows").desc(), F.col("merged_id").asc()))
        .cast("long")
        .alias("rank"),
        "merged_id",
        F.col("n_primary_ids").cast("long"),
        F.col("n_source_rows").cast("long"),
        F.col("n_datasets").cast("long"),
    )


def attribute_coverage(sources: DataFrame, tables: Mapping[str, DataFrame], dataset: str = PRIMARY) -> DataFrame:
    """Per attribute table: rows, NULL keys, and rows whose merged id reaches a primary work."""
    reached = (
        _primary(sources, dataset)
        .where(F.col("merged_id").isNotNull())
        .select("merged_id")
        .distinct()
        .withColumn("_reached", F.lit(True))
    )
    parts = []
    for name, df in tables.items():
        parts.append(
            df.select("merged_id")
            .join(reached, "merged_id", "left")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("merged_id").isNull()).alias("n_null_keys"),
                F.count_if(F.col("_reached")).alias("n_matched"),
            )
            .select(F.lit(name).alias("table_name"), "n_rows", "n_null_keys", "n_matched")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def cluster_sizes(release: DataFrame) -> DataFrame:
    """Per non-NULL cluster: release rows and rows flagged AI."""
    return (
        release.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n_works"), F.count_if(F.col("is_ai")).alias("n_ai"))
    )


def language_distribution(release: DataFrame) -> DataFrame:
    """Rows per title language and per abstract language, NULL as its own group."""
    title = release.groupBy(F.col("title_language").alias("language")).agg(F.count(F.lit(1)).alias("n"))
    abstract = release.groupBy(F.col("abstract_language").alias("language")).agg(F.count(F.lit(1)).alias("n"))
    return title.select(F.lit("title").alias("field"), "language", "n").unionByName(
        abstract.select(F.lit("abstract").alias("field"), "language", "n")
    )


def flag_profile(release: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per flag: true, false and NULL counts from one aggregation; the three sum to the rows."""
    aggs = []
    for c in flags:
        aggs += [
            F.count_if(F.col(c)).alias(f"{c}\u0001t"),
            F.count_if(~F.col(c)).alias(f"{c}\u0001f"),
            F.count_if(F.col(c).isNull()).alias(f"{c}\u0001n"),
        ]
    wide = release.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"`{c}\u0001t`").alias("n_true"),
                F.col(f"`{c}\u0001f`").alias("n_false"),
                F.col(f"`{c}\u0001n`").alias("n_null"),
            )
            for c in flags
        ]
    )
    return wide.select(F.inline(rows))


def cluster_flag_rates(release: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per non-NULL cluster and flag: the cluster's rows and its true and NULL counts.

    One grouped aggregation computes every flag's counts per cluster, with
    map-side partial counts, so a cluster holding a large share of the works
    still reaches the shuffle as one partial row per map task.  The wide
    result is then turned into one row per (cluster, flag).
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in flags:
        aggs += [F.count_if(F.col(c)).alias(f"{c}\u0001t"), F.count_if(F.col(c).isNull()).alias(f"{c}\u0001n")]
    wide = release.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"`{c}\u0001t`").alias("n_true"),
                F.col(f"`{c}\u0001n`").alias("n_null"),
            )
            for c in flags
        ]
    )
    return wide.select("cluster_id", "n_rows", F.inline(rows)).select(
        "cluster_id", "column_name", F.col("n_rows").cast("long"), F.col("n_true").cast("long"), F.col("n_null").cast("long")
    )


def dataset_spellings(sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Per stored dataset value: rows, rows without merged id, and whether the exact selection takes it."""
    return sources.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("merged_id").isNull()).alias("n_null_merged")
    ).select("dataset", "n_rows", "n_null_merged", F.col("dataset").eqNullSafe(F.lit(dataset)).alias("selected"))


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Ids with two or more distinct language triples, and their distinct title languages."""
    return (
        labels.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("title_language")).alias("title_languages"))
        .where(F.col("n_rows") >= 2)
    )


def prediction_conflicts(predictions: DataFrame, score_columns: Sequence[str] = ("ai", "nlp", "cv", "robotics", "cyber")) -> DataFrame:
    """Merged ids scored twice or more, and how many distinct score tuples they have."""
    return (
        predictions.where(F.col("merged_id").isNotNull())
        .groupBy("merged_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*score_columns)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )


def llm_without_scores(sources: DataFrame, predictions: DataFrame, llm: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """LLM-list ids with no subject score row, and how many primary works carry each."""
    listed = llm.select("merged_id").where(F.col("merged_id").isNotNull()).distinct()
    unscored = listed.join(predictions.select("merged_id"), "merged_id", "left_anti")
    primary_ids = (
        _primary(sources, dataset)
        .where(F.col("merged_id").isNotNull())
        .groupBy("merged_id")
        .agg(F.count_distinct("orig_id").alias("n_primary_ids"))
    )
    return unscored.join(primary_ids, "merged_id", "left").select(
        "merged_id", F.coalesce("n_primary_ids", F.lit(0)).cast("long").alias("n_primary_ids")
    )


def flag_hierarchy_violations(release: DataFrame, parent: str = "is_ai", children: Sequence[str] = ("is_nlp", "is_cv", "is_robotics")) -> DataFrame:
    """Release rows with a true subfield flag whose parent flag is false or NULL."""
    names = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in children]), lambda x: x.isNotNull())
    any_child = F.lit(False)
    for c in children:
        any_child = any_child | F.coalesce(F.col(c), F.lit(False))
    return release.where(any_child & ~F.coalesce(F.col(parent), F.lit(False))).select(
        "id", F.col(parent), names.alias("violations")
    )


def approx_fanout_estimate(inputs: Mapping[str, DataFrame], labels: DataFrame, dataset: str = PRIMARY, rsd: float = 0.01) -> DataFrame:
    """Rows of the enriched table and an estimate of its distinct ids, without building it.

    A spine row yields one output row per combination of its matches on the six
    sides, so its rows are the product of the match counts, a side without a
    match counting once.  The counts need one aggregation per merged id and one
    per work; ``n_rows`` is exact.  ``labels`` holds the language rows by ``id``.
    """
    attributes = ["predictions", "ai_safety_predictions", "chip_predictions", "llm_predictions", "cluster_assignment"]
    keys = reduce(DataFrame.unionByName, [inputs[t].select("merged_id", F.lit(t).alias("side")) for t in attributes])
    matches = keys.where(F.col("merged_id").isNotNull()).groupBy("merged_id").agg(
        *[F.count_if(F.col("side") == t).alias(t) for t in attributes]
    )

    def total(table: str, at_least: int = 0) -> Column:
        return F.sum(F.greatest(F.coalesce(table, F.lit(0)), F.lit(at_least)))

    scored, listed = total("predictions"), total("llm_predictions", 1)
    linked = _primary(inputs["sources"], dataset).join(matches, "merged_id", "left").groupBy(F.col("orig_id").alias("id")).agg(
        scored.alias("topic"), total("ai_safety_predictions").alias("safety"), total("chip_predictions", 1).alias("chip"),
        (scored * listed).alias("llm"), total("cluster_assignment").alias("cluster"),
    )
    spine = inputs["works"].where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_works"))
    counted = spine.join(linked, "id", "left").join(labels.groupBy("id").agg(F.count(F.lit(1)).alias("labels")), "id", "left")
    rows = F.col("n_works")
    for side in ("labels", "topic", "safety", "chip", "llm", "cluster"):
        rows = rows * F.greatest(F.coalesce(side, F.lit(1)), F.lit(1))
    return counted.agg(
        F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias("n_rows"),
        F.approx_count_distinct("id", rsd).cast("long").alias("approx_distinct_ids"),
    )


def cross_catalog_counts(works: DataFrame, sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Per spine work and other catalog, how many of its records share a merged id with the work.

    These are the counts of :func:`cross_catalog_matches` without its pairs:
    records are counted once per merged id and catalog, so the work grows with
    the crosswalk and not with the product of works and records.
    """
    spine = works.where(F.col("id").isNotNull()).select(F.col("id").alias("orig_id"))
    primary = _primary(sources, dataset).select("orig_id", "merged_id").distinct().join(spine, "orig_id", "left_semi")
    records = (
        sources.where((F.col("dataset") != dataset) & F.col("merged_id").isNotNull())
        .select("merged_id", "dataset", "orig_id")
        .distinct()
        .groupBy("merged_id", "dataset")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return primary.join(records, "merged_id").groupBy(F.col("orig_id").alias("id"), "dataset").agg(
        F.sum("n_records").alias("n_records")
    )


def cross_catalog_matches(works: DataFrame, sources: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Per spine work: the records of other catalogs that share one of its merged ids.

    Output is ``(id, merged_id, dataset, other_id)``, one row per distinct
    match.  Every side is deduplicated before the join, so repeated crosswalk
    rows cannot multiply the result; each merged id still pairs every work
    that shares it with every other-catalog record of it, which is the
    answer.  An over-merged id can pair thousands of works with thousands
    of records, so the join splits each such id over several tasks by its
    number of output pairs (:func:`worksmith.operators.skew.split_join`).
    """
    spine = works.where(F.col("id").isNotNull()).select(F.col("id").alias("orig_id")).distinct()
    primary = (
        _primary(sources, dataset)
        .where(F.col("merged_id").isNotNull())
        .select("orig_id", "merged_id")
        .distinct()
        .join(spine, "orig_id", "left_semi")
    )
    others = (
        sources.where((F.col("dataset") != F.lit(dataset)) & F.col("merged_id").isNotNull())
        .select("merged_id", "dataset", F.col("orig_id").alias("other_id"))
        .distinct()
    )
    return split_join(primary, others, "merged_id").select(
        F.col("orig_id").alias("id"), "merged_id", "dataset", "other_id"
    )


# Reference SQL (DuckDB) of the diagnostics over the stored input tables and
# the released table, as views named after them.  Tests compare the Spark
# operators with these.

CROSS_CATALOG_MATCHES_SQL = """
SELECT DISTINCT p.orig_id AS id, p.merged_id, o.dataset, o.orig_id AS other_id
FROM sources p
JOIN works w ON w.id = p.orig_id
JOIN sources o ON o.merged_id = p.merged_id AND o.dataset <> 'primary'
WHERE p.dataset = 'primary'
"""

CROSSWALK_CONFLICTS_SQL = """
SELECT orig_id, count(DISTINCT merged_id) AS n_merged, count(*) AS n_rows
FROM sources WHERE dataset = 'primary' AND orig_id IS NOT NULL
GROUP BY orig_id HAVING count(DISTINCT merged_id) >= 2
"""

UNLINKED_WORKS_SQL = """
WITH linked AS (
  SELECT DISTINCT orig_id FROM sources
  WHERE dataset = 'primary' AND merged_id IS NOT NULL AND orig_id IS NOT NULL
),
unlinked AS (SELECT DISTINCT id FROM works WHERE id IS NOT NULL AND id NOT IN (SELECT orig_id FROM linked)),
others AS (
  SELECT orig_id, list_sort(list(DISTINCT dataset) FILTER (WHERE dataset IS NOT NULL)) AS ds
  FROM sources WHERE dataset IS DISTINCT FROM 'primary' GROUP BY orig_id
)
SELECT u.id, coalesce(o.ds, []::VARCHAR[]) AS other_datasets
FROM unlinked u LEFT JOIN others o ON u.id = o.orig_id
"""

DANGLING_CROSSWALK_SQL = """
SELECT s.orig_id, s.merged_id FROM sources s
WHERE s.dataset = 'primary' AND s.orig_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM works w WHERE w.id = s.orig_id)
"""

MERGED_GROUP_SIZES_SQL = """
SELECT merged_id,
       count(DISTINCT orig_id) FILTER (WHERE dataset = 'primary') AS n_primary_ids,
       count(*) AS n_source_rows,
       count(DISTINCT dataset) AS n_datasets
FROM sources WHERE merged_id IS NOT NULL GROUP BY merged_id
"""

CROSSWALK_FANOUT_TOP_SQL = f"""
SELECT row_number() OVER (ORDER BY n_primary_ids DESC, n_source_rows DESC, merged_id) AS rank, *
FROM ({MERGED_GROUP_SIZES_SQL}) g
ORDER BY n_primary_ids DESC, n_source_rows DESC, merged_id LIMIT 20
"""

ATTRIBUTE_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE merged_id IS NULL) AS n_null_keys,
       count(*) FILTER (WHERE merged_id IN (SELECT merged_id FROM sources
                                            WHERE dataset = 'primary' AND merged_id IS NOT NULL)) AS n_matched
FROM {t}"""
    for t in ["predictions", "ai_safety_predictions", "chip_predictions", "llm_predictions", "cluster_assignment"]
)

CLUSTER_SIZES_SQL = """
SELECT cluster_id, count(*) AS n_works, count(*) FILTER (WHERE is_ai) AS n_ai
FROM released_metadata WHERE cluster_id IS NOT NULL GROUP BY cluster_id
"""

LANGUAGE_DISTRIBUTION_SQL = """
SELECT 'title' AS field, title_language AS language, count(*) AS n FROM released_metadata GROUP BY title_language
UNION ALL
SELECT 'abstract' AS field, abstract_language AS language, count(*) AS n FROM released_metadata GROUP BY abstract_language
"""

FLAG_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c}) AS n_true,
       count(*) FILTER (WHERE NOT {c}) AS n_false, count(*) FILTER (WHERE {c} IS NULL) AS n_null
FROM released_metadata"""
    for c in ["is_ai", "is_nlp", "is_cv", "is_robotics", "is_cyber", "is_ai_safety", "is_chip_design_fabrication", "is_llm"]
)

CLUSTER_FLAG_RATES_SQL = " UNION ALL ".join(
    f"""SELECT cluster_id, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c}) AS n_true,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null
FROM released_metadata WHERE cluster_id IS NOT NULL GROUP BY cluster_id"""
    for c in ["is_ai", "is_nlp", "is_cv", "is_robotics", "is_cyber", "is_ai_safety", "is_chip_design_fabrication", "is_llm"]
)

LANGUAGE_FLAG_RATES_SQL = " UNION ALL ".join(
    f"""SELECT title_language, '{c}' AS column_name, count({c}) AS n_non_null, count(*) FILTER (WHERE {c}) AS n_true
FROM released_metadata GROUP BY title_language"""
    for c in ["is_ai", "is_nlp", "is_cv", "is_robotics", "is_cyber", "is_ai_safety", "is_chip_design_fabrication", "is_llm"]
)

DATASET_SPELLINGS_SQL = """
SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE merged_id IS NULL) AS n_null_merged,
       coalesce(dataset = 'primary', false) AS selected
FROM sources GROUP BY dataset
"""

LABEL_CONFLICTS_SQL = """
WITH labels AS (
  SELECT DISTINCT id,
         CASE WHEN title_success AND title_reliable THEN lower(title_label) END AS title_language,
         CASE WHEN abstract_success AND abstract_reliable THEN lower(abstract_label) END AS abstract_language
  FROM lid
)
SELECT id, count(*) AS n_rows,
       coalesce(list_sort(list(DISTINCT title_language) FILTER (WHERE title_language IS NOT NULL)), []::VARCHAR[])
         AS title_languages
FROM labels WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

PREDICTION_CONFLICTS_SQL = """
WITH counts AS (SELECT merged_id, count(*) AS n_rows FROM predictions WHERE merged_id IS NOT NULL GROUP BY merged_id),
tuples AS (SELECT DISTINCT merged_id, ai, nlp, cv, robotics, cyber FROM predictions WHERE merged_id IS NOT NULL)
SELECT c.merged_id, c.n_rows, (SELECT count(*) FROM tuples t WHERE t.merged_id = c.merged_id) AS n_distinct
FROM counts c WHERE c.n_rows >= 2
"""

LLM_WITHOUT_SCORES_SQL = """
SELECT l.merged_id,
       (SELECT count(DISTINCT s.orig_id) FROM sources s
        WHERE s.dataset = 'primary' AND s.merged_id = l.merged_id) AS n_primary_ids
FROM (SELECT DISTINCT merged_id FROM llm_predictions WHERE merged_id IS NOT NULL) l
WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.merged_id = l.merged_id)
"""

FLAG_HIERARCHY_VIOLATIONS_SQL = """
SELECT id, is_ai,
       list_filter([CASE WHEN is_nlp THEN 'is_nlp' END, CASE WHEN is_cv THEN 'is_cv' END,
                    CASE WHEN is_robotics THEN 'is_robotics' END], lambda x: x IS NOT NULL) AS violations
FROM released_metadata
WHERE (is_nlp OR is_cv OR is_robotics) AND is_ai IS NOT TRUE
"""

CROSS_CATALOG_COUNTS_SQL = f"SELECT id, dataset, count(*) FROM ({CROSS_CATALOG_MATCHES_SQL}) GROUP BY id, dataset"
