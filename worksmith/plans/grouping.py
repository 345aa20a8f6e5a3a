"""A corrected grouping of works, as a proposal for the record linkage upstream.

Works belong together if they share a DOI, or a title within one merged id.
Every shared value ties its works to the smallest of them, so a value that very
many works share gives as many ties, not as many pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksmith.plans.reports import clean_doi
from worksmith.plans.works import CROSSWALK_SQL, PRIMARY, primary_crosswalk
from worksmith.session import work_folder


def clean_title(title: Column) -> Column:
    """A title in lower case with single spaces and none at its ends; NULL if nothing is left."""
    cleaned = F.btrim(F.regexp_replace(F.lower(title), r"[ \t\r\n]+", " "))
    return F.when(cleaned != "", cleaned)


def _kept(frame: DataFrame) -> DataFrame:
    """``frame`` stored in the shared working folder, so that later steps don't repeat its work."""
    folder = work_folder(frame.sparkSession, "grouping")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def smallest_reachable(ties: DataFrame) -> DataFrame:
    """``(id, group_id)`` for every ``id`` in ``ties`` (id, low): the smallest id that it reaches.

    ``low`` is never larger than ``id``.  Each round ties the ids around a node to
    the smallest of them, first the larger ones and then the smaller, until
    every group is a star.  The number of ties never grows.
    """
    ties = _kept(ties.distinct())
    while True:
        real = ties.where("id <> low")
        both = real.unionByName(real.select(F.col("low").alias("id"), F.col("id").alias("low")))
        nearest = both.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("nearest"))
        up = both.join(nearest, "id").where("low > id").select(F.col("low").alias("id"), F.col("nearest").alias("low")).distinct()
        nearest = up.groupBy("id").agg(F.min("low").alias("nearest"))
        down = up.join(nearest, "id").where("low <> nearest").select(F.col("low").alias("id"), F.col("nearest").alias("low"))
        alone = ties.where("id = low")
        before, ties = ties, _kept(alone.unionByName(down).unionByName(nearest.withColumnRenamed("nearest", "low")).distinct())
        if before.count() == ties.count() and before.join(ties, ["id", "low"], "left_anti").isEmpty():
            return ties.groupBy("id").agg(F.min("low").alias("group_id"))


def regroup_works(works: DataFrame, sources: DataFrame, lid: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """``(id, group_id, n_works, merged_ids, is_split)`` of every work with a DOI or a title.

    ``group_id`` is the smallest id of the group and ``merged_ids`` lists, sorted,
    what the crosswalk links the group to: several mean copies that were kept
    apart.  ``is_split`` marks groups that share a merged id with another
    group, so that the id covers different works.
    """
    spine = works.where("id is not null")
    dois = spine.select("id", clean_doi(F.col("doi")).alias("doi")).where("doi is not null").distinct()
    titles = (
        lid.select("id", clean_title(F.col("title")).alias("title")).where("title is not null").distinct()
        .join(spine.select("id"), "id", "left_semi")
    )
    links = _kept(
        primary_crosswalk(sources, dataset).where("merged_id is not null").select(F.col("orig_id").alias("id"), "merged_id").distinct()
        .join(dois.select("id").unionByName(titles.select("id")), "id", "left_semi")
    )
    # A title ties works only within a merged id; without one it stands for its own work.
    within = F.when(F.col("merged_id").isNull(), F.array(F.lit("work"), "id")).otherwise(F.array(F.lit("title"), "title", "merged_id"))
    values = _kept(
        dois.select("id", F.array(F.lit("doi"), "doi").alias("value"))
        .unionByName(titles.join(links, "id", "left").select("id", within.alias("value")))
    )
    lowest = values.groupBy("value").agg(F.min("id").alias("low"))
    groups = _kept(smallest_reachable(values.join(lowest, "value").select("id", "low")))

    linked = _kept(links.join(groups, "id").select("group_id", "merged_id").distinct())
    split = linked.groupBy("merged_id").agg((F.count(F.lit(1)) > 1).alias("split"))
    of_group = linked.join(split, "merged_id").groupBy("group_id").agg(
        F.array_sort(F.collect_list("merged_id")).alias("merged_ids"), F.bool_or("split").alias("is_split")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_works"))
    return groups.join(sizes.join(of_group, "group_id", "left"), "group_id").select(
        "id", "group_id", "n_works", F.coalesce("merged_ids", F.array().cast("array<string>")).alias("merged_ids"),
        F.coalesce("is_split", F.lit(False)).alias("is_split"),
    )


# Reference SQL (DuckDB) over views named after the input tables.
REGROUP_WORKS_SQL = f"""
WITH RECURSIVE d AS (
  SELECT DISTINCT id, translate(regexp_replace(trim(doi, chr(32) || chr(9) || chr(10) || chr(13)), '^https?://(dx\\.)?doi\\.org/', '', 'i'),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS doi
  FROM works WHERE id IS NOT NULL
), t AS (
  SELECT DISTINCT id, trim(regexp_replace(lower(title), '[ \\t\\r\\n]+', ' ', 'g')) AS title FROM lid
  WHERE id IN (SELECT id FROM works)
), l AS (
  SELECT DISTINCT orig_id AS id, merged_id FROM ({CROSSWALK_SQL})
  WHERE merged_id IS NOT NULL AND orig_id IN (SELECT id FROM d WHERE doi <> '' UNION SELECT id FROM t WHERE title <> '')
), v AS (
  SELECT id, doi AS value, NULL::VARCHAR AS merged_id FROM d WHERE doi <> ''
  UNION SELECT id, title, merged_id FROM t JOIN l USING (id) WHERE title <> ''
), e AS (
  SELECT DISTINCT a.id AS a, b.id AS b
  FROM v a JOIN v b ON a.value = b.value AND a.merged_id IS NOT DISTINCT FROM b.merged_id
), r AS (
  SELECT id AS a, id AS b FROM (SELECT id FROM v UNION SELECT id FROM t WHERE title <> '')
  UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a
), g AS (SELECT a AS id, min(b) AS group_id, count(*) AS n_works FROM r GROUP BY a),
m AS (SELECT DISTINCT group_id, merged_id FROM g JOIN l USING (id)),
s AS (SELECT merged_id, count(*) > 1 AS split FROM m GROUP BY merged_id),
x AS (SELECT group_id, list_sort(list(merged_id)) AS merged_ids, bool_or(split) AS is_split FROM m JOIN s USING (merged_id) GROUP BY group_id)
SELECT id, group_id, n_works, coalesce(merged_ids, []::VARCHAR[]), coalesce(is_split, false) FROM g LEFT JOIN x USING (group_id)
"""
