"""What the dated copies of past releases tell when they are read together."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksmith.plans.works import RELEASE_COLUMNS
from worksmith.session import checkpoint_dir

SUBJECTS = ["is_ai", "is_nlp", "is_cv", "is_robotics", "is_cyber"]


def cluster_lineage(past_releases: DataFrame) -> DataFrame:
    """Research clusters followed through the snapshots by the works that they share.

    Two clusters of neighbouring snapshots match if each shares more works with
    the other than with any third; the smallest id wins among equals.
    ``origin_date`` and ``origin_id`` name the earliest cluster that matches lead
    back to.  Every round doubles the number of snapshots passed, so their
    number needs few rounds over a table of clusters.
    """
    checkpoint_dir(past_releases.sparkSession)
    members = past_releases.where("id is not null and cluster_id is not null").select("snapshot_date", "cluster_id", "id").distinct()
    dates = past_releases.select("snapshot_date").distinct().select(
        F.col("snapshot_date").alias("date"), F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("previous_date")
    )
    sizes = members.groupBy("snapshot_date", "cluster_id").agg(F.count(F.lit(1)).alias("n_works"))
    later = members.join(dates, F.col("snapshot_date") == F.col("date")).select("previous_date", F.col("cluster_id").alias("b"), "id", "date")
    earlier = members.select(F.col("snapshot_date").alias("previous_date"), F.col("cluster_id").alias("a"), "id")
    shared = later.join(earlier, ["previous_date", "id"]).groupBy("date", "previous_date", "a", "b").agg(F.count(F.lit(1)).alias("n_kept"))
    best_later = F.row_number().over(Window.partitionBy("date", "a").orderBy(F.desc("n_kept"), "b"))
    best_earlier = F.row_number().over(Window.partitionBy("date", "b").orderBy(F.desc("n_kept"), "a"))
    matches = shared.withColumn("best_later", best_later).withColumn("best_earlier", best_earlier).where("best_later = 1 and best_earlier = 1")

    clusters = sizes.join(
        matches.select(F.col("date").alias("snapshot_date"), F.col("b").alias("cluster_id"), "previous_date", F.col("a").alias("previous_id"), "n_kept"),
        ["snapshot_date", "cluster_id"], "left",
    ).withColumns({
        "origin_date": F.coalesce("previous_date", "snapshot_date"), "origin_id": F.coalesce("previous_id", "cluster_id"),
    }).checkpoint()
    for _ in range(ceil(log2(max(dates.count(), 1)))):
        onward = clusters.select(
            F.col("snapshot_date").alias("origin_date"), F.col("cluster_id").alias("origin_id"),
            F.col("origin_date").alias("further_date"), F.col("origin_id").alias("further_id"),
        )
        clusters = clusters.join(onward, ["origin_date", "origin_id"]).drop("origin_date", "origin_id").withColumnsRenamed(
            {"further_date": "origin_date", "further_id": "origin_id"}
        ).checkpoint()
    return clusters.select("snapshot_date", "cluster_id", "n_works", "previous_id", "n_kept", "origin_date", "origin_id")


def fill_snapshot_gaps(past_releases: DataFrame) -> DataFrame:
    """Every row of the past releases, with ``filled_columns`` naming the NULLs that were filled.

    A value is filled if the nearest earlier and the nearest later snapshot that
    have one agree on it.  Works that are there twice on a date neither get nor
    give values on it, and rows without an id stay as they are.
    """
    values = RELEASE_COLUMNS[1:]
    single = F.count(F.lit(1)).over(Window.partitionBy("id", "snapshot_date")) == 1
    by_date = Window.partitionBy("id").orderBy("snapshot_date")
    before, after = by_date.rowsBetween(Window.unboundedPreceding, -1), by_date.rowsBetween(1, Window.unboundedFollowing)
    rows = past_releases.where("id is not null").select(*RELEASE_COLUMNS, "snapshot_date").withColumn("single", single)
    known = {c: F.when(F.col("single"), F.col(c)) for c in values}
    around = rows.withColumns(
        {f"{c}__before": F.last(known[c], ignorenulls=True).over(before) for c in values}
        | {f"{c}__after": F.first(known[c], ignorenulls=True).over(after) for c in values}
    )
    gap = {c: F.col("single") & F.col(c).isNull() & F.coalesce(F.col(f"{c}__before") == F.col(f"{c}__after"), F.lit(False)) for c in values}
    filled = around.select(
        "id", *[F.when(gap[c], F.col(f"{c}__before")).otherwise(F.col(c)).alias(c) for c in values], "snapshot_date",
        F.array_compact(F.array(*[F.when(gap[c], F.lit(c)) for c in values])).alias("filled_columns"),
    )
    nameless = past_releases.where("id is null").select(*RELEASE_COLUMNS, "snapshot_date", F.array().cast("array<string>").alias("filled_columns"))
    return filled.unionByName(nameless)


def subject_trends(works: DataFrame, release: DataFrame) -> DataFrame:
    """Per publication year and subject, the works found and an estimate that includes those never scored.

    A work without a score counts as much as the share of its research cluster
    that has the flag.  ``n_open`` counts those for which the cluster tells
    nothing.
    """
    rows = (
        release.select("id", "cluster_id", *SUBJECTS)
        .join(works.where("id is not null").select("id", "publication_year").distinct(), "id").distinct()
    )
    counts = {c: F.count_if(F.col(c)).alias(f"{c}__true") for c in SUBJECTS} | {f"{c}__known": F.count(c).alias(f"{c}__known") for c in SUBJECTS}
    cells = rows.groupBy("publication_year", "cluster_id").agg(F.count(F.lit(1)).alias("n_works"), *counts.values())
    long = cells.select("publication_year", "cluster_id", "n_works", F.inline(F.array(*[
        F.struct(F.lit(c).alias("subject"), F.col(f"{c}__true").alias("n_true"), F.col(f"{c}__known").alias("n_known")) for c in SUBJECTS
    ])))
    shares = long.where("cluster_id is not null").groupBy(F.col("cluster_id").alias("its_cluster"), F.col("subject").alias("its_subject")).agg(
        (F.sum("n_true") / F.nullif(F.sum("n_known"), F.lit(0))).alias("share")
    )
    unscored = F.col("n_works") - F.col("n_known")
    return (
        long.join(shares, (F.col("cluster_id") == F.col("its_cluster")) & (F.col("subject") == F.col("its_subject")), "left")
        .groupBy("publication_year", "subject").agg(
            F.sum("n_works").alias("n_works"), F.sum("n_true").alias("n_true"), F.sum(unscored).alias("n_unscored"),
            (F.sum("n_true") + F.sum(unscored * F.coalesce("share", F.lit(0.0)))).alias("n_estimated"),
            F.sum(F.when(F.col("share").isNull(), unscored).otherwise(0)).alias("n_open"),
        )
    )


# Reference SQL (DuckDB) over views named after the input tables.
CLUSTER_LINEAGE_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT snapshot_date AS d, cluster_id AS c, id FROM past_releases WHERE id IS NOT NULL AND cluster_id IS NOT NULL),
n AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM (SELECT DISTINCT snapshot_date AS d FROM past_releases)),
s AS (
  SELECT b.d, n.before, a.c AS a, b.c AS b, count(*) AS k
  FROM p b JOIN n ON b.d = n.d JOIN p a ON a.d = n.before AND a.id = b.id GROUP BY ALL
), m AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY d, a ORDER BY k DESC, b) = 1 AND row_number() OVER (PARTITION BY d, b ORDER BY k DESC, a) = 1
), z AS (SELECT d, c, count(*) AS n_works FROM p GROUP BY d, c),
o AS (
  SELECT d, c, d AS od, c AS oc FROM z
  UNION ALL SELECT o.d, o.c, m.before, m.a FROM o JOIN m ON o.od = m.d AND o.oc = m.b
)
SELECT z.d, z.c, n_works, m.a, m.k, min(o.od), arg_min(o.oc, o.od)
FROM z JOIN o ON z.d = o.d AND z.c = o.c LEFT JOIN m ON z.d = m.d AND z.c = m.b GROUP BY ALL
"""

_VALUES = RELEASE_COLUMNS[1:]


def _gap(column: str) -> str:
    known = f"CASE WHEN single THEN {column} END"
    return (
        f"CASE WHEN single AND id IS NOT NULL AND {column} IS NULL AND last_value({known} IGNORE NULLS) OVER before"
        f" = first_value({known} IGNORE NULLS) OVER after THEN last_value({known} IGNORE NULLS) OVER before END"
    )


FILL_SNAPSHOT_GAPS_SQL = f"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY id, snapshot_date) = 1 AS single FROM past_releases),
g AS (
  SELECT *, {', '.join(f'{_gap(c)} AS fill_{c}' for c in _VALUES)} FROM s
  WINDOW before AS (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY id ORDER BY snapshot_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT id, {', '.join(f'coalesce({c}, fill_{c})' for c in _VALUES)}, snapshot_date,
       list_filter([{', '.join(f"CASE WHEN fill_{c} IS NOT NULL THEN '{c}' END" for c in _VALUES)}], lambda x: x IS NOT NULL)
FROM g
"""

SUBJECT_TRENDS_SQL = f"""
WITH d AS (
  SELECT DISTINCT publication_year, r.id, cluster_id, {', '.join(SUBJECTS)} FROM works w JOIN released_metadata r ON w.id = r.id
), u AS ({' UNION ALL '.join(f"SELECT publication_year, cluster_id, '{c}' AS subject, {c} AS flag FROM d" for c in SUBJECTS)}),
s AS (SELECT cluster_id, subject, avg(flag::INT) AS share FROM u WHERE cluster_id IS NOT NULL GROUP BY ALL)
SELECT publication_year, subject, count(*), count(*) FILTER (flag), count_if(flag IS NULL),
       count(*) FILTER (flag) + coalesce(sum(share) FILTER (flag IS NULL), 0), count_if(flag IS NULL AND share IS NULL)
FROM u LEFT JOIN s USING (cluster_id, subject) GROUP BY publication_year, subject
"""
