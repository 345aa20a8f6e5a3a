"""Questions that span the release, the catalog's works and the dated release copies.

Repeated rows never change a count: each side is first reduced to one row per
key by an aggregation that combines on the map side, and only then joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksmith.operators.enrich import filter_dataset
from worksmith.plans.works import (
    CROSSWALK_SQL,
    LANGUAGE_LABELS_SQL,
    PRIMARY,
    RELEASE_COLUMNS,
    WORK_METADATA_SQL,
    language_labels,
    primary_crosswalk,
    work_metadata,
)
from worksmith.session import work_folder

LAST_YEAR = 2025
YEAR_SPAN = 3


def _count_if(condition: Column) -> Column:
    return F.count_if(condition).cast("long")


def cluster_growth(works: DataFrame, release: DataFrame, last_year: int = LAST_YEAR, span: int = YEAR_SPAN) -> DataFrame:
    """Per research cluster, the works of the last ``span`` years against those of the ``span`` years before.

    A work with several years or clusters counts in each; ``growth`` is NULL
    for a cluster without earlier works.
    """
    recent = F.col("publication_year") > last_year - span
    years = (
        works.where(F.col("id").isNotNull() & F.col("publication_year").between(last_year - 2 * span + 1, last_year))
        .groupBy("id")
        .agg(F.bool_or(recent).alias("recent"), F.bool_or(~recent).alias("earlier"))
    )
    members = (
        release.where(F.col("id").isNotNull() & F.col("cluster_id").isNotNull())
        .groupBy("id", "cluster_id")
        .agg(F.coalesce(F.bool_or("is_ai"), F.lit(False)).alias("is_ai"))
    )
    counts = members.join(years, "id").groupBy("cluster_id").agg(
        _count_if(F.col("recent")).alias("n_recent"),
        _count_if(F.col("earlier")).alias("n_earlier"),
        _count_if(F.col("recent") & F.col("is_ai")).alias("n_recent_ai"),
        _count_if(F.col("earlier") & F.col("is_ai")).alias("n_earlier_ai"),
    )
    return counts.withColumn("growth", F.when(F.col("n_earlier") > 0, F.col("n_recent") / F.col("n_earlier")))


def safety_outside_ai(release: DataFrame) -> DataFrame:
    """Per research cluster, the AI-safety works whose AI flag is false or NULL: should AI gate the safety flag?"""
    is_false, unknown = F.coalesce(~F.col("is_ai"), F.lit(False)), F.col("is_ai").isNull()
    works = (
        release.where(F.col("is_ai_safety") & F.col("id").isNotNull())
        .groupBy("cluster_id", "id")
        .agg(F.bool_or(is_false).alias("is_false"), F.bool_or(unknown).alias("unknown"))
    )
    return works.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_safety"),
        _count_if(F.col("is_false")).alias("n_ai_false"),
        _count_if(F.col("unknown")).alias("n_ai_unknown"),
        _count_if(F.col("is_false") | F.col("unknown")).alias("n_outside"),
    )


def removed_work_trace(works: DataFrame, sources: DataFrame, production: DataFrame, dataset: str = PRIMARY) -> DataFrame:
    """Production works that the next build loses or blanks, and why.

    A work that left the spine is gone from the build.  One that is still there
    but lost its crosswalk link has no flags and no cluster any more; that it
    was linked shows in its chip flag, which only linked works have.
    """
    released = (
        production.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.bool_or(F.col("is_chip_design_fabrication").isNotNull()).alias("was_linked"))
    )
    spine = works.select("id").distinct().withColumn("in_spine", F.lit(True))
    links = primary_crosswalk(sources, dataset).select(F.col("orig_id").alias("id")).distinct().withColumn("linked", F.lit(True))
    in_crosswalk = F.coalesce("linked", F.lit(False))
    cause = F.when(F.col("in_spine").isNull(), "left_spine").when(F.col("was_linked") & ~in_crosswalk, "lost_link")
    return (
        released.join(spine, "id", "left")
        .join(links, "id", "left")
        .select("id", cause.alias("cause"), in_crosswalk.alias("in_crosswalk"))
        .where(F.col("cause").isNotNull())
    )


def scoring_backlog(
    works: DataFrame, sources: DataFrame, predictions: DataFrame, lid: DataFrame, dataset: str = PRIMARY
) -> DataFrame:
    """Merged ids with an English work that the subject classifiers have not scored yet."""
    english = (
        language_labels(lid)
        .where((F.col("title_language") == "english") | (F.col("abstract_language") == "english"))
        .select(F.col("id").alias("orig_id"))
        .distinct()
        .withColumn("english", F.lit(True))
    )
    linked = (
        primary_crosswalk(sources, dataset)
        .where(F.col("merged_id").isNotNull())
        .join(predictions, "merged_id", "left_anti")
        .distinct()
        .join(works.select(F.col("id").alias("orig_id")), "orig_id", "left_semi")
    )
    return (
        linked.join(english, "orig_id", "left")
        .groupBy("merged_id")
        .agg(F.count(F.lit(1)).alias("n_works"), F.count("english").alias("n_english"))
        .where(F.col("n_english") > 0)
    )


def clean_doi(doi: Column) -> Column:
    """A DOI without surrounding white space and resolver address, A to Z in lower case; NULL if nothing is left."""
    bare = F.regexp_replace(F.btrim(doi, F.lit(" \t\r\n")), r"^(?i:https?://(dx\.)?doi\.org/)", "")
    lowered = F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(lowered != "", lowered)


def release_by_doi(works: DataFrame, release: DataFrame) -> DataFrame:
    """The distinct release rows under their clean DOI; ``n_works`` above 1 marks a DOI that several works share."""
    dois = (
        works.select(clean_doi(F.col("doi")).alias("doi"), "id")
        .where(F.col("doi").isNotNull())
        .distinct()
        .join(release.select("id"), "id", "left_semi")
    )
    shared = dois.groupBy("doi").agg(F.count(F.lit(1)).alias("n_works"))
    rows = release.select(*RELEASE_COLUMNS).distinct()
    return rows.join(dois, "id").join(shared, "doi").select("doi", *RELEASE_COLUMNS, "n_works")


def work_history(past_releases: DataFrame) -> DataFrame:
    """The dated release copies as periods during which a row stayed the same.

    ``valid_to`` is the first later snapshot without the row, NULL while it is
    current.  Months without a snapshot end no period.  Only the list of
    distinct dates is numbered as a whole.
    """
    by_date = Window.orderBy("snapshot_date")
    dates = past_releases.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("number"), F.lead("snapshot_date").over(by_date).alias("next_date")
    )
    states = past_releases.select(*RELEASE_COLUMNS, "snapshot_date").distinct().join(dates, "snapshot_date")
    # Consecutive snapshots of one state differ from its own row numbers by a constant.
    run = F.col("number") - F.row_number().over(Window.partitionBy(*RELEASE_COLUMNS).orderBy("number"))
    return (
        states.withColumn("run", run)
        .groupBy(*RELEASE_COLUMNS, "run")
        .agg(F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "number").alias("valid_to"))
        .drop("run")
    )


def set_conflicts_aside(inputs: Mapping[str, DataFrame], dataset: str = PRIMARY) -> tuple[dict[str, DataFrame], DataFrame]:
    """The inputs without contradictory rows, and the rows set aside as ``(table_name, key_value, row)``.

    Rows contradict each other when they differ but share a key; none of them
    is chosen.  Rows without a key are set aside too, and exact repeats
    collapse.  Detector rows are compared by the labels that they yield.

    The keys of these rows are stored first.  Spark then knows how many there
    are and shuffles whole tables to look them up only if they are many.
    """
    compared = {
        "works": (inputs["works"].select("id"), "id"),
        "sources": (filter_dataset(inputs["sources"], dataset).select("orig_id", "merged_id", "dataset"), "orig_id"),
        "lid": (language_labels(inputs["lid"]), "id"),
        **{
            name: (inputs[name], "merged_id")
            for name in ("predictions", "ai_safety_predictions", "chip_predictions", "llm_predictions", "cluster_assignment")
        },
    }
    contradictory = []
    for name, (rows, key) in compared.items():
        values = F.struct(*[c for c in rows.columns if c != key])
        keys = rows.groupBy(key).agg(F.min(values).alias("low"), F.max(values).alias("high"))
        bad = keys.where(F.col(key).isNull() | (F.col("low") != F.col("high")))
        contradictory.append(bad.select(F.lit(name).alias("table_name"), F.col(key).alias("bad_key")))
    spark = inputs["works"].sparkSession
    folder = work_folder(spark, "contradictory-keys")
    reduce(DataFrame.unionByName, contradictory).hint("rebalance").write.parquet(folder)
    stored = spark.read.parquet(folder)

    clean, aside = {}, []
    for name, (rows, key) in compared.items():
        bad = stored.where(F.col("table_name") == name).select("bad_key")
        aside.append(
            rows.join(bad, F.col(key).eqNullSafe(F.col("bad_key")), "left_semi")
            .distinct()
            .select(
                F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"),
            )
        )
        kept = inputs["lid"] if name == "lid" else rows.distinct()
        clean[name] = kept.where(F.col(key).isNotNull()).join(bad, F.col(key) == F.col("bad_key"), "left_anti")
    return clean, reduce(DataFrame.unionByName, aside)


def conflict_free_release(inputs: Mapping[str, DataFrame], conflicts_path: str, dataset: str = PRIMARY) -> DataFrame:
    """A release with one row per work; the contradictory input rows are stored at ``conflicts_path`` for review.

    Attributes that rested on rows set aside are NULL, as if never evaluated.
    """
    clean, aside = set_conflicts_aside(inputs, dataset)
    aside.write.mode("errorifexists").parquet(conflicts_path)
    return work_metadata(clean, dataset)


# Reference SQL (DuckDB) over views named after the input tables.
CLUSTER_GROWTH_SQL = f"""
WITH j AS (
  SELECT r.cluster_id, r.id, r.is_ai, w.publication_year > {LAST_YEAR - YEAR_SPAN} AS recent
  FROM released_metadata r JOIN works w ON r.id = w.id
  WHERE r.cluster_id IS NOT NULL AND w.publication_year BETWEEN {LAST_YEAR - 2 * YEAR_SPAN + 1} AND {LAST_YEAR}
), c AS (
  SELECT cluster_id,
         count(DISTINCT id) FILTER (recent) AS n_recent, count(DISTINCT id) FILTER (NOT recent) AS n_earlier,
         count(DISTINCT id) FILTER (recent AND is_ai) AS n_recent_ai,
         count(DISTINCT id) FILTER (NOT recent AND is_ai) AS n_earlier_ai
  FROM j GROUP BY cluster_id
)
SELECT *, CASE WHEN n_earlier > 0 THEN n_recent::DOUBLE / n_earlier END AS growth FROM c
"""

SAFETY_OUTSIDE_AI_SQL = f"""
SELECT cluster_id, count(DISTINCT id), count(DISTINCT id) FILTER (NOT is_ai),
       count(DISTINCT id) FILTER (is_ai IS NULL), count(DISTINCT id) FILTER (is_ai IS NOT TRUE)
FROM ({WORK_METADATA_SQL}) WHERE is_ai_safety AND id IS NOT NULL GROUP BY cluster_id
"""

REMOVED_WORK_TRACE_SQL = f"""
WITH p AS (
  SELECT id, bool_or(is_chip_design_fabrication IS NOT NULL) AS was_linked,
         id IN (SELECT id FROM works WHERE id IS NOT NULL) AS in_spine,
         id IN (SELECT orig_id FROM ({CROSSWALK_SQL}) WHERE orig_id IS NOT NULL) AS linked
  FROM released_metadata WHERE id IS NOT NULL GROUP BY id
)
SELECT id, CASE WHEN in_spine THEN 'lost_link' ELSE 'left_spine' END, linked
FROM p WHERE NOT in_spine OR (was_linked AND NOT linked)
"""

SCORING_BACKLOG_SQL = f"""
WITH e AS (
  SELECT DISTINCT id FROM ({LANGUAGE_LABELS_SQL}) WHERE title_language = 'english' OR abstract_language = 'english'
)
SELECT merged_id, count(DISTINCT orig_id), count(DISTINCT e.id)
FROM ({CROSSWALK_SQL}) c LEFT JOIN e ON c.orig_id = e.id
WHERE orig_id IN (SELECT id FROM works WHERE id IS NOT NULL) AND merged_id IS NOT NULL
  AND merged_id NOT IN (SELECT merged_id FROM predictions WHERE merged_id IS NOT NULL)
GROUP BY merged_id HAVING count(e.id) > 0
"""

_COLUMNS = ", ".join(RELEASE_COLUMNS)

RELEASE_BY_DOI_SQL = f"""
WITH d AS (
  SELECT id, translate(regexp_replace(trim(doi, chr(32) || chr(9) || chr(10) || chr(13)),
                                      '^https?://(dx\\.)?doi\\.org/', '', 'i'),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS doi
  FROM works
), j AS (
  SELECT DISTINCT d.doi, r.* FROM d JOIN (SELECT {_COLUMNS} FROM released_metadata) r ON d.id = r.id WHERE d.doi <> ''
)
SELECT j.*, n.n_works FROM j JOIN (SELECT doi, count(DISTINCT id) AS n_works FROM j GROUP BY doi) n ON j.doi = n.doi
"""

WORK_HISTORY_SQL = f"""
WITH d AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next
  FROM (SELECT DISTINCT snapshot_date FROM past_releases)
), s AS (
  SELECT p.*, n, next, n - row_number() OVER (PARTITION BY {_COLUMNS} ORDER BY n) AS run
  FROM (SELECT DISTINCT {_COLUMNS}, snapshot_date FROM past_releases) p JOIN d USING (snapshot_date)
)
SELECT {_COLUMNS}, min(snapshot_date), CASE WHEN max(n) < (SELECT max(n) FROM d) THEN max(next) END
FROM s GROUP BY {_COLUMNS}, run
"""


def _sound(table: str, key: str) -> str:
    """The distinct rows of ``table`` whose key is set and occurs in one row only."""
    return f"SELECT * FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}) = 1"


CONFLICT_FREE_RELEASE_SQL = f"""
WITH c AS ({_sound(f"({CROSSWALK_SQL})", "orig_id")})
SELECT w.id, l.title_language, l.abstract_language, p.ai OR p.nlp OR p.cv OR p.robotics, p.nlp, p.cv, p.robotics, p.cyber,
       s.preds_str, CASE WHEN c.orig_id IS NOT NULL THEN c.merged_id IS NOT NULL AND h.merged_id IS NOT NULL END,
       CASE WHEN p.merged_id IS NOT NULL THEN m.merged_id IS NOT NULL END, k.cluster_id
FROM (SELECT DISTINCT id FROM works WHERE id IS NOT NULL) w
LEFT JOIN ({_sound(f"({LANGUAGE_LABELS_SQL})", "id")}) l ON w.id = l.id
LEFT JOIN c ON w.id = c.orig_id
LEFT JOIN ({_sound("predictions", "merged_id")}) p ON c.merged_id = p.merged_id
LEFT JOIN ({_sound("ai_safety_predictions", "merged_id")}) s ON c.merged_id = s.merged_id
LEFT JOIN ({_sound("chip_predictions", "merged_id")}) h ON c.merged_id = h.merged_id
LEFT JOIN ({_sound("llm_predictions", "merged_id")}) m ON c.merged_id = m.merged_id
LEFT JOIN ({_sound("cluster_assignment", "merged_id")}) k ON c.merged_id = k.merged_id
"""
