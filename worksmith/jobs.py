"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input, stored as
``<folder>/<name>.parquet``: ``works``, ``sources``, ``predictions``,
``ai_safety_predictions``, ``chip_predictions``, ``llm_predictions``,
``lid``, ``cluster_assignment``, the current production release
``released_metadata`` and the release's ``column_spec``.  Every job returns a
DataFrame; jobs that store tables write them into a new release store under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksmith.functions.flags import any_flag as any_flag_expr
from worksmith.functions.spec import column_spec_schema as spec_schema_rows
from worksmith.functions.spec import flag_names, project_to_schema as project, release_schema, spec_columns
from worksmith.operators import enrich, profiles, quality
from worksmith.plans import changes, drift, grouping, histories, refresh, reports, works
from worksmith.session import work_folder
from worksmith.sources import catalog, tables
from worksmith.sources.release import Releases
from worksmith.sources.release import package_release as package_files
from worksmith.sources.store import ReleaseStore
from worksmith.streaming import scores
from worksmith.streaming.incremental import run_incremental

RELEASE_TABLE = "work_metadata_release"
DEFAULT_VERSION = "1.0.0"
EXPORT_ROWS_PER_FILE = 1_000_000


def _inputs(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return tables.load_inputs(spark, input_dir)


def _spec(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(input_dir, "column_spec"))


def _schema(spark: SparkSession, input_dir: str):
    return release_schema(_spec(spark, input_dir))


def _released(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(input_dir, "released_metadata"))


def _release(spark: SparkSession, input_dir: str) -> DataFrame:
    return project(works.work_metadata(_inputs(spark, input_dir)), _schema(spark, input_dir))


def _crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    return works.primary_crosswalk(_inputs(spark, input_dir)["sources"])


def _run_date() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _store(spark: SparkSession, root: str | None = None) -> ReleaseStore:
    return ReleaseStore(spark, root or work_folder(spark, "release-store"))


def _store_with_production(spark: SparkSession, input_dir: str, root: str | None = None) -> ReleaseStore:
    """The store at ``root``, or a new one; without a production of its own it starts from the released table."""
    store = _store(spark, root)
    if not store.has_production():
        store.promote(project(_released(spark, input_dir), _schema(spark, input_dir)))
    return store


# Scans, projections and scalar functions ------------------------------------------------


def scan_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The seven detector columns of ``lid``, failing on a missing or mistyped column."""
    return tables.scan_table(spark, tables.table_path(input_dir, "lid"), tables.INPUT_COLUMNS["lid"])


def input_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts and schema problems of the eight enrichment inputs."""
    return tables.input_validation(tables.read_stored(spark, input_dir))


def filter_dataset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Crosswalk rows of the ``primary`` dataset, by exact name."""
    return enrich.filter_dataset(_inputs(spark, input_dir)["sources"], works.PRIMARY)


def rename_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Subject classifier outputs under their public flag names."""
    return works.subject_flag_names(_inputs(spark, input_dir)["predictions"])


def any_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """The parent AI flag of every predictions row, by three-valued OR."""
    p = _inputs(spark, input_dir)["predictions"]
    return p.select("merged_id", any_flag_expr(*works.AI_INPUTS).alias("is_ai"))


def project_to_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """The released table projected to the declared columns, order and types."""
    return project(_released(spark, input_dir), _schema(spark, input_dir))


def column_spec_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """The column spec as a release schema: names, Spark types, descriptions."""
    return spec_schema_rows(_spec(spark, input_dir))


def reliable_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per detector row, the reliable lower-cased title and abstract languages."""
    return works.reliable_languages(_inputs(spark, input_dir)["lid"])


def distinct_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct detector rows over the seven detector columns."""
    return enrich.distinct_rows(_inputs(spark, input_dir)["lid"], works.LID_COLUMNS)


# Joins and composed sides ---------------------------------------------------------------


def crosswalk_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Subject scores re-keyed to primary catalog ids."""
    inp = _inputs(spark, input_dir)
    return works.subject_scores(works.primary_crosswalk(inp["sources"]), inp["predictions"])


def membership_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """The chip-list flag of every primary crosswalk row."""
    inp = _inputs(spark, input_dir)
    c = works.primary_crosswalk(inp["sources"])
    return enrich.membership_flag(c, inp["chip_predictions"], "merged_id", "is_chip_design_fabrication").select(
        "orig_id", "is_chip_design_fabrication"
    )


def scoped_membership_flag(spark: SparkSession, input_dir: str) -> DataFrame:
    """The LLM-list flag, only for works with subject scores."""
    inp = _inputs(spark, input_dir)
    c = works.primary_crosswalk(inp["sources"])
    return works.llm_flags(c, inp["predictions"], inp["llm_predictions"]).select(
        F.col("id").alias("orig_id"), "is_llm"
    )


def enrich_left(spark: SparkSession, input_dir: str) -> DataFrame:
    """Language labels and clusters left-joined onto every spine work."""
    inp = _inputs(spark, input_dir)
    c = works.primary_crosswalk(inp["sources"])
    sides = [(works.language_labels(inp["lid"]), "id"), (works.cluster_assignments(c, inp["cluster_assignment"]), "id")]
    return enrich.enrich_left(inp["works"].select("id"), "id", sides).select(
        "id", "title_language", "abstract_language", "cluster_id"
    )


def topic_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five subject flags of each linked work with a score row."""
    inp = _inputs(spark, input_dir)
    return works.topic_flags(works.primary_crosswalk(inp["sources"]), inp["predictions"])


def safety_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """The AI-safety classifier value of each linked work."""
    inp = _inputs(spark, input_dir)
    return works.safety_flags(works.primary_crosswalk(inp["sources"]), inp["ai_safety_predictions"])


def language_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct reliable language pairs per work id."""
    return works.language_labels(_inputs(spark, input_dir)["lid"])


def cluster_assignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """The research cluster of each linked work."""
    inp = _inputs(spark, input_dir)
    return works.cluster_assignments(works.primary_crosswalk(inp["sources"]), inp["cluster_assignment"])


def work_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twelve-column release table from the eight inputs, stored as staging and read back."""
    return materialize_staging(spark, input_dir)


# Counts and checks -----------------------------------------------------------------------


def count_non_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-NULL values of every release column of the released table."""
    cols = [c[0] for c in spec_columns(_spec(spark, input_dir))]
    return quality.count_non_null(_released(spark, input_dir), cols)


def count_true(spark: SparkSession, input_dir: str) -> DataFrame:
    """True values of every release flag of the released table."""
    return quality.count_true(_released(spark, input_dir), flag_names(_spec(spark, input_dir)))


def check_unique_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Uniqueness of the released table's ids."""
    return quality.check_unique_key(_released(spark, input_dir), "id")


def check_non_null_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-NULL drift of the new release against production, per column."""
    cols = [c[0] for c in spec_columns(_spec(spark, input_dir))]
    return quality.check_non_null_drift(_release(spark, input_dir), _released(spark, input_dir), cols)


def check_positive_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """True-count drift of the new release against production, per flag."""
    return quality.check_positive_drift(
        _release(spark, input_dir), _released(spark, input_dir), flag_names(_spec(spark, input_dir))
    )


def validate_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """All 21 release checks of the new release against production."""
    schema = _schema(spark, input_dir)
    return refresh.check_staging(_release(spark, input_dir), _released(spark, input_dir), schema)


def gate_decision(spark: SparkSession, input_dir: str) -> DataFrame:
    """The go or no-go decision over the release checks."""
    return quality.gate_decision(validate_release(spark, input_dir))


def drift_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far this month's counts moved from production, per column and kind."""
    spec = spec_columns(_spec(spark, input_dir))
    cols = [c[0] for c in spec]
    return quality.drift_summary(_release(spark, input_dir), _released(spark, input_dir), cols, flag_names(spec))


# Diagnostics -------------------------------------------------------------------------------


def crosswalk_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Primary ids linked to more than one merged id."""
    return profiles.crosswalk_conflicts(_inputs(spark, input_dir)["sources"])


def cross_catalog_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Other-catalog records sharing a merged id with each primary work."""
    inp = _inputs(spark, input_dir)
    return profiles.cross_catalog_matches(inp["works"], inp["sources"])


def cross_catalog_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per primary work and other catalog, the number of records that share a merged id."""
    inp = _inputs(spark, input_dir)
    return profiles.cross_catalog_counts(inp["works"], inp["sources"])


def input_key_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join keys occurring more than once in the inputs."""
    inp = _inputs(spark, input_dir)
    keyed = [
        ("works", inp["works"], "id"),
        ("sources", works.primary_crosswalk(inp["sources"]), "orig_id"),
        *[(name, inp[name], "merged_id") for name in (
            "predictions", "ai_safety_predictions", "chip_predictions", "llm_predictions", "cluster_assignment"
        )],
        ("lid", works.language_labels(inp["lid"]), "id"),
    ]
    return profiles.input_key_duplicates(keyed)


def fanout_by_work(spark: SparkSession, input_dir: str) -> DataFrame:
    """Work ids repeated in the enriched table."""
    return profiles.fanout_by_work(works.work_metadata(_inputs(spark, input_dir)))


def approx_fanout_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact rows and estimated distinct ids of the enriched table."""
    inp = _inputs(spark, input_dir)
    return profiles.approx_fanout_estimate(inp, works.language_labels(inp["lid"]))


def release_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Added, removed, changed and ambiguous ids between the new release and production."""
    cols = [c[0] for c in spec_columns(_spec(spark, input_dir))]
    return profiles.release_diff(_release(spark, input_dir), _released(spark, input_dir), cols)


def flag_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works per flag and (production value, new value) pair, for ids once in each release."""
    flags = flag_names(_spec(spark, input_dir))
    return profiles.flag_transitions(_release(spark, input_dir), _released(spark, input_dir), flags)


def language_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works per language field whose label changed between production and the new build, by (old, new) label."""
    return profiles.language_transitions(_release(spark, input_dir), _released(spark, input_dir))


def cluster_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works per research cluster before and after the new build, and how many stayed, joined or left."""
    return profiles.cluster_churn(_release(spark, input_dir), _released(spark, input_dir))


def new_work_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, non-NULL and true counts per release column over the works new since production."""
    spec = _spec(spark, input_dir)
    cols = [c[0] for c in spec_columns(spec)]
    return profiles.new_work_coverage(_release(spark, input_dir), _released(spark, input_dir), cols, flag_names(spec))


def unlinked_works(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spine works without a usable primary link, with the datasets that name them."""
    inp = _inputs(spark, input_dir)
    return profiles.unlinked_works(inp["works"], inp["sources"])


def dangling_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Primary crosswalk rows naming works outside the spine."""
    inp = _inputs(spark, input_dir)
    return profiles.dangling_crosswalk(inp["works"], inp["sources"])


def merged_group_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works, records and datasets sharing each merged id."""
    return profiles.merged_group_sizes(_inputs(spark, input_dir)["sources"])


def crosswalk_fanout_top(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty merged ids shared by the most primary works, ranked."""
    return profiles.crosswalk_fanout_top(_inputs(spark, input_dir)["sources"])


def attribute_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, NULL keys and reached rows of each attribute table."""
    inp = _inputs(spark, input_dir)
    names = ["predictions", "ai_safety_predictions", "chip_predictions", "llm_predictions", "cluster_assignment"]
    return profiles.attribute_coverage(inp["sources"], {n: inp[n] for n in names})


def cluster_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works and AI works of the production release per cluster."""
    return profiles.cluster_sizes(_released(spark, input_dir))


def language_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Production works per title and per abstract language."""
    return profiles.language_distribution(_released(spark, input_dir))


def flag_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """True, false and NULL counts of every production flag."""
    return profiles.flag_profile(_released(spark, input_dir), flag_names(_spec(spark, input_dir)))


def cluster_flag_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, true and NULL counts of every production flag within each research cluster."""
    return profiles.cluster_flag_rates(_released(spark, input_dir), flag_names(_spec(spark, input_dir)))


def language_flag_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per title language (NULL as its own group), non-NULL and true counts of every production flag."""
    flags = flag_names(_spec(spark, input_dir))
    return quality.counts_by(_released(spark, input_dir), "title_language", flags, flags)


def dataset_spellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stored dataset names of the crosswalk and which the exact selection takes."""
    return profiles.dataset_spellings(_inputs(spark, input_dir)["sources"])


def label_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works with more than one reliable language row."""
    return profiles.label_conflicts(works.language_labels(_inputs(spark, input_dir)["lid"]))


def prediction_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merged ids scored more than once."""
    return profiles.prediction_conflicts(_inputs(spark, input_dir)["predictions"])


def llm_without_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """LLM-list ids without a subject score row."""
    inp = _inputs(spark, input_dir)
    return profiles.llm_without_scores(inp["sources"], inp["predictions"], inp["llm_predictions"])


def flag_hierarchy_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Production rows with a true subfield flag but no true AI flag."""
    return profiles.flag_hierarchy_violations(_released(spark, input_dir))


# Reports across releases and works ---------------------------------------------------------


def _works(spark: SparkSession, input_dir: str) -> DataFrame:
    """All columns of the works table, of which each plan reads what it needs."""
    return spark.read.parquet(tables.table_path(input_dir, "works"))


def cluster_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recent against earlier works per research cluster of the production release."""
    return reports.cluster_growth(_works(spark, input_dir), _released(spark, input_dir))


def safety_outside_ai(spark: SparkSession, input_dir: str) -> DataFrame:
    """AI-safety works of the new release that aren't AI works, per research cluster."""
    return reports.safety_outside_ai(works.work_metadata(_inputs(spark, input_dir)))


def removed_work_trace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Production works that this month's build loses or blanks, with the cause."""
    inp = _inputs(spark, input_dir)
    return reports.removed_work_trace(inp["works"], inp["sources"], _released(spark, input_dir))


def scoring_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merged ids with English works that lack subject scores."""
    inp = _inputs(spark, input_dir)
    return reports.scoring_backlog(inp["works"], inp["sources"], inp["predictions"], inp["lid"])


def release_by_doi(spark: SparkSession, input_dir: str) -> DataFrame:
    """The production release keyed by clean DOI."""
    return reports.release_by_doi(_works(spark, input_dir), _released(spark, input_dir))


def work_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Periods during which each work's attributes stayed the same, from the dated release copies."""
    return reports.work_history(spark.read.parquet(tables.table_path(input_dir, "past_releases")))


def conflict_free_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """A release with one row per work; contradictory input rows are stored for review instead."""
    return reports.conflict_free_release(_inputs(spark, input_dir), work_folder(spark, "conflicting-rows"))


def _past(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(input_dir, "past_releases"))


def regroup_works(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works grouped by DOI, or by title within a merged id, to show over-merged ids and copies kept apart."""
    lid = spark.read.parquet(tables.table_path(input_dir, "lid"))
    return grouping.regroup_works(_works(spark, input_dir), _inputs(spark, input_dir)["sources"], lid)


def explain_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """The segments of works that make drift checks of the new release fail."""
    return drift.explain_drift(
        _release(spark, input_dir), _released(spark, input_dir), _works(spark, input_dir), _schema(spark, input_dir)
    )


def check_against_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """The new release's counts against those that the trend of all past releases leads one to expect."""
    return drift.check_against_trend(_release(spark, input_dir), _past(spark, input_dir), _schema(spark, input_dir))


def cluster_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Research clusters followed through the past releases by the works they share."""
    return histories.cluster_lineage(_past(spark, input_dir))


def fill_snapshot_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """The past releases with values filled in that a faulty month lost."""
    return histories.fill_snapshot_gaps(_past(spark, input_dir))


def subject_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Works on each subject per publication year, with an estimate for those never scored."""
    return histories.subject_trends(_works(spark, input_dir), _released(spark, input_dir))


# Storing, releasing and the monthly job -------------------------------------------------------


def materialize_staging(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the enriched table as staging and return the stored rows."""
    store = _store(spark)
    store.write_staging(_release(spark, input_dir))
    return store.staging()


def promote_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage, check against production and promote only if every check passed; return production.

    A rejected release is logged as an error with its failing checks.
    """
    store = _store_with_production(spark, input_dir)
    store.write_staging(_release(spark, input_dir))
    staged = store.staging()
    report = refresh.check_staging(staged, store.production(), _schema(spark, input_dir))
    try:
        refresh.promote_if_passed(store, staged, report)
    except refresh.ReleaseRejected as rejected:
        logging.getLogger(__name__).error("%s", rejected)
    return store.production()


def snapshot_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep a dated copy of the new release under today's date; return all snapshot rows."""
    store = _store(spark)
    store.write_staging(_release(spark, input_dir))
    store.write_snapshot(store.staging(), _run_date())
    return store.snapshots(_schema(spark, input_dir))


def document_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register production where it is stored with the spec's descriptions, and read them back from the catalog."""
    location = tables.table_path(input_dir, "released_metadata")
    return catalog.document_table(spark, RELEASE_TABLE, location, _schema(spark, input_dir), refresh.DEFAULT_TABLE_DESCRIPTION)


def export_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export staging as sharded JSON Lines and read the export back with the declared types."""
    store = _store(spark)
    store.write_staging(_release(spark, input_dir))
    store.export_jsonl(store.staging(), EXPORT_ROWS_PER_FILE)
    return store.read_export(_schema(spark, input_dir))


def export_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the new release, read the shards back and list rows whose copies differ; empty when sound."""
    store = _store(spark)
    store.write_staging(_release(spark, input_dir))
    staged = store.staging()
    store.export_jsonl(staged, EXPORT_ROWS_PER_FILE)
    schema = _schema(spark, input_dir)
    return quality.reconcile(staged, store.read_export(schema), schema.fieldNames())


def package_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the release as gzipped JSON Lines shards; return the manifest of files."""
    store = _store(spark)
    store.write_staging(_release(spark, input_dir))
    return package_files(store.staging(), f"{store.root}/package", EXPORT_ROWS_PER_FILE)


def publish_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the release as a new version; return every published version and its rows."""
    store = _store(spark)
    store.write_staging(_release(spark, input_dir))
    releases = Releases(spark, store.root)
    releases.publish(store.staging(), DEFAULT_VERSION, {"title": "Enriched catalog works"}, EXPORT_ROWS_PER_FILE)
    return releases.summary()


def read_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the release, then read the published version back with the declared schema."""
    store = _store(spark)
    store.write_staging(_release(spark, input_dir))
    releases = Releases(spark, store.root)
    releases.publish(store.staging(), DEFAULT_VERSION, None, EXPORT_ROWS_PER_FILE)
    return releases.read(DEFAULT_VERSION, _schema(spark, input_dir))


def monthly_refresh(
    spark: SparkSession, input_dir: str, root: str | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """The whole monthly job against the current production; returns the check report.

    With a lasting ``root``, each run starts from the production that the last
    one left there and publishes under the next version.
    """
    store = _store_with_production(spark, input_dir, root)
    return refresh.refresh_release(
        spark,
        _inputs(spark, input_dir),
        _spec(spark, input_dir),
        store.root,
        None,
        run_date or _run_date(),
        table=RELEASE_TABLE,
        max_rows_per_file=EXPORT_ROWS_PER_FILE,
        on_reject="return",
    )


def replay_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    """The dated release copies released month after month into one new store; returns each month's outcome."""
    builds = spark.read.parquet(tables.table_path(input_dir, "past_releases"))
    return refresh.replay_releases(_store(spark), builds, _schema(spark, input_dir), EXPORT_ROWS_PER_FILE)


def first_release(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first run, with no production yet: only the uniqueness check gates it; returns the report."""
    return refresh.refresh_release(
        spark,
        _inputs(spark, input_dir),
        _spec(spark, input_dir),
        _store(spark).root,
        DEFAULT_VERSION,
        _run_date(),
        table=RELEASE_TABLE,
        bootstrap=True,
        max_rows_per_file=EXPORT_ROWS_PER_FILE,
        on_reject="return",
    )


def incremental_work_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    """The release table built from a stream of works against the static side tables."""
    folder = work_folder(spark, "incremental")
    works_location = tables.table_path(input_dir, "works")
    return run_incremental(
        spark,
        works_location,
        spark.read.parquet(works_location).schema,
        _inputs(spark, input_dir),
        f"{folder}/sides",
        f"{folder}/release",
        f"{folder}/checkpoint",
    )


def stream_score_updates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The works released without scores, then corrected as the five tables of scores and lists stream in."""
    inputs = _inputs(spark, input_dir)
    static = {name: inputs[name] for name in ("works", "sources", "lid")}
    locations = {name: tables.table_path(input_dir, name) for name in changes.MERGED_TABLES}
    return scores.stream_score_updates(_store(spark), static, locations)


# Reference SQL (DuckDB) of the jobs, over views named after the input tables.
# Tests compare each job's rows with these.  The enrichment's own SQL lives
# beside its plan in ``worksmith.plans.works``.

_COLS = works.RELEASE_COLUMNS
_FLAGS = [c for c in _COLS if c.startswith("is_")]
_NEW = f"({works.WORK_METADATA_SQL})"
_SPEC_TYPE_SQL = "CASE type WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INT64' THEN 'bigint' END"


def _within(o: str, b: str) -> str:
    return f"(19 * {b} < 20 * {o} AND 20 * {o} < 21 * {b})"


SCAN_TABLE_SQL = f"SELECT {', '.join(works.LID_COLUMNS)} FROM lid"
DISTINCT_ROWS_SQL = f"SELECT DISTINCT {', '.join(works.LID_COLUMNS)} FROM lid"
PROJECT_TO_SCHEMA_SQL = f"SELECT {', '.join(_COLS)} FROM released_metadata"

COLUMN_SPEC_SCHEMA_SQL = f"""
SELECT position, name, {_SPEC_TYPE_SQL} AS data_type, true AS nullable, description,
       starts_with(name, 'is_') AS is_flag
FROM column_spec
"""

DOCUMENT_RELEASE_SQL = f"SELECT name AS column_name, {_SPEC_TYPE_SQL} AS data_type, description FROM column_spec"

_NEEDED = ", ".join(
    f"('{t}', '{c}', '{ {'string': 'VARCHAR', 'boolean': 'BOOLEAN', 'bigint': 'BIGINT'}[d.simpleString()] }')"
    for t, cols in tables.INPUT_COLUMNS.items()
    for c, d in cols
)
INPUT_VALIDATION_SQL = f"""
WITH need(table_name, column_name, data_type) AS (VALUES {_NEEDED}),
have AS (SELECT table_name, column_name, data_type FROM information_schema.columns),
miss AS (
  SELECT n.table_name,
         coalesce(list_sort(list(n.column_name) FILTER (WHERE h.column_name IS NULL)), []::VARCHAR[]) AS missing
  FROM need n LEFT JOIN have h USING (table_name, column_name, data_type)
  GROUP BY n.table_name
),
counts AS ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in tables.INPUT_COLUMNS)})
SELECT c.table_name, c.n_rows, len(m.missing) = 0 AS schema_ok, m.missing
FROM counts c JOIN miss m USING (table_name)
"""

COUNT_NON_NULL_SQL = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count({c}) AS n FROM released_metadata" for c in _COLS)
COUNT_TRUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c}) AS n FROM released_metadata" for c in _FLAGS
)
CHECK_UNIQUE_KEY_SQL = """
SELECT 'unique' AS check_name, 'id' AS column_name, count(DISTINCT id) AS observed, count(id) AS baseline,
       count(DISTINCT id) = count(id) AS passed
FROM released_metadata
"""

_UNIQUE_NEW_SQL = f"""
SELECT 'unique' AS check_name, 'id' AS column_name, count(DISTINCT id) AS observed, count(id) AS baseline,
       count(DISTINCT id) = count(id) AS passed
FROM {_NEW} n
"""
_NON_NULL_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count({c}) FROM {_NEW} n) AS observed, "
    f"(SELECT count({c}) FROM released_metadata) AS baseline"
    for c in _COLS
)
_TRUE_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FILTER (WHERE {c}) FROM {_NEW} n) AS observed, "
    f"(SELECT count(*) FILTER (WHERE {c}) FROM released_metadata) AS baseline"
    for c in _FLAGS
)
CHECK_NON_NULL_DRIFT_SQL = f"""
SELECT 'non_null_drift' AS check_name, column_name, observed, baseline, {_within('observed', 'baseline')} AS passed
FROM ({_NON_NULL_PAIRS}) p
"""
CHECK_POSITIVE_DRIFT_SQL = f"""
SELECT 'positive_drift' AS check_name, column_name, observed, baseline, {_within('observed', 'baseline')} AS passed
FROM ({_TRUE_PAIRS}) p
"""
VALIDATE_RELEASE_SQL = f"{_UNIQUE_NEW_SQL} UNION ALL {CHECK_NON_NULL_DRIFT_SQL} UNION ALL {CHECK_POSITIVE_DRIFT_SQL}"
MONTHLY_REFRESH_SQL = VALIDATE_RELEASE_SQL
FIRST_RELEASE_SQL = _UNIQUE_NEW_SQL

GATE_DECISION_SQL = f"""
SELECT count(*) AS n_checks, count(*) FILTER (WHERE NOT passed) AS n_failed,
       count(*) FILTER (WHERE NOT passed) = 0 AS passed,
       coalesce(list_sort(list(check_name || ':' || column_name) FILTER (WHERE NOT passed)), []::VARCHAR[]) AS failed_checks
FROM ({VALIDATE_RELEASE_SQL}) r
"""

DRIFT_SUMMARY_SQL = f"""
SELECT column_name, kind, new_count, old_count,
       CASE WHEN old_count <> 0 THEN new_count::DOUBLE / old_count::DOUBLE END AS ratio
FROM (
  SELECT column_name, 'non_null' AS kind, observed AS new_count, baseline AS old_count FROM ({_NON_NULL_PAIRS}) a
  UNION ALL
  SELECT column_name, 'true' AS kind, observed AS new_count, baseline AS old_count FROM ({_TRUE_PAIRS}) b
) d
"""

PROMOTE_RELEASE_SQL = f"""
WITH report AS ({VALIDATE_RELEASE_SQL}),
ok AS (SELECT bool_and(passed) AS all_passed FROM report)
SELECT n.* FROM {_NEW} n, ok WHERE ok.all_passed
UNION ALL
SELECT {', '.join('r.' + c for c in _COLS)} FROM released_metadata r, ok WHERE NOT ok.all_passed
"""

MATERIALIZE_STAGING_SQL = works.WORK_METADATA_SQL
EXPORT_RELEASE_SQL = works.WORK_METADATA_SQL
FLAG_TRANSITIONS_SQL = f"""
WITH n AS (SELECT id, any_value({{ {', '.join(f"'{c}': {c}" for c in _FLAGS)} }}) AS v
           FROM {_NEW} x WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1),
o AS (SELECT id, any_value({{ {', '.join(f"'{c}': {c}" for c in _FLAGS)} }}) AS v
      FROM released_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1),
p AS (SELECT n.v AS nv, o.v AS ov FROM n JOIN o USING (id))
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, ov.{c} AS old_value, nv.{c} AS new_value, count(*) AS n_works FROM p GROUP BY ALL"
    for c in _FLAGS
)
_LANGS = ["title_language", "abstract_language"]
LANGUAGE_TRANSITIONS_SQL = f"""
WITH n AS (SELECT id, any_value({{ {', '.join(f"'{c}': {c}" for c in _LANGS)} }}) AS v
           FROM {_NEW} x WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1),
o AS (SELECT id, any_value({{ {', '.join(f"'{c}': {c}" for c in _LANGS)} }}) AS v
      FROM released_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1),
p AS (SELECT n.v AS nv, o.v AS ov FROM n JOIN o USING (id))
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, ov.{c} AS old_value, nv.{c} AS new_value, count(*) AS n_works FROM p "
    f"WHERE ov.{c} IS DISTINCT FROM nv.{c} GROUP BY ALL"
    for c in _LANGS
)
CLUSTER_CHURN_SQL = f"""
WITH n AS (SELECT DISTINCT id, cluster_id FROM {_NEW} x WHERE id IS NOT NULL),
o AS (SELECT DISTINCT id, cluster_id FROM released_metadata WHERE id IS NOT NULL),
p AS (SELECT coalesce(n.cluster_id, o.cluster_id) AS cluster_id, n.id IS NOT NULL AS in_new, o.id IS NOT NULL AS in_old
      FROM n FULL JOIN o ON n.id = o.id AND n.cluster_id IS NOT DISTINCT FROM o.cluster_id)
SELECT cluster_id, count_if(in_old) AS n_old, count_if(in_new) AS n_new, count_if(in_old AND in_new) AS n_stayed,
       count_if(NOT in_old) AS n_joined, count_if(NOT in_new) AS n_left
FROM p GROUP BY cluster_id
"""
NEW_WORK_COVERAGE_SQL = f"""
WITH a AS (SELECT * FROM {_NEW} n WHERE id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM released_metadata r WHERE r.id = n.id))
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_non_null, "
    + (f"count_if({c})" if c in _FLAGS else "CAST(NULL AS BIGINT)")
    + " AS n_true FROM a"
    for c in _COLS
    if c != "id"
)
EXPORT_RECONCILIATION_SQL = f"""
SELECT {', '.join(_COLS)}, CAST(0 AS BIGINT) AS n_expected, CAST(0 AS BIGINT) AS n_actual
FROM released_metadata WHERE false
"""
READ_RELEASE_SQL = works.WORK_METADATA_SQL
INCREMENTAL_WORK_METADATA_SQL = works.WORK_METADATA_SQL
STREAM_SCORE_UPDATES_SQL = works.WORK_METADATA_SQL
SNAPSHOT_RELEASE_SQL = f"SELECT n.*, current_date AS snapshot_date FROM {_NEW} n"
PUBLISH_RELEASE_SQL = f"SELECT '{DEFAULT_VERSION}' AS version, count(*) AS n_rows FROM {_NEW} n"

FANOUT_BY_WORK_SQL = f"""
SELECT id, count(*) AS n_rows FROM {_NEW} n WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

_KEYED = [
    ("works", "works", "id"),
    ("sources", f"({works.CROSSWALK_SQL})", "orig_id"),
    ("predictions", "predictions", "merged_id"),
    ("ai_safety_predictions", "ai_safety_predictions", "merged_id"),
    ("chip_predictions", "chip_predictions", "merged_id"),
    ("llm_predictions", "llm_predictions", "merged_id"),
    ("cluster_assignment", "cluster_assignment", "merged_id"),
    ("lid", f"({works.LANGUAGE_LABELS_SQL})", "id"),
]
INPUT_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS n_rows "
    f"FROM {src} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"
    for name, src, key in _KEYED
)

_VALUES = [c for c in _COLS if c != "id"]
RELEASE_DIFF_SQL = f"""
WITH n AS (SELECT id, count(*) AS n_new, any_value({{ {', '.join(f"'{c}': {c}" for c in _VALUES)} }}) AS v
           FROM {_NEW} x WHERE id IS NOT NULL GROUP BY id),
o AS (SELECT id, count(*) AS n_old, any_value({{ {', '.join(f"'{c}': {c}" for c in _VALUES)} }}) AS v
      FROM released_metadata WHERE id IS NOT NULL GROUP BY id),
j AS (
  SELECT coalesce(n.id, o.id) AS id, n.n_new, o.n_old,
         list_filter([{', '.join(f"CASE WHEN n.v.{c} IS DISTINCT FROM o.v.{c} THEN '{c}' END" for c in _VALUES)}],
                     lambda x: x IS NOT NULL) AS differs
  FROM n FULL OUTER JOIN o ON n.id = o.id
),
k AS (
  SELECT id, differs,
         CASE WHEN n_old IS NULL THEN 'added' WHEN n_new IS NULL THEN 'removed'
              WHEN n_new > 1 OR n_old > 1 THEN 'ambiguous'
              WHEN len(differs) > 0 THEN 'changed' END AS change
  FROM j
)
SELECT id, change, CASE WHEN change = 'changed' THEN differs ELSE []::VARCHAR[] END AS changed_columns
FROM k WHERE change IS NOT NULL
"""
