"""The monthly refresh: enrich, stage, check, promote, snapshot, document, export, publish.

The steps run in order as Spark actions of one application.  Each finished
step leaves a small marker in ``<root>/runs/<run date>_<version>/`` recording
what it produced (the staging generation, the check report, ...), so running
the job again with the same inputs, version and date after a stop resumes
after the last finished step instead of redoing it: no table is written
twice, the checks are not re-run against a production that the stopped run
already replaced, and no second version is published.

Promotion happens only when every check passed; otherwise the job stops with
only staging changed.  A failed publish does not undo promotion.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.functions.spec import flag_names, project_to_schema, release_schema, spec_columns
from worksmith.operators.quality import DEFAULT_TOLERANCE, validate_release
from worksmith.plans.works import PRIMARY, work_metadata
from worksmith.sources.catalog import document_table
from worksmith.sources.release import Releases, VersionExistsError
from worksmith.sources.store import Files, ReleaseStore
from worksmith.sources.tables import require_valid_inputs

STEPS = ["stage", "check", "promote", "snapshot", "document", "export", "publish"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("baseline", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

DEFAULT_TABLE_DESCRIPTION = "Catalog works enriched with language labels, subject flags, list flags and research clusters."


class ReleaseRejected(RuntimeError):
    """A release check failed; production was not replaced."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"release rejected; failed checks: {failed}")
        self.report = report
        self.failed = failed


class RunState:
    """Markers of the finished steps of one run."""

    def __init__(self, files: Files, folder: str):
        self.files = files
        self.folder = folder

    def _path(self, step: str) -> str:
        return f"{self.folder}/{step}.json"

    def get(self, step: str):
        path = self._path(step)
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else None

    def put(self, step: str, value) -> None:
        self.files.write_text(self._path(step), json.dumps(value))


def check_staging(
    staged: DataFrame,
    production: DataFrame,
    schema: T.StructType,
    key: str = "id",
    tolerance: Decimal | str = DEFAULT_TOLERANCE,
    skip_missing_baseline: bool = False,
) -> DataFrame:
    """The check report of the staged release against a production table."""
    return validate_release(
        staged, production, schema.fieldNames(), flag_names(schema), key, tolerance, skip_missing_baseline
    )


def refresh_release(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    spec: DataFrame | list[tuple[str, str, str]],
    root: str,
    version: str | None,
    run_date: dt.date,
    dataset: str = PRIMARY,
    **options,
) -> DataFrame:
    """Run the monthly refresh into the store at ``root``; return the check report.

    The build is the enrichment of ``inputs``; ``options`` are those of
    :func:`release_build`.
    """
    require_valid_inputs(inputs)
    schema = release_schema(spec_columns(spec) if isinstance(spec, DataFrame) else list(spec))
    build = project_to_schema(work_metadata(inputs, dataset), schema)
    return release_build(ReleaseStore(spark, root), build, schema, version, run_date, **options)


def open_version(store: ReleaseStore, run_date: dt.date) -> str:
    """The version for a run that names none: the next free one, kept when the run is started again."""
    releases = Releases(store.spark, store.root)
    choice = RunState(store.files, f"{store.root}/runs/{run_date.isoformat()}")
    version = choice.get("version")
    taken = version is not None and releases.published_attempt(version) is not None
    if version is None or (taken and releases.run_of(version) != _run_folder(store, run_date, version)):
        version = releases.next_version()
        choice.put("version", version)
    return version


def _run_folder(store: ReleaseStore, run_date: dt.date, version: str) -> str:
    return f"{store.root}/runs/{run_date.isoformat()}_{version}"


def release_build(
    store: ReleaseStore,
    build: DataFrame,
    schema: T.StructType,
    version: str | None,
    run_date: dt.date,
    table: str | None = None,
    table_description: str = DEFAULT_TABLE_DESCRIPTION,
    tolerance: Decimal | str = DEFAULT_TOLERANCE,
    bootstrap: bool = False,
    metadata: Mapping | None = None,
    max_rows_per_file: int | None = None,
    stop_after: str | None = None,
    on_reject: str = "raise",
) -> DataFrame:
    """Take ``build`` through all steps from staging to publishing; return the check report.

    Without a ``version`` the next free one is used.  ``bootstrap`` allows a first run without a production table (or with a
    newly added column): drift checks without a baseline are skipped, the
    uniqueness check always runs.  ``stop_after`` ends the run after the
    named step (for a staged dry run).  With ``on_reject="return"`` a failed
    check returns the report instead of raising :class:`ReleaseRejected`.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    spark = store.spark
    version = version or open_version(store, run_date)
    state = RunState(store.files, _run_folder(store, run_date, version))

    def done(step: str) -> bool:
        return stop_after == step

    # Stage: the build, stored once; later steps read the stored rows.
    staged_path = state.get("stage")
    if staged_path is None or not store.files.exists(staged_path):
        staged_path = store.write_staging(build, max_rows_per_file)
        state.put("stage", staged_path)
    staged = spark.read.parquet(staged_path)
    if done("stage"):
        return spark.createDataFrame([], REPORT_SCHEMA)

    # Check against the production of before this run, once.
    report_rows = state.get("check")
    if report_rows is None:
        if store.has_production():
            production = store.production()
        elif bootstrap:
            production = spark.createDataFrame([], T.StructType([T.StructField("__no_production", T.StringType())]))
        else:
            raise ReleaseRejected(spark.createDataFrame([], REPORT_SCHEMA), ["no production table; run with bootstrap=True"])
        report = check_staging(staged, production, schema, tolerance=tolerance, skip_missing_baseline=bootstrap)
        report_rows = [list(r) for r in report.collect()]
    report = spark.createDataFrame([tuple(r) for r in report_rows], REPORT_SCHEMA)
    failed = sorted(f"{r[0]}:{r[1]}" for r in report_rows if r[4] is not True)
    if failed:
        # A rerun, perhaps with corrected inputs, stages and checks anew.
        state.put("stage", None)
        if on_reject == "return":
            return report
        raise ReleaseRejected(report, failed)
    state.put("check", report_rows)
    if done("check"):
        return report

    if state.get("promote") is None:
        releases = Releases(spark, store.root)
        if releases.published_attempt(version) is not None and releases.run_of(version) != state.folder:
            raise VersionExistsError(f"version {version!r} is already published; production was not replaced")
        state.put("promote", store.promote(staged))
    if done("promote"):
        return report

    if state.get("snapshot") is None:
        state.put("snapshot", store.write_snapshot(staged, run_date))
    if done("snapshot"):
        return report

    if table is not None:
        document_table(spark, table, store.production_path(), schema, table_description)
        state.put("document", table)
    if done("document"):
        return report

    if state.get("export") is None:
        state.put("export", store.export_jsonl(staged, max_rows_per_file))
    if done("export"):
        return report

    if state.get("publish") is None:
        releases = Releases(spark, store.root)
        run_tag = state.folder
        if releases.published_attempt(version) is None or releases.run_of(version) != run_tag:
            releases.publish(staged, version, metadata, max_rows_per_file, run=run_tag)
        state.put("publish", version)
    return report


REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("failed_checks", T.ArrayType(T.StringType())),
        T.StructField("production_rows", T.LongType()),
        T.StructField("version", T.StringType()),
    ]
)


def replay_releases(store: ReleaseStore, builds: DataFrame, schema: T.StructType, max_rows_per_file: int | None = None) -> DataFrame:
    """Release the dated ``builds`` one after the other into ``store``; return the outcome of each date.

    Each build is checked against the production that the builds before it
    left.  Outcomes are recorded, so a replay that was stopped continues with
    the first date that has none.  Only the list of dates and one outcome per
    date pass through the driver.
    """
    outcomes = RunState(store.files, f"{store.root}/replay")
    rows = []
    for (day,) in builds.select("snapshot_date").where("snapshot_date is not null").distinct().orderBy("snapshot_date").collect():
        outcome = outcomes.get(day.isoformat())
        if outcome is None:
            version = open_version(store, day)
            report = release_build(
                store, project_to_schema(builds.where(F.col("snapshot_date") == day), schema), schema, version, day,
                bootstrap=not store.has_production(), max_rows_per_file=max_rows_per_file, on_reject="return",
            )
            failed = sorted(f"{r.check_name}:{r.column_name}" for r in report.where("passed is not true").collect())
            released = store.production().count() if store.has_production() else 0
            outcome = [store.staging().count(), not failed, failed, released, None if failed else version]
            outcomes.put(day.isoformat(), outcome)
        rows.append((day, *outcome))
    return store.spark.createDataFrame(rows, REPLAY_SCHEMA)


def promote_if_passed(store: ReleaseStore, staged: DataFrame, report: DataFrame) -> None:
    """Promote ``staged`` if every report row passed; raise :class:`ReleaseRejected` otherwise."""
    failed = [f"{r.check_name}:{r.column_name}" for r in report.where("passed IS NOT TRUE").collect()]
    if failed:
        raise ReleaseRejected(report, sorted(failed))
    store.promote(staged)


def rollback_production(store: ReleaseStore, day: dt.date) -> DataFrame:
    """Make the snapshot of ``day`` the production table again; fails if there is none.

    The snapshot is read before anything is written, so a missing date leaves
    production unchanged; the restored rows become current atomically.
    """
    snap = store.snapshot(day)
    store.promote(snap.drop("snapshot_date"))
    return store.production()


def gate_against_snapshot(
    staged: DataFrame,
    store: ReleaseStore,
    day: dt.date,
    schema: T.StructType,
    tolerance: Decimal | str = DEFAULT_TOLERANCE,
) -> DataFrame:
    """The check report of ``staged`` against the snapshot of ``day`` instead of production."""
    old = store.snapshot(day)
    if "snapshot_date" in old.columns:
        old = old.drop("snapshot_date")
    return check_staging(staged, old, schema, tolerance=tolerance)
