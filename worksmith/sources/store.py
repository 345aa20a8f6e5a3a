"""The release store: staging, production, dated snapshots and exports under one root.

Nothing in the store is overwritten in place.  Each write of staging,
production or an export goes to a new generation folder ``gen-<n>``, and a
generation becomes current only once Spark's commit has written its
``_SUCCESS`` marker.  A reader therefore sees either the whole previous or
the whole new table, never a mix, and a failed write leaves the previous
generation current.  Snapshots keep one folder per run date; a second write
of the same date adds a newer generation inside that date's folder.

All listing and small-file IO goes through Hadoop's ``FileSystem`` API, so
the root may be on any storage Spark supports.  One writer per root is
assumed.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GEN = re.compile(r"^gen-(\d+)$")
_DATE_DIR = re.compile(r"^snapshot_date=(\d{4}-\d{2}-\d{2})$")
SUCCESS = "_SUCCESS"


class MissingTableError(LookupError):
    """The store holds no complete generation of the requested table."""


class Files:
    """Small helpers over Hadoop's ``FileSystem`` for one session."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def children(self, path: str) -> list[tuple[str, bool, int]]:
        """``(name, is_dir, length)`` of the entries of a folder; empty if it does not exist."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(p)]

    def matching(self, pattern: str) -> list[str]:
        """The paths that match a glob pattern."""
        fs, p = self._fs(pattern)
        return [str(status.getPath()) for status in fs.globStatus(p) or []]

    def write_text(self, path: str, text: str) -> None:
        """Write a small file at once: readers see the old content or the whole new one."""
        hadoop = self._jvm.org.apache.hadoop.fs
        fs, draft = self._fs(f"{path}.draft")
        out = fs.create(draft, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        rename = getattr(hadoop, "Options$Rename")
        overwrite = self.spark.sparkContext._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        target = fs.makeQualified(hadoop.Path(path))
        hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(fs.makeQualified(draft), target, overwrite)

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Delete a path this process created in the current run."""
        fs, p = self._fs(path)
        fs.delete(p, True)


class Generations:
    """Numbered generations of one table in one folder; the current one is the newest complete."""

    def __init__(self, files: Files, folder: str):
        self.files = files
        self.folder = folder.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(m.group(1)) for name, is_dir, _ in self.files.children(self.folder) if is_dir and (m := _GEN.match(name)))

    def complete(self) -> list[str]:
        paths = [self.path(n) for n in self._numbers()]
        return [p for p in paths if self.files.exists(f"{p}/{SUCCESS}")]

    def path(self, n: int) -> str:
        return f"{self.folder}/gen-{n:08d}"

    def next_path(self) -> str:
        numbers = self._numbers()
        return self.path((numbers[-1] + 1) if numbers else 0)

    def current(self) -> str | None:
        done = self.complete()
        return done[-1] if done else None


class ReleaseStore:
    """Staging, production, snapshots and exports of one release table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self.staging_gens = Generations(self.files, f"{self.root}/staging")
        self.production_gens = Generations(self.files, f"{self.root}/production")
        self.export_gens = Generations(self.files, f"{self.root}/export")
        self._made: list[str] = []

    # Tables stored as Parquet generations -------------------------------------------------

    def _write(self, gens: Generations, df: DataFrame, max_rows_per_file: int | None = None) -> str:
        path = gens.next_path()
        writer = df.write.mode("errorifexists")
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
        writer.parquet(path)
        return path

    def _clear_superseded(self, gens: Generations) -> None:
        """Delete the generations before the current one that this store object wrote itself."""
        current = gens.current()
        for path in [p for p in self._made if p.startswith(f"{gens.folder}/") and p != current]:
            self.files.delete(path)
            self._made.remove(path)

    def _read(self, gens: Generations, what: str) -> DataFrame:
        path = gens.current()
        if path is None:
            raise MissingTableError(f"no {what} table under {self.root}")
        return self.spark.read.parquet(path)

    def write_staging(self, df: DataFrame, max_rows_per_file: int | None = None) -> str:
        """Store ``df`` as the new staging table and return its location.

        Where ``df`` has its rows in few partitions, ``max_rows_per_file`` lets
        later steps read them in many tasks.  An earlier staging table that this
        object wrote is deleted afterwards.
        """
        path = self._write(self.staging_gens, df, max_rows_per_file)
        self._made.append(path)
        self._clear_superseded(self.staging_gens)
        return path

    def superseded(self) -> list[str]:
        """Complete staging tables and exports of this or earlier runs that newer ones have replaced.

        Nothing reads them any more, and their owner may delete them; the
        store itself deletes only what it wrote in the same run.
        """
        return [path for gens in (self.staging_gens, self.export_gens) for path in gens.complete()[:-1]]

    def staging(self) -> DataFrame:
        return self._read(self.staging_gens, "staging")

    def has_production(self) -> bool:
        return self.production_gens.current() is not None

    def production_path(self) -> str | None:
        return self.production_gens.current()

    def production(self) -> DataFrame:
        return self._read(self.production_gens, "production")

    def promote(self, df: DataFrame) -> str:
        """Make ``df`` the whole production table: a new generation, never a merge or append."""
        return self._write(self.production_gens, df)

    # Dated snapshots ---------------------------------------------------------------------

    def _snapshot_gens(self, day: dt.date) -> Generations:
        return Generations(self.files, f"{self.root}/snapshots/snapshot_date={day.isoformat()}")

    def write_snapshot(self, df: DataFrame, day: dt.date) -> str:
        """Keep a full copy of ``df`` for ``day``; a same-day copy replaces the earlier one."""
        return self._write(self._snapshot_gens(day), df)

    def snapshot_dates(self) -> list[dt.date]:
        days = []
        for name, is_dir, _ in self.files.children(f"{self.root}/snapshots"):
            if is_dir and (m := _DATE_DIR.match(name)):
                day = dt.date.fromisoformat(m.group(1))
                if self._snapshot_gens(day).current():
                    days.append(day)
        return sorted(days)

    def snapshot(self, day: dt.date) -> DataFrame:
        """The rows of the snapshot of ``day``; fails when there is none."""
        path = self._snapshot_gens(day).current()
        if path is None:
            raise MissingTableError(f"no snapshot of {day.isoformat()} under {self.root}")
        return self.spark.read.parquet(path)

    def snapshots(self, schema: T.StructType | None = None) -> DataFrame:
        """All current snapshot rows with a ``snapshot_date`` column, read in one scan.

        A column that some snapshots lack is NULL there.  The columns are those
        of ``schema``, or all that any snapshot has.
        """
        paths = [self._snapshot_gens(day).current() for day in self.snapshot_dates()]
        if not paths:
            if schema is None:
                raise MissingTableError(f"no snapshots under {self.root}")
            return self.spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("snapshot_date", T.DateType())]))
        reader = self.spark.read.schema(schema) if schema else self.spark.read.option("mergeSchema", "true")
        df = reader.parquet(*paths)
        day = F.regexp_extract(F.col("_metadata.file_path"), r"snapshot_date=(\d{4}-\d{2}-\d{2})", 1)
        return df.withColumn("snapshot_date", F.to_date(day))

    def snapshot_history(self) -> DataFrame:
        """``(snapshot_date, n_rows)`` of every stored snapshot, repeats counted."""
        return self.snapshots().groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"))

    # JSON Lines exports ------------------------------------------------------------------

    def export_jsonl(self, df: DataFrame, max_rows_per_file: int | None = None) -> str:
        """Write ``df`` as sharded JSON Lines into a new export generation; return its folder.

        Each task writes its own shards.  Readers of the current export see only
        this export's shards: earlier exports sit in older generations, of which
        those that this object wrote are deleted afterwards.
        """
        path = self.export_gens.next_path()
        writer = df.write.mode("errorifexists")
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
        writer.json(path)
        self._made.append(path)
        self._clear_superseded(self.export_gens)
        return path

    def export_path(self) -> str | None:
        return self.export_gens.current()

    def read_export(self, schema: T.StructType) -> DataFrame:
        """The current export parsed with the declared schema; a missing key reads as NULL."""
        path = self.export_path()
        if path is None:
            raise MissingTableError(f"no export under {self.root}")
        return self.spark.read.schema(schema).json(path)
