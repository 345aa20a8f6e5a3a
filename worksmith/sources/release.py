"""Distributable releases: compressed JSON Lines shards, a manifest, and versions.

A version lives in ``<root>/releases/<version>/attempt-<id>/`` with a
``data`` folder of gzipped JSON Lines shards, their row counts in ``shards``
and a ``manifest`` folder.  The
manifest is written last, after the shards' row total has been checked
against the release, and Spark's ``_SUCCESS`` marker in it is the commit:
only an attempt with a complete manifest is published.  A failed attempt is
deleted by the run that made it, so a retry of the same version starts
clean; a crash that leaves an attempt without a manifest leaves nothing
visible.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.sources.store import SUCCESS, Files

_SEMANTIC = re.compile(r"^(\d+)\.(\d+)\.(\d+)")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("run", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


class VersionExistsError(ValueError):
    """The version is already published; published versions are immutable."""


class NotPublishedError(LookupError):
    """The version has no complete manifest."""


class PublishError(RuntimeError):
    """The draft did not verify; it was discarded."""


def package_release(df: DataFrame, path: str, max_rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as gzipped JSON Lines shards under ``path``; return ``(file, bytes, rows)``.

    Executors write and compress their own shards in parallel.  The manifest
    reads the shards back and counts lines per file, so ``rows`` is what a
    consumer will read; it stays distributed, as shards grow with the data.
    Spark writes a file without rows for the first task only; this call removes
    it again.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists").option("compression", "gzip")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    writer.json(path)
    files = Files(spark)
    for first in files.matching(f"{path}/part-00000-*-c000*"):
        if spark.read.text(first).isEmpty():
            files.delete(first)
    return (
        spark.read.text(path)
        .groupBy(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


class Releases:
    """Published versions of a release under ``<root>/releases``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/releases"
        self.files = Files(spark)

    def _attempts(self, version: str) -> list[str]:
        base = f"{self.folder}/{version}"
        return sorted(f"{base}/{name}" for name, is_dir, _ in self.files.children(base) if is_dir and name.startswith("attempt-"))

    def published_attempt(self, version: str) -> str | None:
        done = [a for a in self._attempts(version) if self.files.exists(f"{a}/manifest/{SUCCESS}")]
        return done[-1] if done else None

    def versions(self) -> list[str]:
        return sorted(name for name, is_dir, _ in self.files.children(self.folder) if is_dir and self.published_attempt(name))

    def manifest(self, version: str) -> DataFrame:
        attempt = self.published_attempt(version)
        if attempt is None:
            raise NotPublishedError(f"version {version!r} is not published")
        return self.spark.read.schema(MANIFEST_SCHEMA).json(f"{attempt}/manifest")

    def manifests(self) -> DataFrame:
        """Manifest rows of every published version, read in one scan."""
        paths = [f"{self.published_attempt(v)}/manifest" for v in self.versions()]
        if not paths:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(paths)

    def summary(self) -> DataFrame:
        """``(version, n_rows)`` of every published version."""
        return self.manifests().groupBy("version").agg(F.sum("rows").cast("long").alias("n_rows"))

    def _latest(self) -> tuple[int, dict]:
        heads = self.manifests().groupBy("version", "sequence", "metadata").count().collect()
        if not heads:
            return 0, {}
        last = max(heads, key=lambda r: r["sequence"])
        return int(last["sequence"]), json.loads(last["metadata"] or "{}")

    def next_version(self) -> str:
        """The highest published semantic version with its minor part raised; ``1.0.0`` at first."""
        numbers = [tuple(map(int, m.groups())) for v in self.versions() if (m := _SEMANTIC.match(v))]
        return "{}.{}.0".format(max(numbers)[0], max(numbers)[1] + 1) if numbers else "1.0.0"

    def run_of(self, version: str) -> str | None:
        """The run tag stored with a published version."""
        row = self.manifest(version).select("run").first()
        return row["run"] if row else None

    def publish(
        self,
        df: DataFrame,
        version: str,
        metadata: Mapping | None = None,
        max_rows_per_file: int | None = None,
        run: str | None = None,
    ) -> DataFrame:
        """Publish ``df`` as ``version``; return its manifest rows.

        The new version inherits the metadata of the latest published version,
        updated by ``metadata``, with ``version`` replaced.  The shards' row
        total must equal ``df``'s count.  On any error the draft is deleted and
        the error re-raised.
        """
        if self.published_attempt(version) is not None:
            raise VersionExistsError(f"version {version!r} is already published")
        sequence, inherited = self._latest()
        meta = {**inherited, **dict(metadata or {}), "version": version}
        attempt = f"{self.folder}/{version}/attempt-{uuid.uuid4().hex}"
        try:
            package_release(df, f"{attempt}/data", max_rows_per_file).write.parquet(f"{attempt}/shards")
            files = self.spark.read.parquet(f"{attempt}/shards")
            expected = df.count()
            total = files.agg(F.sum("rows")).first()[0] or 0
            if total != expected:
                raise PublishError(f"draft of {version!r} holds {total} rows, the release {expected}")
            if expected == 0:
                files = self.spark.createDataFrame([(None, None, 0)], files.schema)
            manifest = files.select(
                F.lit(version).alias("version"),
                F.lit(sequence + 1).cast("long").alias("sequence"),
                F.lit(json.dumps(meta, sort_keys=True)).alias("metadata"),
                F.lit(run).cast("string").alias("run"),
                "file",
                "bytes",
                "rows",
            )
            manifest.write.mode("errorifexists").json(f"{attempt}/manifest")
        except BaseException:
            self.files.delete(attempt)
            raise
        return self.manifest(version)

    def read(self, version: str, schema: T.StructType) -> DataFrame:
        """The rows of a published version parsed with the declared schema."""
        attempt = self.published_attempt(version)
        if attempt is None:
            raise NotPublishedError(f"version {version!r} is not published")
        return self.spark.read.schema(schema).json(f"{attempt}/data")

    def diff(self, new_version: str, old_version: str, schema: T.StructType, key: str = "id") -> DataFrame:
        """Per id: added, removed, changed (with its columns) or ambiguous between two published versions.

        Both versions are read from their shards with the declared schema, so
        the comparison sees what a consumer of each version reads.
        """
        from worksmith.operators.profiles import release_diff

        return release_diff(self.read(new_version, schema), self.read(old_version, schema), schema.fieldNames(), key)
