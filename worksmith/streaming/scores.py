"""The release kept right while scores, list entries and cluster assignments arrive as streams.

The works are released before anything is known about them but their
languages and links.  Rows of the five tables keyed by merged id then arrive in
any order and in batches of any size.  Each batch is stored, and the works that
it reaches are computed anew from all that has arrived.  A batch is stored under
its own number, so one that is processed again after a stop counts once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksmith.plans.changes import MERGED_TABLES, linked_works, replace_works
from worksmith.plans.works import PRIMARY, primary_crosswalk, work_metadata
from worksmith.sources.store import Files, Generations, ReleaseStore
from worksmith.streaming.incremental import watched_path


class Arrivals:
    """The rows received so far, as one Parquet folder for each batch."""

    def __init__(self, spark: SparkSession, folder: str, schema):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.files = Files(spark)

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the rows of a batch, unless an earlier try has done so; return the stored ones."""
        tries = Generations(self.files, f"{self.folder}/batch-{batch:012d}")
        if tries.current() is None:
            rows.write.parquet(tries.next_path())
        return self.spark.read.schema(self.schema).parquet(tries.current())

    def tables(self) -> dict[str, DataFrame]:
        """All rows received, as the tables that they came from."""
        batches = [name for name, is_dir, _ in self.files.children(self.folder) if is_dir]
        paths = [path for name in batches if (path := Generations(self.files, f"{self.folder}/{name}").current())]
        empty = self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else empty
        return {name: rows.where(F.col("table_name") == name).select(*columns) for name, columns in MERGED_TABLES.items()}


def _stream(spark: SparkSession, locations: Mapping[str, str], max_files: int | None) -> DataFrame:
    """All five tables as one stream, so that one writer corrects the release."""
    union = None
    for name, columns in MERGED_TABLES.items():
        reader = spark.readStream.schema(spark.read.parquet(locations[name]).schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        rows = reader.parquet(watched_path(spark, locations[name])).select(F.lit(name).alias("table_name"), *columns)
        union = rows if union is None else union.unionByName(rows, allowMissingColumns=True)
    return union


def stream_score_updates(
    store: ReleaseStore,
    static: Mapping[str, DataFrame],
    locations: Mapping[str, str],
    dataset: str = PRIMARY,
    max_files: int | None = None,
) -> DataFrame:
    """Release the works, then correct them by all rows that have arrived at ``locations``; return the release.

    ``static`` holds ``works``, ``sources`` and ``lid``.  ``locations`` gives the
    folder or file of each of the five other tables.  The store keeps the
    release and how far the streams were read: called again, the job takes only
    rows that came since, and finishes a batch that a stop left half done.
    """
    spark = store.spark
    stream = _stream(spark, locations, max_files)
    arrivals = Arrivals(spark, f"{store.root}/arrivals", stream.schema)
    crosswalk = primary_crosswalk(static["sources"], dataset)
    if not store.has_production():
        store.promote(work_metadata({**static, **arrivals.tables()}, dataset))

    def correct(rows: DataFrame, batch: int) -> None:
        new = arrivals.add(rows, batch)
        reached = linked_works(new.select("merged_id").distinct(), crosswalk)
        replace_works(store, reached, {**static, **arrivals.tables()}, dataset)

    query = (
        stream.writeStream.foreachBatch(correct)
        .option("checkpointLocation", f"{store.root}/arrivals-progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return store.production()
