"""The release table kept current while new works arrive as a stream.

New spine rows are read with Structured Streaming; the six side tables
(language labels, subject flags, safety, chip and LLM flags, clusters) come
from static inputs.  Because every side joins the spine on the work id, the
sides are combined once, before the stream starts, into one static table
keyed by work id that holds, per id, the product of the sides' matches.  Each
micro-batch then needs a single stream-static left join.  The file sink and
the checkpoint give exactly-once output: a restart resumes from the last
committed batch, neither losing nor repeating rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.operators.enrich import enrich_left
from worksmith.plans.works import (
    PRIMARY,
    RELEASE_COLUMNS,
    chip_flags,
    cluster_assignments,
    language_labels,
    llm_flags,
    primary_crosswalk,
    safety_flags,
    topic_flags,
)
from worksmith.sources.store import Files, Generations

SIDE_KEY = "__side_id"


def side_table(inputs: Mapping[str, DataFrame], dataset: str = PRIMARY) -> DataFrame:
    """Per work id, every combination of side matches, with NULLs for a side without one.

    The distinct non-NULL ids of the language labels and the crosswalk, which
    cover all six sides, form a spine.  The sides are
    left-joined onto it by the same fold as the batch release, so each id gets
    the product over sides of (its matches, or one NULL row) -- the rows a
    spine row with that id receives in the batch release.  Left joins, unlike
    a full outer join chain, let adaptive execution split an id that carries
    a large share of a side's rows.
    """
    crosswalk = primary_crosswalk(inputs["sources"], dataset)
    predictions = inputs["predictions"]
    sides = [
        language_labels(inputs["lid"]),
        topic_flags(crosswalk, predictions),
        safety_flags(crosswalk, inputs["ai_safety_predictions"]),
        chip_flags(crosswalk, inputs["chip_predictions"]),
        llm_flags(crosswalk, predictions, inputs["llm_predictions"]),
        cluster_assignments(crosswalk, inputs["cluster_assignment"]),
    ]
    ids = inputs["lid"].select("id").unionByName(crosswalk.select(F.col("orig_id").alias("id")))
    spine = ids.where(F.col("id").isNotNull()).distinct()
    out = enrich_left(spine, "id", [(side, "id") for side in sides])
    return out.withColumnRenamed("id", SIDE_KEY)


def enrich_stream(works_stream: DataFrame, sides: DataFrame) -> DataFrame:
    """The release rows of a stream of spine rows: one stream-static left join on the id."""
    return (
        works_stream.select("id")
        .join(sides, F.col("id") == F.col(SIDE_KEY), "left")
        .select(*RELEASE_COLUMNS)
    )


def watched_path(spark: SparkSession, location: str) -> str:
    """What a stream has to watch for the files of ``location``.

    A single stored file is watched through a one-name glob of its folder,
    since the file source treats a plain path as the folder to list.
    """
    location = location.rstrip("/")
    if Files(spark).is_dir(location):
        return location
    folder, name = location.rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def run_incremental(
    spark: SparkSession,
    works_location: str,
    works_schema: T.StructType,
    inputs: Mapping[str, DataFrame],
    side_location: str,
    output_location: str,
    checkpoint_location: str,
    dataset: str = PRIMARY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all works files available now into ``output_location``; return the stored rows.

    The side table is written once under ``side_location`` so that
    micro-batches read stored rows instead of re-running six joins each; a
    half-written one of a stopped run is passed over.  Running again with the
    same checkpoint processes only files not yet seen.  A stream without files
    gives an empty table.
    """
    files = Files(spark)
    stored_sides = Generations(files, side_location)
    if stored_sides.current() is None:
        side_table(inputs, dataset).write.mode("errorifexists").parquet(stored_sides.next_path())
    sides = spark.read.parquet(stored_sides.current())
    reader = spark.readStream.schema(works_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(watched_path(spark, works_location))
    release = enrich_stream(stream, sides)
    query = (
        release.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_location)
        .option("path", output_location)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not files.is_dir(output_location):
        return spark.createDataFrame([], release.schema)
    return spark.read.schema(release.schema).parquet(output_location)
