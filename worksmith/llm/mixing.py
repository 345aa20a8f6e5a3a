"""Mixing sources to target weights along a curriculum.

Sizes are counted in words.  Each source gets a target from its weight, limited
to a multiple of its own size; what a limited source can't use goes to the
others by weight.  The documents of a source stand in a fixed random order and
are taken one after the other, again from the start where the target exceeds
the source, so the words taken come within half a document of the target.

A source's weight changes linearly over the training run.  Integrating it gives
the source's cumulative demand for words at any time, and inverting that demand
gives each copy of a document the time at which its words are due.  Sorting the
copies by time yields the training order.

Everything is DataFrame operations.  The running word count of a source is
summed in two steps, over hash buckets and within each, so that a source of any
size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksmith.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
# Relative weight of each source at the start of training, falling or rising in a
# straight line around an average of 1: strong sources lead, weak ones come late.
STARTS = (1.5, 1.0, 0.5)
SHARE = 1.5
MOST_COPIES = 2
BUCKETS = 1024

_WORD = r"[^\x20\x09-\x0D]+"


def _repeating(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, starts: Sequence[float] = STARTS, share: float = SHARE
) -> DataFrame:
    """``(source, source_size, target, start)`` from one row ``(source, source_size)`` per source.

    Sources are ordered by code point, NULL last, and the ``weights`` and
    ``starts`` repeat along that order.  All targets add up to ``share`` times
    the total size, unless every source is at its limit of ``MOST_COPIES``
    times its size.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = MOST_COPIES * F.col("source_size")
    ranked = (
        sizes.withColumn("rank", rank).withColumn("weight", _repeating(weights, F.col("rank")))
        .withColumn("limit", limit.cast("double")).withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", "rank")
    earlier = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Words per unit of weight, if the sources that fill up earlier are at their limit and the others aren't.
    level = (share * F.sum("source_size").over(everything) - earlier) / later
    leveled = ranked.withColumn("level", level)
    final = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything)
    target = F.coalesce(F.least("limit", F.col("weight") * final), "limit")
    return leveled.select("source", "source_size", target.alias("target"), _repeating(starts, F.col("rank")).alias("start"))


def due_time(share: Column, start: Column) -> Column:
    """When a source has delivered ``share`` of its words, with 0 and 1 the ends of training.

    The rate ``start + 2 (1 - start) t`` integrates to ``start t + (1 - start) t^2``,
    and this is the inverse of that.
    """
    return 2 * share / (start + F.sqrt(start * start + 4 * (1 - start) * share))


def mix(documents: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, times)`` of each row of ``documents`` (doc_id, text, source).

    ``times`` holds the due time of each copy that the mix takes; it is empty
    for documents that are left out and for those without words.  A NULL text
    has no words, and a NULL source is a source of its own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit("mixing order"), "doc_id")
    sized = stored(
        documents.select("doc_id", "source", size.alias("size"), place.alias("place"), F.pmod(place, F.lit(BUCKETS)).alias("bucket")),
        "document-sizes",
    )
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")))
    offsets = buckets.withColumn("before", before).alias("b").join(
        targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))
    ).select(F.col("b.source").alias("its_source"), F.col("bucket").alias("its_bucket"), "before", "source_size", "target", "start")

    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("through", F.sum("size").over(within)).join(
        offsets, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("bucket") == F.col("its_bucket"))
    )
    middle = F.col("before") + F.col("through") - F.col("size") / 2
    copies = F.transform(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1)), lambda k: k * F.col("source_size") + middle)
    taken = F.filter(copies, lambda at: (at < F.col("target")) & (F.col("size") > 0))
    times = F.transform(taken, lambda at: due_time(at / F.col("target"), F.col("start")))
    return placed.select("doc_id", "size", "source_size", "target", times.alias("times"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that the mix takes and when its first copy is due, in training order."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"),
        F.get("times", F.lit(0)).alias("first_time"),
    ).orderBy("first_time", "doc_id")


def training_order(documents: DataFrame) -> DataFrame:
    """Every copy of ``documents`` that the mix takes, with its due time as ``training_time``, in training order.

    Rows that repeat a ``doc_id`` are taken at the same times.  A column
    ``training_time`` of an earlier order is replaced.
    """
    documents = documents.drop("training_time")
    times = mix(documents).where(F.size("times") > 0).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.first("times").alias("mixed_times"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    return (
        rows.join(times, F.col("document.doc_id").eqNullSafe(F.col("mixed_id")))
        .select("document.*", F.explode("mixed_times").alias("training_time"))
        .orderBy("training_time", "doc_id")
    )
