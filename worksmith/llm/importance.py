"""Drawing documents that resemble a target, by importance resampling over hashed n-grams.

The features of a text are its words and its pairs of neighbouring words,
counted in a fixed number of buckets.  A bucket gains by how much more of the
target falls into it than of the corpus.  A document's weight is the mean gain
of its features.  Documents are then drawn without replacement by the highest
sums of weight and Gumbel noise, which makes a draw as likely as its weight says.

Features are found by Arrow kernels over whole columns of texts: words become
dictionary indices, shifted indices form pairs, and only distinct words and
pairs are hashed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.llm.storage import stored
from worksmith.llm.words import bounded_texts

BUCKETS = 10_000
GAIN_SCALE = 1000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
BLOCK_BYTES = 1 << 21

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def text_features(texts: pa.Array, before: bytes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes | None]:
    """``(text, bucket, words of each text, last word)`` with an entry of ``text`` and ``bucket`` per feature.

    ``before`` is the word that stands in front of the first text, if that goes on from an earlier piece.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=_BETWEEN)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled), np.asarray(owner.filter(filled)).astype(np.int64)
    coded = words.cast(pa.large_binary()).dictionary_encode()
    names, index = coded.dictionary.to_pylist(), np.asarray(coded.indices).astype(np.int64)
    single = np.fromiter(map(crc32, names), np.int64, len(names))

    beside = owner[1:] == owner[:-1]
    pairs = pa.array(index[:-1][beside] * len(names) + index[1:][beside]).dictionary_encode()
    left, right = np.divmod(np.asarray(pairs.dictionary), max(len(names), 1))
    behind = [b" " + name for name in names]
    double = np.fromiter((crc32(behind[b], a) for a, b in zip(single[left].tolist(), right.tolist(), strict=True)), np.int64, len(left))

    text = np.concatenate((owner, owner[1:][beside]))
    hashes = np.concatenate((single[index], double[np.asarray(pairs.indices)]))
    if before is not None and len(index) and owner[0] == 0:
        text, hashes = np.append(text, 0), np.append(hashes, crc32(behind[index[0]], crc32(before)))
    return text, hashes % BUCKETS, np.bincount(owner, minlength=len(texts)), names[index[-1]] if len(index) else before


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, text, bucket, words of each text)`` of blocks of rows and of the pieces of long texts."""
    last = None
    for low, goes_on, texts in bounded_texts(column, _SEPARATORS, BLOCK_BYTES):
        text, bucket, words, last = text_features(texts, last if goes_on else None)
        yield low, text, bucket, words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for _, _, bucket, _ in _features(batch.column("text")):
            total += np.bincount(bucket, minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket speaks for the target: a scaled log ratio of smoothed shares, rounded down."""
    of_corpus, of_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        floor(GAIN_SCALE * log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ])


def _weigher(gains: np.ndarray) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, words, total = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for low, text, bucket, many in _features(batch.column("text")):
                rows = slice(low, low + len(many))
                words[rows] += many
                count[rows] += np.bincount(text, minlength=len(many))
                # Sums of integers below 2**53 are exact in double precision.
                total[rows] += np.bincount(text, gains[bucket], len(many)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(words), pa.array(count), pa.array(total // np.maximum(count, 1))],
                names=["document", "n_words", "n_features", "weight"],
            )

    return weigh


def resemblance(documents: DataFrame, target: DataFrame, keep: list[str]) -> DataFrame:
    """How much each of ``documents`` (text) resembles the texts of ``target`` (text).

    The result has a struct ``document`` of the columns named by ``keep``,
    ``n_words``, ``n_features`` and ``weight``, which is 0 for a text without
    words.  A NULL text has none.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), "text")
    long = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    return rows.mapInArrow(_weigher(gains), T.StructType([rows.schema["document"], *long]))


def draw(weighted: DataFrame, key: str = "doc_id") -> DataFrame:
    """``weighted`` (n_words, weight, the column ``key``) with ``score`` and, for the rows drawn, ``rank`` from 1.

    Of the rows with ``LEAST_WORDS`` words or more, ``DRAWN_PERCENT`` are drawn,
    rounded down.  Ties go to the smaller key, a NULL key last.  The noise
    depends on the key only, so a repeated draw is the same.

    Scores are whole numbers in a range that the scale of gains and noise
    bounds.  Ranks therefore follow from the number of rows with each higher
    score and the order within one score, without sorting all rows in one task.
    """
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-GAIN_SCALE * F.ln(-F.ln(uniform)))
    scored = stored(weighted.withColumn("score", (F.col("weight") + noise).cast("long")), "resampling-scores")
    eligible = F.col("n_words") >= LEAST_WORDS
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("score").alias("level"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * DRAWN_PERCENT / 100).alias("wanted"),
    )
    within = Window.partitionBy("score", eligible).orderBy(F.col(key).asc_nulls_last(), F.desc("n_words"))
    place = F.when(eligible, F.col("before") + F.col("place"))
    return (
        scored.withColumn("place", F.row_number().over(within)).join(levels, F.col("score") == F.col("level"), "left")
        .select(*[scored[c] for c in scored.columns], F.when(place <= F.col("wanted"), place).cast("long").alias("rank"))
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's resemblance to the benchmark, and its rank among those drawn."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    weighted = resemblance(documents, benchmark, ["doc_id"]).select("document.doc_id", "n_words", "n_features", "weight")
    return draw(weighted).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
