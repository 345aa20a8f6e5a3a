"""A trained quality score of texts from statistics of their characters and words.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics.  Ridge scores are fitted by normal equations whose terms are summed
per partition and then over all partitions, so the labelled rows never meet in
one place.  Isotonic regression on the fitted scores turns them into
probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.llm.storage import stored
from worksmith.llm.words import bounded_blocks, distinct, find_words, hash_words, printed_bytes

FOURIER_FEATURES = 160
RIDGE = 1e-3
CALIBRATION_BINS = 1000
ACCEPT = 0.7
SEED = 20240501

# Groups of characters whose share of a text is a statistic.
CHARACTER_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?", b"|", b"#$%&*<>=_~^", b"\"'()[]{}:;/\\-+@`"]
STATISTICS = len(CHARACTER_GROUPS) + 6


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text; all zero for a text without words.

    Long texts are read in pieces, whose sums and distinct words are added up.
    """
    group_of = np.zeros(256, dtype=np.int64)
    for k, characters in enumerate(CHARACTER_GROUPS, start=1):
        group_of[list(characters)] = k
    groups = len(CHARACTER_GROUPS) + 1
    counts = np.zeros((len(column), groups))
    many, length, square, again, different = np.zeros((5, len(column)))
    last, known = None, None
    for low, goes_on, data, offsets in bounded_blocks(column, ~printed_bytes()):
        texts = len(offsets) - 1
        own = slice(low, low + texts)
        owner = np.repeat(np.arange(texts), np.diff(offsets))
        counts[own] += np.bincount(owner * groups + group_of[data], minlength=texts * groups).reshape(-1, groups)

        starts, ends, first = find_words(data, offsets, printed_bytes())
        words, lengths = hash_words(data, starts, ends), ends - starts
        text_of = np.repeat(np.arange(texts), np.diff(first))
        same = np.zeros(len(words))
        same[1:] = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
        keys = distinct((text_of.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
        if goes_on:
            same[:1] = words[:1] == last if last is not None else 0
            keys = distinct(np.concatenate((known, keys)))
        last = words[-1] if len(words) else last if goes_on else None
        known = keys
        many[own] += np.diff(first)
        length[own] += np.bincount(text_of, lengths, texts)
        square[own] += np.bincount(text_of, lengths.astype(float) ** 2, texts)
        again[own] += np.bincount(text_of, same, texts)
        different[own] = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=texts)
    per_word = np.maximum(many, 1)
    mean = length / per_word
    rows = np.column_stack([
        np.sqrt(counts[:, 1:] / np.maximum(counts.sum(axis=1), 1)[:, None]), np.log1p(many), np.log1p(mean),
        np.log1p(np.sqrt(np.maximum(square / per_word - mean**2, 0))), again / per_word, different / per_word, np.log1p(different),
    ])
    return np.where(many[:, None] > 0, rows, 0)


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the calibration curve, learned from ``labelled`` texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray
    labelled: int

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        frequencies = random.normal(size=(STATISTICS, FOURIER_FEATURES)) / np.sqrt(STATISTICS)
        phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        standard = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ frequencies + phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def ridge_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_scores(statistics), self.raw, self.probability)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in squares weighted by ``counts``."""
    blocks: list[list[float]] = []
    for value, count in zip(values, counts, strict=True):
        blocks.append([value, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, c, n = blocks.pop()
            u, b, m = blocks[-1]
            blocks[-1] = [(u * b + v * c) / (b + c), b + c, m + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))], names=["doc_id", "statistics"]
        )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("statistics").flatten()).reshape(-1, STATISTICS)


def _equations(model: QualityModel) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch))
            total += features.T @ np.column_stack([features, np.asarray(batch.column("label"))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "value"])

    return add


def _binned(model: QualityModel) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(model.ridge_scores(_matrix(batch)), -0.5, 1.5)
            bins = np.round((raw + 0.5) / 2 * CALIBRATION_BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("label")], names=["bin", "label"])

    return place


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels`` (doc_id, quality) over the texts of ``documents`` (doc_id, text).

    Labels other than 0 and 1 are ignored, and repeated labels of a document
    are averaged.  Without any labelled text every score is 0.5.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    statistics = documents.select("doc_id", "text").mapInArrow(
        _statistics, T.StructType([documents.schema["doc_id"], T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    )
    rows = stored(statistics.join(labels, "doc_id").select("statistics", "label"), "labelled-statistics")
    each = [F.get("statistics", F.lit(k)) for k in range(STATISTICS)]
    count, *moments = rows.agg(F.count(F.lit(1)), *[F.avg(x) for x in each], *[F.stddev_pop(x) for x in each]).first()
    model = QualityModel(
        np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FOURIER_FEATURES + 1), np.zeros(1), np.full(1, 0.5), count
    )
    if not count:
        return model
    model.mean, scale = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:])
    model.scale = np.where(scale > 1e-9, scale, 1.0)

    sums = rows.mapInArrow(_equations(model), "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    table = sums.toPandas().sort_values("entry")["value"].to_numpy().reshape(FOURIER_FEATURES + 1, FOURIER_FEATURES + 2)
    gram = table[:, :-1] + RIDGE * count / FOURIER_FEATURES * np.eye(FOURIER_FEATURES + 1)
    model.weights = np.linalg.solve(gram, table[:, -1])

    bins = rows.mapInArrow(_binned(model), "bin long, label double").groupBy("bin").agg(F.avg("label").alias("rate"), F.count(F.lit(1)).alias("n"))
    curve = bins.toPandas().sort_values("bin")
    model.raw = curve["bin"].to_numpy() / CALIBRATION_BINS * 2 - 0.5
    model.probability = isotonic(curve["rate"].to_numpy(), curve["n"].to_numpy())
    return model


def _scorer(model: QualityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(scores)], names=["document", "score"])

    return score


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """A struct ``document`` of the columns named by ``keep``, and the ``score`` of its ``text``, for every row.

    A NULL text counts as empty, and an empty text is scored like any other.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), "text")
    return rows.mapInArrow(_scorer(model), T.StructType([rows.schema["document"], T.StructField("score", T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are kept for measuring a model."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside the held-out quarter."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(documents, model, ["doc_id"]).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score below ``ACCEPT``.

    Without any labelled text to learn from nothing is known against a
    document, and all are kept.
    """
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    if not model.labelled:
        return documents
    return score_quality(documents, model, documents.columns).where(F.col("score") >= ACCEPT).select("document.*")
