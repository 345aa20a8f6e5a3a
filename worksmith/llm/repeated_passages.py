"""Removal of long passages that occur more than once, by sorting suffixes.

A byte goes if it lies in any string of ``LENGTH`` bytes that also starts
somewhere else in the corpus.  Sorting the suffixes at all starts would find
these strings, but most starts can be settled in groups:

1. Each start belongs to the anchor of its string: the place within it whose
   next bytes have the smallest hash.  Equal strings have the same anchor
   bytes, so starts whose anchor bytes are unique in the corpus are settled.
2. Consecutive starts with the same anchor form a run.  If the whole text that a
   run spans occurs again, by a cryptographic digest, all its starts repeat.
3. What is left lies at the edges of repeated passages.  Its suffixes are sorted
   within groups of equal anchors.  Two suffixes are compared by the length
   of their common start, which a binary search over prefix hashes finds, and
   by the byte after it.  Equal strings are confirmed byte by byte.

Groups of any size are cut into parts of which every two meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.llm.groups import edges, in_cells, labels, whole_cells
from worksmith.llm.storage import stored
from worksmith.llm.words import merged_spans, mix, powers, random_words, text_blocks

LENGTH = 400
ANCHOR_BYTES = 32
PART_SIZE = 1024
PIECE_BYTES = 1 << 20

GROUP = ("key",)
_PLACE_BITS = np.uint64(22)


class PrefixHashes:
    """Polynomial hashes of the prefixes of ``data``, from which any substring's hash follows."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(max(2 * PIECE_BYTES, 1 << len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(random_words(256, seed=13)[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hashes of the substrings from ``start``; equal strings have equal hashes."""
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


def _digests(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Two 64-bit words per span of ``data``, which only equal bytes share."""
    text, out, before, digest = data.tobytes(), [], None, b""
    for a, b in zip(first.tolist(), end.tolist(), strict=True):
        span = text[a:b]
        if span != before:
            digest = hashlib.blake2b(span, digest_size=16).digest()
        out.append(digest)
        before = span
    return np.frombuffer(b"".join(out), dtype=np.uint64).reshape(-1, 2)


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of starts with the same anchor: ``text``, ``first`` and ``last`` start, ``lead`` to the anchor and hashes.

    Positions count from the beginning of ``data``.  ``key`` is the hash of the
    anchor's bytes; ``whole`` and ``check`` are the digest of all the text the run
    spans, mixed with where the anchor stands in it.  Runs that follow each other and are equal,
    as in a text that repeats a word, make one row: ``many`` tells how many
    they are, and ``until`` is their last start.
    """
    names = ("text", "first", "last", "until", "lead", "many", "key", "whole", "check")
    if len(data) < LENGTH:
        return {name: np.zeros(0, np.int64) for name in names}
    hashes = PrefixHashes(data)
    keys = mix(hashes.of(np.arange(len(data) - ANCHOR_BYTES + 1), ANCHOR_BYTES))
    place = np.arange(len(keys), dtype=np.uint64)
    least = _window_minimum((keys >> _PLACE_BITS << _PLACE_BITS) | place, LENGTH - ANCHOR_BYTES + 1)
    anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(offsets, start, side="right") - 1
    start = start[start + LENGTH <= offsets[text + 1]]
    text, anchor = text[start], anchor[start]
    if not len(start):
        return {name: start for name in names}
    begins = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    ends = np.append(begins[1:], len(start)) - 1
    first, last, anchor, text = start[begins], start[ends], anchor[begins], text[begins]
    lead, key = anchor - first, keys[anchor]
    shape = (lead * LENGTH + last - first).astype(np.uint64)
    whole, check = _digests(data, first, last + LENGTH).T
    whole = whole + mix(shape)
    again = (whole[1:] == whole[:-1]) & (check[1:] == check[:-1]) & (key[1:] == key[:-1]) & (text[1:] == text[:-1])
    kept = np.flatnonzero(np.concatenate(([True], ~again)))
    next_kept = np.append(kept[1:], len(first))
    return dict(zip(names, (
        text[kept], first[kept], last[kept], last[next_kept - 1], lead[kept], next_kept - kept, key[kept], whole[kept],
        check[kept],
    ), strict=True))


def _pieces(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, position in its text, bytes, offsets)``: blocks of texts, and long texts in overlapping pieces."""
    for low, _, data, offsets in text_blocks(column, PIECE_BYTES):
        if len(data) <= PIECE_BYTES:
            yield low, 0, data, offsets
            continue
        for begin in range(0, max(1, len(data) - LENGTH + 1), PIECE_BYTES):
            piece = data[begin : begin + PIECE_BYTES + LENGTH - 1]
            yield low, begin, piece, np.array([0, len(piece)])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, begin, data, offsets in _pieces(batch.column("text")):
            runs = anchor_runs(data, offsets)
            if len(runs["text"]):
                shift = begin - offsets[runs["text"]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(runs["text"] + low))]
                    + [pa.array(runs[c] + shift) for c in ("first", "last", "until")]
                    + [pa.array(runs[c].view(np.int64)) for c in ("lead", "many", "key", "whole", "check")],
                    names=["doc_id", "first", "last", "until", "lead", "many", "key", "whole", "check"],
                )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each contested run spans."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("first", pa.int64()), ("lead", pa.int64()), ("key", pa.int64()), ("alone", pa.bool_()),
        ("bytes", pa.binary()),
    ])
    for batch in batches:
        out: list[tuple] = []
        for doc_id, text, runs in zip(*(batch.column(c) for c in ("doc_id", "text", "runs")), strict=True):
            data, doc_id = text.as_buffer().to_pybytes() if text.is_valid else b"", doc_id.as_py()
            for run in runs.as_py():
                span = data[run["first"] : run["last"] + LENGTH]
                if len(span) == run["last"] + LENGTH - run["first"]:
                    out.append((doc_id, run["first"], run["lead"], run["key"], run["alone"], span))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*out, strict=True), schema, strict=True)], schema=schema
            )


def common_start(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to ``LENGTH``, the strings at ``a`` and ``b`` share, by binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def repeated_starts(data: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Which of ``starts`` begin a string of ``LENGTH`` bytes that another start of the same class begins too.

    The suffixes of each class are compared with one of them.  A merge sort by
    the outcome (side, common length and next byte) brings those in order that
    differ, and leaves smaller classes of suffixes that may still be equal.
    """
    hashes = PrefixHashes(data)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    repeated = np.zeros(len(starts), dtype=bool)
    rows = np.arange(len(starts))
    while len(rows):
        order = np.argsort(classes, kind="stable")
        rows, classes = rows[order], classes[order]
        first = np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1])))
        size = np.diff(np.append(first, len(rows)))
        several = np.repeat(size > 1, size)
        pivot, classes = np.repeat(rows[first], size)[several], np.repeat(np.arange(len(size)), size)[several]
        rows = rows[several]
        shared = common_start(hashes, starts[rows], starts[pivot])
        twins = np.flatnonzero((shared == LENGTH) & (rows != pivot))
        for low in range(0, len(twins), 4096):
            row, other = rows[twins[low : low + 4096]], pivot[twins[low : low + 4096]]
            equal = (strings[starts[row]] == strings[starts[other]]).all(axis=1)
            repeated[row[equal]] = repeated[other[equal]] = True
        apart = shared < LENGTH
        rows, pivot, classes, shared = rows[apart], pivot[apart], classes[apart], shared[apart]
        following = data[starts[rows] + shared].astype(np.int64)
        side = np.where(following < data[starts[pivot] + shared], shared, 2 * LENGTH - shared)
        classes = (classes * (2 * LENGTH + 1) + side) * 256 + following
    return repeated


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The byte spans of each contested run that repeated strings cover."""
    for table in whole_cells(batches, GROUP):
        bounds = edges(labels(table, GROUP))
        low = 0
        while low < len(bounds) - 1:
            sizes = pc.binary_length(table.column("bytes")).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes[bounds[low] :])
            high = max(low + 1, int(np.searchsorted(ends[bounds[low + 1 :] - bounds[low] - 1], PIECE_BYTES, side="right")) + low)
            yield from _resolve_cells(table.slice(bounds[low], bounds[high] - bounds[low]), bounds[low : high + 1] - bounds[low])
            low = high


def _resolve_cells(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), dtype=np.uint8)
    sizes = pc.binary_length(table.column("bytes")).to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    many = sizes - LENGTH + 1
    run = np.repeat(np.arange(len(sizes)), many)
    step = np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
    cell = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    classes = cell[run] * LENGTH + np.asarray(table.column("lead"))[run] - step
    repeated = repeated_starts(data, begins[run] + step, classes) & np.asarray(table.column("alone"))[run]
    hit = np.flatnonzero(repeated)
    if len(hit):
        new = np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(run[hit]) > 0)))
        opening, closing = hit[new], hit[np.append(new[1:], True)]
        first = np.asarray(table.column("first"))[run[opening]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(table.column("doc_id"))[run[opening]]), pa.array(first + step[opening]),
             pa.array(first + step[closing] + LENGTH)],
            names=["doc_id", "start", "end"],
        )


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, start, end)``: byte spans of the texts of ``documents`` that repeated strings cover.

    The spans of a document may overlap.  A NULL text is empty, and rows with a
    NULL ``doc_id`` are ignored.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = stored(
        documents.mapInArrow(
            _runs, "doc_id long, first long, last long, until long, lead long, many long, key long, whole long, check long"
        ),
        "passage-runs",
    )
    distinct = stored(
        runs.groupBy("key", "whole", "check").agg(
            F.sum("many").alias("many"), F.min(F.struct("doc_id", "first", "last", "lead")).alias("run")
        ),
        "passage-texts",
    )
    again = distinct.where("many > 1").select("key", "whole", "check")
    whole = runs.join(again, ["key", "whole", "check"]).select("doc_id", F.col("first").alias("start"), (F.col("until") + LENGTH).alias("end"))

    shared = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("key")
    contested = distinct.join(shared, "key").groupBy(F.col("run.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("run.first", "run.last", "run.lead", "key", (F.col("many") == 1).alias("alone"))).alias("runs")
    )
    cut = stored(
        documents.join(contested, "doc_id").mapInArrow(
            _cut, "doc_id long, first long, lead long, key long, alone boolean, bytes binary"
        ),
        "passage-edges",
    )
    edge = in_cells(cut, GROUP, ["doc_id", "first"], PART_SIZE).mapInArrow(_resolve, "doc_id long, start long, end long")
    return whole.unionByName(edge)


def _erase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            merged = merged_spans([(s["start"], min(s["end"], len(data))) for s in spans.as_py() or [] if s["start"] < len(data)])
            at, parts = 0, []
            for start, end in merged:
                parts.append(data[at:start])
                at = end
            sizes.append(len(data))
            removed.append([{"start": start, "end": end} for start, end in merged])
            kept.append(b"".join([*parts, data[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(sizes, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["document", "n_bytes", "removed", "kept"],
        )


def remove_repeated_passages(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Each text of ``documents`` (doc_id, text) without the passages that occur more than once in the corpus.

    The result has a row per document: a struct ``document`` of the columns
    named by ``keep``, ``n_bytes`` of the text, the ``removed`` byte spans and
    the ``kept`` bytes, which need not be valid UTF-8 where a cut splits a
    character.  Rows that repeat a ``doc_id`` lose the same spans.
    """
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("spanned_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col("doc_id").cast("long").alias("its_id"), "text"
    )
    joined = rows.join(spans, F.col("its_id") == F.col("spanned_id"), "left").select("document", "text", "spans")
    fields = [joined.schema["document"], T.StructField("n_bytes", T.LongType()), T.StructField("removed", joined.schema["spans"].dataType),
              T.StructField("kept", T.BinaryType())]
    return joined.mapInArrow(_erase, T.StructType(fields))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what its repeated passages take away, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select(
        "document.doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
