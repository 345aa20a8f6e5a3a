"""Benchmark passages inside documents, by a prefix-filtered join of shingles.

Every benchmark item is cut into windows of ten consecutive words; a shorter
item is one window.  A window occurs in a document only if all its shingles do,
so one of them is enough to find every candidate.  The shingles are ordered by
how often they occur in the whole corpus, and each window is looked up by its
rarest one.  A candidate must leave room for the window on both sides within
the document, and is confirmed word by word.

The benchmark is read in blocks of bounded text size, and only one block at a
time is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.llm.storage import stored
from worksmith.llm.words import alphanumeric_bytes, hash_runs, merged_spans, text_blocks, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_CHARACTERS = 4_000_000

SPANS = "array<struct<start:long,end:long>>"

_FILTER_BITS = 20
_SHIFT = np.uint64(64 - _FILTER_BITS)
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Lookup:
    """Positions of sorted 64-bit values in a set, with a bitmap that rejects most others at once."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = wanted
        self.table = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.table[wanted >> _SHIFT] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(position in values, index in the set)`` of every value that is in the set."""
        at = np.flatnonzero(self.table[values >> _SHIFT])
        index = np.minimum(np.searchsorted(self.wanted, values[at]), len(self.wanted) - 1)
        same = self.wanted[index] == values[at]
        return at[same], index[same]


class Windows:
    """The distinct windows of one length, their items and their shingles."""

    def __init__(self, length: int, holders: dict[bytes, set[str]]):
        self.length = length
        self.words = np.frombuffer(b"".join(holders), dtype=np.uint64).reshape(-1, length)
        self.items = list(holders.values())
        self.shingle_words = min(SHINGLE_WORDS, length)
        runs = np.stack([hash_runs(row, self.shingle_words) for row in self.words])
        self.shingles, places = np.unique(runs, return_inverse=True)
        self.places = places.reshape(runs.shape)
        self.lookup = Lookup(self.shingles)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Look each window up by its shingle with the smallest of ``counts``."""
        self.offset = counts[self.places].argmin(axis=1)
        prefix = self.places[np.arange(len(self.places)), self.offset]
        self.by_prefix = np.argsort(prefix, kind="stable")
        used, self.begin, self.many = np.unique(prefix[self.by_prefix], return_index=True, return_counts=True)
        self.lookup = Lookup(self.shingles[used])

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(word position, window)`` of every place where a window's words stand within one document."""
        at, index = self.lookup.find(hash_runs(words, self.shingle_words))
        repeat = self.many[index]
        step = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        window = self.by_prefix[np.repeat(self.begin[index], repeat) + step]
        at = np.repeat(at, repeat)
        start = at - self.offset[window]
        document = np.searchsorted(first, at, side="right") - 1
        fits = (start >= first[document]) & (start + self.length <= first[document + 1])
        start, window = start[fits], window[fits]
        for k in range(self.length):
            same = words[start + k] == self.words[window, k]
            start, window = start[same], window[same]
        return start, window


def item_windows(items: list[tuple[str, str]]) -> list[Windows]:
    """The windows of ``(item id, text)`` rows by length; items without words have none."""
    found: dict[int, dict[bytes, set[str]]] = {}
    for low, high, data, offsets in text_blocks(pa.array([text for _, text in items], pa.string())):
        hashes, first = word_hashes(data, offsets, alphanumeric_bytes())
        for k in range(high - low):
            words = hashes[first[k] : first[k + 1]]
            length = min(WINDOW_WORDS, len(words))
            for at in range(len(words) - length + 1 if length else 0):
                found.setdefault(length, {}).setdefault(words[at : at + length].tobytes(), set()).add(items[low + k][0])
    return [Windows(length, holders) for length, holders in sorted(found.items())]


def _shingle_counter(block: Broadcast) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(windows.shingles), dtype=np.int64) for windows in block.value]
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                words, first = word_hashes(data, offsets, alphanumeric_bytes())
                for windows, total in zip(block.value, totals, strict=True):
                    at, index = windows.lookup.find(hash_runs(words, windows.shingle_words))
                    inside = at + windows.shingle_words <= first[np.searchsorted(first, at, side="right")]
                    total += np.bincount(index[inside], minlength=len(total))
        for k, total in enumerate(totals):
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), k), pa.int64()), pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())],
                names=["part", "shingle", "n"],
            )

    return count


def _marker(block: Broadcast, columns: list[str]) -> Callable:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            spans = [[(s["start"], s["end"]) for s in row] for row in batch.column("spans").to_pylist()]
            items = batch.column("items").to_pylist()
            for low, high, data, offsets in text_blocks(batch.column("text")):
                words, first = word_hashes(data, offsets, alphanumeric_bytes())
                counts[low:high] = np.diff(first)
                for windows in block.value:
                    start, window = windows.occurrences(words, first)
                    document = np.searchsorted(first, start, side="right") - 1
                    for k in np.unique(document):
                        own = slice(*np.searchsorted(document, [k, k + 1]))
                        begin = (np.unique(start[own]) - first[k]).tolist()
                        spans[low + k] = merged_spans(spans[low + k] + [(b, b + windows.length) for b in begin])
                        held = (windows.items[w] for w in np.unique(window[own]))
                        items[low + k] = sorted(set(items[low + k]).union(*held))
            made = {
                "n_words": pa.array(counts),
                "spans": pa.array([[{"start": b, "end": e} for b, e in row] for row in spans], _ARROW_SPANS),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in columns], names=columns)

    return mark


def _blocks(benchmark: DataFrame) -> Iterator[list[Windows]]:
    """The benchmark's windows, in blocks of about ``BLOCK_CHARACTERS`` of text chosen by a hash of the item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = 1 + size // BLOCK_CHARACTERS
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield item_windows([tuple(row) for row in rows])


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The words of each text that lie in a benchmark window, and the items they come from.

    ``documents`` has a string column ``text`` and ``benchmark`` the columns
    ``item_id`` and ``text``.  The result has a row for each document: a struct
    ``document`` of the columns named by ``keep``, ``n_words``, ``spans`` (word
    positions from 0, end exclusive, sorted and without overlaps) and ``items``
    (distinct item ids as sorted strings).  A NULL text has no words; items
    with a NULL id or text are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("text")
    marked = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    blocks = _blocks(benchmark)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        counts = [np.zeros(len(windows.shingles), dtype=np.int64) for windows in block]
        if block:
            counter = _shingle_counter(spark.sparkContext.broadcast(block))
            frequency = texts.mapInArrow(counter, "part long, shingle long, n long").groupBy("part", "shingle")
            for part, shingle, n in frequency.agg(F.sum("n")).toLocalIterator():
                counts[part][shingle] = n
        for windows, count in zip(block, counts, strict=True):
            windows.order_by_rarity(count)
        columns = [c for c in marked.columns if c != "text" or following is not None]
        schema = T.StructType([marked.schema[c] for c in columns])
        marked = marked.mapInArrow(_marker(spark.sparkContext.broadcast(block), columns), schema)
        if following is not None:
            marked = stored(marked, "benchmark-passages")
        block = following
    return marked


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark windows, and a digest of the items they come from."""
    marked = benchmark_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"]
    )
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return marked.select(
        "document.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    return benchmark_passages(documents, benchmark, documents.columns).where(F.size("spans") == 0).select("document.*")
