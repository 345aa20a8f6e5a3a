"""Near-copies of documents: min-max hashing, banding and exact confirmation.

A document's set holds its distinct shingles of five consecutive words.  Under
every hash permutation both the smallest and the largest value are kept, so a
signature of 128 values costs 64 hash evaluations per shingle.  Groups of four
values form 32 bands; two sets with a Jaccard similarity of 0.75 agree in at
least one band with a probability of 0.999995.

Only distinct sets are compared:

1. The sets that share a band form a bucket.  Each is compared with the
   bucket's smallest id, and confirmed pairs are joined into components.
2. A bucket whose sets now lie in several components may still hide a link.
   Small bitmaps of the sets bound each pair's similarity from above, and only
   pairs that the bound allows are compared.  Large groups of copies are thereby
   resolved without listing all their pairs, and a large bucket is cut into
   parts of which every two meet in one task.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksmith.llm.graph import components
from worksmith.llm.groups import edges, in_cells, labels, whole_cells
from worksmith.llm.storage import stored
from worksmith.llm.words import distinct, hash_runs, mix, printed_bytes, random_words, text_blocks, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
BAND_VALUES = 4
PARITY_BITS = 1024
PART_SIZE = 1024

GROUP = ("bucket",)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for low, high, data, offsets in text_blocks(column):
        words, first = word_hashes(data, offsets, printed_bytes())
        runs = hash_runs(words, size)
        for k in range(high - low):
            begin, end = first[k], first[k + 1]
            if end - begin >= size:
                yield distinct(runs[begin : end - size + 1])
            else:
                yield hash_runs(words[begin:end], end - begin) if end > begin else runs[:0]


def signature_bands(shingles: np.ndarray) -> np.ndarray:
    """One hash per band over the smallest and largest value of each permutation."""
    factors = random_words(BANDS * BAND_VALUES // 2, seed=3) | np.uint64(1)
    extremes = np.empty((len(factors), 2), dtype=np.uint64)
    for k, factor in enumerate(factors):
        values = shingles * factor
        extremes[k] = values.min(), values.max()
    weights = random_words(BAND_VALUES, seed=5) | np.uint64(1)
    return mix((mix(extremes).reshape(BANDS, BAND_VALUES) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` bits in words of 64: each tells whether an odd number of shingles falls on it."""
    counts = np.bincount(shingles & (PARITY_BITS - 1), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        known: dict[bytes, np.ndarray] = {}
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                bands.append(None)
                continue
            digest = hashlib.blake2b(shingles, digest_size=16).digest()
            if digest not in known:
                known[digest] = signature_bands(shingles)
            digests.append(digest)
            bands.append(known[digest])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.view(np.int64) for shingles in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64())),
             pa.array([parity_bitmap(shingles) for shingles in sets], pa.list_(pa.int64()))],
            names=["id", "shingles", "parity"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        left, right = batch.column("left_set"), batch.column("right_set")
        keep = []
        for k in range(batch.num_rows):
            one, two = (np.asarray(x[k].values) for x in (left, right))
            both = np.concatenate((one, two))
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) confirmed on the full ``sets`` (id, shingles)."""
    joined = (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set")), "a")
        .select("a", "b", "left_set", "right_set")
    )
    return joined.mapInArrow(_confirmed, "a long, b long")


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each cell that belong to different components and whose bitmaps allow a link.

    Two sets differ in at least as many elements as their parity bitmaps
    differ in bits, and similar sets of ``n`` and ``m`` elements differ in at
    most ``(n + m) (1 - s) / (1 + s)``.
    """
    for table in whole_cells(batches, GROUP):
        of = labels(table, GROUP)
        ids, component, size, part = (np.asarray(table.column(c)) for c in ("id", "component", "size", "part"))
        parity = np.asarray(table.column("parity").combine_chunks().flatten()).reshape(len(ids), -1)
        for low, high in pairwise(edges(of)):
            _, one, two = of[low]
            left, right = (low + np.flatnonzero(part[low:high] == side) for side in (one, two))
            for at in range(0, len(left), 64):
                rows = left[at : at + 64, None]
                differing = np.bitwise_count(parity[rows] ^ parity[right]).sum(axis=2, dtype=np.int64)
                near = (100 + SIMILARITY_PERCENT) * differing <= (100 - SIMILARITY_PERCENT) * (size[rows] + size[right])
                near &= component[rows] != component[right]
                if one == two:
                    near &= ids[rows] < ids[right]
                a, b = np.nonzero(near)
                if len(a):
                    a, b = ids[rows[a, 0]], ids[right[b]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def _open_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of different components that share a bucket and could still be similar enough."""
    members = (
        members.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    several = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = members.join(several.where("low < high").select("bucket"), "bucket")
    size = F.size("shingles").cast("long").alias("size")
    members = stored(members.join(sets.select("id", "parity", size), "id"), "open-buckets")
    return in_cells(members, GROUP, ["id"], PART_SIZE).mapInArrow(_possible, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of each row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable through links, and
    ``kept`` marks the row that carries it.  A document without words, or with
    a NULL text, has no shingles and stands alone; a row with a NULL ``doc_id``
    has a NULL component and is kept.  Rows that repeat a ``doc_id`` count as
    one document and get the same answer each.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signatures = stored(
        documents.mapInArrow(_signatures, "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures"
    )
    usable = signatures.where("doc_id is not null and digest is not null")
    different = usable.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    members = different.select("id", F.posexplode("bands").alias("band", "value")).select(
        "id", F.xxhash64("band", "value").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    members = stored(members.join(leaders.where("leader < last").drop("last"), "bucket"), "buckets")

    sets = stored(
        documents.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id").mapInArrow(
            _sets, "id long, shingles array<long>, parity array<long>"
        ).dropDuplicates(["id"]),
        "shingle-sets",
    )
    pairs = members.where("leader <> id").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_links(pairs, sets), "links")
    groups = components(links)
    more = stored(_links(_open_pairs(members.select("id", "bucket"), groups, sets), sets), "links")

    copies = usable.join(different.select("digest", "id"), "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    groups = components(links.unionByName(more).unionByName(copies))
    component = F.coalesce("component", "doc_id")
    return signatures.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of the folder."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the one with the smallest id.

    Where ids repeat, each text under an id is a document of its own, and rows
    that repeat both the id and the text are reduced to one.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns]
    identified = documents.where("doc_id is not null")
    if identified.groupBy("doc_id").count().where("count > 1").isEmpty():
        dropped = near_duplicate_groups(documents).where("not kept").select("doc_id").distinct()
        return documents.join(dropped, "doc_id", "left_anti").select(*columns)
    rows = stored(
        identified.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", "text").withColumn("__row", F.monotonically_increasing_id()),
        "numbered-documents",
    )
    groups = near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").select(*columns).union(documents.where("doc_id is null"))
