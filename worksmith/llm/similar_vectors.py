"""Near-copies of embeddings: learned binary codes, multi-index tables and exact confirmation.

Iterative quantisation learns rotations after which the signs of a vector's
components form balanced bits that keep angles.  The bits of several rotations
are cut into short keys, one per table.  Vectors that share a key in any table
are compared by their exact cosine.  The length of the keys follows from the
number of vectors, so that the groups stay small, and the number of tables from
the recall wanted right at the least cosine.  Where vectors share a direction,
more bits differ between near ones; keys are then shorter and groups larger.

Pairs never leave a task: it reports how many links each vector has, and a
star of edges for each connected group.  A pair that shares several keys counts
in the first of those tables only.  Large groups are cut into parts, and every
two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.llm.graph import components
from worksmith.llm.groups import edges, in_cells, labels, whole_cells
from worksmith.llm.storage import stored

LEAST_COSINE = 0.93
RECALL = 0.999
GROUP_SIZE = 8
MOST_TABLES = 200
PART_SIZE = 1024
SAMPLE_VECTORS = 20_000
ROUNDS = 30

GROUP = ("table", "group")


def learn_rotations(sample: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The centre of unit vectors, and projections to at least ``bits`` balanced bits.

    Every rotation starts from another random one and alternates between the
    codes closest to the rotated vectors and the rotation closest to the codes.
    """
    centre = sample.mean(axis=0)
    centred = sample - centre
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    reduced = centred @ axes.T
    out = []
    for seed in range(max(1, ceil(bits / len(axes)))):
        rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(axes), len(axes))))
        for _ in range(ROUNDS):
            left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        out.append(axes.T @ rotation)
    return centre, np.hstack(out)


def table_shape(vectors: int, sample: np.ndarray) -> tuple[int, int]:
    """``(bits per key, tables)`` for so many unit vectors like those of the sample.

    Bits tell angles about the centre.  Two vectors at the least cosine are the
    same distance apart as seen from there, so that the angle between them is
    the wider, the closer to the centre they lie.
    """
    bits = min(60, max(4, ceil(log2(max(vectors, 1) / GROUP_SIZE + 1))))
    from_centre = np.maximum(((sample - sample.mean(axis=0)) ** 2).sum(axis=1), (1 - LEAST_COSINE) / 2)
    same = 1 - np.arccos(np.maximum(1 - (1 - LEAST_COSINE) / from_centre, -1)) / np.pi
    tables = np.arange(1, MOST_TABLES + 1)
    while True:
        enough = ((1 - same[:, None] ** bits) ** tables).mean(axis=0) <= 1 - RECALL
        if enough.any():
            return bits, int(tables[enough][0])
        bits -= 1


class Coder:
    """The keys of vectors in every table."""

    def __init__(self, sample: np.ndarray, bits: int, tables: int):
        self.bits, self.tables = bits, tables
        self.centre, self.projection = learn_rotations(sample, bits * tables)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - self.centre) @ self.projection[:, : self.bits * self.tables] >= 0
        return signs.reshape(len(vectors), self.tables, self.bits) @ (np.int64(1) << np.arange(self.bits, dtype=np.int64))


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long lists, in double precision and scaled to length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _add_keys(coder: Coder) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = coder.keys(unit_vectors(batch.column("vector")))
                yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    return add


def _links(keys: np.ndarray, vectors: np.ndarray, table: int, part: np.ndarray, cell: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a group that are close enough, belong to its cell and share no key in an earlier table."""
    left, right = np.flatnonzero(part == cell[0]), np.flatnonzero(part == cell[1])
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= LEAST_COSINE)
    a, b = left[a], right[b]
    if cell[0] == cell[1]:
        a, b = a[a < b], b[a < b]
    for earlier in range(table):
        new = keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
    return a, b


def _star(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index that each of ``size`` nodes reaches over the edges."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(coder: Coder) -> Callable:
    """``(id, linked, near)``: per vector of a cell, how many others it links, and the smallest one it reaches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, GROUP):
            of = labels(table, GROUP)
            bounds = edges(of)
            ids, copies, part = (np.asarray(table.column(c)) for c in ("id", "copies", "part"))
            vectors = unit_vectors(table.column("vector"))
            found = []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                own, size = slice(bounds[k], bounds[k + 1]), bounds[k + 1] - bounds[k]
                number, _, *cell = of[bounds[k]]
                a, b = _links(coder.keys(vectors[own]), vectors[own], number, part[own], cell)
                if len(a):
                    linked = np.bincount(a, copies[own][b], size) + np.bincount(b, copies[own][a], size)
                    hit = np.flatnonzero(linked)
                    found.append((ids[own][hit], linked[hit].astype(np.int64), ids[own][_star(a, b, size)][hit]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["id", "linked", "near"]
                )

    return compare


def _vector_links(distinct: DataFrame) -> DataFrame:
    """``(id, linked, near)`` over the ``distinct`` vectors (label, vector, id, copies) of one length."""
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("vector").toArrow()
    unit = unit_vectors(sample.column("vector"))
    coder = Coder(unit, *table_shape(distinct.count(), unit))
    keyed = distinct.mapInArrow(
        _add_keys(coder), T.StructType([*distinct.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])
    )
    tabled = keyed.select("id", "copies", "vector", "label", F.posexplode("keys").alias("table", "key")).select(
        "id", "copies", "vector", F.col("table").cast("long").alias("table"), F.xxhash64("label", "key").alias("group")
    )
    celled = in_cells(tabled, GROUP, ["id"], PART_SIZE)
    return stored(celled.mapInArrow(_compare(coder), "id long, linked long, near long"), "vector-links")


def similar_vector_groups(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of each row of ``embeddings`` (vec_id, embedding, label).

    Vectors link if their labels and lengths are equal and their cosine is at
    least ``LEAST_COSINE``.  ``n_links`` counts the other rows linked directly,
    and ``component_id`` is the smallest id reachable.  A vector that is NULL,
    zero, or that holds NULL or non-finite components links with nothing, nor
    does one with a NULL label or id.  Codes are learned for each length.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    distinct = stored(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    links = distinct.select("id", F.lit(0).cast("long").alias("linked"), F.col("id").alias("near")).limit(0)
    several = distinct.groupBy(F.size("vector").alias("length")).count().where("count > 1").orderBy("length")
    for length, _ in several.collect():
        links = links.unionByName(_vector_links(distinct.where(F.size("vector") == length)))

    members = usable.join(distinct, ["label", "vector"]).select("vec_id", "id", "copies")
    near = links.select(F.col("id").alias("a"), F.col("near").alias("b"))
    groups = components(near.unionByName(members.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))))
    linked = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    counts = members.join(linked, "id", "left").groupBy("vec_id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-copies among all embeddings of the folder."""
    return similar_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
