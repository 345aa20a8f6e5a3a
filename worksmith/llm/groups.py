"""Groups of rows that are compared with each other inside tasks, however large they are."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ("cell_a", "cell_b")


def in_cells(rows: DataFrame, group: Sequence[str], member: Sequence[str], part_size: int) -> DataFrame:
    """``rows`` dealt out and sorted by group and cell, with the new columns ``part``, ``cell_a`` and ``cell_b``.

    A group of more than ``part_size`` rows is cut into parts by a hash of the
    ``member`` columns.  Any two parts meet in exactly one cell, and so does
    each part with itself; a row is repeated for each cell it belongs to.
    """
    large = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / part_size).cast("long").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    return (
        rows.join(large, list(group), "left")
        .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), *member), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("cell_a", F.least("part", "other")).withColumn("cell_b", F.greatest("part", "other"))
        .drop("parts", "other")
        .repartition(*group, *CELL).sortWithinPartitions(*group, *CELL)
    )


def labels(table: pa.Table | pa.RecordBatch, group: Sequence[str]) -> np.ndarray:
    """The integer columns that tell the cells of ``group`` apart."""
    return np.column_stack([np.asarray(table.column(c)) for c in (*group, *CELL)])


def edges(of: np.ndarray) -> np.ndarray:
    """Where each stretch of equal rows begins, and the end of the last."""
    return np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]).any(axis=1), [True])))


def whole_cells(batches: Iterator[pa.RecordBatch], group: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches again, in tables that never end inside a cell."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        of = labels(batch, group)
        begin = int(edges(of)[-2])
        if rest and (begin or (labels(rest[-1], group)[-1] != of[-1]).any()):
            yield pa.Table.from_batches([*rest, batch.slice(0, begin)])
            rest = []
        elif begin:
            yield pa.Table.from_batches([batch.slice(0, begin)])
        rest.append(batch.slice(begin))
    if rest:
        yield pa.Table.from_batches(rest)
