"""Reading the enrichment's input tables.

Each input is read with only the columns the enrichment needs, so Catalyst
prunes every other column out of the Parquet scan.  The expected columns and
types are declared once, in :data:`INPUT_COLUMNS`, and checked against the
stored schema before any rows are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, L = T.StringType(), T.BooleanType(), T.LongType()

# Columns the enrichment reads from each input, with the types it needs.
INPUT_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "works": [("id", S)],
    "sources": [("orig_id", S), ("merged_id", S), ("dataset", S)],
    "predictions": [("merged_id", S), ("ai", B), ("nlp", B), ("cv", B), ("robotics", B), ("cyber", B)],
    "ai_safety_predictions": [("merged_id", S), ("preds_str", B)],
    "chip_predictions": [("merged_id", S)],
    "llm_predictions": [("merged_id", S)],
    "lid": [
        ("id", S),
        ("title_success", B),
        ("title_reliable", B),
        ("title_label", S),
        ("abstract_success", B),
        ("abstract_reliable", B),
        ("abstract_label", S),
    ],
    "cluster_assignment": [("merged_id", S), ("cluster_id", L)],
}

INPUT_TABLES = list(INPUT_COLUMNS)


class InputSchemaError(ValueError):
    """An input table lacks a needed column or stores it with another type."""


def table_path(input_dir: str, name: str) -> str:
    """Location of a table stored as ``<dir>/<name>.parquet``."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def schema_problems(schema: T.StructType, columns: Sequence[tuple[str, T.DataType]]) -> list[str]:
    """Sorted names of needed columns that are absent or have another type."""
    stored = {f.name: f.dataType for f in schema.fields}
    return sorted(name for name, dtype in columns if stored.get(name) != dtype)


def scan_table(spark: SparkSession, location: str, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Read the named columns of a Parquet table, failing on a missing or mistyped column.

    Every stored row is kept and values are untouched.  Only the selected
    columns appear in the scan's ``ReadSchema``.
    """
    df = spark.read.parquet(location)
    bad = schema_problems(df.schema, columns)
    if bad:
        raise InputSchemaError(f"{location}: missing or mistyped columns {bad}")
    return df.select(*[name for name, _ in columns])


def load_inputs(spark: SparkSession, input_dir: str, tables: Sequence[str] = INPUT_TABLES) -> dict[str, DataFrame]:
    """The enrichment inputs stored under one folder, each pruned to its needed columns."""
    return {name: scan_table(spark, table_path(input_dir, name), INPUT_COLUMNS[name]) for name in tables}


def input_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per input: stored row count, whether the schema is usable, and what is missing.

    ``tables`` holds the inputs as stored (all columns).  The row counts run as
    one Spark job over all inputs; Parquet answers them from footers.
    """
    parts = []
    for name, columns in INPUT_COLUMNS.items():
        if name not in tables:
            raise KeyError(f"input table {name!r} not given")
        missing = schema_problems(tables[name].schema, columns)
        parts.append(
            tables[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows"),
                F.lit(not missing).alias("schema_ok"),
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def require_valid_inputs(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`InputSchemaError` when an input is absent or lacks a needed column or type."""
    bad = {}
    for name, columns in INPUT_COLUMNS.items():
        if name not in tables:
            bad[name] = ["<table missing>"]
        elif problems := schema_problems(tables[name].schema, columns):
            bad[name] = problems
    if bad:
        raise InputSchemaError(f"inputs fail validation: {bad}")


def read_stored(spark: SparkSession, input_dir: str, tables: Sequence[str] = INPUT_TABLES) -> dict[str, DataFrame]:
    """The inputs as stored, all columns, for validation."""
    return {name: spark.read.parquet(table_path(input_dir, name)) for name in tables}
