"""The release's column spec and the schema it declares.

A column spec is a small table ``(position, name, type, description)`` with
one row per release column.  It is metadata, not data: it has one row per
declared column whatever the size of the release, so reading it into the
driver to build a ``StructType`` is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type names of the column spec and the Spark types they stand for.
SPEC_TYPES: dict[str, T.DataType] = {
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "INT64": T.LongType(),
}

FLAG_PREFIX = "is_"


def _spec_type_name(type_col: Column) -> Column:
    """Spark type name of a declared type; an unknown type raises at run time."""
    expr = F.raise_error(F.concat(F.lit("unknown declared type: "), F.coalesce(type_col, F.lit("NULL"))))
    for declared, spark_type in reversed(list(SPEC_TYPES.items())):
        expr = F.when(type_col == F.lit(declared), F.lit(spark_type.simpleString())).otherwise(expr)
    return expr


def column_spec_schema(spec: DataFrame, flag_prefix: str = FLAG_PREFIX) -> DataFrame:
    """The release schema as rows: names, Spark types and descriptions in declared order.

    ``nullable`` is true for every column since the spec declares none NOT NULL.
    """
    return spec.select(
        F.col("position").cast("int").alias("position"),
        F.col("name"),
        _spec_type_name(F.col("type")).alias("data_type"),
        F.lit(True).alias("nullable"),
        F.col("description"),
        F.col("name").startswith(flag_prefix).alias("is_flag"),
    ).orderBy("position")


def spec_columns(spec: DataFrame) -> list[tuple[str, str, str]]:
    """``(name, declared type, description)`` of every spec row, in position order."""
    rows = spec.select("position", "name", "type", "description").orderBy("position").collect()
    out = []
    for row in rows:
        if row["type"] not in SPEC_TYPES:
            raise ValueError(f"unknown declared type {row['type']!r} for column {row['name']!r}")
        out.append((row["name"], row["type"], row["description"]))
    return out


def release_schema(spec: DataFrame | list[tuple[str, str, str]]) -> T.StructType:
    """``StructType`` of the declared columns, with descriptions as column comments."""
    cols = spec_columns(spec) if isinstance(spec, DataFrame) else spec
    return T.StructType(
        [
            T.StructField(name, SPEC_TYPES[declared], True, {"comment": description or ""})
            for name, declared, description in cols
        ]
    )


def flag_names(spec: DataFrame | list[tuple[str, str, str]] | T.StructType, flag_prefix: str = FLAG_PREFIX) -> list[str]:
    """Names of the declared flag columns, in declared order."""
    if isinstance(spec, T.StructType):
        names = spec.fieldNames()
    else:
        cols = spec_columns(spec) if isinstance(spec, DataFrame) else spec
        names = [c[0] for c in cols]
    return [n for n in names if n.startswith(flag_prefix)]


def project_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the declared columns, in declared order and with declared types.

    Selecting the names first makes a missing column an analysis error
    (``DataFrame.to`` alone would fill it with NULLs); ``to`` then applies only
    safe casts, so a value that does not fit its type is an error too.  The
    column comments travel in the schema's field metadata.
    """
    return df.select(*schema.fieldNames()).to(schema)
