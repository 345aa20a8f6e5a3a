"""Column and table descriptions in the session catalog.

The release is registered as an external Parquet table over the current
production generation.  Descriptions are carried in the schema's field
metadata (``comment``) and in the table's description, so they survive a
re-registration after the next promotion.  A table of the same name whose data
the catalog manages is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ManagedTableError(ValueError):
    """The name belongs to a table or view that isn't external; replacing it could delete its data."""


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def document_table(spark: SparkSession, table: str, location: str, schema: T.StructType, description: str) -> DataFrame:
    """Register ``location`` as ``table`` with column and table descriptions; read them back.

    An external table of that name with the same columns is pointed to the new
    location, so readers always find it; one with other columns is registered
    anew, which leaves its files alone.  Any other table raises
    :class:`ManagedTableError`.  Returns ``(column_name, data_type,
    description)`` from the catalog, in column order.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ManagedTableError(f"{table} is not an external table")
        if [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_literal(location)}")
            for field in schema:
                comment = _literal(field.metadata.get("comment", ""))
                spark.sql(f"ALTER TABLE {table} ALTER COLUMN `{field.name}` COMMENT {comment}")
            spark.sql(f"COMMENT ON TABLE {table} IS {_literal(description)}")
            spark.catalog.refreshTable(table)
            return described_columns(spark, table)
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=location, source="parquet", schema=schema, description=description)
    return described_columns(spark, table)


def described_columns(spark: SparkSession, table: str) -> DataFrame:
    """``(column_name, data_type, description)`` of a catalog table, as the catalog stores them."""
    rows = [(c.name, c.dataType, c.description or "") for c in spark.catalog.listColumns(table)]
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("description", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def table_description(spark: SparkSession, table: str) -> str | None:
    return spark.catalog.getTable(table).description
