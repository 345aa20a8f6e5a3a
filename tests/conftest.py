"""Shared fixtures: one local Spark session, the stored table folders, and small input builders."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import types as T

from worksmith.sources.tables import INPUT_COLUMNS

INPUT_SCHEMAS = {
    name: T.StructType([T.StructField(c, t, True) for c, t in cols]) for name, cols in INPUT_COLUMNS.items()
}

RELEASE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("title_language", T.StringType()),
     T.StructField("abstract_language", T.StringType())]
    + [T.StructField(c, T.BooleanType()) for c in (
        "is_ai", "is_nlp", "is_cv", "is_robotics", "is_cyber", "is_ai_safety", "is_chip_design_fabrication", "is_llm")]
    + [T.StructField("cluster_id", T.LongType())]
)

# Declared release columns as (name, declared type, description), in release order.
SPEC = [(f.name, {"string": "STRING", "boolean": "BOOLEAN", "bigint": "INT64"}[f.dataType.simpleString()],
         f"Description of {f.name}.") for f in RELEASE_SCHEMA.fields]


def data_dir(name: str) -> str:
    """A stored table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from worksmith.session import build_session

    session = build_session("local[*]", app_name="worksmith-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="worksmith-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="worksmith-test-")


def make_inputs(spark, rows: dict[str, list[tuple]]) -> dict:
    """The eight enrichment inputs from literal rows; an absent table is empty."""
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in INPUT_SCHEMAS.items()}


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
