"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from worksmith.session import work_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, and the files
    outlive the executors that wrote them.
    """
    spark = frame.sparkSession
    folder = work_folder(spark, purpose)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
