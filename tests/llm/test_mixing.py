"""Source targets and the training order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from llm.conftest import DOCUMENTS, prose
from worksmith.llm.mixing import due_time, mix, source_targets, training_order


def test_targets_fill_limited_sources_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 100)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # 150% of 1610 is 2415; a and c stop at twice their size, and b and NULL share the rest 2 to 5.
    assert got["a"] == 20 and got["c"] == 200
    assert got[None] == 1000 and got["b"] == pytest.approx(2415 - 220 - 1000)


def test_due_time_inverts_the_cumulative_demand(spark):
    rows = spark.range(1, 100).select((F.col("id") / 100).alias("share"))
    for start in (0.5, 1.0, 1.5):
        for r in rows.select("share", due_time(F.col("share"), F.lit(start)).alias("t")).collect():
            assert start * r.t + (1 - start) * r.t**2 == pytest.approx(r.share)


def test_each_source_comes_near_its_target_and_reruns_agree(documents):
    frame = documents([prose(k, 1 + k % 37) for k in range(300)] + ["", None])
    rows = mix(frame).collect()
    assert sorted(rows) == sorted(mix(frame).collect()) and len(rows) == 302
    for size, target in {(r.source_size, r.target) for r in rows}:
        own = [r for r in rows if r.source_size == size]
        assert abs(sum(len(r.times) * r["size"] for r in own) - target) <= 37 / 2
        assert all(len(r.times) <= 2 for r in own)


def test_training_order_repeats_whole_documents(spark, documents):
    frame = documents([prose(k, 5) for k in range(30)] + [None], size=F.lit("mine"), mixed_id=F.lit(1), **{"a.b": F.lit(1)})
    got = training_order(frame).collect()
    assert training_order(frame).columns == [*frame.columns, "training_time"]
    assert [r.training_time for r in got] == sorted(r.training_time for r in got)
    assert all(r.text is not None for r in got)
    assert training_order(frame.withColumn("training_time", F.lit(9))).collect() == got
    assert training_order(spark.createDataFrame([], DOCUMENTS)).count() == 0
