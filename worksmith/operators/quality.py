"""Release checks: counts, key uniqueness and drift against the previous release.

Every count is exact and over the whole table.  The checks of one table are
computed by a single aggregation, so a full check suite scans the new table
once and the baseline table once, whatever the number of columns.  Only the
report rows (one per check) are small enough to reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["check_name", "column_name", "observed", "baseline", "passed"]
DEFAULT_TOLERANCE = Decimal("0.05")

_NN, _TRUE, _DISTINCT, _PRESENT = "nn", "tr", "distinct", "present"


def _metric(kind: str, column: str) -> str:
    return f"{kind}\u0001{column}"


def _long_counts(df: DataFrame, columns: Sequence[str], flags: Sequence[str], key: str | None = None) -> DataFrame:
    """``(metric, n)``: non-NULL counts, true counts and key counts from one aggregation."""
    aggs = [F.count(F.col(c)).alias(_metric(_NN, c)) for c in columns]
    aggs += [F.count_if(F.col(c)).alias(_metric(_TRUE, c)) for c in flags]
    if key is not None:
        aggs += [F.count_distinct(F.col(key)).alias(_metric(_DISTINCT, key)), F.count(F.col(key)).alias(_metric(_PRESENT, key))]
    wide = df.agg(*aggs)
    return wide.unpivot([], wide.columns, "metric", "n")


def _split_metric(df: DataFrame) -> DataFrame:
    parts = F.split(F.col("metric"), "\u0001", 2)
    return df.withColumn("kind", parts.getItem(0)).withColumn("column_name", parts.getItem(1))


def count_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, n)``: non-NULL values per column, repeats counted; 0 on an empty table."""
    return _split_metric(_long_counts(df, columns, [])).select("column_name", F.col("n").cast("long").alias("n"))


def count_true(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """``(column_name, n)``: true values per flag; false and NULL do not count."""
    return _split_metric(_long_counts(df, [], flags)).select("column_name", F.col("n").cast("long").alias("n"))


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """One report row: passes when the exact distinct count equals the non-NULL count.

    NULL keys are ignored, so an empty table or one of only NULL keys passes.
    """
    return df.agg(
        F.count_distinct(F.col(key)).alias("observed"), F.count(F.col(key)).alias("baseline")
    ).select(
        F.lit("unique").alias("check_name"),
        F.lit(key).alias("column_name"),
        F.col("observed").cast("long"),
        F.col("baseline").cast("long"),
        (F.col("observed") == F.col("baseline")).alias("passed"),
    )


def within_tolerance(observed, baseline, tolerance: Decimal | str = DEFAULT_TOLERANCE):
    """``(1 - t) * baseline < observed < (1 + t) * baseline``, computed exactly in integers.

    With ``t = p / q`` the test is ``(q - p) * b < q * o < (q + p) * b``, so no
    rounding can let an exact 5% move pass; a baseline of 0 always fails.
    """
    p, q = Decimal(str(tolerance)).as_integer_ratio()
    o = F.col(observed).cast("decimal(38,0)") if isinstance(observed, str) else observed
    b = F.col(baseline).cast("decimal(38,0)") if isinstance(baseline, str) else baseline
    return (b * F.lit(q - p) < o * F.lit(q)) & (o * F.lit(q) < b * F.lit(q + p))


def _drift(new_long: DataFrame, old_long: DataFrame, kind: str, check_name: str, tolerance) -> DataFrame:
    new_k = _split_metric(new_long).where(F.col("kind") == kind).select("column_name", F.col("n").alias("observed"))
    old_k = _split_metric(old_long).where(F.col("kind") == kind).select("column_name", F.col("n").alias("baseline"))
    return new_k.join(old_k, "column_name", "inner").select(
        F.lit(check_name).alias("check_name"),
        "column_name",
        F.col("observed").cast("long"),
        F.col("baseline").cast("long"),
        within_tolerance("observed", "baseline", tolerance).alias("passed"),
    )


def check_non_null_drift(new: DataFrame, old: DataFrame, columns: Sequence[str], tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Per column: passes when the non-NULL count is strictly within tolerance of the old one."""
    return _drift(_long_counts(new, columns, []), _long_counts(old, columns, []), _NN, "non_null_drift", tolerance)


def check_positive_drift(new: DataFrame, old: DataFrame, flags: Sequence[str], tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Per flag: passes when the true count is strictly within tolerance of the old one."""
    return _drift(_long_counts(new, [], flags), _long_counts(old, [], flags), _TRUE, "positive_drift", tolerance)


def _check_counts(df: DataFrame, metrics: Sequence[tuple[str, str]], key: str) -> DataFrame:
    """One row with the count of every metric and the distinct and non-NULL counts of ``key``.

    An aggregation with a distinct count keeps all other counts once per key in
    memory.  So each row is taken apart into its key and a string of the metrics
    that it counts for, of which a table has few, and both are grouped on their own.
    """
    counted = F.concat(
        F.lit(""), *[F.when(F.col(c).isNotNull() if kind == _NN else F.col(c), "1").otherwise("0") for kind, c in metrics]
    )
    parts = F.array(
        F.struct(F.col(key).alias("key"), F.lit(None).alias("counted")),
        F.struct(F.lit(None).alias("key"), counted.alias("counted")),
    )
    groups = df.select(F.inline(parts)).groupBy("key", "counted").agg(F.count(F.lit(1)).alias("n"))

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return groups.agg(
        *[rows(F.substring("counted", i, 1) == "1").alias(_metric(*m)) for i, m in enumerate(metrics, 1)],
        F.count("key").alias(_metric(_DISTINCT, key)),
        rows(F.col("key").isNotNull()).alias(_metric(_PRESENT, key)),
    )


def validate_release(
    new: DataFrame,
    old: DataFrame,
    columns: Sequence[str],
    flags: Sequence[str],
    key: str = "id",
    tolerance=DEFAULT_TOLERANCE,
    skip_missing_baseline: bool = False,
) -> DataFrame:
    """The full check suite: key uniqueness, non-NULL drift per column, true-count drift per flag.

    Scans ``new`` once and ``old`` once.  A column the old table lacks has a
    baseline of 0, so its drift check fails, unless ``skip_missing_baseline``
    is set for a first run or a newly added column.
    """
    old_cols = set(old.columns)
    old_columns = [c for c in columns if c in old_cols]
    old_flags = [c for c in flags if c in old_cols]
    checks = [(_NN, "non_null_drift", c) for c in columns] + [(_TRUE, "positive_drift", c) for c in flags]

    # One aggregation of the new table, turned into one row per check; the
    # uniqueness row carries both of its counts.
    counts = _check_counts(new, [(kind, c) for kind, _, c in checks], key)
    row = F.struct(
        F.lit("unique").alias("check_name"),
        F.lit(key).alias("column_name"),
        F.col(_metric(_DISTINCT, key)).cast("long").alias("observed"),
        F.col(_metric(_PRESENT, key)).cast("long").alias("own_baseline"),
    )
    rows = [row] + [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(c).alias("column_name"),
            F.col(_metric(kind, c)).cast("long").alias("observed"),
            F.lit(None).cast("long").alias("own_baseline"),
        )
        for kind, name, c in checks
    ]
    new_rows = counts.select(F.inline(F.array(*rows)))

    # One aggregation of the old table, as (check_name, column_name, baseline).
    old_checks = [(k, n, c) for k, n, c in checks if c in (old_columns if k == _NN else old_flags)]
    if old_checks:
        old_wide = old.agg(
            *[F.count(F.col(c)).alias(_metric(k, c)) if k == _NN else F.count_if(F.col(c)).alias(_metric(k, c)) for k, _, c in old_checks]
        )
        old_rows = old_wide.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("check_name"),
                            F.lit(c).alias("column_name"),
                            F.col(_metric(k, c)).cast("long").alias("old_baseline"),
                        )
                        for k, name, c in old_checks
                    ]
                )
            )
        )
        joined = new_rows.join(old_rows, ["check_name", "column_name"], "left")
    else:
        joined = new_rows.withColumn("old_baseline", F.lit(None).cast("long"))

    is_unique = F.col("check_name") == F.lit("unique")
    if skip_missing_baseline:
        joined = joined.where(is_unique | F.col("old_baseline").isNotNull())
    drift_baseline = F.coalesce(F.col("old_baseline"), F.lit(0).cast("long"))
    return joined.select(
        "check_name",
        "column_name",
        "observed",
        F.when(is_unique, F.col("own_baseline")).otherwise(drift_baseline).alias("baseline"),
        F.when(is_unique, F.col("observed") == F.col("own_baseline"))
        .otherwise(within_tolerance(F.col("observed").cast("decimal(38,0)"), drift_baseline.cast("decimal(38,0)"), tolerance))
        .alias("passed"),
    )


def counts_by(df: DataFrame, group: str, columns: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Per value of ``group`` and per column: non-NULL count, and true count for flags.

    ``(group, column_name, n_non_null, n_true)``, with ``n_true`` NULL for a
    column that is not a flag.  One grouped aggregation computes every count;
    over stored snapshots with a date column this is the trend of each
    column across releases, read in one scan.
    """
    flag_set = set(flags)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(c)).alias(_metric(_NN, c)) for c in columns]
    aggs += [F.count_if(F.col(c)).alias(_metric(_TRUE, c)) for c in columns if c in flag_set]
    wide = df.groupBy(group).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(_metric(_NN, c)).cast("long").alias("n_non_null"),
                (F.col(_metric(_TRUE, c)) if c in flag_set else F.lit(None)).cast("long").alias("n_true"),
            )
            for c in columns
        ]
    )
    return wide.select(group, F.inline(rows))


def reconcile(expected: DataFrame, actual: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose number of copies differs between two tables: ``columns..., n_expected, n_actual``.

    Both tables are tagged and unioned, then grouped by every column, so
    NULLs compare equal and a repeated row counts each copy.  An empty result
    means the two hold the same rows.  It is one aggregation with map-side
    partial counts; no join is needed, and a row repeated many times reaches
    the shuffle as one partial count per map task.
    """
    side = "__side"
    both = expected.select(*columns, F.lit(0).alias(side)).unionByName(actual.select(*columns, F.lit(1).alias(side)))
    return (
        both.groupBy(*columns)
        .agg(F.count_if(F.col(side) == 0).alias("n_expected"), F.count_if(F.col(side) == 1).alias("n_actual"))
        .where(F.col("n_expected") != F.col("n_actual"))
        .select(*columns, F.col("n_expected").cast("long"), F.col("n_actual").cast("long"))
    )


def gate_decision(report: DataFrame) -> DataFrame:
    """One go or no-go row from a check report, naming failing checks in code-point order."""
    failed = F.when(~F.col("passed") | F.col("passed").isNull(), F.concat_ws(":", "check_name", "column_name"))
    return report.agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count(failed).alias("n_failed"),
        F.array_sort(F.collect_list(failed)).alias("failed_checks"),
    ).select(
        F.col("n_checks").cast("long"),
        F.col("n_failed").cast("long"),
        (F.col("n_failed") == 0).alias("passed"),
        "failed_checks",
    )


def drift_summary(new: DataFrame, old: DataFrame, columns: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Per column and kind (``non_null``, ``true``): this month's and the old counts and their ratio."""
    new_long = _split_metric(_long_counts(new, columns, flags)).select("kind", "column_name", F.col("n").alias("new_count"))
    old_long = _split_metric(_long_counts(old, columns, flags)).select("kind", "column_name", F.col("n").alias("old_count"))
    return new_long.join(old_long, ["kind", "column_name"], "inner").select(
        "column_name",
        F.when(F.col("kind") == _NN, F.lit("non_null")).otherwise(F.lit("true")).alias("kind"),
        F.col("new_count").cast("long"),
        F.col("old_count").cast("long"),
        F.when(F.col("old_count") != 0, F.col("new_count").cast("double") / F.col("old_count").cast("double")).alias("ratio"),
    )
