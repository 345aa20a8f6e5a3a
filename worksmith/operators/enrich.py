"""Join building blocks of the enrichment.

All joins are single-key equi-joins with plain equality, so a NULL key never
matches.  Nothing here deduplicates: a repeated row on either side multiplies
the output, which is what lets the release checks see bad input instead of
hiding it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIT = "__hit"


def filter_dataset(sources: DataFrame, dataset: str, column: str = "dataset") -> DataFrame:
    """Crosswalk rows of one source dataset, by exact match of its name.

    Case and white space count; a NULL dataset never matches.  The equality
    reaches the Parquet scan as a pushed filter.
    """
    return sources.where(F.col(column) == F.lit(dataset))


def rename_flags(df: DataFrame, key: str, mapping: Mapping[str, str]) -> DataFrame:
    """The key and classifier outputs under their public names, values untouched."""
    return df.select(F.col(key), *[F.col(old).alias(new) for old, new in mapping.items()])


def crosswalk_join(crosswalk: DataFrame, attributes: DataFrame, on: str = "merged_id") -> DataFrame:
    """Re-key attributes from the merged id to the catalog id: an inner join on ``on``.

    Unmatched rows on either side drop out; duplicates multiply.
    """
    return crosswalk.join(attributes, on=on, how="inner")


def membership_flag(crosswalk: DataFrame, positives: DataFrame, on: str, name: str) -> DataFrame:
    """True or false for every crosswalk row: is its key on the positive list.

    One output row per matching list row (true) or one row with false.  The
    flag tests a marker taken from the list side, since the ``on`` column of a
    left ``USING`` join is the left key and would make misses look like hits.
    """
    marked = positives.select(F.col(on), F.lit(True).alias(_HIT))
    joined = crosswalk.join(marked, on=on, how="left")
    keep = [c for c in crosswalk.columns]
    return joined.select(*keep, F.col(_HIT).isNotNull().alias(name))


def scoped_membership_flag(
    scope: DataFrame,
    crosswalk: DataFrame,
    positives: DataFrame,
    key: str,
    on: str,
    name: str,
) -> DataFrame:
    """The membership flag, only for catalog ids in an eligible scope.

    Per scope row, per crosswalk row with the same ``key``: the flag of that
    crosswalk row's ``on`` value.  Ids outside the scope get no row.  The
    scope is reduced to its key and joined by column name, so a scope built
    from the same crosswalk cannot make column references ambiguous.
    """
    rekeyed = scope.select(F.col(key)).join(crosswalk.select(key, on), on=key, how="inner")
    return membership_flag(rekeyed, positives, on=on, name=name).select(key, name)


def enrich_left(spine: DataFrame, key: str, sides: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join side tables onto a spine, every spine row kept.

    Each side is ``(DataFrame, its key column)``; its key is renamed to the
    spine's ``key`` and the side is left-joined by name.  All joins share one
    key, so the planner shuffles every input once on it and the running result
    keeps its partitioning from join to join.
    """
    out = spine
    for side, side_key in sides:
        if side_key != key:
            side = side.withColumnRenamed(side_key, key)
        out = out.join(side, on=key, how="left")
    return out


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct projected rows; NULLs compare equal, text compares exactly."""
    return df.select(*columns).distinct()
