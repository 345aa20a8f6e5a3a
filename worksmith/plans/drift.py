"""Why a new release drifts, and whether it drifts from where past releases were heading."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.functions.spec import flag_names
from worksmith.operators.quality import within_tolerance
from worksmith.plans.works import RELEASE_COLUMNS, WORK_METADATA_SQL
from worksmith.session import checkpoint_dir

DIMENSIONS = ["publication_year", "work_type", "cluster_id"]
RELEASE_DAY = 25


def drift_counts(schema: T.StructType) -> dict[tuple[str, str], Column]:
    """What each drift check counts, by check and column: values that are set, and true flags."""
    return {("non_null_drift", c): F.count(c) for c in schema.fieldNames()} | {("positive_drift", c): F.count_if(F.col(c)) for c in flag_names(schema)}


def _long(counted: DataFrame, checks: list[tuple[str, str]], keys: list[str], sides: list[str]) -> DataFrame:
    """One row per check from columns called side, check and column."""
    return counted.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                 *[F.coalesce(f"{side}:{check}:{column}", F.lit(0)).alias(side) for side in sides])
        for check, column in checks
    ])))


def _passed(observed: Column, baseline: Column) -> Column:
    return within_tolerance(observed.cast("decimal(38,0)"), baseline.cast("decimal(38,0)"))


def work_attributes(works: DataFrame) -> DataFrame:
    """``(id, publication_year, work_type)`` once per id; an attribute in which its rows differ is NULL."""
    def agreed(column: str) -> Column:
        same = (F.min(column) == F.max(column)) & (F.count(column) == F.count(F.lit(1)))
        return F.when(same, F.min(column)).alias(column)

    return works.where("id is not null").groupBy("id").agg(agreed("publication_year"), agreed("work_type"))


def failure_causes(segments: DataFrame, failed: DataFrame) -> DataFrame:
    """The rows of ``segments`` without whose works a check in ``failed`` passes.

    ``failed`` has a row per check at most, however large the releases are, so
    it goes to every task and the many segments stay where they are.
    """
    rest = [F.col(f"all_{side}") - F.col(side) for side in ("observed", "baseline")]
    return segments.join(F.broadcast(failed), ["check_name", "column_name"]).where(_passed(*rest))


def explain_drift(new: DataFrame, old: DataFrame, works: DataFrame, schema: T.StructType) -> DataFrame:
    """The segments of works that make drift checks of ``new`` against ``old`` fail.

    A segment fixes the publication year, the work type or the research cluster,
    or several of them.  It is a cause if the check passes without its works; a
    cause that only narrows another is left out.  A failed check without a cause
    has one row with the counts of the whole releases.

    Both releases are first reduced to one row per combination of the three
    columns, and all segments are counted from those.
    """
    checkpoint_dir(new.sparkSession)
    counts, attributes = drift_counts(schema), work_attributes(works)
    cells = None
    for side, rows in (("observed", new), ("baseline", old)):
        counted = rows.join(attributes, "id", "left").groupBy(*DIMENSIONS).agg(
            *[count.alias(f"{side}:{check}:{column}") for (check, column), count in counts.items()]
        )
        cells = counted if cells is None else cells.unionByName(counted, allowMissingColumns=True)
    numbers = [c for c in cells.columns if c not in DIMENSIONS]
    # Bit k of the fixed columns is unset where column k is fixed.
    segments = cells.cube(*DIMENSIONS).agg(F.grouping_id().alias("free"), *[F.sum(f"`{c}`").alias(c) for c in numbers]).checkpoint()
    segments = _long(segments, list(counts), ["free", *DIMENSIONS], ["observed", "baseline"])
    everything = 2 ** len(DIMENSIONS) - 1
    failed = segments.where((F.col("free") == everything) & ~_passed(F.col("observed"), F.col("baseline"))).select(
        "check_name", "column_name", F.col("observed").alias("all_observed"), F.col("baseline").alias("all_baseline")
    )
    causes = failure_causes(segments.where(F.col("free") < everything), failed).checkpoint()

    broader = causes.select(*[F.col(c).alias(f"broad_{c}") for c in ("check_name", "column_name", "free", *DIMENSIONS)])
    narrows = (F.col("check_name") == F.col("broad_check_name")) & (F.col("column_name") == F.col("broad_column_name"))
    bits = {c: 1 << (len(DIMENSIONS) - 1 - k) for k, c in enumerate(DIMENSIONS)}
    minimal = causes
    for many in range(1, len(DIMENSIONS)):
        for fixed in combinations(DIMENSIONS, many):
            free = everything - sum(bits[c] for c in fixed)
            same = narrows & (F.col("free").bitwiseAND(F.lit(free)) != free)
            for c in fixed:
                same &= (F.col("free").bitwiseAND(F.lit(bits[c])) == 0) & F.col(c).eqNullSafe(F.col(f"broad_{c}"))
            minimal = minimal.join(broader.where(F.col("broad_free") == free), same, "left_anti")
    names = F.array_join(F.array_compact(F.array(*[F.when(F.col("free").bitwiseAND(F.lit(bits[c])) == 0, F.lit(c)) for c in DIMENSIONS])), ",")
    found = minimal.select("check_name", "column_name", names.alias("dimensions"), *DIMENSIONS, "observed", "baseline")
    unexplained = failed.join(causes, ["check_name", "column_name"], "left_anti").select(
        "check_name", "column_name", F.lit("").alias("dimensions"), *[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in DIMENSIONS],
        F.col("all_observed").alias("observed"), F.col("all_baseline").alias("baseline"),
    )
    return found.unionByName(unexplained)


def check_against_trend(new: DataFrame, past_releases: DataFrame, schema: T.StructType) -> DataFrame:
    """Each drift check's count in ``new`` against the one that all past releases lead one to expect.

    The trend is the median slope between any two snapshots, and the expected
    count the median of what each snapshot gives along it on the next release
    day.  A single faulty month therefore moves neither.  Only counts per snapshot
    are compared, a few rows for each check.
    """
    checkpoint_dir(new.sparkSession)
    counts = drift_counts(schema)

    def counted(grouped, side: str, keys: list[str]) -> DataFrame:
        return _long(grouped.agg(*[n.alias(f"{side}:{check}:{column}") for (check, column), n in counts.items()]), list(counts), keys, [side])

    history = counted(past_releases.groupBy("snapshot_date"), "n", ["snapshot_date"]).checkpoint()
    check = ["check_name", "column_name"]
    later = history.select(*check, F.col("snapshot_date").alias("later_date"), F.col("n").alias("later_n"))
    days = F.date_diff("later_date", "snapshot_date")
    slopes = history.join(later, check).where(days > 0).groupBy(*check).agg(F.median((F.col("later_n") - F.col("n")) / days).alias("slope"))
    last = history.agg(F.max("snapshot_date").alias("last_date"))
    run_date = F.date_add(F.trunc(F.add_months("last_date", 1), "month"), RELEASE_DAY - 1)
    along = F.col("n") + F.coalesce("slope", F.lit(0.0)) * F.date_diff(run_date, "snapshot_date")
    expected = history.join(slopes, check, "left").join(F.broadcast(last)).groupBy(*check).agg(F.median(along).alias("expected"))
    close = (F.col("observed") > 0.95 * F.col("expected")) & (F.col("observed") < 1.05 * F.col("expected"))
    return counted(new, "observed", []).join(expected, check, "left").select(
        *check, "observed", "expected", F.coalesce(close, F.lit(False)).alias("passed")
    )


# Reference SQL (DuckDB) over views named after the input tables.
_CHECKS = [("non_null_drift", c, f"count({c})") for c in RELEASE_COLUMNS] + [
    ("positive_drift", c, f"count(*) FILTER ({c})") for c in RELEASE_COLUMNS if c.startswith("is_")
]
_COUNTS = ", ".join(f"{{'check_name': '{check}', 'column_name': '{c}', 'n': {count}}}" for check, c, count in _CHECKS)
_WITHIN = "(19 * ({b}) < 20 * ({o}) AND 20 * ({o}) < 21 * ({b}))"

EXPLAIN_DRIFT_SQL = f"""
WITH a AS (
  SELECT id, CASE WHEN count(DISTINCT publication_year) = 1 AND count(publication_year) = count(*) THEN min(publication_year) END AS publication_year,
         CASE WHEN count(DISTINCT work_type) = 1 AND count(work_type) = count(*) THEN min(work_type) END AS work_type
  FROM works WHERE id IS NOT NULL GROUP BY id
), r AS (
  SELECT 0 AS side, * FROM ({WORK_METADATA_SQL}) UNION ALL SELECT 1, {', '.join(RELEASE_COLUMNS)} FROM released_metadata
), c AS (
  SELECT side, grouping(publication_year, work_type, cluster_id) AS free, publication_year, work_type, cluster_id, unnest([{_COUNTS}], recursive := true)
  FROM r LEFT JOIN a USING (id) GROUP BY GROUPING SETS ({', '.join(f"({', '.join(['side', *fixed])})" for k in range(4) for fixed in combinations(DIMENSIONS, k))})
), s AS (
  SELECT check_name, column_name, free, publication_year AS y, work_type AS t, cluster_id AS k,
         coalesce(sum(n) FILTER (side = 0), 0)::BIGINT AS o, coalesce(sum(n) FILTER (side = 1), 0)::BIGINT AS b
  FROM c GROUP BY ALL
), f AS (SELECT check_name, column_name, o AS ao, b AS ab FROM s WHERE free = 7 AND NOT {_WITHIN.format(o='o', b='b')}),
x AS (SELECT s.* FROM s JOIN f USING (check_name, column_name) WHERE free < 7 AND {_WITHIN.format(o='ao - o', b='ab - b')})
SELECT check_name, column_name, concat_ws(',', CASE WHEN free & 4 = 0 THEN 'publication_year' END, CASE WHEN free & 2 = 0 THEN 'work_type' END,
                                          CASE WHEN free & 1 = 0 THEN 'cluster_id' END), y, t, k, o, b
FROM x WHERE NOT EXISTS (
  SELECT 1 FROM x w WHERE w.check_name = x.check_name AND w.column_name = x.column_name AND w.free <> x.free AND w.free & x.free = x.free
    AND (w.free & 4 > 0 OR w.y IS NOT DISTINCT FROM x.y) AND (w.free & 2 > 0 OR w.t IS NOT DISTINCT FROM x.t)
    AND (w.free & 1 > 0 OR w.k IS NOT DISTINCT FROM x.k))
UNION ALL
SELECT check_name, column_name, '', NULL, NULL, NULL, ao, ab FROM f WHERE (check_name, column_name) NOT IN (SELECT (check_name, column_name) FROM x)
"""

CHECK_AGAINST_TREND_SQL = f"""
WITH h AS (SELECT snapshot_date AS d, unnest([{_COUNTS}], recursive := true) FROM past_releases GROUP BY snapshot_date),
o AS (SELECT unnest([{_COUNTS}], recursive := true) FROM ({WORK_METADATA_SQL})),
s AS (
  SELECT a.check_name, a.column_name, median((b.n - a.n) / (b.d - a.d)) AS slope
  FROM h a JOIN h b ON a.check_name = b.check_name AND a.column_name = b.column_name AND a.d < b.d GROUP BY ALL
), e AS (
  SELECT h.check_name, h.column_name,
         median(n + coalesce(slope, 0) * ((SELECT date_trunc('month', max(d) + INTERVAL 1 MONTH)::DATE + {RELEASE_DAY - 1} FROM h) - d)) AS expected
  FROM h LEFT JOIN s USING (check_name, column_name) GROUP BY ALL
)
SELECT check_name, column_name, n, expected, coalesce(n > 0.95 * expected AND n < 1.05 * expected, false)
FROM o LEFT JOIN e USING (check_name, column_name)
"""
