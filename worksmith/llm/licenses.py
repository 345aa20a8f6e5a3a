"""License statements in texts, found by ordered signature rules.

The words of each text are joined by single spaces.  Most texts state no license
and are passed over because no phrase of a short list occurs in them.  The others
are lower-cased, and each rule whose keyword occurs is applied to them.  Overlapping detections are resolved by
containment: a detection inside the interval of one that is at least as sure,
and comes first in the order of rules where both are equal, is suppressed, and
so is a vaguer one around it.  The base phrases neither suppress nor are suppressed.

Everything is column expressions, evaluated row by row without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksmith.llm.license_rules import BASE_PHRASES, IDENTIFIER, NOTICE, license_rules

# Whatever a rule or phrase matches holds one of these.
GATE = (
    "licenc", "licens", "copyright", "gpl", "spdx", "cc0", "creative commons", "clause bsd", "cddl", "cc by", "public domain", "cecill",
    "permission notice", "permission is", "permission to", "open source", "unicode terms", "mit no", "mulan", "endorse or",
    "advertising materials", "misrepresented",
)

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _stated(words: Column) -> Column:
    """The rules that match ``words``, the base phrases first.

    Every rule is tested by a condition of its own, with its pattern as a
    constant, so that Spark compiles the pattern once and not for every text.
    """
    base = [(label, phrase.split()[0], phrase, NOTICE, True) for label, phrase in BASE_PHRASES]
    rows = base + [(*rule, False) for rule in license_rules()]
    found = []
    for k, (label, keyword, words_of_rule, sureness, is_base) in enumerate(rows):
        pattern = f"(?<= )(?:{words_of_rule})(?= )"
        rule = F.struct(
            F.lit(k).alias("rank"), F.lit(label).alias("label"), F.lit(pattern).alias("pattern"),
            F.lit(sureness).alias("sureness"), F.lit(is_base).alias("base"),
        )
        found.append(F.when(F.contains(words, F.lit(keyword)) & words.rlike(pattern), rule))
    return F.array_compact(F.array(*found))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """A struct per match of ``rule``, with its first word and the word after its last.

    The text before a match consists of the pieces between earlier matches and
    those matches; the spaces in it number its words.
    """
    pieces = F.transform(F.split(words, rule["pattern"]), _spaces)
    matches = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), _spaces)
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["0"]
        place = F.struct(begin.alias("start"), (begin + match["1"] + 1).alias("end"))
        return F.struct((begin + match["1"]).alias("at"), F.concat(state["found"], F.array(place)).alias("found"))

    paired = F.zip_with(F.slice(pieces, F.lit(1), F.size(matches)), matches, lambda a, b: F.struct(a.alias("0"), b.alias("1")))
    found = F.aggregate(paired, start, step, lambda state: state["found"])
    return F.transform(
        found,
        lambda place: F.struct(
            place["start"].alias("start"), (-place["end"]).alias("minus_end"), (-rule["sureness"]).alias("minus_sureness"),
            rule["rank"].alias("rank"), rule["label"].alias("label"), rule["base"].alias("base"),
        ),
    )


def _kept(detections: Column) -> Column:
    """The detections that no other suppresses, from an array sorted by start, then by falling end.

    A container always comes earlier in that order, so it is enough to know
    how far the detections seen so far reach, for each least sureness.
    """
    levels = range(1, IDENTIFIER + 1)
    start = F.struct(F.array(*[F.lit(-1) for _ in levels]).alias("reach"), F.slice(detections, 1, 0).alias("kept"))

    def step(state: Column, one: Column) -> Column:
        inside = F.element_at(state["reach"], -one["minus_sureness"]) >= -one["minus_end"]
        reach = F.transform(
            state["reach"],
            lambda end, k: F.when(~one["base"] & (k < -one["minus_sureness"]), F.greatest(end, -one["minus_end"])).otherwise(end),
        )
        kept = F.when(inside & ~one["base"], state["kept"]).otherwise(F.concat(state["kept"], F.array(one)))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    return F.aggregate(detections, start, step, lambda state: state["kept"])


def _told(detections: Column) -> Column:
    """The detections that hold no surer one, from an array in the order of :func:`_kept`.

    Read backwards, whatever lies inside a detection comes before it.
    """
    never = 2**31 - 1
    levels = range(1, IDENTIFIER + 1)
    start = F.struct(F.array(*[F.lit(never) for _ in levels]).alias("ends"), F.slice(detections, 1, 0).alias("told"))

    def step(state: Column, one: Column) -> Column:
        vague = F.element_at(state["ends"], -one["minus_sureness"]) <= -one["minus_end"]
        ends = F.transform(
            state["ends"],
            lambda end, k: F.when(
                ~one["base"] & (k + 1 < -one["minus_sureness"]), F.least(end, -one["minus_end"])
            ).otherwise(end),
        )
        told = F.when(vague & ~one["base"], state["told"]).otherwise(F.concat(F.array(one), state["told"]))
        return F.struct(ends.alias("ends"), told.alias("told"))

    return F.aggregate(F.reverse(detections), start, step, lambda state: state["told"])


def license_statements(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words`` and ``licenses``, the kept detections of each ``text`` in order.

    A detection has its ``label``, ``start`` and ``end`` in words (from 0, end
    exclusive), ``sureness`` from 1 to 4, and ``base`` for the phrases that
    count by themselves, which are never suppressed.  The array is empty for a
    NULL text; columns called ``n_words`` or ``licenses`` are replaced.
    """
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _BETWEEN, " ")), F.lit(" "))
    gate = reduce(or_, [F.contains("__lower", F.lit(phrase)) for phrase in GATE])
    words = F.when(gate, F.translate("__plain", _UPPER, _LOWER))
    n_words = F.when(F.trim("__plain") == "", 0).otherwise(_spaces(F.col("__plain")) - 1)
    stated = F.when(F.col("__words").isNotNull(), _stated(F.col("__words")))
    detections = F.array_sort(F.flatten(F.transform("__stated", lambda rule: _places(F.col("__words"), rule))))
    licenses = F.transform(
        _told(F.col("__kept")),
        lambda one: F.struct(
            one["label"].alias("label"), one["start"].cast("long").alias("start"), (-one["minus_end"]).cast("long").alias("end"),
            (-one["minus_sureness"]).alias("sureness"), one["base"].alias("base"),
        ),
    )
    empty = F.array().cast("array<struct<label:string,start:bigint,end:bigint,sureness:int,base:boolean>>")
    return (
        documents.withColumn("__plain", plain).withColumn("__lower", F.lower("__plain")).withColumn("__words", words)
        .withColumn("n_words", n_words.cast("long")).withColumn("__stated", stated).withColumn("__detections", detections)
        .withColumn("__kept", _kept(F.col("__detections"))).withColumn("licenses", F.coalesce(licenses, empty))
        .drop("__plain", "__lower", "__words", "__stated", "__detections", "__kept")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its word count, the places of the base phrases and all license labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.filter("licenses", lambda one: one["base"])
    starts = F.transform("base", lambda one: one["start"])

    def labels(found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda one: one["label"]))), ",")

    sureness = F.coalesce(F.array_max(F.transform("licenses", lambda one: one["sureness"])), F.lit(0))
    return license_statements(documents).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("base").alias("base_labels"), labels("licenses").alias("labels"),
        (sureness / IDENTIFIER).alias("score"),
    )
