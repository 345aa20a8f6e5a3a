"""Spelling variants of words, found through an index of variable-length grams.

A word between two end marks is taken apart into one gram per position.  Grams
start with two characters and grow while they are on a short list of frequent
ones, so common beginnings are told apart and rare ones stay short.

A gram depends on its own characters only.  One edit can therefore change no
more grams than cover the place of the edit, and the largest such number over
a word bounds how many of its grams a neighbour may lack.  Two words that are one
edit apart then share two grams even among the few rarest of each.  Lists of
words are merged on such pairs of grams, and what they have in common is
verified by the edit distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksmith.llm.groups import in_cells
from worksmith.llm.storage import stored
from worksmith.llm.words import bounded_texts

LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_FACTOR = 5

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
SHARED_GRAMS = 2
# A gram is frequent if it makes up more than one in so many of all grams; no more than that can be.
FREQUENT_SHARE = 4096
LIST_SIZES = 1 << 16
PART_SIZE = 4096
BLOCK_BYTES = 1 << 21

NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def count_words(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: how often each word occurs in all ``texts`` (text).

    Words are the longest runs of A to Z and the letters from U+00C0 to U+00FF,
    with A to Z in lower case.  Shorter and rarer ones are left out, and a
    NULL text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, part in bounded_texts(batch.column("text"), NOT_LETTERS, BLOCK_BYTES):
                words = pc.list_flatten(pc.split_pattern_regex(pc.ascii_lower(part), pattern="[^a-zÀ-ÿ]+"))
                counts = words.filter(pc.greater_equal(pc.utf8_length(words), least_letters)).value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], names=["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def grams(word: str, frequent: set[str]) -> list[tuple[int, str]]:
    """``(position, gram)`` of the marked ``word`` for every position but the last."""
    marked = f"^{word}$"
    found = []
    for at in range(len(marked) - SHORTEST_GRAM + 1):
        end = at + SHORTEST_GRAM
        while end < min(at + LONGEST_GRAM, len(marked)) and marked[at:end] in frequent:
            end += 1
        found.append((at, marked[at:end]))
    return found


def most_affected(found: list[tuple[int, str]]) -> int:
    """How many of a word's grams a single edit can change at most."""
    covering = Counter(place for at, gram in found for place in range(at, at + len(gram)))
    return max(covering.values())


def signatures(word: str, frequent: set[str], list_sizes: np.ndarray) -> list[str]:
    """Pairs of the word's rarest grams, of which every word one edit away has at least one as well.

    A gram that occurs again in the word counts as another gram.
    """
    found, seen, rated = grams(word, frequent), Counter(), []
    for _, gram in found:
        rated.append((int(list_sizes[crc32(gram.encode()) % LIST_SIZES]), f"{gram}{seen[gram]}"))
        seen[gram] += 1
    rarest = sorted(rated)[: most_affected(found) + SHARED_GRAMS]
    return ["".join(pair) for pair in combinations([gram for _, gram in rarest], SHARED_GRAMS)]


def _frequent_grams(words: DataFrame) -> set[str]:
    """The grams that may grow: those shorter than the longest that are frequent over all distinct words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [f"^{word}$" for word in batch.column("word").to_pylist()]
            counts = Counter(
                word[at : at + size] for size in range(SHORTEST_GRAM, LONGEST_GRAM) for word in marked for at in range(len(word) - size + 1)
            )
            yield pa.RecordBatch.from_pydict({"gram": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counts = stored(words.mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return {gram for gram, in counts.where(F.col("n") * FREQUENT_SHARE > total).select("gram").collect()}


def _list_sizes(words: DataFrame, frequent: set[str]) -> np.ndarray:
    """About how many words hold a gram, by a hash of the gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(LIST_SIZES, dtype=np.int64)
        for batch in batches:
            of = Counter(gram for word in batch.column("word").to_pylist() for _, gram in grams(word, frequent))
            np.add.at(sizes, [crc32(gram.encode()) % LIST_SIZES for gram in of], list(of.values()))
        seen = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sizes[seen])], names=["place", "n"])

    sizes = np.zeros(LIST_SIZES, dtype=np.int64)
    for place, n in words.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        sizes[place] = n
    return sizes


def _indexer(frequent: set[str], list_sizes: np.ndarray) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            letters = [sum({1 << (ord(c) % 63) for c in word}) for word in words]
            keys = [signatures(word, frequent, list_sizes) for word in words]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["word", "n"]).columns, pa.array(letters, pa.int64()), pa.array(keys, pa.list_(pa.string()))],
                names=["word", "n", "letters", "keys"],
            )

    return index


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every two ``words`` (word, n) that differ by one character inserted, deleted or replaced.

    ``words`` holds each word once; words of fewer than five characters have
    too few grams for the index and raise ``ValueError``.  Both directions of a
    pair are listed.
    """
    if not words.where(F.length("word") < LONGEST_GRAM + SHARED_GRAMS - 1).isEmpty():
        raise ValueError(f"words need at least {LONGEST_GRAM + SHARED_GRAMS - 1} characters")
    frequent = _frequent_grams(words.select("word"))
    indexed = words.select("word", "n").mapInArrow(
        _indexer(frequent, _list_sizes(words.select("word"), frequent)), "word string, n long, letters long, keys array<string>"
    )
    lists = indexed.select("word", "n", "letters", F.explode("keys").alias("key")).withColumn("key", F.xxhash64("key"))
    cells = in_cells(lists, ("key",), ["word"], PART_SIZE)
    one, two = cells.alias("one"), cells.alias("two")
    within = (F.col("one.cell_a") == F.col("one.cell_b")) & (F.col("one.word") < F.col("two.word"))
    across = (F.col("one.part") == F.col("one.cell_a")) & (F.col("two.part") == F.col("one.cell_b")) & (F.col("one.part") < F.col("two.part"))
    sides = F.struct("one.word", "one.n"), F.struct("two.word", "two.n")
    pairs = stored(
        one.join(
            two,
            (F.col("one.key") == F.col("two.key")) & (F.col("one.cell_a") == F.col("two.cell_a")) & (F.col("one.cell_b") == F.col("two.cell_b"))
            # One edit changes no more than two kinds of letters.
            & (F.bit_count(F.col("one.letters").bitwiseXOR(F.col("two.letters"))) <= 2)
            & (within | across) & (F.levenshtein("one.word", "two.word", 1) == 1),
        )
        .select(F.least(*sides).alias("a"), F.greatest(*sides).alias("b")).distinct(),
        "near-words",
    )
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the ``forms`` (word, form) of each word lead in the end.

    Every round doubles the steps taken.  A form is several times as frequent
    as its word, so no chain is long and none runs in a circle.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "form-steps")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "form-steps")


def spelling_forms(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """The usual form of each of ``words`` (word, n), which holds each word once.

    ``form`` is the most frequent word that differs by one character (the first
    by code point among equals), if it is at least ``factor`` times as frequent,
    else NULL.  ``root`` follows forms to the last, and is the word itself without
    one.  ``n_near`` counts the words that differ by one character, and
    ``form_n`` is the form's frequency.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best")
    )
    usual = -F.col("best.minus_n") >= factor * F.col("n")
    found = stored(
        best.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n")),
        "usual-forms",
    )
    roots = _roots(found.where("form is not null"))
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
