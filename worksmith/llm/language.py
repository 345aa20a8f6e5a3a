"""Language of texts by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language, from one to
three bytes long, by falling frequency.  A text's own list is compared with each
profile by the out-of-place distance: how far each n-gram's rank is from its
rank in the profile, with the largest distance for one that the profile lacks.
The closest profile wins.
"""

from __future__ import annotations

from codecs import getincrementaldecoder
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksmith.llm.words import BLOCK_BYTES, lower_table, text_blocks

PROFILE_SIZE = 300
UNDETERMINED = "und"

_GRAM_BITS = np.uint64(24)
_GRAM_MASK = np.uint64((1 << 24) - 1)


_BOUNDARY = 1


def _symbols() -> np.ndarray:
    """Byte map in which letters keep their lower-case byte, and anything else in ASCII is a word boundary."""
    table = lower_table().astype(np.uint64)
    table[:97] = np.where(table[:97] >= 97, table[:97], _BOUNDARY)
    table[123:128] = _BOUNDARY
    return table


def gram_keys(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, begins: int) -> np.ndarray:
    """``owner`` of the text and n-gram, in one sorted integer for every n-gram that starts in the first ``begins`` bytes.

    An n-gram may begin or end with a word boundary but has a letter in all
    other places.
    """
    symbols = _symbols()[data]
    text = np.repeat(owner.astype(np.uint64), np.diff(offsets))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    place = np.arange(len(data))
    high = text << _GRAM_BITS
    letter = symbols != _BOUNDARY
    keys = [(high | symbols)[:begins][letter[:begins]]]
    if len(data) > 1:
        pair = (letter[:-1] | letter[1:]) & (place[:-1] + 2 <= ends[:-1])
        keys.append((high[:-1] | (symbols[:-1] << np.uint64(8)) | symbols[1:])[:begins][pair[:begins]])
    if len(data) > 2:
        triple = letter[1:-1] & (place[:-2] + 3 <= ends[:-2])
        keys.append((high[:-2] | (symbols[:-2] << np.uint64(16)) | (symbols[1:-1] << np.uint64(8)) | symbols[2:])[:begins][triple[:begins]])
    out = np.concatenate(keys)
    out.sort()
    return out


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted ``keys`` and how often each occurs, or the sum of its ``weights``."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    if weights is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def added(counts: tuple[np.ndarray, np.ndarray], more: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two results of :func:`counted` as one."""
    keys = np.concatenate((counts[0], more[0]))
    order = np.argsort(keys, kind="stable")
    return counted(keys[order], np.concatenate((counts[1], more[1]))[order])


def gram_counts(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of :func:`gram_keys` over a block of texts, and how often each occurs.

    One long text is read in pieces that share as many bytes as an n-gram needs beyond a cut.
    """
    counts = None
    for begin in range(0, max(len(data), 1), BLOCK_BYTES):
        piece = data[begin : begin + BLOCK_BYTES + 2]
        more = counted(gram_keys(piece, np.clip(offsets - begin, 0, len(piece)), owner, BLOCK_BYTES))
        counts = added(counts, more) if counts else more
    return counts


def _has_letter(data: np.ndarray) -> bool:
    decoder = getincrementaldecoder("utf-8")()
    return any(c.isalpha() for begin in range(0, len(data), BLOCK_BYTES) for c in decoder.decode(data[begin : begin + BLOCK_BYTES].tobytes()))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` over all texts of the partition."""
    names: dict[str, int] = {}
    total = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        owner = np.array([names.setdefault(name, len(names)) for name in batch.column("lang").to_pylist()], dtype=np.uint64)
        for low, high, data, offsets in text_blocks(batch.column("text")):
            total = added(total, gram_counts(data, offsets, owner[low:high]))
    keys, counts = total
    languages = pa.array(list(names), pa.string())
    yield pa.RecordBatch.from_arrays(
        [languages.take(pa.array(keys >> _GRAM_BITS)), pa.array((keys & _GRAM_MASK).astype(np.int64)), pa.array(counts)],
        names=["lang", "gram", "n"],
    )


class Profiles:
    """The rank of each n-gram in the profile of each language."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], dtype=np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1)
        for lang, gram, rank in rows:
            self.ranks[np.searchsorted(self.grams, np.uint64(gram)), self.languages.index(lang)] = rank

    def distances(self, text: np.ndarray, grams: np.ndarray, ranks: np.ndarray, texts: int) -> np.ndarray:
        """Per text and language, the mean out-of-place distance as a share of the largest one."""
        at = np.searchsorted(self.grams, grams)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != grams] = len(self.grams)
        profile = self.ranks[at]
        apart = np.where(profile < 0, PROFILE_SIZE, np.abs(profile - ranks[:, None]))
        many = np.maximum(np.bincount(text, minlength=texts), 1)
        return np.column_stack([
            np.bincount(text, apart[:, k], texts) / many / PROFILE_SIZE for k in range(len(self.languages))
        ])


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of every language in ``labelled`` (text, lang); rows with a NULL in either are ignored."""
    grams = labelled.select("lang", "text").dropna().mapInArrow(_count_grams, "lang string, gram long, n long")
    totals = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = totals.withColumn("rank", rank).where(F.col("rank") < PROFILE_SIZE).select("lang", "gram", "rank").collect()
    return Profiles([tuple(row) for row in rows])


def _top_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, gram, rank)`` of the most frequent n-grams of each text; ties go by the n-gram."""
    keys, counts = gram_counts(data, offsets, np.arange(len(offsets) - 1))
    text = (keys >> _GRAM_BITS).astype(np.int64)
    order = np.lexsort((keys, -counts, text))
    rank = np.arange(len(keys)) - np.searchsorted(text, text)
    top = rank < PROFILE_SIZE
    return text[top], (keys[order] & _GRAM_MASK)[top], rank[top]


def _predictor(profiles: Profiles) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.full(batch.num_rows, UNDETERMINED, dtype=object)
            scores = np.zeros(batch.num_rows)
            for low, high, data, offsets in text_blocks(batch.column("text")):
                if not profiles.languages:
                    break
                text, grams, ranks = _top_grams(data, offsets)
                distances = profiles.distances(text, grams, ranks, high - low)
                best = distances.argmin(axis=1)
                letters = np.zeros(high - low, dtype=bool)
                letters[text[grams < 128]] = True
                for k in np.setdiff1d(text, np.flatnonzero(letters)):
                    letters[k] = _has_letter(data[offsets[k] : offsets[k + 1]])
                known = np.flatnonzero(letters)
                names[low + known] = np.array(profiles.languages, dtype=object)[best[known]]
                scores[low + known] = 1 - distances[known, best[known]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(names, pa.string()), pa.array(scores)], names=["document", "lang_pred", "score"]
            )

    return predict


def identify_languages(documents: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """A struct ``document`` of the columns named by ``keep``, the language of its ``text`` and a score from 0 to 1.

    The language of a NULL text and of one without letters is ``und``, with a
    score of 0; so is every language when there are no profiles.
    """
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), "text")
    fields = [rows.schema["document"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return rows.mapInArrow(_predictor(profiles), T.StructType(fields))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that profiles aren't learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = learn_profiles(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, profiles, ["doc_id"]).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "lang_pred", "score"
    )
