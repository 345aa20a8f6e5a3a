"""Texts as ids of a SentencePiece model, and back.

The model writes every space as a marker.  If no piece of its vocabulary
goes on with a marker after another character, no piece can reach from one
marked word into the next, and each word is segmented alike wherever it stands.
So every task takes its texts apart, in blocks of bounded size, into a table of
distinct words and the places of the texts in that table.  Each distinct word is
segmented once, and its ids are joined back by place.  Nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from worksmith.llm.words import bounded_texts

MARKER = "▁"
BLOCK_BYTES = 1 << 24
DECODED_IDS = 1 << 16

_SPACE, _NOTHING = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())

MODEL_FILE = "piece_bpe_32k.model"


@cache
def processor(model: bytes) -> SentencePieceProcessor:
    """The processor of a serialized model, loaded once per Python process."""
    return SentencePieceProcessor(model_proto=model)


def require_separate_words(model: bytes) -> None:
    """Raise ``ValueError`` if the model could treat a marked word differently within a text."""
    pieces = processor(model)
    for k in range(len(pieces)):
        if MARKER in pieces.id_to_piece(k).lstrip(MARKER):
            raise ValueError(f"piece {k} holds a marker behind another character")
    probe = "  ﬁ  Å　Á "
    if pieces.normalize(probe) != MARKER + probe.replace(" ", MARKER):
        raise ValueError("the model must only mark spaces and put one in front of a text")


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The marked words of ``texts``, with a space for each marker, and how many there are before each text ends.

    Every text must be empty or begin with the space that stands for the first marker.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    begins = data == 32
    begins[1:] &= data[:-1] != 32
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    bounds = pa.py_buffer(np.append(starts, len(data)))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(np.ascontiguousarray(data))])
    return words, np.searchsorted(starts, offsets[1:])


def _blocks(column: pa.Array) -> Iterator[tuple[int, pa.ListArray, pa.Array]]:
    """``(first row, places of each text's words, distinct words)``; a long text is a block of its own, read in pieces."""
    low, ends, coded = 0, np.zeros(0, np.int64), []

    def block() -> tuple[int, pa.ListArray, pa.Array]:
        merged = pa.concat_arrays([piece.dictionary for piece in coded]).dictionary_encode()
        shift = np.cumsum([0, *(len(piece.dictionary) for piece in coded)])
        places = pa.concat_arrays([merged.indices.take(pc.add(piece.indices, int(by))) for piece, by in zip(coded, shift, strict=False)])
        return low, pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), places), merged.dictionary.cast(pa.binary())

    for first, goes_on, texts in bounded_texts(column, b" ", BLOCK_BYTES):
        texts = pc.replace_substring(texts, MARKER, " ")
        if not goes_on:
            if coded:
                yield block()
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(_SPACE, texts, _NOTHING))
            low, coded = first, []
        words, more = marked_words(texts)
        ends = more + ends[-1] if goes_on else more
        coded.append(words.dictionary_encode())
    if coded:
        yield block()


def _encoder(model: bytes) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(model)
        marker_only = pieces.encode("x ")[len(pieces.encode("x")) :]
        for batch in batches:
            for low, places, words in _blocks(batch.column("text")):
                found = pieces.encode([word[1:].decode() for word in words.to_pylist()], num_threads=1)
                ids = pa.array([x or marker_only for x in found], pa.list_(pa.int32())).take(places.flatten())
                ends = np.append(0, np.cumsum(np.asarray(pc.list_value_length(ids))))
                bounds = pa.array(ends[np.asarray(places.offsets)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").slice(low, len(places)), pa.ListArray.from_arrays(bounds, ids.flatten())],
                    names=["document", "ids"],
                )

    return encode


def encode_texts(documents: DataFrame, model: bytes, keep: list[str]) -> DataFrame:
    """The piece ids of every row of ``documents``, which has a string column ``text``.

    The result has a struct ``document`` of the columns named by ``keep`` and
    the array ``ids``, without ids for begin and end.  An empty or NULL text has
    no ids, and repeated rows stay.
    """
    require_separate_words(model)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), "text")
    return rows.mapInArrow(_encoder(model), T.StructType([rows.schema["document"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_parts(ids: np.ndarray, pieces: SentencePieceProcessor) -> Iterator[str]:
    """The text behind ``ids``, in parts of about ``DECODED_IDS`` ids that end before a marked piece."""
    guard = pieces.encode("x")
    skip = 0
    while len(ids):
        end = DECODED_IDS
        while end < len(ids) and not pieces.id_to_piece(int(ids[end])).startswith(MARKER):
            end += 1
        part = ids[:end].tolist()
        yield pieces.decode(guard + part)[1:] if skip else pieces.decode(part)
        ids, skip = ids[end:], 1


def _digester(model: bytes) -> Callable:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(model)
        for batch in batches:
            rows = []
            for ids in batch.column("ids"):
                ids = np.asarray(ids.values, dtype="<u4")
                of_ids, of_text = hashlib.sha256(), hashlib.sha256()
                for part in ([pieces.bos_id()], ids, [pieces.eos_id()]):
                    of_ids.update(np.asarray(part, dtype="<u4"))
                for part in decode_parts(ids, pieces):
                    of_text.update(part.encode())
                rows.append({"n_tokens": len(ids) + 2, "ids_sha256": of_ids.hexdigest(), "decoded_sha256": of_text.hexdigest()})
            made = pa.Table.from_pylist(rows, schema=pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), *(c.combine_chunks() for c in made.columns)], names=["document", *made.column_names]
            )

    return digest


def encoding_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Per row of :func:`encode_texts`, digests of its ids between those for begin and end, and of the text decoded from them."""
    schema = T.StructType([encoded.schema["document"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])
    return encoded.mapInArrow(_digester(model), schema)


def read_model(folder: str | None = None) -> bytes:
    """The serialized model in ``folder``, which defaults to the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many ids its text has, and digests of the ids and of the text decoded from them."""
    model = read_model()
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model, ["doc_id"])
    return encoding_digests(encoded, model).select("document.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
