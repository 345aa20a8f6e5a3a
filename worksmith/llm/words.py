"""Words and word hashes of whole Arrow string columns, computed with numpy.

A column is taken in blocks of about a megabyte, so memory stays bounded
whatever the number of rows; the words of a block are found and hashed without
a Python loop over texts.  All positions are byte positions in UTF-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5


def lower_table() -> np.ndarray:
    """Byte map that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def alphanumeric_bytes() -> np.ndarray:
    """Which bytes belong to a word of digits, ASCII letters and non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[low:high] = True
    return table


def printed_bytes() -> np.ndarray:
    """Which bytes belong to a word that only white space ends."""
    table = np.ones(256, dtype=bool)
    table[9:14] = False
    table[32] = False
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct ``values``; quick where they consist of a few sorted runs."""
    values = np.sort(values, kind="stable")
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def random_words(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random 64-bit values."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


@cache
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and their inverses."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    out = []
    for base in (_MULTIPLIER, inverse):
        row = np.full(count, base, dtype=np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


@cache
def _byte_values() -> np.ndarray:
    return random_words(256, seed=7)[lower_table()]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows; a NULL text is empty.

    A block holds at least one row, so one long text makes one long block.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + block_bytes, side="right")) - 1
        high = min(n, max(low + 1, high))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def text_pieces(data: np.ndarray, separators: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """The bytes of one text in pieces of about ``block_bytes``, each cut before a byte that the map ``separators`` marks.

    Only a stretch without any makes a piece longer.  An empty text is one piece.
    """
    begin = 0
    while begin < len(data) or not begin:
        end = len(data)
        for at in range(begin + block_bytes, len(data), 4096):
            found = np.flatnonzero(separators[data[at : at + 4096]])
            if len(found):
                end = at + int(found[0])
                break
        yield data[begin:end]
        begin = max(end, 1)


def bounded_blocks(column: pa.Array, separators: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """``(first row, goes on, bytes, offsets)``: consecutive rows in blocks, and long texts in pieces.

    ``goes on`` marks a piece whose text began in the piece before it.  A NULL
    text is empty.
    """
    for low, _, data, offsets in text_blocks(column, block_bytes):
        if len(offsets) > 2:
            yield low, False, data, offsets
            continue
        for k, piece in enumerate(text_pieces(data, separators, block_bytes)):
            yield low, k > 0, piece, np.array([0, len(piece)])


def bounded_texts(column: pa.Array, separators: bytes, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, bool, pa.Array]]:
    """``(first row, goes on, texts)``: the blocks of :func:`bounded_blocks` as strings, cut before ASCII ``separators``."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    for low, goes_on, data, offsets in bounded_blocks(column, table, block_bytes):
        buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(np.ascontiguousarray(data))]
        yield low, goes_on, pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more entry than texts)."""
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased, from prefix sums of a polynomial hash."""
    out = np.empty(len(starts), dtype=np.uint64)
    power, inverse = powers(BLOCK_BYTES + 1)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = int(np.searchsorted(ends, base + BLOCK_BYTES, side="right"))
        if high <= low:
            word = lower_table()[data[base : ends[low]]].tobytes()
            out[low] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            low += 1
            continue
        piece = data[base : ends[high - 1]]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_byte_values()[piece] * power[: len(piece)], out=sums[1:])
        first, last = starts[low:high] - base, ends[low:high] - base
        out[low:high] = mix((sums[last] - sums[first]) * inverse[first])
        low = high
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of a block of texts, and the index of each text's first word (one more entry than texts).

    One long text is read in pieces, so that little more than the hashes is held.
    """
    if len(offsets) > 2:
        starts, ends, first = find_words(data, offsets, word_bytes)
        return hash_words(data, starts, ends), first
    found = []
    for piece in text_pieces(data, ~word_bytes):
        starts, ends, _ = find_words(piece, np.array([0, len(piece)]), word_bytes)
        found.append(hash_words(piece, starts, ends))
    words = np.concatenate(found)
    return words, np.array([0, len(words)])


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, by the run's first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    factors = random_words(length, seed=11) | np.uint64(1)
    total = np.full(count, np.uint64(length))
    for k in range(length):
        total += words[k : k + count] * factors[k]
    return mix(total)


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps that cover the same positions."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out
