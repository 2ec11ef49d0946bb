"""Vectorised work on the UTF-8 bytes of Arrow string columns.

A batch's texts lie in one buffer, so words and byte windows of many documents
are found and hashed with a few numpy passes instead of one Python call per
word. All functions treat NULL as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes (one longer text is a slice of its own).
SLICE_BYTES = 1 << 19

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=_U64) * _U64(2) + _U64(1)

LOWER = np.arange(256)
LOWER[ord("A"): ord("Z") + 1] += 32
_FOLDED_SYMBOLS = _SYMBOLS[LOWER]


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first: last + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """Words of several texts: text ``i`` holds the words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The index of the first text, the bytes and the text offsets of each slice of a string column."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1)
        yield low, data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED) -> Words:
    """All words; a word never runs from one text into the next."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[offsets > 0] - 1
    ends[edges] = inside[edges]
    start = np.flatnonzero(begins)
    return Words(np.searchsorted(start, offsets), start, np.flatnonzero(ends) + 1)


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=_U64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table[:n]


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Polynomial hash of every prefix, from which ``span_hashes`` takes any span's hash."""
    out = np.zeros(len(data) + 1, dtype=_U64)
    symbols = (_FOLDED_SYMBOLS if fold_case else _SYMBOLS)[data]
    symbols *= _power_table(_BASE, len(data))
    np.cumsum(symbols, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start, end) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)``; equal bytes give equal hashes wherever they lie."""
    return mix((prefix[end] - prefix[start]) * _power_table(_BASE_INVERSE, len(prefix))[start])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any of their bits can serve as a hash."""
    values = values ^ (values >> _U64(30))
    values *= _U64(0xBF58476D1CE4E5B9)
    values ^= values >> _U64(27)
    values *= _U64(0x94D049BB133111EB)
    values ^= values >> _U64(31)
    return values


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Hashes of words without regard to the case of A-Z."""
    return span_hashes(prefix_hashes(data, fold_case=True), words.start, words.end)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the text each belongs to.

    A text with fewer words, but not none, gives its whole word sequence as one shingle.
    """
    n = np.diff(first)
    text_of = np.repeat(np.arange(len(n)), n)
    out = hashes.copy()
    long_enough = np.arange(len(hashes)) + size <= first[1:][text_of]
    factor = _U64(_BASE)
    for step in range(1, size):
        out[: len(out) - step] = out[: len(out) - step] * factor + hashes[step:]
    whole = np.flatnonzero((n > 0) & (n < size))
    out = mix(out)
    for text in whole:
        value = hashes[first[text]: first[text] + 1].copy()
        for other in hashes[first[text] + 1: first[text + 1]]:
            value = value * factor + other
        out[first[text]] = mix(value + _U64(int(n[text])))[0]
    long_enough[first[whole]] = True
    return out[long_enough], text_of[long_enough]
