"""Vectorised hashing of the words and byte strings of Arrow text columns.

Python workers receive texts as Arrow buffers. The helpers here read those
buffers as numpy arrays, so a slice of many texts is hashed in a few passes
without a Python object per text or per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}
_symbols = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple]:
    """Cut a batch into runs of rows of about ``limit`` text bytes.

    Yields (rows, data, offsets): text ``i`` of ``rows`` is
    ``data[offsets[i]:offsets[i + 1]]``; a null text has no bytes. A text
    longer than ``limit`` is never cut: it forms a run of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        own = offsets[start : end + 1]
        yield batch.slice(start, end - start), data[own[0] : own[-1]], own - own[0]
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept between calls."""
    have = _powers[base]
    while len(have) < n:
        step = np.uint64(pow(base, len(have), 1 << 64))
        have = np.concatenate([have, have * step])
    _powers[base] = have
    return have[:n]


class StringHashes:
    """Hashes of arbitrary byte ranges of ``data`` after one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_symbols[data] * _power_table(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _power_table(_BASE_INVERSE, len(data) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``data[starts[i]:ends[i]]`` for every i."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def grams(self, width: int) -> np.ndarray:
        """The hash of every ``width``-byte string, by its start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n] + np.uint64(width))


def word_ranges(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple:
    """Maximal runs of word bytes, never across texts.

    Returns (starts, ends, first): words ``first[i]:first[i + 1]`` belong to
    text ``i``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, ASCII letters lower-cased, and the words' offsets by text."""
    starts, ends, first = word_ranges(data, offsets, is_word)
    return StringHashes(LOWER[data]).ranges(starts, ends), first


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words inside a text, with offsets by text.

    A text of fewer words, but not none, has its whole sequence as one
    shingle.
    """
    counts = np.diff(offsets)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], per_text)
    length = np.repeat(np.minimum(counts, width), per_text)
    value = length.astype(np.uint64)
    for i in range(width):
        more = length > i
        value = np.where(more, mix(value * np.uint64(_BASE) + words[np.where(more, at + i, 0)]), value) if len(words) else value
    return value, first


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` hashes, the position of the smallest, the rightmost of equals.

    Hashes are compared by their upper 40 bits.
    """
    found = np.empty(max(0, len(hashes) - window + 1), np.int64)
    mask = np.uint64((1 << 24) - 1)
    step = int(mask) + 1 - window
    for start in range(0, len(found), step):
        part = hashes[start : start + step + window - 1]
        # The low bits hold the position counted backwards, so the rightmost of equals is smallest.
        lowest = (part & ~mask) | (mask - np.arange(len(part), dtype=np.uint64))
        covered = 1
        while covered < window:
            more = min(covered, window - covered)
            lowest = np.minimum(lowest[:-more], lowest[more:])
            covered += more
        found[start : start + step] = start + (mask - (lowest & mask)).astype(np.int64)
    return found
