"""Whole batches of texts as flat arrays of words.

The operators on text read Arrow batches and work on their UTF-8 buffers with
numpy: white space is found once for all texts of a batch, every word gets a
64-bit hash, and the result is three flat arrays instead of millions of Python
strings. Memory follows the size of one piece (a few megabytes of text, or one
longer text), never that of a partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters; bytes of other characters count as letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes[bounds[i]:bounds[i + 1]]`` are
    those of text ``i``; ``starts`` and ``ends`` are byte offsets in ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_up, _down = _powers(_BASE, 1), _powers(_BASE_INVERSE, 1)


class SpanHashes:
    """64-bit hashes of any spans of a sequence, from one running sum."""

    def __init__(self, codes: np.ndarray) -> None:
        """``codes``: one random-looking 64-bit value for each element."""
        global _up, _down
        if len(_up) < len(codes) + 1:
            size = max(len(codes) + 1, PIECE_BYTES)
            _up, _down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _up[: len(codes)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]`` of bytes."""
    return SpanHashes(_BYTE_CODE[data])(starts, ends)


def text_pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``most`` bytes:
    first row, end row, their UTF-8 bytes, and each text's bounds in them.
    A NULL reads as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def split_words(data: np.ndarray, text_bounds: np.ndarray, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Maximal runs without the bytes that ``gaps`` marks (ASCII white space),
    text by text; ``lower`` folds A-Z."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    # A word also ends where its text does.
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    filled = text_bounds[:-1][text_bounds[:-1] < text_bounds[1:]]
    begins[filled] = inside[filled + 1]
    before = filled[filled > 0] - 1
    stops[before] = inside[before + 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, text_bounds)
    return Words(data, text_bounds, bounds, starts, ends, span_hashes(data, starts, ends))


def word_pieces(
    texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE
) -> Iterator[tuple[int, int, Words]]:
    """``split_words`` of every piece of a string column, with its row range."""
    for first, end, data, bounds in text_pieces(texts):
        yield first, end, split_words(data, bounds, lower, gaps)


def window_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within each text, and each text's
    bounds in them. A text of fewer words, but not none, has one run: all."""
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    runs = np.zeros(max(len(h) - n + 1, 0), np.uint64)
    for k in range(n):
        runs += h[k : k + len(runs)] * _PLACE[k]
    first = np.repeat(bounds[:-1] - out_bounds[:-1], sizes)
    at = first + np.arange(out_bounds[-1])
    out = runs[np.minimum(at, max(len(runs) - 1, 0))] if len(runs) else np.zeros(len(at), np.uint64)
    for text in np.flatnonzero((counts > 0) & (counts < n)):
        few = h[bounds[text] : bounds[text + 1]]
        out[out_bounds[text]] = (few * _PLACE[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
    return mix(out), out_bounds


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run ``values[bounds[i]:bounds[i + 1]]``, which may be empty."""
    running = np.zeros((len(values) + 1, *values.shape[1:]), values.dtype)
    np.cumsum(values, axis=0, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


@cache
def _letters() -> np.ndarray:
    """For each code point, its lower-case letter; 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def letter_words(data: np.ndarray, text_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters in any script: the lower-cased code points of the
    texts, where each run starts and ends, and each text's bounds in the runs."""
    points = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    places = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[text_bounds]
    inside = np.zeros(len(points) + 1, bool)
    inside[:-1] = points > 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = places[(places > 0) & (places < len(points))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return points, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, places)
