"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that belong to words: anything but white space, or only digits, letters and non-ASCII.
NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_MIX = np.random.default_rng(20240229)
_CODES = _MIX.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z hash like a-z
_CASED = _MIX.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Words(NamedTuple):
    """One entry per word: hash, row of the column, first and last + 1 byte in the row's text."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers; made anew each time, as a worker process would keep them for its whole life."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps, out=steps)


def slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``max_bytes`` each, nulls as empty texts.

    The arrays that ``words`` makes are about forty times as large as a part.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset + 1:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        start = ends[at - 1] if at else np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
        to = max(at + 1, int(np.searchsorted(ends, start + max_bytes, "right")))
        yield texts.slice(at, to - at)
        at = to


def words(texts: pa.Array, word_bytes: np.ndarray, cased: bool = False, last: int = 0) -> Words:
    """The words of a column from ``slices``: maximal runs of ``word_bytes``.

    A-Z count as a-z unless ``cased``; with ``last`` only that many bytes at a
    word's end are hashed.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = offsets[0]
    if offsets[-1] == first:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:offsets[-1]]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cuts = offsets - first
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    at = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    starts[at] = inside[1:-1][at]
    ends[at - 1] = inside[1:-1][at - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CASED if cased else _CODES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    begin = np.maximum(start, end - last) if last else start
    value = mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(data))[begin] + (end - begin).astype(np.uint64))
    row = np.searchsorted(cuts, start, "right") - 1
    return Words(value, row, start - cuts[row], end - cuts[row])


def rows_between(row: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` rows starts in the word arrays, and their end."""
    return np.searchsorted(row, np.arange(n + 1))
