"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``
after lower-casing ``A-Z``; UTF-8 bytes of other characters never collide with
those bytes, so working on bytes equals working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# One random 64-bit value for each byte; upper-case letters share those of lower-case ones.
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Texts are taken together until they reach about so many bytes.
SLICE_BYTES = 1 << 20
#: Texts that are looked at together.
SLICE_ROWS = 1000


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others (a bijection)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(_BASE_INVERSE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column laid end to end, and where each text starts (one more entry: the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``SLICE_BYTES``: first row, end row, bytes, starts."""
    for row in range(0, len(texts), SLICE_ROWS):
        # Few rows at a time, since their bytes are copied.
        data, starts = text_bytes(texts.slice(row, SLICE_ROWS))
        first, count = 0, len(starts) - 1
        while first < count:
            end = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1)
            yield row + first, row + end, data[starts[first] : starts[end]], starts[first : end + 1] - starts[first]
            first = end


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in ``data``, and the index of each text's first word (one more entry: the count)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    fresh = starts[:-1][starts[:-1] < len(data)]
    begins[fresh] = inside[fresh]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = starts[1:][starts[1:] > 0] - 1
    ends[last] = inside[last]
    word_starts = np.flatnonzero(begins)
    return word_starts, np.flatnonzero(ends) + 1, np.searchsorted(word_starts, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each text's first word (one more entry: the count)."""
    begins, ends, first_word = word_bounds(data, starts)
    if not len(begins):
        return np.zeros(0, np.uint64), first_word
    size = max(SLICE_BYTES * 2, 1 << int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins]), first_word
