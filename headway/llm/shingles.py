"""Word shingles of whole texts as sorted arrays of distinct 64-bit hashes.

Words are maximal runs of bytes other than ASCII white space, with A-Z lower-
cased. All words of a slice of texts are hashed together from one running sum
over its bytes, so the cost per byte is a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; one longer text is a slice of its own.
SLICE_BYTES = 1 << 19

# An odd multiplier and its inverse modulo 2**64, for the running word hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (an invertible finaliser of shifts and products)."""
    x = np.asarray(values, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = np.arange(256, dtype=np.uint64)
_LOWERED = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + np.uint64(32), _CODES)
_BYTE_VALUES = mix(_LOWERED + np.uint64(1))
_IS_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
_POSITION_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_powers = {}


def _running_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers.get("size", 0) < size:
        length = max(size, SLICE_BYTES)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            column = np.full(length, factor, dtype=np.uint64)
            column[0] = 1
            _powers[name] = np.multiply.accumulate(column)
        _powers["size"] = length
    return _powers["up"], _powers["down"]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text column and the offsets of its rows;
    NULL counts as empty."""
    column = texts.fill_null("").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return body, ends


def _word_hashes(body: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``body`` and where they start; texts begin at
    ``begins``, and no word crosses such a place."""
    space = _IS_SPACE[body]
    edge = np.zeros(len(body) + 1, dtype=bool)
    edge[begins] = True
    edge[-1] = True
    after_gap = np.empty(len(body), dtype=bool)
    after_gap[0] = True
    after_gap[1:] = space[:-1] | edge[1:-1]
    before_gap = np.empty(len(body), dtype=bool)
    before_gap[-1] = True
    before_gap[:-1] = space[1:] | edge[1:-1]
    starts = np.flatnonzero(~space & after_gap)
    ends = np.flatnonzero(~space & before_gap) + 1
    up, down = _running_powers(len(body))
    sums = np.zeros(len(body) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[body] * up[: len(body)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    first = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return ordered[first]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``words`` words as sorted
    hashes. A text with fewer words gives one shingle of them all; a text
    without words gives an empty array."""
    body, ends = text_buffers(texts)
    row = 0
    while row < len(ends) - 1:
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, side="right")) - 1)
        begins = ends[row : last + 1] - ends[row]
        piece = body[ends[row] : ends[last]]
        if len(piece) == 0:
            hashes, starts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        else:
            hashes, starts = _word_hashes(piece, begins[begins < len(piece)])
        joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for place in range(words):
            joined += hashes[place : place + len(joined)] * _POSITION_FACTORS[place]
        joined = mix(joined)
        bounds = np.searchsorted(starts, begins)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            count = high - low
            if count >= words:
                yield _distinct(joined[low : high - words + 1])
            elif count:
                whole = (hashes[low:high] * _POSITION_FACTORS[:count]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(count)], dtype=np.uint64))
            else:
                yield hashes[:0]
        row = last


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set; equal sets have equal names."""
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])
