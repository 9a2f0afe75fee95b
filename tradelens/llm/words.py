"""Hashes of the words and word n-grams of whole text columns, in numpy.

Works on Arrow string columns, so no Python object is made per word.  Words
are runs of bytes other than ASCII white space, or other than the given
``space``; A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000

_U = np.uint64
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_VALUES = mix((np.arange(256, dtype=_U) + _U(1)) * _U(0x9E3779B97F4A7C15))
_BYTE = BYTE_VALUES[_FOLD]
_BYTE[_SPACE] = 0


def folded_values(space: np.ndarray) -> np.ndarray:
    """What each byte adds to a word's hash, when ``space`` says which bytes part words."""
    return np.where(space, _U(0), BYTE_VALUES[_FOLD])


SHAPES = 62
_LAST = np.full(256, 30, dtype=np.int64)
_LAST[97:123] = _LAST[65:91] = np.arange(26)
_LAST[48:58] = 26
_LAST[[ord("."), ord(",")]] = 27, 28
_LAST[128:] = 29


def text_slices(texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds within them) for runs of whole texts of a
    few MB each; a longer text is a run of its own.  Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + (size or SLICE_BYTES), side="right")) - 1)
        end = min(end, len(texts))
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_starts(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and the number of words before each row (one
    more entry than rows)."""
    space = space[data]
    before = np.ones(len(data) + 1, dtype=bool)
    before[1:] = space
    before[bounds] = True
    starts = np.flatnonzero(~space & before[:-1])
    return starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """A 64-bit hash of each word, from ``values`` of its bytes up to the next word."""
    if not len(starts):
        return np.zeros(0, _U)
    place = np.arange(starts[0], len(data))
    place -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, dtype=_U)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(values[data[starts[0]:]] * powers[place], starts - starts[0]))


def word_shapes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number below SHAPES for each word: its last character (a letter, a
    digit, a full stop, a comma or another one), and if it has any non-ASCII."""
    if not len(starts):
        return np.zeros(0, np.int64)
    last = starts + np.add.reduceat((~_SPACE[data]).astype(np.int64), starts) - 1
    wide = np.maximum.reduceat(data, starts) >= 128
    return _LAST[data[last]] * 2 + wide


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each row, sorted within the row, and
    the bounds of the rows.  A text of fewer words is one shingle; a text
    without words has none."""
    starts, first = word_starts(data, bounds)
    words = word_hashes(data, starts)
    n = np.diff(first)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    ends = np.append(0, np.cumsum(counts))
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - first[:-1], counts)
    left = np.repeat(first[1:], counts) - at
    out = np.zeros(len(at), dtype=_U)
    padded = np.append(words, np.zeros(size, _U))
    for j in range(size):
        out = np.where(left > j, mix(out * _U(0xD6E8FEB86659FD93) + padded[at + j] + _U(j + 1)), out)
    for a, b in zip(ends[:-1], ends[1:]):
        out[a:b].sort()
    row = np.repeat(np.arange(len(n)), counts)
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
    return out[keep], np.append(0, np.cumsum(np.bincount(row[keep], minlength=len(n))))
