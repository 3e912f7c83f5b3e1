"""Words and shingles of Arrow text columns, computed on the UTF-8 bytes with numpy.

Words are runs of bytes outside a separator table. Separators are ASCII, so the
bytes of other characters always belong to words. A column is taken in slices of
a few megabytes, so memory follows the slice or the one longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

# Space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = True
for _low, _high in ((48, 57), (65, 90), (97, 122)):
    NOT_ALPHANUMERIC[_low : _high + 1] = False

AS_WRITTEN = np.arange(256, dtype=np.uint8)
LOWER = AS_WRITTEN.copy()
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA5CB9243F0AEFB15), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) of consecutive parts of a string column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, raw[at[row] : at[end]], (at[row : end + 1] - at[row]).astype(np.int64)
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which bytes belong to words, which begin one); no word crosses a row."""
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return inside, begins


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, letters: np.ndarray = LOWER,
) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of each word, bounds of each row's words); `letters` maps bytes before they are read."""
    inside, begins = word_starts(data, offsets, separators)
    bounds = np.concatenate(([0], np.cumsum(begins)))[offsets]
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    first = np.flatnonzero(begins[at])
    length = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, length)
    powers = np.cumprod(np.full(int(length.max()), _BASE, np.uint64))
    terms = (letters[data[at]].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(terms, first)), bounds


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct `width`-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as the one shingle; a
    text without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets, WHITE_SPACE)
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs = mixed(runs * _STEP[0] + words[k : k + len(runs)] + _STEP[1])
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if hi - lo >= width:
                yield np.unique(runs[lo : hi - width + 1])
            elif hi > lo:
                short = np.full(1, hi - lo, np.uint64)
                for k in range(lo, hi):
                    short = mixed(short * _STEP[2] + words[k])
                yield short
            else:
                yield np.zeros(0, np.uint64)
