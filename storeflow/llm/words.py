"""Vectorised word splitting and hashing over the UTF-8 buffer of an Arrow text column.

Words are found and hashed with numpy on the column's own bytes, so no Python string is made.
Upper-case A to Z count as lower case. Work proceeds in runs of rows of about ``RUN_BYTES``, which
bounds memory whatever the batch size; a longer text is a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

#: True for space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: True for every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_FACTOR = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_tables: list[np.ndarray] = []


def text_runs(column: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) of consecutive rows; a null text counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    _, positions, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.zeros(1, np.int64)
    if len(column):
        offsets = np.frombuffer(positions, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, text[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(text: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each row."""
    inside = ~separators[text]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(start, offsets))


def hashes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``text``; equal bytes have equal hashes wherever they stand.

    ``start`` and ``end`` must not decrease.
    """
    found = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + RUN_BYTES, "right")))
        base = start[i]
        piece = text[base:end[j - 1]]
        power, inverse = _powers(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * power[:len(piece)], out=total[1:])
        found[i:j] = (total[end[i:j] - base] - total[start[i:j] - base]) * inverse[start[i:j] - base]
        i = j
    return mixed(found)


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """The values spread evenly over 64 bits, differently for each seed."""
    values = (values ^ np.uint64(seed * 0xD6E8FEB86659FD93 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def _powers(length: int) -> list[np.ndarray]:
    if not _tables or len(_tables[0]) < length + 1:
        size = max(length + 1, RUN_BYTES + 1)
        _tables[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, f % 2**64, np.uint64)])
                      for f in (_FACTOR, pow(_FACTOR, -1, 2**64))]
    return _tables
