"""Arrow text columns as flat numpy arrays.

A text column is one byte buffer plus row offsets. Working on that buffer lets a task
find words, lines and their hashes for thousands of texts with a few array operations.
Rows keep their whole text: slices are cut between rows, never inside one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
SPACE_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACE_BYTES)] = True

#: Odd factor of the position hash, and its inverse modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the row offsets into them; NULL counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    start, stop = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8, stop - start, start) if stop > start else np.zeros(0, np.uint8)
    return data, offsets - start


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about `max_bytes` of `column`, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = ~IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of `inside` bytes, which stop at row ends, and each row's first run."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    held = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(held), np.empty_like(held)
    before[0], before[1:] = True, ~held[:-1]
    after[-1], after[:-1] = True, ~held[1:]
    starts = np.flatnonzero(held & (before | edge[:-1]))
    ends = np.flatnonzero(held & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(1 << 22, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` neighbouring values, equal for equal runs."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    up, down = _powers(max(1 << 22, 1 << len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(values) - length + 1])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all members of ragged spans, span after span."""
    stops = np.cumsum(lengths)
    return np.repeat(starts - (stops - lengths), lengths) + np.arange(int(stops[-1]) if len(stops) else 0)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    taken = np.concatenate([[0], np.cumsum(kept)])[first]
    sizes = (ends - starts)[kept] + 1
    text = np.append(data, np.uint8(0x20))[spread(starts[kept], sizes)]
    stops = np.concatenate([[0], np.cumsum(sizes)])
    text[stops[1:] - 1] = 0x20
    filled = np.diff(taken) > 0
    text = np.delete(text, stops[taken[1:][filled]] - 1)  # no space after a row's last word
    offsets = stops[taken] - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
