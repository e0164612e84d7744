"""Periodic runs in texts: stretches of words that repeat with a short period, found by recompression.

A generated or broken text often says the same words over and over. Such a run of period `q`
has equal words `q` apart from its first word to its last. The words of a slice of texts are
compressed into a run-length grammar: blocks of one symbol become one symbol, then pairs of
symbols, in turn, until one symbol is left. Equal stretches are compressed alike except near
their ends, so the grammar tells how far two places agree in a few steps per level.

For each period, places on a grid are candidates: a run is so long that it holds one of them.
As grids grow coarser with the period, all grids together hold n log n places. Where the words
at a place and one period later agree, the grammar extends both to their exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stratum.llm.ragged import flat, joined_words, slices, span_hashes, spread, words

_AT_ONCE = 1 << 20


def _named(keys: np.ndarray) -> np.ndarray:
    """Small numbers for the distinct values of `keys`."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass
class Level:
    """One string of the grammar and how the next one's symbols cover it."""

    symbols: np.ndarray
    starts: np.ndarray  # where each symbol of the next string begins, and the end
    parents: np.ndarray  # the symbol of the next string that covers each place
    blocks: bool  # whether the next string's symbols are blocks of one symbol, else pairs and single symbols

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        return Level(self.symbols[::-1], len(self.symbols) - self.starts[::-1], len(self.starts) - 2 - self.parents[::-1], self.blocks)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of `symbols`, from the string itself up to a single symbol."""
    levels: list[Level] = []
    symbols = _named(symbols)
    while len(symbols) > 1:
        blocks = len(levels) % 2 == 0
        starts = np.ones(len(symbols), bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:  # symbols are split into two halves at random; a pair is one of each, in that order
            half = (symbols.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20 + len(levels) % 40)).astype(np.int8) & 1
            turn = half[1:] - half[:-1]
            starts[1:] = turn != (1 if 2 * np.count_nonzero(turn == 1) >= np.count_nonzero(turn) else -1)
        begins = np.append(np.flatnonzero(starts), len(symbols))
        levels.append(Level(symbols, begins, np.cumsum(starts) - 1, blocks))
        sizes, base = np.diff(begins), int(symbols.max()) + 2
        second = sizes if blocks else np.where(sizes == 2, symbols[begins[1:] - 1] + 1, 0)
        symbols = _named(symbols[begins[:-1]] * max(base, int(second.max()) + 1) + second)
    return levels


def common_lengths(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from place `a` on equal those from place `b` on, for many pairs of different places.

    The string's last symbol must occur only once.
    """
    begin, a, b = a, a.copy(), b.copy()
    height = np.zeros(len(a), np.int64)  # the level at which the places are known to differ
    rising = np.arange(len(a))
    for number, level in enumerate(levels):
        x, y = a[rising], b[rising]
        inside = (level.starts[level.parents[x]] != x) | (level.starts[level.parents[y]] != y)
        at, x, y = rising[inside], x[inside], y[inside]  # finish the next string's symbol that one of them stands in
        left_x, left_y = level.starts[level.parents[x] + 1] - x, level.starts[level.parents[y] + 1] - y
        if not level.blocks:
            left_x = left_y = np.ones(len(at), np.int64)
        same = level.symbols[x] == level.symbols[y]
        step = np.where(same, np.minimum(left_x, left_y), 0)
        a[at], b[at] = x + step, y + step
        differ = np.zeros(len(a), bool)
        differ[at[~same | (left_x != left_y)]] = True
        height[at[differ[at]]] = number
        rising = rising[~differ[rising]]
        if not len(rising):
            break
        a[rising], b[rising] = level.parents[a[rising]], level.parents[b[rising]]
        height[rising] = number + 1
    for number in range(int(height.max(initial=0)) - 1, -1, -1):
        level = levels[number]
        at = np.flatnonzero(height > number)
        x, y = level.starts[a[at]], level.starts[b[at]]
        step = np.ones(len(at), np.int64)
        if level.blocks:
            step = np.minimum(level.starts[a[at] + 1] - x, level.starts[b[at] + 1] - y)
        step[level.symbols[x] != level.symbols[y]] = 0
        a[at], b[at] = x + step, y + step
    return a - begin


def _grid(sizes: np.ndarray, least_repeats: int, least_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Rows, places and periods of all grid places, shortest periods first, and how many words must agree there."""
    most = sizes // least_repeats
    most[sizes < least_words] = 0
    row = np.repeat(np.arange(len(sizes)), most)
    period = spread(np.ones(len(sizes), np.int64), most)
    order = np.argsort(period, kind="stable")
    row, period = row[order], period[order]
    agreeing = np.maximum((least_repeats - 1) * period, least_words - period)  # words of a run that equal the one a period later
    tested = min(3, int(agreeing.min(initial=3)))
    step = agreeing - tested + 1
    counts = (sizes[row] - period - tested) // step + 1
    stops = np.cumsum(counts)
    first = 0
    while first < len(row):
        last = max(first + 1, int(np.searchsorted(stops, stops[first] - counts[first] + _AT_ONCE, "right")))
        part = slice(first, last)
        number = spread(np.zeros(last - first, np.int64), counts[part])
        yield np.repeat(row[part], counts[part]), number * np.repeat(step[part], counts[part]), np.repeat(period[part], counts[part]), tested
        first = last


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """Distinct runs; one found with several periods, which are multiples of the shortest, keeps that."""
    runs = np.unique(runs, axis=0)
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    return runs[new]


def _joined(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of values as small numbers in one string, with a border of its own before each row and at the end."""
    names = _named(values[spread(starts, sizes)])
    borders = len(names) + np.arange(len(sizes) + 1)
    return np.insert(names, np.append(0, np.cumsum(sizes)), borders)


def find_runs(values: np.ndarray, first: np.ndarray, least_repeats: int = 4, least_words: int = 6) -> np.ndarray:
    """All runs of the rows of `values` that `first` delimits, as rows (row, start, length, period) in that order.

    A run has at least `least_words` words and `least_repeats` (2 or more) times its smallest
    period, and can't be made longer on either side.
    """
    sizes = np.diff(first)
    place_of = np.full(len(sizes), -1)  # where each compressed row stands in the joined string
    found = [np.zeros((0, 4), np.int64)]
    within, until = np.zeros((2, len(values)), np.int64)  # period and end of a run known to cover a word
    for row, place, period, tested in _grid(sizes, least_repeats, least_words):
        word = first[row] + place
        for offset in range(tested):
            same = values[word + offset] == values[word + offset + period]
            row, word, period = row[same], word[same], period[same]
        known = within[word]
        new = (known == 0) | (period % np.maximum(known, 1) != 0) | (word + period + known > until[word])
        row, word, period = row[new], word[new], period[new]
        if not len(row):
            continue
        if (place_of[row] < 0).any():  # only rows with candidates are compressed
            rows = np.unique(row)
            place_of[:] = -1
            place_of[rows] = np.cumsum(sizes[rows] + 1) - sizes[rows]
            levels = recompress(_joined(values, first[rows], sizes[rows]))
            mirrored = [level.mirrored() for level in levels]
            end = len(levels[0].symbols)
        here = place_of[row] + word - first[row]
        after = common_lengths(levels, here, here + period)
        before = common_lengths(mirrored, end - here, end - here - period)
        length = before + after + period
        long = length >= np.maximum(least_words, least_repeats * period)
        runs = _shortest_periods(np.stack([row, word - before - first[row], length, period], 1)[long])
        begin = first[runs[:, 0]] + runs[:, 1]
        covered = spread(begin, runs[:, 2])
        within[covered], until[covered] = np.repeat(runs[:, 3], runs[:, 2]), np.repeat(begin + runs[:, 2], runs[:, 2])
        found.append(runs)
    runs = _shortest_periods(np.concatenate(found))
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def with_runs(docs: DataFrame, least_repeats: int = 4, least_words: int = 6, keep_text: bool = True) -> DataFrame:
    """Add `n_words`, `runs` (start, length and period in words, in text order) and `collapsed`.

    `collapsed` is the text with each run cut to its first period, words joined by one space.
    Words end at ASCII white space. NULL and empty texts have no words and no runs. Texts of
    any length are searched whole. Columns of these names are replaced; rows and other columns
    stay as they are.
    """
    added = {"n_words": T.LongType(), "runs": RUNS, "collapsed": T.StringType()}
    kept = [name for name in docs.columns if name not in added]
    returned = [name for name in kept if keep_text or name != "text"]
    schema = T.StructType([*docs.select(*returned).schema.fields, *(T.StructField(*field) for field in added.items())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = flat(part.column("text"))
            starts, ends, first = words(data, offsets)
            runs = find_runs(span_hashes(data, starts, ends).view(np.int64), first, least_repeats, least_words)
            counts = np.bincount(runs[:, 0], minlength=part.num_rows)
            fields = [pa.array(np.ascontiguousarray(column)) for column in runs[:, 1:].T]
            listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            edges = np.zeros(len(starts) + 1, np.int64)
            begin = first[runs[:, 0]] + runs[:, 1]
            np.add.at(edges, begin + runs[:, 3], 1)
            np.add.at(edges, begin + runs[:, 2], -1)
            texts = joined_words(data, starts, ends, first, np.cumsum(edges[:-1]) == 0)
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in returned), pa.array(np.diff(first)), listed, texts], names=[*returned, *added])

    return docs.select(*kept).mapInArrow(add, schema)
