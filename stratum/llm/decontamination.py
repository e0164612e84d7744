"""Benchmark passages in documents, found with the q-gram lemma and banded alignment.

A region within `e` edits of an item of `m` characters shares at least `m - q + 1 - q * e`
of its q-grams, and they lie on neighbouring diagonals (place in the text minus place in the
item). So each text's q-grams are looked up among the items' and counted in overlapping
bands of diagonals. Bands that reach an item's bound are aligned within the band.

Texts and items are compared in lower case (A to Z) with runs of white space as one space, and
characters are UTF-8 bytes. A large benchmark is searched for in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.ragged import IS_SPACE, flat, slices, spread

Q = 8
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[0x41:0x5B] += 32
_PLAIN[IS_SPACE] = 0x20
_BITS = 22
_ROWS = 32  # bytes of an item that are aligned between two looks at which bands are still within their budget
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = True  # texts are compared in lower case


def normalize(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The compared form of all rows, its offsets, and the place of each byte in `data`."""
    plain = _PLAIN[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (plain[1:] != 0x20) | (plain[:-1] != 0x20)
    kept[offsets[:-1][np.diff(offsets) > 0]] = True
    place = np.flatnonzero(kept)
    return plain[place], np.searchsorted(place, offsets), place


def grams(data: np.ndarray) -> np.ndarray:
    """Each run of Q bytes as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), 0, (1,)).copy()


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)


@dataclass
class Benchmark:
    """Items as compared, with an index of their q-grams."""

    ids: list[int | None]
    short: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    bounds: np.ndarray
    band: int
    codes: np.ndarray
    code_offsets: np.ndarray
    items: np.ndarray
    places: np.ndarray
    buckets: np.ndarray


def index_items(ids: list[int | None], texts: pa.Array, edit_share: float, min_bytes: int) -> Benchmark:
    """Index the items of at least Q compared bytes; up to `edit_share` of them may be edited, none below `min_bytes`."""
    data, offsets, _ = normalize(*flat(texts))
    sizes = np.diff(offsets)
    long = np.flatnonzero(sizes >= Q)
    data, sizes = data[spread(offsets[long], sizes[long])], sizes[long]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    edits = np.where(sizes < min_bytes, 0, np.minimum((sizes * edit_share).astype(np.int64), (sizes - Q) // Q))
    codes = grams(data)
    item = np.repeat(np.arange(len(sizes)), sizes)[: len(codes)]
    place = np.arange(len(codes)) - offsets[item]
    inside = place <= sizes[item] - Q
    codes, item, place = codes[inside], item[inside], place[inside]
    order = np.argsort(codes, kind="stable")
    distinct, first = np.unique(codes[order], return_index=True)
    buckets = np.zeros(1 << _BITS, bool)
    buckets[_bucket(distinct)] = True
    band = 1 << int(edits.max(initial=0)).bit_length()
    return Benchmark([ids[row] for row in long.tolist()], sizes < min_bytes, data, offsets, edits, sizes - Q + 1 - Q * edits, band, distinct, np.append(first, len(codes)), item[order], place[order], buckets)


def candidates(codes: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Items and first diagonals of the bands that hold enough shared q-grams."""
    at = np.flatnonzero(benchmark.buckets[_bucket(codes)])
    found = np.searchsorted(benchmark.codes, codes[at])
    same = benchmark.codes[np.minimum(found, len(benchmark.codes) - 1)] == codes[at]
    at, found = at[same], found[same]
    counts = benchmark.code_offsets[found + 1] - benchmark.code_offsets[found]
    entries = spread(benchmark.code_offsets[found], counts)
    item = benchmark.items[entries]
    diagonal = np.repeat(at, counts) - benchmark.places[entries] + (len(benchmark.data) + 2 * benchmark.band)  # never negative
    strips = (len(codes) + len(benchmark.data)) // benchmark.band + 4
    strip, hits = np.unique(item * strips + diagonal // benchmark.band, return_counts=True)
    # A band is a strip of diagonals and the next one. An alignment may begin or end one strip before its only hits.
    before = np.setdiff1d(strip - 1, strip, assume_unique=True)
    strip = np.concatenate([strip, before])
    order = np.argsort(strip)
    strip, hits = strip[order], np.append(hits, np.zeros(len(before), hits.dtype))[order]
    following = np.zeros(len(strip), np.int64)
    next_to = np.flatnonzero(strip[1:] == strip[:-1] + 1)
    following[next_to] = hits[next_to + 1]
    item = strip // strips
    enough = hits + following >= benchmark.bounds[item]
    first = (strip % strips) * benchmark.band - (len(benchmark.data) + 2 * benchmark.band)
    return item[enough], first[enough]


def _windows(data: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The `size` bytes of the text from each `first` on, and -1 for places not between `low` and `high`."""
    found = np.full((len(first), size), -1, np.int16)
    for line, start, begin, end in zip(found, first.tolist(), np.maximum(first, low).tolist(), np.minimum(first + size, high).tolist()):
        if begin < end:
            line[begin - start : end - start] = data[begin:end]
    return found


def align(data: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray, first: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits, start and end of the best alignment of each whole item within its band, between `low` and `high`.

    Edits only add up along an item, so a band where every alignment has more than the item may
    have is given up; its edits are then some number above that budget.
    """
    width, one = 2 * benchmark.band, 1 << 20
    sizes, budget = np.diff(benchmark.offsets)[item], benchmark.edits[item]
    slope = np.arange(width) * one
    best, value = np.zeros(len(item), np.int64), (budget + 1) * one
    open_bands = np.argsort(-sizes, kind="stable")  # the longest items first, so that those that end are the last ones
    # Costs are kept less their lane's slope, so that skipping a byte of the text costs nothing there. The low bits hold where an alignment began.
    cost = np.broadcast_to(width - np.arange(width) - slope, (len(item), width))
    for row in range(0, int(sizes.max(initial=0)), _ROWS):
        going = (cost + slope).min(axis=1) // one <= budget[open_bands[: len(cost)]]
        open_bands, cost = open_bands[: len(cost)][going], cost[going]
        if not len(cost):
            break
        left = sizes[open_bands] - row
        text = _windows(data, low[open_bands], high[open_bands], first[open_bands] + row, _ROWS + width)
        starts = benchmark.offsets[item[open_bands]] + row
        for place in range(min(_ROWS, int(left[0]))):
            size = len(cost)
            letter = benchmark.data[starts[:size] + place]
            step = cost + (text[:size, place : place + width] != letter[:, None]) * one
            np.minimum(step[:, :-1], cost[:, 1:] + 2 * one, out=step[:, :-1])
            cost = np.minimum.accumulate(step, axis=1)
            more = int(np.searchsorted(-left[:size], -(place + 1)))
            if more < size:
                final, ended = cost[more:] + slope, open_bands[more:size]
                best[ended], value[ended] = final.argmin(axis=1), final.min(axis=1)
                cost = cost[:more]
    return value // one, first + width - value % one, first + sizes + best


LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("edits", T.LongType()),
]))


def _within_word(data: np.ndarray, place: int, low: int, high: int) -> bool:
    """Whether a cut at `place` of the row from `low` to `high` would part two ASCII letters or digits."""
    return low < place < high and bool(_IN_WORD[data[place - 1]] and _IN_WORD[data[place]])


def find_leaks(texts: pa.Array, benchmark: Benchmark) -> list[tuple[int, int, int, int, int]]:
    """Row, item id, start, end and edits of every item found in the texts, in bytes of the row."""
    raw, raw_offsets = flat(texts)
    data, offsets, origin = normalize(raw, raw_offsets)
    if len(data) < Q or not len(benchmark.codes):
        return []
    item, first = candidates(grams(data), benchmark)
    if not len(item):
        return []
    # A band may touch several short rows; each is tried.
    size = np.diff(benchmark.offsets)[item]
    from_row = np.maximum(np.searchsorted(offsets, np.maximum(first, 0), "right") - 1, 0)
    to_row = np.minimum(np.searchsorted(offsets, first + size + 2 * benchmark.band, "left"), len(offsets) - 1)
    tried = np.maximum(to_row - from_row, 0)
    row = spread(from_row, tried)
    item, first = np.repeat(item, tried), np.repeat(first, tried)
    large = np.diff(offsets)[row] >= np.diff(benchmark.offsets)[item] - benchmark.edits[item]
    row, item, first = row[large], item[large], first[large]
    found = {}
    for at in range(0, len(item), 512):
        part = slice(at, at + 512)
        edits, start, end = align(data, offsets[row[part]], offsets[row[part] + 1], item[part], first[part], benchmark)
        for number in np.flatnonzero(edits <= benchmark.edits[item[part]]).tolist():
            one, which = int(row[part][number]), int(item[part][number])
            begin, stop = max(int(start[number]), int(offsets[one])), min(int(end[number]), int(offsets[one + 1]))
            leak = int(edits[number]), int(origin[begin] - raw_offsets[one]), int(origin[stop - 1] + 1 - raw_offsets[one])
            if benchmark.short[which] and any(_within_word(data, cut, int(offsets[one]), int(offsets[one + 1])) for cut in (begin, stop)):
                continue
            found.setdefault((one, which), set()).add(leak)
    leaks = []
    for (one, which), places in found.items():
        taken: list[tuple[int, int]] = []
        for edits, start, end in sorted(places):  # neighbouring bands may find one place twice; the fewest edits count
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                leaks.append((one, benchmark.ids[which], start, end, edits))
    return sorted(leaks, key=lambda leak: (leak[0], leak[1] is None, leak[1] or 0, leak[2:]))


def with_leaks(docs: DataFrame, items: DataFrame, edit_share: float = 0.1, min_bytes: int = 50, block_bytes: int = 4 << 20, keep_text: bool = True) -> DataFrame:
    """Add `leaks`: the benchmark items that stand in each whole text, within the edit budget.

    `items` has `item_id` and `text`. Texts of under `min_bytes` bytes must stand there unedited and
    as whole words; NULL texts and those of under 8 bytes mean nothing and are ignored. Repeated
    items count once, and items without an id are reported with a NULL one. Starts and ends are
    bytes of the UTF-8 text. The array is empty where nothing is found or the text is NULL or
    empty. A column `leaks` is replaced; rows and other columns stay. The items are read in
    blocks of about `block_bytes`, each searched for in one pass.
    """
    items = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    kept = [name for name in docs.columns if name != "leaks"]
    leaks = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "start", "end", "edits")]))
    found = docs.select(*kept).withColumn("leaks", F.array().cast(LEAKS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        benchmark = index_items(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), edit_share, min_bytes)
        shared = docs.sparkSession.sparkContext.broadcast(benchmark)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                column = part.column("leaks").to_pylist()
                for row, item_id, start, end, edits in find_leaks(part.column("text"), shared.value):
                    column[row].append({"item_id": item_id, "start": start, "end": end, "edits": edits})
                yield part.set_column(part.num_columns - 1, "leaks", pa.array(column, leaks))

        found = found.mapInArrow(search, found.schema)
    return found if keep_text else found.drop("text")
