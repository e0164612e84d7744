"""Token-id files: documents as ids, compressed by pair replacement and readable at any position.

`write_token_files` stores the ids of all documents in ascending `doc_id` order. A file
holds shards of a few million ids. Each shard carries its own grammar: frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, until no pair is frequent
enough to pay for its rule. Beside the rules stand their expansion lengths, so a reader finds
the symbol that covers any position and expands only what it needs.

Layout of a shard's `payload` (little-endian): magic `SID2`, then unsigned 32-bit numbers
of ids, rules, symbols, the first rule's symbol and the bits a symbol has beyond 16, then
the rules' left sides, right sides and expansion lengths as unsigned 32-bit integers, then
the low 16 bits of all symbols, then each further bit of all symbols, eight to a byte.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.packing import blocks
from stratum.llm.pieces import id_bytes, piece_encoder, with_end
from stratum.llm.ragged import mix, slices, spread

MAGIC = b"SID2"
HEADER = struct.Struct("<4s5I")
SHARD = "part int, shard int, n_ids long, doc_ids array<long>, lengths array<int>, payload binary"
_BUCKETS = 18
_PER_ROUND = 4096
_FEW = 1024
_LEAST = 16


def _buckets(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of the pair at each place, and how many pairs each bucket holds."""
    bucket = (symbols[:-1] * np.uint32(0x9E3779B1) ^ symbols[1:] * np.uint32(0x85EBCA77)) >> np.uint32(32 - _BUCKETS)
    return bucket, np.bincount(bucket, minlength=1 << _BUCKETS)


def _frequent_pairs(symbols: np.ndarray, near: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that occur at least `_LEAST` times, from frequent to rare by powers of two; their places, and the pair at each place.

    One pair stands for each of the fullest hash buckets. With `near`, which marks all places
    of frequent pairs but for those of one repeated symbol, all pairs are found.
    """
    twins = np.flatnonzero(symbols[1:] == symbols[:-1])  # in a run of one symbol, every other pair counts
    run = np.maximum.accumulate(np.where(np.diff(twins, prepend=-2) > 1, twins, 0))
    if near is None:
        bucket, counts = _buckets(symbols)
        often = counts >= _LEAST
        if often.sum() > _PER_ROUND:
            often &= counts >= np.partition(counts, -_PER_ROUND)[-_PER_ROUND]
        found = often[bucket]
    else:
        found = near[:-1].copy()
        found[twins] = True
    found[twins[(twins - run) % 2 == 1]] = False
    at = np.flatnonzero(found)
    keys = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    if near is not None:
        distinct = pa.array(keys).dictionary_encode()
        pairs, which = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
    else:
        which = (np.cumsum(often, dtype=np.int32) - 1)[bucket[at]]
        pairs = np.zeros(int(often.sum()), np.uint64)
        pairs[which] = keys
        same = pairs[which] == keys
        at, which = at[same], which[same]
    counts = np.bincount(which, minlength=len(pairs))
    # Pairs of similar frequency stand in hash order, so that few neighbours in a text wait for each other.
    order = np.lexsort((mix(pairs), -np.frexp(counts)[1]))
    order = order[counts[order] >= _LEAST]
    rank = np.full(len(pairs), -1, np.int32)
    rank[order] = np.arange(len(order))
    which = rank[which]
    return pairs[order], at[which >= 0], which[which >= 0]


def compress(ids: np.ndarray, first_symbol: int) -> bytes:
    """Replace frequent pairs of `ids` (all below `first_symbol`) and return a shard's payload.

    Each round turns many frequent pairs into symbols at once. Where they overlap, the
    earlier one in the list wins; pairs left with too few places wait. The last round finds no frequent pair.
    Once few pairs are left, a round looks only at places of pairs that waited and beside new symbols.
    """
    symbols = ids.astype(np.uint32)
    left, right = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    near = None
    while len(symbols) > 1:
        pairs, at, which = _frequent_pairs(symbols, near)
        if near is None and len(pairs) < _FEW:
            bucket, counts = _buckets(symbols)
            near = np.append((counts >= _LEAST)[bucket], False)
            continue
        if not len(pairs):
            break
        wanted = np.full(len(symbols) + 1, len(pairs), np.int32)  # by position of the pair, with a border on both sides
        wanted[at + 1] = which
        taken = at[(which < wanted[at]) & (which < wanted[at + 2])]
        which = wanted[taken + 1]
        used = np.bincount(which, minlength=len(pairs)) >= _LEAST  # always true of the first pair
        taken, which = taken[used[which]], which[used[which]]
        symbols[taken] = first_symbol + len(left) + (np.cumsum(used) - 1)[which]
        left = np.append(left, (pairs[used] >> np.uint64(32)).astype(np.uint32))
        right = np.append(right, pairs[used].astype(np.uint32))
        kept = np.ones(len(symbols), bool)
        kept[taken + 1] = False
        symbols = symbols[kept]
        if near is not None:
            near = np.zeros(len(kept), bool)
            near[at] = near[taken] = near[taken - 1] = True
            near = near[kept]
    spans = expansion_lengths(left, right, first_symbol)
    high_bits = max(0, int(first_symbol + len(left) - 1).bit_length() - 16)
    head = HEADER.pack(MAGIC, len(ids), len(left), len(symbols), first_symbol, high_bits)
    planes = [np.packbits((symbols >> np.uint32(16 + bit) & 1).astype(bool)).tobytes() for bit in range(high_bits)]
    return b"".join([head, *(x.astype("<u4").tobytes() for x in (left, right, spans)), symbols.astype("<u2").tobytes(), *planes])


def expansion_lengths(left: np.ndarray, right: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule stands for; a rule refers only to earlier ones."""
    spans: list[int] = []
    for a, b in zip(left.tolist(), right.tolist()):
        spans.append((spans[a - first_symbol] if a >= first_symbol else 1) + (spans[b - first_symbol] if b >= first_symbol else 1))
    return np.array(spans, np.uint32)


class Shard:
    """A shard's payload, opened for reading."""

    def __init__(self, payload: bytes):
        magic, self.n_ids, rules, n_symbols, self.first_symbol, high_bits = HEADER.unpack_from(payload)
        if magic != MAGIC:
            raise ValueError("not a token-id shard")
        table = np.frombuffer(payload, "<u4", 3 * rules, HEADER.size).reshape(3, rules)
        self.left, self.right, self.spans = table
        at = HEADER.size + 12 * rules
        self.symbols = np.frombuffer(payload, "<u2", n_symbols, at).astype(np.uint32)
        planes = np.frombuffer(payload, np.uint8, offset=at + 2 * n_symbols).reshape(high_bits, -(-n_symbols // 8))
        for bit, plane in enumerate(planes, 16):
            self.symbols |= np.unpackbits(plane, count=n_symbols).astype(np.uint32) << np.uint32(bit)
        held = np.ones(self.first_symbol + rules, np.int64)
        held[self.first_symbol :] = self.spans
        self.stops = np.cumsum(held[self.symbols])
        self.expanded: tuple[np.ndarray, np.ndarray] | None = None

    def _expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all symbols, one after another, and each symbol's offset into them."""
        if self.expanded is None:
            spans = np.concatenate([np.ones(self.first_symbol, np.int64), self.spans.astype(np.int64)])
            offsets = np.concatenate([[0], np.cumsum(spans)])
            ids = np.zeros(int(offsets[-1]), np.uint32)
            ids[: self.first_symbol] = np.arange(self.first_symbol)
            for symbol, (a, b) in enumerate(zip(self.left.tolist(), self.right.tolist()), self.first_symbol):
                at, middle = offsets[symbol], offsets[symbol] + spans[a]
                ids[at:middle] = ids[offsets[a] : offsets[a + 1]]
                ids[middle : offsets[symbol + 1]] = ids[offsets[b] : offsets[b + 1]]
            self.expanded = ids, offsets
        return self.expanded

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids from `start` to `stop`, expanding only the symbols that cover them."""
        stop = self.n_ids if stop is None else min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.stops, [start, stop - 1], "right")
        ids, offsets = self._expansions()
        covering = self.symbols[first : last + 1]
        begin = int(self.stops[first - 1]) if first else 0
        return ids[spread(offsets[covering], offsets[covering + 1] - offsets[covering])][start - begin : stop - begin]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, first_symbol: int = 50_257, shard_bytes: int = 8 << 20
) -> None:
    """Write the ids of all documents, each followed by `end_id`, below the new folder `path`.

    Documents are ordered by `doc_id`, NULL first, rows of equal ids by their text. NULL and
    empty texts are a lone end id. `first_symbol` is the tokenizer's vocabulary size; a shard
    holds about `shard_bytes` of text. A second small table keeps the position at which
    each file starts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        for number, block in enumerate(blocks(batches, shard_bytes)):
            parts = [with_end(*encoder.encode(rows.column("text")), end_id) for rows in slices(iter(block), "text")]
            ids = np.concatenate([x[0] for x in parts])
            lengths = np.concatenate([np.diff(x[1]) for x in parts]).astype(np.int32)
            doc_ids = pa.chunked_array([rows.column("doc_id") for rows in block]).combine_chunks().cast(pa.int64())
            whole = pa.array([0, len(doc_ids)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(whole, doc_ids), pa.ListArray.from_arrays(whole, pa.array(lengths)),
                    pa.array([compress(ids, max(first_symbol, end_id + 1))], pa.binary()),
                ],
                names=["part", "shard", "n_ids", "doc_ids", "lengths", "payload"],
            )

    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD).write.parquet(f"{path}/shards")
    by_part = spark.read.parquet(f"{path}/shards").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start")).write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: `doc_id`, `start` (ids of all documents before it), `n_tokens`, and its `ids`.

    `ids` holds little-endian unsigned 32-bit integers, the end id included.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.column("payload")[row].as_py())
                ids = shard.read()
                doc_ids, lengths = (batch.column(name)[row].values for name in ("doc_ids", "lengths"))
                counts = lengths.to_numpy().astype(np.int64)
                begins = np.cumsum(counts) - counts
                first = batch.column("start")[row].as_py()
                for at in range(0, len(counts), 2048):
                    some = slice(at, at + 2048)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[some], pa.array(begins[some] + first), pa.array(counts[some]), id_bytes(ids, begins[some], counts[some])],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    shards = spark.read.parquet(f"{path}/shards")
    starts = spark.read.parquet(f"{path}/starts")  # one row per file
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select("part", "shard", "n_ids").withColumn("shard_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    places = places.join(starts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))
    placed = shards.join(places, ["part", "shard"]).select("start", "doc_ids", "lengths", "payload")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
