"""Passages that stand in the texts more than once, found through difference-cover anchors.

Two equal passages may begin anywhere, so comparing them takes a hash at every word. A
difference cover needs far fewer: it is a small set of remainders such that any two places,
moved on by the same number of words, reach remainders in the set. Only short windows at such
places are hashed, and two equal passages share at least one of these anchors. Around anchors
that stand elsewhere too, every whole passage is then hashed and compared.

Texts are handled in shards of a few megabytes. A shard sends each hash once, however often it
holds it, so a passage that stands in a third of all texts burdens nobody. Hashes meet in
buckets by value; the number of buckets grows with the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.ragged import flat, joined_words, sequence_hashes, slices, span_hashes, words
from stratum.session import work_path
from stratum.sources.tables import stored

#: Perfect difference covers by period: any two remainders differ by any number in exactly one way.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
_HASHES = "bucket int, text_shard long, hashes binary"


def anchor_period(passage_words: int) -> int:
    """The longest period that leaves anchors of at least two fifths of a passage."""
    return max(period for period in COVERS if 5 * (passage_words - period + 1) >= 2 * passage_words)


class Shard:
    """The words of a shard's texts, with hashes of the passages that begin at each."""

    def __init__(self, texts: pa.Array, passage_words: int):
        self.data, offsets = flat(texts)
        self.starts, self.ends, self.first = words(self.data, offsets)
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.size = passage_words
        self.period = anchor_period(passage_words)
        self.place = np.arange(len(self.starts)) - np.repeat(self.first[:-1], np.diff(self.first))
        self.left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))  # words to the text's end

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the anchors and their hashes."""
        length = self.size - self.period + 1
        covered = np.zeros(self.period, bool)
        covered[list(COVERS[self.period])] = True
        at = np.flatnonzero(covered[self.place % self.period] & (self.left >= length))
        return at, sequence_hashes(self.hashes, length)[at] if len(at) else np.zeros(0, np.uint64)

    def passages(self, elsewhere: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places of whole passages and their hashes; only those around an anchor that is in `elsewhere` or repeated here, if given."""
        near = self.left >= self.size
        if elsewhere is not None:
            at, hashes = self.anchors()
            at = at[repeated(hashes) | np.isin(hashes, elsewhere)]
            edges = np.zeros(len(near) + 1, np.int64)
            np.add.at(edges, at + 1, -1)
            np.add.at(edges, at - np.minimum(self.place[at], self.period - 1), 1)
            near &= np.cumsum(edges[:-1]) > 0
        at = np.flatnonzero(near)
        return at, sequence_hashes(self.hashes, self.size)[at] if len(at) else np.zeros(0, np.uint64)

    def without(self, elsewhere: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The texts without passages that are in `elsewhere` or repeated here, their words before, and how many of them went."""
        at, hashes = self.passages()
        at = at[repeated(hashes) | np.isin(hashes, elsewhere)]
        edges = np.zeros(len(self.starts) + 1, np.int64)
        edges[at] += 1
        edges[at + self.size] -= 1
        kept = np.cumsum(edges[:-1]) == 0
        total = np.concatenate([[0], np.cumsum(~kept)])[self.first]
        return joined_words(self.data, self.starts, self.ends, self.first, kept), np.diff(self.first), np.diff(total)


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[which] > 1


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """All hashes of a binary column, row after row."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u8")


def _in_buckets(shard: int, hashes: np.ndarray, bits: int) -> pa.Table:
    """A shard's distinct hashes, one row per bucket; a bucket holds the hashes that begin with the same bits."""
    hashes = np.unique(hashes)
    cuts = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist()
    parts = [(bucket, hashes[a:b].tobytes()) for bucket, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(hashes)])) if b > a]
    return pa.table(
        [pa.array([x[0] for x in parts], pa.int32()), pa.array([shard] * len(parts), pa.int64()), pa.array([x[1] for x in parts], pa.binary())],
        names=["bucket", "text_shard", "hashes"],
    )


def in_several_shards(hashes: DataFrame) -> DataFrame:
    """Of rows (bucket, text_shard, hashes) the hashes that more than one shard has."""

    def compare(rows: pa.Table) -> pa.Table:
        values = np.sort(_numbers(rows["hashes"]))
        several = np.unique(values[1:][values[1:] == values[:-1]])
        kept = [(own := np.frombuffer(x, "<u8"))[np.isin(own, several, assume_unique=True)].tobytes() for x in rows["hashes"].to_pylist()]
        rows = rows.set_column(2, "hashes", pa.array(kept, pa.binary()))
        return rows.filter(pa.array([bool(x) for x in kept], pa.bool_()))

    return hashes.groupBy("bucket").applyInArrow(compare, _HASHES)


def in_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Add `text_shard`, a number that rows of about `shard_bytes` of text share, or one longer row."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = TaskContext.get().partitionId() << 32, 0
        for part in slices(batches, "text", shard_bytes // 8):
            size = len(flat(part.column("text"))[0])
            if held and held + size > shard_bytes:
                shard, held = shard + 1, 0
            held += size
            yield part.append_column("text_shard", pa.array(np.full(part.num_rows, shard)))

    return docs.mapInArrow(number, T.StructType([*docs.schema.fields, T.StructField("text_shard", T.LongType())]))


def drop_repeated_passages(docs: DataFrame, passage_words: int = 35, shard_bytes: int = 4 << 20, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Remove from each `text` every word in a passage of `passage_words` words that also begins anywhere else.

    Copies count wherever they stand, in the same text too, and all of them go. Passages are
    compared as given, before anything is removed, through 64-bit hashes of their words. `text`
    becomes the words that stay, joined by one space; `n_words` and `n_removed` are added. NULL
    and empty texts become empty. Columns of these names and `text_shard` are replaced; rows and
    other columns stay. A task holds one shard of texts, or the hashes of `bucket_bytes` of text.
    """
    kept = [name for name in docs.columns if name not in ("n_words", "n_removed", "text_shard")]
    path = work_path(docs.sparkSession, "repeated_passages")
    texts = stored(in_shards(docs.select(*kept), shard_bytes), path)  # shards must not change from one step to the next
    shards = texts.select("text_shard").distinct().count()
    bits = max(6, (shards * shard_bytes // bucket_bytes).bit_length())

    def meet(hashes_of: Callable[[Shard, np.ndarray], np.ndarray], known: DataFrame) -> DataFrame:
        def send(rows: pa.Table, elsewhere: pa.Table) -> pa.Table:
            shard = Shard(rows["text"].combine_chunks(), passage_words)
            return _in_buckets(rows["text_shard"][0].as_py(), hashes_of(shard, _numbers(elsewhere["hashes"])), bits)

        # The same columns each time, so Spark shuffles the texts once for all steps.
        return in_several_shards(texts.groupBy("text_shard").cogroup(known.groupBy("text_shard")).applyInArrow(send, _HASHES))

    def clean(rows: pa.Table, elsewhere: pa.Table) -> pa.Table:
        left, before, removed = Shard(rows["text"].combine_chunks(), passage_words).without(_numbers(elsewhere["hashes"]))
        rows = rows.set_column(rows.column_names.index("text"), "text", left).drop_columns("text_shard")
        return rows.append_column("n_words", pa.array(before)).append_column("n_removed", pa.array(removed))

    nothing = docs.sparkSession.createDataFrame([], _HASHES)
    anchors = meet(lambda shard, _: shard.anchors()[1], nothing)
    passages = meet(lambda shard, elsewhere: shard.passages(elsewhere)[1], anchors)
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return texts.groupBy("text_shard").cogroup(passages.groupBy("text_shard")).applyInArrow(clean, schema)
