"""Near-duplicate documents by SimHash, found through deletion variants.

Two 64-bit fingerprints that differ in at most `max_bits` bits are cut into so few segments
that one segment differs in at most one bit. Each distinct fingerprint is indexed once per
bit position, under the segment around that position with the bit itself left out. Such a
pair then shares a key, so an equality join finds it and a bit count verifies it.

Copies share a fingerprint and enter the join once, however many there are. A frequent key
is only frequent in distinct fingerprints, and the join's large partitions can be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.components import connected_components
from stratum.llm.ragged import slices
from stratum.session import ensure_checkpoint_dir


def _hashes(text: str | None, shingle_words: int) -> list[int]:
    words = (text or "").encode().lower().split()  # on bytes, both keep to ASCII
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    else:
        shingles = [b" ".join(words)] if words else []
    return [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]


def simhash(texts: list[str | None], shingle_words: int = 3) -> np.ndarray:
    """64-bit fingerprints: a bit is set if it is set in over half the hashes of a text's word shingles.

    ASCII letters are lower-cased and words end at ASCII white space. A text of fewer words
    is one shingle; one without words has fingerprint zero.
    """
    hashes = [_hashes(text, shingle_words) for text in texts]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    bits = np.unpackbits(np.array([h for one in hashes for h in one], "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.zeros((len(hashes), 64), np.int64)
    if filled := np.flatnonzero(sizes).tolist():
        counts[filled] = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[filled], axis=0, dtype=np.int32)
    return np.packbits(2 * counts > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Replace column `text` by its fingerprint as a signed long, keeping the other columns."""
    kept = [name for name in docs.columns if name not in (text, fingerprint)]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(fingerprint, T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            values = simhash(part.column(text).to_pylist(), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), pa.array(values)], names=[*kept, fingerprint])

    return docs.select(*kept, text).mapInArrow(add, schema)


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs `a` < `b` of distinct fingerprints that differ in at most `max_bits` bits.

    `fingerprints` has one column of signed longs without repeats.
    """
    segments = max(2, max_bits // 2 + 1)
    bounds = [64 * k // segments for k in range(segments + 1)]
    keys = []
    for low, high in zip(bounds, bounds[1:]):
        for bit in range(low, high):
            rest = ((1 << (high - low)) - 1) ^ (1 << (bit - low))
            segment = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit(rest).cast("long"))
            keys.append(F.lit(bit << 32).cast("long").bitwiseOR(segment))
    index = fingerprints.toDF("fp").select("fp", F.explode(F.array(*keys)).alias("key"))
    a, b = index.select(F.col("fp").alias("a"), "key"), index.select(F.col("fp").alias("b"), "key")
    bit = F.expr("cast(shiftright(a.key, 32) as int)")
    differs = F.col("a").bitwiseXOR(F.col("b"))
    # Pairs with an equal segment share all its keys; they count at its first bit.
    at_bit = F.call_function("getbit", differs, bit) == 1
    condition = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a") < F.col("b"))
        & (F.bit_count(differs) <= max_bits)
        & (at_bit | bit.isin(bounds[:-1]))
    )
    return a.alias("a").join(b.alias("b"), condition).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: `doc_id`, `text_hash`, `fingerprint`, `component_id` and `root`,
    the smallest fingerprint of its group.

    Documents link when their fingerprints differ in at most `max_bits` bits; `component_id`
    is the smallest `doc_id` that links reach, the document's own included (NULL ids don't
    count). Repeated rows give repeated results. NULL texts count as empty, and an empty
    table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    printed = with_fingerprints(narrow, shingle_words).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "component_id", "root")
    return printed.join(components, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with one row of each group of near-duplicates, that with the smallest `doc_id`.

    All columns stay as they are. Of rows repeated in `doc_id` and text, one stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")).distinct()
    columns = [F.col(f"docs.`{name}`") for name in docs.columns]
    hashed = docs.alias("docs").select(F.struct(*columns).alias("row"), F.col("docs.doc_id").alias("id"), F.xxhash64("docs.text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    return hashed.join(kept, same, "left_semi").groupBy("id", "hash").agg(F.first("row").alias("row")).select("row.*")
