"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form.

The vocabulary is indexed by position: for each position and letter, a bit set holds the words
with that letter there. A word is looked up letter by letter. One bit set keeps the words that
agree so far, and three more those with one letter replaced, added or left out so far; each
step combines them with the index at the same or a neighbouring position, 64 words at a time.

Two words one edit apart share their first or last half. So the vocabulary is searched in groups
of equal halves, which keeps the work near the vocabulary's size, and each pair counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.ragged import flat, slices, words
from stratum.session import ensure_checkpoint_dir

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True  # all characters that begin with C3 are U+00C0 to U+00FF
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of letters A to Z, a to z and U+00C0 to U+00FF in rows of UTF-8 text."""
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    return words(inside.view(np.uint8), offsets, np.arange(256) == 1)[:2]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """The runs of letters A to Z, a to z and U+00C0 to U+00FF in all texts, A to Z in lower case: `word`, `n`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            data, offsets = flat(part.column(text))
            starts, ends = letter_runs(data, offsets)
            cuts = np.unique(np.concatenate([[0], starts, ends, [len(data)]]))
            pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(_LOWER[data]))
            found = pieces.take(pa.array(np.searchsorted(cuts, starts))).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _bits(held: np.ndarray) -> np.ndarray:
    """Rows of booleans as bit sets, padded to whole 64-bit words."""
    padded = np.zeros((*held.shape[:-1], -(-held.shape[-1] // 64) * 64), bool)
    padded[..., : held.shape[-1]] = held
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


class PositionIndex:
    """Bit sets over a list of words (rows of letter codes, padded with zeros) by position and letter."""

    def __init__(self, letters: np.ndarray):
        alphabet, self.codes = np.unique(letters, return_inverse=True)
        self.codes = self.codes.reshape(letters.shape)
        self.sizes = np.count_nonzero(letters, axis=1)
        places = _bits(self.codes.T[:, None] == np.arange(len(alphabet))[:, None])
        border = np.zeros_like(places[:1])
        self.sets = np.concatenate([border, places, border])
        self.of_size = {int(size): _bits(self.sizes == size) for size in np.unique(self.sizes)}

    def near(self, queries: np.ndarray, apart: int = 0) -> np.ndarray:
        """Bit sets of the words exactly one edit away from each of `queries`, words of one size given by number.

        Words that share the first `apart` letters are left out, if it isn't zero.
        """
        size = int(self.sizes[queries[0]])
        empty = np.zeros((len(queries), self.sets.shape[2]), np.uint64)
        same, replaced, added, left_out, together = ~empty, empty, ~empty, empty, empty
        for place in range(size):
            before, here, after = (self.sets[place + shift, self.codes[queries, place]] for shift in range(3))
            replaced = replaced & here | same & ~here
            left_out = left_out & before | same
            same = same & here
            added = added & after | same
            if place + 1 == apart:
                together = same
        near = empty
        for found, length in ((replaced, size), (added, size + 1), (left_out, size - 1)):
            if length in self.of_size:
                near = near | found & self.of_size[length]
        return near & ~together


def _under_halves(vocabulary: DataFrame, buckets: int) -> DataFrame:
    """Each word under its first and its last half, as the shorter word of a pair and as one that is longer by a letter."""
    keys = []
    for shorter in (F.length("word"), F.length("word") - 1):
        half = F.floor(shorter / 2).cast("int")
        for last, part in ((False, F.substring("word", F.lit(1), half)), (True, F.substring("word", -half, half))):
            keys.append(F.struct(shorter.alias("shorter"), F.lit(last).alias("last"), part.alias("half")))
    rows = vocabulary.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*")
    return rows.withColumn("bucket", F.pmod(F.xxhash64("shorter", "last", "half"), F.lit(buckets)))


def _near_in_bucket(rows: pa.Table, together: int = 256, cells: int = 1 << 20) -> pa.Table:
    """The near words that each word meets under a half: how many, and the most frequent one.

    Small groups share an index of about `together` words. A large one is searched for as many
    words at a time as fill `cells` 64-bit words.
    """
    rows = rows.sort_by([("shorter", "ascending"), ("last", "ascending"), ("half", "ascending"), ("n", "descending"), ("word", "ascending")])
    shorter, last = rows["shorter"].to_numpy(), rows["last"].to_numpy()
    half = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
    latin = [word.encode("latin-1") for word in rows["word"].to_pylist()]
    section = np.append(0, np.cumsum((shorter[1:] != shorter[:-1]) | (last[1:] != last[:-1])))
    group = np.append(0, np.cumsum((section[1:] != section[:-1]) | (half[1:] != half[:-1])))
    sizes = np.bincount(group)
    keep = np.flatnonzero(sizes[group] > 1)
    starts = keep[np.append(True, group[keep][1:] != group[keep][:-1])[: len(keep)]]
    word, near_words, form = [], [], []
    first = 0
    while first < len(starts):
        behind = first + 1
        held = int(sizes[group[starts[first]]])
        while behind < len(starts) and section[starts[behind]] == section[starts[first]] and held + sizes[group[starts[behind]]] <= together:
            held += int(sizes[group[starts[behind]]])
            behind += 1
        members = np.concatenate([np.arange(start, start + sizes[group[start]]) for start in starts[first:behind].tolist()])
        first = behind
        index = PositionIndex(np.array([latin[x] for x in members.tolist()]).view(np.uint8).reshape(len(members), -1))
        own = group[members]
        numbers = own - own[0]
        groups = _bits(np.arange(int(numbers[-1]) + 1)[:, None] == numbers)
        short = int(shorter[members[0]])
        for size in index.of_size:
            queries = np.flatnonzero(index.sizes == size)
            for some in np.array_split(queries, -(-len(queries) * groups.shape[1] // cells)):
                near = index.near(some, short // 2 if last[members[0]] else 0) & groups[numbers[some]]
                if size > short:  # two longer words meet in a group of their own
                    near &= ~index.of_size[size]
                some, near = some[near.any(axis=1)], near[near.any(axis=1)]
                column = (near != 0).argmax(axis=1)
                lowest = near[np.arange(len(some)), column]
                lowest = np.bitwise_count((lowest & -lowest) - np.uint64(1))
                word.append(members[some])
                near_words.append(np.bitwise_count(near).sum(axis=1, dtype=np.int64))
                form.append(members[column * 64 + lowest])  # members of a group stand by frequency
    word, near_words, form = (np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (word, near_words, form))
    return pa.table([rows["word"].take(word), pa.array(near_words), rows["word"].take(form), rows["n"].take(form)], names=["word", "n_near", "form", "form_n"])


def near_words(vocabulary: DataFrame, bucket_words: int = 20_000) -> DataFrame:
    """For each `word` that has any: `n_near`, the words one edit away, and the most frequent of them, `form`, with its `form_n`.

    `vocabulary` has distinct words of 2 or more letters up to U+00FF, and their counts `n`.
    """
    buckets = 4 * vocabulary.count() // bucket_words + 1
    found = _under_halves(vocabulary, buckets).groupBy("bucket").applyInArrow(lambda rows: _near_in_bucket(rows), "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts with the form that each is probably a variant of: `word`, `form`, `root`, `n`, `n_near`, `form_n`.

    Words are runs of letters, A to Z in lower case, of `least_letters` (2 or more) and
    `least_count` occurrences at least. `form` is the most frequent word one edit away, ties in
    code-point order, if it is `ratio` (2 or more) times as frequent; else it is NULL, and so is
    `form_n`. `root` follows the forms to the last. NULL and empty texts have no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = count_words(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)).checkpoint()
    often = F.col("form_n") >= ratio * F.col("n")
    chosen = [F.when(often, F.col(name)).alias(name) for name in ("form", "form_n")]
    found = vocabulary.join(near_words(vocabulary), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *chosen).checkpoint()
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(most.bit_length().bit_length()):  # a form is at least twice as frequent, and each join doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
