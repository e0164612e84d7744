"""Toxic documents by multiple-instance learning: labels for documents, scores for sentences.

A document counts as toxic if any of its sentences is. Each sentence has a probability from a
linear model over its words, and a document's score is their noisy-or: one minus the product
of the sentences' complements. Training needs only document labels; its gradient falls on the
sentences that explain a label. The same scores then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.ragged import flat, slices, span_hashes, words
from stratum.llm.sampling import hashed_sample

BUCKETS = 1 << 20
STEMS = (4, 6)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 256)]] = True
_IN_SENTENCE = np.ones(256, bool)
_IN_SENTENCE[[ord(char) for char in ".!?\n"]] = False


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets and their sentences; the sentences' starts and ends in bytes; each text's first sentence.

    Words are runs of letters in lower case; sentences end at `.`, `!`, `?` and line feeds. A
    word counts as a whole and by its first 4 and 6 bytes, which unseen inflections share.
    """
    data, offsets = flat(texts)
    starts, ends, first = words(data, offsets, _IN_SENTENCE)
    begins, stops, _ = words(data, offsets, _IN_WORD)
    sentence = np.searchsorted(starts, begins, "right") - 1
    longer = [np.flatnonzero(stops - begins > size) for size in STEMS]
    spans = np.concatenate([stops, *(begins[some] + size for some, size in zip(longer, STEMS))])
    begins = np.concatenate([begins, *(begins[some] for some in longer)])
    sentence = np.concatenate([sentence, *(sentence[some] for some in longer)])
    return (span_hashes(_LOWER[data], begins, spans) >> np.uint64(44)).astype(np.int64), sentence, starts, ends, first


@dataclass
class ToxicityModel:
    """Word weights by bucket and the score of an empty sentence, as log-odds."""

    weights: np.ndarray
    bias: float

    def sentences(self, buckets: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(sentence, self.weights[buckets], count), -30, 30)))


def fit(texts: list[str | None], toxic: np.ndarray, min_docs: int = 15, epochs: int = 200, rate: float = 0.1, penalty: float = 2e-5) -> ToxicityModel:
    """Train on documents' labels with Adam over full batches; words in under `min_docs` documents don't count."""
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    frequency, parts, doc_of, sentences, docs = np.zeros(BUCKETS, np.int64), [], [np.zeros(0, np.int64)], 0, 0
    for part in slices(iter([batch]), "text"):
        buckets, sentence, starts, _, first = sentence_words(part.column("text"))
        doc = np.repeat(np.arange(part.num_rows), np.diff(first))
        frequency += np.bincount(np.unique(doc[sentence] * BUCKETS + buckets) % BUCKETS, minlength=BUCKETS)
        parts.append((buckets.astype(np.int32), sentence.astype(np.int32), slice(sentences, sentences + len(starts))))
        doc_of.append(doc + docs)
        sentences, docs = sentences + len(starts), docs + part.num_rows
    known = np.flatnonzero(frequency >= min_docs)
    column = np.full(BUCKETS, -1, np.int32)
    column[known] = np.arange(len(known))
    for number, (buckets, sentence, own) in enumerate(parts):  # the driver holds small numbers, and widens one part at a time
        held = column[buckets] >= 0
        parts[number] = column[buckets[held]], sentence[held], own
    doc_of = np.concatenate(doc_of)

    base = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    values = np.append(np.zeros(len(known)), np.log(base / max(1.0, sentences / max(1, len(texts)))))
    step, square = np.zeros_like(values), np.zeros_like(values)
    for epoch in range(1, epochs + 1):
        odds = np.full(sentences, values[-1])
        for columns, sentence, own in parts:
            odds[own] += np.bincount(sentence, values[columns], own.stop - own.start)
        odds = np.clip(odds, -30, 30)
        chance = 1 / (1 + np.exp(-odds))
        clean = np.exp(np.bincount(doc_of, np.log1p(-chance), len(texts)))
        pull = np.where(toxic > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)[doc_of] * chance
        slope = np.append(np.zeros(len(known)), pull.sum())
        for columns, sentence, own in parts:
            slope[:-1] += np.bincount(columns, pull[own][sentence], len(known))
        slope /= max(1, len(texts))
        slope[:-1] += penalty * np.sign(values[:-1])
        step = 0.9 * step + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values -= rate * (step / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-6)
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = values[:-1]
    return ToxicityModel(weights, float(values[-1]))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000, max_bytes: int = 20_000) -> ToxicityModel:
    """Fit on about `sample_docs` documents of each label among those of at most `max_bytes` bytes.

    `labels` has `doc_id` and `toxic` (0 or 1; others are ignored).
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    sample = hashed_sample(labels, sample_docs, group=F.col("toxic"))
    texts = docs.where(F.octet_length("text") <= max_bytes).select("doc_id", "text")
    rows = texts.join(F.broadcast(sample), "doc_id").limit(8 * sample_docs).select("text", "toxic").toArrow()
    return fit(rows["text"].to_pylist(), rows["toxic"].to_numpy())


_OFFENDING = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Add `toxicity`, from 0 to 1, and `offending`: the sentences that alone reach `threshold`.

    Each has its start and end in UTF-8 bytes of the text and its score. Every sentence of
    the whole text counts. Texts that are NULL, empty or without sentences score 0. Columns
    of these names are replaced; rows and other columns stay.
    """
    kept = [name for name in docs.columns if name not in ("toxicity", "offending")]
    returned = [name for name in kept if keep_text or name != "text"]
    schema = T.StructType([*docs.select(*returned).schema.fields, T.StructField("toxicity", T.DoubleType()), T.StructField("offending", _OFFENDING)])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            buckets, sentence, starts, ends, first = sentence_words(part.column("text"))
            chance = shared.value.sentences(buckets, sentence, len(starts))
            counts = np.diff(first)
            doc_of = np.repeat(np.arange(part.num_rows), counts)
            scores = -np.expm1(np.bincount(doc_of, np.log1p(-chance), part.num_rows))
            bad = np.flatnonzero(chance >= threshold)
            begin = flat(part.column("text"))[1][doc_of[bad]]
            spans = pa.StructArray.from_arrays([pa.array(starts[bad] - begin), pa.array(ends[bad] - begin), pa.array(chance[bad])], fields=list(span))
            offending = pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, first).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in returned), pa.array(scores), offending], names=[*returned, "toxicity", "offending"]
            )

    return docs.select(*kept).mapInArrow(score, schema)
