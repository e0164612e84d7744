"""Language identification with a small convolutional network over bytes.

Each byte has a learned vector. Filters of several widths pass over a window of fixed length,
the strongest response of each filter is kept, and a softmax layer turns these into
probabilities. Every window of a text is scored and the probabilities are averaged, so whole
texts count. The network is trained in numpy on windows of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.ragged import flat, slices
from stratum.llm.sampling import hashed_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@dataclass
class ByteNetwork:
    """Byte vectors (256 x E), filters ((4 E) x F), output weights (F x L) and biases, and the L languages."""

    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    languages: list[str]

    def respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses (windows x places x filters) and the inputs under each place."""
        seen = self.vectors[windows]
        count, length, size = seen.shape
        widest = self.filters.shape[0] // size
        places = length - widest + 1
        under = np.concatenate([seen[:, k : k + places] for k in range(widest)], axis=2)
        return (under.reshape(count * places, -1) @ self.filters).reshape(count, places, -1), under

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of byte windows (n x WINDOW)."""
        strongest = np.maximum(self.respond(windows)[0].max(axis=1) + self.filter_bias, 0)
        return _softmax(strongest @ self.output + self.bias)


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each row's bytes, and each window's row; the last ends with the row, short rows end in zeros."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[row] + np.minimum(number * WINDOW, np.maximum(sizes[row] - WINDOW, 0))
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[begin]
    short = np.flatnonzero(sizes[row] < WINDOW)
    if len(short):
        windows[short] = np.where(np.arange(WINDOW) < sizes[row[short], None], windows[short], 0)
    return windows, row


def fit(windows: np.ndarray, languages: np.ndarray, names: list[str], epochs: int = 8, size: int = 8, per_width: int = 16, batch: int = 64, rate: float = 3e-3) -> ByteNetwork:
    """Train on windows (n x WINDOW) and the index of each one's language in `names`, with Adam."""
    random = np.random.default_rng(0)
    mask = np.concatenate([np.repeat(np.arange(max(WIDTHS)) < width, size)[:, None] * np.ones(per_width) for width in WIDTHS], axis=1)
    filters = random.normal(0, 0.3, mask.shape) * mask
    parts = [random.normal(0, 0.5, (256, size)), filters, np.zeros(filters.shape[1]), random.normal(0, 0.1, (filters.shape[1], len(names))), np.zeros(len(names))]
    parts = [part.astype(np.float32) for part in parts]
    mask = mask.astype(np.float32)
    network = ByteNetwork(*parts, names)
    steps, squares, turn = [np.zeros_like(x) for x in parts], [np.zeros_like(x) for x in parts], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for some in np.split(order, range(batch, len(order), batch)):
            turn += 1
            responses, under = network.respond(windows[some])
            place = responses.argmax(axis=1)
            rows = np.arange(len(some))[:, None]
            strongest = np.take_along_axis(responses, place[:, None], 1)[:, 0] + network.filter_bias
            active = np.maximum(strongest, 0)
            error = _softmax(active @ network.output + network.bias)
            error[np.arange(len(some)), languages[some]] -= 1
            error /= len(some)
            back = (error @ network.output.T) * (strongest > 0)
            seen = under[rows, place]  # what stood under each filter's strongest place
            slope_filters = np.einsum("nf,nfk->kf", back, seen) * mask
            slope_vectors = np.zeros_like(network.vectors)
            pulled = back[:, :, None] * network.filters.T[None]
            for k in range(max(WIDTHS)):
                np.add.at(slope_vectors, windows[some][rows, place + k], pulled[:, :, k * size : (k + 1) * size])
            slopes = [slope_vectors, slope_filters, back.sum(0), active.T @ error, error.sum(0)]
            for part, slope, step, square in zip(parts, slopes, steps, squares):
                step += 0.1 * (slope - step)
                square += 0.001 * (slope**2 - square)
                part -= rate * (step / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return network


def train(docs: DataFrame, sample_docs: int = 1500) -> ByteNetwork | None:
    """Fit on about `sample_docs` documents of each language in column `lang`, one window of each; None without any.

    The windows' places follow from the texts' hashes, so they cover all parts of texts.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select("lang", "text", F.xxhash64("text").alias("hash"))
    sample = hashed_sample(labelled, sample_docs, "hash", F.col("lang"))
    size = F.length("text")
    first = F.pmod("hash", F.greatest(size - WINDOW, F.lit(0)) + 1).cast("int") + 1
    rows = sample.select("lang", F.substring("text", first, F.lit(WINDOW)).alias("text")).toArrow()
    if not rows.num_rows:
        return None
    names = sorted(set(rows["lang"].to_pylist()))
    data, offsets = flat(rows["text"].combine_chunks())
    windows, row = windows_of(data, offsets)
    return fit(windows, np.searchsorted(names, rows["lang"].to_numpy())[row], names)


def predict_language(docs: DataFrame, network: ByteNetwork | None, keep_text: bool = True) -> DataFrame:
    """Add `lang_pred` and its probability `lang_score` from `text` alone.

    The result is `und` with score 0 where text is NULL or has no letter, and everywhere if
    there is no network. Columns of these names are replaced; rows and other columns stay.
    """
    kept = [name for name in docs.columns if name not in ("lang_pred", "lang_score")]
    returned = [name for name in kept if keep_text or name != "text"]
    schema = T.StructType([*docs.select(*returned).schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names = np.array([*(network.languages if network else []), "und"], object)
        for part in slices(batches, "text"):
            data, offsets = flat(part.column("text"))
            ascii_letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])[offsets]
            known = np.diff(ascii_letters) > 0
            for row in np.flatnonzero(~known & (np.diff(offsets) > 0)):
                known[row] = any(map(str.isalpha, part.column("text")[row].as_py()))
            sums = np.zeros((part.num_rows, len(names)))
            if network:
                windows, row = windows_of(data, offsets)
                for at in range(0, len(windows), 256):
                    np.add.at(sums[:, :-1], row[at : at + 256], network.predict(windows[at : at + 256]))
                sums /= np.maximum(np.bincount(row, minlength=part.num_rows), 1)[:, None]
            else:
                known[:] = False
            best = np.where(known, sums.argmax(axis=1), len(names) - 1)
            scores = np.clip(np.where(known, sums[np.arange(part.num_rows), best], 0.0), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in returned), pa.array(names[best], pa.string()), pa.array(scores)], names=[*returned, "lang_pred", "lang_score"]
            )

    return docs.select(*kept).mapInArrow(predict, schema)
