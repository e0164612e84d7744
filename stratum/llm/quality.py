"""Quality rules learned as a decision list over text statistics.

`with_statistics` measures every document. From labelled rows, sequential covering learns
which documents to drop: a rule grows one threshold at a time on two thirds of the rows it
has left, is pruned on the other third, and joins the list if it stays precise there. The
list is short and readable, and becomes one conditional expression that Spark compiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.ragged import IS_SPACE, flat, mix, slices, span_hashes, words
from stratum.llm.sampling import hashed_sample

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_lines", "n_short_lines")
_SYMBOL, _UPPER, _DIGIT = np.zeros((3, 256), bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[0x41:0x5B] = True
_DIGIT[0x30:0x3A] = True
_IN_LINE = np.ones(256, bool)
_IN_LINE[0x0A] = False

#: Shares and means that rules may test, from the counts.
FEATURES = {
    "n_words": "n_words",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "short_line_share": "n_short_lines / greatest(n_lines, 1)",
}


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur elsewhere in their row, and which occurred there before."""
    keys = mix(keys ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    before[order[1:][same]] = True
    return again, before


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text, over all of it.

    Words end at ASCII white space. `word_chars` counts their code points, `n_symbols` the
    characters `#*$%&|<>`. `n_lines` are lines with a word, `n_dup_lines` those that equal an
    earlier one, `n_short_lines` those of under 30 bytes. `n_repeat_words` counts the words in
    three-word windows that the text holds more than once.
    """
    data, offsets = flat(texts)
    rows = len(offsets) - 1
    totals = lambda held: np.diff(np.concatenate([[0], np.cumsum(held)])[offsets])
    starts, ends, first = words(data, offsets)
    word_row = np.repeat(np.arange(rows), np.diff(first))
    line_starts, line_ends, _ = words(data, offsets, _IN_LINE)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, "right")
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_row = np.searchsorted(offsets, line_starts, "right") - 1

    hashes = span_hashes(data, starts, ends)
    windows = mix(mix(hashes[:-2]) + hashes[1:-1] * np.uint64(3)) + hashes[2:] * np.uint64(5)
    inside = np.flatnonzero(word_row[:-2] == word_row[2:])
    again = inside[_repeats(windows[inside], word_row[inside])[0]]
    repeated = np.zeros(len(starts), bool)
    for place in range(3):
        repeated[again + place] = True
    _, dup = _repeats(span_hashes(data, line_starts, line_ends), line_row)
    count = lambda row: np.bincount(row, minlength=rows).astype(np.int64)
    return dict(zip(COUNTS, (
        np.diff(first), totals(~IS_SPACE[data] & (data & 0xC0 != 0x80)), totals(_SYMBOL[data]), count(line_row[dup]), count(word_row[repeated]),
        totals(_UPPER[data]), totals(_DIGIT[data]), count(line_row), count(line_row[line_ends - line_starts < 30]),
    )))


def with_statistics(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the counts of `measure` to every document, replacing columns of their names; NULL counts as empty."""
    kept = [name for name in docs.columns if name not in COUNTS]
    returned = [name for name in kept if keep_text or name != text]
    schema = T.StructType([*docs.select(*returned).schema.fields, *(T.StructField(name, T.LongType()) for name in COUNTS)])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            counts = measure(part.column(text))
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in returned), *map(pa.array, counts.values())], names=[*returned, *counts])

    return docs.select(*kept).mapInArrow(add, schema)


@dataclass(frozen=True)
class Condition:
    """A feature at or above (`at_least`), or else at or below, a threshold."""

    feature: str
    at_least: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] >= self.threshold if self.at_least else values[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= F.lit(self.threshold) if self.at_least else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, least: int) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain over the rows given, covering at least `least` bad ones."""
    best: tuple[float, Condition | None] = (0.0, None)
    before = np.log2(max(bad.mean(), 1e-9))
    for feature, value in values.items():
        for at_least in (True, False):
            order = np.argsort(-value if at_least else value, kind="stable")
            ordered, hits = value[order], np.cumsum(bad[order])
            last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], False))
            last = last[hits[last] >= least]
            if not len(last):
                continue
            gains = hits[last] * (np.log2(hits[last] / (last + 1)) - before)
            at = int(np.argmax(gains))
            if gains[at] > best[0] + 1e-9:
                threshold = (ordered[last[at]] + ordered[last[at] + 1]) / 2
                best = float(gains[at]), Condition(feature, at_least, float(threshold))
    return best


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, max_rules: int = 12, max_conditions: int = 4, least: int = 10) -> list[Rule]:
    """An ordered list of rules that cover bad rows; each is right for `precision` of the pruning rows it covers."""
    rules: list[Rule] = []
    left = np.arange(len(bad))
    shuffled = np.random.default_rng(0).permutation(len(bad))
    while len(rules) < max_rules and bad[left].sum() >= 3 * least:
        grow, prune = left[shuffled[left] % 3 > 0], left[shuffled[left] % 3 == 0]
        rule: Rule = ()
        inside = grow
        while len(rule) < max_conditions and len(inside) and not bad[inside].all():
            _, condition = _best_condition({name: value[inside] for name, value in values.items()}, bad[inside], least)
            if condition is None:
                break
            rule += (condition,)
            inside = inside[condition.holds({name: value[inside] for name, value in values.items()})]
        held = {name: value[prune] for name, value in values.items()}

        def worth(some: Rule) -> tuple[float, int]:
            covered = _covered(some, held)
            hits = int(bad[prune][covered].sum())
            return (hits + 1) / (int(covered.sum()) + 2), hits

        cuts = [rule[:size] for size in range(1, len(rule) + 1)]
        precise = [cut for cut in cuts if worth(cut)[0] >= precision]
        if not precise:
            break
        rule = max(precise, key=lambda cut: (worth(cut)[1], -len(cut)))
        rules.append(rule)
        left = left[~_covered(rule, {name: value[left] for name, value in values.items()})]
    return rules


def train(statistics: DataFrame, labels: DataFrame, sample_docs: int = 20_000, **options) -> list[Rule]:
    """Learn rules from about `sample_docs` labelled documents of each quality.

    `statistics` has `doc_id` and the counts; `labels` has `doc_id` and `quality` (0 is bad, 1
    good, others are ignored).
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    sample = hashed_sample(labels, sample_docs, group=F.col("quality"))
    features = [F.expr(text).cast("double").alias(name) for name, text in FEATURES.items()]
    rows = statistics.join(sample, "doc_id").select("quality", *features).limit(8 * sample_docs).toArrow()
    return learn_rules({name: rows[name].to_numpy() for name in FEATURES}, rows["quality"].to_numpy() == 0, **options)


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is kept: false at the first rule that covers it, true if none does."""
    column = F
    for rule in rules:
        held = rule[0].column()
        for condition in rule[1:]:
            held = held & condition.column()
        column = column.when(held, False)
    return column.otherwise(True) if rules else F.lit(True)
