"""Exact token counts for a sentencepiece byte-pair model by merging ragged arrays.

A batch's distinct words are laid out as one array of symbols. In each round every word
merges its lowest-ranked pair, all words at once, until no word has a pair left. What
remains are its tokens; a character without a piece of its own counts one token per byte.

A merge can only produce pieces of the vocabulary, so a text may be cut wherever two
characters are neighbours in no piece. That holds between a word and the space after it,
and inside long runs of unspaced script.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stratum.llm.ragged import flat, slices

SPACE = "▁"
_NONE = np.iinfo(np.int32).max


class MergeTable:
    """A model's pieces as numbered symbols, with the rank and result of each pair that merges."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not special(i)}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces that go on after a space are not supported")
        chars = sorted({char for piece in scores for char in piece})
        symbols = {char: number for number, char in enumerate(chars)}
        merged = sorted((piece for piece in scores if len(piece) > 1), key=lambda piece: -scores[piece])
        self.first_merged = len(chars)
        symbols.update({piece: number for number, piece in enumerate(merged, len(chars))})

        self.symbol_of = np.full(0x110000, -1, np.int32)
        self.symbol_of[[ord(char) for char in chars]] = np.arange(len(chars))
        self.symbol_of[ord(" ")] = symbols[SPACE]
        self.has_piece = np.array([char in scores for char in chars])
        self.size = np.int64(len(symbols))

        keys, results = [], []
        self.safe = np.ones(len(symbols), bool)  # no merge of the symbol ranks before the symbol itself
        for piece in merged:
            result = symbols[piece]
            for cut in range(1, len(piece)):
                a, b = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if a is not None and b is not None:
                    keys.append(a * int(self.size) + b)
                    results.append(result)
                    for part in (a, b):
                        if part > result:
                            self.safe[part] = False
        order = np.argsort(np.array(keys, np.int64))
        self.keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self.results = np.append(np.array(results, np.int32)[order], _NONE)
        near = {(symbols[a], symbols[b]) for piece in merged for a, b in zip(piece, piece[1:])}
        self.near = np.append(np.sort(np.array([a * int(self.size) + b for a, b in near], np.int64)), np.iinfo(np.int64).max)

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        """The symbol that each neighbouring pair merges into; symbols are numbered by rank."""
        keys = symbols[:-1] * self.size + symbols[1:]
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.results[at], _NONE)

    def count(self, words: list[str]) -> np.ndarray:
        """How many tokens each word has; spaces in front belong to the word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        symbols = self.symbol_of[points].astype(np.int64)
        known = symbols >= 0
        alone = known.copy()
        alone[known] = self.has_piece[symbols[known]]
        in_bytes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000).astype(np.int64)
        counts = np.bincount(word[~known], in_bytes[~known], len(words)).astype(np.int64)
        cost = np.where(alone, 1, in_bytes)[known]

        # Sequences end at unknown characters, at word ends and where no piece holds both neighbours.
        place = np.flatnonzero(known)
        symbols, word = symbols[known], word[known]
        if not len(symbols):
            return counts
        keys = symbols[:-1] * self.size + symbols[1:]
        joined = (self.near[np.searchsorted(self.near, keys)] == keys) & (word[:-1] == word[1:]) & (np.diff(place) == 1)
        sequence = np.concatenate([[0], np.cumsum(~joined)])
        ranks = np.where(joined, self._ranks(symbols), _NONE)
        while len(symbols):
            # Put aside the sequences without a pair to merge.
            first = np.flatnonzero(np.concatenate([[True], sequence[1:] != sequence[:-1]]))
            lengths = np.diff(np.append(first, len(symbols)))
            least = np.minimum.reduceat(np.append(ranks, _NONE), first)
            active = np.repeat(least < _NONE, lengths)
            over = ~active
            counts += np.bincount(word[over], np.where(symbols[over] < self.first_merged, cost[over], 1), len(words)).astype(np.int64)
            if over.all():
                break
            chosen = (np.append(ranks, _NONE) == np.repeat(least, lengths)) & active
            at = np.flatnonzero(chosen)
            # Of pairs that overlap, every second one merges; of a symbol that isn't safe, only a sequence's first pair.
            run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
            step = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            leading = np.concatenate([[True], sequence[at][1:] != sequence[at][:-1]])
            at = at[(step % 2 == 0) & (self.safe[ranks[at]] | leading)]
            symbols[at] = ranks[at]
            active[at + 1] = False
            symbols, word, sequence, cost = symbols[active], word[active], sequence[active], cost[active]
            ranks = np.where(sequence[:-1] == sequence[1:], self._ranks(symbols), _NONE)
        return counts


@lru_cache(maxsize=2)
def merge_table(model_file: str) -> MergeTable:
    """The worker's table for a model file, kept from task to task."""
    return MergeTable(model_file)


def count_texts(texts: pa.Array, table: MergeTable) -> np.ndarray:
    """How many tokens each text has; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    blank, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(blank, texts, nothing))
    data, offsets = flat(pc.replace_substring(spaced, SPACE, " "))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    blank = np.flatnonzero(data == 0x20)
    cut[blank[(blank > 0) & (data[blank - 1] != 0x20)]] = True
    cuts = np.flatnonzero(cut)
    if len(cuts) < 2:
        return np.zeros(len(texts), np.int64)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
    counts = table.count(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    totals = np.concatenate([[0], np.cumsum(counts[words.indices.to_numpy()])])
    return np.diff(totals[np.searchsorted(cuts, offsets)])


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Add each text's token count as column `n_tokens`, replacing a column of that name.

    The count equals the library's without begin and end tokens. NULL and empty texts have
    none; repeated rows are counted each; an empty table stays empty.
    """
    kept = [name for name in docs.columns if name != n_tokens]
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(n_tokens, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(model_file)
        for part in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(count_texts(part.column(text), table))], names=[*kept, n_tokens])

    return docs.select(*kept).mapInArrow(count, schema)
