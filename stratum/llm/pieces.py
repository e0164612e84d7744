"""Byte-pair token ids of whole texts, encoding each distinct piece once.

A byte-level tokenizer splits a text before it merges. A split always falls before a
single space and around a single line feed that stand between two visible characters, and
between a letter and a punctuation mark other than an apostrophe. Cutting there and
encoding the pieces apart therefore gives the ids of the whole text. Running text repeats
most of its pieces, so the library sees each only once per worker.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratum.llm.ragged import flat, spread

def _table(*values: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_VISIBLE = _table(*range(0x21, 0x7F))
_LETTER = _table(*range(0x41, 0x5B), *range(0x61, 0x7B))
_MARK = _VISIBLE & ~_LETTER & ~_table(*b"'0123456789")
#: Lead bytes of two-byte characters that are never white space.
_LEAD = _table(*range(0xC3, 0xE0))
#: Second bytes after C3 that are signs, not letters.
_SIGN = _table(0x97, 0xB7)
#: Pieces that the tokenizer never splits before it merges.
_WORD = "^ ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+$"
#: Byte-level models read a printable Latin-1 byte as itself and the other bytes, in order, as the letters from U+0100 on.
_OTHER_BYTES = [byte for byte in range(256) if not (0x21 <= byte <= 0x7E or 0xA1 <= byte <= 0xAC or byte >= 0xAE)]
_BYTE_LETTERS = {chr(byte): chr(0x100 + place) for place, byte in enumerate(_OTHER_BYTES)}


def piece_starts(data: np.ndarray, offsets: np.ndarray, whole: tuple[bytes, ...] = ()) -> np.ndarray:
    """Offsets of the pieces of all rows; each row's start is one, and the last is the end of the data.

    The strings in `whole` are never cut.
    """
    size = len(data)
    cut = np.zeros(size + 1, bool)
    cut[offsets] = True
    if size > 2:
        at = np.flatnonzero((data == 0x20) | (data == 0x0A))
        at = at[(at > 0) & (at < size - 1)]
        at = at[~cut[at] & ~cut[at + 1]]
        left = _VISIBLE[data[at - 1]] | (data[at - 1] >= 0x80) & (at > 1) & _LEAD[data[at - 2]]
        right = _VISIBLE[data[at + 1]] | _LEAD[data[at + 1]]
        at = at[left & right]
        marks = np.flatnonzero(_MARK[data])
        before = marks[marks > 1]
        accented = (data[before - 2] == 0xC3) & (data[before - 1] >= 0x80) & ~_SIGN[data[before - 1]]
        before = before[_LETTER[data[before - 1]] | accented]
        after = marks[marks < size - 1] + 1
        cut[at] = True
        cut[at[data[at] == 0x0A] + 1] = True
        cut[before] = True
        cut[after[_LETTER[data[after]]]] = True
        for text in whole:
            for found in re.finditer(re.escape(text), data):
                cut[found.start() + 1 : found.end()] = False
        cut[offsets] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes batches of texts with a tokenizer file, remembering the ids of up to `max_pieces` pieces."""

    def __init__(self, tokenizer_file: str, max_pieces: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_pieces = max_pieces
        self.special = tuple(token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(self.max_pieces + 1, np.int64)

    def _encode_words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `_encode`, for pieces that match `_WORD`: each is merged as a whole, so the model needs no splitting."""
        letters = "\n".join(pieces).encode().decode("latin-1")
        for byte, letter in _BYTE_LETTERS.items():  # far faster than str.translate
            letters = letters.replace(byte, letter)
        tokenize = self.tokenizer.model.tokenize
        encoded = [[token.id for token in tokenize(piece)] for piece in letters.split("\u010a")]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(counts.sum())), counts

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and each piece's number of ids."""
        encoded = [piece.ids for piece in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(counts.sum())), counts

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and store their ids."""
        plain = pc.match_substring_regex(pa.array(pieces, pa.large_string()), _WORD)
        words, others = list(compress(pieces, plain.to_pylist())), list(compress(pieces, pc.invert(plain).to_pylist()))
        pieces = words + others
        parts = [self._encode_words(words)] if words else []
        parts += [self._encode(others[at : at + 4096]) for at in range(0, len(others), 4096)]
        ids, counts = (np.concatenate(part) for part in zip(*parts))
        first, total = len(self.known), len(ids)
        if first + len(pieces) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(first + len(pieces), np.int64)])
        begin = int(self.starts[first])
        self.starts[first + 1 : first + 1 + len(pieces)] = begin + np.cumsum(counts)
        if begin + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), total), np.uint32)])
        self.ids[begin : begin + total] = ids
        self.known.update(zip(pieces, range(first, first + len(pieces))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offset into it; NULL counts as empty."""
        data, offsets = flat(texts)
        cuts = piece_starts(data, offsets, self.special)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        column = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        column = column.dictionary_encode()
        pieces = column.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(pieces) > self.max_pieces:
            self._forget()
        if new := [piece for piece in pieces if piece not in self.known]:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[column.indices.to_numpy()]
        begins = self.starts[place]
        lengths = self.starts[place + 1] - begins
        stops = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[spread(begins, lengths)], stops[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker's encoder for a file, kept from task to task."""
    return PieceEncoder(tokenizer_file)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add `end_id` after each row's ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def id_bytes(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Spans of ids as a binary column of little-endian unsigned 32-bit integers."""
    taken = ids[spread(starts, lengths)].astype("<u4")
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * 4
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.binary())
