"""Pack documents into training sequences of several context sizes.

Every document is tokenized and routed to the smallest context size that holds what is
left of it after full windows of the largest size. The tiers are packed from the longest
down: a window opens with the longest piece of its tier, and its gap is filled with the
longest pieces of shorter tiers that fit, the last one cut to size. The few tokens left at
the end form sequences whose lengths are powers of two. So no sequence needs padding.

Blocks of documents are packed where they are read, without a shuffle, and a task holds one
block at a time. Sequences of one context size are then dealt into step groups of equal
token counts, so that each training step sees one shape and the same amount of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stratum.llm.pieces import id_bytes, piece_encoder, with_end
from stratum.llm.ragged import slices

CONTEXTS = (2048, 1024, 512, 256)
PACKED = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, context int, step_id long, ids binary"
)


def pack_lengths(lengths: np.ndarray, contexts: tuple[int, ...] = CONTEXTS) -> tuple[np.ndarray, np.ndarray]:
    """Pack documents of the given token counts.

    Returns pieces as rows (document, start, length, sequence, offset) and each sequence's
    size. Pieces of a document cover it exactly once; sequences are gapless.
    """
    longest = contexts[0]
    full = lengths // longest
    document = np.repeat(np.arange(len(lengths)), full)
    first = np.concatenate([[0], np.cumsum(full)])[:-1]
    whole = np.arange(len(document)) - first[document]
    pieces = [np.stack([document, whole * longest, np.full(len(document), longest), np.arange(len(document)), np.zeros(len(document), np.int64)], 1)]
    sizes = [longest] * len(document)

    pool: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
    held = 0  # bit n is set while a piece of n tokens waits
    left = lengths - full * longest
    for n, doc, start in zip(left.tolist(), range(len(lengths)), (full * longest).tolist()):
        if n:
            pool[n].append((doc, start))
            held |= 1 << n

    rows = []
    waiting = int(left.sum())
    for context in contexts:
        while waiting >= context and (context == contexts[-1] or held.bit_length() - 1 > context // 2):
            gap = context
            while gap:
                fitting = held & ((2 << gap) - 1)
                size = fitting.bit_length() - 1 if fitting else (held & -held).bit_length() - 1
                doc, start = pool[size].pop()
                if not pool[size]:
                    held ^= 1 << size
                taken = min(size, gap)
                rows.append((doc, start, taken, len(sizes), context - gap))
                if size > taken:
                    pool[size - taken].append((doc, start + taken))
                    held |= 1 << (size - taken)
                gap -= taken
            sizes.append(context)
            waiting -= context
    gap = 0
    while held:
        size = held.bit_length() - 1
        doc, start = pool[size].pop()
        if not pool[size]:
            held ^= 1 << size
        while size:
            if not gap:
                context = gap = 1 << (waiting.bit_length() - 1)
                sizes.append(context)
                waiting -= context
            taken = min(size, gap)
            rows.append((doc, start, taken, len(sizes) - 1, context - gap))
            start, size, gap = start + taken, size - taken, gap - taken
    pieces.append(np.array(rows, np.int64).reshape(-1, 5))
    return np.concatenate(pieces), np.array(sizes, np.int64)


def step_groups(sizes: np.ndarray, step_tokens: int) -> np.ndarray:
    """Number the sequences' step groups: one size each, `step_tokens` tokens, the last of a size maybe fewer."""
    steps, following = np.zeros(len(sizes), np.int64), 0
    for size in np.unique(sizes)[::-1]:
        members = np.flatnonzero(sizes == size)
        steps[members] = following + np.arange(len(members)) // max(1, step_tokens // int(size))
        following = int(steps[members[-1]]) + 1
    return steps


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = 65_536,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per piece of a document in a sequence, with its token ids.

    `docs` needs `doc_id` and `text`; other columns are ignored. `start` counts the
    document's ids before the piece, `offset` the sequence's; `ids` holds little-endian
    unsigned 32-bit integers. NULL and empty texts are a lone end id. Repeated rows are
    packed once each, and an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        following = following_step = TaskContext.get().partitionId() << 33
        for block in blocks(batches, block_bytes):
            parts = [with_end(*encoder.encode(part.column("text")), end_id) for part in slices(iter(block), "text")]
            ids = np.concatenate([part[0] for part in parts])
            lengths = np.concatenate([np.diff(part[1]) for part in parts])
            begins = np.cumsum(lengths) - lengths
            pieces, sizes = pack_lengths(lengths, contexts)
            steps = step_groups(sizes, step_tokens) + following_step
            doc_ids = pa.chunked_array([part.column("doc_id") for part in block]).combine_chunks().cast(pa.int64())
            for first in range(0, len(pieces), 4096):
                document, start, length, sequence, offset = pieces[first : first + 4096].T
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.take(pa.array(document)), pa.array(start), pa.array(length), pa.array(lengths[document]),
                        pa.array(sequence + following), pa.array(offset), pa.array(sizes[sequence].astype(np.int32)),
                        pa.array(steps[sequence]), id_bytes(ids, begins[document] + start, length),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "context", "step_id", "ids"],
                )
            following += len(sizes)
            following_step = int(steps.max()) + 1

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)


def blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Gather row groups of about `block_bytes` of text."""
    block, held = [], 0
    for part in slices(batches, "text"):
        block.append(part)
        held += part.column("text").nbytes
        if held >= block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block
