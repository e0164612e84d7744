"""Token ids, counts, files and packing against the tokenizer libraries."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stratum.llm import token_files
from stratum.llm.packing import pack_documents, pack_lengths, step_groups
from stratum.llm.pieces import PieceEncoder
from stratum.llm.token_counts import count_texts, count_tokens, merge_table
from stratum.llm.token_files import Shard, compress, read_token_files, write_token_files

ODD = [
    "", None, " a", "a  b", " \n", "a\n\nb", "a\nb c", "x <|endoftext|> y", "x.<|endoftext|>.y", "<|endoftext|>", "I'm  é é b\xa0c", "a \n b",
    "中文 字 a", "tail ", "🎉 🎉 a", "A\tb c\r\nd", "İ ß ǅ x", "a 's b'll 'd", "it.s a", "a,b×.d é.x é×. ÷.a", "1.a 2a.", "a.'s b.'ll", "ª.b º,c µ.x",
    "<s> </s> <unk> <0x0A>", "▁▁a▁b ▁c", "a" * 500, " " * 333, "aaaa aaab" * 50, "-" * 77, "hello" * 300 + "界世", "\x00a",
]


def noise(count: int, letters: str) -> list[str]:
    dice = random.Random(0)
    return ["".join(dice.choices(letters, k=dice.randint(0, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def byte_tokenizer(tokenizers):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")


def test_pieces_give_the_ids_of_whole_texts(tokenizers, byte_tokenizer):
    texts = ODD + noise(2000, "ab '.,\n\té×1 sd<|")
    ids, offsets = PieceEncoder(f"{tokenizers}/byte_bpe_50k.json", max_pieces=500).encode(pa.array(texts))
    for row, text in enumerate(texts):
        assert ids[offsets[row] : offsets[row + 1]].tolist() == byte_tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_merged_counts_equal_the_library(tokenizers):
    import sentencepiece

    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = ODD + noise(2000, "ab =-\n中é")
    assert count_texts(pa.array(texts), merge_table(model)).tolist() == [len(library.encode(text or "")) for text in texts]


def test_counts_keep_rows_and_replace_a_clashing_column(spark, tokenizers):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, n_tokens string")
    counted = count_tokens(docs, f"{tokenizers}/piece_bpe_32k.model")
    assert counted.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(map(tuple, counted.collect()), key=str) == [(1, "a b", 2), (1, "a b", 2), (None, None, 0)]
    assert count_tokens(docs.limit(0), f"{tokenizers}/piece_bpe_32k.model").count() == 0


@pytest.mark.parametrize("ids", [[], [1], [1] * 50, [1] * 51, [1, 2] * 100, list(range(300)), [i * i % 7 for i in range(5000)]])
def test_grammar_round_trip_at_any_position(ids):
    ids = np.array(ids, np.uint32)
    shard = Shard(compress(ids, 50_257))
    assert (shard.read() == ids).all()
    dice = random.Random(1)
    for _ in range(50):
        start, stop = sorted(dice.choices(range(len(ids) + 1), k=2))
        assert (shard.read(start, stop) == ids[start:stop]).all()


def test_grammar_shrinks_repeated_text():
    ids = np.tile(np.arange(100, 200, dtype=np.uint32), 200)
    assert len(compress(ids, 50_257)) < len(ids) / 4


def test_grammar_goes_on_until_no_pair_is_frequent():
    dice = np.random.default_rng(0)
    copies = np.tile(dice.integers(0, 50_000, 5000, np.uint32), 100)
    many_pairs = dice.permutation(np.repeat(dice.integers(0, 50_000, (20_000, 2), np.uint32), 20, axis=0)).ravel()
    for ids, most in ((copies, len(copies) / 5), (many_pairs, 2.6 * len(many_pairs)), (np.ones(50_000, np.uint32), 300)):
        payload = compress(ids, 50_257)
        shard = Shard(payload)
        pairs = Counter(zip(shard.symbols[:-1].tolist(), shard.symbols[1:].tolist()))
        assert len(payload) < most and (shard.read() == ids).all()
        assert all(count < 16 for (a, b), count in pairs.items() if a != b)


def test_growing_texts_take_few_rounds(monkeypatch):
    rounds = []
    find = token_files._frequent_pairs
    monkeypatch.setattr(token_files, "_frequent_pairs", lambda *given: rounds.append(1) or find(*given))
    ids = np.concatenate([np.arange(size, dtype=np.uint32) for size in range(1, 600)])  # each text adds one id to the last
    assert (Shard(compress(ids, 50_257)).read() == ids).all() and len(rounds) < 50


def test_token_files_return_every_document_in_order(spark, documents, byte_tokenizer, tokenizers, tmp_path):
    rows = [(number, text) for number, text in enumerate(ODD + noise(50, "ab c\n"))] + [(3, "again"), (3, "again"), (None, "no id")]
    write_token_files(documents(rows).repartition(5), str(tmp_path / "ids"), f"{tokenizers}/byte_bpe_50k.json", end_id=2, shard_bytes=200)
    start = 0
    key = lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    read = {row.start: row for row in read_token_files(spark, str(tmp_path / "ids")).collect()}
    for doc_id, text in sorted(rows, key=key):
        ids = byte_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        row = read.pop(start)
        assert (row.doc_id, row.n_tokens, bytes(row.ids)) == (doc_id, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not read


@pytest.mark.parametrize("lengths", [[], [1], [5000], [2048] * 3, [1500] * 40, list(range(1, 900)), [3, 2, 1, 4096, 2047, 2049]])
def test_packing_covers_documents_and_fills_sequences(lengths):
    lengths = np.array(lengths, np.int64)
    pieces, sizes = pack_lengths(lengths)
    for keys, place, whole in ((0, 1, lengths), (3, 4, sizes)):
        at = np.zeros(len(whole), np.int64)
        for piece in pieces[np.lexsort((pieces[:, place], pieces[:, keys]))]:
            assert piece[place] == at[piece[keys]]
            at[piece[keys]] += piece[2]
        assert (at == whole).all()
    assert all(size & (size - 1) == 0 and size <= 2048 for size in sizes.tolist())


def test_step_groups_hold_one_size_and_equal_tokens():
    sizes = np.array([2048] * 5 + [512] * 20)
    steps = step_groups(sizes, 4096)
    assert [sizes[steps == step].sum() for step in np.unique(steps)] == [4096, 4096, 2048, 4096, 4096, 2048]
    assert all(len(set(sizes[steps == step])) == 1 for step in steps)


def test_packed_ids_rebuild_the_documents(documents, byte_tokenizer, tokenizers):
    rows = [(number, text) for number, text in enumerate(ODD + ["word " * 9000])]
    packed = pack_documents(documents(rows), f"{tokenizers}/byte_bpe_50k.json", end_id=1).orderBy("doc_id", "start").collect()
    for doc_id, text in rows:
        ids = np.array(byte_tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert zlib.crc32(b"".join(bytes(piece.ids) for piece in packed if piece.doc_id == doc_id)) == zlib.crc32(ids)
    assert pack_documents(documents([]), f"{tokenizers}/byte_bpe_50k.json", end_id=1).count() == 0
