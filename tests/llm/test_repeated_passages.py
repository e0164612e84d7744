"""Removal of repeated passages against its definition."""

import random
from collections import Counter

import pytest

from stratum.llm.repeated_passages import COVERS, anchor_period, drop_repeated_passages


def slow_removal(texts, size):
    """Kept words of each text, from the definition."""
    split = [(text or "").split() for text in texts]
    counts = Counter(tuple(words[i : i + size]) for words in split for i in range(len(words) - size + 1))
    kept = []
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if counts[tuple(words[i : i + size])] > 1 for k in range(size)}
        kept.append((len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)))
    return kept


def test_any_two_places_meet_in_a_cover():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert anchor_period(35) == 21 and anchor_period(1) == 1


@pytest.mark.parametrize("size", [35, 8, 1])
def test_removal_equals_its_definition(spark, size):
    dice = random.Random(size)
    vocabulary = [f"w{i}" for i in range(4000)] + ["é", "中文"]
    shared = [dice.choices(vocabulary, k=dice.randint(size - 1, 3 * size)) for _ in range(12)]
    texts = [None, "", " \t ", "one", "same " * 90, " ".join(vocabulary * 3)]
    for _ in range(150):
        words = dice.choices(vocabulary, k=dice.randint(0, 60))
        for _ in range(dice.choice([0, 0, 1, 2])):
            at = dice.randint(0, len(words))
            words[at:at] = dice.choice(shared)
        texts.append(" \n".join(words))
    texts += texts[-5:] * 2
    rows = [(number % 100, text, "x") for number, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    found = drop_repeated_passages(docs, size, shard_bytes=6000, bucket_bytes=1000)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    expected = [(row[0], kept, before, gone) for row, (before, gone, kept) in zip(rows, slow_removal(texts, size))]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_an_empty_table_stays_empty(documents):
    assert drop_repeated_passages(documents([])).count() == 0
