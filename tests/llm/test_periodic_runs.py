"""Periodic runs against their definition."""

import random

import numpy as np

from stratum.llm.periodic_runs import common_lengths, find_runs, recompress, with_runs


def slow_runs(words, repeats, least):
    """Every maximal run, from its definition."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic(dice, size, letters):
    """Words with some stretches that repeat, and some edits."""
    words = []
    while len(words) < size:
        part = dice.choices(letters, k=dice.randint(1, 6))
        words += part * dice.choice([1, 1, 2, 4, 5, 9]) + part[: dice.randint(0, len(part))]
    return words[:size]


def test_runs_equal_their_definition():
    dice = random.Random(0)
    for repeats, least in ((4, 6), (2, 2), (3, 10)):
        texts = [periodic(dice, dice.choice([0, 1, 5, 6, 7, 30, 200]), range(dice.choice([1, 2, 3, 30]))) for _ in range(400)]
        first = np.cumsum([0, *map(len, texts)])
        found = [[] for _ in texts]
        for row, *run in find_runs(np.array([word for text in texts for word in text], np.int64), first, repeats, least).tolist():
            found[row].append(tuple(run))
        assert found == [slow_runs(text, repeats, least) for text in texts]


def test_grammar_tells_how_far_places_agree():
    dice = random.Random(1)
    for letters in (1, 2, 5):
        text = periodic(dice, 500, range(letters)) + [99]
        a, b = np.array([dice.sample(range(500), 2) for _ in range(3000)]).T
        expected = []
        for x, y in zip(a.tolist(), b.tolist()):
            length = 0
            while max(x, y) + length < 501 and text[x + length] == text[y + length]:
                length += 1
            expected.append(length)
        assert common_lengths(recompress(np.array(text)), a, b).tolist() == expected


def test_long_texts_of_one_word_or_sentence():
    runs = find_runs(np.zeros(300_000, np.int64), np.array([0, 300_000]))
    assert runs.tolist() == [[0, 0, 300_000, 1]]
    runs = find_runs(np.tile(np.arange(700), 300), np.array([0, 5, 210_000]))
    assert runs.tolist() == [[1, 0, 209_995, 700]]


def test_runs_are_cut_to_one_period_and_columns_stay(spark):
    rows = [(1, " x  ha\tha ha ha ha ha ha é ", "k"), (1, None, "k"), (None, "", None), (2, "\n", "k"), (3, "a b c " * 5 + "a d", "k"), (3, "a b c " * 5 + "a d", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = with_runs(docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    plain = [(row.doc_id, row.text, row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in found.collect()]
    runs = {1: [(1, 7, 1)], 3: [(0, 16, 3)]}
    collapsed = {1: "x ha é", 3: "a b c d"}
    expected = [(i, t, len((t or "").split()), runs[i] if len(t or "") > 1 and i in runs else [], collapsed[i] if len(t or "") > 1 and i in collapsed else "") for i, t, _ in rows]
    assert sorted(plain, key=str) == sorted(expected, key=str)
    assert with_runs(docs.limit(0)).count() == 0
