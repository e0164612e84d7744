"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from stratum.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_variants(texts, letters, least):
    lower = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    counts = {word: n for word, n in counts.items() if len(word) >= letters and n >= least}
    near = {word: sorted((-counts[x], x) for x in counts if one_edit(word, x)) for word in counts}
    form = {word: found[0][1] if found and -found[0][0] >= 2 * counts[word] else None for word, found in near.items()}
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), form[word] and counts[form[word]]))
    return rows


def test_variants_equal_a_comparison_of_all_words(documents):
    dice = random.Random(0)
    texts = [None, "", "12 ! 中文", "É", "ÀÉ×÷ÿ Æ"]
    for letters, longest in (("ab", 9), ("abcdeé", 6), ("xYzÿ", 40)):
        stock = ["".join(dice.choices(letters, k=dice.randint(2, longest))) for _ in range(500)]
        texts += [dice.choice([" ", "-", "中", "1"]).join(dice.choices(stock, weights=[1 / (i + 1) for i in range(500)], k=200)) for _ in range(30)]
    for least_letters, least in ((5, 3), (2, 1)):
        found = spelling.spelling_variants(documents(list(enumerate(texts))), least_letters, least)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = found.collect()
        assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == slow_variants(texts, least_letters, least)


def test_large_groups_are_searched_in_parts(spark):
    dice = random.Random(1)
    words = sorted({"prefix" + "".join(dice.choices("abc", k=6)) for _ in range(600)})
    rows = [(word, dice.randint(1, 9)) for word in words]
    vocabulary = spark.createDataFrame(rows, "word string, n long")
    counts = dict(rows)
    expected = {}
    for word in words:
        if near := sorted((-counts[x], x) for x in words if one_edit(word, x)):
            expected[word] = (len(near), near[0][1], -near[0][0])
    bucket = spelling._under_halves(vocabulary, 1).toArrow()
    parts = spelling._near_in_bucket(bucket, cells=50).to_pylist()
    totals = Counter()
    for part in parts:
        totals[part["word"]] += part["n_near"]
    assert totals == {word: near[0] for word, near in expected.items()}
    assert {row.word: tuple(row[1:]) for row in spelling.near_words(vocabulary).collect()} == expected


def test_no_texts_give_no_words(documents):
    assert spelling.spelling_variants(documents([(1, None)])).count() == 0
    assert spelling.spelling_variants(documents([])).count() == 0
