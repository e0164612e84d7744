"""Benchmark leaks, personal data, quality rules, toxicity and language on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from stratum.llm import decontamination, language, quality, toxicity
from stratum.llm.decontamination import find_leaks, index_items, with_leaks
from stratum.llm.pii import check_digit_holds, find_spans, redact, redact_documents, with_spans

WORDS = "river stone window garden copper silent market bridge yellow planet winter doctor ladder basket engine forest".split()


def passage(dice, words=40):
    return " ".join(dice.choices(WORDS, k=words))


def edited(dice, text, edits):
    letters = list(text)
    for _ in range(edits):
        at, kind = dice.randrange(len(letters)), dice.randrange(3)
        letters[at : at + (kind != 1)] = [] if kind == 2 else [dice.choice("xyz")]
    return "".join(letters)


def plain_alignment(text: bytes, low: int, high: int, item: bytes, first: int, width: int) -> tuple[int, int, int]:
    """The fewest edits of a whole item within a band, its start (the latest one if several do) and its end, cell by cell."""
    costs = [(0, width - lane) for lane in range(width)]
    for row, letter in enumerate(item):
        after = []
        for lane in range(width):
            place = first + row + lane
            same = low <= place < high and text[place] == letter
            ways = [(costs[lane][0] + (not same), costs[lane][1])]
            ways += [(costs[lane + 1][0] + 1, costs[lane + 1][1])] if lane + 1 < width else []
            ways += [(after[-1][0] + 1, after[-1][1])] if lane else []
            after.append(min(ways))
        costs = after
    best = min(range(width), key=lambda lane: costs[lane])
    return costs[best][0], first + width - costs[best][1], first + len(item) + best


def test_alignment_within_a_band_equals_the_plain_table():
    rng = np.random.default_rng(5)
    items = [bytes(rng.choice(list(b"abc "), size).tolist()).replace(b"  ", b"a ").strip().ljust(size, b"b") for size in (8, 31, 32, 33, 64, 97, 150)]
    benchmark = index_items(list(range(len(items))), pa.array([item.decode() for item in items]), 0.1, 50)
    items = [benchmark.data[a:b].tobytes() for a, b in zip(benchmark.offsets, benchmark.offsets[1:])]
    text, cases = b"", []
    for which in rng.integers(0, len(items), 60).tolist():
        copy = bytearray(items[which])
        for place in rng.integers(0, len(copy), rng.integers(0, len(copy) // 8 + 1)).tolist():
            copy[place : place + 1] = [b"", b"x", b"cc"][rng.integers(3)]
        low = len(text) - int(rng.integers(0, 3)) if text else 0
        cases.append((low, len(text) + len(copy) - int(rng.integers(0, 2)), which, len(text) - int(rng.integers(0, 2 * benchmark.band))))
        text += bytes(copy)
    low, high, item, first = map(np.array, zip(*cases))
    found = zip(*(part.tolist() for part in decontamination.align(np.frombuffer(text, np.uint8), low, high, item, first, benchmark)))
    within = 0
    for case, aligned in zip(cases, found, strict=True):
        expected, budget = plain_alignment(text, case[0], case[1], items[case[2]], case[3], 2 * benchmark.band), benchmark.edits[case[2]]
        assert aligned == expected if expected[0] <= budget else aligned[0] > budget
        within += expected[0] <= budget
    assert 10 < within < len(cases)


def test_a_band_over_its_budget_is_not_aligned_to_the_end(monkeypatch):
    looked, windows = [], decontamination._windows
    monkeypatch.setattr(decontamination, "_windows", lambda *given: looked.append(1) or windows(*given))
    benchmark = index_items([1], pa.array(["abcdefgh" * 400]), 0.01, 50)
    at = np.zeros(1, np.int64)
    edits, *_ = decontamination.align(np.full(5000, ord("x"), np.uint8), at, at + 5000, at, at, benchmark)
    assert edits[0] > benchmark.edits[0] and len(looked) <= 2


def test_edited_items_are_found_and_other_texts_are_not():
    dice = random.Random(0)
    items = [passage(dice) for _ in range(20)]
    benchmark = index_items(np.arange(20), pa.array(items), 0.1, 50)
    texts, expected = [], set()
    for row in range(200):
        which = dice.randrange(20)
        if row % 2:
            expected.add((row, which))
            texts.append(passage(dice, 30) + "\n" + edited(dice, items[which], int(len(items[which]) * 0.1)).upper() + " " + passage(dice, 3))
        else:
            texts.append(passage(dice, 90))
    assert {(row, item) for row, item, *_ in find_leaks(pa.array(texts), benchmark)} == expected


def slow_edits(item, text):
    """The fewest edits that turn `item` into any part of `text`."""
    row = [0] * (len(text) + 1)
    for letter in item:
        last, row = row, [row[0] + 1]
        for place, other in enumerate(text):
            row.append(min(last[place] + (letter != other), last[place + 1] + 1, row[place] + 1))
    return min(row)


def test_no_edited_copy_is_missed_at_any_offset():
    dice = random.Random(7)
    for size in (60, 200):
        items = ["".join(dice.choices("abcdefgh ij", k=size)).strip().replace("  ", "xy") for _ in range(8)]
        benchmark = index_items(list(range(8)), pa.array(items), 0.1, 50)
        texts = []
        for offset in range(64):
            for item in items:
                at = dice.choice([7, len(item) - 7, dice.randrange(len(item))])  # near both ends, and anywhere
                changed = item[:at] + dice.choice(["", "z", "zz", item[at]]) + item[at + dice.choice([1, 1, 2, 4]) :]
                texts.append("q" * offset + changed + "." * 9)
        found = {(row, item) for row, item, *_ in find_leaks(pa.array(texts), benchmark)}
        for row, text in enumerate(texts):
            edits = slow_edits(items[row % 8], text)
            assert ((row, row % 8) in found) == (edits <= int(benchmark.edits[row % 8])), (text, edits)


def test_short_items_stand_as_whole_words():
    items = ["who wrote it?", "天地玄黄宇宙洪荒", "tiny"]
    texts = ["so Who  wrote it? he", "who wrote it", "xwho wrote it?", "who wrote it?x", "说天地玄黄宇宙洪荒了", "tiny"]
    found = find_leaks(pa.array(texts), index_items([4, None, 5], pa.array(items), 0.1, 50))
    assert [(row, item, edits) for row, item, _, _, edits in found] == [(0, 4, 0), (3, 4, 0), (4, None, 0)]


def test_leak_places_and_odd_rows(spark, documents):
    dice = random.Random(1)
    item = passage(dice)
    rows = [(1, "é " + item + " end"), (2, None), (3, ""), (4, item[:100]), (5, item), (5, item), (6, "x" * 50_000 + item.replace(" ", "  "))]
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (None, item), (9, "short")], "item_id long, text string")
    for block_bytes in (1 << 20, 100):
        found = {(row.doc_id, *leak) for row in with_leaks(documents(rows), items, block_bytes=block_bytes).collect() for leak in row.leaks}
        size = len(item)
        places = {(1, 3, 3 + size, 0), (5, 0, size, 0), (6, 50_000, 50_000 + size + item.count(" "), 0)}
        assert found == {(doc_id, item_id, *place) for doc_id, *place in places for item_id in (7, None)}
    assert with_leaks(documents(rows), items.limit(0)).where("size(leaks) > 0").count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", match[0])
            holds = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 13 <= len(digits) <= 19 and check_digit_holds(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if holds[kind]:
                yield kind, *match.span()


def test_anchored_spans_equal_regular_expressions():
    dice = random.Random(2)
    for letters in ("a@.- 1+", "12.5 ", "0 -", "+12() .-", "a@b.é1٣"):
        for _ in range(3000):
            text = "".join(dice.choices(letters, k=dice.randint(0, 45)))
            assert [span for span in find_spans(text) if span[0] in PATTERNS] == list(plain_spans(text)), text


def test_cued_spans_and_redaction(documents):
    # Made-up credentials and numbers.
    text = 'see https://bob:pw12@host/z IBAN: DE89 3704 0044 0532 0130 00, account no. 12345678 api_key = "abcdefabcdef1234567890" her passport is fine'
    assert redact(text, find_spans(text)) == 'see https://[LOGIN]@host/z IBAN: [ACCOUNT], account no. [ACCOUNT] api_key = "[SECRET]" her passport is fine'
    text = 'IBAN: DE89 3704 0044 0532 0130 00 BIC: COBADEFFXXX {"api_key": "abcdefabcdef1234567890"}'
    assert redact(text, find_spans(text)) == 'IBAN: [ACCOUNT] BIC: COBADEFFXXX {"api_key": "[SECRET]"}'
    docs = documents([(1, "mail a@b.co now"), (2, None), (3, ""), (3, ""), (4, "0." * 5000)])
    assert sorted(((r.doc_id, r.text) for r in redact_documents(docs).collect()), key=str)[:4] == [(1, "mail [EMAIL] now"), (2, None), (3, ""), (3, "")]
    assert [len(row.spans) for row in with_spans(docs).orderBy("doc_id").collect()] == [1, 0, 0, 0, 1250]


def test_logins_and_secrets_of_any_length_are_found():
    # Made-up credentials.
    for size in (16, 256, 257, 512, 513, 100_000):
        value = "a1" * size
        text = f"token = '{value}' https://{value}:{value}@host/z"
        assert redact(text, find_spans(text)) == "token = '[SECRET]' https://[LOGIN]@host/z"


def slow_counts(text):
    words, seen, dup = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = {at + k for at, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)


def test_statistics_equal_a_plain_count():
    dice = random.Random(3)
    texts = [None, "", " ", "a b a b a b", "\n\n", "é é é é"] + ["".join(dice.choices("ab  \n#é\t\x0b", k=dice.randint(0, 60))) for _ in range(2000)]
    counts = quality.measure(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name].tolist() for name in quality.COUNTS[:5]))) == [slow_counts(text) for text in texts]


def test_learned_rules_agree_between_numpy_and_spark(spark, documents):
    dice = random.Random(4)
    rows = [(i, passage(dice, 60) if i % 4 else "### " * 60 + passage(dice, 20)) for i in range(1200)]
    measured = quality.with_statistics(documents(rows)).cache()
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows] + [(None, None)], "doc_id long, quality int")
    rules = quality.train(measured, labels)
    assert 1 <= len(rules) <= 3
    kept = {row.doc_id for row in measured.where(quality.verdict(rules)).collect()}
    assert kept == {i for i, _ in rows if i % 4}
    assert quality.train(measured, labels.limit(0)) == [] and measured.where(quality.verdict([])).count() == 1200


def test_toxicity_is_learned_from_documents_and_found_in_sentences(documents, spark):
    dice = random.Random(5)

    def text(bad):
        sentences = [passage(dice, 8) for _ in range(6)]
        if bad:  # a made-up insult
            sentences[dice.randrange(6)] += " grobnik you"
        return ". ".join(sentences) + "."

    rows = [(i, text(i % 3 == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.train(documents(rows), labels)
    scored = toxicity.score_toxicity(documents([*rows[600:], (-1, None), (-2, ""), (-2, "")]), model).collect()
    assert len(scored) == 303
    for row in scored:
        assert (row.toxicity >= 0.5) == (row.doc_id >= 0 and row.doc_id % 3 == 0)
        assert all("grobnik" in row.text[span.start : span.end] for span in row.offending)
    assert toxicity.score_toxicity(documents([]), model).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    dice = random.Random(6)
    syllables = {"xx": "ka to mi re su".split(), "yy": "ßen ürg och ätz ein".split()}
    make = lambda lang: " ".join("".join(dice.choices(syllables[lang], k=3)) for _ in range(dice.randint(5, 200)))
    rows = [(i, make(lang), lang) for i in range(400) for lang in ("xx", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train(docs.where("doc_id < 300"), sample_docs=300)
    odd = spark.createDataFrame([(1, None, "xx"), (2, "", None), (3, "½ 12 !?²", "xx")], docs.schema)
    found = language.predict_language(docs.where("doc_id >= 300"), network).collect()
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.97 and all(0 <= row.lang_score <= 1 for row in found)
    assert [tuple(row[3:]) for row in language.predict_language(odd, network).collect()] == [("und", 0.0)] * 3
    assert language.train(docs.limit(0)) is None
    assert {row.lang_pred for row in language.predict_language(docs.limit(5), None).collect()} == {"und"}
