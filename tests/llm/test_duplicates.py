"""SimHash groups and components against brute force."""

import random
import re

import xxhash

from stratum.llm.components import connected_components
from stratum.llm.simhash import keep_one_of_each, near_duplicates, near_fingerprints, simhash


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {node: node for node in nodes}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {node: top(node) for node in nodes}


def test_fingerprints_follow_their_definition():
    dice = random.Random(0)
    texts = [None, "", " \t", "One", "one TWO", "É é x", "a b a b a b"] + [" ".join(dice.choices("abCd\x0b\xa0", k=dice.randint(1, 30))) for _ in range(300)]
    assert simhash(texts).tolist() == [slow_simhash(text) for text in texts]
    assert simhash([]).tolist() == []


def test_near_pairs_equal_brute_force(spark):
    dice = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = dice.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= sum(1 << bit for bit in dice.sample(range(64), dice.randint(1, 3)))
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    frame = spark.createDataFrame([(value,) for value in signed], "fp long")
    for bits in (1, 2, 4):
        expected = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= bits}
        found = [tuple(row) for row in near_fingerprints(frame, bits).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_components_of_chains_stars_and_rings(spark):
    dice = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(300, 301), (301, 302), (302, 300), (5, 5), (300, 301)]
    links += [(dice.randint(400, 600), dice.randint(400, 600)) for _ in range(90)]
    dice.shuffle(links)
    proper = [link for link in links if link[0] != link[1]]
    expected = groups(proper, {node for link in proper for node in link})
    found = {row.node: row.root for row in connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents_and_the_one_that_stays(documents):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(9, base), (4, base), (4, base), (6, base + " more"), (1, "other text entirely here"), (2, None), (3, ""), (None, base), (1, "a clash of ids under one")]
    prints = {text: int(value) for text, value in zip([r[1] for r in rows], simhash([r[1] for r in rows]))}
    links = [(a, b) for a in prints.values() for b in prints.values() if a != b and bin(a ^ b).count("1") <= 2]
    root = groups(links, set(prints.values()))
    smallest = {}
    for doc_id, text in rows:
        if doc_id is not None:
            smallest[root[prints[text]]] = min(doc_id, smallest.get(root[prints[text]], doc_id))
    docs = documents(rows)
    found = near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in found), key=str) == sorted(((i, prints[t], smallest[root[prints[t]]]) for i, t in rows), key=str)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(smallest.values())
    assert keep_one_of_each(documents([])).count() == 0
