import random

import numpy as np
import pytest
import xxhash

from cadence.llm import simhash


def brute_fingerprint(text, words=4):
    kept = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        kept = kept.replace(c, " ")
    w = [x for x in kept.split(" ") if x]
    s = [" ".join(w[i : i + words]) for i in range(len(w) - words + 1)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_components(rows, distance):
    prints = [brute_fingerprint(t) for _, t in rows]
    least = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = least[i], least[j]
                least = [min(a, b) if x in (a, b) else x for x in least]
    ids = {}
    for (doc_id, _), g in zip(rows, least):
        ids.setdefault(g, []).append(doc_id)
    return prints, [min((x for x in ids[g] if x is not None), default=None) for g in least]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(300)]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(300)] = "changed"
            rows.append(" ".join(copy))
    odd = [None, "", " \t\n", "One", "ONE", "one two three", "É é \x85 \xa0 x", "a b c d", "a b c d", "x " * 70_000]
    return [(None if k == 3 else 100 + k, t) for k, t in enumerate(rows + odd)]


def test_fingerprints_and_groups_match_brute_force(spark, rows):
    prints, components = brute_components(rows, 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = simhash.similar_groups(docs).collect()
    want = sorted(((i, p, c) for (i, _), p, c in zip(rows, prints, components)), key=repr)
    assert sorted(((r.doc_id, r.fp % 2**64, r.component_id) for r in got), key=repr) == want


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("subtree", [3, 50_000])
def test_trie_join_connects_all_close_fingerprints(spark, monkeypatch, distance, subtree):
    monkeypatch.setattr(simhash, "SUBTREE", subtree)
    monkeypatch.setattr(simhash, "LEAVES", 4)
    rng = random.Random(distance)
    prints = {0, 2**64 - 1}
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(8):
            prints.add(x)
            for _ in range(rng.randrange(6)):
                x ^= 1 << rng.randrange(64)
    prints = sorted(prints)
    df = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(df, distance).collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in links)

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            x, y = root[a], root[b]
            root = {p: min(x, y) if r in (x, y) else r for p, r in root.items()}
        return root

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
    assert groups(links) == groups(close)


def test_one_document_of_each_group_stays(spark, rows):
    _, components = brute_components(rows, 4)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, content int")
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.similar_groups(docs).collect() == []
    assert simhash.without_near_copies(docs).collect() == []
