import os
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.llm import benchmark_index as bi

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=10):
    doc = words(text)
    hit, found = set(), set()
    for item, content in items:
        w = words(content)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            phrase = w[k : k + window]
            for at in range(len(doc) - len(phrase) + 1):
                if doc[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(doc), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5), st.lists(st.integers(1, 3), min_size=1, max_size=5))
def test_index_finds_every_occurrence(runs, phrase):
    text = np.array([x for run in runs for x in (*run, 0)])
    _, at = bi.FMIndex(text, 3).find(np.array([phrase]))
    assert sorted(at) == [k for k in range(len(text)) if list(text[k : k + len(phrase)]) == phrase]


def test_odd_texts_match_brute_force(spark, monkeypatch):
    long = " ".join(f"w{k % 37}" for k in range(60))
    items = [(1, long), (2, "short ITEM é"), (10, "!!"), (11, None), (None, "nameless one"), (1, "other text of one"), (12, "x")]
    texts = [None, "", "...", long, long.upper() + "!" + long, "a-short_item É short item é", "w1 w2 w3", "nameless ONE x x",
             "pre " + " ".join(long.split()[5:15]) + " post", " ".join(long.split()[5:14]), "x " * 50_000, "other text of ones"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [(i, t) for i, t in items if i is not None]
    for block in (16 << 20, 100):
        monkeypatch.setattr(bi, "BLOCK_BYTES", block)
        blocks = bi.benchmark_blocks(benchmark)
        for r in docs.select("doc_id", bi.passages(docs["text"], blocks).alias("f")).collect():
            if len(texts[r.doc_id] or "") > 9_999:
                assert (r.f.n_words, r.f.n_hit, r.f["items"]) == (50_000, 50_000, ["12"])
                continue
            n, hit, n_items, sha, _ = brute(texts[r.doc_id], named)
            hit = brute(texts[r.doc_id], items)[1]
            assert (r.f.n_words, r.f.n_hit, len(r.f["items"])) == (n, hit, n_items), texts[r.doc_id]
            assert sum(s.end - s.start for s in r.f.spans) == hit
    clean = bi.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, t in enumerate(texts) if k != 10 and not brute(t, items)[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert bi.without_benchmark(docs, benchmark).count() == 1
    assert bi.without_benchmark(docs.where("false"), benchmark).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_matches_brute_force(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    phrases = {" ".join(words(t)[k : k + 10]): None for _, t in items for k in range(max(1, len(words(t)) - 9))}
    texts = dict(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    got = {r.doc_id: tuple(r)[1:6] for r in bi.benchmark_passages_query(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        w = words(text)
        joined = f" {' '.join(w)} "
        if any(got[doc_id][1:3]) or any(f" {p} " in joined for p in phrases):
            assert got[doc_id] == brute(text, items)
        else:
            assert got[doc_id][0] == len(w)
