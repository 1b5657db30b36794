import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadence.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, capacity):
    """Every id of every document lies in one piece, and sequences are gapless and full to a power of two."""
    tokenizer = Tokenizer.from_file(PATH)
    want = sorted(
        (repr(i), np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for i, t in texts
    )
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[repr(r.doc_id)].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = [p for i in documents for p in sorted((repr(i),) + x for x in documents[i])]
    pieces = sorted(
        (repr(i), at, n, crc32(ids[4 * at : 4 * (at + n)]), len(ids) // 4)
        for i, ids in want
        for at, n in packing.cuts(len(ids) // 4, capacity)
    )
    assert sorted(got) == pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity and at & (at - 1) == 0


@pytest.mark.parametrize("capacity", [1, 8, 2048])
def test_odd_texts(spark, capacity):
    texts = [None, "", " ", "Hello, WORLD  again", "a\x1cb\x85c\xa0d", "é é ́x ΑΣ Σ", "<|endoftext|> x<|startoftext|>y",
             "don't WE'LL 12345", "word " * 3000, "x" * 5000, "ﬁ İstanbul ǅ", "same", "same"]
    rows = [(None if k == 1 else k, t, 7) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    check(packing.pack(docs, PATH, capacity=capacity).collect(), [r[:2] for r in rows], capacity)


def test_cuts_cover_a_document():
    for n in range(70):
        pieces = packing.cuts(n, 16)
        assert [x for at, k in pieces for x in range(at, at + k)] == list(range(n))


def test_encoder_that_forgets(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    encode, plain = packing.ChunkEncoder(PATH), Tokenizer.from_file(PATH)
    for text in ("a b c", "c d", "e e f " + "g" * 50, "a b c d e"):
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_table_and_empty_table(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = list(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()))
    check(packing.packed_sequences_query(spark, folder).collect(), texts, 2048)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH, capacity=1000)
