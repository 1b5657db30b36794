import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cadence.llm import token_files
from cadence.session import fresh_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(PATH)


def encoded(text, encode=token_files.WordEncoder(PATH)):
    return np.frombuffer(encode(text), np.int32).tolist()


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("ab'sé., !\n\t\x1c　 1") | st.lists(st.sampled_from(["word", "é.", "<|endoftext|>", "", "\n", "don't"])).map(" ".join))
def test_encodes_words_as_whole_texts(text):
    assert encoded(text) == ids_of(text)


def test_forgets_words(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 3)
    encode = token_files.WordEncoder(PATH)
    for text in ("a b c d e f", "a b. c, d e", "x " + "y" * 100 + " z"):
        assert encoded(text, encode) == ids_of(text)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_equals_the_library(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    want, start = [], 0
    for i, text in sorted(map(tuple, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())):
        ids = np.array([*ids_of(text), 0], "<u4")
        want.append((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_files_query(spark, folder).collect())) == want


def test_files(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 5)
    rows = [(k, f"text {k} " * (k % 7), 0) for k in range(0, 4000, 2)] + [(None, None, 1), (8, "again", 1), (8, "again", 1), (10, "long " * 100_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file int")
    path = fresh_dir(spark, "files")
    token_files.write_token_files(docs, path, PATH, end_id=7)
    got = token_files.read_token_files(spark, path)
    found = sorted(map(tuple, got.select("start", "n_tokens", "doc_id", "tokens").collect()))
    assert sorted((repr(i), tokens) for _, _, i, tokens in found) == sorted((repr(i), [*ids_of(text), 7]) for i, text, _ in rows)
    assert all(a[0] + a[1] == b[0] for a, b in zip(found, found[1:])) and found[0][0] == 0
    assert [i for _, _, i, _ in found] == sorted((i for i, *_ in rows), key=lambda i: -1 if i is None else i)
    plan = got.where("doc_id = 8")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,8)" in plan.split("PushedFilters")[1]
    assert got.where("doc_id = 8").count() == 3
    empty = fresh_dir(spark, "files")
    token_files.write_token_files(docs.where("false"), empty, PATH)
    assert token_files.read_token_files(spark, empty).count() == 0
