import os

import pytest
from sentencepiece import SentencePieceProcessor

from cadence.llm import token_counts
from cadence.session import fresh_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_counts_as_the_library(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    encode = SentencePieceProcessor(model_file=MODEL).encode
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = [(i, len((t or "").encode()), n := len(encode(t or "")), n > 4096) for i, t in texts]
    assert sorted(map(tuple, token_counts.token_counts_query(spark, folder).collect())) == sorted(want)


def test_known_texts_come_from_the_cache(spark):
    cache = fresh_dir(spark, "cache")
    rows = [(1, "a b", 0), (2, None, 0), (3, "", 0), (4, "a b", 0), (None, "<s> x", 0), (5, "y " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "content long, text string, n_tokens int")
    encode = SentencePieceProcessor(model_file=MODEL).encode
    want = sorted((repr(i), len(encode(t or ""))) for i, t, _ in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, MODEL, cache)
        assert sorted((repr(r.content), r.n_tokens) for r in got.collect()) == want
        assert spark.read.parquet(cache).count() == 4
    # A count altered in the cache shows that it is used.
    spark.read.parquet(cache).selectExpr("content", "n_tokens + 1000 AS n_tokens", "tokenizer").write.partitionBy(
        "tokenizer"
    ).parquet(f"{cache}-altered")
    got = token_counts.count_tokens(docs, MODEL, f"{cache}-altered")
    assert min(r.n_tokens for r in got.collect()) == 1000
    assert token_counts.count_tokens(docs.where("false"), MODEL, cache).count() == 0
