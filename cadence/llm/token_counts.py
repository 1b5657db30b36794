"""Token counts of documents, kept in a cache by digests of content and tokenizer.

A text seen before costs a join on its digest. Only distinct texts that the
cache lacks are encoded; their counts are appended to it for later runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import fresh_dir

CACHE = "content binary, n_tokens long, tokenizer string"


def null_as_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


@lru_cache(maxsize=2)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _encoded_length(text: Column, model: str) -> Column:
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = _processor(model).encode
        return pd.Series([len(encode(x)) for x in texts], dtype="int64")

    return count(text)


def count_tokens(
    docs: DataFrame,
    model: str,
    cache: str,
    text_col: str = "text",
    normalise: Callable[[Column], Column] = null_as_empty,
) -> DataFrame:
    """All rows and columns of ``docs``, with ``n_tokens`` added (or replaced).

    ``model`` is the path of a sentencepiece model on every worker; counts are
    without begin and end tokens. ``cache`` is a folder shared by the cluster,
    created when missing; counts of other models in it are not touched.
    ``normalise`` may map texts that surely have equal counts to one text; as it
    stands it only makes NULL empty. Two runs that meet the same new text at once
    both append its count, which is harmless.
    """
    spark = docs.sparkSession
    with open(model, "rb") as file:
        version = sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("ignore").partitionBy("tokenizer").parquet(cache)

    def known() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    text = normalise(docs[text_col])
    digest = F.unhex(F.sha2(text, 256))
    missing = docs.select(digest.alias("content"), text.alias("text")).join(known(), "content", "left_anti")
    (
        missing.dropDuplicates(["content"])
        .select("content", _encoded_length(F.col("text"), model).alias("n_tokens"), F.lit(version).alias("tokenizer"))
        .write.mode("append").partitionBy("tokenizer").parquet(cache)
    )
    columns = [c for c in docs.columns if c != "n_tokens"]
    rows = docs.select(F.struct(*columns).alias("row"), digest.alias("content"))
    return rows.join(known(), "content").select("row.*", "n_tokens")


def token_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, with an empty cache to begin with.

    Columns: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    4096 tokens), by the 32,000-piece vocabulary in ``$TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(docs, model, fresh_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
