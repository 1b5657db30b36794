"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame. All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cadence.llm.benchmark_index import without_benchmark
from cadence.llm.exact_copies import without_copies
from cadence.llm.languages import in_a_language
from cadence.llm.packing import pack
from cadence.llm.simhash import without_near_copies
from cadence.llm.storage import stored


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out texts in no language."""
    return in_a_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near copies: four-word shingles, four bits."""
    return without_near_copies(docs, words=4, distance=4)


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark", benchmark),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
