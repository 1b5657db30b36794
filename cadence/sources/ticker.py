"""Price tick feeds: (id, symbol, price, tax, rowtime)."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TICK_TYPES = {
    "id": "bigint",
    "symbol": "string",
    "price": "bigint",
    "tax": "bigint",
    "rowtime": "timestamp",
}

R = TypeVar("R")


def typed_ticks(df: DataFrame) -> DataFrame:
    """Select the tick columns with their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in TICK_TYPES.items() if c in df.columns])


def read_ticker(spark: SparkSession, path: str) -> DataFrame:
    """Read a columnar tick table (Parquet) with declared types."""
    return typed_ticks(spark.read.parquet(path))


def with_view(spark: SparkSession, df: DataFrame, name: str, body: Callable[[DataFrame], R]) -> R:
    """Expose ``df`` as a temporary view, run ``body`` on the view, drop the view.

    ``body`` receives ``spark.table(name)``; its result keeps the analysed
    plan, so it stays valid after the view is dropped.
    """
    df.createOrReplaceTempView(name)
    try:
        return body(spark.table(name))
    finally:
        spark.catalog.dropTempView(name)
