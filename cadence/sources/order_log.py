"""Raw order event logs: headerless comma-separated text lines.

A well-formed line is ``order_id,event_type,tx_id,epoch_s``. Parsing follows
Java's ``String.split(",")``: no quoting, every comma splits, and trailing
empty fields are removed. Lines with fewer than four fields are dropped; lines
whose time is not an optional sign followed by ASCII digits, or whose value in
milliseconds overflows a BIGINT, are set aside with a reason. Extra fields are
ignored. All of it is column expressions, so parsing runs in generated code and
works the same on a table of lines or a stream of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_COLUMNS = ["order_id", "event_type", "tx_id", "epoch_s", "event_ms", "event_time"]

# Largest magnitude, in milliseconds, that a microsecond TIMESTAMP can hold.
_MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a columnar table of raw log lines (one STRING column ``line``)."""
    return spark.read.parquet(path).select(F.col("line").cast("string"))


def read_order_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log text files as lines (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _fields(line: Column) -> Column:
    # Java's split removes trailing empty strings: strip trailing commas (only
    # at the very end, so a trailing carriage return stays part of the last
    # field), then split on every comma. No regex runs over the whole line.
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line; adds the event columns and ``reason`` (NULL when valid).

    ``reason`` is ``too_few_fields`` when fewer than four fields remain and
    ``bad_time`` when the fourth field does not parse or overflows.
    """
    parsed = lines.withColumn("_f", _fields(F.col(line_col)))
    parsed = parsed.withColumn("_t", F.get(F.col("_f"), 3))
    parsed = parsed.withColumn(
        "epoch_s", F.when(F.col("_t").rlike(r"\A[+-]?[0-9]+\z"), F.expr("try_cast(_t as bigint)"))
    )
    parsed = parsed.withColumn("event_ms", F.try_multiply(F.col("epoch_s"), F.lit(1000).cast("bigint")))
    parsed = parsed.withColumn(
        "reason",
        F.when(F.size("_f") < 4, F.lit("too_few_fields")).when(F.col("event_ms").isNull(), F.lit("bad_time")),
    )
    return parsed.select(
        "*",
        F.get(F.col("_f"), 0).alias("order_id"),
        F.get(F.col("_f"), 1).alias("event_type"),
        F.get(F.col("_f"), 2).alias("tx_id"),
        F.when(F.abs(F.col("event_ms")) <= _MAX_TIMESTAMP_MS, F.timestamp_millis("event_ms")).alias("event_time"),
    ).drop("_f", "_t")


def order_events(parsed: DataFrame) -> DataFrame:
    """Typed order events from :func:`parse_lines` output."""
    return parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def order_rejects(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that did not become events, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(F.col(line_col).alias("line"), "reason")
