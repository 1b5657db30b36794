"""Sinks: typed tables, labelled outputs and text lines.

Where a monitoring job routes matches and timeouts to separate outputs, the
batch form writes one partitioned table whose partitions are the labels; a
reader selects one output by filtering on its label, which prunes to that
folder. Writers never delete anything: each run writes to a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet table at ``path`` (which must not exist)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_labelled(df: DataFrame, path: str, labels: Sequence[str]) -> str:
    """Write ``df`` as Parquet, one folder per distinct combination of ``labels``."""
    df.write.mode("errorifexists").partitionBy(*labels).parquet(path)
    return path


def write_text(df: DataFrame, path: str, labels: Sequence[str] = ()) -> str:
    """Write a single string column as text lines, optionally one folder per label."""
    w = df.write.mode("errorifexists")
    if labels:
        w = w.partitionBy(*labels)
    w.text(path)
    return path
