"""Event-time high marks over arrival order, computed without a global window.

A row's high mark is the largest event time among rows that arrived strictly
before it. A window ordered over the whole table would run in one task, so
the arrival order is cut into chunks by a deterministic function of the
arrival key (a time slice of ``received_at``, a range of ids). Each chunk
computes a running maximum of its own; the maximum of all earlier chunks comes
from a summary with one row per chunk and is joined back. The chunk of a row depends only on its own arrival key, so any
recomputation after a lost executor gives the same chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def high_mark(
    df: DataFrame,
    value: str,
    arrival: Sequence[str],
    chunk: Column,
    ties_see_each_other: bool = True,
    name: str = "high_mark",
) -> DataFrame:
    """Add ``name``: the largest ``value`` over rows strictly earlier in ``arrival`` order.

    Args:
        value: the event-time column.
        arrival: columns giving arrival order.
        chunk: a long that is non-decreasing in arrival order, such as
            ``time_bucket(received_at, "1 minute")``. Chunk width tunes
            parallelism only.
        ties_see_each_other: when false, ``arrival`` must be one numeric
            column, and rows with an equal arrival value (re-delivered copies
            sharing an id) do not count as earlier than each other; ``chunk``
            must then give equal values equal chunks.
    """
    data = df.withColumn("_chunk", chunk.cast("long"))
    w = Window.partitionBy("_chunk").orderBy(*[F.col(c) for c in arrival])
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    if not ties_see_each_other:
        if len(arrival) != 1:
            raise ValueError("copies-aware high marks need a single numeric arrival column")
        frame = w.rangeBetween(Window.unboundedPreceding, -1)
    data = data.withColumn("_local", F.max(value).over(frame))

    # Chunk numbers form a tree of four levels by their bits. What lies before a
    # chunk is what lies left of it, or of a node above it, under the same parent:
    # at most 65,536 nodes, so no task sees all chunks.
    per_chunk = df.withColumn("_chunk", chunk.cast("long")).groupBy("_chunk").agg(F.max(value).alias("_cmax"))
    placed = per_chunk.select("*", F.explode(F.array(*map(F.lit, (0, 16, 32, 48)))).alias("_level"))
    placed = placed.withColumn("_node", F.expr("shiftright(_chunk, _level)"))
    parent = F.when(F.col("_level") < 48, F.shiftright("_node", 16)).otherwise(0)
    left = Window.partitionBy("_level", parent).orderBy("_node").rowsBetween(Window.unboundedPreceding, -1)
    nodes = placed.groupBy("_level", "_node").agg(F.max("_cmax").alias("_nmax"))
    nodes = nodes.select("_level", "_node", F.max("_nmax").over(left).alias("_left")).where("_left IS NOT NULL")
    before = placed.join(nodes, ["_level", "_node"]).groupBy("_chunk").agg(F.max("_left").alias("_prior"))
    out = data.join(before, on="_chunk", how="left")
    return out.withColumn(name, F.greatest(F.col("_local"), F.col("_prior"))).drop("_chunk", "_local", "_prior")
