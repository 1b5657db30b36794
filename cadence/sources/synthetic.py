"""Seeded, distributed synthetic login events, for load and skew testing.

Each row comes from its row number and a seed through Spark's ``xxhash64``,
so any partition can be generated anywhere, recomputed after a lost
executor, and the table is identical on every run. Event times advance with
the row number and are jittered by 1000-4999 ms, so arrival order and event
time disagree a little, as they do in a live feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def synthetic_logins(
    spark: SparkSession,
    rows: int,
    users: int = 1000,
    hot_share: float = 0.0,
    hot_user: int = 0,
    types: tuple[str, ...] = ("success", "fail"),
    start_ms: int = 1_709_251_200_000,
    step_ms: int = 100,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """A login table of ``rows`` rows with the columns of the login audit table.

    ``hot_share`` of the rows (chosen by hash) belong to ``hot_user``; the rest
    spread over users ``1..users``. ``types`` are drawn uniformly.
    """
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    h1 = F.xxhash64(F.col("id"), F.lit(seed))
    h2 = F.xxhash64(F.col("id"), F.lit(seed + 1))
    h3 = F.xxhash64(F.col("id"), F.lit(seed + 2))
    unit = (F.pmod(h1, F.lit(1_000_000)) / F.lit(1_000_000.0))
    user = F.when(unit < F.lit(hot_share), F.lit(hot_user)).otherwise(F.pmod(h2, F.lit(users)) + 1)
    type_col = F.element_at(F.array(*[F.lit(t) for t in types]), (F.pmod(h3, F.lit(len(types))) + 1).cast("int"))
    arrival_ms = F.lit(start_ms) + F.col("id") * F.lit(step_ms)
    jitter_ms = F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 3)), F.lit(4000)) + 1000
    return base.select(
        (F.col("id") + 1).alias("login_id"),
        user.cast("bigint").alias("user_id"),
        type_col.alias("event_type"),
        F.timestamp_millis(arrival_ms + jitter_ms).alias("event_time"),
        F.timestamp_millis(arrival_ms + F.lit(5000)).alias("received_at"),
        F.lit(None).cast("string").alias("client_ip"),
    )
