"""Login audit tables.

A login row is (login_id, user_id, event_type, event_time, received_at,
client_ip). Readers declare every type and keep the full time of day of
``event_time``; a date-only read would turn a ten-second bound into "same day".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOGIN_TYPES = {
    "login_id": "bigint",
    "user_id": "bigint",
    "event_type": "string",
    "event_time": "timestamp",
    "received_at": "timestamp",
    "client_ip": "string",
}


def typed_logins(df: DataFrame) -> DataFrame:
    """Select the login columns present in ``df`` with their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in LOGIN_TYPES.items() if c in df.columns])


def read_login_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a columnar login table (Parquet) with declared types."""
    return typed_logins(spark.read.parquet(path))


def read_login_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str = "login_id",
    lower_bound: int = 0,
    upper_bound: int = 1,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a login table from a database over JDBC, in parallel.

    The read is split into ``num_partitions`` ranges of ``partition_column``;
    filters and the column list are pushed to the database. Connection
    details (url, user, password, driver) come from the caller.
    """
    df = spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )
    return typed_logins(df)


def quarantine(df: DataFrame) -> DataFrame:
    """Login rows that cannot be placed in event-time order (NULL event_time).

    Rows with a NULL user or an unusual type stay in the main flow: the
    patterns treat a NULL user as a key of its own and an unusual type as an
    event that matches no step.
    """
    return df.where(F.col("event_time").isNull()).select(
        "login_id", "user_id", "event_type", "received_at", F.lit("null_event_time").alias("reason")
    )


def orderable(df: DataFrame) -> DataFrame:
    """Login rows that have an event time and so take part in patterns."""
    return df.where(F.col("event_time").isNotNull())
