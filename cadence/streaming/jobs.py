"""The detection jobs on streams.

Each job reads its table's files as a stream with a declared schema and matches
them with the table job's own pattern (:mod:`cadence.streaming.patterns`), so with a
watermark delay above the table's disorder the results are equal. A job keeps all it
writes in a work folder: matches under their labels, late events, and the place to
go on from after a stop. ``start_*`` functions run until stopped; ``*_query``
functions work off a finished table and close what is still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.predicates import is_exactly
from cadence.functions.time import duration_us, micros
from cadence.plans import logins, orders, prices
from cadence.session import fresh_dir
from cadence.sources.logins import LOGIN_TYPES, orderable
from cadence.sources.order_log import order_events, order_rejects, parse_lines
from cadence.sources.ticker import TICK_TYPES
from cadence.streaming.patterns import StreamPattern
from cadence.streaming.sources import parquet_stream, run_sink, text_stream
from cadence.streaming.status import StatusTable
from cadence.streaming.versions import Version, VersionedTables, update_by_batch

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def _schema(types: dict[str, str]) -> str:
    """The declared column types as a DDL schema string."""
    return ", ".join(f"{c} {t}" for c, t in types.items())


def run_pattern(
    events: DataFrame, pattern: StreamPattern, work_dir: str, available_now: bool = False, interval: str = "10 seconds"
) -> StreamingQuery:
    """Match a stream of events, going on from what ``work_dir`` holds.

    ``pattern.found(VersionedTables(spark, work_dir))`` gives the matches so far, while
    the query runs and after it.
    """
    tables = VersionedTables(events.sparkSession, work_dir)
    return update_by_batch(events, tables, lambda batch, version: pattern.step(tables, batch, version), available_now, interval)


def _replayed(events: DataFrame, pattern: StreamPattern, name: str) -> DataFrame:
    """All matches in a finished table, read as a stream."""
    work = fresh_dir(events.sparkSession, name)
    run_pattern(events, pattern, work, available_now=True).awaitTermination()
    return pattern.found(VersionedTables(events.sparkSession, work), ended=True)


# --- logins ----------------------------------------------------------------

LOGIN_EVENTS = "login_id bigint, user_id bigint, event_type string, event_time timestamp"


def login_stream(spark: SparkSession, path: str) -> DataFrame:
    """Login rows with an event time from the Parquet files at ``path``."""
    rows = orderable(parquet_stream(spark, path, _schema(LOGIN_TYPES)))
    return rows.select("login_id", "user_id", "event_type", "event_time")


def _last_of_each_user(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct(*rows.columns), F.struct("event_time", "login_id"))
    return rows.groupBy("user_id").agg(last.alias("last")).select("last.*")


def login_monitoring(
    delay: str = "0 seconds", within: str = logins.BOUND, failure: Column | None = None, success: Column | None = None
) -> StreamPattern:
    """Both login patterns. A success may follow a failure however much later, so each user's last event is kept."""
    return StreamPattern(
        events=LOGIN_EVENTS,
        match=lambda rows: logins.monitor(rows, failure, success, within),
        at=micros("event_time"),
        ends=F.coalesce(micros("deadline"), micros("event_time")),
        within=duration_us(within),
        delay=duration_us(delay),
        labels=("pattern", "outcome"),
        older=_last_of_each_user,
    )


def login_monitoring_streaming_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming login monitoring over the login table, with a delay above its disorder."""
    events = login_stream(spark, f"{tables_dir}/login_events.parquet")
    return _replayed(events, login_monitoring(delay="4 days"), "login_stream").select(*logins.MONITOR_COLUMNS)


def start_login_monitoring(
    spark: SparkSession, source: str, work_dir: str, pattern: StreamPattern | None = None, interval: str = "10 seconds"
) -> StreamingQuery:
    """Run login monitoring over Parquet files arriving in ``source``; see :func:`run_pattern`."""
    return run_pattern(login_stream(spark, source), pattern or login_monitoring(), work_dir, interval=interval)


def takeover_alerts(
    delay: str = "0 seconds",
    within: str = "1 day",
    failure: Column | None = None,
    success: Column | None = None,
    reset: Column | None = None,
) -> StreamPattern:
    """Likely account takeovers: failures, later a success, and directly after it a password reset.

    An alert comes as soon as the watermark passes the reset. Only accounts with a
    reset since the last batch are looked at.
    """
    reset = reset if reset is not None else is_exactly("event_type", "password_reset")
    return StreamPattern(
        events=LOGIN_EVENTS,
        match=lambda rows: logins.takeover_alerts(rows, failure, success, reset, within),
        at=micros("event_time"),
        ends=micros("reset_time"),
        within=duration_us(within),
        delay=duration_us(delay),
        closing=reset,
        key="user_id",
    )


def takeover_alerts_streaming_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming takeover alerts over the login table, with a delay above its disorder."""
    events = login_stream(spark, f"{tables_dir}/login_events.parquet")
    return _replayed(events, takeover_alerts(delay="4 days"), "takeover_stream")


def start_takeover_alerts(
    spark: SparkSession, source: str, work_dir: str, pattern: StreamPattern | None = None, interval: str = "10 seconds"
) -> StreamingQuery:
    """Run takeover alerts over Parquet files arriving in ``source``; see :func:`run_pattern`."""
    return run_pattern(login_stream(spark, source), pattern or takeover_alerts(), work_dir, interval=interval)


ACCOUNTS = StatusTable(
    events=f"{LOGIN_EVENTS}, client_ip string",
    rows=logins.ACCOUNT_STATUS_COLUMNS,
    key="user_id",
    summarise=logins.account_status,
    distil=logins.since_last_success,
)


def start_account_status(
    spark: SparkSession, source: str, work_dir: str, available_now: bool = False, interval: str = "10 seconds"
) -> StreamingQuery:
    """Keep one row for each account, with its failures since its last success, as Parquet files arrive in ``source``.

    ``ACCOUNTS.current(VersionedTables(spark, work_dir))`` is the table. Rows without an
    event time go to the table ``untimed``.
    """
    tables, columns = VersionedTables(spark, work_dir), f"{LOGIN_EVENTS}, client_ip string"

    def step(batch: DataFrame, version: Version) -> Version:
        untimed = tables.save(batch.where("event_time IS NULL"), "untimed")
        return ACCOUNTS.step(tables, orderable(batch), tables.add(version, "untimed", untimed, columns))

    rows = parquet_stream(spark, source, _schema(LOGIN_TYPES)).drop("received_at")
    return update_by_batch(rows, tables, step, available_now, interval)


def account_status_streaming_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each account stands after the login table has been read as a stream."""
    work = fresh_dir(spark, "account_status")
    start_account_status(spark, f"{tables_dir}/login_events.parquet", work, available_now=True).awaitTermination()
    return ACCOUNTS.current(VersionedTables(spark, work))


# --- orders ----------------------------------------------------------------


def order_outcomes(delay: str = "0 seconds", within: str = "1 minute") -> StreamPattern:
    """Paid and timed-out orders, with all times in milliseconds as in the log."""
    return StreamPattern(
        events="order_id string, event_type string, tx_id string, event_ms bigint",
        match=lambda rows: orders.outcomes(rows, within),
        at=F.col("event_ms"),
        ends=F.col("end_ms"),
        within=duration_us(within) // 1000,
        delay=duration_us(delay) // 1000,
        per_second=1000,
        labels=("label",),
    )


def run_order_outcomes(
    lines: DataFrame, pattern: StreamPattern, work_dir: str, available_now: bool = False, interval: str = "10 seconds"
) -> StreamingQuery:
    """Match a stream of log lines; lines that don't parse go to the table ``rejects`` with the reason."""
    tables = VersionedTables(lines.sparkSession, work_dir)

    def step(batch: DataFrame, version: Version) -> Version:
        parsed = parse_lines(batch)
        rejects = tables.save(order_rejects(parsed), "rejects")
        version = tables.add(version, "rejects", rejects, "line string, reason string")
        return pattern.step(tables, order_events(parsed).select("order_id", "event_type", "tx_id", "event_ms"), version)

    return update_by_batch(lines, tables, step, available_now, interval)


def order_outcomes_streaming_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming order job over the order log, with a delay above its disorder."""
    lines, pattern = parquet_stream(spark, f"{tables_dir}/order_log.parquet", LINE_SCHEMA), order_outcomes(delay="4 days")
    work = fresh_dir(spark, "order_stream")
    run_order_outcomes(lines, pattern, work, available_now=True).awaitTermination()
    return pattern.found(VersionedTables(spark, work), ended=True).select(*orders.OUTCOME_COLUMNS)


def start_order_outcomes(
    spark: SparkSession, source: str, work_dir: str, pattern: StreamPattern | None = None, interval: str = "10 seconds"
) -> StreamingQuery:
    """Run the order job over raw log text files arriving in ``source``; see :func:`run_order_outcomes`."""
    return run_order_outcomes(text_stream(spark, source), pattern or order_outcomes(), work_dir, interval=interval)


ORDERS = StatusTable(
    events="order_id string, event_type string, tx_id string, event_ms bigint",
    rows=orders.STATUS_COLUMNS,
    key="order_id",
    summarise=orders.status,
)


def run_order_status(lines: DataFrame, work_dir: str, available_now: bool = False, interval: str = "10 seconds") -> StreamingQuery:
    """Keep one row for each order, with its payment status, as log lines arrive in any order.

    ``ORDERS.current(VersionedTables(spark, work_dir))`` is the table; lines that don't
    parse go to the table ``rejects``.
    """
    tables = VersionedTables(lines.sparkSession, work_dir)

    def step(batch: DataFrame, version: Version) -> Version:
        parsed = parse_lines(batch)
        rejects = tables.save(order_rejects(parsed), "rejects")
        events = order_events(parsed).where(F.col("event_type").isin("create", "pay"))
        version = tables.add(version, "rejects", rejects, "line string, reason string")
        return ORDERS.step(tables, events.select("order_id", "event_type", "tx_id", "event_ms"), version)

    return update_by_batch(lines, tables, step, available_now, interval)


def order_status_streaming_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every order after the order log has been read as a stream."""
    work = fresh_dir(spark, "order_status")
    lines = parquet_stream(spark, f"{tables_dir}/order_log.parquet", LINE_SCHEMA)
    run_order_status(lines, work, available_now=True).awaitTermination()
    return ORDERS.current(VersionedTables(spark, work))


def ingest_stream(spark: SparkSession, path: str, work_dir: str, available_now: bool = True) -> dict[str, str]:
    """Ingest log lines continuously into an events table and a rejects table.

    Two checkpointed file sinks read the same source; each commits a batch
    exactly once, so a stop and restart neither loses nor repeats rows.
    Returns the table folders once the available input is consumed (or,
    when ``available_now`` is false, after starting the live queries).
    """
    parsed = parse_lines(parquet_stream(spark, path, LINE_SCHEMA))
    events_q = run_sink(
        order_events(parsed), f"{work_dir}/events", f"{work_dir}/events_checkpoint", available_now=available_now
    )
    rejects_q = run_sink(
        order_rejects(parsed), f"{work_dir}/rejects", f"{work_dir}/rejects_checkpoint", available_now=available_now
    )
    if available_now:
        events_q.awaitTermination()
        rejects_q.awaitTermination()
    return {"events": f"{work_dir}/events", "rejects": f"{work_dir}/rejects"}


def order_log_stream_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the order log as a stream, restart once, and return the events table."""
    work = fresh_dir(spark, "order_ingest_stream")
    path = f"{tables_dir}/order_log.parquet"
    ingest_stream(spark, path, work)
    paths = ingest_stream(spark, path, work)
    schema = "order_id string, event_type string, tx_id string, epoch_s bigint, event_ms bigint, event_time timestamp"
    return spark.read.schema(schema).parquet(paths["events"])


# --- price runs ------------------------------------------------------------


def tick_stream(spark: SparkSession, path: str) -> DataFrame:
    """Ticks from the Parquet files at ``path``."""
    return parquet_stream(spark, path, _schema(TICK_TYPES)).select("id", "symbol", "price", "rowtime")


def threshold_runs(delay: str = "1 second", threshold: int = prices.THRESHOLD, within: str = "2 minutes") -> StreamPattern:
    """Closed runs of low prices."""
    return StreamPattern(
        events="id bigint, symbol string, price bigint, rowtime timestamp",
        match=lambda rows: prices.threshold_runs(rows, threshold, within),
        at=micros("rowtime"),
        ends=micros("e2_fast_tstamp"),
        within=duration_us(within),
        delay=duration_us(delay),
    )


def threshold_runs_streaming_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming price runs over the tick table, with a delay above its disorder."""
    return _replayed(tick_stream(spark, f"{tables_dir}/ticker.parquet"), threshold_runs(delay="1 day"), "ticker_stream")


def start_threshold_runs(
    spark: SparkSession, source: str, work_dir: str, pattern: StreamPattern | None = None, interval: str = "10 seconds"
) -> StreamingQuery:
    """Run the price-run job over Parquet tick files arriving in ``source``; see :func:`run_pattern`."""
    return run_pattern(tick_stream(spark, source), pattern or threshold_runs(), work_dir, interval=interval)
