"""Attacks on accounts that take many logins, whatever lies between them.

- **Guessing**: many failures of an account in a short time, from how many
  addresses, and whether a login then succeeded.
- **Resets after guessing**: a password reset after a run of failures without any
  success in between, for someone who gave up guessing and found another way in.

Events are ordered and numbered as in :mod:`cadence.plans.logins`. Failures that
belong together get a common number from running sums, so a busy account is spread
over tasks, and its attacks are summed up where they lie.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.predicates import flag, is_exactly
from cadence.operators.patterns import Keyed, gap_under, walk
from cadence.plans.logins import logins_keyed
from cadence.session import settled
from cadence.sources.logins import read_login_events

GUESSING_SQL = """
WITH f AS (
  SELECT *, row_number() OVER w AS pos, lead(event_time, 4) OVER w AS nth_time
  FROM login_events WHERE event_time IS NOT NULL AND event_type = 'fail'
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
),
m AS (SELECT *, epoch_us(nth_time) - epoch_us(event_time) < 60000000 AS begins FROM f),
c AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) > 0 AS inside,
             count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) > 0 AS goes_on FROM m),
a AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY pos) AS attack FROM c WHERE inside),
g AS (
  SELECT user_id, arg_min(login_id, pos) AS first_fail_id, min(event_time) AS start_time, max(event_time) AS end_time,
         count(*) AS n_failures, count(DISTINCT client_ip) AS n_addresses
  FROM a GROUP BY user_id, attack
)
SELECT *, EXISTS (
  SELECT 1 FROM login_events s WHERE s.user_id IS NOT DISTINCT FROM g.user_id AND s.event_type = 'success'
    AND (s.event_time > start_time OR s.event_time = start_time AND s.login_id > first_fail_id)
    AND epoch_us(s.event_time) - epoch_us(end_time) < 60000000
) AS broken_in
FROM g
"""


def repeated(events: DataFrame, seq: Keyed, times: int, within: str) -> DataFrame:
    """Groups of events of which ``times`` in a row lie less than ``within`` apart, first to last.

    Such matches overlap; those that share an event form one group. Returns the events
    in groups with ``nth``, their place in the key, and ``group``, the place of the
    group's first event. Each event is joined with the one ``times - 1`` places on, so
    the cost doesn't grow with ``times``.
    """
    # Every navigation reads its rows several times, so each starts from settled ones.
    rows = settled(walk(events, seq, []).withColumnRenamed("pos", "nth"))
    keys = [F.col(k).alias(f"_{k}") for k in seq.key]
    ends = rows.select(*keys, (F.col("nth") - (times - 1)).alias("_nth"), F.col(seq.time).alias("_end"))
    same = F.col("nth") == F.col("_nth")
    for k in seq.key:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    begins = flag(gap_under(F.col(seq.time), F.col("_end"), within))
    rows = rows.join(ends, same, "left").withColumn("_begins", begins).drop(*(f"_{k}" for k in seq.key), "_nth", "_end")
    rows = walk(settled(rows), seq, ["nth"], earlier={"_last": F.col("_begins")}).drop("pos")
    near = flag(F.col("nth") - F.col("_last.nth") < times)
    rows = settled(rows.where(F.col("_begins") | near).withColumn("_first", ~near).drop("_last", "_begins"))
    # The first event of a group is the last such one up to each of its events.
    rows = walk(rows, seq, ["nth"], earlier={"_start": F.col("_first")}).drop("pos")
    return rows.withColumn("group", F.when(F.col("_first"), F.col("nth")).otherwise(F.col("_start.nth"))).drop("_first", "_start")


def guessing(
    logins: DataFrame, times: int = 5, within: str = "1 minute", failure: Column | None = None, success: Column | None = None
) -> DataFrame:
    """Attacks in which ``times`` failures of an account in a row, whatever lies between them, come less than ``within`` apart.

    ``broken_in`` tells whether a success follows the first failure, less than
    ``within`` after the last.
    """
    fails = flag(failure if failure is not None else is_exactly("event_type", "fail"))
    succeeds = flag(success if success is not None else is_exactly("event_type", "success"))
    steps = logins.select("user_id", "login_id", "event_time", "client_ip", fails.alias("fails"), succeeds.alias("succeeds"))
    nav = walk(steps.where("fails OR succeeds"), logins_keyed(), [], later={"success": F.col("succeeds")})
    failures = nav.where("fails").select("user_id", "login_id", "event_time", "client_ip", F.col("success.event_time").alias("success_time"))
    found = repeated(settled(failures), logins_keyed(), times, within)
    # One row for each address first, so that repeats combine before they move.
    first = F.min(F.struct("nth", "login_id", "event_time", "success_time")).alias("first")
    by_address = found.groupBy("user_id", "group", "client_ip").agg(first, F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("n"))
    attacks = by_address.groupBy("user_id", "group").agg(
        F.min("first").alias("first"), F.max("end_time").alias("end_time"), F.sum("n").alias("n_failures"), F.count("client_ip").alias("n_addresses")
    )
    return attacks.select(
        "user_id",
        F.col("first.login_id").alias("first_fail_id"),
        F.col("first.event_time").alias("start_time"),
        "end_time",
        "n_failures",
        "n_addresses",
        flag(gap_under(F.col("end_time"), F.col("first.success_time"), within)).alias("broken_in"),
    )


def guessing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five or more failures of an account within a minute."""
    return guessing(read_login_events(spark, f"{tables_dir}/login_events.parquet"))


RESETS_SQL = """
WITH s AS (
  SELECT *, row_number() OVER w AS pos, coalesce(event_type = 'fail', false) AS f,
         coalesce(lead(event_type, 1) OVER w = 'fail' AND lead(event_type, 2) OVER w = 'fail', false) AS two_more,
         count(*) FILTER (event_type IN ('success', 'password_reset')) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS part
  FROM login_events WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
),
m AS (
  SELECT r.user_id, r.part, r.pos AS reset_pos, r.login_id AS reset_id, r.event_time AS reset_time, min(a.pos) AS first_pos
  FROM s r JOIN s a ON r.user_id IS NOT DISTINCT FROM a.user_id AND r.part = a.part
  WHERE r.event_type = 'password_reset' AND a.f AND a.two_more AND epoch_us(r.event_time) - epoch_us(a.event_time) < 86400000000
  GROUP BY ALL
)
SELECT m.user_id, arg_min(s.login_id, pos) AS first_fail_id, min(s.event_time) AS first_fail_time, reset_id, reset_time,
       count(*) FILTER (f) AS n_failures, count(DISTINCT client_ip) AS n_addresses
FROM m JOIN s ON m.user_id IS NOT DISTINCT FROM s.user_id AND m.part = s.part AND s.pos BETWEEN first_pos AND reset_pos
GROUP BY m.user_id, reset_id, reset_time
"""


def run_then_close(
    events: DataFrame,
    seq: Keyed,
    run: Column,
    close: Column,
    breaks: Column,
    times: int,
    within: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Matches of ``run{times,} any* close``, where no event before the last may meet ``close`` or ``breaks``.

    A match begins with at least ``times`` events in a row that meet ``run``, ends less
    than ``within`` later, and the next begins after it; of several first events the
    earliest counts. ``measures`` are aggregates over all events of a match, first and
    last included. Returns the key, ``first`` and ``last`` (structs of the events'
    columns) and the measures.
    """
    columns = events.columns
    flags = {"_run": flag(run), "_close": flag(close), "_ends": flag(close) | flag(breaks)}
    # Events up to and including one that ends a part share a number: how many ended before.
    rows = walk(events.withColumns(flags), seq, ["_run"], lead=times - 1, sums={"_ended": F.col("_ends")})
    part = F.col("_ended") - F.col("_ends").cast("long")
    begins = F.col("_run")
    for k in range(1, times):
        begins = begins & flag(F.col(f"next_{k}._run"))
    rows = rows.select(*columns, "pos", part.alias("_part"), begins.alias("_begins"), "_close")
    keys = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_k{i}") for i, k in enumerate(seq.key)]
    nulls = [F.col(k).isNull().alias(f"_n{i}") for i, k in enumerate(seq.key)]
    rows = settled(rows.select("*", *keys, *nulls))
    on = [*(f"_k{i}" for i in range(len(keys))), *(f"_n{i}" for i in range(len(keys))), "_part"]
    event = F.struct(*columns)
    last = rows.where("_close").select(*on, event.alias("last"), F.col("pos").alias("_last_pos"))
    starts = rows.where("_begins").join(last, on).where(gap_under(F.col(seq.time), F.col("last")[seq.time], within))
    matches = starts.groupBy(*on).agg(F.min_by(event, "pos").alias("first"), F.min("pos").alias("_first_pos"))
    matches = matches.join(last, on)
    inside = rows.join(matches, on).where(F.col("pos").between(F.col("_first_pos"), F.col("_last_pos")))
    return inside.groupBy(*seq.key, "first", "last").agg(*(m.alias(name) for name, m in measures.items()))


def resets_after_guessing(
    logins: DataFrame,
    times: int = 3,
    within: str = "1 day",
    failure: Column | None = None,
    success: Column | None = None,
    reset: Column | None = None,
) -> DataFrame:
    """Password resets after ``times`` or more failures in a row, with no success since."""
    failure = failure if failure is not None else is_exactly("event_type", "fail")
    success = success if success is not None else is_exactly("event_type", "success")
    reset = reset if reset is not None else is_exactly("event_type", "password_reset")
    events = logins.select("user_id", "login_id", "event_type", "event_time", "client_ip")
    measures = {"n_failures": F.count_if(flag(failure)), "n_addresses": F.count_distinct("client_ip")}
    return run_then_close(events, logins_keyed(), failure, reset, success, times, within, measures).select(
        "user_id",
        F.col("first.login_id").alias("first_fail_id"),
        F.col("first.event_time").alias("first_fail_time"),
        F.col("last.login_id").alias("reset_id"),
        F.col("last.event_time").alias("reset_time"),
        "n_failures",
        "n_addresses",
    )


def resets_after_guessing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resets after three or more failures in a row within a day."""
    return resets_after_guessing(read_login_events(spark, f"{tables_dir}/login_events.parquet"))
