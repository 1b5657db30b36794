"""Login monitoring once a day, on what has arrived so far.

A row that arrives late can fall between the two events of a warning, or soon after
a failure that had timed out, and so change what an earlier run reported. Each run
therefore gives the rows that it adds and those that it withdraws. It matches again
only new events and those that a new one follows: nothing else can have changed. To
find these, it keeps the last event of each account, and turns to older ones only for
accounts with late events. What a run leaves behind is one version of the tables (see
:mod:`cadence.streaming.versions`) under the number of its day, so a run that is
repeated starts from the day before and replaces itself.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.predicates import flag
from cadence.functions.time import utc_date
from cadence.operators.patterns import walk
from cadence.plans.logins import MONITOR_COLUMNS, MONITOR_SCHEMA, STEP_FIELDS, logins_keyed, monitor_outcomes, with_steps
from cadence.session import fresh_dir
from cadence.sources.logins import orderable, read_login_events
from cadence.streaming.versions import VersionedTables

EVENTS = "login_id bigint, user_id bigint, event_type string, event_time timestamp"
CHANGES = f"run_day date, change string, {MONITOR_SCHEMA}"
WEIGHTED = f"{MONITOR_SCHEMA}, weight bigint"
EVENT = "struct<event_time: timestamp, login_id: bigint, event_type: string>"
ACCOUNTS = f"user_id bigint, known {EVENT}, first {EVENT}, last {EVENT}"

#: Accounts with late events are looked up in the past by this many slots, which bounds what every task is sent.
SLOTS = 1 << 16

DAILY_RUNS_SQL = """
WITH days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS k
  FROM (SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM login_events)
),
seq AS (
  SELECT k, user_id, login_id, event_type, event_time, lead(login_id) OVER w AS next_id, lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time, epoch_us(lead(event_time) OVER w) - epoch_us(event_time) < 10000000 AS soon
  FROM login_events JOIN days ON CAST(received_at AT TIME ZONE 'UTC' AS DATE) <= day
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY k, user_id ORDER BY event_time, login_id)
),
state AS (
  SELECT k, 'failed_twice' AS pattern, 'warning' AS outcome, user_id, next_id AS login_id, login_id AS begin_login_id,
         next_type AS event_type, next_time AS event_time, CAST(NULL AS TIMESTAMPTZ) AS deadline
  FROM seq WHERE event_type = 'fail' AND next_type = 'fail' AND soon
  UNION ALL
  SELECT k, 'failed_twice', 'timeout', user_id, login_id, NULL, event_type, event_time, make_timestamptz(epoch_us(event_time) + 10000000)
  FROM seq WHERE event_type = 'fail' AND soon IS NOT TRUE
  UNION ALL
  SELECT k, 'fail_then_success', 'warning', user_id, next_id, login_id, next_type, next_time, NULL
  FROM seq WHERE event_type = 'fail' AND next_type = 'success'
),
before AS (SELECT k + 1 AS k, * EXCLUDE k FROM state WHERE k < (SELECT max(k) FROM days))
SELECT day AS run_day, change, pattern, outcome, user_id, login_id, begin_login_id, event_type, event_time, deadline
FROM (
  SELECT 'added' AS change, * FROM (SELECT * FROM state EXCEPT SELECT * FROM before)
  UNION ALL
  SELECT 'withdrawn', * FROM (SELECT * FROM before EXCEPT SELECT * FROM state)
) JOIN days USING (k)
"""


def _accounts(ends: DataFrame, new: DataFrame) -> DataFrame:
    """Each account's last event and, if it has new ones, the first of these and the last before this run."""
    event = F.struct("event_time", "login_id", "event_type")
    rows = ends.select("user_id", event.alias("known")).unionByName(new.select("user_id", event.alias("new")), allowMissingColumns=True)
    found = rows.groupBy("user_id").agg(F.max("known").alias("known"), F.min("new").alias("first"), F.max("new").alias("_new"))
    return found.select("user_id", F.when(F.col("first").isNotNull(), F.col("known")).alias("known"), "first", F.greatest("known", "_new").alias("last"))


def _to_match_again(known: DataFrame, accounts: DataFrame) -> DataFrame:
    """Known events that can stand next to new ones: from the last before an account's first new one on.

    For most accounts that is their last event. Only those with late events need older
    ones. These are picked out where they lie, by the slots of such accounts, so that
    the rest of the past is read but never moved.
    """
    met = accounts.where("known IS NOT NULL AND first IS NOT NULL")
    ordered = F.struct("known.event_time", "known.login_id") < F.struct("first.event_time", "first.login_id")
    late = met.where(~ordered).select(F.col("user_id").alias("_user"), F.col("first.event_time").alias("_first"))

    def slot(user: str) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(SLOTS)).alias("_slot")

    since = late.groupBy(slot("_user")).agg(F.min("_first").alias("_since"))
    past = known.select("*", slot("user_id")).join(F.broadcast(since), "_slot")
    after = past.where("event_time >= _since").select(*known.columns)
    last = F.max(F.struct("event_time", "login_id", "event_type")).alias("last")
    before = past.where("event_time < _since").groupBy("user_id").agg(last).select("user_id", "last.*")
    # An inner join, as a semi join would be moved down to the whole past.
    older = after.unionByName(before).join(late, F.col("user_id").eqNullSafe(F.col("_user"))).select(*known.columns)
    return met.where(ordered).select("user_id", "known.*").unionByName(older)


def _rematched(known: DataFrame, new: DataFrame) -> DataFrame:
    """Results of every event that is new or followed by a new one, and as withdrawn those that it had before."""
    events = known.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    nav = walk(with_steps(events), logins_keyed(), [*STEP_FIELDS, "_new"], lead=1, later={"known_next": ~F.col("_new")})
    now = F.transform(monitor_outcomes(F.col("next_1")), lambda row: row.withField("weight", F.lit(1)))
    before = F.transform(monitor_outcomes(F.col("known_next")), lambda row: row.withField("weight", F.lit(-1)))
    before = F.when(F.col("_new"), F.filter(before, lambda row: F.lit(False))).otherwise(before)
    return nav.where(F.col("_f") & (F.col("_new") | flag(F.col("next_1._new")))).select(F.inline(F.concat(now, before)))


def _net(rows: DataFrame) -> DataFrame:
    """Added and withdrawn rows, less those that cancel out."""
    return rows.groupBy(*MONITOR_COLUMNS).agg(F.sum("weight").alias("weight")).where("weight != 0")


def run_day(tables: VersionedTables, logins: DataFrame, day: dt.date) -> None:
    """Match the rows of ``logins`` that were received on ``day`` (UTC), after all earlier days' runs."""
    before = tables.last(before=day.toordinal())
    version = replace(before, number=day.toordinal())
    arrived = tables.save(orderable(logins).where(utc_date("received_at") == F.lit(day)).select("login_id", "user_id", "event_type", "event_time"), "events")
    new = tables.load("events", [arrived], EVENTS)
    known = tables.read(before, "events", EVENTS)
    # Tables that were begun without accounts get them from all their events.
    ends = tables.read(before, "accounts", ACCOUNTS).select("user_id", "last.*") if "accounts" in before.tables else known
    accounts = tables.save(_accounts(ends, new), "accounts")
    again = tables.save(_to_match_again(known, tables.load("accounts", [accounts], ACCOUNTS)), "again")
    change = F.when(F.col("weight") > 0, "added").otherwise("withdrawn")
    changes = _net(_rematched(tables.load("again", [again], EVENTS), new)).select(F.lit(day).alias("run_day"), change.alias("change"), *MONITOR_COLUMNS, "weight")
    changed = tables.save(changes, "changes")
    # A run's changes stay in their folder, which is also the newest part of the current results.
    kept = {"accounts": {"all": accounts}, "changes": before.tables.get("changes", {}) | {str(version.number): changed}}
    version = tables.add(replace(version, tables=version.tables | kept), "events", arrived, EVENTS)
    tables.commit(tables.add(version, "current", changed, WEIGHTED, _net, saved_as="changes"))


def current(tables: VersionedTables) -> DataFrame:
    """What monitoring reports after the last run: all that was added and not withdrawn."""
    parts = tables.last().tables.get("current", {})
    return _net(tables.load("changes", list(parts.values()), WEIGHTED)).select(*MONITOR_COLUMNS)


def daily_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every day on which logins were received, in order, and return what each run added or withdrew."""
    logins = read_login_events(spark, f"{tables_dir}/login_events.parquet")
    tables = VersionedTables(spark, fresh_dir(spark, "login_runs"))
    for row in logins.select(utc_date("received_at").alias("day")).distinct().orderBy("day").collect():
        run_day(tables, logins, row.day)
    return tables.read(tables.last(), "changes", CHANGES)
