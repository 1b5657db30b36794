"""Login monitoring jobs.

Per account (``user_id``; NULL is an account of its own), login events are
ordered by ``event_time`` then ``login_id``; rows without an event time are
set aside. A failure is, by default, ``event_type`` exactly ``'fail'``: case,
spaces, full-width letters and codes such as ``'fail1'`` do not count unless
a job says so.

The jobs answer: who failed twice in a row within 10 seconds, which failures
expired unanswered, who failed and then succeeded, plus streak, skew and
lateness reports that help run the monitor. Each ``*_query`` function takes
``(spark, tables_dir)`` and reads ``login_events.parquet`` from that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.predicates import flag, is_exactly, starts_with
from cadence.functions.render import login_event_text
from cadence.functions.time import duration_us, micros, time_bucket, utc_date
from cadence.operators.lateness import high_mark
from cadence.operators.outputs import write_labelled, write_table, write_text
from cadence.operators.patterns import (
    Keyed,
    Step,
    chain,
    deadline,
    gap_under,
    runs_closed_by,
    strict_chain,
    strict_timeouts,
    walk,
)
from cadence.operators.skipping import first_per_close
from cadence.session import fresh_dir
from cadence.sources.logins import orderable, quarantine, read_login_events

WARNING_FAILED_TWICE = "Login failed twice"
WARNING_FAIL_THEN_SUCCESS = "Login failed, then succeeded"
BOUND = "10 seconds"


def logins_keyed() -> Keyed:
    """Login sequences: per user, by event time, ties by login id."""
    return Keyed(key=("user_id",), time="event_time", tiebreak=("login_id",))


def _failure(pred: Column | None) -> Column:
    return pred if pred is not None else is_exactly("event_type", "fail")


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_login_events(spark, f"{tables_dir}/login_events.parquet")


# --- two failures in a row -------------------------------------------------

FAILED_TWICE_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         lead(login_id)   OVER w AS next_id,
         lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT user_id, login_id AS begin_login_id, next_id AS login_id,
       next_type AS event_type, next_time AS event_time,
       'Login failed twice' AS warning
FROM seq
WHERE event_type = 'fail' AND next_type = 'fail'
  AND epoch_us(next_time) - epoch_us(event_time) < 10000000
"""


def failed_twice(
    logins: DataFrame,
    failure: Column | None = None,
    within: str = BOUND,
    warning: str = WARNING_FAILED_TWICE,
) -> DataFrame:
    """Warn when a failure is directly followed by another under ``within``.

    Any event in between breaks the pair; three adjacent failures give two
    warnings. The warning carries the second event, and the first event's id.
    """
    seq = logins_keyed()
    f = _failure(failure)
    m = strict_chain(logins, seq, [f, f], ["login_id", "event_type"], within=within)
    n = F.col("next_1")
    return m.select(
        "user_id",
        F.col("login_id").alias("begin_login_id"),
        n["login_id"].alias("login_id"),
        n["event_type"].alias("event_type"),
        n["event_time"].alias("event_time"),
        F.lit(warning).alias("warning"),
    )


def failed_twice_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two adjacent ``'fail'`` logins of a user under 10 s apart."""
    return failed_twice(_table(spark, tables_dir))


FAILED_TWICE_ANY_CODE_SQL = FAILED_TWICE_SQL.replace(
    "WHERE event_type = 'fail' AND next_type = 'fail'",
    "WHERE starts_with(event_type, 'fail') AND starts_with(next_type, 'fail')",
)


def failed_twice_any_code_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`failed_twice_query`, counting every code that starts with ``fail``."""
    return failed_twice(_table(spark, tables_dir), failure=starts_with("event_type", "fail"))


STRICT_FAIL_PAIRS_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         lead(login_id)   OVER w AS next_id,
         lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT user_id, login_id AS begin_login_id, event_time AS begin_time,
       next_id AS login_id, next_time AS event_time
FROM seq
WHERE event_type = 'fail' AND next_type = 'fail'
"""


def strict_fail_pairs(logins: DataFrame, failure: Column | None = None) -> DataFrame:
    """Every pair of adjacent failures of a user, however far apart."""
    f = _failure(failure)
    m = strict_chain(logins, logins_keyed(), [f, f], ["login_id"])
    return m.select(
        "user_id",
        F.col("login_id").alias("begin_login_id"),
        F.col("event_time").alias("begin_time"),
        F.col("next_1.login_id").alias("login_id"),
        F.col("next_1.event_time").alias("event_time"),
    )


def strict_fail_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent failure pairs with no time bound."""
    return strict_fail_pairs(_table(spark, tables_dir))


FAILED_THREE_TIMES_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         lead(event_type, 1) OVER w AS t1,
         lead(event_type, 2) OVER w AS t2,
         lead(login_id, 2)   OVER w AS id2,
         lead(event_time, 2) OVER w AS time2
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT user_id, login_id AS begin_login_id, event_time AS begin_time,
       id2 AS login_id, time2 AS event_time
FROM seq
WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail'
  AND epoch_us(time2) - epoch_us(event_time) < 10000000
"""


def failed_three_times(
    logins: DataFrame, failure: Column | None = None, within: str = BOUND
) -> DataFrame:
    """Three adjacent failures whose first and last are under ``within`` apart."""
    f = _failure(failure)
    m = strict_chain(logins, logins_keyed(), [f, f, f], ["login_id"], within=within)
    return m.select(
        "user_id",
        F.col("login_id").alias("begin_login_id"),
        F.col("event_time").alias("begin_time"),
        F.col("next_2.login_id").alias("login_id"),
        F.col("next_2.event_time").alias("event_time"),
    )


def failed_three_times_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three adjacent ``'fail'`` logins within 10 s."""
    return failed_three_times(_table(spark, tables_dir))


# --- expired failures ------------------------------------------------------

FAILURE_TIMEOUTS_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         lead(event_time) OVER w AS next_time,
         count(*) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS has_next
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT login_id, user_id, event_type, event_time,
       make_timestamptz(epoch_us(event_time) + 10000000) AS deadline
FROM seq
WHERE event_type = 'fail'
  AND (has_next = 0 OR epoch_us(next_time) - epoch_us(event_time) >= 10000000)
"""


def failure_timeouts(
    logins: DataFrame, failure: Column | None = None, within: str = BOUND
) -> DataFrame:
    """Failures whose two-failure attempt is still open ``within`` later.

    Every failure opens an attempt, the second failure of a pair included.
    The end of the table closes open attempts, so a user's last failure
    times out; the deadline is the failure's time plus the bound.
    """
    t = strict_timeouts(logins, logins_keyed(), _failure(failure), within, ["login_id"])
    return t.select("login_id", "user_id", "event_type", "event_time", "deadline")


def failure_timeouts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expired two-failure attempts with their deadlines."""
    return failure_timeouts(_table(spark, tables_dir))


# --- failure, then success -------------------------------------------------

FAIL_THEN_SUCCESS_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         lead(login_id)   OVER w AS next_id,
         lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT user_id, login_id AS begin_login_id, next_id AS login_id,
       next_type AS event_type, next_time AS event_time,
       'Login failed, then succeeded' AS warning
FROM seq
WHERE event_type = 'fail' AND next_type = 'success'
"""


def fail_then_success(
    logins: DataFrame,
    failure: Column | None = None,
    success: Column | None = None,
    warning: str = WARNING_FAIL_THEN_SUCCESS,
) -> DataFrame:
    """A failure directly followed by a success, with no time bound."""
    s = success if success is not None else is_exactly("event_type", "success")
    m = strict_chain(logins, logins_keyed(), [_failure(failure), s], ["login_id", "event_type"])
    n = F.col("next_1")
    return m.select(
        "user_id",
        F.col("login_id").alias("begin_login_id"),
        n["login_id"].alias("login_id"),
        n["event_type"].alias("event_type"),
        n["event_time"].alias("event_time"),
        F.lit(warning).alias("warning"),
    )


def fail_then_success_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``'fail'`` directly followed by ``'success'``."""
    return fail_then_success(_table(spark, tables_dir))


FAIL_FOLLOWED_BY_SUCCESS_SQL = """
WITH e AS (
  SELECT user_id, login_id, event_type, event_time
  FROM login_events WHERE event_time IS NOT NULL
),
nxt AS (
  SELECT f.user_id, f.login_id AS begin_login_id, f.event_time AS begin_time,
         s.login_id, s.event_time,
         row_number() OVER (PARTITION BY f.login_id ORDER BY s.event_time, s.login_id) AS rk
  FROM e f JOIN e s
    ON f.user_id IS NOT DISTINCT FROM s.user_id
   AND (s.event_time > f.event_time OR (s.event_time = f.event_time AND s.login_id > f.login_id))
   AND s.event_time < f.event_time + INTERVAL 10 SECOND
  WHERE f.event_type = 'fail' AND s.event_type = 'success'
)
SELECT user_id, begin_login_id, begin_time, login_id, event_time
FROM nxt WHERE rk = 1
  AND epoch_us(event_time) - epoch_us(begin_time) < 10000000
"""


def fail_followed_by_success(
    logins: DataFrame,
    failure: Column | None = None,
    success: Column | None = None,
    within: str = BOUND,
) -> DataFrame:
    """Each failure with the user's first later success, if under ``within``.

    Events in between are skipped; several failures may share one success.
    """
    s = success if success is not None else is_exactly("event_type", "success")
    data = logins.withColumn("_f", F.coalesce(_failure(failure), F.lit(False)))
    nav = walk(data, logins_keyed(), ["login_id"], later={"succ": s})
    m = nav.where(F.col("_f") & F.col("succ").isNotNull() & gap_under(F.col("event_time"), F.col("succ.event_time"), within))
    return m.select(
        "user_id",
        F.col("login_id").alias("begin_login_id"),
        F.col("event_time").alias("begin_time"),
        F.col("succ.login_id").alias("login_id"),
        F.col("succ.event_time").alias("event_time"),
    )


def fail_followed_by_success_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ``'fail'`` with the first later ``'success'`` under 10 s."""
    return fail_followed_by_success(_table(spark, tables_dir))


# --- streaks and runs ------------------------------------------------------

FAILURE_STREAKS_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         coalesce(event_type = 'fail', false) AS f,
         sum(CASE WHEN coalesce(event_type = 'fail', false) THEN 0 ELSE 1 END)
             OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp,
         lead(event_type) OVER w AS next_type
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT user_id,
       arg_min(login_id, (event_time, login_id)) AS first_login_id,
       arg_max(login_id, (event_time, login_id)) AS last_login_id,
       count(*)::BIGINT AS n_fails,
       min(event_time) AS start_time,
       max(event_time) AS end_time,
       coalesce(arg_max(next_type, (event_time, login_id)) = 'success', false) AS closed_by_success
FROM seq WHERE f
GROUP BY user_id, grp
HAVING count(*) >= 2
"""


def failure_streaks(logins: DataFrame, failure: Column | None = None) -> DataFrame:
    """Every maximal run of two or more adjacent failures of a user.

    Gaps and islands: a running count of non-failures labels each streak, and
    mergeable aggregates (count, min_by, max_by) summarise it, so even a
    streak holding most of a key's rows is combined map-side.
    """
    f = F.coalesce(_failure(failure), F.lit(False))
    succ = is_exactly("event_type", "success")
    data = logins.withColumn("_f", f).withColumn("_succ", succ)
    nav = walk(data, logins_keyed(), ["login_id", "_succ"], lead=1, sums={"_grp": ~F.col("_f")})
    fails = nav.where(F.col("_f"))
    streaks = fails.groupBy("user_id", "_grp").agg(
        F.count(F.lit(1)).alias("n_fails"),
        F.min_by("login_id", "pos").alias("first_login_id"),
        F.max_by("login_id", "pos").alias("last_login_id"),
        F.min_by("event_time", "pos").alias("start_time"),
        F.max_by("event_time", "pos").alias("end_time"),
        F.max_by(F.coalesce(F.col("next_1._succ"), F.lit(False)), "pos").alias("closed_by_success"),
    )
    return streaks.where(F.col("n_fails") >= 2).select(
        "user_id",
        "first_login_id",
        "last_login_id",
        F.col("n_fails").cast("bigint"),
        "start_time",
        "end_time",
        "closed_by_success",
    )


def failure_streaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaks of two or more adjacent ``'fail'`` logins, and how each ended."""
    return failure_streaks(_table(spark, tables_dir))


FAIL_RUNS_THEN_SUCCESS_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         row_number() OVER w AS pos,
         coalesce(event_type = 'fail', false) AS f
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
),
brk AS (
  SELECT user_id, pos, login_id, event_type, event_time FROM seq WHERE NOT f
),
cand AS (
  SELECT s.user_id, s.pos AS s_pos, s.login_id AS begin_login_id, s.event_time AS begin_time,
         (SELECT min(b.pos) FROM brk b
           WHERE b.user_id IS NOT DISTINCT FROM s.user_id AND b.pos > s.pos) AS c_pos
  FROM seq s WHERE s.f
),
closed AS (
  SELECT c.user_id, c.s_pos, c.begin_login_id, c.begin_time, c.c_pos,
         b.login_id, b.event_time
  FROM cand c JOIN brk b
    ON b.user_id IS NOT DISTINCT FROM c.user_id AND b.pos = c.c_pos
  WHERE b.event_type = 'success'
    AND epoch_us(b.event_time) - epoch_us(c.begin_time) < 120000000
)
SELECT user_id, arg_min(begin_login_id, s_pos) AS begin_login_id,
       arg_min(begin_time, s_pos) AS begin_time,
       (c_pos - min(s_pos))::BIGINT AS n_fails,
       any_value(login_id) AS login_id, any_value(event_time) AS event_time
FROM closed
GROUP BY user_id, c_pos
"""


def fail_runs_then_success(
    logins: DataFrame,
    failure: Column | None = None,
    success: Column | None = None,
    within: str = "2 minutes",
) -> DataFrame:
    """Runs of failures directly closed by a success within ``within``.

    ``fail+ success``, resuming after each match: every failure starts a
    candidate whose run of failures must end on a success under the bound;
    one match per run, from its earliest valid start.
    """
    s = success if success is not None else is_exactly("event_type", "success")
    cands = runs_closed_by(logins, logins_keyed(), _failure(failure), s, ["login_id"], within=within)
    cands = cands.withColumn("_close_pos", F.col("end.pos"))
    kept = first_per_close(cands, ["user_id"], "_close_pos")
    return kept.select(
        "user_id",
        F.col("login_id").alias("begin_login_id"),
        F.col("event_time").alias("begin_time"),
        F.col("n_loop").cast("bigint").alias("n_fails"),
        F.col("end.login_id").alias("login_id"),
        F.col("end.event_time").alias("event_time"),
    )


def fail_runs_then_success_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fail+ success`` within two minutes, skipping past each match."""
    return fail_runs_then_success(_table(spark, tables_dir))


# --- match audit -----------------------------------------------------------

MATCH_EVENTS_SQL = """
WITH seq AS (
  SELECT user_id, login_id, event_type, event_time,
         lead(login_id)   OVER w AS next_id,
         lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time
  FROM login_events
  WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
),
m AS (
  SELECT * FROM seq
  WHERE event_type = 'fail' AND next_type = 'fail'
    AND epoch_us(next_time) - epoch_us(event_time) < 10000000
)
SELECT next_id AS match_id, 'begin' AS step, login_id, user_id, event_type, event_time FROM m
UNION ALL
SELECT next_id AS match_id, 'next' AS step, next_id AS login_id, user_id, next_type AS event_type,
       next_time AS event_time FROM m
"""


def match_events(logins: DataFrame, failure: Column | None = None, within: str = BOUND) -> DataFrame:
    """Every event bound in each two-failure match, one row per event and step."""
    f = _failure(failure)
    m = strict_chain(logins, logins_keyed(), [f, f], ["login_id", "event_type", "user_id"], within=within)
    n = F.col("next_1")
    begin = F.struct(
        F.lit("begin").alias("step"),
        F.col("login_id").alias("login_id"),
        F.col("user_id").alias("user_id"),
        F.col("event_type").alias("event_type"),
        F.col("event_time").alias("event_time"),
    )
    nxt = F.struct(
        F.lit("next").alias("step"),
        n["login_id"].alias("login_id"),
        n["user_id"].alias("user_id"),
        n["event_type"].alias("event_type"),
        n["event_time"].alias("event_time"),
    )
    return m.select(n["login_id"].alias("match_id"), F.inline(F.array(begin, nxt)))


def match_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two events of every two-failure warning."""
    return match_events(_table(spark, tables_dir))


# --- the monitoring job ----------------------------------------------------

MONITOR_COLUMNS = ["pattern", "outcome", "user_id", "login_id", "begin_login_id", "event_type", "event_time", "deadline"]
MONITOR_SCHEMA = (
    "pattern string, outcome string, user_id bigint, login_id bigint, begin_login_id bigint, "
    "event_type string, event_time timestamp, deadline timestamp"
)

MONITORING_SQL = f"""
SELECT 'failed_twice' AS pattern, 'warning' AS outcome, user_id, login_id, begin_login_id,
       event_type, event_time, CAST(NULL AS TIMESTAMPTZ) AS deadline
FROM ({FAILED_TWICE_SQL})
UNION ALL
SELECT 'failed_twice', 'timeout', user_id, login_id, CAST(NULL AS BIGINT), event_type, event_time, deadline
FROM ({FAILURE_TIMEOUTS_SQL})
UNION ALL
SELECT 'fail_then_success', 'warning', user_id, login_id, begin_login_id, event_type, event_time,
       CAST(NULL AS TIMESTAMPTZ)
FROM ({FAIL_THEN_SUCCESS_SQL})
"""


def monitor(
    logins: DataFrame,
    failure: Column | None = None,
    success: Column | None = None,
    within: str = BOUND,
) -> DataFrame:
    """Both login patterns over one keyed pass, as labelled rows.

    One navigation feeds three outputs: two-failure warnings, their
    timeouts, and fail-then-success warnings. Each navigated row emits zero
    to three labelled rows through one ``inline``, so the input is read,
    shuffled and sorted once.
    """
    nav = walk(with_steps(logins, failure, success), logins_keyed(), STEP_FIELDS, lead=1)
    return nav.where(F.col("_f")).select(F.inline(monitor_outcomes(F.col("next_1"), within)))


STEP_FIELDS = ["login_id", "event_type", "_f", "_s"]


def with_steps(logins: DataFrame, failure: Column | None = None, success: Column | None = None) -> DataFrame:
    """``logins`` with the flags ``_f`` (a failure) and ``_s`` (a success)."""
    is_success = success if success is not None else is_exactly("event_type", "success")
    return logins.withColumns({"_f": flag(_failure(failure)), "_s": flag(is_success)})


def monitor_outcomes(n: Column, within: str = BOUND) -> Column:
    """The labelled rows that an event with :func:`with_steps` gives if ``n`` comes next: an array of none to three."""
    under = n.isNotNull() & gap_under(F.col("event_time"), n["event_time"], within)
    null_ts = F.lit(None).cast("timestamp")
    null_id = F.lit(None).cast("bigint")

    def row(pattern: str, outcome: str, login_id, begin_id, etype, etime, dl) -> Column:
        return F.struct(
            F.lit(pattern).alias("pattern"),
            F.lit(outcome).alias("outcome"),
            F.col("user_id").alias("user_id"),
            login_id.alias("login_id"),
            begin_id.alias("begin_login_id"),
            etype.alias("event_type"),
            etime.alias("event_time"),
            dl.alias("deadline"),
        )

    warn2 = row("failed_twice", "warning", n["login_id"], F.col("login_id"), n["event_type"], n["event_time"], null_ts)
    tmo = row(
        "failed_twice",
        "timeout",
        F.col("login_id"),
        null_id,
        F.col("event_type"),
        F.col("event_time"),
        deadline(F.col("event_time"), within),
    )
    fts = row("fail_then_success", "warning", n["login_id"], F.col("login_id"), n["event_type"], n["event_time"], null_ts)
    return F.filter(
        F.array(
            F.when(F.col("_f") & F.coalesce(n["_f"], F.lit(False)) & under, warn2),
            F.when(F.col("_f") & ~under, tmo),
            F.when(F.col("_f") & F.coalesce(n["_s"], F.lit(False)), fts),
        ),
        lambda x: x.isNotNull(),
    )


def run_monitoring(logins: DataFrame, out_dir: str) -> dict[str, str]:
    """The monitoring job on a table: quarantine, match, write labelled outputs.

    Writes ``quarantine`` (rows without an event time) and ``matches``
    partitioned by pattern and outcome, one folder per labelled output. The
    source is read once, into ``events``, so all outputs rest on the same rows.
    """
    events = logins.sparkSession.read.schema(logins.schema).parquet(write_table(logins, f"{out_dir}/events"))
    write_table(quarantine(events), f"{out_dir}/quarantine")
    write_labelled(monitor(orderable(events)), f"{out_dir}/matches", ["pattern", "outcome"])
    return {"quarantine": f"{out_dir}/quarantine", "matches": f"{out_dir}/matches"}


def monitoring_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monitoring job and return all labelled outputs."""
    logins = read_login_events(spark, f"{tables_dir}/login_events.parquet").select(
        "login_id", "user_id", "event_type", "event_time", "received_at"
    )
    paths = run_monitoring(logins, fresh_dir(spark, "login_monitoring"))
    # The declared schema keeps an empty result readable: it has no label folders.
    return spark.read.schema(MONITOR_SCHEMA).parquet(paths["matches"]).select(*MONITOR_COLUMNS)


# --- per-day rollups -------------------------------------------------------

WARNINGS_PER_USER_DAY_SQL = f"""
WITH w AS (SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS w, 0 AS t
           FROM ({FAILED_TWICE_SQL})
           UNION ALL
           SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE), 0, 1
           FROM ({FAILURE_TIMEOUTS_SQL}))
SELECT user_id, day, sum(w)::BIGINT AS n_warnings, sum(t)::BIGINT AS n_timeouts
FROM w GROUP BY user_id, day
"""


def warnings_per_user_day(logins: DataFrame) -> DataFrame:
    """Two-failure warnings and expired failures per user and UTC day."""
    rows = monitor(logins).where(F.col("pattern") == "failed_twice")
    return (
        rows.groupBy("user_id", utc_date("event_time").alias("day"))
        .agg(
            F.count(F.when(F.col("outcome") == "warning", 1)).alias("n_warnings"),
            F.count(F.when(F.col("outcome") == "timeout", 1)).alias("n_timeouts"),
        )
        .select("user_id", "day", "n_warnings", "n_timeouts")
    )


def warnings_per_user_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank accounts under attack by daily warnings and timeouts."""
    return warnings_per_user_day(_table(spark, tables_dir))


DAILY_WARNED_ACCOUNTS_SQL = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT user_id)::BIGINT AS warned_accounts
FROM ({FAILED_TWICE_SQL})
WHERE user_id IS NOT NULL
GROUP BY 1
"""


def daily_warned_accounts(logins: DataFrame) -> DataFrame:
    """Distinct accounts warned per UTC day.

    The count is exact: (day, account) pairs are de-duplicated by a
    map-side-combined aggregation, then counted, which is as cheap as a
    sketch here because warnings are few compared with events.
    """
    w = failed_twice(logins).where(F.col("user_id").isNotNull())
    pairs = w.select(utc_date("event_time").alias("day"), "user_id").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("warned_accounts"))


def daily_warned_accounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that received a two-failure warning, per day."""
    return daily_warned_accounts(_table(spark, tables_dir))


# --- skew and lateness reports ---------------------------------------------


def heavy_users(logins: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all rows with a user, with counts.

    Counts are exact and combine map-side, so the busiest account costs no
    more than any other; the total is a scalar subquery.
    """
    with_user = logins.where(F.col("user_id").isNotNull())
    total = with_user.agg(F.count(F.lit(1))).scalar()
    counts = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows_est"))
    return counts.where(F.col("n_rows_est") >= F.lit(share) * total)


HEAVY_USERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM login_events WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT count(*) AS total FROM login_events WHERE user_id IS NOT NULL)
SELECT user_id, n::BIGINT AS n_rows_est FROM c, t WHERE n >= 0.01 * total
"""


def heavy_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with at least 1% of login rows."""
    return heavy_users(_table(spark, tables_dir))


LATE_ARRIVALS_SQL = """
WITH e AS (
  SELECT login_id, user_id, event_time, received_at,
         max(event_time) OVER (ORDER BY received_at, login_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM login_events WHERE event_time IS NOT NULL
)
SELECT login_id, user_id, event_time, received_at, high_mark,
       (epoch_us(high_mark) - epoch_us(event_time))::BIGINT AS lateness_us
FROM e WHERE epoch_us(event_time) < epoch_us(high_mark)
"""


def late_arrivals(logins: DataFrame, delay: str = "0 seconds", chunk: str = "10 seconds") -> DataFrame:
    """Rows that arrive behind an event-time watermark trailing by ``delay``.

    Arrival order is (received_at, login_id); a row is late when its event
    time is before the high mark of earlier arrivals minus the delay.
    """
    data = logins.where(F.col("event_time").isNotNull()).select("login_id", "user_id", "event_time", "received_at")
    marked = high_mark(data, "event_time", ["received_at", "login_id"], time_bucket("received_at", chunk))
    lateness = micros(F.col("high_mark")) - micros(F.col("event_time"))
    return marked.where(lateness > F.lit(duration_us(delay))).select(
        "login_id", "user_id", "event_time", "received_at", "high_mark", lateness.alias("lateness_us")
    )


def late_arrivals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login rows behind a zero-delay watermark."""
    return late_arrivals(_table(spark, tables_dir))


def lateness_quantiles(logins: DataFrame, accuracy: int = 100_000, chunk: str = "10 seconds") -> DataFrame:
    """How far rows arrive behind the event-time high mark, in microseconds.

    Counts and the maximum are exact; the quantiles come from Spark's
    mergeable quantile sketch, whose rank error is 1/accuracy of the rows.
    """
    data = logins.where(F.col("event_time").isNotNull()).select("login_id", "event_time", "received_at")
    marked = high_mark(data, "event_time", ["received_at", "login_id"], time_bucket("received_at", chunk))
    late = F.greatest(F.coalesce(micros(F.col("high_mark")) - micros(F.col("event_time")), F.lit(0)), F.lit(0))
    return marked.select(late.alias("_l")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_l") > 0, 1)).alias("n_late"),
        F.percentile_approx("_l", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("_l").alias("max_us"),
    ).select(
        "n_rows",
        "n_late",
        F.col("_q")[0].cast("bigint").alias("p50_us"),
        F.col("_q")[1].cast("bigint").alias("p90_us"),
        F.col("_q")[2].cast("bigint").alias("p99_us"),
        F.col("max_us").cast("bigint").alias("max_us"),
    )


def lateness_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness distribution of login rows."""
    return lateness_quantiles(_table(spark, tables_dir))


# --- table copies ----------------------------------------------------------

USER_TYPE_GROUPS_SQL = """
SELECT user_id, event_type, count(*)::BIGINT AS n_events FROM login_events GROUP BY user_id, event_type
"""


def user_type_groups(logins: DataFrame) -> DataFrame:
    """Rows grouped by (user, exact event type), ignoring time."""
    return logins.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("n_events"))


def user_type_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (user, event type)."""
    return user_type_groups(_table(spark, tables_dir))


QUARANTINE_SQL = """
SELECT login_id, user_id, event_type, received_at, 'null_event_time' AS reason
FROM login_events WHERE event_time IS NULL
"""


def quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login rows set aside because they have no event time."""
    return quarantine(_table(spark, tables_dir))


SNAPSHOT_SQL = "SELECT login_id, user_id, event_type, event_time FROM login_events"


def snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the login table into a typed columnar table and read it back."""
    out = fresh_dir(spark, "login_snapshot")
    write_table(_table(spark, tables_dir).select("login_id", "user_id", "event_type", "event_time"), out)
    return spark.read.parquet(out)


EXPORT_SQL = """
SELECT login_id,
       'Event(' || coalesce(CAST(user_id AS VARCHAR), '0') || ', ' || coalesce(event_type, 'null') || ')' AS line
FROM login_events
"""


def export_lines(logins: DataFrame) -> DataFrame:
    """Every login row as ``Event(<user>, <type>)`` text."""
    return logins.select("login_id", login_event_text().alias("line"))


def export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the login table as text lines and return (login_id, line)."""
    lines = export_lines(_table(spark, tables_dir))
    out = fresh_dir(spark, "login_export")
    write_text(lines.select("line"), out)
    return lines


# --- takeovers and accounts under attack -------------------------------------

TAKEOVER_SQL = """
WITH s AS (
  SELECT user_id, login_id, event_type, event_time, row_number() OVER w AS pos,
         lead(login_id) OVER w AS next_id, lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time,
         count(*) FILTER (event_type = 'success') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS era
  FROM login_events WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time, login_id)
)
SELECT f.user_id, count(*) AS n_failures, arg_min(f.login_id, f.pos) AS first_fail_id, min(f.event_time) AS first_fail_time,
       any_value(s.login_id) AS success_id, s.next_id AS reset_id, any_value(s.next_time) AS reset_time
FROM s JOIN s f ON f.user_id IS NOT DISTINCT FROM s.user_id AND f.era = s.era
WHERE s.event_type = 'success' AND s.next_type = 'password_reset' AND starts_with(f.event_type, 'fail')
  AND epoch_us(s.next_time) - epoch_us(f.event_time) < 86400000000
GROUP BY f.user_id, s.next_id
"""


def takeover_alerts(
    logins: DataFrame,
    failure: Column | None = None,
    success: Column | None = None,
    reset: Column | None = None,
    within: str = "1 day",
) -> DataFrame:
    """Failures, later a success, and directly after it a password reset.

    One row per reset with a failure under ``within`` before it whose first
    later success is the one that the reset follows. By default every type that
    begins with ``fail`` is a failure.
    """
    steps = [
        Step("failure", failure if failure is not None else starts_with("event_type", "fail")),
        Step("success", success if success is not None else is_exactly("event_type", "success"), skips=True),
        Step("reset", reset if reset is not None else is_exactly("event_type", "password_reset")),
    ]
    matches = chain(logins, logins_keyed(), steps, ["login_id"], within=within)
    first = F.min(F.struct("event_time", "login_id"))
    return (
        matches.groupBy("user_id", "success", "reset")
        .agg(F.count(F.lit(1)).alias("n_failures"), first.alias("first"))
        .select(
            "user_id",
            "n_failures",
            F.col("first.login_id").alias("first_fail_id"),
            F.col("first.event_time").alias("first_fail_time"),
            F.col("success.login_id").alias("success_id"),
            F.col("reset.login_id").alias("reset_id"),
            F.col("reset.event_time").alias("reset_time"),
        )
    )


def takeover_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely account takeovers within a day."""
    return takeover_alerts(_table(spark, tables_dir))


ATTACKED_ACCOUNTS_SQL = f"""
WITH e AS (SELECT user_id, count(*) AS n_events FROM login_events WHERE event_time IS NOT NULL GROUP BY user_id),
m AS (
  SELECT user_id, count(*) FILTER (pattern = 'failed_twice' AND outcome = 'warning') AS n_failed_twice,
         count(*) FILTER (outcome = 'timeout') AS n_timeouts, count(*) FILTER (pattern = 'fail_then_success') AS n_fail_then_success
  FROM ({MONITORING_SQL}) GROUP BY user_id
),
w AS (
  SELECT *, sum(CASE WHEN begin_login_id = before THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY event_time, login_id) AS burst
  FROM (SELECT *, lag(login_id) OVER (PARTITION BY user_id ORDER BY event_time, login_id) AS before FROM ({FAILED_TWICE_SQL}))
),
b AS (
  SELECT user_id, count(*) AS n_bursts, max(n) + 1 AS longest_burst
  FROM (SELECT user_id, count(*) AS n FROM w GROUP BY user_id, burst) GROUP BY user_id
)
SELECT e.user_id, n_events, coalesce(n_failed_twice, 0) AS n_failed_twice, coalesce(n_timeouts, 0) AS n_timeouts,
       coalesce(n_fail_then_success, 0) AS n_fail_then_success, coalesce(n_failed_twice, 0) / n_events AS warning_rate,
       coalesce(n_bursts, 0) AS n_bursts, coalesce(longest_burst, 0) AS longest_burst,
       e.user_id IS NOT NULL AND n_events = (SELECT max(n_events) FROM e WHERE user_id IS NOT NULL) AS busiest
FROM e LEFT JOIN m ON e.user_id IS NOT DISTINCT FROM m.user_id LEFT JOIN b ON e.user_id IS NOT DISTINCT FROM b.user_id
"""


def attacked_accounts(logins: DataFrame, matches: DataFrame) -> DataFrame:
    """Warning rates and bursts of failures per account, from the labelled rows of :func:`monitor`.

    A burst is a chain of failures of which each two neighbours gave a warning.
    Its length follows from the places of its first and last warnings, which
    alone are ordered again.
    """
    warning = (F.col("pattern") == "failed_twice") & (F.col("outcome") == "warning")
    nav = walk(matches.where(warning), logins_keyed(), ["login_id", "begin_login_id"], lead=1, lag=1)
    first = ~flag(F.col("prev_1")["login_id"] == F.col("begin_login_id"))
    last = ~flag(F.col("next_1")["begin_login_id"] == F.col("login_id"))
    ends = nav.select("user_id", "event_time", "login_id", F.col("pos").alias("nth"), first.alias("first"), last.alias("last"))
    bursts = walk(ends.where("first OR last"), logins_keyed(), ["nth"], lead=1).where("first")
    size = F.when(F.col("last"), 2).otherwise(F.col("next_1")["nth"] - F.col("nth") + 2)

    # Each source is counted per account before the counts are added up.
    events = logins.where("event_time IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"))
    labelled = matches.groupBy("user_id").agg(
        F.count_if(warning).alias("n_failed_twice"),
        F.count_if(F.col("outcome") == "timeout").alias("n_timeouts"),
        F.count_if(F.col("pattern") == "fail_then_success").alias("n_fail_then_success"),
    )
    chained = bursts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_bursts"), F.max(size).cast("bigint").alias("longest_burst"))
    rows = events.unionByName(labelled, allowMissingColumns=True).unionByName(chained, allowMissingColumns=True)
    names = [c for c in rows.columns if c != "user_id"]
    accounts = rows.groupBy("user_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names))
    most = events.where("user_id IS NOT NULL").agg(F.max("n_events")).scalar()
    return accounts.select(
        "user_id",
        "n_events",
        "n_failed_twice",
        "n_timeouts",
        "n_fail_then_success",
        (F.col("n_failed_twice") / F.col("n_events")).alias("warning_rate"),
        "n_bursts",
        "longest_burst",
        (F.col("user_id").isNotNull() & flag(F.col("n_events") == most)).alias("busiest"),
    )


def attacked_accounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monitoring job, then compare accounts by its labelled outputs."""
    return attacked_accounts(_table(spark, tables_dir), monitoring_query(spark, tables_dir))


# --- where each account stands -----------------------------------------------

ACCOUNT_STATUS_COLUMNS = (
    "user_id bigint, last_time timestamp, success_id bigint, success_time timestamp, success_ip string, n_failures bigint, n_addresses bigint"
)

ACCOUNT_STATUS_SQL = """
WITH e AS (
  SELECT *, count(*) FILTER (event_type = 'success') OVER (PARTITION BY user_id ORDER BY event_time DESC, login_id DESC) AS later
  FROM login_events WHERE event_time IS NOT NULL
)
SELECT user_id, max(event_time) AS last_time,
       max(login_id) FILTER (event_type = 'success' AND later = 1) AS success_id,
       max(event_time) FILTER (event_type = 'success' AND later = 1) AS success_time,
       max(client_ip) FILTER (event_type = 'success' AND later = 1) AS success_ip,
       count(*) FILTER (event_type = 'fail' AND later = 0) AS n_failures,
       count(DISTINCT client_ip) FILTER (event_type = 'fail' AND later = 0) AS n_addresses
FROM e GROUP BY user_id
"""


def since_last_success(logins: DataFrame) -> DataFrame:
    """Of each account, the last success and what follows it, or all events without one."""
    place = F.struct("event_time", "login_id")
    last = logins.groupBy("user_id").agg(F.max(F.when(is_exactly("event_type", "success"), place)).alias("success"))
    last = last.where("success IS NOT NULL").withColumnRenamed("user_id", "_user")
    both = logins.join(last, F.col("user_id").eqNullSafe(F.col("_user")), "left")
    return both.where(F.col("success").isNull() | (place >= F.col("success"))).select(*logins.columns)


def account_status(logins: DataFrame) -> DataFrame:
    """Each account's last success, and its failures and their addresses since, from :func:`since_last_success`."""
    success, failure = is_exactly("event_type", "success"), is_exactly("event_type", "fail")
    # One row for each address first, so that repeats combine before they move.
    addresses = logins.groupBy("user_id", F.when(failure, F.col("client_ip")).alias("address")).agg(
        F.max("event_time").alias("last_time"),
        F.max(F.when(success, F.struct("event_time", "login_id", "client_ip"))).alias("success"),
        F.count_if(failure).alias("n"),
    )
    return (
        addresses.groupBy("user_id")
        .agg(F.max("last_time").alias("last_time"), F.max("success").alias("success"), F.sum("n").alias("n_failures"), F.count("address").alias("n_addresses"))
        .select(
            "user_id",
            "last_time",
            F.col("success.login_id").alias("success_id"),
            F.col("success.event_time").alias("success_time"),
            F.col("success.client_ip").alias("success_ip"),
            "n_failures",
            "n_addresses",
        )
    )
