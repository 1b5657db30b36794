"""Golden cases for the pattern jobs, on small rows built here.

Times are seconds after 2024-01-01 00:00 UTC unless stated; the epoch is
avoided because it is Spark's initial watermark.
"""

import datetime as dt

from pyspark.sql import types as T

from cadence.functions.predicates import starts_with
from cadence.plans import logins as L
from cadence.plans import orders as O
from cadence.plans import prices as P
from cadence.sources.logins import quarantine
from cadence.sources.order_log import order_events, parse_lines

BASE = dt.datetime(2024, 1, 1)  # naive UTC: the test session runs in UTC
BASE_MS = 1_704_067_200_000

LOGIN = T.StructType(
    [
        T.StructField("login_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
TICK = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("tax", T.LongType()),
        T.StructField("rowtime", T.TimestampType()),
    ]
)
EVENT = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)


def at(sec: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=sec)


def logins(spark, rows):
    """rows: (type, seconds[, user]) in arrival order; ids follow arrival."""
    data = []
    for i, r in enumerate(rows):
        typ, sec = r[0], r[1]
        user = r[2] if len(r) > 2 else 1
        data.append((i + 1, user, typ, None if sec is None else at(sec), at(sec or 0)))
    return spark.createDataFrame(data, LOGIN)


def ticks(spark, prices, secs=None, symbol="ZQVX"):
    secs = secs or list(range(len(prices)))
    return spark.createDataFrame(
        [(i + 2, symbol, p, 0, at(s)) for i, (p, s) in enumerate(zip(prices, secs))], TICK
    )


def orders(spark, rows):
    """rows: (order_id, type, seconds) with times in whole or fractional seconds."""
    out = []
    for oid, typ, sec in rows:
        ms = BASE_MS + int(round(sec * 1000))
        out.append((oid, typ, "t" if typ == "pay" else "", ms // 1000, ms, at(sec)))
    return spark.createDataFrame(out, EVENT)


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


# --- logins -----------------------------------------------------------------


def test_three_failures_give_two_pairs_and_last_times_out(spark):
    df = logins(spark, [("fail", 0), ("fail", 1), ("fail", 2)])
    assert sorted((r.begin_login_id, r.login_id) for r in L.failed_twice(df).collect()) == [(1, 2), (2, 3)]
    t = L.failure_timeouts(df).collect()
    assert [(r.login_id, r.deadline) for r in t] == [(3, at(12))]


def test_intervening_event_breaks_pair_and_discards_attempt(spark):
    df = logins(spark, [("fail", 0), ("success", 1), ("fail", 2)])
    assert L.failed_twice(df).count() == 0
    assert ids(L.failure_timeouts(df), "login_id") == [3]


def test_other_users_events_do_not_break_pairs(spark):
    df = logins(spark, [("fail", 0), ("success", 1, 2), ("fail", 2)])
    assert L.failed_twice(df).count() == 1


def test_gap_of_exactly_the_bound_is_too_late(spark):
    df = logins(spark, [("fail", 0), ("fail", 10), ("fail", 19.999)])
    assert [(r.begin_login_id, r.login_id) for r in L.failed_twice(df).collect()] == [(2, 3)]
    assert ids(L.failure_timeouts(df), "login_id") == [1, 3]


def test_fail_then_success_has_no_bound_and_no_timeout(spark):
    df = logins(spark, [("fail", 0), ("success", 86400), ("fail", 86401)])
    m = L.fail_then_success(df).collect()
    assert [(r.begin_login_id, r.login_id) for r in m] == [(1, 2)]
    mon = L.monitor(df).collect()
    assert not [r for r in mon if r.pattern == "fail_then_success" and r.outcome == "timeout"]


def test_dirty_types_and_null_keys(spark):
    # Made-up rows: spellings that are not an exact 'fail', and a NULL user.
    df = logins(
        spark,
        [("fail", 0, None), ("fail", 1, None), ("FAIL", 2), ("fail ", 3), ("fail1", 4), (None, 5), ("fail", 6)],
    )
    warn = L.failed_twice(df).collect()
    assert [(r.user_id, r.login_id) for r in warn] == [(None, 2)]
    any_code = L.failed_twice(df, failure=starts_with("event_type", "fail")).collect()
    assert sorted(r.login_id for r in any_code) == [2, 5]


def test_null_event_time_is_quarantined_not_matched(spark):
    df = logins(spark, [("fail", 0), ("fail", None), ("fail", 1)])
    assert [(r.begin_login_id, r.login_id) for r in L.failed_twice(df).collect()] == [(1, 3)]
    assert ids(quarantine(df), "login_id") == [2]


def test_dormant_sample_with_prefix_failures(spark):
    rows = [("success", 1, 1), ("fail1", 2, 2), ("fail2", 3, 2), ("fail1", 4, 3), ("fail2", 9, 3)]
    df = logins(spark, rows)
    assert L.failed_twice(df).count() == 0
    f = starts_with("event_type", "fail")
    assert ids(L.failed_twice(df, failure=f), "login_id") == [3, 5]
    assert ids(L.failure_timeouts(df, failure=f), "login_id") == [3, 5]
    assert L.fail_then_success(df).count() == 0


def test_streaks_and_runs(spark):
    df = logins(spark, [("fail", 0), ("fail", 1), ("fail", 2), ("success", 3), ("fail", 200), ("fail", 201)])
    s = sorted(L.failure_streaks(df).collect(), key=lambda r: r.first_login_id)
    assert [(r.first_login_id, r.last_login_id, r.n_fails, r.closed_by_success) for r in s] == [
        (1, 3, 3, True),
        (5, 6, 2, False),
    ]
    runs = L.fail_runs_then_success(df).collect()
    assert [(r.begin_login_id, r.n_fails, r.login_id) for r in runs] == [(1, 3, 4)]


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], LOGIN)
    out = L.monitor(df)
    assert out.count() == 0
    assert out.columns == L.MONITOR_COLUMNS


# --- orders -----------------------------------------------------------------


def test_order_cases(spark):
    df = orders(
        spark,
        [
            ("1", "create", 0),
            ("1", "pay", 2),
            ("2", "pay", 10),  # arrives first, same second as its creation
            ("2", "create", 10),
            ("3", "create", 20),
            ("4", "create", 30),
            ("4", "pay", 162),
            ("5", "pay", 40),
            ("6", "create", 50),
            ("6", "pay", 110),
            ("7", "create", 60),
            ("7", "pay", 119.999),
        ],
    )
    out = {(r.order_id, r.label) for r in O.outcomes(df).collect()}
    assert out == {
        ("1", "pay"),
        ("2", "pay"),
        ("3", "timeout"),
        ("4", "timeout"),
        ("6", "timeout"),
        ("7", "pay"),
    }
    t = {r.order_id: r.outcome for r in O.outcomes(df).collect() if r.label == "timeout"}
    assert t["3"] == f"timeout: {BASE_MS + 80000}"
    assert ids(O.payments_without_order(df), "order_id") == ["5"]


def test_two_creations_share_one_payment_and_second_payment_ignored(spark):
    df = orders(spark, [("1", "create", 0), ("1", "create", 1), ("1", "modify", 1.5), ("1", "pay", 2), ("1", "pay", 3)])
    paid = O.outcomes(df).collect()
    assert sorted((r.create_ms % 100000, r.end_ms % 100000) for r in paid) == [(0, 2000), (1000, 2000)]


def test_extreme_order_times_keep_every_creation(spark):
    # Made-up log lines: one stamped in microseconds, two at the ends of what milliseconds can hold.
    last = 9_223_372_036_854_775
    lines = ["1,create,,1700000000000000", f"2,create,,{last}", f"3,create,,-{last}", f"3,pay,t,{last}", f"4,pay,t,{last}"]
    events = order_events(parse_lines(spark.createDataFrame([(x,) for x in lines], "line string")))
    got = {r.order_id: (r.label, r.end_ms, r.outcome) for r in O.outcomes(events).collect()}
    assert got["1"][:2] == ("timeout", 1_700_000_000_000_060_000)
    assert got["2"] == ("timeout", None, "timeout: ")
    assert got["3"][0] == "timeout" and len(got) == 3
    assert [(r.day, r.label, r.n_orders) for r in O.daily(events).collect()] == [(None, "timeout", 3)]
    funnel = [tuple(r) for r in O.funnel_daily(events).collect()]
    assert funnel == [(None, 3, 0, 1, 2, 1)]


# --- price runs --------------------------------------------------------------

REF_PRICES = [11, 16, 13, 15, 14, 19, 23, 22, 25, 11, 15, 19, 25, 19, 15, 19, 15]
REF_SECS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 16, 17, 18]


def test_example_ticker_runs(spark):
    df = ticks(spark, REF_PRICES, REF_SECS)
    got = sorted((r.id, r.avgPrice, r.e1_start_tstamp, r.e2_fast_tstamp) for r in P.threshold_runs(df).collect())
    assert got == [
        (2, 13, at(1), at(6)),
        (3, 14, at(2), at(6)),
        (4, 14, at(3), at(6)),
        (5, 14, at(4), at(6)),
        (6, 14, at(5), at(6)),
        (11, 13, at(11), at(13)),
        (12, 15, at(12), at(13)),
        (16, 15, at(16), at(17)),
    ]
    assert ids(P.past_last_row(df), "id") == [2, 11, 16]
    assert ids(P.to_last_e1(df), "id") == [2, 6, 11, 12, 16]
    means = {r.id: r.avg_price for r in P.exact_mean(df).collect()}
    assert means[2] == 13.8 and means[3] == 14.5


def test_bound_applies_per_start(spark):
    df = ticks(spark, [10, 12, 20], [0, 100, 130])
    assert ids(P.threshold_runs(df), "id") == [3]


def test_null_price_breaks_run_and_truncation_toward_zero(spark):
    assert P.threshold_runs(ticks(spark, [10, None, 20])).count() == 0
    got = sorted((r.id, r.avgPrice) for r in P.threshold_runs(ticks(spark, [-3, -4, 20])).collect())
    assert got == [(2, -3), (3, -4)]


def test_runs_text(spark):
    df = ticks(spark, [11, 20], [1, 60])
    line = P.runs_text(df).collect()[0].line
    assert line == "+I[ZQVX, 2, 11, 2024-01-01T00:00:01, 2024-01-01T00:01]"


def test_labelled_jobs_on_empty_tables(spark, tmp_path):
    from oracle import tables_dir

    folder = str(tmp_path)
    for t in ["login_events", "order_log", "ticker"]:
        spark.read.parquet(f"{tables_dir('sf0.001')}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    mon = L.monitoring_query(spark, folder)
    assert mon.count() == 0 and mon.columns == L.MONITOR_COLUMNS
    out = O.outcomes_query(spark, folder)
    assert out.count() == 0 and out.columns == O.OUTCOME_COLUMNS
    assert P.threshold_runs_query(spark, folder).count() == 0
