"""Daily runs report exactly what changes, and a repeated run changes nothing."""

import datetime as dt

import duckdb

from cadence.plans import login_runs
from cadence.plans.logins import monitor
from cadence.sources.logins import orderable
from cadence.streaming import versions
from cadence.streaming.versions import VersionedTables
from oracle import diff, duck_rows, spark_rows, tables_dir

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "login_id long, user_id long, event_type string, event_time timestamp, received_at timestamp"


def test_late_rows_withdraw_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MERGE", 2)

    def row(login_id, user, kind, second, day):
        return login_id, user, kind, None if second is None else DAY + dt.timedelta(seconds=second), DAY + dt.timedelta(days=day)

    # Made-up logins: on the second day, one falls between two failures and one ends a timed-out attempt.
    first = [row(1, None, "fail", 0, 0), row(2, None, "fail", 8, 0), row(3, 5, "fail", 0, 0), row(4, 6, "fail", 0, 0)]
    second = [row(5, None, "logout", 4, 1), row(6, 5, "success", 9, 1), row(7, 5, None, None, 1)]
    logins = spark.createDataFrame(first + second + [row(8, 6, "success", 90_000, 2)], SCHEMA)
    tables = VersionedTables(spark, str(tmp_path))

    def run(day):
        date = DAY.date() + dt.timedelta(days=day)
        login_runs.run_day(tables, logins, date)
        rows = tables.read(tables.last(), "changes", login_runs.CHANGES).where(f"run_day = '{date}'").collect()
        return sorted((r.change, r.pattern, r.outcome, r.login_id) for r in rows)

    assert run(0) == [
        ("added", "failed_twice", "timeout", 2),
        ("added", "failed_twice", "timeout", 3),
        ("added", "failed_twice", "timeout", 4),
        ("added", "failed_twice", "warning", 2),
    ]
    expected = [
        ("added", "fail_then_success", "warning", 6),
        ("withdrawn", "failed_twice", "timeout", 3),
        ("withdrawn", "failed_twice", "warning", 2),
    ]
    assert run(1) == expected
    assert run(1) == expected
    assert run(2) == [("added", "fail_then_success", "warning", 8)]
    assert spark_rows(login_runs.current(tables)) == spark_rows(monitor(orderable(logins)))


def test_query_equals_sql(spark, tmp_path):
    early = "received_at < '2024-03-05' AND (event_time IS NULL OR event_time < '2024-03-04')"
    source = f"{tables_dir('odd')}/login_events.parquet"
    duckdb.connect().execute(f"COPY (SELECT * FROM '{source}' WHERE {early}) TO '{tmp_path}/login_events.parquet' (FORMAT parquet)")
    df = login_runs.daily_runs_query(spark, str(tmp_path))
    got, want = spark_rows(df), duck_rows(login_runs.DAILY_RUNS_SQL, str(tmp_path), df.columns)
    assert got == want and len(got) > 100, diff(got, want)


def test_only_accounts_with_late_events_need_older_ones(spark, tmp_path):
    # Made-up logins of 300 accounts over four days; on the last day, one account has an event from the second.
    days = [(d * 1000 + u, u, "fail", DAY + dt.timedelta(days=d, seconds=u), DAY + dt.timedelta(days=d, seconds=u)) for d in range(4) for u in range(300)]
    late = (9000, 7, "success", DAY + dt.timedelta(days=1, seconds=9), DAY + dt.timedelta(days=3))
    logins = spark.createDataFrame([*days, late], SCHEMA)
    tables = VersionedTables(spark, str(tmp_path))
    for d in range(4):
        login_runs.run_day(tables, logins, DAY.date() + dt.timedelta(days=d))
    before = tables.last(before=(DAY.date() + dt.timedelta(days=3)).toordinal())
    accounts = tables.read(tables.last(), "accounts", login_runs.ACCOUNTS)
    again = login_runs._to_match_again(tables.read(before, "events", login_runs.EVENTS), accounts)
    assert sorted(r.login_id for r in again.collect()) == sorted([1007, *(2000 + u for u in range(300))])
    assert spark_rows(login_runs.current(tables)) == spark_rows(monitor(orderable(logins)))
