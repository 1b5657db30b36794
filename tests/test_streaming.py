"""Streams equal tables when the delay covers the disorder, over many batches and restarts; late rows are set aside and counted."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cadence.operators import patterns as table_patterns
from cadence.plans import logins as L
from cadence.plans import orders as O
from cadence.plans import prices as P
from cadence.sources.order_log import order_events, parse_lines
from cadence.streaming import jobs as S
from cadence.streaming import versions
from cadence.streaming.versions import VersionedTables
from oracle import diff, spark_rows, tables_dir

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOGIN = "login_id bigint, user_id bigint, event_type string, event_time timestamp, received_at timestamp, client_ip string"


def at(sec):
    return BASE + dt.timedelta(seconds=sec)


def arrive(spark, rows, schema, source, runs, start):
    """Let rows arrive as one file for each run of the job, which stops in between."""
    for k in range(runs):
        part = spark.createDataFrame(rows[k * len(rows) // runs : (k + 1) * len(rows) // runs], schema)
        part.coalesce(1).write.parquet(f"{source}/{k}")
        query = start()
        query.processAllAvailable()
        query.stop()


@pytest.fixture
def merging(monkeypatch):
    """Merge stored parts early, and spread each key over slices of about three rows."""
    monkeypatch.setattr(versions, "MERGE", 2)
    monkeypatch.setattr(table_patterns, "TARGET_ROWS", 3)


def test_logins_over_many_batches(spark, tmp_path, merging):
    draw = random.Random(5)
    kinds = ["fail", "fail", "fail1", "success", "password_reset", "FAIL", None]
    # Made-up logins of three accounts, one of them NULL, that arrive up to 40 seconds out of order.
    rows = [(k, draw.choice([1, 1, 2, None]), draw.choice(kinds), at(draw.choice([40, 45]) * k + draw.randint(0, 40)), None, None) for k in range(70)]
    rows.append((99, 1, "fail", None, None, None))
    table = L.orderable(spark.createDataFrame(rows, LOGIN))
    delay = "2000 seconds"
    jobs = [
        (S.login_monitoring(delay), L.monitor(table)),
        (S.takeover_alerts(delay, within="5 minutes"), L.takeover_alerts(table, within="5 minutes")),
    ]
    for k, (pattern, want) in enumerate(jobs):
        source, work = f"{tmp_path}/{k}", f"{tmp_path}/work-{k}"
        arrive(spark, rows, LOGIN, source, 4, lambda: S.start_login_monitoring(spark, f"{source}/*", work, pattern, "1 second"))
        tables = VersionedTables(spark, work)
        got = spark_rows(pattern.found(tables, ended=True))
        assert got == spark_rows(want), diff(got, spark_rows(want))
        assert tables.last().facts["late"] == 0


def test_alerts_with_own_steps_come_with_the_watermark(spark, tmp_path):
    kinds = ["no", "x", "yes", "reset", "no", "yes", "reset", "x"]
    rows = [(k, 7, kind, at(60 * k), None, None) for k, kind in enumerate(kinds)]
    is_kind = F.col("event_type").eqNullSafe
    pattern = S.takeover_alerts(failure=is_kind("no"), success=is_kind("yes"), reset=is_kind("reset"))
    tables, seen = VersionedTables(spark, f"{tmp_path}/work"), []

    def start():
        seen.append(pattern.found(tables).count())
        return S.start_takeover_alerts(spark, f"{tmp_path}/in/*", f"{tmp_path}/work", pattern, "1 second")

    arrive(spark, rows, LOGIN, f"{tmp_path}/in", 4, start)
    # The first reset is the last event of the second file, so it is certain with the third.
    assert seen == [0, 0, 0, 1]
    assert sorted((r.first_fail_id, r.success_id, r.reset_id) for r in pattern.found(tables).collect()) == [(0, 2, 3), (4, 5, 6)]


def test_late_events_are_kept_and_counted(spark, tmp_path):
    seconds = [0, 100, 5, 101, 6, 7, 300, 299]
    rows = [(k, k, "fail", at(s), None, None) for k, s in enumerate(seconds)]
    arrive(spark, rows, LOGIN, f"{tmp_path}/in", 4, lambda: S.start_login_monitoring(spark, f"{tmp_path}/in/*", f"{tmp_path}/work", interval="1 second"))
    tables = VersionedTables(spark, f"{tmp_path}/work")
    version = tables.last()
    assert version.facts["late"] == 3
    assert sorted(r.login_id for r in tables.read(version, "late", S.LOGIN_EVENTS).collect()) == [2, 4, 5]
    got = S.login_monitoring().found(tables, ended=True)
    assert sorted(r.login_id for r in got.collect()) == [0, 1, 3, 6, 7]


def test_order_log_with_extreme_times(spark, tmp_path):
    # Made-up log lines: a time in milliseconds, the largest and a negative one among ordinary ones.
    lines = ["1,create,,1709251200", "9,create,,1709251200000", "8,create,,9223372036854775", "bad", "1,pay,t1,1709251230", "7,create,,-5"]
    lines += ["2,create,,1709251300", "2,create,,1709251300", "9,pay,t2,1709251200001", "3,create,,1709999999"]
    rows, pattern, work = [(x,) for x in lines], S.order_outcomes(delay="1 day"), f"{tmp_path}/work"
    source = f"{tmp_path}/in"

    def start():
        return S.run_order_outcomes(S.parquet_stream(spark, f"{source}/*", S.LINE_SCHEMA), pattern, work, interval="1 second")

    arrive(spark, rows, "line string", source, 5, start)
    tables = VersionedTables(spark, work)
    so_far = sorted((r.label, r.order_id) for r in pattern.found(tables).collect())
    assert so_far == [("pay", "1"), ("timeout", "2"), ("timeout", "2")]
    table = O.outcomes(order_events(parse_lines(spark.createDataFrame(rows, "line string"))))
    got = spark_rows(pattern.found(tables, ended=True), O.OUTCOME_COLUMNS)
    assert got == spark_rows(table, O.OUTCOME_COLUMNS)
    rejects = tables.read(tables.last(), "rejects", "line string, reason string")
    assert [tuple(r) for r in rejects.collect()] == [("bad", "too_few_fields")]


def test_text_files_arrive_while_the_order_job_runs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("1,create,,1704067200\n1,pay,tok,1704067201\n2,create,,1704067300\n")
    query = S.start_order_outcomes(spark, f"{tmp_path}/in", f"{tmp_path}/work", interval="1 second")
    query.processAllAvailable()
    (tmp_path / "in" / "b.txt").write_text("3,create,,1704070000\n")
    query.processAllAvailable()
    query.stop()
    found = S.order_outcomes().found(VersionedTables(spark, f"{tmp_path}/work"))
    # Order 2 times out once the watermark (from order 3) passes its deadline; 3 is still open.
    assert sorted((r.label, r.order_id) for r in found.collect()) == [("pay", "1"), ("timeout", "2")]


def test_price_runs_over_many_batches(spark, tmp_path, merging):
    ticks = spark.read.parquet(f"{tables_dir('odd')}/ticker.parquet")
    some = ticks.groupBy("symbol").count().orderBy(F.desc("count")).first().symbol
    rows = [tuple(r) for r in ticks.where(F.col("symbol") == some).orderBy("id").collect()]
    pattern, source, work = S.threshold_runs(delay="1 day"), f"{tmp_path}/in", f"{tmp_path}/work"
    arrive(spark, rows, ticks.schema, source, 4, lambda: S.start_threshold_runs(spark, f"{source}/*", work, pattern, "1 second"))
    want = spark_rows(P.threshold_runs(ticks.where(F.col("symbol") == some)))
    assert spark_rows(pattern.found(VersionedTables(spark, work), ended=True)) == want


def test_a_repeated_batch_counts_once(spark, tmp_path):
    tables, rows = VersionedTables(spark, str(tmp_path)), spark.range(3)
    for _ in range(2):
        # A batch that failed before its version was written leaves a folder that nobody reads.
        folder = tables.save(rows, "t")
    tables.commit(tables.add(versions.Version(0), "t", folder, "id long"))
    assert tables.read(tables.last(), "t", "id long").count() == 3
    assert tables.last(before=0).number == -1


def test_ingest_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    # Made-up log lines, some malformed, arriving as three files.
    src, work = tmp_path / "log", str(tmp_path / "work")
    files = [
        ["1,create,,1704067200", "1,create,,1704067200", "bad line"],
        ["1,pay,tok,1704067205", "2,create,,n/a"],
        ["3,create,,1704067300", ""],
    ]
    for i, lines in enumerate(files):
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.parquet(str(src / f"f{i}"))
        paths = S.ingest_stream(spark, str(src / "*"), work)
        S.ingest_stream(spark, str(src / "*"), work)  # an immediate restart adds nothing
    events = sorted((r.order_id, r.event_type) for r in spark.read.parquet(paths["events"]).collect())
    assert events == [("1", "create"), ("1", "create"), ("1", "pay"), ("3", "create")]
    rejects = sorted(r.reason for r in spark.read.parquet(paths["rejects"]).collect())
    assert rejects == ["bad_time", "too_few_fields", "too_few_fields"]
