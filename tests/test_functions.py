"""Parsing and rendering helpers on made-up rows, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions.render import inserted_row_text, local_datetime_text, login_event_text, order_outcome_text
from cadence.functions.time import duration_us, utc_date
from cadence.sources.order_log import order_events, order_rejects, parse_lines


def parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    p = parse_lines(df)
    return order_events(p).collect(), order_rejects(p).collect()


def test_order_log_parsing(spark):
    # Made-up log lines, malformed on purpose.
    lines = [
        "order_id,event_type,tx_id,epoch_s",
        "",
        "1,create,",
        "1,create,,1700000000",
        "2,pay,tok,1700000001,web",
        "3,pay,tok,1700000002,,",
        "4, pay,tok, 1700000003",
        "5,pay,tok,1700000004\r",
        "6,PAY,tok,+1700000005",
        "7,pay,tok,n/a",
        "8,pay,tok,99999999999999999999",
        "9,pay,tok,9223372036854776",
        ",,,,",
    ]
    events, rejects = parse(spark, lines)
    got = {(e.order_id, e.event_type, e.tx_id, e.epoch_s) for e in events}
    assert got == {
        ("1", "create", "", 1700000000),
        ("2", "pay", "tok", 1700000001),
        ("3", "pay", "tok", 1700000002),
        ("6", "PAY", "tok", 1700000005),
    }
    reasons = {r.line: r.reason for r in rejects}
    assert reasons["order_id,event_type,tx_id,epoch_s"] == "bad_time"
    assert reasons[""] == "too_few_fields"
    assert reasons["1,create,"] == "too_few_fields"
    assert reasons[",,,,"] == "too_few_fields"
    assert reasons["4, pay,tok, 1700000003"] == "bad_time"
    assert reasons["5,pay,tok,1700000004\r"] == "bad_time"
    assert reasons["7,pay,tok,n/a"] == "bad_time"
    assert reasons["8,pay,tok,99999999999999999999"] == "bad_time"
    assert reasons["9,pay,tok,9223372036854776"] == "bad_time"
    assert len(events) + len(rejects) == len(lines)


def test_event_ms_and_time(spark):
    events, _ = parse(spark, ["1,create,,1709251249"])
    e = events[0]
    assert e.event_ms == 1709251249000
    assert e.event_time == dt.datetime(2024, 3, 1, 0, 0, 49)


def test_login_text(spark):
    # Made-up login rows with tabs, full-width letters and NULLs.
    df = spark.createDataFrame(
        [(7, "fail"), (None, "fail\t"), (8, None), (9, "ｆａｉｌ")], "user_id bigint, event_type string"
    )
    got = [r[0] for r in df.select(login_event_text()).collect()]
    assert got == ["Event(7, fail)", "Event(0, fail\t)", "Event(8, null)", "Event(9, ｆａｉｌ)"]


def test_outcome_text(spark):
    df = spark.createDataFrame([("1000030000", 1709251249000, 1709251253000, "payed")], "a string, b long, c long, d string")
    assert df.select(order_outcome_text("a", "b", "c", "d")).first()[0] == "(1000030000,1709251249000,1709251253000,payed)"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_rendering_and_dates_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql(
            "SELECT CAST(NULL AS STRING) AS s, 7L AS id, 13L AS a, "
            "timestamp_micros(1709287201000000) AS t1, timestamp_micros(1709287260000000) AS t2"
        )
        line = df.select(inserted_row_text("s", "id", "a", "t1", "t2", timestamps=("t1", "t2"))).first()[0]
        assert line == "+I[null, 7, 13, 2024-03-01T10:00:01, 2024-03-01T10:01]"
        assert df.select(utc_date(F.col("t1"))).first()[0] == dt.date(2024, 3, 1)
        # Clocks in Los Angeles skip this time of day; fractions and times before 1970 are exact.
        times = [1710037805000000, 1710037805120000, 1710037805000007, -1]
        texts = spark.createDataFrame([(t,) for t in times], "t long").select(local_datetime_text(F.timestamp_micros("t")))
        assert [r[0] for r in texts.collect()] == [
            "2024-03-10T02:30:05",
            "2024-03-10T02:30:05.120",
            "2024-03-10T02:30:05.000007",
            "1969-12-31T23:59:59.999999",
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_parse_utc_datetime(spark, zone):
    from cadence.functions.time import parse_utc_datetime

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2021-12-10 10:00:01",), ("2024-03-10 02:30:05",), ("not a time",)], "s string")
        got = [r[0] for r in df.select(F.unix_micros(parse_utc_datetime("s"))).collect()]
        assert got == [1639130401000000, 1710037805000000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_durations():
    assert duration_us("10 seconds") == 10_000_000
    assert duration_us("2 minutes") == 120_000_000
    assert duration_us("500 ms") == 500_000
    assert duration_us(dt.timedelta(days=4)) == 4 * 86_400_000_000


def test_command_line_runs_a_job(spark, tmp_path):
    from cadence.__main__ import main, resolve
    from cadence.plans import orders
    from oracle import tables_dir

    assert resolve("orders.paid_query") is orders.paid_query
    with pytest.raises(ValueError):
        resolve("orders")
    out = str(tmp_path / "paid")
    assert main(["orders.paid_query", tables_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == orders.paid_query(spark, tables_dir("sf0.001")).count()
