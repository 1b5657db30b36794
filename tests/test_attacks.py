"""Guessing attacks and resets after guessing on small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.operators import patterns
from cadence.plans import attacks

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "login_id long, user_id long, event_type string, event_time timestamp, client_ip string"


@pytest.fixture
def sliced(monkeypatch):
    monkeypatch.setattr(patterns, "TARGET_ROWS", 2)


def test_guessing_joins_overlapping_matches(spark, sliced):
    # Made-up failures of one account, in seconds, with a success that breaks in and one that comes too late.
    seconds = [0, 5, 9, 14, 40, 44, 49, 80, 200, 201]
    rows = [(k, None, "fail", START + dt.timedelta(seconds=s), f"10.0.0.{k % 2}" if k else None) for k, s in enumerate(seconds)]
    rows += [(20, None, "success", START + dt.timedelta(seconds=23), None), (21, None, "success", START + dt.timedelta(seconds=60), None)]
    got = attacks.guessing(spark.createDataFrame(rows, SCHEMA), times=3, within="10 seconds").collect()
    found = sorted((r.first_fail_id, r.n_failures, r.n_addresses, r.broken_in) for r in got)
    # 0-5-9 and 5-9-14 share failures; the success at 23 is 9 s after 14, that at 60 is 11 s after 49.
    assert found == [(0, 4, 2, True), (4, 3, 2, False)]


def test_reset_after_a_run_of_failures(spark, sliced):
    kinds = ["fail", "fail", "x", "fail", "fail", None, "fail", "reset", "fail", "fail", "success", "reset", "fail", "fail", "reset", "reset"]
    rows = [(k, 1, kind, START + dt.timedelta(minutes=k), str(k % 3)) for k, kind in enumerate(kinds)]
    events, reset = spark.createDataFrame(rows, SCHEMA), F.col("event_type") == "reset"

    def found(within):
        got = attacks.resets_after_guessing(events, times=2, within=within, reset=reset).collect()
        return sorted((r.first_fail_id, r.reset_id, r.n_failures, r.n_addresses) for r in got)

    assert found("1 day") == [(0, 7, 5, 3), (12, 14, 2, 3)]
    # Within seven minutes, the first run is too early for the first reset, but not the second.
    assert found("7 minutes") == [(3, 7, 3, 3), (12, 14, 2, 3)]
    assert attacks.resets_after_guessing(events.where("false")).count() == 0
