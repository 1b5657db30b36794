"""Mixed strict and relaxed steps, dips and bursts on small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.operators import patterns
from cadence.operators.patterns import Step, chain
from cadence.plans import logins, prices

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(params=[1_000_000, 2], ids=["whole", "sliced"])
def sliced(request, monkeypatch):
    monkeypatch.setattr(patterns, "TARGET_ROWS", request.param)


def events(spark, types, user=1, gap=60):
    """Made-up logins of one account, ``gap`` seconds apart."""
    rows = [(user, k, x, START + dt.timedelta(seconds=gap * k)) for k, x in enumerate(types)]
    return spark.createDataFrame(rows, "user_id long, login_id long, event_type string, event_time timestamp")


def test_takeover(spark, sliced):
    types = ["fail", "fail1", "FAIL", "success", "password_reset", "fail", "success", None, "password_reset", "success", "password_reset"]
    got = logins.takeover_alerts(events(spark, types)).collect()
    # The failure at 5 ends with the success at 6, which no reset follows directly.
    assert [(r.n_failures, r.first_fail_id, r.success_id, r.reset_id) for r in got] == [(2, 0, 3, 4)]
    bounded = logins.takeover_alerts(events(spark, types), within="4 minutes").collect()
    assert [(r.n_failures, r.first_fail_id) for r in bounded] == [(1, 1)]
    assert logins.takeover_alerts(events(spark, types, user=None)).count() == 1
    assert logins.takeover_alerts(events(spark, [])).count() == 0


def test_strict_step_before_a_relaxed_one(spark, sliced):
    kind = F.col("event_type")
    steps = [Step("a", kind == "a"), Step("b", kind == "b"), Step("c", kind == "c", skips=True)]
    got = chain(events(spark, list("abxcaxbcabb")), logins.logins_keyed(), steps, ["login_id"]).collect()
    assert [(r.login_id, r.b.login_id, r.c.login_id) for r in got] == [(0, 1, 3)]


def test_one_step(spark):
    got = chain(events(spark, list("aba")), logins.logins_keyed(), [Step("a", F.col("event_type") == "a")], ["login_id"])
    assert sorted(r.login_id for r in got.collect()) == [0, 2]


def test_dips(spark, sliced):
    values = [5, 4, 3, 6, 7, 2, 9, 9, 10, 8, None, 9, 3, 3, 4, 1, 2]
    rows = [("x", k, v, START + dt.timedelta(seconds=k)) for k, v in enumerate(values)]
    ticks = spark.createDataFrame(rows + rows[2:5], "symbol string, id long, price long, rowtime timestamp")
    got = sorted((r.start_id, r.low_id, r.end_id, r.n_down, r.n_up) for r in prices.price_dips(ticks).collect())
    assert got == [(0, 2, 4, 2, 2), (4, 5, 6, 1, 1), (14, 15, 16, 1, 1)]


def test_bursts(spark, sliced):
    rows = events(spark, ["fail", "fail", "fail", "success", "fail", "fail", "x", "fail"], gap=5)
    got = logins.attacked_accounts(rows, logins.monitor(rows)).first()
    assert (got.n_events, got.n_failed_twice, got.n_bursts, got.longest_burst, got.busiest) == (8, 3, 2, 3, True)
    assert (got.n_timeouts, got.n_fail_then_success, got.warning_rate) == (1, 1, 3 / 8)


def test_monitoring_reads_its_source_once(spark, tmp_path):
    rows, seen = events(spark, ["fail", "fail", "success"] * 5), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    source = rows.withColumn("received_at", F.col("event_time"))
    paths = logins.run_monitoring(source.mapInArrow(counted, source.schema), str(tmp_path))
    assert seen.value == 15
    assert spark.read.parquet(paths["matches"]).count() == 15
