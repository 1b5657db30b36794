"""One account holding a third of all rows: only it is spread over buckets, results stay exact."""

from pathlib import Path

from pyspark.sql import functions as F

import cadence.operators.patterns as patterns
from cadence.operators.navigate import mark_split, split_keys
from cadence.plans import logins as L
from cadence.plans.prices import abc_past_last_row
from cadence.sources.synthetic import synthetic_logins
from oracle import diff, duck_rows, spark_rows


def test_hot_account_is_split_and_results_exact(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    gen = synthetic_logins(spark, 30_000, users=300, hot_share=1 / 3, hot_user=424242, step_ms=40)
    gen.write.parquet(f"{folder}/login_events.parquet")
    logins = spark.read.parquet(f"{folder}/login_events.parquet")

    monkeypatch.setattr(patterns, "TARGET_ROWS", 500)
    order = [F.col("event_time"), F.col("login_id")]
    hot = split_keys(logins, ["user_id"], order, F.unix_micros("event_time"), target_rows=500).collect()
    assert [r.user_id for r in hot] == [424242]
    assert 15 <= len(hot[0]._cuts) <= 25

    for job, sql in [
        (L.failed_twice_query, L.FAILED_TWICE_SQL),
        (L.failure_timeouts_query, L.FAILURE_TIMEOUTS_SQL),
        (L.failure_streaks_query, L.FAILURE_STREAKS_SQL),
        (L.fail_followed_by_success_query, L.FAIL_FOLLOWED_BY_SUCCESS_SQL),
    ]:
        df = job(spark, folder)
        got, want = spark_rows(df), duck_rows(sql, folder, df.columns)
        assert got == want, diff(got, want)


def test_slices_hold_equally_many_rows_despite_bursts_and_far_times(spark):
    # Half of the rows come within a tenth of a second, and one lies far in the future.
    time = F.when(F.col("id") == 0, 1 << 60).when(F.col("id") < 100_000, F.col("id") * 1_000_000).otherwise(F.col("id"))
    rows = spark.range(200_000).select(F.lit(7).alias("key"), "id", time.alias("t"))
    slices = mark_split(rows, ["key"], [F.col("t"), F.col("id")], F.col("t"), target_rows=10_000).groupBy("_bucket")
    sizes = {r._bucket: (r.n, r.first, r.last) for r in slices.agg(F.count("*").alias("n"), F.min("t").alias("first"), F.max("t").alias("last")).collect()}
    assert len(sizes) >= 15 and max(n for n, _, _ in sizes.values()) < 20_000
    ends = [x for k in sorted(sizes) for x in sizes[k][1:]]
    assert ends == sorted(ends)


def test_generator_is_deterministic(spark):
    a = synthetic_logins(spark, 5_000, hot_share=0.3, partitions=3)
    b = synthetic_logins(spark, 5_000, hot_share=0.3, partitions=7)
    assert spark_rows(a) == spark_rows(b)
    share = a.where("user_id = 0").count() / 5_000
    assert 0.25 < share < 0.35


def test_more_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(patterns, "TASK_ROWS", 100)
    rows = spark.range(6400).selectExpr("id % 640 AS key", "id AS n", "timestamp_seconds(id) AS t")
    nav = patterns.walk(rows, patterns.Keyed(key=("key",), time="t"), ["n"], lead=1, lag=1, later={"even": F.col("n") % 2 == 0})
    tasks = [r["count"] for r in nav.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 6400 and max(tasks) < 400


def test_slices_of_a_large_key_are_dealt_evenly(spark):
    rows = spark.range(2_000_000).selectExpr("id % 1 AS key", "id AS n", "timestamp_seconds(id) AS t")
    nav = patterns.walk(rows, patterns.Keyed(key=("key",), time="t"), ["n"], lead=1)
    tasks = [r["count"] for r in nav.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2_000_000 and max(tasks) < 500_000


def test_past_last_row_stores_runs_not_ticks(spark):
    def stored():
        folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("part-*"))

    ticks = spark.range(20_003).selectExpr(
        "id", "'A' AS symbol", "IF(id BETWEEN 2 AND 20001, 10, 20) AS price", "timestamp_seconds(id) AS rowtime"
    )
    before = stored()
    matches = abc_past_last_row(ticks).select("start_id", "n_b", "c_id").collect()
    assert [tuple(r) for r in matches] == [(0, 20_000, 20_002)]
    assert stored() - before < 100_000
