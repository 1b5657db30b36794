"""Tables of current rows equal a summary of all events, in whatever order and however often they come."""

from pyspark.sql import functions as F

from cadence.plans import logins as L
from cadence.plans import orders as O
from cadence.streaming import jobs as S
from cadence.streaming.versions import VersionedTables
from oracle import diff, duck_rows, spark_rows, tables_dir


def in_runs(spark, rows, source, runs, start):
    """Let rows arrive in random order, some of them twice, as one file for each run of the job."""
    dealt = rows.withColumn("run", F.floor(F.rand(3) * runs).cast("int"))
    for k in range(runs):
        dealt.where(F.col("run") == k).drop("run").orderBy(F.rand(k)).coalesce(1).write.parquet(f"{source}/{k}")
        start().awaitTermination()


def test_orders(spark, tmp_path):
    folder, work = tables_dir("odd"), f"{tmp_path}/work"
    lines = spark.read.parquet(f"{folder}/order_log.parquet")

    def start():
        return S.run_order_status(S.parquet_stream(spark, f"{tmp_path}/in/*", S.LINE_SCHEMA), work, available_now=True)

    in_runs(spark, lines.unionAll(lines.sample(0.2, seed=1)), f"{tmp_path}/in", 3, start)
    got, want = spark_rows(S.ORDERS.current(VersionedTables(spark, work))), duck_rows(O.STATUS_SQL, folder)
    assert got == want, diff(got, want)


def test_accounts(spark, tmp_path):
    folder, work = tables_dir("odd"), f"{tmp_path}/work"
    logins = spark.read.parquet(f"{folder}/login_events.parquet")

    def start():
        return S.start_account_status(spark, f"{tmp_path}/in/*", work, available_now=True)

    in_runs(spark, logins, f"{tmp_path}/in", 3, start)
    got, want = spark_rows(S.ACCOUNTS.current(VersionedTables(spark, work))), duck_rows(L.ACCOUNT_STATUS_SQL, folder)
    assert got == want, diff(got, want)


def test_an_order_changes_with_every_line(spark, tmp_path):
    # Made-up log lines of one order, the first creation last; another order's bucket stays as it is.
    lines = ["2,create,,100", "1,pay,t1,50", "1,create,,90", "1,pay,t2,95", "1,pay,t2,95", "1,create,,20", "1,refund,,1"]
    want = [None, ("no_create", None, 50, 1), ("open", 90, None, 1), ("payed", 90, 95, 2), ("payed", 90, 95, 2), ("payed", 20, 50, 2), ("payed", 20, 50, 2)]
    tables, before = VersionedTables(spark, f"{tmp_path}/work"), None
    for k, line in enumerate(lines):
        spark.createDataFrame([(line,)], "line string").write.parquet(f"{tmp_path}/in/{k}")
        S.run_order_status(S.parquet_stream(spark, f"{tmp_path}/in/*", S.LINE_SCHEMA), tables.path, available_now=True).awaitTermination()
        rows = {r.order_id: r for r in S.ORDERS.current(tables).collect()}
        if want[k]:
            r = rows["1"]
            assert (r.status, r.create_ms and r.create_ms // 1000, r.pay_ms and r.pay_ms // 1000, r.n_payments) == want[k]
        held = tables.last().tables["rows"]
        assert before is None or len(set(held.values()) - set(before.values())) <= 1
        before = held
