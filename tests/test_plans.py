"""Physical plans of the table jobs: JVM-only, pruned scans, pushed filters."""

import pytest

from cadence.plans import logins as L
from cadence.plans import orders as O
from cadence.plans import prices as P
from oracle import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        L.failed_twice_query,
        L.failure_timeouts_query,
        L.failure_streaks_query,
        L.fail_runs_then_success_query,
        O.paid_query,
        O.payments_without_order_query,
        P.threshold_runs_query,
        P.abc_next_row_query,
        P.late_ticks_query,
    ],
    ids=lambda f: f.__name__,
)
def test_table_jobs_stay_in_the_jvm(spark, job):
    df = job(spark, tables_dir("sf0.001"))
    text = plan_text(df)
    assert not [n for n in PYTHON_NODES if n in text]


def test_login_scan_is_pruned_and_filtered(spark):
    df = L.failed_twice_query(spark, tables_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "client_ip" not in line and "received_at" not in line
    assert any("IsNotNull(event_time)" in line for line in scans)
