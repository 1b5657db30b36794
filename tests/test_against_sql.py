"""Every table job equals its SQL oracle, run by DuckDB over the same files.

Runs on the smallest scale and on the copy with NULLs, repeated rows and
repeated keys; on that copy also with every key spread over time buckets, so
the cross-bucket path of the navigator is exercised by every job.
"""

import pytest

import cadence.operators.patterns as patterns

from cadence.plans import attacks as A
from cadence.plans import logins as L
from cadence.plans import orders as O
from cadence.plans import prices as P
from oracle import diff, duck_rows, spark_rows, tables_dir

CASES = [
    (L.failed_twice_query, L.FAILED_TWICE_SQL),
    (L.failed_twice_any_code_query, L.FAILED_TWICE_ANY_CODE_SQL),
    (L.strict_fail_pairs_query, L.STRICT_FAIL_PAIRS_SQL),
    (L.failed_three_times_query, L.FAILED_THREE_TIMES_SQL),
    (L.failure_timeouts_query, L.FAILURE_TIMEOUTS_SQL),
    (L.fail_then_success_query, L.FAIL_THEN_SUCCESS_SQL),
    (L.fail_followed_by_success_query, L.FAIL_FOLLOWED_BY_SUCCESS_SQL),
    (L.failure_streaks_query, L.FAILURE_STREAKS_SQL),
    (L.fail_runs_then_success_query, L.FAIL_RUNS_THEN_SUCCESS_SQL),
    (L.match_events_query, L.MATCH_EVENTS_SQL),
    (L.monitoring_query, L.MONITORING_SQL),
    (L.warnings_per_user_day_query, L.WARNINGS_PER_USER_DAY_SQL),
    (L.daily_warned_accounts_query, L.DAILY_WARNED_ACCOUNTS_SQL),
    (L.heavy_users_query, L.HEAVY_USERS_SQL),
    (L.late_arrivals_query, L.LATE_ARRIVALS_SQL),
    (L.user_type_groups_query, L.USER_TYPE_GROUPS_SQL),
    (L.quarantine_query, L.QUARANTINE_SQL),
    (L.snapshot_query, L.SNAPSHOT_SQL),
    (L.export_query, L.EXPORT_SQL),
    (O.ingest_query, O.ORDER_EVENTS_SQL),
    (O.rejects_query, O.ORDER_REJECTS_SQL),
    (O.first_payment_query, O.FIRST_PAYMENT_SQL),
    (O.paid_query, O.PAID_SQL),
    (O.timed_out_query, O.TIMED_OUT_SQL),
    (O.outcomes_query, O.OUTCOMES_SQL),
    (O.printed_query, O.PRINTED_SQL),
    (O.daily_query, O.DAILY_SQL),
    (O.payments_without_order_query, O.WITHOUT_ORDER_SQL),
    (O.paid_twice_query, O.PAID_TWICE_SQL),
    (O.funnel_daily_query, O.FUNNEL_DAILY_SQL),
    (O.flows_query, O.FLOWS_SQL),
    (P.threshold_runs_query, P.THRESHOLD_RUNS_SQL),
    (P.exact_mean_query, P.EXACT_MEAN_SQL),
    (P.past_last_row_query, P.PAST_LAST_ROW_SQL),
    (P.to_last_e1_query, P.TO_LAST_E1_SQL),
    (P.counts_daily_query, P.COUNTS_DAILY_SQL),
    (P.runs_text_query, P.RUNS_TEXT_SQL),
    (P.late_ticks_query, P.LATE_TICKS_SQL),
    (P.abc_next_row_query, P.ABC_NEXT_ROW_SQL),
    (P.abc_to_last_b_query, P.ABC_TO_LAST_B_SQL),
    (P.abc_to_first_b_query, P.ABC_TO_FIRST_B_SQL),
    (P.abc_past_last_row_query, P.ABC_PAST_LAST_ROW_SQL),
    (P.price_dips_query, P.DIPS_SQL),
    (P.run_summary_query, P.RUN_SUMMARY_SQL),
    (L.takeover_alerts_query, L.TAKEOVER_SQL),
    (L.attacked_accounts_query, L.ATTACKED_ACCOUNTS_SQL),
    (A.guessing_query, A.GUESSING_SQL),
    (A.resets_after_guessing_query, A.RESETS_SQL),
]


@pytest.mark.parametrize("scale,split", [("sf0.001", False), ("odd", False), ("odd", True)], ids=["sf0.001", "odd", "odd-split"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, monkeypatch, job, sql, scale, split):
    if split:
        # Spread every key into slices of about three rows.
        monkeypatch.setattr(patterns, "TARGET_ROWS", 3)
    folder = tables_dir(scale)
    df = job(spark, folder)
    got = spark_rows(df)
    want = duck_rows(sql, folder, df.columns)
    assert got == want, diff(got, want)
