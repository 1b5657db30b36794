"""Quantile reports against a brute-force computation of the same distribution."""

import math

import numpy as np

from cadence.plans import logins as L
from cadence.plans import orders as O
from oracle import duck_rows, tables_dir

LATENESS_SQL = """
WITH m AS (
  SELECT event_time,
         max(event_time) OVER (ORDER BY received_at, login_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hm
  FROM login_events WHERE event_time IS NOT NULL
)
SELECT greatest(coalesce(epoch_us(hm) - epoch_us(event_time), 0), 0) AS l FROM m
"""


def check_quantile(values, q, got, tol):
    v = np.sort(np.asarray(values))
    n = len(v)
    want_rank = math.ceil(q * n)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    assert hi >= lo, f"{got} is not a value of the distribution"
    assert lo - tol <= want_rank <= hi + tol, (q, got, lo, hi, want_rank)


def test_lateness_quantiles(spark):
    folder = tables_dir("sf0.01")
    row = L.lateness_quantiles_query(spark, folder).collect()[0]
    values = [r[0][1] for r in duck_rows(LATENESS_SQL, folder).elements()]
    assert row.n_rows == len(values)
    assert row.n_late == sum(1 for x in values if x > 0)
    assert row.max_us == max(values)
    tol = 0.001 * len(values)
    for q, got in [(0.5, row.p50_us), (0.9, row.p90_us), (0.99, row.p99_us)]:
        check_quantile(values, q, got, tol)


def test_delay_quantiles(spark):
    folder = tables_dir("sf0.01")
    row = O.delay_quantiles_query(spark, folder).collect()[0]
    delays = [r.delay_ms for r in O.first_payment_query(spark, folder).collect() if r.delay_ms is not None]
    assert row.n_paid == len(delays)
    assert row.n_within == sum(1 for d in delays if d < 60000)
    assert row.max_delay_ms == max(delays)
    tol = 0.001 * len(delays)
    for q, got in [(0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)]:
        check_quantile(delays, q, got, tol)


def test_empty_quantiles(spark):
    empty = spark.createDataFrame(
        [], "login_id bigint, user_id bigint, event_type string, event_time timestamp, received_at timestamp"
    )
    row = L.lateness_quantiles(empty).collect()[0]
    assert (row.n_rows, row.n_late, row.p50_us, row.max_us) == (0, 0, None, None)
