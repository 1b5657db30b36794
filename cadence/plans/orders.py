"""Order payment jobs over a raw order event log.

The log is parsed into (order_id, event_type, tx_id, epoch_s, event_ms,
event_time) events; short lines are dropped and lines with an unparsable
time are set aside. Per order id (compared exactly), events are ordered by
``event_ms`` with ``create`` before ``pay`` at equal times. For each
creation, the order's first later payment (same millisecond included)
completes it if it comes under one minute later; otherwise the creation times
out at creation + 60 s, and the end of the log closes open orders.

Each ``*_query`` function takes ``(spark, tables_dir)`` and reads
``order_log.parquet`` from that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.predicates import is_exactly
from cadence.functions.render import order_outcome_text
from cadence.functions.time import duration_us
from cadence.operators.patterns import spread_navigate
from cadence.operators.outputs import write_labelled, write_table, write_text
from cadence.session import fresh_dir
from cadence.sources.order_log import order_events, order_rejects, parse_lines, read_order_log

PAY_BOUND_MS = 60_000
OUTCOME_COLUMNS = ["label", "order_id", "create_ms", "end_ms", "outcome"]
OUTCOME_SCHEMA = "label string, order_id string, create_ms bigint, end_ms bigint, outcome string"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_log(spark, f"{tables_dir}/order_log.parquet")


def events_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order events of the log in ``tables_dir``."""
    return order_events(parse_lines(_lines(spark, tables_dir)))


def order_sequence(
    events: DataFrame,
    fields: list[str],
    later: dict[str, Column] | None = None,
    earlier: dict[str, Column] | None = None,
) -> DataFrame:
    """Navigate each order's events by (event_ms, create before pay)."""
    rank = F.when(F.col("event_type") == "create", 0).when(F.col("event_type") == "pay", 1).otherwise(2)
    return spread_navigate(
        events.where(F.col("event_ms").isNotNull()),
        key=["order_id"],
        order=[F.col("event_ms"), rank, F.col("event_type"), F.col("tx_id")],
        time_value=F.col("event_ms"),
        fields=fields,
        later=later,
        earlier=earlier,
    )


# --- parsing ---------------------------------------------------------------

ORDER_EVENTS_SQL = """
WITH parsed AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM order_log
), typed AS (
  SELECT line, f, len(f) AS nf,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
              THEN TRY_CAST(f[4] AS HUGEINT) END AS v
  FROM parsed
)
SELECT f[1] AS order_id, f[2] AS event_type, f[3] AS tx_id,
       CAST(v AS BIGINT) AS epoch_s, CAST(v * 1000 AS BIGINT) AS event_ms,
       make_timestamptz(CAST(v * 1000 AS BIGINT) * 1000) AS event_time
FROM typed
WHERE nf >= 4 AND v IS NOT NULL AND v * 1000 BETWEEN -9223372036854775808 AND 9223372036854775807
"""

ORDER_REJECTS_SQL = """
WITH parsed AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM order_log
), typed AS (
  SELECT line, len(f) AS nf,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
              THEN TRY_CAST(f[4] AS HUGEINT) END AS v
  FROM parsed
)
SELECT line, CASE WHEN nf < 4 THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM typed
WHERE nf < 4 OR v IS NULL OR NOT (v * 1000 BETWEEN -9223372036854775808 AND 9223372036854775807)
"""


def run_ingest(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse log lines; write typed events and rejected lines as two tables."""
    parsed = parse_lines(lines)
    write_table(order_events(parsed), f"{out_dir}/events")
    write_table(order_rejects(parsed), f"{out_dir}/rejects")
    return {"events": f"{out_dir}/events", "rejects": f"{out_dir}/rejects"}


def ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log into an events table (rejects set aside) and return the events."""
    paths = run_ingest(_lines(spark, tables_dir), fresh_dir(spark, "order_ingest"))
    return spark.read.parquet(paths["events"])


def rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the parser drops or rejects, with the reason."""
    return order_rejects(parse_lines(_lines(spark, tables_dir)))


# --- matching --------------------------------------------------------------

FIRST_PAYMENT_SQL = f"""
WITH ev AS ({ORDER_EVENTS_SQL}),
c AS (SELECT order_id, event_ms FROM ev WHERE event_type = 'create'),
p AS (SELECT order_id, event_ms FROM ev WHERE event_type = 'pay'),
m AS (
  SELECT c.order_id, c.event_ms AS create_ms,
         (SELECT min(p.event_ms) FROM p WHERE p.order_id = c.order_id AND p.event_ms >= c.event_ms) AS pay_ms
  FROM c
)
SELECT order_id, create_ms, pay_ms, pay_ms - create_ms AS delay_ms FROM m
"""


def first_payment(events: DataFrame) -> DataFrame:
    """Every creation with its order's first later payment (no bound) and the delay.

    A delay too long for a BIGINT is NULL, with the payment's time still given.
    """
    nav = order_sequence(events, ["event_ms"], later={"pay": is_exactly("event_type", "pay")})
    creates = nav.where(is_exactly("event_type", "create"))
    return creates.select(
        "order_id",
        F.col("event_ms").alias("create_ms"),
        F.col("pay.event_ms").alias("pay_ms"),
        F.try_subtract(F.col("pay.event_ms"), F.col("event_ms")).alias("delay_ms"),
    )


def first_payment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First later payment of every creation."""
    return first_payment(events_of(spark, tables_dir))


def outcomes(events: DataFrame, within: str = "1 minute") -> DataFrame:
    """Paid (label ``pay``) and timed-out (label ``timeout``) creations.

    A deadline too late for a BIGINT is NULL, and missing from the outcome's text.
    """
    bound_ms = duration_us(within) // 1000
    fp = first_payment(events)
    paid = F.col("delay_ms").isNotNull() & (F.col("delay_ms") < bound_ms)
    end_ms = F.when(paid, F.col("pay_ms")).otherwise(F.try_add(F.col("create_ms"), F.lit(bound_ms).cast("bigint")))
    return fp.select(
        F.when(paid, F.lit("pay")).otherwise(F.lit("timeout")).alias("label"),
        "order_id",
        "create_ms",
        end_ms.alias("end_ms"),
        F.when(paid, F.lit("payed")).otherwise(F.concat_ws("", F.lit("timeout: "), end_ms.cast("string"))).alias("outcome"),
    )


PAID_SQL = f"""
SELECT order_id, create_ms, pay_ms AS end_ms, 'payed' AS outcome
FROM ({FIRST_PAYMENT_SQL}) WHERE delay_ms < 60000
"""

TIMED_OUT_SQL = f"""
SELECT order_id, create_ms, create_ms + 60000 AS end_ms,
       'timeout: ' || CAST(create_ms + 60000 AS VARCHAR) AS outcome
FROM ({FIRST_PAYMENT_SQL}) WHERE delay_ms IS NULL OR delay_ms >= 60000
"""

OUTCOMES_SQL = f"""
SELECT 'pay' AS label, * FROM ({PAID_SQL})
UNION ALL
SELECT 'timeout' AS label, * FROM ({TIMED_OUT_SQL})
"""


def paid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations paid within one minute by the first later payment."""
    o = outcomes(events_of(spark, tables_dir))
    return o.where(F.col("label") == "pay").select("order_id", "create_ms", "end_ms", "outcome")


def timed_out_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creations not paid within one minute, with their deadline."""
    o = outcomes(events_of(spark, tables_dir))
    return o.where(F.col("label") == "timeout").select("order_id", "create_ms", "end_ms", "outcome")


def run_order_job(lines: DataFrame, out_dir: str, within: str = "1 minute") -> dict[str, str]:
    """The order job: parse, set rejects aside, match, write each labelled output."""
    parsed = parse_lines(lines)
    write_table(order_rejects(parsed), f"{out_dir}/rejects")
    write_labelled(outcomes(order_events(parsed), within), f"{out_dir}/outcomes", ["label"])
    return {"rejects": f"{out_dir}/rejects", "outcomes": f"{out_dir}/outcomes"}


def outcomes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the order job and return both labelled outputs."""
    paths = run_order_job(_lines(spark, tables_dir), fresh_dir(spark, "order_outcomes"))
    # The declared schema keeps an empty result readable: it has no label folders.
    return spark.read.schema(OUTCOME_SCHEMA).parquet(paths["outcomes"]).select(*OUTCOME_COLUMNS)


PRINTED_SQL = f"""
SELECT label, '(' || order_id || ',' || CAST(create_ms AS VARCHAR) || ',' || CAST(end_ms AS VARCHAR)
              || ',' || outcome || ')' AS line
FROM ({OUTCOMES_SQL})
"""


def printed(events: DataFrame) -> DataFrame:
    """Each outcome as the printed tuple ``(order_id,create_ms,end_ms,outcome)``."""
    o = outcomes(events)
    return o.select("label", order_outcome_text("order_id", "create_ms", "end_ms", "outcome").alias("line"))


def printed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write outcome lines as text under their labels and return them."""
    lines = printed(events_of(spark, tables_dir))
    write_text(lines, fresh_dir(spark, "order_outcomes_text"), labels=["label"])
    return lines


DAILY_SQL = f"""
SELECT CAST(make_timestamp(create_ms * 1000) AS DATE) AS day, label, count(*)::BIGINT AS n_orders
FROM ({OUTCOMES_SQL}) GROUP BY 1, 2
"""


def _day(ms: str) -> Column:
    """UTC day of epoch milliseconds; NULL if a DATE cannot hold it."""
    return F.date_from_unix_date(F.floor(F.col(ms) / F.lit(86_400_000)).try_cast("int"))


def daily(events: DataFrame) -> DataFrame:
    """Paid and timed-out creations per UTC day of creation; days that no DATE can hold count as NULL."""
    o = outcomes(events)
    return o.groupBy(_day("create_ms").alias("day"), "label").agg(F.count(F.lit(1)).alias("n_orders"))


def daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of order outcomes."""
    return daily(events_of(spark, tables_dir))


def delay_quantiles(events: DataFrame, within: str = "1 minute", accuracy: int = 100_000) -> DataFrame:
    """Payment delay distribution: exact counts and maximum, sketch quantiles."""
    bound_ms = duration_us(within) // 1000
    d = first_payment(events).where(F.col("delay_ms").isNotNull())
    return d.agg(
        F.count(F.lit(1)).alias("n_paid"),
        F.count(F.when(F.col("delay_ms") < bound_ms, 1)).alias("n_within"),
        F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("delay_ms").alias("max_delay_ms"),
    ).select(
        "n_paid",
        "n_within",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
        "max_delay_ms",
    )


def delay_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders take to be paid."""
    return delay_quantiles(events_of(spark, tables_dir))


# --- payment anomalies -----------------------------------------------------

WITHOUT_ORDER_SQL = f"""
WITH ev AS ({ORDER_EVENTS_SQL})
SELECT p.order_id, p.tx_id, p.event_ms AS pay_ms
FROM ev p
WHERE p.event_type = 'pay'
  AND NOT EXISTS (SELECT 1 FROM ev c WHERE c.event_type = 'create'
                  AND c.order_id = p.order_id AND c.event_ms <= p.event_ms)
"""


def payments_without_order(events: DataFrame) -> DataFrame:
    """Payments with no creation of their order at or before them."""
    nav = order_sequence(
        events, ["event_ms"], earlier={"created": is_exactly("event_type", "create")}
    )
    return nav.where(is_exactly("event_type", "pay") & F.col("created").isNull()).select(
        "order_id", "tx_id", F.col("event_ms").alias("pay_ms")
    )


def payments_without_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan payments."""
    return payments_without_order(events_of(spark, tables_dir))


PAID_TWICE_SQL = f"""
WITH ev AS ({ORDER_EVENTS_SQL})
SELECT order_id, count(DISTINCT tx_id)::BIGINT AS n_payments,
       min(event_ms) AS first_pay_ms, max(event_ms) AS last_pay_ms
FROM ev WHERE event_type = 'pay'
GROUP BY order_id HAVING count(DISTINCT tx_id) >= 2
"""


def paid_twice(events: DataFrame) -> DataFrame:
    """Orders with two or more distinct payment tokens.

    Distinct tokens are counted exactly with two mergeable aggregations, so a
    hot order costs no more than any other.
    """
    pays = events.where(is_exactly("event_type", "pay"))
    per_token = pays.groupBy("order_id", "tx_id").agg(
        F.min("event_ms").alias("_lo"), F.max("event_ms").alias("_hi")
    )
    per_order = per_token.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.min("_lo").alias("first_pay_ms"),
        F.max("_hi").alias("last_pay_ms"),
    )
    return per_order.where(F.col("n_payments") >= 2)


def paid_twice_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid more than once."""
    return paid_twice(events_of(spark, tables_dir))


# --- daily funnel ----------------------------------------------------------

FUNNEL_DAILY_SQL = f"""
WITH fp AS ({FIRST_PAYMENT_SQL}),
c AS (
  SELECT CAST(make_timestamp(create_ms * 1000) AS DATE) AS day,
         count(*) AS n_created,
         count(*) FILTER (WHERE delay_ms < 60000) AS n_paid_in_time,
         count(*) FILTER (WHERE delay_ms >= 60000) AS n_paid_late,
         count(*) FILTER (WHERE delay_ms IS NULL) AS n_never_paid
  FROM fp GROUP BY 1
),
o AS (
  SELECT CAST(make_timestamp(pay_ms * 1000) AS DATE) AS day, count(*) AS n_orphan_payments
  FROM ({WITHOUT_ORDER_SQL}) GROUP BY 1
)
SELECT coalesce(c.day, o.day) AS day,
       coalesce(n_created, 0)::BIGINT AS n_created,
       coalesce(n_paid_in_time, 0)::BIGINT AS n_paid_in_time,
       coalesce(n_paid_late, 0)::BIGINT AS n_paid_late,
       coalesce(n_never_paid, 0)::BIGINT AS n_never_paid,
       coalesce(n_orphan_payments, 0)::BIGINT AS n_orphan_payments
FROM c FULL OUTER JOIN o ON c.day = o.day
"""


def funnel_daily(events: DataFrame, within: str = "1 minute") -> DataFrame:
    """Per UTC day: creations, paid in time, paid late, never paid, orphan payments.

    Creations count on their creation day, orphan payments on their payment
    day; days that no DATE can hold count as NULL. One walk over each order's
    events finds both, and the counts combine before they move.
    """
    bound_ms = duration_us(within) // 1000
    created, paying = is_exactly("event_type", "create"), is_exactly("event_type", "pay")
    nav = order_sequence(events, ["event_ms"], later={"pay": paying}, earlier={"created": created})
    paid = F.col("pay").isNotNull()
    in_time = paid & F.coalesce(F.try_subtract(F.col("pay.event_ms"), F.col("event_ms")) < bound_ms, F.lit(False))

    def count(condition: Column, name: str) -> Column:
        return F.count(F.when(condition, 1)).alias(name)

    return (
        nav.where(created | (paying & F.col("created").isNull()))
        .groupBy(_day("event_ms").alias("day"))
        .agg(
            count(created, "n_created"),
            count(created & in_time, "n_paid_in_time"),
            count(created & paid & ~in_time, "n_paid_late"),
            count(created & ~paid, "n_never_paid"),
            count(paying, "n_orphan_payments"),
        )
    )


def funnel_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order payment funnel."""
    return funnel_daily(events_of(spark, tables_dir))


# --- one row per order -------------------------------------------------------

FLOWS_SQL = f"""
WITH o AS (
  SELECT order_id, string_agg(event_type, ',' ORDER BY event_ms NULLS FIRST, event_type <> 'create', event_type) AS flow
  FROM (SELECT DISTINCT * FROM ({ORDER_EVENTS_SQL})) GROUP BY order_id
)
SELECT flow, count(*) AS n_orders, count(*)::DOUBLE / (SELECT count(*) FROM o) AS share, min(order_id) AS example_order_id
FROM o GROUP BY flow
"""


def flows(events: DataFrame) -> DataFrame:
    """Which sequences of event types orders go through, and how common each is.

    One row per ``flow`` (an order's types in order of time, a creation first among
    equal times, joined by commas): ``n_orders``, their ``share`` of all orders and
    the smallest id among them. Repeated events count once. An order's types are
    gathered in one row, as the flow itself holds them all.
    """
    step = F.struct("event_ms", (F.col("event_type") != "create").alias("later"), "event_type")
    steps = F.array_sort(F.collect_list(step))
    orders = events.distinct().groupBy("order_id").agg(F.array_join(steps["event_type"], ",").alias("flow"))
    counted = orders.groupBy("flow").agg(F.count(F.lit(1)).alias("n_orders"), F.min("order_id").alias("example_order_id"))
    total = counted.agg(F.sum("n_orders")).scalar()
    return counted.select("flow", "n_orders", (F.col("n_orders") / total).alias("share"), "example_order_id")


def flows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of events in the order log; see :func:`flows`."""
    return flows(events_of(spark, tables_dir))


STATUS_COLUMNS = "order_id string, create_ms bigint, pay_ms bigint, n_payments bigint, status string"

STATUS_SQL = f"""
WITH ev AS (SELECT * FROM ({ORDER_EVENTS_SQL}) WHERE event_type IN ('create', 'pay')),
c AS (SELECT *, min(CASE WHEN event_type = 'create' THEN event_ms END) OVER (PARTITION BY order_id) AS create_ms FROM ev),
o AS (
  SELECT order_id, any_value(create_ms) AS create_ms,
         min(event_ms) FILTER (event_type = 'pay' AND event_ms >= coalesce(create_ms, event_ms)) AS pay_ms,
         count(DISTINCT tx_id) FILTER (event_type = 'pay') AS n_payments
  FROM c GROUP BY order_id
)
SELECT *, CASE WHEN create_ms IS NULL THEN 'no_create' WHEN pay_ms IS NULL THEN 'open'
               WHEN pay_ms::HUGEINT - create_ms < 60000 THEN 'payed' ELSE 'payed_late' END AS status
FROM o
"""


def status(events: DataFrame, within: str = "1 minute") -> DataFrame:
    """One row for each order with a creation or payment: its first creation, the first payment from then on, and what that makes it.

    ``no_create``, ``open``, ``payed`` (under ``within``) or ``payed_late``. Tokens are
    counted after one row for each is left, so copies combine before they move.
    """
    pays = is_exactly("event_type", "pay")
    created = events.where(is_exactly("event_type", "create")).groupBy("order_id").agg(F.min("event_ms").alias("create_ms"))
    known = events.where(pays | is_exactly("event_type", "create")).join(created, "order_id", "left")
    in_time = pays & (F.col("event_ms") >= F.coalesce("create_ms", "event_ms"))
    tokens = known.groupBy("order_id", "create_ms", F.when(pays, F.col("tx_id")).alias("token")).agg(
        F.min(F.when(in_time, F.col("event_ms"))).alias("pay_ms")
    )
    rows = tokens.groupBy("order_id", "create_ms").agg(F.min("pay_ms").alias("pay_ms"), F.count("token").alias("n_payments"))
    soon = F.coalesce(F.try_subtract("pay_ms", "create_ms") < duration_us(within) // 1000, F.lit(False))
    made = F.when(F.col("create_ms").isNull(), "no_create").when(F.col("pay_ms").isNull(), "open").when(soon, "payed")
    return rows.withColumn("status", made.otherwise("payed_late"))
