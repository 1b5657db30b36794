"""Price-run jobs over tick feeds.

Per symbol (compared exactly; NULL is a symbol of its own), ticks are
ordered by ``rowtime`` then ``id``; re-delivered copies are separate rows.
``e1`` ticks have a price below the threshold (19), ``e2`` ticks a price at
or above it; a NULL price is neither and breaks a run.

- ``threshold_runs``: every ``e1`` tick starts a candidate made of the maximal
  run of adjacent ``e1`` ticks and the next tick, which must be ``e2`` and
  come under two minutes after the start. Measures: the start id and time, the
  closing time, and the mean ``e1`` price truncated toward zero.
- skip variants keep subsets of those candidates.
- ``a{2} b+ c``: two ticks of any price, one or more below 19, then one at
  19 or more; no time bound; four skip modes.

Each ``*_query`` function takes ``(spark, tables_dir)`` and reads
``ticker.parquet`` from that folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.predicates import flag
from cadence.functions.render import inserted_row_text
from cadence.functions.time import duration_us, micros, utc_date
from cadence.operators.lateness import high_mark
from cadence.operators.outputs import write_text
from cadence.operators.patterns import Keyed, gap_under, runs_closed_by, walk
from cadence.operators.skipping import first_and_last_per_close, first_per_close
from cadence.session import fresh_dir, settled
from cadence.sources.ticker import read_ticker, with_view

THRESHOLD = 19
RUN_COLUMNS = ["symbol", "id", "avgPrice", "e1_start_tstamp", "e2_fast_tstamp"]
ABC_COLUMNS = ["symbol", "start_id", "start_time", "n_b", "c_id", "end_time"]


def ticks_keyed() -> Keyed:
    """Tick sequences: per symbol, by rowtime, ties by id."""
    return Keyed(key=("symbol",), time="rowtime", tiebreak=("id",))


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ticker(spark, f"{tables_dir}/ticker.parquet")


# --- e1+ e2 within two minutes ---------------------------------------------

_SEQ_SQL = """
WITH seq AS (
  SELECT symbol, id, price, rowtime,
         row_number() OVER w AS pos,
         coalesce(price < 19, false) AS e1,
         coalesce(price >= 19, false) AS e2,
         sum(CASE WHEN price < 19 THEN price ELSE 0 END)
             OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ps
  FROM ticker
  WINDOW w AS (PARTITION BY symbol ORDER BY rowtime, id)
),
nxt AS (
  SELECT *, min(CASE WHEN NOT e1 THEN pos END)
                OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS c_pos
  FROM seq
),
cand AS (
  SELECT s.symbol, s.id, s.pos, c.pos AS c_pos, s.rowtime AS e1_start_tstamp,
         c.rowtime AS e2_fast_tstamp,
         c.ps - s.ps + s.price AS total, c.pos - s.pos AS n_e1
  FROM nxt s JOIN seq c ON c.symbol IS NOT DISTINCT FROM s.symbol AND c.pos = s.c_pos
  WHERE s.e1 AND c.e2 AND epoch_us(c.rowtime) - epoch_us(s.rowtime) < 120000000
)
"""

THRESHOLD_RUNS_SQL = (
    _SEQ_SQL
    + """
SELECT symbol, id, CAST(trunc(total::DOUBLE / n_e1) AS BIGINT) AS "avgPrice",
       e1_start_tstamp, e2_fast_tstamp
FROM cand
"""
)

EXACT_MEAN_SQL = (
    _SEQ_SQL
    + """
SELECT symbol, id, e1_start_tstamp, n_e1::BIGINT AS n_e1, total::DOUBLE / n_e1 AS avg_price FROM cand
"""
)

PAST_LAST_ROW_SQL = (
    _SEQ_SQL
    + """
SELECT symbol, arg_min(id, pos) AS id,
       CAST(trunc(arg_min(total, pos)::DOUBLE / arg_min(n_e1, pos)) AS BIGINT) AS "avgPrice",
       arg_min(e1_start_tstamp, pos) AS e1_start_tstamp, any_value(e2_fast_tstamp) AS e2_fast_tstamp
FROM cand GROUP BY symbol, c_pos
"""
)

TO_LAST_E1_SQL = (
    _SEQ_SQL
    + """,
ends AS (SELECT symbol, c_pos, min(pos) AS lo, max(pos) AS hi FROM cand GROUP BY symbol, c_pos)
SELECT c.symbol, c.id, CAST(trunc(c.total::DOUBLE / c.n_e1) AS BIGINT) AS "avgPrice",
       c.e1_start_tstamp, c.e2_fast_tstamp
FROM cand c JOIN ends e ON e.symbol IS NOT DISTINCT FROM c.symbol AND e.c_pos = c.c_pos
WHERE c.pos = e.lo OR c.pos = e.hi
"""
)

COUNTS_DAILY_SQL = f"""
SELECT symbol, CAST(e1_start_tstamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS n_runs, count(DISTINCT id)::BIGINT AS n_starts
FROM ({THRESHOLD_RUNS_SQL}) GROUP BY 1, 2
"""


def run_candidates(
    ticks: DataFrame, threshold: int = THRESHOLD, within: str = "2 minutes"
) -> DataFrame:
    """All ``e1+ e2`` candidates, one per start tick, with their measures."""
    c = runs_closed_by(
        ticks,
        ticks_keyed(),
        loop=F.col("price") < threshold,
        close=F.col("price") >= threshold,
        fields=["id"],
        within=within,
        value=F.col("price"),
    )
    return c.select(
        "symbol",
        "id",
        "pos",
        F.col("end.pos").alias("close_pos"),
        F.expr("loop_sum div n_loop").alias("avgPrice"),
        F.col("rowtime").alias("e1_start_tstamp"),
        F.col("end.rowtime").alias("e2_fast_tstamp"),
        F.col("n_loop").cast("bigint").alias("n_e1"),
        (F.col("loop_sum") / F.col("n_loop")).alias("avg_price"),
    )


def threshold_runs(ticks: DataFrame, threshold: int = THRESHOLD, within: str = "2 minutes") -> DataFrame:
    """One row per start tick whose run of low prices closes in time."""
    return run_candidates(ticks, threshold, within).select(*RUN_COLUMNS)


def threshold_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-run job: ticks exposed as a typed view, matched, view dropped."""
    name = f"ticks_{uuid.uuid4().hex[:12]}"
    return with_view(spark, _ticks(spark, tables_dir), name, threshold_runs)


def exact_mean(ticks: DataFrame, threshold: int = THRESHOLD, within: str = "2 minutes") -> DataFrame:
    """Each run match with its exact mean low price and run length."""
    return run_candidates(ticks, threshold, within).select("symbol", "id", "e1_start_tstamp", "n_e1", "avg_price")


def exact_mean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact means of the price-run matches."""
    return exact_mean(_ticks(spark, tables_dir))


def past_last_row(ticks: DataFrame, threshold: int = THRESHOLD, within: str = "2 minutes") -> DataFrame:
    """Non-overlapping run matches: skip past each match's last row."""
    return first_per_close(run_candidates(ticks, threshold, within), ["symbol"], "close_pos").select(*RUN_COLUMNS)


def past_last_row_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run matches, skipping past the last row."""
    return past_last_row(_ticks(spark, tables_dir))


def to_last_e1(ticks: DataFrame, threshold: int = THRESHOLD, within: str = "2 minutes") -> DataFrame:
    """Run matches resuming at each match's last low-price row."""
    return first_and_last_per_close(run_candidates(ticks, threshold, within), ["symbol"], "close_pos").select(
        *RUN_COLUMNS
    )


def to_last_e1_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run matches, skipping to the last ``e1`` row."""
    return to_last_e1(_ticks(spark, tables_dir))


def runs_text(ticks: DataFrame) -> DataFrame:
    """Each run match as the printed row ``+I[symbol, id, avg, start, end]``."""
    r = threshold_runs(ticks)
    line = inserted_row_text(*RUN_COLUMNS, timestamps=("e1_start_tstamp", "e2_fast_tstamp"))
    return r.select("symbol", "id", line.alias("line"))


RUNS_TEXT_SQL = f"""
WITH r AS ({THRESHOLD_RUNS_SQL}),
f AS (
  SELECT symbol, id, "avgPrice",
         CASE WHEN second(e1_start_tstamp) = 0 THEN strftime(e1_start_tstamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M')
              ELSE strftime(e1_start_tstamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') END AS t1,
         CASE WHEN second(e2_fast_tstamp) = 0 THEN strftime(e2_fast_tstamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M')
              ELSE strftime(e2_fast_tstamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') END AS t2
  FROM r
)
SELECT symbol, id,
       '+I[' || coalesce(symbol, 'null') || ', ' || CAST(id AS VARCHAR) || ', ' || CAST("avgPrice" AS VARCHAR)
       || ', ' || t1 || ', ' || t2 || ']' AS line
FROM f
"""


def runs_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the run matches as text lines and return them."""
    lines = runs_text(_ticks(spark, tables_dir))
    write_text(lines.select("line"), fresh_dir(spark, "threshold_runs_text"))
    return lines


def counts_daily(ticks: DataFrame) -> DataFrame:
    """Run matches and distinct start ticks per symbol and UTC day."""
    r = threshold_runs(ticks)
    return r.groupBy("symbol", utc_date("e1_start_tstamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_distinct("id").alias("n_starts")
    )


def counts_daily_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run counts per symbol."""
    return counts_daily(_ticks(spark, tables_dir))


# --- late ticks ------------------------------------------------------------

LATE_TICKS_SQL = """
WITH m AS (
  SELECT id, symbol, rowtime,
         max(rowtime) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
  FROM ticker
)
SELECT id, symbol, rowtime, high_mark,
       ((epoch_us(high_mark) - epoch_us(rowtime)) // 1000000)::BIGINT AS lateness_s
FROM m WHERE rowtime < high_mark
"""


def late_ticks(ticks: DataFrame, delay: str = "0 seconds", chunk_ids: int = 1 << 16) -> DataFrame:
    """Ticks behind a watermark trailing the high mark by ``delay``.

    Arrival order is the tick id; copies share an id and do not see each
    other. The high mark is global, over all symbols.
    """
    data = ticks.select("id", "symbol", "rowtime")
    marked = high_mark(
        data, "rowtime", ["id"], chunk=F.floor(F.col("id") / F.lit(chunk_ids)), ties_see_each_other=False
    )
    lateness = micros(F.col("high_mark")) - micros(F.col("rowtime"))
    return marked.where(lateness > F.lit(duration_us(delay))).select(
        "id", "symbol", "rowtime", "high_mark", F.expr("(unix_micros(high_mark) - unix_micros(rowtime)) div 1000000").alias("lateness_s")
    )


def late_ticks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks behind a zero-delay watermark."""
    return late_ticks(_ticks(spark, tables_dir))


# --- a{2} b+ c ---------------------------------------------------------------

_ABC_SQL = """
WITH seq AS (
  SELECT symbol, id, price, rowtime, row_number() OVER w AS pos,
         coalesce(price < 19, false) AS b, coalesce(price >= 19, false) AS c
  FROM ticker WINDOW w AS (PARTITION BY symbol ORDER BY rowtime, id)
),
nb AS (
  SELECT *, min(CASE WHEN NOT b THEN pos END)
              OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS t1
  FROM seq
),
cand AS (
  SELECT s.symbol, s.pos AS s, s.id AS start_id, s.rowtime AS start_time,
         x.t1 - 1 AS t, cl.id AS c_id, cl.rowtime AS end_time
  FROM seq s
  JOIN nb x ON x.symbol IS NOT DISTINCT FROM s.symbol AND x.pos = s.pos + 2
  JOIN seq cl ON cl.symbol IS NOT DISTINCT FROM s.symbol AND cl.pos = x.t1
  WHERE x.b AND cl.c
)
"""

ABC_NEXT_ROW_SQL = (
    _ABC_SQL
    + """
SELECT symbol, start_id, start_time, (t - s - 1)::BIGINT AS n_b, c_id, end_time FROM cand
"""
)

# The skip modes, written as a recursive walk over each symbol's candidates:
# every candidate points at the first candidate starting at or after its
# resume position, and the kept ones are those reached from the first.
_ABC_FOLD_SQL = (
    _ABC_SQL
    + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY s) AS k FROM cand),
ptr AS (
  SELECT a.symbol, a.k,
         (SELECT min(b.k) FROM ranked b
           WHERE b.symbol IS NOT DISTINCT FROM a.symbol AND b.s >= RESUME) AS nk
  FROM ranked a
),
walk AS (
  SELECT symbol, k FROM ranked WHERE k = 1
  UNION ALL
  SELECT p.symbol, p.nk FROM walk w
  JOIN ptr p ON p.symbol IS NOT DISTINCT FROM w.symbol AND p.k = w.k
  WHERE p.nk IS NOT NULL
)
SELECT c.symbol, c.start_id, c.start_time, (c.t - c.s - 1)::BIGINT AS n_b, c.c_id, c.end_time
FROM walk w JOIN ranked c ON c.symbol IS NOT DISTINCT FROM w.symbol AND c.k = w.k
"""
)

_ABC_FOLD_SQL = _ABC_FOLD_SQL.replace("WITH seq AS", "WITH RECURSIVE seq AS", 1)
ABC_PAST_LAST_ROW_SQL = _ABC_FOLD_SQL.replace("RESUME", "a.t + 2")
ABC_TO_FIRST_B_SQL = _ABC_FOLD_SQL.replace("RESUME", "a.s + 2")
ABC_TO_LAST_B_SQL = _ABC_FOLD_SQL.replace("RESUME", "greatest(a.t, a.s + 1)")


def abc_candidates(ticks: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Candidates of ``a{2} b+ c``, one per start position, with their island.

    A candidate starting at s takes rows s and s+1 (any price), the maximal
    run of ``b`` rows s+2..t, and the closing row t+1 (``c``). It is found
    from its first ``b`` row x = s+2: x's run closes at the first later
    non-``b`` row, and the start is the row two before x. The ``b`` run
    around x, its island, spans from after the last earlier non-``b`` row
    to t; its candidates are the starts ``lo..hi`` that skip modes choose
    from. ``firsts`` has id and time of the rows s, s+1 and s+2.
    """
    b = flag(F.col("price") < threshold)
    data = ticks.withColumn("_b", b).withColumn("_c", flag(F.col("price") >= threshold))
    nav = walk(
        data,
        ticks_keyed(),
        ["id", "_c"],
        lag=2,
        later={"close": ~F.col("_b")},
        earlier={"open": ~F.col("_b")},
    )
    cands = nav.where(
        F.col("_b") & F.col("close").isNotNull() & F.coalesce(F.col("close._c"), F.lit(False)) & F.col("prev_2").isNotNull()
    )
    p = F.coalesce(F.col("open.pos"), F.lit(0)) + 1
    firsts = F.array(
        *(F.struct(F.col(f"{row}id").alias("id"), F.col(f"{row}rowtime").alias("rowtime")) for row in ("prev_2.", "prev_1.", ""))
    )
    return cands.select(
        "symbol",
        (F.col("pos") - 2).alias("s"),
        F.col("pos").alias("x_pos"),
        F.col("rowtime").alias("x_time"),
        F.col("prev_2.id").alias("start_id"),
        F.col("prev_2.rowtime").alias("start_time"),
        (F.col("close.pos") - F.col("pos")).alias("n_b"),
        F.col("close.id").alias("c_id"),
        F.col("close.rowtime").alias("end_time"),
        (F.col("close.pos") - 1).alias("q"),
        F.greatest(F.lit(1), p - 2).alias("lo"),
        (F.col("close.pos") - 3).alias("hi"),
        firsts.alias("firsts"),
    )


def abc_next_row(ticks: DataFrame) -> DataFrame:
    """Every candidate: skip to the next row."""
    return abc_candidates(ticks).select(*ABC_COLUMNS)


def abc_to_last_b(ticks: DataFrame) -> DataFrame:
    """Skip to the last ``b`` row.

    The resume position t lies past every other start of the island and at
    or before the next island's first start, so each island keeps its first
    candidate.
    """
    c = abc_candidates(ticks)
    return c.where(F.col("s") == F.col("lo")).select(*ABC_COLUMNS)


def abc_to_first_b(ticks: DataFrame) -> DataFrame:
    """Skip to the first ``b`` row (resume at s+2).

    Within an island the kept starts are lo, lo+2, lo+4, ...; the last one
    resumes at most at the island's last ``b`` row, which is at or before the
    next island's first start, so islands are independent.
    """
    c = abc_candidates(ticks)
    return c.where(F.pmod(F.col("s") - F.col("lo"), F.lit(2)) == 0).select(*ABC_COLUMNS)


def abc_past_last_row(ticks: DataFrame) -> DataFrame:
    """Skip past the last row (resume at t+2).

    An island keeps at most one candidate and resumes at q+2 (q its last
    ``b`` row). The next island's first start lo' is at least q, so it enters
    at max(lo', q+2) if that is still one of its starts ("fits"), and at lo'
    when the island before kept nothing. Hence an island is kept when it fits,
    or when the island before it was not kept: along a stretch of islands
    that do not fit, kept and skipped alternate from the last island that
    fits. Two navigations over one row per island compute this exactly.
    As lo' is at least q, an island is entered at its first, second or third
    start, and those ticks are at hand in the row of its first candidate.
    """
    # Each navigation reads the islands several times; a reliable checkpoint in
    # the shared checkpoint folder computes them once.
    c = abc_candidates(ticks)
    islands = settled(c.where(F.col("s") == F.col("lo")).drop("s", "start_id", "start_time"))
    seq = Keyed(key=("symbol",), time="x_time", tiebreak=("x_pos",))
    nav1 = walk(islands, seq, ["q"], lag=1)
    fits = F.col("prev_1").isNull() | (F.greatest(F.col("lo"), F.col("prev_1.q") + 2) <= F.col("hi"))
    step1 = nav1.withColumns({"prev_q": F.col("prev_1.q"), "fits": fits}).drop("pos", "prev_1")
    nav2 = walk(step1, seq, ["q"], earlier={"anchor": F.col("fits")})
    k = F.when(F.col("fits"), F.lit(0)).otherwise(F.col("pos") - F.col("anchor.pos"))
    prev_k = F.col("pos") - 1 - F.col("anchor.pos")
    prev_kept = F.col("prev_q").isNotNull() & (F.pmod(prev_k, F.lit(2)) == 0)
    entry = F.when(F.col("fits") & prev_kept, F.greatest(F.col("lo"), F.col("prev_q") + 2)).otherwise(F.col("lo"))
    kept = nav2.where(F.pmod(k, F.lit(2)) == 0).withColumn("later", (entry - F.col("lo")).cast("int"))
    start = F.get("firsts", F.col("later"))
    return kept.select(
        "symbol",
        start["id"].alias("start_id"),
        start["rowtime"].alias("start_time"),
        (F.col("n_b") - F.col("later")).alias("n_b"),
        "c_id",
        "end_time",
    )


def abc_next_row_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a{2} b+ c``, one match per start row."""
    return abc_next_row(_ticks(spark, tables_dir))


def abc_past_last_row_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a{2} b+ c``, skipping past each match."""
    return abc_past_last_row(_ticks(spark, tables_dir))


def abc_to_first_b_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a{2} b+ c``, resuming at each match's first ``b``."""
    return abc_to_first_b(_ticks(spark, tables_dir))


def abc_to_last_b_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a{2} b+ c``, resuming at each match's last ``b``."""
    return abc_to_last_b(_ticks(spark, tables_dir))


# --- dips and run statistics -------------------------------------------------

DIPS_SQL = """
WITH t AS (SELECT DISTINCT id, symbol, price, rowtime FROM ticker),
d AS (
  SELECT *, row_number() OVER w AS pos, lag(id) OVER w AS p_id, lag(rowtime) OVER w AS p_time, lag(price) OVER w AS p_price,
         coalesce(sign(price - lag(price) OVER w), 0) AS d
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY rowtime, id)
),
s AS (
  SELECT *, sum(CASE WHEN d = 0 OR (d = -1 AND before <> -1) THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY pos) AS island
  FROM (SELECT *, coalesce(lag(d) OVER (PARTITION BY symbol ORDER BY pos), 0) AS before FROM d)
)
SELECT symbol, arg_min(p_id, pos) AS start_id, arg_min(p_time, pos) AS start_time, arg_min(p_price, pos) AS start_price,
       arg_max(id, pos) FILTER (d = -1) AS low_id, arg_max(price, pos) FILTER (d = -1) AS low_price,
       arg_max(id, pos) AS end_id, arg_max(rowtime, pos) AS end_time, arg_max(price, pos) AS end_price,
       count(*) FILTER (d = -1) AS n_down, count(*) FILTER (d = 1) AS n_up
FROM s GROUP BY symbol, island HAVING n_down > 0 AND n_up > 0
"""


def price_dips(ticks: DataFrame) -> DataFrame:
    """Falling runs of ticks that a rising run directly follows, each taken as far as it goes.

    Re-delivered ticks (equal ``id``) count once. An equal or NULL price ends a
    run. Only the first falling, the last falling and the last rising ticks of
    runs are navigated again to join them into dips.
    """
    once = ticks.select("symbol", "id", "price", "rowtime").dropDuplicates(["id"])
    nav = walk(once, ticks_keyed(), ["id", "price"], lead=1, lag=2).withColumnRenamed("pos", "nth")
    price, before, after = F.col("price"), F.col("prev_1")["price"], F.col("next_1")["price"]
    falls, rises = flag(price < before), flag(price > before)
    turns = nav.select(
        "symbol",
        "id",
        "price",
        "rowtime",
        "nth",
        F.col("prev_1").alias("start"),
        (falls & ~flag(before < F.col("prev_2")["price"])).alias("first_fall"),
        (falls & flag(after > price)).alias("low"),
        (rises & ~flag(after > price)).alias("last_rise"),
    ).where("first_fall OR low OR last_rise")
    joined = walk(
        turns,
        ticks_keyed(),
        ["id", "price", "nth", "start"],
        earlier={"fall": F.col("first_fall")},
        later={"end": F.col("last_rise")},
    ).where("low")
    start = F.when(F.col("first_fall"), F.col("start")).otherwise(F.col("fall")["start"])
    first = F.when(F.col("first_fall"), F.col("nth")).otherwise(F.col("fall")["nth"])
    return joined.select(
        "symbol",
        start["id"].alias("start_id"),
        start["rowtime"].alias("start_time"),
        start["price"].alias("start_price"),
        F.col("id").alias("low_id"),
        F.col("price").alias("low_price"),
        F.col("end.id").alias("end_id"),
        F.col("end.rowtime").alias("end_time"),
        F.col("end.price").alias("end_price"),
        (F.col("nth") - first + 1).cast("bigint").alias("n_down"),
        (F.col("end.nth") - F.col("nth")).cast("bigint").alias("n_up"),
    )


def price_dips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, low and recovery of every price dip."""
    return price_dips(_ticks(spark, tables_dir))


RUN_SUMMARY_SQL = """
WITH s AS (
  SELECT symbol, rowtime, price, row_number() OVER w AS pos, coalesce(price < 19, false) AS low,
         sum(CASE WHEN price < 19 THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS run,
         lead(price) OVER w AS next_price, lead(rowtime) OVER w AS next_time
  FROM ticker WINDOW w AS (PARTITION BY symbol ORDER BY rowtime, id)
),
r AS (
  SELECT symbol, count(*) AS n,
         coalesce(arg_max(coalesce(next_price, -1), pos) >= 19
                  AND epoch_us(arg_max(next_time, pos)) - epoch_us(min(rowtime)) < 120000000, false) AS closed
  FROM s WHERE low GROUP BY symbol, run
),
a AS (SELECT symbol, count(*) AS n_runs, avg(n) AS mean_run_length, avg(closed::INT) AS share_closed FROM r GROUP BY symbol)
SELECT t.symbol, coalesce(n_runs, 0) AS n_runs, mean_run_length, share_closed
FROM (SELECT DISTINCT symbol FROM ticker) t LEFT JOIN a ON t.symbol IS NOT DISTINCT FROM a.symbol
"""


def run_summary(ticks: DataFrame, threshold: int = THRESHOLD, within: str = "2 minutes") -> DataFrame:
    """Per symbol, how many runs of low prices there are, how long, and how many recover in time.

    A run recovers if the tick right after it is at ``threshold`` or above and
    comes under ``within`` after the run's first tick. Symbols without runs
    have ``n_runs`` 0 and NULL in the other columns.
    """
    low = flag(F.col("price") < threshold)
    nav = walk(ticks, ticks_keyed(), ["price"], lag=1, later={"end": ~low})
    starts = low & ~flag(F.col("prev_1")["price"] < threshold)
    closed = starts & flag(F.col("end")["price"] >= threshold) & gap_under(F.col("rowtime"), F.col("end")["rowtime"], within)
    return (
        nav.groupBy("symbol")
        .agg(F.count_if(starts).alias("n_runs"), F.count_if(low).alias("n_low"), F.count_if(closed).alias("n_closed"))
        .select(
            "symbol",
            "n_runs",
            F.try_divide("n_low", "n_runs").alias("mean_run_length"),
            F.try_divide("n_closed", "n_runs").alias("share_closed"),
        )
    )


def run_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, mean length and recovery rate of low-price runs per symbol."""
    return run_summary(_ticks(spark, tables_dir))
