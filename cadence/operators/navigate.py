"""Exact per-key sequence navigation that does not put a hot key in one task.

Pattern operators need, for each event of a key in order, a few neighbours:
the next or previous events, the first later event meeting a predicate, the
last earlier one, the event's position and running sums. A window
partitioned by key gives all of these, but it sends every event of a key to
one task, and one account or symbol may hold a third of all rows.

:func:`navigate` partitions by key *and* time bucket instead. Within each
(key, bucket) a window computes the neighbours it can see. A per-bucket
summary (row count, sums, first and last few rows, first and last qualifying
row) is small: one row per non-empty bucket. A second window runs over the
summaries of each key and hands every bucket what lies beyond its edges:
position and sum offsets, the head rows of the following buckets, the tail
rows of the preceding ones and the nearest qualifying rows outside it. A
join on (key, bucket) attaches that to the rows, so every answer is exact
however far apart events are, and no task holds more than one bucket.

Only keys that are big enough to need it are split (:func:`split_keys`):
every other key is one bucket, needs no summary, and costs one shuffle and
one sort like a plain window. The summary pipeline reads only the rows of
split keys, and the set of split keys has a proven size bound, so it is
broadcast.

Everything stays in the JVM; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.predicates import flag

_UNB = Window.unboundedPreceding


def _null_default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("long").cast(T.TimestampType()).cast(dtype)
    return F.lit(0).cast(dtype)


def _keyed(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add NULL-free key columns so that NULL keys group and join as one key."""
    cols: list[str] = []
    for i, k in enumerate(key):
        dtype = df.schema[k].dataType
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), _null_default(dtype))).withColumn(
            f"_kn{i}", F.col(k).isNull()
        )
        cols += [f"_kv{i}", f"_kn{i}"]
    return df, cols


#: Rows sampled for each slice; more make slices more even.
SAMPLES = 32


def split_keys(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    time_value: Column,
    target_rows: int = 1_000_000,
    max_slices: int = 100_000,
    n_rows: int | None = None,
) -> DataFrame:
    """Keys too big for one task, with the times that cut them into slices.

    About ``SAMPLES`` of every ``target_rows`` rows are sampled by a hash of key
    and ``order``, and a key is cut at every so many of its own samples. Slices
    thus follow the rows, however unevenly they lie in time, and a recomputation
    gives the same ones. Beyond ``max_slices`` times ``target_rows`` rows in all,
    slices grow instead of their number, so the result stays small enough to
    broadcast. ``n_rows`` is the number of rows, if known. Columns: the key columns
    and ``_cuts``, ascending.
    """
    each = min(SAMPLES, target_rows)
    total = F.lit(n_rows) if n_rows is not None else df.agg(F.count(F.lit(1))).scalar()
    rows = F.greatest(F.lit(float(target_rows)), total / F.lit(max_slices))
    place = F.xxhash64(*key, *order)
    sampled = df.where(F.pmod(place, F.lit(1 << 30)) < F.lit(float(each << 30)) / rows)
    # Copies of one row share their place and cannot be told apart, so they count once.
    times = sampled.select(*key, time_value.alias("_t"), place.alias("_place")).distinct()
    times = times.groupBy(*key).agg(F.sort_array(F.collect_list("_t")).alias("_times"))
    cuts = F.filter("_times", lambda _, i: (i + 1) % each == 0)
    return times.select(*key, cuts.alias("_cuts")).where(F.size("_cuts") > 0)


def mark_split(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    time_value: Column,
    target_rows: int = 1_000_000,
    max_slices: int = 100_000,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``_split`` (the key is spread) and ``_bucket`` (the row's time slice, 0 if not)."""
    hot = split_keys(df, key, order, time_value, target_rows, max_slices, n_rows)
    # Steps of the binary search for a row's slice, from the largest that the key's cuts allow.
    steps = F.filter(F.array(*(F.lit(1 << k) for k in reversed(range(20)))), lambda step: step <= F.size("_cuts"))
    hot = hot.select(
        *[F.col(k).alias(f"_sk{i}") for i, k in enumerate(key)], "_cuts", steps.alias("_steps"), F.lit(True).alias("_split")
    )
    cond = None
    for i, k in enumerate(key):
        c = df[k].eqNullSafe(hot[f"_sk{i}"])
        cond = c if cond is None else cond & c
    out = df.join(F.broadcast(hot), on=cond, how="left")
    out = out.withColumn("_split", F.coalesce(F.col("_split"), F.lit(False)))

    def past(cuts: Column, step: Column) -> Column:
        return F.when(F.get("_cuts", cuts + step - 1) < time_value, cuts + step).otherwise(cuts)

    # The number of cuts before the row; it is never NULL, and saying so spares a filter that would search again.
    before = F.coalesce(F.aggregate("_steps", F.lit(0), past), F.lit(0))
    bucket = F.when(F.col("_split"), before).otherwise(F.lit(0))
    return out.withColumn("_bucket", bucket.cast("long")).drop(*[f"_sk{i}" for i in range(len(key))], "_cuts", "_steps")


def navigate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    fields: Sequence[str],
    lead: int = 0,
    lag: int = 0,
    later: Mapping[str, Column] | None = None,
    earlier: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
    split: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Attach exact neighbours to every event of each key.

    Args:
        df: events.
        key: key columns; NULL is a key of its own.
        order: ascending sort columns giving each key's event order. Ties
            must only occur between rows that are equal in every field read.
        bucket: a long column, non-decreasing in ``order`` within each key
            (a time slice; see :func:`mark_split`). Rows with a NULL bucket
            are dropped. Buckets only tune parallelism; results do not
            depend on them.
        fields: columns copied into every neighbour struct.
        lead / lag: how many following / preceding events to attach, as
            ``next_1 .. next_<lead>`` and ``prev_1 .. prev_<lag>``.
        later: name -> predicate; ``name`` becomes the first event strictly
            after this one whose predicate holds (NULL counts as false).
        earlier: name -> predicate; ``name`` becomes the last event strictly
            before this one whose predicate holds.
        sums: name -> long expression; ``name`` becomes its running sum over
            the key up to and including this event (NULL adds 0).
        split: optional boolean column, constant per key: false promises that
            all rows of the key share one bucket, so only keys marked true
            enter the cross-bucket summary. Omitted: every key may span
            buckets.
        tasks: how many tasks to deal the buckets over. Omitted: as many
            as the session's shuffles have.

    Returns:
        ``df``'s columns plus ``pos`` (1-based position in the key), the
        running sums and the neighbour structs. Each struct holds ``pos``,
        ``fields`` and the running sums of the neighbour, or is NULL when
        there is no such event.
    """
    later = dict(later or {})
    earlier = dict(earlier or {})
    sums = dict(sums or {})
    out_cols = [c for c in df.columns if c not in ("_split", "_bucket")]

    data, keycols = _keyed(df, key)
    data = data.withColumn("_nav_bucket", bucket.cast("long")).where(F.col("_nav_bucket").isNotNull())
    for name, pred in later.items():
        data = data.withColumn(f"_pl_{name}", flag(pred))
    for name, pred in earlier.items():
        data = data.withColumn(f"_pe_{name}", flag(pred))
    for name, expr in sums.items():
        data = data.withColumn(f"_x_{name}", F.coalesce(expr.cast("long"), F.lit(0)))

    pk = [*keycols, "_nav_bucket"]
    if tasks is not None:
        data = data.repartition(tasks, *pk)
    w = Window.partitionBy(*pk).orderBy(*order)

    def local_struct() -> Column:
        return F.struct(
            F.col("_rn").alias("pos"),
            *[F.col(f).alias(f) for f in fields],
            *[F.col(f"_ls_{n}").alias(n) for n in sums],
        )

    def windowed(rows: DataFrame, neighbours: bool) -> DataFrame:
        rows = rows.withColumn("_rn", F.row_number().over(w))
        for name in sums:
            rows = rows.withColumn(f"_ls_{name}", F.sum(f"_x_{name}").over(w.rowsBetween(_UNB, 0)))
        rows = rows.withColumn("_loc", local_struct())
        if lag and (split is None or not neighbours):
            # A slice's last rows have none so far after them; to count the slice would hold all of it once more.
            rows = rows.withColumn("_tail", F.lead(F.lit(True), lag).over(w).isNull())
        if not neighbours:
            return rows
        for j in range(1, lead + 1):
            rows = rows.withColumn(f"_lead{j}", F.lead("_loc", j).over(w))
        for j in range(1, lag + 1):
            rows = rows.withColumn(f"_lag{j}", F.lag("_loc", j).over(w))
        for name in earlier:
            rows = rows.withColumn(
                f"_ein_{name}",
                F.last(F.when(F.col(f"_pe_{name}"), F.col("_loc")), ignorenulls=True).over(w.rowsBetween(_UNB, -1)),
            )
        if later:
            # Scanning backwards with a running frame is linear; a forward
            # "rest of the partition" frame would be quadratic.
            wr = Window.partitionBy(*pk).orderBy(F.col("_rn").desc())
            for name in later:
                rows = rows.withColumn(
                    f"_lin_{name}",
                    F.last(F.when(F.col(f"_pl_{name}"), F.col("_loc")), ignorenulls=True).over(
                        wr.rowsBetween(_UNB, -1)
                    ),
                )
        return rows

    main = windowed(data, neighbours=True)
    spread = main if split is None else windowed(data.where(split), neighbours=False)

    # One summary row per (key, bucket) of the keys that span buckets.
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    aggs += [F.sum(f"_x_{n}").alias(f"_S_{n}") for n in sums]
    if lead:
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("_rn") <= lead, F.col("_loc")))).alias("_heads"))
    if lag:
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("_tail"), F.col("_loc")))).alias("_tails"))
    for name in later:
        aggs.append(F.min(F.when(F.col(f"_pl_{name}"), F.col("_loc"))).alias(f"_first_{name}"))
    for name in earlier:
        aggs.append(F.max(F.when(F.col(f"_pe_{name}"), F.col("_loc"))).alias(f"_last_{name}"))
    summary = spread.groupBy(*pk).agg(*aggs)

    wk = Window.partitionBy(*keycols).orderBy("_nav_bucket")
    summary = summary.withColumn("_off", F.coalesce(F.sum("_cnt").over(wk.rowsBetween(_UNB, -1)), F.lit(0)))
    for n in sums:
        summary = summary.withColumn(
            f"_soff_{n}", F.coalesce(F.sum(f"_S_{n}").over(wk.rowsBetween(_UNB, -1)), F.lit(0))
        )

    def globalize(s: Column) -> Column:
        return F.when(
            s.isNotNull(),
            F.struct(
                (s["pos"] + F.col("_off")).alias("pos"),
                *[s[f].alias(f) for f in fields],
                *[(s[n] + F.col(f"_soff_{n}")).alias(n) for n in sums],
            ),
        )

    nav_cols = [*pk, "_off", *[f"_soff_{n}" for n in sums]]
    if lead:
        summary = summary.withColumn("_heads_g", F.transform("_heads", globalize))
        summary = summary.withColumn(
            "_follow",
            F.slice(F.flatten(F.collect_list("_heads_g").over(wk.rowsBetween(1, lead))), 1, lead),
        )
        nav_cols.append("_follow")
    if lag:
        summary = summary.withColumn("_tails_g", F.transform("_tails", globalize))
        summary = summary.withColumn("_prec_all", F.flatten(F.collect_list("_tails_g").over(wk.rowsBetween(-lag, -1))))
        summary = summary.withColumn(
            "_precede",
            F.slice("_prec_all", F.greatest(F.size("_prec_all") - lag + 1, F.lit(1)), lag),
        )
        nav_cols.append("_precede")
    if later:
        wkr = Window.partitionBy(*keycols).orderBy(F.col("_nav_bucket").desc())
        for name in later:
            summary = summary.withColumn(f"_first_g_{name}", globalize(F.col(f"_first_{name}")))
            summary = summary.withColumn(
                f"_lnext_{name}",
                F.last(f"_first_g_{name}", ignorenulls=True).over(wkr.rowsBetween(_UNB, -1)),
            )
            nav_cols.append(f"_lnext_{name}")
    for name in earlier:
        summary = summary.withColumn(f"_last_g_{name}", globalize(F.col(f"_last_{name}")))
        summary = summary.withColumn(
            f"_eprev_{name}",
            F.last(f"_last_g_{name}", ignorenulls=True).over(wk.rowsBetween(_UNB, -1)),
        )
        nav_cols.append(f"_eprev_{name}")
    nav = summary.select(*nav_cols)

    how = "inner" if split is None else "left"
    joined = main.join(nav, on=pk, how=how).fillna(0, subset=["_off", *[f"_soff_{n}" for n in sums]])

    result = [F.col(c) for c in out_cols]
    result.append((F.col("_rn") + F.col("_off")).alias("pos"))
    for n in sums:
        result.append((F.col(f"_ls_{n}") + F.col(f"_soff_{n}")).alias(n))
    inside = F.lit(0)  # how many of the rows that follow lie in the same slice
    for j in range(1, lead + 1):
        result.append(
            F.when(F.col(f"_lead{j}").isNotNull(), globalize(F.col(f"_lead{j}")))
            .otherwise(F.try_element_at("_follow", F.lit(j) - inside))
            .alias(f"next_{j}")
        )
        inside = inside + F.col(f"_lead{j}").isNotNull().cast("int")
    for j in range(1, lag + 1):
        result.append(
            F.when(F.col("_rn") > j, globalize(F.col(f"_lag{j}")))
            .otherwise(F.try_element_at("_precede", (F.col("_rn") - F.lit(j) - 1).cast("int")))
            .alias(f"prev_{j}")
        )
    for name in later:
        result.append(F.coalesce(globalize(F.col(f"_lin_{name}")), F.col(f"_lnext_{name}")).alias(name))
    for name in earlier:
        result.append(F.coalesce(globalize(F.col(f"_ein_{name}")), F.col(f"_eprev_{name}")).alias(name))
    return joined.select(*result)
