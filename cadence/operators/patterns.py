"""Sequence patterns over keyed, time-ordered events.

The building blocks of every job:

- **strict steps** (``next``): the key's very next event must qualify; any
  event in between ends the attempt. They read ``next_1 .. next_n``.
- **relaxed steps** (``followed by``): the first later event that qualifies,
  skipping the rest. They read a ``later`` neighbour.
- **time bounds** (``within``): last minus first event time strictly under
  the bound, compared in microseconds; a gap equal to the bound is too late.
- **timeouts**: an attempt still open when its bound expires is reported
  with the deadline ``first + bound``; an attempt ended earlier by a
  non-qualifying event is discarded, not timed out.
- **runs** (``e1+ e2``): every ``e1`` row starts a candidate made of the
  maximal run of adjacent ``e1`` rows and the row after it, which must be
  ``e2``; running sums give the run's measures without collecting its rows.

All of them read :func:`cadence.operators.navigate.navigate` output, so they
are exact across time buckets and never put a whole key in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.time import duration_us, micros
from cadence.operators.navigate import mark_split, navigate

# Slices and whole keys are dealt over so many tasks that each gets about this
# many rows. A row takes about 1 KB of a task's memory with its neighbours.
TASK_ROWS = 250_000

# Keys with clearly more rows than this are spread over time slices of about
# this many; others stay whole. Slices are dealt by hash, so a task must have room
# for many of them: of slices as large as a task, some tasks get several, and the
# more slices there are, the more the fullest task gets.
TARGET_ROWS = 25_000


@dataclass(frozen=True)
class Keyed:
    """How events form sequences: key columns, time column, tie-break columns.

    Keys with more than :data:`TARGET_ROWS` rows are spread over time slices
    of about that many each; smaller keys stay whole. That changes
    parallelism, never results.
    """

    key: tuple[str, ...]
    time: str
    tiebreak: tuple[str, ...] = ()
    order_extra: tuple[Column, ...] = field(default=())

    def order(self) -> list[Column]:
        return [F.col(self.time), *self.order_extra, *[F.col(c) for c in self.tiebreak]]

    def time_value(self) -> Column:
        return micros(self.time)


def spread_navigate(
    data: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    time_value: Column,
    fields: Sequence[str],
    **nav,
) -> DataFrame:
    """:func:`navigate` with only the big keys spread over time slices.

    ``time_value`` is a long that orders like ``order`` (epoch microseconds
    or milliseconds). Keys below the split size form one bucket each, so they
    need no cross-bucket summary; big keys, a broadcast set of bounded size,
    are cut into slices of about equally many rows. The events are counted first:
    if the session's shuffles have too few tasks for them, more are used. Unless one
    task could hold all events, the number of tasks is fixed, as Spark would merge
    small shuffle partitions by their compressed size, whatever memory their rows take.
    """
    n_rows = data.count()
    marked = mark_split(data, list(key), order, time_value, TARGET_ROWS, n_rows=n_rows)
    usual = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return navigate(
        marked,
        key=list(key),
        order=order,
        bucket=F.col("_bucket"),
        fields=fields,
        split=F.col("_split"),
        tasks=max(usual, -(-n_rows // TASK_ROWS)) if n_rows > TASK_ROWS else None,
        **nav,
    )


def walk(
    events: DataFrame,
    seq: Keyed,
    fields: Sequence[str],
    lead: int = 0,
    lag: int = 0,
    later: Mapping[str, Column] | None = None,
    earlier: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Navigate the events of each key in ``seq`` order; rows with a NULL time are ignored."""
    data = events.where(F.col(seq.time).isNotNull())
    wanted = list(dict.fromkeys([*fields, seq.time]))
    return spread_navigate(
        data,
        key=list(seq.key),
        order=seq.order(),
        time_value=seq.time_value(),
        fields=wanted,
        lead=lead,
        lag=lag,
        later=later,
        earlier=earlier,
        sums=sums,
    )


def gap_under(first_time: Column, last_time: Column, bound: str | int) -> Column:
    """True when ``last - first`` is strictly under ``bound`` (microsecond exact)."""
    return (micros(last_time) - micros(first_time)) < F.lit(duration_us(bound))


def deadline(first_time: Column, bound: str | int) -> Column:
    """``first + bound`` as a TIMESTAMP."""
    return F.timestamp_micros(micros(first_time) + F.lit(duration_us(bound)))


def strict_chain(
    events: DataFrame,
    seq: Keyed,
    steps: Sequence[Column],
    fields: Sequence[str],
    within: str | None = None,
) -> DataFrame:
    """Runs of ``len(steps)`` adjacent events, the i-th meeting ``steps[i]``.

    Every event that meets the first step starts an attempt, so matches may
    overlap (three adjacent failures give two pairs). The events after the
    first are ``next_1 .. next_{n-1}``; ``within`` bounds last minus first.
    """
    n = len(steps)
    flags = [f"_s{i}" for i in range(n)]
    data = events
    for f, s in zip(flags, steps):
        data = data.withColumn(f, F.coalesce(s, F.lit(False)))
    nav = walk(data, seq, [*fields, *flags[1:]], lead=n - 1)
    cond = F.col(flags[0])
    for i in range(1, n):
        cond = cond & F.coalesce(F.col(f"next_{i}")[flags[i]], F.lit(False))
    if within is not None and n > 1:
        cond = cond & gap_under(F.col(seq.time), F.col(f"next_{n - 1}")[seq.time], within)
    return nav.where(cond)


def strict_timeouts(
    events: DataFrame, seq: Keyed, first: Column, within: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Events meeting ``first`` whose attempt at a strict next step expires.

    The attempt expires when the key's next event is absent (end of input
    closes it) or comes ``within`` or later. A next event under the bound
    either completes or discards the attempt; neither is a timeout.
    """
    data = events.withColumn("_first", F.coalesce(first, F.lit(False)))
    nav = walk(data, seq, list(fields), lead=1)
    nxt = F.col("next_1")
    return nav.where(
        F.col("_first") & (nxt.isNull() | ~gap_under(F.col(seq.time), nxt[seq.time], within))
    ).withColumn("deadline", deadline(F.col(seq.time), within))


def runs_closed_by(
    events: DataFrame,
    seq: Keyed,
    loop: Column,
    close: Column,
    fields: Sequence[str],
    within: str | None = None,
    value: Column | None = None,
) -> DataFrame:
    """Candidates of ``loop+ close``, one per start row.

    Each row meeting ``loop`` starts a candidate: the maximal run of adjacent
    ``loop`` rows from it, then the next row, which must meet ``close`` (and,
    with ``within``, come under the bound after the start). ``loop`` and
    ``close`` must not both hold for a row. A row meeting neither, a NULL
    included, breaks the run.

    Returns the start rows with ``end`` (the closing row's struct: ``pos``,
    ``fields``, time), ``n_loop`` (rows in the run from the start) and, when
    ``value`` is given, ``loop_sum``, the sum of ``value`` over those rows.
    """
    data = events.withColumn("_loop", F.coalesce(loop, F.lit(False))).withColumn(
        "_close", F.coalesce(close, F.lit(False))
    )
    sums = {}
    if value is not None:
        sums["_vsum"] = F.when(F.col("_loop"), value)
    nav = walk(data, seq, [*fields, "_close"], later={"end": ~F.col("_loop")}, sums=sums)
    end = F.col("end")
    cond = F.col("_loop") & F.coalesce(end["_close"], F.lit(False))
    if within is not None:
        cond = cond & gap_under(F.col(seq.time), end[seq.time], within)
    out = nav.where(cond).withColumn("n_loop", end["pos"] - F.col("pos"))
    if value is not None:
        # Sum over [start, end - 1] = running sum at the end row (which adds
        # nothing) minus the running sum before the start.
        out = out.withColumn("loop_sum", end["_vsum"] - F.col("_vsum") + F.coalesce(value, F.lit(0)))
    return out


@dataclass(frozen=True)
class Step:
    """One step of a :func:`chain`: the event right after the last one or, if ``skips``, the first later one that qualifies."""

    name: str
    condition: Column
    skips: bool = False


def chain(
    events: DataFrame, seq: Keyed, steps: Sequence[Step], fields: Sequence[str], within: str | None = None
) -> DataFrame:
    """Matches of strict and relaxed steps in any order, one for each event that meets the first step.

    The first step is the row itself; each other step is a struct column of the
    step's name with ``fields`` and the time. A relaxed step binds the first later
    event that meets its condition and looks no further if the steps after it fail.
    ``within`` bounds the last event's time minus the first's. Steps are bound from
    the last to the first, each in one navigation, so matches are never enumerated.
    """
    data = events.withColumns({f"_step{k}": F.coalesce(s.condition, F.lit(False)) for k, s in enumerate(steps)})
    bound: list[str] = []
    for k in range(len(steps) - 1, 0, -1):
        step, meets = steps[k], F.col(f"_step{k}")
        if k == 1 and step.skips:
            data = data.where(meets | F.col("_step0"))  # nothing else can be part of a match
        nav = walk(
            data,
            seq,
            [*fields, f"_step{k}", *bound],
            lead=0 if step.skips else 1,
            later={"_found": meets} if step.skips else None,
        )
        found = F.col("_found" if step.skips else "next_1")
        whole = F.coalesce(found[f"_step{k}"], F.lit(False))
        if bound:
            whole = whole & found[bound[0]].isNotNull()
        event = F.struct(*[found[f].alias(f) for f in dict.fromkeys([*fields, seq.time])])
        columns = {step.name: F.when(whole, event)} | {name: F.when(whole, found[name]) for name in bound}
        data = nav.withColumns(columns).drop("pos", "_found", "next_1")
        bound = [step.name, *bound]
    matched = F.col("_step0")
    if bound:
        matched = matched & F.col(bound[0]).isNotNull()
        if within is not None:
            matched = matched & gap_under(F.col(seq.time), F.col(bound[-1])[seq.time], within)
    return data.where(matched).drop(*(f"_step{k}" for k in range(len(steps))))
