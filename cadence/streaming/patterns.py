"""Patterns of tables on a stream of events.

Any table pattern with a time bound runs on a stream as it is. Each batch matches
the events that the watermark has passed and adds the matches that ended since the
batch before. As a match lasts less than its bound, older events are not kept,
unless the pattern says which of them can still begin a match. The pattern stays a
table job, so a busy key is spread over tasks, and its steps are whatever the
caller's predicates say.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.predicates import flag
from cadence.streaming.versions import Version, VersionedTables

#: 2100-01-01 UTC. Later times, and those before 1970, are taken for errors, such as milliseconds read as seconds.
HORIZON_S = 4_102_444_800


@dataclass(frozen=True)
class StreamPattern:
    """A table pattern to watch for on a stream.

    All times are whole numbers of one unit, of which a second has ``per_second``.
    Events whose time is an error are matched like any other, but don't move the
    watermark, and matches that end at such a time stay open until the input ends.
    """

    #: The columns of events and their types.
    events: str
    #: Turns a table of events into one of matches. A match may depend only on its key's events from its first to its last.
    match: Callable[[DataFrame], DataFrame]
    #: The time of an event, and the time at which a match is certain.
    at: Column
    ends: Column
    #: A match is certain less than this after its first event, or as long.
    within: int
    #: How far the watermark trails the latest event. Events behind it are set aside as late.
    delay: int
    per_second: int = 1_000_000
    #: Columns of matches whose values get folders of their own.
    labels: tuple[str, ...] = ()
    #: Events that can end a match, if few do: only their keys (``key``) are looked at.
    closing: Column | None = None
    key: str | None = None
    #: Of events older than the bound, those that can still begin a match.
    older: Callable[[DataFrame], DataFrame] | None = None

    def _plausible(self, time: Column) -> Column:
        # A match that began at an erroneous time ends at one, too.
        return flag((time > self.within) & (time <= HORIZON_S * self.per_second))

    def _needed(self, events: DataFrame, since: int | None) -> DataFrame:
        """The events of which matches that end at or after ``since`` can consist."""
        if since is None:
            return events
        recent = ~self._plausible(self.at) | (self.at >= since - self.within)
        if self.older is None:
            return events.where(recent)
        return events.where(recent).unionByName(self.older(events.where(~recent)))

    def _matches(self, events: DataFrame, since: int | None, until: int | None) -> DataFrame:
        """Matches that became certain from ``since`` on and before ``until``; without ``until``, all that are left."""
        events = self._needed(events, since)
        if until is not None:
            events = events.where(self.at < until)
        if self.closing is not None:
            last = events.where(self.closing if since is None else self.closing & (~self._plausible(self.at) | (self.at >= since)))
            last = last.select(F.col(self.key).alias("_key")).distinct()
            events = events.join(last, F.col(self.key).eqNullSafe(F.col("_key")), "left_semi")
        new = F.lit(True) if since is None else self.ends >= since
        open_ = ~self._plausible(self.ends)
        return self.match(events).where(open_ | new if until is None else ~open_ & new & (self.ends < until))

    def _schema(self) -> str:
        return f"{self.events}, _late boolean"

    def step(self, tables: VersionedTables, batch: DataFrame, version: Version) -> Version:
        """Take in a batch of events and add the matches that are certain by now."""
        passed = version.facts.get("watermark")
        late = F.lit(False) if passed is None else self._plausible(self.at) & (self.at < passed)
        folder = tables.save(batch.withColumn("_late", late), "events")
        taken = tables.load("events", [folder], self._schema())
        latest = F.max(F.when(self._plausible(self.at), self.at))
        found = taken.agg(latest.alias("latest"), F.count_if("_late").alias("late")).first()
        if found.late:
            version = tables.add(version, "late", tables.save(taken.where("_late").drop("_late"), "late"), self.events)
        watermark = passed
        if found.latest is not None and (passed is None or found.latest - self.delay > passed):
            watermark = found.latest - self.delay
        version = tables.add(version, "events", folder, self._schema(), lambda rows: self._needed(rows.where("NOT _late"), passed))
        if watermark != passed:
            matches = self._matches(self._kept(tables, version), passed, watermark)
            saved = tables.save(matches, "matches", *self.labels)
            version = tables.add(version, "matches", saved, matches.schema, partition_by=self.labels)
        facts = {"late": version.facts.get("late", 0) + found.late} | ({} if watermark is None else {"watermark": watermark})
        return replace(version, facts=facts)

    def _kept(self, tables: VersionedTables, version: Version) -> DataFrame:
        return tables.read(version, "events", self._schema()).where("NOT _late").drop("_late")

    def found(self, tables: VersionedTables, ended: bool = False) -> DataFrame:
        """All matches so far; if the input has ``ended``, with those that only more events could have changed."""
        version = tables.last()
        none = self.match(tables.spark.createDataFrame([], self.events))
        certain = tables.read(version, "matches", none.schema)
        if not ended:
            return certain
        return certain.unionByName(self._matches(self._kept(tables, version), version.facts.get("watermark"), None))
