"""Tables with one current row for each key, which a stream of events keeps up to date.

Keys are dealt over buckets by hash. A batch reads and rewrites only the buckets that
its keys fall into, and puts them in place together. A bucket keeps the distinct
events that its keys' rows follow from, not just the rows: an event that comes late can
change what an earlier one meant. So neither order nor repeats of events matter, and
none is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.streaming.versions import Version, VersionedTables


@dataclass(frozen=True)
class StatusTable:
    """How a table of current rows follows from events."""

    #: The columns of events that count, and the columns of the table, with their types.
    events: str
    rows: str
    key: str
    #: Turns all events of some keys into the rows of these keys.
    summarise: Callable[[DataFrame], DataFrame]
    #: Leaves out events that say nothing new or can no longer matter, but not all of a key.
    distil: Callable[[DataFrame], DataFrame] = DataFrame.distinct
    #: More buckets mean less to rewrite for a small batch. The number stays as it is for the life of a table.
    buckets: int = 64

    def step(self, tables: VersionedTables, batch: DataFrame, version: Version) -> Version:
        """Take in a batch of events and rewrite the buckets of their keys."""
        arrived = self._saved(tables, "arrived", batch)
        new = tables.load("arrived", [arrived], f"{self.events}, bucket int")
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        if not touched:
            return version
        held = version.tables.get("events", {})
        old = tables.load("events", [held[str(b)] for b in touched if str(b) in held], self.events)
        events = self._saved(tables, "events", self.distil(old.unionByName(new.drop("bucket"))))
        rows = self._saved(tables, "rows", self.summarise(tables.load("events", [events], self.events)))
        changed = {
            table: version.tables.get(table, {}) | {str(b): f"{folder}/bucket={b}" for b in touched}
            for table, folder in (("events", events), ("rows", rows))
        }
        return replace(version, tables=version.tables | changed)

    def _saved(self, tables: VersionedTables, table: str, rows: DataFrame) -> str:
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        # Few files for each bucket, but several tasks for a crowded one.
        return tables.save(rows.withColumn("bucket", bucket).hint("rebalance", "bucket"), table, "bucket")

    def current(self, tables: VersionedTables) -> DataFrame:
        """The table as it stands."""
        return tables.read(tables.last(), "rows", self.rows)
