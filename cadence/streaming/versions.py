"""Tables that change together, batch by batch, and never halfway.

A batch writes its new data to new folders, then one small version file that
names, for each table, the folders that now hold it. Readers follow the last
version file, so they see all of a batch or nothing, and a batch that failed
leaves only folders that nobody reads. Nothing is changed in place or deleted:
folders that no version in use names any more can be removed by hand.

Version files are numbered by batch. A stream that repeats a batch after a
restart finds its number taken and leaves the batch out, so every batch counts
exactly once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.streaming.sources import hadoop_path, make_dir

#: Parts of similar age that are merged into one; each row is rewritten once for every such factor of growth.
MERGE = 8


@dataclass(frozen=True)
class Version:
    """What the tables hold after a batch: a folder for each part of each table, and small values to go on from."""

    number: int = -1
    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    facts: dict[str, int] = field(default_factory=dict)


class VersionedTables:
    """Tables under ``path``, a folder that the whole cluster shares. One job writes at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        make_dir(spark, f"{path}/versions")

    def _files(self) -> list[str]:
        folder, fs = hadoop_path(self.spark, f"{self.path}/versions")
        return sorted(x.getPath().getName() for x in fs.listStatus(folder) if x.getPath().getName().endswith(".json"))

    def last(self, before: int | None = None) -> Version:
        """The newest version, or the newest of a batch before the given one."""
        names = [x for x in self._files() if before is None or int(x.split("-")[0]) < before]
        if not names:
            return Version()
        found = self.spark.read.text(f"{self.path}/versions/{names[-1]}", wholetext=True).first()
        return Version(**json.loads(found.value))

    def commit(self, version: Version) -> None:
        """Make a version the newest of its batch."""
        repeat = sum(int(x.split("-")[0]) == version.number for x in self._files())
        name = f"{self.path}/versions/{version.number:019d}-{repeat:06d}"
        draft, fs = hadoop_path(self.spark, f"{name}.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(vars(version)), "utf-8"))
        out.close()
        if not fs.rename(draft, hadoop_path(self.spark, f"{name}.json")[0]):
            raise RuntimeError(f"cannot commit {name}")

    def save(self, rows: DataFrame, table: str, *partition_by: str) -> str:
        """Write rows to a new folder that no version names yet."""
        folder = f"{self.path}/{table}/part=p{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def load(self, table: str, folders: list[str], schema: T.StructType | str) -> DataFrame:
        """The rows of some of a table's folders."""
        none = self.spark.createDataFrame([], schema)
        if not folders:
            return none
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}")
        return reader.parquet(*folders).select(*none.columns)

    def read(self, version: Version, table: str, schema: T.StructType | str) -> DataFrame:
        """All rows of a table."""
        return self.load(table, list(version.tables.get(table, {}).values()), schema)

    def add(
        self,
        version: Version,
        table: str,
        folder: str,
        schema: T.StructType | str,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        partition_by: tuple[str, ...] = (),
        saved_as: str | None = None,
    ) -> Version:
        """Make a saved folder part of a table, and merge parts once there are many of one age.

        ``keep`` may leave out rows of merged parts that are no longer needed. ``saved_as``
        names the table that the folder was saved for, if two tables share it.
        """
        parts, age = version.tables.get(table, {}) | {f"0.{version.number}": folder}, 0
        while len(same := [x for x in parts if x.startswith(f"{age}.")]) >= MERGE:
            merged = keep(self.load(saved_as or table, [parts.pop(x) for x in same], schema))
            age += 1
            parts[f"{age}.{version.number}"] = self.save(merged, saved_as or table, *partition_by)
        return replace(version, tables=version.tables | {table: parts})


def update_by_batch(
    stream: DataFrame,
    tables: VersionedTables,
    step: Callable[[DataFrame, Version], Version],
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Apply ``step`` to every batch of ``stream`` exactly once, across stops and restarts.

    ``step`` gets the batch and the version before it, already under the new number,
    and returns the version to commit. With ``available_now`` the query takes what is
    there and stops; otherwise it looks for new input every ``interval``.
    """

    def apply(batch: DataFrame, number: int) -> None:
        last = tables.last()
        if last.number < number:
            tables.commit(step(batch, replace(last, number=number)))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{tables.path}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
