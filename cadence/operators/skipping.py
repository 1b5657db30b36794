"""After-match skipping: which overlapping candidates a pattern keeps.

A skip strategy takes candidates in start order, keeps the first, and then
keeps each one that starts at or after the resume position set by the last
kept candidate. Done literally that is a sequential fold over each key. For
the patterns cadence runs, the resume position always lands at or beyond the
next run of the pattern, so the fold splits into independent runs whose
kept members have closed forms. Each function below states its closed form;
all are aggregations or navigations, never a collect of a key's candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_close(cands: DataFrame, key: Sequence[str], close_pos: str, start_pos: str = "pos") -> DataFrame:
    """Skip past the last row for ``loop+ close`` patterns.

    All candidates of one run share its closing row, and the next run starts
    after it, so exactly the earliest valid start of each run is kept: one
    ``min_by`` per (key, closing row), a mergeable aggregate that combines
    map-side however large a run is.
    """
    cols = [c for c in cands.columns]
    rec = F.struct(*[F.col(c) for c in cols])
    best = cands.groupBy(*[F.col(k) for k in key], F.col(close_pos).alias("_close")).agg(
        F.min_by(rec, F.col(start_pos)).alias("_r")
    )
    return best.select("_r.*")


def first_and_last_per_close(
    cands: DataFrame, key: Sequence[str], close_pos: str, start_pos: str = "pos"
) -> DataFrame:
    """Skip to the last loop row for ``loop+ close`` patterns.

    Valid starts of a run form a suffix of it (the time bound only removes
    early starts). Keeping the first valid start resumes at the run's last
    loop row, itself a valid start, which then resumes at the closing row.
    So each run keeps its earliest and its latest valid start.
    """
    cols = [c for c in cands.columns]
    rec = F.struct(*[F.col(c) for c in cols])
    ends = cands.groupBy(*[F.col(k) for k in key], F.col(close_pos).alias("_close")).agg(
        F.min_by(rec, F.col(start_pos)).alias("_a"), F.max_by(rec, F.col(start_pos)).alias("_z")
    )
    both = ends.select(
        F.explode(
            F.when(F.col("_a")[start_pos] == F.col("_z")[start_pos], F.array("_a")).otherwise(F.array("_a", "_z"))
        ).alias("_r")
    )
    return both.select("_r.*")
