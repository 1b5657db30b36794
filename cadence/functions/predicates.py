"""Step predicates.

A step predicate is a boolean Column. Pattern matching needs two-valued logic:
an event whose predicate is NULL (a NULL type, a NULL price) does not satisfy
the step, so every predicate passes through :func:`flag` before use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(predicate: Column) -> Column:
    """Turn a possibly-NULL predicate into a strict true/false flag."""
    return F.coalesce(predicate, F.lit(False))


def is_exactly(column: str | Column, value: str) -> Column:
    """Exact, case- and space-sensitive string equality; NULL is false."""
    c = F.col(column) if isinstance(column, str) else column
    return flag(c == F.lit(value))


def starts_with(column: str | Column, prefix: str) -> Column:
    """Exact prefix test (no case folding or trimming); NULL is false."""
    c = F.col(column) if isinstance(column, str) else column
    return flag(c.startswith(prefix))
