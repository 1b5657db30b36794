"""cadence: event-sequence pattern detection on Spark.

Given keyed, time-ordered events, cadence finds steps that follow one another
directly or eventually, repeat, or fail to complete before a deadline, and
summarises each match. Every operator is a function from DataFrames to
DataFrames, built from Spark's window functions, aggregations and joins, so
Catalyst plans it and the work spreads over the cluster. Streaming forms use
Structured Streaming watermarks and per-key state.

Packages:

- ``sources``: typed readers for login tables, raw order logs and price ticks.
- ``functions``: column helpers (predicates, time buckets, text rendering).
- ``operators``: the sequence navigator and the pattern, skip, lateness and
  output operators built on it.
- ``plans``: the end-to-end jobs, one function per query.
- ``streaming``: the same jobs on unbounded input.
"""

__version__ = "0.1.0"
