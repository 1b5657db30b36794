"""Run one job from the command line and write its result as Parquet.

Usage (locally, or as the application of ``spark-submit``)::

    python -m cadence logins.failed_twice_query /data/tables /data/out/warnings

The job is named ``<module>.<function>`` inside :mod:`cadence.plans` or
:mod:`cadence.streaming.jobs` (as ``streaming.<function>``); it must take
``(spark, tables_dir)``. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from cadence.operators.outputs import write_table


def resolve(name: str):
    """The job function called ``name``, e.g. ``orders.paid_query``."""
    module, _, func = name.rpartition(".")
    if not module or not func.endswith("_query"):
        raise ValueError(f"expected <module>.<function>_query, got {name!r}")
    path = "cadence.streaming.jobs" if module == "streaming" else f"cadence.plans.{module}"
    return getattr(importlib.import_module(path), func)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cadence", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job function, e.g. logins.failed_twice_query")
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"cadence {args.job}").getOrCreate()
    write_table(job(spark, args.tables_dir), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
