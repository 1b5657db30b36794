"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", round(float(v), 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def duck_rows(sql: str, folder: str, columns: list[str] | None = None) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(folder):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{file}')")
    kinds = con.execute(f"DESCRIBE {sql}").fetchall()
    exprs = []
    for name, typ, *_ in kinds:
        q = '"' + name.replace('"', '""') + '"'
        if typ.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif typ == "DATE":
            exprs.append(f"({q} - DATE '1970-01-01') AS {q}")
        else:
            exprs.append(q)
    res = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})")
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> Counter:
    """Rows as a multiset; timestamps become epoch microseconds, dates day numbers."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    if columns is not None:
        df = df.select(*columns)
    conv = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            conv.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            conv.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            conv.append(F.col(f.name))
    df = df.select(*conv)
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
