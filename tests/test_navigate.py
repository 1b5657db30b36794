"""The navigator against a brute-force walk, and the skip modes against a literal fold."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.time import time_bucket
from cadence.operators.navigate import navigate
from cadence.plans import prices as P

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("k", T.LongType()),
        T.StructField("typ", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.LongType()),
    ]
)


def brute(pdf):
    exp = {}
    pdf = pdf.assign(kk=pdf["k"].fillna(-999)).sort_values(["t", "id"])
    for _, g in pdf.groupby("kk"):
        ids, typs, vs = list(g["id"]), list(g["typ"]), list(g["v"])
        cs = 0
        for i, idv in enumerate(ids):
            cs += vs[i] if vs[i] is not None and not pd.isna(vs[i]) else 0
            nb = next((j for j in range(i + 1, len(ids)) if typs[j] == "b"), None)
            pa = next((j for j in range(i - 1, -1, -1) if typs[j] == "a"), None)
            exp[idv] = (
                i + 1,
                cs,
                ids[i + 1] if i + 1 < len(ids) else None,
                ids[i + 2] if i + 2 < len(ids) else None,
                ids[i - 1] if i >= 1 else None,
                ids[i - 2] if i >= 2 else None,
                ids[nb] if nb is not None else None,
                ids[pa] if pa is not None else None,
            )
    return exp


@pytest.mark.parametrize("seed,bucket", [(1, "3 seconds"), (2, "1 minute"), (3, "1 day")])
def test_navigate_matches_brute_force(spark, seed, bucket):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        k = rnd.choice([1, 2, None, 4, 4, 4])
        rows.append((i, k, rnd.choice(["a", "b", "c", None]), rnd.randint(0, 300) * 1_000_000, rnd.choice([1, 5, None])))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("ts", F.timestamp_micros("t"))
    out = navigate(
        df,
        ["k"],
        [F.col("ts"), F.col("id")],
        time_bucket("ts", bucket),
        ["id"],
        lead=2,
        lag=2,
        later={"nb": F.col("typ") == "b"},
        earlier={"pa": F.col("typ") == "a"},
        sums={"sv": F.col("v")},
    )
    got = {
        r.id: (r.pos, r.sv, r.n1, r.n2, r.p1, r.p2, r.nb, r.pa)
        for r in out.select(
            "id",
            "pos",
            "sv",
            F.col("next_1.id").alias("n1"),
            F.col("next_2.id").alias("n2"),
            F.col("prev_1.id").alias("p1"),
            F.col("prev_2.id").alias("p2"),
            F.col("nb.id").alias("nb"),
            F.col("pa.id").alias("pa"),
        ).collect()
    }
    assert got == brute(pd.DataFrame(rows, columns=["id", "k", "typ", "t", "v"]))


def literal_fold(cands, resume):
    kept, r = [], None
    for c in sorted(cands, key=lambda c: c["s"]):
        if r is None or c["s"] >= r:
            kept.append(c["s"])
            r = max(resume(c), c["s"] + 1)
    return kept


@pytest.mark.parametrize("seed", [5, 6, 7, 8])
def test_abc_skip_modes_equal_literal_fold(spark, seed):
    rnd = random.Random(seed)
    # Prices hover around the threshold so islands pack tightly.
    prices = [rnd.choice([17, 18, 18, 19, 20, None]) for _ in range(400)]
    tick_schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("symbol", T.StringType()),
            T.StructField("price", T.LongType()),
            T.StructField("tax", T.LongType()),
            T.StructField("rowtime", T.TimestampType()),
        ]
    )
    import datetime as dt

    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(i, "S", p, 0, base + dt.timedelta(seconds=i * 7)) for i, p in enumerate(prices)], tick_schema
    )
    cands = [
        {"s": r.s, "t": r.q}
        for r in P.abc_candidates(df).select("s", "q").collect()
    ]
    pos_of = {i + 1: i for i in range(len(prices))}

    def start_ids(kept):
        return sorted(pos_of[s] for s in kept)

    assert ids_of(P.abc_past_last_row(df)) == start_ids(literal_fold(cands, lambda c: c["t"] + 2))
    assert ids_of(P.abc_to_first_b(df)) == start_ids(literal_fold(cands, lambda c: c["s"] + 2))
    assert ids_of(P.abc_to_last_b(df)) == start_ids(literal_fold(cands, lambda c: c["t"]))


def ids_of(df):
    return sorted(r.start_id for r in df.collect())


from hypothesis import given, settings
from hypothesis import strategies as st

import cadence.operators.patterns as patterns

EVENTS = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["a", "b", None]), st.integers(0, 40)),
    min_size=0,
    max_size=40,
)


@settings(max_examples=6, deadline=None)
@given(events=EVENTS, target=st.sampled_from([1, 3, 1000]))
def test_results_do_not_depend_on_slicing(spark, events, target):
    rows = [(i, k, typ, t * 1_000_000, 1) for i, (k, typ, t) in enumerate(events)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("ts", F.timestamp_micros("t")).repartition(3)
    old = patterns.TARGET_ROWS
    patterns.TARGET_ROWS = target
    try:
        out = patterns.spread_navigate(
            df,
            ["k"],
            [F.col("ts"), F.col("id")],
            F.col("t"),
            ["id"],
            lead=2,
            lag=2,
            later={"nb": F.col("typ") == "b"},
            earlier={"pa": F.col("typ") == "a"},
            sums={"sv": F.col("v")},
        )
        got = {
            r.id: (r.pos, r.sv, r.n1, r.n2, r.p1, r.p2, r.nb, r.pa)
            for r in out.select(
                "id",
                "pos",
                "sv",
                F.col("next_1.id").alias("n1"),
                F.col("next_2.id").alias("n2"),
                F.col("prev_1.id").alias("p1"),
                F.col("prev_2.id").alias("p2"),
                F.col("nb.id").alias("nb"),
                F.col("pa.id").alias("pa"),
            ).collect()
        }
    finally:
        patterns.TARGET_ROWS = old
    assert got == brute(pd.DataFrame(rows, columns=["id", "k", "typ", "t", "v"]))
