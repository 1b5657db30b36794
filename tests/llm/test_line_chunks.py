import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadence.llm import line_chunks


def brute(spark, docs):
    """Lines to remove of each document: those in a run of two or more, not all empty, that an earlier place has too."""
    rows = docs.distinct().select("doc_id", "text", F.xxhash64("text").alias("h")).collect()
    seen, removed = set(), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.h)):
        lines, gone = (r.text or "").split("\n"), set()
        for k, pair in enumerate(zip(lines, lines[1:]), 1):
            if any(pair):
                if pair in seen:
                    gone |= {k, k + 1}
                seen.add(pair)
        if gone:
            removed[r.doc_id, r.text] = sorted(gone)
    return removed


def check(spark, docs):
    want = brute(spark, docs.select("doc_id", "text"))
    got = line_chunks.without_repeated_lines(docs)
    assert got.count() == docs.count()
    before = defaultdict(list)
    for r in docs.collect():
        lines = (r.text or "").split("\n")
        gone = want.get((r.doc_id, r.text), [])
        rest = "\n".join(x for k, x in enumerate(lines, 1) if k not in gone) if gone else r.text
        before[r.doc_id].append((rest, gone))
    after = defaultdict(list)
    for r in got.collect():
        after[r.doc_id].append((r.text, r.removed_lines))
    assert {k: sorted(v, key=repr) for k, v in after.items()} == {k: sorted(v, key=repr) for k, v in before.items()}
    return want


def test_copied_runs_are_removed_wherever_they_stand(spark):
    rng = random.Random(3)
    run = [f"shared line {k}" for k in range(30)]
    rows = []
    for k in range(30):
        own = [f"own {k} {j} {rng.random()}" for j in range(rng.randrange(12))]
        at = rng.randrange(len(own) + 1)
        rows.append((k, "\n".join(own[:at] + run + own[at:]), k))
    rows += [(100, None, 1), (101, "", 1), (102, "\n\n\n\n", 1), (103, "\n\n\n\n", 1), (None, "\n".join(run), 1), (5, "\n".join(run), 1),
             (104, "a\r\nb", 1), (104, "a\r\nb", 1), (105, "line\n" * 5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    want = check(spark, docs)
    assert all(len(want[k, t]) >= 30 for k, t, _ in rows[1:30])
    assert line_chunks.without_repeated_lines(docs.where("false")).count() == 0


def test_short_runs_go_in_full_whatever_surrounds_them(spark):
    runs = [[f"run {n} line {k}" for k in range(n)] for n in (2, 3, 4, 5) for _ in range(10)]
    texts = [[f"before {c} {k}", *run, f"after {c} {k}"] for c in range(2) for k, run in enumerate(runs)]
    docs = spark.createDataFrame([(k, "\n".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_chunks.without_repeated_lines(docs).collect()}
    assert all(got[k] == (x if k in (0, 10, 20, 30) else [x[0], x[-1]]) for k, x in enumerate(texts))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_tables(spark, size):
    check(spark, spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{size}/documents.parquet").select("doc_id", "text"))
