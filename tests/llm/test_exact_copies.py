import os
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from cadence.llm import exact_copies


@pytest.mark.parametrize("heavy", [1, 500])
@pytest.mark.parametrize("keep", ["min", "max"])
def test_groups_of_odd_texts(spark, monkeypatch, keep, heavy):
    monkeypatch.setattr(exact_copies, "HEAVY_ROWS", heavy)
    texts = [None, "", "A", "a", "É", "é", "ÉA", "Éa", "İ", "i̇", "ΑΣ", "ας", "K", "k", "a ", "x" * 200_000, "X" * 200_000]
    rows = [(k, t, k) for k, t in enumerate(texts)] + [(None, "A", 1), (3, "a", 2), (None, "only", 3), (None, "only", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _size int")
    got = exact_copies.mark_copies(docs, keep=keep).collect()
    groups = {}
    for i, t, _ in rows:
        norm = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        groups.setdefault(sha256(norm.encode()).hexdigest(), []).append(i)
    assert Counter(r.copies.text_sha256 for r in got) == {k: len(v) for k, v in groups.items()}
    for sha, ids in groups.items():
        own = [r for r in got if r.copies.text_sha256 == sha]
        best = (min if keep == "min" else max)((i for i in ids if i is not None), default=None)
        assert {(r.copies.keep_id, r.copies.group_size) for r in own} == {(best, len(ids))}
        assert [r.doc_id for r in own if r.copies.kept] == [best]


def test_kept_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a", 5), (2, "A", 6), (3, None, 7)], "doc_id long, text string, copies int")
    kept = exact_copies.without_copies(docs)
    assert sorted(map(tuple, kept.collect())) == [(1, "a", 5), (3, None, 7)]
    assert exact_copies.without_copies(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_query_equals_sql(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        want = db.execute(exact_copies.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_copies.exact_copies_query(spark, folder).collect())) == sorted(want)


def test_texts_move_once_and_no_python_runs(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    plan = exact_copies.mark_copies(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "hashpartitioning(head" not in plan
