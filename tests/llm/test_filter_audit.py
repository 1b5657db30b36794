import os

import pytest

from cadence.llm import filter_audit
from oracle import diff, duck_rows, spark_rows


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_query_equals_sql(spark, size):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    df = filter_audit.filter_audit_query(spark, folder)
    got, want = spark_rows(df), duck_rows(filter_audit.FILTER_AUDIT_SQL, folder, df.columns)
    assert got == want, diff(got, want)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 2)
    many = " ".join(f"w{k}" for k in range(200))
    rows = [(k, many, "x") for k in range(9)] + [(9, None, None), (10, "", ""), (None, many, "x"), (8, many, "x"), (11, "A $ " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").selectExpr("*", "part AS lang", "1 AS failed", "2 AS n")
    labels = spark.createDataFrame([(3, 1, 0), (3, 1, 1), (11, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.failed): (r.n, r.n_good, r.n_toxic) for r in filter_audit.failure_counts(docs, labels).collect()}
    # Of ten equal texts with an id, nine repeat the first; the row without an id repeats nothing.
    assert got == {("x", 0): (2, 0, 0), ("x", 16): (9, 1, 1), ("x", 14): (1, 0, 1), ("", 1): (1, 0, 0), ("", 17): (1, 0, 0)}
    report = filter_audit.audit(filter_audit.failure_counts(docs, labels))
    assert report.count() == 2 * 120 * 5
    assert filter_audit.audit(filter_audit.failure_counts(docs.where("false"), labels)).count() == 0
