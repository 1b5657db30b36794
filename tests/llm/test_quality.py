import os
from zlib import crc32

import numpy as np
import pytest

from cadence.llm import quality


@pytest.mark.parametrize("size, least", [("sf0.01", 0.93), ("sf0.1", 0.97)])
def test_held_out_documents_are_told_apart(spark, size, least):
    folder = f"{os.environ['TEST_DATA_DIR']}/{size}"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality.quality_scores_query(spark, folder).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    good, bad = ([r.score for r in rows if r.held_out and labels.get(r.doc_id) == k] for k in (1, 0))
    ranked = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    right = np.mean([*(g >= 0.5 for g in good), *(b < 0.5 for b in bad)])
    print(size, len(good), len(bad), ranked, right)
    assert ranked >= least and right >= least


def test_odd_rows(spark):
    texts = [None, "", " ", "good words here", "BAD!! BAD!!", "x " * 50_000, "é\x00"]
    docs = spark.createDataFrame([(k or None, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (None, 1), (5, None), (99, 1)], "doc_id long, label int")
    weights = quality.train(docs, labels)
    scores = {r.text: r.s for r in docs.select("text", quality.score(docs["text"], weights).alias("s")).collect()}
    assert scores["good words here"] > 0.5 > scores["BAD!! BAD!!"]
    assert scores[None] == scores[""] == scores[" "]
    assert not quality.train(docs, labels.where("false")).any()
    assert not quality.train(docs.where("false"), labels).any()
