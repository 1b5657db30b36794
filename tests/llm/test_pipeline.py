import os

import corpus_pipeline
from cadence.llm import benchmark_index, simhash


def test_each_stage_decides(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert kept.columns == columns, name
        assert 0.5 * docs.count() < kept.count() < docs.count(), name
        assert kept.exceptAll(docs).count() == 0, name
        docs = kept
    blocks = benchmark_index.benchmark_blocks(spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert docs.where(benchmark_index.passages(docs["text"], blocks)["n_hit"] > 0).count() == 0
    groups = simhash.similar_groups(docs)
    assert groups.select("component_id").distinct().count() == docs.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {r.doc_id for r in docs.collect()}
