"""The corpus pipeline, stage by stage, on the small tables."""

import corpus_pipeline
from cinelake.llm.frames import materialise


def test_stages(spark, data_root):
    for folder in ("sf0.001", "odd"):
        input_dir = f"{data_root}/{folder}"
        docs = spark.read.parquet(f"{input_dir}/documents.parquet").selectExpr("*", "1 AS digest", "2 AS component_id", "3 AS size")
        columns, counts = docs.columns, [docs.count()]
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = materialise(stage(spark, docs, input_dir), "test-stage")
            assert docs.columns == columns
            counts.append(docs.count())
        assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
        assert corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).count() == counts[-1]


def test_empty_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.001").isEmpty()
