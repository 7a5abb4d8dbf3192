import corpus_pipeline
from helpers import SCHEMA, odd_table


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = odd_table(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        assert stage(spark, spark.createDataFrame([], SCHEMA), sf001).count() == 0
    ids = {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, sf001).collect()}
    assert ids == {r.doc_id for r in docs.collect()}


def test_pipeline_returns_packed_pieces(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(out.columns)
    assert 0 < out.select("doc_id").distinct().count() <= spark.read.parquet(f"{sf001}/documents.parquet").count()
