"""All stages in a row: each keeps the columns of its input, and every kept text is packed."""

import corpus_pipeline
from tests.conftest import sf_dir
from tests.llm.helpers import sample


def test_stages_keep_columns_and_clean_documents(spark):
    docs = sample(spark, name="sf0.001")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir("sf0.001"))
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert total / 2 < docs.count() < total
    packed = corpus_pipeline.run(spark, sf_dir("sf0.001"))
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_no_documents(spark):
    docs = sample(spark, name="sf0.001").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_dir("sf0.001")).count() == 0
