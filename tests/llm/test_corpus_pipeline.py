"""The corpus pipeline, stage by stage, on documents with odd rows among them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def rated(odd_documents, tmp_path_factory):
    """A folder with ratings of the made-up documents: every third is toxic, every fourth of low quality."""
    folder = str(tmp_path_factory.mktemp("tables"))
    (odd_documents.where("doc_id IS NOT NULL").select("doc_id", F.expr("int(doc_id % 4 != 0)").alias("quality"), F.expr("int(doc_id % 3 = 0)").alias("toxic"))
     .distinct().write.parquet(f"{folder}/labels.parquet"))
    odd_documents.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_filters_keep_whole_rows(spark, odd_documents, no_documents, rated, name, stage):
    kept = stage(spark, odd_documents, rated)
    assert kept.columns == odd_documents.columns
    assert kept.exceptAll(odd_documents).count() == 0
    assert stage(spark, no_documents, rated).count() == 0


def test_every_kept_document_is_packed(spark, rated):
    docs = spark.read.parquet(f"{rated}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, rated)
    packed = corpus_pipeline.run(spark, rated)
    assert packed.where("piece = 0").count() == docs.count() > 0
    assert packed.select("doc_id").distinct().exceptAll(docs.select("doc_id").distinct()).count() == 0
