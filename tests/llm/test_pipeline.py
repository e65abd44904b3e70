"""The whole chain from documents to pieces, and its stages without documents."""

import os

import pytest

import corpus_pipeline


def test_stages_without_documents(spark, tmp_path, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_documents_without_labels_are_an_error(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{source}/documents.parquet").limit(3).selectExpr("-doc_id - 1 AS doc_id", "text")
    for stage in (corpus_pipeline.keep_readable, corpus_pipeline.drop_toxic):
        with pytest.raises(ValueError, match="both kinds|two grades"):
            stage(spark, documents, source)


def test_each_stage_keeps_a_part_of_the_last(spark, data_dir):
    """Clean documents pass, and each id comes out once."""
    source = os.path.join(data_dir, "odd")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    encoded = corpus_pipeline.run(spark, source)
    ids = [r[0] for r in encoded.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.4 * documents.count() < len(ids) < documents.count()
    assert set(ids) <= {r[0] for r in documents.select("doc_id").collect()}
