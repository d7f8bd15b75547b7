"""The pipeline's stages hand documents on with their columns and end in token files."""

import os

import pytest

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages(spark, sf_small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small)
        left = {r.doc_id for r in docs.collect()}
        assert left and left <= ids, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
        ids = left


def test_odd_tables(spark, odd_dir):
    import corpus_pipeline

    assert corpus_pipeline.run(spark, odd_dir).count() > 0
