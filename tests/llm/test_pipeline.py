import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerlens.llm.storage import stored


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_on_what_the_one_before_kept(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    n, total, end = tokens.agg(F.count("*"), F.sum("n_tokens"), F.max(F.col("start") + F.col("n_tokens"))).first()
    assert n == sizes[-1] and total == end


def test_no_documents(spark, rows):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.count() == 0
