"""A training corpus from raw documents: keep good texts, drop copies and test passages, mix sources, write token ids.

``STAGES`` lists the steps in order. Each takes (spark, documents, folder of the corpus tables); what it returns is
written as Parquet and read as the next one's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import decontaminate, huffman, mixing, neardup, quality
from offerlens.llm.queries import tokenizer_json
from offerlens.llm.storage import shared_path, stored

#: Documents stay from this quality score on.
LEAST_QUALITY = 0.7
#: The id that closes each document's token ids.
END_ID = 2


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted to the quality labels rejects."""
    score = quality.quality_score(quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return docs.where(score("text") >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles overlap by 80 % or more."""
    return neardup.without_near_duplicates(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents of which one word in twenty or more stands word for word in a test item."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of the words."""
    return mixing.mixed_documents(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as Huffman-coded token ids and return what the files hold of each document."""
    path = shared_path(spark, "corpus")
    huffman.write_ids(docs, path, tokenizer_json(), END_ID)
    return huffman.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
