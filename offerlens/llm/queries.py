"""Queries over a folder of corpus tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import (decontaminate, huffman, language, licenses, mixing, neardup, private, quality, rules, search,
                           sharding, toxicity)
from offerlens.llm.storage import shared_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The content of the byte-level tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def id_remainder(divisor: int) -> Column:
    """A fixed split of documents: the checksum of the id as text, modulo ``divisor``; 0 without an id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, read the files back, and report each document's ids."""
    path = shared_path(spark, "token-files")
    huffman.write_ids(_documents(spark, data_dir), path, tokenizer_json(), end_id=2)
    return huffman.read_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 % or more; each group keeps its first."""
    groups = neardup.near_duplicates(_documents(spark, data_dir), shingle_words=4, percent=80)
    return groups.select("doc_id", "n_shingles", F.col("group_id").alias("component_id"),
                         (F.col("doc_id") == F.col("group_id")).alias("kept"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands word for word in a test item, and whether that makes it unfit for training."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_passages(_documents(spark, data_dir), items, window=13)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"), "longest")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind, and all spans as ``kind:start:end``."""
    found = private.find_private(_documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = ("email", "ip", "card", "phone")
    of = lambda *names: F.filter("spans", lambda s: s.kind.isin(*names))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts,
                        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where it names them."""
    found = licenses.find_licenses(_documents(spark, data_dir))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        F.array_join("named", ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union("named", "quoted")), ",").alias("labels"), "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen the held-out third."""
    docs = _documents(spark, data_dir)
    model = language.fit_languages(docs.where(id_remainder(3) != 1))
    return language.predict_languages(docs, model).select(
        "doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, by a model that has not seen the labels of the held-out quarter."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_remainder(4) != 2)
    score = quality.quality_score(quality.fit_quality(docs, labels))
    return (docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document that point to bad text, and whether it passes all quality rules."""
    docs = _documents(spark, data_dir)
    order = rules.cascade_order(docs)
    text = rules.asked(F.col("text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = docs.select("doc_id", "text", *(text(name).alias(name) for name in counts))
    ask = lambda name: F.col(name) if name in counts else text(name)
    failed = rules.RULES["short"](ask) | rules.RULES["repeated words"](ask)
    return counted.select("doc_id", *counts, failed.alias("base_failed"), rules.passes(ask, order).alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes, and where it first stands in the mix."""
    mix = mixing.Mix(_documents(spark, data_dir), weights=(3, 1, 2), total_share=1.5, most=2.0)
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable place for each document in 40 shards, and its place if there were one more."""
    placed = sharding.assign_shards(_documents(spark, data_dir), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, by a model that has not seen the held-out fifth."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_remainder(5) != 0)
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels))
    return (docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents whose words match each test item best, to review what the corpus says about it."""
    return search.rank_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), 50)
