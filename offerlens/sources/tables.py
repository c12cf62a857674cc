"""Readers of the four input tables, with explicit schemas.

``portfolio`` is the offer catalogue (a dozen rows), ``profile`` holds one row per customer, ``transcript`` is the
event log (the largest table) and ``event_feed`` a later delivery of raw JSON event lines.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PORTFOLIO_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("reward", T.IntegerType()),
    T.StructField("difficulty", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("channels", T.ArrayType(T.StringType())),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("became_member_on", T.StringType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("offer id", T.StringType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("reward", T.DoubleType()),
])

TRANSCRIPT_SCHEMA = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("value", PAYLOAD_SCHEMA),
])

EVENT_FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "portfolio": PORTFOLIO_SCHEMA,
    "profile": PROFILE_SCHEMA,
    "transcript": TRANSCRIPT_SCHEMA,
    "event_feed": EVENT_FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_json_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``<name>.json`` in ``folder``, one JSON object per line, with its declared schema.

    A field that a line lacks is null, and a field that all lines lack still gives its column. Numbers where text
    belongs, such as join dates, are read as their digits. A damaged line stops the job.
    """
    return spark.read.schema(SCHEMAS[name]).option("mode", "FAILFAST").json(os.path.join(folder, f"{name}.json"))


@dataclass
class Tables:
    """The input tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def portfolio(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "portfolio")

    @cached_property
    def profile(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "profile")

    @cached_property
    def transcript(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "transcript")

    @cached_property
    def event_feed(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "event_feed")
