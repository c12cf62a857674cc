"""Stored datasets: Parquet tables partitioned by a column, CSV reports, and reading them back.

Writes replace only the partitions present in the data (dynamic partition overwrite), so rerunning a job leaves one
copy of each partition and keeps the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ("time",)) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``, replacing only the partitions it holds.

    The rows are first rebalanced on the partition columns: adaptive execution gathers each partition value into
    files of the advisory size instead of one small file per task and value, and splits a value that holds a
    large share of the rows across several tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one Parquet table and return it read back, which cuts the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables of the same columns hold the same rows equally often. Both are shuffled once."""
    sides = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("_side").alias("_more")).where("_more != 0").isEmpty()


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small, already ordered report as one CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
