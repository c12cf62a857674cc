"""Running totals over large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one bucket, which one task sorts.
BUCKET_ROWS = 50_000


def key_bucket(key: Column, rows: int) -> Column:
    """A bucket of evenly spread 64-bit keys, in the order of the keys, for a table of so many rows."""
    return F.shiftright(key, 64 - max(1, (rows // BUCKET_ROWS).bit_length()))


def with_total_before(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one, by bucket and then by ``order``.

    Only a bucket is sorted at a time; each starts at the total of the group's buckets before it. ``df`` is read
    twice and must give the same rows both times. ``group`` and ``value`` are not null.
    """
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, bucket).agg(F.sum(value).alias("bucket_total"))
              .select(group, bucket, F.coalesce(F.sum("bucket_total").over(buckets), F.lit(0)).alias("bucket_start")))
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0))).join(starts, [group, bucket])
            .withColumn(name, F.col(name) + F.col("bucket_start")).drop("bucket_start"))
