"""Places in a global order, without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import work_dir
from offerlens.sources.store import write_table


def numbered(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, ... in order of the distinct column ``order``. Each task numbers a range of it."""
    ranged = write_table(rows.repartitionByRange(order).withColumn("part", F.spark_partition_id()),
                         work_dir(rows.sparkSession, "ranges"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return (ranged.withColumn("within", within).join(F.broadcast(starts), "part")
            .withColumn(name, (F.col("start") + F.col("within")).cast("long")).drop("part", "start", "within"))
