"""Queries that store results: the partitioned outcome store, the CSV report and saved model stages."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.models import SuccessModel
from offerlens.plans.context import Build
from offerlens.plans.datasets import success_rows
from offerlens.plans.outcomes import WITH_BASE
from offerlens.session import work_dir
from offerlens.sources import store
from offerlens.sources.feed import transcript_rows
from offerlens.sources.tables import read_json_lines

log = logging.getLogger(__name__)

STAGE_STORE_SQL = WITH_BASE + """
SELECT time, CAST(count(*) AS BIGINT) AS n, CAST(sum(profit_in_duration) AS DECIMAL(18,2)) AS profit
FROM outcomes GROUP BY time
"""


def stage_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the outcome table partitioned by receipt hour, twice, and check the store holds exactly one copy.

    Rewrites replace whole partitions. The result is a per-partition summary read back from the store.
    """
    out = Build(spark, data_dir).outcomes()
    path = work_dir(spark, "outcome-store")
    staged = store.write_table(out, path + "-source")
    for _ in range(2):
        store.write_partitioned(staged, path, ["time"])
    back = store.read_stored(spark, path, staged)
    if not store.same_rows(back, staged):
        raise AssertionError("the stored outcome table differs from the rows written")
    return back.groupBy("time").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                    F.sum("profit_in_duration").cast("decimal(18,2)").alias("profit"))


def load_json_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``portfolio.json``, ``profile.json`` and ``transcript.json`` (JSON lines) of a folder: the catalogue and the
    profiles are stored as tables, the events returned with their payload in columns."""
    root = work_dir(spark, "json-tables")
    for name in ("portfolio", "profile"):
        store.write_table(read_json_lines(spark, folder, name), os.path.join(root, f"{name}.parquet"))
    return transcript_rows(read_json_lines(spark, folder, "transcript"))


CSV_EXPORT_SQL = WITH_BASE + """
SELECT CAST(row_number() OVER (ORDER BY person, time, offer_id) AS INTEGER) AS ordinal, person, time, offer_id,
       completed, viewed, spent_in_duration, profit_in_duration
FROM outcomes ORDER BY person, time, offer_id LIMIT 10
"""

CSV_COLUMNS = "ordinal INT, person STRING, time BIGINT, offer_id STRING, completed INT, viewed INT, " \
              "spent_in_duration DECIMAL(18,2), profit_in_duration DECIMAL(18,2)"


def csv_export(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` outcome rows by key, written as one CSV file with a header and read back."""
    out = Build(spark, data_dir).outcomes()
    first = (out.orderBy("person", "time", "offer_id").limit(n)
             .select("person", "time", "offer_id", "completed", "viewed", "spent_in_duration", "profit_in_duration"))
    from pyspark.sql import Window
    # At most n rows: numbering them is a short sort.
    numbered = first.withColumn("ordinal", F.row_number().over(Window.orderBy("person", "time", "offer_id")))
    report = numbered.select("ordinal", "person", "time", "offer_id", "completed", "viewed", "spent_in_duration",
                             "profit_in_duration")
    path = work_dir(spark, "outcome-report")
    store.write_csv_report(report.orderBy("ordinal"), path)
    return spark.read.schema(CSV_COLUMNS).option("header", True).csv(path)


def model_store(spark: SparkSession, data_dir: str, trees: int = 200) -> DataFrame:
    """Save the success model with its imputer, encoder and column list, reload it and score the test rows.

    Scoring with the fitted model before saving must give the same rows.
    """
    b = Build(spark, data_dir)
    rows = store.write_table(success_rows(b), work_dir(spark, "success-rows"))
    fitted = SuccessModel.fit(rows.filter(F.col("split") == "train"), b.catalogue.channel_columns, trees=trees)
    path = work_dir(spark, "model-store")
    fitted.save(spark, path)
    cols = ["person", "time", "offer_id", "age", "income", "gender", "offer_type_code", "gender_code", "probability"]
    test = rows.filter(F.col("split") == "test")
    before, after = (m.transform(test).select(*cols) for m in (fitted, SuccessModel.load(spark, path)))
    if before.exceptAll(after).limit(1).count():
        raise AssertionError("the reloaded model scores differently")
    return after
