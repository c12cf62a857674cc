"""Structured Streaming jobs over the delivered event feed.

* ``ingest``: appends each distinct valid event to the event log exactly once and quarantines bad lines.
* ``hourly_spend``: distinct transactions and spend per event hour; late lines count in their own hour whenever
  they arrive. The result has one row per hour and is rewritten whole on each trigger.
* ``incremental_outcomes``: keeps the outcome table current. For each micro-batch it recomputes the outcomes of the
  customers whom new events touch, from their whole log. Log and table are partitioned by a hash bucket of the
  customer, and a batch reads and writes only the buckets it touches.

Every batch writes folders of its own, ``batch=<id>``, and readers take only finished ones. A stopped job repeats its
last batch and replaces that batch's folders, so nothing is lost or doubled, and no finished file is ever changed.
Resent events are found by comparing a batch with the stored ones of the same hours or buckets, not by state.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlens.config import MONEY, TRANSACTION
from offerlens.operators import attribution, prepare
from offerlens.sources.feed import EVENT_COLUMNS, as_log_rows, parse_feed, transcript_rows
from offerlens.sources.tables import EVENT_FEED_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_feed_stream(spark: SparkSession, feed_path: str, max_files: int | None = None) -> DataFrame:
    """The feed as a stream of new files. A folder is watched as a whole; a single file is read by watching its
    folder for files of that name only."""
    reader = spark.readStream.schema(EVENT_FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, feed_path):
        folder, name = os.path.split(feed_path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(feed_path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


LOG_SCHEMA = ("person string, event string, time bigint, offer_id_spaced string, offer_id string, amount double, "
              "reward double")


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def finished_batches(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """The folders ``batch=<id>`` whose write finished, in order; only those before a batch if it is given."""
    done = {int(p.split("/")[-2].split("=")[1]): p.rsplit("/", 1)[0] for p in _folders(spark, f"{folder}/batch=*/_SUCCESS")}
    return [done[i] for i in sorted(done) if before is None or i < before]


def _read(spark: SparkSession, folder: str, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).drop("batch")


def _write_part(rows: DataFrame, folder: str, batch: int, part: str) -> None:
    """One batch's folder, partitioned by ``part``; rows are gathered first, so a part has few files."""
    rows.hint("rebalance", part).write.mode("overwrite").partitionBy(part).parquet(f"{folder}/batch={batch}")


def _append_new(lines: DataFrame, batch: int, log_dir: str, part: str, schema: str = LOG_SCHEMA) -> list[int]:
    """Store the events of ``lines`` that no earlier batch has; returns the values of ``part`` that ``lines`` has."""
    spark = lines.sparkSession
    parts = [r[0] for r in lines.select(part).distinct().collect()]  # hours or buckets, which are few
    earlier = _read(spark, log_dir, finished_batches(spark, log_dir, batch), schema).where(F.col(part).isin(parts))
    old = earlier.select(*[F.col(c).alias(f"old_{c}") for c in EVENT_COLUMNS])
    resent = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in EVENT_COLUMNS]
    _write_part(lines.dropDuplicates(EVENT_COLUMNS).join(old, resent, "left_anti"), log_dir, batch, part)
    return parts


def ingest(spark: SparkSession, feed_path: str, log_dir: str, quarantine_dir: str, checkpoint_dir: str) -> None:
    """Append distinct valid feed events to ``log_dir`` (each batch partitioned by ``time``); bad lines to quarantine.

    Runs until the feed available now is consumed; run it again to pick up new deliveries.
    """
    def store(parsed: DataFrame, batch: int) -> None:
        parsed = parsed.persist()
        parsed.filter(F.col("reason").isNotNull()).select("feed_id", "reason").write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch={batch}")
        _append_new(parsed.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS), batch, log_dir, "time")
        parsed.unpersist()

    _run(parse_feed(read_feed_stream(spark, feed_path)).writeStream.foreachBatch(store)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def write_base_log(transcript: DataFrame, base_dir: str, part: str = "time") -> None:
    """The existing log in the layout of the new one, written once: a finished copy stays as it is."""
    if not finished_batches(transcript.sparkSession, base_dir):
        _write_part(transcript, base_dir, 0, part)


def read_log(spark: SparkSession, *dirs: str, schema: str = LOG_SCHEMA) -> DataFrame:
    """The event log: all finished batches of the folders."""
    logs = [_read(spark, d, finished_batches(spark, d), schema) for d in dirs]
    rows = reduce(DataFrame.unionByName, logs)
    return rows.select(*EVENT_COLUMNS, *[c for c in rows.columns if c not in EVENT_COLUMNS])


def hourly_spend(spark: SparkSession, feed_path: str, out_dir: str, checkpoint_dir: str) -> None:
    """Distinct transactions and their spend per event hour, rewritten whole on each trigger."""
    use_rocksdb_state(spark)
    parsed = parse_feed(read_feed_stream(spark, feed_path))
    tx = (parsed.filter(F.col("reason").isNull() & (F.col("event") == F.lit(TRANSACTION))
                        & F.col("amount").isNotNull())
          .select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS))
    per_hour = tx.groupBy("time").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum(F.col("amount").cast(MONEY)).alias("spend"))

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.select("time", F.col("n").cast("bigint").alias("n"), F.col("spend").cast(MONEY).alias("spend")) \
            .write.mode("overwrite").parquet(out_dir)

    q = (per_hour.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)


INCREMENTAL_COLUMNS = ["person", "time", "offer_id", "completed", "finish", "viewed", "view_time", "success",
                       "spent_in_duration", "spent_until_complete", "profit_in_duration", "profit_until_complete"]
OUTCOME_SCHEMA = ("person string, time bigint, offer_id string, completed int, finish bigint, viewed int, "
                  "view_time bigint, success int, spent_in_duration decimal(18,2), spent_until_complete decimal(18,2), "
                  "profit_in_duration decimal(18,2), profit_until_complete decimal(18,2), bucket bigint")
BUCKETED_LOG = LOG_SCHEMA + ", bucket bigint"


def _outcome_rows(log: DataFrame, cat: prepare.Catalogue, bucket: Column) -> DataFrame:
    return attribution.attribute(as_log_rows(log), cat).select(*INCREMENTAL_COLUMNS).withColumn("bucket", bucket)


def current_outcomes(spark: SparkSession, table: str, before: int | None = None, buckets: list[int] | None = None
                     ) -> DataFrame:
    """The outcome table: each bucket as the last finished batch that touched it left it."""
    newest = {}
    for batch in finished_batches(spark, table, before):
        newest |= {int(p.rsplit("=", 1)[1]): p for p in _folders(spark, f"{batch}/bucket=*")}
    return _read(spark, table, [p for b, p in newest.items() if buckets is None or b in buckets], OUTCOME_SCHEMA)


def incremental_outcomes(spark: SparkSession, transcript: DataFrame, portfolio: DataFrame, feed_path: str,
                         root: str, buckets: int = 64) -> DataFrame:
    """Keep an outcome table under ``root`` current with the feed; returns the table.

    It starts as the outcomes of ``transcript`` (written on the first run only). Layout under ``root``: ``base`` (the
    old log), ``feed`` (new distinct events), ``outcomes`` (the table) and ``checkpoint``. A root keeps its number of
    ``buckets``; take so many that the log of one suits a task. Older states of a bucket stay until someone removes them.
    """
    cat = prepare.catalogue(portfolio)
    base, feed, table = (os.path.join(root, x) for x in ("base", "feed", "outcomes"))
    bucket = F.pmod(F.xxhash64("person"), F.lit(buckets))
    write_base_log(transcript_rows(transcript).withColumn("bucket", bucket), base, "bucket")
    if not finished_batches(spark, table):
        _write_part(_outcome_rows(read_log(spark, base, schema=BUCKETED_LOG), cat, bucket), table, -1, "bucket")

    def merge(events: DataFrame, batch: int) -> None:
        events = events.withColumn("bucket", bucket).persist()
        hit = _append_new(events, batch, feed, "bucket", BUCKETED_LOG)
        touched = events.select("person").distinct()
        log = read_log(spark, base, feed, schema=BUCKETED_LOG).where(F.col("bucket").isin(hit))
        fresh = _outcome_rows(log.join(touched, "person", "left_semi"), cat, bucket)
        # Logs only grow, so a bucket that had rows has rows again and its new state hides the old one.
        kept = current_outcomes(spark, table, batch, hit).join(touched, "person", "left_anti")
        _write_part(kept.unionByName(fresh), table, batch, "bucket")
        events.unpersist()

    parsed = parse_feed(read_feed_stream(spark, feed_path))
    _run(parsed.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS).writeStream.foreachBatch(merge)
         .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    return current_outcomes(spark, table).select(*INCREMENTAL_COLUMNS)
