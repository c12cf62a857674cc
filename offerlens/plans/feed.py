"""Queries of the delivered event feed: validation, exactly-once ingestion, streaming spend, incremental outcomes,
lateness and activity sessions."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.config import MONEY, TRANSACTION
from offerlens.plans.context import Build
from offerlens.plans.outcomes import BASE_CTES
from offerlens.session import work_dir
from offerlens.sources import feed as FD
from offerlens.sources.tables import table_path
from offerlens.streaming import feed as S

log = logging.getLogger(__name__)

# Valid feed lines in SQL: a trimmed JSON object with string person and event, integer time and object value.
VALID_CTE = r"""
WITH fl AS (
  SELECT feed_id, batch_id, arrived_at, regexp_replace(payload, '^\s+|\s+$', '', 'g') AS t FROM event_feed
),
ok AS (
  SELECT feed_id, batch_id, arrived_at, t AS j FROM fl
  WHERE json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.person') = 'VARCHAR' AND json_type(t, '$.event') = 'VARCHAR'
    AND json_type(t, '$.time') IN ('UBIGINT', 'BIGINT') AND json_type(t, '$.value') = 'OBJECT'
),
valid AS (
  SELECT feed_id, batch_id, arrived_at, json_extract_string(j, '$.person') AS person,
         json_extract_string(j, '$.event') AS event, CAST(json_extract(j, '$.time') AS BIGINT) AS time,
         json_extract_string(j, '$.value."offer id"') AS offer_id_spaced,
         json_extract_string(j, '$.value.offer_id') AS offer_id,
         TRY_CAST(json_extract(j, '$.value.amount') AS DOUBLE) AS amount,
         TRY_CAST(json_extract(j, '$.value.reward') AS DOUBLE) AS reward
  FROM ok
),
fe AS (SELECT DISTINCT person, event, time, offer_id_spaced, offer_id, amount, reward FROM valid)
"""

LOAD_RAW_EVENTS_SQL = VALID_CTE + """
SELECT feed_id, arrived_at, person, event, time, offer_id_spaced, offer_id, amount, reward FROM valid
"""


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered event lines; rejected lines go to a quarantine table with the reason."""
    parsed = FD.parse_feed(Build(spark, data_dir).tables.event_feed)
    root = work_dir(spark, "raw-events")
    FD.rejected_lines(parsed).write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    FD.valid_lines(parsed).write.mode("overwrite").parquet(os.path.join(root, "accepted"))
    accepted = spark.read.parquet(os.path.join(root, "accepted"))
    counts = spark.read.parquet(os.path.join(root, "quarantine")).groupBy("reason").count().collect()
    log.info("accepted lines: %d; rejected: %s", accepted.count(), {r["reason"]: r["count"] for r in counts})
    return accepted


INGEST_EVENT_FEED_SQL = VALID_CTE + """
SELECT person, event, time, value."offer id" AS offer_id_spaced, value.offer_id AS offer_id,
       value.amount AS amount, value.reward AS reward FROM transcript
UNION ALL
SELECT person, event, time, offer_id_spaced, offer_id, amount, reward FROM fe
"""


def ingest_event_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The new event log: the old log plus each distinct valid feed event once, from a restartable stream.

    A run given the ``root`` folder of an earlier one goes on where that stopped.
    """
    b = Build(spark, data_dir)
    root = root or work_dir(spark, "event-log")
    base, fresh = os.path.join(root, "base"), os.path.join(root, "feed")
    S.write_base_log(FD.transcript_rows(b.tables.transcript), base)
    S.ingest(spark, table_path(data_dir, "event_feed"), fresh, os.path.join(root, "quarantine"),
             os.path.join(root, "checkpoint"))
    return S.read_log(spark, base, fresh)


HOURLY_SPEND_STREAM_SQL = VALID_CTE + """
SELECT time, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
FROM fe WHERE event = 'transaction' AND amount IS NOT NULL GROUP BY time
"""


def hourly_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming spend per event hour of the feed; resent lines count once, late lines in their own hour."""
    root = work_dir(spark, "hourly-spend")
    out = os.path.join(root, "result")
    S.hourly_spend(spark, table_path(data_dir, "event_feed"), out, os.path.join(root, "checkpoint"))
    return spark.read.parquet(out).select("time", "n", "spend")


OUTCOMES_INCREMENTAL_SQL = (VALID_CTE + ", " + BASE_CTES.replace(
    """  FROM transcript
),
people AS""",
    """  FROM (SELECT person, event, time, value FROM transcript
        UNION ALL
        SELECT person, event, time, {'offer id': offer_id_spaced, 'offer_id': offer_id, 'amount': amount,
                                      'reward': reward} FROM fe)
),
people AS""") + """
SELECT person, time, offer_id, completed, finish, viewed, view_time, success, spent_in_duration,
       spent_until_complete, profit_in_duration, profit_until_complete
FROM outcomes
""")


def outcomes_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The outcome table kept current as feed events arrive: touched customers get new rows, the others keep theirs.

    A run given the ``root`` folder of an earlier one goes on where that stopped.
    """
    b = Build(spark, data_dir)
    return S.incremental_outcomes(spark, b.tables.transcript, b.tables.portfolio, table_path(data_dir, "event_feed"),
                                  root or work_dir(spark, "outcomes-incremental"))


LATE_EVENT_REPORT_SQL = VALID_CTE + """
SELECT batch_id, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE batch_id - time > 24) AS BIGINT) AS n_late,
       max(batch_id - time) AS max_delay
FROM valid GROUP BY batch_id
"""


def late_event_report(spark: SparkSession, data_dir: str, late_hours: int = 24) -> DataFrame:
    """How late valid feed lines arrive after the hour they describe, per delivery batch."""
    parsed = FD.parse_feed(Build(spark, data_dir).tables.event_feed).filter(F.col("reason").isNull())
    delay = F.col("batch_id") - F.col("time")
    return parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(delay > late_hours).cast("bigint").alias("n_late"),
        F.max(delay).cast("bigint").alias("max_delay"))


ACTIVITY_SESSIONS_SQL = VALID_CTE + """
, g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY person ORDER BY time) > 24 THEN 1 ELSE 0 END AS brk
        FROM fe),
s AS (SELECT *, sum(brk) OVER (PARTITION BY person ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT person, min(time) AS start, max(time) AS "end", CAST(count(*) AS BIGINT) AS n_events,
       CAST(coalesce(sum(CASE WHEN event = 'transaction' THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(18,2))
         AS spend
FROM s GROUP BY person, sid
"""


def activity_sessions(spark: SparkSession, data_dir: str, gap_hours: int = 24) -> DataFrame:
    """Per customer, bursts of feed activity separated by more than a day without events.

    Distinct events are first counted per (customer, hour), so a heavy account's burst is a handful of hour
    rows by the time the per-customer ordered pass runs.
    """
    parsed = FD.parse_feed(Build(spark, data_dir).tables.event_feed)
    events = FD.distinct_events(FD.valid_lines(parsed))
    cells = events.groupBy("person", "time").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("event") == F.lit(TRANSACTION), F.col("amount").cast(MONEY))).alias("spend"))
    w = Window.partitionBy("person").orderBy("time")
    brk = F.coalesce((F.col("time") - F.lag("time").over(w) > gap_hours).cast("int"), F.lit(0))
    sess = cells.withColumn("brk", brk).withColumn(
        "sid", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sess.groupBy("person", "sid").agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.sum("n").cast("bigint").alias("n_events"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend")).drop("sid")
