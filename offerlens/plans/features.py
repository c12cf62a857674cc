"""Queries of per-offer features and per-customer series: history, exposure, overlap and key coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import attribution, history, profiling, series
from offerlens.plans.context import Build
from offerlens.plans.outcomes import BASE_CTES
from offerlens.session import work_dir
from offerlens.sources import store

# Every facet level of the catalogue, as the history queries enumerate them.
LEVELS_CTE = """
, levels AS (
  SELECT DISTINCT 'offer_id' AS facet, id AS level FROM portfolio
  UNION SELECT DISTINCT 'offer_type', offer_type FROM portfolio
  UNION SELECT DISTINCT 'duration', CAST(duration AS VARCHAR) FROM portfolio
  UNION SELECT DISTINCT 'difficulty', CAST(difficulty AS VARCHAR) FROM portfolio
  UNION SELECT DISTINCT 'reward', CAST(reward AS VARCHAR) FROM portfolio
  UNION SELECT DISTINCT 'channel', c FROM (SELECT unnest(channels) AS c FROM portfolio)
),
orow AS (
  SELECT o.person, o.time, o.offer_id, o.success, p.offer_type, CAST(p.duration AS VARCHAR) AS duration,
         CAST(p.difficulty AS VARCHAR) AS difficulty, CAST(p.reward AS VARCHAR) AS reward, p.channels
  FROM outcomes o JOIN portfolio p ON o.offer_id = p.id
),
hist AS (
  SELECT a.person, a.time, a.offer_id, l.facet, l.level,
         CAST(count(b.person) AS BIGINT) AS prior_n,
         CAST(coalesce(sum(b.success), 0) AS BIGINT) AS prior_success
  FROM orow a CROSS JOIN levels l
  LEFT JOIN orow b ON b.person = a.person AND b.time < a.time AND (
       (l.facet = 'offer_id' AND b.offer_id = l.level) OR (l.facet = 'offer_type' AND b.offer_type = l.level)
    OR (l.facet = 'duration' AND b.duration = l.level) OR (l.facet = 'difficulty' AND b.difficulty = l.level)
    OR (l.facet = 'reward' AND b.reward = l.level) OR (l.facet = 'channel' AND list_contains(b.channels, l.level)))
  GROUP BY a.person, a.time, a.offer_id, l.facet, l.level
)
"""

HISTORY_COUNTS_SQL = "WITH " + BASE_CTES + LEVELS_CTE + """
SELECT person, time, offer_id, facet, level, prior_n, prior_success FROM hist
"""


def _receipt_outcomes(b: Build) -> DataFrame:
    """What the history needs to know of each receipt, stored, since it is read more than once."""
    return store.write_table(b.attributed.select("person", "time", "offer_id", "success", "finish"),
                             work_dir(b.spark, "receipt-outcomes"))


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier offers of every facet level per offer sent, and how many of them succeeded."""
    b = Build(spark, data_dir)
    return history.history_counts(_receipt_outcomes(b), b.catalogue)


HISTORY_RATIOS_SQL = "WITH " + BASE_CTES + LEVELS_CTE + """
SELECT person, time, offer_id, facet, level, prior_n, prior_success,
       prior_success / (prior_n + 0.00001) AS success_ratio
FROM hist
"""


def history_ratios(spark: SparkSession, data_dir: str, point_in_time: bool = False) -> DataFrame:
    """Success ratio of each earlier-offer facet level per offer sent, for use as model features."""
    b = Build(spark, data_dir)
    return history.history_ratios(history.history_counts(_receipt_outcomes(b), b.catalogue, point_in_time))


EXPOSURE_SERIES_SQL = "WITH " + BASE_CTES + """
, hours AS (SELECT DISTINCT time AS h FROM transcript),
persons AS (SELECT DISTINCT person FROM rec),
active AS (
  SELECT DISTINCT r.person, h.h, r.offer_id FROM rec r JOIN hours h ON h.h BETWEEN r.time AND r.time + 240
)
SELECT person, h AS hour, offer_id AS level FROM active
UNION ALL
SELECT p.person, h.h AS hour, 'no_offer' AS level
FROM persons p CROSS JOIN hours h
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.person = p.person AND a.h = h.h)
"""


def exposure_series(spark: SparkSession, data_dir: str, viewed_only: bool = False) -> DataFrame:
    """Offers active per customer and logged hour (ten days from receipt), and ``no_offer`` hours."""
    b = Build(spark, data_dir)
    rec = attribution.receipts(b.events, b.catalogue)
    return series.exposure_series(b.events, rec, b.forward_hours, viewed_only,
                                  b.attributed if viewed_only else None)


OFFER_OVERLAP_SQL = "WITH " + BASE_CTES + """
SELECT a.person, a.time AS time_a, a.offer_id AS offer_a, b.time AS time_b, b.offer_id AS offer_b,
       CAST(least(a.expected_finish, b.expected_finish) - greatest(a.time, b.time) AS BIGINT) AS overlap_hours
FROM fin a JOIN fin b ON a.person = b.person
 AND (a.time < b.time OR (a.time = b.time AND a.offer_id < b.offer_id))
WHERE least(a.expected_finish, b.expected_finish) - greatest(a.time, b.time) > 0
"""


def offer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a customer's offers whose validity periods overlap, with the overlap in hours."""
    b = Build(spark, data_dir)
    return series.offer_overlap(attribution.receipts(b.events, b.catalogue))


KEY_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT id FROM profile),
t AS (SELECT person, count(*) AS n FROM transcript GROUP BY person),
sides AS (
  SELECT CASE WHEN p.id IS NOT NULL AND t.person IS NOT NULL THEN 'both'
              WHEN p.id IS NOT NULL THEN 'profile_only' ELSE 'events_only' END AS side,
         coalesce(t.n, 0) AS n
  FROM p FULL OUTER JOIN t ON p.id = t.person
),
k AS (SELECT * FROM (VALUES ('both'), ('profile_only'), ('events_only')) v(side))
SELECT k.side, CAST(count(s.side) AS BIGINT) AS n_ids, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_events
FROM k LEFT JOIN sides s ON s.side = k.side GROUP BY k.side
"""


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the customer ids of the profile table and of the event log overlap."""
    b = Build(spark, data_dir)
    return profiling.key_coverage(b.tables.profile, b.events)
