"""Queries of the outcome table and its parts: cleaning, payload, attribution, forward spend.

Each query takes a session and the folder holding the input tables and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the input tables (DuckDB dialect); tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import attribution, prepare
from offerlens.plans.context import Build
from offerlens.session import work_dir
from offerlens.sources import store

log = logging.getLogger(__name__)

# Shared common table expressions of the reference SQL: unwrapped events, cleaned profiles, flagged offers and
# the attributed receipts, written as directly as the rules read.
BASE_CTES = """
ev AS (
  SELECT person, event, time,
         coalesce(value."offer id", value.offer_id) AS offer_id,
         value.amount AS amount, value.reward AS reward
  FROM transcript
),
people AS (
  SELECT id, gender, age, income, became_member_on,
         CASE WHEN age IS NULL OR gender IS NULL OR income IS NULL OR became_member_on IS NULL
              THEN 1 ELSE 0 END AS missing_demographics,
         CAST(became_member_on - DATE '1970-01-01' AS INTEGER) AS member_epoch_days
  FROM (
    SELECT id, gender,
           CASE WHEN age = 118 THEN NULL ELSE CAST(age AS DOUBLE) END AS age,
           CAST(income AS DOUBLE) AS income,
           CAST(try_strptime(became_member_on, '%Y%m%d') AS DATE) AS became_member_on
    FROM profile
  )
),
offers AS (
  SELECT id, offer_type, reward, difficulty, duration,
         CASE WHEN list_contains(channels, 'email') THEN 1 ELSE 0 END AS channel_email,
         CASE WHEN list_contains(channels, 'mobile') THEN 1 ELSE 0 END AS channel_mobile,
         CASE WHEN list_contains(channels, 'sms') THEN 1 ELSE 0 END AS channel_sms,
         CASE WHEN list_contains(channels, 'social') THEN 1 ELSE 0 END AS channel_social,
         CASE WHEN list_contains(channels, 'web') THEN 1 ELSE 0 END AS channel_web
  FROM portfolio
),
rec AS (
  SELECT DISTINCT e.person, e.time, e.offer_id
  FROM ev e JOIN offers o ON e.offer_id = o.id
  WHERE e.event = 'offer received'
),
rf AS (
  SELECT rec.person, rec.time, rec.offer_id, o.reward,
         rec.time + CAST(floor(24 * o.duration) AS BIGINT) AS expected_finish,
         (SELECT min(e.time) FROM ev e
          WHERE e.event = 'offer completed' AND e.person = rec.person AND e.offer_id = rec.offer_id
            AND e.time BETWEEN rec.time AND rec.time + CAST(floor(24 * o.duration) AS BIGINT)) AS completion_time
  FROM rec JOIN offers o ON rec.offer_id = o.id
),
fin AS (
  SELECT person, time, offer_id, reward, expected_finish,
         CASE WHEN completion_time IS NULL THEN 0 ELSE 1 END AS completed,
         coalesce(completion_time, expected_finish) AS finish
  FROM rf
),
att AS (
  SELECT fin.*,
    (SELECT min(e.time) FROM ev e WHERE e.event = 'offer viewed' AND e.person = fin.person
       AND e.time BETWEEN fin.time AND fin.finish) AS view_time,
    (SELECT min(e.time) FROM ev e WHERE e.event = 'offer viewed' AND e.person = fin.person
       AND e.offer_id = fin.offer_id AND e.time BETWEEN fin.time AND fin.finish) AS view_time_same,
    CAST(CASE WHEN completed = 1 THEN reward ELSE 0 END AS DECIMAL(18,2)) AS actual_reward,
    CAST(coalesce((SELECT sum(CAST(e.amount AS DECIMAL(18,2))) FROM ev e
       WHERE e.event = 'transaction' AND e.person = fin.person
         AND e.time BETWEEN fin.time AND fin.finish), 0) AS DECIMAL(18,2)) AS spent_until_complete,
    CAST(coalesce((SELECT sum(CAST(e.amount AS DECIMAL(18,2))) FROM ev e
       WHERE e.event = 'transaction' AND e.person = fin.person
         AND e.time BETWEEN fin.time AND fin.expected_finish), 0) AS DECIMAL(18,2)) AS spent_in_duration,
    CAST(coalesce((SELECT sum(CAST(e.amount AS DECIMAL(18,2))) FROM ev e
       WHERE e.event = 'transaction' AND e.person = fin.person
         AND e.time > fin.time AND e.time <= fin.time + 240), 0) AS DECIMAL(18,2)) AS spent_10_days
  FROM fin
),
outcomes AS (
  SELECT att.person, att.time, att.offer_id,
         p.age, p.became_member_on, p.gender, p.income,
         CAST(coalesce(p.missing_demographics, 1) AS INTEGER) AS missing_demographics, p.member_epoch_days,
         o.difficulty, o.duration, o.offer_type, o.reward AS reward_t,
         o.channel_email, o.channel_mobile, o.channel_sms, o.channel_social, o.channel_web,
         att.completed, att.expected_finish, att.finish,
         CASE WHEN view_time IS NOT NULL THEN completed ELSE 0 END AS success,
         att.view_time,
         CASE WHEN view_time IS NOT NULL THEN 1 ELSE 0 END AS viewed,
         att.view_time_same,
         CASE WHEN view_time_same IS NOT NULL THEN 1 ELSE 0 END AS viewed_same,
         CASE WHEN view_time_same IS NOT NULL THEN completed ELSE 0 END AS success_same,
         att.actual_reward,
         CAST(att.spent_in_duration - att.actual_reward AS DECIMAL(18,2)) AS profit_in_duration,
         CAST(att.spent_until_complete - att.actual_reward AS DECIMAL(18,2)) AS profit_until_complete,
         att.spent_in_duration, att.spent_until_complete,
         att.spent_10_days,
         CAST(att.spent_10_days - att.actual_reward AS DECIMAL(18,2)) AS profit_10_days
  FROM att JOIN offers o ON att.offer_id = o.id
  LEFT JOIN people p ON p.id = att.person
)
"""

WITH_BASE = "WITH " + BASE_CTES

OUTCOME_COLUMNS_SQL = """
  person, time, offer_id, age, became_member_on, gender, income, missing_demographics, member_epoch_days,
  difficulty, duration, offer_type, reward_t, channel_email, channel_mobile, channel_sms, channel_social,
  channel_web, completed, expected_finish, finish, success, view_time, viewed, actual_reward,
  profit_in_duration, profit_until_complete, spent_in_duration, spent_until_complete
"""

OFFER_OUTCOMES_SQL = WITH_BASE + "SELECT " + OUTCOME_COLUMNS_SQL + " FROM outcomes"


def offer_outcomes(spark: SparkSession, data_dir: str, view_match: str = "any") -> DataFrame:
    """The outcome table, written partitioned by receipt hour and read back.

    Receipts whose offer id is missing or not in the catalogue are left out; their counts are logged.
    """
    b = Build(spark, data_dir)
    dropped = attribution.dropped_receipts(b.events, b.catalogue).first()
    log.info("receipts left out: %d without offer id, %d with an unknown offer id",
             dropped["missing_offer_id"], dropped["unknown_offer_id"])
    out = b.outcomes(view_match)
    path = work_dir(spark, "offer-outcomes")
    store.write_partitioned(out, path, ["time"])
    return store.read_stored(spark, path, out)


OFFER_OUTCOMES_SAME_OFFER_SQL = WITH_BASE + """
SELECT person, time, offer_id, completed, expected_finish, finish, viewed_same AS viewed,
       view_time_same AS view_time, success_same AS success
FROM outcomes
"""


def offer_outcomes_same_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome funnel columns under the same-offer view rule: only a view of the offer received counts."""
    a = Build(spark, data_dir).attributed
    return a.select("person", "time", "offer_id", "completed", "expected_finish", "finish",
                    F.col("viewed_same").alias("viewed"), F.col("view_time_same").alias("view_time"),
                    F.col("success_same").alias("success"))


ATTRIBUTE_COMPLETION_SQL = WITH_BASE + """
SELECT person, time, offer_id, expected_finish, completed, finish FROM outcomes
"""


def attribute_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and when each receipt's offer was completed before it expired."""
    a = Build(spark, data_dir).attributed
    return a.select("person", "time", "offer_id", "expected_finish", "completed", "finish")


ATTRIBUTE_VIEW_SQL = WITH_BASE + """
SELECT person, time, offer_id, viewed, view_time, success FROM outcomes
"""


def attribute_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first view by the customer, of any offer, between receipt and finish."""
    a = Build(spark, data_dir).attributed
    return a.select("person", "time", "offer_id", "viewed", "view_time", "success")


ATTRIBUTE_SPEND_SQL = WITH_BASE + """
SELECT person, time, offer_id, actual_reward, spent_until_complete, spent_in_duration,
       profit_until_complete, profit_in_duration
FROM outcomes
"""


def attribute_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend while each offer ran, the reward paid, and the profit after it."""
    a = Build(spark, data_dir).attributed
    return a.select("person", "time", "offer_id", "actual_reward", "spent_until_complete", "spent_in_duration",
                    "profit_until_complete", "profit_in_duration")


FORWARD_SPEND_SQL = WITH_BASE + """
SELECT person, time, offer_id, spent_10_days, profit_10_days FROM outcomes
"""


def forward_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and profit in the ten days after each receipt, the receipt hour itself excluded."""
    return Build(spark, data_dir).forward


ENRICH_EVENTS_SQL = "WITH " + BASE_CTES + """
SELECT e.person, e.event, e.time, e.offer_id, e.amount, e.reward,
       p.age, p.gender, p.income, p.became_member_on,
       CAST(coalesce(p.missing_demographics, 1) AS INTEGER) AS missing_demographics, p.member_epoch_days,
       o.offer_type, o.difficulty, o.duration, o.reward AS reward_t,
       o.channel_email, o.channel_mobile, o.channel_sms, o.channel_social, o.channel_web
FROM ev e
LEFT JOIN people p ON p.id = e.person
LEFT JOIN offers o ON o.id = e.offer_id
"""


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preprocessed event table: every event with its customer and offer attached."""
    b = Build(spark, data_dir)
    return prepare.enrich_events(b.tables.transcript, b.tables.profile, b.catalogue)


CLEAN_PROFILE_SQL = "WITH " + BASE_CTES + """
SELECT id, gender, age, income, became_member_on, missing_demographics, member_epoch_days FROM people
"""


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles with unknown age as null, the parsed join date and the missing flag."""
    return Build(spark, data_dir).people


CHANNEL_FLAGS_SQL = "WITH " + BASE_CTES + """
SELECT id, offer_type, reward, difficulty, duration,
       channel_email, channel_mobile, channel_sms, channel_social, channel_web
FROM offers
"""


def channel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with one 0/1 column per channel found in it."""
    return Build(spark, data_dir).catalogue.offers


SPLIT_EVENTS_SQL = "WITH " + BASE_CTES + """
, kinds AS (
  SELECT * FROM (VALUES ('offer received'), ('offer viewed'), ('offer completed'), ('transaction')) k(event)
)
SELECT k.event,
       CAST(count(e.event) AS BIGINT) AS n_rows,
       CAST(count(e.offer_id) AS BIGINT) AS n_with_offer,
       CAST(coalesce(sum(CAST(e.amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS amount_sum
FROM kinds k LEFT JOIN ev e ON e.event = k.event
GROUP BY k.event
"""


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the log's four exact kinds; other kinds are in none of them."""
    return prepare.split_counts(Build(spark, data_dir).events)


UNWRAP_PAYLOAD_SQL = "WITH " + BASE_CTES + """
SELECT person, event, time, offer_id, amount, reward FROM ev
"""


def unwrap_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event payload flattened into columns, the spaced offer-id spelling winning."""
    return Build(spark, data_dir).events
