"""Queries on what offers bring in, the plan of a controlled experiment, and checks of the event log before the build."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from offerlens.config import LOG_END, SEED
from offerlens.operators import attribution, effects, log_checks
from offerlens.plans.context import Build
from offerlens.plans.outcomes import WITH_BASE
from offerlens.session import work_dir
from offerlens.sources import store

log = logging.getLogger(__name__)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    log.info("%s: %s", name, path)
    return store.write_table(df, path)


EVENT_LOG_CHECKS_SQL = """
WITH r AS (
  SELECT person, event, time, value.amount AS amount, value."offer id" AS a, value.offer_id AS b,
         coalesce(value."offer id", value.offer_id) AS offer_id,
         event IN ('offer received', 'offer viewed', 'offer completed') AS of_offer,
         row_number() OVER (PARTITION BY person, event, time, value."offer id", value.offer_id, value.amount,
                            value.reward) AS copy
  FROM transcript
),
f AS (
  SELECT 'unknown_kind' AS c, person FROM r WHERE NOT of_offer AND event <> 'transaction'
  UNION ALL SELECT 'repeated', person FROM r WHERE copy > 1
  UNION ALL SELECT 'no_profile', person FROM r WHERE person NOT IN (SELECT id FROM profile)
  UNION ALL SELECT 'no_amount', person FROM r WHERE event = 'transaction' AND amount IS NULL
  UNION ALL SELECT 'no_offer_id', person FROM r WHERE of_offer AND offer_id IS NULL
  UNION ALL SELECT 'two_offer_ids', person FROM r WHERE of_offer AND a <> b
  UNION ALL SELECT 'unknown_offer', person FROM r WHERE of_offer AND offer_id NOT IN (SELECT id FROM portfolio)
  UNION ALL SELECT 'view_unsent', person FROM r JOIN portfolio p ON p.id = r.offer_id
    WHERE event = 'offer viewed' AND NOT EXISTS (
      SELECT 1 FROM r s WHERE s.event = 'offer received' AND s.person = r.person AND s.offer_id = r.offer_id
        AND s.time <= r.time)
  UNION ALL SELECT 'completion_invalid', person FROM r JOIN portfolio p ON p.id = r.offer_id
    WHERE event = 'offer completed' AND NOT EXISTS (
      SELECT 1 FROM r s WHERE s.event = 'offer received' AND s.person = r.person AND s.offer_id = r.offer_id
        AND s.time <= r.time AND r.time <= s.time + 24 * p.duration)
),
names AS (SELECT unnest(['unknown_kind', 'repeated', 'no_profile', 'no_amount', 'no_offer_id', 'two_offer_ids',
                         'unknown_offer', 'view_unsent', 'completion_invalid']) AS c)
SELECT names.c AS "check", count(f.c) AS n_rows, count(DISTINCT f.person) AS n_persons
FROM names LEFT JOIN f ON f.c = names.c GROUP BY names.c
"""


def event_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows and customers of the event log break each rule that attribution relies on. The failing rows are
    written with the checks that they fail."""
    b = Build(spark, data_dir)
    failing = log_checks.failing_rows(b.tables.transcript, b.tables.profile, b.catalogue)
    return log_checks.count_failures(_written(failing, "failing-events"))


REVENUE_ATTRIBUTION_SQL = WITH_BASE + """
, bought AS (
  SELECT person, time, count(*) AS purchases, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
  FROM ev WHERE event = 'transaction' AND amount IS NOT NULL GROUP BY person, time
),
claims AS (
  SELECT b.person, b.time, a.offer_id, a.time AS sent_time, row_number() OVER (
           PARTITION BY b.person, b.time ORDER BY a.view_time_same DESC, a.time DESC, a.offer_id) AS place
  FROM bought b JOIN att a ON a.person = b.person AND b.time BETWEEN a.view_time_same AND a.finish
)
SELECT b.person, b.time, coalesce(c.offer_id, 'no_offer') AS offer_id, c.sent_time, b.purchases, b.spend
FROM bought b LEFT JOIN claims c ON c.person = b.person AND c.time = b.time AND c.place = 1
"""


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's purchases per hour, credited to the one offer that the customer saw last. Revenue per offer is
    written beside it and adds up to all revenue."""
    b = Build(spark, data_dir)
    credited = _written(effects.credit_purchases(b.events, b.attributed), "credited-purchases")
    _written(effects.revenue_per_offer(credited), "revenue-per-offer")
    return credited


OFFER_RESPONSE_CURVE_SQL = WITH_BASE + """
, days AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS day),
spent AS (
  SELECT a.offer_id, d.day, a.view_time IS NOT NULL AS seen,
         coalesce((SELECT sum(CAST(e.amount AS DECIMAL(18,2))) FROM ev e
                   WHERE e.event = 'transaction' AND e.person = a.person
                     AND e.time > a.time + 24 * (d.day - 1) AND e.time <= a.time + 24 * d.day), 0) AS spend
  FROM att a JOIN days d ON a.time + 24 * d.day <= 714
)
SELECT p.id AS offer_id, d.day, count(*) FILTER (WHERE s.seen) AS n_seen, count(*) FILTER (WHERE NOT s.seen) AS n_unseen,
       CAST(avg(s.spend) FILTER (WHERE s.seen) AS DOUBLE) AS mean_seen,
       CAST(avg(s.spend) FILTER (WHERE NOT s.seen) AS DOUBLE) AS mean_unseen
FROM portfolio p CROSS JOIN days d LEFT JOIN spent s ON s.offer_id = p.id AND s.day = d.day
GROUP BY p.id, d.day
"""


def offer_response_curve(spark: SparkSession, data_dir: str, log_end: int = LOG_END) -> DataFrame:
    """How long an offer's effect lasts: mean spend on each of the ten days after it arrives, for customers who saw it and
    those who didn't. Days that end after ``log_end`` don't count."""
    b = Build(spark, data_dir)
    receipts = store.write_table(b.attributed.select(*attribution.KEY, "viewed"), work_dir(spark, "viewed-receipts"))
    return effects.response_curve(b.events, receipts, b.catalogue, log_end)


EXPERIMENT_PLAN_SQL = """
WITH s AS (
  SELECT p.id AS person, CAST(coalesce((
           SELECT sum(CAST(t.value.amount AS DECIMAL(18,2))) FROM transcript t
           WHERE t.person = p.id AND t.event = 'transaction'), 0) AS DECIMAL(18,2)) AS spend
  FROM profile p
),
r AS (SELECT *, row_number() OVER (ORDER BY spend DESC, person) - 1 AS place FROM s),
l AS (SELECT *, place // 2 + 1 AS pair, first_value(person) OVER (PARTITION BY place // 2 ORDER BY place) AS leader FROM r)
SELECT person, spend, pair, CASE WHEN
    (CAST(('0x' || substr(md5('2018|arm|' || leader), 1, 13)) AS UBIGINT) / 4503599627370496.0 < 0.5) = (place % 2 = 0)
  THEN 'new' ELSE 'old' END AS arm
FROM l
"""


def experiment_plan(spark: SparkSession, data_dir: str, seed: int = SEED, power: float = 0.8) -> DataFrame:
    """Two comparable arms of all customers, for a controlled test of the new way of choosing offers. The smallest
    difference in mean ten-day profit that the test can detect is written beside it."""
    b = Build(spark, data_dir)
    arms = _written(effects.paired_arms(b.people, b.events, seed), "experiment-arms")
    _, profit = attribution.forward_names(b.forward_hours)
    _written(effects.detectable_difference(arms, b.forward, profit, power), "detectable-difference")
    return arms
