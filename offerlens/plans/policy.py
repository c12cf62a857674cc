"""Queries of the next-best-offer policy: candidates, expected profit, what-if scores, the choice and its replay.

The default scorer is the group-mean scorer fitted on the profit model's training rows; test rows are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import SEED
from offerlens.operators import policy as P
from offerlens.plans.context import Build
from offerlens.plans.datasets import PROFIT_CTE, profit_table
from offerlens.plans.outcomes import BASE_CTES
from offerlens.session import work_dir
from offerlens.sources import store

CANDIDATE_OFFERS_SQL = "WITH " + BASE_CTES + """
, c AS (
  SELECT id, offer_type, reward, difficulty, duration, channel_email, channel_mobile, channel_sms, channel_social,
         channel_web, 0 AS last FROM offers
  UNION ALL SELECT 'no_offer', 'no_offer', 0, 0, 0.0, 0, 0, 0, 0, 0, 1
)
SELECT id, offer_type, reward, difficulty, duration, channel_email, channel_mobile, channel_sms, channel_social,
       channel_web, CAST(row_number() OVER (ORDER BY last, id) AS INTEGER) AS position
FROM c
"""


def candidate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue plus a no-offer candidate whose numbers are zero, numbered by id with no-offer last."""
    cat = Build(spark, data_dir).catalogue
    return P.candidate_offers(cat.offers, cat.channel_columns)


# The group-mean scorer in SQL: view rates by offer as sent and band, profits by offer as seen and band.
SCORER_CTE = PROFIT_CTE + """
, pb AS (SELECT *, coalesce(CAST(floor(income / 20000) AS VARCHAR), 'null') AS band FROM profit),
tr AS (SELECT * FROM pb WHERE split = 'train'),
te AS (SELECT * FROM pb WHERE split = 'test'),
p_band AS (SELECT sent_offer_id AS o, band, avg(viewed) AS v FROM tr GROUP BY ALL),
p_all AS (SELECT sent_offer_id AS o, avg(viewed) AS v FROM tr GROUP BY ALL),
g_band AS (SELECT offer_id AS o, band, avg(CAST(profit_10_days AS DOUBLE)) AS v FROM tr GROUP BY ALL),
g_all AS (SELECT offer_id AS o, avg(CAST(profit_10_days AS DOUBLE)) AS v FROM tr GROUP BY ALL),
cand AS (SELECT id AS c FROM portfolio UNION ALL SELECT 'no_offer'),
pos AS (SELECT c, row_number() OVER (ORDER BY CASE WHEN c = 'no_offer' THEN 1 ELSE 0 END, c) AS position FROM cand),
gn AS (
  SELECT te.person, te.time, te.sent_offer_id, te.band,
         coalesce(gb.v, ga.v, 0.0) AS g_none
  FROM te LEFT JOIN g_band gb ON gb.o = 'no_offer' AND gb.band = te.band
  LEFT JOIN g_all ga ON ga.o = 'no_offer'
),
sc AS (
  SELECT gn.person, gn.time, gn.sent_offer_id, c.c AS candidate, pos.position,
         coalesce(pb2.v, pa.v, 0.0) AS p, coalesce(gb.v, ga.v, 0.0) AS g, gn.g_none
  FROM gn CROSS JOIN cand c JOIN pos ON pos.c = c.c
  LEFT JOIN p_band pb2 ON pb2.o = c.c AND pb2.band = gn.band
  LEFT JOIN p_all pa ON pa.o = c.c
  LEFT JOIN g_band gb ON gb.o = c.c AND gb.band = gn.band
  LEFT JOIN g_all ga ON ga.o = c.c
),
scores AS (
  SELECT person, time, sent_offer_id, candidate, position,
         CASE WHEN candidate = 'no_offer' THEN g_none ELSE p * g + (1 - p) * g_none END AS expected
  FROM sc
),
chosen AS (
  SELECT person, time, sent_offer_id, candidate AS chosen, expected AS best_expected FROM (
    SELECT *, row_number() OVER (PARTITION BY person, time, sent_offer_id
                                 ORDER BY round(expected, 9) DESC, position) AS k FROM scores) WHERE k = 1
)
"""

EXPECTED_PROFIT_SQL = SCORER_CTE + """
SELECT person, time, sent_offer_id, p AS p_view, g AS profit_offer, g_none AS profit_none,
       p * g + (1 - p) * g_none AS expected
FROM sc WHERE candidate = sent_offer_id
"""


def _scored(b: Build):
    rows = store.write_table(profit_table(b), work_dir(b.spark, "profit-rows"))
    scorer = P.GroupMeanScorer.fit(rows.filter(F.col("split") == "train"))
    test = rows.filter(F.col("split") == "test")
    return test, scorer, P.candidate_offers(b.catalogue.offers, b.catalogue.channel_columns)


def expected_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected ten-day profit of each offer sent: view-weighted profit with the offer, no-offer profit otherwise."""
    test, scorer, _ = _scored(Build(spark, data_dir))
    return P.expected_profit(test, scorer)


SCORE_OFFERS_SQL = SCORER_CTE + """
SELECT person, time, sent_offer_id, candidate, expected FROM scores
"""


def score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if: expected profit of every test row under every candidate offer."""
    test, scorer, candidates = _scored(Build(spark, data_dir))
    return P.score_offers(test, candidates, scorer)


CHOOSE_OFFER_SQL = SCORER_CTE + """
SELECT person, time, sent_offer_id, chosen, best_expected FROM chosen
"""


def chosen_rows(b: Build) -> DataFrame:
    test, scorer, candidates = _scored(b)
    chosen = P.choose_offer(test, candidates, scorer)
    joined = chosen.join(test.select("person", "time", "sent_offer_id", "viewed", "profit_10_days"),
                         ["person", "time", "sent_offer_id"], "inner")
    return store.write_table(joined, work_dir(b.spark, "chosen-rows"))


def choose_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next best offer: the candidate with the highest expected profit for each test row."""
    test, scorer, candidates = _scored(Build(spark, data_dir))
    return P.choose_offer(test, candidates, scorer)


POLICY_MIX_SQL = SCORER_CTE + """
SELECT chosen, CAST(count(*) AS BIGINT) AS n, round(count(*) / (SELECT count(*) FROM chosen), 6) AS share
FROM chosen GROUP BY chosen
UNION ALL
SELECT NULL, CAST(count(*) FILTER (WHERE chosen = sent_offer_id) AS BIGINT),
       round(count(*) FILTER (WHERE chosen = sent_offer_id) / count(*), 6) FROM chosen
"""


def policy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each offer is chosen, and how often the choice equals the offer actually sent."""
    return P.policy_mix(choose_offer(spark, data_dir))


ARMS_CTE = SCORER_CTE + """
, joined AS (SELECT c.*, te.viewed, te.profit_10_days FROM chosen c
             JOIN te USING (person, time, sent_offer_id)),
new AS (SELECT * FROM joined WHERE chosen = sent_offer_id),
old AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY
        CAST(('0x' || substr(md5('2018|' || person || '|' || CAST(time AS VARCHAR) || '|' || sent_offer_id), 1, 13))
             AS UBIGINT) / 4503599627370496.0, person, time, sent_offer_id) - 1 AS rk
    FROM joined) WHERE rk < (SELECT count(*) FROM new)
),
arms AS (SELECT 'new' AS arm, viewed, profit_10_days FROM new UNION ALL SELECT 'old', viewed, profit_10_days FROM old)
"""

POLICY_REPLAY_SQL = ARMS_CTE + """
, k AS (SELECT * FROM (VALUES ('new'), ('old')) v(arm))
SELECT k.arm, CAST(count(a.arm) AS BIGINT) AS n, CAST(coalesce(sum(a.viewed), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(a.profit_10_days), 0) AS DECIMAL(18,2)) AS total,
       avg(CAST(a.profit_10_days AS DOUBLE)) AS mean,
       CASE WHEN count(a.arm) >= 2 THEN stddev_samp(CAST(a.profit_10_days AS DOUBLE)) END AS std
FROM k LEFT JOIN arms a ON a.arm = k.arm GROUP BY k.arm
"""


def policy_replay(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Offline replay: profit where the logged offer matches the policy, against an equal-size seeded sample."""
    return P.policy_replay(P.replay_arms(chosen_rows(Build(spark, data_dir)), seed))


POLICY_SIGNIFICANCE_SQL = ARMS_CTE + """
, s AS (
  SELECT count(*) FILTER (WHERE arm = 'new') AS n1, count(*) FILTER (WHERE arm = 'old') AS n0,
         avg(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE arm = 'new') AS m1,
         avg(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE arm = 'old') AS m0,
         var_pop(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE arm = 'new') AS pv1,
         var_pop(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE arm = 'old') AS pv0,
         var_samp(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE arm = 'new') AS sv1,
         var_samp(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE arm = 'old') AS sv0
  FROM arms
),
e AS (
  SELECT CASE WHEN n1 >= 2 AND n0 >= 2 AND sqrt((n1 * pv1 + n0 * pv0) / (n1 + n0)) > 0
              THEN (m1 - m0) / sqrt((n1 * pv1 + n0 * pv0) / (n1 + n0)) END AS effect_size,
         CASE WHEN n1 >= 2 AND n0 >= 2 AND sqrt(sv1 / n1 + sv0 / n0) > 0
              THEN (m1 - m0) / sqrt(sv1 / n1 + sv0 / n0) END AS z
  FROM s
)
SELECT effect_size, z,
       CASE WHEN z IS NULL THEN NULL ELSE 1 - (CASE WHEN z >= 0 THEN 1 - u ELSE u END) END AS p_value
FROM (
  SELECT effect_size, z,
         exp(-abs(z) * abs(z) / 2) / sqrt(2 * pi()) * (t * (0.319381530 + t * (-0.356563782 + t * (1.781477937
           + t * (-1.821255978 + t * 1.330274429))))) AS u
  FROM (SELECT effect_size, z, 1 / (1 + 0.2316419 * abs(z)) AS t FROM e)
)
"""


def policy_significance(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Whether the policy's mean profit beats the old one's: effect size, z and one-sided p-value."""
    return P.policy_significance(P.replay_arms(chosen_rows(Build(spark, data_dir)), seed))
