"""Report queries: funnels, frequencies, distributions, spend series, send cadence and customer summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import TRANSACTION
from offerlens.functions import columns as C
from offerlens.operators import attribution, profiling, series
from offerlens.plans.context import Build
from offerlens.plans.outcomes import BASE_CTES, WITH_BASE

OFFER_FUNNEL_SQL = WITH_BASE + """
SELECT offer_type, CAST(count(*) AS BIGINT) AS sent, CAST(sum(viewed) AS BIGINT) AS viewed,
       CAST(sum(completed) AS BIGINT) AS completed, CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(profit_in_duration) AS DECIMAL(18,2)) AS profit,
       CAST(sum(viewed_same) AS BIGINT) AS viewed_same_offer, CAST(sum(success_same) AS BIGINT) AS success_same_offer,
       round(sum(viewed) / count(*), 6) AS view_rate, round(sum(success) / count(*), 6) AS success_rate
FROM outcomes GROUP BY offer_type
"""


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer type: offers sent, viewed, completed, successful and their profit, under both view rules."""
    return profiling.offer_funnel(Build(spark, data_dir).outcomes(extra=("viewed_same", "success_same")))


# The channel names are those of the catalogue in the tables this SQL is checked on.
CAMPAIGN_RESPONSE_BY_CHANNEL_SQL = WITH_BASE + """
, used AS (
  SELECT time, viewed, success, 'email' AS channel FROM outcomes WHERE channel_email = 1
  UNION ALL SELECT time, viewed, success, 'mobile' FROM outcomes WHERE channel_mobile = 1
  UNION ALL SELECT time, viewed, success, 'sms' FROM outcomes WHERE channel_sms = 1
  UNION ALL SELECT time, viewed, success, 'social' FROM outcomes WHERE channel_social = 1
  UNION ALL SELECT time, viewed, success, 'web' FROM outcomes WHERE channel_web = 1
)
SELECT CAST(time AS BIGINT) AS time, channel, CAST(count(*) AS BIGINT) AS sent, CAST(sum(viewed) AS BIGINT) AS viewed,
       CAST(sum(success) AS BIGINT) AS success, round(sum(viewed) / count(*), 6) AS view_rate,
       round(sum(success) / count(*), 6) AS success_rate
FROM used GROUP BY time, channel
"""


def campaign_response_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign hour and channel: offers sent through the channel, viewed and successful, with rates.

    A channel plan compares these rates across channels and campaigns; an offer sent through several channels
    counts for each of them.
    """
    b = Build(spark, data_dir)
    return profiling.channel_response(b.outcomes(), b.catalogue.channels)


SPEND_BY_OFFER_SQL = WITH_BASE + """
SELECT 'offer' AS level, offer_type, offer_id, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(spent_10_days) AS DECIMAL(18,2)) AS total, round(sum(spent_10_days) / count(*), 4) AS mean
FROM outcomes GROUP BY offer_type, offer_id
UNION ALL
SELECT 'type', offer_type, NULL, CAST(count(*) AS BIGINT), CAST(sum(spent_10_days) AS DECIMAL(18,2)),
       round(sum(spent_10_days) / count(*), 4)
FROM outcomes GROUP BY offer_type
"""


def spend_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-day spend per offer and per offer type: rows, total and mean."""
    b = Build(spark, data_dir)
    return profiling.spend_by_offer(b.forward, b.catalogue.small())


OFFER_LIFT_SQL = WITH_BASE + """
, c AS (
  SELECT offer_id, time, count(*) FILTER (WHERE viewed = 1) AS c1, count(*) FILTER (WHERE viewed = 0) AS c0,
         avg(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE viewed = 1)
           - avg(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE viewed = 0) AS difference,
         var_samp(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE viewed = 1) AS v1,
         var_samp(CAST(profit_10_days AS DOUBLE)) FILTER (WHERE viewed = 0) AS v0
  FROM outcomes GROUP BY offer_id, time
),
w AS (SELECT *, c1 / sum(c1) OVER (PARTITION BY offer_id) AS weight FROM c WHERE c1 > 0 AND c0 > 0)
SELECT p.id AS offer_id, CAST(coalesce(sum(c1), 0) AS BIGINT) AS n_seen, CAST(coalesce(sum(c0), 0) AS BIGINT) AS n_unseen,
       count(w.time) AS n_campaigns, sum(weight * difference) AS lift,
       CASE WHEN min(least(c1, c0)) > 1 THEN sqrt(sum(weight * weight * (v1 / c1 + v0 / c0))) END AS std_error
FROM portfolio p LEFT JOIN w ON w.offer_id = p.id GROUP BY p.id
"""


def offer_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an offer pays: ten-day profit of customers who saw it against those who got it unseen, compared campaign
    by campaign."""
    b = Build(spark, data_dir)
    _, profit = attribution.forward_names(b.forward_hours)
    return profiling.offer_lift(b.outcomes_with_forward(), b.catalogue.offers, profit)


NULL_PROFILE_SQL = "WITH " + BASE_CTES + """
, z AS (
  SELECT CAST(id IS NULL AS INT) AS z_id, CAST(gender IS NULL AS INT) AS z_gender, CAST(age IS NULL AS INT) AS z_age,
         CAST(income IS NULL AS INT) AS z_income, CAST(became_member_on IS NULL AS INT) AS z_date
  FROM people
),
tot AS (SELECT count(*) AS n FROM z)
SELECT 'column' AS kind, name, n_null, round(n_null / (SELECT n FROM tot), 6) AS share FROM (
  SELECT 'id' AS name, CAST(sum(z_id) AS BIGINT) AS n_null FROM z
  UNION ALL SELECT 'gender', CAST(sum(z_gender) AS BIGINT) FROM z
  UNION ALL SELECT 'age', CAST(sum(z_age) AS BIGINT) FROM z
  UNION ALL SELECT 'income', CAST(sum(z_income) AS BIGINT) FROM z
  UNION ALL SELECT 'became_member_on', CAST(sum(z_date) AS BIGINT) FROM z
)
UNION ALL
SELECT 'row', CAST(k AS VARCHAR), CAST(count(*) AS BIGINT), round(count(*) / (SELECT n FROM tot), 6)
FROM (SELECT z_id + z_gender + z_age + z_income + z_date AS k FROM z) GROUP BY k
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and shares per column of the cleaned profiles, and rows per number of nulls."""
    return profiling.null_profile(Build(spark, data_dir).people)


VALUE_COUNTS_SQL = "WITH " + BASE_CTES + """
SELECT 'event' AS "column", event AS value, CAST(count(*) AS BIGINT) AS n FROM ev GROUP BY event
UNION ALL SELECT 'offer_id', offer_id, CAST(count(*) AS BIGINT) FROM ev GROUP BY offer_id
UNION ALL SELECT 'gender', gender, CAST(count(*) AS BIGINT) FROM profile GROUP BY gender
UNION ALL SELECT 'campaign', CAST(time AS VARCHAR), CAST(count(*) AS BIGINT) FROM ev
  WHERE event = 'offer received' GROUP BY time
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of event kinds, offer ids, genders and campaign sizes, nulls as their own value."""
    b = Build(spark, data_dir)
    return profiling.value_counts(b.events, b.tables.profile)


DISTINCT_COUNTS_SQL = "WITH " + BASE_CTES + """
SELECT 'persons' AS measure, CAST(count(DISTINCT person) AS BIGINT) AS n FROM ev
UNION ALL SELECT 'receivers', CAST(count(DISTINCT person) AS BIGINT) FROM ev WHERE event = 'offer received'
UNION ALL SELECT 'offers', CAST(count(DISTINCT offer_id) AS BIGINT) FROM ev
UNION ALL SELECT 'hours', CAST(count(DISTINCT time) AS BIGINT) FROM ev
UNION ALL SELECT 'campaign_hours', CAST(count(DISTINCT time) AS BIGINT) FROM ev WHERE event = 'offer received'
UNION ALL SELECT 'profiles', CAST(count(DISTINCT id) AS BIGINT) FROM profile
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct customers, receivers, offers, hours, campaign hours and profiles."""
    b = Build(spark, data_dir)
    return profiling.distinct_counts(b.events, b.tables.profile)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per hour and event kind (HyperLogLog++), for dashboards at scale."""
    return profiling.approx_distinct_counts(Build(spark, data_dir).tables.transcript)


DESCRIBE_COLUMNS = ["age", "income", "member_epoch_days", "spent_in_duration", "profit_in_duration",
                    "spent_until_complete"]

DESCRIBE_COLUMNS_SQL = WITH_BASE + "\n UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp(CAST({c} AS DOUBLE)) END AS std, min(CAST({c} AS DOUBLE)) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, max(CAST({c} AS DOUBLE)) AS max FROM outcomes"""
    for c in DESCRIBE_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min, quartiles and max of numeric outcome columns."""
    return profiling.describe_columns(Build(spark, data_dir).outcomes(), DESCRIBE_COLUMNS)


HISTOGRAM_SQL = "WITH " + BASE_CTES + """
, vals AS (
  SELECT 'age' AS "column", age AS x FROM people WHERE age IS NOT NULL
  UNION ALL SELECT 'income', income FROM profile WHERE income IS NOT NULL
  UNION ALL SELECT 'amount', amount FROM ev WHERE event = 'transaction' AND amount IS NOT NULL
),
r AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM vals GROUP BY "column"),
b AS (
  SELECT v."column", CASE WHEN r.hi = r.lo THEN 1
           ELSE least(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / 30.0)) AS INTEGER) + 1, 30) END AS bin
  FROM vals v JOIN r USING ("column")
),
grid AS (SELECT r."column", r.lo, r.hi, g.bin FROM r CROSS JOIN (SELECT range AS bin FROM range(1, 31)) g)
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 30.0 AS lo,
       g.lo + g.bin * (g.hi - g.lo) / 30.0 AS hi, CAST(count(b.bin) AS BIGINT) AS n
FROM grid g LEFT JOIN b ON b."column" = g."column" AND b.bin = g.bin
GROUP BY g."column", g.bin, g.lo, g.hi
"""


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of customer age, income and transaction amount."""
    b = Build(spark, data_dir)
    values = (b.people.select(F.lit("age").alias("column"), F.col("age").alias("x"))
              .unionByName(b.tables.profile.select(F.lit("income").alias("column"),
                                                   F.col("income").cast("double").alias("x")))
              .unionByName(b.events.filter(F.col("event") == F.lit(TRANSACTION))
                           .select(F.lit("amount").alias("column"), F.col("amount").alias("x"))))
    return profiling.histogram(values, bins)


def density_estimate(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ten-day profit on an even grid of 200 points."""
    b = Build(spark, data_dir)
    return profiling.density_estimate(b.forward.select(F.col("profit_10_days").alias("x")), points)


EVENT_VOLUME_SQL = "WITH " + BASE_CTES + """
SELECT time, CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS amount,
       CASE WHEN time IN (SELECT time FROM ev WHERE event = 'offer received') THEN 1 ELSE 0 END AS campaign
FROM ev WHERE event = 'transaction' GROUP BY time
"""


def event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and spend per hour, with campaign hours marked."""
    return series.event_volume(Build(spark, data_dir).events)


SPEND_SERIES_SQL = "WITH " + BASE_CTES + """
, tx AS (SELECT person, time, CAST(amount AS DECIMAL(18,2)) AS amount FROM ev
         WHERE event = 'transaction' AND amount IS NOT NULL),
np AS (SELECT count(DISTINCT person) AS n FROM transcript)
SELECT 'cell' AS kind, person, time, CAST(sum(amount) AS DECIMAL(18,2)) AS spend, CAST(NULL AS DOUBLE) AS mean
FROM tx GROUP BY person, time
UNION ALL
SELECT 'person', person, NULL, CAST(sum(amount) AS DECIMAL(18,2)), NULL FROM tx GROUP BY person
UNION ALL
SELECT 'hour', NULL, time, CAST(sum(amount) AS DECIMAL(18,2)), round(CAST(sum(amount) AS DOUBLE) / (SELECT n FROM np), 6)
FROM tx GROUP BY time
"""


def spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer and hour, per customer, and per hour with its mean over all customers."""
    return series.spend_series(Build(spark, data_dir).events)


CUMULATIVE_SPEND_SQL = "WITH " + BASE_CTES + """
, tx AS (SELECT person, time, CAST(amount AS DECIMAL(18,2)) AS amount FROM ev
         WHERE event = 'transaction' AND amount IS NOT NULL),
np AS (SELECT count(DISTINCT person) AS n FROM transcript),
hours AS (SELECT DISTINCT time AS hour FROM tx),
buyers AS (SELECT DISTINCT person FROM tx),
run AS (
  SELECT b.person, h.hour,
         CAST(coalesce((SELECT sum(amount) FROM tx WHERE tx.person = b.person AND tx.time <= h.hour), 0)
              AS DECIMAL(18,2)) AS running
  FROM buyers b CROSS JOIN hours h
)
SELECT person, hour, running,
       round(CAST(sum(running) OVER (PARTITION BY hour) AS DOUBLE) / (SELECT n FROM np), 6) AS avg_running
FROM run
"""


def cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend per customer at every transaction hour, and its average over all customers."""
    return series.cumulative_spend(Build(spark, data_dir).events)


SEND_GAPS_SQL = """
WITH s AS (SELECT DISTINCT person, time FROM transcript WHERE event = 'offer received'),
g AS (SELECT time - lag(time) OVER (PARTITION BY person ORDER BY time) AS gap_hours FROM s)
SELECT gap_hours, CAST(count(*) AS BIGINT) AS n FROM g WHERE gap_hours IS NOT NULL GROUP BY gap_hours
"""


def send_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between each customer's consecutive offers, and how often each gap occurs."""
    return series.send_gaps(Build(spark, data_dir).events)


SEND_SEQUENCE_SQL = "WITH " + BASE_CTES + """
, s AS (SELECT DISTINCT person, time, offer_id FROM ev WHERE event = 'offer received' AND offer_id IS NOT NULL)
SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY time, offer_id) AS INTEGER) AS ordinal,
       time, offer_id
FROM s
"""


def send_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time of each customer's first, second, ... offer."""
    return series.send_sequence(Build(spark, data_dir).events)


CAMPAIGN_CALENDAR_SQL = """
WITH s AS (SELECT time, count(*) AS n_sent FROM transcript WHERE event = 'offer received' GROUP BY time)
SELECT time, CAST(n_sent AS BIGINT) AS n_sent, time - lag(time) OVER (ORDER BY time) AS gap_hours,
       (time - lag(time) OVER (ORDER BY time)) / 24.0 AS gap_days
FROM s
"""


def campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct send hours, their size and the gap to the previous send."""
    return series.campaign_calendar(Build(spark, data_dir).events)


TOP_SPENDERS_SQL = "WITH " + BASE_CTES + """
, s AS (SELECT person, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend, count(*) AS n_transactions
        FROM ev WHERE event = 'transaction' AND amount IS NOT NULL GROUP BY person),
t AS (SELECT *, row_number() OVER (ORDER BY spend DESC, person ASC) AS rank FROM s)
SELECT CAST(t.rank AS INTEGER) AS rank, t.person, t.spend, CAST(t.n_transactions AS BIGINT) AS n_transactions,
       p.age, p.gender, p.income
FROM t LEFT JOIN people p ON p.id = t.person WHERE t.rank <= 10
"""


def top_spenders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The customers with the largest total spend, with their demographics."""
    b = Build(spark, data_dir)
    return profiling.top_spenders(b.events, b.people, n)


MEMBER_DATE_FEATURES_SQL = """
WITH d AS (SELECT id, CAST(try_strptime(became_member_on, '%Y%m%d') AS DATE) AS dt FROM profile)
SELECT id, dt AS became_member_on, CAST(dt - DATE '1970-01-01' AS INTEGER) AS member_epoch_days,
       CAST(day(dt) AS INTEGER) AS member_day, CAST(isodow(dt) - 1 AS INTEGER) AS member_weekday,
       CAST(year(dt) AS INTEGER) AS member_year, CAST(month(dt) AS INTEGER) AS member_month
FROM d
"""


def member_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each customer's join date (weekday 0 is Monday)."""
    profile = Build(spark, data_dir).tables.profile
    return C.date_features(profile.select("id", C.member_date("became_member_on").alias("became_member_on")),
                           "became_member_on")


GENDER_CODES_SQL = """
SELECT id, gender,
       CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 WHEN 'O' THEN 2 END AS gender_code,
       CASE gender WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' WHEN 'O' THEN 'O' END AS decoded
FROM profile
"""


def gender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender encoded as 0, 1, 2 and decoded back; nulls and unknown text stay null."""
    profile = Build(spark, data_dir).tables.profile
    coded = profile.select("id", "gender", C.gender_code("gender").alias("gender_code"))
    return coded.withColumn("decoded", C.gender_letter("gender_code"))


CUSTOMER_VALUE_SQL = WITH_BASE + """
, sp AS (SELECT person, sum(CASE WHEN event = 'transaction' THEN CAST(amount AS DECIMAL(18,2)) END) AS spend
         FROM ev GROUP BY person),
oc AS (SELECT person, count(*) AS n_received, sum(viewed) AS n_viewed, sum(success) AS n_success,
              sum(actual_reward) AS rewards FROM outcomes GROUP BY person)
SELECT sp.person, CAST(coalesce(n_received, 0) AS BIGINT) AS n_received,
       CAST(coalesce(n_viewed, 0) AS BIGINT) AS n_viewed, CAST(coalesce(n_success, 0) AS BIGINT) AS n_success,
       CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend, CAST(coalesce(rewards, 0) AS DECIMAL(18,2)) AS rewards,
       CAST(coalesce(spend, 0) - coalesce(rewards, 0) AS DECIMAL(18,2)) AS net
FROM sp LEFT JOIN oc ON oc.person = sp.person
"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: offers received, viewed and successful, total spend, rewards paid and the net."""
    b = Build(spark, data_dir)
    return profiling.customer_value(b.events, b.outcomes())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of transaction amounts, for fast reporting at scale."""
    b = Build(spark, data_dir)
    amounts = b.events.filter((F.col("event") == F.lit(TRANSACTION)) & F.col("amount").isNotNull()) \
        .select(F.col("amount").alias("x"))
    return profiling.approx_quantiles(amounts)
