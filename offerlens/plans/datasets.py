"""Queries of the model datasets and their splits: success rows, profit rows, folds, holdouts, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import SEED
from offerlens.operators import attribution
from offerlens.operators import datasets as D
from offerlens.operators import profiling, splits
from offerlens.plans.context import Build
from offerlens.plans.outcomes import WITH_BASE
from offerlens.session import work_dir
from offerlens.sources import store

SUCCESS_COLUMNS_SQL = """
  person, time, offer_id, age, gender, income, missing_demographics, member_epoch_days, difficulty, duration,
  offer_type, reward_t, channel_email, channel_mobile, channel_sms, channel_social, channel_web,
  CAST(CASE WHEN offer_type = 'informational' THEN viewed ELSE success END AS INTEGER) AS label,
  CASE WHEN time < 450 THEN 'train' ELSE 'test' END AS split
"""

SUCCESS_DATASET_SQL = WITH_BASE + "SELECT " + SUCCESS_COLUMNS_SQL + " FROM outcomes"

# The success rows as a common table expression, for queries built on top of them.
SUCCESS_CTE = WITH_BASE + ", success AS (SELECT " + SUCCESS_COLUMNS_SQL + " FROM outcomes)"


def success_rows(b: Build, informational_success: bool = True) -> DataFrame:
    return D.success_rows(b.outcomes(), b.catalogue.channel_columns, informational_success=informational_success)


def customer_rows(b: Build) -> DataFrame:
    """The success rows without their label, stored: features and ``split`` need no attribution of the event log."""
    rows = attribution.with_features(_receipt_keys(b), b.people, b.catalogue)
    return store.write_table(splits.time_split(rows.select(*D.KEY, *D.success_features(b.catalogue.channel_columns))),
                             work_dir(b.spark, "customer-rows"))


def _both_sides(rows: DataFrame, name: str) -> DataFrame:
    """Write training and test rows in one pass, each side in a folder of its own, and read them back."""
    path = work_dir(rows.sparkSession, name)
    store.write_partitioned(rows, path, ["split"])
    return store.read_stored(rows.sparkSession, path, rows)


def success_dataset(spark: SparkSession, data_dir: str, informational_success: bool = True) -> DataFrame:
    """Training and test rows of the offer-success model, written as two tables and read back."""
    return _both_sides(success_rows(Build(spark, data_dir), informational_success), "success-dataset")


FILL_COLUMNS_SQL = """
  person, time, offer_id AS sent_offer_id, viewed,
  CASE WHEN viewed = 1 THEN offer_id ELSE 'no_offer' END AS offer_id,
  CASE WHEN viewed = 1 THEN offer_type ELSE 'no_offer' END AS offer_type,
  CASE WHEN viewed = 1 THEN difficulty ELSE 0 END AS difficulty,
  CASE WHEN viewed = 1 THEN duration ELSE 0.0 END AS duration,
  CASE WHEN viewed = 1 THEN reward_t ELSE 0 END AS reward_t,
  CASE WHEN viewed = 1 THEN channel_email ELSE 0 END AS channel_email,
  CASE WHEN viewed = 1 THEN channel_mobile ELSE 0 END AS channel_mobile,
  CASE WHEN viewed = 1 THEN channel_sms ELSE 0 END AS channel_sms,
  CASE WHEN viewed = 1 THEN channel_social ELSE 0 END AS channel_social,
  CASE WHEN viewed = 1 THEN channel_web ELSE 0 END AS channel_web,
  offer_type AS sent_offer_type, difficulty AS sent_difficulty, duration AS sent_duration,
  reward_t AS sent_reward_t, actual_reward
"""

NULL_OFFER_FILL_SQL = WITH_BASE + "SELECT " + FILL_COLUMNS_SQL + " FROM outcomes"

FILL_OUTPUT = ["person", "time", "sent_offer_id", "viewed", "offer_id", "offer_type", "difficulty", "duration",
               "reward_t"]


def null_offer_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer as seen (``no_offer`` when unviewed) next to the offer as sent."""
    b = Build(spark, data_dir)
    ch = b.catalogue.channel_columns
    filled = D.null_offer_fill(b.outcomes(), ch)
    return filled.select(*FILL_OUTPUT, *ch, "sent_offer_type", "sent_difficulty", "sent_duration",
                         "sent_reward_t", "actual_reward")


PROFIT_CTE = WITH_BASE + """
, profit AS (
  SELECT person, time, offer_id AS sent_offer_id,
         CASE WHEN time IN (0, 168) THEN 'train' ELSE 'test' END AS split,
         age, gender, income, missing_demographics, member_epoch_days,
         CASE WHEN viewed = 1 THEN offer_id ELSE 'no_offer' END AS offer_id,
         CASE WHEN viewed = 1 THEN offer_type ELSE 'no_offer' END AS offer_type,
         CASE WHEN viewed = 1 THEN difficulty ELSE 0 END AS difficulty,
         CASE WHEN viewed = 1 THEN duration ELSE 0.0 END AS duration,
         CASE WHEN viewed = 1 THEN reward_t ELSE 0 END AS reward_t,
         offer_type AS sent_offer_type, viewed, profit_10_days,
         difficulty AS sent_difficulty, duration AS sent_duration, reward_t AS sent_reward_t
  FROM outcomes WHERE time IN (0, 168, 408)
)
"""

PROFIT_DATASET_SQL = PROFIT_CTE + "SELECT " + ", ".join(D.PROFIT_COLUMNS) + " FROM profit"


def profit_table(b: Build) -> DataFrame:
    """Profit rows with every column the profit queries use, sent offer columns included."""
    _, profit = attribution.forward_names(b.forward_hours)
    filled = D.null_offer_fill(b.outcomes_with_forward(), b.catalogue.channel_columns, keep=(profit,))
    return D.profit_rows(filled)


def profit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows of the ten-day profit model, written as two tables and read back."""
    return _both_sides(profit_table(Build(spark, data_dir)).select(*D.PROFIT_COLUMNS), "profit-dataset")


VIEW_PROFIT_SPLIT_SQL = PROFIT_CTE + """
SELECT person, time, sent_offer_id, 'seen' AS basis, offer_id, offer_type, difficulty, duration, reward_t,
       age, gender, income, member_epoch_days FROM profit
UNION ALL
SELECT person, time, sent_offer_id, 'sent', sent_offer_id, sent_offer_type, sent_difficulty, sent_duration,
       sent_reward_t, age, gender, income, member_epoch_days FROM profit
"""


def view_profit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two feature views of each profit row: offer as sent (view model) and as seen (profit model)."""
    return D.view_profit_split(profit_table(Build(spark, data_dir)))


COMPLETE_PROFILES_SQL = WITH_BASE + """
SELECT age, gender, income, member_epoch_days, CAST(count(*) AS BIGINT) AS n_rows
FROM outcomes
WHERE time < 450 AND age IS NOT NULL AND gender IS NOT NULL AND income IS NOT NULL AND member_epoch_days IS NOT NULL
GROUP BY age, gender, income, member_epoch_days
"""


def complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete demographic tuples of training receipts, the input to segmentation."""
    return D.complete_profiles(Build(spark, data_dir).receivers)


def _receipt_keys(b: Build) -> DataFrame:
    """Keys of the outcome table: every receipt has one outcome, so nothing needs to be attributed."""
    return attribution.receipts(b.events, b.catalogue).select("person", "time", "offer_id")


TIME_SPLIT_SQL = WITH_BASE + """
SELECT person, time, offer_id, CASE WHEN time < 450 THEN 'train' ELSE 'test' END AS split FROM outcomes
"""


def time_split(spark: SparkSession, data_dir: str, limit: int = 450) -> DataFrame:
    """Outcome keys split into train and test at a receipt hour."""
    return splits.time_split(_receipt_keys(Build(spark, data_dir)), limit)


TIME_SPLIT_THREE_WAY_SQL = WITH_BASE + """
SELECT person, time, offer_id,
       CASE WHEN time < 370 THEN 'train' WHEN time < 450 THEN 'validation' ELSE 'test' END AS split
FROM outcomes
"""


def time_split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome keys split into train, validation and test by receipt hour."""
    return splits.time_split_three_way(_receipt_keys(Build(spark, data_dir)))


def _train_keys(b: Build) -> DataFrame:
    return splits.time_split(_receipt_keys(b)).filter(F.col("split") == "train")


# Seeded order of a row: the leading 13 hex digits of md5('<seed>|<key parts>') as a fraction of 16^13.
ROW_HASH_SQL = ("CAST(('0x' || substr(md5('2018|' || person || '|' || CAST(time AS VARCHAR) || '|' || offer_id),"
                " 1, 13)) AS UBIGINT) / 4503599627370496.0")

KFOLD_ASSIGN_SQL = SUCCESS_CTE + f"""
SELECT person, time, offer_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY {ROW_HASH_SQL}, person, time, offer_id) - 1) % 3
            AS INTEGER) AS fold
FROM success WHERE split = 'train'
"""


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """Seeded stratified fold numbers of the success model's training rows."""
    rows = success_rows(Build(spark, data_dir)).filter(F.col("split") == "train")
    rows = store.write_table(rows.select(*D.KEY, "label"), work_dir(spark, "labelled-keys"))
    return splits.stratified_folds(rows, ["person", "time", "offer_id"], "label", k, seed).select(
        "person", "time", "offer_id", "label", "fold")


HOLDOUT_ASSIGN_SQL = SUCCESS_CTE + """
SELECT person, time, offer_id,
       CASE WHEN CAST(('0x' || substr(md5('2018|' || person || '|' || CAST(time AS VARCHAR) || '|' || offer_id), 1, 13))
                      AS UBIGINT) / 4503599627370496.0 < 0.3 THEN 'holdout' ELSE 'fit' END AS side
FROM success WHERE split = 'train'
"""


def holdout_assign(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded 70/30 split of the success model's training rows."""
    rows = _train_keys(Build(spark, data_dir))
    return splits.holdout(rows, ["person", "time", "offer_id"], 0.3, seed).select(
        "person", "time", "offer_id", "side")


CUSTOMER_SPLIT_SQL = SUCCESS_CTE + """
, t AS (SELECT * FROM success WHERE split = 'train'),
p AS (SELECT DISTINCT person FROM t),
r AS (SELECT person, row_number() OVER (
        ORDER BY CAST(('0x' || substr(md5('2018|' || person), 1, 13)) AS UBIGINT) / 4503599627370496.0, person) - 1
        AS rank FROM p)
SELECT t.person, t.time, t.offer_id,
       CASE WHEN r.rank < floor(0.7 * (SELECT count(*) FROM p)) THEN 'fit' ELSE 'holdout' END AS side
FROM t JOIN r ON r.person = t.person
"""


def customer_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows split so that exactly floor(0.7 n) of the n customers fit and no one is on both sides."""
    rows = _train_keys(Build(spark, data_dir))
    return splits.customer_split(rows, 0.7, seed).select("person", "time", "offer_id", "side")


CORRELATION_FEATURES = ["age", "income", "missing_demographics", "member_epoch_days", "difficulty", "duration",
                        "reward_t"]

TARGET_CORRELATION_SQL = SUCCESS_CTE + """
, c AS (
""" + "\n  UNION ALL ".join(
    f"""SELECT '{f}' AS feature, count(*) FILTER (WHERE {f} IS NOT NULL AND label IS NOT NULL) AS n_pairs,
         CASE WHEN stddev_samp({f}) FILTER (WHERE {f} IS NOT NULL AND label IS NOT NULL) > 0
               AND stddev_samp(label) FILTER (WHERE {f} IS NOT NULL AND label IS NOT NULL) > 0
              THEN corr(CAST({f} AS DOUBLE), CAST(label AS DOUBLE)) END AS corr
  FROM success WHERE split = 'train'"""
    for f in CORRELATION_FEATURES + ["channel_email", "channel_mobile", "channel_sms", "channel_social",
                                     "channel_web"]) + """
)
SELECT feature, CAST(n_pairs AS BIGINT) AS n_pairs, corr,
       CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c
"""


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric feature with the success label on training rows, ranked."""
    b = Build(spark, data_dir)
    rows = success_rows(b).filter(F.col("split") == "train")
    return profiling.target_correlation(rows, CORRELATION_FEATURES + b.catalogue.channel_columns)
