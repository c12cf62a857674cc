"""Model datasets built from the outcome table: success rows, no-offer filling, profit rows and their views.

* ``success_rows``: customer and offer features without leakage, label = success (views for informational
  offers), split in time.
* ``null_offer_fill``: the offer as seen (``no_offer`` when unviewed) next to the offer as sent.
* ``profit_rows``: rows of chosen campaign hours with the ten-day profit and the view targets.
* ``view_profit_split``: the two feature views of each profit row, stacked under one set of names.
* ``complete_profiles``: distinct complete demographic tuples of training rows, the input to segmentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.config import NO_OFFER, PROFIT_TEST_TIMES, PROFIT_TRAIN_TIMES, SEGMENT_FEATURES, TIME_LIMIT

KEY = ["person", "time", "offer_id"]
CUSTOMER_FEATURES = ["age", "gender", "income", "missing_demographics", "member_epoch_days"]
OFFER_FEATURES = ["difficulty", "duration", "offer_type", "reward_t"]
# Columns that hold the outcome of an offer; none of them may reach a feature list.
OUTCOME_COLUMNS = ["completed", "expected_finish", "finish", "success", "view_time", "viewed", "actual_reward",
                   "profit_in_duration", "profit_until_complete", "spent_in_duration", "spent_until_complete",
                   "became_member_on"]


def success_features(channel_columns: list[str]) -> list[str]:
    return [*CUSTOMER_FEATURES, *OFFER_FEATURES, *channel_columns]


def success_rows(outcomes: DataFrame, channel_columns: list[str], time_limit: int = TIME_LIMIT,
                 informational_success: bool = True) -> DataFrame:
    """Key, features, ``label`` and ``split`` of the offer-success model."""
    label = F.col("success")
    if informational_success:
        label = F.when(F.col("offer_type") == "informational", F.col("viewed")).otherwise(F.col("success"))
    split = F.when(F.col("time") < F.lit(time_limit), "train").otherwise("test")
    return outcomes.select(*KEY, *success_features(channel_columns), label.cast("int").alias("label"),
                           split.alias("split"))


SEEN_OFFER = ["offer_id", "offer_type", "difficulty", "duration", "reward_t"]


def null_offer_fill(outcomes: DataFrame, channel_columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The offer as seen (``no_offer`` and zeros when unviewed) and the offer as sent in ``sent_*`` columns;
    ``keep`` names more outcome columns to carry along."""
    seen = F.col("viewed") == 1
    filled = [
        F.when(seen, F.col("offer_id")).otherwise(F.lit(NO_OFFER)).alias("offer_id"),
        F.when(seen, F.col("offer_type")).otherwise(F.lit(NO_OFFER)).alias("offer_type"),
        F.when(seen, F.col("difficulty")).otherwise(F.lit(0)).cast("int").alias("difficulty"),
        F.when(seen, F.col("duration")).otherwise(F.lit(0.0)).cast("double").alias("duration"),
        F.when(seen, F.col("reward_t")).otherwise(F.lit(0)).cast("int").alias("reward_t"),
        *[F.when(seen, F.col(c)).otherwise(F.lit(0)).cast("int").alias(c) for c in channel_columns],
    ]
    return outcomes.select(
        "person", "time", F.col("offer_id").alias("sent_offer_id"), "viewed", *filled,
        F.col("offer_type").alias("sent_offer_type"), F.col("difficulty").alias("sent_difficulty"),
        F.col("duration").alias("sent_duration"), F.col("reward_t").alias("sent_reward_t"),
        *[F.col(c).alias(f"sent_{c}") for c in channel_columns],
        "actual_reward", *CUSTOMER_FEATURES, *keep,
    )


def profit_rows(filled: DataFrame, train_times=PROFIT_TRAIN_TIMES, test_times=PROFIT_TEST_TIMES) -> DataFrame:
    """Rows of the training and test campaign hours with ``split``; ``filled`` carries the forward-profit target
    (``null_offer_fill`` of the outcomes with their forward spend)."""
    times = [*train_times, *test_times]
    rows = filled.filter(F.col("time").isin(*times))
    split = F.when(F.col("time").isin(*train_times), "train").otherwise("test")
    return rows.withColumn("split", split)


PROFIT_COLUMNS = ["person", "time", "sent_offer_id", "split", "age", "gender", "income", "missing_demographics",
                  "member_epoch_days", "offer_id", "offer_type", "difficulty", "duration", "reward_t",
                  "sent_offer_type", "viewed", "profit_10_days"]


def view_profit_split(profit: DataFrame) -> DataFrame:
    """Two rows per profit row: ``sent`` with the offer as sent, ``seen`` with the offer as seen."""
    customer = ["age", "gender", "income", "member_epoch_days"]
    seen = profit.select("person", "time", "sent_offer_id", F.lit("seen").alias("basis"), *SEEN_OFFER, *customer)
    sent = profit.select("person", "time", "sent_offer_id", F.lit("sent").alias("basis"),
                         F.col("sent_offer_id").alias("offer_id"), F.col("sent_offer_type").alias("offer_type"),
                         F.col("sent_difficulty").alias("difficulty"), F.col("sent_duration").alias("duration"),
                         F.col("sent_reward_t").alias("reward_t"), *customer)
    return seen.unionByName(sent)


def complete_profiles(outcomes: DataFrame, time_limit: int = TIME_LIMIT,
                      features: tuple[str, ...] = SEGMENT_FEATURES) -> DataFrame:
    """Distinct complete demographic tuples of training rows and how many rows carry each."""
    rows = outcomes.filter(F.col("time") < F.lit(time_limit)).select(*features).na.drop()
    return rows.groupBy(*features).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
