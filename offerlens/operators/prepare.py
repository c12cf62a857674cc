"""Cleaning of the three inputs and the enriched event table.

* ``catalogue``: the offer catalogue with one 0/1 ``channel_<c>`` column per channel found in it.
* ``clean_profile``: unknown age to null, parsed join date, missing-demographics flag, days since 1970.
* ``unwrap_payload``: the event payload as columns, the two spellings of the offer id merged.
* ``split_events``: the log split into its four exact kinds.
* ``enrich_events``: every event joined to its customer and offer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.config import COMPLETED, EVENT_KINDS, RECEIVED, TRANSACTION, VIEWED
from offerlens.functions.columns import epoch_days, known_age, member_date, offer_id_of

# The catalogue is broadcast to every task only when it has at most this many rows; a larger one is joined
# like any other table.
MAX_BROADCAST_OFFERS = 100_000


@dataclass
class Catalogue:
    """The offer catalogue with channel flags, its channel vocabulary and its checked size."""

    offers: DataFrame
    channels: list[str]
    n_offers: int

    @property
    def channel_columns(self) -> list[str]:
        return [f"channel_{c}" for c in self.channels]

    def small(self) -> DataFrame:
        """The catalogue, marked for broadcast when its size allows it."""
        return F.broadcast(self.offers) if self.n_offers <= MAX_BROADCAST_OFFERS else self.offers


def channel_flags(portfolio: DataFrame, channels: list[str]) -> DataFrame:
    """One 0/1 column per channel of the vocabulary; the channel list itself is dropped."""
    flags = [F.coalesce(F.array_contains("channels", c), F.lit(False)).cast("int").alias(f"channel_{c}")
             for c in channels]
    return portfolio.select("id", "offer_type", "reward", "difficulty", "duration", *flags)


def catalogue(portfolio: DataFrame) -> Catalogue:
    """Read the channel vocabulary (sorted) and the size of the catalogue in one pass, then flag channels.

    Each offer contributes its distinct channels and a weight of one on its first channel slot, so the partial
    aggregates hold one set of distinct channel names per task, never the offers' lists.
    """
    slots = portfolio.select(F.posexplode_outer(F.array_distinct(F.coalesce("channels", F.array())))
                             .alias("pos", "channel"))
    row = slots.agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("n"),
        F.array_sort(F.collect_set("channel")).alias("ch"),
    ).first()
    channels = [c for c in row["ch"] if c is not None]
    return Catalogue(channel_flags(portfolio, channels), channels, int(row["n"]))


def clean_profile(profile: DataFrame) -> DataFrame:
    """One row per profile row with null for unknown age, the join date as DATE and the missing flag."""
    age = known_age("age")
    date = member_date("became_member_on")
    missing = (age.isNull() | F.col("gender").isNull() | F.col("income").isNull() | date.isNull()).cast("int")
    return profile.select(
        "id", "gender", age.alias("age"), F.col("income").cast("double").alias("income"),
        date.alias("became_member_on"), missing.alias("missing_demographics"),
        epoch_days(date).alias("member_epoch_days"),
    )


def unwrap_payload(transcript: DataFrame) -> DataFrame:
    """The payload as ``offer_id``, ``amount`` and ``reward``; the other columns unchanged."""
    return transcript.select(
        "person", "event", "time",
        offer_id_of("value").alias("offer_id"),
        F.col("value").getField("amount").alias("amount"),
        F.col("value").getField("reward").alias("reward"),
    )


def split_events(events: DataFrame) -> dict[str, DataFrame]:
    """Receipts, views, completions and transactions of an unwrapped log; other kinds are in none."""
    return {kind: events.filter(F.col("event") == F.lit(kind)) for kind in EVENT_KINDS}


def split_counts(events: DataFrame) -> DataFrame:
    """Rows, rows with an offer id, and summed amounts per exact kind; kinds without rows appear with zeros."""
    kinds = events.sparkSession.createDataFrame([(k,) for k in EVENT_KINDS], "event string")
    counts = (events.filter(F.col("event").isin(*EVENT_KINDS))
              .groupBy("event")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count("offer_id").alias("n_with_offer"),
                   F.sum(F.col("amount").cast("decimal(18,2)")).alias("amount_sum")))
    return (kinds.join(F.broadcast(counts), "event", "left")
            .select("event",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_with_offer", F.lit(0)).cast("bigint").alias("n_with_offer"),
                    F.coalesce("amount_sum", F.lit(0)).cast("decimal(18,2)").alias("amount_sum")))


def offer_columns(cat: Catalogue) -> list[str]:
    return ["offer_type", "difficulty", "duration", "reward_t", *cat.channel_columns]


def enrich_events(transcript: DataFrame, profile: DataFrame, cat: Catalogue) -> DataFrame:
    """Every event joined (left) to its cleaned customer and its offer; the kinds are kept as they are.

    A task holds its part of the customers and lets the events pass, so an account with very many events takes no memory.
    """
    events = unwrap_payload(transcript)
    people = clean_profile(profile).withColumnRenamed("id", "person").hint("shuffle_hash")
    offers = cat.small().withColumnRenamed("id", "offer_id").withColumnRenamed("reward", "reward_t")
    joined = events.join(people, "person", "left").join(offers, "offer_id", "left")
    return joined.select(
        "person", "event", "time", "offer_id", "amount", "reward", "age", "gender", "income",
        "became_member_on",
        F.coalesce("missing_demographics", F.lit(1)).cast("int").alias("missing_demographics"),
        "member_epoch_days", *offer_columns(cat),
    )


__all__ = [
    "Catalogue", "catalogue", "channel_flags", "clean_profile", "unwrap_payload", "split_events", "split_counts",
    "enrich_events", "offer_columns", "RECEIVED", "VIEWED", "COMPLETED", "TRANSACTION",
]
