"""Validation of delivered raw event lines.

A line is valid when, with surrounding white space removed, it is a JSON object with a string ``person``, a
string ``event``, an integer ``time`` and an object ``value``. Its fields ``offer id`` and ``offer_id`` must be text,
``amount`` and ``reward`` numbers; absent fields are null and other keys are ignored. Text is kept as
it is. Lines are parsed to Spark's VARIANT type, whose value types are exact, so a number where text belongs, a
time written as text or a truncated line is caught rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["person", "event", "time", "offer_id_spaced", "offer_id", "amount", "reward"]

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT|VOID)$"
_TEXT = "^(STRING|VOID)$"


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with its parsed event columns and ``reason`` (null for a valid line)."""
    text = F.regexp_replace("payload", r"^\s+|\s+$", "")
    v = F.try_parse_json(text)
    parsed = feed.select("feed_id", "batch_id", "arrived_at", "payload", v.alias("v"))
    v = F.col("v")
    person_t, event_t = _type_of(v, "$.person"), _type_of(v, "$.event")
    time_t, value_t = _type_of(v, "$.time"), _type_of(v, "$.value")
    reason = (F.when(v.isNull(), "malformed_json")
              .when(~F.schema_of_variant(v).startswith("OBJECT"), "not_an_object")
              .when(F.coalesce(person_t, F.lit("")) != "STRING", "bad_person")
              .when(F.coalesce(event_t, F.lit("")) != "STRING", "bad_event")
              .when(~F.coalesce(time_t, F.lit("")).isin(*_INTEGER_TYPES), "bad_time")
              .when(~F.coalesce(value_t, F.lit("")).startswith("OBJECT"), "bad_value"))
    for path, name, types in (("$.value['offer id']", "offer_id", _TEXT), ("$.value.offer_id", "offer_id", _TEXT),
                              ("$.value.amount", "amount", _NUMBER), ("$.value.reward", "reward", _NUMBER)):
        reason = reason.when(~F.coalesce(_type_of(v, path), F.lit("VOID")).rlike(types), f"bad_{name}")
    return parsed.select(
        "feed_id", "batch_id", "arrived_at",
        F.try_variant_get(v, "$.person", "string").alias("person"),
        F.try_variant_get(v, "$.event", "string").alias("event"),
        F.try_variant_get(v, "$.time", "bigint").alias("time"),
        F.try_variant_get(v, "$.value['offer id']", "string").alias("offer_id_spaced"),
        F.try_variant_get(v, "$.value.offer_id", "string").alias("offer_id"),
        F.try_variant_get(v, "$.value.amount", "double").alias("amount"),
        F.try_variant_get(v, "$.value.reward", "double").alias("reward"),
        reason.alias("reason"),
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Accepted lines: feed id, arrival time and the event columns."""
    return parsed.filter(F.col("reason").isNull()).select("feed_id", "arrived_at", *EVENT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: feed id and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("feed_id", "reason")


def distinct_events(lines: DataFrame) -> DataFrame:
    """One row per distinct event: resent lines repeat all seven event columns."""
    return lines.select(*EVENT_COLUMNS).dropDuplicates(EVENT_COLUMNS)


def as_log_rows(events: DataFrame) -> DataFrame:
    """Feed events in the unwrapped log layout (``offer_id`` merges the two spellings, the spaced one first)."""
    return events.select("person", "event", "time",
                         F.coalesce("offer_id_spaced", "offer_id").alias("offer_id"), "amount", "reward")


def transcript_rows(transcript: DataFrame) -> DataFrame:
    """The transcript with its payload split into the four value fields of the log layout."""
    v = F.col("value")
    return transcript.select("person", "event", "time", v.getField("offer id").alias("offer_id_spaced"),
                             v.getField("offer_id").alias("offer_id"), v.getField("amount").alias("amount"),
                             v.getField("reward").alias("reward"))
