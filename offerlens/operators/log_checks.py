"""Checks of the event log against the rules that attribution relies on.

The log is first reduced to its distinct rows with their number of copies, so an account with many resent events counts once
for each. One window per customer and offer then tells of every view and completion when the offer was last sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.config import COMPLETED, EVENT_KINDS, RECEIVED, TRANSACTION, VIEWED
from offerlens.operators.prepare import Catalogue

CHECKS = ("unknown_kind", "repeated", "no_profile", "no_amount", "no_offer_id", "two_offer_ids", "unknown_offer",
          "view_unsent", "completion_invalid")


def failing_rows(transcript: DataFrame, profile: DataFrame, cat: Catalogue) -> DataFrame:
    """The log's rows that fail a check: their fields, ``n_rows`` equal rows, and ``checks``, the names of those failed.

    Of equal rows, all but the first fail ``repeated``. A completion is invalid unless the customer received the offer at most
    its duration earlier; a view is unsent if the customer had not received the offer by then.
    """
    value = F.col("value")
    fields = transcript.select("person", "event", "time", value.getField("offer id").alias("spaced_offer_id"),
                               value.getField("offer_id").alias("plain_offer_id"), value.getField("amount").alias("amount"),
                               value.getField("reward").alias("reward"))
    rows = (fields.groupBy(*fields.columns).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("offer_id", F.coalesce("spaced_offer_id", "plain_offer_id")))
    offers = cat.small().select(F.col("id").alias("offer_id"), "duration", F.lit(True).alias("offered"))
    people = profile.select(F.col("id").alias("person"), F.lit(True).alias("listed")).distinct()

    kind, hour = F.col("event"), F.col("time")
    of_offer = kind.isin(RECEIVED, VIEWED, COMPLETED)
    offered = of_offer & F.col("offered").isNotNull()
    # Purchases have no offer; their hour keeps a busy customer's from forming one large group.
    by_offer = Window.partitionBy("person", "offer_id", F.when(~offered, hour)).orderBy("time")
    rows = (rows.join(offers, "offer_id", "left")
            .withColumn("sent", F.max(F.when(kind == RECEIVED, hour)).over(by_offer))
            .join(people, "person", "left"))
    fails = {
        "unknown_kind": ~F.coalesce(kind.isin(*EVENT_KINDS), F.lit(False)),
        "no_profile": F.col("listed").isNull(),
        "no_amount": (kind == TRANSACTION) & F.col("amount").isNull(),
        "no_offer_id": of_offer & F.col("offer_id").isNull(),
        "two_offer_ids": of_offer & (F.col("spaced_offer_id") != F.col("plain_offer_id")),
        "unknown_offer": of_offer & F.col("offer_id").isNotNull() & F.col("offered").isNull(),
        "view_unsent": offered & (kind == VIEWED) & F.col("sent").isNull(),
        "completion_invalid": offered & (kind == COMPLETED)
        & ~F.coalesce(hour <= F.col("sent") + 24 * F.col("duration"), F.lit(False)),
    }
    checks = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in fails.items()]))
    first = F.struct(F.lit(1).cast("long").alias("n_rows"), checks.alias("checks"))
    further = F.struct((F.col("copies") - 1).alias("n_rows"), F.array_append(checks, F.lit("repeated")).alias("checks"))
    return (rows.select(*fields.columns, F.explode(F.array(first, further)).alias("x")).select(*fields.columns, "x.*")
            .where((F.col("n_rows") > 0) & (F.size("checks") > 0)))


def count_failures(failing: DataFrame) -> DataFrame:
    """Rows and distinct customers that fail each check; checks that nothing fails have zeros."""
    names = failing.sparkSession.createDataFrame([(c,) for c in CHECKS], "check string")
    counts = failing.withColumn("check", F.explode("checks")).groupBy("check").agg(
        F.sum("n_rows").alias("n_rows"), F.count_distinct("person").alias("n_persons"))
    return names.join(counts, "check", "left").select(
        "check", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_persons", F.lit(0)).cast("long").alias("n_persons"))
