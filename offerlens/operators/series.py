"""Time series of the event log: exposure to offers, overlapping offers, spend per hour, and send cadence.

Time is a whole number of hours since the experiment began. Series that need one row per customer and hour take
the hours from the log itself.

Interval lookups (which hours fall inside a window) are equi-joins on a coarse time bucket plus a range filter, so
each interval meets only the hours of the buckets it spans instead of every hour of every customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.config import FORWARD_HOURS, NO_OFFER, RECEIVED, TRANSACTION
from offerlens.functions.columns import money

# Hours that are sent to every task as one table; more of them are joined like any other table.
MAX_HOURS = 100_000


def hour_table(hours: DataFrame) -> tuple[DataFrame, int | None, int | None]:
    """``hours`` (one row per distinct ``h``), marked for broadcast if its size allows it, and the first and last hour."""
    size = hours.agg(F.count("h").alias("n"), F.min("h").alias("first"), F.max("h").alias("last")).first()
    return F.broadcast(hours) if size["n"] <= MAX_HOURS else hours, size["first"], size["last"]


def _bucket_range(start, end, width: int):
    """The time buckets of width ``width`` that ``[start, end]`` touches."""
    return F.explode(F.sequence(F.floor(start / width).cast("bigint"), F.floor(end / width).cast("bigint")))


def hours_in_intervals(intervals: DataFrame, hours: DataFrame, start: str, end: str, width: int = FORWARD_HOURS
                       ) -> DataFrame:
    """Rows of ``intervals`` repeated once per hour ``h`` of ``hours`` with ``start <= h <= end``.

    ``hours`` has a column ``h`` and maybe others, which are kept. Both sides are keyed by time bucket. Take ``hours``
    from ``hour_table``: while they are few, every task gets them all, and the intervals aren't shuffled.
    """
    hb = hours.select("*", F.floor(F.col("h") / width).cast("bigint").alias("bucket"))
    ib = intervals.withColumn("bucket", _bucket_range(F.col(start), F.col(end), width))
    return (ib.join(hb, "bucket", "inner")
            .filter((F.col("h") >= F.col(start)) & (F.col("h") <= F.col(end)))
            .drop("bucket"))


def exposure_series(events: DataFrame, receipts: DataFrame, window_hours: int = FORWARD_HOURS,
                    viewed_only: bool = False, attributed: DataFrame | None = None) -> DataFrame:
    """Which offers are active per person and logged hour; ``no_offer`` where none is.

    ``receipts`` are the known-offer receipts (``person, time, offer_id``). An offer is active at hour ``h`` when a
    receipt of it has ``t <= h <= t + window_hours``. With ``viewed_only`` only viewed receipts open a window
    (``attributed`` gives ``viewed``); every person with a receipt still gets a row per hour.
    """
    hours, lo, hi = hour_table(events.select(F.col("time").alias("h")).distinct())
    persons = receipts.select("person").distinct()
    opening = receipts
    if viewed_only:
        if attributed is None:
            raise ValueError("viewed_only needs the attributed receipts")
        opening = attributed.filter(F.col("viewed") == 1).select("person", "time", "offer_id")
    windows = opening.select("person", "offer_id", F.col("time").alias("t0"),
                             (F.col("time") + F.lit(window_hours)).alias("t1"))
    # A window ends where the next one of the same offer starts, so no hour comes twice and only receipts are shuffled.
    later = F.lead("t0").over(Window.partitionBy("person", "offer_id").orderBy("t0"))
    apart = windows.distinct().withColumn("t1", F.least("t1", later - 1))
    active = (hours_in_intervals(apart, hours, "t0", "t1", window_hours)
              .select("person", F.col("h").alias("hour"), F.col("offer_id").alias("level")))

    # Gaps between the person's windows. All windows have the same length, so they end in the order they start.
    if lo is None:
        return active.limit(0)
    starts = windows.select("person", "t0").distinct()
    w = Window.partitionBy("person").orderBy("t0")
    gaps_inner = (starts.withColumn("next_t0", F.lead("t0").over(w))
                  .select("person", (F.col("t0") + F.lit(window_hours + 1)).alias("g0"),
                          F.coalesce(F.col("next_t0") - 1, F.lit(hi)).alias("g1")))
    first = starts.groupBy("person").agg(F.min("t0").alias("first_t0"))
    gaps_lead = (persons.join(first, "person", "left")
                 .select("person", F.lit(lo).cast("bigint").alias("g0"),
                         F.coalesce(F.col("first_t0") - 1, F.lit(hi)).cast("bigint").alias("g1")))
    gaps = (gaps_inner.unionByName(gaps_lead)
            .select("person", F.greatest("g0", F.lit(lo)).alias("g0"), F.least("g1", F.lit(hi)).alias("g1"))
            .filter(F.col("g0") <= F.col("g1")))
    idle = (hours_in_intervals(gaps, hours, "g0", "g1", window_hours)
            .select("person", F.col("h").alias("hour"), F.lit(NO_OFFER).alias("level")))
    return active.unionByName(idle)


def offer_overlap(receipts: DataFrame, bucket_hours: int = 168) -> DataFrame:
    """Pairs of a person's receipts whose periods ``[t, expected_finish)`` overlap, with the overlap in hours.

    The first of a pair has the smaller ``(time, offer_id)``. Each receipt meets only the receipts that start in
    the time buckets its own period spans, so no person's receipts are paired all with all.
    """
    a = (receipts.select("person", F.col("time").alias("time_a"), F.col("offer_id").alias("offer_a"),
                         F.col("expected_finish").alias("end_a"))
         .withColumn("bucket", _bucket_range(F.col("time_a"), F.col("end_a") - 1, bucket_hours)))
    b = receipts.select("person", F.col("time").alias("time_b"), F.col("offer_id").alias("offer_b"),
                        F.col("expected_finish").alias("end_b"),
                        F.floor(F.col("time") / bucket_hours).cast("bigint").alias("bucket"))
    later = (F.col("time_b") > F.col("time_a")) | (
        (F.col("time_b") == F.col("time_a")) & (F.col("offer_b") > F.col("offer_a")))
    pairs = (a.join(b, ["person", "bucket"], "inner")
             .filter(later & (F.col("time_b") < F.col("end_a")))
             .withColumn("overlap_hours", F.least("end_a", "end_b") - F.col("time_b"))
             .filter(F.col("overlap_hours") > 0))
    return pairs.select("person", "time_a", "offer_a", "time_b", "offer_b",
                        F.col("overlap_hours").cast("bigint").alias("overlap_hours"))


def purchases(events: DataFrame) -> DataFrame:
    """Transactions with a non-null amount, the amount as DECIMAL(18,2)."""
    return (events.filter((F.col("event") == F.lit(TRANSACTION)) & F.col("amount").isNotNull())
            .select("person", "time", money("amount").alias("amount")))


def count_persons(events: DataFrame) -> int:
    return int(events.agg(F.count_distinct("person").alias("n")).first()["n"])


def spend_series(events: DataFrame) -> DataFrame:
    """Spend per (person, hour) cell, per person, and per hour with its mean over all people of the log.

    One aggregation with three grouping sets; each input row is expanded three times before the partial
    aggregation, so a heavy account still leaves each task as one row per cell.
    """
    n_people = count_persons(events)
    agg = (purchases(events)
           .groupingSets([["person", "time"], ["person"], ["time"]], "person", "time")
           .agg(F.sum("amount").alias("spend"), F.grouping_id().alias("gid")))
    kind = F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "person").otherwise("hour")
    mean = F.when(F.col("gid") == 2, F.round(F.col("spend").cast("double") / F.lit(float(n_people)), 6))
    return agg.select(kind.alias("kind"), "person", "time", F.col("spend").cast("decimal(18,2)").alias("spend"),
                      mean.alias("mean"))


def cumulative_spend(events: DataFrame) -> DataFrame:
    """Running spend per buyer at every transaction hour, and its mean over all people of the log.

    Totals are accumulated over the hours in which a buyer bought; each holds until the next one, and only then is
    repeated for the hours between.
    """
    n_people = count_persons(events)
    cells = purchases(events).groupBy("person", "time").agg(F.sum("amount").alias("spend"))
    per_hour = cells.groupBy(F.col("time").alias("h")).agg(F.sum("spend").alias("hour_spend"))
    # One row per hour: its running total is one short sorted pass.
    total = F.sum("hour_spend").over(Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0))
    hours, first, last = hour_table(per_hour.select("h", F.round(
        total.cast("double") / F.lit(float(n_people)), 6).alias("avg_running")))
    w = Window.partitionBy("person").orderBy("time")
    own = F.struct(F.col("time").alias("t0"), F.coalesce(F.lead("time").over(w) - 1, F.lit(last)).alias("t1"),
                   F.sum("spend").over(w).cast("decimal(18,2)").alias("running"))
    before = F.struct(F.lit(first).cast("bigint").alias("t0"), (F.col("time") - 1).alias("t1"),
                      F.lit(0).cast("decimal(18,2)").alias("running"))
    spans = (cells.select("person", F.when(F.row_number().over(w) == 1, F.array(before, own)).otherwise(F.array(own))
                          .alias("spans"))
             .select("person", F.inline("spans")).where("t0 <= t1"))
    return hours_in_intervals(spans, hours, "t0", "t1").select(
        "person", F.col("h").alias("hour"), "running", "avg_running")


def event_volume(events: DataFrame) -> DataFrame:
    """Transactions and their amount per hour, and whether the hour is a campaign (receipt) hour."""
    kind = F.col("event")
    is_tx = kind == F.lit(TRANSACTION)
    agg = (events.filter(kind.isin(TRANSACTION, RECEIVED))
           .groupBy("time")
           .agg(F.count_if(is_tx).alias("n"),
                F.sum(F.when(is_tx, money("amount"))).alias("amount"),
                F.max((kind == F.lit(RECEIVED)).cast("int")).alias("campaign")))
    return agg.filter(F.col("n") > 0).select(
        "time", F.col("n").cast("bigint").alias("n"),
        F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
        F.col("campaign").cast("int").alias("campaign"))


def send_gaps(events: DataFrame) -> DataFrame:
    """How often each gap in hours occurs between a person's consecutive receipt hours."""
    sends = events.filter(F.col("event") == F.lit(RECEIVED)).select("person", "time").distinct()
    w = Window.partitionBy("person").orderBy("time")
    gaps = sends.select((F.col("time") - F.lag("time").over(w)).alias("gap_hours")).filter(
        F.col("gap_hours").isNotNull())
    return gaps.groupBy("gap_hours").agg(F.count(F.lit(1)).alias("n"))


def send_sequence(events: DataFrame) -> DataFrame:
    """The ordinal of each receipt among the person's receipts, by time and then offer id."""
    sends = (events.filter((F.col("event") == F.lit(RECEIVED)) & F.col("offer_id").isNotNull())
             .select("person", "time", "offer_id").distinct())
    w = Window.partitionBy("person").orderBy("time", "offer_id")
    return sends.select("person", F.row_number().over(w).cast("int").alias("ordinal"), "time", "offer_id")


def campaign_calendar(events: DataFrame) -> DataFrame:
    """Send hours, receipts sent then, and the gap to the previous send hour."""
    sizes = (events.filter(F.col("event") == F.lit(RECEIVED))
             .groupBy("time").agg(F.count(F.lit(1)).alias("n_sent")))
    # Aggregated first: one row per send hour, so the ordered pass runs on a handful of rows.
    w = Window.orderBy("time")
    gap = F.col("time") - F.lag("time").over(w)
    return sizes.select("time", F.col("n_sent").cast("bigint").alias("n_sent"),
                        gap.cast("bigint").alias("gap_hours"), (gap / F.lit(24.0)).alias("gap_days"))
