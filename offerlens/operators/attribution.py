"""Attribution of views, completions and spend to every offer sent.

A receipt is a distinct ``(person, time, offer_id)`` of an ``offer received`` event whose offer is in the
catalogue; ``t`` is its hour and ``expected_finish = t + floor(24 * duration)``.

* completed: a completion of the same person and offer lies in ``[t, expected_finish]``; ``finish`` is the first
  such hour, else ``expected_finish``.
* viewed: a view by the person lies in ``[t, finish]``; by default a view of any offer counts, and the
  ``*_same`` columns count only views of the same offer. ``view_time`` is the first such hour.
* spend: purchases of the person summed over ``[t, finish]`` and ``[t, expected_finish]``, and over
  ``(t, t + forward_hours]`` for the forward spend. ``actual_reward`` is the catalogue reward when completed.

Events are not consumed: one completion or purchase may serve several overlapping receipts.

Plan. Views, completions and purchases are first aggregated to one cell per ``(person, hour, offer)``; partial
aggregation runs before the shuffle, so a heavy account sends at most one row per hour and offer from each task.
Receipts and cells then meet in one sort-merge join on ``person`` with a range condition, a window over each
receipt finds its finish, and one aggregation per receipt sums the money. Join, window and aggregation share the
``person`` partitioning, so the whole attribution needs no other shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.config import COMPLETED, FORWARD_HOURS, MONEY, RECEIVED, TRANSACTION, VIEWED
from offerlens.functions.columns import money
from offerlens.operators.prepare import Catalogue

KEY = ["person", "time", "offer_id"]


def all_receipts(events: DataFrame) -> DataFrame:
    """Distinct receipts of an unwrapped log, whatever their offer id."""
    return events.filter(F.col("event") == F.lit(RECEIVED)).select(*KEY).distinct()


def receipts(events: DataFrame, cat: Catalogue) -> DataFrame:
    """Distinct receipts whose offer is in the catalogue, with their expected finish and reward."""
    offers = cat.small().select(F.col("id").alias("offer_id"), "duration", "reward")
    return (all_receipts(events)
            .join(offers, "offer_id", "inner")
            .select(*KEY,
                    (F.col("time") + F.floor(F.col("duration") * 24).cast("bigint")).alias("expected_finish"),
                    F.col("reward")))


def dropped_receipts(events: DataFrame, cat: Catalogue) -> DataFrame:
    """Receipts left out of attribution: offer id missing, or not in the catalogue; one row with the counts."""
    offers = cat.small().select(F.col("id").alias("offer_id"), F.lit(1).alias("known"))
    return (all_receipts(events).join(offers, "offer_id", "left")
            .agg(F.count_if(F.col("offer_id").isNull()).alias("missing_offer_id"),
                 F.count_if(F.col("offer_id").isNotNull() & F.col("known").isNull()).alias("unknown_offer_id")))


def event_cells(events: DataFrame) -> DataFrame:
    """One row per ``(person, hour, offer)``: whether a completion or a view happened there, and the spend.

    Purchases carry no offer and land in the cell with a null offer; null amounts do not count.
    """
    kind = F.col("event")
    cells = events.filter(kind.isin(VIEWED, COMPLETED, TRANSACTION)).select(
        "person", F.col("time").alias("cell_time"),
        F.when(kind.isin(VIEWED, COMPLETED), F.col("offer_id")).alias("cell_offer"),
        (kind == F.lit(COMPLETED)).cast("int").alias("is_completion"),
        (kind == F.lit(VIEWED)).cast("int").alias("is_view"),
        F.when(kind == F.lit(TRANSACTION), money("amount")).alias("spend"),
    )
    return (cells.groupBy("person", "cell_time", "cell_offer")
            .agg(F.max("is_completion").alias("is_completion"),
                 F.max("is_view").alias("is_view"),
                 F.sum("spend").alias("spend")))


def attribute(events: DataFrame, cat: Catalogue, forward_hours: int = FORWARD_HOURS) -> DataFrame:
    """Funnel and money columns of every receipt, under both view rules, plus the forward spend.

    Output: the receipt key, ``expected_finish``, ``completed``, ``finish``, ``view_time``/``viewed``/``success``
    (any view counts), ``view_time_same``/``viewed_same``/``success_same`` (only views of the same offer),
    ``actual_reward``, ``spent_until_complete``, ``spent_in_duration``, ``profit_until_complete``,
    ``profit_in_duration``, ``spent_forward`` and ``profit_forward``; money as DECIMAL(18,2).
    """
    r = receipts(events, cat).alias("r")
    c = event_cells(events).alias("c")
    horizon = F.greatest(F.col("r.expected_finish"), F.col("r.time") + F.lit(forward_hours))
    joined = r.join(
        c,
        (F.col("r.person") == F.col("c.person"))
        & (F.col("c.cell_time") >= F.col("r.time"))
        & (F.col("c.cell_time") <= horizon),
        "left",
    ).select("r.*", "c.cell_time", "c.cell_offer", "c.is_completion", "c.is_view", "c.spend")

    t, ct, ef = F.col("time"), F.col("cell_time"), F.col("expected_finish")
    same_offer = F.col("cell_offer") == F.col("offer_id")
    completion = F.when((F.col("is_completion") == 1) & same_offer & (ct <= ef), ct)
    per_receipt = Window.partitionBy(*KEY)
    with_finish = (joined
                   .withColumn("completion_time", completion)
                   .withColumn("finish", F.coalesce(F.min("completion_time").over(per_receipt), ef)))
    fin = F.col("finish")
    viewed_here = (F.col("is_view") == 1) & (ct <= fin)

    agg = with_finish.groupBy(*KEY, "expected_finish", "reward", "finish").agg(
        F.max(F.col("completion_time").isNotNull().cast("int")).alias("completed"),
        F.min(F.when(viewed_here, ct)).alias("view_time"),
        F.min(F.when(viewed_here & same_offer, ct)).alias("view_time_same"),
        F.sum(F.when(ct <= fin, F.col("spend"))).alias("s_until"),
        F.sum(F.when(ct <= ef, F.col("spend"))).alias("s_duration"),
        F.sum(F.when((ct > t) & (ct <= t + F.lit(forward_hours)), F.col("spend"))).alias("s_forward"),
    )

    completed = F.coalesce(F.col("completed"), F.lit(0))
    reward = F.when(completed == 1, F.col("reward")).otherwise(F.lit(0)).cast(MONEY)

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast(MONEY)

    viewed = F.col("view_time").isNotNull().cast("int")
    viewed_same = F.col("view_time_same").isNotNull().cast("int")
    return agg.select(
        *KEY,
        F.col("expected_finish").cast("bigint").alias("expected_finish"),
        completed.cast("int").alias("completed"),
        F.col("finish").cast("bigint").alias("finish"),
        F.col("view_time").cast("bigint").alias("view_time"),
        viewed.alias("viewed"),
        (viewed * completed).cast("int").alias("success"),
        F.col("view_time_same").cast("bigint").alias("view_time_same"),
        viewed_same.alias("viewed_same"),
        (viewed_same * completed).cast("int").alias("success_same"),
        reward.alias("actual_reward"),
        zero("s_until").alias("spent_until_complete"),
        zero("s_duration").alias("spent_in_duration"),
        (zero("s_until") - reward).cast(MONEY).alias("profit_until_complete"),
        (zero("s_duration") - reward).cast(MONEY).alias("profit_in_duration"),
        zero("s_forward").alias("spent_forward"),
        (zero("s_forward") - reward).cast(MONEY).alias("profit_forward"),
    )


FUNNEL = ["completed", "expected_finish", "finish", "success", "view_time", "viewed"]
MONEY_COLUMNS = ["actual_reward", "profit_in_duration", "profit_until_complete", "spent_in_duration",
                 "spent_until_complete"]
CUSTOMER = ["age", "became_member_on", "gender", "income", "missing_demographics", "member_epoch_days"]


def outcome_columns(cat: Catalogue) -> list[str]:
    return [*KEY, *CUSTOMER, "difficulty", "duration", "offer_type", "reward_t", *cat.channel_columns,
            *FUNNEL, *MONEY_COLUMNS]


def receipt_demographics(events: DataFrame, people: DataFrame, cat: Catalogue) -> DataFrame:
    """The rows of the outcome table without attribution: each receipt of a known offer with the receiving
    customer's cleaned profile (left join, so customers without a profile keep their receipts).

    Queries that ask only who received an offer and when (segment tuples, label attachment) read this instead
    of the outcome table, and so skip the interval join with the event log.
    """
    p = people.withColumnRenamed("id", "person")
    return receipts(events, cat).select(*KEY).join(p, "person", "left")


def with_features(receipts: DataFrame, people: DataFrame, cat: Catalogue) -> DataFrame:
    """Receipts of known offers with the offer's columns and the customer's cleaned profile; customers without a
    profile stay, with unknown demographics."""
    offers = cat.small().select(F.col("id").alias("offer_id"), "offer_type", "difficulty", "duration",
                                F.col("reward").alias("reward_t"), *cat.channel_columns)
    p = people.withColumnRenamed("id", "person")
    return (receipts.join(offers, "offer_id", "inner").join(p, "person", "left")
            .withColumn("missing_demographics", F.coalesce("missing_demographics", F.lit(1)).cast("int")))


def offer_outcomes(attributed: DataFrame, people: DataFrame, cat: Catalogue, view_match: str = "any",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """The outcome table: one row per receipt with customer, offer, funnel and money columns.

    ``people`` is the cleaned profile (``clean_profile``); it joins on ``person = id`` (left). ``view_match`` is
    ``'any'`` (a view of any offer counts) or ``'same_offer'``. ``extra`` keeps more attribution columns.
    """
    if view_match not in ("any", "same_offer"):
        raise ValueError(f"view_match must be 'any' or 'same_offer', not {view_match!r}")
    a = attributed
    if view_match == "same_offer":
        a = (a.drop("view_time", "viewed", "success")
             .withColumnRenamed("view_time_same", "view_time")
             .withColumnRenamed("viewed_same", "viewed")
             .withColumnRenamed("success_same", "success"))
    return with_features(a, people, cat).select(*outcome_columns(cat), *extra)


def forward_names(forward_hours: int = FORWARD_HOURS) -> tuple[str, str]:
    """Names of the forward spend and profit columns, such as ``spent_10_days`` and ``profit_10_days``."""
    suffix = f"{forward_hours // 24}_days" if forward_hours % 24 == 0 else f"{forward_hours}_hours"
    return f"spent_{suffix}", f"profit_{suffix}"


def forward_spend(attributed: DataFrame, forward_hours: int = FORWARD_HOURS) -> DataFrame:
    """Spend in ``(t, t + forward_hours]`` and that spend minus the reward paid, per receipt."""
    spent, profit = forward_names(forward_hours)
    return attributed.select(*KEY, F.col("spent_forward").alias(spent), F.col("profit_forward").alias(profit))
