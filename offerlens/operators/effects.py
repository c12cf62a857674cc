"""What offers bring in: revenue credited to the offer seen last, spend per day after an offer, and a fair experiment."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.config import MONEY, NO_OFFER, SEED, TRANSACTION
from offerlens.functions.columns import money, seeded_unit
from offerlens.operators.prepare import Catalogue
from offerlens.operators.ranks import numbered


def hourly_purchases(events: DataFrame) -> DataFrame:
    """Number and sum of each customer's purchases per hour; purchases without an amount don't count."""
    return (events.filter((F.col("event") == TRANSACTION) & F.col("amount").isNotNull())
            .groupBy("person", "time").agg(F.count(F.lit(1)).alias("purchases"), F.sum(money("amount")).cast(MONEY).alias("spend")))


def credit_purchases(events: DataFrame, attributed: DataFrame) -> DataFrame:
    """Each customer's purchases per hour, with the one offer that gets the credit, so that credits add up to all revenue.

    An offer can claim a purchase from the hour when the customer saw it until it finished. The offer seen last wins, then the
    one sent last, then the smallest id; ``no_offer`` stands where none can claim.
    """
    claims = attributed.where("viewed_same = 1").select(
        F.col("person").alias("viewer"), F.col("view_time_same").alias("seen"), "finish",
        F.struct((-F.col("view_time_same")).alias("seen"), (-F.col("time")).alias("sent"), "offer_id").alias("claim"))
    bought = hourly_purchases(events)
    return (bought.join(claims, (F.col("person") == F.col("viewer")) & F.col("time").between(F.col("seen"), F.col("finish")), "left")
            .groupBy(*bought.columns).agg(F.min("claim").alias("claim"))
            .select("person", "time", F.coalesce("claim.offer_id", F.lit(NO_OFFER)).alias("offer_id"),
                    (-F.col("claim.sent")).alias("sent_time"), "purchases", "spend"))


def revenue_per_offer(credited: DataFrame) -> DataFrame:
    """Purchases and revenue credited to each offer, and to none."""
    return credited.groupBy("offer_id").agg(F.sum("purchases").alias("purchases"), F.sum("spend").cast(MONEY).alias("spend"))


def response_curve(events: DataFrame, receipts: DataFrame, cat: Catalogue, log_end: int, days: int = 10) -> DataFrame:
    """Mean spend on each day after an offer arrives, for customers who saw it and those who didn't.

    ``receipts`` has ``person``, ``time``, ``offer_id`` and ``viewed``. A day counts only if the log covers all of it. Spend is
    added up per offer and day right after the join, so nothing is kept per receipt.
    """
    day = F.ceil((F.col("hour") - F.col("time")) / 24).cast("int")
    bought = hourly_purchases(events).select(F.col("person").alias("buyer"), F.col("time").alias("hour"), "spend")
    covered = F.col("time") + 24 * F.col("day") <= log_end
    spend = (receipts.join(bought, (F.col("person") == F.col("buyer")) & (F.col("hour") > F.col("time"))
                           & (F.col("hour") <= F.col("time") + 24 * days))
             .withColumn("day", day).where(covered).groupBy("offer_id", "day", "viewed").agg(F.sum("spend").alias("spend")))
    every_day = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day")
    counts = (receipts.groupBy("offer_id", "time", "viewed").agg(F.count(F.lit(1)).alias("n")).select("*", every_day)
              .where(covered).groupBy("offer_id", "day", "viewed").agg(F.sum("n").alias("n")))
    seen, unseen = F.col("viewed") == 1, F.col("viewed") == 0
    found = counts.join(spend, ["offer_id", "day", "viewed"], "left").groupBy("offer_id", "day").agg(*[
        F.sum(F.when(side, F.col(c))).alias(f"{c}_{name}")
        for c in ("n", "spend") for name, side in (("seen", seen), ("unseen", unseen))])

    def mean(side: str):
        total = F.coalesce(F.col(f"spend_{side}"), F.lit(0)).cast("double")
        return F.when(F.col(f"n_{side}") > 0, total / F.col(f"n_{side}")).alias(f"mean_{side}")

    return (cat.offers.select(F.col("id").alias("offer_id"), every_day).join(found, ["offer_id", "day"], "left")
            .select("offer_id", "day", *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"n_{s}") for s in ("seen", "unseen")],
                    mean("seen"), mean("unseen")))


def paired_arms(people: DataFrame, events: DataFrame, seed: int = SEED) -> DataFrame:
    """Split all customers into the arms ``new`` and ``old`` of an experiment.

    Customers in order of their spend form pairs, and a draw fixed by the seed and the pair's first customer sends one to each
    arm; so both arms hold as many customers of every kind of spender. ``people`` has one row per ``id``.
    """
    spend = hourly_purchases(events).groupBy("person").agg(F.sum("spend").alias("spend"))
    rows = (people.select(F.col("id").alias("person")).join(spend, "person", "left")
            .withColumn("spend", F.coalesce("spend", F.lit(0)).cast(MONEY))
            .withColumn("order", F.struct(-F.col("spend"), "person")))
    ranked = numbered(rows, "order", "rank").withColumn("pair", F.floor(F.col("rank") / 2) + 1)
    leader = F.first("person").over(Window.partitionBy("pair").orderBy("rank"))
    leader_is_new = seeded_unit(seed, F.lit("arm"), leader) < 0.5
    return ranked.select("person", "spend", "pair", F.when(leader_is_new == (F.col("rank") % 2 == 0), "new").otherwise("old")
                         .alias("arm"))


def detectable_difference(arms: DataFrame, profits: DataFrame, profit: str, power: float = 0.8,
                          significance: float = 0.05) -> DataFrame:
    """The smallest difference in mean profit between the arms that a two-sided test finds with the stated power.

    ``profits`` has past profits per offer sent; a customer counts with their mean. Pairing can only make the test sharper.
    One row; null if an arm has fewer than two customers with a past profit.
    """
    z = NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(power)
    usual = profits.groupBy("person").agg(F.avg(F.col(profit).cast("double")).alias("usual"))
    side = {arm: F.when(F.col("arm") == arm, F.col("usual")) for arm in ("new", "old")}
    return (arms.join(usual, "person")
            .agg(*[f(c).alias(f"{name}_{arm}") for arm, c in side.items() for name, f in (("n", F.count), ("v", F.var_samp))])
            .select("n_new", "n_old", F.lit(significance).alias("significance"), F.lit(power).alias("power"),
                    (z * F.sqrt(F.col("v_new") / F.col("n_new") + F.col("v_old") / F.col("n_old"))).alias("difference")))
