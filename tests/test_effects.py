"""Comparing policies offline, the experiment's detectable difference, and how purchases are credited."""

import math
from statistics import mean

import pytest
from pyspark.sql import functions as F

from offerlens.operators import effects, log_checks, prepare


def test_detectable_difference(spark):
    arms = spark.createDataFrame([("a", "new"), ("b", "new"), ("c", "old"), ("d", "old"), ("e", "old")], "person string, arm string")
    profits = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 6.0), ("c", 0.0), ("d", 5.0)], "person string, profit double")
    found = effects.detectable_difference(arms, profits, "profit").first()
    # 2.8016 is the sum of the normal quantiles for 0.05 on both sides and a power of 0.8.
    assert (found["n_new"], found["n_old"]) == (2, 2)
    assert found["difference"] == pytest.approx(2.8016 * math.sqrt(8 / 2 + 12.5 / 2), rel=1e-4)


def test_arms_are_fair_and_follow_the_seed(spark):
    people = spark.range(5001).select(F.concat(F.lit("c"), "id").alias("id"))
    events = spark.range(3000).select(F.concat(F.lit("c"), "id").alias("person"), F.lit("transaction").alias("event"),
                                      F.col("id").alias("time"), (F.col("id") % 50).cast("double").alias("amount"))
    arms = effects.paired_arms(people, events, seed=1).toPandas().sort_values(["spend", "person"], ascending=[False, True])
    counts = arms.arm.value_counts()
    assert abs(counts["new"] - counts["old"]) == 1
    assert list(arms.pair) == [i // 2 + 1 for i in range(5001)]
    assert (arms.groupby("pair").arm.nunique()[:2500] == 2).all()
    assert 0.45 < (arms.iloc[0:5000:2].arm == "new").mean() < 0.55
    again = effects.paired_arms(people.repartition(7), events.repartition(3), seed=1).toPandas()
    other = effects.paired_arms(people, events, seed=2).toPandas()
    drawn = arms.set_index("person").arm
    assert (again.set_index("person").arm.reindex(drawn.index) == drawn).all()
    assert (other.set_index("person").arm.reindex(drawn.index) != drawn).any()


def test_credits_go_to_the_offer_seen_last(spark):
    claims = [("p", 0, "x", 1, 6, 100), ("p", 6, "z", 1, 12, 20), ("p", 6, "y", 1, 12, 20), ("p", 0, "w", 0, None, 100)]
    attributed = spark.createDataFrame(claims, "person string, time long, offer_id string, viewed_same int, "
                                               "view_time_same long, finish long")
    events = spark.createDataFrame(
        [("p", "transaction", h, a) for h, a in [(0, 1.0), (6, 2.0), (12, 3.0), (12, 3.0), (18, None), (30, 4.0)]]
        + [("q", "transaction", 0, 9.5)], "person string, event string, time long, amount double")
    credited = effects.credit_purchases(events, attributed)
    assert {(r["person"], r["time"]): (r["offer_id"], r["sent_time"], r["purchases"], float(r["spend"]))
            for r in credited.collect()} == {
        ("p", 0): ("no_offer", None, 1, 1.0), ("p", 6): ("x", 0, 1, 2.0), ("p", 12): ("y", 6, 2, 6.0),
        ("p", 30): ("x", 0, 1, 4.0), ("q", 0): ("no_offer", None, 1, 9.5)}
    total = effects.revenue_per_offer(credited).agg(F.sum("purchases"), F.sum("spend")).first()
    assert (total[0], float(total[1])) == (6, 22.5)


def test_failing_rows_name_their_checks(spark):
    offers = spark.createDataFrame([("a", "bogo", 5, 5, 1.5, ["web"])],
                                   "id string, offer_type string, reward int, difficulty int, duration double, channels array<string>")
    people = spark.createDataFrame([("p",)], "id string")
    def row(person, event, time, spaced=None, plain=None, amount=None):
        return person, event, time, (spaced, plain, amount, None)
    log = spark.createDataFrame([
        row("p", "offer received", 6, "a"), row("p", "offer viewed", 0, "a"), row("p", "offer viewed", 6, "a"),
        row("p", "offer completed", 42, plain="a"), row("p", "offer completed", 48, plain="a"),
        row("p", "offer viewed", 6, "b", "a"), row("q", "transaction", 6), row("q", "transaction", 6), row("q", "transaction", 6),
        row("p", "offer viewed", 7), row("p", "Transaction", 7, amount=1.0),
    ], "person string, event string, time long, value struct<`offer id`: string, offer_id: string, amount: double, reward: double>")
    failing = log_checks.failing_rows(log, people, prepare.catalogue(offers))
    assert {(r["person"], r["event"], r["time"], r["n_rows"], *sorted(r["checks"])) for r in failing.collect()} == {
        ("p", "offer viewed", 0, 1, "view_unsent"), ("p", "offer completed", 48, 1, "completion_invalid"),
        ("p", "offer viewed", 6, 1, "two_offer_ids", "unknown_offer"), ("q", "transaction", 6, 1, "no_amount", "no_profile"),
        ("q", "transaction", 6, 2, "no_amount", "no_profile", "repeated"), ("p", "offer viewed", 7, 1, "no_offer_id"),
        ("p", "Transaction", 7, 1, "unknown_kind")}
    counts = {r["check"]: (r["n_rows"], r["n_persons"]) for r in log_checks.count_failures(failing).collect()}
    assert counts["no_profile"] == (3, 1) and counts["repeated"] == (2, 1) and counts["view_unsent"] == (1, 1)
    empty = log_checks.count_failures(failing.limit(0)).collect()
    assert len(empty) == 9 and all(r["n_rows"] == r["n_persons"] == 0 for r in empty)
