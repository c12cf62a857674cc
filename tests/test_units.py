"""Worked examples and brute-force checks of single operators on small tables built here (all made up)."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.functions.columns import date_features, normal_cdf, offer_id_of
from offerlens.operators import  prepare, splits
from offerlens.operators.encode import (MedianModeImputer, PopulationScaler, SortedVocabularyEncoder,
                                        SortedVocabularyEncoderModel)
from offerlens.plans.context import Build
from offerlens.sources import store
from offerlens.sources.feed import parse_feed, valid_lines


def test_spaced_offer_id_wins(spark):
    df = spark.createDataFrame([(("a", "b"),), ((None, "b"),), ((None, None),)],
                               "value struct<`offer id`: string, offer_id: string>")
    assert [r[0] for r in df.select(offer_id_of("value")).collect()] == ["a", "b", None]


def test_median_rounds_half_to_even_and_mode_takes_smallest(spark):
    df = spark.createDataFrame([(54.0, "F"), (55.0, "M"), (None, None)], "age double, gender string")
    model = MedianModeImputer(numericCols=["age"], categoricalCols=["gender"], roundCols=["age"]).fit(df)
    assert model.fills == {"age": 54.0, "gender": "F"}
    filled = model.transform(df).collect()
    assert filled[2]["age"] == 54.0 and filled[2]["gender"] == "F"


def test_weekday_starts_on_monday(spark):
    df = spark.createDataFrame([("2017-04-21",)], "d string").select(F.to_date("d").alias("d"))
    row = date_features(df, "d").first()
    assert row["member_weekday"] == 4 and row["member_epoch_days"] == 17277


def test_population_scale(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    model = PopulationScaler(inputCols=["x"], outputCols=["z"]).fit(df)
    assert model.stats["x"][1] == pytest.approx(1.1180, abs=1e-4)


def test_encoder_fails_on_unseen_values(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "t string")
    model = SortedVocabularyEncoder(inputCols=["t"], outputCols=["c"]).fit(train)
    assert {r["t"]: r["c"] for r in model.transform(train).collect()} == {"b": 1, "a": 0, None: None}
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("z",)], "t string")).collect()


def test_encoder_of_many_values_saved_and_reloaded(spark, tmp_path):
    df = spark.range(200_000).selectExpr("lpad(id, 6, '0') as v", "if(id % 2 = 0, 'x', 'y') as w", "cast(id as int) as n")
    SortedVocabularyEncoder(inputCols=["v", "w"], outputCols=["a", "b"]).fit(df).write().save(f"{tmp_path}/codes")
    model = SortedVocabularyEncoderModel.load(f"{tmp_path}/codes")
    assert model.transform(df).where("a = n and b = n % 2").count() == 200_000
    assert model.decode(model.transform(df), "v", "a", "back").where("v = back").count() == 200_000


def test_three_way_split_bounds(spark):
    df = spark.createDataFrame([(369,), (370,), (449,), (450,)], "time bigint")
    got = [r["split"] for r in splits.time_split_three_way(df).orderBy("time").collect()]
    assert got == ["train", "validation", "validation", "test"]


def test_stratified_folds_are_balanced_and_stable(spark):
    rows = [(f"p{i}", i, i % 3 == 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "person string, time bigint, label boolean").withColumn(
        "label", F.col("label").cast("int"))
    a = splits.stratified_folds(df, ["person", "time"], "label", 3)
    sizes = a.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == lab]
        assert max(counts) - min(counts) <= 1
    b = splits.stratified_folds(df.repartition(7), ["person", "time"], "label", 3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_customer_split_takes_exactly_seventy_percent(spark):
    rows = [(f"p{i % 37}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "person string, time bigint")
    out = splits.customer_split(df)
    fit = out.filter(F.col("side") == "fit").select("person").distinct().count()
    assert fit == math.floor(0.7 * 37)
    assert out.groupBy("person").agg(F.count_distinct("side").alias("n")).filter("n > 1").count() == 0


def test_holdout_share(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    share = splits.holdout(df, ["k"]).agg(F.avg((F.col("side") == "holdout").cast("double"))).first()[0]
    assert abs(share - 0.3) < 0.01


def test_normal_cdf_accuracy(spark):
    zs = [-4.0, -1.96, -0.5, 0.0, 0.3, 1.0, 1.645, 3.2]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf(F.col("z"))).collect()]
    for z, g in zip(zs, got):
        assert abs(g - 0.5 * (1 + math.erf(z / math.sqrt(2)))) < 1e-7


def _blobs(spark):
    rng = np.random.default_rng(7)
    pts = []
    for cx, cy in ((0, 0), (5, 5), (0, 6)):
        pts += [(cx + rng.normal(0, 0.3), cy + rng.normal(0, 0.3)) for _ in range(40)]
    pts += [(20.0, 20.0), (-15.0, 3.0)]
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return rows, spark.createDataFrame(rows, "i int, x double, y double")


def plain_dbscan(xy: np.ndarray, eps: float, min_points: int) -> list[tuple[int, int]]:
    """Core flag and label of every point, from all distances."""
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    core = (d <= eps).sum(1) >= min_points
    comp = -np.ones(len(xy), dtype=int)
    for start in range(len(xy)):
        if core[start] and comp[start] < 0:
            stack, comp[start] = [start], start
            while stack:
                a = stack.pop()
                for b in np.where((d[a] <= eps) & core & (comp < 0))[0]:
                    comp[b] = start
                    stack.append(b)
    number = {r: k for k, r in enumerate(sorted(set(comp[core])))}
    near = [min(((d[i, j], number[comp[j]]) for j in np.where(core & (d[i] <= eps))[0]), default=(0, -1))
            for i in range(len(xy))]
    return [(1, number[comp[i]]) if core[i] else (0, near[i][1]) for i in range(len(xy))]


def test_feed_lines_are_validated_exactly(spark):
    # Delivered lines made up for the test: good ones with stray white space or an extra key, and bad ones.
    lines = [
        (1, '{"person": "a", "event": "transaction", "value": {"amount": 2.5}, "time": 6} \t'),
        (2, ' {"person": "a", "event": "offer received", "value": {"offer id": "o1"}, "time": 0, "note": "x"}'),
        (3, '{"person": "a", "event": "transaction", "value": {"amount": 2.5}, "time": "6h"}'),
        (4, '{"persn": "a", "event": "transaction", "value": {}, "time": 6}'),
        (5, '{"person": null, "event": "transaction", "value": {}, "time": 6}'),
        (6, '{"person": "a", "event": "transaction", "val'),
        (7, '{"person": 7, "event": "transaction", "value": {}, "time": 6}'),
    ]
    df = spark.createDataFrame([(i, 1, None, p) for i, p in lines],
                               "feed_id bigint, batch_id bigint, arrived_at timestamp_ntz, payload string")
    parsed = parse_feed(df)
    assert sorted(r["feed_id"] for r in valid_lines(parsed).collect()) == [1, 2]
    reasons = {r["feed_id"]: r["reason"] for r in parsed.collect()}
    assert reasons[3] == "bad_time" and reasons[4] == "bad_person" and reasons[6] == "malformed_json"


def test_hourly_spend_restart_does_not_double_count(spark):
    from offerlens.streaming.feed import hourly_spend
    root = tempfile.mkdtemp(prefix="stream-")
    feed = os.path.join(root, "feed")
    # Delivered lines made up for the test; line 2 is a resend of line 1.
    rows = [(1, 1, None, '{"person": "a", "event": "transaction", "value": {"amount": 2.5}, "time": 6}'),
            (2, 2, None, '{"person": "a", "event": "transaction", "value": {"amount": 2.5}, "time": 6}'),
            (3, 2, None, '{"person": "b", "event": "transaction", "value": {"amount": 1.0}, "time": 12}')]
    schema = "feed_id bigint, batch_id bigint, arrived_at timestamp_ntz, payload string"
    spark.createDataFrame(rows[:2], schema).write.parquet(os.path.join(feed, "part1"))
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    hourly_spend(spark, os.path.join(feed, "*"), out, ck)
    hourly_spend(spark, os.path.join(feed, "*"), out, ck)
    spark.createDataFrame(rows[2:], schema).write.parquet(os.path.join(feed, "part2"))
    hourly_spend(spark, os.path.join(feed, "*"), out, ck)
    got = {r["time"]: (r["n"], float(r["spend"])) for r in spark.read.parquet(out).collect()}
    assert got == {6: (1, 2.5), 12: (1, 1.0)}


def test_feed_lines_with_wrong_value_types_are_rejected(spark):
    value = '{"person": "a", "event": "transaction", "time": 1, "value": %s}'  # lines made up for the test
    values = {'{"amount": 7.5, "reward": 2}': None, '{"amount": null}': None, '{"amount": "7.5"}': "bad_amount",
              '{"offer id": 42}': "bad_offer_id", '{"offer_id": true}': "bad_offer_id", '{"reward": "x"}': "bad_reward"}
    lines = spark.createDataFrame([(i, value % v) for i, v in enumerate(values)], "feed_id bigint, payload string")
    lines = lines.selectExpr("feed_id", "0L AS batch_id", "timestamp_ntz'2020-01-01 00:00:00' AS arrived_at", "payload")
    from offerlens.sources.feed import parse_feed
    found = {r["feed_id"]: r["reason"] for r in parse_feed(lines).collect()}
    assert found == dict(enumerate(values.values()))


def test_event_join_holds_customers_not_events(spark, sf0001):
    b = Build(spark, sf0001)
    plan = prepare.enrich_events(b.tables.transcript, b.tables.profile, b.catalogue)._jdf.queryExecution().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_same_rows_counts_copies_and_nulls(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a int, b string")
    one = table((1, None), (1, None), (2, "x"))
    assert store.same_rows(one, table((2, "x"), (1, None), (1, None)))
    assert not store.same_rows(one, table((1, None), (2, "x"), (2, "x")))
    assert not store.same_rows(one, one.limit(0)) and not store.same_rows(one.limit(0), one)
