"""Brute-force, round-trip and held-out checks of the queries whose result is not stated in SQL.

Every table here is small, made up for the test, and carries odd rows: nulls, repeated values and repeated keys.
"""

import math
import os
import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from offerlens.operators import  pca, profiling
from offerlens.plans import learning
from offerlens.plans.context import at_once
from offerlens.sources.store import write_table


def _long(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")


def test_approx_distinct_counts_within_error(spark):
    rng = np.random.default_rng(5)
    rows = []
    truth = {}
    for hour, n in ((0, 3000), (6, 40), (12, 1), (18, 0), *((24 + n, n) for n in range(60, 100))):
        people = [f"p{i}" for i in range(n)]
        truth[hour] = n
        # Every person appears one to three times, plus a row with no person.
        rows += [(hour, "transaction", p) for p in people for _ in range(int(rng.integers(1, 4)))]
        rows.append((hour, "transaction", None))
    df = spark.createDataFrame(rows, "time bigint, event string, person string")
    got = {r["time"]: r["approx_persons"] for r in profiling.approx_distinct_counts(df).collect()}
    for hour, n in truth.items():
        assert got[hour] == n if n < 100 else abs(got[hour] - n) <= 4 * 0.02 * n


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(11)
    values = list(rng.exponential(10.0, 5000).round(2)) + [3.0] * 500 + [None] * 20
    probs = (0.01, 0.25, 0.5, 0.75, 0.99)
    got = {r["q"]: r["value"] for r in profiling.approx_quantiles(_long(spark, values), probs, accuracy=100).collect()}
    clean = np.sort(np.array([v for v in values if v is not None]))
    n = len(clean)
    for p in probs:
        lo = np.searchsorted(clean, got[p], side="left")
        hi = np.searchsorted(clean, got[p], side="right")
        target = p * n
        # The sketch promises a rank within n / accuracy of the exact one.
        assert lo - n / 100 - 1 <= target <= hi + n / 100 + 1


def test_density_matches_brute_force(spark):
    values = [1.0, 1.0, 1.0, 2.5, 3.0, 7.0, 7.0, None, -2.0]
    got = profiling.density_estimate(_long(spark, values), points=25).orderBy("point").collect()
    x = np.array([v for v in values if v is not None])
    n, sd = len(x), x.std(ddof=1)
    h = 1.06 * sd * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 25)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["point"] for r in got] == list(range(1, 26))
    assert np.allclose([r["x"] for r in got], grid)
    assert np.allclose([r["density"] for r in got], want, rtol=1e-9)


def test_density_of_constant_column_is_empty(spark):
    assert profiling.density_estimate(_long(spark, [4.0, 4.0, None])).count() == 0


def test_principal_components_match_numpy(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 1))
    data = np.hstack([base * 3 + rng.normal(0, 0.2, (400, 1)), base * -1 + rng.normal(0, 0.5, (400, 1)),
                      rng.normal(0, 1, (400, 1))])
    data = np.vstack([data, data[:5]])  # repeated rows count twice
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double")
    mean, comps, explained = pca.principal_components(df, ["a", "b", "c"], k=2)
    cov = np.cov(data.T, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    assert np.allclose(mean, data.mean(0))
    assert np.allclose(explained, vals[order][:2] / vals.sum())
    for r in range(2):
        assert abs(abs(float(np.dot(comps[r], vecs[:, order[r]]))) - 1.0) < 1e-9
    first = pca.project(df, ["a", "b", "c"], mean, comps, explained).first()
    assert first["pc1"] == pytest.approx(float(np.dot(data[0] - mean, comps[0])))


def _groups(spark, centres, size=30, spread=0.2, seed=4):
    rng = np.random.default_rng(seed)
    rows = []
    for g, c in enumerate(centres):
        rows += [(g, *map(float, rng.normal(c, spread))) for _ in range(size)]
    rows += rows[:3]  # repeated tuples
    return spark.createDataFrame(rows, "truth int, x double, y double")


def _pure(labelled, label="label"):
    """Every true group maps to one label and no two groups share one."""
    pairs = {(r["truth"], r[label]) for r in labelled.select("truth", label).collect()}
    by_truth = {}
    for t, lab in pairs:
        by_truth.setdefault(t, set()).add(lab)
    labels = [next(iter(s)) for s in by_truth.values()]
    return all(len(s) == 1 for s in by_truth.values()) and len(set(labels)) == len(labels)


def test_segment_steps_run_at_the_same_time():
    both = threading.Barrier(2)  # lets nobody pass until two steps have come
    assert at_once(lambda: both.wait(10) >= 0, lambda: both.wait(10) >= 0) == [True, True]


def _success_rows(spark, n, seed):
    """Rows with the success model's columns; success is planted: bogo offers to incomes above 60,000."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        offer_type = ["bogo", "discount", "informational"][i % 3]
        income = None if i % 17 == 0 else float(rng.integers(30, 120) * 1000)
        gender = [None, "F", "M", "O"][i % 4]
        age = None if i % 19 == 0 else float(rng.integers(18, 90))
        label = int(offer_type == "bogo" and (income or 0) > 60000)
        rows.append((age, income, int(income is None), 17000 + int(rng.integers(0, 1500)), 10, 7.0, 5,
                     1, int(i % 2), offer_type, gender, label))
    return spark.createDataFrame(rows, "age double, income double, missing_demographics int, "
                                       "member_epoch_days int, difficulty int, duration double, reward_t int, "
                                       "email int, web int, offer_type string, gender string, label int")


def test_cluster_sweep_does_not_depend_on_parallel_fits(spark, sf0001):
    from offerlens.plans.segments import cluster_sweep
    one = cluster_sweep(spark, sf0001, range(2, 6), parallelism=1).orderBy("k").collect()
    many = cluster_sweep(spark, sf0001, range(2, 6), parallelism=3).orderBy("k").collect()
    assert [r["k"] for r in one] == [r["k"] for r in many] == [2, 3, 4, 5]
    for a, b in zip(one, many):
        assert a["silhouette"] == pytest.approx(b["silhouette"], rel=1e-9)
        assert a["sse"] == pytest.approx(b["sse"], rel=1e-9)
        assert a["best"] == b["best"]


def test_grid_search_keeps_the_best_settings(spark, sf0001):
    found = learning.grid_search(spark, sf0001, rungs=(2, 4)).toPandas()
    first, second = (found[found.trees == trees] for trees in (2, 4))
    assert (len(first), len(second), found.best.sum()) == (12, 4, 1)
    kept = first.sort_values("accuracy", ascending=False, kind="stable").head(4)
    columns = ["max_depth", "subsample", "feature_subset"]
    assert set(map(tuple, second[columns].values)) == set(map(tuple, kept[columns].values))
    assert found[found.best == 1].accuracy.iloc[0] == found.accuracy.max()


def test_bootstrap_refits_on_other_rows(spark, sf0001):
    row = learning.bootstrap_interval(spark, sf0001, rounds=3, trees=3).first()
    assert row.replicates == 3 and 0 < row.lo < row.mean_rmse < row.hi
    rows = spark.range(20_000).selectExpr("cast(id as string) as person", "0 as time", "'o' as sent_offer_id")
    drawn = learning.resampled(rows, 0.7, 1, 2)
    assert abs(drawn.count() - 14_000) < 500 and abs(drawn.distinct().count() - 20_000 * 0.5034) < 400
