"""Model queries: the offer-success classifier, its validation and its use on new offers, the model imputer, the
two-part profit model and the campaign planned with it, a bootstrap interval of the profit error, and the whole dataset
build."""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import NO_OFFER, SEED
from offerlens.functions.columns import seeded_unit
from offerlens.operators import attribution, history, metrics, models, policy, splits
from offerlens.operators import datasets as D
from offerlens.plans.context import Build, at_once
from offerlens.plans.datasets import customer_rows, profit_table, success_rows
from offerlens.session import work_dir
from offerlens.sources import feed, store

KEY = ["person", "time", "offer_id"]

# Most boosted trees per model; boosting stops earlier once held-out rows no longer gain.
TREES = 200
# Refits of the profit model for its error interval, and how many run at a time.
REFITS, REFITS_AT_ONCE = 24, 8


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Model inputs written once and read back, so each boosting round rereads a table, not the whole lineage."""
    return store.write_table(df, work_dir(spark, name))


def _f1_rows(scored: DataFrame, name: str) -> list[tuple[str, str, float]]:
    report = {r["row"]: r for r in metrics.classification_report(scored).collect()}
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.select(F.col("probability").cast("double"), F.col("label").cast("double")))
    return [(name, "f1_class_1", float(report["1"]["f1"])), (name, "accuracy", float(report["accuracy"]["f1"])),
            (name, "auc", float(auc))]


def _saved_success_model(b: Build, rows: DataFrame, trees: int) -> models.SuccessModel:
    """The success model fitted on the training rows, saved and reloaded."""
    path = work_dir(b.spark, "success-model")
    train = rows.filter(F.col("split") == "train")
    models.SuccessModel.fit(train, b.catalogue.channel_columns, trees=trees).save(b.spark, path)
    return models.SuccessModel.load(b.spark, path)


def success_model(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Boosted-tree probability of offer success for the test rows, from a pipeline (imputer, encoder, trees)
    fitted on training rows, saved and reloaded before scoring."""
    b = Build(spark, data_dir)
    rows = _stored(spark, success_rows(b), "success-rows")
    scored = _saved_success_model(b, rows, trees).transform(rows.filter(F.col("split") == "test"))
    return scored.select(*KEY, "label", "probability", "prediction")


def score_new_offers(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Chance of success of each newly delivered offer, from the saved success model: one row per distinct receipt of
    a known offer among the valid feed lines, late ones included."""
    b = Build(spark, data_dir)
    model = _saved_success_model(b, _stored(spark, success_rows(b), "success-rows"), trees)
    delivered = feed.as_log_rows(feed.valid_lines(feed.parse_feed(b.tables.event_feed)))
    new = attribution.receipts(delivered, b.catalogue).select(*KEY)
    return model.transform(attribution.with_features(new, b.people, b.catalogue)).select(
        *KEY, "probability", "prediction")


def success_evaluation(spark: SparkSession, data_dir: str, trees: int = TREES, seed: int = SEED) -> DataFrame:
    """How well the success model predicts rows it has not seen: a random holdout, unseen customers and the final
    test campaigns. Each scheme fits its own model, and both of its sides are scored."""
    b = Build(spark, data_dir)
    rows = _stored(spark, success_rows(b), "success-rows")
    train = rows.filter(F.col("split") == "train")
    schemes = {"holdout": splits.holdout(train, KEY, 0.3, seed), "customer": splits.customer_split(train, 0.7, seed),
               "final": rows.withColumn("side", F.when(F.col("split") == "train", "fit").otherwise("test"))}
    reports = []
    for scheme, sided in schemes.items():
        sided = _stored(spark, sided.replace({"holdout": "test"}, subset=["side"]), f"{scheme}-rows")
        model = models.SuccessModel.fit(sided.filter(F.col("side") == "fit"), b.catalogue.channel_columns, trees=trees)
        reports.append(_evaluated(spark, model, sided, "side", ["fit", "test"]).select(F.lit(scheme).alias("scheme"), "*"))
    return reports[0].union(reports[1]).union(reports[2])


def _evaluated(spark: SparkSession, model: models.SuccessModel, rows: DataFrame, side: str, sides: list[str]
               ) -> DataFrame:
    """Counts, rates and ROC area of the model's predictions, one row per side."""
    scored = _stored(spark, model.transform(rows).select(side, "label", "prediction", "probability"), "scored-rows")
    areas = spark.createDataFrame([(s, metrics.roc_area(scored.filter(F.col(side) == s))) for s in sides],
                                  f"{side} string, auc double")
    return metrics.binary_report(scored, side, sides).join(areas, side)


def compare_feature_sets(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Whether customer segments and offer history improve the success model: fitted before hour 370 on four growing
    feature sets and validated on the campaigns up to hour 450."""
    from offerlens.plans.segments import segment_features_3d, segment_features_4d
    b = Build(spark, data_dir)
    outcomes, four, three = at_once(lambda: b.stored_outcomes, lambda: segment_features_4d(spark, data_dir),
                                    lambda: segment_features_3d(spark, data_dir))
    past, ratios = history.history_features(outcomes, b.catalogue, with_counts=True)
    rows = splits.time_split_three_way(D.success_rows(outcomes, b.catalogue.channel_columns).drop("split"))
    rows = _stored(spark, rows.filter(F.col("split") != "test").join(four, KEY, "left").join(three, KEY, "left")
                   .join(past, KEY, "left"), "feature-set-rows")
    labels_4d, labels_3d = four.columns[len(KEY):], three.columns[len(KEY):]
    sets = {"base": {}, "segments_4d": {"categories": labels_4d}, "segments_3d": {"categories": labels_4d + labels_3d},
            "history": {"categories": labels_4d + labels_3d, "extra": ratios}}

    def rated(name: str) -> tuple:
        model = models.SuccessModel.fit(rows.filter(F.col("split") == "train"), b.catalogue.channel_columns, trees=trees,
                                        **sets[name])
        fit, val = _evaluated(spark, model, rows, "split", ["train", "validation"]).orderBy("split").collect()
        return name, fit["n"], val["n"], fit["f1"], val["f1"], val["auc"]

    found = at_once(*[lambda name=name: rated(name) for name in sets])
    best = max(found, key=lambda r: round(r[4], 9))[0]  # the first of equals, which is the smallest set
    return spark.createDataFrame([(*r, int(r[0] == best)) for r in found],
                                 "feature_set string, n_fit bigint, n_validation bigint, f1_fit double, "
                                 "f1_validation double, auc_validation double, best int")


def validate_time(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Success model fitted on receipts before hour 370, with F1, accuracy and AUC on both sides up to 450."""
    b = Build(spark, data_dir)
    rows = _stored(spark, splits.time_split_three_way(success_rows(b).drop("split")), "success-rows")
    model, _ = models.fit_success(rows.filter(F.col("split") == "train"), b.catalogue.channel_columns, trees=trees)
    out = []
    for side in ("train", "validation"):
        scored = models.probability_of_one(model.transform(rows.filter(F.col("split") == side)))
        out += _f1_rows(scored, side)
    return spark.createDataFrame(out, "split string, metric string, value double")


def validate_kfold(spark: SparkSession, data_dir: str, k: int = 3, trees: int = TREES, seed: int = SEED
                   ) -> DataFrame:
    """F1 of class 1 of the success model on each of three seeded stratified folds, with mean and population
    standard deviation."""
    b = Build(spark, data_dir)
    train = success_rows(b).filter(F.col("split") == "train")
    folded = _stored(spark, splits.stratified_folds(train, KEY, "label", k, seed), "folded-rows")

    def rated(f: int) -> tuple[str, float]:
        model, _ = models.fit_success(folded.filter(F.col("fold") != f), b.catalogue.channel_columns, trees=trees)
        scored = models.probability_of_one(model.transform(folded.filter(F.col("fold") == f)))
        return str(f), float(metrics.classification_report(scored).filter(F.col("row") == "1").first()["f1"])

    out = at_once(*[lambda f=f: rated(f) for f in range(k)])
    vals = [v for _, v in out]
    mean = sum(vals) / len(vals)
    std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
    return spark.createDataFrame(out + [("mean", mean), ("std", std)], "fold string, f1 double")


def success_grid() -> list[dict]:
    """The settings that ``grid_search`` starts with: depth, row sampling and feature sampling."""
    return [{"maxDepth": depth, "subsamplingRate": rows, "featureSubsetStrategy": columns}
            for depth in (4, 7) for rows in (0.5, 1.0) for columns in ("0.5", "0.7", "all")]


def grid_search(spark: SparkSession, data_dir: str, rungs: tuple[int, ...] = (10, TREES, 500), keep: int = 3,
                seed: int = SEED) -> DataFrame:
    """Success-model settings chosen by three-fold cross-validated accuracy, by successive halving: all settings are
    compared with few trees, and only the best ``1 / keep`` of them go on to the next rung. One row per setting and rung that
    was fitted; ``best`` marks the choice. ``trees`` is the most that a setting may take: boosting stops early, as in the
    success model."""
    b = Build(spark, data_dir)
    train = success_rows(b).filter(F.col("split") == "train")
    folded = _stored(spark, models.with_stop_rows(splits.stratified_folds(train, KEY, "label", 3, seed)), "folded-rows")
    sides = []
    for fold in range(3):  # the features of a fold depend on its own training rows alone
        pipeline, _ = models.success_pipeline(b.catalogue.channel_columns)
        prepare = Pipeline(stages=pipeline.getStages()[:-1]).fit(folded.filter(F.col("fold") != fold))
        sides.append(_stored(spark, prepare.transform(folded).select("features", "label", "fold", models.STOP_ROWS),
                             f"fold-{fold}"))
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")

    def accuracy(task: tuple[dict, int, int]) -> float:
        setting, trees, fold = task
        gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, seed=seed, validationTol=0.0,
                            validationIndicatorCol=models.STOP_ROWS, **setting)
        fitted = gbt.fit(sides[fold].filter(F.col("fold") != fold))
        return evaluator.evaluate(fitted.transform(sides[fold].filter(F.col("fold") == fold)))

    left, rows = success_grid(), []
    with ThreadPoolExecutor(8) as pool:
        for trees in rungs:
            found = list(pool.map(accuracy, [(setting, trees, fold) for setting in left for fold in range(3)]))
            means = [sum(found[3 * i:3 * i + 3]) / 3 for i in range(len(left))]
            rows += [(s["maxDepth"], trees, s["subsamplingRate"], s["featureSubsetStrategy"], mean)
                     for s, mean in zip(left, means, strict=True)]
            order = sorted(range(len(left)), key=lambda i: (-means[i], i))
            left = [left[i] for i in order[:-(-len(left) // keep)]]
    best = max(range(len(rows)), key=lambda i: (rows[i][4], -i))
    return spark.createDataFrame([(*r, int(i == best)) for i, r in enumerate(rows)],
                                 "max_depth int, trees int, subsample double, feature_subset string, "
                                 "accuracy double, best int")


def feature_importance(spark: SparkSession, data_dir: str, n: int = 20, trees: int = TREES) -> DataFrame:
    """The 20 most important features of the success model fitted with history ratios as extra features."""
    b = Build(spark, data_dir)
    outcomes = b.stored_outcomes
    feats, names = history.history_features(outcomes, b.catalogue)
    rows = _stored(spark, D.success_rows(outcomes, b.catalogue.channel_columns).join(feats, KEY, "left"),
                   "success-rows")
    model, features = models.fit_success(rows.filter(F.col("split") == "train"), b.catalogue.channel_columns,
                                         extra=names, trees=trees)
    top = models.top_importances(model, features, n)
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(top)],
                                 "rank int, feature string, importance double")


def impute_model(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Missing age, income and gender predicted from join-date features by boosted trees fitted on training rows;
    known values stay; the fitted models are saved and reloaded before they fill."""
    rows = customer_rows(Build(spark, data_dir))
    imputer = models.ModelImputer(trees=trees).fit(rows.filter(F.col("split") == "train"))
    path = work_dir(spark, "model-imputer")
    imputer.save(spark, path)
    return models.ModelImputer.load(spark, path).transform(rows).select(*KEY, "age", "income", "gender")


def profit_model(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Two-part profit model: P(view) from the offer as sent and ten-day profit from the offer as seen, fitted on
    training campaigns and saved; one row per test row."""
    rows = _stored(spark, profit_table(Build(spark, data_dir)), "profit-rows")
    scored = _saved_profit_model(spark, rows, trees).transform(rows.filter(F.col("split") == "test"))
    return scored.select("person", "time", "sent_offer_id", "p_view", "profit_if_seen")


def _saved_profit_model(spark: SparkSession, rows: DataFrame, trees: int) -> models.ProfitModel:
    """The profit model fitted on the training rows, saved and reloaded."""
    path = work_dir(spark, "profit-model")
    models.ProfitModel(trees=trees).fit(rows.filter(F.col("split") == "train")).save(spark, path)
    return models.ProfitModel.load(spark, path)


def campaign_plan(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """The next campaign: for every customer with a profile, the offer with the highest expected ten-day profit under
    the trained profit model, or none. All candidates' scores are stored per customer."""
    b = Build(spark, data_dir)
    model = _saved_profit_model(spark, _stored(spark, profit_table(b), "profit-rows"), trees)
    candidates = policy.candidate_offers(b.catalogue.offers, b.catalogue.channel_columns)
    return policy.plan_campaign(_stored(spark, policy.score_customers(b.people, candidates, model), "campaign-scores"))


def compare_policies(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Would the trained profit model's choices have earned more on the held-back campaign than the offers really sent, than
    group means, or than the one best offer for everybody? Every policy's pick for every test row is written."""
    b = Build(spark, data_dir)
    rows = _stored(spark, profit_table(b), "profit-rows")
    train, test = (rows.filter(F.col("split") == side) for side in ("train", "test"))
    candidates = policy.candidate_offers(b.catalogue.offers, b.catalogue.channel_columns)
    model = policy.model_picks(test, candidates, _saved_profit_model(spark, rows, trees))
    means = policy.choose_offer(test, candidates.where(F.col("id") != NO_OFFER), policy.GroupMeanScorer.fit(train))
    key = ["person", "time", "sent_offer_id"]
    picks = {"model": F.col("model"), "group_means": F.col("chosen"), "one_offer": F.lit(policy.best_sent_offer(train)),
             "as_sent": F.col("sent_offer_id")}
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), pick.cast("string").alias("pick"))
                               for p, pick in picks.items()]))
    picked = (test.select(*key, "viewed", "profit_10_days").join(model, "person", "left")
              .join(means.select(*key, "chosen"), key, "left")
              .select(*key, "viewed", "profit_10_days", each.alias("x")).select(*key, "viewed", "profit_10_days", "x.*"))
    return policy.compare_picks(_stored(spark, picked, "policy-picks"), list(picks))


def resampled(rows: DataFrame, share: float, *seed: int) -> DataFrame:
    """Draw about ``share`` of the rows with replacement: each is repeated as often as a seeded Poisson draw says."""
    draw, most = seeded_unit(seed[0], *map(F.lit, seed[1:]), "person", "time", "sent_offer_id"), 8
    below = [sum(math.exp(-share) * share ** i / math.factorial(i) for i in range(k + 1)) for k in range(most)]
    times = sum((draw >= F.lit(limit)).cast("int") for limit in below)
    return rows.withColumn("_time", F.explode(F.sequence(F.lit(0), times))).where("_time > 0").drop("_time")


def bootstrap_interval(spark: SparkSession, data_dir: str, rounds: int = REFITS, share: float = 0.7, trees: int = TREES,
                       seed: int = SEED) -> DataFrame:
    """Bootstrap 95% interval of the profit model's test RMSE. Each round refits the whole model on ``share`` of the
    training rows, drawn with replacement, and rates its expected profit on test rows that are drawn likewise. A round costs
    a full fit, so the default number is small; 200 give a smoother interval."""
    rows = _stored(spark, profit_table(Build(spark, data_dir)), "profit-rows")

    def rmse(turn: int) -> float:
        train, test = (resampled(rows.filter(F.col("split") == side), share, seed, turn) for side in ("train", "test"))
        model = models.ProfitModel(trees=trees).fit(_stored(spark, train, "resampled-rows"))
        off = F.col("expected") - F.col("profit_10_days").cast("double")
        return model.with_expected(test).agg(F.sqrt(F.avg(off * off))).first()[0]

    with ThreadPoolExecutor(REFITS_AT_ONCE) as pool:
        found = spark.createDataFrame([(x,) for x in pool.map(rmse, range(rounds))], "rmse double")
    return found.agg(F.count(F.lit(1)).cast("bigint").alias("replicates"), F.avg("rmse").alias("mean_rmse"),
                     F.percentile("rmse", F.lit(0.025)).alias("lo"), F.percentile("rmse", F.lit(0.975)).alias("hi"))


def build_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build: outcomes, segment features, history ratios and forward spend, joined into the success and
    profit training and test sets, all written as stored tables; one row per table written."""
    from offerlens.plans.segments import segment_features_3d, segment_features_4d
    b = Build(spark, data_dir)
    root = work_dir(spark, "datasets")
    outcomes, seg4, seg3 = at_once(
        lambda: store.write_table(b.outcomes_with_forward(), os.path.join(root, "outcomes")),
        lambda: store.write_table(segment_features_4d(spark, data_dir), os.path.join(root, "segments_4d")),
        lambda: store.write_table(segment_features_3d(spark, data_dir), os.path.join(root, "segments_3d")))
    # The stored outcome table carries every column the history counts read, so the log is not attributed again.
    hist, names = history.history_features(outcomes, b.catalogue)
    hist = store.write_table(hist, os.path.join(root, "history"))
    success = (D.success_rows(outcomes, b.catalogue.channel_columns)
               .join(seg4, KEY, "left").join(seg3, KEY, "left").join(hist, KEY, "left"))
    written = [("outcomes", outcomes), ("segments_4d", seg4), ("segments_3d", seg3), ("history", hist)]
    for side in ("train", "test"):
        t = store.write_table(success.filter(F.col("split") == side), os.path.join(root, f"success_{side}"))
        written.append((f"success_{side}", t))
    _, target = attribution.forward_names(b.forward_hours)
    profit = D.profit_rows(D.null_offer_fill(outcomes, b.catalogue.channel_columns, keep=(target,)))
    for side in ("train", "test"):
        t = store.write_table(profit.filter(F.col("split") == side), os.path.join(root, f"profit_{side}"))
        written.append((f"profit_{side}", t))
    return spark.createDataFrame([(name, df.count(), len(df.columns), os.path.join(root, name))
                                  for name, df in written], "table string, rows bigint, columns int, path string")
