"""Queries of fitted feature stages and model metrics: encoding, imputation, scaling, PCA and score metrics.

Stages are fitted on training rows only, saved under the shared work folder and reloaded before use, so a
scoring job can run from the saved state alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import SEED, SEGMENT_FEATURES
from offerlens.functions.columns import gender_code, seeded_unit
from offerlens.operators import datasets as D
from offerlens.operators import history, metrics, pca
from offerlens.operators.encode import (MedianModeImputer, MedianModeImputerModel, PopulationScaler,
                                        PopulationScalerModel, SortedVocabularyEncoder,
                                        SortedVocabularyEncoderModel)
from offerlens.plans.context import Build
from offerlens.plans.datasets import PROFIT_CTE, SUCCESS_CTE, customer_rows, profit_table
from offerlens.plans.outcomes import WITH_BASE
from offerlens.session import work_dir
from offerlens.sources import store

LABEL_ENCODE_SQL = SUCCESS_CTE + """
, vt AS (SELECT offer_type AS v, row_number() OVER (ORDER BY offer_type) - 1 AS code
         FROM (SELECT DISTINCT offer_type FROM success WHERE split = 'train' AND offer_type IS NOT NULL)),
vg AS (SELECT gender AS v, row_number() OVER (ORDER BY gender) - 1 AS code
       FROM (SELECT DISTINCT gender FROM success WHERE split = 'train' AND gender IS NOT NULL))
SELECT s.person, s.time, s.offer_id, CAST(vt.code AS INTEGER) AS offer_type_code, CAST(vg.code AS INTEGER) AS gender_code
FROM success s LEFT JOIN vt ON vt.v = s.offer_type LEFT JOIN vg ON vg.v = s.gender
"""


def fit_encoder(train: DataFrame, cols: list[str], path: str) -> SortedVocabularyEncoderModel:
    """Fit the sorted-vocabulary encoder, save it to ``path`` and return the reloaded model."""
    model = SortedVocabularyEncoder(inputCols=cols, outputCols=[f"{c}_code" for c in cols]).fit(train)
    model.write().overwrite().save(path)
    return SortedVocabularyEncoderModel.load(path)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of offer type and gender from vocabularies learned on training rows, saved and reloaded."""
    rows = customer_rows(Build(spark, data_dir))
    model = fit_encoder(rows.filter(F.col("split") == "train"), ["offer_type", "gender"],
                        work_dir(spark, "label-encoder"))
    return model.transform(rows).select("person", "time", "offer_id", "offer_type_code", "gender_code")


IMPUTE_FILLS_CTE = SUCCESS_CTE + """
, fills AS (
  SELECT round_even(median(age), 0) AS age_fill, median(income) AS income_fill,
         (SELECT gender FROM success WHERE split = 'train' AND gender IS NOT NULL
          GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS gender_fill
  FROM success WHERE split = 'train'
),
imputed AS (
  SELECT s.*, coalesce(s.age, f.age_fill) AS age_f, coalesce(s.income, f.income_fill) AS income_f,
         coalesce(s.gender, f.gender_fill) AS gender_f
  FROM success s CROSS JOIN fills f
)
"""

IMPUTE_BASIC_SQL = IMPUTE_FILLS_CTE + """
SELECT person, time, offer_id, age_f AS age, income_f AS income, gender_f AS gender FROM imputed
"""


def fit_imputer(train: DataFrame, path: str) -> MedianModeImputerModel:
    """Fit the median/mode imputer of age, income and gender, save it and return the reloaded model."""
    model = MedianModeImputer(numericCols=["age", "income"], categoricalCols=["gender"],
                              roundCols=["age"]).fit(train)
    model.write().overwrite().save(path)
    return MedianModeImputerModel.load(path)


def impute_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing age, income and gender filled from training-row medians and mode; the fill values are saved."""
    rows = customer_rows(Build(spark, data_dir))
    model = fit_imputer(rows.filter(F.col("split") == "train"), work_dir(spark, "basic-imputer"))
    return model.transform(rows).select("person", "time", "offer_id", "age", "income", "gender")


def impute_report(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Distributions of age, income (30 bins of the unfilled range) and gender before and after filling."""
    rows = customer_rows(Build(spark, data_dir))
    model = fit_imputer(rows.filter(F.col("split") == "train"), work_dir(spark, "basic-imputer"))
    after = model.transform(rows)
    parts = []
    stats = rows.agg(*[F.min(c).alias(f"lo_{c}") for c in ("age", "income")],
                     *[F.max(c).alias(f"hi_{c}") for c in ("age", "income")]).first()
    for stage, df in (("before", rows), ("after", after)):
        for c in ("age", "income"):
            lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
            if lo is None:
                continue
            w = (hi - lo) / bins
            b = F.lit(1) if hi == lo else F.least(F.greatest(
                F.floor((F.col(c) - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
            parts.append(df.filter(F.col(c).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(stage).alias("stage"), F.lit(c).alias("column"), "bin",
                                 F.lit(None).cast("string").alias("category"), "n"))
        parts.append(df.groupBy(F.col("gender").alias("category")).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(stage).alias("stage"), F.lit("gender").alias("column"),
                             F.lit(None).cast("int").alias("bin"), "category", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "column", F.col("bin").cast("int").alias("bin"), "category",
                      F.col("n").cast("bigint").alias("n")).filter(F.col("n") > 0)


IMPUTE_REPORT_SQL = IMPUTE_FILLS_CTE + """
, r AS (SELECT min(age) AS alo, max(age) AS ahi, min(income) AS ilo, max(income) AS ihi FROM success),
st AS (
  SELECT 'before' AS stage, age, income, gender FROM success
  UNION ALL SELECT 'after', age_f, income_f, gender_f FROM imputed
)
SELECT stage, 'age' AS "column",
       CAST(CASE WHEN r.ahi = r.alo THEN 1 ELSE least(greatest(CAST(floor((age - r.alo) / ((r.ahi - r.alo) / 30.0)) AS INTEGER) + 1, 1), 30) END AS INTEGER) AS bin,
       CAST(NULL AS VARCHAR) AS category, CAST(count(*) AS BIGINT) AS n
FROM st CROSS JOIN r WHERE age IS NOT NULL GROUP BY ALL
UNION ALL
SELECT stage, 'income',
       CAST(CASE WHEN r.ihi = r.ilo THEN 1 ELSE least(greatest(CAST(floor((income - r.ilo) / ((r.ihi - r.ilo) / 30.0)) AS INTEGER) + 1, 1), 30) END AS INTEGER),
       NULL, CAST(count(*) AS BIGINT)
FROM st CROSS JOIN r WHERE income IS NOT NULL GROUP BY ALL
UNION ALL
SELECT stage, 'gender', NULL, gender, CAST(count(*) AS BIGINT) FROM st GROUP BY stage, gender
"""


def impute_holdout(spark: SparkSession, data_dir: str, share: float = 0.3, seed: int = SEED) -> DataFrame:
    """Score the median/mode imputer on a seeded 30% of complete customers whose demographics are masked."""
    rows = customer_rows(Build(spark, data_dir)).filter(F.col("split") == "train")
    complete = rows.filter(F.col("age").isNotNull() & F.col("income").isNotNull() & F.col("gender").isNotNull())
    masked_people = complete.select("person").distinct().filter(seeded_unit(seed, "person") < F.lit(share))
    masked = rows.join(masked_people, "person", "left_semi")
    fit_rows = rows.join(masked_people, "person", "left_anti")
    model = fit_imputer(fit_rows, work_dir(spark, "holdout-imputer"))
    blanked = masked.select("person", "time", "offer_id", F.col("age").alias("true_age"),
                            F.col("income").alias("true_income"), F.col("gender").alias("true_gender"),
                            F.lit(None).cast("double").alias("age"), F.lit(None).cast("double").alias("income"),
                            F.lit(None).cast("string").alias("gender"))
    filled = model.transform(blanked)
    agg = filled.agg(
        F.sqrt(F.avg(F.pow(F.col("age") - F.col("true_age"), 2))).alias("age_rmse"),
        F.sqrt(F.avg(F.pow(F.col("income") - F.col("true_income"), 2))).alias("income_rmse"),
        F.avg((F.col("gender") == F.col("true_gender")).cast("double")).alias("gender_accuracy"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col("n").cast("bigint").alias("n"))
        for m in ("age_rmse", "income_rmse", "gender_accuracy")])).alias("r")).select("r.*")


Z_COLUMNS = ["z_age", "z_gender", "z_income", "z_member"]


def standardized_tuples(b: Build, path: str | None = None) -> tuple[DataFrame, PopulationScalerModel]:
    """Training tuples with their z-scores, and the fitted scaler (saved and reloaded when ``path`` is set)."""
    tuples = D.complete_profiles(b.receivers).drop("n_rows").withColumn("gender_code", gender_code("gender"))
    cols = ["age", "gender_code", "income", "member_epoch_days"]
    model = PopulationScaler(inputCols=cols, outputCols=Z_COLUMNS).fit(tuples)
    if path:
        model.write().overwrite().save(path)
        model = PopulationScalerModel.load(path)
    return model.transform(tuples).drop("gender_code"), model


STANDARDIZE_SQL = WITH_BASE + """
, t AS (
  SELECT DISTINCT age, gender, income, member_epoch_days,
         CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 WHEN 'O' THEN 2 END AS g
  FROM outcomes
  WHERE time < 450 AND age IS NOT NULL AND gender IS NOT NULL AND income IS NOT NULL AND member_epoch_days IS NOT NULL
),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(g) mg, stddev_pop(g) sg, avg(income) mi, stddev_pop(income) si,
             avg(member_epoch_days) mm, stddev_pop(member_epoch_days) sm FROM t)
SELECT age, gender, income, member_epoch_days,
       CASE WHEN sa > 0 THEN (age - ma) / sa ELSE age - ma END AS z_age,
       CASE WHEN sg > 0 THEN (g - mg) / sg ELSE g - mg END AS z_gender,
       CASE WHEN si > 0 THEN (income - mi) / si ELSE income - mi END AS z_income,
       CASE WHEN sm > 0 THEN (member_epoch_days - mm) / sm ELSE member_epoch_days - mm END AS z_member
FROM t CROSS JOIN s
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the training demographic tuples (training mean, population standard deviation)."""
    b = Build(spark, data_dir)
    out, _ = standardized_tuples(b, work_dir(spark, "scaler"))
    return out.select(*SEGMENT_FEATURES, *Z_COLUMNS)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two principal components of the standardized tuples and their explained variance."""
    z, _ = standardized_tuples(Build(spark, data_dir))
    mean, comps, explained = pca.principal_components(z, Z_COLUMNS, 2)
    return pca.project(z, Z_COLUMNS, mean, comps, explained).select(
        *SEGMENT_FEATURES, "pc1", "pc2", "explained1", "explained2")


# The default score of the metric queries: a row's own-offer history ratio, over the test rows.
SCORED_CTE = SUCCESS_CTE + """
, scored AS (
  SELECT s.person, s.time, s.offer_id, s.label,
         coalesce((SELECT sum(b.success) FROM outcomes b WHERE b.person = s.person AND b.offer_id = s.offer_id
                   AND b.time < s.time), 0)
         / ((SELECT count(*) FROM outcomes b WHERE b.person = s.person AND b.offer_id = s.offer_id
             AND b.time < s.time) + 0.00001) AS score
  FROM success s WHERE s.split = 'test'
),
pred AS (SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM scored)
"""


def scored_test_rows(b: Build) -> DataFrame:
    """Success test rows with the default score (own-offer history ratio) and prediction ``score > 0.5``."""
    outcomes = b.stored_outcomes
    rows = (D.success_rows(outcomes, b.catalogue.channel_columns).filter(F.col("split") == "test")
            .select("person", "time", "offer_id", "label"))
    score = history.own_offer_ratio(outcomes)
    return (rows.join(score, ["person", "time", "offer_id"], "inner")
            .withColumn("prediction", (F.col("score") > 0.5).cast("int")))


CONFUSION_MATRIX_SQL = SCORED_CTE + """
, cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(label, prediction))
SELECT c.label, c.prediction, CAST(count(p.label) AS BIGINT) AS n
FROM cells c LEFT JOIN pred p ON p.label = c.label AND p.prediction = c.prediction
GROUP BY c.label, c.prediction
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true against predicted class of the default score at threshold 0.5."""
    return metrics.confusion_matrix(scored_test_rows(Build(spark, data_dir)))


CLASSIFICATION_REPORT_SQL = SCORED_CTE + """
, c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
               count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
               count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
               count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM pred),
k AS (
  SELECT 1 AS cls, coalesce(tp / nullif(tp + fp, 0), 0) AS p, coalesce(tp / nullif(tp + fn, 0), 0) AS r,
         tp + fn AS s, tp + fp + fn + tn AS t FROM c
  UNION ALL
  SELECT 0, coalesce(tn / nullif(tn + fn, 0), 0), coalesce(tn / nullif(tn + fp, 0), 0), tn + fp, tp + fp + fn + tn FROM c
),
kf AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM k)
SELECT CAST(cls AS VARCHAR) AS "row", p AS precision, r AS recall, f AS f1, CAST(s AS BIGINT) AS support FROM kf
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), CAST(max(t) AS BIGINT) FROM kf
UNION ALL SELECT 'weighted', coalesce(sum(p * s) / nullif(max(t), 0), 0), coalesce(sum(r * s) / nullif(max(t), 0), 0),
                 coalesce(sum(f * s) / nullif(max(t), 0), 0), CAST(max(t) AS BIGINT) FROM kf
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0),
                 CAST(tp + fp + fn + tn AS BIGINT) FROM c
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with averages, for the default score."""
    return metrics.classification_report(scored_test_rows(Build(spark, data_dir)))


THRESHOLD_SWEEP_SQL = SCORED_CTE + """
, th AS (SELECT CAST(range AS INTEGER) AS i, range / 99.0 AS threshold FROM range(0, 100)),
c AS (
  SELECT th.i, th.threshold,
         count(*) FILTER (WHERE p.label = 1 AND p.score > th.threshold) AS tp,
         count(*) FILTER (WHERE p.label = 0 AND p.score > th.threshold) AS fp,
         count(*) FILTER (WHERE p.label = 1 AND NOT (p.score > th.threshold)) AS fn
  FROM th CROSS JOIN pred p GROUP BY th.i, th.threshold
),
f AS (SELECT i, threshold, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM c)
SELECT i, threshold, f1, CASE WHEN row_number() OVER (ORDER BY f1 DESC, i) = 1 THEN 1 ELSE 0 END AS best FROM f
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of class 1 at 100 thresholds of the default score, marking the first best."""
    return metrics.threshold_sweep(scored_test_rows(Build(spark, data_dir)))


ROC_CURVE_SQL = SCORED_CTE + """
, d AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM pred GROUP BY score),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM d),
c AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS cp,
             sum(neg) OVER (ORDER BY threshold DESC) AS cn FROM d),
pts AS (SELECT threshold, cn / (SELECT N FROM tot) AS fpr, cp / (SELECT P FROM tot) AS tpr,
               neg * (2 * cp - pos) AS a FROM c),
auc AS (SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0
                    THEN sum(a) / (2.0 * (SELECT P FROM tot) * (SELECT N FROM tot)) END AS auc FROM pts)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr, (SELECT auc FROM auc) AS auc
UNION ALL SELECT threshold, fpr, tpr, (SELECT auc FROM auc) FROM pts
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct default score, and the area under the curve."""
    return metrics.roc_curve(scored_test_rows(Build(spark, data_dir)))


REGRESSION_ERRORS_SQL = PROFIT_CTE + """
, m AS (SELECT offer_id, avg(profit_10_days) AS m FROM profit WHERE split = 'train' GROUP BY offer_id),
o AS (SELECT avg(profit_10_days) AS m FROM profit WHERE split = 'train'),
t AS (SELECT CAST(p.profit_10_days AS DOUBLE) AS y, CAST(coalesce(m.m, (SELECT m FROM o)) AS DOUBLE) AS pred
      FROM profit p LEFT JOIN m ON m.offer_id = p.offer_id WHERE p.split = 'test')
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((pred - y) * (pred - y))) AS rmse,
       avg(CASE WHEN y <> 0 THEN abs(pred - y) / abs(y) END) AS mare,
       CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS n_undefined
FROM t
"""


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and relative error of the group-mean ten-day profit prediction on the profit test rows."""
    rows = profit_table(Build(spark, data_dir)).select("offer_id", "profit_10_days", "split")
    rows = store.write_table(rows, work_dir(spark, "profit-rows"))
    train = rows.filter(F.col("split") == "train")
    per_offer = train.groupBy("offer_id").agg(F.avg(F.col("profit_10_days").cast("double")).alias("m"))
    overall = train.agg(F.avg(F.col("profit_10_days").cast("double")).alias("m")).first()["m"]
    test = rows.filter(F.col("split") == "test").join(per_offer, "offer_id", "left").select(
        F.coalesce("m", F.lit(overall)).alias("prediction"), F.col("profit_10_days").alias("y"))
    return metrics.regression_errors(test)
