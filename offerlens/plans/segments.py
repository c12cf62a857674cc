"""Segmentation queries: k-means, mixtures, Ward, DBSCAN and kNN on standardized customer tuples; segment
features of every offer sent; and indices and summaries of a labelling.

Training tuples are the distinct complete demographic tuples of receipts before the training cut-off; z-scores
always use the training mean and population deviation. The default labelling of the index queries is
``floor(age / 10)``, a deterministic labelling that lets their results be checked exactly.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.config import SEED, TIME_LIMIT
from offerlens.config import SEGMENT_FEATURES as _FEATURES
from offerlens.functions.columns import gender_code
from offerlens.operators import datasets as D
from offerlens.operators import segments as G
from offerlens.operators.encode import PopulationScaler
from offerlens.operators.hierarchy import clusters_at, numbered_points, ward_mergers, ward_segments
from offerlens.operators.silhouette import mean_silhouettes
from offerlens.plans.context import Build, at_once
from offerlens.plans.modeling import Z_COLUMNS
from offerlens.plans.outcomes import WITH_BASE
from offerlens.session import work_dir
from offerlens.sources.store import write_table

SEGMENT_FEATURES = list(_FEATURES)
WITHOUT_GENDER = [c for c in _FEATURES if c != "gender"]
Z4 = Z_COLUMNS
Z3 = ["z_age", "z_income", "z_member"]
# Points that rate the labellings of a sweep: their mean silhouette is within 0.01 of that of all points.
RATED = 10_000


class Segmentation:
    """Training and all tuples of a build, with z-scores from the training tuples. Tuples are complete in
    ``features`` and distinct; without gender among these, customers whose gender alone is missing take part.

    The event log is read once: each tuple is stored with the hour of its first receipt, which tells where it belongs."""

    def __init__(self, b: Build, features: list[str] = SEGMENT_FEATURES):
        self.b, self.features = b, features
        first = b.receivers.select("time", *features).na.drop(subset=features).groupBy(*features).agg(
            F.min("time").alias("first"))
        first = write_table(first, work_dir(b.spark, "customer-tuples"))
        self.all = first.select(*features)
        self.train = first.where(F.col("first") < F.lit(TIME_LIMIT)).select(*features)
        self.unseen = first.where(F.col("first") >= F.lit(TIME_LIMIT)).select(*features)
        self.z_columns = Z4 if "gender" in features else Z3
        self.scaler = PopulationScaler(inputCols=["gender_code" if c == "gender" else c for c in features],
                                       outputCols=self.z_columns).fit(self._coded(self.train))

    def _coded(self, tuples: DataFrame) -> DataFrame:
        return tuples.withColumn("gender_code", gender_code("gender")) if "gender" in self.features else tuples

    def z(self, tuples: DataFrame) -> DataFrame:
        return self.scaler.transform(self._coded(tuples)).drop("gender_code")

    @property
    def train_z(self) -> DataFrame:
        return self.z(self.train)

    @property
    def all_z(self) -> DataFrame:
        return self.z(self.all)

    def unseen_z(self) -> DataFrame:
        """Tuples of test receipts that are not training tuples."""
        return self.z(self.unseen)


def segment_kmeans(spark: SparkSession, data_dir: str, k: int = 8, seed: int = SEED) -> DataFrame:
    """k-means segments (k = 8, four standardized features) fitted on training tuples, applied to all tuples."""
    s = Segmentation(Build(spark, data_dir))
    model = G.fit_kmeans(s.train_z, Z4, k, seed)
    return G.kmeans_labels(model, s.all_z, Z4).select(*SEGMENT_FEATURES, "label")


def segment_gmm(spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """Gaussian mixture segments without gender: the most likely component of each tuple, and its probability."""
    s = Segmentation(Build(spark, data_dir), WITHOUT_GENDER)
    model = G.fit_gmm(s.train_z, Z3, k, seed)
    return G.gmm_labels(model, s.all_z, Z3).select(*WITHOUT_GENDER, "label", "probability")


def gmm_aic(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (3, 16), seed: int = SEED) -> DataFrame:
    """Akaike criterion of Gaussian mixtures on the tuples without gender, one row per number of components."""
    train3 = Segmentation(Build(spark, data_dir), WITHOUT_GENDER).train_z
    rows = []
    for k, model in zip(ks, at_once(*[lambda k=k: G.fit_gmm(train3, Z3, k, seed) for k in ks]), strict=True):
        ll, p, aic = G.gmm_aic(model, len(Z3))
        rows.append((k, len(Z3), float(ll), p, float(aic)))
    return spark.createDataFrame(rows, "k int, d int, log_likelihood double, n_params int, aic double")


def segment_ward_exact(spark: SparkSession, data_dir: str, n_clusters: int = 12) -> DataFrame:
    """Exact minimum-variance (Ward) segments of the training tuples cut at ``n_clusters``: labels from 1, in the order of
    each segment's first tuple, and the number of tuples that share the label."""
    s = Segmentation(Build(spark, data_dir))
    return ward_segments(s.train_z, Z4, [n_clusters], SEGMENT_FEATURES).select(
        *SEGMENT_FEATURES, F.col(f"ward_{n_clusters}").alias("label"), F.col(f"ward_{n_clusters}_size").alias("size"))


def segment_ward(spark: SparkSession, data_dir: str, n_clusters: int = 12) -> DataFrame:
    """The segment labels of ``segment_ward_exact`` alone."""
    return segment_ward_exact(spark, data_dir, n_clusters).drop("size")


def ward_sweep(spark: SparkSession, data_dir: str, cuts: int = 50, highest: float = 5.5) -> DataFrame:
    """Where to cut the Ward hierarchy: clusters, the largest of them and the silhouette at ``cuts`` heights from 1 to
    exp(``highest``). A merger's height is the distance at which two single points would merge. Silhouettes rest on up to
    ``RATED`` points; ``best`` marks the lowest cut with the highest one."""
    s = Segmentation(Build(spark, data_dir))
    points = numbered_points(s.train_z, Z4, SEGMENT_FEATURES)
    mergers = ward_mergers(points).withColumn("height", F.sqrt(2 * F.col("rise")))
    heights = [math.exp(highest * cut / (cuts - 1)) for cut in range(cuts)]
    done = mergers.agg(*[F.count_if(F.col("height") <= h).alias(str(cut)) for cut, h in enumerate(heights)]).first()
    same = {done[str(cut)]: cut for cut in range(cuts)}  # cuts with as many mergers have the same clusters
    found = clusters_at(mergers, points, {str(cut): F.col("height") <= heights[cut] for cut in same.values()})
    largest = {int(r.cut): r.largest for r in found.groupBy("cut", "cluster").count().groupBy("cut").agg(
        F.max("count").alias("largest")).collect()}
    names = [str(cut) for cut in sorted(same.values(), reverse=True)]
    labelled = points.select("id", *Z4).join(found.groupBy("id").pivot("cut", names).agg(F.first("cluster")), "id")
    rated = {int(r.labelling): r for r in mean_silhouettes(labelled, Z4, names, RATED).collect()}
    rows = [(cut, heights[cut], rated[at].n_clusters, largest[at], rated[at].silhouette)
            for cut in range(cuts) for at in [same[done[str(cut)]]] if at in rated]
    best = max(rows, key=lambda r: (r[4], -r[0]))[0] if rows else None
    return spark.createDataFrame([(*r, int(r[0] == best)) for r in rows], "cut int, height double, n_clusters bigint, "
                                 "largest bigint, silhouette double, best int")


def segment_dbscan(spark: SparkSession, data_dir: str, eps: float = 0.3, min_points: int = 20) -> DataFrame:
    """Density-based segments of the training tuples; noise is -1."""
    s = Segmentation(Build(spark, data_dir))
    return G.dbscan(s.train_z, Z4, eps, min_points).select(*SEGMENT_FEATURES, "core", "label")


def knn_assign(spark: SparkSession, data_dir: str, eps: float = 0.3, min_points: int = 20, k: int = 5
               ) -> DataFrame:
    """DBSCAN labels extended to tuples first seen in test receipts by a five-nearest-neighbour vote."""
    s = Segmentation(Build(spark, data_dir))
    labelled = G.dbscan(s.train_z, Z4, eps, min_points)
    return G.knn_labels(labelled, s.unseen_z(), Z4, k).select(*SEGMENT_FEATURES, "label")


def _attach(outcomes: DataFrame, labels: DataFrame, names: list[str], features: list[str] = SEGMENT_FEATURES
            ) -> DataFrame:
    return outcomes.select("person", "time", "offer_id", *features).join(
        labels.select(*features, *names), features, "left").select("person", "time", "offer_id", *names)


def _label_all(s: Segmentation, train_labels: DataFrame, names: list[str]) -> DataFrame:
    """Labels of training tuples, extended to unseen tuples by kNN, one column per labelling; the neighbour
    search runs once for all labellings."""
    parts = train_labels.select(*s.features, *names)
    extended = G.knn_labels(train_labels.select(*s.features, *s.z_columns, *names), s.unseen_z(), s.z_columns,
                            order=s.features, label=names).select(*s.features, *names)
    return parts.unionByName(extended)


def segment_features_4d(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Segment labels on all four features (k-means 8, Ward 12, DBSCAN 0.3/20) attached to every offer sent."""
    b = Build(spark, data_dir)
    s = Segmentation(b)
    train = s.train_z
    ward, db, km = at_once(lambda: ward_segments(train, Z4, [12], SEGMENT_FEATURES),
                           lambda: G.dbscan(train, Z4, 0.3, 20),
                           lambda: G.fit_kmeans(train, Z4, 8, seed))
    db = db.select(*SEGMENT_FEATURES, F.col("label").alias("dbscan_10"))
    labelled = train.join(ward.select(*SEGMENT_FEATURES, "ward_12"), SEGMENT_FEATURES).join(db, SEGMENT_FEATURES)
    spread = _label_all(s, labelled, ["ward_12", "dbscan_10"])
    kmeans = G.kmeans_labels(km, s.all_z, Z4, "kmeans_8").select(*SEGMENT_FEATURES, "kmeans_8")
    labels = kmeans.join(spread, SEGMENT_FEATURES, "left")
    return _attach(b.receivers, labels, ["kmeans_8", "ward_12", "dbscan_10"])


def segment_features_3d(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Segment labels without gender (k-means 3, Ward 3/9/19, mixtures 3/16, DBSCAN 0.2/20 and 0.5/100)
    attached to every offer sent."""
    b = Build(spark, data_dir)
    s = Segmentation(b, WITHOUT_GENDER)
    train = s.train_z
    ward, db1, db2, km, *mixtures = at_once(
        lambda: ward_segments(train, Z3, [3, 9, 19], WITHOUT_GENDER),
        lambda: G.dbscan(train, Z3, 0.2, 20, WITHOUT_GENDER),
        lambda: G.dbscan(train, Z3, 0.5, 100, WITHOUT_GENDER),
        lambda: G.fit_kmeans(train, Z3, 3, seed),
        lambda: G.fit_gmm(train, Z3, 3, seed),
        lambda: G.fit_gmm(train, Z3, 16, seed))
    ward = ward.select(*WITHOUT_GENDER, "ward_3", "ward_9", "ward_19")
    db1 = db1.select(*WITHOUT_GENDER, F.col("label").alias("dbscan_0_2"))
    db2 = db2.select(*WITHOUT_GENDER, F.col("label").alias("dbscan_0_5"))
    labelled = train.join(ward, WITHOUT_GENDER).join(db1, WITHOUT_GENDER).join(db2, WITHOUT_GENDER)
    names = ["ward_3", "ward_9", "ward_19", "dbscan_0_2", "dbscan_0_5"]
    spread = _label_all(s, labelled, names)
    all_z = s.all_z
    labels = G.kmeans_labels(km, all_z, Z3, "kmeans_3").select(*WITHOUT_GENDER, *Z3, "kmeans_3")
    for g in mixtures:
        labels = G.gmm_labels(g, labels, Z3, f"gmm_{g.getK()}").drop("probability")
    labels = labels.drop(*Z3).join(spread, WITHOUT_GENDER, "left")
    return _attach(b.receivers, labels, ["kmeans_3", *names, "gmm_3", "gmm_16"], WITHOUT_GENDER)


ATTACH_SEGMENTS_SQL = WITH_BASE + """
, lab AS (
  SELECT DISTINCT age, gender, income, member_epoch_days, CAST(floor(age / 10) AS INTEGER) AS label FROM outcomes
  WHERE time < 450 AND age IS NOT NULL AND gender IS NOT NULL AND income IS NOT NULL AND member_epoch_days IS NOT NULL
)
SELECT o.person, o.time, o.offer_id, l.label AS segment
FROM outcomes o LEFT JOIN lab l ON l.age = o.age AND l.gender = o.gender AND l.income = o.income
 AND l.member_epoch_days = o.member_epoch_days
"""


def age_band_labels(b: Build) -> DataFrame:
    """The default labelling: ``floor(age / 10)`` of each training tuple."""
    return D.complete_profiles(b.receivers).select(*SEGMENT_FEATURES,
                                                     F.floor(F.col("age") / 10).cast("int").alias("label"))


def attach_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment labels joined back to every outcome row by demographic tuple; incomplete profiles get null."""
    b = Build(spark, data_dir)
    labels = age_band_labels(b).withColumnRenamed("label", "segment")
    return _attach(b.receivers, labels, ["segment"])


# Standardized training tuples with the default labelling, for the index queries.
INDEX_CTE = WITH_BASE + """
, t AS (
  SELECT DISTINCT age, gender, income, member_epoch_days,
         CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 WHEN 'O' THEN 2 END AS g
  FROM outcomes
  WHERE time < 450 AND age IS NOT NULL AND gender IS NOT NULL AND income IS NOT NULL AND member_epoch_days IS NOT NULL
),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(g) mg, stddev_pop(g) sg, avg(income) mi, stddev_pop(income) si,
             avg(member_epoch_days) mm, stddev_pop(member_epoch_days) sm FROM t),
pts AS (
  SELECT CAST(floor(age / 10) AS INTEGER) AS label,
         CASE WHEN sa > 0 THEN (age - ma) / sa ELSE age - ma END AS z_age,
         CASE WHEN sg > 0 THEN (g - mg) / sg ELSE g - mg END AS z_gender,
         CASE WHEN si > 0 THEN (income - mi) / si ELSE income - mi END AS z_income,
         CASE WHEN sm > 0 THEN (member_epoch_days - mm) / sm ELSE member_epoch_days - mm END AS z_member
  FROM t CROSS JOIN s
)
"""

CLUSTER_SSE_SQL = INDEX_CTE + """
, per AS (
  SELECT label, CAST(count(*) AS BIGINT) AS n,
         count(*) * (var_pop(z_age) + var_pop(z_gender) + var_pop(z_income) + var_pop(z_member)) AS sse
  FROM pts GROUP BY label
)
SELECT label, n, sse FROM per
UNION ALL SELECT NULL, CAST(sum(n) AS BIGINT), sum(sse) FROM per
"""


def _default_points(b: Build) -> DataFrame:
    s = Segmentation(b)
    return s.train_z.withColumn("label", F.floor(F.col("age") / 10).cast("int"))


def cluster_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squared distances per label of the standardized tuples, and the total."""
    return G.cluster_sse(_default_points(Build(spark, data_dir)), Z4)


SILHOUETTE_SQL = INDEX_CTE + """
, p AS (SELECT row_number() OVER () AS i, * FROM pts),
gaps AS (
  SELECT a.i, a.label AS own, b.label AS other, count(*) AS n,
         sum(sqrt((a.z_age - b.z_age) ** 2 + (a.z_gender - b.z_gender) ** 2 + (a.z_income - b.z_income) ** 2
                  + (a.z_member - b.z_member) ** 2)) AS total
  FROM p a CROSS JOIN p b GROUP BY ALL
),
rated AS (
  SELECT i, max(CASE WHEN own = other THEN n END) AS size, max(CASE WHEN own = other AND n > 1 THEN total / (n - 1) END) AS a,
         min(CASE WHEN own <> other THEN total / n END) AS b
  FROM gaps GROUP BY i
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM pts) AS n_points, (SELECT CAST(count(DISTINCT label) AS BIGINT) FROM pts) AS n_clusters,
       avg(CASE WHEN size > 1 AND greatest(a, b) > 0 THEN (b - a) / greatest(a, b) ELSE 0 END) AS silhouette
FROM rated
"""


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the default labelling: how much nearer tuples are to their own cluster than to others."""
    return mean_silhouettes(_default_points(Build(spark, data_dir)), Z4, ["label"]).drop("labelling")


CLUSTER_COUNT_SQL = INDEX_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_points, CAST(count(DISTINCT label) FILTER (WHERE label <> -1) AS BIGINT) AS n_clusters,
       CAST(count(*) FILTER (WHERE label = -1) AS BIGINT) AS n_noise
FROM pts
"""


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clusters of a labelling, with noise points counted separately."""
    return G.cluster_count(_default_points(Build(spark, data_dir)))


def cluster_sweep(spark: SparkSession, data_dir: str, ks: range = range(2, 30), seed: int = SEED,
                  parallelism: int = 4) -> DataFrame:
    """k-means for each k: the squared-Euclidean silhouette (computed in one linear pass by MLlib) and the
    within-cluster error; ``best`` marks the first k with the highest silhouette.

    The fits are independent, so up to ``parallelism`` of them are submitted at once (as MLlib's cross-validator
    does); each is seeded, so the result does not depend on the order in which they finish.
    """
    from pyspark.ml.clustering import KMeans
    s = Segmentation(Build(spark, data_dir))
    data = G.fit_rows(s.train_z, Z4)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                    distanceMeasure="squaredEuclidean")

    def fit(k: int) -> tuple[int, float, float]:
        model = KMeans(k=k, seed=seed, maxIter=100, featuresCol="features").fit(data)
        return k, float(evaluator.evaluate(model.transform(data))), float(model.summary.trainingCost)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(fit, ks))
    best_k = max(rows, key=lambda r: (r[1], -r[0]))[0] if rows else None
    return spark.createDataFrame([(k, sil, sse, int(k == best_k)) for k, sil, sse in rows],
                                 "k int, silhouette double, sse double, best int")


SEGMENT_PROFILE_SQL = ATTACH_SEGMENTS_SQL.replace(
    "SELECT o.person, o.time, o.offer_id, l.label AS segment", ", seg AS (SELECT o.*, l.label AS segment") + """)
SELECT segment, CAST(count(*) AS BIGINT) AS n, avg(age) AS age, avg(income) AS income,
       avg(member_epoch_days) AS member_epoch_days, avg(success) AS success_rate
FROM seg GROUP BY segment
"""


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean demographics and success rate of each segment of the outcome rows (null segment included)."""
    b = Build(spark, data_dir)
    # Training tuples are distinct, so the label join keeps one row per outcome row.
    labels = age_band_labels(b).withColumnRenamed("label", "segment")
    rows = b.outcomes().join(labels, SEGMENT_FEATURES, "left")
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("age").alias("age"), F.avg("income").alias("income"),
        F.avg("member_epoch_days").alias("member_epoch_days"), F.avg("success").alias("success_rate"))


SEGMENT_AGREEMENT_SQL = WITH_BASE + """
, t AS (
  SELECT DISTINCT age, gender, income, member_epoch_days FROM outcomes
  WHERE time < 450 AND age IS NOT NULL AND gender IS NOT NULL AND income IS NOT NULL AND member_epoch_days IS NOT NULL
)
SELECT CAST(floor(age / 10) AS INTEGER) AS label_a, gender AS label_b, CAST(count(*) AS BIGINT) AS n
FROM t GROUP BY ALL
"""


def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contingency table of two labellings of the training tuples (default: age band against gender)."""
    t = D.complete_profiles(Build(spark, data_dir).receivers)
    return t.groupBy(F.floor(F.col("age") / 10).cast("int").alias("label_a"), F.col("gender").alias("label_b")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
