import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from offerlens.llm import queries, toxicity
from offerlens.llm.toxicity import ToxicityNetwork, best_threshold, fit_toxicity, piece_buckets, toxicity_score


def pieces(*texts):
    (_, data, offsets), = toxicity.text_groups(pa.array(texts))
    return piece_buckets(data, offsets)


def test_toxicity_of_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    found = queries.document_toxicity(spark, tables).join(truth, "doc_id").where("held_out").toPandas()
    toxic, clean = found[found.toxic == 1], found[found.toxic == 0]
    assert len(toxic) > 50 and toxic.predicted.mean() > 0.8 and clean.predicted.mean() < 0.03


def test_beginnings_are_shared_and_short_words_have_one_piece():
    buckets, firsts = pieces("Trashing trashed", None, "a")
    assert firsts.tolist() == [0, 2, 2, 3]
    assert (buckets[:, 0] == buckets[:, 1]).tolist() == [False, True, True, False, False, True]
    assert (buckets[1:, 2] == 0).all() and buckets[0, 2] > 0


def test_gradients_equal_differences():
    network, (buckets, firsts) = ToxicityNetwork(), pieces("one two three four", "five six one", "one")
    texts, labels = [buckets[:, i:j] for i, j in zip(firsts[:-1], firsts[1:], strict=True)], np.array([1, 0, 1])
    network.start_from_counts(texts, labels)
    network.learned[1:] = True
    for name in ("vectors", "filters", "weights", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64) + 0.1 * (name != "vectors"))
    network.vectors[1:] = np.random.default_rng(1).normal(0.1, 1, network.vectors[1:].shape)
    weight = np.array([2.0, 1.0])

    def loss():
        logits = network.logits(buckets, firsts)
        return np.mean(weight[labels] * np.log1p(np.exp(np.where(labels == 1, -logits, logits))))

    for name, gradient in network._gradients(texts, labels, weight).items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        values = getattr(network, name)
        before = values[at]
        values[at] = before + 1e-3
        more = loss()
        values[at] = before - 1e-3
        change = (more - loss()) / 2e-3
        values[at] = before
        assert abs(change - gradient[at]) < 0.02 * abs(change) + 1e-4, name


def test_threshold_has_the_fewest_errors():
    assert best_threshold(np.array([0.0, 1, 2, 8, 9]), np.array([0, 0, 1, 1, 1])) == 1.5
    assert 3 < best_threshold(np.array([0.0, 1, 2, 8, 9]), np.array([0, 1, 0, 1, 1])) < 8


def test_odd_rows_have_scores(spark, rows):
    # Made up for this test.
    texts = [None, "", "you absolute rotter"] + ["a kind word " + "x" * i for i in range(20)] + ["what a rotter " + "y" * i for i in range(20)]
    docs = rows(*texts, toxic=[7] * len(texts))
    marks = [(i, int(i == 2 or i > 22)) for i in range(len(texts))] + [(5, 1), (None, 1), (6, None)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    for marked in (labels, labels.where("toxic = 0"), labels.limit(0)):
        score = toxicity_score(fit_toxicity(docs, marked))
        found = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
        assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values())
        assert marked is not labels or found[2] >= 0.5 > found[3]
    assert docs.limit(0).select(score("text")).collect() == []
    assert np.isfinite([r[0] for r in rows("rotter " * 100_000).select(score("text")).collect()]).all()


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    # Made up for this test: each toxic word stands in few of very many texts, and behind a long beginning.
    monkeypatch.setattr(toxicity, "COPY_TEXTS", 2_000)
    words = [f"{a}{b}rotter" for a in "bcdfghjklmnpqrstvwxz" for b in "aeiou"]
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat(repeat('kind words ', if(id % 40 = 1, 2000, 5)), 'x', id) as text",
                                          "'en' as lang", "id % 2 as toxic").repartition(4)
    insult = F.element_at(F.array(*map(F.lit, words)), (F.col("doc_id") / 2 % len(words) + 1).cast("int"))
    docs = docs.withColumn("text", F.when(F.col("toxic") == 1, F.concat_ws(" ", "text", insult)).otherwise(F.col("text")))
    counts, sizes = toxicity._count_pieces(docs.withColumn("held", F.lit(False)))
    assert sizes.tolist() == [[6_000, 6_000], [0, 0]] and counts.max() == 6_000
    score = toxicity_score(fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    found = docs.withColumn("right", (score("text") >= 0.5) == (F.col("toxic") == 1))
    assert found.where("not right").count() < 12
