import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlens.llm import language, queries
from offerlens.llm.language import fit_languages, predict_languages
from offerlens.llm.quality import Discriminant, fit_quality, quality_score, text_statistics


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, tables):
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, tables).join(truth, "doc_id").where("held_out and lang is not null")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_buckets_do_not_depend_on_grouping(monkeypatch):
    texts = ["", "a", "Été à Paris", "xy" * 500, "b"]
    count = lambda: np.sort(np.concatenate([o * language.BUCKETS + b for b, o in language.gram_buckets(texts)]))
    whole = count()
    assert len(whole) == sum(max(0, len(t) - n + 1) for t in texts for n in (1, 2, 3))
    monkeypatch.setattr(language, "GROUP_CHARS", 100)
    assert (count() == whole).all()


def test_language_of_odd_rows(spark, rows):
    train = rows("the cat and the dog", "der hund und die katze", None, "x", lang=["en", "de", "en", None])
    found = predict_languages(rows(None, "", "12 !", "und die", "and the", score=[0] * 5), fit_languages(train)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "und", 1: "und", 2: "und", 3: "de", 4: "en"}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = fit_languages(train.limit(0))
    assert [r.lang_pred for r in predict_languages(rows("some text"), nothing).collect()] == ["und"]


def test_quality_of_held_out_documents(spark, tables):
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    found = queries.document_quality(spark, tables).join(truth, "doc_id").where("held_out").toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert len(bad) >= 5 and (good.predicted == 1).mean() > 0.97 and (bad.predicted == 0).mean() > 0.8


def test_discriminant_separates_by_spread():
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(0, 1, (500, 2)), rng.normal(0, 6, (500, 2))])
    model = Discriminant(values, np.repeat([1, 0], 500))
    near, far = model.score(np.array([[0.0, 0.1], [15.0, -9.0]]))
    assert near > 0.9 and far < 0.01


def test_statistics_and_scores_of_odd_texts(spark, rows):
    (_, values), = text_statistics(pa.array([None, "", "a a b", "A1!", " "]))
    assert np.isfinite(values).all() and (values[0] == values[1]).all()
    docs = rows(None, "", "good text here", "b", doc_id=[1, 2, 3, 3], quality=[9] * 4)
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (3, 0), (None, 1)], "doc_id long, quality int")
    for marks in (labels, labels.limit(0)):
        score = quality_score(fit_quality(docs, marks))
        assert all(0 <= r.s <= 1 for r in docs.select(score("text").alias("s")).collect())
