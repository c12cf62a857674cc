from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offerlens.llm import running
from offerlens.llm.mixing import Mix, mixed_documents, schedule, source_targets


def plain_targets(sizes, weights, share, most):
    """Share out by weight, stop at the limits, share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        rate = left / sum(weigh[s] for s in open_)
        full = {s for s in open_ if rate * weigh[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else rate * weigh[s]
            left -= target[s]
        open_ -= full or open_
    return target


SIZES = {"b": 1000, "a": 10, "é": 50_000, "Z": 300, None: 700, "c": 0, "d": 90_000, "e": 4000}


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame(list(SIZES.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(plain_targets(SIZES, (3, 1, 2), 1.5, 2.0))


def test_schedule_is_complete_and_even(spark):
    targets = spark.createDataFrame([(0, 5000.5), (1, 20_000.0), (2, 0.0), (3, 75_000.0), (4, 9.0)],
                                    "number int, target double")
    slots = schedule(targets, 10).orderBy("slot").collect()
    blocks = defaultdict(list)
    for r in slots:
        blocks[r.number].append(r.block)
    assert {k: sorted(v) for k, v in blocks.items()} == {
        0: list(range(500)), 1: list(range(2000)), 3: list(range(7500)), 4: [0]}
    for first in range(0, 9000, 1000):
        assert abs(sum(r.number == 3 for r in slots[first:first + 1000]) - 750) < 8


def test_taken_words(spark, rows, monkeypatch):
    monkeypatch.setattr(running, "BUCKET_ROWS", 20)
    sources = ["a", "b", None, "c"]
    texts = [None if i % 41 == 0 else "w " * (i * 7 % 90) for i in range(400)]
    docs = rows(*texts, source=[sources[min(i % 7, 3)] for i in range(400)], doc_id=[i % 390 for i in range(400)],
                size=[-1] * 400)
    mix = Mix(docs, block_words=64).documents.collect()
    assert len(mix) == 400
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mix:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2.0))
    assert all(r.source_size == sizes[r.source] for r in mix)
    assert taken == {s: int(t) for s, t in target.items()}
    again = Mix(docs.repartition(5), block_words=64).documents
    assert sorted(map(str, again.collect())) == sorted(map(str, mix))
    copies = mixed_documents(docs, block_words=64)
    assert copies.columns == docs.columns
    words = copies.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")))).collect()
    assert all(abs(n - target[s]) <= 90 for s, n in words)


def test_no_rows_and_no_words(spark, rows):
    assert Mix(rows("a").limit(0)).documents.collect() == []
    assert [r.taken for r in Mix(rows(None, "")).documents.collect()] == [0, 0]
    assert mixed_documents(rows(None, "")).collect() == []


def test_other_columns_come_through_unchanged(spark, rows):
    names = ("copies", "copy", "plan", "key", "row", "planned_source", "col", "kept")
    docs = rows(*[f"some words {i}" for i in range(50)], source=["a", "b"] * 25, **{n: list(range(50)) for n in names})
    found = mixed_documents(docs)
    assert found.columns == docs.columns
    for r in found.collect():
        assert {r[n] for n in names} == {r.doc_id} and r.text == f"some words {r.doc_id}"
