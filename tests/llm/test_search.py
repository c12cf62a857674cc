import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from offerlens.llm import search
from offerlens.llm.search import Leaders, rank_documents, search_block

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")))


def brute_force(docs, items, top):
    """Score every document for every item."""
    held = [(i, terms(text)) for i, text in docs]
    n_docs, n_all = sum(1 for _, t in held if t), sum(sum(t.values()) for _, t in held)
    holding = Counter(term for _, t in held for term in t)
    joined = {}
    for i, text in items:
        joined.setdefault(i, set()).update(terms(text))
    found = []
    for item, wanted in joined.items():
        scores = []
        for doc_id, t in held:
            m = 50 + 50 * sum(t.values()) * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[x] + 1)))
                        * (10**9 * t[x] // (1000 * t[x] + 20 * m)) for x in wanted if x in t)
            scores.append((-score, doc_id is None, doc_id))
        best = sorted((s for s in scores if s[0] < 0), key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        found += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_bytes, cells", [(4 << 20, 1 << 23), (200, 300)])
def test_ranks_equal_brute_force(spark, rows, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(search, "TABLE_CELLS", cells)
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(150)]
    some = lambda n: " ".join(vocabulary[min(int(draw.expovariate(0.05)), 149)] for _ in range(n))
    texts = [None, "", "...", "W1, w2 été", *(some(draw.randrange(1, 60)) for _ in range(400))]
    texts += texts[4:30] + ["w3 " * 50_000]
    ids = [*range(len(texts) - 2), 7, None]
    items = [*((i, some(draw.randrange(1, 12))) for i in range(15)), (3, "Été w9"), (20, " ".join(vocabulary)), (21, None),
             (22, "nowhere"), (None, "w1 w2"), (24, "")]
    found = rank_documents(rows(*texts, doc_id=ids, score=[1] * len(ids), rank=[1] * len(ids)),
                           spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(list(zip(ids, texts, strict=True)), items, 10)


def test_groups_below_the_last_place_are_not_scored():
    leaders, ids = Leaders(2), np.arange(1000)
    shares = np.zeros((2, 1000), np.int64)
    shares[0], shares[1, 500:503] = 5, 9
    assert search_block(leaders, shares, np.array([1, 10]), ids) == 3
    assert leaders.ids.tolist() == [500, 501]


def test_empty_tables(spark, rows):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(rows("a").limit(0), items).collect() == []
    assert rank_documents(rows("a"), items.limit(0)).collect() == []
