import random
import re

import numpy as np
import pytest

from offerlens.llm import decontaminate
from offerlens.llm.decontaminate import find_passages, suffix_array, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    """(words, hit words, longest match, items) by comparing every window with every place."""
    doc, hit, found, longest = words(text), set(), set(), 0
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.update([item_id] if item_id is not None else [])
                    length = size
                    while doc[j:j + length + 1] == item[i:i + length + 1] and i + length < len(item) and j + length < len(doc):
                        length += 1
                    longest = max(longest, length)
    return len(doc), len(hit), longest, sorted(found)


def sample():
    draw = random.Random(3)
    some = lambda n: [draw.choice(["alpha", "Beta", "été", "x1", "of", "The"]) for _ in range(n)]
    items = [(i, " ".join(some(draw.choice([3, 6, 9, 15])))) for i in range(12)]
    items += [(3, items[5][1]), (40, items[5][1]), (41, None), (42, " .,"), (None, "lone words here"), (43, "of")]
    texts = [None, "", "...", "lone, WORDS: here", "x"]
    for _ in range(60):
        part = words(draw.choice(items)[1])
        texts.append(", ".join(some(draw.randrange(8)) + part[draw.randrange(3):] + some(draw.randrange(5))))
    return texts, items


@pytest.mark.parametrize("block_bytes, matches", [(16 << 20, 1 << 20), (100, 1 << 20), (16 << 20, 5)])
def test_matches_equal_brute_force(spark, rows, monkeypatch, block_bytes, matches):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontaminate, "MATCHES", matches)
    texts, items = sample()
    docs = rows(*texts, items=[1] * len(texts))
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_hit, r.longest, r["items"]) == brute_force(texts[r.doc_id], items, 5)
        assert r.n_hit == sum(r.spans[1::2]) - sum(r.spans[::2])


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    data, firsts = rng.integers(1, 4, 500, dtype=np.uint64), np.array([0, 0, 200, 203, 500])
    ends = np.repeat(firsts[1:], np.diff(firsts))
    order = suffix_array(data, firsts, 13)
    suffixes = [data[i:min(ends[i], i + 13)].tolist() for i in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(500))


def test_removal_and_empty_tables(spark, rows):
    passage = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = rows(passage, "a b " + passage, passage + " filler" * 381, passage + " filler" * 200, None, "clean")
    assert sorted(r.doc_id for r in without_contaminated(docs, items).collect()) == [2, 4, 5]
    assert without_contaminated(docs, items.limit(0)).count() == 6
    assert find_passages(docs.limit(0), items).collect() == []


def test_one_passage_in_many_items_and_texts(spark, rows):
    passage = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(i, f"{passage} item {i}") for i in range(2_000)], "item_id long, text string")
    found = find_passages(rows(*[f"{passage} text {i}" for i in range(600)]), items).collect()
    assert {(r.n_hit, r.longest, len(r["items"])) for r in found} == {(20, 20, 2_000)}
