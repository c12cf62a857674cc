import random

import numpy as np
import pytest

from offerlens.llm import neardup
from offerlens.llm.components import components


def brute_force(texts: dict, length: int, percent: int) -> dict:
    """Smallest id reachable over all pairs of sets of real words."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    low = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    low[i] = min(low[i], low[j])
    return {i: (len(sets[i]), low[i]) for i in texts}


def corpus(seed: int) -> list:
    """Made-up texts: originals, copies with growing numbers of edits, boilerplate, short and empty texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    shared = [word() for _ in range(20)]
    texts = [None, "", " \t", "one", "One", "one two", "one two three four", "x y " * 400]
    for _ in range(8):
        base = [word() for _ in range(120)]
        for edits in range(9):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(120)] = word()
            texts.append(" ".join(shared + copy))
        texts += [" ".join(shared + base)] * 3
    return texts


@pytest.mark.parametrize("node_size", [1024, 6])
def test_groups_match_all_pairs(spark, rows, monkeypatch, node_size):
    monkeypatch.setattr(neardup, "NODE_SIZE", node_size)
    texts = corpus(node_size)
    found = {r.doc_id: (r.n_shingles, r.group_id)
             for r in neardup.near_duplicates(rows(*texts, set_id=[1] * len(texts)), 4, 80).collect()}
    assert found == brute_force(dict(enumerate(texts)), 4, 80)


def test_repeated_and_missing_ids_and_no_rows(spark, rows):
    text = "a b c d e f g"
    found = neardup.near_duplicates(rows(text, text, text, text, None, doc_id=[7, 7, None, 9, None])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.group_id or 0) for r in found) == [
        (0, 0, 0), (0, 3, 7), (7, 3, 7), (7, 3, 7), (9, 3, 7)]
    assert neardup.near_duplicates(rows(text).limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark, rows):
    text, other = "a b c d e f g", "k l m n o p q"
    docs = rows(text, text, text, text, None, other, other, "", "", doc_id=[7, 7, None, 9, None, 5, 7, 1, 1])
    left = neardup.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (0, ""), (1, ""), (1, ""), (5, other), (7, text)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 0)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_links_count_full_sets():
    sets = [np.arange(10), np.arange(8), np.arange(2, 12), np.arange(50, 60)]
    assert neardup.set_links(sets, 80).tolist() == [[1, 1, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]]


def test_other_columns_come_through_unchanged(spark, rows):
    names = ("found_id", "found_key", "text_key", "is_first", "row", "group_key", "copies")
    text = " ".join(f"w{i}" for i in range(30))
    docs = rows(text, text, "another text", None, doc_id=[4, 3, 2, 1], **{n: [4, 3, 2, 1] for n in names})
    left = neardup.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, *(r[n] for n in names)) for r in left.collect()) == [(i,) * 8 for i in (1, 2, 3)]
