import random
import re

import pytest

from offerlens.llm.repeats import periodic_runs


def brute_force(words, least):
    """Every stretch that has a period, cannot be longer, and is long enough, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def sample():
    draw = random.Random(5)
    texts = [None, "", " \n ", "one", "a " * 11, "a " * 12, "a " * 300, "A a " * 8, "x y\tz\n" * 7 + "x", "été où " * 9]
    for _ in range(120):
        words = [draw.choice("ab" if draw.random() < 0.5 else "abcdef") for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(3)):
            words += [draw.choice(["a", "b", "Lorem"]) for _ in range(draw.randrange(1, 9))] * draw.randrange(1, 7)
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[-3:]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_brute_force(spark, rows, least):
    texts = sample()
    found = periodic_runs(rows(*texts, runs=[0] * len(texts)), least).collect()
    assert len(found) == len(texts)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = brute_force(words, least)
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_very_long_and_missing_texts(spark, rows):
    found = periodic_runs(rows("word " * 200_000, "a b c " * 50_000 + "end")).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in found] == [[(0, 200_000, 1)], [(0, 150_000, 3)]]
    assert [r.collapsed for r in found] == ["word", "a b c end"]
    assert periodic_runs(rows("x").limit(0)).collect() == []
