import random
import re
from collections import Counter

from pyspark.sql import functions as F

from offerlens.llm import rules


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_capitals": sum("A" <= c <= "Z" for c in text), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}),
            "n_letters": sum(c.isalpha() for c in text),
            "n_dull_words": sum(len(b) for b in (words[i:i + 50] for i in range(0, len(words), 50)) if 5 * len(set(b)) <= len(b))}


def test_metrics_and_verdicts(spark, rows):
    draw = random.Random(2)
    texts = [None, "", " \t\x0b\f\r\n", "a " * 8, "a " * 9, "x\n\nx\n \n \ny", "été😀 #|\n" * 30, "W" * 1000,
             " ".join(f"w{i}" for i in range(60_000))]
    for _ in range(120):
        lines = [" ".join(draw.choices(["a", "b", "C#", "é"], k=draw.randrange(12))) for _ in range(6)]
        texts.append(draw.choice(["\n", " ", "\t\n"]).join(draw.choices(lines, k=draw.randrange(1, 30))))
    docs = rows(*texts, n_words=[-1] * len(texts))
    ask = rules.asked(F.col("text"))
    order = rules.cascade_order(docs)
    assert sorted(order) == sorted(rules.RULES)
    found = docs.select("doc_id", *(ask(m).alias(m) for m in rules.METRICS), rules.passes(ask, order).alias("ok"),
                        rules.passes(ask, order[::-1]).alias("same")).collect()
    for r in found:
        want = brute_force(texts[r.doc_id])
        assert {m: r[m] for m in want} == want
        failed = (want["n_words"] < 20 or want["word_chars"] > 30 * want["n_words"]
                  or 10 * want["n_symbols"] > 3 * want["n_words"] or 10 * want["n_capitals"] > 6 * want["word_chars"]
                  or 2 * want["n_letters"] < want["word_chars"] or 2 * want["n_dull_words"] > want["n_words"]
                  or 3 * want["n_dup_lines"] > want["n_words"] or 100 * want["n_repeat_words"] > 30 * want["n_words"])
        assert r.ok == r.same == (not failed)


def test_no_rows(spark, rows):
    assert len(rules.cascade_order(rows("a").limit(0))) == len(rules.RULES)
