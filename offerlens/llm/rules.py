"""Quality rules over whole texts, as a cascade of SQL expressions that stops at the first rule a text fails.

On a sample, each rule's cost and share of rejected texts are measured. The rule that rejects most per second runs
first, so most bad texts never reach the costly rules. The order changes the time alone, never the verdict.

Rules take one text at a time, so repeated rows, an empty table and further columns change no verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import stored

#: Texts on which rules are timed.
SAMPLE_ROWS = 2_000
#: Words of a window that counts as repeated when it occurs again.
WINDOW = 8
#: Words of a block that should not be all the same.
BLOCK = 50

BLANKS = " \t\n\x0b\f\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _repeated_words(text: Column) -> Column:
    """Words inside windows that occur twice or more."""
    def covered(pairs: Column) -> Column:
        same = lambda pair, i: F.coalesce(F.get(pairs, i)["window"] == pair["window"], F.lit(False))
        starts = F.sort_array(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                          lambda x: x["start"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda sum_, start: F.struct((sum_["words"] + F.least(F.lit(WINDOW), start - sum_["last"])).alias("words"),
                                         start.alias("last")))["words"]

    def repeated(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(pairs, covered))

    windows = lambda words: F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    return F.coalesce(_let(_let(_words(text), windows), repeated), F.lit(0)).cast("long")


def _monotonous_words(text: Column) -> Column:
    """Words in blocks of which at most one in five words is new."""
    def dull(words: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(words), F.lit(BLOCK)), lambda i: F.slice(words, i, BLOCK))
        return F.aggregate(blocks, F.lit(0), lambda n, b: n + F.when(5 * F.size(F.array_distinct(b)) <= F.size(b), F.size(b))
                           .otherwise(0))

    return _let(_words(text), lambda words: F.when(F.size(words) > 0, dull(words)).otherwise(0)).cast("long")


#: What rules may ask about a text that isn't null.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
    "word_chars": lambda text: F.length(F.translate(text, BLANKS, "")).cast("long"),
    "n_symbols": lambda text: _count(text, "#*$%&|<>"),
    "n_capitals": lambda text: _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_dup_lines": _duplicate_lines,
    "n_repeat_words": _repeated_words,
    "n_letters": lambda text: F.regexp_count(text, F.lit(r"\p{L}")).cast("long"),
    "n_dull_words": _monotonous_words,
}

Ask = Callable[[str], Column]

#: What each rule rejects.
RULES: dict[str, Callable[[Ask], Column]] = {
    "short": lambda ask: ask("n_words") < 20,
    "long words": lambda ask: ask("word_chars") > 30 * ask("n_words"),
    "symbols": lambda ask: 10 * ask("n_symbols") > 3 * ask("n_words"),
    "capitals": lambda ask: 10 * ask("n_capitals") > 6 * ask("word_chars"),
    "repeated lines": lambda ask: 3 * ask("n_dup_lines") > ask("n_words"),
    "few letters": lambda ask: 2 * ask("n_letters") < ask("word_chars"),
    "monotonous": lambda ask: 2 * ask("n_dull_words") > ask("n_words"),
    "repeated words": lambda ask: 100 * ask("n_repeat_words") > 30 * ask("n_words"),
}


def asked(text: Column) -> Ask:
    """Compute each metric from the text where a rule asks for it; a null text counts as an empty one."""
    return lambda metric: METRICS[metric](F.coalesce(text, F.lit("")))


def cascade_order(docs: DataFrame, rules=None, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejected texts per second, measured on about ``sample_rows`` rows; ties by name."""
    rules = rules or RULES
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(docs.select("text").sample(share, seed=1), "rule-sample")

    def rate(name: str) -> float:
        started = perf_counter()
        rejected = sample.where(rules[name](asked(F.col("text")))).count()
        return rejected / (perf_counter() - started)

    sample.count()
    return sorted(rules, key=lambda name: (-rate(name), name))


def passes(ask: Ask, order: list[str], rules=None) -> Column:
    """True if no rule rejects the text; later rules aren't computed once one does."""
    rules = rules or RULES
    verdict = F.when(F.lit(False), False)
    for name in order:
        verdict = verdict.when(rules[name](ask), False)
    return verdict.otherwise(True)
