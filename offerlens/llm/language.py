"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.sampling import in_share

#: Characters per n-gram, and hash buckets for all n-grams together.
GRAMS = (1, 2, 3)
BUCKETS = 1 << 14
#: Labelled rows to learn from: with more, a fixed share of each language is taken, but no language falls below its
#: own part of the bound.
MAX_TRAIN_ROWS = 40_000
#: Characters handled at once.
GROUP_CHARS = 1 << 18

UNKNOWN = "und"


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def gram_buckets(texts: list[str]):
    """Yield (first text, buckets, number of the text of each) for groups of texts; a long text spans several."""
    def grams(held: list[tuple[int, str]]):
        chars = np.frombuffer("".join(t for _, t in held).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        owner = np.repeat([i for i, _ in held], [len(t) for _, t in held])
        # The last characters of a part that goes on are there for the n-grams before them; the next part has their own.
        own = np.concatenate([np.arange(len(t)) < GROUP_CHARS for _, t in held])
        buckets, owners, value = [], [], np.zeros(len(chars), np.uint64)
        for n in range(1, max(GRAMS) + 1):
            value = value[:len(chars) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1:] + np.uint64(n)
            if n in GRAMS and len(value):
                whole = own[:len(value)] & (owner[:len(value)] == owner[n - 1:])
                mixed = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                buckets.append((mixed >> np.uint64(50))[whole].astype(np.int64) % BUCKETS)
                owners.append(owner[:len(value)][whole])
        return np.concatenate([*buckets, np.zeros(0, np.int64)]), np.concatenate([*owners, np.zeros(0, np.int64)])

    held, n_held = [], 0
    for i, text in enumerate(texts):
        text = text.lower()
        for start in range(0, len(text), GROUP_CHARS):
            part = text[start:start + GROUP_CHARS + max(GRAMS) - 1 if start + GROUP_CHARS < len(text) else None]
            if n_held and n_held + len(part) > GROUP_CHARS:
                yield grams(held)
                held, n_held = [], 0
            held.append((i, part))
            n_held += len(part)
    if held:
        yield grams(held)


class LanguageModel:
    """``weights[bucket, language]`` are log-probabilities; ``prior`` is each language's log-share of the rows."""

    def __init__(self, languages: list[str], prior: np.ndarray, weights: np.ndarray):
        self.languages, self.prior, self.weights = languages, prior, weights

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; ``und`` and 0 for a text without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total = np.tile(self.prior, (len(texts), 1))
        for buckets, owners in gram_buckets(texts):
            # Texts are sparse in buckets: only the weights of the n-grams that occur are read.
            for language, weights in enumerate(self.weights.T):
                total[:, language] += np.bincount(owners, weights[buckets], len(texts))
        total -= total.max(1, keepdims=True)
        best = total.argmax(1)
        known = np.array([_has_letter(t) for t in texts], bool)
        return ([self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known, strict=True)],
                np.where(known, 1 / np.exp(total).sum(1), 0.0))


def fit_languages(labelled: DataFrame, max_rows: int | None = MAX_TRAIN_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows that lack either count for nothing. No rows give an empty model.

    Without ``max_rows``, every row is learned from."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    max_rows = max_rows or sum(sizes.values())
    share = {lang: min(1.0, max(max_rows / sum(sizes.values()), max_rows / len(sizes) / n)) for lang, n in sizes.items()}
    wanted = F.create_map(*(F.lit(x) for lang in languages for x in (lang, share[lang])))
    sample = labelled.where(in_share("text", wanted[F.col("lang")]))
    number = {lang: i for i, lang in enumerate(languages)}

    def run(batches):
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            language = np.array([number[x.as_py()] for x in batch["lang"]], np.int64)
            for buckets, owners in gram_buckets(batch["text"].to_pylist()):
                counts += np.bincount(language[owners] * BUCKETS + buckets, minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])],
                                         ["language", "bucket", "n"])

    found = (sample.mapInArrow(run, "language long, bucket long, n long").groupBy("language", "bucket")
             .agg(F.sum("n").alias("n")).toArrow())  # at most BUCKETS rows per language
    counts = np.ones((BUCKETS, len(languages)))
    np.add.at(counts, (found["bucket"].to_numpy(), found["language"].to_numpy()), found["n"].to_numpy())
    return LanguageModel(languages, np.log([sizes[x] / sum(sizes.values()) for x in languages]),
                         np.log(counts / counts.sum(0)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Rows that share a ``doc_id`` stay separate; other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers per language

    def run(batches):
        for batch in batches:
            languages, scores = shared.value.predict([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
