"""Quality scores from regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over the transformed statistics; its covariance is shrunk towards one that has
equal variances and no correlations. The score is the probability of the good class, from the difference of the two
log-densities (Mahalanobis distance and log-determinant, both from one Cholesky factor per class).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.sampling import in_share
from offerlens.llm.words import SPACED, run_hashes, text_groups, word_spans

#: Labelled rows to learn from; with more, a fixed share is taken.
MAX_TRAIN_ROWS = 20_000
#: Weight of the equal-variance part of each class covariance.
SHRINKAGE = 0.1

_UPPER, _LOWER, _DIGIT, _MARK, _SYMBOL = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789",
                                          ".,;:!?'\"()-", "#*$%&|<>=~^_{}[]\\/@+`")


def text_statistics(column: pa.Array):
    """Yield (first row, statistics) for groups of texts; one row of finite numbers per text, also for empty ones.

    The statistics are the text's length in words, the mean length of a word, capitals among ASCII letters, digits,
    punctuation marks and other symbols per word, exclamation marks per word, words that repeat the one before, and
    words that occurred earlier in the text.
    """
    for row, data, offsets in text_groups(column):
        starts, ends, firsts = word_spans(data, offsets, SPACED)
        words, n = run_hashes(SPACED[data], starts, ends), np.diff(firsts)
        total = lambda values, at: np.diff(np.concatenate([[0], np.cumsum(values)])[at])
        upper, lower, digit, mark, symbol, cry = (
            total(np.isin(np.arange(256), list(chars.encode()))[data], offsets)
            for chars in (_UPPER, _LOWER, _DIGIT, _MARK, _SYMBOL, "!"))
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[firsts[:-1][n > 0]] = False
        distinct = np.array([len(np.unique(words[i:j])) for i, j in zip(firsts[:-1], firsts[1:], strict=True)], int)
        per_word = np.maximum(n, 1)
        share = lambda part: np.log(part / per_word + 0.01)
        yield row, np.stack([
            np.log1p(n), np.log1p(total(ends - starts, firsts) / per_word),
            np.log(upper / np.maximum(upper + lower, 1) + 0.01), share(digit), share(mark), share(symbol), share(cry),
            share(total(again, firsts)), np.log((n - distinct) / np.sqrt(per_word) + 1)], 1)


class Discriminant:
    """Means, Cholesky factors and log-weights of the classes 0 and 1."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE):
        self.scale = (values.mean(0), values.std(0) + 1e-6) if len(values) else (0.0, 1.0)
        self.classes = []
        for label in (0, 1):
            rows = ((values - self.scale[0]) / self.scale[1])[labels == label]
            if len(rows) < 2:
                continue
            spread = np.cov(rows.T, bias=True)
            spread = (1 - shrinkage) * spread + shrinkage * max(np.trace(spread) / len(spread), 0.01) * np.eye(len(spread))
            factor = np.linalg.cholesky(spread)
            self.classes.append((label, rows.mean(0), np.linalg.inv(factor).T,
                                 np.log(len(rows) / len(values)) - np.log(np.diag(factor)).sum()))

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1; with one class learned, that class is certain, and with none it is 0.5."""
        if len(self.classes) < 2:
            return np.full(len(values), float(self.classes[0][0]) if self.classes else 0.5)
        values = (values - self.scale[0]) / self.scale[1]
        bad, good = (weight - 0.5 * (((values - mean) @ whiten) ** 2).sum(1) for _, mean, whiten, weight in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> Discriminant:
    """Learn from the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks the same way throughout."""
    labels = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").select("doc_id", "quality"))
    sample = labels.where(in_share("doc_id", max_rows / max(labels.count(), 1)))

    def run(batches):
        for batch in batches:
            for row, values in text_statistics(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["quality"].slice(row, len(values)), pa.array(values.tolist(), pa.list_(pa.float64()))],
                    ["quality", "statistics"])

    texts = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")  # max_rows ids
             .groupBy("doc_id", "quality").agg(F.min("text").alias("text")))
    rows = texts.select("quality", "text").mapInArrow(run, "quality int, statistics array<double>").toArrow()
    values = np.array(rows["statistics"].to_pylist(), float)
    order = np.lexsort(values.T) if len(values) else []
    return Discriminant(values[order], rows["quality"].to_numpy()[order])


def quality_score(model: Discriminant):
    """A column function of a text column: the score from 0 to 1, higher for better texts.

    A null text counts as an empty one, which has a score like any other.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(values) for _, values in text_statistics(text)] or [[]]),
                        pa.float64())

    return score
