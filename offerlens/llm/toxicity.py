"""Toxicity scores from a convolutional network over hashed word embeddings.

A word's vector is the sum of the vectors of its pieces: the word itself and its beginnings, each hashed to a bucket, so
that inflected and compound forms share what is learned. Filters over one to three neighbouring words slide along the
whole text, and each keeps its highest response. Vectors start from how much more often a piece occurs in toxic texts than
in others. Each language has its own threshold, found on texts that the training left out; scores are shifted so that it
lies at 0.5.

Every labelled text is learned from. Tasks count pieces, then each trains a copy of the network with numpy on its own part of
the texts, and the copies are averaged. A task holds one block of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.language import LanguageModel, fit_languages
from offerlens.llm.storage import stored
from offerlens.llm.words import ALPHANUMERIC, run_hashes, text_groups, word_spans

#: Texts that are worth a copy of the network of their own, while there are cores for more copies.
COPY_TEXTS = 8_000
#: Texts and words of a block, whose pieces are held at once; one text may have more words.
BLOCK_TEXTS, BLOCK_WORDS = 4_000, 1 << 21

#: Hash buckets of word pieces, numbers per vector, filters of each width, and the widths in words.
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 17, 4, 4, (1, 2, 3)
#: Beginnings of a word that count as pieces, in bytes.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Texts of either class that every piece starts with, so that rare pieces say little.
PRIOR_TEXTS = 4.0
#: Pieces that fewer texts hold say nothing: a network could only learn those texts by heart from them.
LEAST_TEXTS = 5
#: Passes over the texts of a block, texts of a step, and its size.
EPOCHS, BATCH, RATE = 4, 32, 0.003
#: Numbers of the network that are averaged together.
PART = 1 << 13
#: Log-odds are counted in steps of this size to find a threshold.
STEP = 0.01


def piece_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the pieces of all words, one row per word, and the number of each text's first word.

    Bucket 0 stands for a beginning that is the whole word already.
    """
    starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
    cuts = np.stack([ends, *(np.minimum(starts + n, ends) for n in BEGINNINGS)])
    hashes = run_hashes(ALPHANUMERIC[data], np.tile(starts, len(cuts)), cuts.ravel()).reshape(cuts.shape)
    buckets = (hashes >> np.uint64(40)).astype(np.int32) % (BUCKETS - 1) + 1
    buckets[1:][cuts[1:] == ends] = 0
    return buckets, firsts


def piece_texts(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How many texts of each class hold each piece."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for buckets, label in zip(texts, toxic, strict=True):
        counts[label, np.unique(buckets)] += 1
    return counts


class ToxicityNetwork:
    """Vectors of pieces, filters over neighbouring words, and weights of the filters' highest responses."""

    LEARNED = ("vectors", "filters", "weights", "bias")

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
        self.vectors[0] = 0
        self.filters = draw.normal(0, 0.05, (SIZE, sum(WIDTHS), FILTERS)).astype(np.float32)
        self.filters[0] += np.concatenate([np.full((w, 1), 1 / w) for w in WIDTHS])
        self.weights = np.full(FILTERS * len(WIDTHS), 1 / FILTERS / len(WIDTHS), np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; words past the end of a text count as 0."""
        words = sum(self.vectors[piece] for piece in buckets)
        parts = (words @ self.filters.reshape(SIZE, -1)).reshape(len(words), sum(WIDTHS), FILTERS)
        left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(words))
        total, column = np.empty((len(words), len(WIDTHS), FILTERS), np.float32), 0
        for i, width in enumerate(WIDTHS):
            total[:, i] = parts[:, column]
            for step in range(1, width):
                total[:-step, i] += np.where((left > step)[:-step, None], parts[step:, column + step], 0)
            column += width
        return total.reshape(len(words), -1)

    def logits(self, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Log-odds that each text is toxic; a text without words has those of the bias alone."""
        highest = np.zeros((len(firsts) - 1, len(self.weights)), np.float32)
        full = np.diff(firsts) > 0
        if full.any():
            highest[full] = np.maximum.reduceat(self.responses(buckets, firsts), firsts[:-1][full])
        return np.maximum(highest, 0) @ self.weights + self.bias

    def start_from_counts(self, texts: list[np.ndarray], toxic: np.ndarray) -> None:
        self.start(piece_texts(texts, toxic), np.bincount(toxic, minlength=2))

    def start(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        """Let the first number of a piece's vector be how its share of toxic texts differs from that of others.

        ``counts`` are the texts of each class that hold a piece, ``sizes`` all texts of each class.
        """
        share = sizes / sizes.sum()
        counts = counts + PRIOR_TEXTS * share[:, None]
        self.vectors[:, 0] += np.log(counts[1] / counts[0] * share[0] / share[1]).astype(np.float32)
        self.learned = counts.sum(0) >= PRIOR_TEXTS + LEAST_TEXTS
        self.learned[0] = False
        self.vectors[~self.learned] = 0

    def _gradients(self, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log-loss; only the words where a filter responds highest take part."""
        buckets = np.concatenate(texts, 1)
        firsts = np.cumsum([0, *(text.shape[1] for text in texts)])
        responses = self.responses(buckets, firsts)
        at = np.stack([responses[i:j].argmax(0) + i for i, j in zip(firsts[:-1], firsts[1:], strict=True)])
        highest = np.take_along_axis(responses, at, 0)
        logits = np.maximum(highest, 0) @ self.weights + self.bias
        off = ((1 / (1 + np.exp(-logits)) - toxic) * weight[toxic] / len(toxic)).astype(np.float32)
        found = {name: np.zeros_like(getattr(self, name)) for name in ("vectors", "filters")}
        found |= {"weights": off @ np.maximum(highest, 0), "bias": off.sum(keepdims=True)}
        back = np.where(highest > 0, off[:, None] * self.weights, 0).reshape(len(texts), len(WIDTHS), FILTERS)
        at, column = at.reshape(back.shape), 0
        for i, width in enumerate(WIDTHS):
            for step in range(width):
                word = at[:, i] + step
                inside = word < firsts[1:, None]
                pieces = buckets[:, np.minimum(word, buckets.shape[1] - 1)]
                vectors = self.vectors[pieces].sum(0)
                change = np.where(inside, back[:, i], 0)
                found["filters"][:, column] += np.einsum("tf,tfs->sf", change, vectors)
                np.add.at(found["vectors"], pieces, change[..., None] * self.filters[:, column].T)
                column += 1
        found["vectors"][~self.learned] = 0
        return found

    def train(self, blocks: Iterable[tuple[list[np.ndarray], np.ndarray]], weight: np.ndarray, seed: int = 7) -> int:
        """Lower the log-loss by gradient steps (Adam) over shuffled batches of one block after the other; ``weight`` is that
        of a text of each class. Returns the number of texts."""
        draw, done, step = np.random.default_rng(seed), 0, 0
        state = {name: [np.zeros_like(getattr(self, name)) for _ in range(2)] for name in self.LEARNED}
        for texts, toxic in blocks:
            done += len(texts)
            orders = [draw.permutation(len(texts)) for _ in range(EPOCHS)]
            for chosen in (order[i:i + BATCH] for order in orders for i in range(0, len(order), BATCH)):
                gradients, step = self._gradients([texts[i] for i in chosen], toxic[chosen], weight), step + 1
                for name, gradient in gradients.items():
                    mean, square = state[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient ** 2 - square)
                    getattr(self, name)[...] -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        return done

    def numbers(self) -> np.ndarray:
        """All that is learned, in one row."""
        return np.concatenate([getattr(self, name).ravel() for name in self.LEARNED])

    def set_numbers(self, numbers: np.ndarray) -> None:
        ends = np.cumsum([getattr(self, name).size for name in self.LEARNED])
        for name, part in zip(self.LEARNED, np.split(numbers, ends[:-1]), strict=True):
            getattr(self, name)[...] = part.reshape(getattr(self, name).shape)


def best_threshold(logits: np.ndarray, toxic: np.ndarray, times: np.ndarray | int = 1) -> float:
    """The threshold with the fewest wrong verdicts, in the middle of the widest gap that has so few. Each text counts
    ``times`` times."""
    values, place = np.unique(logits, return_inverse=True)
    cuts = np.concatenate([values[:1] - 1, (values[1:] + values[:-1]) / 2, values[-1:] + 1])
    change = np.bincount(place, np.where(toxic, 1, -1) * times)
    wrong = np.cumsum(np.concatenate([[np.sum((toxic == 0) * times)], change]))
    gaps = np.diff(values, prepend=values[0] - 1, append=values[-1] + 1)
    return float(cuts[np.lexsort((-gaps, wrong))[0]])


class ToxicityModel:
    """A trained network with a threshold for each language, which is told from the text as well.

    ``only`` is the score of every text if there was nothing to tell apart.
    """

    def __init__(self, languages: LanguageModel, network: ToxicityNetwork, only: float | None = None):
        self.languages, self.network, self.thresholds, self.only = languages, network, {None: 0.0}, only

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and log-odds of each text, before any threshold."""
        logits = [self.network.logits(*piece_buckets(data, offsets)) for _, data, offsets in text_groups(texts)]
        return self.languages.predict([t or "" for t in texts.to_pylist()])[0], np.concatenate(logits or [np.zeros(0)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1, 0.5 at the threshold; with one class learned, that class is certain, with none it is 0.5."""
        if self.only is not None:
            return np.full(len(texts), self.only)
        found, logits = self.judge(texts)
        thresholds = np.array([self.thresholds.get(language, self.thresholds[None]) for language in found], float)
        return 1 / (1 + np.exp(-np.clip(logits - thresholds, -500, 500)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Pieces and classes of the texts that have words, a block at a time."""
    texts, toxic, words = [], [], 0
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for row, data, offsets in text_groups(batch["text"]):
            buckets, firsts = piece_buckets(data, offsets)
            for i in np.flatnonzero(np.diff(firsts)):
                texts.append(buckets[:, firsts[i]:firsts[i + 1]].copy())
                toxic.append(labels[row + i])
                words += firsts[i + 1] - firsts[i]
                if len(texts) == BLOCK_TEXTS or words >= BLOCK_WORDS:
                    yield texts, np.array(toxic, np.int64)
                    texts, toxic, words = [], [], 0
    if texts:
        yield texts, np.array(toxic, np.int64)


def _count_pieces(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts that hold each piece, and all texts with words, by ``held`` and class."""
    def run(batches):
        for batch in batches:
            for held in (False, True):
                own = batch.filter(batch["held"] if held else pc.invert(batch["held"]))
                counts = np.zeros((2, BUCKETS + 1), np.int64)
                for pieces, toxic in _blocks(iter([own])):
                    counts[:, :-1] += piece_texts(pieces, toxic)
                    counts[:, -1] += np.bincount(toxic, minlength=2)
                found = np.flatnonzero(counts.any(0))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), int(held))), pa.array(found),
                                                  *map(pa.array, counts[:, found])], ["held", "piece", "clean", "toxic"])

    found = (texts.mapInArrow(run, "held long, piece long, clean long, toxic long").groupBy("held", "piece")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())  # two rows per bucket at most
    counts = np.zeros((2, 2, BUCKETS + 1), np.int64)
    for label, name in enumerate(("clean", "toxic")):
        counts[found["held"].to_numpy(), label, found["piece"].to_numpy()] = found[name].to_numpy()
    return counts[..., :-1], counts[..., -1]


def _train(network: ToxicityNetwork, texts: DataFrame, sizes: np.ndarray) -> None:
    """Train copies of the network on parts of the texts, and let it become their mean, weighted by their texts."""
    spark = texts.sparkSession
    shared, weight = spark.sparkContext.broadcast(network), sizes.sum() / 2 / sizes

    def run(batches):
        copy = ToxicityNetwork()
        copy.learned = shared.value.learned
        copy.set_numbers(shared.value.numbers())
        if done := copy.train(_blocks(batches), weight):
            parts = np.split(copy.numbers(), range(PART, len(copy.numbers()), PART))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([done] * len(parts)), pa.array(parts)],
                                             ["part", "texts", "numbers"])

    def average(copies: pa.Table) -> pa.Table:
        mean = np.average(np.stack(copies["numbers"].to_numpy()), 0, copies["texts"].to_numpy())
        return pa.table({"part": copies["part"][:1], "numbers": pa.array([mean], pa.list_(pa.float64()))})

    copies = max(1, min(spark.sparkContext.defaultParallelism, int(sizes.sum()) // COPY_TEXTS))
    found = (texts.coalesce(copies).mapInArrow(run, "part long, texts long, numbers array<float>").groupBy("part")
             .applyInArrow(average, "part long, numbers array<double>").toArrow().sort_by("part"))  # one network
    network.set_numbers(np.concatenate(found["numbers"].to_numpy()))


def _set_thresholds(model: ToxicityModel, texts: DataFrame) -> None:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            languages, logits = shared.value.judge(batch["text"])
            yield pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), batch["toxic"], pa.array(
                np.round(np.clip(logits, -100, 100) / STEP).astype(np.int64))], ["language", "toxic", "steps"])

    found = (texts.mapInArrow(run, "language string, toxic long, steps long").groupBy("language", "toxic", "steps").count()
             .toPandas())  # bounded by the steps
    best = lambda own: best_threshold(own.steps.to_numpy() * STEP, own.toxic.to_numpy(), own["count"].to_numpy())
    model.thresholds[None] = best(found)
    for language, own in found.groupby("language"):
        if min(own["count"][own.toxic == label].sum() for label in (0, 1)) >= LEAST_TEXTS:
            model.thresholds[language] = best(own)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks the same way throughout.

    Languages are learned from ``lang`` of the labelled documents. Rows that share a ``doc_id`` count once, with their first
    text. Labels that are null or differ count for nothing, and so do other columns.
    """
    labels = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.min("toxic").cast("long").alias("toxic"), F.max("toxic").alias("other"))
              .where("toxic = other").select("doc_id", "toxic"))
    mixed = F.xxhash64("doc_id")
    texts = stored(
        docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).join(labels, "doc_id")
        .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"), F.min("lang").alias("lang"))
        .withColumn("held", F.pmod(mixed, F.lit(5)) == 0).sortWithinPartitions(mixed), "toxicity-texts")
    counts, sizes = _count_pieces(texts)
    model = ToxicityModel(fit_languages(texts, max_rows=None), ToxicityNetwork())
    classes = np.flatnonzero(sizes.sum(0))
    if len(classes) < 2:
        model.only = float(classes[0]) if len(classes) else 0.5
        return model
    if sizes.all():
        learned, held, counts, sizes = texts.where("not held"), texts.where("held"), counts[0], sizes[0]
    else:  # too few texts to hold any back
        learned, held, counts, sizes = texts, texts, counts.sum(0), sizes.sum(0)
    model.network.start(counts, sizes)
    _train(model.network, learned, sizes)
    _set_thresholds(model, held)
    return model


def toxicity_score(model: ToxicityModel):
    """A column function of a text column: the score from 0 to 1, 0.5 or more for toxic texts.

    A null text counts as an empty one, which has a score like any other.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text), pa.float64())

    return score
