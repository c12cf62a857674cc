"""Find passages of test items in a training corpus with suffix arrays over the corpus.

A task sorts the suffixes of its texts word by word, one array for each group of texts, and looks up every suffix of
every test item by binary search. A match is an occurrence of a window: ``window`` consecutive words of an item, or
all words of a shorter item. Matches that continue each other give the longest verbatim match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import ALPHANUMERIC, text_groups, word_hashes

#: Bytes of test items that tasks get at once. More items are looked up in several passes over the corpus.
BLOCK_BYTES = 16 << 20
#: Bytes of text under one suffix array, unless one text is longer.
ARRAY_BYTES = 4 << 20
#: Occurrences that a task holds at once, unless one item alone has more.
MATCHES = 1 << 20


def _ahead(values: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """``values`` shifted by ``step``; 0 past the end of each position's text."""
    shifted = np.zeros_like(values)
    shifted[:max(0, len(values) - step)] = values[step:]
    shifted[np.arange(len(values)) + step >= ends] = 0
    return shifted


def suffix_array(words: np.ndarray, firsts: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all words, sorted by the next ``depth`` words or more of their text.

    Each round joins the ranks of several neighbouring runs in one integer and ranks these, so runs grow by a factor.
    """
    ends = np.repeat(firsts[1:], np.diff(firsts))
    order, ranks, known = np.argsort(words), words, 1
    while True:
        ordered = ranks[order]
        ranks = np.empty(len(words), np.int64)
        ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])[:len(words)])
        if known >= depth:
            return order
        bits = int(len(words) + 1).bit_length()
        joined, runs = ranks.copy(), min(63 // bits, -(-depth // known))
        for run in range(1, runs):
            joined = (joined << bits) | _ahead(ranks, ends, run * known)
        ranks, known = joined, known * runs
        order = np.argsort(ranks)


def suffix_ranges(words: np.ndarray, firsts: np.ndarray, array: np.ndarray, queries: np.ndarray,
                  lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the range of ``array`` whose suffixes start with the query's first ``lengths`` words."""
    ends = np.append(np.repeat(firsts[1:], np.diff(firsts)), 0)
    padded = np.append(words, np.uint64(0))

    def search(past_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(array))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at, left, below = array[middle], np.arange(len(open_)), np.full(len(open_), past_equal)
            for step in range(queries.shape[1]):
                left = left[lengths[open_[left]] > step]
                here = at[left] + step
                found = np.where(here < ends[at[left]], padded[np.minimum(here, len(words))], np.uint64(0))
                wanted = queries[open_[left], step]
                below[left] = np.where(found == wanted, past_equal, found < wanted)
                left = left[found == wanted]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    return search(False), search(True)


class Windows:
    """All windows of some test items: suffixes of the items, of which the first words count."""

    def __init__(self, texts: list[str], item_ids: list[list[int]], window: int):
        self.item_ids = item_ids
        parts = []
        for row, data, offsets in text_groups(pa.array(texts, pa.string())):
            words, firsts = word_hashes(data, offsets, ALPHANUMERIC)
            counts = np.diff(firsts)
            windows = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
            item = np.repeat(np.arange(len(counts)), windows)
            step = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
            padded = np.append(words, np.zeros(window, np.uint64))
            parts.append((padded[(firsts[item] + step)[:, None] + np.arange(window)], item + row, step,
                          np.minimum(counts[item], window)))
        self.words, self.items, self.steps, self.lengths = (
            map(np.concatenate, zip(*parts, strict=True)) if parts else (np.zeros((0, window), np.uint64),
                                                                         *np.zeros((3, 0), np.int64)))

    def found(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Position and window of every occurrence in these texts, for some whole items at a time: a passage that many
        items share and many texts repeat has more occurrences than fit in memory."""
        if not len(words) or not len(self.words):
            return
        array = suffix_array(words, firsts, self.words.shape[1])
        low, high = suffix_ranges(words, firsts, array, self.words, self.lengths)
        before = np.concatenate([[0], np.cumsum(high - low)])
        ends = np.flatnonzero(np.diff(self.items, append=-1)) + 1  # one past each item's last window
        first = 0
        while first < len(low):
            reach = np.searchsorted(before, before[first] + MATCHES, "right") - 1
            last = ends[max(np.searchsorted(ends, reach, "right") - 1, np.searchsorted(ends, first, "right"))]
            counts = (high - low)[first:last]
            window = np.repeat(np.arange(first, last), counts)
            if len(window):
                step = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield array[np.repeat(low[first:last], counts) + step], window
            first = last


def longest_matches(at: np.ndarray, window: np.ndarray, windows: Windows, firsts: np.ndarray) -> np.ndarray:
    """Words of each text's longest verbatim match with an item."""
    item, step = windows.items[window], windows.steps[window]
    order = np.lexsort((at, at - step, item))
    at, step, item, length = at[order], step[order], item[order], windows.lengths[window][order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (step[1:] != step[:-1] + 1)
    run = np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
    longest = np.zeros(len(firsts) - 1, np.int64)
    np.maximum.at(longest, np.searchsorted(firsts, at, "right") - 1, run + length)
    return longest


FOUND = ("doc_id long, text string, text_key long, n_words long, n_hit long, longest long, spans array<long>, "
         "items array<long>")


def _look_up(batches, windows: Windows, keep_text: bool):
    """Add the matches with these windows to those of earlier passes."""
    for batch in batches:
        earlier_spans, earlier_items = batch["spans"].to_pylist(), batch["items"].to_pylist()
        earlier_longest = batch["longest"].to_numpy()
        for row, data, offsets in text_groups(batch["text"], ARRAY_BYTES):
            words, firsts = word_hashes(data, offsets, ALPHANUMERIC)
            rows = len(firsts) - 1
            change, longest = np.zeros(len(words) + 1, np.int64), earlier_longest[row:row + rows]
            items = [set(x) for x in earlier_items[row:row + rows]]
            for at, window in windows.found(words, firsts):
                change += np.bincount(at, minlength=len(change))
                change -= np.bincount(at + windows.lengths[window], minlength=len(change))
                pairs = np.stack([np.searchsorted(firsts, at, "right") - 1, windows.items[window]], 1)
                for text, item in np.unique(pairs, axis=0).tolist():
                    items[text].update(windows.item_ids[item])
                longest = np.maximum(longest, longest_matches(at, window, windows, firsts))
            for text, spans in enumerate(earlier_spans[row:row + rows]):
                np.add.at(change, firsts[text] + np.array(spans[::2], np.int64), 1)
                np.add.at(change, firsts[text] + np.array(spans[1::2], np.int64), -1)
            hit = np.cumsum(change[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(hit)])
            spans = [np.flatnonzero(np.diff(hit[i:j].view(np.int8), prepend=0, append=0)).tolist()
                     if total[j] > total[i] else [] for i, j in zip(firsts[:-1], firsts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, rows),
                 batch["text"].slice(row, rows) if keep_text else pa.nulls(rows, pa.string()),
                 batch["text_key"].slice(row, rows), pa.array(np.diff(firsts)), pa.array(np.diff(total[firsts])),
                 pa.array(longest),
                 pa.array(spans, pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.int64()))],
                ["doc_id", "text", "text_key", "n_words", "n_hit", "longest", "spans", "items"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Look up all windows of ``benchmark`` (``item_id``, ``text``) in every whole text of ``docs``.

    Returns per row ``doc_id``, ``text_key`` (hash of the text), ``n_words``, ``n_hit`` (words inside a match),
    ``longest`` (words of the longest verbatim match), ``spans`` (word positions at which matched stretches start
    and end, in turn) and ``items`` (sorted distinct ids of the matched items).

    Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z count as a-z. A null text has no
    words, and an item without words matches nothing. Items that share a text or an id are fine; an item without an
    id still marks words. Other columns are left out.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    none = F.array().cast("array<long>")
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"),
                        *(F.lit(0).cast("long").alias(x) for x in ("n_words", "n_hit", "longest")),
                        none.alias("spans"), none.alias("items"))
    for block in range(blocks):
        rows = (items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
                .groupBy("text").agg(F.collect_set("item_id").alias("ids")).collect())  # about BLOCK_BYTES
        windows = Windows([r.text for r in rows], [r.ids for r in rows], window)
        found = found.mapInArrow(partial(_look_up, windows=windows, keep_text=block < blocks - 1), FOUND)
    return found.drop("text")


def is_contaminated() -> Column:
    """Some word is inside a match, and at least one word in twenty is."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The rows of ``docs`` whose text isn't contaminated, with all their columns."""
    found = find_passages(docs, benchmark, window).where(is_contaminated())
    texts = found.select("text_key").distinct()
    key = "contaminated_text_key"
    return (docs.withColumn(key, F.xxhash64("text"))
            .join(texts.withColumnRenamed("text_key", key), key, "left_anti").select(*docs.columns))
