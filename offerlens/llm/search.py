"""Ranked lexical search: the best documents for each of many items, exact and without scoring every document.

A document's score for an item sums, over the item's terms, the term's weight (higher for rare terms) times a share that
grows with the term's occurrences and falls with the document's length; all in whole numbers, so that ranks never
depend on the order of summing. Tasks keep which terms occur where as bitmaps. For an item, documents that hold the same
terms of it form a group, and no score in the group exceeds the sum of its terms' best contributions. Groups are scored in
falling order of this bound until it lies below the last place.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import stored
from offerlens.llm.words import ALPHANUMERIC, text_groups, word_hashes

#: Bytes of items that tasks get at once. More items are searched in several passes over the documents.
BLOCK_BYTES = 4 << 20
#: Numbers in a task's table of terms and documents.
TABLE_CELLS = 1 << 23
#: Stands for a missing document id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def _terms(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct term hashes of each text."""
    found = []
    for _, data, offsets in text_groups(pa.array(texts, pa.string())):
        words, firsts = word_hashes(data, offsets, ALPHANUMERIC)
        found += [np.unique(words[i:j]) for i, j in zip(firsts[:-1], firsts[1:], strict=True)]
    return found


def _postings(batches, vocabulary: np.ndarray):
    """Length of each text in terms, and how often it holds which terms of the vocabulary."""
    for batch in batches:
        for row, data, offsets in text_groups(batch["text"]):
            words, firsts = word_hashes(data, offsets, ALPHANUMERIC)
            term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            hit = vocabulary[term] == words if len(vocabulary) else np.zeros(len(words), bool)
            text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            pairs, counts = np.unique(text[hit] * len(vocabulary) + term[hit], return_counts=True)
            text, term = np.divmod(pairs, max(len(vocabulary), 1))
            ends = pa.array(np.searchsorted(text, np.arange(len(firsts))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, len(firsts) - 1), pa.array(np.diff(firsts)),
                 pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(counts))], ["doc_id", "n_terms", "terms", "counts"])


class Leaders:
    """The best documents of one item so far, best first."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """A document with a lower score has no place any more."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.top]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]


def search_block(leaders: Leaders, shares: np.ndarray, weights: np.ndarray, ids: np.ndarray) -> int:
    """Add the best documents of a block; returns how many were scored.

    ``shares`` has a row for each term of the item and a column for each document.
    """
    held = np.packbits(shares > 0, axis=0)
    bitmaps = np.zeros((shares.shape[1], -(-len(held) // 8) * 8), np.uint8)
    bitmaps[:, :len(held)] = held.T
    bitmaps = bitmaps.view(np.uint64)
    order = np.lexsort(bitmaps.T)
    fresh = np.ones(len(order), bool)
    fresh[1:] = (bitmaps[order[1:]] != bitmaps[order[:-1]]).any(1)
    group = np.cumsum(fresh) - 1
    bounds = (weights * shares.max(1)) @ (shares[:, order[fresh]] > 0)
    falling = np.argsort(-bounds, kind="stable")
    place = np.empty(len(falling), np.int64)
    place[falling] = np.arange(len(falling))
    order = order[np.argsort(place[group], kind="stable")]
    sizes = np.bincount(group, minlength=len(falling))[falling]
    bounds, ends = bounds[falling], np.cumsum(sizes)
    done = scored = 0
    while done < len(bounds) and bounds[done] >= leaders.least():
        # Whole groups, of twice as many documents each time, as long as their bound reaches the last place.
        last = max(done + 1, int(np.searchsorted(ends, 2 * scored + leaders.top)))
        last = min(last, int(np.searchsorted(-bounds, -leaders.least(), "right")))
        chosen = order[scored:ends[last - 1]]
        leaders.add(weights @ shares[:, chosen], ids[chosen])
        done, scored = last, int(ends[last - 1])
    return scored


def _search(batches, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_all: int, top: int):
    """The best documents of all batches for each item, given by the numbers of its terms."""
    leaders = [Leaders(top) for _ in items]
    rows = max(1, TABLE_CELLS // max([1, *map(len, items)]))
    for batch in (whole.slice(start, rows) for whole in batches for start in range(0, whole.num_rows, rows)):
        length = batch["n_terms"].to_numpy()
        share_of = 20 * (50 + 50 * length * n_docs // n_all)
        term, count = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
        document = np.repeat(np.arange(len(length)), np.diff(batch["terms"].offsets.to_numpy()))
        share = 1_000_000_000 * count // (1000 * count + share_of[document])
        order = np.argsort(term, kind="stable")
        document, share = document[order], share[order]
        firsts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        for best, terms in zip(leaders, items, strict=True):
            if not len(terms):
                continue
            shares = np.zeros((len(terms), len(ids)), np.int64)
            for row, (i, j) in enumerate(zip(firsts[terms], firsts[terms + 1], strict=True)):
                shares[row, document[i:j]] = share[i:j]
            search_block(best, shares, weights[terms], ids)
    if not items:
        return
    ids = np.concatenate([best.ids for best in leaders])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(items)), [len(best.ids) for best in leaders])),
         pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([best.scores for best in leaders]))],
        ["item", "doc_id", "score"])


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``top`` best documents for each item.

    Terms are runs of ASCII letters and digits and of non-ASCII characters; A-Z count as a-z. Among equal scores the
    smaller ``doc_id`` comes first, and one that is null last. A null text has no terms. Item rows that share an
    ``item_id`` are one item with the terms of all; rows of documents always count one by one. Documents without any
    of an item's terms have no rank for it, so an item without terms has no rows. Other columns are left out.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) // BLOCK_BYTES) or 1
    texts, found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), None
    for block in range(blocks):
        rows = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id")
                .agg(F.concat_ws(" ", F.collect_set("text")).alias("text")).collect())  # about BLOCK_BYTES
        hashes = _terms([row.text for row in rows])
        vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        postings = stored(texts.mapInArrow(
            partial(_postings, vocabulary=vocabulary),
            "doc_id long, n_terms long, terms array<int>, counts array<long>"), "postings")
        n_docs, n_all = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one per term
            holding[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()],
                           np.int64)
        best = postings.where("n_terms > 0").mapInArrow(
            partial(_search, items=[np.searchsorted(vocabulary, terms) for terms in hashes], weights=weights,
                    n_docs=n_docs, n_all=n_all, top=top), "item long, doc_id long, score long")
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], "item long, item_id long")
        best = best.join(F.broadcast(names), "item").drop("item")
        found = best if found is None else found.union(best)
    places = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(places)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
