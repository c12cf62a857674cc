"""Runs: stretches of words that repeat with a fixed period, such as a boilerplate loop or a stuck generator.

A suffix array sorts the words' positions by what follows them. Where two neighbouring halves of one of its intervals
part after ``depth`` common words, positions ``depth`` apart that lie in different halves start a square: the same
``depth`` words twice, after which the repetition breaks off. Only the smaller half is searched, so the work per text
grows as n log n even where everything repeats. Turning a square to the left as far as words agree gives its run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import SPACED, mixed, run_hashes, text_groups, word_spans

#: As ``SPACED``, but capitals differ from small letters.
_EXACT = SPACED.copy()
_EXACT[ord("A"):ord("Z") + 1] = mixed(np.arange(1, 27, dtype=np.uint64)) | np.uint64(1)


class Suffixes:
    """Positions in the order of what follows them, and the common words of each with the one before it.

    ``ranks[k]`` numbers positions so that two agree exactly if their next ``2**k`` words do.
    """
    def __init__(self, words: np.ndarray):
        n = len(words)
        self.order, self.common, self.ranks = np.argsort(words), np.zeros(n + 1, np.int32), []
        sorted_ = words[self.order]
        fresh = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])[:n]
        rounds = np.zeros(n + 1, np.int8)  # in which round a position parted from the one before it
        rank = np.empty(n + 1, np.int32)
        rank[n] = -1
        rank[self.order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        while True:
            self.ranks.append(rank)
            if not len(tied):
                break
            # Those that agree on 2**k words are told apart by the rank of what comes after these.
            at, step = self.order[tied], 1 << (len(self.ranks) - 1)
            key = rank[at].astype(np.int64) * (n + 1) + rank[np.minimum(at + step, n)] + 1
            sort = np.argsort(key)
            at, key = at[sort], key[sort]
            fresh = np.concatenate([[True], key[1:] != key[:-1]])
            first = rank[at] == tied
            rounds[tied[fresh & ~first]] = len(self.ranks)
            self.order[tied] = at
            rank = rank.copy()
            rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
            tied = tied[~(fresh & np.append(fresh[1:], True))]
        for k in range(len(self.ranks) - 2, -1, -1):
            i = np.flatnonzero(rounds > k)
            same = (self.ranks[k][self.order[i - 1] + self.common[i]] == self.ranks[k][self.order[i] + self.common[i]])
            self.common[i] += same.astype(np.int32) << k

    def halves(self) -> tuple[np.ndarray, ...]:
        """(start, middle, end, depth) of each interval of positions that share ``depth`` words, cut in two halves."""
        middle = np.flatnonzero(self.common)
        depth = self.common[middle]
        sizes = np.bincount(self.ranks[0][:-1], minlength=1)
        top = int(sizes.max()).bit_length()
        padded = np.concatenate([np.zeros(1 << top, np.int32), self.common, np.zeros(1 << top, np.int32)])
        least = [padded]
        for k in range(top - 1):
            least.append(np.minimum(least[-1][:-(1 << k)], least[-1][1 << k:]))
        start, end = middle + (1 << top), middle + (1 << top) + 1
        for k in range(top - 1, -1, -1):
            start -= (least[k][start - (1 << k)] > depth).astype(np.int64) << k
            end += (least[k][end] >= depth).astype(np.int64) << k
        return start - (1 << top) - 1, middle, end - (1 << top), depth


def find_squares(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and half-length of each square whose repetition breaks off at its end."""
    start, middle, end, depth = suffixes.halves()
    left = middle - start <= end - middle
    size = np.where(left, middle - start, end - middle)
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    at = suffixes.order[np.repeat(np.where(left, start, middle), size) + step].astype(np.int64)
    low, high, depth = (np.repeat(x, size) for x in (np.where(left, middle, start), np.where(left, end, middle), depth))
    place, n = suffixes.ranks[-1], len(suffixes.order)
    found = []
    for other, first in ((at + depth, at), (at - depth, at - depth)):
        there = place[np.clip(other, 0, n)]
        hit = (other >= 0) & (other < n) & (there >= low) & (there < high)
        found.append((first[hit], depth[hit].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(words: np.ndarray, firsts: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs of ``least_words`` words or more, by start and then period."""
    # Words of different texts never agree, so nothing that repeats reaches from one text into the next.
    own = mixed(np.arange(1, len(firsts), dtype=np.uint64))
    suffixes = Suffixes(words ^ np.repeat(own, np.diff(firsts)))
    start, period = find_squares(suffixes)
    end = start + 2 * period
    for k in range(len(suffixes.ranks) - 1, -1, -1):
        before = start - (1 << k)
        same = (before >= 0) & (suffixes.ranks[k][np.maximum(before, 0)]
                                == suffixes.ranks[k][np.maximum(before, 0) + period])
        start = np.where(same, before, start)
    long = end - start >= least_words
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[fresh], end[fresh], period[fresh]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _without_repeats(data: np.ndarray, offsets: np.ndarray, spans: tuple[np.ndarray, ...], start: np.ndarray,
                     end: np.ndarray) -> pa.Array:
    """The words outside all stretches from ``start`` to ``end``, joined by one space."""
    starts, ends, firsts = spans
    change = np.bincount(start, minlength=len(starts) + 1) - np.bincount(end, minlength=len(starts) + 1)
    kept = np.cumsum(change[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    opens = before[:-1] == np.repeat(before[firsts[:-1]], np.diff(firsts))
    data = np.append(data, np.uint8(0))
    gaps = starts[kept & ~opens] - 1
    data[gaps] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, starts[kept] - ~opens[kept], 1)
    np.add.at(change, ends[kept], -1)
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    at = np.concatenate([[0], np.cumsum(inside)])[offsets]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [
        None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data[inside])])


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row, from its whole text.

    A run is a stretch of at least ``least_words`` words and two periods in which words ``period`` apart are the same,
    and which no neighbouring word continues. ``runs`` holds ``start`` (number of the first word, from 0), ``length``
    and smallest ``period`` of each, by start and then period. ``collapsed`` is the text with only the first period of
    every run, its words joined by one space.

    Words end at ASCII white space. A null text has no words, no runs and an empty ``collapsed``. Rows that share a ``doc_id``
    stay separate, and other columns are left out.
    """
    def search(batches):
        for batch in batches:
            for row, data, offsets in text_groups(batch["text"]):
                spans = word_spans(data, offsets, _EXACT)
                firsts = spans[2]
                start, end, period = find_runs(run_hashes(_EXACT[data], *spans[:2]), firsts, least_words)
                text = np.searchsorted(firsts, start, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - firsts[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(firsts) - 1), pa.array(np.diff(firsts)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(start, firsts).astype(np.int32)), runs),
                     _without_repeats(data, offsets, spans, start + period, end)],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
