"""Find licence notices in texts by an exact set-similarity join between runs of words and notice templates.

A template matches where a run of words, a little longer than itself, contains at least ``share`` of its words and all
that tell its licence from others. Runs cross line breaks and comment signs, so wrapped notices count. Each template's
words are ordered from rare to frequent in the whole corpus. A run with enough words in common must hold one of the
first few, so only these words are looked up everywhere (prefix filter). Each run is judged at the rarest word that it shares
with the template: all others it shares are as frequent or more, so places with too few such words around them are passed over
(positional filter). Only the runs of bounded length around the rest are compared word by word.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import ALPHANUMERIC, text_groups, word_hashes

#: Passages of common licences: the licence's label, the passage, and the words that no match may lack.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND", ""),
    ("apache", "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
               "irrevocable copyright license to reproduce, prepare Derivative Works of", ""),
    ("bsd", "Released under the BSD License", "bsd"),
    ("bsd", "Licensed under the BSD License", "bsd"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer", ""),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution", ""),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written "
            "permission", ""),
    ("bsd", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES", ""),
    ("cc", "This work is licensed under a Creative Commons Attribution International License", "creative"),
    ("cc", "Licensed under CC BY-NC 4.0", "cc"),
    ("cc", "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/", "creativecommons"),
    ("cc", "You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 "
           "International Public License", "creative"),
    ("gpl", "This work is licensed under the GNU General Public License", "gnu"),
    ("gpl", "This program is free software: you can redistribute it and/or modify", ""),
    ("gpl", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
            "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE", ""),
    ("gpl", "The licenses for most software and other practical works are designed to take away your freedom to share "
            "and change the works", ""),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy", ""),
    ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", ""),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software", ""),
    ("mit", "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
            "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE", "authors claim"),
)
#: Word sequences that name a licence wherever they stand.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))


def _hashes(text: str) -> np.ndarray:
    (_, data, offsets), = text_groups(pa.array([text]))
    return word_hashes(data, offsets, ALPHANUMERIC)[0]


def word_counts(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """Occurrences of these words (hashes) in all texts."""
    words = np.unique(words)

    def run(batches):
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_groups(batch["text"]):
                found, _ = word_hashes(data, offsets, ALPHANUMERIC)
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(np.where(words[at] == found, at, len(words)), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total[:-1])], ["word", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, n long")
    return {r.word % 2**64: r.total for r in rows.groupBy("word").agg(F.sum("n").alias("total")).collect()}


class Templates:
    """Templates with their distinct words, and the rare words by which they are found."""

    def __init__(self, templates, counts: dict[int, int], share: float):
        self.templates, self.first = [], {}
        order = sorted({w for _, text, _ in templates for w in _hashes(text).tolist()}, key=lambda w: (counts.get(w, 0), w))
        ranks = {word: rank for rank, word in enumerate(order, 1)}
        self.vocabulary = np.sort(np.array(order, np.uint64))
        self.ranks = np.array([ranks[w] for w in self.vocabulary.tolist()], np.int32)
        for number, (label, text, names) in enumerate(templates):
            words = _hashes(text).tolist()
            rare = sorted(set(words), key=ranks.get)
            needed = ceil(share * len(rare))
            names = set(_hashes(names).tolist())
            self.templates.append((label, set(words), names, needed, ceil(len(words) / share)))
            for word in rare[:len(rare) - needed + 1]:
                self.first.setdefault(ranks[word], []).append(number)
        self.probed = np.isin(np.arange(len(order) + 1), list(self.first))

    def ranked(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the order from rare to frequent, from 1; 0 for words of no template."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, self.ranks[at], 0)

    def matches(self, text: np.ndarray, ranks: np.ndarray, place: int):
        """Label and share of each template that a run of words around this place, its rarest, contains well enough."""
        for number in self.first[int(ranks[place])]:
            label, words, names, needed, length = self.templates[number]
            around = slice(max(0, place - length + 1), place + length)
            if np.count_nonzero(ranks[around] >= ranks[place]) < needed:
                continue
            near = text[around].tolist()
            if len(words.intersection(near)) < needed:
                continue
            runs = (words.intersection(near[i:i + length]) for i in range(max(1, len(near) - length + 1)))
            common = max((len(run) for run in runs if names <= run), default=0)
            if common >= needed:
                yield label, common / len(words)


def find_licenses(docs: DataFrame, templates=TEMPLATES, phrases=PHRASES, share: float = 0.8) -> DataFrame:
    """Licences that each whole text names or quotes.

    Returns per row ``doc_id``, ``n_words``, ``places`` (word positions, from 0, at which a phrase starts, ascending),
    ``named`` (labels of these phrases), ``quoted`` (labels of the templates that match), both distinct and sorted,
    and ``score``: 1 with a phrase, else the best matching template's share of words in one run, else 0. A run has the
    template's number of words divided by ``share``, rounded up, or all words of a shorter text.

    Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z count as a-z. A null text has no
    words. Rows that share a ``doc_id`` stay separate; other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = word_counts(docs, np.concatenate([_hashes(text) for _, text, _ in templates]))
    known = Templates(templates, counts, share)
    sought = [(label, _hashes(phrase)) for label, phrase in phrases]

    def run(batches):
        for batch in batches:
            for row, data, offsets in text_groups(batch["text"]):
                words, firsts = word_hashes(data, offsets, ALPHANUMERIC)
                rows = len(firsts) - 1
                places, named, quoted, scores = ([[] for _ in range(rows)], [set() for _ in range(rows)],
                                                 [set() for _ in range(rows)], [0.0] * rows)
                for label, phrase in sought:
                    at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
                    for step, word in enumerate(phrase):
                        at = at[words[at + step] == word]
                    text = np.searchsorted(firsts, at, "right") - 1
                    inside = at + len(phrase) <= firsts[text + 1]
                    for i, place in zip(text[inside].tolist(), at[inside].tolist(), strict=True):
                        places[i].append(place - int(firsts[i]))
                        named[i].add(label)
                        scores[i] = 1.0
                ranks = known.ranked(words)
                hits = np.flatnonzero(known.probed[ranks])
                text = np.searchsorted(firsts, hits, "right") - 1
                for i, place in zip(text.tolist(), hits.tolist(), strict=True):
                    own = slice(firsts[i], firsts[i + 1])
                    for label, part in known.matches(words[own], ranks[own], place - int(firsts[i])):
                        quoted[i].add(label)
                        scores[i] = max(scores[i], part)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, rows), pa.array(np.diff(firsts)),
                     pa.array([sorted(x) for x in places], pa.list_(pa.int64())),
                     pa.array([sorted(x) for x in named], pa.list_(pa.string())),
                     pa.array([sorted(x) for x in quoted], pa.list_(pa.string())), pa.array(scores, pa.float64())],
                    ["doc_id", "n_words", "places", "named", "quoted", "score"])

    return docs.mapInArrow(run, "doc_id long, n_words long, places array<long>, named array<string>, "
                                "quoted array<string>, score double")
