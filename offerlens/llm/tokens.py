"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer never joins a letter with the punctuation after it, nor anything with the white space after it.
It also keeps a line break before a letter apart from both the letter and the white space before it. So a text can be
cut there, and its ids are the ids of its pieces in order. Most pieces recur: each worker encodes a piece once and looks
it up after.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from offerlens.llm.words import run_hashes, text_groups

#: A worker forgets its pieces once it holds this many, which bounds its memory.
MAX_PIECES = 3_000_000

_BYTES = np.random.default_rng(30_011).integers(1, 2**63, 256, dtype=np.uint64)
#: First bytes of the multi-byte characters that include white space.
_WIDE_BLANKS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_BLANK, _LINE_BREAK, _CLOSING = _among(" \t\n\x0b\f\r"), _among("\n\r"), _among(".,;:!?)")
_LETTER = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the pieces: text starts, white space after something else, closing punctuation after a letter, and
    both a line break before a letter and that letter. Any other blank after a character that may be white space itself
    starts none."""
    before = np.concatenate([np.full(3, 0x20, np.uint8), data[:-1]])[:len(data) + 2]
    last = before[2:]
    wide = _WIDE_BLANKS[before]
    cut = _BLANK[data] & (last > 0x20) & ~wide[1:-1] & ~wide[:-2]
    cut |= _CLOSING[data] & _LETTER[last]
    texts = offsets[:-1][np.diff(offsets) > 0]
    line = _LETTER[data] & _LINE_BREAK[last]
    line[texts] = False  # the line break before it belongs to another text
    cut |= line
    cut[:-1] |= line[1:]
    cut[texts] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes groups of texts; keeps the ids of the pieces it has met, sorted by the pieces' hashes."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in encoded for i in x), np.uint32, counts.sum())])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts, self.counts = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.starts, starts), (self.counts, counts)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of the first id of each text (one more entry at the end)."""
        firsts = piece_starts(data, offsets)
        ends = np.append(firsts[1:], len(data)) if len(firsts) else firsts
        keys, examples, pieces = np.unique(run_hashes(_BYTES[data], firsts, ends), return_index=True,
                                           return_inverse=True)
        if len(self.keys) + len(keys) > MAX_PIECES:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[firsts[i]:ends[i]].decode() for i in examples[new]])
        at = np.searchsorted(self.keys, keys)
        counts, starts = self.counts[at][pieces], self.starts[at][pieces]
        totals = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(totals[-1]) + np.repeat(starts - totals[:-1], counts)]
        return ids, totals[np.searchsorted(firsts, offsets)]


#: One encoder for each Python worker, which keeps its pieces from task to task.
encoder = lru_cache(maxsize=1)(PieceEncoder)


def id_type(tokenizer: str) -> str:
    """The shortest little-endian integers that hold every id of the tokenizer."""
    return "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def encode_texts(column: pa.Array, tokenizer: str, end_id: int):
    """Yield (first row, ids, offsets of each row's ids) for groups of rows; every row's ids close with ``end_id``."""
    for row, data, offsets in text_groups(column):
        ids, firsts = encoder(tokenizer).encode(data, offsets)
        yield row, np.insert(ids, firsts[1:], end_id), firsts + np.arange(len(firsts))
