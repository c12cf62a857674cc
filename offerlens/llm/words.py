"""Words of whole Arrow text columns as 64-bit hashes, found with numpy over the UTF-8 bytes of many texts at once.

A word is a maximal run of bytes that a byte table does not mark as separators. Both tables below treat every byte
of a non-ASCII character as part of a word and fold A-Z to a-z. A word's hash is a polynomial over random byte
values modulo 2**64 and depends on the word alone, so hashes of different texts, tasks and runs agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, which bounds the memory for the arrays beside them.
GROUP_BYTES = 2 << 20


def _table(separators: list[int]) -> np.ndarray:
    values = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[separators] = 0
    return values


#: Words end at a space, tab, line feed, vertical tab, form feed or carriage return.
SPACED = _table([0x20, *range(0x09, 0x0E)])
#: Words end at any ASCII character but letters and digits.
ALPHANUMERIC = _table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))}


def _power(base: int, length: int) -> np.ndarray:
    if len(_powers[base]) < length:
        steps = np.full(max(length, GROUP_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into these bytes) for consecutive rows of a text or binary column.

    A group holds at most ``group_bytes`` bytes unless one row alone is longer. A null has no bytes.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + group_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 2**64), len(values) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of all words, and the number of the first word of each text (one more entry at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (table != 0)[data]
    breaks = offsets[(offsets > 0) & (offsets < len(data))]
    starts = inside[1:-1] & ~inside[:-2]
    starts[breaks] = inside[1:-1][breaks]
    ends = inside[1:-1] & ~inside[2:]
    ends[breaks - 1] = inside[1:-1][breaks - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of the first word of each text (one more entry at the end)."""
    starts, ends, firsts = word_spans(data, offsets, table)
    return run_hashes(table[data], starts, ends), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the number of the first run of each text.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    run_firsts = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(run_firsts[-1]) + np.repeat(firsts[:-1] - run_firsts[:-1], runs)
    ends = np.repeat(firsts[1:], runs)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    for step in range(length):
        factor = np.uint64(mixed(np.array([step + 1], np.uint64))[0] | np.uint64(1))
        total += np.where(starts + step < ends, padded[starts + step] * factor, np.uint64(0))
    return mixed(total), run_firsts
