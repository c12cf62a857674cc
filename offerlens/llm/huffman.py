"""Token ids of a corpus as Huffman-coded files, written in document order and read back as ids.

The code is fitted to the counts of all ids and kept canonical and limited in length, so the files need only each
id's code length and a reader decodes with one table. A written table has two folders:

``code``    one row per id that occurs: ``id``, ``length`` (bits of its code)
``blocks``  one row per block of whole documents, in document order. ``part`` and ``part_start`` place it: parts follow
            each other by number, and ``part_start`` counts the ids of the part before the block. ``doc_ids`` and
            ``n_tokens`` list its documents, ``payload`` holds their codes, and ``checkpoints`` the bit at which every
            256th id of each document starts.

A block is decoded without any other. All its checkpoints are decoded side by side, one id of each in a step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import stored
from offerlens.llm.tokens import encode_texts, id_type
from offerlens.llm.words import text_groups

#: Ids between two checkpoints of a document.
INTERVAL = 256
#: A block takes documents until it has this many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol's code in the best prefix code of at most ``limit`` bits (package-merge).

    ``counts`` are positive. A lone symbol gets one bit.
    """
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, packaged = leaves, []
    for _ in range(limit - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        packaged.append(rank >= n)
        merged = both[rank]
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for packages in [*reversed(packaged), np.zeros(n, bool)]:
        pairs = int(packages[:taken].sum())
        lengths[:taken - pairs] += 1
        taken = 2 * pairs
    return lengths[np.argsort(order, kind="stable")]


class Code:
    """A canonical code: by length, then by id. Ids outside ``ids`` have no code."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = np.asarray(ids, np.int64)[order], np.asarray(lengths, np.int64)[order]
        self.longest = int(self.lengths.max(initial=1))
        self.spans = 1 << (self.longest - self.lengths)

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and length for every id up to the largest."""
        codes, lengths = np.zeros((2, int(self.ids.max(initial=0)) + 1), np.int64)
        codes[self.ids] = (np.cumsum(self.spans) - self.spans) >> (self.longest - self.lengths)
        lengths[self.ids] = self.lengths
        return codes, lengths

    def decoder(self) -> np.ndarray:
        """For every pattern of the next ``longest`` bits, the id times 64 plus the length of its code."""
        table = np.ones(1 << self.longest, np.int64)
        table[:self.spans.sum()] = np.repeat(self.ids << 6 | self.lengths, self.spans)
        return table


def pack_bits(codes: np.ndarray, lengths: np.ndarray, starts: np.ndarray, n_bytes: int) -> bytes:
    """Write each code of at most 32 bits at its start bit, high bit first; the codes don't overlap."""
    word, shift = starts >> 5, 64 - (starts & 31) - lengths
    placed = codes.astype(np.uint64) << shift.astype(np.uint64)
    n_words = n_bytes // 4 + 2
    # Codes in one word have no bit in common, so their sum joins them, and a float holds 32 bits exactly.
    joined = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n_words)
    joined += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
    return joined.astype(np.uint32).astype(">u4").tobytes()[:n_bytes]


def unpack_ids(payload: bytes, checkpoints: np.ndarray, counts: np.ndarray, decoder: np.ndarray,
               longest: int) -> np.ndarray:
    """Decode ``counts[i]`` ids from bit ``checkpoints[i]`` on, for all i side by side; returns the ids in order."""
    data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.int64)
    window = (data[:-4] << 32) | (data[1:-3] << 24) | (data[2:-2] << 16) | (data[3:-1] << 8) | data[4:]
    order = np.argsort(-counts, kind="stable")
    at, left, first = checkpoints[order].astype(np.int64), counts[order], (np.cumsum(counts) - counts)[order]
    found = np.zeros(int(counts.sum()), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = int(np.searchsorted(-left, -step, "left"))
        at, first = at[:live], first[:live]
        pattern = (window[at >> 3] >> (40 - longest - (at & 7))) & ((1 << longest) - 1)
        found[first + step] = entry = decoder[pattern]
        at = at + (entry & 63)
    return (found >> 6).astype(np.uint32)


def _spread(counts: np.ndarray) -> np.ndarray:
    """Ids after each checkpoint, for documents of these many ids."""
    checkpoints = -(-counts // INTERVAL)
    last = np.cumsum(checkpoints) - 1
    spread = np.full(int(checkpoints.sum()), INTERVAL, np.int64)
    spread[last[counts > 0]] = (counts - (checkpoints - 1) * INTERVAL)[counts > 0]
    return spread


def _cut(data: bytes, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows stand one after the other in ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data)])


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the ids (integers of ``id_type``) of each text, closed with ``end_id``."""
    kind = np.dtype(id_type(tokenizer))

    def run(batches):
        for batch in batches:
            for row, ids, offsets in encode_texts(batch["text"], tokenizer, end_id):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(offsets) - 1), pa.array(np.diff(offsets)),
                     _cut(ids.astype(kind).tobytes(), offsets * kind.itemsize)], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary")


def count_ids(tokenized: DataFrame, kind: str) -> DataFrame:
    """``id`` and ``n`` over all documents; a task sends one row per id at most."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, data, _ in text_groups(batch["ids"]):
                counts = np.bincount(data.view(kind), minlength=len(total))
                counts[:len(total)] += total
                total = counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return tokenized.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _coded(tokenized: DataFrame, code: Code, kind: str) -> DataFrame:
    """Each document's codes, from a byte of its own on, and the bits of its checkpoints from there."""
    def run(batches):
        codes, lengths = code.encoder()
        for batch in batches:
            for row, data, offsets in text_groups(batch["ids"], 1 << 19):
                ids, firsts = data.view(kind), offsets // np.dtype(kind).itemsize
                counts, bits = np.diff(firsts), lengths[ids]
                ends = np.concatenate([[0], np.cumsum(bits)])
                size = (np.diff(ends[firsts]) + 7) // 8
                at = np.concatenate([[0], np.cumsum(size)])
                payload = pack_bits(codes[ids], bits, ends[:-1] + np.repeat(8 * at[:-1] - ends[firsts[:-1]], counts),
                                    int(at[-1]))
                marks = -(-counts // INTERVAL)
                mark_at = np.concatenate([[0], np.cumsum(marks)])
                marked = np.repeat(firsts[:-1] - INTERVAL * mark_at[:-1], marks) + INTERVAL * np.arange(mark_at[-1])
                bits_before = (ends[marked] - np.repeat(ends[firsts[:-1]], marks)).astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(counts)), batch["n_tokens"].slice(row, len(counts)),
                     _cut(payload, at), _cut(bits_before.tobytes(), 8 * mark_at)],
                    ["doc_id", "n_tokens", "payload", "checkpoints"])

    return tokenized.mapInArrow(run, "doc_id long, n_tokens long, payload binary, checkpoints binary")


BLOCKS = ("part int, part_start long, n_ids long, doc_ids array<long>, n_tokens array<long>, payload binary, "
          "checkpoints binary")


def _blocks(batches):
    """Join sorted documents into blocks; numbers the ids of this part."""
    part, start, held, n_held = TaskContext.get().partitionId(), 0, [], 0

    def block():
        checkpoints, n_bytes = [], 0
        for _, _, payload, bits in held:
            checkpoints.append(np.frombuffer(bits, "<i8") + 8 * n_bytes)
            n_bytes += len(payload)
        row = {"part": part, "part_start": start, "n_ids": n_held, "doc_ids": [x[0] for x in held],
               "n_tokens": [x[1] for x in held], "payload": b"".join(x[2] for x in held),
               "checkpoints": np.concatenate(checkpoints).astype("<i8").tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("n_tokens", pa.list_(pa.int64())), ("payload", pa.binary()), ("checkpoints", pa.binary())]))

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held and n_held + row[1] > BLOCK_IDS:
                yield block()
                start, held, n_held = start + n_held, [], 0
            held.append(row)
            n_held += row[1]
    if held:
        yield block()


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole ``text`` of every row and write the ids below ``path`` by ascending ``doc_id``.

    ``tokenizer`` is the content of a tokenizer file. A null or empty text has the end id alone. Rows without a
    ``doc_id`` come first; rows that share one stand side by side, shorter texts first. Other columns are left out.
    An empty table gives empty files. Ties are split over the parts, so no key has to fit one task.
    """
    spark, kind = docs.sparkSession, id_type(tokenizer)
    tokenized = stored(tokenize(docs, tokenizer, end_id), "ids")
    counts = np.array(count_ids(tokenized, kind).collect(), np.int64).reshape(-1, 2)  # at most the vocabulary
    limit = max(16, int(len(counts)).bit_length() + 2)
    code = Code(counts[:, 0], code_lengths(counts[:, 1], limit))
    (spark.createDataFrame(list(zip(code.ids.tolist(), code.lengths.tolist(), strict=True)), "id long, length int")
     .coalesce(1).write.parquet(f"{path}/code"))
    order = ["doc_id", "n_tokens", F.xxhash64("payload")]
    (_coded(tokenized, code, kind).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks"))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode files of ``write_ids``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned integers of 4 bytes each.
    """
    rows = np.array(spark.read.parquet(f"{path}/code").select("id", "length").collect(), np.int64).reshape(-1, 2)
    code = Code(rows[:, 0], rows[:, 1])
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def run(batches):
        decoder = code.decoder()
        for batch in batches:
            for block in batch.to_pylist():
                counts = np.array(block["n_tokens"], np.int64)
                ids = unpack_ids(block["payload"], np.frombuffer(block["checkpoints"], "<i8"), _spread(counts),
                                 decoder, code.longest).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(counts), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                     pa.array(block["part_start"] + starts), pa.array(counts),
                     _cut(ids, 4 * np.append(starts, ends[-1:]))],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    decoded = blocks.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids binary")
    # One row per part, that is per task that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
             .select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_first")))
    return decoded.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_first") + F.col("start")).alias("start"), "n_tokens", "ids")
