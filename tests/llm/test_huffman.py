import os
import random
from heapq import heappop, heappush
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offerlens.llm import huffman
from offerlens.llm.queries import tokenizer_json
from offerlens.llm.storage import shared_path
from offerlens.llm.tokens import encode_texts

TEXTS = ["a b c", None, "", " ", "it's  a <|endoftext|> x", "é à　ü \n\n z", "a b c", "word " * 3000, "日本 語 ok",
         "x  y", "tab\t and  two", "One.\n\nTwo", "a\n\n\nb"]


def test_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    free = huffman.code_lengths(counts, 16)
    heap, bits = sorted(counts.tolist()), 0
    while len(heap) > 1:  # the plain Huffman tree: its bits are the sum of the inner nodes
        heappush(heap, inner := heappop(heap) + heappop(heap))
        bits += inner
    assert free.max() == 9 and (counts * free).sum() == bits
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4 and (2.0 ** -short).sum() <= 1 and (np.diff(short) <= 0).all()
    assert huffman.code_lengths(np.array([7]), 16).tolist() == [1]
    with pytest.raises(ValueError):
        huffman.code_lengths(np.ones(5), 2)


def test_files_give_back_every_id_in_order(spark, rows, monkeypatch):
    monkeypatch.setattr(huffman, "BLOCK_IDS", 20)
    ids = [5, 3, None, 9, 1, 0, 5, 2, 8, 7, 6, 10, 11]
    path = shared_path(spark, "ids")
    docs = rows(*TEXTS, doc_id=ids, start=[0] * len(ids))
    huffman.write_ids(docs, path, tokenizer_json(os.environ["TOKENIZER_DIR"]), 2)
    got = sorted(huffman.read_ids(spark, path).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_str(tokenizer_json())
    want = sorted(((-1 if i is None else i, plain.encode(t or "", add_special_tokens=False).ids + [2])
                   for i, t in zip(ids, TEXTS, strict=True)), key=lambda x: (x[0], len(x[1])))
    assert [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == [0, *accumulate(len(x[1]) for x in want)][:-1]
    assert [r.n_tokens for r in got] == [len(x[1]) for x in want]


def test_pieces_have_the_ids_of_whole_texts():
    draw = random.Random(3)  # all texts here are made up
    parts = ["\n", "\n", "\r\n", " ", "\t", "\u00a0", "\u3000", "\u2028", "\x85", "a", "Two", "é", "7", ".", "'s",
             "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(8))) for _ in range(20_000)]
    plain = Tokenizer.from_str(tokenizer_json())
    for row, ids, firsts in encode_texts(pa.array(texts), tokenizer_json(), 2):
        for i, (start, end) in enumerate(pairwise(firsts.tolist()), row):
            assert ids[start:end].tolist() == plain.encode(texts[i], add_special_tokens=False).ids + [2], texts[i]


def test_empty_table(spark, rows):
    path = shared_path(spark, "ids")
    huffman.write_ids(rows("a").limit(0), path, tokenizer_json(), 2)
    assert huffman.read_ids(spark, path).collect() == []
