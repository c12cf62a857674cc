from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from offerlens.llm import running
from offerlens.llm.sharding import assign_shards, place, shard_tree


def test_growth_moves_rows_only_into_the_new_shard(spark, rows, monkeypatch):
    monkeypatch.setattr(running, "BUCKET_ROWS", 500)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    found = assign_shards(docs, 40).collect()
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(40)) and 350 < min(counts.values()) and max(counts.values()) < 660
    assert all(r.grown_shard in (r.shard, 40) for r in found)
    assert 350 < sum(r.grown_shard == 40 for r in found) < 640
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))


def test_weights_move_rows_only_into_changed_subtrees(spark):
    docs, tree = spark.range(20_000), shard_tree(40)
    found = docs.select(place(F.col("id"), tree).alias("a"), place(F.col("id"), tree, {3: 5.0}).alias("b")).collect()
    assert all(r.b < 20 for r in found if r.a != r.b)
    assert 4 < sum(r.b == 3 for r in found) / sum(r.a == 3 for r in found) < 5.5


def test_odd_rows(spark, rows):
    texts = [None, "", "é", "é", "é"]
    found = assign_shards(rows(*texts, doc_id=[None, 1, 2, 2, None], shard=[9] * 5), 40).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == [
        (0, 16, 0), (0, 18, crc32("é".encode())), (1, 16, 0), (2, 18, crc32("é".encode())), (2, 18, crc32("é".encode()))]
    assert len({r.shard for r in found if r.doc_id == 2}) == 1
    assert assign_shards(rows("a").limit(0), 40).collect() == []
