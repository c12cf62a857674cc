"""Place documents in shards with a hierarchical weighted hash tree.

A document descends from region to rack to shard. On each level it draws a number for every child from its own id and
the child's name, divided by the child's weight, and follows the lowest. A child whose weight and name stay the same
keeps its draws, so a change moves documents only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.running import key_bucket, with_total_before
from offerlens.llm.storage import stored

SHARDS_PER_RACK, RACKS_PER_REGION = 5, 4


def shard_tree(shards: int) -> list[list[list[int]]]:
    """Regions of racks of shards, filled in turn: a shard after the last full region opens a region of its own."""
    racks = [list(range(i, min(i + SHARDS_PER_RACK, shards))) for i in range(0, shards, SHARDS_PER_RACK)]
    return [racks[i:i + RACKS_PER_REGION] for i in range(0, len(racks), RACKS_PER_REGION)]


def _node(name: str, children: list[Column], weight: float, shard: int = -1) -> Column:
    inside = [F.array(*children).alias("children")] if children else [F.lit(shard).alias("shard")]
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), *inside)


def place(key: Column, tree: list[list[list[int]]], weights: dict[int, float] | None = None) -> Column:
    """The shard of ``key``. Shards weigh 1 unless ``weights`` says otherwise; racks and regions weigh their sum."""
    weigh = lambda shards: sum((weights or {}).get(s, 1.0) for s in shards)
    regions = [_node(f"region {r}", [
        _node(f"rack {r}.{k}", [_node(f"shard {s}", [], weigh([s]), s) for s in rack], weigh(rack))
        for k, rack in enumerate(region)], weigh(sum(region, []))) for r, region in enumerate(tree)]

    def lowest(nodes: Column) -> Column:
        def draw(node: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 0.5) / float(1 << 53)
            return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node.alias("node"))
        return F.array_min(F.transform(nodes, draw))["node"]

    return lowest(lowest(lowest(F.array(*regions))["children"])["children"])["shard"]


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard`` for every row.

    ``size`` is the text's bytes and 16 more; ``slot`` numbers a shard's rows from 0 without gaps; ``grown_shard`` is
    the shard if there were one more. The id alone decides the shard, so rows that share an id, or have none, share a
    shard. A null text counts as an empty one. Other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = stored(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        place(F.col("doc_id"), shard_tree(shards)).alias("shard"),
        place(F.col("doc_id"), shard_tree(shards + 1)).alias("grown_shard"),
        F.xxhash64("doc_id", "text").alias("key"), F.lit(1).alias("one")), "placed")
    bucketed = placed.withColumn("bucket", key_bucket(F.col("key"), placed.count()))
    return with_total_before(bucketed, "shard", "bucket", ["key", "doc_id", "size"], "one", "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
