"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, which is cut into blocks of equal size and starts over
at its end. The schedule is a sequence of slots of one block each: multiples of the golden ratio, modulo 1, fall
evenly into the sources' shares, so any stretch of the schedule has the right mix. A source's n-th slot takes its n-th
block, until the source has given its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.running import key_bucket, with_total_before
from offerlens.llm.storage import stored

BLOCK_WORDS = 4096
#: Parts of the interval from 0 to 1 in which points look for their source.
CELLS = 1024
#: Consecutive slots that one task ranks.
SLOT_BUCKET = 1 << 16

GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most: float) -> DataFrame:
    """Add ``number`` and ``target`` to one row per source (``source``, ``source_size``).

    Sources in the order of their names, null last, have these weights in turn, and together get ``total_share``
    times all words. No target exceeds ``most`` times its source; what that leaves over goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limit in the order of limit per weight: each is full if an equal rate for all that remain
    # would pass its limit.
    filling = Window.orderBy("full_at", "number")
    left = F.col("total") - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("full")
    rate = ((F.col("total") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(everything))
            / F.sum(F.when(~full, F.col("weight"))).over(everything))
    return (sizes.withColumn("number", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight.cast("double")).withColumn("limit", limit)
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("full", left / weights_left >= F.col("full_at"))
            .withColumn("target", F.when(full, F.col("limit")).otherwise(F.least("limit", rate * F.col("weight"))))
            .select("source", "number", "source_size", "target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All slots: ``slot`` (their order), ``number`` of the source, ``block`` of its stream."""
    spark = targets.sparkSession
    share = Window.orderBy("number")
    parts = (targets.where("target >= 1").withColumn("needed", F.ceil(F.floor("target") / block_words))
             .withColumn("high", F.sum("target").over(share) / F.sum("target").over(Window.partitionBy()))
             .withColumn("low", F.coalesce(F.lag("high").over(share), F.lit(0.0))))
    n_slots = parts.agg(F.sum("needed")).first()[0] or 0
    cells = parts.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))))
    # Whole turns are dropped before the fraction is taken, so that far points stay as exact as near ones.
    near, far = F.col("id") % 1_000_000, F.floor(F.col("id") / 1_000_000)
    point = near * F.lit(GOLDEN) + far * F.lit(1_000_000 * GOLDEN % 1)
    points = (spark.range(n_slots).withColumn("point", point - F.floor(point))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(cells, "cell").where("point >= low and point < high")
             .select("id", "number", F.floor(F.col("id") / SLOT_BUCKET).alias("stretch"), F.lit(1).alias("one")))
    ranked = with_total_before(drawn, "number", "stretch", ["id"], "one", "block")
    # The points miss a source's number of slots by a few; those that remain come last.
    drawn_slots = drawn.groupBy("number").agg(F.count("*").alias("had"))
    late = (parts.join(drawn_slots, "number", "left").withColumn("had", F.coalesce("had", F.lit(0)))
            .where("had < needed").select(F.col("number"), F.explode(F.sequence("had", F.col("needed") - 1)).alias("block")))
    return (ranked.join(parts.select("number", "needed"), "number").where("block < needed")
            .select(F.col("id").alias("slot"), "number", "block")
            .union(late.select(F.lit(n_slots) + F.col("block"), "number", "block")))


class Mix:
    """A mix of ``docs`` (``doc_id``, ``text``, ``source``).

    ``documents`` has a row per row of ``docs``: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target`` of the source, ``key`` (its place in the shuffle), ``taken`` (words that the mix takes, repeats
    counted) and ``first_slot`` (where in the mix it first stands; null if not taken). ``slots`` says in which order: ``slot``, ``number`` of the source, and the document's words ``start`` to
    ``end`` in its source's stream.

    A null text has no words and is never taken; rows without a source form a source of their own. Repeated rows are
    rows like others. The same rows give the same mix, whatever their order. Other columns are left out.
    """

    def __init__(self, docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5,
                 most: float = 2.0, block_words: int = BLOCK_WORDS):
        size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
        sized = stored(docs.select("doc_id", "source", size.alias("size"), shuffle_key().alias("key")), "sizes")
        self.targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                             weights, total_share, most), "targets")
        known = self.targets.withColumnRenamed("source", "name")
        numbered = (sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                    .withColumn("bucket", key_bucket(F.col("key"), sized.count())))
        # Rows that agree in all of these columns are the same, so their order doesn't matter.
        placed = stored(with_total_before(numbered, "number", "bucket", ["key", "doc_id", "size"], "size", "start")
                        .withColumn("row", F.monotonically_increasing_id()), "streams")
        turn = F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)))
        turns = (placed.where("size > 0").select("row", "number", "size", "source_size", "target", "start", turn.alias("turn"))
                 .withColumn("start", F.col("start") + F.col("turn") * F.col("source_size"))
                 .withColumn("end", F.least(F.col("start") + F.col("size"), F.floor("target"))).where("start < end"))
        pieces = turns.withColumn("block", F.explode(F.sequence(
            F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))))
        self.slots = pieces.join(schedule(self.targets, block_words), ["number", "block"]).select(
            "row", "slot", "number", F.greatest("start", F.col("block") * block_words).alias("start"),
            F.least("end", (F.col("block") + 1) * block_words).alias("end"))
        taken = self.slots.groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"),
                                               F.min("slot").alias("first_slot"))
        self.documents = placed.join(taken, "row", "left").select(
            "doc_id", "source", "size", "source_size", "target", "key", F.coalesce("taken", F.lit(0)).alias("taken"),
            "first_slot")


def shuffle_key() -> Column:
    """A document's place in the shuffled stream of its source."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; of a row taken in part, the nearest number of copies.

    A source's rows differ by one copy at most, and those with the lower keys have more, so each source needs only
    the key up to which its rows get another copy. Rows without words are left out.
    """
    mix = Mix(docs, **options).documents.where("size > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    counts = mix.groupBy("source", copies.alias("copies")).agg(F.max("key").alias("last_key"))
    plan = counts.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("last_key", "copies"))).alias("plan"))
    plan = stored(plan.withColumnRenamed("source", "planned_source"), "copies")
    many = F.get(F.filter("plan", lambda p: p["last_key"] >= F.col("key")), F.lit(0))["copies"]
    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    # Rows travel whole, so no column of theirs meets one of the plan.
    return (docs.where(worded).select(F.struct("*").alias("row"), "source", shuffle_key().alias("key"))
            .join(plan, F.col("source").eqNullSafe(F.col("planned_source"))).withColumn("copies", many).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
