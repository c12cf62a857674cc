"""Train/test splits and seeded assignments: time cuts, stratified folds, random and per-customer holdouts.

Random choices use ``seeded_unit``: a value in [0, 1) from an md5 of the seed and the row key, so an assignment
does not depend on input order, partitioning or retries of lost tasks.

Exact-size choices (folds with sizes that differ by at most one, exactly ``floor(0.7 n)`` customers) need a
rank. ``seeded_rank`` ranks without a global sort: rows fall into hash buckets, a small table of bucket counts
gives each bucket its offset, and each bucket is ranked on its own.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.config import SEED, TIME_LIMIT, VAL_TIME
from offerlens.functions.columns import seeded_unit

# Hash buckets of a seeded rank; the count table has (groups x buckets) rows and is broadcast.
RANK_BUCKETS = 4096


def time_split(df: DataFrame, limit: int = TIME_LIMIT, column: str = "split") -> DataFrame:
    """``train`` where ``time < limit``, else ``test``."""
    return df.withColumn(column, F.when(F.col("time") < F.lit(limit), "train").otherwise("test"))


def time_split_three_way(df: DataFrame, val_time: int = VAL_TIME, limit: int = TIME_LIMIT) -> DataFrame:
    """``train`` before ``val_time``, ``validation`` until ``limit``, ``test`` from ``limit`` on."""
    t = F.col("time")
    return df.withColumn("split", F.when(t < F.lit(val_time), "train")
                         .when(t < F.lit(limit), "validation").otherwise("test"))


def seeded_rank(df: DataFrame, keys: list[str], seed: int = SEED, within: list[str] | None = None,
                buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``rank``: the 0-based position of each row within its ``within`` group, ordered by a seeded hash.

    The order is fixed by the seed and ``keys``; ties of the hash are broken by the keys themselves.
    """
    within = list(within or [])
    u = seeded_unit(seed, *keys)
    marked = df.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * buckets).cast("int"))
    counts = marked.groupBy(*within, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*within, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*within, "_bucket").orderBy("_u", *keys)
    ranked = (marked.join(F.broadcast(offsets), [*within, "_bucket"], "inner")
              .withColumn("rank", F.col("_offset") + F.row_number().over(inner) - 1))
    return ranked.drop("_u", "_bucket", "_offset")


def stratified_folds(df: DataFrame, keys: list[str], label: str = "label", k: int = 3, seed: int = SEED
                     ) -> DataFrame:
    """Add ``fold`` in ``0..k-1``; within each label value fold sizes differ by at most one."""
    return seeded_rank(df, keys, seed, [label]).withColumn("fold", (F.col("rank") % k).cast("int")).drop("rank")


def holdout(df: DataFrame, keys: list[str], share: float = 0.3, seed: int = SEED) -> DataFrame:
    """Add ``side``: ``holdout`` for a seeded share of rows, ``fit`` for the rest."""
    return df.withColumn("side", F.when(seeded_unit(seed, *keys) < F.lit(share), "holdout").otherwise("fit"))


def customer_split(df: DataFrame, fit_share: float = 0.7, seed: int = SEED, person: str = "person") -> DataFrame:
    """Add ``side`` so that exactly ``floor(fit_share * n)`` of the ``n`` persons are ``fit``; a person's rows
    share a side."""
    persons = df.select(person).distinct()
    n = persons.count()
    n_fit = math.floor(Fraction(str(fit_share)) * n)
    ranked = seeded_rank(persons, [person], seed)
    sides = ranked.select(person, F.when(F.col("rank") < n_fit, "fit").otherwise("holdout").alias("side"))
    return df.join(sides, person, "inner")
