"""Samples that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_share(key: str, share: float | Column) -> Column:
    """Whether a row belongs to this share of all keys; rows that share a key go together. 1 or more takes all."""
    return F.xxhash64(key).cast("double") <= F.lit(2.0 ** 64) * share - F.lit(2.0 ** 63)
