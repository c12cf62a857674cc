"""Column expressions shared by the jobs: payload fields, dates, codes, seeded hashes and the normal CDF.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.config import MONEY, UNKNOWN_AGE


def offer_id_of(value: str | Column = "value") -> Column:
    """The offer id of an event payload: the spaced spelling ``offer id`` wins over ``offer_id``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.getField("offer id"), v.getField("offer_id"))


def money(c: str | Column) -> Column:
    """A money value as DECIMAL(18,2), so sums do not depend on the order of addition."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def known_age(c: str | Column = "age") -> Column:
    """Age as a double, null where the profile writes the unknown-age marker."""
    age = F.col(c) if isinstance(c, str) else c
    return F.when(age != F.lit(UNKNOWN_AGE), age.cast("double"))


def member_date(c: str | Column = "became_member_on") -> Column:
    """A ``yyyyMMdd`` join date as a DATE; null when it does not parse."""
    s = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(s.cast("string"), "yyyyMMdd")


def epoch_days(c: str | Column) -> Column:
    """Days from 1970-01-01 to a DATE."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c).cast("int")


# Gender letters and their codes: F = 0, M = 1, O = 2.
GENDER_CODES = {"F": 0, "M": 1, "O": 2}


def gender_code(c: str | Column = "gender") -> Column:
    """0 for F, 1 for M, 2 for O; null for null or any other text."""
    g = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[x for k, v in GENDER_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, g).cast("int")


def gender_letter(c: str | Column) -> Column:
    """The letter of a gender code; null for null or an unknown code."""
    code = F.col(c) if isinstance(c, str) else c
    mapping = F.create_map(*[x for k, v in GENDER_CODES.items() for x in (F.lit(v), F.lit(k))])
    return F.try_element_at(mapping, code.cast("int"))


def seeded_unit(seed: int, *keys: str | Column) -> Column:
    """A value in [0, 1) fixed by the seed and the key columns, from the leading 13 hex digits of an md5.

    The value does not depend on row order or partitioning, and any SQL engine with md5 reproduces it.
    """
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function, accurate to about 1e-7.

    Uses the Abramowitz and Stegun formula 26.2.17 on |z| and symmetry for negative z.
    """
    # Coefficients of Abramowitz and Stegun 26.2.17.
    p = 0.2316419
    b1, b2, b3, b4, b5 = 0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * x)
    poly = t * (F.lit(b1) + t * (F.lit(b2) + t * (F.lit(b3) + t * (F.lit(b4) + t * F.lit(b5)))))
    upper = F.exp(-x * x / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi)) * poly
    return F.when(z >= 0, F.lit(1.0) - upper).otherwise(upper)


def date_features(df, date_col: str = "became_member_on"):
    """Add days since 1970, day of month, weekday (Monday 0 to Sunday 6), year and month of a DATE column."""
    d = F.col(date_col)
    return df.select(
        "*",
        epoch_days(d).alias("member_epoch_days"),
        F.dayofmonth(d).cast("int").alias("member_day"),
        F.weekday(d).cast("int").alias("member_weekday"),
        F.year(d).cast("int").alias("member_year"),
        F.month(d).cast("int").alias("member_month"),
    )
