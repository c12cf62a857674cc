"""Column descriptions equal those of pandas, with many distinct values, repeats, nulls and a single value."""

import random

import pandas as pd
import pytest

from offerlens.operators.profiling import describe_columns


def test_descriptions_match_pandas(spark):
    draw = random.Random(5)
    rows = [(draw.gauss(0, 1000), float(draw.randrange(4)), None, 7.5 if i == 3 else None) for i in range(3001)]
    df = spark.createDataFrame(rows, "wide double, few double, none double, one double").repartition(5)
    found = {r["column"]: r for r in describe_columns(df, df.columns).collect()}
    assert set(found) == {"wide", "few", "one"}
    for name in ("wide", "few"):
        want = pd.Series([r[df.columns.index(name)] for r in rows]).describe()
        assert list(found[name])[1:] == pytest.approx(list(want))
    assert tuple(found["one"])[1:] == (1, 7.5, None, 7.5, 7.5, 7.5, 7.5, 7.5)
