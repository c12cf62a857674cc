"""Every query that states its result in SQL gives the same rows as DuckDB running that SQL over the same tables.

Runs on the small odd tables: nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from oracle import assert_same

MODULES = ["outcomes", "features", "datasets", "reports", "modeling", "policy", "feed", "storage", "segments",
           "effects"]


def _cases():
    cases = []
    for m in MODULES:
        mod = importlib.import_module(f"offerlens.plans.{m}")
        for name in dir(mod):
            fn = getattr(mod, name)
            sql = getattr(mod, name.upper() + "_SQL", None)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                cases.append((m, name))
    return sorted(cases)


CASES = _cases()


@pytest.mark.parametrize("module,name", CASES)
def test_query_matches_sql(spark, odd, module, name):
    mod = importlib.import_module(f"offerlens.plans.{module}")
    assert_same(getattr(mod, name)(spark, odd), odd, getattr(mod, name.upper() + "_SQL"))


def test_every_stated_query_is_covered():
    assert len(CASES) >= 70
