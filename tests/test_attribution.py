"""Attribution rules on hand-built logs: a golden log, edge cases, both id spellings, and the plan shape."""

import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_EVENTS, GOLDEN_EVENTS, tables
from offerlens.operators import attribution, prepare

GOLDEN = """
A,168,o7,0,240,240,0,192,1,0,22.16,22.16,22.16,22.16
A,336,o2,0,432,432,0,372,1,0,8.57,8.57,8.57,8.57
A,408,o8,1,528,414,0,,0,5,17.68,3.57,22.68,8.57
A,504,o6,1,744,528,0,,0,2,94.87,12.11,96.87,14.11
A,576,o9,1,744,576,0,,0,2,67.20,8.27,69.20,10.27
B,168,o8,0,288,288,0,216,1,0,0,0,0,0
B,576,o8,0,696,696,0,630,1,0,0,0,0,0
C,0,o2,0,96,96,0,6,1,0,0,0,0,0
C,168,o5,1,336,252,1,186,1,3,8.93,8.93,11.93,11.93
C,336,o7,0,408,408,0,354,1,0,0,0,0,0
"""
GOLDEN_COLUMNS = ["person", "time", "offer_id", "completed", "expected_finish", "finish", "success", "view_time",
                  "viewed", "actual_reward", "profit_in_duration", "profit_until_complete", "spent_in_duration",
                  "spent_until_complete"]

EDGE = """
D,0,long,1,180,174,1,1,20,20,16,0,0
D,168,long,1,180,174,1,1,20,20,16,1,1
E,336,week,0,504,414,0,0,0,6,6,0,0
E,408,o8,1,528,414,1,0,6,6,1,1,0
F,0,gift,1,0,0,1,1,12,3,-5,0,0
G,0,o8,0,120,,0,0,0,5,5,0,0
"""


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(None if v is None else (round(float(v), 2) if not isinstance(v, str) else v) for v in r))
    return sorted(out)


def _expected(text):
    rows = []
    for line in text.strip().splitlines():
        vals = line.split(",")
        rows.append(tuple(v if i in (0, 2) else (None if v == "" else round(float(v), 2))
                          for i, v in enumerate(vals)))
    return sorted(rows)


def _outcomes(spark, text, swap=False):
    portfolio, profile, transcript = tables(spark, text, swap)
    cat = prepare.catalogue(portfolio)
    events = prepare.unwrap_payload(transcript)
    a = attribution.attribute(events, cat)
    out = attribution.offer_outcomes(a, prepare.clean_profile(profile), cat,
                                     extra=("view_time_same", "viewed_same", "success_same", "spent_forward",
                                            "profit_forward"))
    return cat, a, out


@pytest.mark.parametrize("swap", [False, True])
def test_golden_log_gives_the_reference_rows(spark, swap):
    _, _, out = _outcomes(spark, GOLDEN_EVENTS, swap)
    assert _rows(out, GOLDEN_COLUMNS) == _expected(GOLDEN)


def test_golden_customer_columns(spark):
    _, _, out = _outcomes(spark, GOLDEN_EVENTS)
    got = {r["person"]: r for r in out.collect()}
    assert got["A"]["member_epoch_days"] == 17277 and got["A"]["missing_demographics"] == 0
    assert got["B"]["member_epoch_days"] == 17646 and got["B"]["missing_demographics"] == 1
    assert got["B"]["age"] is None
    assert got["C"]["member_epoch_days"] == 17540 and got["C"]["missing_demographics"] == 0


def test_no_receipt_gives_no_row(spark):
    _, _, out = _outcomes(spark, EDGE_EVENTS)
    assert out.filter(F.col("person") == "H").count() == 0


def test_invariants_on_odd_tables(spark, odd):
    from offerlens.plans.context import Build
    out = Build(spark, odd).outcomes()
    assert out.count() == out.select("person", "time", "offer_id").distinct().count()
    bad = out.filter(
        (F.col("success") != F.col("viewed") * F.col("completed"))
        | (F.col("finish") > F.col("expected_finish")) | (F.col("finish") < F.col("time"))
        | (F.col("view_time").isNotNull() & ((F.col("view_time") < F.col("time"))
                                            | (F.col("view_time") > F.col("finish")))))
    assert bad.count() == 0


def test_attribution_plan_has_no_python_udf_or_cartesian_product(spark, odd):
    from offerlens.plans.context import Build
    plan = Build(spark, odd).outcomes()._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_result_does_not_depend_on_partitioning(spark, odd):
    from offerlens.plans.context import Build
    a = Build(spark, odd).outcomes()
    cols = ["person", "time", "offer_id", "finish", "view_time", "spent_in_duration"]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = Build(spark, odd).outcomes()
        assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_receipts_with_demographics_are_the_outcome_rows(spark, odd):
    from offerlens.plans.context import Build
    b = Build(spark, odd)
    cols = ["person", "time", "offer_id", "age", "gender", "income", "member_epoch_days"]
    assert sorted(b.receivers.select(*cols).collect()) == sorted(b.outcomes().select(*cols).collect())


def test_forward_columns_of_the_outcome_table_match_forward_spend(spark, odd):
    from offerlens.plans.context import Build
    b = Build(spark, odd)
    cols = ["person", "time", "offer_id", "spent_10_days", "profit_10_days"]
    assert sorted(b.outcomes_with_forward().select(*cols).collect()) == sorted(b.forward.select(*cols).collect())
