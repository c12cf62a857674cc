import re

from offerlens.operators.series import exposure_series


def test_overlapping_windows_of_an_offer_need_no_shuffle_of_hours(spark):
    events = spark.createDataFrame([("a", t) for t in range(0, 60, 5)], "person string, time long")
    receipts = spark.createDataFrame([("a", 10, "x"), ("a", 15, "x"), ("a", 15, "y"), ("a", 40, "x"), ("a", 15, "x")],
                                     "person string, time long, offer_id string")
    found = exposure_series(events, receipts, 10)
    want = [(h, "x") for h in (10, 15, 20, 25, 40, 45, 50)] + [(h, "y") for h in (15, 20, 25)] + [
        (h, "no_offer") for h in (0, 5, 30, 35, 55)]
    assert sorted((r.hour, r.level) for r in found.collect()) == sorted(want)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[person#\d+, hour#", plan)
