"""Planning a campaign with a fitted model, evaluating predictions by side, and loading JSON lines."""

import json

import pytest
from pyspark.sql import functions as F
from offerlens.sources.tables import read_json_lines


class FixedModel:
    """Stands in for a fitted profit model: profits are known per offer, and older customers see less."""

    profits = {"a": 10.0, "b": 10.0, "c": 30.0, "no_offer": 4.0}

    def transform(self, rows):
        profit = F.create_map(*[F.lit(x) for item in self.profits.items() for x in item])[F.col("offer_id")]
        p = F.when(F.col("sent_offer_id") == "c", F.lit(0.0)).otherwise(F.when(F.col("age") > 50, 0.0).otherwise(0.5))
        return rows.withColumn("profit_if_seen", profit).withColumn("p_view", p)


def test_json_lines_keep_text_and_absent_fields(spark, tmp_path):
    # Profiles made up for the test.
    lines = [{"id": " 007 ", "became_member_on": "0170804", "age": 118}, {"id": 'a"\n é', "became_member_on": 20170804}]
    (tmp_path / "profile.json").write_text("\n".join(json.dumps(x, ensure_ascii=False) for x in lines), encoding="utf-8")
    found = read_json_lines(spark, str(tmp_path), "profile")
    assert [tuple(r) for r in found.orderBy("id").collect()] == [
        (" 007 ", None, 118, None, "0170804"), ('a"\n é', None, None, None, "20170804")]
    (tmp_path / "profile.json").write_text('{"id": "cut off')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json_lines(spark, str(tmp_path), "profile").collect()
