"""Stream jobs that stop in the middle of a batch and go on later."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlens.operators import attribution, prepare
from offerlens.sources.feed import as_log_rows, transcript_rows
from offerlens.sources.tables import PORTFOLIO_SCHEMA, TRANSCRIPT_SCHEMA
from offerlens.streaming import feed as S

# Events made up for the test: (person, event, time, offer, amount).
OLD = [("a", "offer received", 0, "x", None), ("b", "offer received", 0, "x", None), ("a", "transaction", 5, None, 2.0),
       ("a", "transaction", 5, None, 2.0)]
DELIVERIES = [
    [("a", "offer viewed", 3, "x", None), ("c", "offer received", 24, "x", None), ("a", "transaction", 5, None, 2.0)],
    [("a", "offer viewed", 3, "x", None), ("b", "transaction", 6, None, 4.0), ("b", "transaction", 6, None, 4.0)],
]


def _deliver(spark, folder, number):
    lines = [(i, json.dumps({"person": p, "event": e, "time": t, "value": {k: v for k, v in (("offer id", o), ("amount", a)) if v}}))
             for i, (p, e, t, o, a) in enumerate(DELIVERIES[number])] + [(99, "{cut off")]
    spark.createDataFrame(lines, "feed_id bigint, payload string").selectExpr(
        "feed_id", f"{number}L AS batch_id", "timestamp_ntz'2020-01-01 00:00:00' AS arrived_at", "payload",
    ).coalesce(1).write.parquet(f"{folder}/delivery-{number}")


def _old_log(spark):
    return spark.createDataFrame([(p, e, t, (o, None, a, None)) for p, e, t, o, a in OLD], TRANSCRIPT_SCHEMA)


def _stop_once(monkeypatch, place):
    """Let the job fail the first time it has written a folder whose path holds ``place``."""
    write, failed = S._write_part, []

    def failing(rows, folder, *rest):
        write(rows, folder, *rest)
        if place in folder and not failed:
            failed.append(folder)
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(S, "_write_part", failing)


def _new_log():
    return Counter(OLD) + Counter(set(DELIVERIES[0]) | set(DELIVERIES[1]))


def test_stopped_ingestion_neither_loses_nor_doubles_events(spark, tmp_path, monkeypatch):
    feed, log, bad, checkpoint, base = (str(tmp_path / x) for x in ("deliveries", "log", "bad", "checkpoint", "base"))
    S.write_base_log(transcript_rows(_old_log(spark)), base)
    run = lambda: S.ingest(spark, f"{feed}/*", log, bad, checkpoint)
    _deliver(spark, feed, 0)
    run()
    _deliver(spark, feed, 1)
    _stop_once(monkeypatch, "log")
    with pytest.raises(Exception, match="stopped by the test"):
        run()
    run()
    run()
    found = Counter((r.person, r.event, r.time, r.offer_id_spaced, r.amount) for r in S.read_log(spark, base, log).collect())
    assert found == _new_log()
    assert spark.read.parquet(bad).count() == 2
    assert os.path.isdir(f"{log}/batch=0/time=24")


@pytest.mark.parametrize("place", ["feed", "outcomes"])
def test_stopped_outcome_updates_go_on(spark, tmp_path, monkeypatch, place):
    feed, root = str(tmp_path / "deliveries"), str(tmp_path / "root")
    offers = spark.createDataFrame([("x", "bogo", 5, 5, 7.0, ["web"])], PORTFOLIO_SCHEMA)
    run = lambda: S.incremental_outcomes(spark, _old_log(spark), offers, f"{feed}/*", root, buckets=4)
    _deliver(spark, feed, 0)
    run()
    _deliver(spark, feed, 1)
    _stop_once(monkeypatch, f"root/{place}")
    with pytest.raises(Exception, match="stopped by the test"):
        run()
    found = run()
    log = spark.createDataFrame([(p, e, t, o, None, a, None) for p, e, t, o, a in _new_log().elements()], S.LOG_SCHEMA)
    wanted = attribution.attribute(as_log_rows(log), prepare.catalogue(offers)).select(*found.columns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)
    assert found.agg(F.count("*")).first()[0] == 3
    # The second delivery touches two customers, so only their buckets are written anew.
    assert len(S._folders(spark, f"{root}/outcomes/batch=1/bucket=*")) <= 2
