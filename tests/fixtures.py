"""Small input tables built in the tests: a catalogue with short ids, a few customers and event logs.

The customers A, B and C and their receipts repeat published sample outcomes, which the attribution must give again;
their events are filled in to lead to these. Everything about the customers D to H is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.tables import PORTFOLIO_SCHEMA, PROFILE_SCHEMA, TRANSCRIPT_SCHEMA

# Offer catalogue with short ids: id, type, reward, difficulty, duration in days, channels.
# The first six are those of the published sample outcomes that GOLDEN_EVENTS leads to, the others are made up.
CATALOGUE = [
    ("o2", "informational", 0, 0, 4.0, ["web", "email", "mobile"]),
    ("o5", "discount", 3, 7, 7.0, ["web", "email", "mobile", "social"]),
    ("o6", "discount", 2, 10, 10.0, ["web", "email", "mobile", "social"]),
    ("o7", "informational", 0, 0, 3.0, ["email", "mobile", "social"]),
    ("o8", "bogo", 5, 5, 5.0, ["web", "email", "mobile", "social"]),
    ("o9", "discount", 2, 10, 7.0, ["web", "email", "mobile"]),
    ("long", "discount", 4, 18, 9.0, ["email", "letter"]),
    ("week", "bogo", 12, 12, 7.0, ["email"]),
    ("gift", "bogo", 8, 8, 6.0, ["email", "web", "letter"]),
]

PROFILES = [
    ("A", "M", 33, 72000.0, "20170421"),
    ("B", None, 118, None, "20180425"),
    ("C", "O", 40, 57000.0, "20180109"),
]

# person, event, time, offer id, amount
GOLDEN_EVENTS = """
A,offer received,168,o7,
A,offer viewed,192,o7,
A,transaction,228,,22.16
A,offer received,336,o2,
A,offer viewed,372,o2,
A,offer received,408,o8,
A,transaction,414,,8.57
A,offer completed,414,o8,
A,offer received,504,o6,
A,transaction,528,,14.11
A,offer completed,528,o6,
A,transaction,552,,13.56
A,offer received,576,o9,
A,transaction,576,,10.27
A,offer completed,576,o9,
A,transaction,660,,58.93
B,offer received,168,o8,
B,offer viewed,216,o8,
B,offer received,576,o8,
B,offer viewed,630,o8,
C,offer received,0,o2,
C,offer viewed,6,o2,
C,offer received,168,o5,
C,offer viewed,186,o5,
C,transaction,252,,11.93
C,offer completed,252,o5,
C,offer received,336,o7,
C,offer viewed,354,o7,
"""

EDGE_EVENTS = """
D,offer received,0,long,
D,offer received,168,long,
D,offer viewed,174,long,
D,transaction,180,,20.00
D,offer completed,180,long,
E,offer received,336,week,
E,offer received,408,o8,
E,offer viewed,414,week,
E,transaction,528,,6.00
E,offer completed,528,o8,
F,offer received,0,gift,
F,offer viewed,0,gift,
F,transaction,0,,12.00
F,offer completed,0,gift,
F,transaction,240,,3.00
F,transaction,246,,4.00
G,offer received,0,o8,
G,offer viewed,126,o8,
G,transaction,126,,5.00
G,offer completed,126,o8,
H,transaction,6,,9.00
"""


def parse_events(text: str, swap_spelling: bool = False) -> list[tuple]:
    """Log rows from ``person,event,time,offer,amount`` lines. Receipts and views carry the spaced spelling of
    the offer id and completions the other one; ``swap_spelling`` exchanges them."""
    rows = []
    for line in text.strip().splitlines():
        person, event, time, offer, amount = line.split(",")
        spaced = event != "offer completed"
        if swap_spelling:
            spaced = not spaced
        payload = (offer or None, None, None, None) if spaced else (None, offer or None, None, None)
        if amount:
            payload = (None, None, float(amount), None)
        rows.append((person, event, int(time), payload))
    return rows


def tables(spark: SparkSession, events_text: str, swap_spelling: bool = False,
           profiles=PROFILES) -> tuple[DataFrame, DataFrame, DataFrame]:
    portfolio = spark.createDataFrame(CATALOGUE, PORTFOLIO_SCHEMA)
    profile = spark.createDataFrame(profiles, PROFILE_SCHEMA)
    transcript = spark.createDataFrame(parse_events(events_text, swap_spelling), TRANSCRIPT_SCHEMA)
    return portfolio, profile, transcript
