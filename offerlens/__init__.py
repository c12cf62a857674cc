"""Offer analytics on Spark.

From an offer catalogue, customer profiles and an event log, the package attributes views, completions and spend
to every offer sent, builds history, segment and forward-spend features, fills in missing demographics, trains
response and profit models, picks the most profitable offer for each customer and replays that policy against
past campaigns. Every step is a DataFrame transformation, Spark SQL expression or MLlib stage.
"""

__version__ = "0.1.0"
