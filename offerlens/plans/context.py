"""Shared building blocks of the queries over one data folder.

A ``Build`` reads the input tables of a folder once and derives the common tables (catalogue, unwrapped events,
attribution, outcomes) lazily, so a query asks only for what it needs and Spark plans the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from offerlens.config import FORWARD_HOURS
from offerlens.operators import attribution, prepare
from offerlens.session import work_dir
from offerlens.sources import store
from offerlens.sources.tables import Tables


def at_once(*steps: Callable) -> list:
    """The results of steps that don't need each other. Each consists of many short jobs, so together they keep the cores busy
    that one alone leaves idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]


class Build:
    def __init__(self, spark: SparkSession, data_dir: str, forward_hours: int = FORWARD_HOURS):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.forward_hours = forward_hours

    @cached_property
    def catalogue(self) -> prepare.Catalogue:
        return prepare.catalogue(self.tables.portfolio)

    @cached_property
    def events(self) -> DataFrame:
        return prepare.unwrap_payload(self.tables.transcript)

    @cached_property
    def people(self) -> DataFrame:
        return prepare.clean_profile(self.tables.profile)

    @cached_property
    def attributed(self) -> DataFrame:
        return attribution.attribute(self.events, self.catalogue, self.forward_hours)

    def outcomes(self, view_match: str = "any", extra: tuple[str, ...] = ()) -> DataFrame:
        return attribution.offer_outcomes(self.attributed, self.people, self.catalogue, view_match, extra)

    def outcomes_with_forward(self) -> DataFrame:
        """The outcome table plus each receipt's forward spend and profit, taken from the same attribution pass
        (the forward spend is one more sum of that pass, so no second join with the event log is needed)."""
        spent, profit = attribution.forward_names(self.forward_hours)
        return (self.outcomes(extra=("spent_forward", "profit_forward"))
                .withColumnRenamed("spent_forward", spent).withColumnRenamed("profit_forward", profit))

    @cached_property
    def stored_outcomes(self) -> DataFrame:
        """The outcome table written once under the work folder and read back, for queries that read it more than
        once: the event log is attributed a single time and the lineage is cut there."""
        return store.write_table(self.outcomes(), work_dir(self.spark, "outcomes"))

    @cached_property
    def receivers(self) -> DataFrame:
        """Receipts with the customer's demographics, without attribution."""
        return attribution.receipt_demographics(self.events, self.people, self.catalogue)

    @cached_property
    def forward(self) -> DataFrame:
        return attribution.forward_spend(self.attributed, self.forward_hours)
