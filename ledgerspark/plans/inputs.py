"""The shared inputs of every job, built from the raw tables.

Single-output jobs build what they need lazily with the functions below and
let Catalyst plan the whole chain. Jobs that read one input from several
branches use ``LedgerInputs`` with an output folder: each input is then
computed once, written as Parquet under that folder and read back, so the
branches do not repeat the ingest pipeline.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import ingest, ledger
from ledgerspark.session import materialize
from ledgerspark.sources.tables import read_table

__all__ = ["LedgerInputs", "read_table"]


def raw_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_actuals")


def raw_plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_plans")


def clean_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_actuals(raw_actuals(spark, folder))


def current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.merge_restated_actuals(clean_actuals(spark, folder))


def monthly(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.monthly_series(current_ledger(spark, folder))


def observed(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.observed_series(monthly(spark, folder))


def current_plans(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_plans(raw_plans(spark, folder))


def latest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.latest_forecasts(read_table(spark, folder, "saved_forecasts"))


def bases(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.current_bases(read_table(spark, folder, "series_bases"))


class LedgerInputs:
    """The current ledger, monthly series, plans, forecasts and bases of one run.

    With ``out`` set, every input is written once under ``out`` on first use
    and later uses read the written copy; without it, inputs stay lazy.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str | None = None):
        self.spark = spark
        self.folder = folder
        self.out = out

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.out}/inputs/{name}") if self.out else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def current_ledger(self) -> DataFrame:
        return self._keep(current_ledger(self.spark, self.folder), "current_ledger")

    @cached_property
    def monthly(self) -> DataFrame:
        return self._keep(ledger.monthly_series(self.current_ledger), "monthly_series")

    @property
    def observed(self) -> DataFrame:
        return ledger.observed_series(self.monthly)

    @cached_property
    def plans(self) -> DataFrame:
        return self._keep(current_plans(self.spark, self.folder), "current_plan")

    @cached_property
    def forecasts(self) -> DataFrame:
        return self._keep(latest_forecasts(self.spark, self.folder), "latest_forecasts")

    @cached_property
    def bases(self) -> DataFrame:
        return self._keep(bases(self.spark, self.folder), "current_bases")

    @cached_property
    def dimensions(self) -> DataFrame:
        return self._keep(ledger.attach_dimensions(self.current_ledger), "dimensions")
