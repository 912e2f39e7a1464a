"""Scenario and stress-test jobs over every series' revenue and cost bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import whatif
from ledgerspark.plans import inputs
from ledgerspark.session import materialize, run_folder


def _params(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return inputs.read_table(spark, folder, name)


def scenario_impact(spark: SparkSession, folder: str) -> DataFrame:
    return whatif.scenario_impact(inputs.bases(spark, folder), _params(spark, folder, "scenario_params"))


def growth_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return whatif.growth_sensitivity(inputs.bases(spark, folder))


def scenario_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Portfolio totals per scenario and row kind; the per-series impacts are written first."""
    out = out_dir or run_folder(spark, "scenario_report")
    params = _params(spark, folder, "scenario_params")
    impact = materialize(whatif.scenario_impact(inputs.bases(spark, folder), params), f"{out}/scenario_impact")
    return whatif.scenario_report(impact, params)


def stress_impact(spark: SparkSession, folder: str) -> DataFrame:
    return whatif.stress_impact(inputs.bases(spark, folder), _params(spark, folder, "stress_params"))


def stress_path(spark: SparkSession, folder: str) -> DataFrame:
    return whatif.stress_path(whatif.stressed_bases(inputs.bases(spark, folder), _params(spark, folder, "stress_params")))


def stress_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Portfolio totals per stress test; writes the per-series impacts and the monthly paths."""
    out = out_dir or run_folder(spark, "stress_report")
    params = _params(spark, folder, "stress_params")
    impact = materialize(whatif.stressed_bases(inputs.bases(spark, folder), params), f"{out}/stress_impact")
    whatif.stress_path(impact).write.mode("errorifexists").parquet(f"{out}/stress_path")
    return whatif.stress_report(impact, params)
