"""Risk jobs over the current saved forecasts of every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import ledger, risk
from ledgerspark.operators.joins import join_keys
from ledgerspark.plans import inputs
from ledgerspark.session import materialize, run_folder


def forecast_risk(spark: SparkSession, folder: str) -> DataFrame:
    return risk.forecast_risk(inputs.latest_forecasts(spark, folder))


def forecast_bands(spark: SparkSession, folder: str) -> DataFrame:
    return risk.forecast_bands(risk.simulate_totals(forecast_risk(spark, folder)))


def forecast_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return risk.forecast_histogram(risk.simulate_totals(forecast_risk(spark, folder)))


def risk_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    dims = ledger.attach_dimensions(inputs.current_ledger(spark, folder))
    return risk.risk_level_counts(forecast_risk(spark, folder), dims)


def risk_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Risk levels and simulated bands per series in one table; histograms written beside it.

    The draws are written once, so the bands and the histogram come from the
    same simulated totals.
    """
    out = out_dir or run_folder(spark, "risk_report")
    r = materialize(forecast_risk(spark, folder), f"{out}/forecast_risk")
    draws = materialize(risk.simulate_totals(r), f"{out}/draws")
    bands = risk.forecast_bands(draws)
    report = join_keys(
        r.select("lineup", "n", "total", "spread", "volatility", "risk_level"),
        bands.select("lineup", "min_total", "max_total", "lower", "upper"),
        ["lineup"],
    )
    table = materialize(report, f"{out}/risk")
    risk.forecast_histogram(draws).write.mode("errorifexists").parquet(f"{out}/histogram")
    return table
