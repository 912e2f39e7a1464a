"""Outlook jobs: the year's end, unusual months, one series, and what forecast runs could know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import features, forecast, ingest, ledger, outlook, risk, timeline, variance
from ledgerspark.operators.frames import attach_baseline, filter_series
from ledgerspark.operators.joins import join_keys
from ledgerspark.plans import inputs
from ledgerspark.plans.inputs import LedgerInputs
from ledgerspark.plans.variance_jobs import closed_year_variance
from ledgerspark.session import materialize, run_folder


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.spend_anomalies(inputs.observed(spark, folder))


def variance_significance(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.variance_significance(closed_year_variance(spark, folder))


def year_end_outlook(
    spark: SparkSession, folder: str, year: int = 2025, closed_month: int = 6, run_id: int = 1001
) -> DataFrame:
    """Profiles, sites and lineups heading over budget, seen from the last closed month."""
    src = LedgerInputs(spark, folder, run_folder(spark, "year_end_outlook"))
    saved = src.table("saved_forecasts")
    return outlook.year_end_outlook(src.monthly, src.plans, saved, src.dimensions, year, closed_month, run_id)


def actuals_known_at_run(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly actuals that each forecast run could know, beside today's."""
    out = run_folder(spark, "actuals_known_at_run")
    # written first, so that Spark knows how few runs there are when it plans the join
    runs = materialize(outlook.forecast_runs(inputs.read_table(spark, folder, "saved_forecasts")), f"{out}/runs")
    at_runs = materialize(outlook.monthly_at_runs(inputs.clean_actuals(spark, folder), runs), f"{out}/monthly_at_runs")
    return outlook.actuals_known_at_run(at_runs)


def series_outlook(spark: SparkSession, folder: str, lineup: str = "CLD0000000") -> DataFrame:
    """Forecast, plan, usual spend and risk of one series over its next twelve months.

    The lineup is filtered in the scans, so other series are neither parsed nor modelled.
    """
    out = run_folder(spark, "series_outlook")
    lines = ingest.ingest_actuals(filter_series(inputs.raw_actuals(spark, folder), lineup=lineup))
    monthly = ledger.monthly_series(ledger.merge_restated_actuals(lines))
    observed = materialize(ledger.observed_series(monthly), f"{out}/observed")
    history = features.chronological_split(features.training_features(observed)).where("role = 'train'")
    future = features.future_features(observed, features.eligible_series(observed))
    predicted = forecast.fit_predict(forecast.scoring_rows(history, future)).where("role = 'future'")
    months = predicted.select("lineup", "period", F.col("prediction").alias("forecast"))
    months = materialize(months, f"{out}/forecast")

    plans = ingest.ingest_plans(filter_series(inputs.raw_plans(spark, folder), lineup=lineup))
    planned = timeline.attach_plan(months, plans).select("lineup", "period", "forecast", "plan")
    usual = attach_baseline(planned, variance.seasonal_baseline(observed), how="left")
    judged = risk.forecast_risk(months).select("lineup", "total", "spread", "volatility", "risk_level")
    return join_keys(usual.drop("month"), judged, ["lineup"])
