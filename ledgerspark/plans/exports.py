"""Export jobs: result bundles for download and the financial-report data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import features as feat
from ledgerspark.operators import forecast as fc
from ledgerspark.operators import ledger, risk, summary, timeline, variance, whatif
from ledgerspark.plans import inputs, variance_jobs
from ledgerspark.plans.inputs import LedgerInputs
from ledgerspark.session import materialize, run_folder
from ledgerspark.sources.sinks import write_bundle


def _bundle(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the tables; one row per table with its name, folder and row count."""
    return spark.createDataFrame(write_bundle(tables, path), "table_name string, path string, rows bigint")


def results_bundle_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every result table of a run as JSON, one folder per table; return a manifest.

    The current ledger, monthly series, plans, forecasts and bases are each
    computed once and written under the run folder; every table is derived
    from those copies. So are the variance detail, the forests' predictions,
    the risk levels and the simulated totals, which several tables share.
    """
    out = out_dir or run_folder(spark, "results_bundle")
    src = LedgerInputs(spark, folder, out)
    cur = src.current_ledger
    with_plan = timeline.attach_plan(src.forecasts, src.plans).select("lineup", "period", "forecast", "plan")
    baseline = variance.seasonal_baseline(src.monthly)
    detail = materialize(
        variance.variance_detail(with_plan, baseline, variance_jobs.PLAN_YEAR), f"{out}/inputs/variance_detail"
    )
    overall = variance.variance_overall(detail)
    split = feat.chronological_split(feat.training_features(src.observed))
    future = feat.future_features(src.observed, feat.eligible_series(src.observed))
    predictions = materialize(fc.fit_predict(fc.scoring_rows(split, future)), f"{out}/inputs/predictions")
    scorecard = fc.scorecard_from_predictions(predictions)
    levels = materialize(risk.forecast_risk(src.forecasts), f"{out}/inputs/forecast_risk")
    draws = materialize(risk.simulate_totals(levels), f"{out}/inputs/draws")
    tables = {
        "dataset_summary": summary.dataset_summary(cur),
        "monthly_series": src.monthly,
        "level_monthly_totals": summary.level_monthly_totals(cur),
        "spend_share": summary.spend_share(cur, "site"),
        "timeline": timeline.build_timeline(src.observed, with_plan, src.dimensions),
        "latest_forecasts": src.forecasts,
        "forecast_future": predictions.where("role = 'future'").select("lineup", "period", F.col("prediction").alias("forecast")),
        "model_scorecard": scorecard,
        "portfolio_scorecard": fc.portfolio_scorecard(scorecard),
        "forecast_bands": risk.forecast_bands(draws),
        "forecast_histogram": risk.forecast_histogram(draws),
        "ledger_kpis": summary.ledger_kpis(cur),
        "hierarchy_report": summary.hierarchy_report(cur),
        "growth_rate": summary.growth_rate(summary.level_monthly_totals(cur, ["site"]), "site"),
        "seasonal_baseline": baseline,
        "forecast_summary": timeline.forecast_summary(src.forecasts),
        "variance_detail": detail,
        "variance_by_series": variance.variance_by_series(detail),
        "variance_overall": overall,
        "variance_flags": variance.variance_flags(overall),
        "forecast_risk": levels,
        "scenario_impact": whatif.scenario_impact(src.bases, src.table("scenario_params")),
        "stress_impact": whatif.stress_impact(src.bases, src.table("stress_params")),
        "naive_holdout_accuracy": fc.naive_accuracy(split),
    }
    return _bundle(spark, tables, f"{out}/bundle")


def hierarchy_report_bundle(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the data behind the written financial report together; return a manifest.

    Hierarchy statistics for all levels, the dataset summary, site growth
    and seasonal baselines, all from one written copy of the current ledger.
    """
    out = out_dir or run_folder(spark, "hierarchy_report_bundle")
    current = inputs.current_ledger(spark, folder)
    current.write.mode("errorifexists").parquet(f"{out}/current_ledger")
    cur = spark.read.parquet(f"{out}/current_ledger")
    tables = {
        "hierarchy_report": summary.hierarchy_report(cur),
        "dataset_summary": summary.dataset_summary(cur),
        "growth_rate": summary.growth_rate(summary.level_monthly_totals(cur, ["site"]), "site"),
        "seasonal_baseline": variance.seasonal_baseline(ledger.monthly_series(cur)),
    }
    return _bundle(spark, tables, f"{out}/report")
