"""Timeline and variance jobs: history, plan and forecast side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import ingest, ledger, timeline, variance
from ledgerspark.plans import inputs
from ledgerspark.plans.inputs import LedgerInputs
from ledgerspark.schema import POSTING_KEY
from ledgerspark.session import materialize, run_folder
from ledgerspark.sources.csv import LEDGER_HEADERS, read_timeline_csv
from ledgerspark.sources.sinks import write_forecasts, write_timeline

PLAN_YEAR = 2026
CLOSED_YEAR = 2025
EARLIER_RUN = 1001


def seasonal_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return variance.seasonal_baseline(inputs.monthly(spark, folder))


def attach_plan(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.attach_plan(inputs.latest_forecasts(spark, folder), inputs.current_plans(spark, folder)).select(
        "lineup", "period", "forecast", "plan"
    )


def _timeline(src: LedgerInputs) -> DataFrame:
    """History and forecast months with plans and dimensions.

    The current ledger feeds both the history and the dimensions, so it is
    written once under the run folder and read by both branches.
    """
    with_plan = timeline.attach_plan(src.forecasts, src.plans).select("lineup", "period", "forecast", "plan")
    return timeline.build_timeline(src.observed, with_plan, src.dimensions)


def build_timeline(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stack history and saved forecasts with plans and dimensions; write it as CSV.

    The timeline is written once as Parquet (cutting lineage) and the CSV
    export, ordered by lineup, period and row type, is made from that copy.
    """
    out = out_dir or run_folder(spark, "build_timeline")
    tl = materialize(_timeline(LedgerInputs(spark, folder, out)), f"{out}/timeline_table")
    write_timeline(tl, f"{out}/timeline")
    return tl


def timeline_csv_exchange(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the timeline and all forecasts as CSV files, and return the timeline as read from its files.

    The files have the headers of a ledger CSV, so they can be loaded like one.
    """
    out = out_dir or run_folder(spark, "timeline_csv")
    src = LedgerInputs(spark, folder, out)
    headers = {column: header for header, column in LEDGER_HEADERS.items()}
    write_timeline(_timeline(src), f"{out}/timeline", headers=headers)
    write_forecasts(src.forecasts, f"{out}/forecasts")
    return read_timeline_csv(spark, f"{out}/timeline")


def timeline_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.timeline_coverage(_timeline(LedgerInputs(spark, folder, run_folder(spark, "timeline_coverage"))))


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.forecast_summary(inputs.latest_forecasts(spark, folder))


def forecast_span(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.forecast_span(inputs.latest_forecasts(spark, folder))


def _detail(spark: SparkSession, folder: str, year: int = PLAN_YEAR) -> DataFrame:
    return variance.variance_detail(attach_plan(spark, folder), seasonal_baseline(spark, folder), year)


def variance_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _detail(spark, folder)


def variance_overall(spark: SparkSession, folder: str) -> DataFrame:
    return variance.variance_overall(_detail(spark, folder))


def variance_by_series(spark: SparkSession, folder: str) -> DataFrame:
    return variance.variance_by_series(_detail(spark, folder))


def variance_flags(spark: SparkSession, folder: str) -> DataFrame:
    return variance.variance_flags(variance.variance_overall(_detail(spark, folder)))


def variance_report(
    spark: SparkSession, folder: str, year: int = PLAN_YEAR, out_dir: str | None = None
) -> DataFrame:
    """The variance job from raw files to conclusions, writing every table.

    Quarantines bad actual and plan lines, writes the clean ledger, current
    plan and timeline, then the variance detail, per-series averages and
    overall averages with flags. Each table is written once and the next
    step reads the written copy. Returns the flags.
    """
    out = out_dir or run_folder(spark, "variance_report")
    clean, bad_actuals = ingest.write_classified(inputs.raw_actuals(spark, folder), f"{out}/actual_lines")
    planned, bad_plans = ingest.write_classified(inputs.raw_plans(spark, folder), f"{out}/plan_lines", "plan_text", "plan")
    bad_actuals.write.mode("errorifexists").parquet(f"{out}/quarantine_actuals")
    bad_plans.write.mode("errorifexists").parquet(f"{out}/quarantine_plans")
    current = materialize(ledger.merge_restated_actuals(clean.repartition(*POSTING_KEY)), f"{out}/current_ledger")
    plans = materialize(ingest.current_plans(planned), f"{out}/current_plan")
    monthly = ledger.monthly_series(current)
    forecasts = ledger.latest_forecasts(inputs.read_table(spark, folder, "saved_forecasts"))
    with_plan = timeline.attach_plan(forecasts, plans).select("lineup", "period", "forecast", "plan")
    tl = timeline.build_timeline(ledger.observed_series(monthly), with_plan, ledger.attach_dimensions(current))
    tl.write.mode("errorifexists").parquet(f"{out}/timeline")
    baseline = variance.seasonal_baseline(monthly)
    detail = materialize(variance.variance_detail(with_plan, baseline, year), f"{out}/variance_detail")
    variance.variance_by_series(detail).write.mode("errorifexists").parquet(f"{out}/variance_by_series")
    overall = materialize(variance.variance_overall(detail), f"{out}/variance_overall")
    return materialize(variance.variance_flags(overall), f"{out}/variance_flags")


def closed_year_variance(
    spark: SparkSession, folder: str, year: int = CLOSED_YEAR, run_id: int = EARLIER_RUN
) -> DataFrame:
    saved = inputs.read_table(spark, folder, "saved_forecasts")
    return variance.closed_year_variance(
        inputs.observed(spark, folder), inputs.current_plans(spark, folder), saved, year, run_id
    )


def plan_coverage(spark: SparkSession, folder: str, year: int = PLAN_YEAR) -> DataFrame:
    """Per lineup in the plan year: forecast months without a plan and plans without a forecast."""
    return timeline.plan_coverage(
        inputs.latest_forecasts(spark, folder), inputs.current_plans(spark, folder), inputs.observed(spark, folder), year
    )


LATER_RUN = 1002


def forecast_run_comparison(
    spark: SparkSession, folder: str, earlier_run: int = EARLIER_RUN, later_run: int = LATER_RUN
) -> DataFrame:
    """How a re-forecast moved: the earlier and later saved runs per lineup and month."""
    return timeline.forecast_run_comparison(inputs.read_table(spark, folder, "saved_forecasts"), earlier_run, later_run)
