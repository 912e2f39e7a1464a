"""Ledger loading and descriptive jobs over the current ledger."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import currency, distribution, explore, ingest, ledger, summary
from ledgerspark.plans import inputs
from ledgerspark.schema import DIMENSIONS, POSTING_KEY
from ledgerspark.session import materialize, run_folder
from ledgerspark.sources import ledger_lines
from ledgerspark.sources.csv import CSV_FORM, read_ledger_text
from ledgerspark.sources.sinks import write_kpis


def ingest_actuals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw actuals lines, write them with the quarantine apart, return the clean ledger."""
    out = out_dir or run_folder(spark, "ingest_actuals")
    clean, bad = ingest.write_classified(inputs.raw_actuals(spark, folder), f"{out}/lines")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return clean.select(*ingest.RAW_HEAD, *POSTING_KEY, "actual")


def quarantined_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantined_actuals(inputs.raw_actuals(spark, folder))


def load_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.load_quality_by_file(inputs.raw_actuals(spark, folder))


def ingest_plans(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate plan lines, write the plan quarantine and the current plan table, return the plans."""
    out = out_dir or run_folder(spark, "ingest_plans")
    valid, bad = ingest.write_classified(inputs.raw_plans(spark, folder), f"{out}/lines", "plan_text", "plan")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return materialize(ingest.current_plans(valid), f"{out}/current_plan")


def import_ledger_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load ledger CSV files: write records with a bad date or amount aside, return the others.

    Records have no line number, so equal ones are separate postings.
    """
    out = out_dir or run_folder(spark, "import_ledger_csv")
    rows = materialize(ingest.parse_lines(read_ledger_text(spark, path)), f"{out}/records")
    bad = rows.where(F.col("status").isin(ingest.BAD_DATE, ingest.BAD_AMOUNT))
    bad.select(*DIMENSIONS, "date_text", "actual_text", F.col("status").alias("reason")).write.parquet(f"{out}/quarantine")
    return rows.where(F.col("status") == ingest.OK).select(*POSTING_KEY, "actual")


def merge_restated_actuals(
    spark: SparkSession, folder: str, lines_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Add the folder's lines to those stored in ``lines_dir``, none by default; write and return the current ledger."""
    out = out_dir or run_folder(spark, "merge_restated_actuals")
    lines = lines_dir or f"{out}/lines"
    ledger_lines.add_lines(inputs.raw_actuals(spark, folder), lines)
    return materialize(ledger_lines.current_ledger(spark, lines), f"{out}/current_ledger")


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.monthly(spark, folder)


def current_bases(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.bases(spark, folder)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_profile(inputs.raw_actuals(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.dataset_summary(inputs.current_ledger(spark, folder))


def ledger_preview(spark: SparkSession, folder: str) -> DataFrame:
    return summary.ledger_preview(inputs.current_ledger(spark, folder))


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    return summary.distinct_members(inputs.current_ledger(spark, folder))


def ledger_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return summary.ledger_kpis(inputs.current_ledger(spark, folder))


def kpi_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the dashboard KPI rows as CSV (header ``metric,value``) and return them."""
    out = out_dir or run_folder(spark, "kpi_export")
    rows = summary.kpi_rows(summary.ledger_kpis(inputs.current_ledger(spark, folder)))
    write_kpis(rows, f"{out}/kpis")
    return spark.read.csv(f"{out}/kpis", header=True, schema="metric string, value string")


def level_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.level_monthly_totals(inputs.current_ledger(spark, folder))


def level_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summary.level_totals(inputs.current_ledger(spark, folder), "profile")


def spend_share(spark: SparkSession, folder: str) -> DataFrame:
    return summary.spend_share(inputs.current_ledger(spark, folder), "site")


def month_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return summary.month_extremes(inputs.current_ledger(spark, folder))


def spend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Month by profile matrix of spend, every profile included."""
    return summary.spend_pivot(inputs.current_ledger(spark, folder), "profile")


def hierarchy_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.hierarchy_stats(inputs.current_ledger(spark, folder), "site")


def hierarchy_report(spark: SparkSession, folder: str) -> DataFrame:
    return summary.hierarchy_report(inputs.current_ledger(spark, folder))


def spend_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.spend_distribution(inputs.current_ledger(spark, folder), "site")


def approx_spend_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_spend_distribution(inputs.current_ledger(spark, folder), "site")


def approx_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summary.approx_member_counts(inputs.current_ledger(spark, folder))


def growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    return summary.growth_rate(summary.level_monthly_totals(inputs.current_ledger(spark, folder), ["site"]), "site")


def trend_tail(spark: SparkSession, folder: str) -> DataFrame:
    return summary.trend_tail(growth_rate(spark, folder), "site")


def attach_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.attach_dimensions(inputs.current_ledger(spark, folder))


def latest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.latest_forecasts(spark, folder)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months missing inside each lineup's observed span: where row-based features mix months."""
    return summary.series_gaps(inputs.monthly(spark, folder))


def lineup_site_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Lineups that were booked at more than one site, per site with first and last month."""
    return summary.lineup_site_moves(inputs.current_ledger(spark, folder))


def currency_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per lineup, each exact token spelling with its spend and postings."""
    return summary.currency_variants(inputs.current_ledger(spark, folder))


def token_normalised_spend(spark: SparkSession, folder: str) -> DataFrame:
    return currency.spend_by_currency(inputs.clean_actuals(spark, folder))


def reporting_currency_spend(spark: SparkSession, folder: str) -> DataFrame:
    # the months to find rates for and the conversion itself both read the spend
    spend = materialize(token_normalised_spend(spark, folder), f"{run_folder(spark, 'reporting_currency')}/spend")
    return currency.in_reporting_currency(spend, inputs.read_table(spark, folder, "exchange_rates"))


def explore_csv(spark: SparkSession, files: Mapping[str, str], out_dir: str | None = None) -> DataFrame:
    """Types, gaps and sizes of every column of CSV files with unknown columns.

    ``files`` maps a table name to the path of its files. Each is also written as a typed
    Parquet table of that name under the output folder.
    """
    out = out_dir or run_folder(spark, "explore_csv")
    profiles = []
    for name, path in files.items():
        text = materialize(spark.read.options(**CSV_FORM).csv(path), f"{out}/text/{name}")
        profile = materialize(explore.profile_text_columns(text), f"{out}/profiles/{name}")
        types = {row["column_name"]: row["data_type"] for row in profile.collect()}
        explore.typed_columns(text, types).write.mode("errorifexists").parquet(f"{out}/tables/{name}")
        profiles.append(profile.select(F.lit(name).alias("table_name"), *profile.drop("position").columns))
    return reduce(DataFrame.union, profiles)
