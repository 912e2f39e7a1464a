"""Jobs that explain spend: gaps to the plan, changes between years, seasons and related sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import currency, explain, patterns, summary
from ledgerspark.plans import inputs
from ledgerspark.plans.inputs import LedgerInputs
from ledgerspark.session import materialize, run_folder


def budget_gap_explained(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Why each site's spend of a finished year differs from its plan."""
    src = LedgerInputs(spark, folder, run_folder(spark, "budget_gap"))
    return explain.budget_gap(src.observed, src.plans, src.dimensions, year)


def spend_change_explained(spark: SparkSession, folder: str, before: int = 2024, after: int = 2025) -> DataFrame:
    """Why each site's spend in pounds differs between two years."""
    out = run_folder(spark, "spend_change")
    src = LedgerInputs(spark, folder, out)
    spend = currency.spend_by_currency(inputs.clean_actuals(spark, folder))
    pairs = materialize(explain.paired_months(spend, before, after), f"{out}/paired_months")
    return explain.spend_change(pairs, src.table("exchange_rates"), src.dimensions, before, after)


def seasonal_patterns(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Series with a seasonal pattern; the twelve monthly effects of each are written to ``effects``."""
    out = out_dir or run_folder(spark, "seasonal_patterns")
    effects = materialize(patterns.seasonal_effects(inputs.observed(spark, folder)), f"{out}/effects")
    return patterns.seasonal_patterns(effects)


def site_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose spend rises and falls together."""
    totals = summary.level_monthly_totals(inputs.current_ledger(spark, folder), ["site"])
    changes = materialize(patterns.monthly_changes(totals), f"{run_folder(spark, 'site_correlations')}/changes")
    return patterns.site_correlations(changes)
