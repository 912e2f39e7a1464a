"""The timeline: history and forecast months of every series in one table.

History rows carry an actual; forecast rows carry a forecast and the plan of
the same month. Every row is labelled with its lineup's latest dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import round_half_up
from ledgerspark.operators.joins import join_keys
from ledgerspark.schema import DIMENSIONS, MONEY, MONEY_SUM


def attach_plan(forecast: DataFrame, plans: DataFrame, keys: Sequence[str] = ("lineup",)) -> DataFrame:
    """Left lookup of each forecast month's current plan; never fans out.

    ``plans`` has one row per (lineup, period) (``ingest_plans``), so the
    join keeps exactly one row per forecast month; months without a plan
    get NULL. Keys compare exactly, NULL equal to NULL.
    """
    plan = plans.select(*keys, "period", "plan")
    return join_keys(forecast, plan, [*keys, "period"], "left")


def build_timeline(
    observed: DataFrame,
    forecast_with_plan: DataFrame,
    dimensions: DataFrame,
    extra: Sequence[str] = (),
) -> DataFrame:
    """History rows (``row_type`` 'actual') stacked on forecast rows ('forecast').

    ``observed`` has lineup, period and actual; ``forecast_with_plan`` has
    lineup, period, forecast and plan. Both are labelled with
    ``dimensions`` (one row per lineup; NULLs when the lineup has no ledger
    rows). ``extra`` names further columns of both inputs to carry along.
    """
    history = observed.select(
        "lineup",
        "period",
        F.lit("actual").alias("row_type"),
        F.col("actual").cast(MONEY_SUM).alias("actual"),
        F.lit(None).cast(MONEY).alias("plan"),
        F.lit(None).cast("double").alias("forecast"),
        *extra,
    )
    future = forecast_with_plan.select(
        "lineup",
        "period",
        F.lit("forecast").alias("row_type"),
        F.lit(None).cast(MONEY_SUM).alias("actual"),
        F.col("plan").cast(MONEY).alias("plan"),
        F.col("forecast").cast("double").alias("forecast"),
        *extra,
    )
    stacked = history.unionByName(future)
    labelled = join_keys(stacked, dimensions, ["lineup"], "left")
    return labelled.select(*DIMENSIONS, "period", "row_type", "actual", "plan", "forecast", *extra)


def timeline_coverage(timeline: DataFrame, keys: Sequence[str] = ("lineup",)) -> DataFrame:
    """Rows per series and how many carry an actual, a forecast and a plan."""
    return timeline.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("actual").alias("with_actual"),
        F.count("forecast").alias("with_forecast"),
        F.count("plan").alias("with_plan"),
    )


def forecast_summary(forecast: DataFrame, keys: Sequence[str] = ("lineup",)) -> DataFrame:
    """Count, mean and sum of each series' non-NULL forecasts, 2 dp (halves up)."""
    agg = forecast.groupBy(*keys).agg(
        F.count("forecast").alias("forecast_count"),
        F.avg("forecast").alias("_mean"),
        F.sum("forecast").alias("_sum"),
    )
    return agg.select(
        *keys,
        "forecast_count",
        round_half_up("_mean", 2).alias("mean_forecast"),
        round_half_up("_sum", 2).alias("sum_forecast"),
    )


def forecast_span(forecast: DataFrame) -> DataFrame:
    """Number of non-NULL forecast rows and the months they span."""
    present = forecast.filter(F.col("forecast").isNotNull())
    return present.agg(
        F.count(F.lit(1)).alias("forecast_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def plan_coverage(forecast: DataFrame, plans: DataFrame, observed: DataFrame, year: int) -> DataFrame:
    """Per lineup in ``year``: forecast and planned months, and the months one has without the other.

    Explains variance rows with a NULL plan (``forecast_without_plan``) and
    plans that no forecast meets (``plan_without_forecast``, e.g. for
    lineups with no history yet); ``has_actuals`` tells whether the lineup
    has any observed month. Months are compared per (lineup, period) with a
    full outer join of two tables with one row per key, so nothing fans out.
    """
    start, end = F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year + 1:04d}-01-01").cast("date")
    in_year = (F.col("period") >= start) & (F.col("period") < end)
    f = forecast.filter(in_year).select("lineup", "period", F.lit(True).alias("_f")).dropDuplicates(["lineup", "period"])
    p = plans.filter(in_year).select("lineup", "period", F.lit(True).alias("_p"))
    both = join_keys(f, p, ["lineup", "period"], "full")
    has_f, has_p = F.col("_f").isNotNull(), F.col("_p").isNotNull()
    per_lineup = both.groupBy("lineup").agg(
        F.count_if(has_f).alias("forecast_months"),
        F.count_if(has_p).alias("planned_months"),
        F.count_if(has_f & ~has_p).alias("forecast_without_plan"),
        F.count_if(has_p & ~has_f).alias("plan_without_forecast"),
    )
    seen = observed.select("lineup").distinct().withColumn("has_actuals", F.lit(True))
    labelled = join_keys(per_lineup, seen, ["lineup"], "left")
    return labelled.select(
        "lineup",
        "forecast_months",
        "planned_months",
        "forecast_without_plan",
        "plan_without_forecast",
        F.coalesce(F.col("has_actuals"), F.lit(False)).alias("has_actuals"),
    )


def forecast_run_comparison(saved: DataFrame, earlier_run: int, later_run: int) -> DataFrame:
    """Two saved runs' forecasts side by side per (lineup, period), with the later minus the earlier.

    Copies of a published row count once; a month only one run covers keeps
    the other side NULL. Each side has one row per key, so the full outer
    join never fans out.
    """

    def run(run_id: int, name: str) -> DataFrame:
        rows = saved.filter(F.col("run_id") == run_id).select("lineup", "period", "forecast")
        return rows.dropDuplicates(["lineup", "period"]).withColumnRenamed("forecast", name)

    both = join_keys(run(earlier_run, "earlier_forecast"), run(later_run, "later_forecast"), ["lineup", "period"], "full")
    return both.select(
        "lineup",
        "period",
        "earlier_forecast",
        "later_forecast",
        (F.col("later_forecast") - F.col("earlier_forecast")).alias("change"),
    )
