"""Patterns in monthly spend: seasons of a series, and sites that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import round_half_up

COMMON_MONTHS = 12


def seasonal_effects(observed: DataFrame) -> DataFrame:
    """How far each calendar month lies above or below a series' trend; twelve rows per series.

    The trend is a centred average over twelve months, so a month counts only if the six
    months on both sides are there. Series with a calendar month that counts fewer than
    twice are left out. ``n`` is the number of such months, ``scatter`` the sum of their
    squared distances from their mean, ``least`` and ``most`` their range.
    """
    around = Window.partitionBy("lineup").orderBy("at").rangeBetween(-6, 6)
    ends = F.first("actual").over(around) + F.last("actual").over(around)
    trend = (2 * F.sum("actual").over(around) - ends).cast("double") / 24
    months = observed.withColumn("at", F.year("period") * 12 + F.month("period")).select(
        "lineup",
        F.month("period").alias("month"),
        round_half_up(F.col("actual").cast("double") - trend, 6).alias("d"),
        F.count("actual").over(around).alias("present"),
    )
    calendar = months.where("present = 13").groupBy("lineup", "month").agg(
        F.count("d").alias("n"),
        F.avg("d").alias("mean"),
        (F.var_pop("d") * F.count("d")).alias("scatter"),
        F.min("d").alias("least"),
        F.max("d").alias("most"),
    )
    series = Window.partitionBy("lineup")
    whole = (F.count("month").over(series) == 12) & (F.min("n").over(series) >= 2)
    effect = F.col("mean") - F.avg("mean").over(series)
    return calendar.select("*", effect.alias("effect"), whole.alias("whole")).where("whole").drop("mean", "whole")


def seasonal_patterns(effects: DataFrame) -> DataFrame:
    """Strength of each series' season, and the months in which it peaks and dips.

    ``effects`` is the result of ``seasonal_effects``. The strength is the share of the variance
    around the trend that calendar months explain, from 0 to 1. A series that never
    leaves its trend has no season and no values.
    """
    e, n = F.col("effect"), F.col("n")
    explained = F.sum(n * e * e) - F.pow(F.sum(n * e), 2) / F.sum(n)
    shown = round_half_up("effect", 2)
    found = effects.groupBy("lineup").agg(
        F.sum("n").alias("months"),
        round_half_up(explained / F.nullif(explained + F.sum("scatter"), F.lit(0.0)), 4).alias("strength"),
        # equal effects go to the earlier month
        F.max_by(F.struct("month", shown.alias("effect")), F.struct(shown, -F.col("month"))).alias("peak"),
        F.min_by(F.struct("month", shown.alias("effect")), F.struct(shown, "month")).alias("low"),
        (F.min("least") < F.max("most")).alias("moves"),
    )
    values = {
        "strength": "strength",
        "peak_month": "peak.month",
        "peak_effect": "peak.effect",
        "low_month": "low.month",
        "low_effect": "low.effect",
    }
    return found.select("lineup", "months", *[F.when(F.col("moves"), F.col(c)).alias(name) for name, c in values.items()])


def monthly_changes(site_totals: DataFrame) -> DataFrame:
    """Change of each site's total from the calendar month before, where both months have one."""
    known = site_totals.where("member is not null and total is not null")
    before = Window.partitionBy("member").orderBy("period")
    change = F.when(
        F.lag("period").over(before) == F.add_months("period", -1), F.col("total") - F.lag("total").over(before)
    )
    return known.select(F.col("member").alias("site"), "period", change.cast("double").alias("change")).where("change is not null")


def site_correlations(changes: DataFrame) -> DataFrame:
    """Pearson correlation of the monthly changes of every two sites with enough months in common.

    ``changes`` is the stored result of ``monthly_changes``; it has one row per site and month, and the
    pairs of a month are added up where they arise. There is no value where either site
    changed by the same amount every month.
    """
    left = changes.select("period", F.col("site").alias("site_a"), F.col("change").alias("x"))
    right = changes.select("period", F.col("site").alias("site_b"), F.col("change").alias("y"))
    pairs = left.join(right, "period").where("site_a < site_b").groupBy("site_a", "site_b")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    spread = F.nullif(F.stddev_pop("x") * F.stddev_pop("y"), F.lit(0.0))
    found = pairs.agg(F.count(F.lit(1)).alias("months"), (F.covar_pop("x", "y") / spread).alias("r"), varies.alias("varies"))
    return found.where(F.col("months") >= COMMON_MONTHS).select(
        "site_a", "site_b", "months", F.when(F.col("varies"), round_half_up("r", 4)).alias("correlation")
    )
