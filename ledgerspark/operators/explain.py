"""Why spend differs: from the plan, and from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import round_half_up
from ledgerspark.operators.currency import REPORTING, closing_rates
from ledgerspark.operators.joins import join_keys
from ledgerspark.schema import MONEY_SUM

GAP_PARTS = ("unplanned", "unused", "overspent", "saved")
CHANGE_PARTS = ("spend_before", "new_lineups", "ended_lineups", "exchange_effect", "real_change", "spend_after")


def budget_gap(observed: DataFrame, plans: DataFrame, dimensions: DataFrame, year: int) -> DataFrame:
    """Each site's gap between plan and spend of a year, in four parts that add up to it.

    A month counts as unplanned spend without a plan, as an unused plan without spend, and
    as overspent or saved otherwise. Lineups that were never booked belong to the site of
    their plan. ``main_lineup`` has the largest gap of its own within the site.
    """
    in_year = F.year("period") == year
    spent = observed.where(in_year).select("lineup", "period", "actual")
    planned = plans.where(in_year).select("lineup", "period", "plan", F.col("site").alias("plan_site"))
    booked = dimensions.select("lineup", F.col("site").alias("booked_site"), F.lit(True).alias("booked"))
    months = join_keys(join_keys(spent, planned, ["lineup", "period"], "full"), booked, ["lineup"], "left")

    a, p = F.col("actual"), F.col("plan")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    lineups = months.groupBy(F.when(F.col("booked"), F.col("booked_site")).otherwise(F.col("plan_site")).alias("site"), "lineup").agg(
        total(p).alias("planned"),
        total(a).alias("spent"),
        total(F.when(p.isNull(), a)).alias("unplanned"),
        total(F.when(a.isNull(), -p)).alias("unused"),
        total(F.when(a > p, a - p)).alias("overspent"),
        total(F.when(a < p, a - p)).alias("saved"),
    )
    gap = F.col("spent") - F.col("planned")
    largest = F.struct((-F.abs(gap)).alias("size"), F.col("lineup").isNull().alias("unnamed"), "lineup")
    sites = lineups.groupBy("site").agg(
        *[total(c).alias(c) for c in ("planned", "spent", *GAP_PARTS)],
        F.min_by(F.struct("lineup", gap.alias("gap")), largest).alias("main"),
    )
    return sites.select(
        "site",
        "planned",
        "spent",
        gap.cast(MONEY_SUM).alias("gap"),
        *GAP_PARTS,
        F.col("main.lineup").alias("main_lineup"),
        F.col("main.gap").cast(MONEY_SUM).alias("main_gap"),
    )


def paired_months(spend: DataFrame, before: int, after: int) -> DataFrame:
    """Spend of two years side by side for each lineup, currency and calendar month.

    ``spend`` is the result of ``spend_by_currency``. ``entries`` counts its rows.
    """
    year = F.year("period")
    rows = spend.where(F.col("actual").isNotNull() & year.isin(before, after))
    return rows.groupBy("lineup", "currency", F.month("period").alias("month")).agg(
        F.sum(F.when(year == before, F.col("actual"))).cast("double").alias("a"),
        F.sum(F.when(year == after, F.col("actual"))).cast("double").alias("b"),
        F.count(F.lit(1)).alias("entries"),
    )


def spend_change(pairs: DataFrame, rates: DataFrame, dimensions: DataFrame, before: int, after: int) -> DataFrame:
    """How each site's spend in pounds moved between two years, in four parts.

    ``pairs`` is the result of ``paired_months``. Lineups booked in one of the years only are new
    or ended. For the others, the exchange effect is what other rates made of this year's
    amounts, and the real change is that of the amounts at last year's rates. Months of a
    currency without a closing rate in both years are left out and counted.
    """
    years = F.explode(F.array(F.lit(before), F.lit(after)))
    dated = pairs.select("currency", "month", years.alias("year")).distinct()
    closing = closing_rates(dated.select("currency", F.make_date("year", "month", F.lit(1)).alias("period")), rates)
    of_year = lambda year: F.max(F.when(F.year("period") == year, F.col("rate")))
    closing = closing.groupBy("currency", F.month("period").alias("month")).agg(of_year(before).alias("ra"), of_year(after).alias("rb"))

    own = F.col("currency") == REPORTING
    rated = pairs.join(closing, ["currency", "month"], "left")
    rated = rated.withColumns({c: F.when(own, F.lit(1.0)).otherwise(F.col(c)) for c in ("ra", "rb")})
    kept = F.col("ra").isNotNull() & F.col("rb").isNotNull()
    a, b = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("a", "b"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    lineups = rated.groupBy("lineup").agg(
        total(F.when(kept, a * F.col("ra"))).alias("spend_before"),
        total(F.when(kept, b * F.col("rb"))).alias("spend_after"),
        total(F.when(kept, b * (F.col("rb") - F.col("ra")))).alias("exchange"),
        total(F.when(kept, (b - a) * F.col("ra"))).alias("real"),
        F.count_if(kept & F.col("a").isNotNull()).alias("months_before"),
        F.count_if(kept & F.col("b").isNotNull()).alias("months_after"),
        F.coalesce(F.sum(F.when(~kept, F.col("entries"))), F.lit(0)).alias("left_out"),
    )
    new, ended = F.col("months_before") == 0, F.col("months_after") == 0
    only = lambda condition, c: F.when(condition, c).otherwise(F.lit(0.0))
    parts: dict[str, Column] = {
        "new_lineups": only(new, F.col("spend_after")),
        "ended_lineups": only(ended, -F.col("spend_before")),
        "exchange_effect": only(~new & ~ended, F.col("exchange")),
        "real_change": only(~new & ~ended, F.col("real")),
    }
    placed = join_keys(lineups.withColumns(parts), dimensions.select("lineup", "site"), ["lineup"], "left")
    return placed.groupBy("site").agg(
        *[round_half_up(F.sum(c), 2).alias(c) for c in CHANGE_PARTS], F.sum("left_out").alias("left_out")
    )
