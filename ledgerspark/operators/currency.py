"""Spend by currency, and converted to one reporting currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import merge_restated_actuals
from ledgerspark.schema import MONEY_SUM

REPORTING = "GBP"


def spend_by_currency(actuals: DataFrame) -> DataFrame:
    """Monthly spend and postings per lineup and currency code; nothing is converted.

    Codes are trimmed and upper-cased before restatements are merged, so a restated
    line replaces the earlier one even when its code is spelled differently.
    """
    cleaned = actuals.withColumn("token", F.upper(F.trim("token")))
    return (
        merge_restated_actuals(cleaned)
        .groupBy("lineup", "period", F.col("token").alias("currency"))
        .agg(F.sum("actual").cast(MONEY_SUM).alias("actual"), F.count(F.lit(1)).alias("postings"))
    )


def closing_rates(months: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate of each (currency, period): the latest one dated up to the month's end, as last published."""
    known = rates.where("gbp_per_unit is not null").select("currency", "rate_date", "published_at", "gbp_per_unit")
    dated = months.select("currency", "period").distinct().join(known, "currency")
    return (
        dated.where(F.col("rate_date") <= F.last_day("period"))
        .groupBy("currency", "period")
        .agg(F.max_by("gbp_per_unit", F.struct("rate_date", "published_at")).alias("rate"))
    )


def in_reporting_currency(spend: DataFrame, rates: DataFrame) -> DataFrame:
    """Spend per lineup and month in pounds, and how many of its currencies have no rate.

    ``spend`` is the result of ``spend_by_currency``. A lineup's null currency counts as
    unconverted, and ``spend_gbp`` is null when nothing could be converted.
    """
    rated = spend.join(closing_rates(spend, rates), ["currency", "period"], "left")
    rate = F.when(F.col("currency") == REPORTING, F.lit(1.0)).otherwise(F.col("rate"))
    return rated.groupBy("lineup", "period").agg(
        F.sum(F.col("actual").cast("double") * rate).alias("spend_gbp"),
        F.count_if(F.col("actual").isNotNull() & rate.isNull()).alias("unconverted"),
    )
