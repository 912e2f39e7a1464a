"""Descriptive statistics of the current ledger across the hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.labels import money_label
from ledgerspark.functions.numeric import round_half_up
from ledgerspark.schema import LEVELS, MONEY, MONEY_SUM
from ledgerspark.session import cut_lineage


def _levels_long(df: DataFrame, levels: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and level: ``level`` name and ``member`` value.

    A single scan feeds every level; the following aggregation groups by
    ``(level, member, ...)`` with map-side combining.
    """
    pairs = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("member")) for lv in levels])
    return df.select(*keep, F.inline(pairs))


def dataset_summary(ledger: DataFrame) -> DataFrame:
    """Rows, first and last month, and distinct members per hierarchy level."""
    return ledger.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_distinct("lineup").alias("lineup_count"),
        F.count_distinct("site").alias("site_count"),
        F.count_distinct("profile").alias("profile_count"),
    )


def ledger_kpis(ledger: DataFrame) -> DataFrame:
    """Headline figures: total, mean per row, extremes, records, lineups, sites.

    ``avg_per_row`` is the decimal total as a double over the number of
    non-NULL amounts: a mean per ledger row, not per month.
    """
    agg = ledger.agg(
        F.sum("actual").alias("total_spend"),
        F.count("actual").alias("_n"),
        F.min("actual").alias("min_actual"),
        F.max("actual").alias("max_actual"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("lineup").alias("lineup_count"),
        F.count_distinct("site").alias("site_count"),
    )
    return agg.select(
        F.col("total_spend").cast(MONEY_SUM).alias("total_spend"),
        F.try_divide(F.col("total_spend").cast("double"), F.col("_n").cast("double")).alias("avg_per_row"),
        F.col("min_actual").cast(MONEY).alias("min_actual"),
        F.col("max_actual").cast(MONEY).alias("max_actual"),
        "record_count",
        "lineup_count",
        "site_count",
    )


def kpi_rows(kpis: DataFrame) -> DataFrame:
    """The dashboard summary as (metric, value) text rows."""
    def row(metric: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), value.alias("value"))

    rows = F.array(
        row("Total Records", F.col("record_count").cast("string")),
        row("Total Spending", money_label("total_spend")),
        row("Average Monthly", money_label("avg_per_row")),
        row("Number of Lineups", F.col("lineup_count").cast("string")),
        row("Number of Sites", F.col("site_count").cast("string")),
    )
    return kpis.select(F.inline(rows))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, null count and completeness; shape and type count.

    One aggregation computes every column's non-NULL count in a single scan;
    types come from the schema, not from the data.
    """
    fields = df.schema.fields
    type_names = [f.dataType.simpleString() for f in fields]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(type_names[i]).alias("data_type"),
                (F.col("_rows") - F.col(f"c{i}")).alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    total = F.col("total_rows")
    return counts.select(F.col("_rows").alias("total_rows"), F.inline(entries)).select(
        "column_name",
        "data_type",
        "total_rows",
        "null_count",
        round_half_up(
            F.when(total == 0, F.lit(None).cast("double")).otherwise(
                F.lit(100.0) * (F.lit(1.0) - F.col("null_count").cast("double") / total.cast("double"))
            ),
            2,
        ).alias("completeness_pct"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        F.lit(len(set(type_names))).cast("int").alias("type_count"),
    )


PREVIEW_ORDER = [
    "lineup",
    "period",
    "profile",
    "site",
    "line_item",
    "budget_unit",
    "body",
    "institutions",
    "token",
]


def ledger_preview(ledger: DataFrame, n: int = 10, order: Sequence[str] = PREVIEW_ORDER) -> DataFrame:
    """The first ``n`` ledger rows in a fixed total order, numbered from 1.

    ``orderBy().limit()`` runs as a top-k per partition and a merge of
    those few rows, never a full sort. The rank is assigned over the ``n``
    rows only.
    """
    cols = [
        "profile", "line_item", "budget_unit", "token", "body", "site", "lineup",
        "institutions", "period", "actual", "line_count",
    ]
    sort = [F.col(c).asc_nulls_first() for c in order]
    top = ledger.select(*cols).orderBy(*sort).limit(n)
    rank = F.row_number().over(Window.orderBy(*sort)).cast("int")
    return top.select(rank.alias("rank"), *cols)


def distinct_members(ledger: DataFrame, levels: Sequence[str] = ("lineup", "site", "profile")) -> DataFrame:
    """Distinct non-NULL members of each level, exactly as given."""
    long = _levels_long(ledger, levels, [])
    return long.filter(F.col("member").isNotNull()).distinct()


def level_totals(ledger: DataFrame, level: str = "profile") -> DataFrame:
    """Total spend per member of ``level``; a NULL member is a member."""
    return ledger.groupBy(level).agg(F.sum("actual").cast(MONEY_SUM).alias("total"))


def spend_share(ledger: DataFrame, level: str = "site") -> DataFrame:
    """Each member's share of total spend in percent (2 dp, halves up).

    The per-member totals (one row per member) are checkpointed and the
    grand total is summed from them, so the ledger is aggregated once.
    """
    totals = cut_lineage(level_totals(ledger, level))
    grand = totals.select(F.sum("total").cast("double")).scalar()
    share = F.try_divide(F.lit(100.0) * F.col("total").cast("double"), grand)
    return totals.select(level, "total", round_half_up(share, 2).alias("share_pct"))


def month_extremes(ledger: DataFrame) -> DataFrame:
    """Highest and lowest monthly total over all series; ties go to the earliest month."""
    monthly = (
        ledger.groupBy("period")
        .agg(F.sum("actual").cast(MONEY_SUM).alias("total"))
        .filter(F.col("total").isNotNull())
    )
    day = F.unix_date("period")
    return monthly.agg(
        F.min_by(F.struct("period", "total"), F.struct((-F.col("total")).alias("t"), day.alias("d"))).alias("hi"),
        F.min_by(F.struct("period", "total"), F.struct(F.col("total").alias("t"), day.alias("d"))).alias("lo"),
    ).select(
        F.col("hi.period").alias("max_period"),
        F.col("hi.total").alias("max_total"),
        F.col("lo.period").alias("min_period"),
        F.col("lo.total").alias("min_total"),
    )


def level_monthly_totals(ledger: DataFrame, levels: Sequence[str] = ("profile", "site")) -> DataFrame:
    """Monthly spend per member of each level; a lineup counts toward the site it was booked at."""
    long = _levels_long(ledger, levels, ["period", "actual"])
    return long.groupBy("level", "member", "period").agg(F.sum("actual").cast(MONEY_SUM).alias("total"))


def spend_pivot(ledger: DataFrame, level: str) -> DataFrame:
    """Month by member matrix of spend sums, with a column for every member; empty cells are 0.

    The sums per month and member are worked out once; their member names, as many
    as the result has columns, fix its width. A null member is called ``(none)``.
    Names that an earlier column has in another case get a number behind them,
    since column names ignore case.
    """
    sums = cut_lineage(ledger.groupBy("period", F.col(level).alias("member")).agg(F.sum("actual").alias("actual")))
    members = sorted((r["member"] for r in sums.select("member").distinct().collect()), key=lambda m: (m is None, m or ""))
    names: list[str] = []
    taken = {"period"}
    for member in members:
        name, number = "(none)" if member is None else member, 1
        while name.lower() in taken:
            number += 1
            name = f"{member} ({number})"
        taken.add(name.lower())
        names.append(name)
    cells = [
        F.coalesce(F.sum(F.when(F.col("member").eqNullSafe(F.lit(member)), F.col("actual"))), F.lit(0)).cast(MONEY_SUM).alias(name)
        for member, name in zip(members, names, strict=True)
    ]
    months = sums.groupBy("period")
    return months.agg(*cells) if cells else sums.select("period")


def lineup_month_values(ledger: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Per level, member, lineup and month: the sum of non-NULL amounts.

    The ledger is first reduced to (profile, site, lineup, period) so the
    level fan-out multiplies already-combined rows. Groups whose amounts are
    all NULL give no value.
    """
    base = ledger.groupBy("profile", "site", "lineup", "period").agg(F.sum("actual").alias("v"))
    long = _levels_long(base, levels, ["lineup", "period", "v"])
    values = long.groupBy("level", "member", "lineup", "period").agg(F.sum("v").cast(MONEY_SUM).alias("value"))
    return values.filter(F.col("value").isNotNull())


def _level_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    v = F.col("value").cast("double")
    agg = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").cast(MONEY_SUM).alias("total"),
        F.stddev_samp(v).alias("_std"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    return agg.select(
        *keys,
        "n",
        "total",
        round_half_up(F.col("total").cast("double") / F.col("n").cast("double"), 2).alias("mean"),
        round_half_up("_std", 2).alias("std"),
        round_half_up("_min", 2).alias("min"),
        round_half_up("_max", 2).alias("max"),
    )


def hierarchy_stats(ledger: DataFrame, level: str = "site") -> DataFrame:
    """Count, sum, mean, sample std, min and max per member over lineup-month values."""
    values = lineup_month_values(ledger, [level])
    stats = _level_stats(values, ["member"])
    return stats.withColumnRenamed("member", level)


def hierarchy_report(ledger: DataFrame, levels: Sequence[str] = tuple(LEVELS)) -> DataFrame:
    """The statistics of ``hierarchy_stats`` for every level in one table."""
    return _level_stats(lineup_month_values(ledger, levels), ["level", "member"])


def approx_member_counts(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct lineups and sites per profile (HyperLogLog++).

    With ``rsd = 0.01`` the relative standard error is 1%, so estimates stay
    well inside 5% of the exact count while memory per group is fixed.
    """
    return ledger.groupBy("profile").agg(
        F.approx_count_distinct("lineup", rsd).alias("lineups_approx"),
        F.approx_count_distinct("site", rsd).alias("sites_approx"),
    )


def growth_rate(level_monthly: DataFrame, level: str = "site") -> DataFrame:
    """Month-on-month growth per member from its previous booked month.

    A member has one row per month, so each window partition is at most the
    month span long however large the ledger grows.
    """
    rows = level_monthly.filter(F.col("level") == level).select(F.col("member").alias(level), "period", "total")
    prev = F.lag("total").over(Window.partitionBy(level).orderBy("period"))
    growth = F.try_divide((F.col("total") - prev).cast("double"), prev.cast("double")) * F.lit(100.0)
    return rows.select(level, "period", "total", growth.alias("growth_pct"))


def trend_tail(growth: DataFrame, level: str = "site", n: int = 10) -> DataFrame:
    """The last ``n`` rows of the growth table in (member, month) order, over all members.

    Rank 1 is the very last row. A top-k, not a sort of the whole table.
    """
    sort = [F.col(level).desc_nulls_last(), F.col("period").desc()]
    top = growth.orderBy(*sort).limit(n)
    rank = F.row_number().over(Window.orderBy(*sort)).cast("int")
    return top.select(rank.alias("rank"), level, "period", "total", "growth_pct")




def _month_number(c: str) -> F.Column:
    return F.year(c) * F.lit(12) + F.month(c)


def series_gaps(monthly: DataFrame, keys: Sequence[str] = ("lineup",)) -> DataFrame:
    """Per series: span, observed months and the months missing inside the span.

    Feature windows count rows, not months, so a series with gaps mixes
    months in its lags and rolling means; this table shows where. Only
    months with an actual count as observed. ``largest_gap`` is the longest
    run of missing months between two observed ones. The window is per
    series and at most the month span long.
    """
    observed = monthly.filter(F.col("actual").isNotNull()).select(*keys, "period")
    prev = F.lag(_month_number("period")).over(Window.partitionBy(*keys).orderBy("period"))
    stepped = observed.withColumn("_gap", _month_number("period") - prev - F.lit(1))
    agg = stepped.groupBy(*keys).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("observed_months"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("largest_gap"),
    )
    span = (_month_number("last_period") - _month_number("first_period") + F.lit(1)).cast("bigint")
    return agg.select(
        *keys,
        "first_period",
        "last_period",
        span.alias("span_months"),
        "observed_months",
        (span - F.col("observed_months")).alias("missing_months"),
        "largest_gap",
    )


def lineup_site_moves(ledger: DataFrame) -> DataFrame:
    """Lineups booked at more than one site, with each site's first and last month.

    Site statistics count such a lineup under every site it was booked at,
    while the monthly series treats it as one series. One row per (lineup,
    site) of a moving lineup; a NULL site or lineup is a member like any
    other. The per-lineup count runs over (lineup, site) aggregates, so a
    lineup's window holds at most its number of sites.
    """
    per_site = ledger.groupBy("lineup", "site").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("postings"),
    )
    sites = F.count(F.lit(1)).over(Window.partitionBy("lineup"))
    return (
        per_site.withColumn("sites", sites)
        .filter(F.col("sites") > 1)
        .select("lineup", "site", "first_period", "last_period", "postings", "sites")
    )


def currency_variants(ledger: DataFrame) -> DataFrame:
    """Per lineup and exact ``token`` spelling: spend and postings of the current ledger.

    Amounts are never converted between currencies, and extracts spell the
    same code with different case and spaces; this table shows which lineups
    mix spellings (``spellings`` > 1) before their spend is summed. The
    per-lineup count runs over (lineup, token) aggregates.
    """
    per_token = ledger.groupBy("lineup", "token").agg(
        F.sum("actual").cast(MONEY_SUM).alias("spend"),
        F.count(F.lit(1)).alias("postings"),
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("lineup"))
    return per_token.withColumn("spellings", spellings).select("lineup", "token", "spend", "postings", "spellings")
