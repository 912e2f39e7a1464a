"""Time-series features of the monthly series, for training and for the future.

Within a series (one lineup; a NULL lineup is a series too) rows are in
period order and windows count rows, not months: a gap is not filled. Every
window here partitions by the series key and orders by period, so Spark
shuffles once and sorts once for all of them; a series has at most one row
per month, so no window partition grows with the size of the ledger.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_keys
from ledgerspark.schema import FEATURES

LAGS = (1, 2, 3, 6, 12)
ROLLING = (3, 6)
DIFFS = (1, 2)
CHANGES = (1, 3)
MIN_TRAIN_ROWS = 15
HORIZON = 12


def _series(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys)


def _ordered(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("period")


def series_index(df: DataFrame, keys: Sequence[str] = ("lineup",)) -> DataFrame:
    """Zero-based row position within the series: ``time_index``."""
    return df.withColumn("time_index", (F.row_number().over(_ordered(keys)) - 1).cast("bigint"))


def calendar_features(period: Column | str = "period") -> list[Column]:
    """``month``, ``year``, ``quarter`` and ``day_of_year`` of the period."""
    p = F.col(period) if isinstance(period, str) else period
    return [
        F.month(p).alias("month"),
        F.year(p).alias("year"),
        F.quarter(p).alias("quarter"),
        F.dayofyear(p).alias("day_of_year"),
    ]


def cyclic_features() -> list[Column]:
    """Sine and cosine of ``2*pi*month/12`` and ``2*pi*quarter/4``."""
    two_pi = 2.0 * math.pi
    m = F.col("month").cast("double") * F.lit(two_pi / 12.0)
    q = F.col("quarter").cast("double") * F.lit(two_pi / 4.0)
    return [
        F.sin(m).alias("sin_month"),
        F.cos(m).alias("cos_month"),
        F.sin(q).alias("sin_quarter"),
        F.cos(q).alias("cos_quarter"),
    ]


def trend_features() -> list[Column]:
    """``trend`` = time_index, its square, and its products with month and quarter."""
    t = F.col("time_index")
    return [
        t.alias("trend"),
        (t * t).alias("trend_squared"),
        (F.col("month").cast("bigint") * t).alias("month_trend"),
        (F.col("quarter").cast("bigint") * t).alias("quarter_trend"),
    ]


def _zero_fill(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def training_features(observed: DataFrame, keys: Sequence[str] = ("lineup",), causal: bool = False) -> DataFrame:
    """The 26 model features for every observed month of every series.

    ``observed`` has ``keys``, ``period`` and a non-NULL ``actual``; ``y`` is
    the actual as a double.

    By default the features follow the classic recipe, which *leaks the
    target*: rolling windows include the current row, ``diff_k = y - lag_k``
    and the fill value is the mean of the whole series, so holdout scores
    are optimistic. With ``causal=True`` no feature of a row uses that row's
    actual or any later row: rolling windows end one row earlier, diffs and
    changes compare ``lag_1`` with the value ``k + 1`` rows back, and missing
    lags and means take the mean of earlier rows only (NULL on a series'
    first row). In both modes missing stds, diffs and changes, zero divisors
    included, become 0.
    """
    w = _ordered(keys)
    y = F.col("actual").cast("double")
    base = observed.select(*keys, "period", y.alias("actual"))
    if causal:
        fill = F.avg("actual").over(w.rowsBetween(Window.unboundedPreceding, -1))
    else:
        fill = F.avg("actual").over(_series(keys))
    cols = [
        *[F.col(k) for k in keys],
        F.col("period"),
        F.col("actual"),
        (F.row_number().over(w) - 1).cast("bigint").alias("time_index"),
        *calendar_features("period"),
        fill.alias("_fill"),
    ]
    cols += [F.lag("actual", k).over(w).alias(f"_lag_{k}") for k in LAGS]
    for n in ROLLING:
        frame = w.rowsBetween(-n, -1) if causal else w.rowsBetween(1 - n, 0)
        cols += [
            F.avg("actual").over(frame).alias(f"_rmean_{n}"),
            F.stddev_samp("actual").over(frame).alias(f"_rstd_{n}"),
        ]
    if causal:
        back = sorted({k + 1 for k in DIFFS + CHANGES} - set(LAGS))
        cols += [F.lag("actual", k).over(w).alias(f"_lag_{k}") for k in back]
    staged = base.select(*cols)

    def lag(k: int) -> Column:
        return F.col(f"_lag_{k}")

    out = [*[F.col(k) for k in keys], "period", "actual", "time_index", "month", "year", "quarter", "day_of_year"]
    out += [F.coalesce(lag(k), F.col("_fill")).alias(f"lag_{k}") for k in LAGS]
    out += [F.coalesce(F.col(f"_rmean_{n}"), F.col("_fill")).alias(f"rolling_mean_{n}") for n in ROLLING]
    out += [_zero_fill(F.col(f"_rstd_{n}")).alias(f"rolling_std_{n}") for n in ROLLING]
    out += cyclic_features()
    out += trend_features()
    if causal:
        out += [_zero_fill(lag(1) - lag(k + 1)).alias(f"diff_{k}") for k in DIFFS]
        out += [_zero_fill(F.try_divide(lag(1), lag(k + 1)) - F.lit(1.0)).alias(f"pct_change_{k}") for k in CHANGES]
    else:
        out += [_zero_fill(F.col("actual") - lag(k)).alias(f"diff_{k}") for k in DIFFS]
        out += [_zero_fill(F.try_divide(F.col("actual"), lag(k)) - F.lit(1.0)).alias(f"pct_change_{k}") for k in CHANGES]
    return staged.select(*out)


def eligible_series(observed: DataFrame, keys: Sequence[str] = ("lineup",), min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Series with at least ``min_rows`` observed months, with their first and last month."""
    agg = observed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    return agg.filter(F.col("n_rows") >= min_rows)


def with_series_length(features: DataFrame, keys: Sequence[str] = ("lineup",)) -> DataFrame:
    """Add ``n_rows``, the number of rows of each series (a window count, no extra shuffle)."""
    return features.withColumn("n_rows", F.count(F.lit(1)).over(_series(keys)))


def holdout_size(n: Column) -> Column:
    """``ceil(n / 5)`` in integer arithmetic: the last 20% of a series, rounded up."""
    return F.floor((n + F.lit(4)) / F.lit(5)).cast("bigint")


def chronological_split(
    features: DataFrame,
    keys: Sequence[str] = ("lineup",),
    min_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Tag each row of an eligible series ``train`` or ``holdout``, unshuffled.

    A row is ``holdout`` when ``time_index >= n - ceil(0.2 n)``: 36 rows give
    28 + 8 and 15 give 12 + 3. Series shorter than ``min_rows`` are dropped.
    Returns the feature rows with ``role`` and ``n_rows`` added.
    """
    sized = with_series_length(features, keys).filter(F.col("n_rows") >= min_rows)
    n = F.col("n_rows")
    role = F.when(F.col("time_index") >= n - holdout_size(n), F.lit("holdout")).otherwise(F.lit("train"))
    return sized.withColumn("role", role)


def latest_rows(observed: DataFrame, keys: Sequence[str] = ("lineup",), n: int = 12) -> DataFrame:
    """The ``n`` latest observed rows of each series with ``recency`` 1 for the latest."""
    recency = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("period").desc())).cast("int")
    return observed.withColumn("recency", recency).filter(F.col("recency") <= n)


def future_calendar(eligible: DataFrame, keys: Sequence[str] = ("lineup",), horizon: int = HORIZON) -> DataFrame:
    """The ``horizon`` months after each series' own last month, with their ``time_index``.

    ``eligible`` carries ``last_period`` and ``n_rows`` per series (the last
    ``time_index`` is ``n_rows - 1``). Months are generated per row with
    ``sequence`` and ``explode``: no join and no shuffle.
    """
    step = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    return eligible.select(*keys, "last_period", "n_rows", step).select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.add_months(F.trunc("last_period", "month"), F.col("step")).alias("period"),
        (F.col("n_rows") - 1 + F.col("step")).cast("bigint").alias("time_index"),
    )


def _history_summary(observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series: the latest twelve values y1..y12 and the frozen history features."""
    recent = latest_rows(observed, keys, 12).withColumn("y", F.col("actual").cast("double"))
    r = F.col("recency")

    def y(k: int) -> Column:
        return F.max(F.when(r == k, F.col("y"))).alias(f"y{k}")

    agg = recent.groupBy(*keys).agg(
        *[y(k) for k in range(1, 4)],
        y(6),
        y(12),
        F.avg(F.when(r <= 3, F.col("y"))).alias("rolling_mean_3"),
        F.avg("y").alias("rolling_mean_6"),
        F.stddev_pop(F.when(r <= 3, F.col("y"))).alias("rolling_std_3"),
        F.stddev_pop("y").alias("rolling_std_6"),
    )
    y1, y2, y3 = F.col("y1"), F.col("y2"), F.col("y3")
    return agg.select(
        *keys,
        y1.alias("lag_1"),
        y2.alias("lag_2"),
        y3.alias("lag_3"),
        F.col("y6").alias("lag_6"),
        F.col("y12").alias("lag_12"),
        "rolling_mean_3",
        "rolling_mean_6",
        "rolling_std_3",
        "rolling_std_6",
        (y1 - y2).alias("diff_1"),
        (y2 - y3).alias("diff_2"),
        _zero_fill(F.try_divide(y1 - y2, y2)).alias("pct_change_1"),
        _zero_fill(F.try_divide(y1 - y3, y3)).alias("pct_change_3"),
    )


def future_features(
    observed: DataFrame,
    eligible: DataFrame,
    keys: Sequence[str] = ("lineup",),
    horizon: int = HORIZON,
) -> DataFrame:
    """The 26 features of each eligible series' future months.

    History-based features are frozen at the last observation (``lag_k`` is
    the k-th latest value, rolling means and population stds cover the
    latest 3 and 12 values, ``diff_2 = y2 - y3``); calendar, cyclic and trend
    features follow from each future month and its ``time_index``.
    Predictions are never fed back as inputs.
    """
    cal = future_calendar(eligible, keys, horizon)
    hist = _history_summary(join_keys(observed, eligible.select(*keys), keys, "left_semi"), keys)
    joined = join_keys(cal, hist, keys)
    staged = joined.select("*", *calendar_features("period"))
    cols = [*keys, "period"] + [c for c in FEATURES if c not in ("trend", "trend_squared", "month_trend", "quarter_trend")]
    cols = [c for c in cols if c not in ("sin_month", "cos_month", "sin_quarter", "cos_quarter")]
    return staged.select(*[F.col(c) for c in cols], *cyclic_features(), *trend_features()).select(*keys, "period", *FEATURES)


# The building blocks of ``training_features`` as separate steps, for callers
# who want one family of features. Every step windows by the series key and
# period, so a chain of them still shuffles and sorts once.


def lag_features(df: DataFrame, keys: Sequence[str] = ("lineup",), lags: Sequence[int] = LAGS) -> DataFrame:
    """``lag_k``: the actual ``k`` rows earlier in the series (NULL before the start)."""
    w = _ordered(keys)
    return df.withColumns({f"lag_{k}": F.lag(F.col("actual").cast("double"), k).over(w) for k in lags})


def rolling_mean(df: DataFrame, keys: Sequence[str] = ("lineup",), sizes: Sequence[int] = ROLLING) -> DataFrame:
    """``rolling_mean_n``: mean of the last ``n`` rows including the current one; short frames allowed."""
    w = _ordered(keys)
    y = F.col("actual").cast("double")
    return df.withColumns({f"rolling_mean_{n}": F.avg(y).over(w.rowsBetween(1 - n, 0)) for n in sizes})


def rolling_std(df: DataFrame, keys: Sequence[str] = ("lineup",), sizes: Sequence[int] = ROLLING) -> DataFrame:
    """``rolling_std_n``: sample std of the same frames; NULL for a one-row frame."""
    w = _ordered(keys)
    y = F.col("actual").cast("double")
    return df.withColumns({f"rolling_std_{n}": F.stddev_samp(y).over(w.rowsBetween(1 - n, 0)) for n in sizes})


def diff_features(df: DataFrame, keys: Sequence[str] = ("lineup",), lags: Sequence[int] = DIFFS) -> DataFrame:
    """``diff_k = y[t] - y[t-k]`` (``diff_2`` is not a second-order difference)."""
    w = _ordered(keys)
    y = F.col("actual").cast("double")
    return df.withColumns({f"diff_{k}": y - F.lag(y, k).over(w) for k in lags})


def pct_change_features(df: DataFrame, keys: Sequence[str] = ("lineup",), lags: Sequence[int] = CHANGES) -> DataFrame:
    """``pct_change_k = y[t] / y[t-k] - 1`` as a fraction; NULL on a zero or missing divisor."""
    w = _ordered(keys)
    y = F.col("actual").cast("double")
    return df.withColumns({f"pct_change_{k}": F.try_divide(y, F.lag(y, k).over(w)) - F.lit(1.0) for k in lags})


def impute_features(df: DataFrame, keys: Sequence[str] = ("lineup",)) -> DataFrame:
    """Fill gaps: lags and rolling means take the whole-series mean; stds, diffs and changes take 0."""
    mean = F.avg(F.col("actual").cast("double")).over(_series(keys))
    filled = {}
    for c in df.columns:
        if c.startswith("lag_") or c.startswith("rolling_mean_"):
            filled[c] = F.coalesce(F.col(c), mean)
        elif c.startswith(("rolling_std_", "diff_", "pct_change_")):
            filled[c] = _zero_fill(F.col(c))
    return df.withColumns(filled)
