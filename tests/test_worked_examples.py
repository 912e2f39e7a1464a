"""Small hand-worked examples for features, variance, risk and what-if tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.operators import features as feat


def month(i: int) -> dt.date:
    """The first day of the i-th month after January 2020 (0-based)."""
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def observed(spark, series: dict[str, list[float]]):
    rows = [(k, month(i), Decimal(str(v))) for k, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "lineup string, period date, actual decimal(18,2)")


def by_period(df, *cols):
    return [tuple(r) for r in df.orderBy("period").select(*cols).collect()]


def test_training_features_fill_and_windows(spark):
    df = feat.training_features(observed(spark, {"a": [10, 20, 40, 30]}))
    got = by_period(df, "lag_1", "rolling_mean_3", "rolling_std_3", "diff_2", "pct_change_1", "pct_change_3")
    expected = [
        (25, 10, 0, 0, 0, 0),
        (10, 15, 7.0711, 0, 1, 0),
        (20, 23.3333, 15.2753, 30, 1, 0),
        (40, 30, 10, 10, -0.25, 2),
    ]
    for g, e in zip(got, expected):
        assert g == pytest.approx(e, abs=1e-4)


def test_training_features_calendar_and_trend(spark):
    df = feat.training_features(observed(spark, {"a": [1, 2, 3]}))
    row = df.orderBy("period").collect()[2]
    assert row["time_index"] == 2 and row["month"] == 3 and row["quarter"] == 1 and row["year"] == 2020
    assert row["trend_squared"] == 4 and row["month_trend"] == 6 and row["quarter_trend"] == 2
    assert row["day_of_year"] == 61  # 2020 is a leap year


def test_causal_features_ignore_the_current_and_later_rows(spark):
    base = {"a": [10, 20, 40, 30, 50, 70]}
    changed = {"a": [10, 20, 40, 999, 50, 70]}
    cols = [c for c in feat.FEATURES]
    a = by_period(feat.training_features(observed(spark, base), causal=True), *cols)
    b = by_period(feat.training_features(observed(spark, changed), causal=True), *cols)
    # rows up to and including the changed one keep every feature
    assert a[:4] == b[:4]
    assert a[4] != b[4]


def test_split_keeps_last_fifth_for_holdout(spark):
    split = feat.chronological_split(feat.training_features(observed(spark, {"a": list(range(10, 160, 10))})))
    roles = [r["role"] for r in split.orderBy("period").collect()]
    assert roles == ["train"] * 12 + ["holdout"] * 3


def test_short_series_are_not_eligible(spark):
    obs = observed(spark, {"long": list(range(15)), "short": list(range(14))})
    assert [r["lineup"] for r in feat.eligible_series(obs).collect()] == ["long"]


def test_future_features_are_frozen_at_the_last_observation(spark):
    obs = observed(spark, {"a": list(range(10, 160, 10))})
    fut = feat.future_features(obs, feat.eligible_series(obs)).orderBy("period").collect()
    assert len(fut) == 12
    assert [r["time_index"] for r in fut] == list(range(15, 27))
    assert fut[0]["period"] == month(15)
    first = fut[0]
    expected = {
        "lag_1": 150, "lag_2": 140, "lag_3": 130, "lag_6": 100, "lag_12": 40,
        "rolling_mean_3": 140, "rolling_mean_6": 95,
        "rolling_std_3": 8.1650, "rolling_std_6": 34.5205,
        "diff_1": 10, "diff_2": 10, "pct_change_1": 0.0714, "pct_change_3": 0.1538,
    }
    for name, value in expected.items():
        assert all(r[name] == pytest.approx(value, abs=1e-4) for r in fut), name
    assert first["month"] == 4 and first["year"] == 2021


def test_future_calendar_follows_each_series_own_end(spark):
    obs = observed(spark, {"a": list(range(15)), "b": list(range(16))})
    cal = feat.future_calendar(feat.eligible_series(obs))
    firsts = {r["lineup"]: r["first"] for r in cal.groupBy("lineup").agg({"period": "min"}).toDF("lineup", "first").collect()}
    assert firsts == {"a": month(15), "b": month(16)}


def _forecasts(spark, values, horizon_months=None):
    rows = [("s", month(i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "lineup string, period date, forecast double")


def bases(spark, revenue=1_000_000, cost=500_000):
    return spark.createDataFrame(
        [("s", Decimal(revenue), Decimal(cost))], "lineup string, revenue_base decimal(18,2), cost_base decimal(18,2)"
    )
