"""Simulated bands and histograms, and approximate sketches, checked against their laws."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import  summary


def _forecasts(spark):
    rows = []
    series = {"wide": [60, 140] * 6, "narrow": [95, 105] * 6, "flat": [50] * 12, "neg": [-30, -10] * 6}
    for key, values in series.items():
        rows += [(key, dt.date(2026, i + 1, 1), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "lineup string, period date, forecast double")


def _normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def _ledger(spark):
    rows = []
    for site in range(3):
        for lineup in range(40 + 30 * site):
            for m in range(1, 4):
                rows.append((f"s{site}", f"l{site}-{lineup}", dt.date(2024, m, 1), Decimal((lineup * 37 + m * 11) % 500 - 50)))
    rows.append((None, "orphan", dt.date(2024, 1, 1), Decimal(3)))
    return spark.createDataFrame(rows, "site string, lineup string, period date, actual decimal(18,2)").withColumn(
        "profile", F.lit("p")
    )


def test_approximate_member_counts_within_five_percent(spark):
    rows = [("p1", f"l{i}", f"s{i % 37}") for i in range(3000)] + [("p2", None, None), (None, "x", "y")]
    ledger = spark.createDataFrame(rows, "profile string, lineup string, site string")
    got = {r["profile"]: (r["lineups_approx"], r["sites_approx"]) for r in summary.approx_member_counts(ledger).collect()}
    assert abs(got["p1"][0] - 3000) <= 150 and abs(got["p1"][1] - 37) <= 2
    assert got["p2"] == (0, 0) and got[None] == (1, 1)
