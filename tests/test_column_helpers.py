"""Column helpers: half-up rounding, safe ratios, percent differences, bands and labels."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerspark.functions.numeric import pct_diff, round_half_up, safe_ratio


def one(spark, expr, value, schema="x double"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, digits, expected",
    [
        (0.125, 2, 0.13),
        (1.005, 2, 1.0),  # stored as 1.00499999..., just below the tie
        (0.0625, 3, 0.063),  # 62.5 after scaling: an exact binary tie goes up
        (-0.001, 2, 0.0),
        (-2.5, 0, -2.0),
        (2.5, 0, 3.0),
        (0.12345, 4, 0.1235),
        (None, 2, None),
        (1e300, 2, 1e300),
    ],
)
def test_round_half_up(spark, value, digits, expected):
    from pyspark.sql import functions as F

    assert one(spark, round_half_up(F.col("x"), digits), value) == expected


def test_ratios_never_raise(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, 4.0), (None, 2.0), (5.0, None)], "a double, b double")
    rows = df.select(safe_ratio("a", "b").alias("r"), pct_diff("a", "b").alias("p")).collect()
    assert [r["r"] for r in rows] == [None, 2.5, None, None]
    assert [r["p"] for r in rows] == [0.0, 150.0, None, None]
