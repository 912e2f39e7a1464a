"""CSV sources and sinks round trip; frame helpers and feature steps behave as documented.

The CSV text below is made up for the tests, including its dirty lines.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from ledgerspark.operators import features as feat
from ledgerspark.operators import summary

DIRTY_CSV = """Profile,Line_Item,Budget Unit,Token,Body,Site,Lineup,Institutions,DATE,Actual
Group,Fees,Unit A,GBP,Body,North,L1,Inst,01-01-2024,"2,345.50"
Group,Fees,Unit A,GBP,Body,North,L1,Inst,1-2-2024,100
Group,Fees,Unit A,GBP,Body,North,L2,Inst,2024-03-01,7.5
Group,Fees,Unit A,GBP,Body,North,L2,Inst,31-02-2024,9
,,,,,,,,,
,,,,,,,,,
"""


@pytest.fixture()
def dirty_csv(scratch):
    path = os.path.join(scratch, "actuals file.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    return path


def _timeline(spark):
    return spark.createDataFrame(
        [
            ("L1", dt.date(2024, 2, 1), "actual", Decimal("5.00"), None, None),
            ("L1", dt.date(2024, 1, 1), "actual", Decimal("4.00"), None, None),
            ("L1", dt.date(2024, 3, 1), "forecast", None, Decimal("6.00"), 6.5),
        ],
        "lineup string, period date, row_type string, actual decimal(28,2), plan decimal(18,2), forecast double",
    )


def test_feature_steps_compose_to_training_features(spark):
    values = [10, 20, 0, 40, 30, 35, 50, 45, 60, 55, 70, 65, 80, 75]
    obs = spark.createDataFrame(
        [("a", dt.date(2020 + i // 12, i % 12 + 1, 1), Decimal(v)) for i, v in enumerate(values)]
        + [("b", dt.date(2021, 1, 1), Decimal(5))],
        "lineup string, period date, actual decimal(18,2)",
    )
    steps = feat.impute_features(
        feat.pct_change_features(feat.diff_features(feat.rolling_std(feat.rolling_mean(feat.lag_features(obs)))))
    )
    cols = [c for c in feat.FEATURES if c.startswith(("lag_", "rolling_", "diff_", "pct_change_"))]
    got = {(r["lineup"], r["period"]): tuple(r[c] for c in cols) for r in steps.collect()}
    want = {(r["lineup"], r["period"]): tuple(r[c] for c in cols) for r in feat.training_features(obs).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_month_extremes_and_share(spark):
    ledger = spark.createDataFrame(
        [("s1", dt.date(2024, 1, 1), Decimal("10")), ("s2", dt.date(2024, 1, 1), Decimal("30")), ("s1", dt.date(2024, 2, 1), Decimal("60"))],
        "site string, period date, actual decimal(18,2)",
    )
    (ext,) = summary.month_extremes(ledger).collect()
    assert (ext["max_period"], ext["min_period"]) == (dt.date(2024, 2, 1), dt.date(2024, 1, 1))
    shares = {r["site"]: r["share_pct"] for r in summary.spend_share(ledger, "site").collect()}
    assert shares == {"s1": 70.0, "s2": 30.0}
