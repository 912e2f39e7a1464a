"""Results stay whole for wide tables, many parameters and near-equal names; edge values of text columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerspark.functions.parsing import parse_date, parse_period
from ledgerspark.operators import currency, summary
from ledgerspark.plans import inputs, ledger_jobs

BASES = "lineup string, revenue_base double, cost_base double"


def test_pivot_has_every_profile(spark, data_dir):
    folder = f"{data_dir}/odd"
    wide = ledger_jobs.spend_pivot(spark, folder)
    total = inputs.current_ledger(spark, folder).agg(F.sum("actual")).first()[0]
    assert sum(sum(r[1:]) for r in wide.collect()) == total


def test_pivot_names_that_differ_in_case(spark):
    month = dt.date(2024, 1, 1)
    rows = [(month, m, Decimal(v)) for v, m in enumerate(["Ops", "ops", None, "a.b`c", "period"], 1)]
    ledger = spark.createDataFrame(rows, "period date, profile string, actual decimal(18,2)")
    assert summary.spend_pivot(ledger, "profile").first().asDict() == {
        "period": month, "Ops": 1, "ops (2)": 2, "(none)": 3, "a.b`c": 4, "period (2)": 5,
    }


def test_trailing_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("01-05-2024\n",), ("2024-05-01\n",), ("01-05-2024",)], "t string")
    assert [r[0] for r in rows.select(parse_date("t")).collect()] == [None, None, dt.date(2024, 5, 1)]
    assert [r[0] for r in rows.select(parse_period("t")).collect()] == [None, None, dt.date(2024, 5, 1)]


SPEND = "lineup string, period date, currency string, actual decimal(28,2)"
RATES = "currency string, rate_date date, published_at timestamp, gbp_per_unit double"


def test_reporting_currency_takes_the_last_rate_of_the_month(spark):
    month, day = dt.date(2024, 2, 1), dt.datetime(2024, 3, 9)
    spend = [("a", month, "GBP", 100), ("a", month, "EUR", 200), ("b", month, "XXX", 5), ("b", month, None, 5), (None, month, "EUR", None)]
    rates = [
        ("EUR", dt.date(2024, 1, 5), day, 0.5),
        ("EUR", dt.date(2024, 2, 28), day, 0.8),
        ("EUR", dt.date(2024, 2, 28), day + dt.timedelta(1), 0.85),
        ("EUR", dt.date(2024, 2, 29), day, None),
        ("EUR", dt.date(2024, 3, 1), day, 9.0),
    ]
    spend = spark.createDataFrame([(a, b, c, None if d is None else Decimal(d)) for a, b, c, d in spend], SPEND)
    found = currency.in_reporting_currency(spend, spark.createDataFrame(rates, RATES)).collect()
    rows = {r.lineup: (r.spend_gbp, r.unconverted) for r in found}
    assert rows == {"a": (pytest.approx(270.0), 0), "b": (None, 2), None: (None, 0)}


def test_currency_spelling_changes_nothing(spark, data_dir):
    clean = inputs.clean_actuals(spark, f"{data_dir}/odd").cache()
    spelled = clean.withColumn("token", F.concat(F.lit(" "), F.lower("token"), F.lit("  ")))
    assert currency.spend_by_currency(clean).exceptAll(currency.spend_by_currency(spelled)).count() == 0
    clean.unpersist()
