"""Outlook jobs by worked examples, and CSV import by a round trip of awkward text.

All ledger rows and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerspark.plans import forecasting, ledger_jobs, outlook_jobs


def months(values, lineup="a"):
    return [(lineup, dt.date(2022 + i // 12, i % 12 + 1, 1), Decimal(v)) for i, v in enumerate(values)]


def test_outlook_of_one_series_agrees_with_the_jobs_over_all(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lineup = forecasting.eligible_series(spark, folder).where("lineup is not null").orderBy("lineup").first().lineup
    rows = outlook_jobs.series_outlook(spark, folder, lineup).collect()
    every = forecasting.forecast_future(spark, folder).where(f"lineup = '{lineup}'").collect()
    assert {r.period: r.forecast for r in rows} == {r.period: r.forecast for r in every} and len(rows) == 12
    assert len({(r.total, r.spread, r.volatility, r.risk_level) for r in rows}) == 1
    assert rows[0].total == pytest.approx(sum(r.forecast for r in rows))
    assert outlook_jobs.series_outlook(spark, folder, "no such lineup").count() == 0


AWKWARD = ['say "no"', "back\\slash", "a,b", "two\nlines", "cr\r\nlf", "  padded  ", "", None, "žluťoučký 東京", '"', "\\"]


def test_csv_import_keeps_text_exactly(spark, scratch):
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    record = lambda v, date="01-05-2024", amount="1,234.5": ",".join([quote(v), *[""] * 7, quote(date), quote(amount)])
    lines = ["Profile,Line_Item,Budget Unit,Token,Body,Site,Lineup,Institutions,DATE,Actual"]
    lines += [record(v) for v in AWKWARD] + [record("twice")] * 2 + ["," * 9, record("bad", "31-02-2024"), record("bad", amount="x")]
    with open(f"{scratch}/ledger.csv", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")
    rows = ledger_jobs.import_ledger_csv(spark, f"{scratch}/ledger.csv", f"{scratch}/out").collect()
    assert sorted([r.profile for r in rows], key=repr) == sorted([*AWKWARD, "twice", "twice"], key=repr)
    assert {(r.period, r.actual, r.site) for r in rows} == {(dt.date(2024, 5, 1), Decimal("1234.50"), None)}
    aside = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r.reason for r in aside) == ["bad_amount", "bad_date"]
