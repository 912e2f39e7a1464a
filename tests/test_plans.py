"""Shape of the physical plans: shuffles, pushed filters, pruned columns, Python only for the forest."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerspark.operators import features as feat
from ledgerspark.operators import currency, ingest, ledger, summary
from ledgerspark.plans import ledger_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _observed(spark):
    rows = [(f"l{k}", dt.date(2020 + i // 12, i % 12 + 1, 1), Decimal(i + k)) for k in range(3) for i in range(20)]
    return spark.createDataFrame(rows, "lineup string, period date, actual decimal(18,2)")


def test_all_feature_windows_share_one_shuffle(spark):
    text = plan(feat.training_features(_observed(spark)))
    assert text.count("Exchange hashpartitioning") == 1
    assert not any(node in text for node in PYTHON_NODES)


def test_current_ledger_combines_before_every_shuffle(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/ledger_actuals.parquet")
    text = plan(ledger.merge_restated_actuals(ingest.ingest_actuals(raw)))
    # de-duplication, per-file sums and the winner pick share one shuffle of the lines
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_first" in text and "partial_sum" in text and "partial_max_by" in text


def test_monthly_spend_shuffles_ledger_lines_once(spark, data_dir):
    clean = ingest.ingest_actuals(spark.read.parquet(f"{data_dir}/sf0.001/ledger_actuals.parquet"))
    for spend in (ledger.monthly_series(ledger.merge_restated_actuals(clean)), currency.spend_by_currency(clean)):
        assert plan(spend).count("Exchange hashpartitioning") == 1


def test_converted_spend_merges_the_ledger_once(spark, data_dir):
    converted = ledger_jobs.reporting_currency_spend(spark, f"{data_dir}/sf0.001")
    assert not any("ledger_actuals" in file for file in converted.inputFiles())


def test_member_statistics_read_only_needed_columns(spark, scratch):
    path = os.path.join(scratch, "ledger")
    rows = [("p", "s", "l", "x", dt.date(2024, 1, 1), Decimal(1))]
    spark.createDataFrame(rows, "profile string, site string, lineup string, body string, period date, actual decimal(18,2)").write.parquet(path)
    text = plan(summary.hierarchy_stats(spark.read.parquet(path), "site"))
    assert "body" not in text.split("ReadSchema:")[1].split("\n")[0]
