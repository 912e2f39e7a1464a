"""Files that jobs write, read back and recomputed from their inputs."""

from __future__ import annotations

import pytest
from ledgerspark.plans import risk_jobs
from ledgerspark.schema import FEATURES
from tests.compare import diff_rows


def test_risk_report_files(spark, data_dir, scratch):
    folder, out = f"{data_dir}/sf0.001", f"{scratch}/run"
    report = risk_jobs.risk_report(spark, folder, out).collect()
    histogram = spark.read.parquet(f"{out}/histogram")
    expected = risk_jobs.forecast_histogram(spark, folder)
    assert not diff_rows([tuple(r) for r in histogram.collect()], [tuple(r) for r in expected.collect()])
    ranges = {r["lineup"]: (r["low"], r["high"]) for r in histogram.groupBy("lineup").agg({"bin_low": "min", "bin_high": "max"}).toDF("lineup", "low", "high").collect()}
    assert ranges.keys() == {r["lineup"] for r in report}
    for r in report:
        assert ranges[r["lineup"]] == pytest.approx((r["min_total"], r["max_total"]))
        assert r["min_total"] <= r["lower"] <= r["upper"] <= r["max_total"]
