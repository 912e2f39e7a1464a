"""Export bundles hold the same rows as the jobs they are built from."""

from __future__ import annotations

from ledgerspark.plans import exports, forecasting, ledger_jobs, risk_jobs, variance_jobs, whatif_jobs
from tests.compare import diff_rows


JOBS = (forecasting, ledger_jobs, risk_jobs, variance_jobs, whatif_jobs)


def test_results_bundle_holds_the_rows_of_the_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    manifest = exports.results_bundle_export(spark, folder).collect()
    assert {"timeline", "forecast_future", "model_scorecard", "forecast_bands", "dataset_summary"} <= {r.table_name for r in manifest}
    for table in manifest:
        if table.table_name == "timeline":
            continue  # its job, build_timeline, writes files of its own and is tested elsewhere
        job = next(getattr(module, table.table_name) for module in JOBS if hasattr(module, table.table_name))
        expected = job(spark, folder)
        exported = spark.read.schema(expected.schema).json(table.path)
        problems = diff_rows([tuple(r) for r in exported.collect()], [tuple(r) for r in expected.collect()])
        assert not problems, (table.table_name, problems)
        assert table.rows == exported.count()


def test_report_bundle_matches_the_jobs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    manifest = {r["table_name"]: r["rows"] for r in exports.hierarchy_report_bundle(spark, folder).collect()}
    assert manifest == {
        "hierarchy_report": ledger_jobs.hierarchy_report(spark, folder).count(),
        "dataset_summary": 1,
        "growth_rate": ledger_jobs.growth_rate(spark, folder).count(),
        "seasonal_baseline": variance_jobs.seasonal_baseline(spark, folder).count(),
    }


def test_kpi_export_writes_the_kpis_as_text(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r["metric"]: r["value"] for r in ledger_jobs.kpi_export(spark, folder).collect()}
    (kpis,) = ledger_jobs.ledger_kpis(spark, folder).collect()
    assert rows["Total Records"] == str(kpis["record_count"])
    assert rows["Number of Lineups"] == str(kpis["lineup_count"])
    assert rows["Number of Sites"] == str(kpis["site_count"])
    assert rows["Total Spending"].startswith("$") and len(rows) == 5
