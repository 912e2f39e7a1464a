"""Every job that has reference SQL returns the same rows as that SQL in DuckDB.

The SQL constants live beside the jobs (``NAME_SQL`` in the ``*_sql``
modules of ``ledgerspark.plans``); each names the job it checks. The jobs run
over the small table folder and over the folder of odd rows (nulls, repeated
lines, repeated keys).
"""

from __future__ import annotations

import pytest

from ledgerspark.plans import explain_jobs, exports, forecasting, ledger_jobs, outlook_jobs, risk_jobs, variance_jobs, whatif_jobs
from ledgerspark.plans.reference_sql import oracle_queries
from tests.compare import diff_rows, duckdb_rows

JOB_MODULES = (ledger_jobs, forecasting, variance_jobs, risk_jobs, whatif_jobs, outlook_jobs, explain_jobs, exports)
SQL = oracle_queries()


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def test_every_sql_names_a_job():
    for name in SQL:
        assert callable(job(name)), name


def _check(spark, folder: str, name: str):
    df = job(name)(spark, folder)
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(SQL))
def test_small_tables(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


ODD_ROW_JOBS = [
    "ingest_actuals",
    "quarantined_actuals",
    "load_quality_by_file",
    "merge_restated_actuals",
    "monthly_series",
    "ingest_plans",
    "attach_dimensions",
    "latest_forecasts",
    "current_bases",
    "hierarchy_report",
    "spend_distribution",
    "training_features",
    "future_features",
    "variance_detail",
    "spend_anomalies",
    "year_end_outlook",
    "actuals_known_at_run",
    "scenario_impact",
    "stress_impact",
    "budget_gap_explained",
    "spend_change_explained",
    "seasonal_patterns",
    "site_correlations",
]


@pytest.mark.parametrize("name", ODD_ROW_JOBS)
def test_odd_rows(spark, data_dir, name):
    _check(spark, f"{data_dir}/odd", name)
