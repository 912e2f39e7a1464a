"""Reading the ledger's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ledger_actuals",
    "ledger_plans",
    "saved_forecasts",
    "series_bases",
    "scenario_params",
    "stress_params",
    "exchange_rates",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (one Parquet file or directory per table).

    Parquet keeps filters and projections pushed into the scan, so callers
    select and filter freely without reading unused columns.
    """
    return spark.read.parquet(table_path(folder, name))
