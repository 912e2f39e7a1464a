"""Readers and writers: Parquet tables, ledger CSV files and result exports."""
from ledgerspark.sources.tables import read_table

__all__ = [
    "read_table",
]
