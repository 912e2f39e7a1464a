"""Jobs: each reads the ledger tables from a folder and composes operators.

Every job takes ``(spark, folder)``; jobs that write results take an
optional ``out_dir`` and otherwise write to a fresh folder under the
session's ``spark.checkpoint.dir``.
"""
