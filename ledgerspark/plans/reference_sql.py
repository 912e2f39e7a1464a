"""Index of the reference SQL: query name -> DuckDB SQL over the raw tables."""

from __future__ import annotations

from ledgerspark.plans import analysis_sql, explain_sql, ledger_sql, outlook_sql


def oracle_queries() -> dict[str, str]:
    """Every ``NAME_SQL`` constant of the reference SQL modules, keyed by query name."""
    out: dict[str, str] = {}
    for module in (ledger_sql, analysis_sql, outlook_sql, explain_sql):
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str) and not attr.endswith("_EXACT_SQL"):
                out[attr[: -len("_SQL")].lower()] = value
    return out
