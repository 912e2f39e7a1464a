"""Joins where a NULL key is a member like any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL, keeping one copy of each key.

    Spark plans ``<=>`` conditions as ordinary hash or sort-merge joins, so
    the NULL-key rows are shuffled with everything else instead of being
    dropped. For right and full joins the key is taken from whichever side
    has the row.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], joined[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])
