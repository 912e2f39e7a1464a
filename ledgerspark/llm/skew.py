"""Joins with counted keys, where a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that may be broadcast: those holding more than this part of all rows, so never more than this many.
FREQUENT = 1000


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of `rows` with `groups`, which holds each key once.

    Column `size` of `groups` says how many rows have the key. Frequent keys are
    joined where their rows are, all others by a shuffle in which no key is
    large. `groups` is read three times, so pass a stored table. Null keys match
    nothing.
    """
    limit = (groups.agg(F.sum(size)).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(groups.where(F.col(size) > limit))
    others = rows.join(frequent.select(keys), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(others.join(groups.where(F.col(size) <= limit), keys))
