"""Tables of unknown columns: types inferred from text values, gaps and sizes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.numeric import round_half_up

NUMBER = r"^[-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?\z|^(NaN|-?Infinity)\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
#: Longer texts are compared by digest, so that counting distinct values moves few bytes.
LONG_TEXT = 64


def _fitting(value: Column) -> dict[str, Column]:
    """Types in order of preference, each with a test of whether a text is such a value."""
    return {
        "bigint": value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(NUMBER),
        "boolean": value.isin("true", "false"),
        "date": value.rlike(DATE + r"\z") & value.try_cast("date").isNotNull(),
        "timestamp": value.rlike(DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z") & value.try_cast("timestamp").isNotNull(),
        "string": F.lit(True),
    }


def profile_text_columns(text: DataFrame) -> DataFrame:
    """Type, rows, nulls, distinct values and completeness of each column of a table of texts.

    ``data_type`` is the first of bigint, double, boolean, date, timestamp and
    string that fits every value; a column without values is string. An empty text is
    a value. All columns are counted in one pass, equal values before they are
    shuffled. An empty table has a row per column with no completeness.
    """
    columns = text.columns
    cells = text.toDF(*[str(i) for i in range(len(columns))]).unpivot([], [str(i) for i in range(len(columns))], "at", "value")
    tests = _fitting(F.col("value"))
    bits = [F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests.values())]
    key = F.when(F.length("value") > LONG_TEXT, F.sha2("value", 256)).otherwise(F.col("value"))
    values = (
        cells.select("at", key.alias("key"), (F.length("value") > LONG_TEXT).alias("long"), reduce(Column.__add__, bits).alias("fits"))
        .groupBy("at", "key", "long")
        .agg(F.count(F.lit(1)).alias("n"), F.max("fits").alias("fits"))
    )
    found = values.groupBy("at").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("key").alias("distinct_count"),
        F.bit_and(F.when(F.col("key").isNotNull(), F.col("fits"))).alias("fits"),
    )
    named = text.sparkSession.createDataFrame(list(enumerate(columns)), "position int, column_name string")
    first = F.coalesce(*[F.when(F.col("fits").bitwiseAND(1 << i) > 0, name) for i, name in enumerate(tests)], F.lit("string"))
    share = F.try_divide(F.col("null_count").cast("double"), F.col("total_rows").cast("double"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("total_rows", "null_count", "distinct_count")]
    return named.join(found.withColumn("position", F.col("at").cast("int")), "position", "left").select(
        "column_name", first.alias("data_type"), *counts, round_half_up(100 * (1 - share), 2).alias("completeness_pct"), "position"
    )


def column_types(text: DataFrame) -> dict[str, str]:
    """The inferred type of each column, in the table's order."""
    rows = profile_text_columns(text).select("position", "column_name", "data_type").collect()
    return {row["column_name"]: row["data_type"] for row in sorted(rows)}


def typed_columns(text: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """A table of texts with its columns cast to the given types."""
    return text.select(*[F.col(f"`{c.replace('`', '``')}`").cast(types[c]).alias(c) for c in text.columns])
