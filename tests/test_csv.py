"""CSV files keep every text, for this library and for other programs, and columns are typed by their values."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from ledgerspark.operators.explore import profile_text_columns
from ledgerspark.plans.variance_jobs import build_timeline, timeline_csv_exchange
from ledgerspark.session import run_folder

# made up for the test: texts that careless CSV code breaks
AWKWARD = ['say ""hi"", all', "two\nlines", "a\r\nb", "back\\slash\\", '\\"', " lead", "trail ", "", None, '"', "a,b", "漢字  x", "null"]


@pytest.mark.parametrize(
    "values, kind",
    [
        (["1", "2"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1", ""], "string"),
        (["2023-02-29"], "string"),
        (["2024-02-29", None], "date"),
        (["True"], "string"),
        (["+1"], "double"),
        (["1\n"], "string"),
        ([None], "string"),
    ],
)
def test_first_type_that_fits_every_value(spark, values, kind):
    (row,) = profile_text_columns(spark.createDataFrame([(v,) for v in values], "v string")).collect()
    assert (row.data_type, row.total_rows, row.null_count) == (kind, len(values), values.count(None))


def test_profile_of_an_empty_table(spark):
    rows = profile_text_columns(spark.createDataFrame([], "a string, b string")).drop("position").collect()
    assert sorted(map(tuple, rows)) == [("a", "string", 0, 0, 0, None), ("b", "string", 0, 0, 0, None)]


def test_long_texts_count_as_distinct_values(spark):
    texts = ["x" * 100, "x" * 100, "x" * 101, "short", None]
    (row,) = profile_text_columns(spark.createDataFrame([(t,) for t in texts], "t string")).collect()
    assert (row.distinct_count, row.completeness_pct) == (3, 80.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exchanged_timeline_equals_the_timeline(spark, data_dir, folder):
    out = run_folder(spark, "test")
    found = timeline_csv_exchange(spark, f"{data_dir}/{folder}", out)
    wanted = build_timeline(spark, f"{data_dir}/{folder}").drop("row_type").select(found.columns)
    assert found.dtypes == wanted.dtypes and found.count() > 0
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
