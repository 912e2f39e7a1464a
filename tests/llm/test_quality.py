"""Held-out accuracy of the quality score, and odd inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.llm.quality import fit_quality, score_quality


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model).join(labels.where(held_out), "doc_id").toPandas()
    good = scored["quality"] == 1
    assert (scored["predicted"] == scored["quality"]).mean() > 0.96
    assert scored["predicted"][good].mean() > 0.97
    better = scored["score"][good].to_numpy()[:, None] > scored["score"][~good].to_numpy()
    assert np.mean(better) > 0.96


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, 2.0), (None, "", 1.0), (3, "word " * 100_000, None), (3, "a", 0.0), (3, "a", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    schema = "doc_id long, quality int"
    none = fit_quality(docs, spark.createDataFrame([(1, None)], schema))
    assert {(r.score, r.predicted) for r in score_quality(docs, none).collect()} == {(0.5, 0)}
    few = fit_quality(docs, spark.createDataFrame([(1, 1), (3, 0), (None, 1)], schema))
    found = score_quality(docs, few).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert score_quality(docs.limit(0), few).collect() == []
