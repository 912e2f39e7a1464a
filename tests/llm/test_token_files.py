"""Exact round trips of token files."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import token_files
from ledgerspark.llm.token_files import BLOCK, TokenFile, decode_block, encode_block, read_token_files, write_file, write_token_files
from ledgerspark.llm.tokens import vocabulary_path
from ledgerspark.session import run_folder


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 60), st.integers(0, 2**32 - 1)), min_size=1, max_size=300))
def test_any_block_comes_back(values):
    ids = np.array(values, "<u4")
    assert decode_block(encode_block(ids), ids.size).tolist() == values


def test_ranges_across_blocks(tmp_path):
    ids = np.random.default_rng(1).zipf(1.3, 3 * BLOCK + 17).clip(max=49_407).astype("<u4")
    path = (tmp_path / "x" / "a.pfor").as_uri()
    write_file(path, iter([(7, ids[:10].tobytes()), (None, ids[10:].tobytes())]))
    file = TokenFile(path)
    assert file.size == ids.size and file.documents["length"].tolist() == [10, ids.size - 10]
    for a, b in [(0, ids.size), (0, 0), (5, 6), (BLOCK - 1, BLOCK + 1), (BLOCK, 2 * BLOCK), (3 * BLOCK, ids.size)]:
        assert file.read(a, b).tolist() == ids[a:b].tolist()


def test_documents_in_order(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(None, "no id"), (10**9, None), (-5, "")], docs.schema)).repartition(5)
    tokenizer = Tokenizer.from_file(vocabulary_path())
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    expected, start = [], 0
    for r in rows:
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((r.doc_id, start, ids.size, zlib.crc32(ids.tobytes())))
        start += ids.size
    found = read_token_files(write_token_files(docs, vocabulary_path(), run_folder(spark, "test"))).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_empty_table_and_foreign_file(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, vocabulary_path(), run_folder(spark, "test"))).collect() == []
    (tmp_path / "other").write_bytes(b"x" * 100)
    with pytest.raises(ValueError):
        TokenFile((tmp_path / "other").as_uri())


def test_files_are_read_by_many_tasks(spark):
    rows = spark.range(400).selectExpr("id as doc_id", "concat('word ', id) as text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        files = token_files.write_token_files(rows, vocabulary_path(), run_folder(spark, "test"))
        found = token_files.read_token_files(files).withColumn("task", F.spark_partition_id())
        assert files.count() == 40 and found.select("task").distinct().count() > 20
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_names_for_object_stores(scheme, monkeypatch):
    asked = []
    monkeypatch.setattr(token_files.fs, "FileSystem", type("Store", (), {"from_uri": asked.append}))
    token_files.file_system(f"{scheme}://bucket/s3a://x")
    assert asked == ["s3://bucket/s3a://x"]
