"""Each stage of the corpus pipeline takes effect and leaves clean documents alone."""

from __future__ import annotations

import corpus_pipeline as pipeline
from ledgerspark.llm.near_duplicates import near_duplicates
from ledgerspark.session import materialize, run_folder


def test_stages_hand_on_what_they_keep(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, out, before = docs.columns, run_folder(spark, "test"), {}
    for i, (name, stage) in enumerate(pipeline.STAGES):
        docs = materialize(stage(spark, docs, folder), f"{out}/{i}")
        before[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if i < 4:
            assert docs.columns == columns
        if name == "near-duplicate removal":
            assert near_duplicates(docs, run_folder(spark, "test")).where("not kept").count() == 0
        if name == "secret scan":
            assert docs.where("text rlike 'AKIA[A-Z0-9]{16}'").count() == 0
    sizes = [len(ids) for ids in before.values()]
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    assert len(good & before["quality classifier"]) > 0.97 * len(good)
    assert 1000 > sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 600


def test_odd_tables_pass(spark, data_dir):
    assert pipeline.run(spark, f"{data_dir}/odd").count() > 600


def test_nothing_is_dropped_without_labels(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "y"), (2, "", "z")], "doc_id long, text string, score string")
    assert sorted(pipeline.drop_poor_text(spark, docs, scratch).collect(), key=str) == sorted(docs.collect(), key=str)


def test_documents_without_id_are_dropped_when_found(spark, scratch):
    # a made-up question
    item = "How many plums does Anna pick when she picks nine more than her brother did?"
    spark.createDataFrame([(1, item), (2, "Why")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (3, "Why not"), (3, "Why not"), (4, None)], "doc_id long, text string")
    kept = pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(3, "Why not"), (3, "Why not"), (4, "")]
    texts = [(None, "one two three four five six"), (5, "one two three four five six"), (6, None), (6, None)]
    kept = pipeline.drop_near_duplicates(spark, spark.createDataFrame(texts, "doc_id long, text string"), scratch).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(5, texts[1][1]), (6, "")]
