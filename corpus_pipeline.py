"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and works on all documents that the stage
before it kept; `folder` holds the labels and the benchmark. All stages but the last
return the columns of documents. `run` writes every stage as Parquet under the
shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import find_benchmark_items
from ledgerspark.llm.near_duplicates import near_duplicates
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.quality import fit_quality, score_quality
from ledgerspark.llm.secrets import find_secrets, redact
from ledgerspark.llm.tokens import vocabulary_path
from ledgerspark.session import materialize, run_folder
from ledgerspark.sources.tables import read_table


#: A benchmark item of fewer words is too common a phrase to cost a document its place.
LEAST_LEAK = 4


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality score accepts; all of them where nothing is labelled both good and bad.

    Null and empty texts are scored like any other.
    """
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns) if model.weights else docs


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`docs` without the documents that `found` lists by doc_id; a null id is an id."""
    found = found.select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found"]), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Null and empty texts resemble nothing and stay. Of rows with the same doc_id and text one
    stays. Rows without doc_id go together, where one of them copies a document that has an id.
    """
    groups = near_duplicates(docs, run_folder(spark, "near_duplicates"))
    once = docs.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")
    return _without(once, groups.where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of `LEAST_LEAK` words or more, verbatim or with other values.

    Null and empty texts hold none. Rows that share a doc_id, or have none, go together.
    """
    leaks = find_benchmark_items(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, leaks.where(F.col("matched_words") >= LEAST_LEAK))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, repeated rows included, with a marker in place of each secret; null texts stay null."""
    found = find_secrets(docs, run_folder(spark, "secrets"), keep_documents=True)
    clean = found.select("document.*", redact(F.col("document.text"), F.col("spans")).alias("_clean"))
    clean = clean.withColumn("text", F.col("_clean")).drop("_clean")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all pieces of all documents in sequences of 2048 tokens; a null or empty text is one end-of-text id."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in `folder`."""
    docs, out = read_table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, folder), f"{out}/stage_{number}")
    return docs
