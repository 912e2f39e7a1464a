"""Corpus jobs: each reads its table from a folder, whole, and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import find_benchmark_items
from ledgerspark.llm.fill_in_middle import digest_texts, ordered_pieces
from ledgerspark.llm.near_duplicates import near_duplicates
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.page_text import extract_main_text
from ledgerspark.llm.quality import fit_quality, score_quality
from ledgerspark.llm.repeats import remove_repeats
from ledgerspark.llm.secrets import count_kind, find_secrets, spans_text
from ledgerspark.llm.token_alignment import align_documents
from ledgerspark.llm.token_files import read_token_files, write_token_files
from ledgerspark.llm.token_lengths import context_limits, length_histogram
from ledgerspark.llm.tokens import vocabulary_path
from ledgerspark.llm.vector_index import nearest_vectors
from ledgerspark.session import run_folder
from ledgerspark.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component and representative of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), run_folder(spark, "near_duplicates"))


def context_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that each context limit keeps of all documents."""
    return context_limits(length_histogram(read_table(spark, folder, "documents"), vocabulary_path()))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, places, and a digest of the places of known forms."""
    found = find_secrets(read_table(spark, folder, "documents"), run_folder(spark, "secrets"))
    base = F.col("base")
    return found.select(
        "doc_id",
        count_kind(base, "assign").alias("n_assign"),
        count_kind(base, "access").alias("n_access"),
        count_kind(base, "hex").alias("n_hex"),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one label in four is held out to measure accuracy."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_quality(documents, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path())


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from the token files written for the corpus."""
    files = write_token_files(read_table(spark, folder, "documents"), vocabulary_path(), run_folder(spark, "token_files"))
    return read_token_files(files)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0", run_folder(spark, "vector_index"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form and sections of every document as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    return digest_texts(ordered_pieces(read_table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in repeated passages, and a digest of the text without them."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), run_folder(spark, "repeats"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut by a byte-level and a piece tokenizer, with corpus-wide figures of its links."""
    names = vocabulary_path(name="byte_bpe_50k.json"), vocabulary_path(name="piece_bpe_32k.model")
    aligned = align_documents(read_table(spark, folder, "documents"), *names)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
