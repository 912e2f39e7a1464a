"""Exact token counts of a corpus from a histogram of document lengths.

Encoding happens once; the histogram has one row for each length that occurs,
so it is bounded by the longest document and not by the corpus. Running sums
over it answer totals, quantiles and truncated totals for every context limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tokens import encoder


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(n_tokens, documents): how many documents have each length, end-of-text id included.

    A null or empty text has one token. Every row counts, repeated ones too.
    """

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [len(encode(text)) // 4 for text in batch["text"]]}, dtype="int64")

    return documents.select("text").mapInPandas(lengths, "n_tokens long").groupBy("n_tokens").agg(
        F.count("*").alias("documents")
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length keeps of the corpus.

    Returns n_tokens (the limit), documents (of exactly that length), longer (documents
    that are cut), share_whole (share of documents that fit, which is the quantile of the
    limit), tokens_whole (tokens of the documents that fit), tokens_kept (those plus what
    remains of the cut ones) and tokens_lost. Between two rows, tokens_kept grows by
    `longer` of the lower row for each token of the limit.
    """
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    beyond = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    sums = histogram.select(
        "n_tokens",
        "documents",
        F.coalesce(F.sum("documents").over(beyond), F.lit(0)).alias("longer"),
        F.sum("documents").over(up_to).alias("fit"),
        F.sum(F.col("n_tokens") * F.col("documents")).over(up_to).alias("tokens_whole"),
        F.coalesce(F.sum(F.col("n_tokens") * F.col("documents")).over(beyond), F.lit(0)).alias("tokens_longer"),
    )
    cut = F.col("longer") * F.col("n_tokens")
    return sums.select(
        "n_tokens",
        "documents",
        "longer",
        (F.col("fit") / (F.col("fit") + F.col("longer"))).alias("share_whole"),
        "tokens_whole",
        (F.col("tokens_whole") + cut).alias("tokens_kept"),
        (F.col("tokens_longer") - cut).alias("tokens_lost"),
    )


def tokens_at(limits: DataFrame, at: list[int]) -> DataFrame:
    """Tokens kept at any context limit, read off the rows of `context_limits`."""
    wanted = limits.sparkSession.createDataFrame([(limit,) for limit in at], "context_limit long")
    below = wanted.join(F.broadcast(limits), F.col("n_tokens") <= F.col("context_limit"), "left")
    last = below.groupBy("context_limit").agg(F.max(F.struct("n_tokens", "tokens_kept", "longer")).alias("row"))
    shortest = limits.agg(F.sum("documents").alias("all"))
    grown = F.col("row.tokens_kept") + (F.col("context_limit") - F.col("row.n_tokens")) * F.col("row.longer")
    return last.join(F.broadcast(shortest)).select(
        "context_limit", F.coalesce(grown, F.col("context_limit") * F.col("all")).alias("tokens_kept")
    )
