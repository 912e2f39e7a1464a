"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes a set of word shingles; documents with equal sets form one
   class, so exact copies cost one row from here on.
2. A MinHash of `HASHES` minima per class is cut into bands. Classes that agree
   in a band are tied to the smallest of them (a star, not all pairs), and the
   connected ties form candidate clusters. A pair at the threshold similarity
   of 0.75 misses every band with a chance of 5 in a million.
3. Clusters are compared in blocks. Each member keeps the low `BITS` bits of its
   minima, packed into words; XOR and a bit count estimate the similarity,
   corrected for the chance that low bits agree by accident. Pairs within five
   standard errors of the threshold are confirmed on their full sets.
4. Confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.shingles import shingle_set
from ledgerspark.session import materialize

HASHES, ROWS, BITS = 128, 4, 4
BANDS = HASHES // ROWS
BLOCK = 256
SEED = 20240229

_RNG = np.random.default_rng(SEED)
_SCALE = _RNG.integers(0, 2**32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFT = _RNG.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
_LOWEST = np.uint64(0x1111111111111111)  # one marker bit for each BITS-wide field


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the `HASHES` permutations of 32-bit numbers."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (short[None, i : i + 1024] * _SCALE + _SHIFT).min(1), out=least)
    return least


def band_keys(least: np.ndarray) -> list[int]:
    """One signed 64-bit key for each band, different between bands."""
    bands = least.reshape(BANDS, ROWS)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63 for i, band in enumerate(bands)]


def pack(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, packed into 64-bit words.

    The minima are small numbers by nature, so they are mixed before their low
    bits are taken.
    """
    mixed = (least * np.uint32(0x9E3779B1)) >> np.uint32(15)
    low = (mixed & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=1)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature to each row of `many`."""
    differ = one ^ many
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    agree = 1 - np.bitwise_count(differ & _LOWEST).sum(1) / HASHES
    chance = 2.0**-BITS
    return (agree - chance) / (1 - chance)


def link_block(texts: list[str], first: np.ndarray, width: int, percent: int) -> np.ndarray:
    """For each text the position of a text it is linked to, directly or through others.

    `first` tells the two halves of a block pair apart; only pairs across the
    halves are compared, or all pairs where the block meets itself.
    """
    sets = [shingle_set(text, width) for text in texts]
    sizes = np.array([s.size for s in sets])
    packed = np.array([pack(minima(s)) for s in sets])
    share = percent / 100
    floor = share - 5 * np.sqrt(share * (1 - share) / HASHES) / (1 - 2.0**-BITS)
    group, alone = np.arange(len(texts)), first.all()
    for i in np.flatnonzero(first):
        near = (group != group[i]) & (estimate(packed[i], packed) >= floor)
        near &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        near &= np.arange(len(texts)) > i if alone else ~first
        others = np.flatnonzero(near)
        if others.size:
            joined = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
            starts = np.cumsum(sizes[others]) - sizes[others]
            common = np.add.reduceat((sets[i][at] == joined).astype(np.int64), starts)
            linked = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            group[np.isin(group, group[linked])] = group[i]
    return group


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition sorted by `keys`, each of them whole."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        parts = [part for _, part in batch.groupby(keys, sort=False)]
        for part in parts:
            if rest and (rest[0][keys].iloc[0] != part[keys].iloc[0]).any():
                yield pd.concat(rest)
                rest = []
            rest.append(part)
    if rest:
        yield pd.concat(rest)


def _features(documents: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, width)
                if shingles.size:
                    rows.append((shingles.size, xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(minima(shingles))))
                else:
                    rows.append((0, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    return documents.select("doc_id", "text").mapInPandas(
        sketch, "n_shingles long, set_key binary, bands array<long>, doc_id long"
    )


def _confirmed_links(documents: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between members of a cluster; at most one for each member of a block pair."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("node").alias("doc_id"),
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") <= F.col("other")).alias("first"),
    )
    keys = ["component", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, keys):
            ids = group["doc_id"].to_numpy()
            linked = link_block(group["text"].tolist(), group["first"].to_numpy(bool), width, percent)
            yield pd.DataFrame({"a": ids, "b": ids[linked]}).query("a != b")

    # cluster members grow with the corpus, so they are never broadcast
    texts = documents.select("doc_id", "text").join(pairs.hint("merge"), "doc_id")
    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "a long, b long")


def near_duplicates(documents: DataFrame, folder: str, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents, one row for each row of `documents`.

    Two documents are linked when the intersection of their shingle sets is at
    least `percent` per cent of the union. Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links) and kept (true for
    the document that stands for its component). `folder` is a fresh shared
    folder for intermediate tables.

    Columns other than doc_id and text are ignored. Null and empty texts have no
    shingles and form their own component. Repeated rows come back as often as
    they came in. Rows with the same doc_id count as one document: links of any
    of their texts hold for all. A null doc_id is linked by an equal set only,
    and is kept if no document with an id has that set.
    """
    features = materialize(_features(documents, width), f"{folder}/features")
    classes = features.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    classes = materialize(classes, f"{folder}/classes")

    own = (F.col("f.set_key") == F.col("c.set_key")) & (F.col("doc_id") == F.col("first_id"))
    banded = features.alias("f").join(classes.alias("c"), own, "left_semi").select("doc_id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    ties = banded.join(heads, "band").where("doc_id > head").select("doc_id", "head")

    clusters = connected_components(ties, f"{folder}/clusters")
    links = _confirmed_links(documents, clusters, width, percent)
    joined = connected_components(links, f"{folder}/components")

    named = classes.join(joined, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        features.join(named, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
        )
    )
