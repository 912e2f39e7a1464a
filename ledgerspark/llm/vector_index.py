"""Nearest vectors by cosine with an inverted multi-index.

Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Unit vectors are cut
in two halves, each quantised by its own codebook; a pair of centroids is a
cell. A search takes the cells in order of their summed distance to the query,
from a heap, until it has seen a given share of the entries, and ranks those by
their exact cosine.

The codebooks are fitted on a bounded sample; every vector is indexed. The index
is a table of entries with their cells. It is cut into shards of neighbouring
cells; each entry goes to one shard, and a query only to those shards that hold
a cell it visits. A task keeps one shard in memory while its queries stream by.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize

CENTROIDS = 32
SAMPLE = 10_000
VISIT = 0.65
#: Entries of a shard (at most about twice as many), and queries compared with them at a time.
SHARD, QUERIES = 10_000, 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centroid."""
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def fit_codebook(points: np.ndarray, size: int = CENTROIDS, steps: int = 15, seed: int = 7) -> np.ndarray:
    """k-means centroids of the points; fewer where there are fewer different points."""
    different = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(different)[:size]
    for _ in range(steps):
        nearest = distances(points, centroids).argmin(1)
        count = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Positions of cells in `sizes`, row by row, by growing sum of `left` and `right` distance until they hold `enough` entries."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    cell = (a[:, None] * len(b) + b).tolist()
    left, right, sizes = left[a].tolist(), right[b].tolist(), sizes[np.ix_(a, b)].tolist()
    heap, seen, cells = [(left[0] + right[0], 0, 0)], 0, []
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        if sizes[i][j]:
            cells.append(cell[i][j])
            seen += sizes[i][j]
        # each pair is reached from one neighbour only, so none enters the heap twice
        if j + 1 < len(right):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))
    return cells


def cells_of(points: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell of each unit vector: the nearest centroids of its two halves as one number."""
    half = books[0].shape[1]
    first, second = distances(points[:, :half], books[0]).argmin(1), distances(points[:, half:], books[1]).argmin(1)
    return first * len(books[1]) + second


def shards_of_cells(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last shard of each cell; small neighbours share a shard, and a large cell has several."""
    ends = np.cumsum(sizes)
    first = (ends - sizes) // SHARD
    return first, np.maximum(first, (ends - 1) // SHARD)


def search_shard(
    queries: np.ndarray, visited: np.ndarray, entries: np.ndarray, cells: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and cosines of its `k` nearest entries in the cells it visits; ties go to the first.

    `visited` has a row of flags, one for each cell, for every query.
    """
    cosines = np.where(visited[:, cells], unit(queries) @ unit(entries).T, -np.inf)
    for query, cosine in zip(queries, cosines, strict=True):
        least = np.partition(cosine, -k)[-k] if cosine.size > k else -np.inf
        near = np.flatnonzero((cosine >= least - 1e-9) & (cosine > -np.inf))
        # once more on the original vectors, each by the same additions in the same order
        norms = np.sqrt((entries[near] ** 2).sum(1)) * np.sqrt((query**2).sum())
        cosine = (entries[near] * query).sum(1) / norms
        best = np.argsort(-cosine, kind="stable")[:k]
        yield near[best], cosine[best]


def nearest_vectors(
    vectors: DataFrame, is_query: str, folder: str, k: int = 5, visit: float = VISIT, sample: int = SAMPLE
) -> DataFrame:
    """The `k` nearest other vectors of each vector for which `is_query` holds.

    `vectors` has vec_id and embedding; `is_query` is an SQL condition on them. Returns
    query_id, rank (from 1), vec_id and score, the cosine in double precision; equal scores
    go to the smaller vec_id. `visit` is the share of entries that a search ranks exactly: it
    trades time for recall, and 1 makes the search exact. `folder` is a fresh shared folder for the index.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    those whose length differs from the most common one in the sample. Equal vectors are
    one entry with its smallest ids, so a vector that very many rows share costs one
    comparison. Repeated rows count once; rows without vec_id are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    fit = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    fit = fit.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    some = [r.embedding for r in fit.select("embedding").orderBy(F.xxhash64("vec_id")).limit(sample).collect()]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not some:
        return empty
    lengths = [len(x) for x in some]
    size = max(sorted(set(lengths)), key=lengths.count)
    points = unit(np.array([x for x in some if len(x) == size]))
    half = (size + 1) // 2
    books = fit_codebook(points[:, :half]), fit_codebook(points[:, half:])
    fit = fit.where(F.size("embedding") == size).distinct()

    # a query drops at most its own id, so k + 1 ids stand for all that share a vector
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    entries = fit.withColumn("place", place).where(F.col("place") <= k + 1)
    entries = entries.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asked = fit.where(is_query)
    queries = asked.groupBy("embedding").agg(F.min("vec_id").alias("asker"))

    def place_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=cells_of(unit(np.stack(batch["embedding"])), books)) if len(batch) else batch.assign(cell=0)

    index = entries.mapInPandas(place_entries, "embedding array<double>, ids array<long>, cell int")
    index = materialize(index, f"{folder}/index")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for r in index.groupBy("cell").count().collect():  # at most CENTROIDS * CENTROIDS rows
        sizes[r["cell"]] = r["count"]
    first, last = shards_of_cells(sizes)
    enough = max(k + 1, int(np.ceil(visit * sizes.sum())))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grid = sizes.reshape(len(books[0]), len(books[1]))
        for batch in batches:
            rows = []
            for asker, embedding in zip(batch["asker"], batch["embedding"], strict=True):
                point = unit(embedding[None])
                left, right = distances(point[:, :half], books[0])[0], distances(point[:, half:], books[1])[0]
                cells = np.sort(nearest_cells(left, right, grid, enough))
                for shard in np.unique(np.concatenate([np.arange(first[c], last[c] + 1) for c in cells])):
                    here = cells[(first[cells] <= shard) & (shard <= last[cells])]
                    rows.append((shard, asker, embedding, here))
            yield pd.DataFrame(rows, columns=["shard", "asker", "embedding", "cells"])

    routed = queries.mapInPandas(route, "shard int, asker long, embedding array<double>, cells array<int>")
    ends = [F.array(*map(F.lit, x.tolist()))[F.col("cell")] for x in (first, last)]
    shard = ends[0] + F.pmod(F.xxhash64("embedding"), ends[1] - ends[0] + 1)
    stored = index.select(shard.cast("int").alias("shard"), "embedding", "ids", F.array("cell").alias("cells"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, kept, entries = None, [], None
        for batch in batches:
            for shard, rows in batch.groupby("shard"):
                if shard != at:
                    at, kept, entries = shard, [], None
                asks = rows["asker"].notna()
                if not asks.all():  # entries stand before the queries of their shard
                    kept.append(rows[~asks])
                for start in range(0, asks.sum(), QUERIES):
                    if entries is None:
                        table = pd.concat(kept)
                        ids, cells = table["ids"].tolist(), table["cells"].str[0].to_numpy(int)
                        entries = np.stack(table["embedding"])
                    some = rows[asks].iloc[start : start + QUERIES]
                    visited = np.zeros((len(some), sizes.size), bool)
                    for flags, seen in zip(visited, some["cells"], strict=True):
                        flags[seen] = True
                    found = search_shard(np.stack(some["embedding"]), visited, entries, cells, k + 1)
                    yield pd.DataFrame(
                        [
                            (asker, i, score)
                            for asker, (near, scores) in zip(some["asker"], found, strict=True)
                            for place, score in zip(near, scores, strict=True)
                            for i in ids[place]
                        ],
                        columns=["asker", "vec_id", "score"],
                    )

    shards = int(last.max()) + 1
    met = stored.unionByName(routed, allowMissingColumns=True).repartition(shards, "shard")
    met = met.sortWithinPartitions("shard", F.col("asker").isNotNull(), F.col("ids")[0])
    found = met.mapInPandas(search, "asker long, vec_id long, score double")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    members = asked.join(queries, "embedding").select(F.col("vec_id").alias("query_id"), "asker")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        members.join(found, "asker")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
