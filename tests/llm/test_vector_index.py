"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerspark.llm import vector_index as vi
from ledgerspark.session import run_folder

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, k):
    """{query: [(id, cosine)]} over usable rows, each id once."""
    fit = {i: np.array(e, np.float32).astype(float) for i, e in rows if i is not None and e and None not in e}
    fit = {i: e for i, e in fit.items() if np.isfinite(e).all() and e.any()}
    ids = sorted(fit)
    x = np.stack([fit[i] for i in ids])
    cosine = lambda a: (x * a).sum(1) / (np.sqrt((x**2).sum(1)) * np.sqrt((a**2).sum()))
    out = {}
    for q in ids:
        if q % 50 == 0:
            near = sorted((-s, i) for s, i in zip(cosine(fit[q]), ids, strict=True) if i != q)[:k]
            out[q] = [(i, -s) for s, i in near]
    return out


def search(frame, **options):
    return vi.nearest_vectors(frame, "vec_id % 50 = 0", run_folder(frame.sparkSession, "test"), **options)


def found(spark, rows, **options):
    frame = spark.createDataFrame([(i, e, 0, "x") for i, e in rows], SCHEMA)
    out = {}
    for r in sorted(search(frame, **options).collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_full_visit_is_exact_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vi, "SHARD", 70)
    monkeypatch.setattr(vi, "QUERIES", 5)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    common = rng.normal(size=8).tolist()
    rows = [(i, common if i % 3 == 0 else e) for i, e in rows]
    rows[50], rows[100], rows[7] = (50, None), (100, [0.0] * 8), (7, [float("nan")] * 8)
    rows[8], rows[9] = (8, [None] * 8), (9, [float("inf")] * 8)
    rows += [(None, common), rows[150], rows[1]]
    result, expected = found(spark, rows, visit=1.0), brute_force(rows, 5)
    assert result.keys() == expected.keys()
    for q in expected:
        assert [i for i, _ in result[q]] == [i for i, _ in expected[q]]
        assert [s for _, s in result[q]] == pytest.approx([s for _, s in expected[q]], abs=1e-14)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall(spark, data_dir, size):
    rows = spark.read.parquet(f"{data_dir}/{size}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [(r.vec_id, r.embedding) for r in rows]
    result, expected = found(spark, rows), brute_force(rows, 5)
    hits = [len({i for i, _ in expected[q]} & {i for i, _ in result[q]}) / 5 for q in expected]
    assert np.mean(hits) >= 0.9


def test_few_and_no_rows(spark):
    assert found(spark, []) == {}
    assert found(spark, [(0, [1.0, 0.0])]) == {}
    assert [i for i, _ in found(spark, [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1])])[0]] == [2, 1]


def test_equal_scores_go_to_the_smaller_id(spark):
    rows = [(0, [1.0, 0.0])] + [(i, [2.0 ** (i % 60), 0.0]) for i in range(60, 0, -1)]
    assert [i for i, _ in found(spark, rows)[0]] == [1, 2, 3, 4, 5]


def test_shards_hold_whole_small_cells_and_parts_of_large_ones(monkeypatch):
    monkeypatch.setattr(vi, "SHARD", 100)
    first, last = vi.shards_of_cells(np.array([30, 0, 60, 350, 10]))
    assert first.tolist() == [0, 0, 0, 0, 4]
    assert last.tolist() == [0, 0, 0, 4, 4]


def test_clustered_vectors_need_few_visits(spark, monkeypatch):
    """Vectors in tight clusters: a query meets few of the entries, and still finds its nearest."""
    monkeypatch.setattr(vi, "SHARD", 100)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + rng.normal(size=8) * 0.01).tolist()) for i in range(2000)]
    result, expected = found(spark, rows, visit=0.05), brute_force(rows, 5)
    hits = [len({i for i, _ in expected[q]} & {i for i, _ in result[q]}) / 5 for q in expected]
    assert np.mean(hits) >= 0.9
