"""Near-duplicate groups against a brute-force comparison of full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerspark.llm import near_duplicates as nd
from ledgerspark.llm.shingles import shingle_set
from ledgerspark.session import run_folder


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def corpus():
    """Made-up texts: groups of edited copies around the threshold, exact copies and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \t\n", "One", "one", "one two three", "ONE two\nthree", "Ünder É x", "ünder É x", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([12, 60, 300]))
        for _ in range(rng.choice([1, 4, 9])):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            texts.append(" ".join(copy))
    texts += texts[-3:] + [" ".join(rng.choices(vocabulary, k=30_000))]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [256, 5])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, kept int")
    found = nd.near_duplicates(docs, run_folder(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "only here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = nd.near_duplicates(docs, run_folder(spark, "test")).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, found)) == [(-1, 0, -1, True), (-1, 1, -1, True), (-1, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(docs, run_folder(spark, "test")).collect() == []


def test_estimate_is_corrected_for_chance_agreement():
    rng = np.random.default_rng(0)
    for share in (0.0, 0.5, 0.9):
        errors = []
        for _ in range(60):
            union = rng.integers(0, 2**63, 1000, dtype=np.uint64)
            common, rest = np.split(union, [int(1000 * share)])
            a, b = (np.unique(np.concatenate([common, half])) for half in np.array_split(rest, 2))
            errors.append(nd.estimate(nd.pack(nd.minima(a)), nd.pack(nd.minima(b))[None])[0] - share)
        assert abs(np.mean(errors)) < 0.02


def test_shingles_cover_the_whole_text():
    text = " ".join(map(str, range(100_000)))
    assert shingle_set(text).size == 99_996
