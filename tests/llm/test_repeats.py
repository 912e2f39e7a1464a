"""Repeated passages against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerspark.llm import repeats, skew
from ledgerspark.session import run_folder

SCHEMA = "doc_id long, text string, seed string, n int, start int"


def brute_force(rows, length):
    """(words, removed, kept text) of each row, by counting every window of the corpus."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    windows = [[tuple(words[i : i + length]) for i in range(len(words) - length + 1)] for words in texts]
    count = Counter(window for some in windows for window in some)
    out = []
    for words, some in zip(texts, windows, strict=True):
        gone = {i + j for i, window in enumerate(some) if count[window] > 1 for j in range(length)}
        kept = [word for i, word in enumerate(words) if i not in gone]
        out.append((len(words), len(gone), " ".join(kept)))
    return out


def corpus(length, seed):
    """Made-up texts that share passages around the limit, edited copies, loops and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Zoë", "漢字", "a b"]
    draw = lambda n: rng.choices(vocabulary, k=n)
    passages = [draw(length + d) for d in (-2, -1, 0, 1, 2, length, 4 * length)]
    texts = [None, "", " \n", " ".join(draw(length)), "loop " * (3 * length), "x y " * length, "a b c " * (length // 3 + 1)]
    for _ in range(60):
        parts = [w for _ in range(rng.randint(1, 5)) for w in (draw(rng.randint(0, 2 * length)) + rng.choice(passages))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    for _ in range(30):
        copy = [rng.choice(vocabulary) if rng.random() < 0.02 else w for w in (rng.choice(texts[-60:]) or "").split()]
        texts.append(" ".join(copy))
    texts += texts[-4:] + [" ".join(draw(20_000) + passages[-1])]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("length, frequent", [(35, 1000), (6, 3), (1, 1000)])
def test_removed_words_equal_brute_force(spark, monkeypatch, length, frequent):
    monkeypatch.setattr(skew, "FREQUENT", frequent)
    rows = corpus(length, length)
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3)
    found = repeats.remove_repeats(docs, run_folder(spark, "test"), length).collect()
    wanted = brute_force(rows, length)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == {i: w for (i, _), w in zip(rows, wanted, strict=True)}
    assert 0 < sum(w[1] for w in wanted) < sum(w[0] for w in wanted)
    assert all(sum(s.stop - s.start for s in r.repeats) == r.n_removed for r in found)


def test_repeated_rows_and_null_ids(spark):
    long = " ".join(map(str, range(50)))
    rows = [(None, long), (None, "only here " * 2), (None, None), (7, "7 " + long), (7, "short"), (7, "short")]
    docs = spark.createDataFrame([(i, t, "", 0, 0) for i, t in rows], SCHEMA)
    found = repeats.remove_repeats(docs, run_folder(spark, "test")).collect()
    order = lambda r: (r[0] or 0, *r[1:])
    wanted = [(i, *w) for (i, _), w in zip(rows, brute_force(rows, 35), strict=True)]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found), key=order) == sorted(wanted, key=order)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA), run_folder(spark, "test")).collect() == []


def test_every_window_has_a_seed_that_depends_on_its_words_alone():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 9, 500, dtype=np.uint64)  # few words, so that runs repeat
    first, many, seed, _ = repeats.seeds_of(hashes, 10)
    assert many.sum() == 491 and first.tolist() == (np.cumsum(many) - many).tolist()
    for at, own in zip(range(491), np.repeat(seed, many), strict=True):
        assert repeats.seeds_of(hashes[at : at + 10], 10)[2].tolist() == [own]
