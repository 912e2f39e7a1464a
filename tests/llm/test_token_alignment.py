"""Aligned tokens against a plain alignment of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from ledgerspark.llm.perfect_hash import PerfectHash
from ledgerspark.llm.token_alignment import Vocabularies, align_documents
from ledgerspark.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, groups int, n_a string"


@pytest.fixture(scope="module")
def names():
    return vocabulary_path(name="byte_bpe_50k.json"), vocabulary_path(name="piece_bpe_32k.model")


def plain_version(rows, names):
    """Tokens of whole texts, their end offsets compared as sets."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    one, two = Tokenizer.from_file(names[0]), SentencePieceProcessor(model_file=names[1])
    one.encode_special_tokens = True
    assert isinstance(one.decoder, decoders.ByteLevel)
    vocabularies = Vocabularies(*names)
    cut, links = {}, {}
    for i, text in rows:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        spelled = [b"".join(v[t] for t in ids) for v, ids in ((vocabularies.a, a), (vocabularies.b, b))]
        if text and spelled != [(" " + text).encode()] * 2:
            a = b = []
        ends = [np.cumsum([len(v[t]) for t in ids]).tolist() for v, ids in ((vocabularies.a, a), (vocabularies.b, b))]
        links[i] = [(x, y) for e in sorted(set(ends[0]) & set(ends[1])) for x, y in [(a[ends[0].index(e)], b[ends[1].index(e)])]]
        groups, last = [], 0
        for e in sorted(set(ends[0]) & set(ends[1])):
            mine = [",".join(str(t) for t, end in zip(ids, its, strict=True) if last < end <= e) for ids, its in zip((a, b), ends, strict=True)]
            groups.append("|".join(mine))
            last = e
        cut[i] = (len(a), len(b), ";".join(groups))
    count = Counter(pair for some in links.values() for pair in some)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return {
        i: (*cut[i][:2], len(some), len(some), sum(count[p] == best[p[1]] for p in some), sum(count[p] for p in some), cut[i][2])
        for i, some in links.items()
    }


def texts():
    """Made-up texts in several scripts, with odd white space, special strings and characters that tokens do not spell."""
    rng = random.Random(2)
    words = "the cat sat. On; naïve café 漢字 仮名 переход 😀 e\u0301 I'll can't 3.14159 <|endoftext|> <s> </s> <unk> <0x0A> __init__ \ufeffx ﬁ Å".split(" ")
    gaps = [" ", " ", " ", "  ", "\n", "\t", "\r\n", " \n ", "   ", "\xa0", "\u3000 ", "\u2009\n", "\x0b", "\x1c"]
    made = ["".join(w for _ in range(rng.randint(1, 25)) for w in (rng.choice(gaps[: rng.choice([5, 9, 14])]), rng.choice(words))) for _ in range(150)]
    odd = [None, "", " ", "\n", "\n\n  ", "a", " a", "a ", "▁", "a▁b c", "a ▁", "\x00", "x" * 500, "tail \n", "no-break\xa0 space", "!\x1c! a"]
    return odd + made + made[:3] + [" ".join(rng.choices(words, k=2000)), "汉" * 300]


def test_new_words_are_encoded_as_one_text(names):
    vocabularies, given = Vocabularies(*names), []
    whole = vocabularies._a

    def encode(texts, add_special_tokens):
        given.extend(texts)
        return whole.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    vocabularies._a = SimpleNamespace(encode_batch_fast=encode)
    (a, n_a), (b, n_b) = vocabularies.encode([" naïve", " ▁t", " cats,"])  # pieces cannot spell their mark for a space
    assert given == [" naïve ▁t cats,"]
    assert n_a[1] == n_b[1] == 0 and (n_a.sum(), n_b.sum()) == (a.size, b.size)
    assert b"".join(vocabularies.a[i] for i in a) == b"".join(vocabularies.b[i] for i in b) == " naïve cats,".encode()


def test_alignment_equals_the_plain_version(spark, names):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *names).collect()}
    wanted = plain_version(rows, names)
    assert {i: (found[i], text) for i, text in rows if found[i] != wanted[i]} == {}
    assert sum(w[2] > 0 for w in wanted.values()) > 100


def test_empty_table_and_null_ids(spark, names):
    assert align_documents(spark.createDataFrame([], SCHEMA), *names).collect() == []
    rows = spark.createDataFrame([(None, "a", 0, ""), (None, None, 0, ""), (1, "a", 0, ""), (1, "a", 0, "")], SCHEMA)
    assert sorted(r.count_sum for r in align_documents(rows, *names).collect()) == [0, 3, 3, 3]


def test_perfect_hash_is_minimal_and_verified():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**50, 20_000))
    table = PerfectHash(keys)
    assert np.array_equal(np.sort(table.places(keys)), np.arange(keys.size))
    assert np.array_equal(table.keys[table.places(keys)], keys)
    with pytest.raises(KeyError):
        table.places(np.array([keys[0], keys[-1] + 1]))
    assert PerfectHash(np.empty(0, np.int64)).places([]).size == 0
