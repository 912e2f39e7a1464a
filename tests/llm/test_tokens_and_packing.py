"""Token ids, length sums and packed sequences against plain encodings of whole texts."""

from __future__ import annotations

import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm.packing import CAPACITY, cut, pack_documents
from ledgerspark.llm.token_lengths import context_limits, length_histogram, tokens_at
from ledgerspark.llm.tokens import TextEncoder, vocabulary_path

ODD = [
    None, "", " ", "a", "It's  we'll\tCAN'T", "x\x1cy \x85z w v", "é É ́a H̱",
    "ΟΔΥΣΣΕΥΣ Σ İ ǅ", "<|endoftext|> a<|startoftext|>b < |endoftext|>", "日本語 テスト 12345 １２", "👩‍👩‍👧 🇩🇪!!", "​zero﻿",
    "a,b;c--d...e", "Word### word### WORD... word'... word…## é### É!! e\u0301!! H\u0331, x<|endoftext|>. a_b_ 12.. don't. '", "=\u0338= a=\u0338", "word " * 5000, "q" * 3000,
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]


def test_pieces_encode_like_whole_texts(plain, texts):
    for memory in (10**6, 5):
        encoder = TextEncoder(vocabulary_path(), memory=memory)
        for text in texts:
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain(text)


def test_words_of_letters_go_straight_to_the_model():
    encoder, given = TextEncoder(vocabulary_path()), []
    whole = encoder._tokenizer

    def encode(words, add_special_tokens):
        given.extend(words)
        return whole.encode_batch_fast(words, add_special_tokens=add_special_tokens)

    encoder._tokenizer = SimpleNamespace(encode_batch_fast=encode, normalizer=whole.normalizer, pre_tokenizer=whole.pre_tokenizer)
    encoder.encode("A café, Übung; and CAN'T 12 words")
    assert sorted(given) == [",", "12", ";", "CAN'T"]


def test_context_limits_equal_direct_sums(spark, plain, texts):
    lengths = np.array([len(plain(t)) for t in texts])
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int")
    limits = context_limits(length_histogram(docs, vocabulary_path()))
    for r in limits.collect():
        assert r.documents == (lengths == r.n_tokens).sum() and r.longer == (lengths > r.n_tokens).sum()
        assert r.tokens_kept == np.minimum(lengths, r.n_tokens).sum()
        assert r.tokens_lost == lengths.sum() - r.tokens_kept
        assert r.share_whole == pytest.approx((lengths <= r.n_tokens).mean())
    asked = {r.context_limit: r.tokens_kept for r in tokens_at(limits, [0, 3, 777, 10**6]).collect()}
    assert asked == {limit: np.minimum(lengths, limit).sum() for limit in (0, 3, 777, 10**6)}


def test_pieces_fit_their_class():
    for tokens in range(1, 3 * CAPACITY):
        pieces = list(cut(tokens))
        assert sum(n for _, n in pieces) == tokens
        assert all(0 < k * n <= CAPACITY for k, n in pieces)
        assert len(pieces) <= tokens // CAPACITY + 4


def test_sequences_hold_every_id_once(spark, plain, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, start string")
    rows = pack_documents(docs.repartition(3), vocabulary_path(), with_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for i, text in [*enumerate(texts), (None, "no id")]:
        pieces = sorted(by_document[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == plain(text)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.doc_tokens == len(plain(text)) for p in pieces)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) <= CAPACITY
    total = sum(r.length for r in rows)
    assert total >= 0.93 * CAPACITY * len(by_sequence)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, vocabulary_path()).collect() == []
    assert context_limits(length_histogram(docs, vocabulary_path())).collect() == []
