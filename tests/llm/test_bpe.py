"""Tests that BPE encoding matches tiktoken and decoding restores the original bytes."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marklake.llm import bpe
from marklake.llm.perfect_hash import build_perfect_hash
from marklake.llm.queries import token_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    get_executed_plan,
    stored,
    table,
)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding_kwargs = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.mark.parametrize("size", [1, 2, 3, 100, 20_000])
def test_perfect_hash_uses_every_slot_once(size):
    keys = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    perfect_hash = build_perfect_hash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert perfect_hash.slots(keys + np.uint64(1)).max() < size


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(st.text() | st.text("ab 's\n\t\x1c\x85\xa01é"))
def test_encoding_matches_tiktoken(encoder, expected_ids, text):
    assert encoder.encode_texts(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300, b"aa": 301}
    encoded = bpe.Encoder(bpe.build_vocabulary(ranks)).encode_texts(
        pa.array(["abc", "aaa"])
    )
    assert encoded.to_pylist() == [[300], [301, 97]]


def test_pre_token_cache_eviction_does_not_change_ids(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 1)
    small_cache_encoder = bpe.Encoder(vocabulary)
    for text in ["one thhawh two", "two thhawh three"]:
        assert small_cache_encoder.encode_texts(pa.array([text])).to_pylist() == [
            expected_ids(text)
        ]


def in_two_steps(texts, vocabulary):
    return bpe.decode(bpe.encode(texts, vocabulary), vocabulary)


@pytest.mark.parametrize("round_trip", [bpe.round_trip, in_two_steps])
def test_edge_case_long_and_duplicate_texts_round_trip(
    spark, vocabulary, expected_ids, round_trip
):
    long_word = "".join(random.Random(1).choices("abcde", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "same",
        "same",
        long_word,
        "many words " * 220_000,
    ]
    conflicting_columns_df = documents(spark, texts).withColumns(
        {"token_ids": lit("x"), "_fields": lit(7)}
    )
    result_df = round_trip(conflicting_columns_df, vocabulary)
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    assert [row["token_ids"] for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert {row["_fields"] for row in rows} == {7}
    assert "Exchange" not in get_executed_plan(result_df)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64, None], [-1], [10**6], [64, 65]]
    tokens_df = table(
        spark, "doc_id bigint, token_ids array<int>", enumerate(token_id_lists)
    )
    assert collect_column(bpe.decode(tokens_df, vocabulary), "decoded") == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert in_two_steps(documents(spark, []), vocabulary).collect() == []


def test_corpus_token_digests_match_reference(spark, corpus, expected_ids):
    def compute_digests(row):
        ids = np.array(expected_ids(row["text"]), "<u4")
        hashes = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        return (row["doc_id"], len(ids), *hashes)

    expected = sorted(map(compute_digests, stored(corpus, "documents")))
    assert sorted(map(tuple, token_digests(spark, corpus).collect())) == expected
