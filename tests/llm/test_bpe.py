"""Byte-level BPE against the tiktoken library and as a round trip."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import bpe

TEXTS = [
    None, "", " ", "   ", "a  b", " x", "x ", "it's the cat's\n\n  mat \t!", "naïve Übergröße 東京 🚀🚀", "a" * 5000,
    "x y   z", "\x1c \x1f a", "1234 5 ... ,,,  7\r\n", "<|endoftext|> don't", "it's the cat's\n\n  mat \t!",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(spark, ranks, library):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    got = {r["n"]: r["ids"] for r in bpe.encode_texts(df, ranks).collect()}
    assert got == {n: library.encode_ordinary(t or "") for n, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@settings(max_examples=100, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_any_text_splits_and_encodes_like_the_library(encoder, library, text):
    entries = next(encoder.encode([text]))
    assert ",".join(e[1] for e in entries) == ",".join(map(str, library.encode_ordinary(text)))
    assert "".join(e[2] for e in entries).encode("latin-1") == text.encode()


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghijklmnopqrstuvwxyz", "eé東", "e"])
def test_long_unbroken_words_encode_like_the_library(encoder, library, monkeypatch, alphabet):
    # Few rows per query, so that the encoder has to go on from where a query stopped.
    monkeypatch.setattr(bpe, "ROWS_PER_QUERY", 40_000)
    rng = random.Random(alphabet)
    for length in (500, 1_501, 4_000):
        word = "".join(rng.choice(alphabet) for _ in range(length))
        entries = next(encoder.encode([word]))
        assert ",".join(e[1] for e in entries) == ",".join(map(str, library.encode_ordinary(word)))
        assert "".join(e[2] for e in entries).encode("latin-1") == word.encode()


def test_a_token_that_begins_a_pair_of_lower_rank_is_not_contracted_everywhere_at_once():
    # Made-up ranks: once "ab" (259) stands next to "c", "abc" (257) comes before the other "ab".
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 257, b"ca": 258, b"ab": 259}
    pattern = r"[a-z]+"
    library = tiktoken.Encoding("made_up", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.Codec(ranks)
    rng = random.Random(3)
    for _ in range(20):
        word = "".join(rng.choice("abc") for _ in range(60))
        assert codec._encode_long(word.encode())[1] == ",".join(map(str, library.encode_ordinary(word)))


def test_decoding_restores_texts_and_keeps_other_columns(spark, ranks):
    df = spark.createDataFrame([(n, t, "old", 7) for n, t in enumerate(TEXTS)], "n int, text string, ids string, size int")
    back = bpe.decode_ids(bpe.encode_texts(df, ranks), ranks)
    assert back.columns == ["n", "size", "text"]
    assert {r["n"]: r["text"] for r in back.collect()} == {n: t or "" for n, t in enumerate(TEXTS)}


def test_digests(spark, ranks, library):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    for row in bpe.token_digests(df, ranks).collect():
        ids = library.encode_ordinary(TEXTS[row["n"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((TEXTS[row["n"]] or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    assert bpe.token_digests(spark.createDataFrame([], "n int, text string"), ranks).collect() == []
