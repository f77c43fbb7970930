"""Tests for byte-pair encoding against a naive implementation and the `tokenizers` library."""

from __future__ import annotations

import json
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.frames import make_df, rows, read_table_rows
from tests.llm.samples import apply_to_texts
from tidetally.llm import queries
from tidetally.llm.bpe import (
    TOKENIZER_DIR_ENV_VAR,
    BytePairCodec,
    merge_symbols,
    read_vocabulary,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
# Synthetic edge-case texts.
TEXTS = [
    "",
    " \n\t",
    "It's THEY'RE we'll ''s 12,345.6",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|startoftext|>",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 ﬁ Ⅻ ½ 日本語のテキスト 👩‍👩‍👧",
    "a\x1cb\x85c\xa0d\u2028e\u200bf\x00g\r\nh",
    "ab" * 20_000,
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], queries.VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def vocabulary(path):
    return read_vocabulary(json.loads(path.read_bytes()))


@pytest.fixture(scope="module")
def byte_level(path):
    vocabulary_path = path.with_name(BYTE_VOCABULARY)
    return read_vocabulary(
        json.loads(vocabulary_path.read_bytes())
    ), Tokenizer.from_file(str(vocabulary_path))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, queries.VOCABULARY)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True, max_size=20),
)
def test_merge_symbols_matches_naive_implementation(symbols, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[p], i) for i, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged), i = min(candidates)
        expected[i : i + 2] = [merged]
    assert merge_symbols(symbols, merges) == expected


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text(" \n'stA\u0301Σ1.<|>"))
def test_encode_matches_reference_for_arbitrary_text(vocabulary, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert vocabulary.encode([text]).to_pylist() == [expected]


def test_encode_matches_reference_across_alphabets(vocabulary, library):
    texts = [f"{c} {c}{c}! A{c}' e{c}s.," for c in map(chr, range(0x600))]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert vocabulary.encode(texts).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_texts_encode_and_decode_without_truncation(spark, codec, library):
    texts = [None, *TEXTS, TEXTS[2]]
    for text, (ids, decoded) in zip(
        texts, apply_to_texts(spark, codec.encode_and_decode, texts)
    ):
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)
    assert apply_to_texts(spark, codec.encode, []) == []


def test_decode_reconstructs_words(spark, codec):
    decoded = apply_to_texts(
        spark, lambda text: codec.decode(codec.encode(text), ""), ["zxqv untied"]
    )
    assert decoded == ["zxqv</w>untied</w>"]


def test_null_and_unknown_ids_are_skipped(spark, codec):
    ids_df = make_df(
        spark, "n int, ids array<int>", enumerate([None, [], [None, 0, -1, 10**6, 1]])
    )
    decoded = ids_df.coalesce(1).select("n", codec.decode("ids"))
    assert rows(decoded) == [(0, ""), (1, ""), (2, '! "')]


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text(" \n\t\x1c\x85\xa0'stA1.é") | st.sampled_from(TEXTS))
def test_byte_level_encoding_matches_reference_and_is_lossless(byte_level, text):
    vocabulary, reference = byte_level
    ids = vocabulary.encode([text])
    assert ids.to_pylist() == [reference.encode(text, add_special_tokens=False).ids]
    assert vocabulary.decode(ids).to_pylist() == [text]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_256), max_size=12))
def test_decode_matches_reference_for_invalid_utf8(byte_level, ids):
    vocabulary, reference = byte_level
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_byte_level_codec_round_trips_exactly(spark):
    codec = BytePairCodec(spark, BYTE_VOCABULARY)
    decoded = apply_to_texts(
        spark, lambda text: codec.decode(codec.encode(text)), [None, *TEXTS]
    )
    assert decoded == ["", *TEXTS]


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"type": "Unigram"}, "byte-pair"),
        ({"end_of_word_suffix": None}, "word ends"),
        ({"dropout": 0.1}, "dropout"),
    ],
)
def test_rejects_unsupported_vocabulary(path, change, complaint):
    tokenizer_config = json.loads(path.read_bytes())
    tokenizer_config["model"] |= change
    with pytest.raises(ValueError, match=complaint):
        read_vocabulary(tokenizer_config)


def test_token_digests_match_reference(spark, small_dir, library):
    expected = []
    for document in read_table_rows(small_dir, "documents"):
        ids = library.encode(document["text"], add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = (sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((document["doc_id"], len(ids), *digests))
    assert rows(queries.token_digests(spark, small_dir)) == sorted(expected)
