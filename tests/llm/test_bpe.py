"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import struct
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from deskcast.llm import bpe, queries
from deskcast.llm.corpus import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    stored,
)
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [*" \n\t\x1c\x85\xa0'stmdaS1é²漢.🙂", "re", "ve", "ll", "  "]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_pre_tokenize_matches_split_pattern(texts):
    expected = [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]
    actual, counts = bpe.pre_tokenize(pa.array(texts))
    assert actual.to_pylist() == [
        match.encode() for matches in expected for match in matches
    ]
    assert counts.tolist() == list(map(len, expected))


def test_edge_case_texts_round_trip_across_blocks_and_shards(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        *(f"We'll  {make_random_text(n, n)}!\r\n" for n in range(60)),
    ]
    rows = [(index % 50 or None, text, index, "x") for index, text in enumerate(texts)]
    docs = make_documents_df(spark, [*rows, rows[-1]], "row int, token_ids string")
    encoded = bpe.encode(docs, vocabulary, block_bytes=30_000, shard_bytes=50_000)
    encode = make_tiktoken_encoder(vocabulary)
    assert collect_sorted_tuples(
        bpe.decode(encoded, vocabulary), "row", "doc_id", "token_ids", "decoded"
    ) == [
        (index, doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text, index, _ in [*rows, rows[-1]]
    ]


def test_supports_custom_pattern_and_token_ids_above_16_bits(spark):
    ranks = {bytes([n]): n for n in range(256)} | {
        b"ab": 70_000,
        b"abab": 70_001,
        b"b ": 70_002,
    }
    custom_vocabulary = bpe.Vocabulary(ranks, r"(\w+) ?|\W")
    texts = ["ababab b ab, b", ""]
    actual = collect_sorted_tuples(
        bpe.encode(make_documents_df(spark, enumerate(texts)), custom_vocabulary)
    )
    assert actual == list(
        enumerate(map(make_tiktoken_encoder(custom_vocabulary), texts))
    )


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    token_ids = [[], None, [64, None], [64, 10**6], [-1], [64, 65]]
    df = spark.createDataFrame(
        list(enumerate(token_ids)), "key int, token_ids array<int>"
    )
    decoded = [
        row[-1] for row in collect_sorted_tuples(bpe.decode(df.coalesce(1), vocabulary))
    ]
    assert decoded == [b"", None, None, None, None, b"ab"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, vocabulary, rows):
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert collect_sorted_tuples(decoded) == [(1, [], b"")] * len(rows)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_token_round_trip_query_matches_tiktoken(spark, extract, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in stored(extract, "documents", "doc_id", "text"):
        token_ids = encode(text)
        payloads = (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_tuples(queries.token_round_trip(spark, extract)) == sorted(
        expected
    )
