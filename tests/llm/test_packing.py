"""Test token pieces against whole-text tokenization, and packing against best-fit decreasing."""

import bisect
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskcast.llm import patterns, queries
from deskcast.llm.corpus import get_tokenizer_path
from deskcast.llm.packing import assemble_sequences, pack_pieces
from deskcast.llm.tokens import tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    stored,
)
from tests.support import assert_same_rows, collect_sorted_tuples

LENGTH_DISTRIBUTIONS = {
    "long-tailed": lambda rng: rng.lognormal(5, 0.9, 20_000),
    "few": lambda rng: rng.lognormal(5, 0.9, 200),
    "uniform": lambda rng: rng.uniform(1, 513, 5000),
    "short": lambda rng: rng.uniform(20, 90, 5000),
    "one common length": lambda rng: np.r_[rng.uniform(1, 513, 4000), [300] * 2000],
    "none fit together": lambda rng: rng.uniform(260, 500, 300),
}


def compute_reference_chunks(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece, start, len(
                chunk := ids[start : start + max_tokens]
            ), chunk.tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(packed_df, capacity):
    end_offsets = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_plan_packs_all_pieces_about_as_tightly_as_best_fit(shape):
    lengths = (
        LENGTH_DISTRIBUTIONS[shape](np.random.default_rng(0)).astype(int).clip(1, 512)
    )
    plan = patterns.plan_sequences(np.bincount(lengths, minlength=513))
    assert Counter(
        length for pattern in plan.elements() for length in pattern
    ) == Counter(lengths.tolist())
    assert max(map(sum, plan)) <= 512
    assert plan.total() <= 1.002 * best_fit_decreasing(lengths, 512)


def test_least_squares_recovers_histogram_of_exact_fit_patterns():
    rng = np.random.default_rng(0)
    candidates = patterns.find_exact_fit_patterns(np.ones(65))
    sampled = candidates[rng.choice(len(candidates), 40)]
    histogram = np.bincount(sampled.ravel(), rng.integers(10**9, size=40).repeat(3), 65)
    repeat_counts = patterns.fit_repeat_counts(candidates, histogram)
    fitted = np.bincount(candidates.ravel(), repeat_counts.repeat(3))
    assert repeat_counts.min() >= 0
    np.testing.assert_allclose(fitted[1:], histogram[1:], atol=1e-4 * histogram.max())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_reference_for_edge_case_texts(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, make_random_text(500, 0)]),
        (3, "one"),
    ]
    docs_df = make_documents_df(spark, [(*row, "x") for row in rows], "length string")
    pieces_df = tokenize_into_pieces(docs_df, get_tokenizer_path(name), max_tokens=64)
    assert collect_sorted_tuples(pieces_df) == sorted(
        compute_reference_chunks(rows, name, 64)
    )


def test_packing_is_partition_independent_and_handles_null_and_duplicate_keys(spark):
    rows = [
        (doc_id, 0, 7 if doc_id % 3 else doc_id % 64 + 1, "x", "y")
        for doc_id in range(3000)
    ]
    schema = "doc_id long, piece int, length int, offset string, rank string"
    pieces_df = spark.createDataFrame(
        [*rows, *rows[:5], (None, None, 64, None, None)], schema
    )
    packed_df = pack_pieces(pieces_df, 64)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "rank",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces_df.drop("offset"))
    assert_same_rows(pack_pieces(pieces_df.repartition(7), 64), packed_df)
    total_tokens = sum(row.length for row in pieces_df.collect())
    assert count_gapless_sequences(packed_df, 64) < 1.02 * total_tokens / 64


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs_df = make_documents_df(spark, [(i, make_random_text(i, i)) for i in range(40)])
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, get_tokenizer_path("word_bpe_49k.json"), 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.tokens[4 * piece.offset :].startswith(piece.tokens)
        assert piece.offset in sequence.offsets


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
    )
    assert pack_pieces(pieces_df).collect() == []


def test_rejects_invalid_piece_lengths(spark):
    rows = [(1, 0, length) for length in (None, 0, 8, 9)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame(rows, "doc_id long, piece int, length int"), 8
        )


def test_packed_pieces_query_matches_reference(spark, extract):
    rows = stored(extract, "documents", "doc_id", "text")
    pieces = sorted(compute_reference_chunks(rows, "word_bpe_49k.json", 2048))
    packed_df = queries.packed_pieces(spark, extract)
    assert [row[:5] for row in collect_sorted_tuples(packed_df)] == [
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    ]
    assert count_gapless_sequences(packed_df, 2048) <= best_fit_decreasing(
        [p[3] for p in pieces], 2048
    )
