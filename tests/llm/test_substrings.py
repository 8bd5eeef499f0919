"""Test substring deduplication against a brute-force index of all word windows."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from deskcast.llm import queries
from deskcast.llm.substrings import estimate_counts, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    stored,
    words,
)
from tests.support import get_final_plan, collect_sorted_tuples


def deduplicate_brute_force(rows, width):
    """Yield the document ID, original word count and retained words for each row."""
    tokenized = [
        (math.inf if doc_id is None else doc_id, words(text)) for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, doc_words in sorted(tokenized, reverse=True):
        first_seen.update(
            (tuple(doc_words[i : i + width]), sort_key)
            for i in range(len(doc_words) - width + 1)
        )
    for (doc_id, _), (sort_key, doc_words) in zip(rows, tokenized):
        starts = (
            i
            for i in range(len(doc_words) - width + 1)
            if first_seen[tuple(doc_words[i : i + width])] < sort_key
        )
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(doc_words), tuple(
            word for i, word in enumerate(doc_words) if i not in removed
        )


def assert_cleaned_like_brute_force(spark, rows, window, **size_options):
    cleaned_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window, **size_options
    ).collect()
    assert all(
        row.n_removed == row.n_words - len(words(row.text)) for row in cleaned_rows
    )
    actual = Counter(
        (row.doc_id, row.n_words, tuple(words(row.text))) for row in cleaned_rows
    )
    assert actual == Counter(deduplicate_brute_force(rows, window))


@pytest.mark.parametrize("window", [1, 5, 13])
def test_removes_overlapping_repeats_across_blocks_and_shards(spark, window):
    rng = random.Random(window)
    texts = (" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(150))
    rows = list(zip(rng.sample(range(-500, 500), 150), texts))
    assert_cleaned_like_brute_force(
        spark, rows, window, block_bytes=700, shard_bytes=900
    )


def test_handles_duplicates_and_edge_case_texts_and_ids(spark):
    shared_text = make_random_text(60, 1)
    boundary_rows = [
        (-(2**63), make_random_text(13, 2)),
        (2**63 - 2, make_random_text(13, 2)),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (40, shared_text),
        (40, shared_text),
        (None, shared_text),
        *boundary_rows,
    ]
    rows += [
        (
            100 + i,
            f"{make_random_text(i % 7, i)}\n{shared_text} {make_random_text(3, i)}",
        )
        for i in range(300)
    ]
    assert_cleaned_like_brute_force(spark, rows, 13)


def test_reports_removed_spans_and_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, "a b c\n", "x", 5, 6),
        (2, " keep\ta  b\nc this\n\nx a b c", None, 7, 8),
    ]
    docs_df = make_documents_df(spark, rows, "block string, N_WORDS int, `a.b` int")
    cleaned_df = remove_repeated_passages(docs_df, window=3)
    assert (
        cleaned_df.columns
        == "doc_id block a.b text n_words n_removed removed_spans".split()
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (1, "x", 6, "a b c\n", 3, 0, []),
        (2, None, 8, " keep\tthis\n\nx ", 9, 6, [(1, 4), (6, 9)]),
    ]


def test_columns_of_any_type_pass_through(spark):
    exprs = [
        "TIMESTAMP '2019-09-29 01:30:00'",
        "map(1, array(2.5))",
        "NULL",
        "struct(X'00')",
    ]
    docs_df = make_documents_df(spark, [(1, "a")]).selectExpr(
        "*", *(f"{expr} c{i}" for i, expr in enumerate(exprs))
    )
    assert (
        remove_repeated_passages(docs_df).select(*docs_df.columns).collect()
        == docs_df.collect()
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    hashes = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    hashes = np.r_[hashes, hashes[:5000], hashes[:10]]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    estimates = estimate_counts(hashes)
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.02


def test_documents_are_scanned_and_shuffled_once(fixed_plans, small_extract):
    plan = get_final_plan(queries.repeated_passages(fixed_plans, small_extract))
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
    assert "Broadcast" not in plan


def test_repeated_passages_query_matches_reference(spark, extract):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in deduplicate_brute_force(
            stored(extract, "documents", "doc_id", "text"), 13
        )
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, extract)) == sorted(
        expected
    )
