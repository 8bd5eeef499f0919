"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pytest

from deskcast.llm import queries
from deskcast.llm.vectors import HashFamily, find_near_duplicate_vectors
from tests.llm.support import find_connected_components, stored
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>, label int"


def cluster_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    groups = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return sorted(
        (vec_id, degree, groups[vec_id], vec_id == groups[vec_id])
        for vec_id, degree in degrees
    )


@pytest.mark.parametrize("tile_size", [16, 1024])
def test_clusters_near_similarity_threshold_with_duplicates_and_labels(
    spark, tile_size
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 24))[
        np.r_[np.zeros(150, int), rng.integers(30, size=250)]
    ]
    vectors = (centroids + rng.normal(scale=0.14, size=centroids.shape)) * rng.uniform(
        1, 9, (400, 1)
    )
    vectors = (
        np.vstack([vectors, vectors[:1].repeat(60, axis=0)]).astype(np.float32).tolist()
    )
    rows = list(
        zip(rng.permutation(460).tolist(), vectors, rng.integers(2, size=460).tolist())
    )
    df = spark.createDataFrame(rows, SCHEMA)
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(df, group_col="label", tile_size=tile_size)
    )
    assert actual == cluster_brute_force(rows)
    assert 50 < sum(is_kept for *_, is_kept in actual) < 300


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    rows = [
        (vec_id, vector, 1, "x") for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [(vec_id, [1.0, 0.0], None, None) for vec_id in (12, 13)] + [
        (14, [1.0, 0.0, 0.0], 1, "x")
    ]
    rows += [
        (20, [1e300, 0.0], 1, "x"),
        (21, [1e-300, -0.0], 1, "x"),
        *[(22, [2.0, 0.0], 1, "x")] * 2,
    ]
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int, node string"
    )
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(df, group_col="label")
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)),
    ]


def test_null_elements_are_not_ignored_when_matching_vectors(spark):
    rows = [
        (1, [1.0, 2.0], 1),
        (2, [1.0, None, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (4, [2.0, 1.0], 1),
    ]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    ) == [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False), (4, 0, 4, True)]


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_lsh_meets_miss_rate_at_threshold_and_unrelated_vectors_rarely_collide():
    rng = np.random.default_rng(0)
    family = HashFamily.tuned(0.98, 4000, miss_rate=0.02, seed=0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(4000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal
    base_buckets, similar_buckets = (
        family.buckets(vectors, np.zeros(1, int)) for vectors in (base, similar)
    )
    assert (base_buckets != similar_buckets).all(axis=1).mean() < 0.03
    assert len(np.unique(base_buckets)) > 0.95 * base_buckets.size


def test_embedding_duplicates_query_matches_reference(spark, extract):
    rows = stored(extract, "embeddings", "vec_id", "embedding", "label")
    assert collect_sorted_tuples(
        queries.embedding_duplicates(spark, extract)
    ) == cluster_brute_force(rows)
