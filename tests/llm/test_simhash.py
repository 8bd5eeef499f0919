"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from deskcast.llm import queries, simhash
from deskcast.llm.components import connected_components
from deskcast.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    find_connected_components,
    stored,
    words,
)
from tests.support import collect_sorted_tuples


def plain_fingerprint(text):
    doc_words = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(doc_words[i : i + 4])
        for i in range(max(len(doc_words) - 3, min(len(doc_words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_clusters(fingerprints, radius=4):
    edges = (
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def test_deduplicates_edge_case_texts_and_exact_and_near_duplicates(spark):
    base_text = make_random_text(900, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base_text] * 40,
        *(f"{base_text} {make_random_text(i % 9, i)}" for i in range(60)),
        base_text.upper(),
    ]
    rows = [(doc_id, text, "x", 0) for doc_id, text in enumerate(texts)]
    docs_df = make_documents_df(
        spark, [*rows, rows[3]], "node string, component_id int"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = compute_reference_clusters(fingerprints)
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_sorted_tuples(
            simhash.find_near_duplicate_groups(docs_df)
        )
    ]
    assert actual == sorted(
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in [*fingerprints, 3]
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.schema == docs_df.schema
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(groups.values())
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_drop_near_duplicates_handles_skewed_and_null_ids(
    fixed_plans, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    null_id_rows = [(None, make_random_text(30, i)) for i in range(100, 160)]
    rows = [(1, make_random_text(30, i)) for i in range(60)] + [
        (2, None),
        (2, make_random_text(30, 70)),
    ]
    rows += [
        (3, make_random_text(30, 0)),
        (3, make_random_text(30, 0)),
        (4, make_random_text(30, 80)),
        *null_id_rows,
    ]
    deduped_df = simhash.drop_near_duplicates(make_documents_df(fixed_plans, rows))
    assert collect_sorted_tuples(deduped_df) == [
        *sorted(null_id_rows),
        min(rows[:60]),
        (2, None),
        (4, make_random_text(30, 80)),
    ]
    if broadcast_limit:
        assert (
            deduped_df.where("doc_id IS NULL")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )


@pytest.mark.parametrize("parts, radius", [(1, 4), (2, 4), (4, 3), (8, 4)])
def test_tile_pair_pruning_preserves_connected_components(
    spark, monkeypatch, parts, radius
):
    monkeypatch.setattr(simhash, "counted_parts", lambda *_: parts)
    rng, fingerprints = random.Random(parts), {0, 2**64 - 1}
    fingerprints |= {rng.getrandbits(64) for _ in range(40)}
    while len(fingerprints) < 500:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    nodes_df = spark.createDataFrame([(value,) for value in signed], "node long")
    edges = collect_sorted_tuples(
        simhash.find_hamming_edges(nodes_df, radius, tile_size=16)
    )
    assert find_connected_components(signed, edges) == compute_reference_clusters(
        dict(zip(signed, signed)), radius
    )


def test_dense_cluster_emits_only_spanning_tree_edges(spark):
    hamming_ball = [
        (sum(1 << bit for bit in bits),) for bits in combinations(range(60), 2)
    ]
    edges_df = simhash.find_hamming_edges(
        spark.createDataFrame(hamming_ball, "node long"), 4, tile_size=4096
    )
    assert edges_df.count() == len(hamming_ball) - 1


def test_part_count_grows_with_corpus_size():
    sizes = (10**5, 10**6, 10**8, 10**10)
    assert [simhash.counted_parts(size, 1 << 15) for size in sizes] == [1, 2, 4, 8]


@pytest.mark.parametrize("broadcast_limit", [30, 1000])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    edges = [
        *((i, i + 1) for i in range(400)),
        *((2000, i) for i in range(1000, 1300)),
        (-5, -5),
    ]
    actual = collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    )
    assert [node for node, _ in actual] == [*range(401), *range(1000, 1300), 2000]
    assert len({(node < 1000, component) for node, component in actual}) == 2
    assert all((node < 1000) == (component < 1000) for node, component in actual)


def test_empty_input(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )


def test_simhash_groups_query_matches_reference(spark, extract):
    rows = stored(extract, "documents", "doc_id", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in compute_reference_clusters(fingerprints).items()
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, extract)) == sorted(
        expected
    )


def test_small_graph_uses_few_partitions_regardless_of_shuffle_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    components_df = connected_components(
        session.range(9).selectExpr("id AS a", "id + 1 AS b")
    )
    assert components_df.rdd.getNumPartitions() <= 2
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == [10]
