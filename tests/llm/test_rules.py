"""Test quality rule counts against plain Python, and the robust fit on synthetic outliers."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskcast.llm import queries, robust
from deskcast.llm.rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    stored,
    words,
)
from tests.support import collect_sorted_tuples

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GROUP_SCHEMA = "lang string, source string"


def compute_reference_counts(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(doc_words) < 20 or 100 * n_repeated > 30 * len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_for_edge_cases_and_thresholds(spark):
    repeated = f"{make_random_text(15, 1)} {make_random_text(15, 1)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a #\n \n \na #\na #\r\n<|>\na #",
        make_random_text(19, 2),
        make_random_text(20, 2),
        make_random_text(20, 2),
    ]
    texts += [
        f"{repeated} {make_random_text(70, 3)}",
        f"{repeated} {make_random_text(69, 3)}",
        "a " * 9,
    ]
    rows = [
        (doc_id, text, None, None, "x")
        for doc_id, text in [*enumerate(texts), (11, texts[11])]
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, rows, f"{GROUP_SCHEMA}, kept string")
    )
    assert collect_sorted_tuples(result_df, *COUNT_COLUMNS, "base_failed") == sorted(
        compute_reference_counts(*r[:2]) for r in rows
    )
    assert set(
        collect_sorted_tuples(result_df.where("base_failed"), "distance", "kept")
    ) == {(None, False)}


@pytest.mark.parametrize("chunk_rows", [40, 8192])
def test_detects_outliers_per_group(spark, chunk_rows):
    def make_text(seed, as_table):
        return make_random_text(150, seed).replace(" ", " | " if as_table else " ")

    rows = [(i, make_text(i, i % 5 == 0), "en", None) for i in range(200)]
    rows += [(i, make_text(i, i % 5 > 0), None, "en") for i in range(200, 400)]
    rows += [(i, make_text(i, i == 401), "de", "tiny") for i in (401, 402, 403)]
    result_df = apply_quality_rules(
        make_documents_df(spark, rows, GROUP_SCHEMA), chunk_rows=chunk_rows
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (row[0], row[0] % 5 > 0) for row in rows
    ]


def test_chunked_fit_matches_single_task_fit_and_recovers_inlier_distribution(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([3, -1], covariance, 8000)
    vectors = np.vstack([inliers, rng.normal([0, 4], 0.1, (2000, 2))])
    df = spark.createDataFrame(
        [("g", *row) for row in enumerate(vectors.tolist())], ["group", "id", "vector"]
    )
    estimator = robust.RobustCovarianceEstimator((1e-3, 1e-3))
    distances = []
    for chunk_rows in (700, 10_000):
        fitted_df = df.join(robust.fit_groups(df, estimator, chunk_rows), "group")
        squared_distance = robust.squared_mahalanobis_distance(
            F.col("vector"), F.col("fit"), 2
        )
        distances.append(
            np.sqrt(
                [
                    value
                    for _, value in collect_sorted_tuples(
                        fitted_df.select("id", squared_distance)
                    )
                ]
            )
        )
    centered = vectors - [3, -1]
    expected = np.sqrt((centered @ np.linalg.inv(covariance) * centered).sum(axis=1))
    np.testing.assert_allclose(*distances, rtol=0.01, atol=0.01)
    np.testing.assert_allclose(distances[0], expected, rtol=0.08, atol=0.05)


def test_chi_square_quantiles_match_reference_values():
    actual = [robust.chi_square_quantile(0.975, dof) for dof in (1, 2, 5, 8)]
    assert actual == pytest.approx([5.024, 7.378, 12.833, 17.535], abs=1e-3)


def test_empty_input(spark):
    assert (
        apply_quality_rules(make_documents_df(spark, [], GROUP_SCHEMA)).collect() == []
    )


def test_quality_verdicts_query_matches_reference_and_labels(spark, extract):
    result_df = queries.quality_verdicts(spark, extract)
    expected = [
        compute_reference_counts(*row)
        for row in stored(extract, "documents", "doc_id", "text")
    ]
    assert collect_sorted_tuples(result_df, *COUNT_COLUMNS, "base_failed") == sorted(
        expected
    )
    kept_by_id = dict(
        collect_sorted_tuples(result_df.where("NOT base_failed"), "doc_id", "kept")
    )
    labels = stored(extract, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                kept_by_id[doc_id] == label
                for doc_id, label in labels
                if doc_id in kept_by_id
            ]
        )
        > 0.98
    )
