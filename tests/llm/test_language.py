"""Tests for language identification: the n-gram kernel, ridge regression and held-out accuracy."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskcast.llm import queries
from deskcast.llm.language import build_ngram_presence_matrix, train_language_model
from deskcast.llm.learning import NUM_HASH_BUCKETS, bounded_sample
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, stored
from tests.support import collect_sorted_tuples

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ni ro",
    "bb": "sch ung ver ei ch ßt",
    "cc": "бо жа ри ту ne ко",
}


def make_sentence(language, num_words, seed):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


ROWS = [
    (n, make_sentence(language, 30, n), language)
    for n, language in enumerate([*SYLLABLES] * 10)
]


def presence_matrix(texts, max_gram=4):
    sparse = build_ngram_presence_matrix(pa.array(texts), max_gram)
    dense = np.zeros((len(texts), NUM_HASH_BUCKETS))
    dense[np.arange(len(texts)).repeat(sparse.sizes), sparse.columns] = sparse.values
    return dense


def predict_languages(spark, model, texts):
    prediction = model.predict(spark, F.col("text"))
    return [
        tuple(row[1])
        for row in collect_sorted_tuples(
            make_documents_df(spark, enumerate(texts)).select("doc_id", prediction)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (50, None, "dd"),
        (51, "123", "dd"),
        (52, "abc", None),
        (None, "abc", "dd"),
    ]
    rows = [(*row, 1, "x") for row in [*ROWS, *ROWS[:4], *invalid_rows]]
    return train_language_model(
        make_documents_df(spark, rows, "lang string, label int, turn string")
    )


def test_kernel_counts_shared_ngrams_of_all_lengths_once():
    def extract_ngrams(text):
        return {text[n : n + size] for size in (1, 2, 3) for n in range(len(text))} - {
            " "
        }

    left = extract_ngrams(" banana éa ")
    right = extract_ngrams(" nab an ")
    matrix = presence_matrix(["Banana, 12 Éa!", "nab an", "", "..."], max_gram=3)
    similarity = len(left & right) / (len(left) * len(right)) ** 0.5
    np.testing.assert_allclose((matrix @ matrix.T)[0], [1, similarity, 0, 0])


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    texts = [make_sentence(language, 4, 99) for language in SYLLABLES] + ["kalo schung"]
    features = presence_matrix([row[1] for row in ROWS])
    targets = np.tile(np.eye(3), (10, 1))
    coefficients = np.linalg.solve(features @ features.T + 0.1 * np.eye(30), targets)
    assert model.languages == tuple(SYLLABLES)
    expected = presence_matrix(texts) @ features.T @ coefficients
    np.testing.assert_allclose(model.outputs(pa.array(texts)), expected, atol=1e-9)


def test_landmark_subset_matches_restricted_regression_regardless_of_partitioning(
    fixed_plans,
):
    docs = make_documents_df(fixed_plans, ROWS, "lang string").repartition(7)
    sample = bounded_sample(
        docs.selectExpr("doc_id AS id", "lang AS label"), 30, balanced=True
    )
    landmark_ids = [
        doc_id for _, doc_id in collect_sorted_tuples(sample, "turn", "id")[:9]
    ]
    features = presence_matrix([row[1] for row in ROWS])
    kernel = features @ features[landmark_ids].T
    targets = np.tile(np.eye(3), (10, 1))
    expected = kernel @ np.linalg.solve(
        kernel.T @ kernel + 0.1 * kernel[landmark_ids], kernel.T @ targets
    )
    actual = train_language_model(docs, landmarks=9).outputs(
        pa.array([row[1] for row in ROWS])
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_handles_edge_case_texts(spark, model):
    padded_text = "1 " * 300_000 + make_sentence("bb", 9, 0)
    actual = predict_languages(
        spark, model, [*EDGE_CASE_TEXTS, "12 ?! 🙂", "漢字かな漢字", padded_text]
    )
    assert [*actual[:3], actual[-3]] == [("und", 0.0)] * 4
    assert all(
        language in SYLLABLES and 0 <= score <= 1 for language, score in actual[3:-3]
    )
    assert actual[-2][1] < 0.2 and actual[-1] == ("bb", pytest.approx(1, abs=0.01))


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(make_documents_df(spark, [], "lang string"))
    assert (
        predict_languages(spark, model, ["abc"]),
        predict_languages(spark, model, []),
    ) == ([("und", 0.0)], [])


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr("id", "IF(id < 20, 2, int(id % 9 = 0)) AS label")
    sample = bounded_sample(df, 300, balanced=True)
    label_counts = dict(sample.groupBy("label").count().collect())
    assert (sum(label_counts.values()), label_counts[2]) == (300, 20) and abs(
        label_counts[0] - label_counts[1]
    ) < 60
    assert collect_sorted_tuples(
        bounded_sample(df.repartition(5), 300, balanced=True)
    ) == collect_sorted_tuples(sample)


def test_held_out_accuracy_is_high_without_label_leakage(spark, extract, tmp_path):
    true_labels = dict(stored(extract, "documents", "doc_id", "lang"))
    masked_label = F.expr("IF(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    docs = spark.read.parquet(f"{extract}/documents.parquet").withColumn(
        "lang", masked_label
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in actual) == sorted(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out]
        )
        > 0.98
    )


def test_training_on_full_sample_does_not_materialize_kernel_matrix(spark):
    rows = [
        (n, make_sentence(language, 3, n), language)
        for n, language in enumerate([*SYLLABLES] * 2800)
    ]
    docs = make_documents_df(spark, rows, "lang string")
    tracemalloc.start()
    fitted_model = train_language_model(docs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert fitted_model.languages == tuple(SYLLABLES) and peak_bytes < 60e6
