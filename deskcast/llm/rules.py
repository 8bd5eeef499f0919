"""Quality rules: two fixed thresholds, then robust outlier detection per language and source."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.llm import robust
from deskcast.llm.texts import (
    WordBatch,
    to_bytes_list,
    count_per_segment,
    iter_slices,
    compute_window_hashes,
)
from deskcast.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)

# Length-normalized features, each mapped to its resolution (the smallest meaningful difference).
# A document is rejected only if it deviates from its group by at least about six times that much.
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(1 + n_symbols / n_words)": 0.04,
    "n_dup_lines / n_words": 0.02,
    "n_repeat_words / n_words": 0.06,
    "n_capitals / word_chars": 0.06,
}


def compute_text_statistics(text: Column) -> Column:
    """Compute a struct of ``STATISTICS`` over the full text. All fields are 0 for null text.

    The fields count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, words covered by 8-grams repeated within the text, and uppercase ASCII letters.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        columns = np.hstack(
            [_compute_batch_statistics(text_slice) for text_slice in iter_slices(texts)]
        )
        return pa.StructArray.from_arrays(list(columns), STATISTICS)

    return F.arrow_udf(
        compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )(text)


def apply_quality_rules(
    docs: DataFrame,
    group_cols: tuple[str, ...] = ("lang", "source"),
    false_positive_rate: float = 1e-6,
    support: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_rows: int = 8192,
) -> DataFrame:
    """Return each row's id, ``STATISTICS``, ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or
    more than 30% repeated words, in which case its distance is null. The remaining documents are
    used for their group's minimum covariance determinant fit, and those above the chi-square
    threshold for ``false_positive_rate`` are rejected.

    Null is a valid group key, duplicate rows are counted separately, and groups of up to three
    documents have no outliers. Other columns are ignored, and empty input produces empty output.
    """
    group_keys = (
        docs[name].alias(f"key{index}") for index, name in enumerate(group_cols)
    )
    doc_stats = docs.select(
        docs[id_col].alias("id"),
        F.to_json(F.struct(*group_keys)).alias("group"),
        compute_text_statistics(docs[text_col]).alias("counts"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    features = (
        materialize(doc_stats.select("id", "group", "counts.*"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn(
            "vector", F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURES)))
        )
    )

    estimator = robust.RobustCovarianceEstimator(tuple(_FEATURES.values()), support)
    fits = robust.fit_groups(
        features.where(~F.col("base_failed")), estimator, chunk_rows
    )
    threshold = (
        robust.chi_square_quantile(1 - false_positive_rate, len(_FEATURES)) ** 0.5
    )
    distance = F.sqrt(
        robust.squared_mahalanobis_distance(
            F.col("vector"), F.col("fit"), len(_FEATURES)
        )
    )
    return (
        features.join(fits, "group", "left")
        .select(
            F.col("id").alias(id_col),
            *STATISTICS,
            "base_failed",
            distance.alias("distance"),
        )
        .withColumn("kept", F.coalesce(F.col("distance") <= threshold, F.lit(False)))
    )


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    words = WordBatch(texts)
    data, is_symbol = words.data, np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, words.byte_bounds)

    char_counts = np.diff(words.byte_bounds) - count_per_text(
        ~words.in_word | (data & 0xC0 == 0x80)
    )
    return np.array(
        [
            words.counts,
            np.maximum(char_counts, words.counts),
            count_per_text(is_symbol[data]),
            [_count_duplicate_lines(text) for text in to_bytes_list(texts)],
            _count_repeated_words(words),
            count_per_text((data >= ord("A")) & (data <= ord("Z"))),
        ],
        np.int64,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    # Include the text index in each word id so that windows only match within the same text.
    word_ids = words.distinct()[1] + (
        words.per_word(np.arange(len(words.counts))) << 32
    )
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = compute_window_hashes(word_ids.view(np.uint64), REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeat_starts = starts[order[np.union1d(duplicate_indices, duplicate_indices + 1)]]
    return count_per_segment(words.covered(repeat_starts, REPEAT_WINDOW), words.bounds)
