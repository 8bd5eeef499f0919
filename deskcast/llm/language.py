"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams of length 1 to ``max_gram`` that two texts share,
normalised to 1 for identical texts (Popescu and Ionescu, 2013). A one-vs-rest regression is fitted
per language, using the Nystrom approximation over landmark texts (Williams and Seeger, 2001).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.llm.broadcasts import broadcast_object
from deskcast.llm.learning import (
    NUM_HASH_BUCKETS,
    SparseRows,
    bounded_sample,
    collect_compressed_features,
    unpacked,
)
from deskcast.llm.texts import CharacterBatch, sizes_to_offsets, iter_slices
from deskcast.session import materialize

UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes 2 MB per language.
MAX_LANGUAGES = 256

# Regression targets are 1 for the true language and 0 otherwise. Scores are a softmax over the
# outputs at this scale, with an extra constant output representing all unseen languages.
_SCORE_SCALE = 20.0
_UNKNOWN_LANGUAGE_OUTPUT = 0.1
_SPACE = ord(" ")
_ROW_BATCH_SIZE = 256
_SAMPLE_ORDER_COLS = ("turn", "id")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``weights`` have shape (n-gram hash buckets, languages).

    The weights are the landmarks' presence matrix times their coefficients. Multiplying a batch's
    presence matrix by them equals its kernel block times the coefficients, but is much cheaper.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    max_gram: int

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the raw regression output for each text and language."""
        feature_batches = (
            build_ngram_presence_matrix(batch, self.max_gram)
            for batch in iter_slices(texts)
        )
        return np.vstack(
            [features.times(self.weights.__getitem__) for features in feature_batches]
        )

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Classify the full text, returning a struct of ``language`` and ``score`` (0 to 1).

        Returns ``und`` and 0 if the text is null or has no letters, or if the model is empty.
        Ties go to the language that sorts first. Text in an unseen script scores about 0.1.
        """
        broadcast_model = broadcast_object(spark, self)

        def classify(texts: pa.Array) -> pa.Array:
            languages = broadcast_model.value.languages
            margins = broadcast_model.value.outputs(texts) - _UNKNOWN_LANGUAGE_OUTPUT
            odds = np.exp(_SCORE_SCALE * margins.clip(-9, 9))
            probabilities = np.c_[
                odds / (1 + odds.sum(axis=1, keepdims=True)), np.zeros(len(texts))
            ]
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            best_indices = np.where(
                is_valid, probabilities.argmax(axis=1), len(languages)
            )
            labels = pa.array([*languages, UNDETERMINED]).take(best_indices)
            scores = probabilities[np.arange(len(best_indices)), best_indices]
            return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

        valid_text = F.when(has_letter(text), text)
        return F.arrow_udf(classify, "struct<language: string, score: double>")(
            valid_text
        )


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    max_examples: int = 8192,
    landmarks: int = 512,
    max_gram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` full texts, balanced across languages.

    Rows with a null id, a null language or no letters are dropped, and ids are deduplicated. Other
    columns are ignored. With no examples, the model is empty. The driver collects at most 32 kB
    per landmark and one kernel row per example, both compressed. Raises ``ValueError`` if the
    sample has more than ``MAX_LANGUAGES`` languages.
    """
    labeled_df = docs.select(
        docs[id_col].alias("id"),
        docs[text_col].alias("text"),
        docs[language_col].alias("label"),
    ).dropna(subset=["id", "label"])
    sampled_ids_df = F.broadcast(
        bounded_sample(labeled_df, max_examples, balanced=True)
    )
    valid_df = labeled_df.join(sampled_ids_df, ["id", "label"]).where(
        has_letter(F.col("text"))
    )
    sample_df = materialize(
        valid_df.groupBy("turn", "id", "label").agg(F.min("text").alias("text"))
    )

    # Materialize to fix the landmark selection: a limit planned after a Python UDF may lose its order.
    landmarks_df = materialize(
        sample_df.orderBy("turn", "id", "label").limit(landmarks)
    )
    landmark_index, scales = _build_landmark_index(landmarks_df, max_gram)
    if len(scales) == 0:
        return LanguageModel((), np.zeros((NUM_HASH_BUCKETS, 0)), max_gram)
    labels, compressed_counts = _count_shared_ngrams(
        sample_df, landmark_index, len(scales), max_gram
    )
    languages, targets = np.unique(labels, return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} holds more than {MAX_LANGUAGES} languages.")

    coefficients = _fit_kernel_ridge(compressed_counts, scales, targets, ridge)
    weights = np.zeros((NUM_HASH_BUCKETS, len(languages)))
    active_buckets = np.flatnonzero(landmark_index.any(axis=1))
    for buckets in np.split(
        active_buckets, range(_ROW_BATCH_SIZE, len(active_buckets), _ROW_BATCH_SIZE)
    ):
        presence = np.unpackbits(landmark_index[buckets], axis=1, count=len(scales))
        weights[buckets] = presence @ (coefficients * scales[:, None])
    return LanguageModel(tuple(map(str, languages)), weights, max_gram)


def build_ngram_presence_matrix(texts: pa.Array, max_gram: int) -> SparseRows:
    """Build a sparse matrix of hashed n-gram presence, with one L2-normalised row per text.

    Letters are lower-cased, both ends are padded, and each run of non-letters becomes one space.
    """
    characters = CharacterBatch(texts)
    pad_positions = characters.bounds.repeat(2)[1:-1]
    padded = np.insert(
        characters.map(_normalize_code_point, np.uint32), pad_positions, _SPACE
    )
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(characters.bounds) + 2
    )
    keep_mask = padded != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[sizes_to_offsets(np.diff(characters.bounds) + 2)[:-1]] = True
    code_points = padded[keep_mask]
    row_ids = row_ids[keep_mask]

    is_letter = code_points != _SPACE
    hashes = code_points
    ngram_entries = [(row_ids[is_letter], code_points[is_letter])]
    for length in range(2, max_gram + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + code_points[length - 1 :]
        is_same_row = row_ids[: len(hashes)] == row_ids[length - 1 :]
        ngram_entries.append((row_ids[length - 1 :][is_same_row], hashes[is_same_row]))
    counts = SparseRows.count(*map(np.concatenate, zip(*ngram_entries)), len(texts))
    return counts._replace(
        values=np.repeat(counts.sizes.clip(min=1) ** -0.5, counts.sizes)
    )


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, or null for null input."""
    return text.rlike(r"\p{L}")


def _normalize_code_point(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _build_landmark_index(
    landmarks_df: DataFrame, max_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmap index from hash bucket to landmarks, and each landmark's scale factor."""

    def encode_bitmaps(texts: pa.Array) -> Iterator[np.ndarray]:
        ngrams = build_ngram_presence_matrix(texts, max_gram)
        for buckets in np.split(ngrams.columns, ngrams.bounds[1:-1]):
            yield np.packbits(
                np.bincount(buckets, minlength=NUM_HASH_BUCKETS) > 0
            ).view("<u4")

    _, bitmaps = collect_compressed_features(
        landmarks_df, encode_bitmaps, *_SAMPLE_ORDER_COLS
    )
    landmark_index = np.zeros((NUM_HASH_BUCKETS, -(-len(bitmaps) // 8)), np.uint8)
    sizes = np.zeros(len(bitmaps))
    for landmark_id, bitmap in enumerate(bitmaps):
        buckets = np.flatnonzero(
            np.unpackbits(unpacked(bitmap).view(np.uint8)).view(bool)
        )
        landmark_index[buckets, landmark_id // 8] |= 0x80 >> landmark_id % 8
        sizes[landmark_id] = len(buckets)
    return landmark_index, sizes.clip(min=1) ** -0.5


def _count_shared_ngrams(
    sample_df: DataFrame, landmark_index: np.ndarray, landmarks: int, max_gram: int
) -> tuple[list[str], list[bytes]]:
    """Return each example's label and compressed n-gram counts: shared per landmark, then total."""
    broadcast_index = sample_df.sparkSession.sparkContext.broadcast(landmark_index)

    def get_landmark_presence(buckets: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            broadcast_index.value[buckets], axis=1, count=landmarks
        ).astype(np.float32)

    def count_overlaps(texts: pa.Array) -> np.ndarray:
        ngrams = build_ngram_presence_matrix(texts, max_gram)
        # These integer counts are exactly representable in float32.
        counts = ngrams._replace(values=np.ones(len(ngrams.columns))).times(
            get_landmark_presence
        )
        return np.c_[counts, ngrams.sizes]

    try:
        return collect_compressed_features(
            sample_df, count_overlaps, *_SAMPLE_ORDER_COLS
        )
    finally:
        broadcast_index.destroy()


def _fit_kernel_ridge(
    compressed_counts: list[bytes],
    scales: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit one coefficient per landmark and language without building the full kernel matrix."""

    def compute_kernel_block(start: int, num_rows: int) -> np.ndarray:
        counts = np.array(
            list(map(unpacked, compressed_counts[start : start + num_rows]))
        )
        return counts[:, :-1] / np.sqrt(counts[:, -1:].clip(min=1)) * scales

    # The landmarks are the first examples, so the leading rows form the landmark kernel matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(compute_kernel_block(0, len(scales)))
    keep_mask = eigenvalues > 1e-5 * eigenvalues[-1].clip(max=1)
    whitening = eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask])
    gram = ridge * np.eye(keep_mask.sum())
    rhs = 0
    one_hot = np.eye(targets.max() + 1)
    for start in range(0, len(compressed_counts), _ROW_BATCH_SIZE):
        features = compute_kernel_block(start, _ROW_BATCH_SIZE) @ whitening
        gram += features.T @ features
        rhs += features.T @ one_hot[targets[start : start + _ROW_BATCH_SIZE]]
    return whitening @ np.linalg.solve(gram, rhs)
