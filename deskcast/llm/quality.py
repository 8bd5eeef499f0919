"""A k-nearest-neighbours document quality classifier based on latent semantic analysis (LSA).

Terms are words, punctuation runs, word-shape bigrams and repetition markers. They are weighted by
inverse document frequency (IDF) over the whole corpus and projected onto the top singular vectors
of the labelled examples (Deerwester et al., 1990).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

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
from deskcast.llm.texts import (
    CharacterBatch,
    iter_slices,
    run_start_mask,
    mix64,
    compute_window_hashes,
)

# Minimum score for a document to be used as training data.
MIN_QUALITY = 0.3

_BLANK, _LOWER, _UPPER, _DIGIT, _SYMBOL = range(5)
# Token n-grams of this length are flagged as repetitions when they recur within a text.
_REPEAT_RUN_LENGTH = 6
_MATMUL_BATCH_SIZE = 128
_MAX_VALIDATION_EXAMPLES = 2048
# Round cosine similarities so that ties do not depend on floating-point summation order.
_COSINE_DIGITS = 9


@dataclass(frozen=True)
class TermWeights:
    """The vocabulary's hash buckets (``slots``), in ascending order, and their ``weights``."""

    slots: np.ndarray
    weights: np.ndarray

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return term counts with one row per text and one column per vocabulary term."""
        counts = compute_term_frequencies(texts)
        bucket_to_column = np.full(NUM_HASH_BUCKETS, -1, np.int32)
        bucket_to_column[self.slots] = np.arange(len(self.slots))
        remapped = counts._replace(columns=bucket_to_column[counts.columns])
        return remapped.where(remapped.columns >= 0)

    def weighted(self, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the square root of each count multiplied by its term weight."""
        return np.sqrt(counts) * self.weights[columns]

    def matrix(self, texts: pa.Array) -> SparseRows:
        """Return the TF-IDF matrix of ``texts``."""
        term_counts = self.counts(texts)
        return term_counts._replace(
            values=self.weighted(term_counts.columns, term_counts.values)
        )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model with LSA projection ``axes`` and the examples' unit ``vectors`` and labels."""

    terms: TermWeights
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector, or as zeros if it has no vocabulary terms."""
        blocks = [
            self.terms.matrix(text_slice).times(self.axes.__getitem__)
            for text_slice in iter_slices(texts)
        ]
        return _normalize_rows(np.vstack(blocks))

    def vote(
        self, vectors: np.ndarray, exclude_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity.

        ``exclude_indices`` gives one example to exclude per vector, for leave-one-out validation.
        """
        scores = np.full(len(vectors), self.labels.mean() if len(self.labels) else 0.5)
        if len(self.labels) == 0:
            return scores
        kth = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(vectors), _MATMUL_BATCH_SIZE):
            cosines = vectors[start : start + _MATMUL_BATCH_SIZE] @ self.vectors.T
            if exclude_indices is not None:
                cosines[
                    np.arange(len(cosines)),
                    exclude_indices[start : start + len(cosines)],
                ] = -1
            thresholds = (
                np.partition(cosines, kth, axis=1)[:, kth] - 10.0**-_COSINE_DIGITS
            )
            neighbour_indices = np.flatnonzero(
                cosines > thresholds.clip(min=0)[:, None]
            )
            rows, examples = np.divmod(neighbour_indices, len(self.labels))
            weights = cosines.ravel()[neighbour_indices].round(_COSINE_DIGITS)
            weight_sums = np.bincount(rows, weights, len(cosines))
            label_sums = np.bincount(
                rows, weights * self.labels[examples], len(cosines)
            )
            np.divide(
                label_sums,
                weight_sums,
                out=scores[start : start + len(cosines)],
                where=weight_sums > 0,
            )
        return scores

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Score each full text from 0 to 1 by exact k-NN search against the broadcast model.

        All examples tied with the k-th neighbour are included. A text with no similar examples,
        such as a null or empty one, gets the mean label. A model with no examples returns 0.5.
        """
        broadcast_model = broadcast_object(spark, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.vote(broadcast_model.value.embed(texts))
            )

        return F.arrow_udf(score_batch, "double")(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 8192,
    max_terms: int = 4096,
    dimensions: int = 32,
    neighbours: Sequence[int] = (5, 9, 15, 25),
) -> QualityModel:
    """Fit IDF weights on all ``docs`` and embed up to ``max_examples`` labelled documents.

    The best k in ``neighbours`` is selected by leave-one-out validation.

    Labels are 0 or 1. Null labels, null ids and labels with no matching document are dropped.
    Examples are deduplicated by id and their labels averaged. Other columns are ignored, and either
    table may be empty. Collected and broadcast data is bounded by ``max_examples * max_terms``.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    terms = compute_idf_weights(texts.select("text"), max_terms)
    raw_labels = labels.select(labels[id_col], labels[label_col].cast("double")).toDF(
        "id", "mark"
    )
    mean_labels = raw_labels.dropna().groupBy("id").agg(F.avg("mark").alias("label"))
    sampled_labels = bounded_sample(
        mean_labels.join(texts, "id", "left_semi"), max_examples
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text"))
    )

    train_labels, examples = _collect_example_term_counts(
        sample.toDF("id", "label", "text"), terms
    )
    iter_blocks = partial(_iter_dense_blocks, examples, terms)
    axes = _compute_top_singular_vectors(iter_blocks, len(terms.slots), dimensions)
    vectors = _normalize_rows(np.vstack([block @ axes for block in iter_blocks()]))
    val_indices = np.arange(
        0, len(train_labels), len(train_labels) // _MAX_VALIDATION_EXAMPLES + 1
    )
    return min(
        (QualityModel(terms, axes, vectors, train_labels, k) for k in neighbours),
        key=lambda model: np.square(
            model.vote(vectors[val_indices], val_indices) - train_labels[val_indices]
        ).sum(),
    )


def compute_idf_weights(texts: DataFrame, max_terms: int) -> TermWeights:
    """Compute smoothed IDF weights for the top ``max_terms`` terms by document frequency."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra bucket holds the total document count.
        totals = np.zeros(NUM_HASH_BUCKETS + 1, np.int64)
        for batch in batches:
            totals[NUM_HASH_BUCKETS] += len(batch)
            for text_slice in iter_slices(batch[0]):
                np.add.at(totals, compute_term_frequencies(text_slice).columns, 1)
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["slot", "texts"]
        )

    bucket_counts = (
        texts.mapInArrow(count_doc_frequencies, "slot long, texts long")
        .groupBy("slot")
        .sum("texts")
    )
    ranked_buckets = bucket_counts.toDF("slot", "texts").orderBy(
        F.desc("texts"), F.desc("slot")
    )
    counts_by_bucket = dict(ranked_buckets.limit(max_terms + 1).collect())
    num_docs = counts_by_bucket.pop(NUM_HASH_BUCKETS, 0)
    buckets = sorted(counts_by_bucket)
    frequencies = np.array([counts_by_bucket[bucket] for bucket in buckets])
    return TermWeights(
        np.array(buckets, np.intp), 1 + np.log((1 + num_docs) / (1 + frequencies))
    )


def compute_term_frequencies(texts: pa.Array) -> SparseRows:
    """Count hashed terms in each text. Case is preserved because it is a strong quality signal."""
    chars = CharacterBatch(texts)
    char_types = chars.map(_classify_char)
    is_boundary = np.append(
        run_start_mask(np.where(char_types == _UPPER, np.uint8(_LOWER), char_types)),
        True,
    )
    is_boundary[chars.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = char_types[boundaries[:-1]] != _BLANK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    rows = np.arange(len(texts), dtype=np.uint64).repeat(
        np.diff(starts.searchsorted(chars.bounds))
    )

    # Hash each token from its first character and its character bigrams.
    code_points = chars.map(ord, np.uint64)
    prefix_sums = np.insert(mix64(compute_window_hashes(code_points, 2)).cumsum(), 0, 0)
    token_hashes = mix64(
        prefix_sums[ends - 1] - prefix_sums[starts] + code_points[starts]
    )
    word_shapes = (char_types[starts] * 8 + char_types[ends - 1]).astype(np.uint64)
    shapes = np.where(char_types[starts] == _SYMBOL, token_hashes, word_shapes)
    is_same_text = rows[1:] == rows[:-1]

    ngram_hashes = compute_window_hashes(token_hashes + rows, _REPEAT_RUN_LENGTH)
    order = np.argsort(ngram_hashes)
    repeat_starts = order[~run_start_mask(ngram_hashes[order])]
    repeat_starts = repeat_starts[
        rows[repeat_starts] == rows[repeat_starts + _REPEAT_RUN_LENGTH - 1]
    ]
    word_indices = np.flatnonzero(char_types[starts] != _SYMBOL)
    consecutive_repeats = word_indices[
        ~run_start_mask((token_hashes + rows)[word_indices])
    ]
    features = [
        (rows, token_hashes),
        (rows[1:][is_same_text], compute_window_hashes(shapes, 2)[is_same_text]),
        (rows[repeat_starts], np.full(len(repeat_starts), 1, np.uint64)),
        (rows[consecutive_repeats], np.full(len(consecutive_repeats), 2, np.uint64)),
    ]
    term_rows, terms = map(np.concatenate, zip(*features))
    return SparseRows.count(
        term_rows, (mix64(terms) >> 32).astype(np.uint32), len(texts)
    )


def _classify_char(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _BLANK if character.isspace() else _DIGIT if character.isdigit() else _SYMBOL


def _collect_example_term_counts(
    sample: DataFrame, terms: TermWeights
) -> tuple[np.ndarray, list[bytes]]:
    """Collect labels and compressed features (term indices, then counts), ordered by id."""

    def extract_features(texts: pa.Array) -> list[np.ndarray]:
        counts = terms.counts(texts)
        return np.hsplit(np.array([counts.columns, counts.values]), counts.bounds[1:-1])

    labels, compressed_features = collect_compressed_features(
        sample, extract_features, "id"
    )
    return np.array(labels, float), compressed_features


def _iter_dense_blocks(
    examples: list[bytes], terms: TermWeights
) -> Iterator[np.ndarray]:
    """Yield dense blocks of L2-normalized TF-IDF rows, or one empty block for empty input."""
    if not examples:
        yield np.zeros((0, len(terms.slots)))
    for start in range(0, len(examples), _MATMUL_BATCH_SIZE):
        batch = [
            unpacked(example).reshape(2, -1)
            for example in examples[start:][:_MATMUL_BATCH_SIZE]
        ]
        columns, counts = np.hstack(batch)
        rows = np.arange(len(batch)).repeat([example.shape[1] for example in batch])
        block = np.zeros((len(batch), len(terms.slots)))
        values = terms.weighted(columns, counts)
        block[rows, columns] = values / np.sqrt(np.bincount(rows, values**2))[rows]
        yield block


def _compute_top_singular_vectors(
    iter_blocks: Callable[[], Iterator[np.ndarray]], width: int, dimensions: int
) -> np.ndarray:
    """Compute top right singular vectors by randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal((width, dimensions + 16))
    for _ in range(4):
        basis, _ = np.linalg.qr(
            sum(block.T @ (block @ basis) for block in iter_blocks())
        )
    projected = np.vstack([block @ basis for block in iter_blocks()])
    _, singular_values, vt = np.linalg.svd(projected, full_matrices=False)
    return (
        basis
        @ vt[singular_values > 1e-6 * singular_values.max(initial=0)][:dimensions].T
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-6)
