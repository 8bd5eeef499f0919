"""Minimum covariance determinant (MCD) estimation for many groups of vectors of any size.

Follows Rousseeuw and Van Driessen (1999). Each group is hash-partitioned into chunks. A few chunks
each compute an initial estimate, then concentration steps (C-steps) run over all chunks until the
determinant converges. A C-step needs only sums: each chunk aggregates its moments by distance band,
and bands are included nearest first until they reach the support fraction, with the last band
weighted fractionally.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deskcast.llm.chunks import collect_in_chunks, force_shuffle_key
from deskcast.session import materialize

# Log-spaced band edges for squared Mahalanobis distances, about 4% apart.
_BAND_EDGES = np.exp2(np.arange(-128, 129) / 16)
_STARTING_CHUNKS = 5
_RANDOM_STARTS = 8
# A fit has converged when a C-step lowers the log-determinant by less than this.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """MCD estimator for one group. An estimate is the centre followed by the flattened covariance.

    ``support`` is the fraction of vectors whose covariance determinant is minimized. The squares of
    ``resolution`` are added to the variances as regularization. Otherwise a mostly constant feature
    would make the covariance singular and give any other value an infinite distance.
    """

    resolution: Sequence[float]
    support: float = 0.75

    def search(self, values: np.ndarray) -> np.ndarray:
        """Find the best estimate, initializing from the median and from small random subsets."""
        num_features = len(self.resolution)
        vectors = values.reshape(-1, num_features)
        rng = np.random.default_rng(0)
        candidates = [
            self._pack(
                np.median(vectors, axis=0), np.zeros((num_features, num_features))
            )
        ]
        for _ in range(_RANDOM_STARTS):
            subset = rng.choice(vectors, num_features + 1)
            candidates.append(
                self._pack(subset.mean(axis=0), np.atleast_2d(np.cov(subset.T)))
            )

        def c_step(estimate: np.ndarray) -> np.ndarray:
            return self.concentrate(self.band_moments(values, estimate))

        best = min(
            (c_step(c_step(candidate)) for candidate in candidates),
            key=self.log_determinant,
        )
        while (
            self.log_determinant(refined := c_step(best))
            < self.log_determinant(best) - _TOLERANCE
        ):
            best = refined
        return best

    def band_moments(self, values: np.ndarray, estimate: np.ndarray) -> np.ndarray:
        """Compute the count, feature sums and sums of feature products for each distance band."""
        centre, covariance = self._unpack(estimate)
        vectors = values.reshape(-1, len(centre))
        squared_distances = np.square(
            (vectors - centre) @ _whitening_matrix(covariance).T
        ).sum(axis=1)
        bands = np.searchsorted(_BAND_EDGES, squared_distances)
        columns = [np.ones(len(vectors)), *vectors.T]
        products = (
            columns[i] * columns[j] for i, j in zip(*np.triu_indices(len(columns)))
        )
        return np.ravel(
            [np.bincount(bands, product, len(_BAND_EDGES) + 1) for product in products]
        )

    def concentrate(self, moments: np.ndarray) -> np.ndarray:
        """Re-estimate the centre and covariance from the nearest ``support`` fraction of data."""
        moments = moments.reshape(-1, len(_BAND_EDGES) + 1)
        counts = moments[0]
        remaining = math.ceil(self.support * round(counts.sum())) - (
            counts.cumsum() - counts
        )
        return self._estimate(
            moments @ (remaining / counts.clip(min=1)).clip(0, 1), self.support
        )

    def reweighted(self, moments: np.ndarray) -> np.ndarray:
        """Return the centre and whitening matrix of the vectors within the 97.5% ellipsoid."""
        moments = moments.reshape(-1, len(_BAND_EDGES) + 1)
        cutoff_band = np.searchsorted(
            _BAND_EDGES, chi_square_quantile(0.975, len(self.resolution))
        )
        centre, covariance = self._unpack(
            self._estimate(moments[:, : cutoff_band + 1].sum(1), 0.975)
        )
        return np.append(centre, _whitening_matrix(covariance))

    def log_determinant(self, estimate: np.ndarray) -> float:
        """Return the log-determinant of the covariance, the objective that C-steps minimize."""
        return np.linalg.slogdet(self._unpack(estimate)[1]).logabsdet

    def _estimate(self, sums: np.ndarray, fraction: float) -> np.ndarray:
        """Build an estimate, corrected for truncating a Gaussian to its central ``fraction``."""
        num_features = len(self.resolution)
        means = np.zeros((num_features + 1, num_features + 1))
        means[np.triu_indices(num_features + 1)] = means.T[
            np.triu_indices(num_features + 1)
        ] = (sums / sums[0])
        centre = means[0, 1:]
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, num_features), num_features + 2
        )
        return self._pack(
            centre, consistency_factor * (means[1:, 1:] - np.outer(centre, centre))
        )

    def _pack(self, centre: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        return np.append(centre, covariance + np.diag(np.square(self.resolution)))

    def _unpack(self, estimate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_features = len(self.resolution)
        return estimate[:num_features], estimate[num_features:].reshape(
            num_features, num_features
        )


def fit_groups(
    df: DataFrame, estimator: RobustCovarianceEstimator, chunk_rows: int = 8192
) -> DataFrame:
    """Compute each group's reweighted ``fit`` from ``group``, ``id`` and ``vector`` columns."""
    chunked = collect_in_chunks(df, "group", "id", "vector", chunk_rows)
    chunks = materialize(
        chunked.withColumn("values", F.flatten("members")).drop("members")
    )

    def compute_state(moments: np.ndarray) -> tuple:
        estimate = estimator.concentrate(moments)
        return (
            estimator.log_determinant(estimate),
            estimate,
            estimator.reweighted(moments),
        )

    def compute_initial_state(values: np.ndarray) -> tuple:
        return compute_state(estimator.band_moments(values, estimator.search(values)))

    state_schema = "struct<volume: double, estimate: array<double>, fit: array<double>>"
    initial_chunks = chunks.where(F.col("chunk") < _STARTING_CHUNKS)
    states = materialize(
        initial_chunks.withColumn(
            "state", _apply_row_udf(compute_initial_state, state_schema, "values")
        )
        .groupBy("group", (F.col("chunks") == 1).alias("is_done"))
        .agg(F.min("state").alias("state"))
    )
    converged_states = [states.where("is_done")]
    while not (active_states := states.where(~F.col("is_done"))).isEmpty():
        moments = _apply_row_udf(
            estimator.band_moments, "array<double>", "values", "state.estimate"
        )
        group_moments = (
            chunks.join(active_states, "group")
            .select(
                "group", F.col("state.volume").alias("before"), moments.alias("moments")
            )
            .groupBy(force_shuffle_key("group", "before"))
            .agg(
                vector_to_array(Summarizer.sum(array_to_vector("moments"))).alias(
                    "moments"
                )
            )
        )
        next_states = group_moments.select(
            "key.*",
            _apply_row_udf(compute_state, state_schema, "moments").alias("state"),
        )
        has_converged = F.col("state.volume") > F.col("before") - _TOLERANCE
        # The initial determinant comes from a single chunk, so it is not comparable to the group's.
        has_converged &= F.lit(len(converged_states) > 1)
        states = materialize(
            next_states.select("group", has_converged.alias("is_done"), "state")
        )
        converged_states.append(states.where("is_done"))
    return reduce(DataFrame.union, converged_states).select("group", "state.fit")


def squared_mahalanobis_distance(
    vector: Column, fit: Column, num_features: int
) -> Column:
    """Compute the squared Mahalanobis distance of ``vector`` from the fitted distribution."""
    centred = [vector[j] - fit[j] for j in range(num_features)]
    whitened = (
        sum(fit[num_features * (i + 1) + j] * centred[j] for j in range(i + 1))
        for i in range(num_features)
    )
    return sum(F.pow(component, 2) for component in whitened)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square cumulative distribution function with ``dof`` degrees of freedom."""
    half = value / 2
    probability = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    for k in range(dof % 2, dof, 2):
        probability -= half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance))


def _apply_row_udf(function: Callable, result_type: str, *columns: str) -> Column:
    """Apply a NumPy function row by row to array columns that hold whole chunks or their sums."""

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            function(*(cell.values.to_numpy() for cell in row)) for row in zip(*arrays)
        ]
        return pa.array(results, arrow_type)

    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    return F.arrow_udf(apply_to_batch, spark_type)(*columns)
