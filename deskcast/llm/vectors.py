"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004).

Identical vectors are deduplicated first. The rest are L2-normalized, so cosine similarity maps to
Euclidean distance, and bucketed in several hash tables by quantized Gaussian projections. Only ids
are shuffled until a bucket is known to hold at least two vectors. Its vectors are then compared
exactly, one tile pair at a time, and each link is counted in the first table where its endpoints
collide. Tasks emit per-vector link counts and a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.llm.chunks import collect_in_chunks
from deskcast.llm.components import UnionFind, assign_component_ids
from deskcast.llm.texts import mix64
from deskcast.session import materialize, repartition_for_compute

# A bucket id is the table index followed by this many hash bits.
_HASH_BITS = 54
# Projection bin width, as a multiple of the maximum distance between linked vectors.
_RELATIVE_WIDTH = 5
# Target average number of unrelated vectors sharing a vector's bucket.
_FALSE_POSITIVES_PER_BUCKET = 0.05
_MAX_HASH_TABLES = 512
_VECTOR_BATCH_SIZE = 2048
# Floating-point tolerance: a cosine exactly at the threshold may be computed slightly below it.
_EPSILON = 1e-15


@dataclass(frozen=True)
class HashFamily:
    """LSH family: ``tables`` hashes of ``projections`` projections, each binned by ``width``."""

    width: float
    projections: int
    tables: int
    seed: int = 0
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls, min_cosine: float, n_vectors: int, miss_rate: float, seed: int
    ) -> "HashFamily":
        """Choose enough projections to separate unrelated vectors and enough tables for recall.

        A pair exactly at ``min_cosine`` is missed by every table with probability ``miss_rate``;
        closer pairs are missed less often.
        """
        width = _RELATIVE_WIDTH * max(math.sqrt(2 - 2 * min_cosine), 0.01)
        p_near = _collision_probability(_RELATIVE_WIDTH)
        p_far = _collision_probability(width / math.sqrt(2))
        target_projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), p_far)
        )
        max_projections = math.floor(
            math.log(1 - miss_rate ** (1 / _MAX_HASH_TABLES), p_near)
        )
        projections = max(1, min(target_projections, max_projections))
        return cls(
            width,
            projections,
            math.ceil(math.log(miss_rate, 1 - p_near**projections)),
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray, group_hashes: np.ndarray) -> np.ndarray:
        """Return bucket ids of shape (vectors, tables), salted by ``group_hashes``."""
        directions, shifts, multipliers = self._draw(unit_vectors.shape[1])
        bins = np.floor(
            (_quantize(unit_vectors) @ directions + shifts) / self.width
        ).astype(np.int64)
        keys = (
            bins.reshape(len(unit_vectors), self.tables, -1) @ multipliers
            + group_hashes[:, None]
        )
        hashes = (mix64(keys.view(np.uint64)) >> (64 - _HASH_BITS)).view(np.int64)
        return hashes | np.arange(self.tables) << _HASH_BITS

    def _draw(self, dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            total_projections = self.tables * self.projections
            self._drawn[dimension] = (
                _quantize(rng.standard_normal((dimension, total_projections))),
                rng.uniform(0, self.width, total_projections),
                rng.integers(1 << 62, size=self.projections) | 1,
            )
        return self._drawn[dimension]


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    group_col: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    miss_rate: float = 1e-5,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``min_cosine`` and they
    match on ``group_col``, if given. ``n_links`` counts the other rows linked directly.
    ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.
    There are no false positives; a pair at the threshold is missed with probability ``miss_rate``.

    A row is never linked if its group is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different dimensions are not linked. Duplicate rows link to
    each other, null ids are never marked ``kept``, other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("The cosine limit and the miss rate lie between 0 and 1.")
    group = df[group_col] if group_col else F.lit(0)
    input_df = df.select(df[id_col], group, df[vector_col]).toDF(
        "id", "group", "vector"
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = (
        F.col("group").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    nodes = materialize(
        input_df.where(is_valid)
        .groupBy("group", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    max_group_size = nodes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    family = HashFamily.tuned(min_cosine, max_group_size, miss_rate, seed)
    matches = materialize(
        _compare_tile_pairs(
            _build_tile_pairs(nodes, family, tile_size), family, min_cosine
        )
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(
        nodes, matches.select("node", "root").toDF("a", "b")
    )

    # Use a 128-bit digest as the join key to avoid shuffling the vectors.
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    node_stats = nodes.withColumn("vector", digest).join(
        link_counts.join(components, "node"), "node", "left"
    )
    hashed_df = input_df.withColumn("vector", F.when(is_valid, digest))
    component_id = F.coalesce("component_id", "first_id", "id")
    return hashed_df.join(node_stats, ["group", "vector"], "left").select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def _build_tile_pairs(
    nodes: DataFrame, family: HashFamily, tile_size: int
) -> DataFrame:
    """Collect the ``members`` of each tile pair for buckets with at least two vectors."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["vector"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                same_dim_batch = batch.filter(dimensions == dimension)
                for start in range(0, len(same_dim_batch), _VECTOR_BATCH_SIZE):
                    node, vector, salt = same_dim_batch.slice(
                        start, _VECTOR_BATCH_SIZE
                    ).columns
                    buckets = family.buckets(
                        _normalize_vectors(vector), salt.to_numpy()
                    ).ravel()
                    node_ids = node.to_numpy().repeat(family.tables)
                    yield pa.record_batch([buckets, node_ids], ["bucket", "node"])

    salted = nodes.withColumn("salt", F.xxhash64("group"))
    hash_input = salted.select("node", "vector", "salt")
    bucketed = hash_input.mapInArrow(assign_buckets, "bucket long, node long")
    tiles = collect_in_chunks(bucketed, "bucket", "node", "node", tile_size, min_rows=2)
    tiles = tiles.toDF("bucket", "tiles", "tile", "nodes")
    # Similar vectors collide in most tables, so deduplicate buckets by members, keeping the first.
    split_bucket = F.when(F.col("tiles") > 1, F.col("bucket"))
    members = (
        tiles.groupBy(split_bucket, "tiles", "tile", "nodes")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "tiles", "tile", F.explode("nodes").alias("node"))
        .join(salted, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
    )
    member = F.struct("node", "copies", "tile", "vector")
    return (
        repartition_for_compute(members, "bucket", "low", "high")
        .groupBy("bucket", "low", "high", "salt", "group", F.size("vector"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("bucket", "low", "high", "salt", "members")
    )


def _compare_tile_pairs(
    tile_pairs: DataFrame, family: HashFamily, min_cosine: float
) -> DataFrame:
    """Return the new ``links`` count and union-find ``root`` per tile pair and linked ``node``."""

    def compare_pair(
        bucket: int, low: int, high: int, salt: int, members: pa.Array
    ) -> np.ndarray:
        unit_vectors = _normalize_vectors(members.field("vector"))
        tile = members.field("tile").to_numpy()
        left = np.flatnonzero(tile == low)
        right = np.flatnonzero(tile == high)
        rows, columns = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine - _EPSILON
        )
        is_unique_pair = (rows < columns) | (low != high)
        left = left[rows[is_unique_pair]]
        right = right[columns[is_unique_pair]]
        if len(left) == 0:
            return np.empty((3, 0), np.int64)

        for prior_buckets in family.buckets(unit_vectors, np.array([salt])).T[
            : bucket >> _HASH_BITS
        ]:
            is_new = prior_buckets[left] != prior_buckets[right]
            left, right = left[is_new], right[is_new]
        node = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        links = np.bincount(np.r_[left, right], copies[np.r_[right, left]], len(node))
        forest = UnionFind(len(node))
        forest.link(left, right)
        return np.array([node, links.astype(np.int64), node[forest.roots]])[
            :, links > 0
        ]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (column.to_pylist() for column in batch.columns[:4])
            matches = map(
                compare_pair, *keys, (members.values for members in batch["members"])
            )
            yield pa.record_batch(
                list(np.hstack(list(matches))), ["node", "links", "root"]
            )

    return tile_pairs.mapInArrow(compare_batches, "node long, links long, root long")


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.square(values).sum(axis=1, keepdims=True))


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2**-20 so dot products are exact and buckets match across tasks."""
    return np.rint(values * 2.0**20) / 2.0**20


def _collision_probability(relative_width: float) -> float:
    """Return the probability that two points share a bin, given bin width over their distance."""
    correction = (
        math.sqrt(2 / math.pi) / relative_width * -math.expm1(-(relative_width**2) / 2)
    )
    return math.erf(relative_width / math.sqrt(2)) - correction
