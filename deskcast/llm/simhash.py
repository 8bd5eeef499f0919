"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated, then partitioned into tiles by population count (popcount). Two
tiles are compared only if their popcounts differ by at most the Hamming radius, since flipping a
bit changes the popcount by one. For a large corpus, popcounts are computed separately for each
half, quarter or byte of a fingerprint, which prunes more tile pairs without missing any matches.
The cost is still quadratic in the number of distinct fingerprints, but no task holds more than two
tiles or emits more edges than they have members.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.llm.chunks import collect_in_chunks, force_shuffle_key
from deskcast.llm.components import UnionFind, assign_component_ids
from deskcast.llm.texts import to_bytes_list
from deskcast.operators.joins import broadcast_if_small
from deskcast.session import materialize, repartition_for_compute

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 16
# Comparisons per NumPy call, sized so that intermediate results fit in a core's cache.
_COMPARISON_BATCH_SIZE = 1 << 16
# A cell id encodes the popcounts of a fingerprint's parts as digits in this base.
_CELL_BASE = 256


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in over half the shingles' XXH64 hashes.

    ASCII letters are lowercased, and each shingle's words are joined by a single space. Every
    occurrence of a shingle is counted. A text with fewer than ``shingle_words`` words forms one
    shingle, and null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, seed) for shingle in shingles], "<u8"
        )
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(
                axis=0, dtype=np.int32
            )
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, to_bytes_list(texts))), "<i8")
        )

    return F.arrow_udf(hash_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    radius: int = 4,
    shingle_words: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_size: int = 1 << 15,
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``fingerprint`` and ``component_id``.

    Documents match if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. Texts are not truncated. Null
    and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces empty output.
    """
    node = fingerprint(docs[text_col], shingle_words).alias("node")
    fingerprints = materialize(docs.select(docs[id_col].alias("id"), node))
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("first_id")))
    components = assign_component_ids(
        nodes, find_hamming_edges(nodes, radius, tile_size)
    )
    labelled_nodes = materialize(nodes.join(components, "node", "left"))
    return fingerprints.join(labelled_nodes, "node").select(
        F.col("id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **kwargs
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Groups come from ``find_near_duplicate_groups``. Rows that share an id are treated as one
    document, and only the row whose text sorts first is kept. Rows with a null id cannot be
    distinguished, so all of them are kept.

    The ids with rows to drop are counted and broadcast if small enough, which avoids shuffling the
    texts. Otherwise a shuffle join is used, and adaptive query execution splits skewed partitions.
    """
    groups = find_near_duplicate_groups(
        docs, id_col=id_col, text_col=text_col, **kwargs
    )
    duplicate_ids = materialize(
        groups.toDF("id", "fingerprint", "component_id")
        .dropna(subset="id")
        .groupBy("id")
        .agg(
            F.expr("bool_and(id = component_id) AS is_first"),
            F.count("*").alias("copies"),
        )
        .where("NOT is_first OR copies > 1")
    )
    keyed_docs = docs.select(docs[id_col].alias("id"), F.struct("*").alias("row"))
    unaffected_docs = keyed_docs.join(
        broadcast_if_small(duplicate_ids.select("id")), "id", "left_anti"
    )
    canonical_copies = keyed_docs.join(
        broadcast_if_small(duplicate_ids.where("is_first").select("id")), "id"
    )
    first_row = F.min_by("row", F.struct(F.col("row")[text_col])).alias("row")
    deduplicated = canonical_copies.groupBy(force_shuffle_key("id")).agg(first_row)
    return unaffected_docs.select("row.*").union(deduplicated.select("row.*"))


def find_hamming_edges(nodes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct ``node`` values within ``radius`` bits."""
    if not 0 <= radius <= _FINGERPRINT_BITS:
        raise ValueError(f"The radius is between 0 and {_FINGERPRINT_BITS} bits.")
    num_parts = counted_parts(nodes.count(), tile_size)
    tiles = materialize(_build_tiles(nodes, num_parts, tile_size))
    forward_offsets = [
        offset for offset in _neighbour_cell_offsets(num_parts, radius) if offset >= 0
    ]
    offsets = F.from_json(F.lit(str(forward_offsets)), "array<long>")

    left, right = (
        tiles.toDF(f"{side}_cell", f"{side}_tile", side) for side in ("left", "right")
    )
    tile_offsets = left.select(
        "left_cell", "left_tile", F.explode(offsets).alias("step")
    )
    tile_pairs = (
        tile_offsets.withColumn("right_cell", F.col("left_cell") + F.col("step"))
        .join(right.drop("right"), "right_cell")
        .where((F.col("step") > 0) | (F.col("left_tile") <= F.col("right_tile")))
        .join(left, ["left_cell", "left_tile"])
        .join(right, ["right_cell", "right_tile"])
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(*batch.columns):
                edges = _find_tile_edges(
                    left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
                )
                yield pa.record_batch(list(edges), ["a", "b"])

    repartitioned = repartition_for_compute(
        tile_pairs, "left_cell", "left_tile", "right_cell", "right_tile"
    )
    return repartitioned.select("left", "right").mapInArrow(
        compare_tiles, "a long, b long"
    )


def counted_parts(num_fingerprints: int, tile_size: int) -> int:
    """Return the highest part count whose largest cell is expected to fill a quarter of a tile."""

    def largest_cell_fraction(num_parts: int) -> float:
        part_bits = _FINGERPRINT_BITS // num_parts
        return (math.comb(part_bits, part_bits // 2) / 2**part_bits) ** num_parts

    candidates = [
        p
        for p in (2, 4, 8)
        if 4 * num_fingerprints * largest_cell_fraction(p) >= tile_size
    ]
    return max(candidates, default=1)


def _build_tiles(nodes: DataFrame, num_parts: int, tile_size: int) -> DataFrame:
    """Return each tile's cell, index and sorted members. Oversized cells are split by hash."""
    part_bits = _FINGERPRINT_BITS // num_parts
    mask = F.lit(-1 if num_parts == 1 else (1 << part_bits) - 1).cast("long")
    popcounts = (
        F.bit_count(F.shiftright("node", part_bits * n).bitwiseAND(mask))
        for n in range(num_parts)
    )
    cell = sum(
        popcount.cast("long") * _CELL_BASE**n for n, popcount in enumerate(popcounts)
    )
    node_cells = nodes.select("node", cell.alias("cell"))
    return collect_in_chunks(node_cells, "cell", "node", "node", tile_size).drop(
        "chunks"
    )


def _neighbour_cell_offsets(num_parts: int, radius: int) -> list[int]:
    """Return the offsets to cells whose popcounts are within L1 distance ``radius``."""
    if num_parts == 0:
        return [0]
    return [
        delta + _CELL_BASE * rest
        for delta in range(-radius, radius + 1)
        for rest in _neighbour_cell_offsets(num_parts - 1, radius - abs(delta))
    ]


def _find_tile_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the matching pairs between two tiles, which may be identical."""
    nodes = np.union1d(left, right)
    left_indices = np.searchsorted(nodes, left)
    right_indices = np.searchsorted(nodes, right)
    union_find = UnionFind(len(nodes))
    is_same_tile = len(nodes) == len(left)
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    batch_rows = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for row_start in range(0, len(left), batch_rows):
        col_start = row_start + 1 if is_same_tile else 0
        distances = np.bitwise_count(
            left[row_start : row_start + batch_rows, None] ^ right[col_start:]
        )
        if distances.min(initial=_FINGERPRINT_BITS + 1) <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            union_find.link(
                left_indices[row_start + rows], right_indices[col_start + columns]
            )
    roots = nodes[union_find.roots]
    return nodes[nodes != roots], roots[nodes != roots]
