"""Cross-document passage deduplication with a count-min sketch prefilter.

1. Each block of documents sketches its distinct word windows. The sketches are merged into a
   count-min sketch (Cormode and Muthukrishnan, 2005) of how many blocks contain each window.
2. Only windows estimated to occur in at least two blocks are grouped by 128-bit fingerprint to find
   the first document containing each. The sketch never underestimates, so no duplicate is missed.
3. Each block removes the windows that occur in an earlier document from any block.

A fixed-size sketch saturates as the corpus grows and stops filtering anything. This one scales with
the input, with four counters per window in each row. It is sharded by hash and stays on the
executors: each block's sketch is shuffled in sparse form, as the 4-byte address of each window's
counters, and the estimates are returned as flags.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskcast.llm.blocks import DocumentBlock, BlockPartitionedCorpus, Parcels
from deskcast.llm.texts import (
    WordBatch,
    count_per_segment,
    run_start_mask,
    mix64,
    compute_window_hashes,
)

SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 4

_CANDIDATE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("first_id", "<i8"), ("slot", "<u4")]
)
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Returns every row with its cleaned text, ``n_words`` (before cleaning), ``n_removed`` and
    ``removed_spans`` (half-open ranges of word indices). Windows are matched on the original text.
    Whitespace following a removed word is also removed; all other bytes are preserved.

    Ids must be integers. Rows with equal ids are not deduplicated against each other, and null ids
    sort last. Null texts become empty. Repeats within a document are kept, as are texts shorter
    than ``window`` words. Other columns pass through unless a result column overwrites them. Empty
    input produces empty output. Task memory scales with ``block_bytes`` plus the longest text, or
    with ``shard_bytes``; neither setting affects the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = BlockPartitionedCorpus(docs, id_col, text_col, block_bytes)
    n_shards = blocks.parts_of(shard_bytes)

    def build_sketch(block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        windows = _WindowIndex(block, window)
        return windows.shards(n_shards), windows.low.astype("<u4")

    def select_candidates(block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        windows = _WindowIndex(block, window)
        slots = np.flatnonzero(block.replies)
        fields = [
            windows.high[slots],
            windows.low[slots],
            windows.first_id[slots],
            slots,
        ]
        return windows.shards(n_shards)[slots], np.asarray(
            np.rec.fromarrays(fields, _CANDIDATE_DTYPE)
        )

    def clean_block(block: DocumentBlock) -> dict:
        windows = _WindowIndex(block, window)
        duplicate_starts = windows.repeats(held_earlier=block.replies.view("<u4"))
        words = windows.words
        is_removed = windows.words.covered(duplicate_starts, window)
        texts, spans = _remove_words(words, is_removed)
        return {
            text_col: texts,
            "n_words": words.counts,
            "n_removed": count_per_segment(is_removed, words.bounds),
            "removed_spans": spans,
        }

    candidate_flags = blocks.exchange(build_sketch, _flag_repeated)
    duplicate_slots = blocks.exchange(
        select_candidates, _find_duplicate_slots, candidate_flags
    )
    return blocks.finish(
        clean_block, f"`{text_col}` string, {_ADDED_COLUMNS_SCHEMA}", duplicate_slots
    )


def estimate_counts(addresses: np.ndarray) -> np.ndarray:
    """Merge sparse sketches into one count-min shard and return each entry's estimated count."""
    width = np.uint64(COUNTERS_PER_WINDOW * len(addresses) + 1)
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for row in range(SKETCH_DEPTH):
        cells = (mix64(addresses + np.uint64(row << 32)) >> 32) * width >> 32
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells.view(np.int64), np.uint32(1))
        np.minimum(estimates, counters[cells.view(np.int64)], out=estimates)
    return estimates


def _flag_repeated(received: Parcels) -> Parcels:
    addresses, offsets = received.view("<u4")
    return Parcels(estimate_counts(addresses) > 1, offsets)


def _find_duplicate_slots(received: Parcels) -> Parcels:
    candidates, offsets = received.view(_CANDIDATE_DTYPE)
    order, is_group_start = _group_fingerprints(candidates["high"], candidates["low"])
    ids = candidates["first_id"][order]
    is_duplicate = np.empty(len(candidates), bool)
    is_duplicate[order] = (
        ids
        > np.minimum.reduceat(ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    duplicate_indices = np.flatnonzero(is_duplicate)
    return Parcels(
        candidates["slot"][duplicate_indices],
        np.searchsorted(duplicate_indices, offsets),
    )


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints and a mask of group starts in that order."""
    order = np.argsort(high)
    high_changed = run_start_mask(high[order])
    if (run_start_mask(low[order]) & ~high_changed).any():
        order = np.lexsort((low, high))
        return order, high_changed | run_start_mask(low[order])
    return order, high_changed


class _WindowIndex:
    """Index of a block's distinct windows. Slots are ordered by fingerprint, not by row."""

    def __init__(self, block: DocumentBlock, width: int) -> None:
        self.words = WordBatch(block.texts)
        starts = self.words.window_starts(width)
        high, low = (
            compute_window_hashes(half, width)[starts] for half in self.words.hashes()
        )
        order, self._is_new = _group_fingerprints(high, low)
        ids = block.ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        self._starts = starts[order]
        self._ids = self.words.per_word(ids)[self._starts]
        group_starts = np.flatnonzero(self._is_new)
        self.high = high[order[group_starts]]
        self.low = low[order[group_starts]]
        self.first_id = np.minimum.reduceat(self._ids, group_starts)

    def shards(self, n_shards: int) -> np.ndarray:
        return (self.high >> 32) * np.uint64(n_shards) >> 32

    def repeats(self, held_earlier: np.ndarray) -> np.ndarray:
        """Return the starts of duplicate windows, given the slots seen earlier in other blocks."""
        in_other_block = np.zeros(len(self.high), bool)
        in_other_block[held_earlier] = True
        slots = np.cumsum(self._is_new) - 1
        return self._starts[in_other_block[slots] | (self._ids > self.first_id[slots])]


def _remove_words(
    words: WordBatch, is_removed: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove the flagged words and return the cleaned texts with the removed spans of each."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.bounds] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    span_rows = np.searchsorted(words.bounds, starts, "right") - 1
    span_offsets = np.searchsorted(starts, words.bounds)

    byte_starts = words.starts[starts].tolist()
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[span_rows + 1]).tolist()
    data, texts = words.data.tobytes(), []
    for row, (first, last) in enumerate(zip(span_offsets[:-1], span_offsets[1:])):
        text_start, text_end = words.byte_bounds[row : row + 2]
        retained_ranges = zip(
            [text_start, *byte_ends[first:last]], [*byte_starts[first:last], text_end]
        )
        texts.append(b"".join(data[left:right] for left, right in retained_ranges))

    row_offsets = words.bounds[span_rows]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], ["start", "end"]
    )
    cleaned = pa.array(texts, pa.binary()).view(pa.string())
    return cleaned, pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
