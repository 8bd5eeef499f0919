"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once.

Each block of documents is split into pre-tokens, keeping their positions. The distinct words are
shuffled by hash, so all occurrences of a word go to one shard, which encodes it once. The token ids
are then joined back to the blocks and reassembled by position.
"""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.llm.blocks import DocumentBlock, BlockPartitionedCorpus, Parcels
from deskcast.llm.texts import (
    CharacterBatch,
    to_binary_array,
    sizes_to_offsets,
    to_bytes_list,
    count_per_segment,
    flatten_bytes,
    iter_slices,
    run_start_mask,
)

# Matches contractions, then words, numbers and symbols with their leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITE_SPACE = 1

# Batch size is capped: decoding often shares a task with encoding, and batches are copied repeatedly.
_ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Terminates each word in a payload. This byte never occurs in UTF-8.
_END_OF_WORD_MARKER = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping and a pre-tokenization pattern. Token ids are also the merge ranks."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]))),
            pattern,
        )

    def token_table(self) -> pa.Table:
        """Return an Arrow table with the ``id`` and ``bytes`` of each token."""
        ids = pa.array(self.ranks.values(), pa.int32())
        tokens = list(self.ranks)
        return pa.table({"id": ids, "bytes": pa.array(tokens, pa.large_binary())})


def apply_bpe_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token, merging the lowest-ranked adjacent pair first (leftmost on ties).

    Uses a heap to stay fast on long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    pairs = (
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start > 0 and (rank := ranks.get(word[previous[start] : end])) is not None:
            heapq.heappush(heap, (rank, previous[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each document, replacing its text with ``token_ids``. Adds no special tokens.

    Null and empty texts produce an empty array. The id is only used to spread duplicate texts
    across blocks, so it may be null or non-unique, and duplicate rows are preserved. Other columns
    pass through, except an existing ``token_ids``. Empty input produces empty output. Task memory
    scales with ``block_bytes`` plus the longest text, or with ``shard_bytes``; neither setting
    affects the result.
    """
    corpus = BlockPartitionedCorpus(docs, id_col, text_col, block_bytes)
    num_shards = corpus.parts_of(shard_bytes)
    pattern = vocabulary.pattern
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    # In a reply, each word's token ids are terminated by the first id past the vocabulary.
    sentinel_id = max(vocabulary.ranks.values()) + 1
    id_type = np.min_scalar_type(sentinel_id)

    def get_distinct_words(block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = _PreTokens(block.texts, pattern, num_shards)
        data, offsets = flatten_bytes(pre_tokens.words)
        return np.repeat(pre_tokens.shards, np.diff(offsets)), data

    def encode_words(requests: Parcels) -> Parcels:
        word_offsets = np.append(
            0, np.flatnonzero(requests.values == ord(_END_OF_WORD_MARKER)) + 1
        )
        words = to_binary_array(requests.values, word_offsets).dictionary_encode()
        ranks = broadcast_ranks.value
        encoded = (
            [*apply_bpe_merges(w[:-1], ranks), sentinel_id]
            for w in to_bytes_list(words.dictionary)
        )
        ids = pa.array(encoded, pa.large_list(pa.from_numpy_dtype(id_type))).take(
            words.indices
        )
        first_word_indices = np.searchsorted(word_offsets, requests.bounds)
        return Parcels(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices]
        )

    def assemble_token_ids(block: DocumentBlock) -> dict:
        pre_tokens = _PreTokens(block.texts, pattern, num_shards)
        replies = block.replies.view(id_type)
        ends = np.flatnonzero(replies == sentinel_id)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        ids_by_word = pa.ListArray.from_arrays(
            offsets, replies[replies != sentinel_id].astype(np.int32)
        )
        ids_by_position = ids_by_word.take(pre_tokens.word_at)
        text_offsets = ids_by_position.offsets.take(pre_tokens.bounds)
        return {
            "token_ids": pa.ListArray.from_arrays(text_offsets, ids_by_position.values)
        }

    replies = corpus.exchange(get_distinct_words, encode_words)
    return corpus.finish(assemble_token_ids, "token_ids array<int>", replies)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids to bytes, adding or replacing ``output_col``.

    Ids are looked up in the broadcast token table per batch, which preserves their order and avoids
    a shuffle. An empty array decodes to empty bytes. A null array, or one with a null or unknown
    id, decodes to null. The result is binary because a partial text may end mid-character.

    Sets the session's Arrow batch size limit to 8 MB unless a limit is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(_ARROW_MAX_BATCH_BYTES_KEY, conf.get(_ARROW_MAX_BATCH_BYTES_KEY, "8m"))
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    def decode_slice(ids: pa.Array) -> pa.Array:
        row_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_indices = pc.index_in(ids.flatten(), broadcast_tokens.value["id"])
        unmatched_counts = count_per_segment(
            token_indices.is_null().to_numpy(zero_copy_only=False), row_offsets
        )
        data, token_offsets = flatten_bytes(
            broadcast_tokens.value["bytes"].take(token_indices)
        )
        is_valid = pc.and_(ids.is_valid(), pa.array(unmatched_counts == 0))
        return pc.if_else(
            is_valid, to_binary_array(data, token_offsets[row_offsets]), None
        )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_slice(ids[i : i + 256]) for i in range(0, len(ids), 256)]
        )

    return df.withColumn(output_col, F.arrow_udf(decode_batch, "binary")(df[ids_col]))


def pre_tokenize(
    texts: pa.Array, pattern: str = SPLIT_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened matches of ``pattern`` across all texts and the match count per text."""
    if pattern == SPLIT_PATTERN:
        return _pre_tokenize_vectorized(CharacterBatch(texts))
    find_matches = regex.compile(pattern).finditer
    matches = [
        [m[0] for m in find_matches(text.decode(errors="replace"))]
        for text in to_bytes_list(texts)
    ]
    pre_tokens = pa.array(matches, pa.list_(pa.binary()))
    return pre_tokens.flatten(), pre_tokens.value_lengths().to_numpy()


def _pre_tokenize_vectorized(chars: CharacterBatch) -> tuple[pa.Array, np.ndarray]:
    """Apply ``SPLIT_PATTERN`` using array operations, several times faster than regex matching."""
    char_classes = chars.map(
        lambda character: _CHAR_CLASS_PATTERN.match(character).lastindex
    )
    first_byte = chars.data[chars.starts]
    is_whitespace = char_classes == _WHITE_SPACE
    is_text_boundary = np.zeros(len(chars) + 1, bool)
    is_text_boundary[chars.bounds] = True
    split_mask = np.append(run_start_mask(char_classes), True) | is_text_boundary

    # Split off the last whitespace character before other text; a space joins the next pre-token.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    split_mask[last_whitespace] = True
    split_mask[last_whitespace + 1] = first_byte[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero(split_mask[:-1] & (first_byte == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[first_byte[matches + offset] == letter]
        split_mask[matches + 1], split_mask[matches + len(contraction)] = False, True

    byte_offsets = np.append(chars.starts[split_mask[:-1]], len(chars.data))
    return to_binary_array(chars.data, byte_offsets), count_per_segment(
        split_mask, chars.bounds
    )


class _PreTokens:
    """The dictionary-encoded pre-tokens of a block.

    ``words`` holds the distinct pre-tokens with their end-of-word marker, sorted by shard and bytes
    to be independent of row order. The pre-token at position ``p`` is ``words[word_at[p]]``, and
    text ``i`` starts at position ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, pattern: str, num_shards: int) -> None:
        pre_tokens, counts = zip(
            *(pre_tokenize(batch, pattern) for batch in iter_slices(texts))
        )
        dict_encoded = pa.concat_arrays(pre_tokens).dictionary_encode()
        words = pc.binary_join_element_wise(
            dict_encoded.dictionary, b"", _END_OF_WORD_MARKER
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(words)), np.uint64
        )
        table = pa.table(
            {"shard": (hashes % num_shards).astype(np.int32), "word": words}
        )
        order = pc.sort_indices(
            table, [("shard", "ascending"), ("word", "ascending")]
        ).to_numpy()
        self.shards = table["shard"].to_numpy()[order]
        self.words = words.take(order)
        self.word_at = np.argsort(order).astype(np.int32)[
            dict_encoded.indices.to_numpy()
        ]
        self.bounds = sizes_to_offsets(np.concatenate(counts))
