"""Tokenization of documents into pieces that fit in a training sequence."""

import hashlib
import json
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Encoding, Tokenizer

from deskcast.llm.broadcasts import broadcast_object
from deskcast.llm.texts import (
    WordBatch,
    to_binary_array,
    sizes_to_offsets,
    to_bytes_list,
    flatten_bytes,
    iter_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits on each Python worker's token id cache: number of words and bytes per word.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_WORD_BATCH_SIZE = 512


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: the id, ``piece`` (0-based), ``start``, ``length`` and ``tokens``.

    Each text is tokenized in full without adding special tokens, then ``eos_id`` is appended.
    Documents longer than ``max_tokens`` are split, and only the last piece may be shorter.
    ``tokens`` holds little-endian unsigned 32-bit ids. A null or empty text yields only ``eos_id``.
    Rows with null or duplicate ids each produce their own pieces, other columns are ignored, and
    empty input produces empty output. Executors do not need access to ``tokenizer_path``.
    """
    if max_tokens < 1:
        raise ValueError("A piece holds at least one token.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_object(docs.sparkSession, _CachedTokenizer(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(
                batch["text"], max_bytes=4 << 20, max_rows=1 << 16
            ):
                ids, offsets = encoder.value.encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                token_counts = np.diff(offsets) + 1
                piece_counts = -(-token_counts // max_tokens)
                row = np.repeat(np.arange(len(texts)), piece_counts)
                piece = np.arange(len(row)) - sizes_to_offsets(piece_counts)[row]
                start = piece * max_tokens
                length = np.minimum(token_counts[row] - start, max_tokens)
                columns = [
                    batch["id"].take(row + row_offset),
                    piece.astype(np.int32),
                    start,
                    length,
                ]
                yield pa.record_batch(
                    [*columns, to_binary_array(ids, sizes_to_offsets(length))], names
                )
                row_offset += len(texts)

    piece_schema = StructType.fromDDL(
        "piece int, start long, length long, tokens binary"
    )
    schema = StructType([docs.schema[id_col], *piece_schema])
    names = schema.names
    input_df = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return input_df.mapInArrow(tokenize_batches, schema)


def ids_sha256(token_ids: Column) -> Column:
    """Return the hex SHA-256 of an id array encoded as little-endian unsigned 32-bit integers."""

    def digest(arrays: pa.Array) -> pa.Array:
        buffers = (
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE) if ids else b""
            for ids in arrays
        )
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    return F.arrow_udf(digest, "string")(token_ids)


class _CachedTokenizer:
    """A tokenizer that is loaded once per Python worker.

    A model with an end-of-word suffix has no whitespace tokens, so a text's ids are the
    concatenation of its words' ids. For such models, ids are cached per word to avoid retokenizing.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._by_word = bool(
            json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        )
        self._tokenizer = None
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        if not self._by_word:
            encoded = [
                self._encoding(_decode_utf8(text)).ids for text in to_bytes_list(texts)
            ]
            return np.fromiter(chain(*encoded), TOKEN_ID_DTYPE), sizes_to_offsets(
                list(map(len, encoded))
            )

        words = WordBatch(texts)
        distinct_words, indices = words.distinct()
        cached_ids = list(map(self._cache.get, distinct_words))
        new_ids = self._encode_words(
            [word for word, ids in zip(distinct_words, cached_ids) if ids is None]
        )
        ids_by_word = pa.array(
            [next(new_ids) if ids is None else ids for ids in cached_ids],
            pa.large_binary(),
        )
        data, offsets = flatten_bytes(ids_by_word.take(indices))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            line = _decode_utf8(b" ".join(batch))
            encoding = self._encoding(line)
            word_starts = sizes_to_offsets(
                np.fromiter(map(len, line.split(" ")), np.int64) + 1
            )
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            offsets = np.searchsorted(token_starts, word_starts)
            encoded = to_bytes_list(
                to_binary_array(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)
            )
            if len(self._cache) < _MAX_CACHED_WORDS:
                pairs = zip(batch, encoded)
                self._cache.update(
                    pair for pair in pairs if len(pair[0]) <= _MAX_CACHED_WORD_BYTES
                )
            yield from encoded

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
