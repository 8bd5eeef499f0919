"""NumPy views of a batch of texts: bytes, characters, words and hashes of word windows.

Words are delimited by ASCII whitespace (space, tab, line feed, vertical tab, form feed and carriage
return). Null texts are treated as empty.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def to_utf8_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Convert texts to a single array of UTF-8 bytes, replacing nulls with empty values."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def to_bytes_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to a list of Python ``bytes``."""
    return to_utf8_array(texts).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(data, offsets)`` such that text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    texts = to_utf8_array(texts)
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose element ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view("u1")),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 19, max_rows: int = 512
) -> Iterator[pa.LargeBinaryArray]:
    """Yield consecutive slices to limit memory use. An oversized text gets its own slice."""
    texts = to_utf8_array(texts)
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        n_rows = int(np.clip(rows_within_limit, 1, max_rows))
        yield texts.slice(start, n_rows)
        start += n_rows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed pseudo-random permutation of the unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span += step
    return hashes


class CharacterBatch:
    """Character-level view of a batch of texts, indexed across the whole batch.

    Character ``c`` begins at ``data[starts[c]]``, and text ``i`` at character ``bounds[i]``. An
    invalid UTF-8 sequence decodes to a single replacement character.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, byte_offsets = flatten_bytes(texts)
        is_start = np.append(self.data & 0xC0 != 0x80, True)
        is_start[byte_offsets] = True
        char_offsets = np.flatnonzero(is_start)
        self.starts = char_offsets[:-1]
        self.bounds = np.searchsorted(char_offsets, byte_offsets)

        self._letters = self.data[is_start[:-1]].astype(np.intp)
        non_ascii = np.flatnonzero(self._letters > 0x7F)
        encoded = (
            to_binary_array(self.data, char_offsets).take(non_ascii).dictionary_encode()
        )
        self._letters[non_ascii] = 0x80 + encoded.indices.to_numpy()
        non_ascii_chars = (
            raw.decode(errors="replace")[0] for raw in to_bytes_list(encoded.dictionary)
        )
        self._alphabet = [*map(chr, range(0x80)), *non_ascii_chars]

    def __len__(self) -> int:
        return len(self.starts)

    def map(self, function: Callable[[str], int], dtype: type = np.uint8) -> np.ndarray:
        """Map ``function`` over all characters, calling it once per distinct character."""
        return np.fromiter(map(function, self._alphabet), dtype)[self._letters]


class WordBatch:
    """Word-level view of a batch of texts, indexed across the whole batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``i`` spans words ``bounds[i]`` up to
    ``bounds[i + 1]`` and bytes ``byte_bounds[i]`` up to ``byte_bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.byte_bounds = flatten_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per word in that text."""
        return np.repeat(values, self.counts)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        words = to_binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return to_bytes_list(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's 128-bit hash as two 64-bit halves."""
        words, indices = self.distinct()
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8")
        return digests[0::2][indices], digests[1::2][indices]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + width <= self.per_word(self.bounds[1:])
        )

    def covered(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any window. ``window_starts`` must be unique."""
        deltas = np.zeros(len(self) + 1, np.int32)
        deltas[window_starts] += 1
        deltas[window_starts + width] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0
