"""Utilities for processing batches of texts as flat NumPy arrays of bytes, words and code points."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
ASCII_LOWER = bytes(range(256)).lower()
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """A batch of texts split into words on ASCII whitespace, with words indexed across the whole batch.

    Each ASCII character in `punctuation` is always treated as a separate word.
    """

    def __init__(self, texts: pa.Array, punctuation: bytes = b""):
        self.data, self.text_starts = flatten_bytes(texts)
        is_word_byte = ~is_whitespace(self.data)
        is_boundary = np.zeros(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_starts] = True
        for byte in punctuation:
            is_boundary[np.flatnonzero(self.data == byte)[:, None] + [0, 1]] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(is_word_byte[boundaries[:-1]])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def spellings(self, translation: bytes | None = None) -> pa.Array:
        """Return the words as a string array, applying the optional byte translation table."""
        word_bytes = self.data.tobytes().translate(translation, WHITESPACE)
        return to_binary_column(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).view(pa.large_string())

    def encode(self, translation: bytes | None = None) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of distinct words."""
        encoded = self.spellings(translation).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def code_point_offsets(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets from the start of each text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.text_starts[text_indices]
        return (
            positions
            - text_starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(text_starts)
            )
        )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `WHITESPACE`."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a non-null string or binary array and its `len(values) + 1` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_runs(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets into a single value."""
    data, byte_offsets = flatten_bytes(values)
    return to_binary_column(data, byte_offsets[offsets])


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of a string array and their offsets, like `flatten_bytes`."""
    data, _ = flatten_bytes(strings)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 step, a bijection on 64-bit values."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return combined
