"""Vectorized word splitting and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from cyclewatch.llm.batches import flatten_strings, lengths_to_offsets, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare enough to be hashed individually.
_SHORT_WORD_BYTES = 32


class Words:
    """The words in a batch of texts, indexed across the whole batch. A null text has no words.

    A word is a run of bytes other than ASCII whitespace (space, and tab through carriage return).
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word range
    ``[offsets[t], offsets[t + 1])``. ``byte_map`` is a ``bytes.translate`` table applied before splitting.
    """

    def __init__(self, texts: pa.Array, byte_map: bytes | None = None):
        self.data, self.byte_offsets = flatten_strings(texts)
        if byte_map:
            self.data = np.frombuffer(self.data.tobytes().translate(byte_map), np.uint8)
        self.in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(first_block + lengths.view(np.uint64) * _GOLDEN)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            block = uint64_view[
                self.starts[pending_indices] + offset
            ] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window within a text, and each text's offset into that array."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + _GOLDEN
    values ^= values >> np.uint64(30)
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes by combining the hashes of its two halves."""
    if window_size == 1:
        return hashes
    n_windows = max(len(hashes) - window_size + 1, 0)
    half_size = (window_size + 1) // 2
    half_hashes = rolling_hashes(hashes, half_size)
    combined = half_hashes[:n_windows] * _MIX_1
    combined ^= combined >> np.uint64(29)
    combined += half_hashes[window_size - half_size :][:n_windows]
    combined *= _MIX_2
    return combined


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    if window_size == 1:
        return values
    n_windows = max(len(values) - window_size + 1, 0)
    half_size = (window_size + 1) // 2
    half_mins = rolling_min(values, half_size)
    return np.minimum(
        half_mins[:n_windows], half_mins[window_size - half_size :][:n_windows]
    )
