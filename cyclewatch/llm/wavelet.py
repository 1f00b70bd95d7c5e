"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence of ids stored as one bit plane per id bit.

Plane 0 holds the most significant bit of every id. Each later plane holds the next bit, after the
ids have been stably sorted by the previous bit. Rank queries map a position in one plane to the
same id in the next, so ids can be accessed, counted and located without decoding the sequence.
"""

from collections.abc import Iterator

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Ids are reordered in chunks of this size so that the index arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class BitPlane:
    """Bit vector with rank and select, backed by a cumulative popcount per 512-bit block (12.5% space overhead)."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        padded = packed.ljust((size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        prefix_bits = self._blocks[block_indices] << (np.uint64(64) - prefix_lengths)
        return self._ones_before[block_indices] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._blocks)) * _BLOCK_BITS - self._ones_before
        )
        block_indices = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block_indices, return_inverse=True)
        matches = (
            np.unpackbits(
                self._blocks[unique_blocks].view(np.uint8), axis=1, bitorder="little"
            )
            == bit
        )
        counts = matches.sum(axis=1)
        match_indices = (
            (np.cumsum(counts) - counts)[inverse] + ranks - block_ranks[block_indices]
        )
        return (
            block_indices * _BLOCK_BITS
            + np.flatnonzero(matches)[match_indices] % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions to the next plane, given their bit values."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of unsigned ids supporting access, rank and select in one step per plane."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.size = planes[0].size

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix with one plane per bit of the largest id."""
        bit_width = max(int(ids.max(initial=0)).bit_length(), 1)
        ids = ids.astype(np.min_scalar_type((1 << bit_width) - 1))
        planes = []
        for shift in reversed(range(bit_width)):
            bits = ids & (1 << shift) != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(ids))
            )
            partitioned_ids = np.empty_like(ids)
            for chunk, indices, target in _iter_partition_moves(bits, planes[-1].zeros):
                ids[chunk].take(indices, out=partitioned_ids[target], mode="clip")
            ids = partitioned_ids
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by undoing the sorts from the last plane to the first."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            restored_ids = np.empty_like(ids)
            for chunk, indices, target in _iter_partition_moves(bits, plane.zeros):
                restored_ids[chunk][indices] = ids[target]
            ids = restored_ids | bits * ids.dtype.type(1 << shift)
        return ids.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            ids = ids << 1 | bits
            positions = plane.descend(positions, bits)
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        leaf_positions = self._descend(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token`` with the given zero-based ranks."""
        positions = self._descend(token, np.zeros(1, np.int64)) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def count(self, token: int) -> int:
        """Count all occurrences of ``token``."""
        return int(self.rank(token, np.array([self.size]))[0])

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        if token >> len(self.planes):
            return np.zeros_like(positions)
        for depth, plane in enumerate(self.planes, 1):
            positions = plane.descend(
                positions, token >> (len(self.planes) - depth) & 1
            )
        return positions


def _iter_partition_moves(
    bits: np.ndarray, n_zeros: int
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk, indices within it, target slice) per chunk and bit value for a stable partition by ``bits``."""
    write_offsets = [0, n_zeros]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (indices,) = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
