"""Wavelet matrix index for a sequence of token ids (Claude and Navarro, 2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from signalloom.llm.batches import lengths_to_offsets
from signalloom.llm.tokens import TOKEN_TYPE

BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8


class BitPlane:
    """A packed bit vector with a cumulative popcount per block, so each rank or select query reads only one block."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self._blocks = data.reshape(-1, BLOCK_BYTES)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks.view(np.uint64)).sum(axis=1)
        )
        self.n_zeros = length - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack bits into a plane, padding to a block boundary with at least one zero."""
        data = np.packbits(bits)
        return cls(np.pad(data, (0, plane_bytes(len(bits)) - len(data))), len(bits))

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(self.data, count=self.length).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (self.data[positions // 8] >> (7 - positions % 8)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offsets = np.divmod(positions, BLOCK_BITS)
        shifts = 8 - np.clip(bit_offsets[:, None] - np.arange(0, BLOCK_BITS, 8), 0, 8)
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] >> shifts
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(np.unpackbits(self._blocks[unique_blocks]) == bit)
        match_offsets = lengths_to_offsets(
            block_ranks[unique_blocks + 1] - block_ranks[unique_blocks]
        )
        return (
            block * BLOCK_BITS
            + matches[match_offsets[inverse] + ranks - block_ranks[block]] % BLOCK_BITS
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane, where zeros sort first."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


def plane_bytes(length: int) -> int:
    """Return the padded size in bytes of a plane with ``length`` bits."""
    return (length // BLOCK_BITS + 1) * BLOCK_BYTES


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence stored as one plane per code bit, most significant first, each stably sorted by the previous.

    A code is an index into ``alphabet``, the distinct ids in descending order of frequency. This minimizes
    the number of planes and leaves the upper ones mostly zero, so they compress well.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a wavelet matrix from a non-empty sequence of token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(TOKEN_TYPE), planes)

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each sort, starting from the last plane."""
        codes = np.zeros(
            self.planes[0].length, np.min_scalar_type(len(self.alphabet) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored_codes = np.empty_like(codes)
            restored_codes[np.flatnonzero(~bits)] = codes[: plane.n_zeros]
            restored_codes[np.flatnonzero(bits)] = codes[plane.n_zeros :] | (1 << shift)
            codes = restored_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Count the occurrences of a token id."""
        start, end = self._sorted_range(self._code_bits(token))
        return int(end - start)

    def positions(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        path = self._code_bits(token)
        positions = np.arange(*self._sorted_range(path))
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _code_bits(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return the ``(plane, bit)`` pairs of the token's code, or an empty list if the token is absent."""
        plane_shifts = list(
            zip(self.planes, reversed(range(len(self.planes))), strict=True)
        )
        codes = np.flatnonzero(self.alphabet == token)
        return [
            (plane, int(code) >> shift & 1)
            for code in codes
            for plane, shift in plane_shifts
        ]

    def _sorted_range(self, path: list[tuple[BitPlane, int]]) -> np.ndarray:
        """Return the contiguous ``[start, end)`` range of a token's occurrences after the last plane's sort."""
        bounds = np.array([0, self.planes[0].length if path else 0])
        for plane, bit in path:
            bounds = plane.descend(bit, bounds)
        return bounds
