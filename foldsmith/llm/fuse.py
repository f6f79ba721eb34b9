"""A static three-wise binary fuse filter (Graf and Lemire, 2022) over the keys of one bucket.

It uses nine to ten bits per key, has no false negatives, and has a false positive rate of about 1/256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from foldsmith.llm.arrays import mix64

ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """Membership filter in which each key maps to three cells in consecutive segments that XOR to its fingerprint."""

    seed: int
    segment_bits: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n_keys = max(len(keys), 2)
        # Use the segment length and size factor that the paper recommends for this number of keys.
        segment_bits = min(int(math.log(n_keys, 3.33) + 2.25), 18)
        n_cells = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
        n_segments = max(math.ceil(n_cells / 2**segment_bits), ARITY)
        for seed in count():
            candidate = cls(
                seed,
                segment_bits,
                np.zeros((n_segments + seed // 4) << segment_bits, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, indices = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64) + np.uint64(self.seed))
        first_segment = (hashes >> 32) * (
            (len(self.cells) >> self.segment_bits) - ARITY + 1
        ) >> 32
        steps = np.arange(ARITY, dtype=np.uint64)[:, None]
        cell_offsets = mix64(hashes) >> (steps * 21) & (1 << self.segment_bits) - 1
        return hashes.astype(np.uint8), (
            ((first_segment + steps) << self.segment_bits) + cell_offsets
        ).astype(np.int64)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign those cells in reverse. Return True on success."""
        fingerprints, indices = self._locate(keys)
        degrees = np.bincount(indices.ravel(), minlength=len(self.cells))
        key_xor = np.zeros(len(self.cells), np.int64)
        np.bitwise_xor.at(
            key_xor, indices.ravel(), np.tile(np.arange(len(keys)), ARITY)
        )
        rounds, frontier = [], np.arange(len(self.cells))
        while len(singletons := frontier[degrees[frontier] == 1]):
            peeled, first_indices = np.unique(key_xor[singletons], return_index=True)
            rounds.append((peeled, singletons[first_indices]))
            frontier = indices[:, peeled].ravel()
            np.subtract.at(degrees, frontier, 1)
            np.bitwise_xor.at(key_xor, frontier, np.tile(peeled, ARITY))
        for peeled, target_cells in reversed(rounds):
            self.cells[target_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[indices[:, peeled]]
            )
        return not degrees.any()
