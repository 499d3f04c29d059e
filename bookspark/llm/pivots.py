"""Pivot distance tables for 64-bit fingerprints.

Each table row holds a fingerprint's Hamming distance to every pivot (reference fingerprint). By the
triangle inequality, the difference between two rows in any coordinate is a lower bound on the
distance between their fingerprints, so distant pairs can be pruned without a direct comparison.

Pivots are grouped into families so that the table also provides blocking keys. The 64 bits are
partitioned among the families, and each family is built by starting from a random fingerprint and
flipping its assigned bits one at a time. Changing any other bit shifts all of the family's
distances equally, leaving its profile (the differences between consecutive distances) unchanged.
Fingerprints within ``radius`` bits therefore have different profiles in at most ``radius``
families, and share a cell (hash bucket) keyed by the remaining ones.
"""

from itertools import combinations

import numpy as np

FAMILIES_PER_CELL = 3
MAX_RADIUS = 8


class Pivots:
    """Pivot fingerprints for a Hamming radius. The seed determines how the bits are partitioned."""

    def __init__(self, radius: int, seed: int = 0):
        if not 0 <= radius <= MAX_RADIUS:
            raise ValueError(
                f"The bit distance must be between 0 and {MAX_RADIUS}, not {radius}"
            )
        rng = np.random.default_rng(seed)
        num_families = radius + FAMILIES_PER_CELL
        xor_masks = np.zeros((1 + -(-64 // num_families), num_families), np.uint64)
        xor_masks[0] = rng.integers(2**64, size=num_families, dtype=np.uint64)
        xor_masks[1:].flat[:64] = np.uint64(1) << rng.permutation(64).astype(np.uint64)
        self.radius = radius
        self.references = np.bitwise_xor.accumulate(xor_masks).T.copy()
        self._profile_keys = rng.integers(2**63, size=xor_masks[1:].T.shape)

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances indexed by fingerprint, family and pivot."""
        differing_bits = fingerprints.view(np.uint64)[:, None, None] ^ self.references
        return np.bitwise_count(differing_bits).astype(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a row of cell keys per fingerprint; pairs within the radius share at least one."""
        profile_hashes = (np.diff(self.table(fingerprints)) * self._profile_keys).sum(
            axis=2
        )
        family_combinations = list(
            combinations(range(len(self.references)), FAMILIES_PER_CELL)
        )
        return profile_hashes[:, family_combinations].sum(axis=2)

    def close_pairs(self, cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return a ``(2, n)`` index array of pairs that share a cell and are within the radius.

        Each cell is sorted by distance to the first pivot, so the scan can stop once the
        difference in that distance exceeds the radius.
        """
        table = self.table(fingerprints).reshape(len(cells), self.references.size)
        order = np.lexsort((table[:, 0], cells))
        cells = cells[order]
        fingerprints = fingerprints[order].view(np.uint64)
        table = table[order]
        pairs = [np.empty((2, 0), np.int64)]
        left = np.arange(len(cells) - 1)
        offset = 1
        while len(left):
            right = left + offset
            in_range = table[right, 0] - table[left, 0] <= self.radius
            left = left[in_range & (cells[right] == cells[left])]
            lower_bounds = np.abs(table[left + offset] - table[left]).max(axis=1)
            candidates = left[lower_bounds <= self.radius]
            distances = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            matches = candidates[distances <= self.radius]
            pairs.append(np.stack([matches, matches + offset]))
            offset += 1
            left = left[left + offset < len(cells)]
        return order[np.hstack(pairs)]
