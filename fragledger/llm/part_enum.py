"""PartEnum signatures for a Jaccard threshold (Arasu, Ganti and Kaushik, 2006).

Sets are bucketed by size into *bands* such that similar sets fall in the same or adjacent bands.
Signatures are generated for a set's own band and the one below. Within a band, the threshold bounds
the Hamming distance between similar sets, i.e. the number of elements in which they differ.

The feature domain is hash-partitioned into *groups* of three *cells*. Each pair of cells yields one
signature, the hash of the set's elements in them. One differing element changes two of a group's
signatures and it takes two to change all three, so with enough groups similar sets share one.

Each band has a third more groups than required. The surplus lets a set skip its most frequent
signatures, such as those of empty cells and of boilerplate, which would pair it with everything.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fragledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from fragledger.llm.shingles import ShingleSets

_CELLS_PER_GROUP = 3
_SPARE_GROUPS = 4
_MAX_SET_SIZE = 2**31
_MIN_BAND_GROWTH = Fraction(11, 10)


class Signatures(NamedTuple):
    """The signatures of a batch of sets.

    A *signer* is a (set, band) pair, and its *allowance* is the maximum Hamming distance to a
    similar set.
    """

    values: np.ndarray
    signers: np.ndarray
    signer_sets: np.ndarray
    signer_allowances: np.ndarray

    def holders(self) -> np.ndarray:
        """Return the index of the set that each signature belongs to."""
        return self.signer_sets[self.signers]

    def needed(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the signatures to probe, given how many sets have each.

        This is prefix filtering: in ascending frequency order, only mismatches precede the first
        signature that two similar sets share. A set therefore needs its signatures only until
        mismatching all of them would exceed the maximum Hamming distance. For most sets, the
        unique signatures alone already exceed it.
        """
        n_unique = (counts == 1).reshape(-1, _CELLS_PER_GROUP).sum(axis=1)
        min_distances = np.bincount(
            self.signers[::_CELLS_PER_GROUP],
            np.sign(n_unique) + (n_unique == _CELLS_PER_GROUP),
        )
        candidates = np.flatnonzero(
            (min_distances <= self.signer_allowances)[self.signers]
        )
        signers = self.signers[candidates]
        order = np.lexsort((self.values[candidates], counts[candidates], signers))

        # Mismatching a group's first signature costs one differing element, and its last another.
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        costs = np.zeros(len(order), np.int64)
        costs[np.sort(ranks.reshape(-1, _CELLS_PER_GROUP), axis=1)[:, [0, -1]]] = 1
        prefix_costs = np.cumsum(costs) - costs
        prefix_costs -= prefix_costs[np.searchsorted(signers, signers)]
        selected = candidates[order[prefix_costs <= self.signer_allowances[signers]]]
        return selected[counts[selected] > 1]


class PartEnum:
    """The PartEnum signature scheme for a given Jaccard threshold."""

    def __init__(self, threshold: Fraction):
        self._common = threshold.numerator
        self._union = threshold.denominator
        upper_bounds = [0]
        growth = max(1 / threshold, _MIN_BAND_GROWTH)
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(int((upper_bounds[-1] + 1) * growth))
        self._tops = np.array(upper_bounds)
        self._groups = 2 * self._allowance(self._tops) // 3 + _SPARE_GROUPS

    def sign(self, sets: ShingleSets) -> Signatures:
        """Compute the signatures of all non-empty sets."""
        own_bands = np.searchsorted(self._tops, sets.sizes)
        non_empty = np.flatnonzero(sets.sizes)
        sizes = sets.sizes[non_empty]
        lower_band_max = self._tops[own_bands[non_empty] - 1]
        can_match_lower = sizes * self._common <= lower_band_max * self._union
        lower_max_distances = (
            (sizes + lower_band_max)
            * (self._union - self._common)
            // (self._union + self._common)
        )

        signer_sets = np.append(non_empty, non_empty[can_match_lower])
        bands = np.append(
            own_bands[non_empty], own_bands[non_empty[can_match_lower]] - 1
        )
        cell_counts = _CELLS_PER_GROUP * self._groups[bands]
        sums = _cell_sums(sets, signer_sets, cell_counts).reshape(-1, _CELLS_PER_GROUP)
        pair_sums = (sums.sum(axis=1, keepdims=True) - sums).ravel()
        salts = concat_ranges(bands << 40, cell_counts).view(np.uint64)
        return Signatures(
            mix64(pair_sums + salts * GOLDEN_RATIO_64),
            np.repeat(np.arange(len(cell_counts), dtype=np.int32), cell_counts),
            signer_sets.astype(np.int32),
            np.append(self._allowance(sizes), lower_max_distances[can_match_lower]),
        )

    def _allowance(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (self._union - self._common) // self._common


def _cell_sums(
    sets: ShingleSets, signer_sets: np.ndarray, cell_counts: np.ndarray
) -> np.ndarray:
    """Sum the shingle hashes in each cell of each (set, band) pair."""
    sizes = sets.sizes[signer_sets]
    cell_offsets = sizes_to_offsets(cell_counts)
    shingles = sets.members[
        concat_ranges(sizes_to_offsets(sets.sizes)[signer_sets], sizes)
    ]
    cell_indices = (
        (shingles >> 32) * np.repeat(cell_counts.astype(np.uint64), sizes) >> 32
    ).view(np.int64)
    cell_indices += np.repeat(cell_offsets[:-1], sizes)
    sums = np.zeros(cell_offsets[-1], np.uint64)
    np.add.at(sums, cell_indices, shingles)
    return sums
