"""PartEnum signatures: sets that meet the similarity threshold always share a signature.

Similar sets have similar sizes and a small Hamming distance. For each size band, the element
domain is hashed into enough parts that at least one contains at most one differing element. Each
part is subdivided into cells, and a set gets a signature for its elements in each leave-one-out
subset of those cells. Similar sets must then agree on at least one subset (Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", 2006).
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from punctua.llm.batches import sizes_to_offsets
from punctua.llm.words import Hashes, mix64

# Maximum set size in each band. A pair is compared in the band of the larger set.
_BAND_LIMITS = np.unique(np.ceil(1.5 ** np.arange(64)).astype(np.int64))


class SignatureEntries(NamedTuple):
    """Signatures with one entry per set and size band in which that set could have a match.

    Any similar set compared in that band shares more than ``spare`` of the entry's signatures.
    """

    sets: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    signatures: Hashes


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for a Jaccard ``threshold``, with ``cells`` cells per part.

    Uses ``surplus_percent`` more parts than the guarantee requires. Similar sets then share
    several signatures, which lets a join skip those that are frequent in the corpus.
    """

    threshold: Fraction
    cells: int = 3
    surplus_percent: int = 15

    def max_differences(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given their total size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def sign(self, sets: Hashes) -> SignatureEntries:
        """Compute signatures for sets of well-mixed hashes. An empty set gets one empty entry."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_sizes = sets.counts * denominator // numerator
        first_band = np.searchsorted(_BAND_LIMITS, sets.counts)
        n_bands = np.searchsorted(_BAND_LIMITS, max_match_sizes) - first_band + 1
        set_indices = np.repeat(np.arange(len(n_bands)), n_bands)
        bands = first_band[set_indices] + _concat_ranges(n_bands)
        sizes = sets.counts[set_indices]
        band_limits = _BAND_LIMITS[bands]
        max_distances = self.max_differences(
            sizes + np.minimum(max_match_sizes[set_indices], band_limits)
        )
        n_parts = (self.max_differences(2 * band_limits) + 1) * (
            100 + self.surplus_percent
        ) // 200 + 2

        # Fingerprint each cell, and each subset of cells, by summing its element hashes.
        elements = sets.values[
            np.repeat(sets.bounds()[set_indices], sizes) + _concat_ranges(sizes)
        ]
        n_cells = n_parts * self.cells
        part_offsets = sizes_to_offsets(n_parts)
        cell_indices = (elements >> 33).astype(np.int64) * np.repeat(
            n_cells, sizes
        ) >> 31
        cell_hashes = np.zeros(part_offsets[-1] * self.cells, np.uint64)
        np.add.at(
            cell_hashes,
            np.repeat(part_offsets[:-1] * self.cells, sizes) + cell_indices,
            elements,
        )
        cell_hashes = cell_hashes.reshape(-1, self.cells)
        subset_hashes = (cell_hashes.sum(axis=1, keepdims=True) - cell_hashes).ravel()

        # Empty subsets would match unrelated sets, so emit them only if every non-empty subset
        # could mismatch. That takes two differences per part, or one if only one cell is occupied.
        diffs_to_mismatch = np.minimum(np.count_nonzero(cell_hashes, axis=1), 2)
        slack = (
            np.add.reduceat(diffs_to_mismatch, part_offsets[:-1]) - max_distances - 1
        )
        emit_mask = (subset_hashes != 0) | np.repeat((slack < 0) & (sizes > 0), n_cells)
        subset_ids = np.repeat(bands << 40, n_cells) + _concat_ranges(n_cells)
        signatures = Hashes(
            (subset_hashes + mix64(subset_ids))[emit_mask],
            np.diff(sizes_to_offsets(emit_mask)[part_offsets * self.cells]),
        )
        return SignatureEntries(set_indices, bands, np.maximum(slack, 0), signatures)


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``counts``."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
