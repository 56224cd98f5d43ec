"""Order MinHash fingerprints for estimating how close two texts are in edit distance.

Standard MinHash treats a text as a set of k-mers, so it ignores repetition and order. Here each
k-mer is tagged with its occurrence number. Each hash function selects the tagged k-mers with the
smallest hashes, which are then hashed together in text order (Marçais, DeBlasio, Pandey and
Kingsford, "Locality-sensitive hashing for the edit distance", 2019). No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.functions import ColumnOrName
from punctua.llm.words import GOLDEN_GAMMA, mix64

_ENTRY_TYPE = np.dtype("<u4")

# Process k-mers in blocks of this size so the values of all hash functions fit in the CPU cache.
_BLOCK_KMERS = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash configuration. Only fingerprints with the same configuration are comparable.

    A k-mer is ``k`` code points. Each of the ``n_hashes`` entries covers ``picks`` k-mers. More
    picks increase sensitivity to order; more entries reduce the variance of the similarity estimate.
    """

    k: int = 8
    picks: int = 2
    n_hashes: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.n_hashes) < 1:
            raise ValueError("k, picks and n_hashes must be positive")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the binary fingerprint of a text, without truncation. Null is treated as empty."""

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            hash_seeds = mix64(
                mix64(np.array([self.seed])) + np.arange(self.n_hashes, dtype=np.uint64)
            )
            multipliers = hash_seeds.astype(np.uint32)[:, None] | 1
            sketches = (self._sketch(text.as_py() or "", multipliers) for text in texts)
            return pa.array([sketch.tobytes() for sketch in sketches], pa.binary())

        return F.arrow_udf(fingerprint_batch, "binary")(text)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the fraction of matching entries: 1 for identical texts, null if either is null."""
        entry_bytes = _ENTRY_TYPE.itemsize
        offsets = F.lit(list(range(1, entry_bytes * self.n_hashes, entry_bytes)))

        def count_matches(pair: Column) -> Column:
            def add_match(acc: Column, offset: Column) -> Column:
                is_equal = F.substring(pair[0], offset, entry_bytes) == F.substring(
                    pair[1], offset, entry_bytes
                )
                return acc + is_equal.cast("int")

            return F.aggregate(offsets, F.lit(0), add_match)

        # Bind the fingerprints to a lambda argument so they are evaluated once, not once per entry.
        return (
            F.transform(F.array(F.array(left, right)), count_matches)[0] / self.n_hashes
        )

    def _sketch(self, text: str, multipliers: np.ndarray) -> np.ndarray:
        kmers = _kmer_hashes(text, self.k, margin=max(self.k - 1, self.picks))
        occurrence_hashes, positions = _hash_kmer_occurrences(kmers)
        sorted_positions = np.sort(
            positions[_min_hash_indices(occurrence_hashes, multipliers, self.picks)],
            axis=1,
        )
        weights = mix64(np.arange(self.picks)) | 1
        return ((kmers[sorted_positions] * weights).sum(axis=1) >> 32).astype(
            _ENTRY_TYPE
        )


def with_fingerprints(
    documents: DataFrame, hasher: OrderMinHash = OrderMinHash(), text: str = "text"
) -> DataFrame:
    """Add a binary ``fingerprint`` column, replacing any existing one.

    The fingerprint depends only on the text, so duplicate rows and identical texts get the same
    value. A null text is treated as empty.
    """
    return documents.withColumn("fingerprint", hasher.fingerprint(text))


def _kmer_hashes(text: str, k: int, margin: int) -> np.ndarray:
    """Hash a text's k-mers, zero-padding both ends by ``margin`` so short texts have k-mers too."""
    code_points = np.zeros(len(text) + 2 * margin, np.uint64)
    code_points[margin:-margin] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
    hashes = code_points[: len(code_points) - k + 1].copy()
    for offset in range(1, k):
        hashes *= GOLDEN_GAMMA
        hashes += code_points[offset : offset + len(hashes)]
    return mix64(hashes)


def _hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each (k-mer, occurrence number) pair and that k-mer's position."""
    indices = np.arange(len(kmers), dtype=np.uint64)
    by_kmer_and_position = np.sort(kmers >> 32 << 32 | indices)
    kmer_ids = by_kmer_and_position >> 32
    run_starts = indices.copy()
    run_starts[1:] *= kmer_ids[1:] != kmer_ids[:-1]
    occurrence = indices - np.maximum.accumulate(run_starts)
    return mix64(occurrence << 32 | kmer_ids).astype(
        np.uint32
    ), by_kmer_and_position.astype(np.uint32)


def _min_hash_indices(
    values: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """For each odd multiplier, return the indices of the ``count`` smallest products mod 2 ** 32."""
    block_size = max(_BLOCK_KMERS, count)
    if len(values) < 2 * block_size:
        return _bottom_k_per_row(multipliers * values, count)
    starts = range(0, len(values) - block_size + 1, block_size)
    candidate_indices = np.hstack(
        [
            start + _bottom_k_per_row(multipliers * block_values, count)
            for start, block_values in zip(starts, np.split(values, starts[1:]))
        ]
    )
    bottom_k = _bottom_k_per_row(multipliers * values[candidate_indices], count)
    return np.take_along_axis(candidate_indices, bottom_k, axis=1)


def _bottom_k_per_row(hashes: np.ndarray, count: int) -> np.ndarray:
    row_indices = np.arange(len(hashes))
    min_indices = np.empty((len(hashes), count), np.intp)
    for i in range(count):
        min_indices[:, i] = hashes.argmin(axis=1)
        hashes[row_indices, min_indices[:, i]] = 0xFFFFFFFF
    return min_indices
