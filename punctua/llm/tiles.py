"""Exact verification step of the Jaccard join, applied to one tile of candidate documents."""

import numpy as np
import pyarrow as pa

from punctua.llm.partenum import PartEnum
from punctua.llm.words import Hashes, shingle_sets

TILE_RESULT_SCHEMA = "centre bigint, a bigint, b bigint, jaccard double"
_TILE_RESULT_TYPE = pa.struct(
    {"centre": pa.int64(), "a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()}
)
_BITS_PER_SHINGLE = 4


def verify_tile_candidates(
    tile: pa.Table, shingle_words: int, scheme: PartEnum, emit_all_edges: bool
) -> pa.Table:
    """Return probe-target similarity edges, plus a row with null ``b`` per unresolved probe.

    A probe is unresolved if the edges do not connect it to the tile's centre. With
    ``emit_all_edges``, connectivity is not sufficient, so every probe is reported as unresolved.
    """
    centre_id = tile["centre"][0].as_py()
    tile = tile.take(
        np.lexsort([tile["doc_id"].to_numpy() != centre_id, tile["is_target"]])
    )
    doc_ids = tile["doc_id"].to_numpy()
    is_active_target = np.array(tile["is_target"])
    probes = np.flatnonzero(tile["is_probe"])
    sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
    shingles = np.split(sets.values, sets.bounds()[1:-1])
    sizes = sets.counts
    bitmaps = _parity_bitmaps(sets)

    result_rows, components = [], np.arange(len(tile))
    for probe in probes:
        is_active_target[probe] = False
        targets = np.flatnonzero(is_active_target & (components != components[probe]))
        min_distances = np.bitwise_count(bitmaps[targets] ^ bitmaps[probe]).sum(axis=1)
        distance_limits = scheme.max_differences(sizes[targets] + sizes[probe])
        for target in targets[min_distances <= distance_limits]:
            if components[target] == components[probe]:
                continue
            total_size = sizes[probe] + sizes[target]
            overlap = len(
                np.intersect1d(shingles[probe], shingles[target], assume_unique=True)
            )
            if overlap and total_size - 2 * overlap <= scheme.max_differences(
                total_size
            ):
                result_rows.append(
                    (
                        centre_id,
                        *sorted(doc_ids[[probe, target]]),
                        overlap / (total_size - overlap),
                    )
                )
                if not emit_all_edges:
                    components[components == components[target]] = components[probe]

    resolved_components = [] if emit_all_edges else components[doc_ids == centre_id]
    unresolved_ids = doc_ids[probes[~np.isin(components[probes], resolved_components)]]
    result_rows += [(centre_id, doc_id, None, None) for doc_id in unresolved_ids]
    return pa.Table.from_struct_array(pa.array(result_rows, _TILE_RESULT_TYPE))


def _parity_bitmaps(sets: Hashes) -> np.ndarray:
    """Build a parity bitmap for each set, in which every element toggles one bit.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    distance between their sets. This prunes most pairs at a fraction of an intersection's cost.
    """
    n_bits = 64 * (_BITS_PER_SHINGLE * len(sets.values) // (64 * len(sets.counts)) + 1)
    bucket_counts = np.zeros(len(sets.counts) * n_bits, np.uint8)
    np.add.at(
        bucket_counts,
        sets.owners() * n_bits + (sets.values % n_bits).astype(np.int64),
        np.uint8(1),
    )
    return np.packbits(bucket_counts & 1).view(np.uint64).reshape(len(sets.counts), -1)
