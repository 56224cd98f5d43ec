"""Exact Jaccard self-join of documents on their word shingles, using PartEnum signatures.

1. Deduplicate identical shingle sets, keeping the minimum id as the representative.
2. Drop signatures that occur in only one document, which is nearly all of them.
3. Prefix-filter each document, dropping as many of its most frequent signatures as PartEnum allows.
   This stops lines and passages common to much of the corpus from generating candidates.
4. Group each signature's documents by centre, the one that overlaps most with other documents. A
   pair sharing hundreds of signatures is then compared in one or two groups instead of hundreds.
5. Verify candidate groups exactly, in tiles of bounded size. Candidate pairs never become rows.

Only hashes and ids are shuffled through step 4; texts are shuffled once to look up the candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctua.llm.batches import slice_batches
from punctua.llm.frames import stored
from punctua.llm.partenum import PartEnum
from punctua.llm.tiles import TILE_RESULT_SCHEMA, verify_tile_candidates
from punctua.llm.words import shingle_sets
from punctua.operators.components import component_ids

_SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_hash binary, band bigint, is_own_band boolean, "
    "load bigint, spare bigint, signatures array<bigint>"
)

# A document's load on a block is its shingle count, with a floor for short or repetitive texts.
_MIN_LOAD = 256
_BYTES_PER_LOAD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose sets of ``shingle_words``-word shingles reach a Jaccard ``threshold``.

    ``block_shingles`` is the approximate block size in shingles; a task compares two at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_shingles < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def scheme(self) -> PartEnum:
        return PartEnum(Fraction(self.threshold).limit_denominator(1_000_000))


class JaccardJoinResult(NamedTuple):
    """The join result, with exact duplicates collapsed to limit the number of pairs.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles`` and ``representative``, the
    minimum id with the same shingle set. ``links`` has the matching pairs of representatives
    ``a`` < ``b`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    every_link: bool = True,
) -> JaccardJoinResult:
    """Find documents with similar shingle sets. ``key`` must be an integer column.

    If ``every_link`` is false, links between already connected documents may be omitted. This keeps
    the cost linear for a large cluster of near-duplicates, which has a quadratic number of links;
    only texts that narrowly miss the threshold must still be compared with the whole cluster.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle uses
    all its words as a single shingle. Null or blank texts have an empty set and never match. Rows
    with a null key never match either. Rows sharing a key are treated as one document with several
    texts, any of which may match. Other columns are ignored.
    """
    docs = documents.select(
        F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    # Signatures are as large as the texts, and are cheaper to recompute than to store.
    signatures = docs.mapInArrow(
        partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
    )
    doc_bands = stored(signatures.drop("signatures"))

    doc_sets = doc_bands.filter("is_own_band")
    duplicate_sets = stored(
        doc_sets.filter(F.col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("least"), F.count("doc_id").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    representative = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    doc_bands = stored(
        doc_bands.join(duplicate_sets, "set_hash", "left")
        .withColumn("representative", representative)
        .drop("set_hash", "least", "n_copies")
    )

    representatives = doc_bands.filter(F.col("doc_id") == F.col("representative"))
    candidate_groups = _build_candidate_groups(
        _prefix_filter_signatures(signatures, representatives)
    )
    texts = stored(docs.join(candidate_groups.select("doc_id"), "doc_id", "left_semi"))
    members = doc_bands.filter("is_own_band").select(
        "doc_id", "n_shingles", "representative"
    )
    return JaccardJoinResult(
        members, _checked_links(candidate_groups, texts, similarity, every_link)
    )


def similarity_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the document's connected component. An unmatched document
    is its own component. See ``jaccard_join`` for edge cases.
    """
    members, links = jaccard_join(documents, similarity, key, text, every_link=False)
    duplicates = members.filter(F.col("doc_id") != F.col("representative"))
    edges = links.select("a", "b").union(duplicates.select("representative", "doc_id"))
    components = stored(component_ids(edges)).withColumnRenamed("node", "doc_id")
    return members.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only the rows with the minimum key in each connected component, unchanged."""
    components = similarity_components(documents, similarity, key, text)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return documents.join(
        duplicate_ids, documents[key] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles = shingle_sets(batch["text"], similarity.shingle_words)
        set_hashes = [
            blake2b(shingles.values[start:end], digest_size=16).digest()
            for start, end in pairwise(shingles.bounds().tolist())
        ]
        n_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        loads = np.maximum(shingles.counts, n_bytes // _BYTES_PER_LOAD).clip(
            min=_MIN_LOAD
        )
        doc_indices, bands, n_droppable, signatures = similarity.scheme.sign(shingles)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "n_shingles": shingles.counts[doc_indices],
                "set_hash": pa.array(set_hashes).take(doc_indices),
                "band": bands,
                "is_own_band": np.diff(doc_indices, prepend=-1) != 0,
                "load": loads[doc_indices],
                "spare": n_droppable,
                "signatures": pa.ListArray.from_arrays(
                    signatures.bounds().astype(np.int32),
                    signatures.values.view(np.int64),
                ),
            }
        )


def _prefix_filter_signatures(
    signatures: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each representative's shared signatures, minus the ``spare`` most frequent per band.

    All documents use the same ordering, so both sides of a match keep their rarest shared signature.
    """
    # Range-partition on (signature, doc_id) to split hot signatures that would skew hash partitions.
    maybe_shared = (
        signatures.select(F.explode("signatures").alias("signature"), "doc_id", "band")
        .repartitionByRange("signature", "doc_id")
        .sortWithinPartitions("signature")
        .mapInArrow(
            _drop_singleton_signatures, "signature bigint, doc_id bigint, band bigint"
        )
    )
    doc_bands = representatives.groupBy("doc_id", "band").agg(
        F.min("spare").alias("spare"), F.max("load").alias("load")
    )
    shared_signatures = stored(stored(maybe_shared).join(doc_bands, ["doc_id", "band"]))
    frequencies = stored(
        shared_signatures.groupBy("signature").count().filter(F.col("count") > 1)
    )

    band_window = Window.partitionBy("doc_id", "band")
    frequency_rank = F.dense_rank().over(
        band_window.orderBy(F.desc("count"), "signature")
    )
    ranked = shared_signatures.join(frequencies, "signature").withColumns(
        {"place": frequency_rank, "popularity": F.sum("count").over(band_window)}
    )
    prefix_signatures = ranked.filter(F.col("place") > F.col("spare"))
    return stored(prefix_signatures.select("signature", "doc_id", "load", "popularity"))


def _drop_singleton_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted rows that share a signature with an adjacent row or are on a batch boundary."""
    for batch in filter(len, batches):
        signatures = batch["signature"].to_numpy()
        matches_adjacent = np.concatenate(
            [[True], signatures[1:] == signatures[:-1], [True]]
        )
        yield batch.filter(matches_adjacent[:-1] | matches_adjacent[1:])


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return ``centre``, ``doc_id`` and ``load``; documents sharing a signature share a centre."""
    most_popular_id = F.max(F.struct("popularity", "doc_id"))["doc_id"]
    centres = stored(
        signatures.groupBy("signature")
        .agg(most_popular_id.alias("centre"), F.count("*").alias("n_documents"))
        .filter(F.col("n_documents") > 1)
    )
    members = signatures.join(centres, "signature")
    return stored(members.groupBy("centre", "doc_id").agg(F.max("load").alias("load")))


def _checked_links(
    candidate_groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool,
) -> DataFrame:
    """Verify each candidate group and return the matching pairs.

    Each group is hash-partitioned into blocks. The first pass compares documents within each block
    and with the centre. Members it connects to the centre need not be compared with each other. The
    remaining, unresolved members are repartitioned and compared with every block of the group.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return verify_tile_candidates(
            tile, similarity.shingle_words, similarity.scheme, every_link
        )

    def run_verification(assignments: DataFrame, *tile_keys: str) -> DataFrame:
        # Use a shuffle hash join: near-duplicate texts compress so well that Spark would broadcast them.
        tiles = (
            assignments.hint("shuffle_hash")
            .join(texts, "doc_id")
            .groupBy("centre", *tile_keys)
        )
        return stored(tiles.applyInArrow(verify_tile, TILE_RESULT_SCHEMA))

    def count_blocks(members: DataFrame, output_col: str) -> DataFrame:
        n_blocks = F.ceil(F.sum("load") / similarity.block_shingles)
        return stored(members.groupBy("centre").agg(n_blocks.alias(output_col)))

    members = candidate_groups.join(
        count_blocks(candidate_groups, "n_blocks"), "centre"
    )
    is_centre = F.col("doc_id") == F.col("centre")
    block_ids = F.when(is_centre, _all_block_ids("n_blocks")).otherwise(
        F.array(_hash_block_id("n_blocks"))
    )
    block_results = run_verification(
        _assign_to_tiles(members, probe=True, target=True, block=F.explode(block_ids)),
        "block",
    )

    multi_block_members = members.filter(F.col("n_blocks") > 1)
    unresolved_ids = block_results.filter(F.col("b").isNull()).select(
        "centre", F.col("a").alias("doc_id")
    )
    unresolved = stored(
        multi_block_members.join(unresolved_ids, ["centre", "doc_id"], "left_semi")
    )
    results = block_results
    if not unresolved.isEmpty():
        probe_block_counts = count_blocks(unresolved, "n_stray_blocks")
        probes = _assign_to_tiles(
            unresolved.join(probe_block_counts, "centre"),
            probe=True,
            target=False,
            block=F.explode(_all_block_ids("n_blocks")),
            stray_block=_hash_block_id("n_stray_blocks"),
        )
        targets = _assign_to_tiles(
            multi_block_members.join(probe_block_counts, "centre"),
            probe=False,
            target=True,
            block=_hash_block_id("n_blocks"),
            stray_block=F.explode(_all_block_ids("n_stray_blocks")),
        )
        results = block_results.union(
            run_verification(probes.union(targets), "block", "stray_block")
        )
    links = results.filter(F.col("a") < F.col("b"))
    return links.groupBy("a", "b").agg(F.max("jaccard").alias("jaccard"))


def _assign_to_tiles(
    members: DataFrame, probe: bool, target: bool, **tile_keys: Column
) -> DataFrame:
    role_flags = F.lit(probe).alias("is_probe"), F.lit(target).alias("is_target")
    return members.select(
        "centre",
        "doc_id",
        *role_flags,
        *(col.alias(name) for name, col in tile_keys.items()),
    )


def _hash_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks_col)


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)
