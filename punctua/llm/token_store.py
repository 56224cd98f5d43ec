"""Token ID storage with per-document compression and random access.

Short documents compress poorly on their own, so all documents share one Zstandard dictionary,
trained on serialized token ID arrays. A store is a folder with this layout:

    dictionary.zdict   the compression dictionary
    shard-*.zst        concatenated frames, one per document, in ascending document order
    index/             a Parquet table of each document's shard, byte range and global token offset
    store.json         the token ID dtype and the dictionary's SHA-256; written last

``zstd -d -D dictionary.zdict`` decompresses a shard into a flat array of token IDs.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from punctua.llm.batches import sizes_to_offsets, to_binary_array, slice_batches
from punctua.llm.frames import stored
from punctua.llm.shards import (
    SHARD_BYTES,
    ShardWriter,
    create_output_folder,
    open_input,
    open_output,
)
from punctua.llm.tokens import ENCODE_BYTES, ID_TYPE, EncodeFn, Vocabulary
from punctua.operators.ordered import with_running_totals
from punctua.session import get_shuffle_partitions
from punctua.sources.storage import Location, TaskLocation

_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "shard": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
    }
)
_INDEX_SCHEMA = from_arrow_schema(_INDEX_ARROW_SCHEMA)
_TOKENS_PER_READ = 2 << 20


@dataclass(frozen=True)
class StoreOptions:
    """Compression and sharding options for a token store.

    The dictionary is trained on a hash-based sample of at most ``sample_documents`` texts. Only
    texts of up to ``sample_text_bytes`` are sampled, since they benefit most from a dictionary.
    The sample affects only the compressed size, never the token IDs.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 2000
    sample_text_bytes: int = 4 << 10
    shard_bytes: int = SHARD_BYTES


@dataclass(frozen=True)
class TokenStore:
    """A store's location and codec. Holds no SparkSession, so it can be serialized to executors."""

    folder: TaskLocation
    id_type: str
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in ``folder``, raising if it is incomplete or its dictionary changed."""
        location = Location(spark, folder).for_tasks()
        with open_input(location / "store.json") as file:
            metadata = json.loads(file.read())
        with open_input(location / "dictionary.zdict") as file:
            store = cls(location, metadata["id_type"], file.read())
        if store.dictionary_sha256 != metadata["dictionary_sha256"]:
            raise ValueError(f"{folder} was written with another dictionary")
        return store

    @property
    def dictionary_sha256(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index: one row per document, with ``start`` as its global token offset."""
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder.address}/index")

    def read(
        self, spark: SparkSession, index_filter: Column | None = None
    ) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` per document, applying ``index_filter`` if given.

        ``ids`` holds token IDs as little-endian uint32. Only the matching frames are fetched.
        A corrupt frame fails checksum validation, which fails the job.
        """
        index_df = (
            self.index(spark)
            if index_filter is None
            else self.index(spark).where(index_filter)
        )
        # The index is much smaller than the frames, so its size must not determine parallelism.
        partitioned_df = index_df.repartitionByRange(
            get_shuffle_partitions(spark), "start"
        )
        return partitioned_df.sortWithinPartitions("start").mapInArrow(
            partial(_read_frames, self), "doc_id bigint, start bigint, ids binary"
        )


def write_token_store(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    options: StoreOptions = StoreOptions(),
    key: str = "doc_id",
    text: str = "text",
) -> TokenStore:
    """Tokenize documents and write them to a new store in ``key`` order, each ending with EOS.

    Token IDs use two bytes if the vocabulary fits, otherwise four. Null or empty text produces only
    the EOS token. Every row is stored: null keys sort first, and rows with the same key are ordered
    by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    location = create_output_folder(spark, folder)
    input_df = documents.select(
        F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    id_type = "<u2" if vocabulary.largest_id() < 1 << 16 else "<u4"
    encode = vocabulary.for_tasks(spark)
    store = TokenStore(
        location, id_type, _train_dictionary(input_df, encode, id_type, options)
    )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_frames = partial(_write_frames, store, encode, options)
    entries = stored(sorted_df.mapInArrow(write_frames, _INDEX_SCHEMA))
    shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shard_totals = with_running_totals(
        shard_totals, [], ["shard"], sums={"ids": F.col("ids")}
    )
    index_df = entries.join(shard_totals, "shard").withColumn(
        "start", F.col("ids_before") + F.col("start")
    )
    index_df.select(entries.columns).sortWithinPartitions("start").write.parquet(
        f"{folder}/index"
    )

    metadata = {"id_type": id_type, "dictionary_sha256": store.dictionary_sha256}
    with open_output(location / "dictionary.zdict") as file:
        file.write(store.dictionary)
    with open_output(location / "store.json") as file:
        file.write(json.dumps(metadata).encode())
    return store


def _train_dictionary(
    documents: DataFrame, encode: EncodeFn, id_type: str, options: StoreOptions
) -> bytes:
    def serialize_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            serialized_ids = [
                ids.astype(id_type).tobytes() for ids in encode(batch["text"])
            ]
            yield pa.RecordBatch.from_pydict({"ids": serialized_ids})

    sample_modulus = documents.count() // (2 * options.sample_documents) + 1
    text_hash = F.xxhash64("text")
    is_short = F.octet_length("text").between(1, options.sample_text_bytes)
    candidates = (
        documents.select("text")
        .where(is_short & (text_hash % sample_modulus == 0))
        .distinct()
    )
    sample_df = candidates.orderBy(text_hash).limit(options.sample_documents)
    samples = sorted(
        {
            bytes(ids)
            for (ids,) in sample_df.mapInArrow(serialize_tokens, "ids binary").collect()
        }
    )
    try:
        return zstandard.train_dictionary(options.dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. An empty dictionary falls back to plain compression.
        return b""


def _write_frames(
    store: TokenStore,
    encode: EncodeFn,
    options: StoreOptions,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shards and yield their index rows, with shard-relative ``start``."""
    dictionary = zstandard.ZstdCompressionDict(store.dictionary)
    compressor = zstandard.ZstdCompressor(
        options.level, dictionary, write_checksum=True
    )
    token_offset = 0
    with ShardWriter(store.folder, ".zst", options.shard_bytes) as writer:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            entries = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                stream = writer.stream()
                byte_offset = stream.tell()
                token_offset = token_offset if byte_offset else 0
                frame_size = stream.write(
                    compressor.compress(ids.astype(store.id_type))
                )
                entries.append(
                    (
                        doc_id,
                        token_offset,
                        len(ids),
                        writer.names[-1],
                        byte_offset,
                        frame_size,
                    )
                )
                token_offset += len(ids)
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_INDEX_ARROW_SCHEMA))
            )


def _read_frames(
    store: TokenStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    for group in (
        group
        for batch in batches
        if len(batch)
        for group in _group_contiguous_frames(batch)
    ):
        frame_offsets = sizes_to_offsets(group["size"].to_numpy()).tolist()
        with open_input(store.folder / group["shard"][0].as_py()) as shard:
            frames = memoryview(
                shard.read_at(frame_offsets[-1], group["offset"][0].as_py())
            )
        id_arrays = [
            np.frombuffer(decompressor.decompress(frames[start:end]), store.id_type)
            for start, end in pairwise(frame_offsets)
        ]
        ids = to_binary_array(
            np.concatenate(id_arrays, dtype=ID_TYPE),
            sizes_to_offsets(list(map(len, id_arrays))),
        )
        yield group.select(["doc_id", "start"]).append_column(
            "ids", ids.cast(pa.binary())
        )


def _group_contiguous_frames(entries: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Group index rows by contiguous frames, so that each group needs only one bounded read."""
    shard_ids = entries["shard"].dictionary_encode().indices.to_numpy()
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    chunk_ids = entries["start"].to_numpy() // _TOKENS_PER_READ
    is_boundary = (
        (np.diff(shard_ids) != 0)
        | (np.diff(offsets) != sizes[:-1])
        | (np.diff(chunk_ids) != 0)
    )
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1), len(entries)]
    return [entries[start:end] for start, end in pairwise(boundaries)]
