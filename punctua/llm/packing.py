"""Online bin packing of documents into training sequences, with bounded memory.

Each task tokenizes its partition and keeps a fixed number of open sequences, called windows. Each
piece is assigned to the best-fitting window. If it fits in none, the fullest window is emitted to
free a slot. Only the windows still open at the end of a partition are shuffled, so that they can
be merged.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from punctua.llm.batches import slice_batches
from punctua.llm.frames import stored
from punctua.llm.tokens import ENCODE_BYTES, ID_TYPE, EncodeFn, Vocabulary

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
        "is_leftover": pa.bool_(),
    }
)

# Each partition has its own sequence ID range. The upper half is reserved for merged sequences.
_IDS_PER_PARTITION = 1 << 32
_PARTITIONS_PER_MERGE = 8
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Packing:
    """Packing settings: sequence length, open windows per task and maximum padding.

    A window that would be emitted with more than ``max_padding`` unused positions is first filled
    with a prefix of the piece that did not fit. Setting ``max_padding=length`` disables this, so
    only documents longer than a sequence are split.
    """

    length: int = 1024
    open_windows: int = 64
    max_padding: int = 8

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, max_padding not negative"
            )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packing: Packing = Packing(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequence rows with ``sequence_id``, unpadded ``ids`` and ``pieces``.

    ``ids`` holds token IDs as little-endian uint32. Each piece maps ``length`` tokens of document
    ``doc_id``, beginning at index ``start`` of its ``doc_tokens`` tokens, to ``offset`` in the
    sequence. Every token, including the EOS token, belongs to exactly one piece. At most one
    sequence per eight partitions needs more than ``max_padding`` padding tokens. Sequence IDs are
    unique but not consecutive.

    Null or empty text produces only the EOS token. Duplicate rows are packed separately, and a null
    ``key`` produces a null ``doc_id``. Other columns are ignored. Empty input yields no sequences.
    """
    input_df = documents.select(
        F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    encode = vocabulary.for_tasks(input_df.sparkSession)
    packed_df = stored(
        input_df.mapInArrow(partial(_pack_partition, encode, packing), schema)
    )

    def merge_group(leftovers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _merge_leftovers(packing, leftovers), _SEQUENCE_SCHEMA
        )

    merge_key = F.expr(f"sequence_id div {_IDS_PER_PARTITION * _PARTITIONS_PER_MERGE}")
    merged_df = (
        packed_df.where("is_leftover")
        .groupBy(merge_key)
        .applyInArrow(merge_group, schema)
    )
    return (
        packed_df.where(~F.col("is_leftover"))
        .unionByName(merged_df)
        .drop("is_leftover")
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, each with its slice of ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    ids = F.substring(
        "ids",
        (F.col("offset") * bytes_per_id + 1).cast("int"),
        F.col("length") * bytes_per_id,
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", ids
    )


class Piece(NamedTuple):
    """A contiguous span of a document's token IDs."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length])
        return head, Piece(
            self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]
        )


@dataclass
class Window:
    """A sequence being packed, where ``room`` is the remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        # Copy the IDs, since a view would keep the whole batch in memory while the window is open.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)


_REMAINING_CAPACITY_KEY = attrgetter("room")


class Packer:
    """Best-fit bin packer with a bounded number of open ``windows``, sorted fullest first."""

    def __init__(self, packing: Packing):
        self.windows: list[Window] = []
        self._packing = packing
        self._most_open = packing.open_windows

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece, splitting it if needed, and yield any windows closed as a result."""
        sequence_length = self._packing.length
        while n_tokens := len(piece.ids):
            best_fit_idx = bisect_left(
                self.windows, n_tokens, key=_REMAINING_CAPACITY_KEY
            )
            if best_fit_idx < len(self.windows):
                window = self.windows.pop(best_fit_idx)
            elif n_tokens >= sequence_length or len(self.windows) < self._most_open:
                window = Window(sequence_length)
            else:
                window = self.windows.pop(0)
                if window.room <= self._packing.max_padding:
                    yield window
                    continue
            head, piece = piece.cut(window.room)
            window.add(head)
            if window.room:
                insort(self.windows, window, key=_REMAINING_CAPACITY_KEY)
            else:
                yield window

    def drain(self) -> Iterator[Window]:
        """Flush all windows, repacking the emptiest into the others until at most one remains."""
        while len(self.windows) > 1:
            emptiest_window = self.windows.pop()
            self._most_open = len(self.windows)
            for piece in emptiest_window.pieces:
                yield from self.place(piece)
        yield from self.windows


def _pack_partition(
    encode: EncodeFn, packing: Packing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = Packer(packing)

    def iter_closed_windows() -> Iterator[Window]:
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                yield from packer.place(Piece(doc_id, 0, len(ids), ids))

    sequence_ids = count(TaskContext.get().partitionId() * _IDS_PER_PARTITION)
    yield from _as_batches(
        iter_closed_windows(), sequence_ids, packing, is_leftover=False
    )
    yield from _as_batches(packer.windows, sequence_ids, packing, is_leftover=True)


def _merge_leftovers(packing: Packing, leftovers: pa.Table) -> Iterator[pa.RecordBatch]:
    rows = leftovers.sort_by("sequence_id").to_pylist()
    packer = Packer(packing)
    for row in rows:
        window = Window(packing.length)
        ids = np.frombuffer(row["ids"], ID_TYPE)
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, row["pieces"]
        ):
            window.add(Piece(doc_id, start, doc_tokens, ids[offset : offset + length]))
        insort(packer.windows, window, key=_REMAINING_CAPACITY_KEY)
    partition_id = rows[0]["sequence_id"] // _IDS_PER_PARTITION
    sequence_ids = count(partition_id * _IDS_PER_PARTITION + _IDS_PER_PARTITION // 2)
    return _as_batches(packer.drain(), sequence_ids, packing, is_leftover=False)


def _as_batches(
    windows: Iterable[Window],
    sequence_ids: Iterator[int],
    packing: Packing,
    is_leftover: bool,
) -> Iterator[pa.RecordBatch]:
    def build_row(window: Window) -> tuple:
        pieces, offset = [], 0
        for doc_id, start, doc_tokens, ids in window.pieces:
            pieces.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        return (
            next(sequence_ids),
            b"".join(piece.ids for piece in window.pieces),
            pieces,
            is_leftover,
        )

    rows = map(build_row, windows)
    while batch_rows := list(islice(rows, _TOKENS_PER_BATCH // packing.length + 1)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch_rows, pa.struct(_SEQUENCE_SCHEMA))
        )
