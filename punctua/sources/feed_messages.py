"""Decode binary poll payloads as GTFS-Realtime feed messages.

Each payload is parsed with ``protobuf`` on the executors and returned to Spark as one nested row,
with unset fields as null. All further processing, such as flattening and applying defaults, uses
DataFrame operations.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import chain, compress, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from punctua import schemas

# The subset of the GTFS-Realtime schema that the jobs use: message -> field -> (number, type).
# A type in a list marks a repeated field. Unsigned integers and enums map to Spark's signed types.
MESSAGES = {
    "Feed": {"header": (1, "Header"), "entities": (2, ["Entity"])},
    "Header": {"timestamp": (3, "int64")},
    "Entity": {
        "id": (1, "string"),
        "trip_update": (3, "TripUpdate"),
        "vehicle": (4, "Vehicle"),
    },
    "TripUpdate": {
        "trip": (1, "Trip"),
        "stop_updates": (2, ["StopUpdate"]),
        "descriptor": (3, "Descriptor"),
    },
    "StopUpdate": {
        "stop_sequence": (1, "int32"),
        "arrival": (2, "StopEvent"),
        "departure": (3, "StopEvent"),
        "stop_id": (4, "string"),
    },
    "StopEvent": {"delay": (1, "int32")},
    "Vehicle": {
        "trip": (1, "Trip"),
        "position": (2, "Position"),
        "current_status": (4, "int32"),
        "stop_id": (7, "string"),
        "descriptor": (8, "Descriptor"),
    },
    "Position": {"latitude": (1, "float"), "longitude": (2, "float")},
    "Trip": {
        "trip_id": (1, "string"),
        "route_id": (5, "string"),
        "direction_id": (6, "int32"),
    },
    "Descriptor": {"vehicle_id": (1, "string")},
}

_SCALAR_TYPES = {
    "string": StringType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float": FloatType(),
}

# Approximate payload bytes to decode at a time; parsed messages far exceed their serialized size.
_CHUNK_BYTES = 1 << 18


def decode_polls(polls: DataFrame, without: Collection[str] = ()) -> DataFrame:
    """Replace ``payload`` with the decoded ``feed`` struct, which is null for corrupt payloads.

    Spark cannot push column pruning into a Python task, so callers list the fields to exclude in
    ``without``. Excluded fields are still validated, but not converted.
    """
    passthrough_fields = [field for field in polls.schema if field.name != "payload"]
    feed_field = StructField("feed", _to_spark_type("Feed", without))
    decode = partial(_decode_batches, to_arrow_type(feed_field.dataType))
    return polls.mapInArrow(decode, StructType([*passthrough_fields, feed_field]))


def with_feed_timestamp(polls: DataFrame) -> DataFrame:
    """Add ``feed_timestamp`` from the header: 0 if unset, or null if the payload is corrupt.

    This validates the whole payload without converting it, so it is far cheaper than decoding.
    """
    # Marked non-deterministic only to stop the optimizer duplicating the UDF call in a later filter.
    timestamp_udf = F.arrow_udf(
        _extract_header_timestamps, LongType()
    ).asNondeterministic()
    return polls.withColumn("feed_timestamp", timestamp_udf("payload"))


def stream_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream polls from raw responses that a fetcher saves as ``<inbox>/<feed type>/<any name>``."""
    file_schema = schemas.build_schema(
        path=schemas.STRING,
        modificationTime=schemas.TIMESTAMP,
        length=schemas.LONG,
        content=schemas.BINARY,
    )
    return (
        spark.readStream.format("binaryFile")
        .schema(file_schema)
        .load(f"{inbox}/*")
        .select(
            F.xxhash64("path").alias("poll_id"),
            F.split_part("path", F.lit("/"), F.lit(-2)).alias("feed_type"),
            F.col("modificationTime").alias("fetched_at"),
            F.col("content").alias("payload"),
        )
    )


def _to_spark_type(proto_type: str | list[str], without: Collection[str]) -> DataType:
    if isinstance(proto_type, list):
        return ArrayType(_to_spark_type(proto_type[0], without))
    if proto_type in _SCALAR_TYPES:
        return _SCALAR_TYPES[proto_type]
    fields = {
        name: field_type
        for name, (_, field_type) in MESSAGES[proto_type].items()
        if name not in without
    }
    return StructType(
        [StructField(n, _to_spark_type(t, without)) for n, t in fields.items()]
    )


def _make_payload_parser() -> Callable[[bytes], object | None]:
    """Build a parser that returns a payload's feed message, or ``None`` if it is malformed."""
    try:
        from google.protobuf import descriptor_pb2, message, message_factory
    except ImportError as error:
        raise ImportError(
            "decoding feeds needs the protobuf package on every executor"
        ) from error

    # Edition 2023 tracks field presence and rejects strings that are not valid UTF-8.
    file_descriptor = descriptor_pb2.FileDescriptorProto(
        name="feed.proto", syntax="editions", edition="EDITION_2023"
    )
    for message_name, fields in MESSAGES.items():
        message_descriptor = file_descriptor.message_type.add(name=message_name)
        for name, (number, proto_type) in fields.items():
            field = message_descriptor.field.add(name=name, number=number)
            if isinstance(proto_type, list):
                field.label, proto_type = field.LABEL_REPEATED, proto_type[0]
            if proto_type in MESSAGES:
                field.type, field.type_name = field.TYPE_MESSAGE, f".{proto_type}"
            else:
                field.type = field.Type.Value(f"TYPE_{proto_type.upper()}")
    feed_class = message_factory.GetMessages([file_descriptor])["Feed"]

    def parse(payload: bytes) -> object | None:
        try:
            return feed_class.FromString(payload)
        except message.DecodeError:
            return None

    return parse


def _decode_batches(
    feed_type: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parse = _make_payload_parser()
    for chunk in chain.from_iterable(map(_split_batch, batches)):
        feeds = [parse(payload) for payload in chunk["payload"].to_pylist()]
        is_valid = [feed is not None for feed in feeds]
        column = _scatter_with_nulls(
            _to_arrow_array(list(compress(feeds, is_valid)), feed_type), is_valid
        )
        yield chunk.drop_columns("payload").append_column("feed", column)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = pc.binary_length(batch["payload"]).to_numpy().cumsum() // _CHUNK_BYTES
    _, starts = np.unique(chunk_ids, return_index=True)
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _to_arrow_array(values: list, arrow_type: pa.DataType) -> pa.Array:
    """Convert scalars, or messages of one type (field by field), to an Arrow array."""
    if not pa.types.is_struct(arrow_type):
        return pa.array(values, arrow_type)
    columns = [_field_to_arrow_array(values, field) for field in arrow_type]
    return pa.StructArray.from_arrays(columns, fields=list(arrow_type))


def _field_to_arrow_array(messages: list, field: pa.Field) -> pa.Array:
    name = field.name
    get_value = attrgetter(field.name)
    if pa.types.is_list(field.type):
        lists = [get_value(message)[:] for message in messages]
        items = _to_arrow_array(list(chain.from_iterable(lists)), field.type.value_type)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, lists)]), items, field.type
        )
    is_set = [message.HasField(name) for message in messages]
    return _scatter_with_nulls(
        _to_arrow_array(list(map(get_value, compress(messages, is_set))), field.type),
        is_set,
    )


def _scatter_with_nulls(values: pa.Array, is_valid: list[bool]) -> pa.Array:
    """Scatter ``values`` to the positions where ``is_valid`` is true, with nulls elsewhere."""
    valid_mask = np.array(is_valid, bool)
    return values.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))


def _extract_header_timestamps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    parse = _make_payload_parser()
    for payloads in batches:
        messages = map(parse, payloads.to_pylist())
        yield pa.array(
            [None if m is None else m.header.timestamp for m in messages], pa.int64()
        )
