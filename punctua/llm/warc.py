"""Write pages to web archives (WARC) and read archives as chunked record tables.

A record's payload can be too large for a single row. The reader streams it into rows keyed by
record id and chunk number, each with a running payload digest, so it never loads a whole record
into memory. The last chunk of each record has the length and digest of the full payload.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from punctua.llm.frames import stored
from punctua.llm.shards import (
    SHARD_BYTES,
    ShardWriter,
    create_output_folder,
    open_input,
)
from punctua.llm.warc_format import Chunk, base32, read_chunks, write_record
from punctua.operators.ordered import first_per_key
from punctua.session import get_shuffle_partitions
from punctua.sources.storage import Location, TaskLocation

CHUNK_BYTES = 64 << 10
RESPONSE, REVISIT = "response", "revisit"

_MANIFEST = "manifest"
_PAGE_ID_HEADER = "Page-ID"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2000

# Maps chunk table columns to the record headers they are copied from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_id": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "page_id": _PAGE_ID_HEADER.lower(),
}
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "chunk_number": pa.int64(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "is_last": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Payloads below ``min_revisit_bytes`` are not deduplicated. ``date`` defaults to now."""

    min_revisit_bytes: int = 0
    date: datetime | None = None
    gzip_level: int = 4
    shard_bytes: int = SHARD_BYTES


def write_archive(
    pages: DataFrame,
    folder: str,
    options: ArchiveOptions = ArchiveOptions(),
    key_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to gzipped WARC files in a new folder, along with a file manifest.

    Among rows with identical payloads, the one with the largest ``key_col`` is written as a
    response and the rest as revisits of it. Ties are broken by the largest URL, nulls rank lowest,
    and duplicate rows produce only one response. Payloads are deduplicated by SHA-256 before the
    shuffle, so heavily skewed payloads are safe.

    Text payloads are encoded as UTF-8, and null payloads are written as empty. A null URL becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces no WARC files.
    """
    location = create_output_folder(pages.sparkSession, folder)
    content = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col(key_col).cast("bigint").alias("page_id"),
        F.col(url_col).alias("url"),
        content.alias("payload"),
        F.unhex(F.sha2(content, 256)).alias("identity"),
        F.unhex(F.sha1(content)).alias("sha1"),
        (F.length(content) >= options.min_revisit_bytes).alias("is_shared"),
    )
    dedup_candidates = captures.where("is_shared")
    originals = first_per_key(
        dedup_candidates, ["identity"], [F.desc("page_id"), F.desc("url")]
    )
    records = originals.unionByName(captures.where(~F.col("is_shared"))).unionByName(
        _find_revisits(dedup_candidates.drop("payload")), allowMissingColumns=True
    )
    date = (
        (options.date or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_shards = partial(_write_shards, location, options, uuid.uuid4(), date)
    records.mapInArrow(write_shards, "name string").write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file`` paths from the manifest, falling back to all WARC files in the folder."""
    location = Location(spark, folder)
    if (location / _MANIFEST).exists():
        names = spark.read.schema("name string").parquet((location / _MANIFEST).path)
        return names.select(
            F.concat(F.lit(f"{location.qualified()}/"), "name").alias("file")
        )
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("path").alias("file"))


def chunk_table(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read plain or gzipped archives into one row per ``record_id`` and ``chunk_number``.

    Each row has the record's main headers, up to ``chunk_bytes`` of its payload as ``data``, and
    the cumulative ``payload_bytes`` and base32 SHA-1 ``payload_digest``. An empty payload produces
    one empty chunk. ``record_offset`` is in uncompressed bytes. A corrupt file fails the job with
    an error that includes its path.
    """
    files = archive_files(spark, folder).repartition(get_shuffle_partitions(spark))
    read_files = partial(_read_files, Location(spark, folder).for_tasks(), chunk_bytes)
    chunks = files.mapInArrow(read_files, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def record_table(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the full payload length and digest computed on read.

    A revisit inherits both from the response it references, and ``refers_to`` is that response's
    page id. All three are null if the response is missing from ``chunks``.
    """
    records = stored(chunks.where("is_last").drop("chunk_number", "data", "is_last"))
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    responses = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to_id"),
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = revisits.join(responses, "refers_to_id", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return each payload's duplicate captures, with the response's URL as ``original_url``."""
    indexed = stored(captures.withColumn("number", F.monotonically_increasing_id()))
    originals = stored(
        indexed.groupBy("identity")
        .agg(
            F.max(F.struct("page_id", "url", "number")).alias("original"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
    )
    dupes = indexed.join(originals, "identity").where(
        F.col("number") != F.col("original.number")
    )
    return dupes.select(*captures.columns, F.col("original.url").alias("original_url"))


def _write_shards(
    folder: TaskLocation,
    options: ArchiveOptions,
    archive_id: uuid.UUID,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with ShardWriter(folder, ".warc.gz", options.shard_bytes) as writer:
        for batch in batches:
            for row, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                block = []
                if payload.is_valid:
                    body = memoryview(payload.as_buffer())
                    block = [memoryview(_HTTP_HEAD % len(body)), body]
                headers = _build_headers(row, payload.is_valid, archive_id, date)
                write_record(writer.stream(), headers, block, options.gzip_level)
    yield pa.RecordBatch.from_pydict({"name": pa.array(writer.names, pa.string())})


def _build_headers(
    row: dict, is_response: bool, archive_id: uuid.UUID, date: str
) -> dict[str, object]:
    # Derive the response id from the payload hash so revisits in other tasks can reference it.
    response_id = uuid.uuid5(archive_id, row["identity"].hex())
    record_id = response_id if is_response and row["is_shared"] else uuid.uuid4()
    headers = {
        "WARC-Type": RESPONSE if is_response else REVISIT,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(row["url"]),
        "WARC-Payload-Digest": f"sha1:{base32(row['sha1'])}",
        _PAGE_ID_HEADER: row["page_id"],
    }
    if is_response:
        return headers | {"Content-Type": "application/http; msgtype=response"}
    return headers | {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{response_id.urn}>",
        "WARC-Refers-To-Target-URI": _escape_header_url(row["original_url"]),
        "WARC-Refers-To-Date": date,
    }


def _escape_header_url(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def _read_files(
    folder: TaskLocation, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        chunks = _read_file_chunks(replace(folder, address=file), chunk_bytes)
        for offset, headers, chunk_number, data, *metadata in chunks:
            header_values = map(headers.get, _HEADER_COLUMNS.values())
            rows.append((file, offset, *header_values, chunk_number, data, *metadata))
            n_bytes += len(data)
            if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_CHUNK_SCHEMA))
                )
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHUNK_SCHEMA)))


def _read_file_chunks(file: TaskLocation, chunk_bytes: int) -> Iterator[Chunk]:
    with io.BufferedReader(open_input(file), _BATCH_BYTES) as raw:
        is_gzipped = raw.peek(2).startswith(_GZIP_MAGIC)
        try:
            yield from read_chunks(
                gzip.GzipFile(fileobj=raw) if is_gzipped else raw, chunk_bytes
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{file.address} is damaged: {error}") from error
