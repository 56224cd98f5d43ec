"""The landing folder, which serves as both the queue between jobs and the bronze layer.

    <root>/2026-01-15/trip_updates_1768478400.json        one snapshot, as JSON Lines
    <root>/2026-01-15/vehicle_positions_1768478402.json
    <root>/2026-01-15/_SUCCESS                            the feeds have advanced to a later day

Spark's writers generate their own file names and its readers skip empty files, so tasks write and
list these files through the PyArrow filesystem API. File contents are read by Spark's file sources.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua import schemas
from punctua.dates import Day, parse_day, day_order
from punctua.defaults import FEEDS
from punctua.functions.labels import parse_feed_type
from punctua.sources.literals import create_literal_df
from punctua.sources.storage import Location, TaskLocation

SUCCESS_MARKER = "_SUCCESS"

_DAY_FOLDER_PATTERN = re.compile(r"[+-]?\d{4,}-\d{2}-\d{2}")

# Dates are passed as folder name strings because they may fall outside Python's date range.
_FILE_LISTING_SCHEMA = schemas.build_schema(
    folder_date=schemas.STRING,
    file_name=schemas.STRING,
    modified_at=schemas.TIMESTAMP,
    content=schemas.STRING,
)
_FOLDER_LISTING_SCHEMA = schemas.build_schema(
    folder_date=schemas.STRING, marked_at=schemas.TIMESTAMP
)


class LandingFolder:
    """Reads and writes a landing folder using the schemas of the recorded landing tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def days(self, requested_days: Iterable[Day] | None = None) -> list[Day]:
        """List the days that have a folder, oldest first, limited to ``requested_days`` if given."""
        existing_days = {
            parse_day(name)
            for name in self.root.names()
            if _DAY_FOLDER_PATTERN.fullmatch(name)
        }
        return sorted(
            (
                existing_days
                if requested_days is None
                else existing_days & set(requested_days)
            ),
            key=day_order,
        )

    def require(self, days: Iterable[Day]) -> None:
        """Raise ``FileNotFoundError`` if any day has no folder, so a typo cannot empty a table."""
        missing = sorted(map(str, set(days) - set(self.days())))
        if missing:
            raise FileNotFoundError(
                f"{self.root.path} has no folder for {', '.join(missing)}"
            )

    def is_complete(self, day: Day) -> bool:
        return (self.root / day / SUCCESS_MARKER).exists()

    def mark_complete(self, days: Iterable[Day]) -> None:
        """Write each day's success marker, oldest first. Existing markers keep their timestamps."""
        for day in sorted(days, key=day_order):
            (self.root / day / SUCCESS_MARKER).touch()

    def folders(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return ``folder_date`` and ``marked_at`` for each existing day folder."""
        rows = [
            (str(day), (self.root / day / SUCCESS_MARKER).modified_at())
            for day in self.days(days)
        ]
        return _cast_folder_date(
            create_literal_df(self.spark, _FOLDER_LISTING_SCHEMA, rows)
        )

    def files(
        self, days: Iterable[Day] | None = None, feeds: Sequence[str] = FEEDS
    ) -> DataFrame:
        """Read each feed file's date, name, ``modified_at`` and ``content``, including empty files."""
        days = self.days(days)
        if not days:
            return create_literal_df(self.spark, schemas.LANDING_FILE)
        non_empty_files = (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", f"{{{','.join(feeds)}}}_*.json")
            .load([(self.root / day).path for day in days])
            .filter(F.col("length") > 0)
            .select(
                F.split_part("path", F.lit("/"), F.lit(-2))
                .cast("date")
                .alias("folder_date"),
                F.substring_index("path", "/", -1).alias("file_name"),
                F.col("modificationTime").alias("modified_at"),
                F.col("content").cast("string"),
            )
        )
        empty_files = (
            create_literal_df(
                self.spark, _FOLDER_LISTING_SCHEMA[:1], zip(map(str, days))
            )
            .mapInArrow(
                partial(_list_empty_files, self.root.for_tasks()), _FILE_LISTING_SCHEMA
            )
            .filter(parse_feed_type().isin(*feeds))
        )
        return non_empty_files.unionByName(_cast_folder_date(empty_files))

    def stream_lines(
        self, feed: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream a feed's files from all existing and future day folders, one ``line`` per row."""
        reader = self.spark.readStream.option("pathGlobFilter", f"{feed}_*.json")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.text((self.root / "*????-??-??").path, lineSep="\n")
        return lines.select(F.rtrim("value", F.lit("\r")).alias("line"))

    def write(self, files: DataFrame) -> int:
        """Write one file per row in parallel and return the number of files written.

        Each file is published atomically and overwrites any file with the same name, so task
        retries and repeated calls are idempotent.
        """
        output_files = files.select(
            F.col("folder_date").cast("string"), "file_name", "content"
        )
        counts = output_files.mapInArrow(
            partial(_write_files, self.root.for_tasks()),
            schemas.build_schema(n_files=schemas.LONG),
        )
        return counts.agg(F.sum("n_files")).first()[0] or 0


def _cast_folder_date(df: DataFrame) -> DataFrame:
    return df.withColumn("folder_date", F.col("folder_date").cast("date"))


def _list_empty_files(
    root: TaskLocation, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.open()
    for batch in batches:
        for day in batch["folder_date"].to_pylist():
            entries = filesystem.get_file_info(fs.FileSelector(f"{base_path}/{day}"))
            rows = [
                {
                    "folder_date": day,
                    "file_name": entry.base_name,
                    "modified_at": entry.mtime,
                    "content": "",
                }
                for entry in entries
                if entry.is_file and entry.size == 0
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _write_files(
    root: TaskLocation, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.open()
    attempt_id = uuid.uuid4().hex
    for batch in batches:
        for day in batch["folder_date"].unique():
            filesystem.create_dir(f"{base_path}/{day}")
        for day, name, content in zip(*batch.columns, strict=True):
            if "/" in name.as_py():
                raise ValueError(f"not a plain file name: {name}")
            # Readers skip names that start with a dot, so they never see a partial file.
            temp_path = f"{base_path}/{day}/.{attempt_id}.tmp"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, f"{base_path}/{day}/{name}")
        yield pa.RecordBatch.from_pydict({"n_files": [batch.num_rows]})
