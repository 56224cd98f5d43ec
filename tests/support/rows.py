"""Test row builders with default values, and helpers for loading the rows into Spark."""

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from punctua.sources.recording import TABLE_SCHEMAS

# 12:00 UTC (07:00 in the transit network's time zone), aligned to a window boundary.
T0 = 1_768_478_400
DAY = date(2026, 1, 15)
NEXT_DAY = date(2026, 1, 16)
MIDNIGHT = 1_768_539_600


def to_utc_datetime(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def prediction(at=T0, delay=60, **values):
    return {
        "feed_timestamp": at,
        "trip_id": "t1",
        "route_id": "A",
        "direction_id": 0,
        "vehicle_id": "v1",
        "stop_id": "s1",
        "stop_sequence": 1,
        "arrival_delay": delay,
        "departure_delay": None,
        "landed_at": to_utc_datetime(at + 5),
    } | values


def position(at=T0, **values):
    return {
        "feed_timestamp": at,
        "vehicle_id": "v1",
        "trip_id": "t1",
        "route_id": "A",
        "latitude": 41.5,
        "longitude": -72.5,
        "current_status": 1,
        "stop_id": "s1",
        "landed_at": to_utc_datetime(at + 5),
    } | values


def json_line(row):
    return json.dumps({key: value for key, value in row.items() if key != "landed_at"})


def make_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_predictions_df(spark, *rows):
    return make_df(spark, "trip_updates", rows)


def positions(spark, *rows):
    return make_df(spark, "vehicle_positions", rows)


def write_recording(output_dir: Path, **tables) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(recording, table):
    return pq.read_table(f"{recording}/{table}.parquet").to_pylist()


def land(root: Path, day, file_name, *lines, marked=True):
    partition_dir = root / str(day)
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / file_name).write_text("\n".join(lines), encoding="utf-8")
    if marked:
        (partition_dir / "_SUCCESS").touch()


class FileStreamSource:
    """A file-based streaming source for tests. Each ``add`` call produces one micro-batch."""

    def __init__(self, spark, base_dir: Path, table):
        self.spark = spark
        self.folder = base_dir / table
        self.table = table
        self.folder.mkdir()
        self.n_files = 0

    def add(self, *rows):
        self.n_files += 1
        path = self.folder / f"{self.n_files}.parquet"
        mtime = T0 + self.n_files
        pq.write_table(make_arrow_table(self.table, rows), path)
        os.utime(path, (mtime, mtime))

    def stream(self):
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.table]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder))
