"""Record and table schemas shared across jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from punctua.defaults import TRIP_UPDATES_FEED, VEHICLE_POSITIONS_FEED

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, then nullable ``columns``, in order."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


POLL = build_schema(
    poll_id=LONG, feed_type=STRING, fetched_at=TIMESTAMP, payload=BINARY
)

TRIP_UPDATE = build_schema(
    feed_timestamp=LONG,
    trip_id=STRING,
    route_id=STRING,
    direction_id=INT,
    vehicle_id=STRING,
    stop_id=STRING,
    stop_sequence=INT,
    arrival_delay=INT,
    departure_delay=INT,
)

VEHICLE_POSITION = build_schema(
    feed_timestamp=LONG,
    vehicle_id=STRING,
    trip_id=STRING,
    route_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    current_status=INT,
    stop_id=STRING,
)

SCHEMA_BY_FEED = {
    TRIP_UPDATES_FEED: TRIP_UPDATE,
    VEHICLE_POSITIONS_FEED: VEHICLE_POSITION,
}

LANDING_FILE = build_schema(
    folder_date=DATE, file_name=STRING, modified_at=TIMESTAMP, content=STRING
)

LANDING_FOLDER = build_schema(folder_date=DATE, marked_at=TIMESTAMP)

RUN_REQUEST = build_schema(
    request_id=LONG, run_date=DATE, requested_at=TIMESTAMP, min_files=INT, min_rows=INT
)

SILVER = build_schema(
    service_date=DATE,
    event_time=TIMESTAMP,
    trip_id=STRING,
    route_id=STRING,
    direction_id=INT,
    vehicle_id=STRING,
    stop_id=STRING,
    stop_sequence=INT,
    delay_sec=INT,
)

GOLD = build_schema(
    service_date=DATE,
    route_id=STRING,
    avg_delay_sec=DOUBLE,
    max_delay_sec=INT,
    p90_delay_sec=INT,
    pct_late=DOUBLE,
    n_trips=LONG,
    n_predictions=LONG,
)

LIVE = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    route_id=STRING,
    avg_delay_sec=DOUBLE,
    n_predictions=LONG,
)
