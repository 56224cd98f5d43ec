"""Filter and deduplicate landed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctua import schemas
from punctua.functions.clock import event_time, service_date
from punctua.functions.delays import predicted_delay
from punctua.functions.geo import has_valid_position
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.ordered import first_per_key, first_per_key_range_partitioned

# Predictions are deduplicated by snapshot, trip and stop. Among conflicting duplicates, the first
# in this order is kept, so the result never depends on input order or partitioning.
PREDICTION_KEY = ("feed_timestamp", "trip_id", "stop_id")
PREDICTION_ORDER = (
    "stop_sequence",
    "delay_sec",
    "route_id",
    "direction_id",
    "vehicle_id",
)

# Deduplication key and tie-break order for vehicle positions.
FIX_KEY = ("feed_timestamp", "vehicle_id")
FIX_ORDER = (
    "latitude",
    "longitude",
    "trip_id",
    "route_id",
    "stop_id",
    "current_status",
)

# The call key, date first. Rows in this order need no extra sort for a date-partitioned write.
CALL_BY_DAY = ("service_date", "trip_id", "stop_id")

# Put stop-level columns at either end of a shuffled row. The trip-level columns are then
# contiguous, which compresses better.
_PLACE_IN_ROW = {"stop_sequence": -1, "delay_sec": -1, "stop_id": 1}


def sort_key_prefix(order_cols: Sequence[str], last_col: str) -> Sequence[str]:
    """Return ``order_cols`` up to and including ``last_col``.

    Later columns only break ties between rows that agree on these, so a caller that does not need
    them gets the same values without reading, sorting or shuffling them.
    """
    return order_cols[: order_cols.index(last_col) + 1]


def filter_usable_predictions(trip_updates: DataFrame) -> DataFrame:
    """Add ``delay_sec`` and keep the rows with a route and a delay, as the live view requires."""
    with_delay = trip_updates.withColumn("delay_sec", predicted_delay())
    return with_delay.filter(F.isnotnull("route_id") & F.isnotnull("delay_sec"))


def filter_complete_predictions(trip_updates: DataFrame) -> DataFrame:
    """Keep the usable rows that also have a trip and a stop, as the silver table requires."""
    return filter_usable_predictions(trip_updates).filter(
        F.isnotnull("trip_id") & F.isnotnull("stop_id")
    )


def clean_predictions(
    trip_updates: DataFrame,
    through: str = "vehicle_id",
    together: str | None = None,
    *,
    by_call: bool = False,
) -> DataFrame:
    """Deduplicate complete predictions by snapshot, trip and stop, and add ``service_date``.

    Incomplete rows are dropped first, so they never displace a complete duplicate. The result has
    the key and the columns of ``PREDICTION_ORDER`` up to ``through``. The input is scanned three or
    four times, the first time eagerly, so materialize it if it is expensive to compute.

    The result is range-partitioned by time, and rows that share the key column ``together`` are
    contiguous within a partition. With ``by_call``, each partition holds a range of whole calls
    instead, sorted by ``CALL_BY_DAY`` and then by time.
    """
    order_cols = sort_key_prefix(PREDICTION_ORDER, through)
    layout = sorted(
        [*PREDICTION_KEY, *order_cols], key=lambda name: _PLACE_IN_ROW.get(name, 0)
    )
    candidates = filter_complete_predictions(trip_updates).select(*layout)
    if by_call:
        with_date = candidates.withColumn("service_date", service_date())
        key_cols = [*CALL_BY_DAY, "feed_timestamp"]
        deduped = first_per_key_range_partitioned(
            with_date, key_cols, order_cols, undivided=CALL_BY_DAY
        )
        return deduped.select(*PREDICTION_KEY, *order_cols, "service_date")
    deduped = first_per_key_range_partitioned(
        candidates, PREDICTION_KEY, order_cols, together
    )
    return deduped.select(
        *PREDICTION_KEY, *order_cols, service_date().alias("service_date")
    )


def clean_landed_records(records: DataFrame) -> DataFrame:
    """Deduplicate like ``clean_predictions``, but use ``folder_date`` as the service date."""
    candidates = filter_complete_predictions(records).withColumnRenamed(
        "folder_date", "service_date"
    )
    return first_per_key(
        candidates, [*PREDICTION_KEY, "service_date"], PREDICTION_ORDER
    )


def as_silver(predictions: DataFrame) -> DataFrame:
    """Project predictions that already have a ``service_date`` onto the silver schema."""
    return predictions.withColumn("event_time", event_time()).select(
        *schemas.SILVER.names
    )


def filter_valid_positions(vehicle_positions: DataFrame) -> DataFrame:
    """Keep the reports with a non-empty vehicle ID and valid coordinates."""
    return vehicle_positions.filter(
        has_non_empty_ids("vehicle_id") & has_valid_position()
    )


def clean_fixes(
    vehicle_positions: DataFrame, through: str = "current_status"
) -> DataFrame:
    """Deduplicate valid positions (fixes) by snapshot and vehicle, and add ``service_date``."""
    order_cols = sort_key_prefix(FIX_ORDER, through)
    candidates = filter_valid_positions(vehicle_positions).select(*FIX_KEY, *order_cols)
    return first_per_key(candidates, FIX_KEY, order_cols).withColumn(
        "service_date", service_date()
    )
