"""Flatten decoded feed messages into records.

Decoded messages represent unset fields as nulls. Flat records use the wire format defaults
instead, as any feed client would read them: 0 for numbers and the empty string for ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua.defaults import IN_TRANSIT_TO, TRIP_UPDATES_FEED
from punctua.functions.clock import service_date
from punctua.functions.ids import empty_to_null
from punctua.functions.json_lines import to_json_lines
from punctua.functions.labels import landing_file_name
from punctua.operators.ordered import first_per_key

SNAPSHOT_KEY = ("feed_timestamp", "feed_type")
POLL_ORDER = ("fetched_at", "poll_id")


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by snapshot (header timestamp and feed type), keeping the latest."""
    return first_per_key(polls, SNAPSHOT_KEY, [F.desc(name) for name in POLL_ORDER])


def flatten_feed_entities(decoded: DataFrame) -> DataFrame:
    """Return one row per poll and entity, with unset fields left null.

    A poll without entities, or with a corrupt payload, produces one row with ``entity_no`` 0.
    """
    entities = decoded.select(
        "poll_id",
        F.isnull("feed").alias("corrupt"),
        F.col("feed.header.timestamp").alias("feed_timestamp"),
        F.posexplode_outer("feed.entities").alias("index", "entity"),
    )
    update = F.col("entity.trip_update")
    vehicle = F.when(update.isNull(), F.col("entity.vehicle"))
    trip = F.coalesce(update["trip"], vehicle["trip"])
    kind = (
        F.when(F.col("corrupt"), "corrupt")
        .when(F.isnull("index"), "empty")
        .when(update.isNotNull(), "trip_update")
        .when(vehicle.isNotNull(), "vehicle")
        .otherwise("other")
    )
    n_stop_updates = F.zeroifnull(F.array_size(update["stop_updates"]))
    return entities.select(
        "poll_id",
        F.zeroifnull(F.col("index") + 1).alias("entity_no"),
        kind.alias("kind"),
        "feed_timestamp",
        F.col("entity.id").alias("entity_id"),
        *(trip[name].alias(name) for name in ("trip_id", "route_id", "direction_id")),
        F.coalesce(update["descriptor"], vehicle["descriptor"])["vehicle_id"].alias(
            "vehicle_id"
        ),
        F.when(update.isNotNull(), n_stop_updates).alias("n_stop_updates"),
        vehicle["position"]["latitude"].cast("double").alias("latitude"),
        vehicle["position"]["longitude"].cast("double").alias("longitude"),
        vehicle["current_status"].alias("current_status"),
        vehicle["stop_id"].alias("stop_id"),
    )


def stop_updates(decoded: DataFrame) -> DataFrame:
    """Explode stop updates into rows of ``header``, ``trip``, ``descriptor``, ``stop`` structs."""
    updates = decoded.select(
        "poll_id", "feed.header", F.explode("feed.entities.trip_update").alias("update")
    )
    stop = F.explode("update.stop_updates").alias("stop")
    return updates.select("poll_id", "header", "update.trip", "update.descriptor", stop)


def flatten_trip_updates(decoded: DataFrame) -> DataFrame:
    """Return one prediction record per poll, trip update and stop update."""
    fields = _prediction_fields(*map(F.col, ("header", "trip", "descriptor", "stop")))
    return stop_updates(decoded).select("poll_id", *fields)


def flatten_vehicle_positions(decoded: DataFrame) -> DataFrame:
    """Return one position record per poll and vehicle entity."""
    vehicles = decoded.select(
        "poll_id", "feed.header", F.explode("feed.entities.vehicle").alias("vehicle")
    )
    fields = _position_fields(F.col("header"), F.col("vehicle"))
    return vehicles.filter(F.isnotnull("vehicle")).select("poll_id", *fields)


def to_landing_files(decoded: DataFrame) -> DataFrame:
    """Serialize each poll as a snapshot landing file: ``folder_date``, ``file_name``, ``content``.

    Records are flattened within each poll's row, which preserves their order without a shuffle.
    A snapshot without records produces an empty file.
    """
    header = F.col("feed.header")

    def build_predictions(update: Column) -> Column:
        trip = update["trip"]
        descriptor = update["descriptor"]
        return F.transform(
            update["stop_updates"],
            lambda stop: F.struct(*_prediction_fields(header, trip, descriptor, stop)),
        )

    trip_predictions = F.array_compact(
        F.transform("feed.entities.trip_update", build_predictions)
    )
    positions = F.transform(
        F.array_compact("feed.entities.vehicle"),
        lambda vehicle: F.struct(*_position_fields(header, vehicle)),
    )
    content = F.when(
        F.col("feed_type") == TRIP_UPDATES_FEED,
        to_json_lines(F.flatten(trip_predictions)),
    ).otherwise(to_json_lines(positions))
    feed_timestamp = _fill_null(header["timestamp"], 0)
    return decoded.select(
        service_date(feed_timestamp).alias("folder_date"),
        landing_file_name("feed_type", feed_timestamp).alias("file_name"),
        _fill_null(content, "").alias("content"),
    )


def _fill_null(value: Column, default: object) -> Column:
    return F.coalesce(value, F.lit(default))


def _event_delay(event: Column) -> Column:
    """Return the arrival or departure delay: 0 if unset, null only if the event is absent."""
    return F.when(event.isNotNull(), _fill_null(event["delay"], 0))


def _prediction_fields(
    header: Column, trip: Column, descriptor: Column, stop: Column
) -> list[Column]:
    return [
        _fill_null(header["timestamp"], 0).alias("feed_timestamp"),
        _fill_null(trip["trip_id"], "").alias("trip_id"),
        _fill_null(trip["route_id"], "").alias("route_id"),
        _fill_null(trip["direction_id"], 0).alias("direction_id"),
        empty_to_null(descriptor["vehicle_id"]).alias("vehicle_id"),
        _fill_null(stop["stop_id"], "").alias("stop_id"),
        _fill_null(stop["stop_sequence"], 0).alias("stop_sequence"),
        _event_delay(stop["arrival"]).alias("arrival_delay"),
        _event_delay(stop["departure"]).alias("departure_delay"),
    ]


def _position_fields(header: Column, vehicle: Column) -> list[Column]:
    return [
        _fill_null(header["timestamp"], 0).alias("feed_timestamp"),
        _fill_null(vehicle["descriptor"]["vehicle_id"], "").alias("vehicle_id"),
        _fill_null(vehicle["trip"]["trip_id"], "").alias("trip_id"),
        _fill_null(vehicle["trip"]["route_id"], "").alias("route_id"),
        _fill_null(vehicle["position"]["latitude"].cast("double"), 0.0).alias(
            "latitude"
        ),
        _fill_null(vehicle["position"]["longitude"].cast("double"), 0.0).alias(
            "longitude"
        ),
        _fill_null(vehicle["current_status"], IN_TRANSIT_TO).alias("current_status"),
        empty_to_null(vehicle["stop_id"]).alias("stop_id"),
    ]
