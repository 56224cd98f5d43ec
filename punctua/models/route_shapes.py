"""Infer route shapes from vehicle positions and detect detours.

A shape consists of legs, one per pair of consecutive stops. Positions from all trips are binned
into steps by their progress along the leg, and each step's median across trips becomes a vertex.
The leg therefore follows the road and is robust to GPS errors and occasional detours. A trip is
flagged when several consecutive fixes are far from every leg; a single outlier is a GPS error.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua.functions.geo import distance_m
from punctua.functions.ids import has_non_empty_ids
from punctua.operators.cleaning import clean_fixes
from punctua.operators.halts import stop_locations
from punctua.operators.spatial import find_points_far_from_lines
from punctua.sources.recording import Recording
from punctua.sources.workspace import materialized

STEPS_PER_LEG = 8
# Minimum trips for a leg to be regular, regardless of traffic on the route's other legs. Rarer legs
# may just be reporting gaps. Vertices use the same threshold, so a single detour cannot create one.
MIN_TRIPS = 3

OFF_PATH_M = 100
MIN_DETOUR_FIXES = 3

# A ride is one vehicle on one trip and service date. It has at most one fix per second.
_RIDE = ["trip_id", "service_date", "route_id", "vehicle_id"]
_LEG = ["route_id", "from_stop_id", "to_stop_id"]
_POINT = ["latitude", "longitude"]


def ride_fixes(vehicle_positions: DataFrame) -> DataFrame:
    """Return the fixes of in-service vehicles with a row number and the previous and next stop."""
    ride_window = Window.partitionBy(*_RIDE).orderBy("feed_timestamp")
    running_window = ride_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    leg_window = Window.partitionBy(*_RIDE, "from_stop_id", "to_stop_id")
    next_stop = F.last(
        F.when(has_non_empty_ids("stop_id"), F.col("stop_id")), True
    ).over(running_window)
    passed_stop = F.nullif(F.lag("to_stop_id").over(ride_window), "to_stop_id")
    return (
        clean_fixes(vehicle_positions, through="stop_id")
        .filter(has_non_empty_ids("trip_id", "route_id"))
        .withColumns(
            {"fix_no": F.row_number().over(ride_window), "to_stop_id": next_stop}
        )
        .withColumn("passed", passed_stop)
        .withColumn("from_stop_id", F.last("passed", True).over(running_window))
        .withColumn("starts_leg", F.col("fix_no") == F.min("fix_no").over(leg_window))
        .drop("stop_id", "passed")
    )


def infer_route_legs(fixes: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute ``n_trips``, ``is_regular`` and ``vertices`` for each leg of each route."""
    start = F.col("start")
    end = F.col("end")
    point = F.struct(*_POINT)
    from_start_m = _distance_to_m(start)
    to_end_m = _distance_to_m(end)
    step = F.round(STEPS_PER_LEG * F.try_divide(from_start_m, from_start_m + to_end_m))
    vertex = F.struct(
        *(F.percentile_approx(name, 0.5, 200).alias(name) for name in _POINT)
    )
    is_valid = F.col("step").between(1, STEPS_PER_LEG - 1) & (
        F.col("n_votes") >= MIN_TRIPS
    )
    interior = F.sort_array(
        F.collect_list(F.when(is_valid, F.struct("step", "vertex")))
    )["vertex"]
    vertices = F.concat(F.array(start), "between", F.array(end))
    is_regular = (F.col("n_trips") >= MIN_TRIPS).alias("is_regular")
    return (
        fixes.join(
            stops.select("stop_id", point).toDF("from_stop_id", "start"), "from_stop_id"
        )
        .join(stops.select("stop_id", point).toDF("to_stop_id", "end"), "to_stop_id")
        .groupBy(*_RIDE, "to_stop_id", step.alias("step"), "from_stop_id", start, end)
        .agg(
            F.max("starts_leg").alias("starts_leg"),
            *(F.avg(name).alias(name) for name in _POINT),
        )
        .groupBy("to_stop_id", "step", "from_stop_id", "route_id", start, end)
        .agg(
            F.count("*").alias("n_votes"),
            F.count_if("starts_leg").alias("n_trips"),
            vertex.alias("vertex"),
        )
        .groupBy(*_LEG, start, end)
        .agg(F.sum("n_trips").alias("n_trips"), interior.alias("between"))
        .select(*_LEG, "n_trips", is_regular, vertices.alias("vertices"))
    )


def flag_detours(
    fixes: DataFrame, legs: DataFrame, off_path_m: float = OFF_PATH_M
) -> DataFrame:
    """Return each ride's off-path fix count, ``left_path`` flag, and first exit time and position.

    These are null for rides on a route with no regular leg, which cannot be evaluated.
    """
    legs = legs.filter("is_regular")
    off_path_fixes = find_points_far_from_lines(
        fixes, legs.select("route_id", "vertices"), ["route_id"], off_path_m
    )
    run_id = F.col("fix_no") - F.row_number().over(
        Window.partitionBy(*_RIDE).orderBy("fix_no")
    )
    detours = (
        off_path_fixes.withColumn("run", run_id)
        .groupBy(*_RIDE, "run")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct("feed_timestamp", *_POINT)).alias("exit"),
        )
        .groupBy(*_RIDE)
        .agg(
            F.sum("n").alias("n_off_path"),
            F.min(F.when(F.col("n") >= MIN_DETOUR_FIXES, F.col("exit"))).alias("exit"),
        )
    )
    mapped_routes = legs.select("route_id", F.lit(True).alias("mapped")).distinct()
    return (
        fixes.groupBy(*_RIDE)
        .agg(F.count("*").alias("n_fixes"))
        .join(detours, _RIDE, "left")
        .join(mapped_routes, "route_id", "left")
        .select(
            *_RIDE,
            "n_fixes",
            F.when(F.col("mapped"), F.zeroifnull("n_off_path")).alias("n_off_path"),
            F.when(F.col("mapped"), F.isnotnull("exit")).alias("left_path"),
            F.when(F.col("mapped"), F.col("exit")).alias("exit"),
        )
    )


def route_map(vehicle_positions: DataFrame) -> DataFrame:
    """Build a map layer with WKT geometry: one line per ``leg`` and one row per ``trip``.

    The geometry of a trip with a detour is the point where it left the path.
    """
    fixes = materialized(ride_fixes(vehicle_positions))
    legs = materialized(
        infer_route_legs(fixes, materialized(stop_locations(vehicle_positions)))
    )
    coords = F.array_join(F.transform("vertices", _to_wkt_coordinates), ", ")
    leg_features = legs.select(
        F.lit("leg").alias("feature"),
        *_LEG,
        "n_trips",
        "is_regular",
        _to_wkt_geometry("LINESTRING", coords),
    )
    trip_features = flag_detours(fixes, legs).select(
        F.lit("trip").alias("feature"),
        "*",
        F.col("exit.feed_timestamp").alias("left_at"),
        _to_wkt_geometry("POINT", _to_wkt_coordinates(F.col("exit"))),
    )
    return leg_features.unionByName(
        trip_features.drop("exit"), allowMissingColumns=True
    )


def _distance_to_m(point: Column) -> Column:
    return distance_m(*_POINT, point["latitude"], point["longitude"])


def _to_wkt_coordinates(point: Column) -> Column:
    x, y = (
        point[name].cast("decimal(9, 6)").cast("string")
        for name in ("longitude", "latitude")
    )
    return F.concat(x, F.lit(" "), y)


def _to_wkt_geometry(geometry_type: str, coordinates: Column) -> Column:
    return F.concat(F.lit(f"{geometry_type} ("), coordinates, F.lit(")")).alias(
        "geometry"
    )


def run_route_shape_inference(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Infer each route's shape from vehicle positions and flag trips that deviate from it."""
    return route_map(Recording(spark, recording_dir).vehicle_positions())


def run_coach_route_shapes(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Infer the shapes of winding, branching coach routes and flag detours around closures."""
    return route_map(Recording(spark, recording_dir).coach_positions())
