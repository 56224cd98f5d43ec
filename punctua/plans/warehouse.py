"""Gold to the serving table: stage the days, load them, and check what arrived."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctua import schemas
from punctua.functions.clock import service_date
from punctua.functions.labels import partition_label, stage_prefix
from punctua.operators.cleaning import (
    PREDICTION_KEY,
    PREDICTION_ORDER,
    filter_complete_predictions,
    sort_key_prefix,
)
from punctua.operators.days import (
    distinct_days,
    number_requests,
    filter_by_service_dates,
    requested_days,
)
from punctua.operators.metrics import delay_profile, gold_from_landed
from punctua.operators.ordered import first_per_key
from punctua.operators.quality import check_load_quality, profile_nulls
from punctua.operators.repeats import RepeatedKeys
from punctua.plans.layers import GOLD_TABLE_NAME, Layers, StagingArea
from punctua.sources.literals import create_literal_df
from punctua.sources.partitioned_table import DayTable
from punctua.sources.recording import Recording
from punctua.sources.serving_table import ServingTable, temporary_serving_table
from punctua.sources.workspace import checkpoint_df, materialized, new_scratch_path

# The magic bytes at the end of every Parquet file.
_PARQUET_TRAILER = "PAR1"


def stage_days(gold: DayTable, staging: StagingArea, days: Sequence[date]) -> None:
    """Copy gold partitions to the staging area, overwriting earlier copies, and write the manifest.

    Raises ``FileNotFoundError`` before copying anything if any partition was never built.
    """
    if not days:
        return
    _copy_files(gold.require(days), staging.gold, days)
    file_stats = (
        staging.gold.read(days)
        .groupBy("service_date", F.input_file_name().alias("file_path"))
        .agg(
            F.count("*").alias("n_rows"), F.sum("n_predictions").alias("n_predictions")
        )
    )
    file_window = Window.partitionBy("service_date").orderBy("file_path")
    manifest = file_stats.withColumn("file_no", F.row_number().over(file_window))
    staging.manifest.replace(manifest, days, even=True)


def _copy_files(paths: Sequence[str], target: DayTable, days: Sequence[date]) -> None:
    """Copy Parquet files byte for byte, on the executors, into the matching target partitions.

    Spark has no binary sink, but its text sink writes a value's bytes unchanged, followed by a line
    separator. Writing one value per file with the trailer as the separator reproduces the original.
    The copy therefore uses the session's file systems and is committed only if all of it succeeds.
    """
    body = F.substring("content", 1, F.length("content") - len(_PARQUET_TRAILER))
    partition_date = F.regexp_extract("path", r"date=([^/]+)/[^/]+$", 1)
    (
        target.spark.read.load(list(paths), "binaryFile")
        .select(partition_date.alias("date"), body.cast("string"))
        .write.partitionBy("date")
        .options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=1,
            lineSep=_PARQUET_TRAILER,
        )
        .save(target.root.path, "text", mode="overwrite", compression="none")
    )
    for folder in map(target.folder, days):
        for name in folder.names():
            if name.endswith(".txt"):
                (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.parquet")


def staged_days(staging: StagingArea) -> DataFrame:
    """Return the staging prefix, target partition and counts for each non-empty staged day."""
    manifest_by_day = staging.manifest.read().groupBy(
        "service_date",
        stage_prefix(GOLD_TABLE_NAME, "service_date").alias("stage_prefix"),
        partition_label(GOLD_TABLE_NAME, "service_date").alias("partition_label"),
    )
    return manifest_by_day.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_predictions").alias("n_predictions"),
        F.count("*").alias("n_files"),
    )


def load_days(
    gold: DayTable, staging: StagingArea, serving: ServingTable, days: Sequence[date]
) -> None:
    """Stage gold days and replace exactly those days of the serving table from the staged files."""
    stage_days(gold, staging, days)
    serving.replace(staging.gold.read(days), days)


def check_serving_days(
    gold: DayTable, serving: ServingTable, days: Sequence[date]
) -> DataFrame:
    """Compare the current serving and gold partitions. Failures are reported, not rolled back."""
    date_strings = create_literal_df(
        gold.spark, schemas.build_schema(day=schemas.STRING), zip({*map(str, days)})
    )
    service_dates = date_strings.select(F.col("day").cast("date").alias("service_date"))
    return checkpoint_df(
        check_load_quality(serving.read(days), gold.read(days), service_dates)
    )


def build_gold_per_request(trip_updates: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute gold metrics for each numbered request's day from the rows landed by request time.

    A row with a unique key is valid for every request that includes it, so only the few rows with
    duplicate keys are deduplicated per request.
    """

    def join_to_requests(df: DataFrame) -> DataFrame:
        joined = df.withColumn("service_date", service_date()).join(
            requests, "service_date"
        )
        return joined.filter(F.col("landed_at") <= F.col("requested_at"))

    sort_columns = sort_key_prefix(PREDICTION_ORDER, "route_id")
    complete_rows = filter_complete_predictions(trip_updates)
    unique_rows, duplicate_candidates = RepeatedKeys.of(
        complete_rows, PREDICTION_KEY
    ).split(complete_rows)
    deduplicated = first_per_key(
        join_to_requests(duplicate_candidates), [*PREDICTION_KEY, "turn"], sort_columns
    )
    cleaned = join_to_requests(unique_rows).unionByName(deduplicated)
    return delay_profile(
        cleaned, ["route_id", "service_date", "turn"], {"n_trips": "trip_id"}
    )


def run_gold_stage_export(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Copy every gold partition to the staging area and return the load manifest."""
    layers = Layers.in_scratch(spark)
    days = layers.gold.replace(
        gold_from_landed(Recording(spark, recording_dir).trip_updates())
    )
    stage_days(layers.gold, layers.staging, days)
    return staged_days(layers.staging)


def run_warehouse_partition_load(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Load the serving table by carrying out every logged run request.

    Requests for different dates do not affect each other, so they go in waves: the first request of
    every date together, then the second ones, each of which replaces a loaded day, and so on.
    """
    recording = Recording(spark, recording_dir)
    layers = Layers.in_scratch(spark)
    requests = materialized(number_requests(recording.run_requests()))
    gold_versions = materialized(
        build_gold_per_request(recording.trip_updates(), requests)
    )
    (n_batches,) = gold_versions.agg(F.zeroifnull(F.max("turn"))).first()
    with temporary_serving_table(spark, new_scratch_path(spark, "serving")) as serving:
        for batch_no in range(1, n_batches + 1):
            days = layers.gold.replace(gold_versions.filter(F.col("turn") == batch_no))
            load_days(layers.gold, layers.staging, serving, days)
    loaded = spark.read.schema(schemas.GOLD).parquet(serving.location)
    loaded_with_request = loaded.join(requests.filter("is_last"), "service_date")
    return loaded_with_request.select(
        *schemas.GOLD.names[:2], "request_id", *schemas.GOLD.names[2:]
    )


def run_partition_null_profile(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Count the landed predictions and per-column nulls for each requested day."""
    recording = Recording(spark, recording_dir)
    requested_dates = requested_days(recording.run_requests())
    trip_updates = filter_by_service_dates(
        recording.trip_updates(), distinct_days(requested_dates)
    )
    columns = [name for name in schemas.TRIP_UPDATE.names if name != "feed_timestamp"]
    return profile_nulls(
        trip_updates.withColumn("service_date", service_date()),
        requested_dates,
        columns,
    )
