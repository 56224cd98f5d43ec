"""Daily pipeline: readiness check, validation, silver, gold, load and quality check (fail-fast)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctua.dates import is_in_days
from punctua.operators.days import distinct_days
from punctua.operators.quality import MESSAGE_SEPARATOR
from punctua.operators.validation import (
    MISSING_MARKER_MESSAGE,
    assess_requests,
    inspect_files,
    list_problems,
    format_problem_message,
)
from punctua.plans.gold import build_gold
from punctua.plans.layers import Layers
from punctua.plans.silver import build_silver_from_records
from punctua.plans.warehouse import check_serving_days, load_days
from punctua.sources.recording import Recording
from punctua.sources.serving_table import ServingTable, temporary_serving_table
from punctua.sources.workspace import checkpoint_df, materialized, new_scratch_path

# Timeout for the day's completion marker, measured from the start of the run.
MARKER_WAIT_SEC = 6 * 3600

# Steps that can fail a day, in execution order.
WAIT_STEP = "wait_for_day_complete"
VALIDATE_STEP = "validate_landing_data"
CHECK_STEP = "post_load_quality_check"


@dataclass(frozen=True)
class DailyRunResult:
    """Outputs of the daily pipeline's steps for a batch of run requests."""

    inspected_files: DataFrame
    requests: DataFrame
    gold: DataFrame
    verdicts: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each request's ``status`` and load metrics.

        Requests with status ``not_ready`` or ``invalid`` wrote no data. The other statuses are
        ``check_failed`` and ``ok``.
        """
        totals = self.gold.groupBy("service_date").agg(
            F.sum("n_predictions").alias("n_silver_rows"),
            F.sum("n_trips").alias("n_trips"),
            F.max("max_delay_sec").alias("max_delay_sec"),
            F.max("avg_delay_sec").alias("worst_avg_delay_sec"),
        )
        daily_results = self.verdicts.join(totals, "service_date", "left")
        daily_results = daily_results.fillna(0, ["n_silver_rows", "n_trips"])
        status = (
            F.when(~F.col("is_ready"), "not_ready")
            .when(F.col("n_problems") > 0, "invalid")
            .when(~F.col("passed"), "check_failed")
            .otherwise("ok")
        )
        return self.requests.join(daily_results, "service_date", "left").select(
            "request_id",
            "run_date",
            status.alias("status"),
            F.when(F.col("is_ready"), F.col("n_problems")).alias("n_problems"),
            "n_silver_rows",
            F.col("loaded_rows").alias("n_loaded_rows"),
            "n_trips",
            "max_delay_sec",
            "worst_avg_delay_sec",
        )

    def failures(self) -> DataFrame:
        """Return each failed request's ``failed_step`` and every problem that step reported."""
        ready = self.requests.filter("is_ready")
        thresholds = ready.select("request_id", "min_files", "min_rows")
        invalid = list_problems(ready, self.inspected_files).join(
            thresholds, "request_id"
        )
        check_failed = self.requests.join(
            self.verdicts.filter(~F.col("passed")), "service_date"
        ).select(
            "*",
            F.posexplode(F.split("problems", MESSAGE_SEPARATOR)).alias(
                "index", "problem"
            ),
        )
        not_ready = self.requests.filter(~F.col("is_ready"))
        return (
            _format_failures(
                not_ready, WAIT_STEP, F.lit(1), F.lit(MISSING_MARKER_MESSAGE)
            )
            .union(
                _format_failures(
                    invalid,
                    VALIDATE_STEP,
                    F.col("problem_no"),
                    format_problem_message(),
                )
            )
            .union(
                _format_failures(
                    check_failed, CHECK_STEP, F.col("index") + 1, F.col("problem")
                )
            )
        )


def process_requests(
    requests: DataFrame,
    folders: DataFrame,
    files: DataFrame,
    layers: Layers,
    serving: ServingTable,
    wait_sec: int = MARKER_WAIT_SEC,
) -> DailyRunResult:
    """Run the daily pipeline for the given requests. A failed day does not block the others.

    Ready, valid days are batched through each step, so a multi-day backfill needs no more Spark
    jobs than a single day. Landing files are validated and parsed in a single read. Every step
    overwrites whole date partitions, so an interrupted run is safe to retry.
    """
    requested_files = files.filter(
        is_in_days("folder_date", distinct_days(requests, "run_date"))
    )
    inspected_files = materialized(inspect_files(requested_files, parse=True))
    assessed_requests = _with_readiness(
        assess_requests(requests, folders, inspected_files), wait_sec
    )
    days = distinct_days(assessed_requests)

    records = inspected_files.select("folder_date", F.inline("records"))
    build_silver_from_records(records, layers.silver, days)
    build_gold(layers.silver, layers.gold, days)
    load_days(layers.gold, layers.staging, serving, days)
    check_results = check_serving_days(layers.gold, serving, days)
    return DailyRunResult(
        inspected_files.drop("records"),
        assessed_requests,
        layers.gold.read(days),
        check_results,
    )


def _with_readiness(assessed_requests: DataFrame, wait_sec: int) -> DataFrame:
    """Add ``is_ready`` (marker arrived in time) and ``service_date`` (set if ready and valid)."""
    wait_micros = F.unix_micros("marked_at") - F.unix_micros("requested_at")
    is_ready = F.coalesce(wait_micros <= wait_sec * 1_000_000, F.lit(False))
    day = F.when(is_ready & (F.col("n_problems") == 0), F.col("run_date"))
    return checkpoint_df(
        assessed_requests.withColumns({"is_ready": is_ready, "service_date": day})
    )


def _format_failures(
    problems: DataFrame, step: str, number: Column, message: Column
) -> DataFrame:
    failure_columns = {
        "failed_step": F.lit(step),
        "problem_no": number.cast("long"),
        "message": message,
    }
    return problems.withColumns(failure_columns).select(
        "request_id", "run_date", *failure_columns
    )


def _run_logged_requests(spark: SparkSession, recording_dir: str) -> DailyRunResult:
    recording = Recording(spark, recording_dir)
    with temporary_serving_table(spark, new_scratch_path(spark, "serving")) as serving:
        return process_requests(
            recording.run_requests(),
            recording.landing_folders(),
            recording.landing_files(),
            Layers.in_scratch(spark),
            serving,
        )


def run_daily_batch_run(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Run the daily pipeline, from landing files to serving table, for every logged request."""
    return _run_logged_requests(spark, recording_dir).outcomes()


def run_daily_run_failure_report(spark: SparkSession, recording_dir: str) -> DataFrame:
    """Run the daily pipeline for every logged request and report the failure reasons."""
    return _run_logged_requests(spark, recording_dir).failures()
