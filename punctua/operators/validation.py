"""Input validation for the daily job: check that a landing day is complete and well formed.

Requests have ``request_id``, ``run_date``, ``min_files`` and ``min_rows``. Each file is inspected
once, even if multiple requests cover its day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctua import schemas
from punctua.defaults import TRIP_UPDATES_FEED
from punctua.functions import json_lines
from punctua.functions.labels import is_feed_file
from punctua.operators.ordered import with_running_totals

# Required keys for every trip-update line, and the minimum file and row counts for a valid day.
REQUIRED_KEYS = ("feed_timestamp", "trip_id", "route_id", "stop_id")
DEFAULT_MIN_FILES = 1
DEFAULT_MIN_ROWS = 1

MISSING_MARKER_MESSAGE = "missing _SUCCESS marker"


def inspect_files(files: DataFrame, parse: bool = False) -> DataFrame:
    """Return ``n_rows`` (JSON object lines) and ``findings`` (invalid lines) per trip-update file.

    Findings are in line order. With ``parse``, valid lines are also returned as ``records``, so
    downstream jobs need not reread the text. Lines are validated within each file's row, which
    avoids a shuffle.
    """
    lines = json_lines.split_lines(F.col("content"))
    results = F.transform(lines, lambda line, index: _validate_line(line, index, parse))
    object_lines = F.filter(
        "verdicts", lambda result: result["rule"].isin("good", "missing_keys")
    )
    findings = F.filter(
        "verdicts", lambda result: ~result["rule"].isin("good", "blank")
    )
    records = [F.array_compact("verdicts.record").alias("records")] if parse else []
    validated = files.filter(is_feed_file(TRIP_UPDATES_FEED)).withColumn(
        "verdicts", results
    )
    summary_cols = F.size(object_lines).alias("n_rows"), findings.alias("findings")
    return validated.select("folder_date", "file_name", *summary_cols, *records)


def assess_requests(
    requests: DataFrame, folders: DataFrame, inspected: DataFrame
) -> DataFrame:
    """Add the folder's ``marked_at`` and an ``n_problems`` count (0 if valid) to each request.

    ``day_problems`` lists the day-level problems. Line-level problems are reported after the
    first ``n_leading`` of those.
    """
    daily_counts = inspected.groupBy(F.col("folder_date").alias("run_date")).agg(
        F.count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.size("findings")).alias("n_findings"),
    )
    folder_stats = (
        folders.select(F.col("folder_date").alias("run_date"), "marked_at")
        .join(daily_counts, "run_date", "left")
        .fillna(0, ["n_files", "n_rows", "n_findings"])
    )
    n_files = F.col("n_files")
    n_rows = F.col("n_rows")
    leading_problems = _compact_problems(
        _problem_when("no_folder", n_files.isNull()),
        _problem_when("no_marker", n_files.isNotNull() & F.isnull("marked_at")),
        _check_minimum(
            "too_few_files", n_files, F.coalesce("min_files", F.lit(DEFAULT_MIN_FILES))
        ),
    )
    trailing_problems = _compact_problems(
        _check_minimum(
            "too_few_rows", n_rows, F.coalesce("min_rows", F.lit(DEFAULT_MIN_ROWS))
        )
    )
    day_problems = F.concat(leading_problems, trailing_problems)
    return requests.join(folder_stats, "run_date", "left").select(
        *requests.columns,
        "marked_at",
        day_problems.alias("day_problems"),
        F.size(leading_problems).alias("n_leading"),
        F.zeroifnull("n_findings").alias("n_findings"),
        (F.size(day_problems) + F.zeroifnull("n_findings")).alias("n_problems"),
    )


def list_problems(assessed: DataFrame, inspected: DataFrame) -> DataFrame:
    """List each request's problems in numbered order: folder, marker, files, lines, row count."""
    index = F.col("index")
    offset = F.when(index >= F.col("n_leading"), F.col("n_findings")).otherwise(0)
    day_problems = assessed.select(
        "*", F.posexplode("day_problems").alias("index", "problem")
    ).select(
        "request_id", "run_date", (index + offset + 1).alias("problem_no"), "problem.*"
    )
    invalid_files = with_running_totals(
        inspected.filter(F.size("findings") > 0).withColumnRenamed(
            "folder_date", "run_date"
        ),
        ["run_date"],
        ["file_name"],
        sums={"bad_lines": F.size("findings")},
    )
    problem_no = F.col("n_leading") + F.col("bad_lines_before") + index + 1
    line_problems = (
        invalid_files.join(assessed.filter(F.col("n_findings") > 0), "run_date")
        .select("*", F.posexplode("findings").alias("index", "finding"))
        .select(
            "request_id",
            "run_date",
            problem_no.alias("problem_no"),
            "file_name",
            "finding.*",
        )
    )
    detail_cols = ["rule", "file_name", "line_no", "missing_keys", "n_found"]
    problems = day_problems.unionByName(line_problems, allowMissingColumns=True)
    return problems.select("request_id", "run_date", "problem_no", *detail_cols)


def format_problem_message() -> Column:
    """Format an actionable message for a ``list_problems`` row joined to its request."""
    location = F.format_string("%s:%d", "file_name", "line_no")
    missing_keys = F.replace("missing_keys", F.lit(","), F.lit("', '"))
    min_files = F.coalesce("min_files", F.lit(DEFAULT_MIN_FILES))
    min_rows = F.coalesce("min_rows", F.lit(DEFAULT_MIN_ROWS))
    messages = {
        "no_folder": ("no landing folder",),
        "no_marker": (MISSING_MARKER_MESSAGE,),
        "too_few_files": (
            "expected at least %d trip_updates files, found %d",
            min_files,
            "n_found",
        ),
        "invalid_json": ("%s is not valid JSON", location),
        "not_object": ("%s is not a JSON object", location),
        "missing_keys": ("%s missing keys ['%s']", location, missing_keys),
        "too_few_rows": ("expected at least %d rows, found %d", min_rows, "n_found"),
    }
    return F.coalesce(
        *(
            F.when(F.col("rule") == rule, F.format_string(*args))
            for rule, args in messages.items()
        )
    )


def _validate_line(line: Column, index: Column, parse: bool) -> Column:
    schema = schemas.TRIP_UPDATE

    def to_result(
        rule: str, record: Column | None = None, missing: Column | None = None
    ) -> Column:
        return F.struct(
            (index.cast("long") + 1).alias("line_no"),
            F.lit(rule).alias("rule"),
            F.lit(missing).cast("string").alias("missing_keys"),
            *([F.lit(record).cast(schema).alias("record")] if parse else []),
        )

    missing_keys = json_lines.missing_keys(line, REQUIRED_KEYS)
    return (
        F.when(
            json_lines.is_plain_record(line, schema),
            to_result("good", F.from_json(line, schema)),
        )
        .when(json_lines.is_blank(line), to_result("blank"))
        .when(~json_lines.is_json_value(line), to_result("invalid_json"))
        .when(~json_lines.starts_object(line), to_result("not_object"))
        .when(
            F.size(missing_keys) > 0,
            to_result("missing_keys", missing=F.array_join(missing_keys, ",")),
        )
        .otherwise(to_result("good", json_lines.parse_json_object(line, schema)))
    )


def _problem_when(
    rule: str, condition: Column, n_found: Column | None = None
) -> Column:
    count = F.lit(n_found).cast("long").alias("n_found")
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), count))


def _check_minimum(rule: str, actual: Column, minimum: Column) -> Column:
    return _problem_when(rule, actual < minimum, actual)


def _compact_problems(*candidates: Column) -> Column:
    return F.array_compact(F.array(*candidates))
