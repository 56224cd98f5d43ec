"""Test strict JSON parsing against Python's parser. Corrupted lines are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from punctua import schemas
from punctua.functions import json_lines
from tests.support.compare import records
from tests.support.rows import json_line, position, prediction

VALID_LINE = json_line(prediction())


def evaluate(spark, lines, expression):
    df = spark.createDataFrame(pa.table({"line": lines})).withColumn(
        "value", expression
    )
    return {row["line"]: row["value"] for row in records(df)}


def is_strict_json(line):
    try:
        json.loads(line, parse_constant=int)
    except ValueError:
        return False
    return True


def generate_corrupted_lines(count):
    rng = random.Random(3)
    nested = '{"a": [1, {"b": "x\\n\\u00e9"}, -2.5e3], "c": {}}'
    seeds = [VALID_LINE, nested, "[true, null]", '"s"', "10"]
    fragments = [
        *"{}[]:,\"\\'0-.e \t\r\x01/",
        "",
        "",
        "NaN",
        "null",
        '"k":',
        "}]",
        "]}",
        ",1",
    ]
    for _ in range(count):
        line = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice([rng.randrange(len(line) + 1), len(line)])
            line = (
                line[:offset]
                + rng.choice(fragments)
                + line[offset + rng.randint(0, 1) :]
            )
        yield line


def test_validation_matches_python_on_corrupted_lines(spark):
    edge_cases = [
        "{}]",
        "{}}",
        "{},{}",
        '{},"a":1',
        "{} {}",
        "1 2",
        "01",
        "truenull",
        "[1,]",
        "",
    ]
    lines = sorted({*generate_corrupted_lines(20_000), *edge_cases})
    actual = evaluate(spark, lines, json_lines.is_json_value(F.col("line")))
    assert actual == {line: is_strict_json(line) for line in lines}


def test_parsed_records_match_python_on_corrupted_lines(spark):
    def coerce_field(value, data_type):
        if data_type == schemas.STRING:
            return (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
        limit = 2**63 if data_type == schemas.LONG else 2**31
        return value if type(value) is int and -limit <= value < limit else None

    def parse(line):
        value = json.loads(line) if is_strict_json(line) else None
        if not isinstance(value, dict):
            return None
        return {
            f.name: coerce_field(value.get(f.name), f.dataType)
            for f in schemas.TRIP_UPDATE
        }

    lines = sorted(set(generate_corrupted_lines(20_000)))
    actual = evaluate(
        spark, lines, json_lines.parse_json_record(F.col("line"), schemas.TRIP_UPDATE)
    )
    assert actual == {line: parse(line) for line in lines}


@pytest.mark.parametrize(
    ("member", "expected"),
    [
        ('"arrival_delay": "7"', None),
        ('"arrival_delay": 7.5', None),
        ('"arrival_delay": 2147483648', None),
        ('"arrival_delay": -2147483648', -(2**31)),
        ('"arrival_delay": [7, {"stop_sequence": 9}]', None),
        ('"feed_timestamp": 9223372036854775808', None),
        ('"route_id": 7', "7"),
        ('"route_id": 1.50', "1.50"),
        ('"route_id": -1e3', "-1e3"),
        ('"route_id": [12345678.5, "a 1.0"]', '[12345678.5,"a 1.0"]'),
        ('"route_id": {"a": [1, true]}', '{"a":[1,true]}'),
        ('"route_id": "\\u00d6\\/\\""', 'Ö/"'),
        ('"route_id": "null"', "null"),
        ('"route_id": ""', ""),
    ],
)
def test_edge_case_value_does_not_affect_other_fields(spark, member, expected):
    (key,) = json.loads(f"{{{member}}}")
    original = json.loads(VALID_LINE)
    replaced_value_line = VALID_LINE.replace(
        json.dumps({key: original[key]})[1:-1], member
    )
    duplicate_key_line = f"{VALID_LINE[:-1]}, {member}}}"
    record_col = json_lines.parse_json_record(F.col("line"), schemas.TRIP_UPDATE)
    actual = evaluate(spark, [replaced_value_line, duplicate_key_line], record_col)
    assert list(actual.values()) == [original | {key: expected}] * 2


def test_coordinates_accept_numbers_but_not_strings(spark):
    cases = {41.25: 41.25, 41: 41.0, 1e-7: 1e-7, "41.5": None, "NaN": None}
    expected_by_line = {
        json_line(position(latitude=raw_value, **extra_fields)): expected
        for raw_value, expected in cases.items()
        for extra_fields in ({}, {"speed": 3})
    }
    latitude_col = json_lines.parse_json_record(
        F.col("line"), schemas.VEHICLE_POSITION
    )["latitude"]
    assert evaluate(spark, list(expected_by_line), latitude_col) == expected_by_line


def test_very_long_lines_do_not_overflow_the_stack(spark):
    lines = [
        json_line(prediction(trip_id='é"' * 200_000)),
        json.dumps({"a": list(range(200_000))}),
    ]
    is_parseable = json_lines.is_record(F.col("line"), schemas.TRIP_UPDATE)
    assert all(evaluate(spark, lines, is_parseable).values())


def test_splits_lines_only_on_lf_and_crlf(spark):
    text = "a\r\nb\n\nc\rd e\r"
    actual = evaluate(spark, [text], json_lines.split_lines(F.col("line")))
    assert actual[text] == ["a", "b", "", text[6:]]
