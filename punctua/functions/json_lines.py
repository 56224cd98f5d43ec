"""Strict JSON Lines parsing.

Spark's JSON reader is permissive: it accepts single quotes, NaN and trailing text, and it unwraps
arrays. These expressions validate first so that a partially written line never becomes a record.
Nearly all lines match the ingest job's exact output format and take a single-regex fast path; only
the rest need the more expensive full validation.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# JSON token patterns (RFC 8259). Possessive quantifiers prevent backtracking, so long lines cannot
# overflow the stack.
_STRING = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_INTEGER = r"-?+(?:0|[1-9][0-9]*+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_ONLY_TOKENS = rf"\A(?:{_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:, \t\r\n])*+\z"
_STARTS_OBJECT = r"\A[ \t\r\n]*+\{"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-])*+)({_NUMBER})'

# Sentinel prefix for quoted numbers. Randomized to avoid accidental or deliberate collisions.
_NUMBER_MARK = uuid.uuid4().hex


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def is_blank(line: Column) -> Column:
    """Check whether ``line`` is empty or contains only whitespace."""
    return ~line.startswith("{") & line.rlike(r"(?U)\A\s*+\z")


def is_plain_record(line: Column, schema: StructType) -> Column:
    """Check whether ``line`` is an object whose keys, key order and types match the schema."""
    field_patterns = (
        f'"{re.escape(field.name)}": ?+(?:{_token_pattern(field)}|null)'
        for field in schema
    )
    return line.rlike(r"\A\{" + ", ?+".join(field_patterns) + r"\}\z")


def is_json_value(line: Column) -> Column:
    """Check whether ``line`` is exactly one strict JSON value.

    The regex rejects invalid tokens and the parser validates the structure. The parser stops after
    the first value, so the line is wrapped in an array and in an object to detect trailing text,
    which can close one of the two wrappers early but never both.
    """
    array_length = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    object_keys = F.json_object_keys(F.concat(F.lit('{"":'), line, F.lit("}")))
    return (
        line.rlike(_ONLY_TOKENS) & array_length.eqNullSafe(1) & object_keys.isNotNull()
    )


def starts_object(line: Column) -> Column:
    """Check whether ``line`` is an object, assuming it is valid JSON."""
    return line.rlike(_STARTS_OBJECT)


def is_record(line: Column, schema: StructType) -> Column:
    """Check whether ``line`` is one strict JSON object that ``parse_json_record`` can parse."""
    return is_plain_record(line, schema) | (starts_object(line) & is_json_value(line))


def missing_keys(line: Column, keys: Sequence[str]) -> Column:
    """Return the sorted ``keys`` missing at the top level. Null-valued keys count as present."""
    return F.array_except(F.lit(sorted(keys)), F.json_object_keys(line))


def parse_json_record(line: Column, schema: StructType) -> Column:
    """Parse ``line`` into a struct of string and numeric fields.

    Returns null unless the line is exactly one strict JSON object. Missing keys and values that do
    not fit a numeric field's type become null. Non-string values in a string field are returned as
    JSON text. For duplicate keys, the last value is used.
    """
    return F.when(is_plain_record(line, schema), F.from_json(line, schema)).when(
        starts_object(line) & is_json_value(line), parse_json_object(line, schema)
    )


def to_json_lines(records: Column) -> Column:
    """Serialize an array of structs to JSON Lines, keeping nulls so every line has every key."""
    lines = F.transform(
        records, lambda record: F.to_json(record, {"ignoreNullFields": "false"})
    )
    return F.array_join(lines, "\n")


def parse_json_object(line: Column, schema: StructType) -> Column:
    """Parse an already validated JSON object of any shape, with ``parse_json_record`` semantics.

    Numbers are quoted and every field is read as a string. Otherwise Spark would reformat numbers
    in string fields, and keep a numeric field's earlier value when a later duplicate is invalid.
    """
    quoted_line = F.regexp_replace(line, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )

    def cast_field(raw_value: Column, field: StructField) -> Column:
        if _token_pattern(field) == _STRING:
            return F.regexp_replace(
                raw_value, f'^{_NUMBER_MARK}|"{_NUMBER_MARK}([^"]*)"', "$1"
            )
        number_str = F.regexp_extract(
            raw_value, rf"^{_NUMBER_MARK}({_token_pattern(field)})\z", 1
        )
        return number_str.try_cast(field.dataType)

    # Transform a one-element array so the line is parsed once rather than once per field.
    return F.transform(
        F.array(F.from_json(quoted_line, string_schema)),
        lambda record: F.struct(
            *(cast_field(record[f.name], f).alias(f.name) for f in schema)
        ),
    )[0]


def _token_pattern(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return _INTEGER
    return _NUMBER if isinstance(field.dataType, NumericType) else _STRING
