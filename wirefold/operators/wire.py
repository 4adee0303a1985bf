"""Encode, decode and validate wire records: one flat UTF-8 JSON object per packet, with null fields omitted."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from wirefold.functions.addresses import is_ipv4
from wirefold.functions.times import format_time, parse_time
from wirefold.operators.columns import any_of, evaluate_once, alias_columns
from wirefold.schemas import PACKET_FIELDS, WIRE_FIELDS, WIRE_RECORD

_JSON_SPACE = " \t\r\n"
_EMPTY_OBJECT = rf"\A[{_JSON_SPACE}]*\{{[{_JSON_SPACE}]*\}}[{_JSON_SPACE}]*\z"
# Randomized so that a sender cannot include the sentinel key in a message.
_SENTINEL_KEY = f"_end_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "_parse_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_TEXT_KEYS = "|".join(
    field.name for field in WIRE_RECORD if field.dataType == StringType()
)
# Matches numbers in string fields that the parser would reformat: those with a fraction, exponent or very many digits.
_NUMBER_IN_TEXT_FIELD = (
    rf':(?<=["\s]:)(?=\s*+(?:-0|-?\d++[.eE]|-?\d{{99}}))(?<=[^\\]"(?:{_TEXT_KEYS})"\s{{0,99}}:)'
    rf"[{_JSON_SPACE}]*+(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# The parser rejects the entire message if a number exceeds 1,000 digits or a key exceeds 50,000 characters.
_PARSER_LIMIT = 1000
_OVERLONG_TOKEN = (
    r'(")(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){99,}+(")(?=\s*+:)'
    r'|("(?:[^"\\]++|\\.)*+"?)|(\d{99})\d++'
)


def _append_sentinel(value: Column) -> Column:
    """Return the message as a string with the sentinel key inserted before its closing brace.

    The result is null if the brace is missing or the message is not valid UTF-8. The JSON parser ignores anything
    after the first value, so it only finds the sentinel at the top level if the message is a single, complete
    object. Binary operations are used where possible because string operations are much slower.
    """
    suffix = f',"{_SENTINEL_KEY}":""}}'
    trimmed = F.rtrim(value.cast("string"), F.lit(_JSON_SPACE))
    with_sentinel = F.when(
        F.substring(value, -1, 1) == b"}",
        F.overlay(value, F.lit(suffix.encode()), F.octet_length(value)).cast("string"),
    ).when(trimmed.endswith("}"), F.overlay(trimmed, F.lit(suffix), F.length(trimmed)))
    return F.try_validate_utf8(with_sentinel)


def _normalize_json(text: Column) -> Column:
    """Normalize JSON text so that the parser preserves every wire field's value.

    Numbers in string fields are quoted. Oversized keys and numbers are truncated, which is safe because such keys
    are not in the schema and such numbers overflow every numeric field.
    """
    quoted = F.regexp_replace(text, _NUMBER_IN_TEXT_FIELD, ':"$1"')
    truncated = F.regexp_replace(quoted, _OVERLONG_TOKEN, "$1$2$3$4")
    return F.when(F.octet_length(text) > _PARSER_LIMIT, truncated).otherwise(quoted)


def _parse_json(text: Column, fields: Sequence[StructField]) -> Column:
    internal_fields = [
        StructField(name, StringType())
        for name in (_SENTINEL_KEY, _CORRUPT_RECORD_COLUMN)
    ]
    return F.from_json(
        text, StructType([*fields, *internal_fields]), _STRICT_JSON_OPTIONS
    )


def _is_mistyped(value: Column) -> Column:
    is_int = (F.schema_of_variant(value) == "BIGINT") & F.try_variant_get(
        value, "$", "int"
    ).isNotNull()
    return value.isNotNull() & ~is_int


def _parse_and_check_types(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the wire fields, ``is_object`` and ``has_wrong_type``.

    Valid messages are parsed once. The few that fail the typed parse are reparsed with integer fields as variants
    to distinguish type mismatches from malformed JSON. Variant parsing rejects values that contain duplicate keys,
    so any remaining failures are reparsed with those fields as strings.
    """
    int_fields = [
        name for name in fields if WIRE_RECORD[name].dataType == IntegerType()
    ]
    text, typed, as_variant, as_string = map(
        F.col, ("_text", "_typed", "_untyped", "_plain")
    )

    def reparse_if_corrupt(record: Column, data_type: DataType) -> Column:
        return F.when(
            record[_CORRUPT_RECORD_COLUMN].isNotNull(),
            _parse_json(text, [StructField(name, data_type) for name in int_fields]),
        )

    def has_type_mismatch(name: str) -> Column:
        differs = as_string[name].isNotNull() & ~as_string[name].eqNullSafe(
            typed[name].cast("string")
        )
        return F.when(as_string.isNull(), _is_mistyped(as_variant[name])).otherwise(
            differs
        )

    value = F.col("message_value").cast("binary")
    parsed = (
        messages.withColumn("_text", _append_sentinel(value))
        .withColumn("_text", _normalize_json(text))
        .withColumn("_typed", _parse_json(text, [WIRE_RECORD[name] for name in fields]))
        .withColumn("_untyped", reparse_if_corrupt(typed, VariantType()))
        .withColumn("_plain", reparse_if_corrupt(as_variant, StringType()))
    )
    is_object = (
        typed[_SENTINEL_KEY].isNotNull() & as_string[_CORRUPT_RECORD_COLUMN].isNull()
    )
    type_mismatches = {name: has_type_mismatch(name) for name in int_fields}
    field_values = {
        name: F.when(
            (
                is_object & ~type_mismatches[name]
                if name in type_mismatches
                else is_object
            ),
            typed[name],
        )
        for name in fields
    }
    validation_flags = {
        "is_object": is_object | value.cast("string").rlike(_EMPTY_OBJECT),
        "has_wrong_type": any_of(list(type_mismatches.values())),
    }
    return parsed.select(
        *messages.columns, *alias_columns(**field_values, **validation_flags)
    )


def _parse_times(records: DataFrame, sensor_zone: str | None = None) -> DataFrame:
    time_zones = {"timestamp": sensor_zone, "capture_timestamp": None}
    timestamps = {
        name: parse_time(F.col(name), zone)
        for name, zone in time_zones.items()
        if name in records.columns
    }
    return records.withColumns(timestamps).withColumnRenamed(
        "timestamp", "packet_timestamp"
    )


def _evaluate_decoded_once(decoded: DataFrame, messages: DataFrame) -> DataFrame:
    result = decoded.drop("is_object", "has_wrong_type")
    return evaluate_once(result, *result.columns[len(messages.columns) :])


def decode_records(messages: DataFrame) -> DataFrame:
    """Add the 14 wire fields to each message, leaving both timestamps as strings.

    No rows are dropped. A type mismatch in a numeric field nulls only that field, while a message that is not a
    single, complete JSON object has all fields set to null.
    """
    return _evaluate_decoded_once(
        _parse_and_check_types(messages, WIRE_FIELDS), messages
    )


def decode_packets(
    messages: DataFrame,
    fields: Sequence[str] = WIRE_FIELDS,
    sensor_zone: str | None = None,
) -> DataFrame:
    """Decode like :func:`decode_records`, then parse timestamps and rename ``timestamp`` to ``packet_timestamp``.

    ``fields`` selects the wire fields to decode; omitting unused ones speeds up parsing. Set ``sensor_zone`` for
    sensors that report event time in their local time zone.
    """
    return _evaluate_decoded_once(
        _parse_times(_parse_and_check_types(messages, fields), sensor_zone), messages
    )


def validate_messages(messages: DataFrame, sensor_zone: str | None = None) -> DataFrame:
    """Decode messages and add ``reason``: the first failed validation check, or null for a valid message."""
    reason = (
        F.when(F.coalesce(F.octet_length("message_value"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("has_wrong_type"), "wrong_type")
        .when(F.col("packet_timestamp").isNull(), "bad_time")
        .when(F.col("length").isNull(), "no_length")
        .when(~is_ipv4(F.col("src_ip")) | ~is_ipv4(F.col("dst_ip")), "bad_address")
    )
    packets = _parse_times(_parse_and_check_types(messages, WIRE_FIELDS), sensor_zone)
    return _evaluate_decoded_once(packets.withColumn("reason", reason), messages)


def encode_records(packets: DataFrame) -> DataFrame:
    """Serialize each packet to a wire record in ``message_value`` and add its number of keys as ``field_count``."""
    timestamps = alias_columns(
        timestamp=format_time("packet_timestamp"),
        capture_timestamp=format_time("capture_timestamp", "T"),
    )
    source_cols = ("packet_timestamp", "capture_timestamp", *PACKET_FIELDS)
    return packets.withColumns(
        {
            "field_count": sum(
                F.col(name).isNotNull().cast("int") for name in source_cols
            ),
            "message_value": F.to_json(
                F.struct(*timestamps, *PACKET_FIELDS), {"ignoreNullFields": "true"}
            ),
        }
    )
