"""Tests for decoding, validating and encoding wire records."""

import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from tests.rows import utc_time, table
from wirefold.functions.times import parse_time
from wirefold.operators.wire import (
    decode_packets,
    decode_records,
    encode_records,
    validate_messages,
)
from wirefold.plans.packets import encode_wire_records
from wirefold.schemas import MESSAGES, PACKET_FIELDS, PACKETS
from wirefold.sources.datasets import read_table

ALL_NULLS = (None, None, None)

# Synthetic test cases, most deliberately malformed: (message value, expected (length, ttl, src_ip)).
DECODE_CASES = [
    (b'{"length": 1, "ttl": -2, "src_ip": "\\u00e9\\n"}', (1, -2, "\xe9\n")),
    (b' \n{ "ttl" : 2 ,\t"length":1 } \r\n', (1, 2, None)),
    (b'{"length": "1", "ttl": 2}', (None, 2, None)),
    (b'{"length": 1.0, "ttl": 1e1, "src_ip": ""}', (None, None, "")),
    (b'{"length": true, "ttl": [1, {"ttl": 2}], "src_ip": "a"}', (None, None, "a")),
    (b'{"length": 2147483648, "ttl": -2147483648}', (None, -(2**31), None)),
    (b'{"length": 1, "length": 2, "src_ip": "a", "src_ip": null}', (2, None, None)),
    (b'{"length": 1, "length": "1", "ttl": "x", "ttl": 3}', (None, 3, None)),
    (b'{"Length": 1, "other": {"length": 2}, "src_ip": 6.5}', (None, None, "6.5")),
    (b'{"src_ip": {"a":[true]}}', (None, None, '{"a":[true]}')),
    (b'{"src_ip": 6.10}', (None, None, "6.10")),
    (b'{"src_ip" : 1e3 , "ttl": 2}', (None, 2, "1e3")),
    (b'{"src_ip":12345678901234567890.123}', (None, None, "12345678901234567890.123")),
    (b'{"src_ip": "\\"src_ip\\": 1.50"}', (None, None, '"src_ip": 1.50')),
    (
        b'{"length": {"a": 1, "a": 2}, "ttl": 3, "src_ip": "1.2.3.4"}',
        (None, 3, "1.2.3.4"),
    ),
    (
        b'{"length": %s, "ttl": 3, "src_ip": %s}' % (b"9" * 1200, b"8" * 1200),
        (None, 3, "8" * 1200),
    ),
    (
        b'{"%s": 1, "ttl": 3, "src_ip": "%s"}' % (b"k" * 60_000, b"7" * 60_000),
        (None, 3, "7" * 60_000),
    ),
    (b'{"_end_of_record": "x", "length": 5} junk }', ALL_NULLS),
    (b'{"length": 1, "src_ip": 06.10}', ALL_NULLS),
    (b'[{"length": 1}]', ALL_NULLS),
    (b'{"length": 1} trailing', ALL_NULLS),
    (b'{"length": 1}{"length": 2}', ALL_NULLS),
    (b'{"length": 1}}', ALL_NULLS),
    (b'{"length": 1, "other": {"a": 1}', ALL_NULLS),
    (b'{"length": 1,}', ALL_NULLS),
    (b"{'length': 1}", ALL_NULLS),
    (b'{"length": 1, "ttl": NaN}', ALL_NULLS),
    (b'{"length": 1, "src_ip": "\\x"}', ALL_NULLS),
    (b'{"length": 1, "src_ip": "\xff"}', ALL_NULLS),
    (b"}", ALL_NULLS),
    (b"null", ALL_NULLS),
    (b"", ALL_NULLS),
    (None, ALL_NULLS),
]


def make_messages(spark, values):
    return table(spark, MESSAGES, [{"message_value": value} for value in values])


def test_decoding_keeps_all_messages_and_nulls_invalid_fields(spark):
    decoded = decode_records(make_messages(spark, [value for value, _ in DECODE_CASES]))
    assert collect_rows(decoded, "message_value", "length", "ttl", "src_ip") == [
        (value, *row) for value, row in DECODE_CASES
    ]


def test_validation_reports_first_failing_check(spark):
    timestamp_prefix = b'{"timestamp": "2024-01-31 12:00:00", '
    # Deliberately malformed test messages.
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b" ": "not_object",
        b"[]": "not_object",
        b'{"ttl": "64"}': "wrong_type",
        b'{"length": [{"a": 1, "a": 2}], "src_ip": "1.2.3.4"}': "wrong_type",
        b" { } ": "bad_time",
        timestamp_prefix + b'"length": null, "src_ip": "x"}': "no_length",
        timestamp_prefix + b'"length": 1, "dst_ip": "10.0.0.01"}': "bad_address",
        timestamp_prefix
        + b'"length": 1, "ttl": null, "src_ip": null, "vlan": 7}': None,
    }
    assert (
        dict(
            collect_rows(
                validate_messages(make_messages(spark, expected_reasons)),
                "message_value",
                "reason",
            )
        )
        == expected_reasons
    )


def test_parse_time_accepts_only_complete_iso_timestamps(spark):
    expected = {
        "2024-01-31 09:05:07": utc_time("09:05:07"),
        "2024-01-31T09:05:07.12": utc_time("09:05:07.120"),
        "2024-01-31T09:05:07.123456789Z": utc_time("09:05:07.123456"),
        "2024-01-31 11:35:07+02:30": utc_time("09:05:07"),
        "2024-01-31 08:05:07-0100": utc_time("09:05:07"),
    }
    invalid_times = [
        "2024-01-31 12:00:60",
        "2023-02-29 00:00:00",
        "2024-01-31",
        "2024",
        "09:05:07",
        "now",
        "",
    ]
    expected |= dict.fromkeys(
        [*invalid_times, " 2024-01-31 09:05:07", "2024-01-31 09:05:07 CET"]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(collect_rows(df.select("text", parse_time(F.col("text"))))) == expected


def test_sensor_time_zone_applies_only_to_event_times_without_offset(spark):
    values = [
        json.dumps(
            {"timestamp": text, "capture_timestamp": "2024-01-31T12:00:00"}
        ).encode()
        for text in ("2024-01-31 12:00:00", "2024-01-31 12:00:00Z")
    ]
    packets = decode_packets(make_messages(spark, values), sensor_zone="Europe/Berlin")
    expected = [
        (utc_time("11:00"), utc_time("12:00")),
        (utc_time("12:00"), utc_time("12:00")),
    ]
    assert collect_rows(packets, "packet_timestamp", "capture_timestamp") == expected


def test_encoding_serializes_non_null_fields_as_json(spark, awkward_dir):
    expected = []
    for packet_time, capture_time, arrival_time, *values in collect_rows(
        read_table(spark, awkward_dir, "packets")
    ):
        time_fields = (
            ("timestamp", packet_time, " "),
            ("capture_timestamp", capture_time, "T"),
        )
        record = {
            key: time.replace(tzinfo=None).isoformat(separator)
            for key, time, separator in time_fields
            if time
        }
        record |= {
            key: value for key, value in zip(PACKET_FIELDS, values) if value is not None
        }
        expected.append(
            (packet_time, arrival_time, len(record), sorted(record.items()))
        )
    encoded = collect_rows(encode_wire_records(spark, awkward_dir))
    assert_rows(
        [(*row[:3], sorted(json.loads(row[3]).items())) for row in encoded], expected
    )


STRATEGIES_BY_TYPE = {
    "timestamp": st.datetimes(datetime(1, 1, 2), timezones=st.just(UTC)),
    "int": st.integers(-(2**31), 2**31 - 1),
    "string": st.text(),
}
PACKET_STRATEGY = st.fixed_dictionaries(
    {
        field.name: st.none() | STRATEGIES_BY_TYPE[field.dataType.simpleString()]
        for field in PACKETS
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(PACKET_STRATEGY, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    packets = table(spark, PACKETS, rows)
    decoded = decode_packets(
        encode_records(packets).select("kafka_timestamp", "message_value")
    )
    assert collect_rows(decoded, *PACKETS.fieldNames()) == collect_rows(packets)
