"""Tests for packet labels, the per-minute rollup and the standard reports, using hand-computed cases."""

import hashlib
import hmac
import ipaddress
import random
from datetime import timedelta

import pytest

from tests.comparing import assert_matches_sql, assert_rows, get_data_dir, collect_rows
from tests.rows import utc_time, make_flow_minute, packet, table, write_table
from wirefold.functions.times import DAY, HOUR, MINUTE, as_utc
from wirefold.operators import anomalies, reports
from wirefold.operators.filters import in_subnet
from wirefold.operators.packets import LabelRules, label_packets, mask_packets
from wirefold.operators.rollup import flow_minutes
from wirefold.plans import SNAPSHOT_TIME as NOW
from wirefold.plans import packets as packet_plans
from wirefold.plans import reports as report_plans
from wirefold.schemas import PACKETS, TRAFFIC_STATS
from wirefold.sources.datasets import read_table

MICROSECOND = timedelta(microseconds=1)
LABEL_COLUMNS = ("is_outbound", "packet_size_category", "src_ip_class", "service")


def test_labels_use_string_prefixes_and_destination_port(spark):
    cases = [
        (("10.0.0.1", 99, 21), (True, "small", "A", "FTP")),
        (("192.168.0.1", 100, 5432), (True, "medium", "C", "PostgreSQL")),
        (("172.217.0.1", 999, 50000), (False, "medium", "B", "Other")),
        (("100.0.0.1", 1000, 53), (False, "large", "Public", "DNS")),
        ((None, None, None), (False, "large", "Public", "Other")),
    ]
    rows = [
        packet(NOW, src_ip=ip, length=size, dst_port=port, src_port=443)
        for (ip, size, port), _ in cases
    ]
    assert collect_rows(label_packets(table(spark, PACKETS, rows)), *LABEL_COLUMNS) == [
        labels for _, labels in cases
    ]


def test_label_packets_applies_custom_rules(spark):
    rules = LabelRules(
        {443: "Web"},
        outbound_prefixes=(),
        class_prefixes={"10.0.": "Lab"},
        size_limits={101: "tiny"},
    )
    labelled_df = label_packets(table(spark, PACKETS, [packet(NOW)]), rules)
    assert collect_rows(labelled_df, *LABEL_COLUMNS) == [(False, "tiny", "Lab", "Web")]


def test_minute_window_is_start_inclusive_and_counts_null_length_packets(spark):
    rows = [
        packet(utc_time("12:00")),
        packet(utc_time("12:01") - MICROSECOND, length=None),
        packet(utc_time("12:01")),
        packet(None),
    ]
    stats_df = flow_minutes(label_packets(table(spark, PACKETS, rows)), now=NOW)
    assert_rows(
        stats_df.select(
            "window_start",
            "window_end",
            "packet_count",
            "total_bytes",
            "avg_packet_size",
            "processed_at",
        ),
        [
            (utc_time("12:00"), utc_time("12:01"), 2, 100, 100.0, NOW),
            (utc_time("12:01"), utc_time("12:02"), 1, 100, 100.0, NOW),
        ],
    )


def test_lookback_window_is_start_inclusive_and_includes_future_rows(spark):
    rows = [
        make_flow_minute(NOW - DAY - MICROSECOND, 1),
        make_flow_minute(NOW - DAY, 20),
        make_flow_minute(NOW + DAY, 300),
    ]
    assert collect_rows(
        reports.service_totals(table(spark, TRAFFIC_STATS, rows), NOW)
    ) == [("HTTPS", 2, 320)]


def test_reports_default_to_current_time(spark):
    rows = [
        make_flow_minute(as_utc() - 2 * HOUR, 1),
        make_flow_minute(as_utc() - MINUTE, 20),
    ]
    assert collect_rows(
        reports.top_flows(table(spark, TRAFFIC_STATS, rows)), "total_traffic"
    ) == [(20,)]


def test_realtime_metrics_uses_unweighted_mean_across_flows(spark):
    rows = [
        make_flow_minute(NOW, 100, avg_packet_size=100.0),
        make_flow_minute(NOW, 600, packet_count=3, avg_packet_size=200.0),
    ]
    assert collect_rows(
        reports.realtime_metrics(table(spark, TRAFFIC_STATS, rows), NOW)
    ) == [(NOW, 1, 1, 4, 700, 150.0)]


def test_top_flows_breaks_ties_by_ascending_address_with_nulls_last(spark):
    src_ips = [None, *(f"10.0.0.{octet}" for octet in range(20))]
    top_flows_df = reports.top_flows(
        table(
            spark, TRAFFIC_STATS, [make_flow_minute(NOW, src_ip=ip) for ip in src_ips]
        ),
        NOW,
    )
    assert collect_rows(top_flows_df, "src_ip") == [(ip,) for ip in sorted(src_ips[1:])]


def test_anomaly_detection_requires_eleven_rows_and_is_two_sided(spark):
    sizes_by_source = {
        "spike": [100] * 10 + [10_000],
        "dip": [10_000] * 10 + [100],
        "too few": [100] * 9 + [10_000],
        "constant": [7] * 30,
        "single": [1],
        None: [100] * 10 + [10_000],
    }
    rows = [
        make_flow_minute(NOW, size, src_ip=source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    outliers = collect_rows(
        anomalies.traffic_anomalies(table(spark, TRAFFIC_STATS, rows), NOW),
        "src_ip",
        "z_score",
    )
    assert outliers == [
        ("spike", pytest.approx(3.0151, abs=1e-4)),
        ("dip", pytest.approx(-3.0151, abs=1e-4)),
    ]


def test_trailing_anomalies_match_sql_over_many_weeks(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        make_flow_minute(
            NOW - 6 * n * HOUR, 10**10 + rng.choices([0, 10**6, 10**9], [9, 9, 1])[0]
        )
        for n in range(600)
    ]
    write_table(tmp_path / "flow_minutes.parquet", TRAFFIC_STATS, rows)
    result_df = report_plans.trailing_anomalies(spark, str(tmp_path))
    assert (
        assert_matches_sql(
            result_df, str(tmp_path), report_plans.TRAILING_ANOMALIES_SQL
        )
        > 5
    )


@pytest.mark.parametrize(
    ("plan", "order"),
    [
        (report_plans.top_traffic_sources, ["total_traffic"]),
        (report_plans.top_talkers_by_volume, ["total_bytes"]),
        (report_plans.service_distribution, ["hour", "total_bytes"]),
        (report_plans.service_totals, ["total_bytes"]),
        (report_plans.protocol_distribution, ["total_bytes"]),
        (report_plans.realtime_metrics, ["minute"]),
        (report_plans.traffic_anomalies, ["z_score"]),
        (report_plans.recent_anomalies, ["z_score"]),
    ],
)
def test_reports_are_sorted_descending_with_nulls_last(spark, plan, order):
    rows = plan(spark, get_data_dir("sf0.01")).collect()
    sort_keys = [
        [(row[name] is not None, row[name] or 0) for name in order] for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize(
    "block",
    ["0.0.0.0/0", "10.0.0.0/7", "192.168.1.77/25", "10.0.0.1/32", "198.18.0.0/16"],
)
def test_subnet_filter_matches_stdlib_ipaddress(spark, awkward_dir, block):
    def is_in_cidr_block(ip):
        try:
            return ipaddress.IPv4Address(ip) in ipaddress.IPv4Network(
                block, strict=False
            )
        except ValueError:
            return False

    src_ips_df = read_table(spark, awkward_dir, "packets").select("src_ip")
    assert_rows(
        src_ips_df.filter(in_subnet(block)),
        [row for row in collect_rows(src_ips_df) if is_in_cidr_block(row[0])],
    )


@pytest.mark.parametrize(
    "secret", ["made up for the test", "made up, and longer than one hash block " * 2]
)
def test_masking_produces_hmac_pseudonyms(spark, awkward_dir, secret):
    def pseudonymize(ip):
        return (
            None
            if ip is None
            else hmac.new(secret.encode(), ip.encode(), hashlib.sha256).hexdigest()
        )

    def truncate_to_subnet(ip):
        try:
            return str(ipaddress.IPv4Address(int(ipaddress.IPv4Address(ip)) & ~255))
        except ValueError:
            return None

    def redact(hostname):
        return None if hostname is None else "[redacted]"

    unmasked_columns = (
        "packet_timestamp",
        "kafka_timestamp",
        "length",
        "src_port",
        "dst_port",
        "transport",
    )
    rows = collect_rows(
        read_table(spark, awkward_dir, "packets"),
        *unmasked_columns,
        "src_ip",
        "dst_ip",
        "dns_query",
        "http_host",
    )
    expected = [
        (
            *row[:6],
            *map(truncate_to_subnet, row[6:8]),
            *map(pseudonymize, row[6:8]),
            *map(redact, row[8:]),
        )
        for row in rows
    ]
    assert_rows(packet_plans.mask_packets(spark, awkward_dir, secret), expected)


def test_masking_key_is_not_exposed_in_query_plan(spark, capsys):
    masked_df = mask_packets(table(spark, PACKETS, [packet(NOW)]), b"\0")
    masked_df.collect()
    masked_df.explain("extended")
    assert "36363636" not in capsys.readouterr().out
