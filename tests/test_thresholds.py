"""Threshold boundary tests for detections and monitoring metrics, with hand-computed expected values."""

import random
from datetime import timedelta
from itertools import accumulate
from unittest.mock import patch

from tests.comparing import assert_rows, collect_rows
from tests.rows import utc_time, make_flow_minute, message, packet, table
from wirefold.functions.times import HOUR, MINUTE, SECOND, WEEK
from wirefold.operators import detection, monitoring, similarity, usage
from wirefold.schemas import FRAMES, MESSAGES, PACKETS, TRAFFIC_STATS

NOON = utc_time("12:00")
TICK = timedelta(microseconds=1)
SYN = "0x0002"


def test_scan_requires_twenty_targets_within_one_hour(spark):
    def make_probes(src_ip, count, timestamp=NOON, **fields):
        return [
            packet(
                timestamp,
                **{"src_ip": src_ip, "dst_port": n, "tcp_flags": SYN} | fields,
            )
            for n in range(count)
        ]

    rows = (
        make_probes("twenty", 20)
        + make_probes("twenty", 1, NOON + HOUR - TICK)
        + make_probes("nineteen", 19) * 2
    )
    rows += (
        make_probes("slow", 19)
        + make_probes("slow", 1, NOON + HOUR, dst_port=19)
        + make_probes("replies", 20, tcp_flags="0x12")
    )
    rows += [
        packet(NOON, src_ip="sweep", dst_ip=str(n), dst_port=22, tcp_flags=SYN)
        for n in range(20)
    ]
    expected = [
        (NOON, "twenty", "ports", "192.0.2.1", 20, 21, NOON, NOON + HOUR - TICK),
        (NOON, "sweep", "hosts", "22", 20, 20, NOON, NOON),
    ]
    assert_rows(detection.scans(table(spark, PACKETS, rows)), expected)


def test_beacon_requires_ten_syns_with_80_percent_of_gaps_within_10_percent_of_median(
    spark,
):
    gaps_by_source = {
        "ten": [100] * 9,
        "nine": [100] * 8 + [0],
        "jitter": [100] * 6 + [90, 110, 5, 500],
        "too much jitter": [100] * 6 + [90, 110.000001, 5, 500],
    }
    rows = [
        packet(NOON + timedelta(seconds=elapsed), src_ip=src_ip, tcp_flags=SYN)
        for src_ip, gaps in gaps_by_source.items()
        for elapsed in accumulate(gaps, initial=0)
    ]
    beacons = detection.find_beacons(table(spark, PACKETS, rows))
    actual = beacons.select("src_ip", "opening_count", "period_us", "regular_gaps")
    assert_rows(actual, [("ten", 10, 10**8, 9), ("jitter", 11, 10**8, 8)])


def test_dns_tunnel_requires_twenty_names_of_forty_characters(spark):
    names = [f"{n:033d}.a.test" for n in range(20)] + [f" {0:033d}.A.TEST. "]
    names += [f"{n:050d}.b.test" for n in range(19)] + [
        f"{n:0{33 - (n == 0)}d}.c.test" for n in range(20)
    ]
    actual = detection.dns_tunnels(
        table(
            spark,
            PACKETS,
            [packet(None, dst_port=53, dns_query=name) for name in names],
        )
    )
    assert collect_rows(actual) == [("10.0.0.1", "a.test", 21, 20, 40.0)]


def test_bulk_upload_requires_large_asymmetric_outbound_traffic(spark):
    bytes_by_peer = {
        "192.0.2.1": (1000, 100),
        "192.0.2.2": (1000, 101),
        "192.0.2.3": (999, 0),
        "172.31.0.1": (5000, 0),
    }
    rows = []
    for peer, (sent, received) in bytes_by_peer.items():
        rows += [
            packet(NOON, dst_ip=peer, length=sent),
            packet(NOON, src_ip=peer, dst_ip="10.0.0.1", length=received),
        ]
    actual = detection.find_bulk_uploads(table(spark, PACKETS, rows), min_bytes=1000)
    assert collect_rows(actual) == [(NOON, "10.0.0.1", "192.0.2.1", 1, 1000, 100)]


def test_heavy_hitter_prefix_requires_one_percent_of_packets_excluding_nested_heavy_hitters(
    spark,
):
    counts = {
        "10.0.0.1": 292,
        "10.0.0.2": 2,
        "10.0.0.3": 1,
        "10.1.0.1": 2,
        "10.2.0.1": 1,
        "11.0.0.1": 2,
        "bad": 50,
    }
    rows = [
        packet(NOON, src_ip=src_ip)
        for src_ip, count in counts.items()
        for _ in range(count)
    ]
    expected = [
        ("10.0.0.1/32", 32, 292, 292),
        ("10.0.0.0/24", 24, 3, 295),
        ("10.0.0.0/8", 8, 3, 298),
    ]
    assert_rows(usage.find_heavy_hitter_prefixes(table(spark, PACKETS, rows)), expected)


def test_weekly_95th_percentile_rises_at_101_busy_intervals(spark):
    start = NOON - WEEK
    rows = [
        make_flow_minute(start + 5 * n * MINUTE, 300, service=str(busy_count))
        for busy_count in (100, 101)
        for n in range(busy_count)
    ]
    rows += [
        make_flow_minute(out_of_range_time, 10**9, service="100")
        for out_of_range_time in (start - MINUTE, NOON)
    ]
    expected = [
        ("100", 800 / 2016, 0.0, 8.0, start),
        ("101", 808 / 2016, 8.0, 8.0, start),
    ]
    assert_rows(
        usage.summarize_bandwidth(table(spark, TRAFFIC_STATS, rows), NOON), expected
    )


def make_flows_to(spark, destinations):
    rows = [
        make_flow_minute(NOON, src_ip=host, dst_ip=str(peer))
        for host, peers in destinations.items()
        for peer in peers
    ]
    return table(spark, TRAFFIC_STATS, rows)


def test_similar_hosts_require_eight_destinations_and_60_percent_jaccard_similarity(
    spark,
):
    destinations = {
        "a": range(8),
        "twin": range(8),
        "b": range(2, 10),
        "c": range(-3, 6),
        "small": range(7),
    }
    expected = [("a", "twin", 8, 1.0), ("a", "b", 6, 0.6), ("b", "twin", 6, 0.6)]
    assert_rows(
        similarity.find_similar_hosts(make_flows_to(spark, destinations)), expected
    )


def test_shared_server_pool_generates_few_candidate_pairs(spark):
    rng = random.Random(0)
    stats = make_flows_to(
        spark, {str(host): rng.sample(range(100), 10) for host in range(2000)}
    )
    with patch.object(
        similarity, "_verified", wraps=similarity._verified
    ) as verify_spy:
        similarity.find_similar_hosts(stats)
    assert verify_spy.call_args.args[0].count() < 2000


def test_message_is_late_once_earlier_batch_is_five_minutes_past_its_window(spark):
    arrivals = [(0, "12:06"), (9, "12:00:30"), (10, "12:00:59.999999"), (10, "12:01")]
    rows = [
        message(utc_time(event_time), NOON + elapsed * SECOND) | {"kafka_offset": n}
        for n, (elapsed, event_time) in enumerate(arrivals)
    ]
    actual = monitoring.find_late_messages(table(spark, MESSAGES, rows))
    assert collect_rows(actual) == [
        (0, 2, utc_time("12:00:59.999999"), utc_time("12:01"), utc_time("12:01"))
    ]


def test_sensor_gap_must_exceed_five_minutes_and_may_be_ongoing(spark):
    times_by_sensor = {
        "alive": ("12:00", "12:05", "12:10:01", "12:15"),
        "dead": ("12:14:59",),
    }
    rows = [
        {"sensor": sensor, "frame_time": utc_time(time)}
        for sensor, times in times_by_sensor.items()
        for time in times
    ]
    expected = [
        ("alive", utc_time("12:05"), utc_time("12:10:01"), 301.0),
        ("dead", utc_time("12:14:59"), None, 301.0),
    ]
    assert_rows(
        monitoring.find_sensor_gaps(table(spark, FRAMES, rows), utc_time("12:20")),
        expected,
    )


def test_partition_load_counts_by_hour_and_by_batch(spark):
    arrivals = [
        (0, 0, b"ab"),
        (0, 9, None),
        (0, 10, b"c"),
        (1, 3599, None),
        (1, 3600, b"d"),
    ]
    rows = [
        {
            "kafka_partition": partition,
            "kafka_timestamp": NOON + elapsed * SECOND,
            "message_value": value,
        }
        for partition, elapsed, value in arrivals
    ]
    expected = [
        (NOON, 0, 3, 3, 2, 1.5),
        (NOON, 1, 1, 0, 1, 0.5),
        (NOON + HOUR, 1, 1, 1, 1, 1.0),
    ]
    assert_rows(monitoring.partition_load(table(spark, MESSAGES, rows)), expected)
