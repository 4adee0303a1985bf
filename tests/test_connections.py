"""Following TCP streams and DNS answers across frames. All hand-built traffic is made up for the tests."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests import wire_bytes as wire
from tests.comparing import assert_rows, get_data_dir, collect_rows
from tests.plain_dissector import dissect, parse_dns_addresses
from tests.rows import utc_time, table
from wirefold.functions.times import HOUR, MINUTE, SECOND, to_micros
from wirefold.operators import conversations, frames, tcp
from wirefold.operators.reassembly import reassemble_requests
from wirefold.plans import captures
from wirefold.schemas import ENDPOINT_KEYS, FRAMES

NOON = utc_time("12:00")
TICK = timedelta(microseconds=1)


def make_frame_rows(packets):
    """Build frame rows from (sensor, time, IPv4 packet) tuples."""
    return [
        {
            "frame_id": n,
            "sensor": sensor,
            "frame_time": time,
            "link_type": 1,
            "frame_bytes": wire.ethernet(ip),
        }
        for n, (sensor, time, ip) in enumerate(packets)
    ]


def make_headers_df(spark, packets):
    return frames.extract_headers(table(spark, FRAMES, make_frame_rows(packets)))


def segment(sequence, data, **fields):
    return wire.ipv4(wire.tcp(data, sequence=sequence, **fields))


def split_into_segments(sensor, data, size, delay=timedelta(0), first=0):
    offsets = range(0, len(data), size)
    return [
        (sensor, NOON + n * delay, segment(first + pos, data[pos : pos + size]))
        for n, pos in enumerate(offsets)
    ]


@pytest.fixture(scope="module")
def recorded():
    return pq.read_table(f"{get_data_dir('sf0.01')}/payload_frames.parquet").to_pylist()


def dissect_sorted_frames(rows):
    """Yield each valid IPv4 frame with its parsed fields, ordered by time and frame ID."""
    for row in sorted(rows, key=lambda row: (row["frame_time"], row["frame_id"])):
        if "src_ip" in (fields := dissect(row["link_type"], row["frame_bytes"]) or {}):
            yield row, fields


def test_reassembly_extracts_hosts_from_long_slow_and_ambiguous_requests(spark):
    get_request = b"GET / HTTP/1.1\r\nHost: h\r\n\r\n"
    put_request = b"PUT / HTTP/1.1\r\nHost: later\r\n\r\n"
    long_request = get_request.replace(
        b"Host", b"Cookie: " + b"c" * ((1 << 20) - 35) + b"\r\nHost"
    )
    request_prefix = b"GET / HTTP/1.1\r\nReferer: "
    packets = [
        *split_into_segments("long", long_request, 1024, first=2**32 - 5000),
        ("long", NOON, segment(len(long_request) - 5000, put_request)),
        *split_into_segments("slow", get_request, 9, 4 * MINUTE),
        *split_into_segments("idle", get_request, 20, 5 * MINUTE + TICK),
        *split_into_segments("reused", get_request, 20),
        ("reused", NOON + 5 * HOUR, segment(20, put_request)),
        ("quoted", NOON, segment(0, request_prefix)),
        ("quoted", NOON, segment(len(request_prefix), put_request)),
        *split_into_segments("after capitals", b"BODY" + get_request, 2),
        *split_into_segments("bytewise hello", wire.client_hello(b"\x16.test"), 1),
        *split_into_segments("only capitals", b"ABCDEFGH" * 20_000, 8),
    ]
    expected = [
        ("long", "GET", "h", 1025, True),
        ("long", "PUT", "later", 1, True),
        ("slow", "GET", "h", 3, True),
        ("idle", "GET", None, 1, False),
        ("reused", "GET", "h", 2, True),
        ("reused", "PUT", "later", 1, True),
        ("quoted", "GET", "later", 2, True),
        ("after capitals", "GET", "h", 14, True),
        (
            "bytewise hello",
            None,
            "\x16.test",
            len(wire.client_hello(b"\x16.test")),
            True,
        ),
    ]
    requests_df = reassemble_requests(make_headers_df(spark, packets))
    assert_rows(
        requests_df.select(
            "sensor", "http_method", "host", "segment_count", "is_complete"
        ),
        expected,
    )


def test_reassembly_extracts_hosts_from_most_recorded_multi_segment_requests(spark):
    actual = collect_rows(
        captures.reassemble_tcp_requests(
            spark, get_data_dir("sf0.01"), "payload_frames"
        )
    )
    multi_segment_rows = [row for row in actual if row[-2] > 1]
    assert max(row[-2] for row in multi_segment_rows) > 40
    assert sum(
        row[-1] and row[-3] is not None for row in multi_segment_rows
    ) > 0.8 * len(multi_segment_rows)


def reference_retransmissions(rows):
    streams = defaultdict(list)
    for row, fields in dissect_sorted_frames(rows):
        if fields.get("transport") == "TCP":
            frame = row["frame_bytes"]
            ip_pos = 14 if row["link_type"] == 1 else 16
            while frame[ip_pos - 2 : ip_pos] != b"\x08\x00":
                ip_pos += 4
            tcp_pos = ip_pos + frame[ip_pos] % 16 * 4
            size = (
                ip_pos
                + int.from_bytes(frame[ip_pos + 2 : ip_pos + 4])
                - tcp_pos
                - max(frame[tcp_pos + 12] >> 4, 5) * 4
            )
            if size > 0:
                sequence = int.from_bytes(frame[tcp_pos + 4 : tcp_pos + 8])
                streams[row["sensor"], *map(fields.get, ENDPOINT_KEYS)].append(
                    (row["frame_time"], sequence, size)
                )
    for key, segments in streams.items():
        boundaries = [
            n
            for n, (a, b) in enumerate(pairwise(segments), 1)
            if b[0] - a[0] > 5 * MINUTE
        ]
        for session in (
            segments[a:b] for a, b in pairwise([0, *boundaries, len(segments)])
        ):
            seen = set()
            resent = 0
            reordered = 0
            start = session[0][1]
            for _, sequence, size in session:
                start += (sequence - start + 2**31) % 2**32 - 2**31
                is_new = seen.isdisjoint(range(start, start + size))
                resent = resent + (not is_new)
                reordered = reordered + (is_new and start < max(seen, default=start))
                seen.update(range(start, start + size))
            missing = max(seen) + 1 - min(seen) - len(seen)
            yield *key, session[0][0], len(session), sum(
                size for *_, size in session
            ), resent, reordered, len(seen), missing


def test_retransmissions_match_hand_computed_values(spark):
    segments = [(-10, 10), (10, 10), (0, 5), (0, 5), (3, 4), (30, 0)]
    packets = [
        ("tap", NOON + n * 5 * MINUTE, segment(start, bytes(size)))
        for n, (start, size) in enumerate(segments)
    ]
    packets.append(("tap", NOON + 25 * MINUTE + TICK, segment(0, bytes(900))[:60]))
    result_df = tcp.summarize_retransmissions(make_headers_df(spark, packets)).drop(
        "sensor", *ENDPOINT_KEYS
    )
    assert_rows(
        result_df, [(NOON, 5, 34, 2, 1, 27, 3), (packets[-1][1], 1, 900, 0, 0, 900, 0)]
    )


def test_retransmissions_match_reference_implementation(spark, recorded):
    rng, packets = random.Random(0), []
    for sensor in map(str, range(40)):
        time = NOON
        initial_sequence = rng.choice([0, 2**31, 2**32 - 50])
        for _ in range(40):
            time += rng.choice([0, 0, 1, 1, 9, 300, rng.choice([1, 301])]) * SECOND
            start = (
                initial_sequence
                + rng.randrange(200)
                + rng.choice([0] * 9 + [2**30, 2**31, 3 * 2**30])
            )
            packets.append((sensor, time, segment(start, bytes(rng.randrange(30)))))
    rng.shuffle(packets)
    assert_rows(
        tcp.summarize_retransmissions(make_headers_df(spark, packets)),
        reference_retransmissions(make_frame_rows(packets)),
    )
    assert_rows(
        captures.tcp_retransmissions(spark, get_data_dir("sf0.01")),
        reference_retransmissions(recorded),
    )


def test_segments_spanning_sequence_regions_are_classified_once(spark):
    rng, packets = random.Random(1), []
    for sensor in map(str, range(8)):
        for n in range(12):
            start = rng.randrange(12) * 2**14 + rng.choice([0, 0, 1])
            size = rng.choice([1, 2**14, 2**15, 60_000])
            packets.append(
                (sensor, NOON + 4 * n * SECOND, segment(start, bytes(size))[:60])
            )
    assert_rows(
        tcp.summarize_retransmissions(make_headers_df(spark, packets)),
        reference_retransmissions(make_frame_rows(packets)),
    )


@pytest.mark.parametrize(
    ("ids", "of_one", "of_other"),
    [
        ([None, 1, 2, 3], (3, 25, 1, 0, 15, 0), (1, 7, 0, 0, 7, 0)),
        ([0, 0, 2, 3], (3, 25, 0, 1, 25, -10), (1, 7, 0, 0, 7, 0)),
        ([0, 1, None, None], (3, 25, 2, 0, 22, -7), (1, 7, 1, 0, 12, -5)),
    ],
)
def test_new_bytes_are_keyed_by_frame_id_and_require_sensor_and_time(
    spark, ids, of_one, of_other
):
    first = segment(0, bytes(10))
    second = segment(10, bytes(5))
    unrelated = segment(0, bytes(7))
    packets = [
        ("one", NOON, first),
        ("one", NOON, first),
        ("one", NOON + TICK, second),
        ("other", NOON, unrelated),
    ]
    rows = make_frame_rows([*packets, (None, NOON, first), ("one", None, first)])
    for row, frame_id in zip(rows, ids):
        row["frame_id"] = frame_id
    result_df = tcp.summarize_retransmissions(
        frames.extract_headers(table(spark, FRAMES, rows))
    )
    assert_rows(
        result_df.drop(*ENDPOINT_KEYS),
        [("one", NOON, *of_one), ("other", NOON, *of_other)],
    )


def test_connection_matches_dns_lookup_from_same_client(spark):
    def make_dns_response(time, client, *records):
        return (
            "tap",
            time,
            wire.ipv4(wire.udp(wire.dns_response(*records)), 17, "10.0.0.53", client),
        )

    def make_syn(time, client="10.0.0.1", flags=0x02):
        return "tap", time, wire.ipv4(wire.tcp(flags=flags), src=client)

    qname = b"\xc0\x0c"
    alias = b"\x01A\xc0\x10"
    server_ip = bytes([192, 0, 2, 1])
    packets = [
        *(
            make_syn(NOON + age)
            for age in (-TICK, timedelta(0), 300 * SECOND, 300 * SECOND + TICK)
        ),
        make_syn(NOON + HOUR, "10.0.0.2"),
        make_syn(NOON, flags=0x12),
        make_dns_response(
            NOON,
            "10.0.0.1",
            (b"\x01a\x04TEST\0", 1, server_ip),
            (alias, 5, qname),
            (qname, 5, alias),
        ),
        make_dns_response(
            NOON, "10.0.0.2", (b"\xc0\x1a", 1, server_ip), (alias, 1, server_ip)
        ),
    ]
    expected = [
        (0, None, None, "no_lookup"),
        (1, "www.test", 0, "fresh"),
        (2, "www.test", 300_000_000, "fresh"),
        (3, "www.test", 300_000_001, "expired"),
        (4, None, None, "no_lookup"),
    ]
    result_df = conversations.match_connections_to_dns(make_headers_df(spark, packets))
    assert_rows(result_df.select("frame_id", "name", "age_us", "status"), expected)


def test_recorded_connection_names_match_reference_implementation(spark, recorded):
    lookups = defaultdict(list)
    syn_rows = []
    expected = []
    for row, fields in dissect_sorted_frames(recorded):
        name, is_response = fields.get("dns") or ("", False)
        if name and is_response:
            for address, ttl in parse_dns_addresses(
                fields["payload"][2 * (fields["transport"] == "TCP") :]
            ).items():
                lookups[fields["dst_ip"], address].append(
                    (row["frame_time"], name.lower(), ttl * SECOND)
                )
        if int(fields.get("tcp_flags", "0"), 16) & 0x12 == 0x02:
            syn_rows.append(
                (
                    row["frame_id"],
                    row["frame_time"],
                    *map(fields.get, ("src_ip", "dst_ip", "dst_port")),
                )
            )
    for row in syn_rows:
        dns_match = (None, None, "no_lookup")
        for time, name, ttl in lookups[row[2:4]]:
            if time <= row[1]:
                dns_match = (
                    name,
                    to_micros(row[1] - time),
                    "fresh" if row[1] - time <= ttl else "expired",
                )
        expected.append(row + dns_match)
    assert {row[-1] for row in expected} == {"fresh", "expired", "no_lookup"}
    assert_rows(captures.name_connections(spark, get_data_dir("sf0.01")), expected)


def test_http_health_counts_responses_by_status_class(spark):
    packets = []
    for port, (status, latency) in enumerate(
        [(200, 1), (304, 2), (404, 3), (500, 4), (503, 30), (200, 31)], 40000
    ):
        response = wire.tcp(
            b"HTTP/1.1 %d X\r\n\r\n" % status, dst_port=port, src_port=443
        )
        packets.append(("tap", NOON, segment(1, wire.HTTP_REQUEST, src_port=port)))
        packets.append(
            (
                "tap",
                NOON + latency * SECOND,
                wire.ipv4(response, src="192.0.2.1", dst="10.0.0.1"),
            )
        )
    assert collect_rows(
        conversations.summarize_http_health(make_headers_df(spark, packets))
    ) == [("192.0.2.1", 443, 6, 2, 1, 2, 1, 8000.0)]
