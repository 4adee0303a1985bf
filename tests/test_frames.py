"""Tests that compare frame extraction with a reference dissector and hand-computed field values."""

import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tests import wire_bytes as wire
from tests.comparing import assert_rows, get_data_dir, collect_rows
from tests.plain_dissector import (
    HEADER_FIELDS,
    dissect,
    parse_dns_addresses,
    to_wire_record,
)
from tests.rows import utc_time, table, write_table
from wirefold.operators import frames
from wirefold.operators.filters import in_subnet, server_name_contains, tcp_ports
from wirefold.operators.reassembly import reassemble_requests
from wirefold.plans import captures
from wirefold.schemas import FRAMES


def make_frame_rows(samples, **overrides):
    defaults = {"sensor": "tap", "frame_time": utc_time("12:00"), "wire_length": 60}
    return [
        defaults
        | {"frame_id": frame_id, "link_type": link_type, "frame_bytes": data}
        | overrides
        for frame_id, (link_type, data) in enumerate(samples)
    ]


@pytest.fixture(scope="module")
def traffic(tmp_path_factory):
    """Build a dataset of regular frames plus sample frames truncated at every offset or randomly corrupted."""
    rng, samples = random.Random(0), []
    for link_type, data in wire.SAMPLE_FRAMES:
        samples += [(link_type, data[:size]) for size in range(len(data) + 1)]
        for _ in range(300):
            corrupted = bytearray(data)
            for position in rng.sample(range(12, len(data)), rng.randint(1, 3)):
                corrupted[position] = rng.choice(
                    [0, 1, 10, 13, 32, 255, rng.randrange(256)]
                )
            samples.append((link_type, bytes(corrupted)))
    rows = (
        make_frame_rows(samples)
        + pq.read_table(f"{get_data_dir('sf0.01')}/frames.parquet").to_pylist()
    )
    rows = [row | {"frame_id": frame_id} for frame_id, row in enumerate(rows)]
    data_dir = tmp_path_factory.mktemp("frames")
    write_table(data_dir / "frames.parquet", FRAMES, rows)
    dissected = [(row, dissect(row["link_type"], row["frame_bytes"])) for row in rows]
    return (
        str(data_dir),
        [(row, fields) for row, fields in dissected if fields is not None],
        len(rows),
    )


def test_extracts_headers_and_logs_rejected_frame_count(spark, traffic, caplog):
    data_dir, valid_frames, total = traffic
    caplog.set_level("INFO", "wirefold")
    expected = [
        (
            row["frame_id"],
            row["frame_time"],
            row["wire_length"],
            *map(fields.get, HEADER_FIELDS),
        )
        for row, fields in valid_frames
    ]
    assert_rows(captures.extract_headers(spark, data_dir), expected)
    assert f"Rejected {total - len(valid_frames)} of {total} frames" in caplog.text


@pytest.mark.parametrize(
    ("plan", "layer"),
    [(captures.extract_dns_queries, "dns"), (captures.extract_http_requests, "http")],
)
def test_dns_and_http(spark, traffic, plan, layer):
    data_dir, valid_frames, _ = traffic
    assert_rows(
        plan(spark, data_dir),
        [
            (row["frame_id"], *fields[layer])
            for row, fields in valid_frames
            if fields.get(layer)
        ],
    )


@pytest.mark.parametrize("text", ["example.com", ""])
def test_tls_server_names(spark, traffic, text):
    data_dir, valid_frames, _ = traffic
    names = [(row["frame_id"], fields.get("tls")) for row, fields in valid_frames]
    result_df = captures.filter_tls_server_name(spark, data_dir, text).select(
        "frame_id", "server_name"
    )
    assert_rows(
        result_df,
        [
            (frame_id, name)
            for frame_id, name in names
            if name is not None and text in name
        ],
    )


def test_mqtt_and_amqp(spark, traffic):
    data_dir, valid_frames, _ = traffic
    expected = [
        (row["frame_id"], layer.upper(), fields[layer])
        for row, fields in valid_frames
        for layer in ("mqtt", "amqp")
        if fields.get(layer) is not None
    ]
    assert_rows(captures.extract_mqtt_amqp(spark, data_dir), expected)


def test_passive_dns(spark, traffic):
    data_dir, valid_frames, _ = traffic
    resolutions = defaultdict(list)
    for row, fields in valid_frames:
        name, is_response = fields.get("dns") or (None, False)
        if is_response:
            name = name.encode("latin-1").lower().decode("latin-1")
            for address in set(
                parse_dns_addresses(
                    fields["payload"][2 if fields["transport"] == "TCP" else 0 :]
                )
            ):
                resolutions[name, address].append(
                    (row["frame_time"], fields.get("dst_ip"))
                )
    expected = []
    for key, responses in resolutions.items():
        times, clients = zip(*responses)
        expected.append(
            (*key, len(responses), len(set(clients) - {None}), min(times), max(times))
        )
    assert {("www.test", "198.51.100.7"), ("www.test", "255.0.0.1")} <= set(resolutions)
    assert_rows(captures.passive_dns(spark, data_dir), expected)


def test_http_response_health(spark, traffic):
    data_dir, valid_frames, _ = traffic
    requests = set()
    responses = defaultdict(list)
    outcomes = defaultdict(list)
    for row, fields in valid_frames:
        if fields.get("transport") == "TCP" and "src_ip" in fields:
            sender = (fields["src_ip"], fields["src_port"])
            receiver = (fields["dst_ip"], fields["dst_port"])
            if fields["http"]:
                requests.add((sender, receiver, row["frame_time"]))
            elif status := re.match(rb"HTTP/1\.[01] ([2-5]\d\d)", fields["payload"]):
                responses[receiver, sender].append((row["frame_time"], int(status[1])))
    for client, server, sent_at in requests:
        candidates = [
            ((time - sent_at).total_seconds(), status // 100)
            for time, status in responses[client, server]
        ]
        outcomes[server].append(
            min(
                (pair for pair in candidates if 0 <= pair[0] <= 30),
                default=(None, None),
            )
        )
    expected = []
    for server, matches in outcomes.items():
        classes = Counter(kind for _, kind in matches)
        latencies = [latency * 1000 for latency, kind in matches if kind]
        counts = (
            len(matches),
            classes[2] + classes[3],
            classes[4],
            classes[5],
            classes[None],
        )
        expected.append((*server, *counts, fmean(latencies) if latencies else None))
    assert all(any(row[column] for row in expected) for column in (3, 4, 6))
    assert_rows(captures.http_response_health(spark, data_dir), expected)


def test_live_frames_are_published_to_topic_as_web_packets(spark, traffic, caplog):
    data_dir, valid_frames, total = traffic
    caplog.set_level("INFO", "wirefold")
    expected = [
        to_wire_record(row["frame_time"], row["wire_length"], fields)
        for row, fields in valid_frames
        if fields.get("transport") == "TCP"
        and {fields["src_port"], fields["dst_port"]} & {80, 443}
    ]
    assert_rows(captures.live_frames_to_topic(spark, data_dir), expected)
    assert f"Dropped {total - len(valid_frames)} damaged frames" in caplog.text


def test_parses_hand_encoded_frames(spark):
    syn_hex = """020000000001 020000000002 0800 45000028 00004000 8006 0000 c0a80105 cb007109
        c35001bb 00000001 00000000 50c2 ffff 00000000"""
    dns_query_hex = """020000000001 020000000002 8100 000a 0800 45000032 00000000 4011 0000 0a000001 0a000035
        d4310035 001e0000 beef0100 00010000 00000000 0161 02696f 00 00010001"""
    frames_df = table(
        spark,
        FRAMES,
        make_frame_rows(
            [(1, bytes.fromhex(syn_hex)), (1, bytes.fromhex(dns_query_hex))]
        ),
    )
    assert collect_rows(
        frames.to_packets(frames.extract_headers(frames_df)),
        *HEADER_FIELDS,
        "dns_query",
    ) == [
        ("192.168.1.5", "203.0.113.9", "6", 128, 50000, 443, "0x00c2", "TCP", None),
        ("10.0.0.1", "10.0.0.53", "17", 64, 54321, 53, None, "UDP", "a.io"),
    ]


def test_capture_filters_combine(spark):
    client_hello = wire.client_hello(b"a.example.com")
    packets = [
        wire.ipv4(wire.tcp(client_hello), src="10.1.2.3"),
        wire.ipv4(wire.tcp(client_hello), src="10.1.4.0"),
        wire.ipv4(wire.tcp(client_hello, dst_port=8443), src="10.1.2.3"),
        wire.ipv4(wire.tcp(b"example.com"), src="10.1.2.3"),
        wire.ipv4(wire.udp(client_hello, dst_port=443), 17, src="10.1.2.3"),
    ]
    headers_df = frames.extract_headers(
        table(spark, FRAMES, make_frame_rows((1, wire.ethernet(ip)) for ip in packets))
    )
    predicate = (
        tcp_ports() & in_subnet("10.1.0.0/22") & server_name_contains("example.com")
    )
    assert collect_rows(headers_df.filter(predicate), "frame_id") == [(0,)]


def reassemble(spark, streams):
    """Reassemble named streams of (sequence number, data) segments, adding Ethernet padding to each frame."""
    rows = [
        row
        for sensor, segments in streams.items()
        for row in make_frame_rows(
            [
                (1, wire.ethernet(wire.ipv4(wire.tcp(data, sequence=seq))) + bytes(3))
                for seq, data in segments
            ],
            sensor=sensor,
        )
    ]
    frames_df = table(
        spark,
        FRAMES,
        [row | {"frame_id": frame_id} for frame_id, row in enumerate(rows)],
    )
    requests_df = reassemble_requests(frames.extract_headers(frames_df))
    return requests_df.select(
        "sensor", "http_method", "host", "segment_count", "is_complete"
    )


def test_reassembles_requests_split_at_any_offset_across_sequence_wraparound(spark):
    start, streams, expected = 2**32 - 20, {}, []
    for method, host, data in (
        ("GET", "Www.Example.com:8080", wire.HTTP_REQUEST),
        (
            None,
            "split.example",
            wire.client_hello(b"split.example", extensions_before=1),
        ),
    ):
        for offset in range(1, len(data)):
            streams[f"{host} {offset}"] = [
                (start + offset, data[offset:]),
                (start, data[:offset]),
            ]
            expected.append((f"{host} {offset}", method, host, 2, True))
    assert_rows(reassemble(spark, streams), expected)


def test_reassembly_of_overlaps_gaps_and_successive_requests(spark):
    data = wire.HTTP_REQUEST
    host = "Www.Example.com:8080"
    streams = {
        "overlap": [
            (0, data[:30]),
            (20, data[20:50]),
            (20, data[20:50]),
            (20, data[20:25]),
            (45, data[45:]),
        ],
        "gap": [(0, data[:20]), (21, data[21:])],
        "bytewise": list(enumerate(bytes([byte]) for byte in data)),
        "two": [
            (0, data[:40]),
            (40, data[40:]),
            (len(data), b"PUT / HTTP/1.1\r\nHost: next\r\n\r\n"),
        ],
        "no request": [(0, b"ABC"), (3, b"def\r\n\r\n")],
    }
    expected = [
        ("overlap", "GET", host, 3, True),
        ("gap", "GET", None, 1, False),
        ("bytewise", "GET", host, len(data), True),
        ("two", "GET", host, 2, True),
        ("two", "PUT", "next", 1, True),
    ]
    assert_rows(reassemble(spark, streams), expected)


def test_reassembled_hosts_are_strict_superset_of_single_frame_hosts(spark):
    data_dir = get_data_dir("sf0.01")
    reassembled = set(
        collect_rows(
            captures.reassemble_tcp_requests(spark, data_dir).dropna(subset="host"),
            "frame_id",
            "host",
        )
    )
    single_frame = collect_rows(
        captures.extract_http_requests(spark, data_dir).dropna(),
        "frame_id",
        "http_host",
    )
    single_frame += collect_rows(
        captures.filter_tls_server_name(spark, data_dir, ""), "frame_id", "server_name"
    )
    assert set(single_frame) < reassembled
