"""Test pcap and pcapng parsing, corrupt file handling, archive auditing, and publishing to a topic."""

import io
import os
import struct
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import wire_bytes as wire
from tests.comparing import assert_rows, get_data_dir, collect_rows
from tests.plain_dissector import dissect, to_wire_record
from tests.rows import utc_time, table
from wirefold.functions.labels import SERVICE_PORTS
from wirefold.operators.filters import tcp_ports
from wirefold.plans import captures
from wirefold.schemas import CAPTURE_FILES
from wirefold.session import scoped_conf
from wirefold.sources.capture_formats import CaptureReader
from wirefold.sources.captures import CaptureFolder, audit_archive
from wirefold.sources.stores import StoreFolder
from wirefold.sources.topics import FolderTopic
from wirefold.streaming.producers import (
    CaptureReport,
    publish_captures,
    start_publishing_frames,
)

EPOCH = utc_time("00:00", "1970-01-01")
TIMESTAMPED_FRAMES = [(1_000_001_999, b"abc"), (2_000_000_000, b"")]
WEB_FRAME = wire.ethernet(wire.ipv4(wire.tcp()))
PCAPNG_BLOCKS = [
    wire.section_header_block(),
    wire.interface_block(1),
    wire.interface_block(113, resolution=9),
    wire.packet_block(5_000_001_999, b"abcde", interface_id=1),
    wire.block(5, b"statistics"),
    wire.packet_block(7, b""),
    wire.section_header_block(">"),
    wire.interface_block(147, resolution=0x82, order=">"),
    wire.packet_block(3, b"z", order=">"),
]


def read(content):
    reader = CaptureReader(io.BytesIO(content), len(content))
    return list(reader), reader.status


def from_epoch_micros(micros):
    return EPOCH + timedelta(microseconds=micros)


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("nanos", [False, True])
def test_reads_pcap(order, nanos):
    expected = [(1_000_001, 13, 113, b"abc"), (2_000_000, 10, 113, b"")]
    assert read(wire.pcap(TIMESTAMPED_FRAMES, order, nanos, link_type=113)) == (
        expected,
        "complete",
    )


def test_pcapng_sections_have_their_own_byte_order_and_interfaces():
    expected = [
        (5_000_001, 15, 113, b"abcde"),
        (7, 10, 1, b""),
        (750_000, 11, 147, b"z"),
    ]
    assert read(b"".join(PCAPNG_BLOCKS)) == (expected, "complete")


def test_truncated_file_yields_frames_before_truncation_point():
    content = b"".join(PCAPNG_BLOCKS)
    block_ends = [len(b"".join(PCAPNG_BLOCKS[: i + 1])) for i in range(9)]
    for size in range(4, len(content)):
        frame_count = sum(block_ends[i] <= size for i in (3, 5, 8))
        assert read(content[:size]) == (
            read(content)[0][:frame_count],
            "complete" if size in block_ends else "damaged",
        )


@pytest.mark.parametrize(
    "fault",
    [
        wire.packet_block(1, b"x", interface_id=1),
        wire.packet_block(1, b"x")[:-4] + bytes(4),
        wire.block(6, struct.pack("<IIIII", 0, 0, 0, 99, 99)),
        wire.block(6, b"tiny"),
        struct.pack("<III", 5, 0, 0),
        struct.pack("<III", 5, 13, 13),
    ],
)
def test_reader_stops_at_malformed_block(fault):
    valid_block = wire.packet_block(1, b"ok")
    assert read(
        wire.section_header_block()
        + wire.interface_block()
        + valid_block
        + fault
        + valid_block
    ) == ([(1, 12, 1, b"ok")], "damaged")


@settings(database=None)
@given(
    st.sampled_from([wire.pcap(TIMESTAMPED_FRAMES), b"".join(PCAPNG_BLOCKS)]),
    st.integers(0, 330),
    st.binary(max_size=8),
)
def test_corrupt_input_never_raises(content, offset, noise):
    frames, _ = read(content[:offset] + noise + content[offset + len(noise) :])
    assert all(
        0 <= length < 2**31 and (ts is None or from_epoch_micros(ts))
        for ts, length, _, _ in frames
    )


def test_audit_archive(spark):
    valid_pcap = wire.pcap(TIMESTAMPED_FRAMES)
    contents = [
        valid_pcap,
        b"",
        valid_pcap[:-1],
        valid_pcap,
        b"text",
        b"",
        valid_pcap[:24],
        wire.section_header_block()[:9],
    ]
    archive_df = table(
        spark,
        CAPTURE_FILES,
        [{"file_id": i, "content": content} for i, content in enumerate(contents)],
    )
    first_ts = from_epoch_micros(1_000_001)
    last_ts = from_epoch_micros(2_000_000)
    expected = [
        (0, "pcap", "complete", 2, 23, first_ts, last_ts, None),
        (1, "unknown", "unreadable", 0, 0, None, None, None),
        (2, "pcap", "damaged", 1, 13, first_ts, first_ts, None),
        (3, "pcap", "complete", 2, 23, first_ts, last_ts, 0),
        (4, "unknown", "unreadable", 0, 0, None, None, None),
        (5, "unknown", "unreadable", 0, 0, None, None, 1),
        (6, "pcap", "complete", 0, 0, None, None, None),
        (7, "pcapng", "damaged", 0, 0, None, None, None),
    ]
    assert_rows(audit_archive(archive_df), expected)


def test_publish_captures_reads_any_filename_and_reports_damaged_files(spark, tmp_path):
    folder = tmp_path / "captures [1]" / "_tap 1"
    folder.mkdir(parents=True)
    valid_pcap = wire.pcap(
        [(1, WEB_FRAME), (2, WEB_FRAME[:40]), (3, wire.ethernet(bytes(28), 0x0806))]
    )
    contents = {
        "../_00001.txt": valid_pcap,
        ".b 100%.pcap": valid_pcap[:-1],
        "notes.pcap": b"plain text",
        "empty.pcap": b"",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    source = CaptureFolder(spark, str(folder.parent))
    topic = FolderTopic(spark, str(tmp_path / "t"))

    assert publish_captures(source, topic, tcp_ports()) == CaptureReport(
        frames=5, rejected_frames=2, damaged_files=3
    )
    assert collect_rows(topic.read(), "message_key") == [(None,), (None,)]
    assert_rows(
        source.damaged_files().select("status", "frame_count"),
        [("damaged", 2), *[("unreadable", 0)] * 2],
    )
    segments = [pq.read_metadata(path) for path in (tmp_path / "t").glob("*.parquet")]
    assert {
        segment.row_group(0).column(5).compression
        for segment in segments
        if segment.num_rows
    } == {"GZIP"}


def test_publish_captures_handles_thousands_of_small_files(spark, tmp_path):
    folder, file_count = tmp_path / "captures", 8000
    folder.mkdir()
    for i in range(file_count):
        (folder / f"{i}.pcap").write_bytes(wire.pcap([(i, WEB_FRAME)]))
    report = publish_captures(
        CaptureFolder(spark, str(folder)), FolderTopic(spark, str(tmp_path / "topic"))
    )
    assert report == CaptureReport(
        frames=file_count, rejected_frames=0, damaged_files=0
    )


def test_file_stream_publishes_each_file_once_up_to_limit_regardless_of_age(
    spark, tmp_path, runner
):
    folder = tmp_path / "captures 100%"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    folder.mkdir()
    published_counts = []
    for i in range(3):
        path = folder / f"{i} %20.pcap"
        path.write_bytes(wire.pcap([(i, WEB_FRAME)] * 2))
        os.utime(path, ((utc_time("12:00") - timedelta(days=8 * i)).timestamp(),) * 2)
        runner.wait(
            start_publishing_frames(
                CaptureFolder(spark, str(folder)).stream_frames(),
                topic,
                runner,
                limit=5,
            )
        )
        published_counts.append(
            topic.read().select("kafka_partition", "kafka_offset").distinct().count()
        )
    assert published_counts == [2, 4, 5]


def test_file_stream_reads_capture_exceeding_binary_file_max_length(
    spark, tmp_path, runner
):
    folder = tmp_path / "captures"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    folder.mkdir()
    (folder / "large.pcap").write_bytes(wire.pcap([(1, WEB_FRAME)] * 100))
    with scoped_conf(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        runner.wait(
            start_publishing_frames(
                CaptureFolder(spark, str(folder)).stream_frames(), topic, runner
            )
        )
    assert topic.read().count() == 100


def test_store_folder_derives_s3_options_from_session_config_and_hides_secrets():
    # Dummy credentials for the test.
    s3a_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.taps.access.key": "own",
        "fs.s3a.secret.key": "hunter2",
    }
    folder = StoreFolder("s3a://taps/today", s3a_conf)
    assert folder.s3_options() == {"access_key": "own", "secret_key": "hunter2"}
    assert "hunter2" not in repr(folder)


def test_capture_archive_to_top_flows_end_to_end(spark):
    data_dir = get_data_dir("sf0.01")
    frames = [
        (file["file_id"], frame_number, from_epoch_micros(ts), *rest)
        for file in pq.read_table(f"{data_dir}/capture_files.parquet").to_pylist()
        for frame_number, (ts, *rest) in enumerate(read(file["content"])[0], 1)
    ]
    assert_rows(captures.scan_capture_files(spark, data_dir), frames)

    packets = [
        (ts, length, dissect(link_type, data))
        for _, _, ts, length, link_type, data in frames
    ]
    packets = [packet for packet in packets if packet[2] is not None]
    assert_rows(
        captures.capture_files_to_topic(spark, data_dir),
        [to_wire_record(*packet) for packet in packets],
    )

    byte_counts, packet_counts = Counter(), Counter()
    for ts, length, fields in packets:
        if ts >= utc_time("11:30"):
            flow = (
                fields.get("src_ip"),
                fields.get("dst_ip"),
                SERVICE_PORTS.get(fields.get("dst_port"), "Other"),
            )
            byte_counts[flow] += length
            packet_counts[flow] += 1
    top_flows = sorted(
        byte_counts,
        key=lambda flow: (-byte_counts[flow], *(part or "~" for part in flow)),
    )[:20]
    expected = [(*flow, byte_counts[flow], packet_counts[flow]) for flow in top_flows]
    assert (
        collect_rows(captures.capture_files_to_top_flows(spark, data_dir)) == expected
    )
