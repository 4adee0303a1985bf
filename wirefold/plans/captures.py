"""Plans that parse, publish and analyze packets from capture files and live frames."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wirefold import jobs
from wirefold.operators import conversations, frames, monitoring, tcp
from wirefold.operators.filters import tcp_ports
from wirefold.operators.ordering import top_n_per_group
from wirefold.operators.reassembly import reassemble_requests
from wirefold.operators.wire import decode_records
from wirefold.plans import SNAPSHOT_TIME, sql
from wirefold.schemas import PACKET_FIELDS, PAIR_KEYS
from wirefold.sources.captures import CaptureFolder, audit_archive, read_archive_frames
from wirefold.sources.datasets import read_table, stream_table
from wirefold.sources.topics import FolderTopic
from wirefold.storage.files import written
from wirefold.streaming.producers import (
    count_rejected_frames,
    publish_captures,
    start_publishing_frames,
)
from wirefold.streaming.status import recorded_progress
from wirefold.workspace import Workspace

logger = logging.getLogger(__name__)


def _read_headers(
    spark: SparkSession, data_dir: str, table: str = "frames"
) -> DataFrame:
    return frames.extract_headers(read_table(spark, data_dir, table))


def _restore_archive(workspace: Workspace, data_dir: str) -> CaptureFolder:
    captures = CaptureFolder(workspace.spark, workspace.new_path("captures"))
    captures.restore(read_table(workspace.spark, data_dir, "capture_files"))
    return captures


def _read_published_records(topic: FolderTopic) -> DataFrame:
    return decode_records(topic.read()).select("timestamp", *PACKET_FIELDS)


def scan_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the frames of all archived pcap and pcapng files, stopping at the first corruption in each file.

    The format is detected from the file's magic bytes, not its name. Frames are numbered from 1 within each file.
    """
    return read_archive_frames(read_table(spark, data_dir, "capture_files"))


def audit_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archived file, flagging corruption and duplicate uploads.

    ``status`` is 'complete', 'damaged' or 'unreadable'. ``copy_of`` is the first file with identical content;
    loading both would double-count their frames.
    """
    return audit_archive(read_table(spark, data_dir, "capture_files"))


def capture_files_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore the archive to a directory, publish its packets, and read the topic back.

    Each valid frame becomes one message. Counts of corrupt files and dropped frames are logged.
    ``wirefold publish-captures`` runs the same job with a configurable directory, topic and filter.
    """
    workspace = Workspace(spark, work_dir)
    topic = FolderTopic(spark, workspace.new_path("topic"))
    publish_captures(_restore_archive(workspace, data_dir), topic)
    return _read_published_records(topic)


def capture_files_to_top_flows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish capture files to a topic, ingest it into both tables, and return the last hour's top flows.

    The tables remain in the workspace for follow-up queries, so each investigation needs its own workspace.
    """
    workspace = Workspace(spark, work_dir)
    topic = FolderTopic(spark, workspace.new_path("topic"))
    return jobs.investigate(
        _restore_archive(workspace, data_dir), topic, workspace.database, now
    )


def live_frames_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream sensor frames to a topic, filtering for web traffic, and read the topic back.

    Web traffic is TCP from or to port 80 or 443. ``wirefold publish-frames`` runs the same job continuously.
    """
    workspace = Workspace(spark, work_dir)
    topic = FolderTopic(spark, f"{workspace.folder}/topic")
    with recorded_progress(spark) as progress_history:
        query = start_publishing_frames(
            stream_table(workspace, data_dir, "frames"),
            topic,
            workspace.runner,
            keep=tcp_ports(),
        )
        workspace.runner.wait(query)
        count_rejected_frames(query, progress_history)
    return _read_published_records(topic)


def extract_headers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the addresses, ports and flags of each valid frame, and log the number of malformed frames.

    A frame is malformed if a header is truncated or its IPv4 header is invalid. A frame that only lacks a layer
    (for example, ARP has no IP layer) is kept with those fields set to null.
    """
    observation = Observation()
    headers = frames.extract_headers(read_table(spark, data_dir, "frames"), observation)
    fields = (
        "length",
        *PAIR_KEYS,
        "protocol",
        "ttl",
        "src_port",
        "dst_port",
        "tcp_flags",
        "transport",
    )
    output_path = Workspace(spark, work_dir).new_path("headers")
    extracted = written(headers.select("frame_id", "frame_time", *fields), output_path)
    logger.info(
        "Rejected %(rejected_frames)d of %(frames)d frames as damaged", observation.get
    )
    return extracted


def _uint_at_sql(offset: str, count: int) -> str:
    return f"TRY_CAST('0x' || substr(h, 2 * ({offset}) + 1, {2 * count}) AS BIGINT)"


_HEADERS = f"""(
    WITH layers AS (
        SELECT *, hex(frame_bytes) AS h, length(h) // 2 AS size,
            CASE link_type WHEN 1 THEN 14 WHEN 113 THEN 16 END AS link_end,
            link_end + length(regexp_extract(substr(h, 2 * link_end - 3), '^((8100|88A8)....)*')) // 2 AS ip,
            substr(h, 2 * ip - 3, 4) AS ether_type, ether_type = '0800' AS is_v4
        FROM frames),
    carried AS (
        SELECT *, ip + CASE WHEN is_v4 THEN {_uint_at_sql("ip", 1)} % 16 * 4 WHEN ether_type = '86DD' THEN 40 END AS l4,
            CASE CASE WHEN is_v4 AND {_uint_at_sql("ip + 6", 2)} % 8192 = 0 THEN {_uint_at_sql("ip + 9", 1)}
                      WHEN ether_type = '86DD' THEN {_uint_at_sql("ip + 6", 1)} END
                WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP' END AS transport
        FROM layers)
    SELECT sensor, frame_id, frame_time, wire_length AS length,
        CASE WHEN is_v4 THEN {sql.address_text(_uint_at_sql("ip + 12", 4))} END AS src_ip,
        CASE WHEN is_v4 THEN {sql.address_text(_uint_at_sql("ip + 16", 4))} END AS dst_ip,
        CASE WHEN is_v4 THEN {_uint_at_sql("ip + 9", 1)}::VARCHAR END AS protocol,
        CASE WHEN is_v4 THEN {_uint_at_sql("ip + 8", 1)}::INTEGER END AS ttl,
        CASE WHEN transport IS NOT NULL THEN {_uint_at_sql("l4", 2)}::INTEGER END AS src_port,
        CASE WHEN transport IS NOT NULL THEN {_uint_at_sql("l4 + 2", 2)}::INTEGER END AS dst_port,
        CASE WHEN transport = 'TCP' THEN printf('0x%04x', {_uint_at_sql("l4 + 12", 2)} % 4096) END AS tcp_flags, transport
    FROM carried
    WHERE (size < ip OR ether_type IN ('8100', '88A8') OR size < l4
        OR is_v4 AND (size < ip + 20 OR {_uint_at_sql("ip", 1)} // 16 <> 4 OR l4 < ip + 20)
        OR size < l4 + CASE transport WHEN 'TCP' THEN 20 WHEN 'UDP' THEN 8 END) IS NOT TRUE)"""

EXTRACT_HEADERS_SQL = f"SELECT * EXCLUDE (sensor) FROM {_HEADERS}"


def first_packets(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the first ``count`` web packets captured by each sensor.

    The limit applies after the filter. Packets are numbered from 1 per sensor, ordered by time and then frame id.
    """
    web_packets = _read_headers(spark, data_dir).filter(tcp_ports())
    fields = ("frame_id", "frame_time", "length", *PAIR_KEYS, "src_port", "dst_port")
    ranked = top_n_per_group(
        web_packets, ["sensor"], ["frame_time", "frame_id"], count, "packet_no"
    )
    return ranked.select("sensor", "packet_no", *fields)


FIRST_PACKETS_SQL = f"""
    SELECT sensor, row_number() OVER (PARTITION BY sensor ORDER BY frame_time, frame_id)::INTEGER AS packet_no,
        frame_id, frame_time, length, src_ip, dst_ip, src_port, dst_port
    FROM {_HEADERS} WHERE transport = 'TCP' AND (src_port IN (80, 443) OR dst_port IN (80, 443))
    QUALIFY packet_no <= 100"""


def extract_dns_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the question name from each captured DNS query and response.

    Supports UDP and TCP on port 53, over IPv4 and IPv6. Truncated or compressed names are skipped.
    """
    return frames.extract_dns_questions(_read_headers(spark, data_dir)).select(
        "frame_id", "dns_query", "is_response"
    )


def extract_http_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the method and host from each captured HTTP request.

    Requests are detected by their request line, on any port. The host is null unless the entire Host header is in
    the same frame; use :func:`reassemble_tcp_requests` for requests that span frames.
    """
    return frames.http_requests(_read_headers(spark, data_dir)).select(
        "frame_id", "http_method", "http_host"
    )


def filter_tls_server_name(
    spark: SparkSession, data_dir: str, text: str = "example.com"
) -> DataFrame:
    """Return the TLS ClientHellos whose server name (SNI) contains ``text``.

    SNI is sent in plaintext, so it identifies the destination of encrypted traffic. The match is case-sensitive.
    """
    client_hellos = frames.extract_client_hellos(_read_headers(spark, data_dir)).filter(
        F.col("server_name").contains(text)
    )
    return client_hellos.select(
        "frame_id", "frame_time", *PAIR_KEYS, "dst_port", "server_name"
    )


def extract_mqtt_amqp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the topic of each captured MQTT PUBLISH and the version of each AMQP protocol header.

    Only ports 1883 and 5672 are inspected. The results show which devices use message brokers, and on which topics.
    """
    return frames.extract_messaging_events(_read_headers(spark, data_dir)).select(
        "frame_id", "app_protocol", "detail"
    )


def reassemble_tcp_requests(
    spark: SparkSession, data_dir: str, table: str = "frames"
) -> DataFrame:
    """Return each HTTP request and TLS ClientHello with its target host, reassembling those that span frames.

    Each row is the first frame of a request. ``segment_count`` is the number of segments used, and ``is_complete``
    indicates whether the request headers were fully captured. ``table`` may also be ``payload_frames``.
    """
    return reassemble_requests(_read_headers(spark, data_dir, table))


def tcp_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retransmitted, out-of-order and uncaptured data per direction of each IPv4 TCP connection.

    Frequent retransmissions suggest a lossy path, while missing bytes in a connection that continued suggest an
    overloaded sensor. A gap of over five minutes starts a new row, since the endpoints may have been reused.
    """
    return tcp.summarize_retransmissions(
        _read_headers(spark, data_dir, "payload_frames")
    )


def name_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new connection to the name that its client most recently resolved to the destination address.

    This distinguishes sites that share an address. ``status`` flags connections made without a DNS lookup or long
    after the answer expired.
    """
    return conversations.match_connections_to_dns(
        _read_headers(spark, data_dir, "payload_frames")
    )


def passive_dns(spark: SparkSession, data_dir: str, table: str = "frames") -> DataFrame:
    """Build a history of name-to-IPv4 resolutions from captured DNS responses.

    Flows contain only addresses. This history maps an address back to the name a host queried before connecting.
    """
    return conversations.extract_dns_resolutions(_read_headers(spark, data_dir, table))


def http_response_health(
    spark: SparkSession, data_dir: str, table: str = "frames"
) -> DataFrame:
    """Summarize response status and latency per web server for captured HTTP requests.

    Each request is matched to the first final status line returned on its connection within 30 seconds.
    """
    return conversations.summarize_http_health(_read_headers(spark, data_dir, table))


def sensor_silences(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find gaps of over five minutes in which a sensor captured no frames.

    Other reports cannot distinguish a sensor outage from an idle network. ``silent_until`` is null for ongoing gaps.
    """
    return monitoring.find_sensor_gaps(read_table(spark, data_dir, "frames"), now)


SENSOR_SILENCES_SQL = f"""
    SELECT sensor, frame_time AS silent_from,
        lead(frame_time) OVER (PARTITION BY sensor ORDER BY frame_time) AS silent_until,
        (epoch_us(coalesce(silent_until, {sql.NOW})) - epoch_us(frame_time)) / 1e6 AS silent_seconds
    FROM frames QUALIFY silent_seconds > 300"""
