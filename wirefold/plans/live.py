"""Streaming analytics: each plan runs a job over the stored traffic and returns its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wirefold.plans import SNAPSHOT_TIME, sql
from wirefold.schemas import FLOW_FIELDS
from wirefold.sources.datasets import read_table, stream_table
from wirefold.streaming import alerts, dashboards, flows
from wirefold.streaming.ingest import decode_and_label_packets
from wirefold.workspace import Workspace


def _stream_topic_packets(
    ws: Workspace, data_dir: str, *extra_fields: str
) -> DataFrame:
    return decode_and_label_packets(
        stream_table(ws, data_dir, "packet_messages"), (*FLOW_FIELDS, *extra_fields)
    )


def stream_realtime_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update per-minute dashboard metrics directly from the topic, without waiting for windows to close.

    Metrics are exact, and late packets update their window regardless of how late they arrive.
    """
    ws = Workspace(spark, work_dir)
    packets = _stream_topic_packets(ws, data_dir)
    ws.runner.wait(dashboards.start_minute_metrics(packets, ws.database, ws.runner))
    return ws.database.read("minute_metrics")


STREAM_REALTIME_METRICS_SQL = sql.minute_metrics(sql.flow_minutes(sql.MESSAGE_PACKETS))


def approx_realtime_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct hosts per minute, using state that stays bounded during a scan or flood.

    Host counts have a relative error of about 1%. Packet and byte counts are exact.
    """
    ws = Workspace(spark, work_dir)
    packets = stream_table(ws, data_dir, "packets")
    ws.runner.wait(dashboards.start_estimated_metrics(packets, ws.database, ws.runner))
    return ws.database.read("estimated_metrics")


def stream_host_inventory(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track every observed address with its first-seen and last-seen times and its sent and received traffic.

    Malformed addresses are excluded. Timestamps use arrival time because sensor clocks can be wrong.
    """
    ws = Workspace(spark, work_dir)
    packets = stream_table(ws, data_dir, "packets")
    ws.runner.wait(dashboards.start_host_inventory(packets, ws.database, ws.runner))
    return ws.database.read("host_inventory")


STREAM_HOST_INVENTORY_SQL = f"""
    SELECT ip, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
        count(*) FILTER (sent) AS packets_sent, coalesce(sum(length) FILTER (sent), 0)::BIGINT AS bytes_sent,
        count(*) FILTER (NOT sent) AS packets_received,
        coalesce(sum(length) FILTER (NOT sent), 0)::BIGINT AS bytes_received
    FROM (SELECT *, unnest([src_ip, dst_ip]) AS ip, unnest([true, false]) AS sent FROM packets)
    WHERE {sql.address_number("ip")} IS NOT NULL GROUP BY ip"""


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each of today's flow-minutes that deviates from the baseline fixed at midnight.

    The baseline covers the week before midnight. It excludes today's traffic, so a sustained attack cannot
    shift it and alerts never need to be retracted.
    """
    ws = Workspace(spark, work_dir)
    flow_stream = stream_table(ws, data_dir, "flow_minutes")
    history = read_table(spark, data_dir, "flow_minutes")
    ws.runner.wait(
        alerts.start_anomaly_alerts(flow_stream, history, ws.database, ws.runner, now)
    )
    return ws.database.read("anomaly_alerts")


_MIDNIGHT = f"date_trunc('day', {sql.NOW})"

STREAM_ANOMALY_ALERTS_SQL = f"""
    SELECT window_start, src_ip, dst_ip, service, total_bytes, avg_bytes,
        (total_bytes - avg_bytes) / deviation AS z_score
    FROM flow_minutes JOIN (
        SELECT src_ip, dst_ip, avg(total_bytes) AS avg_bytes, stddev_samp(total_bytes) AS deviation
        FROM flow_minutes WHERE window_start >= {_MIDNIGHT} - INTERVAL 7 DAY AND window_start < {_MIDNIGHT}
        GROUP BY ALL HAVING deviation > 0) USING (src_ip, dst_ip)
    WHERE window_start >= {_MIDNIGHT} AND abs(z_score) > 3"""


def stream_threat_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit one alert per hour, source and destination for packets sent to an address in a threat feed.

    Indicators match only within their validity period. Subsequent packets update the existing alert.
    """
    ws = Workspace(spark, work_dir)
    packets = _stream_topic_packets(ws, data_dir)
    indicators = read_table(spark, data_dir, "threat_indicators")
    ws.runner.wait(
        alerts.start_threat_alerts(packets, indicators, ws.database, ws.runner)
    )
    return ws.database.read("threat_alerts")


STREAM_THREAT_ALERTS_SQL = f"""
    WITH hits AS (
        SELECT kafka_partition, kafka_offset, packet_timestamp AS t, src_ip, dst_ip, length,
            max(confidence) AS confidence
        FROM {sql.MESSAGE_PACKETS} JOIN threat_indicators ON dst_ip = trim(indicator_text, ' ')
        WHERE kind = 'ip' AND dst_ip <> '' AND t IS NOT NULL
            AND coalesce(t >= valid_from, true) AND coalesce(t < valid_until, true)
        GROUP BY ALL)
    SELECT date_trunc('hour', t) AS hour_start, src_ip, dst_ip, count(*) AS packet_count,
        coalesce(sum(length), 0)::BIGINT AS total_bytes, min(t) AS first_seen, max(confidence) AS max_confidence
    FROM hits GROUP BY ALL"""


def stream_syn_floods(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect hosts that received at least 50 SYNs within a minute and answered fewer than half with a SYN-ACK.

    Windows slide every 30 seconds, so a burst that spans a minute boundary is still detected.
    """
    ws = Workspace(spark, work_dir)
    packets = stream_table(ws, data_dir, "packets")
    ws.runner.wait(alerts.start_flood_alerts(packets, ws.database, ws.runner))
    return ws.database.read("syn_floods")


STREAM_SYN_FLOODS_SQL = f"""
    WITH segments AS (
        SELECT *, {sql.FLAG_BITS} & 18 AS bits,
            time_bucket(INTERVAL 30 SECOND, packet_timestamp) - to_seconds(unnest([0, 30])) AS window_start
        FROM packets
        WHERE transport = 'TCP' AND packet_timestamp IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL)
    SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
        CASE bits WHEN 2 THEN dst_ip ELSE src_ip END AS target_ip,
        count(*) FILTER (bits = 2) AS syn_count, count(*) FILTER (bits = 18) AS synack_count
    FROM segments GROUP BY ALL HAVING syn_count >= 50 AND syn_count > 2 * synack_count"""


def stream_dns_response_times(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure the response time of each DNS query, to identify slow resolvers and lost queries.

    The response is the first UDP packet with the same query name and reversed endpoints within five seconds.
    ``response_us`` is null for unmatched queries. Duplicate packets are counted once.
    """
    ws = Workspace(spark, work_dir)
    packets = stream_table(ws, data_dir, "packets")
    ws.runner.wait(flows.start_dns_pairing(packets, ws.database, ws.runner))
    return ws.database.read("dns_lookups")


STREAM_DNS_RESPONSE_TIMES_SQL = f"""
    WITH datagrams AS (
        SELECT DISTINCT packet_timestamp AS t, src_ip, src_port, dst_ip, dst_port, {sql.dns_name("dns_query")} AS name
        FROM packets
        WHERE transport = 'UDP' AND t IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
            AND src_port IS NOT NULL AND dst_port IS NOT NULL AND dns_query IS NOT NULL)
    SELECT q.t AS asked_at, q.src_ip AS client_ip, q.src_port AS client_port, q.dst_ip AS resolver_ip, q.name,
        min(epoch_us(r.t) - epoch_us(q.t)) AS response_us
    FROM datagrams q LEFT JOIN datagrams r
        ON r.name = q.name AND r.src_ip = q.dst_ip AND r.src_port = q.dst_port AND r.dst_ip = q.src_ip
        AND r.dst_port = q.src_port AND r.t BETWEEN q.t AND q.t + INTERVAL 5 SECOND
    WHERE q.dst_port = 53 GROUP BY ALL"""


def stream_flow_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize the topic into unidirectional flow records, each exported once after the flow goes idle.

    As in a router's flow export, an inactivity gap of over a minute ends a record. It is written after a further
    five-minute watermark delay to allow for late packets.
    """
    ws = Workspace(spark, work_dir)
    packets = _stream_topic_packets(ws, data_dir, "transport", "src_port")
    ws.runner.wait(flows.start_flow_export(packets, ws.database, ws.runner))
    return ws.database.read("flow_records")


_ONE_WAY = "transport, src_ip, src_port, dst_ip, dst_port"

# Watermarks have millisecond precision.
STREAM_FLOW_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT {_ONE_WAY}, length, packet_timestamp AS t,
            epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY {_ONE_WAY} ORDER BY t)) AS gap
        FROM {sql.MESSAGE_PACKETS}
        WHERE t IS NOT NULL AND transport IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
            AND src_port IS NOT NULL AND dst_port IS NOT NULL)
    SELECT {_ONE_WAY}, min(t) AS started_at, max(t) AS ended_at, count(*) AS packet_count,
        sum(length)::BIGINT AS total_bytes
    FROM (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY {_ONE_WAY} ORDER BY t) AS n FROM gaps)
    GROUP BY {_ONE_WAY}, n
    HAVING ended_at <= (SELECT date_trunc('millisecond', max(t)) - INTERVAL 6 MINUTE FROM gaps)"""
