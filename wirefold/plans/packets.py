"""Batch plans for stored packets: labelling, filtering, rollup, republishing, masking and connection analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirefold.operators import connections, packets
from wirefold.operators.filters import in_subnet, tcp_ports
from wirefold.operators.rollup import flow_minutes
from wirefold.operators.wire import encode_records
from wirefold.plans import sql
from wirefold.sources.datasets import read_table
from wirefold.sources.topics import FolderTopic
from wirefold.storage.tables import by_date
from wirefold.workspace import Workspace

MASK_SECRET_SETTING = "spark.wirefold.mask.secret"


def _write_and_read_table(
    ws: Workspace, name: str, rows: DataFrame, rebalance: bool = True
) -> DataFrame:
    ws.database.table(name, rows.schema, by_date("packet_timestamp")).replace(
        rows, rebalance=rebalance
    )
    return ws.database.read(name)


def label_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each packet with its direction, size category, source address class and service.

    Labels are never null. The service depends only on the destination port, so replies are 'Other'. Address labels
    use a string prefix match on the source address. The rules are in :mod:`wirefold.functions.labels`.
    """
    return packets.label_packets(read_table(spark, data_dir, "packets"))


LABEL_PACKETS_SQL = f"SELECT * FROM {sql.LABELLED_PACKETS}"


def rollup_flow_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all packets into flow-minutes in a single batch, so none are dropped as late data.

    Returns one row per minute, source, destination and service. Packets without an event time are excluded; those
    with a null length are counted but do not contribute to the size statistics.
    """
    return flow_minutes(label_packets(spark, data_dir)).drop("processed_at")


ROLLUP_FLOW_MINUTES_SQL = f"SELECT * FROM {sql.flow_minutes(sql.LABELLED_PACKETS)}"


def filter_web_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TCP packets to or from port 80 or 443.

    This applies the default capture filter to stored packets. It includes replies and excludes UDP on those ports.
    """
    return read_table(spark, data_dir, "packets").filter(tcp_ports())


FILTER_WEB_PORTS_SQL = """
    SELECT * FROM packets WHERE transport = 'TCP' AND (src_port IN (80, 443) OR dst_port IN (80, 443))"""


def filter_source_subnet(
    spark: SparkSession, data_dir: str, block: str = "192.168.1.0/24"
) -> DataFrame:
    """Return packets whose source address is in the given CIDR block.

    Addresses are compared numerically. Malformed and IPv6 sources never match.
    """
    return read_table(spark, data_dir, "packets").filter(in_subnet(block))


FILTER_SOURCE_SUBNET_SQL = f"""
    SELECT * FROM packets WHERE {sql.address_number("src_ip")} // 256 = (192 * 256 + 168) * 256 + 1"""


def encode_wire_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the stored packets to a topic, and return their wire records.

    This lets a new consumer backfill history that the live topic no longer retains. Each record decodes to
    the original packet.
    """
    encoded = encode_records(read_table(spark, data_dir, "packets"))
    topic = FolderTopic(spark, Workspace(spark, work_dir).new_path("topic"))
    topic.publish(encoded.select(F.col("message_value").alias("value")))
    return encoded.select(
        "packet_timestamp", "kafka_timestamp", "field_count", "message_value"
    )


def mask_packets(
    spark: SparkSession,
    data_dir: str,
    secret: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write a shareable copy of the packets, with addresses pseudonymized and requested names redacted.

    Pseudonyms are deterministic, so flows can still be traced. The key is ``secret``, falling back to
    the session's ``spark.wirefold.mask.secret``. There is no default.
    """
    secret = secret or spark.conf.get(MASK_SECRET_SETTING, None)
    if not secret:
        raise ValueError(
            f"Masking needs a key: pass a secret or set {MASK_SECRET_SETTING}"
        )
    masked = packets.mask_packets(
        read_table(spark, data_dir, "packets"), secret.encode()
    )
    return _write_and_read_table(
        Workspace(spark, work_dir), "masked_packets", masked, rebalance=False
    )


def dedupe_packets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove duplicate packets caused by resends and replays, and write the result.

    Duplicates may differ only in ``kafka_timestamp`` and ``capture_timestamp``. The earliest arrival is kept, with
    the number of occurrences in ``copies``.
    """
    deduplicated = packets.remove_copies(read_table(spark, data_dir, "packets"))
    return _write_and_read_table(
        Workspace(spark, work_dir),
        "deduplicated_packets",
        deduplicated,
        rebalance=False,
    )


DEDUPE_PACKETS_SQL = f"""
    SELECT *, CASE WHEN packet_timestamp IS NULL THEN 1 ELSE count(*) OVER same END AS copies FROM packets
    WINDOW same AS (PARTITION BY packet_timestamp, {sql.PACKET_FIELDS})
    QUALIFY packet_timestamp IS NULL
        OR row_number() OVER (same ORDER BY kafka_timestamp, capture_timestamp NULLS LAST) = 1"""


def sample_flows(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    work_dir: str | None = None,
) -> DataFrame:
    """Sample ``fraction`` of the connections, write all their packets, and return totals per sampled connection.

    Sampling individual packets would leave connections incomplete. Instead, both directions of a connection are
    kept or dropped together, deterministically across runs.
    """
    sample = connections.sample_connections(
        read_table(spark, data_dir, "packets"), fraction
    )
    return connections.connection_totals(
        _write_and_read_table(Workspace(spark, work_dir), "sampled_packets", sample)
    )


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bidirectional sessions with per-direction traffic, split on inactivity gaps of over a minute.

    Endpoint ``a`` sorts first by address string and port, and is not necessarily the initiator. TCP flags are
    ignored, so UDP traffic is sessionized too.
    """
    return connections.sessions(read_table(spark, data_dir, "packets"))


_COMPLETE_PACKETS = """(
    FROM packets WHERE packet_timestamp IS NOT NULL AND transport IS NOT NULL AND src_ip IS NOT NULL
        AND dst_ip IS NOT NULL AND src_port IS NOT NULL AND dst_port IS NOT NULL)"""

CONNECTION_SESSIONS_SQL = f"""
    WITH ends AS (
        SELECT transport, packet_timestamp AS t, length, {{ip: src_ip, port: src_port}} AS s,
            least(s, {{ip: dst_ip, port: dst_port}}) AS a, greatest(s, {{ip: dst_ip, port: dst_port}}) AS b
        FROM {_COMPLETE_PACKETS}),
    gaps AS (SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY transport, a, b ORDER BY t)) AS gap FROM ends),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY transport, a, b ORDER BY t) AS n FROM gaps)
    SELECT transport, a.ip AS a_ip, a.port AS a_port, b.ip AS b_ip, b.port AS b_port,
        min(t) AS started_at, max(t) AS ended_at,
        count(*) FILTER (s = a) AS packets_ab, coalesce(sum(length) FILTER (s = a), 0)::BIGINT AS bytes_ab,
        count(*) FILTER (s <> a) AS packets_ba, coalesce(sum(length) FILTER (s <> a), 0)::BIGINT AS bytes_ba
    FROM numbered GROUP BY transport, a, b, n"""


def tcp_handshake_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report TCP handshake outcomes and latency per server address and port.

    Each SYN is an attempt. It is accepted or refused by the first SYN-ACK or RST reply within three seconds,
    and is otherwise unanswered. Duplicate packets are counted once.
    """
    return connections.handshake_health(read_table(spark, data_dir, "packets"))


TCP_HANDSHAKE_HEALTH_SQL = f"""
    WITH segments AS (
        SELECT epoch_us(packet_timestamp) AS t, src_ip, src_port, dst_ip, dst_port, {sql.FLAG_BITS} AS bits
        FROM {_COMPLETE_PACKETS} WHERE transport = 'TCP'),
    outcomes AS (
        SELECT a.*, min(r.t - a.t) AS wait, first(r.bits & 4 = 4 ORDER BY r.t, r.bits & 4 DESC) AS is_refused
        FROM (SELECT DISTINCT * EXCLUDE (bits) FROM segments WHERE bits & 18 = 2) a
        LEFT JOIN (FROM segments WHERE bits & 4 = 4 OR bits & 18 = 18) r
            ON r.src_ip = a.dst_ip AND r.src_port = a.dst_port AND r.dst_ip = a.src_ip
            AND r.dst_port = a.src_port AND r.t BETWEEN a.t AND a.t + 3000000
        GROUP BY ALL)
    SELECT dst_ip, dst_port, count(*) AS attempts, count(*) FILTER (NOT is_refused) AS accepted,
        count(*) FILTER (is_refused) AS refused, count(*) FILTER (wait IS NULL) AS unanswered,
        avg(wait) FILTER (NOT is_refused) / 1000 AS mean_accept_ms
    FROM outcomes GROUP BY ALL"""
