"""Reports over stored flow-minutes and packets: top flows, service distribution, usage and anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wirefold.functions.times import HOUR, WEEK
from wirefold.operators import anomalies, reports, usage
from wirefold.operators.filters import filter_lookback
from wirefold.operators.packets import label_packets
from wirefold.plans import SNAPSHOT_TIME, sql
from wirefold.sources.datasets import read_table


def _recent_flow_minutes_sql(hours: int) -> str:
    return (
        f"(FROM flow_minutes WHERE window_start >= {sql.NOW} - INTERVAL {hours} HOUR)"
    )


def top_traffic_sources(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 20 flows by total bytes in the last hour.

    A flow is keyed by source, destination and service. Ties are broken by ascending key for deterministic results.
    """
    return reports.top_flows(read_table(spark, data_dir, "flow_minutes"), now)


TOP_TRAFFIC_SOURCES_SQL = sql.top_flows("flow_minutes")


def top_talkers_by_volume(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate bytes and packets per flow and hour over the last week, sorted by volume descending.

    No row limit is applied. The lookback filter runs before hourly bucketing, so the oldest hour can be partial.
    """
    return reports.top_talkers(read_table(spark, data_dir, "flow_minutes"), now)


TOP_TALKERS_BY_VOLUME_SQL = f"""
    FROM {_recent_flow_minutes_sql(168)}
    SELECT src_ip, dst_ip, service, time_bucket(INTERVAL 1 HOUR, window_start) AS hour,
        sum(total_bytes)::BIGINT AS total_bytes, sum(packet_count)::BIGINT AS total_packets
    GROUP BY ALL"""


def service_distribution(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate packets and bytes per service and hour over the last day.

    Rows are sorted by hour, then by volume, both descending. Hours without traffic are omitted.
    """
    return reports.service_distribution(
        read_table(spark, data_dir, "flow_minutes"), now
    )


SERVICE_DISTRIBUTION_SQL = f"""
    FROM {_recent_flow_minutes_sql(24)}
    SELECT service, time_bucket(INTERVAL 1 HOUR, window_start) AS hour,
        sum(packet_count)::BIGINT AS packet_count, sum(total_bytes)::BIGINT AS total_bytes
    GROUP BY ALL"""


def service_totals(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the flow-minute count and total bytes per service over the last day.

    ``connection_count`` counts flow-minutes as an inexpensive proxy for connections.
    """
    return reports.service_totals(read_table(spark, data_dir, "flow_minutes"), now)


SERVICE_TOTALS_SQL = f"""
    FROM {_recent_flow_minutes_sql(24)}
    SELECT service, count(*) AS connection_count, sum(total_bytes)::BIGINT AS total_bytes GROUP BY ALL"""


def realtime_metrics(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute distinct hosts, packets, bytes and mean packet size for each minute of the last hour.

    Host counts are exact. ``avg_packet_size`` is averaged over flows, so one bulk transfer cannot dominate it.
    """
    return reports.realtime_metrics(read_table(spark, data_dir, "flow_minutes"), now)


REALTIME_METRICS_SQL = sql.minute_metrics(_recent_flow_minutes_sql(1))


def protocol_distribution(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate packets and bytes per transport and service over the last hour.

    Reads the packets table because flow-minutes have no transport column. ``connection_count`` counts packets.
    """
    return reports.protocol_distribution(
        label_packets(read_table(spark, data_dir, "packets")), now
    )


PROTOCOL_DISTRIBUTION_SQL = f"""
    FROM (FROM {sql.LABELLED_PACKETS} WHERE packet_timestamp >= {sql.NOW} - INTERVAL 1 HOUR)
    SELECT transport, service, count(*) AS connection_count, sum(length)::BIGINT AS total_bytes GROUP BY ALL"""


def pair_baseline(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each address pair's mean and standard deviation of bytes per flow-minute over the last week.

    Pairs are directional and include all services. Idle minutes are not zero-filled.
    """
    flow_minutes = read_table(spark, data_dir, "flow_minutes")
    return anomalies.pair_baselines(
        filter_lookback(flow_minutes, "window_start", WEEK, now)
    )


PAIR_BASELINE_SQL = f"""
    FROM {_recent_flow_minutes_sql(168)}
    SELECT src_ip, dst_ip, count(total_bytes) AS sample_count, avg(total_bytes) AS avg_bytes,
        stddev_samp(total_bytes) AS stddev_bytes
    GROUP BY ALL"""


def traffic_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last day's flow-minutes that are over three standard deviations from their pair's weekly mean.

    Rows are sorted by z-score descending. Pairs with zero variance or fewer than 11 rows are never flagged.
    """
    return anomalies.traffic_anomalies(read_table(spark, data_dir, "flow_minutes"), now)


TRAFFIC_ANOMALIES_SQL = sql.anomalies("flow_minutes", "24 HOUR")


def recent_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last hour's anomalies for on-call triage, scored against the weekly baseline."""
    return anomalies.traffic_anomalies(
        read_table(spark, data_dir, "flow_minutes"), now, period=HOUR
    )


RECENT_ANOMALIES_SQL = sql.anomalies("flow_minutes", "1 HOUR")


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest anomaly detection over all history, scoring each minute against only the preceding week.

    Shows which alerts would have fired at the time. Bytes are summed across services per pair and minute, and a
    minute is scored only if its trailing window has at least ten samples.
    """
    return anomalies.trailing_anomalies(read_table(spark, data_dir, "flow_minutes"))


TRAILING_ANOMALIES_SQL = """
    WITH minutes AS (
        SELECT window_start, src_ip, dst_ip, sum(total_bytes)::BIGINT AS total_bytes FROM flow_minutes
        WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND total_bytes IS NOT NULL GROUP BY ALL)
    SELECT *, count(*) OVER history AS history_count, avg(total_bytes) OVER history AS avg_bytes,
        (total_bytes - avg(total_bytes) OVER history) / stddev_samp(total_bytes) OVER history AS z_score
    FROM minutes
    WINDOW history AS (
        PARTITION BY src_ip, dst_ip ORDER BY epoch_us(window_start)
        RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
    QUALIFY history_count >= 10 AND min(total_bytes) OVER history < max(total_bytes) OVER history
        AND abs(z_score) > 3"""


def new_address_pairs(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return address pairs first seen in the last day, which have too little history to be scored.

    ``new_source`` and ``new_destination`` flag addresses not previously seen as either source or destination.
    """
    return anomalies.find_new_pairs(read_table(spark, data_dir, "flow_minutes"), now)


NEW_ADDRESS_PAIRS_SQL = f"""
    WITH flows AS (FROM flow_minutes WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL),
    known AS (SELECT unnest([src_ip, dst_ip]) FROM flows WHERE window_start < {sql.NOW} - INTERVAL 24 HOUR)
    SELECT src_ip, dst_ip, min(window_start) AS first_seen, sum(packet_count)::BIGINT AS total_packets,
        sum(total_bytes)::BIGINT AS total_bytes,
        src_ip NOT IN (FROM known) AS new_source, dst_ip NOT IN (FROM known) AS new_destination
    FROM flows GROUP BY src_ip, dst_ip HAVING first_seen >= {sql.NOW} - INTERVAL 24 HOUR"""


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic in each direction between /24 subnets, to help verify network segmentation.

    ``subnet_a`` is the numerically lower subnet. Intra-subnet traffic is counted in the ``a`` to ``b`` direction.
    """
    return usage.subnet_matrix(read_table(spark, data_dir, "flow_minutes"))


SUBNET_TRAFFIC_MATRIX_SQL = f"""
    WITH flows AS (
        SELECT *, {sql.address_number("src_ip")} // 256 * 256 AS s, {sql.address_number("dst_ip")} // 256 * 256 AS d
        FROM flow_minutes)
    SELECT {sql.address_text("least(s, d)")} || '/24' AS subnet_a,
        {sql.address_text("greatest(s, d)")} || '/24' AS subnet_b,
        coalesce(sum(packet_count) FILTER (s <= d), 0)::BIGINT AS packets_ab,
        coalesce(sum(total_bytes) FILTER (s <= d), 0)::BIGINT AS bytes_ab,
        coalesce(sum(packet_count) FILTER (s > d), 0)::BIGINT AS packets_ba,
        coalesce(sum(total_bytes) FILTER (s > d), 0)::BIGINT AS bytes_ba,
        count(DISTINCT service) AS service_count
    FROM flows WHERE s IS NOT NULL AND d IS NOT NULL GROUP BY ALL"""


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: hosts and prefixes that each send at least 1% of all packets.

    To avoid double counting, hosts are evaluated first, then /24, /16 and /8 prefixes on their ``residual_packets``.
    A prefix is reported only if it meets the threshold without its nested heavy hitters, as in a distributed flood.
    """
    return usage.find_heavy_hitter_prefixes(read_table(spark, data_dir, "packets"))


def _assign_heavy_prefix_sql(hosts: str, length: int) -> str:
    residual = (
        f"sum(n) FILTER (claimed IS NULL) OVER (PARTITION BY ip >> {32 - length})"
    )
    assigned_length = f"coalesce(claimed, CASE WHEN 100 * {residual} >= sum(n) OVER () THEN {length} END)"
    return f"(SELECT ip, n, {assigned_length} AS claimed FROM {hosts})"


HEAVY_PREFIXES_SQL = f"""
    WITH hosts AS (
        SELECT {sql.address_number("src_ip")} AS ip, count(*) AS n, NULL::INTEGER AS claimed
        FROM packets WHERE ip IS NOT NULL GROUP BY ip),
    reported AS (
        SELECT (ip >> (32 - claimed)) << (32 - claimed) AS network, claimed AS prefix_length, sum(n) AS residual
        FROM {_assign_heavy_prefix_sql(_assign_heavy_prefix_sql(_assign_heavy_prefix_sql(_assign_heavy_prefix_sql("hosts", 32), 24), 16), 8)}
        WHERE claimed IS NOT NULL GROUP BY ALL)
    SELECT {sql.address_text("network")} || '/' || prefix_length AS prefix, prefix_length,
        residual::BIGINT AS residual_packets, sum(n)::BIGINT AS total_packets
    FROM reported JOIN hosts ON ip >= network AND ip < network + (1::BIGINT << (32 - prefix_length))
    GROUP BY ALL"""


def top_requested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten DNS names and top ten HTTP hosts by request count for each day.

    Names are lowercased and stripped of any port and trailing dot. DNS responses are excluded.
    """
    return usage.top_names(read_table(spark, data_dir, "packets"))


TOP_REQUESTED_NAMES_SQL = f"""
    WITH requests AS (
        SELECT packet_timestamp, src_ip, 'dns' AS kind, {sql.host_name("dns_query")} AS name
        FROM packets WHERE dst_port = 53
        UNION ALL SELECT packet_timestamp, src_ip, 'http', {sql.host_name("http_host")} FROM packets),
    counted AS (
        SELECT packet_timestamp::DATE AS event_date, kind, name, count(*) AS request_count,
            count(DISTINCT src_ip) AS client_count
        FROM requests WHERE packet_timestamp IS NOT NULL AND name <> '' GROUP BY ALL)
    SELECT event_date, kind,
        row_number() OVER (PARTITION BY event_date, kind ORDER BY request_count DESC, name)::INTEGER AS place,
        name, request_count, client_count
    FROM counted QUALIFY place <= 10"""


def bandwidth_percentile(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each service's mean, 95th-percentile and peak bit rate over the last week, for capacity planning.

    As in IP transit billing, rates are computed over five-minute intervals, and idle intervals are zero-filled.
    """
    return usage.summarize_bandwidth(read_table(spark, data_dir, "flow_minutes"), now)


BANDWIDTH_PERCENTILE_SQL = f"""
    WITH week AS (FROM {_recent_flow_minutes_sql(168)} WHERE window_start < {sql.NOW}),
    intervals AS (
        SELECT service, {sql.NOW} - to_minutes(5 * unnest(range(1, 2017))) AS start
        FROM (SELECT DISTINCT service FROM week)),
    rates AS (
        SELECT i.service, start, coalesce(sum(total_bytes), 0) * 8 / 300 AS rate
        FROM intervals i
        LEFT JOIN week w ON w.service = i.service AND time_bucket(INTERVAL 5 MINUTE, window_start) = start
        GROUP BY ALL)
    SELECT service, avg(rate) AS mean_bps, list(rate ORDER BY rate)[1916] AS p95_bps, max(rate) AS peak_bps,
        first(start ORDER BY rate DESC, start) AS peak_start
    FROM rates GROUP BY service"""
