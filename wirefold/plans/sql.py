"""DuckDB SQL fragments shared across queries. They assume the session time zone is UTC."""

from wirefold.plans import SNAPSHOT_TIME

NOW = f"TIMESTAMPTZ '{SNAPSHOT_TIME.isoformat()}'"

PACKET_FIELDS = """length, src_ip, dst_ip, protocol, ttl, src_port, dst_port, tcp_flags, transport,
    dns_query, http_host, http_method"""

SERVICE = """CASE dst_port WHEN 21 THEN 'FTP' WHEN 22 THEN 'SSH' WHEN 25 THEN 'SMTP' WHEN 53 THEN 'DNS'
    WHEN 80 THEN 'HTTP' WHEN 443 THEN 'HTTPS' WHEN 3306 THEN 'MySQL' WHEN 5432 THEN 'PostgreSQL'
    ELSE 'Other' END"""

LABELS = f"""coalesce(src_ip LIKE '10.%' OR src_ip LIKE '192.168.%', false) AS is_outbound,
    CASE WHEN length < 100 THEN 'small' WHEN length < 1000 THEN 'medium' ELSE 'large' END AS packet_size_category,
    CASE WHEN src_ip LIKE '10.%' THEN 'A' WHEN src_ip LIKE '172.%' THEN 'B'
         WHEN src_ip LIKE '192.168.%' THEN 'C' ELSE 'Public' END AS src_ip_class,
    {SERVICE} AS service"""

FLAG_BITS = "(CASE WHEN regexp_full_match(tcp_flags, '0x[0-9a-fA-F]{1,8}') THEN tcp_flags::BIGINT ELSE 0 END)"


def address_number(expr: str) -> str:
    """Build SQL that converts an IPv4 address to an integer, or null if it is invalid."""
    octet = "(0|[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
    value = " + ".join(
        f"TRY_CAST(split_part({expr}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}"
        for i in range(4)
    )
    return f"(CASE WHEN regexp_full_match({expr}, '({octet}[.]){{3}}{octet}') THEN {value} END)"


def address_text(expr: str) -> str:
    """Build SQL that formats an integer IPv4 address in dotted-decimal notation."""
    return (
        "("
        + " || '.' || ".join(
            f"(({expr}) // {256**power} % 256)" for power in (3, 2, 1, 0)
        )
        + ")"
    )


def dns_name(expr: str) -> str:
    """Build SQL that normalizes a DNS name: trim spaces, strip one trailing dot and lowercase ASCII letters."""
    return _normalize_name(f"trim({expr}, ' ')")


def host_name(expr: str) -> str:
    """Build SQL that normalizes a host name like :func:`dns_name` and also strips any port."""
    return _normalize_name(f"regexp_replace(trim({expr}, ' '), ':[0-9]+$', '')")


def _normalize_name(expr: str) -> str:
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(regexp_replace({expr}, '[.]$', ''), '{alphabet.upper()}', '{alphabet}')"


def _json_int(key: str) -> str:
    is_integer = f"json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{key}' AS INTEGER) END AS {key}"


def _json_text(key: str) -> str:
    return f"doc ->> '$.{key}' AS {key}"


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.]\d+)?(Z|[+-]\d\d(:?\d\d)?)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


RECORDS = f"""(
    SELECT *, {", ".join(map(_json_int, ("length", "ttl", "src_port", "dst_port")))},
        {", ".join(map(_json_text, ("timestamp", "capture_timestamp", "src_ip", "dst_ip", "protocol")))},
        {", ".join(map(_json_text, ("tcp_flags", "transport", "dns_query", "http_host", "http_method")))}
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
        FROM (SELECT *, try(decode(message_value)) AS body FROM packet_messages)))"""

MESSAGE_PACKETS = f"""(
    SELECT * REPLACE ({_parse_timestamp("capture_timestamp")} AS capture_timestamp),
        {_parse_timestamp('"timestamp"')} AS packet_timestamp, {LABELS}
    FROM {RECORDS})"""

LABELLED_PACKETS = f"(SELECT *, {LABELS} FROM packets)"


def flow_minutes(packets: str) -> str:
    """Build a subquery that aggregates labelled packets into one-minute windows per flow."""
    return f"""(
        SELECT date_trunc('minute', packet_timestamp) AS window_start,
            date_trunc('minute', packet_timestamp) + INTERVAL 1 MINUTE AS window_end, src_ip, dst_ip, service,
            count(*) AS packet_count, sum(length)::BIGINT AS total_bytes, avg(length) AS avg_packet_size,
            max(length) AS max_packet_size, min(length) AS min_packet_size
        FROM {packets} WHERE packet_timestamp IS NOT NULL GROUP BY ALL)"""


def closed_flow_minutes(packets: str) -> str:
    """Build a subquery for the flow-minutes finalized by the watermark after one micro-batch of labelled packets."""
    watermark = f"(SELECT max(packet_timestamp) - INTERVAL 5 MINUTE FROM {packets})"
    return f"(FROM {flow_minutes(packets)} WHERE window_end <= {watermark})"


def anomalies(flow_stats: str, period: str) -> str:
    """Build a query for flow-minutes in ``period`` over three standard deviations from their pair's seven-day mean."""
    return f"""
        SELECT window_start, src_ip, dst_ip, service, total_bytes, avg(total_bytes) OVER pair AS avg_bytes,
            (total_bytes - avg(total_bytes) OVER pair) / nullif(stddev_samp(total_bytes) OVER pair, 0) AS z_score
        FROM {flow_stats}
        WHERE window_start >= {NOW} - INTERVAL 168 HOUR AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
        WINDOW pair AS (PARTITION BY src_ip, dst_ip)
        QUALIFY abs(z_score) > 3 AND window_start >= {NOW} - INTERVAL {period}"""


def top_flows(flow_stats: str) -> str:
    """Build a query for the top 20 flows by total bytes in the last hour."""
    return f"""
        FROM (FROM {flow_stats} WHERE window_start >= {NOW} - INTERVAL 1 HOUR)
        SELECT src_ip, dst_ip, service, sum(total_bytes)::BIGINT AS total_traffic,
            sum(packet_count)::BIGINT AS total_packets
        GROUP BY ALL ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 3 LIMIT 20"""


def minute_metrics(flow_stats: str) -> str:
    """Build a query for per-minute dashboard metrics."""
    return f"""
        FROM {flow_stats}
        SELECT time_bucket(INTERVAL 1 MINUTE, window_start) AS minute,
            count(DISTINCT src_ip) AS unique_sources,
            count(DISTINCT dst_ip) AS unique_destinations,
            sum(packet_count)::BIGINT AS total_packets, sum(total_bytes)::BIGINT AS total_bytes,
            avg(avg_packet_size) AS avg_packet_size
        GROUP BY ALL"""
