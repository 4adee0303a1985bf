"""Report view definitions for a SQL warehouse, written in standard SQL with JDBC escape syntax for timestamps.

Column aliases are quoted because ``hour`` and ``minute`` are reserved words. Standard SQL ignores trailing spaces
when comparing strings, so a sentinel character is appended to addresses used as grouping and join keys.
"""

from datetime import datetime, timedelta

from wirefold.functions.times import DAY, HOUR, WEEK, as_utc
from wirefold.operators.anomalies import Z_SCORE_THRESHOLD

_EPOCH = "{ts '2000-01-01 00:00:00'}"


def _date_trunc_sql(unit: str) -> str:
    units_since_epoch = f"{{fn TIMESTAMPDIFF(SQL_TSI_{unit}, {_EPOCH}, window_start)}}"
    return f"{{fn TIMESTAMPADD(SQL_TSI_{unit}, CAST({units_since_epoch} AS INTEGER), {_EPOCH})}}"


def _select_clause(**columns: str) -> str:
    return "SELECT " + ", ".join(
        f'{expr} AS "{alias}"' for alias, expr in columns.items()
    )


def view_definitions(stats_table: str, now: datetime | None) -> dict[str, str]:
    """Return the query for each view over ``stats_table``. If ``now`` is None, the warehouse clock must be in UTC."""
    now_sql = (
        "CURRENT_TIMESTAMP"
        if now is None
        else f"{{ts '{as_utc(now):%Y-%m-%d %H:%M:%S.%f}'}}"
    )

    def lookback_sql(period: timedelta) -> str:
        return f"""(
            SELECT s.*, src_ip || '|' AS src_key, dst_ip || '|' AS dst_key,
                {_date_trunc_sql("HOUR")} AS hour_start, {_date_trunc_sql("MINUTE")} AS minute_start
            FROM {stats_table} s WHERE window_start >= {{fn TIMESTAMPADD(SQL_TSI_HOUR, -{period // HOUR}, {now_sql})}}) r"""

    flow_keys = {name: name for name in ("src_ip", "dst_ip", "service")}
    sum_packets = "SUM(packet_count)"
    sum_bytes = "SUM(total_bytes)"
    bytes_double = "CAST(total_bytes AS DOUBLE PRECISION)"
    z_score = "(total_bytes - avg_bytes) / deviation"
    talkers_select = _select_clause(
        **flow_keys, hour="hour_start", total_bytes=sum_bytes, total_packets=sum_packets
    )
    services_select = _select_clause(
        service="service",
        hour="hour_start",
        packet_count=sum_packets,
        total_bytes=sum_bytes,
    )
    anomalies_select = _select_clause(
        window_start="window_start",
        **flow_keys,
        total_bytes="total_bytes",
        avg_bytes="avg_bytes",
        z_score=z_score,
    )
    metrics_select = _select_clause(
        minute="minute_start",
        unique_sources="COUNT(DISTINCT src_key)",
        unique_destinations="MAX(destinations)",
        total_packets=sum_packets,
        total_bytes=sum_bytes,
        avg_packet_size="AVG(avg_packet_size)",
    )
    return {
        "top_talkers_by_volume": f"""
            {talkers_select} FROM {lookback_sql(WEEK)} GROUP BY src_key, dst_key, src_ip, dst_ip, service, hour_start""",
        "service_distribution": f"{services_select} FROM {lookback_sql(DAY)} GROUP BY service, hour_start",
        "traffic_anomalies": f"""
            {anomalies_select} FROM {lookback_sql(DAY)} JOIN (
                SELECT src_key, dst_key, AVG({bytes_double}) AS avg_bytes, STDDEV_SAMP({bytes_double}) AS deviation,
                    MIN(total_bytes) AS least_bytes, MAX(total_bytes) AS most_bytes
                FROM {lookback_sql(WEEK)} GROUP BY src_key, dst_key
            ) b ON r.src_key = b.src_key AND r.dst_key = b.dst_key
            WHERE least_bytes < most_bytes AND ABS(total_bytes - avg_bytes) > {Z_SCORE_THRESHOLD} * deviation""",
        # Not every database supports multiple COUNT(DISTINCT) aggregates in one query.
        "realtime_metrics": f"""
            {metrics_select} FROM {lookback_sql(HOUR)} JOIN (
                SELECT minute_start AS counted_minute, COUNT(DISTINCT dst_key) AS destinations
                FROM {lookback_sql(HOUR)} GROUP BY minute_start
            ) d ON minute_start = counted_minute
            GROUP BY minute_start""",
    }
