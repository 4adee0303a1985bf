"""Publish the standard reports as permanent SQL views that analysts can query by name.

The views return the same rows as the functions in :mod:`wirefold.operators.reports` and
:mod:`wirefold.operators.anomalies`. The logic is duplicated because a catalog can only store a view as SQL text.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from wirefold.functions.times import DAY, HOUR, WEEK, as_utc
from wirefold.operators.anomalies import Z_SCORE_THRESHOLD
from wirefold.session import scoped_conf
from wirefold.storage.tables import Database

# Views that depend only on per-minute flow stats. A warehouse has only these; the catalog database has all of VIEWS.
STATS_VIEWS = (
    "top_talkers_by_volume",
    "service_distribution",
    "traffic_anomalies",
    "realtime_metrics",
)
VIEWS = (*STATS_VIEWS, "protocol_distribution")


def _view_definitions(
    raw_table: str, stats_table: str, now: datetime | None
) -> dict[str, str]:
    now_sql = "now()" if now is None else f"TIMESTAMP '{as_utc(now).isoformat()}'"

    def lookback_sql(
        period: timedelta, table: str = stats_table, time_column: str = "window_start"
    ) -> str:
        since = f"{now_sql} - INTERVAL '{period // HOUR}' HOUR"
        # The cast applies the session time zone to the TIMESTAMP_NTZ columns of warehouse tables.
        source_sql = f"FROM {table} |> SET {time_column} = timestamp({time_column})"
        return f"({source_sql} |> WHERE {time_column} >= {since} AND event_date >= to_date({since}))"

    return {
        "top_talkers_by_volume": f"""
            FROM {lookback_sql(WEEK)}
            |> AGGREGATE sum(total_bytes) AS total_bytes, sum(packet_count) AS total_packets
               GROUP BY src_ip, dst_ip, service, date_trunc('HOUR', window_start) AS hour
            |> ORDER BY total_bytes DESC""",
        "service_distribution": f"""
            FROM {lookback_sql(DAY)}
            |> AGGREGATE sum(packet_count) AS packet_count, sum(total_bytes) AS total_bytes
               GROUP BY service, date_trunc('HOUR', window_start) AS hour
            |> ORDER BY hour DESC, total_bytes DESC""",
        "traffic_anomalies": f"""
            FROM {lookback_sql(DAY)}
            |> WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
            |> EXTEND struct(src_ip, dst_ip) AS pair
            |> JOIN (
                FROM {lookback_sql(WEEK)}
                |> AGGREGATE mean(total_bytes) AS avg_bytes, stddev_samp(total_bytes) AS deviation,
                             min(total_bytes) < max(total_bytes) AS varies
                   GROUP BY src_ip, dst_ip
                |> WHERE varies
                |> SELECT struct(src_ip, dst_ip) AS pair, avg_bytes, deviation
               ) USING (pair)
            |> SELECT window_start, src_ip, dst_ip, service, total_bytes, avg_bytes,
                      try_divide(total_bytes - avg_bytes, deviation) AS z_score
            |> WHERE abs(z_score) > {Z_SCORE_THRESHOLD}
            |> ORDER BY z_score DESC""",
        "realtime_metrics": f"""
            FROM {lookback_sql(HOUR)}
            |> AGGREGATE count(DISTINCT src_ip) AS unique_sources, count(DISTINCT dst_ip) AS unique_destinations,
                         sum(packet_count) AS total_packets, sum(total_bytes) AS total_bytes,
                         mean(avg_packet_size) AS avg_packet_size
               GROUP BY date_trunc('MINUTE', window_start) AS minute
            |> ORDER BY minute DESC""",
        "protocol_distribution": f"""
            FROM {lookback_sql(HOUR, raw_table, "packet_timestamp")}
            |> AGGREGATE count(*) AS connection_count, sum(length) AS total_bytes GROUP BY transport, service
            |> ORDER BY total_bytes DESC""",
    }


def create_views(
    database: Database,
    view_names: Sequence[str],
    stats_table: str,
    now: datetime | None,
) -> None:
    """Create or replace the given views. They reference tables by name, so they work with any table format."""
    definitions = _view_definitions(
        database.qualified(database.raw_table), database.qualified(stats_table), now
    )
    # A view captures the session time zone at creation and ignores the time zone of the querying session.
    with scoped_conf(database.spark, {"spark.sql.session.timeZone": "UTC"}):
        for name in view_names:
            database.spark.sql(
                f"CREATE OR REPLACE VIEW {database.qualified(name)} AS {definitions[name]}"
            )


def publish_views(database: Database, now: datetime | None = None) -> list[str]:
    """Create both source tables if needed, create or replace the views, and return the view names.

    Lookback windows are relative to query time unless ``now`` provides a fixed reference time.
    """
    database.raw_packets()
    database.traffic_stats()
    create_views(database, VIEWS, database.stats_table, now)
    return list(VIEWS)
