"""Standard reports over stored flow-minutes and packets.

Each report covers a lookback period from ``now``, which defaults to the current time. The lookback filter is applied
before grouping, so the oldest hour can be partial. Rows timestamped after ``now`` are included.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.functions.times import DAY, HOUR, MINUTE, WEEK, floor_time
from wirefold.operators.columns import alias_columns
from wirefold.operators.filters import filter_lookback
from wirefold.schemas import FLOW_KEYS


def top_talkers(
    stats: DataFrame, now: datetime | None = None, period: timedelta = WEEK
) -> DataFrame:
    """Return hourly byte and packet totals per flow, sorted by bytes descending."""
    return (
        filter_lookback(stats, "window_start", period, now)
        .groupBy(*FLOW_KEYS, floor_time("window_start", HOUR).alias("hour"))
        .agg(
            *alias_columns(
                total_bytes=F.sum("total_bytes"), total_packets=F.sum("packet_count")
            )
        )
        .orderBy(F.desc("total_bytes"))
    )


def top_flows(
    stats: DataFrame,
    now: datetime | None = None,
    period: timedelta = HOUR,
    count: int = 20,
) -> DataFrame:
    """Return the top ``count`` flows by bytes. Ties are broken by ascending flow key for a deterministic result."""
    return (
        filter_lookback(stats, "window_start", period, now)
        .groupBy(*FLOW_KEYS)
        .agg(
            *alias_columns(
                total_traffic=F.sum("total_bytes"), total_packets=F.sum("packet_count")
            )
        )
        .orderBy(F.desc("total_traffic"), *map(F.asc_nulls_last, FLOW_KEYS))
        .limit(count)
    )


def service_distribution(
    stats: DataFrame, now: datetime | None = None, period: timedelta = DAY
) -> DataFrame:
    """Return hourly packet and byte totals per service, sorted by hour and then bytes, both descending."""
    return (
        filter_lookback(stats, "window_start", period, now)
        .groupBy("service", floor_time("window_start", HOUR).alias("hour"))
        .agg(
            *alias_columns(
                packet_count=F.sum("packet_count"), total_bytes=F.sum("total_bytes")
            )
        )
        .orderBy(F.desc("hour"), F.desc("total_bytes"))
    )


def service_totals(
    stats: DataFrame, now: datetime | None = None, period: timedelta = DAY
) -> DataFrame:
    """Return total bytes per service in descending order. ``connection_count`` counts flow-minutes."""
    return (
        filter_lookback(stats, "window_start", period, now)
        .groupBy("service")
        .agg(
            *alias_columns(
                connection_count=F.count("*"), total_bytes=F.sum("total_bytes")
            )
        )
        .orderBy(F.desc("total_bytes"))
    )


def minute_metrics(stats: DataFrame) -> DataFrame:
    """Count distinct hosts, packets and bytes per minute. ``avg_packet_size`` is an unweighted mean across flows."""
    aggregates = alias_columns(
        unique_sources=F.count_distinct("src_ip"),
        unique_destinations=F.count_distinct("dst_ip"),
        total_packets=F.sum("packet_count"),
        total_bytes=F.sum("total_bytes"),
        avg_packet_size=F.avg("avg_packet_size"),
    )
    return stats.groupBy(floor_time("window_start", MINUTE).alias("minute")).agg(
        *aggregates
    )


def realtime_metrics(
    stats: DataFrame, now: datetime | None = None, period: timedelta = HOUR
) -> DataFrame:
    """Return :func:`minute_metrics` over the lookback period for the dashboard, newest first."""
    return minute_metrics(filter_lookback(stats, "window_start", period, now)).orderBy(
        F.desc("minute")
    )


def protocol_distribution(
    packets: DataFrame, now: datetime | None = None, period: timedelta = HOUR
) -> DataFrame:
    """Sum the bytes of labelled packets per transport and service. ``connection_count`` counts packets."""
    return (
        filter_lookback(packets, "packet_timestamp", period, now)
        .groupBy("transport", "service")
        .agg(*alias_columns(connection_count=F.count("*"), total_bytes=F.sum("length")))
        .orderBy(F.desc("total_bytes"))
    )
