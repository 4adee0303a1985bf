"""Rollups of packets into flow-minutes, and of flow-minutes into hourly and daily aggregates.

A flow is keyed by source, destination and service; a flow-minute is one flow's traffic in one UTC minute.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    timestamp_or_now,
    add_duration,
    time_bucket_index,
)
from wirefold.operators.columns import alias_columns
from wirefold.schemas import FLOW_KEYS, FLOW_MINUTE_KEYS, TRAFFIC_STATS

ALLOWED_LATENESS = timedelta(minutes=5)


def flow_minutes(
    packets: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    now: datetime | None = None,
) -> DataFrame:
    """Aggregate labelled packets into ``traffic_stats`` rows. Packets with a null timestamp are dropped.

    In batch mode, late packets are always included. In streaming mode, ``lateness`` is the watermark delay: once the
    watermark passes the end of a minute, that window is emitted, its state is evicted and its late packets are dropped.
    """
    timestamped = packets.filter(F.col("packet_timestamp").isNotNull()).select(
        "packet_timestamp",
        floor_time("packet_timestamp", MINUTE).alias("window_start"),
        *FLOW_KEYS,
        "length",
    )
    group_keys = [F.col(name) for name in FLOW_MINUTE_KEYS]
    if packets.isStreaming:
        # A new stream's watermark starts at the epoch, so pre-epoch timestamps would immediately be treated as late.
        event_time = F.greatest("packet_timestamp", F.timestamp_micros(F.lit(0)))
        timestamped = timestamped.withColumn("event_clock", event_time)
        timestamped = timestamped.withWatermark(
            "event_clock", f"{lateness.total_seconds()} seconds"
        )
        group_keys.append(F.window("event_clock", "1 minute"))
    aggregates = alias_columns(
        packet_count=F.count("*"),
        total_bytes=F.sum("length"),
        avg_packet_size=F.avg("length"),
        max_packet_size=F.max("length"),
        min_packet_size=F.min("length"),
    )
    time_columns = {
        "window_end": add_duration("window_start", MINUTE),
        "processed_at": timestamp_or_now(now),
    }
    return (
        timestamped.groupBy(*group_keys)
        .agg(*aggregates)
        .withColumns(time_columns)
        .select(*TRAFFIC_STATS.fieldNames())
    )


def _aggregate_flows(
    stats: DataFrame, period_start: Column, active_minutes: Column
) -> DataFrame:
    aggregates = alias_columns(
        active_minutes=active_minutes,
        packet_count=F.sum("packet_count"),
        total_bytes=F.sum("total_bytes"),
        bytes_per_packet=F.try_divide(F.sum("total_bytes"), F.sum("packet_count")),
        max_packet_size=F.max("max_packet_size"),
        min_packet_size=F.min("min_packet_size"),
    )
    return stats.groupBy(period_start.alias("period_start"), *FLOW_KEYS).agg(
        *aggregates
    )


def _count_distinct_minutes(time: str) -> Column:
    """Count the distinct minutes among timestamps within one hour, using a bitmask with one bit per minute."""
    minute = F.pmod(time_bucket_index(time, MINUTE), F.lit(HOUR // MINUTE)).cast("int")
    minute_mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), minute))
    return F.zeroifnull(F.bit_count(minute_mask)).cast("long")


def flow_hours(stats: DataFrame, whole_minutes: bool = False) -> DataFrame:
    """Aggregate flow-minutes into one row per flow and UTC hour.

    Set ``whole_minutes`` if every ``window_start`` is aligned to a minute boundary. This allows partial aggregation
    by hour before the shuffle, whereas a distinct count of arbitrary timestamps needs an extra shuffle.
    """
    count_minutes = _count_distinct_minutes if whole_minutes else F.count_distinct
    return _aggregate_flows(
        stats, floor_time("window_start", HOUR), count_minutes("window_start")
    )


def flow_days(hourly_stats: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`flow_hours` into one row per flow and UTC day."""
    return _aggregate_flows(
        hourly_stats, floor_time("period_start", DAY), F.sum("active_minutes")
    )
