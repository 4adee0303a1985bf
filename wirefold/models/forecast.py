"""Forecast each service's hourly packet count from its daily seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.times import (
    DAY,
    HOUR,
    WEEK,
    as_utc,
    floor_div,
    timestamp_or_now,
    to_micros,
)
from wirefold.operators.columns import (
    alias_columns,
    explode_structs,
    named_struct,
    sum_or_zero,
)

_HOURS_PER_DAY = DAY // HOUR


def forecast_day(stats: DataFrame, day_start: datetime) -> DataFrame:
    """Return the forecast and actual packet counts of each known service for the 24 hours from ``day_start``.

    An hour's forecast is the median of the same hour on all previous days since the service first appeared. Unlike the
    mean, the median is robust to outliers such as floods or bulk uploads. Idle hours and days count as 0, but gaps are
    capped at one week. Otherwise a single clock reset to 1970 would add enough zeros to outweigh all real traffic.
    """
    start = F.unix_micros(timestamp_or_now(day_start))
    hour = F.col("hour")
    day = F.col("day")
    next_active_day = F.lead(day, 1, 0).over(Window.partitionBy("service").orderBy(day))
    idle_days = F.greatest(
        F.least(next_active_day - day - 1, F.lit(WEEK // DAY)), F.lit(0)
    )
    active_days = (
        stats.filter(F.col("window_start") < as_utc(day_start) + DAY)
        .groupBy(
            "service",
            floor_div(F.unix_micros("window_start") - start, to_micros(HOUR)).alias(
                "hour"
            ),
        )
        .agg(F.sum("packet_count").alias("packets"))
        .groupBy("service", floor_div(hour, _HOURS_PER_DAY).alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "packets"))).alias(
                "loads"
            )
        )
        .withColumn("idle_days", idle_days)
    )
    load = F.zeroifnull(F.try_element_at("loads", day * _HOURS_PER_DAY + hour))
    weighted_loads = explode_structs(
        named_struct(load=load, days=(day < 0).cast("long")),
        named_struct(load=F.lit(0), days="idle_days"),
    )
    aggregates = alias_columns(
        actual_packets=sum_or_zero(F.when(day == 0, F.col("load"))),
        median=F.percentile("load", 0.5, F.col("days")),
    )
    return (
        active_days.withColumn(
            "hour",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_HOURS_PER_DAY - 1))),
        )
        .select(
            "service",
            day,
            F.timestamp_micros(start + hour * to_micros(HOUR)).alias("hour_start"),
            weighted_loads,
        )
        .groupBy("service", "hour_start")
        .agg(*aggregates)
        .dropna(subset="median")
        .withColumn("forecast_packets", F.greatest("median", F.lit(0.0)))
        .drop("median")
    )
