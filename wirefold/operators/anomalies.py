"""Detect per-minute traffic outliers against each address pair's baseline, and previously unseen pairs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.times import (
    DAY,
    WEEK,
    floor_div,
    timestamp_or_now,
    to_micros,
    add_duration,
)
from wirefold.operators.columns import all_not_null, alias_columns
from wirefold.operators.filters import filter_lookback
from wirefold.operators.joins import join_summary
from wirefold.schemas import FLOW_MINUTE_KEYS, PAIR_KEYS
from wirefold.session import checkpoint

Z_SCORE_THRESHOLD = 3.0
_PERIODS_PER_BUCKET = 4


def pair_baselines(stats: DataFrame) -> DataFrame:
    """Compute each address pair's mean and sample standard deviation of bytes per flow-minute, across services."""
    sample_count = F.count("total_bytes")
    # Merging partial aggregates can give a nonzero stddev for constant values due to floating-point error.
    is_constant = (sample_count > 1) & (F.min("total_bytes") == F.max("total_bytes"))
    stddev = F.when(is_constant, 0.0).otherwise(F.stddev_samp("total_bytes"))
    agg_exprs = alias_columns(
        sample_count=sample_count, avg_bytes=F.avg("total_bytes"), stddev_bytes=stddev
    )
    return stats.groupBy(*PAIR_KEYS).agg(*agg_exprs)


def find_outliers(
    stats: DataFrame,
    baselines: DataFrame,
    limit: float = Z_SCORE_THRESHOLD,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Return the flow-minutes whose absolute z-score against their pair's baseline exceeds ``limit``.

    ``also_by`` lists additional keys for the join with ``baselines``.
    """
    valid_baselines = baselines.filter(
        all_not_null(*PAIR_KEYS) & (F.col("stddev_bytes") > 0)
    )
    candidates = stats.filter(all_not_null(*PAIR_KEYS, "total_bytes")).select(
        *FLOW_MINUTE_KEYS, "total_bytes", *also_by
    )
    z_score = F.try_divide(
        F.col("total_bytes") - F.col("avg_bytes"), F.col("stddev_bytes")
    )
    return (
        join_summary(candidates, valid_baselines, [*PAIR_KEYS, *also_by])
        .select(*FLOW_MINUTE_KEYS, "total_bytes", "avg_bytes", z_score.alias("z_score"))
        .filter(F.abs("z_score") > limit)
    )


def traffic_anomalies(
    stats: DataFrame,
    now: datetime | None = None,
    period: timedelta = DAY,
    history: timedelta = WEEK,
    limit: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Return outliers in the last ``period`` against a baseline of the last ``history``, by descending z-score.

    The baseline includes the row being scored, so with a limit of 3 a pair needs at least 11 rows.
    """
    baselines = pair_baselines(filter_lookback(stats, "window_start", history, now))
    return find_outliers(
        filter_lookback(stats, "window_start", period, now), baselines, limit
    ).orderBy(F.desc("z_score"))


def _with_trailing_sums(minute_totals: DataFrame, history: timedelta) -> DataFrame:
    """Add the count, sum and sum of squares of each pair's bytes in the ``history`` before each minute.

    Each aggregate is the difference of two cumulative sums. This takes one pass, whereas a sliding frame would
    re-aggregate a week of rows for every row. The sums are integers, so the differences are exact. To bound the
    window partition size, rows are bucketed by time and the preceding history is replicated into each bucket.
    """
    history_us = to_micros(history)
    bucket_us = to_micros(history * _PERIODS_PER_BUCKET)
    timestamp_us = F.col("at")
    bucketed = minute_totals.withColumn("at", F.unix_micros("window_start")).withColumn(
        "stretch",
        F.explode(
            F.sequence(
                floor_div(timestamp_us, bucket_us),
                floor_div(timestamp_us + history_us, bucket_us),
            )
        ),
    )
    window_spec = Window.partitionBy(*PAIR_KEYS, "stretch").orderBy("at")

    def trailing_sum(value: Column) -> Column:
        preceding_sum, expired_sum = (
            F.coalesce(
                F.sum(value).over(
                    window_spec.rangeBetween(Window.unboundedPreceding, frame_end)
                ),
                F.lit(0),
            )
            for frame_end in (-1, -history_us - 1)
        )
        return preceding_sum - expired_sum

    total_bytes = F.col("total_bytes")
    squared_bytes = total_bytes.cast("decimal(19,0)") * total_bytes
    sums = {
        "history_count": trailing_sum(F.lit(1)),
        "total": trailing_sum(total_bytes),
        "squares": trailing_sum(squared_bytes),
    }
    return bucketed.withColumns(sums).filter(
        F.col("stretch") == floor_div(timestamp_us, bucket_us)
    )


def trailing_anomalies(
    stats: DataFrame,
    history: timedelta = WEEK,
    min_history: int = 10,
    limit: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Backtest outlier detection by scoring each pair's per-minute bytes against preceding minutes only."""
    minute_totals = (
        stats.filter(all_not_null(*PAIR_KEYS, "total_bytes"))
        .groupBy("window_start", *PAIR_KEYS)
        .agg(F.sum("total_bytes").alias("total_bytes"))
    )
    count = F.col("history_count")
    total = F.col("total").cast("decimal(19,0)")
    variance_numerator = (count * F.col("squares") - total * total).cast("double")
    stddev = F.sqrt(F.try_divide(variance_numerator, count * (count - 1)))
    diff_from_mean = F.try_divide(
        (F.col("total_bytes").cast("decimal(19,0)") * count - total).cast("double"),
        count,
    )
    score_cols = alias_columns(
        avg_bytes=F.try_divide(total.cast("double"), count),
        z_score=F.try_divide(diff_from_mean, stddev),
    )
    return (
        _with_trailing_sums(minute_totals, history)
        .filter(count >= min_history)
        .select("window_start", *PAIR_KEYS, "total_bytes", "history_count", *score_cols)
        .filter(F.abs("z_score") > limit)
    )


def find_new_pairs(
    stats: DataFrame, now: datetime | None = None, period: timedelta = DAY
) -> DataFrame:
    """Return address pairs first seen in the last ``period``, flagging whether each host is also new."""
    agg_exprs = alias_columns(
        first_seen=F.min("window_start"),
        total_packets=F.sum("packet_count"),
        total_bytes=F.sum("total_bytes"),
    )
    pairs = checkpoint(
        stats.filter(all_not_null(*PAIR_KEYS)).groupBy(*PAIR_KEYS).agg(*agg_exprs)
    )
    is_new = F.col("first_seen") >= add_duration(timestamp_or_now(now), -period)
    known_hosts = (
        pairs.filter(~is_new)
        .select(F.explode(F.array(*PAIR_KEYS)).alias("ip"))
        .distinct()
    )

    result = pairs.filter(is_new)
    for ip_col, flag_col in (("src_ip", "new_source"), ("dst_ip", "new_destination")):
        host_flags = known_hosts.select(
            F.col("ip").alias(ip_col), F.lit(False).alias(flag_col)
        )
        result = join_summary(result, host_flags, [ip_col], "left").fillna(
            {flag_col: True}
        )
    return result
