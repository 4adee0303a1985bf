"""Ingestion monitoring: sensor gaps, partition load, consumer lag, delivery delay, late data and reconciliation."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    floor_time,
    timestamp_or_now,
    to_micros,
    add_duration,
    time_bucket_index,
)
from wirefold.operators.columns import all_not_null, alias_columns, sum_or_zero
from wirefold.operators.joins import (
    broadcast_if_small,
    checkpoint_with_size,
    prepare_lookup_table,
)
from wirefold.operators.ordering import exact_percentiles
from wirefold.operators.rollup import ALLOWED_LATENESS
from wirefold.operators.wire import decode_packets
from wirefold.session import checkpoint

BATCH_INTERVAL = timedelta(seconds=10)
_CONSUMER_PARTITION_KEYS = ("consumer_group", "kafka_partition")


def find_sensor_gaps(
    frames: DataFrame, now: datetime | None = None, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a sensor's frames, or between its last frame and ``now``.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last timestamps are shuffled.
    """
    buckets = frames.groupBy("sensor", time_bucket_index("frame_time", max_gap)).agg(
        *alias_columns(first=F.min("frame_time"), silent_from=F.max("frame_time"))
    )
    next_frame_time = F.lead("first").over(
        Window.partitionBy("sensor").orderBy("first")
    )
    gap_us = F.unix_micros(
        F.coalesce("silent_until", timestamp_or_now(now))
    ) - F.unix_micros("silent_from")
    return (
        buckets.select("sensor", "silent_from", next_frame_time.alias("silent_until"))
        .filter(gap_us > to_micros(max_gap))
        .withColumn("silent_seconds", gap_us / to_micros(SECOND))
    )


def partition_load(
    messages: DataFrame, batch_interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Compute message count, bytes, peak batch size and load relative to the mean, per arrival hour and partition."""
    metrics = alias_columns(
        message_count=F.sum("messages"),
        total_bytes=sum_or_zero("bytes"),
        peak_per_batch=F.max("messages"),
    )
    hour = floor_time("kafka_timestamp", HOUR)
    batch = time_bucket_index("kafka_timestamp", batch_interval)
    avg_message_count = F.avg("message_count").over(Window.partitionBy("arrival_hour"))
    return (
        messages.groupBy(hour.alias("arrival_hour"), "kafka_partition", batch)
        .agg(
            *alias_columns(
                messages=F.count("*"), bytes=F.sum(F.octet_length("message_value"))
            )
        )
        .groupBy("arrival_hour", "kafka_partition")
        .agg(*metrics)
        .withColumn("imbalance", F.col("message_count") / avg_message_count)
    )


def _get_consumer_offsets(blocks: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the latest committed offset (null if none) and the log end offset per consumer group and partition."""
    latest_commits = commits.groupBy(*_CONSUMER_PARTITION_KEYS).agg(
        F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias(
            "committed_offset"
        )
    )
    end_offsets = blocks.groupBy("kafka_partition").agg(
        (F.max("last_offset") + 1).alias("log_end_offset")
    )
    # The collected list stays small: one entry per partition, regardless of log size.
    end_offset_list = end_offsets.agg(
        F.collect_list(F.struct("kafka_partition", "log_end_offset"))
    ).scalar()
    groups = (
        commits.select("consumer_group")
        .distinct()
        .withColumn("layout", end_offset_list)
    )
    return groups.select("consumer_group", F.inline("layout")).join(
        latest_commits, list(_CONSUMER_PARTITION_KEYS), "left"
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, block_bits: int = 16
) -> DataFrame:
    """Compute the lag, pending message count and oldest pending timestamp per consumer group and partition.

    The log is aggregated into blocks of ``2 ** block_bits`` offsets. Full blocks after a committed offset use a
    running sum, and only the block containing that offset is counted message by message.
    """
    offset = F.col("kafka_offset")
    committed_offset = F.col("committed_offset")
    log = messages.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        F.shiftright(offset, block_bits).alias("block"),
    )
    backlog_aggs = {
        "pending_messages": F.count("*"),
        "oldest_pending": F.min("kafka_timestamp"),
    }
    blocks = checkpoint(
        log.groupBy("kafka_partition", "block").agg(
            *alias_columns(**backlog_aggs, last_offset=F.max(offset))
        )
    )
    consumer_offsets, consumer_offsets_bytes = checkpoint_with_size(
        _get_consumer_offsets(blocks, commits).withColumn(
            "block", F.shiftright(committed_offset, block_bits)
        )
    )

    # In descending block order, a consumer's row sorts before its own block, or last if it has no committed offset.
    reverse_window = (
        Window.partitionBy("kafka_partition")
        .orderBy(F.desc_nulls_last("block"), F.col("consumer_group").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    merge_aggs = {
        "pending_messages": F.sum("pending_messages"),
        "oldest_pending": F.min("oldest_pending"),
    }
    full_block_backlog = (
        consumer_offsets.unionByName(blocks, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(reverse_window) for name, agg in merge_aggs.items()}
        )
        .filter(all_not_null("consumer_group"))
    )
    partial_block_backlog = (
        log.join(
            broadcast_if_small(consumer_offsets, consumer_offsets_bytes),
            ["kafka_partition", "block"],
        )
        .filter(offset >= committed_offset)
        .withColumns(
            {"pending_messages": F.lit(1), "oldest_pending": F.col("kafka_timestamp")}
        )
    )
    lag = (F.col("log_end_offset") - committed_offset).alias("lag")
    return (
        full_block_backlog.unionByName(partial_block_backlog, allowMissingColumns=True)
        .groupBy(*_CONSUMER_PARTITION_KEYS, "log_end_offset", "committed_offset", lag)
        .agg(*alias_columns(**merge_aggs))
        .fillna({"pending_messages": 0})
    )


def delivery_delay(
    packets: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Summarise the delay from event time to Kafka per arrival hour, with exact percentiles in microseconds."""
    delay, count = F.col("value"), F.col("count")
    histogram = checkpoint(
        packets.groupBy(
            floor_time("kafka_timestamp", HOUR).alias("arrival_hour"),
            (
                F.unix_micros("kafka_timestamp") - F.unix_micros("packet_timestamp")
            ).alias("value"),
        ).count()
    )
    counts = {
        "packet_count": F.sum(count),
        "untimed_count": sum_or_zero(F.when(delay.isNull(), count)),
        "ahead_count": sum_or_zero(F.when(delay < 0, count)),
        "late_count": sum_or_zero(F.when(delay > to_micros(lateness), count)),
    }
    percentiles = {"median_us": 50, "p99_us": 99}
    return (
        histogram.groupBy("arrival_hour")
        .agg(*alias_columns(**counts, max_us=F.max(delay)))
        .join(
            exact_percentiles(
                histogram.filter(delay.isNotNull()), ["arrival_hour"], percentiles
            ),
            "arrival_hour",
            "left",
        )
        .select("arrival_hour", *counts, *percentiles, "max_us")
    )


def find_late_messages(
    messages: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    batch_interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Find messages that arrived after their one-minute window closed, assuming fixed-interval micro-batches.

    A batch's watermark derives from a running maximum over all earlier batches. That is computed within each day
    and then carried across days, so the only unpartitioned window processes one row per day.
    """
    arrivals = checkpoint(
        decode_packets(messages, ["timestamp"])
        .filter(all_not_null("packet_timestamp"))
        .withColumn("batch", time_bucket_index("kafka_timestamp", batch_interval))
        .select("kafka_partition", "kafka_offset", "packet_timestamp", "batch")
    )

    def max_prior_event_time(order_col: str, *partition_cols: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(preceding_window)

    batches = (
        arrivals.groupBy("batch")
        .agg(F.max("packet_timestamp").alias("newest"))
        .withColumn("day", floor_div(F.col("batch"), max(DAY // batch_interval, 1)))
    )
    daily_max = batches.groupBy("day").agg(F.max("newest").alias("newest"))
    watermarks = (
        batches.withColumn("same_day", max_prior_event_time("batch", "day"))
        .join(
            daily_max.select("day", max_prior_event_time("day").alias("earlier_days")),
            "day",
        )
        .select(
            "batch",
            add_duration(F.greatest("same_day", "earlier_days"), -lateness).alias(
                "watermark"
            ),
        )
    )
    window_end = add_duration(floor_time("packet_timestamp", MINUTE), MINUTE).alias(
        "window_end"
    )
    return (
        arrivals.join(prepare_lookup_table(watermarks), "batch")
        .select(
            "kafka_partition",
            "kafka_offset",
            "packet_timestamp",
            window_end,
            "watermark",
        )
        .filter(F.col("window_end") <= F.col("watermark"))
    )


def reconcile(
    packets: DataFrame,
    stats: DataFrame,
    get_keys: Callable[[str], Sequence[Column | str]],
) -> DataFrame:
    """Compare row, packet and byte counts between ``raw_packets`` and ``traffic_stats``.

    ``get_keys`` maps the name of a table's timestamp column to the grouping columns. The two tables differ by
    packets that have no event time, arrived too late, or fall in windows that are still open.
    """
    raw_totals = packets.groupBy(*get_keys("packet_timestamp")).agg(
        *alias_columns(raw_rows=F.count("*"), raw_bytes=F.sum("length"))
    )
    stats_totals = stats.groupBy(*get_keys("window_start")).agg(
        *alias_columns(
            stats_rows=F.count("*"),
            stats_packets=F.sum("packet_count"),
            stats_bytes=F.sum("total_bytes"),
        )
    )
    metric_cols = (
        "raw_rows",
        "raw_bytes",
        "stats_rows",
        "stats_packets",
        "stats_bytes",
    )
    return (
        raw_totals.unionByName(stats_totals, allowMissingColumns=True)
        .groupBy(*(name for name in raw_totals.columns if name not in metric_cols))
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
    )
