"""Watermark-based state eviction for queries in update mode."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.streaming.ingest import is_future_dated


def with_expiry(
    packets: DataFrame, window_start: str, state_ttl: timedelta
) -> DataFrame:
    """Add ``expiry``, a watermarked grouping key that lets Spark evict a window ``state_ttl`` after its start.

    Future-dated packets are still counted but bypass the watermark. If they advanced it, subsequent
    packets with correct timestamps would be dropped as late.
    """
    # A new stream's watermark starts at the epoch, so earlier windows would immediately be dropped as late.
    df = packets.withColumn(
        "expiry", F.greatest(window_start, F.timestamp_seconds(F.lit(1)))
    )
    is_future = F.coalesce(is_future_dated(), F.lit(False))
    watermarked_df = df.filter(~is_future).withWatermark(
        "expiry", f"{state_ttl.total_seconds()} seconds"
    )
    return watermarked_df.unionByName(df.filter(is_future))
