"""Order-dependent operations on groups of any size: ranks, percentiles, gaps and as-of joins.

A window over a whole group runs in a single task. These operators first split each group into buckets of
bounded size, and return the same results as the plain window would.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.times import floor_div, to_micros
from wirefold.operators.columns import alias_columns, explode_structs, named_struct

# For durations in microseconds, the bin width per pass is about three days, then 65 milliseconds, then exact.
_RADIX_SHIFTS = (38, 16, 0)
# Gaps are computed within time buckets of about two seconds.
_GAP_SLOT_BITS = 21


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For small ``n`` Spark applies the group limit before the shuffle. For larger ``n`` it does not, so the limit
    is first applied here within each input partition.
    """

    def limit_per_group(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_share", F.spark_partition_id()), *keys, "_share"
        ).drop("_share", rank_col)
    return limit_per_group(df, *keys)


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column for each entry of ``percentiles``.

    ``histogram`` has one row per group and distinct integer ``value``, with its ``count``. It is read three
    times. This is radix selection: each pass finds the bin containing the target rank and refines only that
    bin. For durations in microseconds, no window partition exceeds about four million rows.
    """
    value = F.col("value")
    rank = F.col("rank")
    count = F.col("count")
    target_percentiles = explode_structs(
        *(
            named_struct(percent=F.lit(percent))
            for percent in sorted(set(percentiles.values()))
        )
    )
    selected_bins = None
    for parent_shift, shift in pairwise((None, *_RADIX_SHIFTS)):
        bins = histogram.select(
            *keys, F.shiftright(value, shift).alias("value"), "count"
        )
        if shift:
            bins = bins.groupBy(*keys, "value").agg(F.sum(count).alias("count"))
        if selected_bins is None:
            with_group_size = bins.withColumn(
                "size", F.sum(count).over(Window.partitionBy(*keys))
            ).select("*", target_percentiles)
            candidate_bins = with_group_size.withColumn(
                "rank", floor_div(F.col("size") * F.col("percent") + 99, 100)
            )
            group_keys = [*keys]
        else:
            group_keys = [*keys, "parent"]
            child_bins = bins.withColumn(
                "parent", F.shiftright(value, parent_shift - shift)
            )
            candidate_bins = child_bins.join(
                selected_bins.withColumnRenamed("value", "parent"), group_keys
            )
        value_window = Window.partitionBy(*group_keys, "percent").orderBy(value)
        preceding_count = (
            F.sum(count).over(
                value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - count
        )
        selected_bins = candidate_bins.withColumn(
            "rank", rank - preceding_count
        ).filter(rank.between(1, count))
        selected_bins = selected_bins.select(*keys, "percent", "rank", "value")
    percentile_aggs = {
        name: F.max(F.when(F.col("percent") == percent, value))
        for name, percent in percentiles.items()
    }
    return selected_bins.groupBy(*keys).agg(*alias_columns(**percentile_aggs))


def with_gaps(timestamps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gap``, the time since the group's previous row, given distinct timestamps ``at`` in microseconds.

    Gaps are computed within short time buckets. The group-level window processes only one row per bucket.
    """
    event_time = F.col("at")
    bucketed = timestamps.withColumn("slot", F.shiftright(event_time, _GAP_SLOT_BITS))
    intra_bucket_gaps = bucketed.withColumn(
        "gap",
        event_time
        - F.lag(event_time).over(Window.partitionBy(*keys, "slot").orderBy(event_time)),
    )
    cross_bucket_gaps = (
        bucketed.groupBy(*keys, "slot")
        .agg(*alias_columns(at=F.min(event_time), last=F.max(event_time)))
        .withColumn(
            "gap",
            event_time
            - F.lag("last").over(Window.partitionBy(*keys).orderBy(event_time)),
        )
    )
    columns = [*keys, "at", "gap"]
    return (
        intra_bucket_gaps.filter(F.col("gap").isNotNull())
        .select(*columns)
        .union(cross_bucket_gaps.select(*columns))
    )


def join_first_replies(
    events: DataFrame, keys: Sequence[str], timeout: timedelta
) -> DataFrame:
    """Match each distinct request to the first reply within ``timeout`` (a forward as-of join).

    ``events`` has the keys, ``at`` in microseconds, and an integer ``reply`` that is null for requests. Ties
    between simultaneous replies resolve to the minimum. The result has one row per request, with ``reply`` and
    ``wait`` in microseconds, both null if the request timed out.

    There is no pairwise join. Requests and replies are sorted together in buckets as long as the timeout, each of which
    also gets the next bucket's replies. A window partition has at most one row per microsecond across two buckets.
    """
    timeout_us = to_micros(timeout)
    bucket_width = max(timeout_us, 1)
    event_time, reply = F.col("at"), F.col("reply")
    deduplicated = events.groupBy(*keys, "at").agg(
        *alias_columns(is_request=F.bool_or(reply.isNull()), reply=F.min(reply))
    )

    event_bucket = floor_div(event_time, bucket_width)
    first_bucket = event_bucket - reply.isNotNull().cast("int")
    lookahead_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy(event_time.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_reply_cols = {
        "wait": F.last(F.when(reply.isNotNull(), event_time), ignorenulls=True).over(
            lookahead_window
        )
        - event_time,
        "reply": F.last(reply, ignorenulls=True).over(lookahead_window),
    }
    within_timeout = F.col("wait") <= timeout_us
    return (
        deduplicated.withColumn(
            "slot", F.explode(F.sequence(first_bucket, event_bucket))
        )
        .withColumns(next_reply_cols)
        .filter(F.col("is_request") & (F.col("slot") == event_bucket))
        .select(
            *keys,
            "at",
            *alias_columns(
                reply=F.when(within_timeout, reply),
                wait=F.when(within_timeout, F.col("wait")),
            ),
        )
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    /,
    **values: Column,
) -> DataFrame:
    """Add each value's running maximum per group, including the current row. ``order_by`` columns must be non-null.

    ``block`` must be non-decreasing in that order. Each block is sorted separately, after a seed row with the maxima
    of all earlier blocks, so the group-level window processes only one row per block. ``df`` is read twice.
    """
    with_blocks = df.withColumns({**values, "_block": block, "_is_own": F.lit(True)})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*(F.max(name).alias(name) for name in values))
        .withColumns({name: F.max(name).over(preceding_window) for name in values})
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: F.max(name).over(running_window) for name in values})
        .filter("_is_own")
        .drop("_block", "_is_own")
    )
