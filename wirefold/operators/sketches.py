"""Approximate aggregations using small mergeable sketches, where exact results would need a counter per value."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.times import utc_date
from wirefold.operators.columns import all_not_null, alias_columns, sum_or_zero
from wirefold.schemas import PAIR_KEYS
from wirefold.session import checkpoint_with_metric, pickle_module_by_value

pickle_module_by_value(__name__)

# 8,192 HyperLogLog registers: at most 8 KB per sketch, for a standard error of about 1.2%.
_REGISTER_BITS = 13


def distinct_sketch(column_name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null strings, hashed first because sketches skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name)), _REGISTER_BITS
    )


def daily_fanout_sketches(stats: DataFrame) -> DataFrame:
    """Build one sketch of distinct ``destinations`` per source and UTC day."""
    by_source_day = stats.filter(all_not_null(*PAIR_KEYS)).groupBy(
        "src_ip", utc_date("window_start").alias("event_date")
    )
    return by_source_day.agg(distinct_sketch("dst_ip").alias("destinations"))


def rolling_fanout(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge daily sketches to estimate each source's distinct destinations over a trailing window of ``days`` days."""
    rolling_window = (
        Window.partitionBy("src_ip")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    metrics = alias_columns(
        active_days=F.count("*").over(rolling_window).cast("int"),
        day_destinations=F.hll_sketch_estimate("destinations"),
        week_destinations=F.hll_sketch_estimate(
            F.hll_union_agg("destinations").over(rolling_window)
        ),
    )
    return sketches.select("src_ip", "event_date", *metrics)


def size_quantiles(packets: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile lengths of labelled packets, per UTC day and service."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "length", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        packets.filter(all_not_null("length"))
        .groupBy(utc_date("packet_timestamp").alias("event_date"), "service")
        .agg(
            *alias_columns(
                packet_count=F.count("*"),
                **{name: estimates[i] for i, name in enumerate(quantiles)}
            )
        )
    )


def _summarize_frequent_pairs(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of one partition, then a sentinel row with null keys that holds its row count."""
    summary, row_count = None, 0
    for batch in batches:
        row_count += batch.num_rows
        batch_table = pa.Table.from_batches([batch])
        merged = (
            batch_table
            if summary is None
            else pa.concat_tables([summary.cast(batch_table.schema), batch_table])
        )
        pair_totals = merged.group_by(list(PAIR_KEYS), use_threads=False).aggregate(
            [("packets", "sum")]
        )
        counts = pair_totals["packets_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = (
            pair_totals.select(PAIR_KEYS)
            .append_column("packets", pa.array(counts))
            .filter(counts > 0)
        )
    if summary is not None:
        yield from summary.to_batches()
        yield pa.RecordBatch.from_pylist([{"packets": row_count}], summary.schema)


def find_heavy_hitter_pairs(packets: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every address pair with at least ``min_share`` of all packets, and none with less than half that share.

    Each task keeps a fixed number of counters and only those are shuffled. The merged counters undercount by less
    than a quarter of ``min_share``, regardless of row order (Agarwal et al., "Mergeable Summaries", 2012).
    """
    pairs = packets.filter(all_not_null(*PAIR_KEYS)).select(
        *PAIR_KEYS, F.lit(1).cast("long").alias("packets")
    )
    summaries = pairs.mapInArrow(
        partial(_summarize_frequent_pairs, math.ceil(4 / min_share)),
        pairs.schema.toNullable(),
    )
    estimate = F.col("estimated_packets")
    estimates, total_packets = checkpoint_with_metric(
        summaries.groupBy(*PAIR_KEYS).agg(F.sum("packets").alias("estimated_packets")),
        sum_or_zero(F.when(F.col("src_ip").isNull(), estimate)),
    )
    heavy_hitters = estimates.filter(
        all_not_null("src_ip") & (estimate >= total_packets * min_share / 2)
    )
    return heavy_hitters.withColumn("total_packets", F.lit(total_packets).cast("long"))
