"""Dashboard tables updated after every micro-batch: per-minute metrics and the host inventory."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirefold.functions.addresses import is_ipv4
from wirefold.functions.times import MINUTE, floor_time
from wirefold.operators.columns import (
    all_not_null,
    alias_columns,
    explode_structs,
    named_struct,
    sum_or_zero,
)
from wirefold.operators.joins import join_summary
from wirefold.operators.reports import minute_metrics
from wirefold.operators.rollup import ALLOWED_LATENESS
from wirefold.operators.sketches import distinct_sketch
from wirefold.schemas import FLOW_KEYS, FLOW_MINUTE_KEYS
from wirefold.session import cached
from wirefold.storage.current import LatestRecordTable
from wirefold.storage.tables import Database, by_date, by_hash
from wirefold.streaming.lateness import with_expiry
from wirefold.streaming.runner import QueryRunner
from wirefold.streaming.sinks import (
    append_batch,
    append_to,
    foreach_batch_sink,
    read_nearby_rows,
)


def _aggregate_flow_minutes(packets: DataFrame) -> DataFrame:
    aggregations = alias_columns(
        packet_count=F.count("*"),
        sized_packets=F.count("length"),
        total_bytes=F.sum("length"),
    )
    return packets.groupBy(*FLOW_MINUTE_KEYS).agg(*aggregations)


def start_minute_metrics(
    packets: DataFrame, database: Database, runner: QueryRunner
) -> StreamingQuery:
    """Maintain exact per-minute metrics in ``minute_metrics``, regardless of how late packets arrive.

    Exact distinct counts without a watermark would require unbounded state. Instead, each batch appends
    partial aggregates per flow to ``flow_sums``, and the affected minutes are recomputed from that table.
    """
    windowed_packets = packets.filter(all_not_null("packet_timestamp")).select(
        floor_time("packet_timestamp", MINUTE).alias("window_start"),
        *FLOW_KEYS,
        "length"
    )
    sums_table = database.table(
        "flow_sums",
        _aggregate_flow_minutes(windowed_packets).schema,
        by_date("window_start"),
    )

    def compute_metrics(flow_sums: DataFrame) -> DataFrame:
        aggregations = alias_columns(
            packet_count=F.sum("packet_count"),
            total_bytes=F.sum("total_bytes"),
            avg_packet_size=F.try_divide(F.sum("total_bytes"), F.sum("sized_packets")),
        )
        return minute_metrics(flow_sums.groupBy(*FLOW_MINUTE_KEYS).agg(*aggregations))

    metrics_table = LatestRecordTable(
        database,
        "minute_metrics",
        compute_metrics(sums_table.read()).schema,
        by_date("minute"),
        ["minute"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_flow_minutes(batch_df)) as new_sums:
            append_batch(sums_table, new_sums, batch_id)
            nearby_sums = read_nearby_rows(
                sums_table, new_sums, "window_start", timedelta(0)
            )
            affected_sums = join_summary(
                nearby_sums,
                new_sums.select("window_start").distinct(),
                ["window_start"],
                "semi",
            )
            append_batch(metrics_table, compute_metrics(affected_sums), batch_id)

    return runner.start(
        "minute_metrics", windowed_packets, foreach_batch_sink(process_batch)
    )


def start_estimated_metrics(
    packets: DataFrame,
    database: Database,
    runner: QueryRunner,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain ``estimated_metrics`` with two HLL sketches per open minute, bounding state during network scans."""
    timestamped_packets = packets.filter(all_not_null("packet_timestamp"))
    aggregations = alias_columns(
        unique_sources=F.hll_sketch_estimate(distinct_sketch("src_ip")),
        unique_destinations=F.hll_sketch_estimate(distinct_sketch("dst_ip")),
        total_packets=F.count("*"),
        total_bytes=F.sum("length"),
    )
    metrics = (
        with_expiry(
            timestamped_packets.withColumn(
                "minute", floor_time("packet_timestamp", MINUTE)
            ),
            "minute",
            MINUTE + lateness,
        )
        .groupBy("minute", "expiry")
        .agg(*aggregations)
        .drop("expiry")
    )
    table = LatestRecordTable(
        database, "estimated_metrics", metrics.schema, by_date("minute"), ["minute"]
    )
    return runner.start("estimated_metrics", metrics, append_to(table), "update")


def start_host_inventory(
    packets: DataFrame, database: Database, runner: QueryRunner, buckets: int = 1
) -> StreamingQuery:
    """Maintain first/last seen times and sent/received totals per valid IPv4 address in ``host_inventory``.

    Times use the Kafka timestamp because sensor clocks can be wrong. Each batch writes only the hosts it changed.
    """
    is_sender, length = F.col("sent"), F.col("length")
    endpoints = explode_structs(
        named_struct(ip="src_ip", sent=F.lit(True)),
        named_struct(ip="dst_ip", sent=F.lit(False)),
    )
    aggregations = alias_columns(
        first_seen=F.min("kafka_timestamp"),
        last_seen=F.max("kafka_timestamp"),
        packets_sent=F.count_if(is_sender),
        bytes_sent=sum_or_zero(F.when(is_sender, length)),
        packets_received=F.count_if(~is_sender),
        bytes_received=sum_or_zero(F.when(~is_sender, length)),
    )
    hosts = (
        packets.select("kafka_timestamp", "length", endpoints)
        .filter(is_ipv4(F.col("ip")))
        .groupBy("ip")
        .agg(*aggregations)
    )
    table = LatestRecordTable(
        database, "host_inventory", hosts.schema, by_hash("ip", buckets), ["ip"]
    )
    return runner.start("host_inventory", hosts, append_to(table), "update")
