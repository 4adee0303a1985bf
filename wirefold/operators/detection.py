"""Intrusion detection rules for scans, beaconing, DNS tunnels and bulk uploads."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.functions.addresses import is_private
from wirefold.functions.flags import parse_tcp_flags, is_initial_syn
from wirefold.functions.labels import DNS_PORT
from wirefold.functions.names import normalize_dns_name, last_labels
from wirefold.functions.times import HOUR, floor_time
from wirefold.operators.columns import (
    all_not_null,
    evaluate_once,
    alias_columns,
    explode_structs,
    named_struct,
    sum_or_zero,
)
from wirefold.operators.joins import join_summary
from wirefold.operators.ordering import exact_percentiles, with_gaps
from wirefold.schemas import PAIR_KEYS
from wirefold.session import checkpoint

_CHANNEL_KEYS = (*PAIR_KEYS, "dst_port")


def _filter_syn_packets(packets: DataFrame) -> DataFrame:
    is_valid_tcp = all_not_null("packet_timestamp", *_CHANNEL_KEYS) & (
        F.col("transport") == "TCP"
    )
    return packets.filter(
        is_valid_tcp & is_initial_syn(parse_tcp_flags(F.col("tcp_flags")))
    )


def scans(
    packets: DataFrame, min_targets: int = 20, period: timedelta = HOUR
) -> DataFrame:
    """Find sources that probe many ports on one host, or one port on many hosts, within one period."""
    probes = (
        _filter_syn_packets(packets)
        .groupBy(
            floor_time("packet_timestamp", period).alias("hour_start"), *_CHANNEL_KEYS
        )
        .agg(
            *alias_columns(
                probes=F.count("*"),
                first=F.min("packet_timestamp"),
                last=F.max("packet_timestamp"),
            )
        )
    )
    scan_kinds = explode_structs(
        named_struct(scan_kind=F.lit("ports"), target="dst_ip"),
        named_struct(scan_kind=F.lit("hosts"), target=F.col("dst_port").cast("string")),
    )
    agg_exprs = alias_columns(
        distinct_targets=F.count("*"),
        probe_count=F.sum("probes"),
        first_seen=F.min("first"),
        last_seen=F.max("last"),
    )
    return (
        probes.select("*", scan_kinds)
        .groupBy("hour_start", "src_ip", "scan_kind", "target")
        .agg(*agg_exprs)
        .filter(F.col("distinct_targets") >= min_targets)
    )


def find_beacons(
    packets: DataFrame,
    min_attempts: int = 10,
    jitter_percent: int = 10,
    min_regular_percent: int = 80,
) -> DataFrame:
    """Find hosts that open connections to the same address and port at regular intervals.

    The period is the exact median gap between connection attempts. A gap is regular if it is within
    ``jitter_percent`` of the period. At least ``min_regular_percent`` of the gaps must be regular.
    """
    syn_times = checkpoint(
        _filter_syn_packets(packets)
        .select(*_CHANNEL_KEYS, F.unix_micros("packet_timestamp").alias("at"))
        .distinct()
    )
    gap_histogram = checkpoint(
        with_gaps(syn_times, _CHANNEL_KEYS)
        .groupBy(*_CHANNEL_KEYS, F.col("gap").alias("value"))
        .agg(*alias_columns(count=F.count("*"), first=F.min("at"), last=F.max("at")))
    )
    periods = exact_percentiles(
        gap_histogram.filter(all_not_null("value")), _CHANNEL_KEYS, {"period_us": 50}
    )

    period = F.col("period_us").cast("decimal(19,0)")
    is_regular = F.abs(F.col("value") - period) * 100 <= period * jitter_percent
    agg_exprs = alias_columns(
        opening_count=F.sum("count"),
        period_us=F.max("period_us"),
        regular_gaps=sum_or_zero(F.when(is_regular, F.col("count"))),
        first_seen=F.timestamp_micros(F.min("first")),
        last_seen=F.timestamp_micros(F.max("last")),
    )
    attempt_count = F.col("opening_count")
    return (
        join_summary(gap_histogram, periods, _CHANNEL_KEYS)
        .groupBy(*_CHANNEL_KEYS)
        .agg(*agg_exprs)
        .filter(
            (attempt_count >= min_attempts)
            & (F.col("regular_gaps") * 100 >= (attempt_count - 1) * min_regular_percent)
        )
    )


def dns_tunnels(
    packets: DataFrame, min_names: int = 20, min_mean_length: float = 40
) -> DataFrame:
    """Find hosts that query many long, distinct names under one domain, an indicator of DNS tunnelling."""
    query_counts = (
        packets.filter(
            (F.col("dst_port") == DNS_PORT) & all_not_null("src_ip", "dns_query")
        )
        .groupBy("src_ip", normalize_dns_name(F.col("dns_query")).alias("name"))
        .count()
        .filter(F.col("name").contains("."))
    )
    agg_exprs = alias_columns(
        query_count=F.sum("count"),
        distinct_names=F.count("*"),
        mean_name_length=F.avg(F.length("name")),
    )
    return (
        query_counts.groupBy(
            "src_ip", last_labels(F.col("name"), 2).alias("base_domain")
        )
        .agg(*agg_exprs)
        .filter(
            (F.col("distinct_names") >= min_names)
            & (F.col("mean_name_length") >= min_mean_length)
        )
    )


def find_bulk_uploads(
    packets: DataFrame, min_bytes: int, min_ratio: int = 10, period: timedelta = HOUR
) -> DataFrame:
    """Find large uploads from private hosts to public addresses.

    Within one period, the bytes sent must reach both ``min_bytes`` and ``min_ratio`` times the bytes received.
    """
    is_outbound = F.col("from_inside")
    length = F.col("length")
    private_flags = {
        "from_inside": is_private(F.col("src_ip")),
        "to_inside": is_private(F.col("dst_ip")),
    }
    classified = evaluate_once(
        packets.filter(all_not_null("packet_timestamp", *PAIR_KEYS)).withColumns(
            private_flags
        ),
        *private_flags
    )
    endpoint_cols = alias_columns(
        inside_ip=F.when(is_outbound, F.col("src_ip")).otherwise(F.col("dst_ip")),
        outside_ip=F.when(is_outbound, F.col("dst_ip")).otherwise(F.col("src_ip")),
    )
    agg_exprs = alias_columns(
        packets_sent=F.count_if(is_outbound),
        bytes_sent=sum_or_zero(F.when(is_outbound, length)),
        bytes_received=sum_or_zero(F.when(~is_outbound, length)),
    )
    return (
        classified.filter(is_outbound != F.col("to_inside"))
        .groupBy(
            floor_time("packet_timestamp", period).alias("hour_start"), *endpoint_cols
        )
        .agg(*agg_exprs)
        .filter(
            F.col("bytes_sent")
            >= F.greatest(F.col("bytes_received") * min_ratio, F.lit(min_bytes))
        )
    )
