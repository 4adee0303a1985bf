"""Network usage aggregations by subnet, CIDR prefix, host name and service bandwidth."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirefold.functions.addresses import format_cidr, ipv4_to_long, network_address
from wirefold.functions.labels import DNS_PORT
from wirefold.functions.names import normalize_host_name
from wirefold.functions.times import (
    WEEK,
    floor_div,
    timestamp_or_now,
    to_micros,
    utc_date,
)
from wirefold.operators.columns import (
    all_not_null,
    evaluate_once,
    alias_columns,
    explode_structs,
    named_struct,
    sum_or_zero,
)
from wirefold.operators.filters import filter_lookback
from wirefold.operators.ordering import top_n_per_group
from wirefold.schemas import PAIR_KEYS
from wirefold.session import checkpoint_with_metric

_PREFIX_LENGTHS = (32, 24, 16, 8)


def subnet_matrix(stats: DataFrame, prefix_length: int = 24) -> DataFrame:
    """Aggregate traffic in both directions per subnet pair. ``subnet_a`` is the numerically lower subnet."""
    source = F.col("src_ip")
    destination = F.col("dst_ip")
    subnets = {
        name: network_address(ipv4_to_long(F.col(name)), prefix_length)
        for name in PAIR_KEYS
    }
    flows = evaluate_once(stats.withColumns(subnets), *PAIR_KEYS).filter(
        all_not_null(*PAIR_KEYS)
    )

    is_forward = source <= destination
    agg_exprs = {
        "packets_ab": sum_or_zero(F.when(is_forward, F.col("packet_count"))),
        "bytes_ab": sum_or_zero(F.when(is_forward, F.col("total_bytes"))),
        "packets_ba": sum_or_zero(F.when(~is_forward, F.col("packet_count"))),
        "bytes_ba": sum_or_zero(F.when(~is_forward, F.col("total_bytes"))),
    }
    return (
        flows.groupBy(
            *alias_columns(
                subnet_a=F.least(*PAIR_KEYS), subnet_b=F.greatest(*PAIR_KEYS)
            )
        )
        .agg(*alias_columns(**agg_exprs, service_count=F.count_distinct("service")))
        .withColumns(
            {
                name: format_cidr(F.col(name), prefix_length)
                for name in ("subnet_a", "subnet_b")
            }
        )
    )


def find_heavy_hitter_prefixes(packets: DataFrame, percent: int = 1) -> DataFrame:
    """Find hierarchical heavy hitters: /32, /24, /16 and /8 prefixes that send at least ``percent`` of all packets.

    The threshold applies to a prefix's residual count, which excludes packets already reported under a more
    specific prefix.
    """
    source_counts = packets.filter(all_not_null("src_ip")).groupBy("src_ip").count()
    numeric_sources = source_counts.select(
        *alias_columns(
            network=ipv4_to_long(F.col("src_ip")),
            residual_packets="count",
            total_packets="count",
        )
    )
    hosts = evaluate_once(numeric_sources, "network").filter(all_not_null("network"))
    prefix_counts, total_packets = checkpoint_with_metric(
        hosts, sum_or_zero("total_packets")
    )

    is_heavy_hitter = F.col("residual_packets") * 100 >= total_packets * percent
    rollup_exprs = alias_columns(
        residual_packets=sum_or_zero(
            F.when(~is_heavy_hitter, F.col("residual_packets"))
        ),
        total_packets=F.sum("total_packets"),
    )
    heavy_hitters = []
    for length in _PREFIX_LENGTHS:
        if heavy_hitters:
            prefix_counts = prefix_counts.groupBy(
                network_address(F.col("network"), length).alias("network")
            ).agg(*rollup_exprs)
        prefix_cols = alias_columns(
            prefix=format_cidr(F.col("network"), length), prefix_length=F.lit(length)
        )
        heavy_hitters.append(
            prefix_counts.filter(is_heavy_hitter).select(
                *prefix_cols, "residual_packets", "total_packets"
            )
        )
    return reduce(DataFrame.unionByName, heavy_hitters)


def top_names(packets: DataFrame, count: int = 10) -> DataFrame:
    """Return the most requested DNS names and HTTP hosts per UTC day, with distinct client counts."""
    exploded_names = explode_structs(
        named_struct(kind=F.lit("dns"), name=normalize_host_name(F.col("dns_query"))),
        named_struct(kind=F.lit("http"), name=normalize_host_name(F.col("http_host"))),
    )
    name_counts = (
        packets.filter(
            all_not_null("packet_timestamp")
            & (all_not_null("dns_query") | all_not_null("http_host"))
        )
        .withColumn(
            "dns_query", F.when(F.col("dst_port") == DNS_PORT, F.col("dns_query"))
        )
        .select(
            utc_date("packet_timestamp").alias("event_date"), "src_ip", exploded_names
        )
        .filter(F.col("name") != "")
        .groupBy("event_date", "kind", "name")
        .agg(
            *alias_columns(
                request_count=F.count("*"), client_count=F.count_distinct("src_ip")
            )
        )
    )
    ranked = top_n_per_group(
        name_counts,
        ["event_date", "kind"],
        [F.desc("request_count"), "name"],
        count,
        "place",
    )
    return ranked.select(
        "event_date", "kind", "place", "name", "request_count", "client_count"
    )


def summarize_bandwidth(
    stats: DataFrame,
    now: datetime | None = None,
    period: timedelta = WEEK,
    interval: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compute the mean, 95th-percentile and peak bit rate per service over the intervals before ``now``.

    Idle intervals count as rate 0. Each service's array is bounded at one entry per interval, regardless of traffic.
    """
    if period % interval:
        raise ValueError("The period must be a whole number of intervals")
    num_slots = period // interval
    start_micros = F.unix_micros(timestamp_or_now(now)) - to_micros(period)
    service_traffic = (
        filter_lookback(stats, "window_start", period, now)
        .filter(F.col("window_start") < timestamp_or_now(now))
        .groupBy(
            "service",
            floor_div(
                F.unix_micros("window_start") - start_micros, to_micros(interval)
            ).alias("slot"),
        )
        .agg(sum_or_zero("total_bytes").alias("bytes"))
        .groupBy("service")
        .agg(
            *alias_columns(
                busy=F.collect_list(
                    named_struct(bytes="bytes", earliness=-F.col("slot"))
                ),
                total=F.sum("bytes"),
            )
        )
    )
    idle_slots = F.array_except(
        F.sequence(F.lit(1 - num_slots).cast("long"), F.lit(0)), "busy.earliness"
    )
    idle_entries = F.transform(
        idle_slots,
        lambda slot: named_struct(bytes=F.lit(0).cast("long"), earliness=slot),
    )

    sorted_entries = F.col("ascending")
    p95 = F.element_at(sorted_entries, (num_slots * 95 + 99) // 100)
    peak = F.element_at(sorted_entries, num_slots)
    volumes = {
        "mean_bps": F.col("total") / num_slots,
        "p95_bps": p95["bytes"],
        "peak_bps": peak["bytes"],
    }
    rates = {
        name: volume * 8.0 / interval.total_seconds()
        for name, volume in volumes.items()
    }
    peak_start = F.timestamp_micros(
        start_micros - peak["earliness"] * to_micros(interval)
    )
    sorted_traffic = service_traffic.withColumn(
        "ascending", F.sort_array(F.concat("busy", idle_entries))
    )
    return sorted_traffic.select(
        "service", *alias_columns(**rates, peak_start=peak_start)
    )
