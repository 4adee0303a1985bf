"""Reconstruct bidirectional connections from packets for sessionization, sampling and handshake metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirefold.functions.flags import (
    parse_tcp_flags,
    is_syn_ack,
    is_initial_syn,
    is_reset,
)
from wirefold.functions.times import MINUTE, add_duration, time_bucket_index
from wirefold.operators.columns import (
    all_not_null,
    alias_columns,
    explode_structs,
    named_struct,
    sum_or_zero,
)
from wirefold.operators.ordering import join_first_replies
from wirefold.schemas import ENDPOINT_KEYS

CONNECTION_KEYS = ("transport", "a_ip", "a_port", "b_ip", "b_port")
IDLE_TIMEOUT = MINUTE
_REFUSED, _ACCEPTED = 0, 1


def _is_from_endpoint_a() -> Column:
    src_ip, src_port, dst_ip, dst_port = map(F.col, ENDPOINT_KEYS)
    return (src_ip < dst_ip) | ((src_ip == dst_ip) & (src_port <= dst_port))


def with_connection_keys(packets: DataFrame) -> DataFrame:
    """Add the canonical connection key columns, dropping packets with a null transport or endpoint.

    Endpoint ``a`` sorts first by address string and then port, so both directions get the same key.
    """
    is_from_a = _is_from_endpoint_a()
    endpoint_cols = {}
    for suffix in ("ip", "port"):
        source = F.col(f"src_{suffix}")
        destination = F.col(f"dst_{suffix}")
        endpoint_cols[f"a_{suffix}"] = F.when(is_from_a, source).otherwise(destination)
        endpoint_cols[f"b_{suffix}"] = F.when(is_from_a, destination).otherwise(source)
    return packets.filter(all_not_null("transport", *ENDPOINT_KEYS)).withColumns(
        endpoint_cols
    )


def connection_totals(packets: DataFrame) -> DataFrame:
    """Aggregate all-time packet and byte totals per connection, across both directions."""
    agg_exprs = alias_columns(
        packet_count=F.count("*"), total_bytes=sum_or_zero("length")
    )
    return with_connection_keys(packets).groupBy(*CONNECTION_KEYS).agg(*agg_exprs)


def sample_connections(
    packets: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the connections and return all of their packets.

    Sampling hashes only the seed and connection key, so it is deterministic and needs no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *CONNECTION_KEYS), 32)
    return (
        with_connection_keys(packets)
        .filter(key_hash < int(fraction * 2**32))
        .select(*packets.columns)
    )


def sessions(packets: DataFrame, idle_gap: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Return one row per session, splitting each connection at gaps longer than ``idle_gap``.

    Packets in the same ``idle_gap``-sized time bucket always share a session, so they are pre-aggregated
    before the shuffle. Each window partition then has one row per bucket, regardless of packet volume.
    """
    is_from_a = _is_from_endpoint_a()
    length = F.col("length")
    counters = {
        "packets_ab": F.count_if(is_from_a),
        "bytes_ab": sum_or_zero(F.when(is_from_a, length)),
        "packets_ba": F.count_if(~is_from_a),
        "bytes_ba": sum_or_zero(F.when(~is_from_a, length)),
    }
    bucket_totals = (
        with_connection_keys(packets.filter(all_not_null("packet_timestamp")))
        .groupBy(*CONNECTION_KEYS, time_bucket_index("packet_timestamp", idle_gap))
        .agg(
            *alias_columns(
                started_at=F.min("packet_timestamp"),
                ended_at=F.max("packet_timestamp"),
                **counters,
            )
        )
    )
    window_spec = Window.partitionBy(*CONNECTION_KEYS).orderBy("started_at")
    is_new_session = F.col("started_at") > add_duration(
        F.lag("ended_at").over(window_spec), idle_gap
    )
    totals = {name: F.sum(name) for name in counters}
    return (
        bucket_totals.withColumn("follows_pause", is_new_session)
        .withColumn("session", F.count_if("follows_pause").over(window_spec))
        .groupBy(*CONNECTION_KEYS, "session")
        .agg(
            *alias_columns(
                started_at=F.min("started_at"), ended_at=F.max("ended_at"), **totals
            )
        )
        .drop("session")
    )


def build_request_reply_events(
    packets: DataFrame, is_request: Column, reply: Column, *extra_cols: str
) -> DataFrame:
    """Build events for :func:`join_first_replies`, swapping each reply's endpoints to match its request."""
    src_ip, src_port, dst_ip, dst_port = ENDPOINT_KEYS
    request_keys = {name: name for name in ENDPOINT_KEYS}
    reply_keys = {
        src_ip: dst_ip,
        src_port: dst_port,
        dst_ip: src_ip,
        dst_port: src_port,
    }
    event_cols = explode_structs(
        named_struct(**request_keys, reply=F.lit(None).cast("int"), applies=is_request),
        named_struct(**reply_keys, reply=reply, applies=reply.isNotNull()),
    )
    return (
        packets.filter(all_not_null("packet_timestamp", *ENDPOINT_KEYS))
        .select(F.unix_micros("packet_timestamp").alias("at"), *extra_cols, event_cols)
        .filter("applies")
        .drop("applies")
    )


def handshake_health(
    packets: DataFrame, timeout: timedelta = timedelta(seconds=3)
) -> DataFrame:
    """Count accepted, refused and unanswered connection attempts per server address and port."""
    flag_bits, reply = F.col("bits"), F.col("reply")
    segments = packets.filter(F.col("transport") == "TCP").withColumn(
        "bits", parse_tcp_flags(F.col("tcp_flags"))
    )
    reply_code = F.when(is_reset(flag_bits), _REFUSED).when(
        is_syn_ack(flag_bits), _ACCEPTED
    )
    attempts = join_first_replies(
        build_request_reply_events(segments, is_initial_syn(flag_bits), reply_code),
        ENDPOINT_KEYS,
        timeout,
    )
    agg_exprs = alias_columns(
        attempts=F.count("*"),
        accepted=F.count_if(reply == _ACCEPTED),
        refused=F.count_if(reply == _REFUSED),
        unanswered=F.count_if(reply.isNull()),
        mean_accept_ms=F.avg(F.when(reply == _ACCEPTED, F.col("wait"))) / 1000,
    )
    return attempts.groupBy("dst_ip", "dst_port").agg(*agg_exprs)
