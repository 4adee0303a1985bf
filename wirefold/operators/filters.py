"""Capture filters and time filters. Capture filters are columns, so they combine with ``&``, ``|`` and ``~``."""

import ipaddress
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.functions.addresses import ipv4_to_long
from wirefold.functions.payloads import tls_server_name
from wirefold.functions.times import timestamp_or_now, add_duration, utc_date

WEB_PORTS = (80, 443)


def matches_port(*ports: int) -> Column:
    """Match packets whose source or destination port is in ``ports``."""
    return F.col("src_port").isin(*ports) | F.col("dst_port").isin(*ports)


def tcp_ports(ports: Sequence[int] = WEB_PORTS) -> Column:
    """Match TCP packets with either port in ``ports``, so that replies are included."""
    return (F.col("transport") == "TCP") & matches_port(*ports)


def in_subnet(block: str, column: str = "src_ip") -> Column:
    """Match packets with a valid address in the given CIDR block.

    The block's fixed leading octets are also checked as a string prefix to enable predicate pushdown.
    """
    network = ipaddress.IPv4Network(block, strict=False)
    prefix_octets = str(network.network_address).split(".")[
        : min(network.prefixlen // 8, 3)
    ]
    address = F.col(column)
    is_in_range = ipv4_to_long(address).between(
        int(network.network_address), int(network.broadcast_address)
    )
    return (
        address.startswith("".join(f"{octet}." for octet in prefix_octets))
        & is_in_range
    )


def server_name_contains(text: str) -> Column:
    """Match TLS ClientHellos whose server name (SNI) contains ``text``. Requires the frame's ``payload`` column."""
    return (F.col("transport") == "TCP") & tls_server_name(F.col("payload")).contains(
        text
    )


def filter_lookback(
    df: DataFrame, time_col: str, period: timedelta, now: datetime | None = None
) -> DataFrame:
    """Keep rows where ``time_col`` is at or after ``now - period``, with no upper bound.

    Also filters on ``event_date``, if present, for partition pruning. The timestamp filter alone would scan every date.
    """
    cutoff = add_duration(timestamp_or_now(now), -period)
    recent = df.filter(F.col(time_col) >= cutoff)
    return (
        recent.filter(F.col("event_date") >= utc_date(cutoff))
        if "event_date" in df.columns
        else recent
    )
