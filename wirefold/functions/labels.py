"""Expressions for the four packet labels. Labels are never null: null inputs get the default value."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DNS_PORT = 53

# Default labelling rules: well-known ports, source IP prefixes (string prefixes, not subnets) and size limits in bytes.
SERVICE_PORTS = {
    21: "FTP",
    22: "SSH",
    25: "SMTP",
    53: "DNS",
    80: "HTTP",
    443: "HTTPS",
    3306: "MySQL",
    5432: "PostgreSQL",
}
OTHER_SERVICE = "Other"
OUTBOUND_PREFIXES = ("10.", "192.168.")
CLASS_PREFIXES = {"10.": "A", "172.": "B", "192.168.": "C"}
OTHER_CLASS = "Public"
SIZE_LIMITS = {100: "small", 1000: "medium"}
OTHER_SIZE = "large"

SERVICES = (*SERVICE_PORTS.values(), OTHER_SERVICE)


def _first_match(
    rules: Iterable[tuple[Column, str | bool]], default: str | bool
) -> Column:
    initial = F.when(F.lit(False), default)
    return reduce(lambda acc, rule: acc.when(*rule), rules, initial).otherwise(default)


def classify_service(
    dst_port: Column, ports: Mapping[int, str] = SERVICE_PORTS
) -> Column:
    """Map the destination port to a service name. The source port is ignored, so replies are ``Other``."""
    return _first_match(
        ((dst_port == port, label) for port, label in ports.items()), OTHER_SERVICE
    )


def is_outbound(src_ip: Column, prefixes: Iterable[str] = OUTBOUND_PREFIXES) -> Column:
    """Return whether the source IP is on the internal network, regardless of destination."""
    return _first_match(
        ((src_ip.startswith(prefix), True) for prefix in prefixes), False
    )


def classify_address(
    src_ip: Column, prefixes: Mapping[str, str] = CLASS_PREFIXES
) -> Column:
    """Return the private address class of the source IP, using the first matching string prefix."""
    return _first_match(
        ((src_ip.startswith(prefix), label) for prefix, label in prefixes.items()),
        OTHER_CLASS,
    )


def classify_size(length: Column, limits: Mapping[int, str] = SIZE_LIMITS) -> Column:
    """Return the size bucket for ``length``, treating each limit as an exclusive upper bound."""
    return _first_match(
        ((length < limit, label) for limit, label in sorted(limits.items())), OTHER_SIZE
    )
