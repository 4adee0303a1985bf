"""IPv4 address parsing and formatting. Malformed strings parse to null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
# RFC 1918 private ranges: 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
PRIVATE_PREFIX = "^(10|172[.](1[6-9]|2[0-9]|3[01])|192[.]168)[.]"


def is_ipv4(ip: Column) -> Column:
    """Return whether ``ip`` is four dot-separated octets (0-255) without leading zeros or spaces."""
    return ip.rlike(rf"\A{IPV4_PATTERN}\z")


def ipv4_to_long(ip: Column) -> Column:
    """Convert a dotted-decimal address to a long, or null if it is invalid."""
    a, b, c, d = (
        F.substring_index(F.substring_index(ip, ".", position), ".", -1).try_cast(
            "long"
        )
        for position in (1, 2, 3, 4)
    )
    return F.when(
        is_ipv4(ip), F.shiftleft(a, 24) + F.shiftleft(b, 16) + F.shiftleft(c, 8) + d
    )


def long_to_ipv4(ip_long: Column) -> Column:
    """Convert a numeric address to dotted-decimal notation."""
    octets = (
        F.shiftright(ip_long, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    )
    return F.when(ip_long.isNotNull(), F.concat_ws(".", *octets))


def network_address(ip_long: Column, prefix_length: int) -> Column:
    """Return the numeric address with its host bits set to zero."""
    host_bits = ADDRESS_BITS - prefix_length
    return F.shiftleft(F.shiftright(ip_long, host_bits), host_bits)


def cidr_join_key(network_prefix: Column, host_bits: int | Column) -> Column:
    """Encode a CIDR block's prefix and size as one join key, so blocks of all sizes can share a lookup table."""
    return network_prefix * ADDRESS_BITS + host_bits


def format_cidr(network: Column, prefix_length: int | Column) -> Column:
    """Format a network in CIDR notation, such as ``10.4.0.0/16``."""
    return F.concat(
        long_to_ipv4(network), F.lit("/"), F.lit(prefix_length).cast("string")
    )


def is_private(ip: Column) -> Column:
    """Return whether the address is in an RFC 1918 private range, or null if it is invalid."""
    return F.when(is_ipv4(ip), ip.rlike(PRIVATE_PREFIX))
