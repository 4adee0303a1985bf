"""Parsing and predicates for TCP flags, which are stored as hex strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIN, SYN, RST, PSH, ACK = 1, 2, 4, 8, 16


def parse_tcp_flags(hex_flags: Column) -> Column:
    """Parse ``0x`` followed by one to eight hex digits into a bitmask. Return 0 for malformed or null input."""
    digits = F.when(
        hex_flags.rlike(r"\A0x[0-9a-fA-F]{1,8}\z"), F.substring(hex_flags, 3, 8)
    ).otherwise("0")
    return F.conv(digits, 16, 10).cast("long")


def is_initial_syn(flags: Column) -> Column:
    """Return whether SYN is set without ACK, indicating a connection attempt."""
    return flags.bitwiseAND(SYN | ACK) == SYN


def is_syn_ack(flags: Column) -> Column:
    """Return whether SYN and ACK are both set, indicating that the server accepted the connection."""
    return flags.bitwiseAND(SYN | ACK) == SYN | ACK


def is_reset(flags: Column) -> Column:
    """Return whether RST is set, indicating a refused or aborted connection."""
    return flags.bitwiseAND(RST) != 0
