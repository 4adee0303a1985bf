"""Field extraction from binary columns. Offsets are zero-based, as in protocol specifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bytes_at(data: Column, offset: int | Column, length: int | Column) -> Column:
    """Return up to ``length`` bytes starting at ``offset``."""
    return F.substring(data, offset + 1, length)


def bytes_from(data: Column, offset: int | Column) -> Column:
    """Return all bytes from ``offset`` to the end."""
    return F.substr(data, F.lit(offset + 1))


def uint_at(data: Column, offset: int | Column, length: int = 1) -> Column:
    """Read the big-endian unsigned integer at ``offset``, or null if ``offset`` is past the end."""
    return F.conv(F.hex(bytes_at(data, offset, length)), 16, 10).cast(
        "int" if length < 4 else "long"
    )


def decode_latin1(data: Column) -> Column:
    """Decode as Latin-1 (one character per byte), so regular expressions can match arbitrary bytes."""
    return F.decode(data, "ISO-8859-1")
