"""UTC time arithmetic on epoch microseconds, and timestamp parsing and formatting for the wire format."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Exclusive bounds of the years 1 to 9999, in epoch microseconds.
_OUT_OF_RANGE_MICROS = (-62_135_596_800_000_001, 253_402_300_800_000_000)
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def start_of_day(dt: datetime | None = None) -> datetime:
    """Truncate ``dt`` to midnight UTC."""
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def timestamp_or_now(dt: datetime | None = None) -> Column:
    """Return ``dt`` as a literal column, defaulting to the current timestamp at query execution."""
    return F.current_timestamp() if dt is None else F.lit(as_utc(dt))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``time``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def time_bucket_index(time: Column | str, interval: timedelta) -> Column:
    """Return the number of complete intervals between the epoch and ``time``."""
    return floor_div(F.unix_micros(time), to_micros(interval))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Truncate ``time`` to the start of its UTC minute, hour, day or other interval."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def to_timestamp_ntz(time: Column | str) -> Column:
    """Convert ``time`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), _epoch_ntz())


def from_timestamp_ntz(time_ntz: Column | str) -> Column:
    """Convert ``time_ntz`` to a timestamp, interpreting it as UTC."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), time_ntz))


def _null_if_out_of_range(time: Column) -> Column:
    """Return ``time``, or null if it is outside the UTC years 1 to 9999, as can happen after applying an offset."""
    lower_bound, upper_bound = (
        F.timestamp_micros(F.lit(bound)) for bound in _OUT_OF_RANGE_MICROS
    )
    return F.nullif(
        F.least(F.nullif(F.greatest(time, lower_bound), lower_bound), upper_bound),
        upper_bound,
    )


def parse_time(text: Column, time_zone: str | None = None) -> Column:
    """Parse an ISO datetime, assuming ``time_zone`` (default UTC) if it has no offset. Return null if invalid.

    The format is validated first because a plain cast also accepts bare years, bare times and zone names.
    """
    suffix = "Z" if time_zone is None else f" {ZoneInfo(time_zone).key}"
    text_with_zone = F.when(
        text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit(suffix))
    )
    return _null_if_out_of_range(
        text_with_zone.when(
            text.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text
        ).try_cast("timestamp")
    )


def format_time(time: Column | str, separator: str = " ") -> Column:
    """UTC text like ``2024-01-31 09:05:07.120000``, without the fraction when that is zero."""
    is_whole_second = F.unix_micros(time) % to_micros(SECOND) == 0
    width = F.when(is_whole_second, len("yyyy-mm-dd hh:mm:ss")).otherwise(
        len("yyyy-mm-dd hh:mm:ss.ffffff")
    )
    # Pad because the cast drops trailing zeros from the fractional seconds.
    text = F.rpad(to_timestamp_ntz(time).cast("string"), width, "0")
    return text if separator == " " else F.replace(text, F.lit(" "), F.lit(separator))
