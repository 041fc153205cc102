"""Parse strings into typed values, regardless of ANSI mode and session time zone. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept "NaN", "1.5f", "0x1p3" and "2022-8", so validate the format first.
_DECIMAL = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
_ISO_DATE = r"^\d{4}-\d\d-\d\d\z"
_ISO_UTC_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_TIME = r"^\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"

# (pattern, default) pairs that fill in a missing time, seconds or time zone in an ISO 8601 string.
_TIMESTAMP_DEFAULTS = (
    (r"^.{10}\z", "T00:00"),
    (r"^.{16}(?!:)", ":00"),
    (r"^.{19}[.\d]*\z", "Z"),
)


def to_integer(text: Column, kind: str = "int") -> Column:
    """Parse an integer written without a decimal point."""
    return text.try_cast(kind)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def to_day(text: Column) -> Column:
    """Parse a date in yyyy-mm-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def to_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 string into a `timestamp_ntz` in UTC. Strings without an offset are assumed to be UTC."""
    with_defaults = text
    for pattern, default in _TIMESTAMP_DEFAULTS:
        with_defaults = F.regexp_replace(with_defaults, pattern, f"$0{default}")
    normalized = F.when(text.rlike(_ISO_UTC_TIME), text).when(
        text.rlike(_ISO_TIME), with_defaults
    )
    return to_utc_timestamp_ntz(normalized.try_cast("timestamp"))
