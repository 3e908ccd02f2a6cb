"""UTC date and timestamp helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyflow.functions.numbers import floor_div

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _build_date_pattern(separator: str) -> str:
    return separator.join(["(?!0000)[0-9]{4}", "[0-9]{2}", "[0-9]{2}"])


def parse_date(text: Column, separator: str = "-") -> Column:
    """Strictly parse a year-month-day date with the given separator; return null if invalid."""
    return F.when(
        text.rlike(rf"\A{_build_date_pattern(separator)}\z"),
        F.replace(text, F.lit(separator), F.lit("-")).try_cast("date"),
    )


def parse_time(text: Column, separator: str = " ") -> Column:
    """Strictly parse ``yyyy-MM-dd<separator>HH:mm:ss`` as UTC; return null if invalid."""
    pattern = _build_date_pattern("-") + separator + "[0-9]{2}:[0-9]{2}:[0-9]{2}"
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def utc_text(epoch_seconds: Column, separator: str = " ") -> Column:
    """Format epoch seconds as a UTC string that ``parse_time`` accepts."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit(separator))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(time), DAY).cast("int"))


def floor_time(time: Column | str, window_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window."""
    seconds = F.unix_seconds(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(window_seconds)))


def ceil_time(time: Column | str, window_seconds: int) -> Column:
    """Round a timestamp up to the first epoch-aligned window boundary at or after it."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(window_seconds * MICROS_PER_SECOND))
    )


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def from_epoch(seconds: int) -> datetime:
    """Convert epoch seconds to a UTC-aware datetime, so Spark ignores the host's time zone."""
    return EPOCH + timedelta(seconds=seconds)


def epoch_seconds(time: datetime) -> int:
    """Convert a datetime to whole epoch seconds, treating naive datetimes as UTC."""
    return (time.replace(tzinfo=time.tzinfo or UTC) - EPOCH) // timedelta(seconds=1)
