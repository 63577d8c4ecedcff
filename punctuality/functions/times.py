"""Timestamp arithmetic for event times. Durations are in whole seconds."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def diff_seconds(end: Column | str, start: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncating both to whole seconds before subtracting."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def floor_timestamp(timestamp: Column | str, interval_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its UTC-aligned interval."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(interval_seconds))
    )


def shift_timestamp(timestamp: Column | str, seconds: int, micros: int = 0) -> Column:
    """Add an offset to ``timestamp``; a negative offset shifts it backwards."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + (seconds * MICROS_PER_SECOND + micros)
    )


def utc_timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from an ISO string, assuming UTC if it has no offset. Fails fast on invalid input."""
    timestamp = datetime.fromisoformat(text)
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))
