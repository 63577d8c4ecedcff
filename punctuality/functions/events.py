"""Column expressions for a flight event's type, day and delay."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctuality.functions.times import DAY, MINUTE, floor_timestamp, diff_seconds
from punctuality.schemas import ARRIVAL, DEPARTURE, EVENT_TIME, MAX_INT

# An arrival is late if its delay exceeds this; also the lower bound of the alert band.
LATE_THRESHOLD_SECONDS = 30 * MINUTE

# Stricter threshold for airline on-time performance: an arrival is on time if its delay is below this.
ON_TIME_THRESHOLD_SECONDS = 15 * MINUTE


def is_kind(*event_types: str) -> Column:
    """Check whether the event type exactly matches any given type. A null type yields null, which filters drop."""
    return F.col("info_type").isin(*event_types)


def has(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return functools.reduce(
        operator.and_, (F.col(column).isNotNull() for column in columns)
    )


def has_tail_number() -> Column:
    """Check whether the tail number is neither null nor empty."""
    return F.col("tail_number") != ""


def event_day() -> Column:
    """Truncate the event time to UTC midnight."""
    return floor_timestamp(EVENT_TIME, DAY)


def departure_delay() -> Column:
    """Return the departure delay in seconds; negative if early."""
    return diff_seconds("departure_time", "scheduled_departure_time")


def arrival_delay() -> Column:
    """Return the arrival delay in seconds; negative if early."""
    return diff_seconds("arrival_time", "scheduled_arrival_time")


def seconds_after_scheduled_arrival() -> Column:
    """Return the seconds from the scheduled arrival to the event time; negative if the event is earlier."""
    return diff_seconds(EVENT_TIME, "scheduled_arrival_time")


def non_negative_delay(delay: Column) -> Column:
    """Return the delay, replacing negative and null values with 0."""
    return F.greatest(delay, F.lit(0))


def absolute_delay(delay: Column) -> Column:
    """Return the absolute delay as an int; null on 32-bit overflow, which only placeholder dates cause."""
    abs_delay = F.abs(delay)
    return F.when(abs_delay <= MAX_INT, abs_delay).cast("int")


def absolute_departure_delay() -> Column:
    """Return the absolute delay for departures and 0 for other events."""
    return F.when(is_kind(DEPARTURE), absolute_delay(departure_delay())).otherwise(0)


def absolute_arrival_delay() -> Column:
    """Return the absolute delay for arrivals and 0 for other events."""
    return F.when(is_kind(ARRIVAL), absolute_delay(arrival_delay())).otherwise(0)


def is_in_delay_band(band_minutes: int) -> Column:
    """Check whether the event time is over 30 and at most 30 + ``band_minutes`` minutes off schedule, early or late."""
    deviation = F.abs(seconds_after_scheduled_arrival())
    return (deviation > LATE_THRESHOLD_SECONDS) & (
        deviation <= LATE_THRESHOLD_SECONDS + band_minutes * MINUTE
    )
