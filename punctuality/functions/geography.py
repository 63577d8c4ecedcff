"""Column expressions for distances and time zones."""

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(start: Column, end: Column) -> Column:
    """Return the haversine distance in miles between two ``(latitude, longitude)`` structs given in degrees."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat
        + cos_lat_product * (sin_half_dlon * sin_half_dlon)
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def is_valid_timezone(name: Column) -> Column:
    """Check whether ``name`` is an IANA time zone that Spark supports. Offsets such as ``+02:00`` are rejected."""
    is_iana_name = F.array_contains(F.split(F.lit(_get_timezone_names()), " "), name)
    probe_timestamp = F.try_make_timestamp(*map(F.lit, (2000, 1, 1, 0, 0, 0)), name)
    return is_iana_name & probe_timestamp.isNotNull()


@functools.cache
def _get_timezone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))
