"""Schemas for job inputs and outputs, as ordered ``{column: Spark type}`` mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The values of ``info_type``.
DEPARTURE = "D"
ARRIVAL = "A"
CANCELLATION = "C"

# Event-time column used by all windows and watermarks.
EVENT_TIME = "order_column"

# The 25 fields of a flight event, in CSV column order.
EVENT_SCHEMA: Schema = {
    "airline": "string",
    "flight_number": "string",
    "tail_number": "string",
    "start_airport": "string",
    "dest_airport": "string",
    "scheduled_departure_time": "timestamp",
    "scheduled_departure_day_of_week": "int",
    "scheduled_flight_time": "int",
    "scheduled_arrival_time": "timestamp",
    "departure_time": "timestamp",
    "taxi_out": "int",
    "distance": "int",
    "taxi_in": "int",
    "arrival_time": "timestamp",
    "diverted": "boolean",
    "cancelled": "boolean",
    "cancellation_reason": "string",
    "air_system_delay": "int",
    "security_delay": "int",
    "airline_delay": "int",
    "late_aircraft_delay": "int",
    "weather_delay": "int",
    "cancelation_time": "timestamp",
    "order_column": "timestamp",
    "info_type": "string",
}

# Each cause has an event field ``<cause>_delay``, in minutes.
DELAY_CAUSES = ("air_system", "security", "airline", "late_aircraft", "weather")

ROUTE_KEY = ("start_airport", "dest_airport")

# Composite key that identifies a flight, provided all of its columns are non-null.
FLIGHT_KEY = ("airline", "flight_number", "start_airport", "scheduled_departure_time")

# The 14 fields of an airport, in CSV column order.
AIRPORT_SCHEMA: Schema = {
    "airport_id": "int",
    "name": "string",
    "city": "string",
    "country": "string",
    "iata": "string",
    "icao": "string",
    "latitude": "double",
    "longitude": "double",
    "altitude": "int",
    "timezone": "int",
    "dst": "string",
    "timezone_name": "string",
    "type": "string",
    "state": "string",
}

# A raw topic message: offset, ingestion time and payload.
MESSAGE_SCHEMA: Schema = {
    "msg_offset": "bigint",
    "msg_time": "timestamp",
    "payload": "string",
}

STATS_KEY = ("day", "state")
MEASURES = (
    "departure_count",
    "total_departure_delay",
    "arrival_count",
    "total_arrival_delay",
)
DAILY_STATS_SCHEMA: Schema = {
    "day": "timestamp",
    "state": "string",
    **dict.fromkeys(MEASURES, "bigint"),
}

# The serving table stores the daily statistics in non-nullable columns with narrower types.
SERVING_SCHEMA: Schema = {**DAILY_STATS_SCHEMA, **dict.fromkeys(MEASURES, "int")}
MAX_STATE_LENGTH = 200
MAX_INT = 2**31 - 1

# JSON keys are the column names in camelCase, except for these.
_IRREGULAR_JSON_KEYS = {
    "airport_id": "airportID",
    "iata": "IATA",
    "icao": "ICAO",
    "dst": "DST",
}


def to_json_key(column: str) -> str:
    """Convert a column name to its key in JSON messages."""
    first, *rest = column.split("_")
    return _IRREGULAR_JSON_KEYS.get(
        column, first + "".join(word.capitalize() for word in rest)
    )


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in schema.items())
