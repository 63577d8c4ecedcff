"""Pieces of DuckDB SQL that the statements beside the queries have in common."""

from punctuality.schemas import (
    AIRPORT_SCHEMA,
    DELAY_CAUSES,
    EVENT_SCHEMA,
    Schema,
    to_json_key,
)

FLIGHT_KEY_FIELDS = "airline, flight_number, start_airport, scheduled_departure_time"
MEASURE_FIELDS = (
    "departure_count, total_departure_delay, arrival_count, total_arrival_delay"
)
EVENT_FIELDS = ", ".join(EVENT_SCHEMA)
AIRPORT_FIELDS = ", ".join(f'"{column}"' for column in AIRPORT_SCHEMA)
CAUSE_FIELDS = ", ".join(f"{cause}_delay" for cause in DELAY_CAUSES)
EVENT_DAY = "date_trunc('day', order_column)::TIMESTAMP"


def seconds_diff(time: str, origin: str) -> str:
    """``time - origin`` in whole seconds."""
    return f"(epoch(date_trunc('second', {time})) - epoch(date_trunc('second', {origin})))::BIGINT"


def all_not_null(columns: str) -> str:
    """None of the comma-separated columns is null."""
    return " AND ".join(
        f"{column.strip()} IS NOT NULL" for column in columns.split(",")
    )


ARRIVAL_DELAY = seconds_diff("arrival_time", "scheduled_arrival_time")
DEPARTURE_DELAY = seconds_diff("departure_time", "scheduled_departure_time")
SCHEDULED_ARRIVAL_GAP = seconds_diff("order_column", "scheduled_arrival_time")


def absolute_delay(delay: str) -> str:
    """The size of a delay, null beyond 32 bits."""
    return f"TRY_CAST(abs({delay}) AS INTEGER)"


def in_band(band_minutes: int | str) -> str:
    """The event time is over 30 and at most 30 + D minutes off the scheduled arrival."""
    return f"abs({SCHEDULED_ARRIVAL_GAP}) > 1800 AND abs({SCHEDULED_ARRIVAL_GAP}) <= 60 * (30 + {band_minutes})"


def _parse_timestamp(text: str) -> str:
    bare = rf"regexp_replace(trim({text}, E' \t\r\n'), '(:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)$', '\1')"
    completed = f"{bare} || substr('0000-01-01 00:00:00', length({bare}) + 1)"
    zone = rf"regexp_extract({text}, ':\d\d(?:\.\d+)?([+-]\d\d:\d\d)\s*$', 1)"
    return rf"""CASE WHEN regexp_full_match({completed}, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                      AND length({bare}) NOT IN (0, 1, 2, 3, 5, 6, 8, 9, 11, 12, 14, 15, 17, 18)
        THEN TRY_CAST({completed} AS TIMESTAMP)
             - coalesce(TRY_CAST(ltrim({zone}, '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR) END"""


def _cast_text(text: str, kind: str) -> str:
    if kind == "int":
        is_number = rf"regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')"
        return f"CASE WHEN {is_number} THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER) END"
    return _parse_timestamp(text) if kind == "timestamp" else text


def csv_events(messages: str = "flight_messages") -> str:
    """A relation: the messages with their 25 fields, the flags left as text."""
    kinds = {**EVENT_SCHEMA, "flight_number": "int"}
    fields = (
        f"{_cast_text(f'fields[{at}]', kind)} AS {column}"
        for at, (column, kind) in enumerate(kinds.items(), 1)
    )
    return f"(SELECT *, {', '.join(fields)} FROM (SELECT *, string_split(payload, ',') AS fields FROM {messages}))"


def _extract_json_field(column: str, kind: str) -> str:
    found = f"json_type(record, '$.{to_json_key(column)}')"
    text = f"(record ->> '$.{to_json_key(column)}')"
    accepted, value = {
        "string": ("'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'", text),
        "int": ("'BIGINT', 'UBIGINT'", f"TRY_CAST({text} AS INTEGER)"),
        "double": ("'BIGINT', 'UBIGINT', 'DOUBLE'", f"TRY_CAST({text} AS DOUBLE)"),
        "boolean": ("'BOOLEAN'", f"{text} = 'true'"),
        "timestamp": ("'VARCHAR'", _parse_timestamp(text)),
    }[kind]
    return f'CASE WHEN {found} IN ({accepted}) THEN {value} END AS "{column}"'


def _json_records(messages: str, layout: Schema) -> str:
    fields = ", ".join(
        _extract_json_field(column, kind) for column, kind in layout.items()
    )
    records = f"SELECT *, CASE WHEN json_valid(payload) THEN payload END AS record FROM {messages}"
    return f"(SELECT msg_offset, msg_time, {fields} FROM ({records}))"


JSON_EVENTS = _json_records("flight_json_messages", EVENT_SCHEMA)
AIRPORT_RECORDS = _json_records("airport_messages", AIRPORT_SCHEMA)

_AIRPORT_CELLS = ", ".join(
    f"""TRY_CAST(nullif(regexp_extract(trim(cells[{at}], '"'), '{"^[+-]?[0-9]+$" if kind == "int" else ".*"}'), '')
        AS {kind}) AS "{column}" """
    for at, (column, kind) in enumerate(AIRPORT_SCHEMA.items(), 1)
)
LIVE_AIRPORTS = f"""(
    SELECT {_AIRPORT_CELLS}
    FROM (SELECT regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1) AS cells
          FROM airport_lines WHERE trim(line_text) <> ''))"""

SPLIT_LINES_EXPR = r"regexp_split_to_array(regexp_replace(file_text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')"
FILE_LINES = f"(SELECT unnest({SPLIT_LINES_EXPR}[2:]) AS payload FROM flight_files WHERE NOT contains(file_path, '/'))"

# The columns ``key`` and ``value`` of an alert message, from a row of window counts joined with its airport.
ALERT_MESSAGE = """
    iata AS key,
    '{"window":' || concat_ws(',',
        json_object('start', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
                    'end', strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z')),
        '"destAirport":' || to_json(dest_airport),
        '"filteredIncomingFlightsCount":' || filtered_incoming_flights_count,
        '"totalIncomingFlightsCount":' || total_incoming_flights_count,
        '"name":' || to_json(name), '"IATA":' || to_json(iata),
        '"city":' || to_json(city), '"state":' || to_json(state)) || '}' AS value"""

AIRPORT_STATES = "(SELECT iata, min(state) AS state FROM airports GROUP BY iata)"


def endpoint_pairs(events: str = "flight_events", airports: str = "airports") -> str:
    """A FROM clause: each event with every airport row at either of its ends."""
    return f"{events} e LEFT JOIN {airports} a ON e.start_airport = a.iata OR e.dest_airport = a.iata"


def daily_stats(events: str = "flight_events", airports: str = "airports") -> str:
    """A relation: the four measures per day and state."""
    return f"""(
        SELECT {EVENT_DAY} AS day, state,
               count(*) FILTER (info_type = 'D') AS departure_count,
               sum(if(info_type = 'D', {absolute_delay(DEPARTURE_DELAY)}, 0))::BIGINT AS total_departure_delay,
               count(*) FILTER (info_type = 'A') AS arrival_count,
               sum(if(info_type = 'A', {absolute_delay(ARRIVAL_DELAY)}, 0))::BIGINT AS total_arrival_delay
        FROM {endpoint_pairs(events, airports)} WHERE order_column IS NOT NULL GROUP BY ALL)"""


def valid_serving_rows(stats: str) -> str:
    """A relation: the statistics that the serving table accepts, in its types."""
    narrowed = ", ".join(
        f"TRY_CAST({measure} AS INTEGER) AS {measure}"
        for measure in MEASURE_FIELDS.split(", ")
    )
    return f"(FROM (SELECT day, state, {narrowed} FROM {stats}) WHERE length(state) <= 200 AND {all_not_null(MEASURE_FIELDS)})"


def upserted_serving_rows(stats: str) -> str:
    """A relation: the serving table after the acceptable statistics have replaced or joined its rows."""
    return f"""(
        SELECT * EXCLUDE (age)
        FROM (SELECT *, 0 AS age FROM {valid_serving_rows(stats)} UNION ALL BY NAME SELECT *, 1 AS age FROM delays)
        QUALIFY row_number() OVER (PARTITION BY day, state ORDER BY age) = 1)"""


def explode_windows(events: str, step_minutes: int = 5) -> str:
    """A relation: each timed event once per ten-minute window that holds it."""
    latest = f"time_bucket(INTERVAL {step_minutes} MINUTE, order_column)"
    return f"""(
        SELECT *, window_start + INTERVAL 10 MINUTE AS window_end
        FROM (SELECT *, {latest} - to_minutes(unnest(range(0, 10, {step_minutes}))) AS window_start
              FROM {events} WHERE order_column IS NOT NULL))"""


def window_counts(
    windowed_events: str, airports: str = "airports", band_minutes: int = 60
) -> str:
    """A relation: the in-band and total arrival counts per window and destination."""
    return f"""(
        SELECT window_start, window_end, dest_airport,
               count(flight_number) FILTER ({in_band(band_minutes)}) AS filtered_incoming_flights_count,
               count(flight_number) AS total_incoming_flights_count
        FROM {endpoint_pairs(windowed_events, airports)} WHERE info_type = 'A' GROUP BY ALL)"""


def alert_watermark(events: str) -> str:
    """A value: the time up to which alert windows are closed once these events have been seen."""
    return f"(SELECT max(order_column) - INTERVAL 5 MINUTE FROM {events} WHERE info_type = 'A')"


def latest_events(kind: str) -> str:
    """A relation: each flight's last event of one kind."""
    return f"""(
        SELECT * FROM flight_events WHERE info_type = '{kind}' AND {all_not_null(FLIGHT_KEY_FIELDS)}
        QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY_FIELDS} ORDER BY event_id DESC) = 1)"""


# A FROM clause: each flight with its last arrival ``a``, departure ``d`` and cancellation ``c``.
FLIGHTS = f"""
    {latest_events("A")} a FULL JOIN {latest_events("D")} d USING ({FLIGHT_KEY_FIELDS})
    FULL JOIN {latest_events("C")} c USING ({FLIGHT_KEY_FIELDS})"""
