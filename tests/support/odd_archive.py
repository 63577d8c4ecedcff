"""Generate a small archive of edge cases. All data is synthetic, and the malformed text is intentional.

Timestamps fall on a five-minute grid, so ties and exact window, band and timeout boundaries occur often. A third of
the flights share a destination and aircraft, one event is heavily duplicated, and any field may be null.
"""

import random
from datetime import datetime, timedelta

from punctuality.schemas import AIRPORT_SCHEMA, DELAY_CAUSES, EVENT_SCHEMA, MEASURES
from tests.support.inputs import (
    at,
    csv_line,
    json_payload,
    make_messages,
    minutes,
    numbered,
)

HUB = "QXH"

_AIRPORT_CODES = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "ZZZ",
    "aaa",
    "AAA ",
    "",
    HUB,
]
_DELAYS = [
    -95,
    -90,
    -35,
    -30,
    -5,
    0,
    0,
    5,
    10,
    15,
    15,
    30,
    35,
    45,
    60,
    90,
    95,
    150,
    660,
    665,
]
_MALFORMED_CSV_LINES = [
    None,
    "",
    " ",
    "# comment",
    ",".join(EVENT_SCHEMA),
    "XA,1,N1",
    'XA,"1,2",N1' + "," * 24,
    "é𝄞,12.7,,,",
]
_MISTYPED_JSON = '{"Airline": "XA", "taxiOut": "7", "diverted": 1}'
_MALFORMED_JSON = [None, "", "{}", '{"airline": "XA", "taxi', "XA,1,N1", _MISTYPED_JSON]
_PLACEHOLDER_DATES = [datetime(1901, 3, 1), datetime(1970, 3, 1)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    airports = _make_airports()
    archived_events = _generate_events(
        rng, datetime(2025, 2, 18), days=2
    ) + _generate_events(rng, at(4), days=9)
    live_events = _generate_events(rng, at(17), days=6)
    csv_lines = [csv_line(event) for event in live_events]
    json_payloads = [
        json_payload({column: event.get(column) for column in EVENT_SCHEMA})
        for event in live_events
    ]
    airport_lines = [
        ",".join(AIRPORT_SCHEMA),
        "",
        *(_format_airport_csv(airport) for airport in airports),
        "9,Short",
    ]
    return {
        "flight_events": numbered(archived_events),
        "airports": airports,
        "flight_messages": _make_topic_messages(
            live_events, csv_lines, _MALFORMED_CSV_LINES
        ),
        "flight_json_messages": _make_topic_messages(
            live_events, json_payloads, _MALFORMED_JSON
        ),
        "airport_messages": _generate_airport_messages(rng, airports),
        "flight_files": _files(csv_lines),
        "airport_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(airport_lines, 1)
        ],
        "delays": [
            {"day": at(day), "state": state, **dict.fromkeys(MEASURES, day)}
            for day in range(1, 19)
            for state in ("NY", "NY ", "ca", "TX")
        ],
    }


def _make_airports() -> list[dict]:
    rows = [
        (HUB, "TX", "America/Chicago", 32.9, -97.0),
        ("AAA", "NY", "America/New_York", 40.5, -73.5),
        ("AAA", "NY", "America/New_York", 40.5, -73.5),
        ("BBB", "NY ", "\\N", 42.5, -78.5),
        ("CCC", "CA", "America/Los_Angeles", 33.5, -118.5),
        ("CCC", "NV", "+02:00", 33.5, 218.5),
        ("DDD", None, None, None, None),
        ("EEE", "é" * 201, "Asia/Kolkata", 40.5, -73.5),
        ("FFF", "ca", "Nowhere/Land", -33.5, 61.5),
        (None, "WA", "UTC", 47.0, -122.0),
    ]
    columns = ("iata", "state", "timezone_name", "latitude", "longitude")
    return [
        {
            "name": f"Aéroport, {row[0]}",
            "city": row[0],
            **dict(zip(columns, row, strict=True)),
        }
        for row in rows
    ]


def _format_airport_csv(airport: dict) -> str:
    return ",".join(
        "" if airport.get(column) is None else f'"{airport[column]}"'
        for column in AIRPORT_SCHEMA
    )


def _generate_airport_messages(rng: random.Random, airports: list[dict]) -> list[dict]:
    cities = ["Old", "Old", "New", None]
    updates = [
        {**rng.choice([airports[0], *airports]), "city": rng.choice(cities)}
        for _ in range(150)
    ]
    messages = make_messages([*map(json_payload, updates), *_MALFORMED_JSON])
    return [
        {**message, "msg_time": at(rng.randint(2, 12), f"0{rng.randint(6, 8)}:00")}
        for message in messages
    ]


def _generate_events(rng: random.Random, first_day: datetime, days: int) -> list[dict]:
    events = []
    for day in range(days):
        for flight_number in range(25):
            slot = rng.choice([0, 72, 276]) + rng.randrange(24)
            events += _generate_flight_events(
                rng,
                str(flight_number),
                first_day + timedelta(days=day, minutes=5 * slot),
            )
    duplicate_event = next(
        event
        for event in events
        if event["info_type"] == "A" and None not in event.values()
    )
    resent_events = [
        {**event, "arrival_time": event["received_at"]}
        for event in rng.sample(events, len(events) // 10)
    ]
    events += [duplicate_event] * (len(events) // 2) + resent_events
    lag_minutes = [0] * 20 + [5, 10, 600, 4500]
    received_events = [
        {
            **event,
            "received_at": event["received_at"] + minutes(rng.choice(lag_minutes)),
        }
        for event in events
    ]
    return sorted(received_events, key=lambda event: event["received_at"])


def _generate_flight_events(
    rng: random.Random, flight_number: str, scheduled_departure: datetime
) -> list[dict]:
    is_hot_key = rng.random() < 1 / 3
    departure_time = (
        scheduled_departure
        + minutes(rng.choice(_DELAYS[:-2]))
        + timedelta(microseconds=rng.choice([0, 0, 0, 999_999]))
    )
    arrival_time = scheduled_departure + minutes(60 + rng.choice(_DELAYS))
    flight = {
        "airline": rng.choice(["XA", "XA", "XB"]),
        "flight_number": flight_number,
        "tail_number": "N0" if is_hot_key else rng.choice(["N1", "N2", "n1", ""]),
        "start_airport": rng.choice([HUB, rng.choice(_AIRPORT_CODES)]),
        "dest_airport": HUB if is_hot_key else rng.choice(_AIRPORT_CODES),
        "scheduled_departure_time": scheduled_departure,
        "scheduled_flight_time": 60,
        "scheduled_arrival_time": rng.choice(
            [scheduled_departure + minutes(60)] * 30 + _PLACEHOLDER_DATES
        ),
        "departure_time": departure_time,
        "taxi_out": rng.randrange(30),
        "distance": rng.choice([0, 1, 1400, 2400]),
        "diverted": rng.random() < 0.1,
    }
    delays_by_cause = {
        f"{cause}_delay": rng.choice([-1, 0, 5, 20]) for cause in DELAY_CAUSES
    }
    cancellation_time = scheduled_departure + minutes(rng.choice([-60, 0, 5]))
    reason = rng.choice(["A", "", "fog"])
    event_specs = [
        (0.9, "D", departure_time, {}),
        (0.9, "A", arrival_time, {"arrival_time": arrival_time, **delays_by_cause}),
        (
            0.15,
            "C",
            cancellation_time,
            {"cancelation_time": cancellation_time, "cancellation_reason": reason},
        ),
        (0.05, rng.choice(["a", " D", ""]), departure_time, {}),
    ]
    events = []
    for probability, event_type, event_time, extra_fields in event_specs:
        if rng.random() < probability:
            fields = {
                **flight,
                **extra_fields,
                "info_type": event_type,
                "order_column": event_time,
            }
            events.append(
                {
                    name: None if rng.random() < 0.02 else value
                    for name, value in fields.items()
                }
            )
            events[-1]["received_at"] = event_time
    return events


def _make_topic_messages(
    events: list[dict], payloads: list[str], malformed_payloads: list[str | None]
) -> list[dict]:
    timestamps = [event["received_at"] for event in events] + [at(20)] * (
        2 * len(malformed_payloads)
    )
    messages = make_messages(payloads + 2 * malformed_payloads)
    return [
        {**message, "msg_time": timestamp}
        for message, timestamp in zip(messages, timestamps, strict=True)
    ]


def _files(lines: list[str]) -> list[dict]:
    header = ",".join(EVENT_SCHEMA)
    contents_by_path = {
        "plain.csv": "\n".join([header, *lines[:200], ""]),
        "crlf.csv": "\r\n".join([header, *lines[200:250], "", "é𝄞", ""]),
        "cr.csv": "\r".join([header, *lines[250:260]]),
        "_no header.csv": "\n".join(lines[260:300]),
        "header-only.csv": header,
        "blank-lines.csv": "\n\n\n",
        "empty.csv": "",
        "old/nested.csv": "\n".join([header, *lines[300:]]),
    }
    return [
        {"file_path": path, "file_text": text}
        for path, text in contents_by_path.items()
    ]
