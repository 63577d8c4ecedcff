"""Tests that decoding never raises and returns the same values with ANSI mode on or off. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from punctuality.functions.keys import line_key
from punctuality.functions.parsing import (
    day_label,
    parse_flag,
    parse_int,
    parse_time,
    split_lines,
)
from punctuality.operators.decoding import (
    CSV_EVENT_SCHEMA,
    decode_csv_events,
    decode_json_airports,
    decode_json_events,
)
from punctuality.schemas import AIRPORT_SCHEMA, EVENT_SCHEMA
from punctuality.session import overridden
from tests.support.brute_force import java_string_hash
from tests.support.inputs import (
    arrival,
    at,
    csv_line,
    create_df_from_rows,
    json_payload,
    create_messages_df,
)
from tests.support.results import collect_records, collect_sorted_rows

INT_CASES = {
    "12": 12,
    " +7 ": 7,
    "12.7": 12,
    "-3.9": -3,
    "12.": 12,
    ".5": 0,
    "-.5": 0,
    "007": 7,
    "2147483647.9": 2147483647,
    "-2147483648": -2147483648,
    **dict.fromkeys(
        [
            "",
            " ",
            ".",
            "-",
            "1e2",
            "1.5e2",
            "1.2.3",
            "12 ft",
            "2147483648",
            "99999999999.5",
            "٣",
            None,
        ]
    ),
}
TIMESTAMP_CASES = {
    "2025-03-19 08:15:30": at(19, "08:15:30"),
    " 2025-03-19T08:15:30 ": at(19, "08:15:30"),
    "2025-03-19 08:15:30.25": at(19, "08:15:30.25"),
    "2025-03-19T08:15:30Z": at(19, "08:15:30"),
    "2025-03-19T08:15:30.5+02:00": at(19, "06:15:30.5"),
    "2025-03-19 23:00:00-05:30": at(20, "04:30"),
    "2025-03-19 08:15": at(19, "08:15"),
    "2025-03-19": at(19),
    "2025-03": at(1),
    "1901-01-01 00:00:00": datetime(1901, 1, 1),
    **dict.fromkeys(
        [
            "",
            "2025-02-30 08:00:00",
            "2025-03-19 25:00:00",
            "19/03/2025 08:15",
            "08:15",
            "now",
            None,
        ]
    ),
}
BOOLEAN_CASES = {
    "1": True,
    "TRUE": True,
    "0": False,
    "False": False,
    **dict.fromkeys(["", " 1", "yes", None]),
}
DAY_LABEL_CASES = {
    "2025-03-19 08:15:30": "2025-03-19",
    **dict.fromkeys(
        [
            "2025-02-30 08:15:30",
            "2025-03-19T08:15:30",
            "2025-03-19 08:15:30.1",
            "2025-03-19",
            "",
            None,
        ]
    ),
}
LINE_SPLIT_CASES = {
    "a\nb": ["a", "b"],
    "a\r\nb\r\n": ["a", "b"],
    "a\r\rb\r": ["a", "", "b"],
    "\n": [""],
    "": [],
    None: None,
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def apply_column_function(spark, column_fn, texts) -> dict:
    df = create_df_from_rows(spark, {"text": "string"}, [(text,) for text in texts])
    return {
        row["text"]: row["value"]
        for row in collect_records(df.withColumn("value", column_fn(F.col("text"))))
    }


@pytest.mark.usefixtures("either_mode")
@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (parse_int, INT_CASES),
        (parse_time, TIMESTAMP_CASES),
        (parse_flag, BOOLEAN_CASES),
        (day_label, DAY_LABEL_CASES),
        (split_lines, LINE_SPLIT_CASES),
    ],
)
def test_fields_are_parsed_leniently(spark, function, expected):
    assert apply_column_function(spark, function, expected) == expected


@pytest.mark.usefixtures("either_mode")
def test_decodes_csv_lines_with_any_field_count(spark):
    event = arrival(at(19, "08:15"), late=40, diverted=0)
    payloads = [csv_line(event), csv_line(event) + ",extra", 'XA,"1,2",N1', "", None]
    decoded_df = decode_csv_events(create_messages_df(spark, payloads))
    complete_row, extra_field_row, quoted_row, empty_row, null_row = collect_records(
        decoded_df.select(*CSV_EVENT_SCHEMA)
    )

    assert (
        complete_row["flight_number"],
        complete_row["diverted"],
        complete_row["cancelled"],
    ) == (1, "0", "")
    assert (
        complete_row["scheduled_arrival_time"],
        complete_row["taxi_in"],
        complete_row["info_type"],
    ) == (at(19, "07:35"), None, "A")
    assert extra_field_row == complete_row
    assert (
        quoted_row["flight_number"],
        quoted_row["tail_number"],
        quoted_row["start_airport"],
    ) == (None, '2"', "N1")
    assert empty_row == {**null_row, "airline": ""}
    assert set(null_row.values()) == {None}


def test_decodes_binary_payloads(spark):
    event = arrival(at(19), airline="Éire")
    for decode, payload in (
        (decode_csv_events, csv_line(event)),
        (decode_json_events, json_payload(event)),
    ):
        messages_df = create_df_from_rows(
            spark, {"payload": "binary"}, [(payload.encode(),), (b"\xff\xfe,",)]
        )
        valid_row, malformed_row = collect_records(
            decode(messages_df).select("airline", "order_column")
        )
        assert valid_row == {"airline": "Éire", "order_column": at(19)}
        assert malformed_row["order_column"] is None


@pytest.mark.usefixtures("either_mode")
def test_json_type_mismatch_nulls_only_affected_field(spark):
    payload = (
        '{"taxiOut": "7", "taxiIn": 7.5, "distance": 99999999999, "diverted": 1, "Airline": "XA", "extra": {"a": [1]},'
        ' "flightNumber": 12, "cancelled": true, "arrivalTime": "soon", "orderColumn": "2025-03-19T08:15:00+02:00"}'
    )
    (event,) = collect_records(
        decode_json_events(create_messages_df(spark, [payload])).select(*EVENT_SCHEMA)
    )
    assert event == {
        **dict.fromkeys(EVENT_SCHEMA),
        "flight_number": "12",
        "cancelled": True,
        "order_column": at(19, "06:15"),
    }


@pytest.mark.parametrize(
    "extra", ["", ', "x": 1, "x": 2'], ids=["plain", "repeated_key"]
)
def test_json_string_field_accepts_only_strings_and_numbers(spark, extra):
    cases = {
        "true": None,
        '"true"': "true",
        '{"a": 1}': None,
        '"{a}"': "{a}",
        "[1]": None,
        '"[1]"': "[1]",
        "-7": "-7",
    }
    payloads = [f' {{"airline": {value}, "taxiOut": 7{extra}}}\n' for value in cases]
    events_df = decode_json_events(create_messages_df(spark, payloads))
    assert collect_sorted_rows(events_df, "msg_offset", "airline", "taxi_out") == [
        (*row, 7) for row in enumerate(cases.values())
    ]


@pytest.mark.usefixtures("either_mode")
def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    truncated = [
        '{"airline": "XA", ' + suffix
        for suffix in ('"taxiOut": 7', '"taxiOut": "7", "tailNum', '"x": {')
    ]
    with_trailing_data = [
        '{"airline": "XA"}' + suffix
        for suffix in (" and more", "{}", ",{}", "}", "] junk", ',{"_end": 0}] junk')
    ]
    payloads = [
        *truncated,
        *with_trailing_data,
        '[{"airline": "XA"}]',
        "{'airline': 'XA'}",
        "XA,1,N1",
        "7",
        "null",
        "",
        None,
    ]
    events = collect_records(
        decode_json_events(create_messages_df(spark, payloads)).select(*EVENT_SCHEMA)
    )
    assert events == [dict.fromkeys(EVENT_SCHEMA)] * len(payloads)


def test_airport_keys_are_case_sensitive(spark):
    payloads = [
        '{"airportID": 5, "IATA": "AAA", "icao": "KAAA", "latitude": 40, "timezone": -3.5, "altitude": "12"}'
    ]
    (airport,) = collect_records(
        decode_json_airports(create_messages_df(spark, payloads)).select(
            *AIRPORT_SCHEMA
        )
    )
    assert {name: value for name, value in airport.items() if value} == {
        "airport_id": 5,
        "iata": "AAA",
        "latitude": 40,
    }


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=40))
def test_line_keys_are_java_string_hashes(spark, texts):
    lines = {"", "polygenelubricants", "é𝄞", *texts}
    assert apply_column_function(spark, line_key, lines) == {
        line: str(java_string_hash(line)) for line in lines
    }
