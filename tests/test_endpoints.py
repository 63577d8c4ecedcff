"""Tests that the two hash joins are equivalent to a single OR-condition join on origin or destination."""

import itertools
from collections import Counter

from pyspark.sql import functions as F

from punctuality.operators.endpoints import (
    join_endpoint_airports,
    with_pair_count,
    with_state,
)
from tests.support.inputs import create_airports_df, create_events_df
from tests.support.results import collect_sorted_rows

AIRPORT_CODES = ["ONCE", "TWICE", "COPY", "STATELESS", "once", "UNLISTED", "", None]
AIRPORT_STATES = [
    ("ONCE", "NY"),
    ("TWICE", "NV"),
    ("TWICE", "CA"),
    ("COPY", "TX"),
    ("COPY", "TX"),
    ("STATELESS", None),
]
AIRPORTS = [
    {"iata": code, "state": state}
    for code, state in [*AIRPORT_STATES, ("", "WA"), (None, "OR"), ("TWICE", None)]
]


def create_all_routes_df(spark):
    routes = itertools.product(AIRPORT_CODES, AIRPORT_CODES)
    return create_events_df(
        spark,
        ({"start_airport": origin, "dest_airport": dest} for origin, dest in routes),
    )


def join_on_either_endpoint(events_df, airports_df):
    join_condition = (F.col("start_airport") == F.col("iata")) | (
        F.col("dest_airport") == F.col("iata")
    )
    return events_df.join(airports_df, join_condition, "left")


def test_endpoint_join_matches_or_condition_join(spark):
    events_df = create_all_routes_df(spark)
    airports_df = create_airports_df(spark, AIRPORTS)
    assert collect_sorted_rows(
        join_endpoint_airports(events_df, airports_df)
    ) == collect_sorted_rows(join_on_either_endpoint(events_df, airports_df))


def test_pair_counts_match_or_condition_join_row_counts(spark):
    events_df = create_all_routes_df(spark)
    airports_df = create_airports_df(spark, AIRPORTS)
    expected = Counter(
        event_id
        for (event_id,) in collect_sorted_rows(
            join_on_either_endpoint(events_df, airports_df), "event_id"
        )
    )
    assert (
        dict(
            collect_sorted_rows(
                with_pair_count(events_df, airports_df), "event_id", "pairs"
            )
        )
        == expected
    )


def test_airport_code_resolves_to_single_state(spark):
    enriched_df = with_state(
        create_all_routes_df(spark), create_airports_df(spark, AIRPORTS), "dest_airport"
    )
    expected_states = {
        **dict.fromkeys(AIRPORT_CODES),
        "ONCE": "NY",
        "TWICE": "CA",
        "COPY": "TX",
        "": "WA",
    }
    assert Counter(
        collect_sorted_rows(enriched_df, "dest_airport", "state")
    ) == dict.fromkeys(expected_states.items(), len(AIRPORT_CODES))
