"""Track flights and aircraft from a stream of typed events with an ``event_id``.

Both stream-stream joins salt every flight key into ``lanes`` buckets, so hot keys need not be known in advance. The
bucket count does not affect results, but must stay the same for the lifetime of a checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions.events import has, is_kind, has_tail_number
from punctuality.functions.times import MINUTE, diff_seconds, shift_timestamp
from punctuality.schemas import ARRIVAL, DEPARTURE, EVENT_TIME, FLIGHT_KEY, ROUTE_KEY
from punctuality.sinks.tables import KeyedTable, StreamTable
from punctuality.streaming.lanes import (
    ARRIVAL_LANE,
    JOIN_KEY_COLUMN,
    DEPARTURE_LANE,
    SALTED_PERIOD_KEY,
    DEFAULT_SALT_BUCKETS,
    MAX_FLIGHT_DURATION,
    SALTED_PERIOD_GROUP_KEY,
    with_join_key,
    explode_departure_periods,
    salt_events,
    explode_period_groups,
    with_departure_join_period,
    select_boundary_arrivals,
)
from punctuality.streaming.runner import LARGE_STATE_SETTINGS, StreamRunner
from punctuality.streaming.waits import STATS_WAIT, in_real_time, wait_for_late


def pair_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of matched departure-arrival pairs."""
    id_fields = {"departure_event_id": "bigint", "arrival_event_id": "bigint"}
    duration_fields = {"elapsed_seconds": "bigint", "lost_seconds": "bigint"}
    return StreamTable(
        spark,
        path,
        {**id_fields, **dict.fromkeys(ROUTE_KEY, "string"), **duration_fields},
    )


def start_flight_pairing(
    runner: StreamRunner,
    events: DataFrame,
    table: StreamTable,
    lanes: int = DEFAULT_SALT_BUCKETS,
) -> StreamingQuery:
    """Write each matching departure-arrival pair with its en-route delay, whichever event is received first.

    An event is evicted from state once the other side's event time is a day past its latest possible match.
    """
    # Each side hashes its own salt and is replicated across the other's, so a pair matches on exactly one join key.
    departures = salt_events(
        _prepare_join_side(events, DEPARTURE, "scheduled_flight_time"),
        lanes,
        DEPARTURE_LANE,
    )
    arrivals = salt_events(
        _prepare_join_side(events, ARRIVAL, "dest_airport"), lanes, ARRIVAL_LANE
    )
    keyed_departures = with_join_key(
        with_departure_join_period(departures),
        SALTED_PERIOD_KEY,
        "event_id",
        "scheduled_flight_time",
    )
    keyed_arrivals = with_join_key(
        explode_departure_periods(arrivals), SALTED_PERIOD_KEY, "event_id", *ROUTE_KEY
    )
    elapsed = diff_seconds(f"arrival.{EVENT_TIME}", f"departure.{EVENT_TIME}")
    pairs = _join_departures_to_arrivals(keyed_departures, keyed_arrivals).select(
        F.col("departure.event_id").alias("departure_event_id"),
        F.col("arrival.event_id").alias("arrival_event_id"),
        "arrival.start_airport",
        "arrival.dest_airport",
        elapsed.alias("elapsed_seconds"),
        (elapsed - MINUTE * F.col("scheduled_flight_time").cast("bigint")).alias(
            "lost_seconds"
        ),
    )
    return runner.start(
        "flight-pairing", table.writer(pairs), settings=LARGE_STATE_SETTINGS
    )


def overdue_table(spark: SparkSession, path: str) -> StreamTable:
    """Return the table of departures with no matching arrival."""
    flight_fields = dict.fromkeys(("airline", "flight_number", *ROUTE_KEY), "string")
    return StreamTable(
        spark, path, {"event_id": "bigint", **flight_fields, "deadline": "timestamp"}
    )


def start_overdue_notices(
    runner: StreamRunner,
    events: DataFrame,
    table: StreamTable,
    lanes: int = DEFAULT_SALT_BUCKETS,
) -> StreamingQuery:
    """Write each unmatched departure once, when event time on both sides of the join is a day past its deadline.

    Spark checkpoints only the minimum of the two watermarks, so after a restart both sides need new events to advance
    it. Watermarks have millisecond precision, so a row that expired by less than that is emitted on the next advance.
    """
    # Ruling out a match means checking all arrivals, so the boundary arrivals are replicated to every departure salt.
    # An arrival salt would only multiply the state, as there are no output pairs to distribute.
    salt_cols = [DEPARTURE_LANE]
    departures = salt_events(
        explode_period_groups(_prepare_join_side(events, DEPARTURE, "dest_airport")),
        lanes,
        DEPARTURE_LANE,
        sides=salt_cols,
    )
    arrivals = salt_events(
        explode_period_groups(
            select_boundary_arrivals(_prepare_join_side(events, ARRIVAL)),
            looking_back=1,
        ),
        lanes,
        sides=salt_cols,
    )
    keyed_departures = with_join_key(
        departures,
        SALTED_PERIOD_GROUP_KEY,
        "event_id",
        "airline",
        "flight_number",
        *ROUTE_KEY,
    )
    unmatched = _join_departures_to_arrivals(
        keyed_departures,
        with_join_key(arrivals, SALTED_PERIOD_GROUP_KEY),
        keep_unpaired=True,
    ).filter(~has(f"arrival.{JOIN_KEY_COLUMN}"))
    overdue = unmatched.select(
        "departure.*",
        shift_timestamp(f"departure.{EVENT_TIME}", MAX_FLIGHT_DURATION).alias(
            "deadline"
        ),
    )
    return runner.start(
        "overdue-flights",
        table.writer(in_real_time(overdue)),
        settings=LARGE_STATE_SETTINGS,
    )


def aircraft_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each aircraft's latest status and airport."""
    schema = {
        **dict.fromkeys(("tail_number", "status", "airport"), "string"),
        "status_time": "timestamp",
        "last_event_id": "bigint",
        "event_count": "bigint",
    }
    return KeyedTable(spark, path, schema, ["tail_number"])


def start_aircraft_status(
    runner: StreamRunner, events: DataFrame, table: KeyedTable
) -> StreamingQuery:
    """Upsert each aircraft as ``en_route`` to or ``on_ground`` at an airport. Late data never replaces newer data."""
    status = F.when(is_kind(DEPARTURE), "en_route").otherwise("on_ground")
    status_struct = F.struct(
        F.col(EVENT_TIME).alias("status_time"),
        F.col("event_id").alias("last_event_id"),
        status.alias("status"),
        F.col("dest_airport").alias("airport"),
    )
    movements = events.filter(
        is_kind(DEPARTURE, ARRIVAL) & has(EVENT_TIME) & has_tail_number()
    )
    aircraft = movements.groupBy("tail_number").agg(
        F.max(status_struct).alias("last"), F.count("*").alias("event_count")
    )
    statuses = aircraft.select("tail_number", "last.*", "event_count")
    return runner.start_loads(
        "aircraft-status",
        statuses,
        table.upsert,
        "update",
        settings=LARGE_STATE_SETTINGS,
    )


def _prepare_join_side(events: DataFrame, event_type: str, *columns: str) -> DataFrame:
    valid_events = events.filter(is_kind(event_type) & has(*FLIGHT_KEY, EVENT_TIME))
    return valid_events.select("event_id", *FLIGHT_KEY, EVENT_TIME, *columns)


def _join_departures_to_arrivals(
    departures: DataFrame, arrivals: DataFrame, keep_unpaired: bool = False
) -> DataFrame:
    """Join on key and time range, aliased as ``departure`` and ``arrival``, optionally keeping unmatched departures."""
    keys_match = F.col(f"departure.{JOIN_KEY_COLUMN}") == F.col(
        f"arrival.{JOIN_KEY_COLUMN}"
    )
    departure_time = F.col(f"departure.{EVENT_TIME}")
    arrival_time = F.col(f"arrival.{EVENT_TIME}")
    in_range = arrival_time.between(
        departure_time,
        departure_time + F.expr(f"INTERVAL {MAX_FLIGHT_DURATION} SECONDS"),
    )
    watermarked_departures = wait_for_late(departures, STATS_WAIT).alias("departure")
    watermarked_arrivals = wait_for_late(arrivals, STATS_WAIT).alias("arrival")
    if not keep_unpaired:
        return watermarked_departures.join(watermarked_arrivals, [keys_match, in_range])
    # Spark processes a micro-batch's left side first. With arrivals on the left, a departure whose arrival is in the
    # same batch is written to the state store as already matched, which avoids a second write.
    return watermarked_arrivals.join(
        watermarked_departures, [keys_match, in_range], "right"
    )
