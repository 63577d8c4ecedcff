"""Aircraft rotations: turnaround times and delay propagation across consecutive flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import (
    ON_TIME_THRESHOLD_SECONDS,
    arrival_delay,
    departure_delay,
    has,
    has_tail_number,
)
from punctuality.functions.times import diff_seconds
from punctuality.operators.flights import get_latest_events
from punctuality.operators.ordered import OrderedGroups
from punctuality.schemas import ARRIVAL

_LEG_COLUMNS = (
    "tail_number",
    "dest_airport",
    "departure_time",
    "arrival_time",
    "delay",
)


def find_turnarounds(events: DataFrame) -> DataFrame:
    """Return one row per pair of an aircraft's consecutive flights where the second departs where the first landed."""
    inbound = F.struct("event_id", "dest_airport", "arrival_time", "delay")
    legs = (
        _order_legs_by_aircraft(events, outbound_delay=departure_delay())
        .with_previous("inbound", inbound)
        .rows
    )
    return legs.filter(F.col("inbound.dest_airport") == F.col("start_airport")).select(
        "tail_number",
        F.col("start_airport").alias("airport"),
        F.col("inbound.event_id").alias("inbound_event_id"),
        F.col("event_id").alias("outbound_event_id"),
        diff_seconds("departure_time", "inbound.arrival_time").alias("ground_seconds"),
        F.col("inbound.delay").alias("inbound_delay"),
        "outbound_delay",
    )


def find_delay_propagation_chains(events: DataFrame) -> DataFrame:
    """Return one row per chain of two or more late flights where each after the first reports late-aircraft delay.

    A flight is late if delayed by at least 15 minutes. To continue a chain, it must depart where the previous landed.
    """
    is_late = F.col("delay") >= ON_TIME_THRESHOLD_SECONDS
    follows_late_flight = F.col("before.was_late") & (
        F.col("before.dest_airport") == F.col("start_airport")
    )
    continues_chain = is_late & follows_late_flight & F.col("blames_aircraft")
    chain_root = F.when(
        ~F.coalesce(continues_chain, F.lit(False)),
        F.struct("event_id", "start_airport", "delay"),
    )
    legs = (
        _order_legs_by_aircraft(
            events, blames_aircraft=F.col("late_aircraft_delay") > 0
        )
        .with_previous("before", F.struct(is_late.alias("was_late"), "dest_airport"))
        .with_previous("root", chain_root)
        .rows
    )
    by_chain = legs.filter(continues_chain).groupBy("tail_number", "root")
    return by_chain.agg(
        F.count("*").alias("followers"), F.sum("delay").alias("passed_on")
    ).select(
        F.col("root.event_id").alias("root_event_id"),
        F.col("root.start_airport").alias("root_airport"),
        "tail_number",
        (F.col("followers") + 1).alias("flights"),
        (F.col("root.delay") + F.col("passed_on")).alias("total_delay"),
    )


def _order_legs_by_aircraft(events: DataFrame, **extra_cols: Column) -> OrderedGroups:
    """Order each aircraft's completed legs by departure time. Placeholder tail numbers can cause heavy skew."""
    enriched_events = events.withColumns({"delay": arrival_delay(), **extra_cols})
    legs = get_latest_events(enriched_events, ARRIVAL, [*_LEG_COLUMNS, *extra_cols])
    completed_legs = legs.filter(
        has_tail_number() & has("departure_time", "arrival_time")
    )
    projected_legs = completed_legs.select(
        "event_id", "start_airport", *_LEG_COLUMNS, *extra_cols
    )
    return OrderedGroups.of(
        projected_legs, ["tail_number"], ["departure_time", "event_id"]
    )
