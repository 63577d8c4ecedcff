"""Python reference implementations for results that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq


def read_archived_events(
    archive: str, event_type: str, *required_columns: str
) -> list[dict]:
    """Read archived events of the given type, dropping those with a null in any required column."""
    events = pq.read_table(
        f"{archive}/flight_events.parquet", filters=[("info_type", "=", event_type)]
    ).to_pylist()
    return [
        event
        for event in events
        if all(event[column] is not None for column in required_columns)
    ]


def diff_seconds(end: datetime, start: datetime) -> int:
    return int(
        (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds()
    )


def read_late_arrivals(archive: str, *required_columns: str) -> list[dict]:
    non_null_columns = (
        "start_airport",
        "dest_airport",
        "arrival_time",
        "scheduled_arrival_time",
        *required_columns,
    )
    arrivals = read_archived_events(archive, "A", *non_null_columns)
    return [
        event
        for event in arrivals
        if diff_seconds(event["arrival_time"], event["scheduled_arrival_time"]) > 1800
    ]


def pagerank(edges: Counter, damping: float = 0.85) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges[source, target] for target in nodes] for source in nodes], dtype=float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transitions = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        components.append(component)
        unvisited -= component
    return components


def earliest_arrivals(
    arrivals: list[dict], origin: str, start: datetime
) -> dict[str, datetime]:
    """Find the earliest arrival at each reachable airport by scanning the legs once in departure order."""
    ready_at, earliest = {origin: start}, {}
    for leg in sorted(arrivals, key=lambda leg: leg["departure_time"]):
        dest = leg["dest_airport"]
        arrival_time = leg["arrival_time"]
        if (
            ready_at.get(leg["start_airport"], datetime.max)
            <= leg["departure_time"]
            < arrival_time
            and dest != origin
        ):
            earliest[dest] = min(earliest.get(dest, arrival_time), arrival_time)
            ready_at[dest] = earliest[dest] + timedelta(minutes=30)
    return earliest


def java_string_hash(text: str) -> int:
    value = 0
    for code_unit in np.frombuffer(text.encode("utf-16-le"), "<u2").tolist():
        value = (31 * value + code_unit) % 2**32
    return value - 2**32 if value >= 2**31 else value
