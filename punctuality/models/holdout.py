"""Time-based train/test split of the event archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import has, is_kind
from punctuality.functions.times import utc_timestamp_literal
from punctuality.schemas import ARRIVAL


def split_arrivals(events: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split arrivals with complete timestamps into those scheduled to depart before ``cutoff`` (UTC) and the rest."""
    time_columns = (
        "scheduled_departure_time",
        "departure_time",
        "scheduled_arrival_time",
        "arrival_time",
    )
    arrivals = events.filter(is_kind(ARRIVAL) & has(*time_columns))
    is_before_cutoff = F.col("scheduled_departure_time") < utc_timestamp_literal(cutoff)
    return arrivals.filter(is_before_cutoff), arrivals.filter(~is_before_cutoff)
