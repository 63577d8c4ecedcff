"""Reader for the airport CSV file."""

from pyspark.sql import DataFrame, SparkSession

from punctuality.schemas import AIRPORT_SCHEMA, to_ddl
from punctuality.sinks.console import show

PREVIEW_ROWS = 10


def read_airport_file(
    spark: SparkSession, path: str, header: bool = False
) -> DataFrame:
    """Read airports from a CSV file or directory, mapping columns by position.

    Malformed rows are kept, with nulls for missing fields and unparsable numbers. Unless ``header`` is set, the first
    line is read as data. Blank lines are skipped, and backslashes are not treated as escape characters.
    """
    return spark.read.csv(
        path,
        schema=to_ddl(AIRPORT_SCHEMA),
        header=header,
        escape='"',
        mode="PERMISSIVE",
    )


def preview_airports(airports: DataFrame) -> None:
    """Print ten arbitrary airports to help catch a wrong input file at job startup."""
    show(airports, "Airports", PREVIEW_ROWS)
