"""Exact percentiles of integer values, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``size`` n and, per named percentile p, the value at sorted position ``ceil(p * n / 100)``.

    Rows are first aggregated into a histogram, so a task ranks only a group's distinct values. Nulls are ignored.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(
                value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "size": F.sum("count").over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    percentile_exprs = (
        F.min(
            F.when(
                F.col("reached") * 100 >= F.col("size") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("size"), *percentile_exprs
    )
